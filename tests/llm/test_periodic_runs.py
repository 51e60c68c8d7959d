"""Periodic runs against a search that tries every period at every place, on made-up words."""

import random

import pytest

from bakeline.llm import periodic_runs


def plain_runs(words):
    """Every longest stretch with an equal word one period later, smallest periods first."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - at >= max(24, 3 * period):
                found.setdefault((at, end + period), period)
            at = max(end, at) + 1
    return sorted((a, b - a, p) for (a, b), p in found.items())


def made_up(rng):
    """Random words from few or many, with stretches that repeat, some within others."""
    letters = [b"%d" % i for i in range(rng.choice([1, 2, 3, 30]))]
    words = []
    for _ in range(rng.randint(1, 5)):
        words += rng.choices(letters, k=rng.randint(0, 60))
        unit = rng.choices(letters, k=rng.randint(1, 45))
        if rng.random() < 0.4:
            unit = unit[:rng.randint(1, 6)] * rng.randint(3, 12) + unit
        words += (unit * 9)[:int(len(unit) * rng.uniform(1, 7))]
    return words


@pytest.mark.parametrize("seed", range(12))
def test_runs_equal_every_period_tried_at_every_place(seed):
    rng = random.Random(seed)
    texts = [made_up(rng) for _ in range(60)]
    got = periodic_runs.find_runs(texts)
    for i, words in enumerate(texts):
        assert [tuple(r) for r in got.get(i, [])] == plain_runs(words), words


def test_a_very_long_text_and_odd_rows(spark):
    unit = " ".join(f"w{i}" for i in range(5000))
    rows = [(1, None, "x"), (2, "", "x"), (3, "\n a b  c\n", "x"), (4, "go " * 30 + "on", "x"), (4, "go " * 30 + "on", "x"),
            (5, f"start {unit} {unit}\n{unit} w0 end", "x"), (6, "short short short", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, RUNS string")
    got = {r.doc_id: (r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs.add_runs(docs).collect()}
    assert got == {1: (0, [], ""), 2: (0, [], ""), 3: (2, [], "a b c"), 4: (31, [(0, 30, 1)], "go on"),
                   5: (15003, [(1, 15001, 5000)], f"start {unit} end"), 6: (3, [], "short short short")}
    assert periodic_runs.add_runs(docs.limit(0)).count() == 0
