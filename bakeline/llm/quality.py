"""Quality rules that vote, weighed by how reliable they turn out to be.

Each rule looks at counts of a document and votes good, bad or abstains. No document is
labelled: expectation-maximisation over how often each pattern of votes occurs estimates
how each rule votes on good and on bad documents, and from that the probability that a
document with given votes is good.
"""

from __future__ import annotations

from functools import reduce
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from .frames import add_columns, raw_texts, without

SPACES = b" \t\n\x0b\x0c\r"
SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(ord("A"), ord("Z") + 1))
LETTERS = UPPER + UPPER.lower()
MARKS = bytes(b for b in range(0x21, 0x7F) if b not in LETTERS and not 0x30 <= b <= 0x39)
CONTINUATION = bytes(range(0x80, 0xC0))  # bytes of UTF-8 that don't begin a character

COUNTS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "n_lines long, n_letters long, n_upper long, n_marks long, n_short long, n_stops long")


def _ratio(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """The rules: 1 votes good, -1 votes bad, 0 abstains. What is merely unremarkable gets no
    vote from most of them, so that it can't outvote what is plainly wrong."""
    never = F.lit(False)
    letters = 1 - _ratio("n_marks", "word_chars")
    short, ends = _ratio("n_short", "n_words"), _ratio("n_stops", "n_words")
    return {
        "symbols": _vote(never, _ratio("n_symbols", "n_words") > 0.15),
        "repeated phrases": _vote(never, _ratio("n_repeat_words", "n_words") > 0.3),
        "repeated lines": _vote(never, _ratio("n_dup_lines", "n_lines") > 0.3),
        "capitals": _vote(never, _ratio("n_upper", "n_letters") > 0.4),
        "letters": _vote(letters > 0.93, letters < 0.85),
        "short words": _vote(short > 0.12, short < 0.05),
        "sentence ends": _vote(ends.between(0.01, 0.3), (ends > 0.5) | (ends < 0.002)),
    }


def count_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules look at (``COUNTS``) to every row.

    Words are separated by ASCII white space. ``n_repeat_words`` counts the words in
    three-word windows that occur twice or more in the text, ``n_dup_lines`` the lines
    with a word that equal an earlier line. A null text has the counts of an empty one.
    """

    def start():
        def one(raw: bytes) -> tuple:
            words = raw.split()
            count = len(words)
            letters = len(raw) - len(raw.translate(None, LETTERS))
            lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
            windows = list(zip(words, words[1:], words[2:]))
            repeated = 0
            if len({*windows}) < len(windows):
                seen, twice = set(), set()
                for w in windows:
                    (twice if w in seen else seen).add(w)
                inside = bytearray(count)
                for i, w in enumerate(windows):
                    if w in twice:
                        inside[i:i + 3] = b"\x01\x01\x01"
                repeated = sum(inside)
            return (count, len(raw.translate(None, SPACES + CONTINUATION)),
                    len(raw) - len(raw.translate(None, SYMBOLS)), len(lines) - len({*lines}), repeated,
                    len(lines), letters, len(raw) - len(raw.translate(None, UPPER)),
                    len(raw) - len(raw.translate(None, MARKS)), sum(len(w) < 4 and w.isalpha() for w in words),
                    sum(raw.count(mark + after) for mark in (b".", b"!", b"?") for after in (b" ", b"\n")) + raw.endswith((b".", b"!", b"?")))

        return lambda column: list(zip(*map(one, raw_texts(column)))) or [[]] * 11

    return add_columns(docs, text, COUNTS, start)


def estimate(votes: np.ndarray, n: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, float]:
    """Expectation-maximisation over distinct vote patterns and their counts.

    Returns ``P(vote | class)`` with axes (class bad/good, rule, vote -1/0/1) and the share
    of good documents. The majority of votes is the first guess, which names the classes.
    """
    is_vote = np.stack([votes == v for v in (-1, 0, 1)], axis=2).astype(float)
    good = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    for _ in range(rounds):
        weight = np.stack([(1 - good) * n, good * n])
        chance = np.einsum("cp,prv->crv", weight, is_vote) + 0.5
        chance /= chance.sum(axis=2, keepdims=True)
        share = (weight[1].sum() + 1) / (n.sum() + 2)
        log = np.einsum("prv,crv->cp", is_vote, np.log(chance)) + np.log([[1 - share], [share]])
        new = 1 / (1 + np.exp(np.clip(log[0] - log[1], -700, 700)))
        done, good = np.abs(new - good).max(initial=0) < 1e-9, new
        if done:
            break
    return chance, share


def score_quality(counted: DataFrame) -> DataFrame:
    """Add ``quality`` (double), the estimated probability that a document is good.

    ``counted`` comes from :func:`count_features` and is read twice, first for how often
    each vote pattern occurs among all documents: at most 3 to the power of the number of
    rules, which is all that reaches the driver.
    """
    votes = list(rules().values())
    key = reduce(lambda a, b: a * 3 + b, [v + 1 for v in votes])
    found = counted.groupBy(key.alias("votes")).count().collect()
    patterns = np.array(list(product((-1, 0, 1), repeat=len(votes))))
    chosen = np.array([r.votes for r in found], dtype=int)
    n = np.array([r["count"] for r in found], dtype=float)
    chance, share = estimate(patterns[chosen], n) if found else (np.full((2, len(votes), 3), 1 / 3), 0.5)
    odds = np.log(chance[1] / chance[0])
    quality = F.lit(float(np.log(share / (1 - share))))
    for rule, vote in enumerate(votes):
        bad, none, good = map(float, odds[rule])
        quality = quality + F.when(vote == -1, bad).when(vote == 1, good).otherwise(none)
    return without(counted, ["quality"]).withColumn("quality", 1 / (1 + F.exp(-quality)))


def base_failed() -> Column:
    """True for documents that are too short to judge, or repeat themselves over half."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents worth keeping, with their own columns only: those that pass
    :func:`base_failed` and are more likely good than bad. Rows with equal texts stay or go
    together; a null text goes. A column of ``docs`` named like a count is kept as it is."""
    held = docs.select(F.struct("*").alias("row"), F.col(text).cast("string").alias("text"))
    judged = score_quality(count_features(held))
    return judged.filter(~base_failed() & (F.col("quality") >= 0.5)).select("row.*")
