"""Find passages that repeat the same words over and over, and leave one period of each.

A run is a longest stretch of words in which words one period apart are equal. Periods are
found with string synchronising sets. At each scale some positions are selected by hashes of
the words after them alone, so equal passages have their selected positions at equal places.
Selected positions close to each other with equal words after them propose their distance as
a period. Stretches with a much smaller period would select no position; those are found
first, at smaller scales and by comparing neighbours, and set aside.

Many texts are searched at once with numpy, as one long row of word hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from .frames import add_columns, raw_texts
from .shingles import mix, word_hashes

# A run has at least this many words, and as many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
# Periods up to here are found by comparing neighbours; the first scale finds the next ones.
SMALL_PERIODS, FIRST_SCALE = 7, 4
# Text bytes searched at a time (more if one text is longer).
BYTES_AT_ONCE = 1 << 20
_NONE = np.uint64(2**64 - 1)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of the passages that these equally long passages make together."""
    return mix(left * _FACTOR + right)


def _next_to_each_other(words: np.ndarray) -> Iterator[np.ndarray]:
    """Stretches of three small periods or more: rows of start, end and period."""
    for period in range(1, SMALL_PERIODS + 1):
        same = np.flatnonzero(words[period:] == words[:-period])
        if len(same):
            cuts = np.flatnonzero(np.diff(same) > 1)
            first, last = same[np.r_[0, cuts + 1]], same[np.r_[cuts, len(same) - 1]]
            long = last - first + 1 >= (LEAST_PERIODS - 1) * period
            yield np.stack([first[long], last[long] + 1 + period, np.full(long.sum(), period)], axis=1)


def _selected(passages: np.ndarray, scale: int, stretches: np.ndarray) -> np.ndarray:
    """The synchronising set at a scale, from the hashes of all passages of that length: the
    positions where the least hash among the next ones is the first or the last. Passages
    within ``stretches`` of at most a third of the scale's period don't count."""
    inside = stretches[(stretches[:, 2] * 3 <= scale) & (stretches[:, 1] - stretches[:, 0] >= scale)]
    inside = inside[inside[:, 0] < len(passages)]
    if len(inside):
        edges = np.zeros(len(passages) + 1, dtype=np.int64)
        np.add.at(edges, inside[:, 0], 1)
        np.add.at(edges, np.minimum(inside[:, 1] - scale + 1, len(passages)), -1)
        passages = np.where(np.cumsum(edges[:-1]) > 0, _NONE, passages)
    least, width = passages, 1
    while width < scale:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = np.minimum(least[:-1], least[1:])
    n = len(least)
    return np.flatnonzero(((least == passages[:n]) | (least == passages[scale:scale + n])) & (least != _NONE))


def _proposed(places: np.ndarray, context: np.ndarray, scale: int) -> np.ndarray:
    """Pairs of selected places with equal contexts, two to four scales apart: rows of the
    first place and the distance. Equal contexts are at least a third of a scale apart, so
    each place has few partners."""
    order = np.argsort(context, kind="stable")
    places, context, found, ahead = places[order], context[order], [], 1
    while ahead < len(places):
        apart = places[ahead:] - places[:-ahead]
        near = (context[ahead:] == context[:-ahead]) & (apart < 4 * scale)
        if not near.any():
            break
        near &= apart >= 2 * scale
        found.append(np.stack([places[:-ahead][near], apart[near]], axis=1))
        ahead += 1
    return np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)


def _extended(pairs: np.ndarray, scale: int, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
    """The longest stretches around the pairs' contexts: rows of start, end and period."""
    place, period = pairs[np.lexsort((pairs[:, 0], pairs[:, 1]))].T
    new = np.r_[True, (np.diff(period) != 0) | (np.diff(place) > 2 * scale)]
    start, period = place[new].copy(), period[new]
    end = place[np.r_[new[1:], True]] + 2 * scale
    for length, passages in reversed(levels):
        last = len(passages) - 1
        while True:
            more = end + period <= last
            more &= passages[np.minimum(end, last)] == passages[np.minimum(end + period, last)]
            if not more.any():
                break
            end[more] += length
        while True:
            more = (start >= length) & (start - length + period <= last)
            more &= passages[np.clip(start - length, 0, last)] == passages[np.clip(start - length + period, 0, last)]
            if not more.any():
                break
            start[more] -= length
    stretches = np.stack([start, end + period, period], axis=1)
    return stretches[end - start >= (LEAST_PERIODS - 1) * period]


def find_runs(texts: list[list[bytes]]) -> dict[int, np.ndarray]:
    """The runs of texts, each given as its words. Texts are named by their place in the list;
    those without runs are left out. A run is a row of its first word's number, its length and
    its smallest period; rows are in this order."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    # Longer texts come first, so that those which matter at a scale are the first part. Each
    # is followed by a value of its own, so no stretch leaves its text.
    order = np.argsort(-sizes, kind="stable")
    order = order[sizes[order] >= LEAST_WORDS]
    if not len(order):
        return {}
    sizes = sizes[order]
    starts = np.r_[0, np.cumsum(sizes + 1)]
    words = np.empty(starts[-1], dtype=np.uint64)
    ends = starts[1:] - 1
    is_word = np.ones(len(words), dtype=bool)
    is_word[ends] = False
    words[is_word] = word_hashes(b"\n".join(b" ".join(texts[i]) for i in order))
    words[ends] = mix(np.arange(len(ends), dtype=np.uint64) * _FACTOR + np.uint64(1))

    stretches = np.concatenate([np.empty((0, 3), dtype=np.int64), *_next_to_each_other(words)])
    passages, length, levels = words, 1, [(1, words)]
    while True:
        enough = int(np.searchsorted(-sizes, -LEAST_PERIODS * 2 * length, side="right"))
        passages = passages[:max(int(starts[enough]) - length + 1, 0)]
        if len(passages) <= 2 * length:
            break
        longer = _joined(passages[:-length], passages[length:])
        if length >= FIRST_SCALE:
            places = _selected(passages, length, stretches)
            pairs = _proposed(places, longer[places], length)
            if len(pairs):
                stretches = np.concatenate([stretches, _extended(pairs, length, levels)])
        passages, length = longer, 2 * length
        if length.bit_length() % 3 == 1:
            levels.append((length, passages))

    long = stretches[:, 1] - stretches[:, 0] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * stretches[:, 2])
    # Multiples of a period give the same stretch again; the smallest one counts.
    start, end, period = stretches[long].T
    by_place = np.lexsort((period, end, start))
    start, end, period = start[by_place], end[by_place], period[by_place]
    first = np.r_[True, (np.diff(start) != 0) | (np.diff(end) != 0)][:len(start)]
    start, end, period = start[first], end[first], period[first]
    owner = np.searchsorted(starts, start, side="right") - 1
    runs = np.stack([start - starts[owner], end - start, period], axis=1)
    return {int(order[o]): (r := runs[owner == o])[np.lexsort((r[:, 2], r[:, 0]))] for o in np.unique(owner)}


def without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without those that lie in a run after its first period."""
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]


def add_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add every text's periodic runs and the text without their repetitions.

    New columns: ``n_words`` (long); ``runs``, an array of structs ``start`` (number of the first
    word, from 0), ``length`` (words) and ``period`` (the smallest), by start, then period; and
    ``collapsed``, the words that remain, joined by single spaces. Words are separated by ASCII
    white space. A null or empty text has no runs and collapses to ''. Rows with equal texts
    get equal results. Existing columns with the new names are replaced.
    """
    def start():
        def compute(column):
            counts, found, left = [], [], []
            group, size = [], 0

            def flush():
                runs = find_runs(group)
                for i, words in enumerate(group):
                    own = runs.get(i)
                    counts.append(len(words))
                    found.append([] if own is None else [dict(zip(("start", "length", "period"), map(int, r))) for r in own])
                    left.append(b" ".join(words if own is None else without_repeats(words, own)))
                group.clear()

            for raw in raw_texts(column):
                if size + len(raw) > BYTES_AT_ONCE:
                    flush()
                    size = 0
                group.append(raw.split())
                size += len(raw)
            flush()
            return counts, found, left

        return compute

    return add_columns(docs, text, "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string", start)
