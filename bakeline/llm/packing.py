"""Cut documents into pieces of tokens and pack the pieces into few sequences of equal length.

Pieces are dealt to groups of bounded size, each packed in one task: first each piece, the
longest first, goes where the least space is left over; then a local search exchanges pieces
between sequences, always towards fuller ones, until sequences run empty. Sequences that stay
open are taken apart and packed again, from all groups together.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..session import ship_package
from .bpe import SETTLED, ByteBpe, load_tokenizer, ship_file, split_words
from .frames import add_columns, texts, without, written

CAPACITY = 2048
# Pieces packed in one task, and the share of a sequence below which it is packed again with
# those of other groups.
GROUP_PIECES, OPEN_SHARE = 50_000, 0.98
# How a byte-level BPE file splits texts before merging.
_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def text_encoder(model: ByteBpe) -> Callable[[str], np.ndarray]:
    """A function from a text to its ids, the same as the ``tokenizers`` library's."""
    from tiktoken import Encoding

    special = set(model.special.values())
    ranks = {token: i for i, token in enumerate(model.token_bytes) if token and i not in special}
    whole = Encoding("file", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens=model.special)

    def encode(text: str) -> np.ndarray:
        if text.isascii() or max(text) <= SETTLED:
            return whole.encode_to_numpy(text, allowed_special="all")
        ids: list[int] = []
        for segment in model.segments(text):
            if segment in model.special:
                ids.append(model.special[segment])
                continue
            first, spaced = split_words(segment)
            for word in [*first, *(" " + w for w in spaced)]:
                ids += model.ids(word)
        return np.array(ids, dtype=np.uint32)

    return encode


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = CAPACITY, end: int = 0) -> DataFrame:
    """Each document's tokens and the id ``end``, cut where they exceed ``capacity``.

    One row for each piece, with the document's columns but for ``text`` and with ``piece`` (int,
    from 0), ``start`` (long: tokens of the document before it), ``length`` (long) and
    ``token_ids`` (binary, little-endian unsigned 32-bit). Only the first piece of a document
    may be shorter than the others. A null or empty text has the id ``end`` alone.
    """
    rules = ship_file(docs, tokenizer)

    def start():
        encode = text_encoder(load_tokenizer(SparkFiles.get(rules)))

        def compute(column):
            made = []
            for t in texts(column):
                ids = np.append(encode(t), end).astype("<u4")
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                made.append([{"start": a, "length": b - a, "token_ids": ids[a:b].tobytes()} for a, b in zip(cuts, cuts[1:])])
            return [made]

        return compute

    cut = add_columns(docs, text, "made array<struct<start: long, length: long, token_ids: binary>>", start)
    kept = [F.col(f"`{c}`") for c in without(docs, [text, "piece", "start", "length", "token_ids", "made"]).columns]
    return cut.select(*kept, F.posexplode("made").alias("piece", "of")).select(*kept, "piece", "of.*")


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Put each piece, the longest first, into the fullest sequence that has room for it."""
    bins: list[list[int]] = []
    with_space: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces = 0  # bit f is set if some sequence has space f
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        size = lengths[piece]
        fitting = spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            at = with_space[space].pop()
            if not with_space[space]:
                spaces ^= 1 << space
        else:
            space, at = capacity, len(bins)
            bins.append([])
        bins[at].append(piece)
        with_space[space - size].append(at)
        spaces |= 1 << (space - size)
    return bins


class _Search:
    """Exchanges between sequences that aren't full. Each makes a fuller sequence fuller and
    the source emptier, so the sum of squared fills only grows."""

    def __init__(self, bins: list[list[int]], lengths: list[int], capacity: int):
        self.lengths, self.capacity = np.array(lengths, dtype=np.int64), capacity
        self.bins = bins
        self.fill = np.array([sum(lengths[p] for p in b) for b in bins], dtype=np.int64)
        open_bins = np.flatnonzero(self.fill < capacity)
        self.pieces = np.array([p for b in open_bins for p in bins[b]], dtype=np.int64)
        self.home = np.repeat(open_bins, [len(bins[b]) for b in open_bins])
        self.sizes = self.lengths[self.pieces]
        self.place = {int(p): i for i, p in enumerate(self.pieces)}
        self.exchanges = 0

    def shift(self, piece: int, source: int, target: int) -> None:
        self.bins[source].remove(piece)
        self.bins[target].append(piece)
        self.fill[source] -= self.lengths[piece]
        self.fill[target] += self.lengths[piece]
        self.home[self.place[piece]] = target
        self.exchanges += 1

    def exchange(self, source: int, given: list[int]) -> bool:
        """Give pieces of ``source`` to a fuller sequence, for one smaller piece or none."""
        size = int(self.lengths[given].sum())
        room = self.capacity - self.fill[self.home]
        fuller = (self.home != source) & (self.fill[self.home] >= self.fill[source])
        if len(given) == 1:
            fits = np.flatnonzero(fuller & (room >= size))
            if len(fits):
                self.shift(given[0], source, int(self.home[fits[np.argmin(room[fits])]]))
                return True
        fits = np.flatnonzero(fuller & (self.sizes < size) & (self.sizes + room >= size))
        if not len(fits):
            return False
        # The sequence that is left with the least space; among those the smallest piece back.
        best = fits[np.lexsort((self.sizes[fits], self.sizes[fits] + room[fits]))[0]]
        target, back = int(self.home[best]), int(self.pieces[best])
        self.shift(back, target, source)
        for piece in given:
            self.shift(piece, source, target)
        return True

    def drain(self, source: int) -> bool:
        """Exchange pieces of one sequence until it is empty or none can be exchanged."""
        while self.bins[source]:
            held = {int(self.lengths[p]): p for p in self.bins[source]}
            if any(self.exchange(source, [held[size]]) for size in sorted(held, reverse=True)):
                continue
            pairs = {}
            for i, p in enumerate(self.bins[source]):
                for q in self.bins[source][:i]:
                    pairs.setdefault(int(self.lengths[p] + self.lengths[q]), [p, q])
            if not any(self.exchange(source, pairs[size]) for size in sorted(pairs, reverse=True) if size <= self.capacity):
                return False
        return True


def pack_lengths(lengths: list[int], capacity: int = CAPACITY) -> list[list[int]]:
    """Pack pieces into sequences: lists of the pieces' numbers. The search ends when there
    are as few sequences as the total length allows, or a round over all of them empties none."""
    bins = best_fit(lengths, capacity)
    fewest = math.ceil(sum(lengths) / capacity)
    search = _Search(bins, lengths, capacity) if len(bins) > fewest else None
    left = len(bins)
    while search and left > fewest:
        before = search.exchanges
        for source in np.argsort(search.fill, kind="stable"):
            if bins[source] and search.fill[source] < capacity and left > fewest:
                left -= search.drain(int(source))
        if search.exchanges == before:
            break
    return [b for b in bins if b]


def _group_packer(length: str, capacity: int, turn: int) -> Callable:
    """The function that packs one group of rows and adds the three columns of their places."""
    def pack_group(key, table):
        lengths = table[length].to_pylist()
        if lengths and not 1 <= min(lengths) <= max(lengths) <= capacity:
            raise ValueError(f"lengths must be from 1 to {capacity}")
        sequence, offset, fill = np.zeros((3, len(lengths)), dtype=np.int64)
        first = turn << 56 | key[0].as_py() << 24
        for number, held in enumerate(pack_lengths(lengths, capacity)):
            ends = np.cumsum([lengths[p] for p in held])
            sequence[held], offset[held], fill[held] = first + number, ends - [lengths[p] for p in held], ends[-1]
        table = table.drop_columns(["dealt"])
        for name, values in (("sequence_id", sequence), ("offset", offset), ("fill", fill)):
            table = table.append_column(name, pa.array(values))
        return table

    return pack_group


def pack(pieces: DataFrame, capacity: int = CAPACITY, length: str = "length", group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Give every piece a place in a sequence of at most ``capacity`` tokens.

    Adds ``sequence_id`` (long, any number) and ``offset`` (long, the piece's first place; pieces
    of a sequence follow each other from 0 without gaps). All rows and other columns stay, so
    leave out token ids that aren't needed here. Lengths must be from 1 to ``capacity``.
    Repeated rows are pieces of their own. Existing columns with the two names are replaced.
    """
    ship_package(pieces.sparkSession)
    pieces = without(pieces, ["sequence_id", "offset", "fill", "dealt"])
    schema = StructType([*pieces.schema.fields, *(StructField(n, LongType()) for n in ("sequence_id", "offset", "fill"))])
    rest, done, turn = written(pieces, "pieces"), [], 0
    n = rest.count()
    while True:
        groups = max(1, math.ceil(n / group_pieces))
        dealt = rest.withColumn("dealt", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
        packed = written(dealt.groupBy("dealt").applyInArrow(_group_packer(length, capacity, turn), schema), "packed")
        again = packed.filter(F.col("fill") < OPEN_SHARE * capacity)
        left = again.count() if groups > 1 else 0
        if not left or left > n / 2:
            done.append(packed)
            break
        done.append(packed.filter(F.col("fill") >= OPEN_SHARE * capacity))
        rest, n, turn = again.select(*[F.col(f"`{c}`") for c in pieces.columns]), left, turn + 1
    return reduce(DataFrame.unionByName, done).drop("fill")


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of whole sequences: ``sequence_id`` and ``token_ids`` (binary)."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "token_ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["token_ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("token_ids"))
