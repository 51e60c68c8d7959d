"""Byte-pair encoding and decoding of whole texts.

Encoding first counts the corpus's words and compiles the most frequent ones, with their
ids, into a transducer that every task memory-maps. Only words that it lacks go through
the merges, once per batch. The ids equal those of the ``tokenizers`` library for the
whole text, whichever words the lexicon holds.
"""

from __future__ import annotations

import json
import os
import re
import tempfile
import uuid
from array import array
from collections import Counter
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, functions as F

from ..session import ship_package
from .frames import add_columns, slices, temporary_tables, texts, written
from .lexicon import Lexicon, compile_lexicon

# Words in the compiled lexicon, and the longest word it takes (UTF-8 bytes): with these
# it stays below some ten megabytes for any corpus. Other words take the merge path.
LEXICON_WORDS = 65_536
LEXICON_WORD_BYTES = 64

# Entries of a task's tables of words met lately; they are emptied when full.
RECENT_WORDS = 200_000

# A word is a run without white space, with one space before it; of longer white space the
# last space belongs to the next word. No merge crosses these borders.
_WORD = regex.compile(r" ?\S+|\s+(?!\S)|\s+")
_WIDE_SPACE = re.compile(r" \s| \Z")
# Merges don't leave these pieces of a word either.
_PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# Up to here (Latin, Greek, Cyrillic) Unicode versions agree on which characters are letters.
SETTLED = "\u052f"


def split_words(text: str) -> tuple[list[str], list[str]]:
    """The text as consecutive words. The second list holds those that follow a single
    space, without that space; it is empty if the text has wider white space."""
    if _WIDE_SPACE.search(text):
        return _WORD.findall(text), []
    head, *rest = text.split(" ")
    return [head], rest


class ByteBpe:
    """The merges of a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        vocab, merges = spec["model"]["vocab"], [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        split = spec["pre_tokenizer"] or {}
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError(f"{path} isn't a byte-level BPE file that takes texts as they are")
        byte_of = {letter: byte for byte, letter in enumerate(_byte_letters())}
        ranks = {bytes(byte_of[c] for c in token): i for token, i in vocab.items() if all(c in byte_of for c in token)}
        made = [vocab["".join(pair)] for pair in merges]
        if made != sorted(made) or made and made[0] < max(vocab[c] for c in byte_of):
            raise ValueError(f"the ids of {path} aren't in the order of its merges")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for text in self.special:
            ranks.pop(text.encode(), None)
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self._pieces = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merge = Encoding("file", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.token_bytes = np.full(1 + max([*ranks.values(), *self.special.values()]), b"", dtype=object)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in self.special.items())]:
            self.token_bytes[i] = token

    def segments(self, text: str) -> list[str]:
        """The text cut around the special tokens in it."""
        return self._cut.split(text) if any(t in text for t in self.special) else [text]

    def ids(self, word: str) -> list[int]:
        """Apply the merges to one word without special tokens."""
        if not word:
            return []
        settled = max(word) <= SETTLED
        if settled and word.lstrip(" ").isalpha() and word[:2] != "  ":
            return self._merge(word)
        if settled:
            pieces = _PIECE.findall(word)
        else:
            ends = sorted({end for _, (_, end) in self._pieces(word)})
            pieces = [word[a:b] for a, b in zip([0, *ends], ends)]
        return [i for piece in pieces for i in self._merge(piece)]


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteBpe:
    return ByteBpe(path)


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, other bytes for characters from U+0100 on."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(others)) for b in range(256)]


def ship_file(df: DataFrame, path: str, data: bytes | None = None) -> str:
    """Send a file to every executor, present and future, under a name of its own."""
    name = f"{uuid.uuid4().hex}-{os.path.basename(path)}"
    copy = os.path.join(tempfile.mkdtemp(prefix="bakeline-ship-"), name)
    if data is None:
        with open(path, "rb") as f:
            data = f.read()
    with open(copy, "wb") as f:
        f.write(data)
    df.sparkSession.sparkContext.addFile(copy)
    return name


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word of :func:`split_words` occurs in all texts: ``word``, ``n``.
    Counts are summed within tasks before they are shuffled."""
    ship_package(docs.sparkSession)

    def count(batches):
        first, rest = Counter(), Counter()

        def flush():
            words = [*first, *map("".join, zip(repeat(" "), rest))]
            counts = [*first.values(), *rest.values()]
            first.clear()
            rest.clear()
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(counts, pa.int64())], names=["word", "n"])

        for batch in batches:
            for part in slices(batch):
                for t in texts(part.column(0)):
                    whole, spaced = split_words(t)
                    first.update(whole)
                    rest.update(spaced)
                if len(first) + len(rest) > RECENT_WORDS:
                    yield flush()
        yield flush()

    return (docs.select(F.col(text).cast("string")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")))


def frequent_words(docs: DataFrame, text: str = "text", words: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of all texts: at most ``words``, each found at least twice.

    The words are counted by how frequent they are first, in steps of about a hundredth; only
    those that are frequent enough are sent to the driver.
    """
    with temporary_tables(docs.sparkSession):
        counts = word_counts(docs, text).filter((F.col("n") > 1) & F.octet_length("word").between(1, LEXICON_WORD_BYTES))
        counts = written(counts.select("word", F.floor(F.log2("n") * 64).cast("int").alias("step")), "words")
        least, total = None, 0
        for step in counts.groupBy("step").agg(F.count("*").alias("n")).orderBy(F.desc("step")).collect():
            total += step.n
            if total > words:
                break
            least = step.step
        return [] if least is None else [r.word for r in counts.filter(F.col("step") >= least).select("word").collect()]


def build_lexicon(docs: DataFrame, tokenizer: str, text: str = "text", words: int = LEXICON_WORDS) -> bytes:
    """Compile the most frequent words of all texts with their ids."""
    model = load_tokenizer(tokenizer)
    return compile_lexicon((word.encode(), model.ids(word)) for word in frequent_words(docs, text, words))


class _Recent(dict):
    """Ids of the words met lately, each found in the lexicon or else merged."""

    def __init__(self, model: ByteBpe, lexicon: Lexicon, before: str):
        self._model, self._lexicon, self._before = model, lexicon, before

    def __missing__(self, text: str) -> bytes:
        word = self._before + text
        ids = self._lexicon.get(word.encode())
        if ids is None:
            ids = array("I", self._model.ids(word)).tobytes()
        if len(self) >= RECENT_WORDS:
            self.clear()
        if len(text) <= LEXICON_WORD_BYTES:
            self[text] = ids
        return ids


def encode(docs: DataFrame, tokenizer: str, text: str = "text", lexicon: bytes | None = None) -> DataFrame:
    """Add ``token_ids`` (binary: little-endian unsigned 32-bit ids, as training shards
    store them) and ``n_tokens`` (long) to every row.

    ``tokenizer`` is the path of a byte-level BPE file on the machine that plans the job;
    ``lexicon`` comes from :func:`build_lexicon` and is made from ``docs`` by default. A
    null or empty text has no tokens. Special tokens written in a text get their own id.
    Rows with equal texts get equal ids. Existing columns with the two names are replaced.
    """
    lexicon = build_lexicon(docs, tokenizer, text) if lexicon is None else lexicon
    rules, compiled = ship_file(docs, tokenizer), ship_file(docs, "lexicon.bin", lexicon)

    def start():
        model, known = load_tokenizer(SparkFiles.get(rules)), Lexicon(SparkFiles.get(compiled))
        first, rest = _Recent(model, known, ""), _Recent(model, known, " ")

        def compute(column):
            ids = []
            for t in texts(column):
                found = []
                for segment in model.segments(t):
                    if segment in model.special:
                        found.append(array("I", [model.special[segment]]).tobytes())
                        continue
                    whole, spaced = split_words(segment)
                    found += map(first.__getitem__, whole)
                    found += map(rest.__getitem__, spaced)
                ids.append(b"".join(found))
            return ids, [len(i) // 4 for i in ids]

        return compute

    return add_columns(docs, text, "token_ids binary, n_tokens long", start)


def decode(encoded: DataFrame, tokenizer: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (string), the text that column ``ids`` stands for, special tokens
    included. Bytes that aren't valid UTF-8 become U+FFFD; null or no ids give ''."""
    rules = ship_file(encoded, tokenizer)

    def start():
        table = load_tokenizer(SparkFiles.get(rules)).token_bytes

        def compute(column):
            return [[b"".join(table[np.frombuffer(i or b"", dtype="<u4")]).decode("utf-8", "replace")
                     for i in column.to_pylist()]]

        return compute

    return add_columns(encoded, ids, "decoded string", start)
