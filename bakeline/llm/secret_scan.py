"""Find secrets: known forms by pattern, others by how random their characters look.

Two Markov models, one of random strings and one of ordinary identifiers, give the chance
of each character after the one before it. A string whose log-likelihood ratio between
them is high enough counts as a secret.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, functions as F

from .frames import add_columns, texts

KINDS = ("assign", "access", "hex", "random")
_ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

# Strings that the models judge, and the log-likelihood ratio from which one is a secret:
# it outweighs odds of about e^12 to 1 that a string in a text is ordinary.
_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
LEAST_RATIO = 12.0

# Labelled strings of each kind from which the models are estimated.
SAMPLE_STRINGS = 20_000
LONGEST_SAMPLE = 200


def labelled_strings(docs: DataFrame, text: str = "text", size: int = SAMPLE_STRINGS) -> DataFrame:
    """Training strings: ``string``, ``random``. At most ``size`` of each kind.

    Random strings are Base64 digests of texts, several of each. Ordinary ones are long
    words, names and numbers in the texts themselves, of up to ``LONGEST_SAMPLE`` characters,
    except in values of known forms. Only as many texts are read as the sample needs.
    """
    texts_ = docs.select(F.coalesce(F.col(text).cast("string"), F.lit("")).alias("t"))
    salted = texts_.select("t", F.explode(F.sequence(F.lit(1), F.lit(50))).alias("salt"))
    digest = F.base64(F.unhex(F.sha2(F.concat(F.col("salt").cast("string"), F.col("t")), 256)))
    random = salted.select(F.rtrim(digest, F.lit("=")).alias("string"))
    known = r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.=-]+|AKIA[A-Z0-9]+|[0-9a-f]{16,}"
    words = texts_.select(F.explode(F.expr("regexp_extract_all(t, '[A-Za-z0-9+/_=-]{8,}', 0)")).alias("string"))
    words = words.filter(~F.col("string").rlike(known) & (F.length("string") <= LONGEST_SAMPLE))
    rows = [(r.string, is_random) for strings, is_random in ((random, True), (words, False)) for r in strings.take(size)]
    return docs.sparkSession.createDataFrame(rows, "string string, random boolean")


def train(samples: DataFrame) -> np.ndarray:
    """Log-likelihood ratios, random against ordinary, of each ASCII character (column)
    after each other (row; 0 begins a string), from rows ``string``, ``random``."""
    pair = F.expr("transform(sequence(0, length(string) - 1), i -> struct("
                  "if(i = 0, 0, ascii(substring(string, i, 1))) AS a, ascii(substring(string, i + 1, 1)) AS b))")
    rows = (samples.filter(F.length("string") > 0).select("random", F.explode(pair).alias("pair"))
            .groupBy("random", "pair").count().collect())
    counts = np.full((2, 128, 128), 0.1)
    for r in rows:
        if r.pair.a < 128 and r.pair.b < 128:
            counts[int(r.random), r.pair.a, r.pair.b] += r["count"]
    used = [ord(c) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"]
    chance = counts / counts[:, :, used].sum(axis=2, keepdims=True)
    return np.log(chance[1]) - np.log(chance[0])


def log_ratio(ratios: np.ndarray, string: str) -> float:
    """How much likelier an ASCII string is random than ordinary, as a logarithm."""
    codes = np.frombuffer(b"\0" + string.encode("ascii"), np.uint8)
    return float(ratios[codes[:-1], codes[1:]].sum())


def scan_secrets(docs: DataFrame, ratios: np.ndarray, text: str = "text") -> DataFrame:
    """Add ``secrets`` to every row: an array of structs (``kind``, ``start``, ``end``) by
    start, then kind as in ``KINDS``; code points of the whole text, end exclusive.

    ``ratios`` comes from :func:`train`. Kinds: ``assign`` is a named value of 12 or more
    characters, ``access`` an access key id, ``hex`` 16 or more hexadecimal digits, and
    ``random`` any other string that the models take for random; it never overlaps one of
    the other kinds. A null or empty text has none. An existing column is replaced.
    """

    def start():
        def one(t: str) -> list[dict]:
            found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(t) if m.end(1) - m.start(1) >= 12]
            found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(t)]
            found += [(m.start(), 2, m.end()) for m in _HEX.finditer(t)]
            covered = sorted((a, b) for a, _, b in found)
            at = 0
            for m in _STRING.finditer(t):
                while at < len(covered) and covered[at][1] <= m.start():
                    at += 1
                if any(a < m.end() and b > m.start() for a, b in covered[at:at + 3]):
                    continue
                if log_ratio(ratios, m.group()) >= LEAST_RATIO:
                    found.append((m.start(), 3, m.end()))
            return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(found)]

        return lambda column: [[one(t) for t in texts(column)]]

    return add_columns(docs, text, "secrets array<struct<kind: string, start: long, end: long>>", start)
