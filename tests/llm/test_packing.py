"""Packing documents into sequences, on small rows made up for the tests."""

import math
import os
import random
from itertools import groupby

import numpy as np
import pytest
from tokenizers import Tokenizer

from bakeline.llm import bpe, packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_places(rows, capacity):
    for _, held in groupby(sorted(rows), key=lambda r: r[0]):
        at = 0
        for _, offset, length in held:
            assert offset == at
            at += length
        assert at <= capacity


def test_ids_equal_the_library_on_odd_characters():
    rng, library = random.Random(3), Tokenizer.from_file(PATH)
    encode = packing.text_encoder(bpe.load_tokenizer(PATH))
    letters = "ab  \n\t\r\x0b\x1c\x1f\x85\xa0'stéßЖ٣²½½1234.,!?- 　日本😀​" 
    for _ in range(4000):
        text = "".join(rng.choices(letters, k=rng.randint(0, 25))) + rng.choice(["", "<|endoftext|>", "'ll ", "   "])
        assert encode(text).tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("seed", range(8))
def test_search_reaches_the_fewest_sequences_where_they_are_known(seed):
    rng = random.Random(seed)
    lengths = []
    for _ in range(300):  # full sequences cut at random places, so 300 are enough
        cuts = sorted(rng.sample(range(1, 100), rng.randint(1, 4)))
        lengths += np.diff([0, *cuts, 100]).tolist()
    packed = packing.pack_lengths(lengths, 100)
    assert sorted(p for b in packed for p in b) == list(range(len(lengths)))
    assert max(sum(lengths[p] for p in b) for b in packed) <= 100
    assert 300 <= len(packed) <= 302 and len(packed) <= len(packing.best_fit(lengths, 100))


def test_exchanges_empty_a_sequence_that_best_fit_leaves():
    for lengths in ([11, 10, 8, 7, 7, 5, 4, 3, 3, 2], [10, 9, 7, 5, 3, 2, 2, 2]):
        fewest = sum(lengths) // 20
        assert len(packing.best_fit(lengths, 20)) == fewest + 1 and len(packing.pack_lengths(lengths, 20)) == fewest
    assert len(packing.pack_lengths([60] * 50, 100)) == 50


def test_documents_come_back_from_their_sequences(spark):
    rng, library = random.Random(1), Tokenizer.from_file(PATH)
    rows = [(i, " ".join(rng.choices(["tea", "bread", "it's", "12x"], k=rng.randint(0, 60))), "old") for i in range(300)]
    rows += [(500, None, "old"), (501, "", "old"), (502, "long " * 20_000, "old"), (None, "lost", "old"), (7, rows[7][1], "old")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, OFFSET string")
    pieces = packing.token_pieces(docs, PATH, capacity=64)
    packed = packing.pack(pieces, 64, group_pieces=100).cache()
    found = packed.collect()
    check_places([(r.sequence_id, r.offset, r.length) for r in found], 64)
    whole = {r.sequence_id: np.frombuffer(r.token_ids, "<u4") for r in packing.sequences(packed).collect()}
    total = sum(map(len, whole.values()))
    assert len(whole) <= math.ceil(total / 64) + 2
    by_doc = {}
    for r in sorted(found, key=lambda r: r.start):
        assert r.length == 64 or r.piece == 0
        if r.doc_id != 7:
            by_doc.setdefault(r.doc_id, []).extend(whole[r.sequence_id][r.offset:r.offset + r.length].tolist())
    assert len([r for r in found if r.doc_id == 7]) == 2
    for doc_id, text, _ in rows:
        if doc_id != 7:
            assert by_doc[doc_id] == library.encode(text or "", add_special_tokens=False).ids + [0]
    assert packing.pack(pieces.limit(0)).count() == 0
