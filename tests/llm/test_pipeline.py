"""Every stage of the corpus pipeline on documents made up for the test."""

import os
import random

import corpus_pipeline
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from bakeline.llm import frames


def test_each_stage_takes_effect_on_what_the_one_before_kept(spark):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(600)]

    def prose():
        return "\n".join(" ".join(rng.choices(words, k=12)) + "." for _ in range(9))

    notice = " ".join(words[:15])
    texts = [prose() for _ in range(40)]
    near = texts[0].replace(texts[0].split()[50], "changed", 1)
    rows = [(i, t + "\n" + notice, "en", "web" if i % 4 else "books", len(t)) for i, t in enumerate(texts)]
    rows += [(100, near, "en", "web", len(near)), (101, "too short", "en", "web", 9), (102, None, None, None, None), (103, "### $$$ " * 90, "en", "web", 720)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept, before = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        after = frames.written(stage(spark, before, ""), "stage")
        assert name == "token encoding" or after.columns == docs.columns
        kept[name], before = after.collect(), after
    good = {r.doc_id for r in kept["quality rules"]}
    assert good == {*range(40), 100}
    # The notice stays where it stands first; the near copy's repeated lines go with it.
    assert [r.doc_id for r in kept["line dedup"] if notice in r.text] == [0]
    assert {r.doc_id for r in kept["line dedup"]} >= set(range(40))
    assert {r.doc_id for r in kept["near-duplicate join"]} == {r.doc_id for r in kept["line dedup"]} - {100}
    mixed = [r.doc_id for r in kept["source mix"]]
    assert len(mixed) > len(set(mixed)) and set(mixed) < good
    texts, library = {r.doc_id: r.text for r in kept["source mix"]}, Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert sorted(r.doc_id for r in kept["token encoding"]) == sorted(mixed)
    for r in kept["token encoding"]:
        assert r.n_tokens == len(library.encode(texts[r.doc_id], add_special_tokens=False).ids)


def test_temporary_tables_are_deleted_but_for_those_that_outlive_them(spark):
    rows = spark.range(3)
    with frames.temporary_tables(spark):
        with frames.temporary_tables(spark):
            gone, stays = frames.written(rows, "gone"), frames.written(rows, "stays", outlives=True)
        assert stays.count() == 3
        folders = [t.inputFiles()[0].removeprefix("file://") for t in (gone, stays)]
        assert [os.path.exists(f) for f in folders] == [False, True]
        kept = frames.written(rows, "kept", outlives=True)
    assert not os.path.exists(folders[1]) and kept.count() == 3


def test_written_tables_are_compressed_with_zstd(spark):
    table = frames.written(spark.range(10), "numbers")
    parts = [pq.ParquetFile(f.removeprefix("file://")).metadata for f in table.inputFiles()]
    assert {part.row_group(0).column(0).compression for part in parts if part.num_rows} == {"ZSTD"}
