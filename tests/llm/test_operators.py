"""The text operators on small rows made up for the tests, among them nulls, empty and
repeated texts, and columns named like the operators' own. Credentials are invented."""

import os
import random
from array import array
from itertools import combinations

import pytest

from bakeline.llm import (bpe, components, fingerprints, license_scan, near_duplicates, preferences,
                          quality, secret_scan, source_mix, token_counts)

RNG = random.Random(5)
WORDS = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randint(2, 8))) for _ in range(400)]


def prose(n):
    return " ".join(RNG.choices(WORDS, k=n)) + "."


def changed(text, *at):
    words = text.split()
    for i in at:
        words[i] = "other"
    return " ".join(words)


ODD = [None, "", " ", "\n\n", "a", "a  b \n ", "é 日本 😀", "<|endoftext|> x<|endoftext|>", "it's 12x  ", "\x85  x"]


@pytest.fixture()
def odd(spark):
    return spark.createDataFrame([(i if i != 4 else None, t, "old") for i, t in enumerate([*ODD, prose(60), prose(60)])],
                                 "doc_id long, text string, N_TOKENS string")


def test_encoding_equals_the_library_and_decodes_to_the_text(spark, odd):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    for rows in (odd, odd.limit(0)):
        for r in bpe.decode(bpe.encode(rows, path), path).collect():
            ids = library.encode(r.text or "", add_special_tokens=False).ids
            assert array("I", bytes(r.token_ids)).tolist() == ids and r.n_tokens == len(ids)
            assert r.decoded == (r.text or "")


def test_token_counts_equal_the_library(odd):
    from tokenizers import Tokenizer, models, pre_tokenizers
    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram(vocabulary, 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace()
    for r in token_counts.count_tokens(odd, vocabulary).collect():
        assert r.n_tokens == len(library.encode(r.text or "", add_special_tokens=False).ids)


def test_quality_rules_tell_noise_from_prose(spark, odd):
    rows = [(i, ". ".join(prose(12) for _ in range(8))) for i in range(40)]
    rows += [(100 + i, " ".join(w.upper() + "!!###" for w in prose(90).split())) for i in range(10)]
    docs = spark.createDataFrame(rows + [(200, None), (201, "")], "doc_id long, text string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(range(40))
    counts = quality.count_features(spark.createDataFrame([("a b c x a b c\nq\nq\n",)], "text string")).first()
    assert (counts.n_words, counts.word_chars, counts.n_repeat_words, counts.n_dup_lines) == (9, 9, 6, 1)
    assert quality.keep_good(odd.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(spark, odd):
    base = prose(120)
    texts = [base, base, changed(base, 5), changed(base, 5, 60), changed(base, 110), changed(base, *range(0, 120, 9)), prose(120), "one two", "one two", *ODD[:4]]
    grams = []
    for t in texts:
        w = (t or "").split()
        grams.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    links, group = [0] * len(texts), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
            links[a], links[b] = links[a] + 1, links[b] + 1
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (group[i], links[i]) for i in range(len(texts))}
    assert near_duplicates.near_duplicates(odd).count() == odd.count()
    bands, rows = near_duplicates.choose_bands(0.8, 0.99)
    assert 1 - (1 - 0.8 ** rows) ** bands >= 0.99


def test_secrets_of_known_forms_and_random_strings(spark):
    texts = [prose(80) + " some_long_identifier_name another-ordinary-file-name" for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ratios = secret_scan.train(secret_scan.labelled_strings(docs))
    held_out = ["".join(RNG.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=32)) for _ in range(100)]
    assert sum(secret_scan.log_ratio(ratios, s) >= secret_scan.LEAST_RATIO for s in held_out) >= 95
    text = f"x Password: 'abcdefghijkl' AKIA{'A' * 14} {'0f' * 8} {held_out[0]} token=short another-ordinary-file-name"
    rows = spark.createDataFrame([(text,), (None,), ("",)], "text string")
    found = [[(s.kind, text[s.start:s.end]) for s in r.secrets] for r in secret_scan.scan_secrets(rows, ratios).collect()]
    assert found == [[("assign", "Password: 'abcdefghijkl"), ("access", "AKIA" + "A" * 14), ("hex", "0f" * 8), ("random", held_out[0])], [], []]


def test_licences_by_phrase_and_by_template(spark, odd):
    quoted = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
    texts = ["A b. Released under the MIT License.", "apache license, version 2.0 and CC BY-NC", quoted, "mit license", None]
    got = license_scan.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert [r.labels for r in got] == [["mit"], ["apache-2", "cc-by-nc"], ["bsd"], [], []]
    assert [[p.word for p in r.named] for r in got] == [[3], [0, 6], [], [], []] and 0.5 <= got[2].score <= 1
    assert license_scan.scan_licenses(odd).filter("size(labels) > 0").isEmpty()


def test_every_licence_of_a_notices_file_is_found(spark):
    notices = {t.label: t.text for t in license_scan.TEMPLATES if t.label in ("mit", "apache-2", "bsd", "isc", "gpl-3", "mpl-2")}
    texts = ["\n\n".join(notices.values()), *(prose(30) for _ in range(50))]
    found = license_scan.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).first()
    assert found.labels == sorted(notices) and found.score == 1


def test_licences_are_found_with_words_added_or_missing(spark):
    texts, expected = [], []
    for template in license_scan.TEMPLATES:
        words = template.text.split()
        if len(words) < 25:
            continue
        for kind in range(6):  # made-up changes, up to 4 words each
            copy, n = words.copy(), RNG.randint(1, 4)
            for at in RNG.sample(range(len(words) // 2 if kind % 2 else len(words) - n), n):
                copy[at:at + 1] = ["really", copy[at]] if kind < 3 else []
            texts.append(" ".join([prose(40), *copy, prose(40)]))
            expected.append(template)
    rows = license_scan.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for text, template, row in zip(texts, expected, rows, strict=True):
        words = b" ".join(license_scan.words_of(text.encode()))
        phrases = [*template.phrases, *(p for p, label in license_scan.NAMING_PHRASES if label == template.label)]
        whole = any(b" ".join(license_scan.words_of(p.encode())) in words for p in phrases)
        assert row.labels == ([template.label] if whole else []), text
    assert sum(bool(r.labels) for r in rows) > len(rows) / 2


def test_naming_phrases_equal_brute_force(spark):
    words = "under the mit license apache version 2 cc by nc x".split()
    texts = [" ".join(RNG.choices(words, k=RNG.randint(0, 12)) + phrase.split() * (i % 3) + RNG.choices(words, k=3))
             for i in range(100) for phrase, _ in license_scan.NAMING_PHRASES]
    texts += [None, "", "\n", "cc by nc " * 20_000, "license " * 50_000]
    rows = license_scan.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for text, row in zip(texts, rows, strict=True):
        found, at = (text or "").split(), []
        for phrase, label in license_scan.NAMING_PHRASES:
            part = phrase.split()
            at += [(i, label) for i in range(len(found)) if found[i:i + len(part)] == part]
        assert [(p.word, p.label) for p in row.named] == sorted(at) and row.n_words == len(found)
    empty = spark.createDataFrame([], "text string, score string")
    assert license_scan.scan_licenses(empty).collect() == []


def test_fingerprints_and_search_equal_brute_force(spark, odd):
    base = prose(300)
    texts = [base, base, *[changed(base, i) for i in range(0, 60, 3)], *[prose(50) for _ in range(20)], None, ""]
    docs = fingerprints.add_fingerprint(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).cache()
    bits = {r.doc_id: int(r.fingerprint, 16) for r in docs.collect()}
    assert bits[0] == bits[1] and bits[len(texts) - 1] == bits[len(texts) - 2] == 0
    for radius, found in ((6, fingerprints.count_within(docs, docs, 6)), (20, fingerprints.count_within(docs, docs))):
        expected = {f"{a:032x}": sum((a ^ b).bit_count() <= radius for b in bits.values()) for a in bits.values()}
        assert {r.fingerprint: r.n_near for r in found.collect()} == expected


def test_search_finds_near_copies(spark):
    base = prose(300)
    copies = [changed(base, *RNG.sample(range(300), 6)) for _ in range(40)]
    docs = fingerprints.add_fingerprint(spark.createDataFrame([(t,) for t in [base, *copies]], "text string")).cache()
    own = docs.filter(docs.text == base)
    assert fingerprints.count_within(docs, own).first().n_near >= 38


def test_sources_reach_their_weights(spark, odd):
    rows = [(i, "x" * 10, "big" if i < 3000 else "small") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = {r.source: r["count"] for r in source_mix.mix_sources(docs).groupBy("source").count().collect()}
    assert all(abs(n - 2000) < 220 for n in mixed.values()), mixed
    kept = source_mix.mix_sources(docs, {"big": 3.0, "small": 1.0}, total_scale=4.0).select("doc_id").distinct().count()
    assert kept > 3850  # all but exp(-4) of 4000
    only = source_mix.mix_sources(docs, {"small": 1.0})
    assert [r.source for r in only.select("source").distinct().collect()] == ["small"]
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_preferences_share_the_longest_prefix(spark):
    turns = [(1, s, t, r, x) for s, last in (("chosen", "yes"), ("rejected", "no"))
             for t, r, x in ((0, "user", "hi"), (1, "assistant", "hello"), (2, "user", None), (3, "assistant", last))]
    turns += [turns[0], (2, "chosen", 0, "user", "alone"), (None, "chosen", 0, "user", "lost")]
    docs = spark.createDataFrame(turns, "pair_id long, side string, turn int, role string, text string")
    got = sorted((r.pair_id, r.part, r.turn, r.trained) for r in preferences.format_preferences(docs).collect())
    assert got == [(1, "chosen", 3, True), (1, "prompt", 0, False), (1, "prompt", 1, False), (1, "prompt", 2, False),
                   (1, "rejected", 3, True), (2, "chosen", 0, False)]


def test_connected_groups_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)]
    groups = components.connected_groups(spark.createDataFrame(edges, "a long, b long")).collect()
    parts = {c: {r.node for r in groups if r.component == c} for c in {r.component for r in groups}}
    assert sorted(map(len, parts.values())) == [30, 61]
