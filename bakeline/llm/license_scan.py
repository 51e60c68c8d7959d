"""Find licence notices with a positional index of the templates' rare words.

The index holds where the rarest words of each stretch of a template stand. Words of a text that
are in it point to places where the template may begin; a place counts where two different words
agree on it, give or take a few added or missing words. There a key phrase of the template must
stand, and enough of the template's words, weighted by rarity.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import ship_package
from .frames import add_columns, raw_texts, slices


@dataclass(frozen=True)
class Template:
    """A licence's label, its text, and phrases of which one must stand in a notice."""

    label: str
    text: str
    phrases: tuple[str, ...]


# Passages of common licences and their usual notices, each with its own key phrases.
TEMPLATES = (
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction", ("permission is hereby granted free of charge", "deal in the software without restriction")),
    Template("mit", "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", ("publish distribute sublicense and or sell copies of the software", "shall be included in all copies or substantial portions of the software")),
    Template("apache-2", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at", ("you may not use this file except in compliance with the license",)),
    Template("apache-2", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.", ("unless required by applicable law or agreed to in writing software distributed under the license", "for the specific language governing permissions and limitations under the license")),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met", ("redistribution and use in source and binary forms",)),
    Template("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.", ("redistributions of source code must retain the above copyright notice", "redistributions in binary form must reproduce the above copyright notice")),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.", ("permission to use copy modify and or distribute this software", "for any purpose with or without fee is hereby granted")),
    Template("zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote the original software.", ("permission is granted to anyone to use this software for any purpose", "the origin of this software must not be misrepresented")),
    Template("gpl-2", "This work is licensed under the GNU General Public License, version 2", ("gnu general public license version 2",)),
    Template("gpl-2", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License", ("published by the free software foundation either version 2",)),
    Template("gpl-3", "This work is licensed under the GNU General Public License, version 3", ("gnu general public license version 3",)),
    Template("gpl-3", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", ("published by the free software foundation either version 3",)),
    Template("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license v 2", "mozilla public license version 2")),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", ("cc by sa",)),
    Template("cc-by", "Licensed under CC BY 4.0", ("cc by 4",)),
)

# Short phrases that name a licence by themselves, wherever they stand.
NAMING_PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))

# The share of a template's weight that must be found in place.
LEAST_SCORE = 0.5

# Words that a text may add to a template or lack before a word counts as out of place.
SLACK = 8

# The index holds this many of the rarest words in each stretch of a template.
RARE_WORDS, STRETCH = 3, 10

_NO_WORD = {*range(0x00, 0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)}
_FOLD = bytes(b + 32 if 65 <= b <= 90 else 32 if b in _NO_WORD else b for b in range(256))


def words_of(raw: bytes) -> list[bytes]:
    """Runs of digits, letters and other non-ASCII characters, A-Z in lower case."""
    return raw.translate(_FOLD).split()


def document_frequencies(docs: DataFrame, vocabulary: set[bytes], text: str = "text") -> tuple[dict[bytes, int], int]:
    """In how many of all texts each vocabulary word occurs, and the number of texts.
    Only the vocabulary's counts reach the driver."""
    ship_package(docs.sparkSession)

    def count(batches):
        found, total = Counter(), 0
        for batch in batches:
            for part in slices(batch):
                for raw in raw_texts(part.column(0)):
                    found.update(vocabulary.intersection(words_of(raw)))
                    total += 1
        yield pa.RecordBatch.from_arrays([pa.array([*found, b""], pa.binary()), pa.array([*found.values(), total], pa.int64())], names=["word", "n"])

    rows = (docs.select(F.col(text).cast("string")).mapInArrow(count, "word binary, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).collect())
    counts = {bytes(r.word): r.n for r in rows}
    return counts, counts.pop(b"", 0)


class TemplateIndex:
    """Where the rare words of templates and naming phrases stand, and how much each word weighs."""

    def __init__(self, templates: tuple[Template, ...], naming: tuple, frequencies: dict[bytes, int], total: int):
        self.labels = [label for _, label in naming] + [t.label for t in templates]
        self.texts = [words_of(s.encode()) for s in (*(p for p, _ in naming), *(t.text for t in templates))]
        self.n_naming = len(naming)
        self.phrases = [[b" %b " % b" ".join(words_of(p.encode())) for p in t.phrases] for t in templates]
        self.weight = {w: max(0.01, math.log((total + 1) / (frequencies.get(w, 0) + 0.5))) for words in self.texts for w in words}
        self.total = [sum(self.weight[w] for w in words) for words in self.texts]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for t, words in enumerate(self.texts):
            for at in range(0, len(words), STRETCH):
                stretch = range(at, min(at + STRETCH, len(words)))
                for p in sorted(stretch, key=lambda p: (-self.weight[words[p]], words[p]))[:RARE_WORDS]:
                    self.postings[words[p]].append((t, p))
        posted = Counter(t for places in self.postings.values() for t in {t for t, _ in places})
        self.needed = [min(2, posted[t]) for t in range(len(self.texts))]

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, str]], set[str], float]:
        """Places of naming phrases with their labels; all labels; the best score."""
        named, labels, score = [], set(), 0.0
        present = self.postings.keys() & {*words}
        if not present:
            return named, labels, score
        starts = defaultdict(list)  # by template: where it would start, and the word that says so
        for i, word in enumerate(words):
            if word in present:
                for t, p in self.postings[word]:
                    starts[t].append((i - p, word))
        for t in sorted(starts):
            phrase = self.texts[t]
            if t < self.n_naming:
                found = [at for at in self._agreed(t, starts[t], 0) if at >= 0 and words[at:at + len(phrase)] == phrase]
                named.extend((at, self.labels[t]) for at in found)
                if found:
                    labels.add(self.labels[t])
                    score = 1.0
                continue
            for at in self._agreed(t, starts[t], SLACK):
                if score == 1.0 and self.labels[t] in labels:
                    break
                share = self._share(t, at, words)
                if share >= LEAST_SCORE:
                    labels.add(self.labels[t])
                    score = max(score, share)
        return named, labels, score

    def _agreed(self, t: int, starts: list[tuple[int, bytes]], slack: int) -> Iterator[int]:
        """Starts of template ``t`` for which another of its words points to the same place or one
        up to ``slack`` words later."""
        starts = sorted({*starts})
        counts, end = Counter(), 0
        for i, (at, word) in enumerate(starts):
            while end < len(starts) and starts[end][0] <= at + slack:
                counts[starts[end][1]] += 1
                end += 1
            if len(counts) >= self.needed[t] and (i == 0 or starts[i - 1][0] != at):
                yield at
            counts[word] -= 1
            if not counts[word]:
                del counts[word]

    def _share(self, t: int, at: int, words: list[bytes]) -> float:
        """The share of template ``t``'s weight that stands in place, or up to ``SLACK`` words
        later, if it starts at ``at``; 0 without one of its key phrases."""
        template = self.texts[t]
        near = words[max(0, at):at + len(template) + SLACK]
        joined = b" %b " % b" ".join(near)
        if not any(phrase in joined for phrase in self.phrases[t - self.n_naming]):
            return 0.0
        skipped = max(0, -at)
        found = (w for p, w in enumerate(template[skipped:]) if w in near[p:p + SLACK + 1])
        return min(1.0, sum(self.weight[w] for w in found) / self.total[t])


def scan_licenses(docs: DataFrame, text: str = "text", templates: tuple[Template, ...] = TEMPLATES,
                  naming: tuple = NAMING_PHRASES) -> DataFrame:
    """Add the licences found in the whole text to every row.

    New columns: ``n_words`` long; ``named`` array of structs (``word``: where a naming
    phrase starts, counting words from 0; ``label``); ``labels`` array, sorted and distinct;
    ``score`` double, the best share of a template's weight found in place, 1 for a naming
    phrase, 0 for no licence. A null or empty text has none. Existing columns with these
    names are replaced. The texts are read twice, first for the words' frequencies.
    """
    vocabulary = {w for t in templates for w in words_of(t.text.encode())}
    vocabulary |= {w for phrase, _ in naming for w in words_of(phrase.encode())}
    frequencies, total = document_frequencies(docs, vocabulary, text)

    def start():
        index = TemplateIndex(templates, naming, frequencies, total)

        def compute(column):
            out = ([], [], [], [])
            for raw in raw_texts(column):
                words = words_of(raw)
                named, labels, score = index.scan(words)
                named = [{"word": i, "label": label} for i, label in sorted(named)]
                for values, value in zip(out, (len(words), named, sorted(labels), score)):
                    values.append(value)
            return out

        return compute

    return add_columns(docs, text, "n_words long, named array<struct<word: long, label: string>>, labels array<string>, score double", start)
