"""Token counts of whole texts under a unigram vocabulary, without making the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a word; dynamic programming
carries the best score and its number of pieces to each position. Ties go to the path
whose last piece starts first, as in the ``tokenizers`` library's unigram model.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from ..session import ship_package
from .frames import add_columns, texts

# The mark that stands for a space in the vocabulary's pieces.
SPACE = "▁"
# What an unknown character costs below the vocabulary's lowest score.
UNKNOWN_PENALTY = 10.0
# Entries of a task's table of words counted lately; it is emptied when full.
RECENT_WORDS = 200_000


def read_vocabulary(path: str) -> list[tuple[str, float]]:
    """The pieces of a SentencePiece file with log-probabilities by Zipf's law, for files
    that give the pieces' ranks instead of probabilities."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    return [(model.id_to_piece(i), -math.log(i + 2)) for i in range(model.get_piece_size())]


class PieceCounter(dict):
    """Number of pieces of a word; words met lately are remembered."""

    def __init__(self, vocabulary: list[tuple[str, float]]):
        from ahocorasick import Automaton

        self._automaton = Automaton()
        for piece, score in vocabulary:
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._single = {piece for piece, _ in vocabulary if len(piece) == 1}
        self._unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> int:
        count = self.count(SPACE + word)
        if len(self) >= RECENT_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = count
        return count

    def count(self, word: str) -> int:
        """Pieces on the best path; an unknown character counts its UTF-8 bytes."""
        best, pieces = [0.0] + [-math.inf] * len(word), [0] * (len(word) + 1)
        done = 0  # positions whose unknown character, if any, has been considered
        unknown = not self._single.issuperset(word)
        for last, (length, score) in self._automaton.iter(word):
            if unknown:
                self._pass_unknown(word, done, last, best, pieces)
                done = last
            start = last + 1 - length
            if (total := score + best[start]) > best[last + 1]:
                best[last + 1], pieces[last + 1] = total, pieces[start] + 1
        if unknown:
            self._pass_unknown(word, done, len(word), best, pieces)
        return pieces[-1]

    def _pass_unknown(self, word: str, start: int, end: int, best: list, pieces: list) -> None:
        for i in range(start, end):
            if word[i] not in self._single and (total := self._unknown + best[i]) > best[i + 1]:
                best[i + 1], pieces[i + 1] = total, pieces[i] + len(word[i].encode("utf-8", "replace"))


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]], text: str = "text") -> DataFrame:
    """Add ``n_tokens`` (long), the number of unigram tokens of the whole text, to every row.

    ``vocabulary`` lists pieces with scores and holds a piece for each byte, as in
    :func:`read_vocabulary`; it travels with the tasks. A space begins a new word. A null or
    empty text has no tokens. An existing column ``n_tokens`` is replaced.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def start():
        counts = PieceCounter(shared.value)

        def one(t: str) -> int:
            words = t.replace(SPACE, " ").split(" ")
            return sum(map(counts.__getitem__, words[1:] if not words[0] else words))

        return lambda column: [[one(t) for t in texts(column)]]

    return add_columns(docs, text, "n_tokens long", start)
