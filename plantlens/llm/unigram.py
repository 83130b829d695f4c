"""Counting the tokens of a unigram tokenizer without building them.

An Aho-Corasick automaton lists every vocabulary piece that ends at each character, and dynamic
programming carries only two numbers along: the best score so far and the number of
pieces that reach it.  Ties go as in the public unigram tokenizers: the path whose last piece
starts first wins.  A character that no piece covers costs ten less than the worst piece
and counts as one token for each of its UTF-8 bytes.

The vocabulary files at hand rank their pieces, so a piece gets the log-probability of
its rank under Zipf's law, rounded to 1/64 so that sums are exact in any order.
"""

from __future__ import annotations

import math
import os
import re
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"  # stands for a blank in the pieces
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 400_000
CACHED_LENGTH = 40


def zipf_score(rank: int) -> float:
    """Log-probability (up to a constant) of the piece with this rank, from 0."""
    return -round(math.log(rank + 2) * 64) / 64


def read_pieces(path: str) -> dict[str, float]:
    """Pieces and scores of a vocabulary file, without control, unknown and byte pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = (
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    )
    return {piece: zipf_score(rank) for rank, piece in enumerate(plain)}


class UnigramCounter:
    """Number of tokens in the best segmentation under ``pieces`` (piece to score)."""

    def __init__(self, pieces: dict[str, float]):
        self._automaton = ahocorasick.Automaton()
        for piece, score in pieces.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._unknown = min(pieces.values()) - UNKNOWN_PENALTY
        # When blanks only start pieces, the best path runs through every start of a word.
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self._words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+")
        self._known: dict[str, int] = {}

    def _count_word(self, word: str) -> int:
        size = len(word)
        ending: list[list[tuple[int, float]]] = [[] for _ in range(size + 1)]
        for last, found in self._automaton.iter(word):
            ending[last + 1].append(found)
        score, count = [0.0] * (size + 1), [0] * (size + 1)
        for end in range(1, size + 1):
            best, pieces, single = -math.inf, 0, False
            for length, own in sorted(ending[end], reverse=True):  # the earliest start first
                single |= length == 1
                if (total := score[end - length] + own) > best:
                    best, pieces = total, count[end - length] + 1
            if not single and (total := score[end - 1] + self._unknown) > best:
                best = total
                pieces = count[end - 1] + len(word[end - 1].encode())
            score[end], count[end] = best, pieces
        return count[size]

    def count(self, text: str) -> int:
        """Tokens of a whole text; a blank is put before it."""
        if not text:
            return 0
        known, total = self._known, 0
        for word in self._words.findall(SPACE + text.replace(" ", SPACE)):
            found = known.get(word)
            if found is None:
                found = self._count_word(word)
                if len(word) <= CACHED_LENGTH:
                    if len(known) >= CACHED_WORDS:
                        known.clear()
                    known[word] = found
            total += found
        return total


@lru_cache(maxsize=2)
def load_counter(path: str) -> UnigramCounter:
    """One counter per Python process."""
    return UnigramCounter(read_pieces(path))


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def count_tokens(text: Column, path: str) -> Column:
    """Number of unigram tokens of each text; 0 for NULL and empty texts."""

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        counter = load_counter(path)
        return pa.array([counter.count(t or "") for t in texts.to_pylist()], pa.int64())

    return counts(text)
