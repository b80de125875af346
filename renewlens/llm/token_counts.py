"""Greedy WordPiece token counts in linear time (Song et al., Fast WordPiece Tokenization, 2021).

The vocabulary is stored as a trie. When no edge matches the next character, a failure link leads to
the state for the suffix left after consuming the longest pieces, and records how many pieces were
consumed. Each character is read once, and pieces are never materialized.
"""

import string
from collections import deque
from collections.abc import Iterable
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.llm.arrays import NOT_WHITESPACE, split_words, struct_array, sum_segments
from renewlens.llm.frames import broadcast_model, sliced_arrow_udf
from renewlens.llm.piece_model import PieceModel

CONTINUATION_PREFIX = "##"

_PUNCTUATION = r"\p{P}" + regex.escape(string.punctuation)
_WORD_PATTERN = regex.compile(rf"[{_PUNCTUATION}]|[^\s{_PUNCTUATION}]+")
_WORD_START, _PIECE_START, _NO_MATCH = 0, 1, -1

# Each distinct word is tokenized once per slice, so large slices are more efficient.
_SLICE_BYTES = 8 << 20


class PieceAutomaton:
    """Counts the WordPiece tokens in a word. Continuation pieces in `pieces` start with `##`."""

    def __init__(self, pieces: Iterable[str]):
        self.edges: list[dict[str, int]] = [{}, {}]
        terminal_states = {self._insert(piece) for piece in pieces}
        self.failure = [_NO_MATCH] * len(self.edges)
        self.popped = [0] * len(self.edges)
        queue = deque([_WORD_START, _PIECE_START])
        while queue:
            parent = queue.popleft()
            for char, state in self.edges[parent].items():
                link = (
                    (_PIECE_START, 1)
                    if state in terminal_states
                    else self._link(parent, char)
                )
                self.failure[state], self.popped[state] = link
                queue.append(state)

    @classmethod
    def load(cls, path: str | Path) -> "PieceAutomaton":
        """Load a vocabulary file with one piece per line, or a SentencePiece `.model` file.

        In a model, a leading space marks a word-initial piece. Single characters match anywhere.
        """
        if Path(path).suffix != ".model":
            return cls(Path(path).read_text(encoding="utf-8").split("\n"))
        pieces = PieceModel.load(path).ids
        initial_pieces = [piece[1:] for piece in pieces if piece.startswith(" ")]
        continuation_pieces = [
            CONTINUATION_PREFIX + piece for piece in pieces if not piece.startswith(" ")
        ]
        return cls(
            [
                *initial_pieces,
                *continuation_pieces,
                *(piece for piece in pieces if len(piece) == 1),
            ]
        )

    def count(self, word: str) -> int:
        """Return a non-empty word's longest-match-first piece count, or 0 if tokenization fails."""
        edges = self.edges
        failure = self.failure
        popped = self.popped
        state, num_pieces = _WORD_START, 0
        for char in word:
            while char not in edges[state]:
                state, num_pieces = failure[state], num_pieces + popped[state]
                if state == _NO_MATCH:
                    return 0
            state = edges[state][char]
        while state not in (_PIECE_START, _NO_MATCH):
            state, num_pieces = failure[state], num_pieces + popped[state]
        return num_pieces if state == _PIECE_START else 0

    def _insert(self, piece: str) -> int:
        is_continuation = (
            piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
        )
        state = _PIECE_START if is_continuation else _WORD_START
        for char in (
            piece.removeprefix(CONTINUATION_PREFIX) if is_continuation else piece
        ):
            state = self.edges[state].setdefault(char, len(self.edges))
            if state == len(self.edges):
                self.edges.append({})
        return state

    def _link(self, parent: int, char: str) -> tuple[int, int]:
        state = self.failure[parent]
        num_pieces = self.popped[parent]
        while state != _NO_MATCH and char not in self.edges[state]:
            state, num_pieces = self.failure[state], num_pieces + self.popped[state]
        return (
            (_NO_MATCH, 0)
            if state == _NO_MATCH
            else (self.edges[state][char], num_pieces)
        )


def count_tokens(docs: DataFrame, automaton: PieceAutomaton) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for every row, without a shuffle.

    Words are split on whitespace and may be any length. Each punctuation mark is its own word. A
    word the vocabulary cannot cover counts as one unknown token. All counts are 0 for null or empty
    text. Duplicate rows are counted separately, and empty input returns no rows.
    """
    broadcast_automaton = broadcast_model(docs.sparkSession, automaton)

    def count_pieces(texts: pa.Array) -> pa.Array:
        count = broadcast_automaton.value.count
        spans, offsets = split_words(texts, NOT_WHITESPACE)
        spans = spans.dictionary_encode()
        piece_counts, span_offsets = [], [0]
        for span in spans.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False):
            piece_counts += (
                [count(span)]
                if span.isalnum()
                else map(count, _WORD_PATTERN.findall(span))
            )
            span_offsets.append(len(piece_counts))
        piece_counts, span_offsets = np.array(piece_counts, np.int64), np.array(
            span_offsets
        )
        metrics = {
            "n_words": piece_counts >= 0,
            "n_tokens": piece_counts.clip(1),
            "n_unknown": piece_counts == 0,
        }
        span = spans.indices.to_numpy()
        return struct_array(
            **{
                name: sum_segments(sum_segments(n, span_offsets)[span], offsets)
                for name, n in metrics.items()
            }
        )

    count_udf = sliced_arrow_udf(
        count_pieces, "n_words long, n_tokens long, n_unknown long", _SLICE_BYTES
    )
    doc_counts = docs.select(
        "doc_id", count_udf(F.make_valid_utf8("text")).alias("counts")
    )
    return doc_counts.select("doc_id", "counts.*")
