"""Count greedy WordPiece tokens in linear time without materializing them (Song et al., 2021).

Each word is scanned once against a vocabulary trie. When there is no transition for a byte, a
failure link leads to the state for the unmatched remainder. Each state stores the precomputed
number of tokens that greedy matching emits along that link, so no backtracking is needed.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from jobmart.llm.batches import Columns, select_id_and_text, map_batches, segment_sums
from jobmart.llm.piece_models import PieceModel
from jobmart.llm.words import split_words

_WORD_START, _INSIDE_WORD, _NO_STATE = 0, 1, -1


class LongestMatchAutomaton:
    """Greedy token counter that matches one piece from `first`, then any from `continuations`."""

    def __init__(self, first: Iterable[str], continuations: Iterable[str]):
        self._steps: list[dict[int, int]] = [{}, {}]
        terminal_states = {self._insert(_WORD_START, piece) for piece in first}
        terminal_states |= {
            self._insert(_INSIDE_WORD, piece) for piece in continuations
        }
        self._failures = [_NO_STATE] * len(self._steps)
        self._popped = [0] * len(self._steps)
        self._link(terminal_states)

    @classmethod
    def of_word_pieces(
        cls, vocabulary: Iterable[str], prefix: str = "##"
    ) -> LongestMatchAutomaton:
        """Build an automaton from a vocabulary whose continuation pieces start with `prefix`."""
        pieces = list(vocabulary)
        continuations = [
            piece.removeprefix(prefix) for piece in pieces if piece.startswith(prefix)
        ]
        return cls(
            [piece for piece in pieces if not piece.startswith(prefix)], continuations
        )

    @classmethod
    def of_piece_model(cls, model: PieceModel) -> LongestMatchAutomaton:
        """Build an automaton from a model whose word-initial pieces have a leading space.

        Single-character pieces may also start a word.
        """
        first = [piece[1:] for piece in model.pieces if piece.startswith(" ")]
        continuations = [piece for piece in model.pieces if not piece.startswith(" ")]
        return cls(
            first + [piece for piece in continuations if len(piece) == 1], continuations
        )

    def count(self, word: bytes) -> int:
        """Return the number of tokens in a word, or 0 if any part of it matches no piece."""
        transitions = self._steps
        failure_links = self._failures
        pop_counts = self._popped
        state, n_tokens = _WORD_START, 0
        for byte in word:
            while byte not in transitions[state]:
                n_tokens += pop_counts[state]
                if (state := failure_links[state]) == _NO_STATE:
                    return 0
            state = transitions[state][byte]
        while state > _INSIDE_WORD:
            n_tokens += pop_counts[state]
            state = failure_links[state]
        return n_tokens if state == _INSIDE_WORD else 0

    def _insert(self, state: int, piece: str) -> int:
        for byte in piece.encode():
            state = self._steps[state].setdefault(byte, len(self._steps))
            if state == len(self._steps):
                self._steps.append({})
        return state

    def _link(self, terminal_states: set[int]) -> None:
        """Compute each state's failure link and popped token count in breadth-first order."""
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for byte, state in self._steps[parent].items():
                queue.append(state)
                if state in terminal_states:
                    self._failures[state], self._popped[state] = _INSIDE_WORD, 1
                    continue
                fallback = self._failures[parent]
                n_tokens = self._popped[parent]
                while fallback != _NO_STATE and byte not in self._steps[fallback]:
                    fallback, n_tokens = (
                        self._failures[fallback],
                        n_tokens + self._popped[fallback],
                    )
                if fallback != _NO_STATE:
                    self._failures[state], self._popped[state] = (
                        self._steps[fallback][byte],
                        n_tokens,
                    )


def count_tokens(docs: DataFrame, automaton: LongestMatchAutomaton) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each row, without a shuffle.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenised
    counts as one unknown token. Null or blank texts have zero counts. Duplicate rows and rows with
    a null ID are counted like any other.
    """
    schema = "doc_id long, n_words long, n_tokens long, n_unknown long"
    return map_batches(
        select_id_and_text(docs), partial(_count_batch, automaton), schema
    )


def _count_batch(automaton: LongestMatchAutomaton, batch: pa.RecordBatch) -> Columns:
    words = split_words(batch["text"])
    counts = map(automaton.count, words.distinct.to_numpy(zero_copy_only=False))
    tokens_per_word = np.fromiter(counts, np.int64, len(words.distinct))[words.codes]
    n_unknown = segment_sums((tokens_per_word == 0).astype(np.int64), words.bounds)
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "n_tokens": segment_sums(tokens_per_word, words.bounds) + n_unknown,
        "n_unknown": n_unknown,
    }
