"""Train a pair of zstandard dictionaries that distinguish toxic from non-toxic text.

The two classes share almost all of their vocabulary, so dictionaries trained only for compression
would differ by chance. These are trained contrastively instead. The toxic dictionary holds words
whose stems are significantly overrepresented in toxic text. The non-toxic dictionary holds similar
words from non-toxic text, so a benign partial match reduces both compressed sizes equally.
"""

from __future__ import annotations

from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow.compute as pc
import zstandard

from jobmart.llm.batches import run_offsets
from jobmart.llm.words import EncodedWords

WINDOW_BYTES = 32
# The compressor's minimum match length and the maximum stem length. Both include spaces.
_MIN_MATCH, _MAX_STEM = 6, 12
# Minimum ratio of a stem's frequency in toxic text to its frequency in non-toxic text.
_MIN_FREQUENCY_RATIO = 12
# Bytes that never occur in text. They keep matches off the buffer ends, which zstandard skips.
_PADDING = bytes(range(1, 9))
_ZSTD_PARAMS = {
    "strategy": zstandard.STRATEGY_GREEDY,
    "min_match": _MIN_MATCH,
    "window_log": 17,
    "hash_log": 16,
    "chain_log": 16,
    "search_log": 5,
    "write_content_size": False,
}


class DictionaryTrainer:
    """Indexes the words and stems of a corpus once, then trains on any subset of its documents."""

    def __init__(self, words: EncodedWords):
        self._words = words.distinct
        self._lengths = pc.binary_length(words.distinct).to_numpy()
        doc_indices = np.repeat(np.arange(len(words.counts)), words.counts)
        self._word_uses = doc_indices, codes = _distinct_pairs(doc_indices, words.codes)
        space_terminated = pc.binary_join_element_wise(words.distinct, b" ", b"")
        self._stems = []
        for length in range(_MIN_MATCH - 1, _MAX_STEM):
            stem_ids = (
                pc.binary_slice(space_terminated, 0, length)
                .dictionary_encode()
                .indices.to_numpy()
            )
            self._stems.append(
                (stem_ids, _distinct_pairs(doc_indices, stem_ids[codes]))
            )

    def train(
        self, toxic_mask: np.ndarray, non_toxic_mask: np.ndarray, max_bytes: int
    ) -> tuple[bytes, bytes]:
        """Train both dictionaries, each at most `max_bytes`, on the documents the masks select."""
        toxic_freq, non_toxic_freq = (
            _document_frequencies(self._word_uses, mask)
            for mask in (toxic_mask, non_toxic_mask)
        )
        if not toxic_freq.any() or not non_toxic_freq.any():
            return b"", b""
        toxic_share = toxic_freq.sum() / (toxic_freq.sum() + non_toxic_freq.sum())
        has_toxic_stem = np.zeros(len(self._words), bool)
        for stem_ids, doc_stem_pairs in self._stems:
            stem_freqs = (
                _document_frequencies(doc_stem_pairs, mask)
                for mask in (toxic_mask, non_toxic_mask)
            )
            has_toxic_stem |= _is_significant(*stem_freqs, toxic_share)[stem_ids]

        fits_window = self._lengths <= WINDOW_BYTES
        is_toxic_word = (
            fits_window
            & has_toxic_stem
            & _is_overrepresented(toxic_freq, non_toxic_freq, toxic_share)
        )
        toxic_words = self._by_use(toxic_freq * is_toxic_word)
        similar_words = _find_substring_matches(
            toxic_words, self._by_use(non_toxic_freq * (fits_window & ~is_toxic_word))
        )
        return _build_dictionary_content(
            toxic_words, max_bytes
        ), _build_dictionary_content(similar_words, max_bytes)

    def _by_use(self, frequencies: np.ndarray) -> list[bytes]:
        order = np.argsort(-frequencies, kind="stable")
        return self._words.take(order[: np.count_nonzero(frequencies)]).to_pylist()


def make_compressed_size_fn(content: bytes) -> Callable[[bytes], int]:
    """Build a function that returns a window's size in bytes when compressed with a dictionary."""
    params = zstandard.ZstdCompressionParameters(**_ZSTD_PARAMS)
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING[::-1] + content + _PADDING[::-1],
        dict_type=zstandard.DICT_TYPE_RAWCONTENT,
    )
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    # Blocks that barely shrink are stored uncompressed. The leading zeros force compression.
    template = bytes(24) + b" %b " + _PADDING
    return lambda window: len(compress(template % window))


def _distinct_pairs(
    doc_indices: np.ndarray, term_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(doc_indices.astype(np.int64) << 32 | term_ids)
    pairs = pairs[run_offsets(pairs)[:-1]]
    return (pairs >> 32).astype(np.int32), pairs.astype(np.int32)


def _document_frequencies(
    doc_term_pairs: tuple[np.ndarray, np.ndarray], doc_mask: np.ndarray
) -> np.ndarray:
    """Count how many of the selected documents contain each word or stem."""
    doc_indices, term_ids = doc_term_pairs
    return np.bincount(term_ids, doc_mask[doc_indices])


def _is_overrepresented(
    toxic_freq: np.ndarray, non_toxic_freq: np.ndarray, toxic_share: float
) -> np.ndarray:
    return toxic_freq / toxic_share > _MIN_FREQUENCY_RATIO * non_toxic_freq / (
        1 - toxic_share
    )


def _is_significant(
    toxic_freq: np.ndarray, non_toxic_freq: np.ndarray, toxic_share: float
) -> np.ndarray:
    """Run a likelihood-ratio test against `toxic_share`, corrected for multiple comparisons."""
    log_likelihood_ratio = sum(
        observed
        * np.log(
            np.maximum(observed, 1)
            / np.maximum(toxic_freq + non_toxic_freq, 1)
            / expected_share
        )
        for observed, expected_share in (
            (toxic_freq, toxic_share),
            (non_toxic_freq, 1 - toxic_share),
        )
    )
    num_tests = np.count_nonzero(toxic_freq > 1) + 1
    return (
        _is_overrepresented(toxic_freq, non_toxic_freq, toxic_share)
        & (toxic_freq > 2)
        & (log_likelihood_ratio > np.log(num_tests))
    )


def _find_substring_matches(words: list[bytes], candidates: list[bytes]) -> list[bytes]:
    """Return the first candidate containing each substring of `words` the compressor could match."""
    if not words:
        return []
    automaton = ahocorasick.Automaton()
    for word in (f" {word.decode('latin-1')} " for word in words):
        for start in range(len(word)):
            for end in range(start + _MIN_MATCH, len(word) + 1):
                automaton.add_word(word[start:end], word[start:end])
    automaton.make_automaton()
    text = b" %b " % b" ".join(candidates)
    first_match_ends = {}
    for end, substring in automaton.iter(text.decode("latin-1")):
        first_match_ends.setdefault(substring, end)
    ends = first_match_ends.values()
    matched_words = (
        text[text.rfind(b" ", 0, end) + 1 : text.find(b" ", end)] for end in ends
    )
    return list(dict.fromkeys(matched_words))


def _build_dictionary_content(words: list[bytes], max_bytes: int) -> bytes:
    """Join the words in reverse, so the top-ranked come last, where back-references are cheapest."""
    return (b" %b " % b" ".join(reversed(words)))[-max_bytes:]
