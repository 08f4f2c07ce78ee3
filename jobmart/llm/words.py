"""Split texts into dictionary-encoded words, so each distinct word is processed once per batch."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from jobmart.llm.batches import sizes_to_offsets


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded UTF-8 words; text `i` is `distinct[codes[bounds[i]:bounds[i + 1]]]`."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts into words on ASCII whitespace (U+0009 to U+000D, and space)."""
    trimmed = pc.ascii_trim_whitespace(texts)
    words = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    counts = pc.list_value_length(words).fill_null(0).to_numpy()
    return _dictionary_encode(
        words.flatten().cast(pa.binary()), sizes_to_offsets(counts)
    )


def split_lower_case_words(texts: pa.Array) -> EncodedWords:
    """Lowercase ASCII letters, then apply `split_words`."""
    return split_words(pc.ascii_lower(texts))


def split_words_lossless(
    texts: pa.Array, word_start_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> EncodedWords:
    """Split texts into words that reproduce the original bytes when concatenated.

    `word_start_fn` takes the concatenated bytes and text offsets, and returns a mask of word
    starts. The start of a text always begins a new word.
    """
    data, offsets = text_bytes(texts)
    is_boundary = np.append(word_start_fn(data, offsets), True)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return _dictionary_encode(
        to_binary_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build an Arrow binary array from the bytes of `values` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets_buffer, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def fingerprint_words(words: pa.BinaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    hashes = map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False))
    return np.fromiter(hashes, np.uint64, len(words))


def _dictionary_encode(words: pa.BinaryArray, offsets: np.ndarray) -> EncodedWords:
    encoded = words.dictionary_encode()
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)
