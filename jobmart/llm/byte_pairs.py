"""Batch tokenization with a byte-level BPE file from the `tokenizers` library.

Tokens in these models never span the boundary between a word and the following space, so texts are
split there and each distinct word is encoded once per batch. Short Latin words use `tiktoken` with
the same vocabulary, which is many times faster. The two libraries may classify rarer characters
differently, so all other words fall back to `tokenizers`.
"""

from __future__ import annotations

import json
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from jobmart.llm.batches import sizes_to_offsets, to_list_array, segment_sums
from jobmart.llm.words import split_words_lossless, text_bytes

# The pre-tokenization pattern used by byte-level models.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
)
# One space followed by printable Latin characters. "<" is excluded because it starts added tokens.
_PLAIN_WORD_PATTERN = (
    r"^ [!-;=-~\x{A1}-\x{24F}]{1,64}(\n[!-;=-~\x{A1}-\x{24F}]{1,64})?$"
)


class BytePairEncoder:
    """Batch encoder equivalent to `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, path: str):
        self._definition = Path(path).read_text("utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = [token["content"] for token in config["added_tokens"]]
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer["add_prefix_space"]
            or any("<" not in token or " " in token for token in added_tokens)
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        alphabet = _byte_alphabet()
        self._ranks = {
            token.translate(alphabet).encode("latin-1"): token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        self._token_bytes = np.zeros(max(self._ranks.values()) + 1, np.int64)
        self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated uint32 token ids and the offsets that delimit each text."""
        words = split_words_lossless(texts, _find_split_points)
        distinct = words.distinct.view(pa.string())
        is_plain = pc.match_substring_regex(distinct, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        encoded = pa.concat_arrays(
            [
                self._encode_plain(distinct.filter(is_plain)),
                self._encode_any(distinct.filter(~is_plain)),
            ]
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        ids = encoded.take(indices[words.codes])
        token_counts = segment_sums(
            ids.value_lengths().to_numpy().astype(np.int64), words.bounds
        )
        return ids.flatten().to_numpy(), sizes_to_offsets(token_counts)

    def _encode_plain(self, words: pa.Array) -> pa.ListArray:
        """Encode the words as one string, then split the ids per word using token byte lengths."""
        data, offsets = text_bytes(words)
        ids = self._fast.encode_to_numpy(data.tobytes().decode(), disallowed_special=())
        return to_list_array(
            ids, np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _encode_any(self, words: pa.Array) -> pa.ListArray:
        texts = [
            word.decode(errors="replace")
            for word in words.view(pa.binary()).to_pylist()
        ]
        ids = [
            encoding.ids
            for encoding in self._general.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return to_list_array(
            np.fromiter(chain(*ids), np.uint32), sizes_to_offsets(list(map(len, ids)))
        )

    @cached_property
    def _fast(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "bpe",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)


def _find_split_points(data: np.ndarray, _: np.ndarray) -> np.ndarray:
    """Return a mask of spaces that are next to a visible ASCII character or before a Latin letter."""
    is_visible = (data > 0x20) & (data < 0x7F)
    has_visible_neighbour = np.zeros(len(data), bool)
    has_visible_neighbour[1:] = is_visible[:-1]
    has_visible_neighbour[:-1] |= (is_visible | ((data >= 0xC3) & (data <= 0xC8)))[1:]
    return (data == 0x20) & has_visible_neighbour


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points from U+0100 back to bytes. Visible Latin-1 needs no mapping."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {0x100 + index: byte for index, byte in enumerate(non_printable)}
