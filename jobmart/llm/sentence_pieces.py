"""Encode text as SentencePiece ids by Viterbi search over a relational lattice, and decode it.

Text is split between adjacent bytes that never appear together in a piece. No piece can span such
a boundary, so the resulting words can be segmented independently. The most frequent words are
segmented once and tasks cache their token ids. All other words are segmented per document.
"""

from __future__ import annotations

import json
import zlib
from base64 import b64encode
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    collect_list,
    expr,
    from_json,
    get,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    substr,
    transform,
)

from jobmart.llm.batches import (
    Columns,
    sizes_to_offsets,
    select_id_and_text,
    to_list_array,
    map_batches,
    lookup_sorted,
)
from jobmart.llm.lattice import VITERBI_SQL, segment_words
from jobmart.llm.piece_models import PieceModel
from jobmart.llm.stages import stored
from jobmart.llm.word_counts import count_words, filter_most_frequent
from jobmart.llm.words import EncodedWords, split_words_lossless, fingerprint_words
from jobmart.sources.scratch import tidy

# Each word adds about 30 lattice edges, which the task has to sort.
_WORDS_PER_TASK = 40_000
_ROW_KEY = ["owner", "content"]


class WordSplitter:
    """Pre-tokenizer that splits at boundaries no piece can span and caps word length."""

    def __init__(self, model: PieceModel, longest_word: int):
        self._leading_space = model.adds_leading_space
        self._longest = longest_word
        self._apart = np.ones((256, 256), bool)
        self._apart[:, 0x80:0xC0] = False
        byte_pairs = {
            pair for piece in model.pieces for pair in pairwise(piece.encode())
        }
        for pair in byte_pairs:
            self._apart[pair] = False

    def __call__(self, texts: pa.Array) -> EncodedWords:
        if self._leading_space:
            prefixed = pc.binary_replace_slice(texts, 0, 0, " ")
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        return split_words_lossless(texts, self._cuts)

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._apart.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary)
        for word_index in np.flatnonzero(np.diff(starts) > self._longest):
            start, end = starts[word_index : word_index + 2]
            char_offsets = start + np.flatnonzero(data[start:end] >> 6 != 2)
            is_boundary[char_offsets[:: self._longest]] = True
        return is_boundary[:-1]


class WordIndex:
    """Fingerprint index over a fixed list of words."""

    def __init__(self, words: pa.BinaryArray):
        hashes = fingerprint_words(words)
        self._words = words
        self._order = np.argsort(hashes).astype(np.int32)
        self._hashes = hashes[self._order]

    def places(self, words: pa.BinaryArray) -> np.ndarray:
        """Return the index of each word in the list, or -1 if it is missing."""
        indices = np.append(self._order, -1)[
            lookup_sorted(self._hashes, fingerprint_words(words))
        ]
        hits = np.flatnonzero(indices >= 0)
        is_collision = pc.not_equal(self._words.take(indices[hits]), words.take(hits))
        indices[hits[is_collision.to_numpy(zero_copy_only=False)]] = -1
        return indices


def encode(
    docs: DataFrame,
    model: PieceModel,
    fold: str = VITERBI_SQL,
    held_words: int = 1_000_000,
    longest_word: int = 1024,
) -> DataFrame:
    """Tokenize each row, returning `doc_id`, token `ids` and the text's CRC-32 as `text_crc32`.

    By default this picks the highest-scoring segmentation, matching the SentencePiece library for
    unigram models. For BPE models the library applies merges in order and may pick different pieces
    from the same vocabulary; pass `fold=BPE_MERGE_SQL` to match it. Text is not normalised, so
    `decode_ids` restores it exactly.

    A run of over `longest_word` characters with no split point is split at that length, forcing a
    token boundary. Null or empty text yields no ids. Duplicate rows and rows with a null id are
    encoded normally. Tasks cache at most `held_words` words; this limit does not affect results.
    """
    if len(model.byte_ids) != 256:
        raise ValueError("the model must be able to spell unknown characters in bytes")
    docs = select_id_and_text(docs)
    splitter = WordSplitter(model, longest_word)
    cache, n_rare = _encode_frequent_words(
        count_words(docs, splitter), model, fold, held_words
    )
    index = WordIndex(cache["word"].combine_chunks())
    n_partitions = _num_partitions(docs, n_rare)
    # Rows with the same id and text have the same rare words, so they can share a join key.
    docs = docs.selectExpr(
        "*", "coalesce(doc_id, 0) AS owner", "xxhash64(text) AS content"
    )

    schema = "owner long, content long, rare array<binary>"
    rare = map_batches(docs, partial(_extract_rare_words, splitter, index), schema)
    rare = rare.repartition(n_partitions, *_ROW_KEY).distinct()
    rare = rare.select(*_ROW_KEY, posexplode_outer("rare")).withColumn(
        "word", expr("string(col)")
    )
    rare_ids = sort_array(collect_list(struct("pos", "ids")))["ids"].alias("rare_ids")
    segmented = (
        segment_words(rare, [*_ROW_KEY, "pos"], model, fold)
        .groupBy(*_ROW_KEY)
        .agg(rare_ids)
    )

    schema = "owner long, content long, doc_id long, text_crc32 long, codes binary"
    dict_encoded = map_batches(
        docs, partial(_dictionary_encode_batch, splitter, index), schema
    )
    joined = dict_encoded.repartition(n_partitions, *_ROW_KEY).join(
        segmented, _ROW_KEY, "left"
    )
    expand_fn = partial(_expand_to_token_ids, cache["ids"].combine_chunks())
    output_schema = "doc_id long, ids array<int>, text_crc32 long"
    return map_batches(joined, expand_fn, output_schema, "codes", 1 << 20)


def decode_ids(ids: Column, model: PieceModel) -> Column:
    """Decode an array of token ids to text, skipping control and out-of-vocabulary ids."""
    vocab_json = json.dumps([b64encode(surface).decode() for surface in model.surfaces])
    vocab = from_json(lit(vocab_json), "array<binary>").cast("array<string>")
    text = array_join(transform(ids, lambda token_id: get(vocab, token_id)), "")
    if not model.adds_leading_space:
        return text
    return transform(
        array(text),
        lambda decoded: substr(decoded, decoded.startswith(" ").cast("int") + 1),
    )[0]


@tidy
def _encode_frequent_words(
    counts: DataFrame, model: PieceModel, fold: str, most: int
) -> tuple[pa.Table, int]:
    """Tokenize up to `most` short, frequent words.

    Return the words with their `ids`, most frequent first, and the total count of all other words.
    """
    counts = stored(counts)
    words = filter_most_frequent(counts.where("uses > 1 AND length(word) <= 32"), most)
    words = words.selectExpr("word AS spelling", "uses", "string(word) AS word")
    words = words.repartition(_num_partitions(words, words.count()), "spelling")
    cache = stored(
        segment_words(words, ["spelling", "uses"], model, fold).toDF(
            "word", "uses", "ids"
        )
    )
    n_total, n_cached = (
        df.agg(F.sum("uses")).first()[0] or 0 for df in (counts, cache)
    )
    return cache.toArrow().sort_by([("uses", "descending")]), n_total - n_cached


def _num_partitions(df: DataFrame, words: int) -> int:
    return max(
        df.sparkSession.sparkContext.defaultParallelism, words // _WORDS_PER_TASK
    )


def _extract_rare_words(
    cutter: WordSplitter, held: WordIndex, batch: pa.RecordBatch
) -> Columns:
    words = cutter(batch["text"])
    indices = np.flatnonzero((held.places(words.distinct) < 0)[words.codes])
    rare = to_list_array(
        words.distinct.take(words.codes[indices]),
        np.searchsorted(indices, words.bounds),
    )
    return {"owner": batch["owner"], "content": batch["content"], "rare": rare}


def _dictionary_encode_batch(
    cutter: WordSplitter, held: WordIndex, batch: pa.RecordBatch
) -> Columns:
    """Dictionary-encode texts as `codes`: each word's 1-based index in `held`, or 0 if it is rare.

    Codes are byte-shuffled before compression: all first bytes, then all second bytes, and so on.
    """
    words = cutter(batch["text"])
    compress = zstandard.ZstdCompressor(1).compress
    codes = (held.places(words.distinct) + 1).astype("<u4")[words.codes]
    byte_planes = codes.view(np.uint8).reshape(-1, 4).T
    return dict(zip(batch.schema.names, batch.columns)) | {
        "text_crc32": [zlib.crc32(text.as_buffer()) for text in batch["text"]],
        "codes": [
            compress(byte_planes[:, a:b].tobytes()) for a, b in pairwise(words.bounds)
        ],
    }


def _expand_to_token_ids(held_ids: pa.ListArray, batch: pa.RecordBatch) -> Columns:
    decompress = zstandard.ZstdDecompressor().decompress
    buffers = [
        np.frombuffer(decompress(codes.as_buffer()), np.uint8)
        for codes in batch["codes"]
    ]
    byte_planes = np.concatenate([buf.reshape(4, -1) for buf in buffers], axis=1)
    indices = np.frombuffer(byte_planes.T.tobytes(), "<u4").astype(np.int64) - 1
    rare_ids = batch["rare_ids"].flatten().cast(held_ids.type)
    indices[indices < 0] = len(held_ids) + np.arange(len(rare_ids))
    token_ids = pa.concat_arrays([held_ids, rare_ids]).take(indices)
    word_offsets = sizes_to_offsets(token_ids.value_lengths().to_numpy())
    return {
        "doc_id": batch["doc_id"],
        "ids": to_list_array(
            token_ids.flatten(),
            word_offsets[sizes_to_offsets([len(buf) // 4 for buf in buffers])],
        ),
        "text_crc32": batch["text_crc32"],
    }
