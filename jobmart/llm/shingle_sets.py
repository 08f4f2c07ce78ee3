"""Represent documents as sets of word shingles, globally ordered by ascending frequency.

Sets are compressed without changing any overlap. Shingles unique to one document are only counted.
Shingles that occur in exactly the same documents are merged into one token, weighted by the number
merged. Shingles and tokens are 64-bit hashes; a collision matters only between two documents being
compared, which affects about one pair in 10^13 for 1,000-word texts.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    desc,
    expr,
    inline,
    sort_array,
    struct,
)

from jobmart.llm.batches import (
    Columns,
    sizes_to_offsets,
    duplicate_mask,
    select_id_and_text,
    map_batches,
    lookup_sorted,
    concat_ranges,
    run_offsets,
)
from jobmart.llm.parcels import PAYLOAD_SCHEMA, Records, ShuffleRouter, decode_payloads
from jobmart.llm.stages import stored
from jobmart.llm.words import fingerprint_words, split_lower_case_words

_MAX_COMMON_SHINGLES = 250_000
# Odd multipliers for hash mixing. The first is 2^64 divided by the golden ratio.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def build_ordered_sets(
    docs: DataFrame, words: int, shingles_per_task: int, skew_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's set `size` and, separately, its shared `tokens` if it has any.

    Tokens are (frequency, token, weight) structs. Each task groups about `shingles_per_task`
    occurrences. To avoid skew, a shingle found in at least `skew_threshold` documents is never
    grouped in a single task and becomes its own token.
    """
    docs = select_id_and_text(docs).where("doc_id IS NOT NULL")
    schema = "doc_id array<long>, size array<long>, shingle array<long>, frequency array<long>"
    batch_counts = stored(map_batches(docs, partial(_count_shingles, words), schema))
    sizes = batch_counts.select(inline(arrays_zip("doc_id", "size")))
    n_buckets = math.ceil(
        (sizes.agg(F.sum("size")).first()[0] or 1) / shingles_per_task
    )
    common = _find_common_shingles(batch_counts, skew_threshold)

    router = ShuffleRouter(docs.sparkSession, n_buckets)
    shared = router.deliver(
        map_batches(
            docs, partial(_emit_postings, words, router, common[0]), PAYLOAD_SCHEMA
        ),
        partial(_find_shared_shingles, *common),
        "doc_id long, frequency long, token long, is_common boolean",
    )
    weighted = shared.groupBy("doc_id", "frequency", "token", "is_common").agg(
        expr("if(is_common, 1, count(*)) AS weight")
    )
    tokens = sort_array(collect_list(struct("frequency", "token", "weight")))
    return (
        sizes.groupBy("doc_id").agg(F.max("size").alias("size")),
        weighted.groupBy("doc_id").agg(
            tokens.alias("tokens"), F.sum("weight").alias("shared")
        ),
    )


def _extract_shingles(
    words: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text and their row indices."""
    encoded = split_lower_case_words(batch["text"])
    rows = np.arange(batch.num_rows)
    # Zero-pad each text so that one shorter than the shingle size still yields a single shingle.
    starts = encoded.bounds[:-1] + rows * words
    padded = np.zeros(encoded.bounds[-1] + (len(rows) + 1) * words, np.uint64)
    padded[concat_ranges(starts, encoded.counts)] = fingerprint_words(encoded.distinct)[
        encoded.codes
    ]
    hashes = padded[:-words].copy()
    for shift in range(1, words):
        hashes *= _HASH_MULTIPLIERS[0]
        hashes += padded[shift : shift - words]

    counts = np.maximum(encoded.counts - words + 1, encoded.counts > 0)
    hashes = hashes[concat_ranges(starts, counts)]
    row_indices = np.repeat(rows, counts)
    for doc_hashes in np.split(hashes, sizes_to_offsets(counts)[1:-1]):
        doc_hashes.sort()
    is_first = _is_first_occurrence(hashes, row_indices)
    return hashes[is_first].view(np.int64), row_indices[is_first]


def _count_shingles(words: int, batch: pa.RecordBatch) -> Columns:
    """Aggregate a batch into one row of set sizes and counts of shingles found in multiple sets."""
    shingles, row_indices = _extract_shingles(words, batch)
    shingles, counts = np.unique(shingles, return_counts=True)
    return {
        "doc_id": [batch["doc_id"].to_numpy()],
        "size": [np.bincount(row_indices, minlength=batch.num_rows)],
        "shingle": [shingles[counts > 1]],
        "frequency": [counts[counts > 1]],
    }


def _find_common_shingles(
    batch_counts: DataFrame, skew_threshold: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted shingles that are too frequent for one task, with approximate frequencies.

    The list is capped. It only affects partitioning, never which documents are similar.
    """
    common = (
        batch_counts.select(inline(arrays_zip("shingle", "frequency")))
        .groupBy("shingle")
        .agg(F.sum("frequency").alias("frequency"))
        .where(col("frequency") >= skew_threshold)
        .orderBy(desc("frequency"), "shingle")
        .limit(_MAX_COMMON_SHINGLES)
    )
    return tuple(np.array(sorted(common.collect()), np.int64).reshape(-1, 2).T.copy())


def _emit_postings(
    words: int, route: ShuffleRouter, common: np.ndarray, batch: pa.RecordBatch
) -> Columns:
    shingles, row_indices = _extract_shingles(words, batch)
    order = np.argsort(shingles)
    shingles = shingles[order]
    doc_ids = batch["doc_id"].to_numpy()[row_indices[order]]
    is_common = lookup_sorted(common, shingles) >= 0
    rare_indices = np.flatnonzero(~is_common)
    buckets = ((shingles[rare_indices] >> 33) + 2**30) * route.destinations >> 31
    return route.address(
        Records([shingles, doc_ids]), rare_indices, buckets, np.flatnonzero(is_common)
    )


def _find_shared_shingles(
    common: np.ndarray, frequencies: np.ndarray, group: pa.Table
) -> Columns:
    """Return one row per document and shared shingle, with the shingle's token."""
    (shingles, doc_ids), _ = decode_payloads(group)
    is_common = group["destination"][0].as_py() < 0
    if is_common:
        frequency = frequencies[lookup_sorted(common, shingles)]
        tokens = shingles
    else:
        order = np.argsort(shingles)
        order = order[duplicate_mask(shingles[order])]
        order = order[np.lexsort((doc_ids[order], shingles[order]))]
        order = order[_is_first_occurrence(shingles[order], doc_ids[order])]
        doc_ids = doc_ids[order]
        offsets = run_offsets(shingles[order])
        doc_set_hashes = np.add.reduceat(_hash_doc_ids(doc_ids), offsets[:-1])
        counts = np.diff(offsets)
        frequency = np.repeat(counts, counts)
        tokens = np.repeat(doc_set_hashes, counts)
    return {
        "doc_id": doc_ids,
        "frequency": frequency,
        "token": tokens,
        "is_common": np.full(len(doc_ids), is_common),
    }


def _is_first_occurrence(shingles: np.ndarray, doc_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the (shingle, document) pairs that differ from the previous pair."""
    is_first = np.ones(len(shingles), bool)
    is_first[1:] = (shingles[1:] != shingles[:-1]) | (doc_keys[1:] != doc_keys[:-1])
    return is_first


def _hash_doc_ids(doc_ids: np.ndarray) -> np.ndarray:
    """Hash document ids so that the sum of the hashes fingerprints a set of documents."""
    hashes = doc_ids.view(np.uint64) + _HASH_MULTIPLIERS[0]
    for multiplier in (*_HASH_MULTIPLIERS, *_HASH_MULTIPLIERS):
        hashes = (hashes ^ (hashes >> np.uint64(31))) * multiplier
    return hashes.view(np.int64)
