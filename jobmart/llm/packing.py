"""Pack documents into as few training sequences as possible, splitting only oversized documents.

Spark tokenises and chunks the documents, then counts the chunks by length. The planner only needs
this histogram, which has at most `capacity` entries. The plan assigns a slot to the n-th chunk of
each length, and Spark ranks the chunks and joins them to their slots.
"""

from __future__ import annotations

from collections import Counter
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
)

from jobmart.llm.batches import (
    Columns,
    sizes_to_offsets,
    select_id_and_text,
    map_batches,
    concat_ranges,
)
from jobmart.llm.byte_pairs import BytePairEncoder
from jobmart.llm.packing_plan import PackingPlan, plan_sequences
from jobmart.llm.stages import stored
from jobmart.llm.words import to_binary_array
from jobmart.operators import ordered
from jobmart.operators.skew import lookup

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)
_MAX_BROADCAST_SLOTS = 1_000_000


def chunk_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenise documents into chunks with `doc_id`, `piece`, `start`, `length` and `ids` columns.

    `end_id` is appended to each document. A document longer than `capacity` is split into chunks of
    that length; only the first may be shorter. `ids` contains little-endian uint32 values. Null or
    empty text yields only `end_id`. Every row is a document, including duplicates and rows with a
    null id.
    """
    chunk_batch = partial(_chunk_batch, BytePairEncoder(tokenizer), capacity, end_id)
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(select_id_and_text(docs), chunk_batch, schema)


def pack_chunks(
    chunks: DataFrame, capacity: int = 2048, max_groups: int = 48
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` within it, overwriting those columns.

    Chunks need `doc_id`, `piece` and a `length` from 1 to `capacity`. Sequences are numbered from 0
    and filled without gaps. Chunks of equal length are assigned in (`doc_id`, `piece`) order. The
    planner rounds long chunks to at most `max_groups` sizes. Empty input yields no rows.
    """
    unassigned = chunks.drop("sequence_id", "offset")
    rows = stored(
        unassigned.select("length", "doc_id", "piece", struct("*").alias("row"))
    )
    length_counts = dict(rows.groupBy("length").count().collect())
    if any(length is None or not 1 <= length <= capacity for length in length_counts):
        raise ValueError(f"a piece must have 1 to {capacity} tokens")
    slots = _build_slots(
        chunks.sparkSession, plan_sequences(length_counts, capacity, max_groups)
    )

    rank = ordered.total(1, inclusive=False)
    ranked = ordered.with_cumulative_aggregates(
        rows, ["length"], ["doc_id", "piece"], rank=rank
    )
    in_rank_range = expr("rank >= first_rank AND rank < end_rank")
    return lookup(ranked, slots, ["length"], condition=in_rank_range).selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def build_sequences(packed: DataFrame) -> DataFrame:
    """Build one training row per `sequence_id`, with `ids` and per-chunk `doc_ids`, `lengths`."""
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _chunk_batch(
    encoder: BytePairEncoder, capacity: int, end_id: int, batch: pa.RecordBatch
) -> Columns:
    ids, offsets = encoder.encode(batch["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False)
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    ends = (
        doc_lengths[doc_indices]
        - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity
    )
    starts = np.maximum(ends - capacity, 0)
    return {
        "doc_id": batch["doc_id"].take(doc_indices),
        "piece": chunk_indices,
        "start": starts,
        "length": ends - starts,
        "ids": to_binary_array(ids, sizes_to_offsets(ends - starts)),
    }


def _build_slots(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Build a lookup table of chunk rank ranges for each sequence configuration and length."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for lengths, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            first_rank, next_rank[length] = (
                next_rank[length],
                next_rank[length] + per_sequence * count,
            )
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            offset += per_sequence * length
        sequence_id += count
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    slots_df = spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))
    return broadcast(slots_df) if len(slots) <= _MAX_BROADCAST_SLOTS else slots_df
