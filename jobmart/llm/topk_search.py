"""Exact top-k inner-product search by no-random-access aggregation (Fagin, Lotem and Naor, 2001).

Candidates are hash-partitioned into shards and queries into blocks. Each task handles one pair: it
sorts the shard into one list per dimension and direction, then scans all lists from the top. The
scanned entries give lower and upper bounds on each candidate's score. A query terminates once no
other candidate's upper bound reaches the k-th best lower bound. Spark then merges the top k
results from every shard.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from jobmart.llm.batches import Columns, arrow_schema, to_arrow_table

_MATCH_SCHEMA = "query_id long, vec_id long, score long"
_INT64_INFO = np.iinfo(np.int64)


def quantise_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return each `vec_id` with its `embedding` quantised to a `vector` of floor(scale * x).

    Rows with a null ID, a null embedding, or a null or non-finite component are dropped.
    """
    components = col("embedding").cast("array<double>")
    all_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = transform(components, lambda x: floor(x * scale))
    valid_df = embeddings.where(col("vec_id").isNotNull() & all_finite)
    return valid_df.select(col("vec_id").cast("long"), vector.alias("vector"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 4096,
    block_rows: int = 512,
) -> DataFrame:
    """Return the `k` candidates with the highest inner product for each query.

    Both inputs have a `vec_id` and an integer `vector`. The output has `query_id`, a 1-based
    `rank`, `vec_id` and `score`. Self-matches are excluded, and all candidates are returned if
    there are fewer than `k`. Ties go to the smaller ID, duplicate rows count once, shorter vectors
    are zero-padded, and scores are clamped to the 64-bit integer range.
    """
    n_shards = max(1, math.ceil(candidates.count() / shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    query_df = queries.select(
        "vec_id",
        "vector",
        _explode_partition_ids(n_shards, "shard"),
        _hash_partition_id(n_blocks, "block"),
    )
    candidate_df = candidates.select(
        "vec_id",
        "vector",
        _hash_partition_id(n_shards, "shard"),
        _explode_partition_ids(n_blocks, "block"),
    )
    schema = arrow_schema(_MATCH_SCHEMA)
    cogrouped = query_df.groupBy("shard", "block").cogroup(
        candidate_df.groupBy("shard", "block")
    )
    matches = cogrouped.applyInArrow(
        lambda block, shard: to_arrow_table(_search_shard(block, shard, k), schema),
        _MATCH_SCHEMA,
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        f"rank <= {k}"
    )


class SortedLists:
    """A shard stored as descending lists of (value, candidate), with sequential access only."""

    def __init__(self, values: np.ndarray):
        self._candidates = np.argsort(-values, axis=1)
        self._values = np.take_along_axis(values, self._candidates, axis=1)
        self.length, self.depth = values.shape[1], 0
        # Lower bounds: each candidate's value if already read, otherwise the list's minimum.
        self.at_least = np.repeat(self._values[:, -1:], self.length, axis=1)

    def read_to(self, depth: int) -> None:
        """Advance every list until its first `depth` entries have been read."""
        unread = slice(self.depth, depth)
        np.put_along_axis(
            self.at_least, self._candidates[:, unread], self._values[:, unread], 1
        )
        self.depth = depth

    @property
    def at_most(self) -> np.ndarray:
        """Upper bounds: each candidate's value if read, otherwise the list's last read value."""
        return np.maximum(self.at_least, self._values[:, self.depth - 1, None])


def top_k_candidates(lists: SortedLists, weights: np.ndarray, k: int) -> np.ndarray:
    """Return the top `k` candidates by weighted sum for each row of non-negative weights.

    Bounds are checked each time half of the remaining entries have been read. Ties go to the
    earlier candidate, whose position is encoded as the least significant digit of both bounds.
    """
    size = lists.length
    weights = weights * size
    tiebreaker = np.arange(size)[::-1]
    top_indices = np.empty((len(weights), k), np.int64)
    pending = np.arange(len(weights))
    while len(pending):
        lists.read_to(
            min(size, lists.depth + max((size - lists.depth) // 2, size // 32, 1))
        )
        lower_bounds = weights[pending] @ lists.at_least + tiebreaker
        threshold = np.partition(lower_bounds, size - k, axis=1)[:, size - k, None]
        may_qualify = weights[pending] @ lists.at_most + tiebreaker >= threshold
        is_done = may_qualify.sum(axis=1) == k
        top_indices[pending[is_done]] = np.nonzero(may_qualify[is_done])[1].reshape(
            -1, k
        )
        pending = pending[~is_done]
    return top_indices


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> Columns:
    """Return the top matches in one shard for one block of queries."""
    if not block.num_rows or not shard.num_rows:
        return {"query_id": [], "vec_id": [], "score": []}
    max_lengths = (
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (block, shard)
    )
    n_dims = max(1, *max_lengths)
    (query_ids, queries), (vec_ids, vectors) = _to_padded_matrix(
        block, n_dims
    ), _to_padded_matrix(shard, n_dims)
    # Doubles multiply fastest and are exact below 2^53; otherwise fall back to Python integers.
    product_bound = math.prod(
        1 + max(int(matrix.max()), -int(matrix.min())) for matrix in (queries, vectors)
    )
    dtype = np.float64 if product_bound * n_dims * len(vec_ids) < 2**53 else object
    queries, vectors = queries.astype(dtype), vectors.astype(dtype)

    # Negative query components scan their dimension in reverse order.
    lists = SortedLists(np.concatenate([vectors.T, -vectors.T]))
    weights = np.maximum(np.concatenate([queries, -queries], axis=1), 0)
    # Fetch one extra candidate, since the results may include a self-match.
    top_indices = top_k_candidates(lists, weights, min(k + 1, len(vec_ids)))

    # Finish the scan, since exact scores need the top candidates' unread components.
    lists.read_to(lists.length)
    scores = (lists.at_least.T[top_indices] * weights[:, None, :]).sum(axis=2)
    match_query_ids = np.repeat(query_ids, top_indices.shape[1])
    match_vec_ids = vec_ids[top_indices.ravel()]
    scores = np.clip(scores.ravel(), _INT64_INFO.min, _INT64_INFO.max).astype(np.int64)
    not_self = match_query_ids != match_vec_ids
    return {
        "query_id": match_query_ids[not_self],
        "vec_id": match_vec_ids[not_self],
        "score": scores[not_self],
    }


def _to_padded_matrix(table: pa.Table, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct IDs in ascending order and their zero-padded vectors."""
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    matrix = np.zeros((table.num_rows, n_dims), np.int64)
    matrix[np.arange(n_dims) < lengths[:, None]] = pc.list_flatten(
        table["vector"]
    ).to_numpy()
    ids, first_indices = np.unique(table["vec_id"].to_numpy(), return_index=True)
    return ids, matrix[first_indices]


def _hash_partition_id(n_partitions: int, name: str) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int").alias(name)


def _explode_partition_ids(n_partitions: int, name: str) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1))).alias(name)
