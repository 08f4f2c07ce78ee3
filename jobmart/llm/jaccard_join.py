"""Exact Jaccard similarity self-join that clusters near-duplicate documents using prefix trees.

Prefix filtering: with tokens sorted in a global order, two similar sets must share a token in their
prefixes. Spark groups sets that share a prefix token into blocks of bounded size, and a `SetTrie`
finds the edges in each block. Two passes avoid an O(n^2) cost for a cluster of n near duplicates:

1. Assign each set to at most two blocks, keyed by its most frequent prefix token. This connects
   almost all of a duplicate cluster, regardless of its size.
2. For each prefix token that still spans multiple components, compare the sets outside the largest
   component with all sets that have the token, block by block. Only pairs already known to be
   connected are skipped.

Use `find_similar_pairs` to get the edges themselves, listed between classes of identical sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    max_by,
    pmod,
    sequence,
    sha2,
    struct,
    to_json,
    xxhash64,
)

from jobmart.llm.batches import Columns, sizes_to_offsets, map_groups
from jobmart.llm.set_trie import SetTrie
from jobmart.llm.shingle_sets import build_ordered_sets
from jobmart.llm.stages import stored
from jobmart.operators.graphs import connected_components
from jobmart.operators.skew import lookup
from jobmart.sources.scratch import tidy


@tidy
def near_duplicates(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 256,
    task_shingles: int = 1_000_000,
    common_from: int = 10_000,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and `component_id`, the minimum id in its component.

    A document's set contains its distinct shingles of `words` words, with ASCII letters lowercased;
    a shorter text is a single shingle. Two documents share an edge if their Jaccard similarity is
    at least `threshold`. Null or blank text has an empty set and no edges. Duplicate rows count
    once, and rows with a null id are ignored. The other arguments only affect task sizes.
    """
    min_similarity = _as_fraction(threshold)
    sizes, sets = build_ordered_sets(docs, words, task_shingles, common_from)
    sets = _filter_candidate_sets(sets, sizes, min_similarity)
    prefixes = stored(_prefix_tokens(sets, min_similarity))

    components = connected_components(
        _find_edges(_build_initial_blocks(prefixes, block_sets), sets, min_similarity)
    )
    cross_blocks = _build_cross_component_blocks(
        _with_component(prefixes, components, "doc_id"), block_sets
    )
    merged = connected_components(_find_edges(cross_blocks, sets, min_similarity))

    clustered = _with_component(
        _with_component(sizes, components, "doc_id"), merged, "member"
    )
    return stored(
        clustered.selectExpr("doc_id", "size AS n_shingles", "member AS component_id")
    )


@dataclass(frozen=True)
class SimilarPairs:
    """Similarity join result, with identical sets collapsed into equivalence classes.

    `members` maps each `doc_id` to its `class_id`, the minimum id with the same set. `pairs` has
    one row per pair of similar classes: `left_id` (the smaller id), `right_id` and `similarity`.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return each `doc_id` with `class_id` and `n_links`, its number of similar documents."""
        sizes = self.members.groupBy("class_id").count()
        both_directions = (
            "stack(2, left_id, right_id, right_id, left_id) AS (class_id, other)"
        )
        inter_class = lookup(
            self.pairs.selectExpr(both_directions),
            sizes.toDF("other", "count"),
            ["other"],
        )
        intra_class = sizes.withColumn("count", col("count") - 1)
        links = intra_class.unionByName(inter_class.drop("other")).groupBy("class_id")
        return lookup(
            self.members, links.agg(F.sum("count").alias("n_links")), ["class_id"]
        )


def find_similar_pairs(
    docs: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 256,
    task_shingles: int = 1_000_000,
    common_from: int = 10_000,
) -> SimilarPairs:
    """Find all similar pairs as defined by `near_duplicates`. Each empty set is its own class.

    Exact duplicates cost one row each, but n distinct near duplicates produce up to n^2 / 2 pairs,
    which are computed in blocks of bounded size. For deduplication, `near_duplicates` is much
    cheaper.
    """
    min_similarity = _as_fraction(threshold)
    sizes, sets = build_ordered_sets(docs, words, task_shingles, common_from)
    sets = _filter_candidate_sets(sets, sizes, min_similarity)
    members = _with_component(sizes, _find_identical_sets(sets), "doc_id")
    members = stored(members.selectExpr("doc_id", "member AS class_id"))
    distinct_sets = sets.join(members.where("doc_id = class_id"), "doc_id", "left_semi")
    return SimilarPairs(members, _find_pairs(distinct_sets, min_similarity, block_sets))


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _filter_candidate_sets(
    sets: DataFrame, sizes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep sets that share enough shingles with the rest of the corpus to reach the threshold."""
    return stored(
        sets.join(sizes, "doc_id").where(_meets_min_overlap(col("shared"), threshold))
    )


def _meets_min_overlap(overlap: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= col("size") * threshold.numerator


def _prefix_tokens(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each `token` that could be the first one a `doc_id` shares with a similar document."""

    def extend_prefix(acc: Column, token: Column) -> Column:
        in_prefix = _meets_min_overlap(acc["rest"], threshold).cast("int")
        remaining = acc["rest"] - token["weight"]
        return struct(
            (acc["length"] + in_prefix).alias("length"), remaining.alias("rest")
        )

    initial = struct(lit(0).alias("length"), col("shared").alias("rest"))
    length = aggregate("tokens", initial, extend_prefix)["length"]
    prefixes = sets.select(
        "doc_id", explode(F.slice("tokens.token", 1, length)).alias("token")
    )
    token_counts = prefixes.groupBy("token").agg(count("*").alias("holders"))
    return lookup(prefixes, token_counts.where("holders > 1"), ["token"])


def _build_initial_blocks(prefixes: DataFrame, block_sets: int) -> DataFrame:
    """Block sets by most frequent prefix token, hashing large groups twice so blocks overlap."""
    top_token = F.max(struct("holders", "token")).alias("best")
    blocking_keys = prefixes.groupBy("doc_id").agg(top_token).select("doc_id", "best.*")
    salt = explode(sequence(lit(0), (col("holders") > block_sets).cast("int")))
    block = pmod(xxhash64("doc_id", "deal"), ceil(col("holders") / block_sets))
    return blocking_keys.withColumn("deal", salt).select(
        xxhash64("token", "deal", block).alias("block"),
        "doc_id",
        col("doc_id").alias("member"),
    )


def _build_cross_component_blocks(prefixes: DataFrame, block_sets: int) -> DataFrame:
    """Build blocks covering all pairs of sets in different components that share a prefix token."""
    component_counts = (
        prefixes.groupBy("token", "holders", "member").count().where("count < holders")
    )
    largest = component_counts.groupBy("token").agg(
        max_by("member", struct("count", "member")).alias("family")
    )
    # Tokens with the same largest component share a `family` key; each set is sent once per key.
    sets = lookup(prefixes, largest, ["token"]).select("family", "doc_id", "member")
    sets = stored(sets.distinct())
    outside_largest = col("member") != col("family")
    grids = sets.groupBy("family").agg(
        ceil(count_if(outside_largest) / block_sets).alias("height"),
        ceil(count("*") / block_sets).alias("width"),
    )
    with_grid = lookup(sets, grids, ["family"])
    columns = with_grid.withColumn("row", expr("explode(sequence(0, height - 1))"))
    columns = columns.withColumn("column", expr("pmod(xxhash64(doc_id), width)"))
    rows = with_grid.where(outside_largest).withColumn(
        "column", expr("explode(sequence(0, width - 1))")
    )
    rows = rows.where("column != pmod(xxhash64(doc_id), width)")
    rows = rows.withColumn("row", expr("pmod(xxhash64(doc_id), height)"))
    return columns.unionByName(rows).select(
        xxhash64("family", "row", "column").alias("block"), "doc_id", "member"
    )


def _find_edges(blocks: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    blocked_sets = blocks.join(sets.select("doc_id", "size", "tokens"), "doc_id")
    find_edges = partial(_find_block_edges, threshold)
    return stored(map_groups(blocked_sets, ["block"], find_edges, "src long, dst long"))


def _find_block_edges(threshold: Fraction, block: pa.Table) -> Columns:
    trie = SetTrie(threshold)
    for ranked_set in _iter_ranked_sets(block.sort_by("member")):
        trie.add(*ranked_set)
    edges = trie.links()
    return {"src": list(edges), "dst": list(edges.values())}


def _iter_ranked_sets(
    block: pa.Table,
) -> Iterator[tuple[int, int, list[int], list[int]]]:
    """Yield each row's member, size, token ranks (following the global order) and weights."""
    sets = block["tokens"].combine_chunks()
    frequencies, tokens, weights = (
        field.to_numpy() for field in sets.flatten().flatten()
    )
    unique_tokens, first_indices, inverse = np.unique(
        tokens, return_index=True, return_inverse=True
    )
    ranks = np.argsort(np.lexsort((unique_tokens, frequencies[first_indices])))[inverse]
    spans = pairwise(sizes_to_offsets(sets.value_lengths().to_numpy()))
    for member, size, span in zip(
        block["member"].to_pylist(), block["size"].to_pylist(), spans
    ):
        yield member, size, ranks[slice(*span)].tolist(), weights[slice(*span)].tolist()


def _find_identical_sets(sets: DataFrame) -> DataFrame:
    """Map each `doc_id` whose shingles are all shared to the minimum id with an identical set."""
    content_hash = sha2(to_json("tokens"), 256).alias("content")
    fully_shared = sets.where("shared = size").select("doc_id", content_hash)
    min_ids = fully_shared.groupBy("content").agg(F.min("doc_id").alias("least"))
    return lookup(fully_shared, min_ids, ["content"]).drop("content")


@tidy
def _find_pairs(sets: DataFrame, threshold: Fraction, block_sets: int) -> DataFrame:
    sets = stored(sets)
    blocks = _build_pair_blocks(stored(_prefix_tokens(sets, threshold)), block_sets)
    blocked_sets = blocks.join(
        sets.selectExpr("doc_id AS member", "size", "tokens"), "member"
    )
    schema = "left_id long, right_id long, similarity double"
    pairs = map_groups(
        blocked_sets,
        ["family", "row", "column"],
        partial(_find_block_pairs, threshold),
        schema,
    )
    return stored(pairs.distinct())


def _build_pair_blocks(prefixes: DataFrame, block_sets: int) -> DataFrame:
    """Build blocks covering all pairs of sets that share a prefix token.

    Tokens with the same minimum `doc_id` share a `family` key, and each set is sent once per key.
    Each family is hash-partitioned, and a block contains the two partitions `row` and `column`.
    """
    min_ids = prefixes.groupBy("token").agg(F.min("doc_id").alias("family"))
    sets = lookup(prefixes, min_ids, ["token"]).selectExpr("family", "doc_id AS member")
    sets = stored(sets.distinct())
    partition_counts = sets.groupBy("family").agg(
        ceil(count("*") / block_sets).alias("parts")
    )
    replicated = lookup(sets, partition_counts, ["family"]).selectExpr(
        "*",
        "pmod(xxhash64(member), parts) AS part",
        "explode(sequence(0, parts - 1)) AS other",
    )
    return replicated.selectExpr(
        "family",
        "least(part, other) AS row",
        "greatest(part, other) AS column",
        "part",
        "member",
    )


def _find_block_pairs(threshold: Fraction, block: pa.Table) -> Columns:
    """Index partition `row` in a trie and probe it with partition `column` (possibly the same)."""
    block = block.sort_by("part")
    row = block["row"][0].as_py()
    column = block["column"][0].as_py()
    trie = SetTrie(threshold)
    pairs = {"left_id": [], "right_id": [], "similarity": []}
    for partition, (member, *set_data) in zip(
        block["part"].to_pylist(), _iter_ranked_sets(block)
    ):
        if partition == column:
            for other, similarity in trie.probe(member, *set_data):
                pairs["left_id"].append(min(member, other))
                pairs["right_id"].append(max(member, other))
                pairs["similarity"].append(similarity)
        if partition == row:
            trie.store(member, *set_data)
    return pairs


def _with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Set `member` to the component id of `node_col`, or to the node's own id if it is isolated."""
    joined = lookup(df, components.toDF(node_col, "component"), [node_col], "left")
    return joined.withColumn("member", coalesce("component", node_col)).drop(
        "component"
    )
