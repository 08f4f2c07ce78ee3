"""Graph algorithms over a DataFrame of edges with the columns `src` and `dst`.

Each algorithm iterates to convergence and supports cycles and arbitrary depth. Every iteration is
materialized to shared storage to truncate lineage, so losing an executor only requires recomputing
part of one iteration.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from jobmart.operators.skew import lookup
from jobmart.parallel import run_in_parallel
from jobmart.sources.scratch import materialize, materialize_all, tidy

# A jump (shortcut edge) spans up to 2^20 edges; longer paths need multiple jumps.
_JUMP_LEVELS = 20


@tidy
def shortest_paths(
    seeds: DataFrame, edges: DataFrame, avoid_origin: bool = False
) -> DataFrame:
    """Return the minimum `cost` from each `origin` to every reachable `node`.

    Paths start from the `seeds` rows (origin, node, cost), and each edge adds its `weight`, which
    must be non-negative. With `avoid_origin`, paths that visit their own origin are excluded.
    """
    seeds, edges = materialize_all(
        seeds.selectExpr("origin", "node", "CAST(cost AS BIGINT) AS value"),
        edges.selectExpr("src", "dst", "CAST(weight AS BIGINT) AS weight"),
    )
    costs = _propagate_min_values(seeds, edges, "value + weight")
    if avoid_origin:
        # A jump may pass through the origin, so recompute self-reachable origins without jumps.
        cyclic_origins = costs.where("origin = node").select("origin")
        cyclic_seeds = lookup(seeds, cyclic_origins, ["origin"], "left_semi")
        recomputed = _propagate_min_values(
            cyclic_seeds, edges, "value + weight", "origin != node", jump_levels=0
        )
        costs = lookup(costs, cyclic_origins, ["origin"], "left_anti").unionByName(
            recomputed
        )
    return costs.withColumnRenamed("value", "cost")


def compute_min_hops(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the minimum number of `hops` from each origin's seed nodes to every reachable node."""
    paths = shortest_paths(
        seeds.withColumn("cost", lit(0)), edges.withColumn("weight", lit(1))
    )
    return paths.selectExpr("origin", "node", "CAST(cost AS INT) AS hops")


@tidy
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node of its weakly connected `component`.

    The minimum node itself is omitted from the result.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which never add edges and
    link every node directly to the minimum node in a logarithmic number of iterations.
    """
    links = edges.selectExpr("greatest(src, dst) AS node", "least(src, dst) AS other")
    links = materialize(links.where("node != other").distinct())
    while not _is_star_forest(links):
        bidirectional = links.union(links.select("other", "node"))
        large_star = _with_min_neighbour(bidirectional).where("other > node")
        large_star = materialize(
            large_star.selectExpr("other AS node", "least AS other").distinct()
        )
        small_star = _with_min_neighbour(large_star)
        small_star = small_star.selectExpr(
            "if(other = least, node, other) AS node", "least AS other"
        )
        links = materialize(small_star.distinct())
    return links.withColumnRenamed("other", "component")


@tidy
def loops(edges: DataFrame) -> DataFrame:
    """Return each `node` on a cycle, with its strongly connected component's minimum as `loop`.

    Each node is labelled with its minimum upstream and downstream nodes. If the two match, the
    node belongs to that node's component. An edge between differently labelled nodes cannot be on
    a cycle. Resolved nodes and such edges are removed, and the remaining graph is relabelled.
    """
    edges = materialize(edges.select("src", "dst").distinct())
    cycle_nodes = edges.where("src = dst").selectExpr("src AS node", "src AS loop")
    remaining = _prune_dead_ends(edges.where("src != dst"))
    while not remaining.isEmpty():
        labels = _compute_reachability_labels(remaining)
        same_label_edges = lookup(
            remaining, labels.withColumnRenamed("node", "src"), ["src"]
        )
        same_label_edges = lookup(
            same_label_edges,
            labels.withColumnRenamed("node", "dst"),
            ["dst", "up", "down"],
        )
        same_label_edges = materialize(same_label_edges)
        cycle_nodes = cycle_nodes.union(
            same_label_edges.where("up = down").select("src", "up")
        )
        remaining = _prune_dead_ends(
            same_label_edges.where("up != down").select("src", "dst")
        )
    return materialize(cycle_nodes.groupBy("node").agg(F.min("loop").alias("loop")))


@tidy
def _propagate_min_values(
    seeds: DataFrame,
    edges: DataFrame,
    passed_on: str,
    allowed: str = "true",
    jump_levels: int = _JUMP_LEVELS,
) -> DataFrame:
    """Propagate values along edges, keeping the minimum `value` per `origin` and `node`.

    `passed_on` is the SQL expression for the value sent along an edge, and `allowed` is a SQL
    predicate that rows must satisfy. Each iteration also adds jumps of twice the previous length
    (path doubling), so a chain converges in a logarithmic number of iterations.
    """

    def relax_edges(min_values: DataFrame, links: DataFrame) -> tuple[DataFrame, bool]:
        frontier_edges = lookup(
            min_values.where("fresh").withColumnRenamed("node", "src"), links, ["src"]
        )
        candidates = frontier_edges.selectExpr(
            "origin", "dst AS node", f"{passed_on} AS value"
        )
        min_values = _keep_least(min_values, candidates.where(allowed))
        return min_values, not min_values.where("fresh").isEmpty()

    seeds, edges = materialize_all(seeds, edges)
    min_values, changed = seeds.where(allowed).withColumn("fresh", lit(True)), True
    links = jumps = edges
    for _ in range(jump_levels):
        (min_values, changed), jumps = run_in_parallel(
            edges.sparkSession,
            partial(relax_edges, min_values, links),
            partial(_double_jumps, jumps),
        )
        links = links.union(jumps)
        if not changed:
            break
    while changed:
        min_values, changed = relax_edges(min_values, links)
    return min_values.drop("fresh")


def _keep_least(known: DataFrame, offered: DataFrame) -> DataFrame:
    """Return the minimum value per origin and node, flagging new or improved values as `fresh`."""
    combined = known.selectExpr("origin", "node", "value", "value AS known")
    combined = combined.unionByName(offered, allowMissingColumns=True)
    is_updated = expr("NOT (min(value) <=> min(known)) AS fresh")
    return materialize(
        combined.groupBy("origin", "node").agg(
            F.min("value").alias("value"), is_updated
        )
    )


def _double_jumps(jumps: DataFrame) -> DataFrame:
    """Return the minimum-weight two-jump paths, skipping those via hubs to limit join fan-out."""
    endpoints = jumps.selectExpr(
        "stack(2, dst, 1D, 0D, src, 0D, 1D) AS (via, arrives, leaves)"
    )
    is_hub = expr("sum(arrives) * sum(leaves) > count(*) AS is_hub")
    hubs = endpoints.groupBy("via").agg(is_hub).where("is_hub")
    incoming = lookup(jumps.toDF("src", "via", "first"), hubs, ["via"], "left_anti")
    pairs = lookup(incoming, jumps.toDF("via", "dst", "second"), ["via"]).where(
        "src != dst"
    )
    return materialize(
        pairs.groupBy("src", "dst").agg(expr("min(first + second) AS weight"))
    )


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    min_neighbours = links.groupBy("node").agg(expr("least(node, min(other)) AS least"))
    return lookup(links, min_neighbours, ["node"])


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = links.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_greater)"
    )
    node_flags = endpoints.groupBy("node").agg(
        expr("any(is_greater) AND count(*) > 1 AS tangled")
    )
    return node_flags.where("tangled").isEmpty()


def _prune_dead_ends(edges: DataFrame) -> DataFrame:
    with_predecessor = lookup(edges, edges.selectExpr("dst AS src").distinct(), ["src"])
    return materialize(
        lookup(with_predecessor, edges.selectExpr("src AS dst").distinct(), ["dst"])
    )


def _compute_reachability_labels(edges: DataFrame) -> DataFrame:
    """Return each node's minimum ancestor (`up`) and descendant (`down`), including itself."""
    directed = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, a, b)"
    )
    tag_direction = "named_struct('forward', forward, 'id', {})".format
    min_labels = _propagate_min_values(
        directed.selectExpr("forward", "explode(array(a, b)) AS id").selectExpr(
            "0 AS origin", f"{tag_direction('id')} AS node", "id AS value"
        ),
        directed.selectExpr(
            f"{tag_direction('a')} AS src",
            f"{tag_direction('b')} AS dst",
            "0L AS weight",
        ),
        "value",
    )
    return min_labels.groupBy(col("node.id").alias("node")).agg(
        expr("min(value) FILTER (WHERE node.forward) AS up"),
        expr("min(value) FILTER (WHERE NOT node.forward) AS down"),
    )
