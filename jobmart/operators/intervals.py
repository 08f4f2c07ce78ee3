"""Time range joins implemented as equi-joins on time buckets.

Joining on the job alone and then filtering by range compares all pairs of a job's rows in a single
task. Adding a time bucket to the join key limits comparisons to rows that are close in time and
distributes a high-volume job across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    broadcast,
    col,
    collect_list,
    collect_set,
    explode,
    explode_outer,
    expr,
    greatest,
    inline_outer,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from jobmart.functions.numbers import int_div
from jobmart.functions.times import WEEK, to_seconds
from jobmart.operators.skew import get_hot_group_threshold, find_hot_groups, lookup

# Each key gets one bucket per week, unless that week has at least this many points and spans.
_DENSE_ROW_THRESHOLD = 1024
_SPANS_PER_BUCKET = 4


def join_points_to_spans(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
    one_per: Sequence[str] = (),
    distinct_spans: bool = False,
) -> DataFrame:
    """Join each point to every span with the same keys that contains it, bounds inclusive.

    With `one_per`, points are deduplicated on the keys, time and those columns, keeping the first
    when sorted by the remaining columns. With `distinct_spans`, spans are deduplicated too.
    Key types must match on both sides. `crowded` flags weeks split into multiple buckets.
    """
    pairs = nearby_spans(points, spans, keys, at, start, end, one_per, distinct_spans)
    return pairs.where(col(at).between(col(start), col(end)))


def nearby_spans(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    at: str,
    start: str,
    end: str,
    one_per: Sequence[str] = (),
    distinct_spans: bool = False,
) -> DataFrame:
    """Return the candidate pairs for `join_points_to_spans`.

    Each point is paired once with every span that overlaps its `bucket`. Points are collected into
    one array per bucket, so they are shuffled once and without repeating the keys.
    """
    # Hash collisions are harmless: the colliding weeks just share a bucket width.
    week_hash = xxhash64(*keys, "_week")
    join_keys = [*keys, "bucket"]
    fields = [
        name
        for name in dict.fromkeys([at, *one_per, *points.columns])
        if name not in keys
    ]
    points = _drop_nulls(points, *keys, at).withColumn("_from", to_seconds(at))
    points = points.withColumn("_week", int_div("_from", WEEK) * WEEK)
    spans = _split_spans_by_week(_drop_nulls(spans, *keys, start, end), start, end)
    widths = broadcast(_compute_bucket_widths(points, spans, week_hash))
    points, spans = (
        df.join(widths, week_hash == col("_hash"), "left")
        .fillna(WEEK, "_width")
        .withColumn("bucket", expr("coalesce(_from - (_from - _week) % _width, 0)"))
        for df in (points, spans)
    )
    spans = spans.withColumn(
        "bucket", expr("explode_outer(sequence(bucket, _to, _width))")
    )
    spans = spans.withColumn("crowded", col("_width") < WEEK)
    spans = spans.drop("_hash", "_week", "_width", "_from", "_to")
    if distinct_spans:
        span_set = collect_set(struct(spans.drop(*join_keys).columns)).alias("_spans")
        spans = (
            spans.groupBy(join_keys)
            .agg(span_set)
            .select(*join_keys, inline_outer("_spans"))
        )

    collect_fn = collect_set if one_per else collect_list
    point_arrays = points.groupBy(join_keys).agg(
        sort_array(collect_fn(struct(fields))).alias("_points")
    )
    if one_per:
        is_duplicate = " AND ".join(
            f"p.`{name}` <=> _points[i - 1].`{name}`" for name in (at, *one_per)
        )
        dedup_expr = f"filter(_points, (p, i) -> if(i = 0, true, NOT ({is_duplicate})))"
        point_arrays = point_arrays.withColumn("_points", expr(dedup_expr))
    # The planner can't estimate the size of the exploded spans, so prevent it broadcasting them.
    pairs = point_arrays.join(spans.hint("merge"), join_keys)
    return pairs.select("*", inline_outer("_points")).drop("_points")


def _drop_nulls(rows: DataFrame, *names: str) -> DataFrame:
    return rows.where(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def _split_spans_by_week(spans: DataFrame, start: str, end: str) -> DataFrame:
    """Explode spans into one row per `_week`, with `_from` and `_to` (seconds) clipped to it."""
    weeks = f"sequence(_from - _from % {WEEK}, _to, {WEEK}L)"
    clipped_bounds = {
        "_from": "greatest(_from, _week)",
        "_to": f"least(_to, _week + {WEEK - 1})",
    }
    return (
        spans.withColumn("_from", to_seconds(start))
        .withColumn("_to", greatest("_from", to_seconds(end)))
        .withColumn("_week", explode_outer(expr(weeks)))
        .withColumns({name: expr(value) for name, value in clipped_bounds.items()})
    )


def _compute_bucket_widths(
    points: DataFrame, spans: DataFrame, week: Column
) -> DataFrame:
    """Compute the bucket `_width` for each week that is too dense for a single bucket.

    Targets a few spans and fewer than `_DENSE_ROW_THRESHOLD` rows per bucket on average. Buckets
    are wider only if long spans would otherwise be copied into more buckets than the week has rows.
    """
    combined = points.select(week.alias("_hash"), "_from", lit(None).alias("_to"))
    combined = combined.union(spans.select(week, "_from", "_to"))
    threshold = min(
        _DENSE_ROW_THRESHOLD, get_hot_group_threshold(combined.sparkSession)
    )
    num_buckets = f"greatest(count(_to) / {_SPANS_PER_BUCKET}, count(*) / {threshold})"
    width = f"greatest((max(_from) - min(_from) + 1) / {num_buckets}, sum(_to - _from) / count(*), 1)"
    width_agg = expr(f"floor({width}) AS _width")
    return find_hot_groups(combined, ["_hash"], width_agg, from_rows=threshold).drop(
        "group_rows"
    )


def join_first_event_within(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], at: str, seconds: int
) -> DataFrame:
    """Forward as-of join each probe to the earliest `event` within `seconds`, or null if none.

    `events` has the keys and a struct `event` whose first field is the time `at`, in whole
    seconds. Only the minimum event per second is kept, so the bucket width bounds its array size.
    """
    width = seconds + 1
    bucket = int_div("_second", width)
    candidates = (
        events.groupBy(*keys, to_seconds("event.at").alias("_second"))
        .agg(F.min("event").alias("event"))
        .withColumn("_bucket", explode(array(bucket, bucket - 1)))
        .groupBy(*keys, "_bucket")
        .agg(collect_list(struct("_second", "event")).alias("_nearby"))
    )
    probes = probes.withColumn("_second", to_seconds(at)).withColumn("_bucket", bucket)
    events_in_range = F.filter(
        "_nearby", lambda e: (e["_second"] - col("_second")).between(0, seconds)
    )
    matched = lookup(probes, candidates, [*keys, "_bucket"], "left")
    return matched.withColumn("event", array_min(events_in_range)["event"]).drop(
        "_second", "_bucket", "_nearby"
    )
