"""Size-limited stratified sampling of labelled texts for classifier training."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    length,
    row_number,
    substring,
    xxhash64,
)

from jobmart.llm.stages import stored

MAX_LABELS = 256


def sample_by_label(
    docs: DataFrame, labels: DataFrame, max_rows: int, byte_budget: int
) -> DataFrame:
    """Sample at most `max_rows` texts and 2 * `byte_budget` bytes per `label`, ranked by `place`.

    `labels` has the columns `doc_id` and `label`; null labels and empty texts are skipped.
    Documents are taken in id hash order until a limit is reached, so the sample is independent of
    partitioning and only the selected documents' text is shuffled. A text longer than
    `byte_budget` is truncated to that length.
    """
    window = Window.partitionBy("label").orderBy(xxhash64("doc_id"), "doc_id")
    sampled = select_sample_candidates(labels, max_rows).withColumn(
        "place", row_number().over(window)
    )
    sampled = stored(sampled.where(f"place <= {max_rows}"))

    truncated = substring(col("text").cast("string").cast("binary"), 1, byte_budget)
    texts = docs.select("doc_id", truncated.alias("text")).join(
        broadcast(sampled), "doc_id"
    )
    size = length("text")
    offset = F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - size
    in_budget = (
        texts.where(size > 0)
        .withColumn("before", offset)
        .where(col("before") < byte_budget)
    )
    return in_budget.select("label", "place", "text")


def select_sample_candidates(labels: DataFrame, max_rows: int) -> DataFrame:
    """Select the lowest-hash ids per `label`: somewhat more than `max_rows`, or all if fewer exist.

    Hashes are uniformly distributed, so a hash cutoff can be estimated from the label's count.
    Selection is then a filter, and even a large label sends few ids to the task that ranks them.
    """
    labels = labels.select("doc_id", "label").dropna()
    counts = labels.groupBy("label").agg(
        approx_count_distinct("doc_id", 0.04).alias("size")
    )
    counts = stored(counts)
    if counts.count() > MAX_LABELS:
        raise ValueError(f"a classifier can learn at most {MAX_LABELS} labels")
    # Allow five standard errors each for the approximate count and the number of ids selected.
    target_rows = 1.2 * max_rows + 5 * math.sqrt(max_rows) + 25
    quantile = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = labels.join(broadcast(counts), "label").where(
        quantile * col("size") <= target_rows
    )
    return candidates.select("doc_id", "label").distinct()


def texts_by_label(sample: pa.Table) -> dict[object, list[bytes]]:
    """Group texts by label and deduplicate them, preserving sample order."""
    texts = defaultdict(dict)
    for row in sample.sort_by("place").to_pylist():
        texts[row["label"]][row["text"]] = None
    return {label: list(unique_texts) for label, unique_texts in texts.items()}
