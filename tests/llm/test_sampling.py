"""Tests that stratified samples are bounded per label and independent of partitioning."""

import pytest
from pyspark.sql.functions import xxhash64

from jobmart.llm.sampling import MAX_LABELS, select_sample_candidates, sample_by_label


def make_labelled_df(spark, num_partitions: int):
    return spark.range(60_000, numPartitions=num_partitions).selectExpr(
        "id AS doc_id", "string(id) AS text", "if(id < 7, 'rare', 'usual') AS label"
    )


def test_candidates_are_bounded_for_frequent_labels_and_complete_for_rare_labels(spark):
    docs_df = make_labelled_df(spark, 16)
    duplicates_df = spark.range(50_000).selectExpr("0L", "'0'", "'rare'")
    candidate_counts = dict(
        select_sample_candidates(docs_df.union(duplicates_df), 200)
        .groupBy("label")
        .count()
        .collect()
    )
    assert candidate_counts["rare"] == 7 and 200 <= candidate_counts["usual"] < 450


@pytest.mark.parametrize("partitions", [1, 16])
def test_sample_takes_first_rows_in_hash_order(spark, partitions):
    docs_df = make_labelled_df(spark, partitions)
    sample_df = (
        sample_by_label(docs_df, docs_df, 200, 1 << 20)
        .where("label = 'usual'")
        .orderBy("place")
    )
    expected_df = (
        docs_df.where("label = 'usual'").orderBy(xxhash64("doc_id")).limit(200)
    )
    assert [row.text.decode() for row in sample_df.collect()] == [
        row.text for row in expected_df.collect()
    ]


def test_rejects_too_many_labels(spark):
    with pytest.raises(ValueError, match="at most"):
        select_sample_candidates(
            spark.range(MAX_LABELS + 1).selectExpr("id AS doc_id", "id AS label"), 10
        )
