"""Tests that corpus queries with reference SQL return the same schema and rows as that SQL."""

import duckdb
import pytest

from jobmart.llm import queries
from tests.comparing import assert_df_equal


@pytest.mark.parametrize(
    "name", ["exact_dedup", "topk_search", "jaccard_join", "substring_dedup"]
)
def test_query_matches_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{sample}/{table}.parquet").create_view(table)
        expected = connection.sql(queries.reference_sql(name)).to_arrow_table()
    assert expected.num_rows > 0
    assert_df_equal(getattr(queries, name)(spark, sample), expected)
