"""Build small DataFrames, such as job summaries, from literal rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from plan literals, avoiding Python workers and time zone conversion."""
    records = array(*(struct(*map(_literal, row)) for row in rows))
    typed_records = records.cast(ArrayType(StructType.fromDDL(schema)))
    return (
        spark.range(1, numPartitions=1).select(inline(typed_records)).limit(len(rows))
    )


def _literal(value: object) -> Column:
    return lit(value.isoformat() if isinstance(value, date) else value)
