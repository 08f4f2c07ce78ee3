"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` is the directory containing the `documents` and `labels` tables. Every stage except the
last preserves its input columns. Rows with a null `doc_id` cannot be tracked and are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, struct

from jobmart.llm.batches import quoted_columns
from jobmart.llm.exact_dedup import find_exact_duplicates
from jobmart.llm.jaccard_join import near_duplicates
from jobmart.llm.queries import packing_layout, train_toxicity_model
from jobmart.llm.stages import stored
from jobmart.llm.substring_dedup import remove_duplicate_substrings
from jobmart.llm.toxicity import filter_non_toxic
from jobmart.sources.scratch import tidy


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents predicted to be toxic. Null and empty texts are scored as non-toxic.

    The model is trained on the labelled documents in `sf_dir`, so `docs` does not need labels.
    """
    return filter_non_toxic(
        docs, train_toxicity_model(_read_documents(spark, sf_dir), sf_dir)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Null text is treated as empty."""
    kept_ids = find_exact_duplicates(docs).where("kept").select("doc_id")
    return _filter_by_doc_ids(docs, kept_ids).dropDuplicates(["doc_id"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are not clustered."""
    return _filter_by_doc_ids(
        docs, near_duplicates(docs).where("doc_id = component_id").select("doc_id")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, and drop fully duplicated documents.

    Texts without duplicate passages are unchanged, except that null becomes an empty string.
    """
    row_struct = struct(*quoted_columns(docs.drop("text").columns)).alias("row")
    deduped = remove_duplicate_substrings(docs.select("doc_id", "text", row_struct))
    remaining = deduped.where("n_removed = 0 OR n_removed < n_words").select(
        "row.*", "text"
    )
    return remaining.withColumn("n_chars", length("text").cast("long")).select(
        quoted_columns(docs.columns)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. An empty text counts as one token."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


@tidy
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each stage's output as Parquet."""
    docs = _read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _filter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return docs.join(doc_ids, "doc_id", "left_semi").select(
        quoted_columns(docs.columns)
    )
