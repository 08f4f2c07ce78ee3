"""Exact deduplication as a stateful stream over a growing directory of Parquet files.

The stream keeps one RocksDB state entry per digest, with no expiry: the id and location (file and
row) of the first document with that digest. Later documents with the same digest are candidate
duplicates. Both texts are read back and compared in full, so a hash collision never merges distinct
documents. Each micro-batch adds its documents to a ledger, from which `read_duplicate_groups`
derives the current groups.

Everything runs in the JVM. Large duplicate groups are partially aggregated to one row per task
before reaching the state store, and adaptive query execution can split the resulting skewed joins.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    length,
    lower,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    translate,
    when,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from jobmart.llm.batches import select_id_and_text
from jobmart.llm.stages import settings, stored
from jobmart.operators.skew import lookup
from jobmart.sources.files import make_folder
from jobmart.sources.scratch import scratch_folder, tidy

_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Otherwise each partition's state store preallocates megabytes of disk, even when nearly empty.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of UTF-8 text as lowercase hex."""
    return sha2(text, 256)


def find_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Stage a DataFrame as Parquet, stream it, and return the `read_duplicate_groups` result."""
    source_path = scratch_folder(docs.sparkSession, "documents")
    select_id_and_text(docs).write.parquet(source_path)
    return find_exact_duplicates_in_path(docs.sparkSession, source_path)


def find_exact_duplicates_in_path(spark: SparkSession, source_path: str) -> DataFrame:
    """Stream a Parquet file or directory once with fresh state and return its duplicate groups."""
    state_dir = scratch_folder(spark, "dedup")
    start_dedup_stream(spark, source_path, state_dir).awaitTermination()
    return read_duplicate_groups(spark, state_dir)


def start_dedup_stream(
    spark: SparkSession,
    source_path: str,
    state_dir: str,
    trigger_interval: str | None = None,
    max_bytes_per_trigger: int = 256 << 30,
    digest: Callable[[Column], Column] = sha256,
) -> StreamingQuery:
    """Start a stream that adds unprocessed documents in `source_path` to the ledger in `state_dir`.

    The stream polls for new files at `trigger_interval`, or stops after processing the available
    files if no interval is given. It can be stopped and restarted at any time. Source files must
    not be moved or deleted after they are read.
    """
    schema = spark.read.parquet(source_path).select("doc_id", "text").schema
    # Using a glob lets the path refer to either a single file or a directory.
    path_glob = re.sub(r"([^/])/*$", r"[\1]", source_path)
    reader = spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", max_bytes_per_trigger
    )
    new_docs = _with_source_location(reader.parquet(path_glob)).select(
        digest(_normalise_text(col("text"))).alias("digest"), "doc_id", "place"
    )
    # The micro-batch timestamp is checkpointed, so a replay picks the same first document per digest.
    timestamped = new_docs.withColumn("seen", current_timestamp())
    earliest = F.min(struct("seen", "doc_id", "place"))
    first_seen = timestamped.groupBy("digest").agg(earliest.alias("holder"))
    changes = new_docs.unionByName(first_seen, allowMissingColumns=True)

    make_folder(spark.sparkContext, f"{state_dir}/ledger")
    writer = changes.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: _write_ledger_batch(
            batch_df, schema, f"{state_dir}/ledger/portion={batch_id}"
        )
    )
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    with settings(spark, _ROCKSDB_STATE_CONF):
        return (
            writer.option("checkpointLocation", f"{state_dir}/checkpoint")
            .trigger(**trigger)
            .start()
        )


def read_duplicate_groups(spark: SparkSession, state_dir: str) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `digest` for each processed document.

    Texts are duplicates if they are identical after lowercasing A-Z; null text is treated as empty.
    The document with the largest id in each group is kept. Repeated rows are counted once, rows
    with a null id are ignored, and empty input produces an empty result.
    """
    ledger = spark.read.schema("doc_id long, digest string, variant string").parquet(
        f"{state_dir}/ledger"
    )
    members = ledger.select("doc_id", "digest", "variant").distinct()
    groups = members.groupBy("digest", "variant").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    return lookup(members, groups, ["digest", "variant"]).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id AS kept", "digest"
    )


@tidy
def _write_ledger_batch(changes: DataFrame, schema: StructType, target: str) -> None:
    """Write the ledger partition for one micro-batch.

    `variant` is empty if the text matches that of the first document with the same digest.
    Otherwise it contains the full text, so `digest` and `variant` together identify the text.
    """
    changes = stored(changes)
    first_seen = changes.where("holder IS NOT NULL").selectExpr(
        "digest", "holder.place AS original"
    )
    new_docs = lookup(
        changes.where("holder IS NULL").drop("holder"), first_seen, ["digest"]
    )
    new_docs = stored(new_docs)
    entries = new_docs.where("place = original").selectExpr(
        "doc_id", "digest", "'' AS variant"
    )
    candidates = new_docs.where("place != original")
    if not candidates.isEmpty():
        texts = _read_texts_at(
            candidates.selectExpr("explode(array(place, original)) AS place"), schema
        )
        pairs = lookup(
            candidates.join(texts, "place"),
            texts.toDF("original", "known"),
            ["original"],
        )
        variant_expr = "if(text = known, '', concat('=', text))"
        entries = entries.union(pairs.selectExpr("doc_id", "digest", variant_expr))
    entries.write.mode("overwrite").parquet(target)


def _read_texts_at(locations: DataFrame, schema: StructType) -> DataFrame:
    """Read the normalised `text` at each location (`place`), scanning only the referenced files."""
    paths = [
        unquote(row.file) for row in locations.select("place.file").distinct().collect()
    ]
    escaped_paths = [re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in paths]
    docs = _with_source_location(
        locations.sparkSession.read.schema(schema).parquet(*escaped_paths)
    )
    matched_docs = docs.join(locations.distinct(), "place", "left_semi")
    return stored(
        matched_docs.select("place", _normalise_text(col("text")).alias("text"))
    )


def _with_source_location(docs: DataFrame) -> DataFrame:
    # Streaming and batch reads format URIs with an empty host differently.
    file_path = regexp_replace("_metadata.file_path", ":///", ":/").alias("file")
    location = struct(file_path, col("_metadata.row_index").alias("row")).alias("place")
    return select_id_and_text(docs, location).where("doc_id IS NOT NULL")


def _normalise_text(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster, but would also change non-ASCII letters."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
