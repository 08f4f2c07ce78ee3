"""Tests for streaming exact deduplication, including restarts and hash collisions."""

from hashlib import sha256

from pyspark.sql import functions as F
from pyspark.sql.functions import length

from jobmart.llm.exact_dedup import (
    read_duplicate_groups,
    find_exact_duplicates,
    start_dedup_stream,
)
from tests.comparing import rows_of
from tests.llm.corpora import encode_texts_by_id, documents, with_edge_case_rows


def expected_groups(rows):
    texts = {doc_id: text.lower() for doc_id, text in encode_texts_by_id(rows).items()}
    for doc_id, text in sorted(texts.items()):
        duplicate_ids = [other_id for other_id in texts if texts[other_id] == text]
        yield doc_id, max(duplicate_ids), len(duplicate_ids), doc_id == max(
            duplicate_ids
        ), sha256(text).hexdigest()


def test_case_folding_is_ascii_only(spark):
    long_text = "Long text " * 100_000
    texts = [
        "Same",
        "sAME",
        "same ",
        "É A",
        "É a",
        "é a",
        long_text,
        long_text.upper(),
        long_text + ".",
    ]
    rows = with_edge_case_rows(texts + ["hot"] * 50)
    assert rows_of(find_exact_duplicates(documents(spark, rows))) == list(
        expected_groups(rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(find_exact_duplicates(documents(spark, []))) == []


def test_state_survives_restart_and_hash_collisions_do_not_merge_groups(
    spark, tmp_path
):
    source_dir = str(tmp_path / "new docs 100%")
    state_dir = str(tmp_path / "state")
    batches = [(5, "aa"), (7, "bb"), (8, "c")], [
        (1, "AA"),
        (9, "Bb"),
        (2, "dd"),
        (8, "c"),
    ]
    for rows in batches:
        documents(spark, rows).write.mode("append").parquet(source_dir)
        stream = start_dedup_stream(
            spark, source_dir, state_dir, digest=lambda text: F.hex(length(text))
        )
        stream.awaitTermination()

    groups_df = read_duplicate_groups(spark, state_dir).drop("digest")
    assert rows_of(groups_df) == [
        row[:4] for row in expected_groups(batches[0] + batches[1])
    ]
    (operator,) = stream.lastProgress.stateOperators
    assert operator.numRowsTotal == 2 and "rocksdbSstFileSize" in operator.customMetrics
