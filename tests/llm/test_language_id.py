"""Tests for cross-parsing phrase counts and language identification on held-out documents."""

from random import Random

import pyarrow as pa
from pyspark.sql.functions import col, lit

from jobmart.llm import queries
from jobmart.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    normalise_letters,
)
from tests.comparing import rows_of
from tests.llm.corpora import documents


def naive_phrase_count(text: bytes, reference: bytes) -> int:
    num_phrases = 0
    for block in (text[start : start + 256] for start in range(0, len(text), 256)):
        start = 0
        while start < len(block):
            end = start + 1
            while end < len(block) and block[start : end + 1] in reference:
                end += 1
            start, num_phrases = end, num_phrases + 1
    return num_phrases


def test_phrase_counts_match_naive_longest_match_search():
    rng = Random(7)

    def generate_text(alphabet, length):
        return "".join(rng.choices(alphabet, k=length))

    references = {
        "ab": generate_text("ab", 500).encode(),
        "abc": generate_text("aabc", 80).encode(),
    }
    texts = [
        generate_text("aaabbbcd", length) for length in (0, 1, 2, 255, 256, 257, 1500)
    ]
    expected = [
        [naive_phrase_count(t.encode(), reference) for t in texts]
        for reference in references.values()
    ]
    assert (
        LanguageModel(references).phrases(*normalise_letters(pa.array(texts))).tolist()
        == expected
    )


def test_identifies_language_of_held_out_documents(spark, sample):
    labelled_df = spark.read.parquet(f"{sample}/documents.parquet")
    held_out = (
        queries.language_id(spark, sample)
        .where("held_out")
        .join(labelled_df, "doc_id")
        .collect()
    )
    assert len(held_out) > 200 and all(0 <= row.score <= 1 for row in held_out)
    assert sum(row.lang == row.lang_pred for row in held_out) >= 0.99 * len(held_out)


def test_handles_edge_case_rows(spark):
    train_df = documents(
        spark, list(enumerate(["aaaa aaa", "bbbb bbb", "cccc", None, "12"], 1))
    )
    lang = lit([None, "a", "b", None, "d", "e"])[col("doc_id").cast("int")]
    model = fit_language_model(train_df.withColumn("lang", lang))
    rows = [
        *enumerate([None, "", "12 €…", "B" * 10**6, "日本"], 1),
        (5, "日本"),
        (None, "aa"),
    ]
    assert rows_of(identify_languages(documents(spark, rows), model)) == [
        (None, "a", 0.5),
        *((doc_id, "und", 0.0) for doc_id in (1, 2, 3)),
        (4, "b", 0.75),
        *[(5, "a", 0.0)] * 2,
    ]
    assert rows_of(identify_languages(documents(spark, []), model)) == []


def test_language_is_undetermined_without_training_data(spark):
    model = fit_language_model(documents(spark, []).withColumn("lang", lit("en")))
    assert rows_of(identify_languages(documents(spark, [(1, "text")]), model)) == [
        (1, "und", 0.0)
    ]
