"""Tests that substring deduplication matches a brute-force index of all word n-grams."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from jobmart.llm.parcels import FAN_OUT_CONF_KEY
from jobmart.llm.stages import settings
from jobmart.llm.substring_dedup import remove_duplicate_substrings
from jobmart.llm.suffix_trees import compute_group_boundaries, sketch_texts
from tests.comparing import rows_of
from tests.llm.corpora import (
    encode_texts_by_id,
    documents,
    apply_random_edits,
    sort_rows,
    generate_words,
    with_edge_case_rows,
)


def brute_force_dedup(rows, min_words):
    first_doc_ids = {}
    for doc_id, text in sorted(encode_texts_by_id(rows).items()):
        words = text.split()
        for start in range(len(words) - min_words + 1):
            first_doc_ids.setdefault(tuple(words[start : start + min_words]), doc_id)
    for doc_id, text in rows:
        words, removed = (text or "").encode().split(), set()
        for start in range(len(words) - min_words + 1):
            if (
                doc_id is not None
                and first_doc_ids[tuple(words[start : start + min_words])] < doc_id
            ):
                removed.update(range(start, start + min_words))
        yield doc_id, len(words), len(removed), [
            w for n, w in enumerate(words) if n not in removed
        ]


def repetitive_corpus():
    rng = Random(4)
    passage = generate_words(rng, 60)
    long_doc = generate_words(rng, 12_000)
    texts = [passage, long_doc, long_doc[100:], passage * 3, passage[:12], passage[:13]]
    for i in range(40):
        texts.append(
            generate_words(rng, 20)
            + apply_random_edits(rng, passage, i % 3)
            + generate_words(rng, 5)
        )
    texts += [["la"] * n for n in (12, 13, 300, 900)]
    texts += [generate_words(rng, 200, vocabulary=2) for _ in range(8)]
    # These differ by one word, so about 1 in 16 have colliding sketches without being duplicates.
    texts += [[*long_doc[:6], f"only{n}", *long_doc[50:56]] for n in range(100)]
    return with_edge_case_rows(
        [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]
    )


@pytest.mark.parametrize(
    ("depth", "group_suffixes"), [(13, 120), (2, 10**6), (20, 10**6)]
)
def test_dedup_matches_brute_force(spark, depth, group_suffixes):
    rows = repetitive_corpus()
    deduped = remove_duplicate_substrings(
        documents(spark, rows), depth, group_suffixes
    ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.encode().split())
        for row in deduped
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, depth))


def test_dedup_matches_brute_force_with_multi_stage_shuffle(spark):
    rows = repetitive_corpus()
    with settings(spark, {FAN_OUT_CONF_KEY: "5"}):
        deduped = remove_duplicate_substrings(
            documents(spark, rows), group_suffixes=2000
        ).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, row.text.encode().split())
        for row in deduped
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, 13))


def test_preserves_remaining_whitespace_and_other_columns(spark):
    rows = [
        (1, " a b  c d\n"),
        (2, "x\n\na b c\td y  z b c d"),
        (3, "A b c"),
        (4, "p q r p q r"),
    ]
    deduped_df = remove_duplicate_substrings(documents(spark, rows), min_words=3)
    assert rows_of(deduped_df, "doc_id", "text", "removed", "n_words", "position") == [
        (1, " a b  c d\n", [], 4, "extra"),
        (2, "x\n\ny  z ", [(1, 5), (7, 10)], 10, "extra"),
        (3, "A b c", [], 3, "extra"),
        (4, "p q r p q r", [], 6, "extra"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows_of(remove_duplicate_substrings(documents(spark, []))) == []


def test_frequent_prefix_is_split_to_bound_group_size(spark):
    rng = Random(5)
    texts = [
        " ".join(["once", "upon", "a", "time", *generate_words(rng, 9)])
        for _ in range(3000)
    ]
    sketches = sketch_texts(pa.array(texts))
    boundaries = compute_group_boundaries(
        spark.createDataFrame(pa.table({"sketch": sketches})), 13, 100
    )
    suffixes = [
        int("".join(f"{symbol:x}" for symbol in sketch), 16)
        for sketch in sketches.to_pylist()
    ]
    assert np.bincount(np.searchsorted(boundaries, suffixes, "right")).max() < 200
