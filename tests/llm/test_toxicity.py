"""The toxicity model learns from labels, scans the whole text, and generalises to held-out data."""

from random import Random

import pytest

from jobmart.llm import queries
from jobmart.llm.toxicity import fit_toxicity, score_toxicity, filter_non_toxic
from tests.comparing import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

# Made up for the test.
INSULTS = ("grumblewort", "snarkface", "dolthead")


def generate_text(rng: Random, num_words: int, num_insults: int = 0) -> str:
    words = [
        "".join(rng.choices("aeinrst", k=rng.randint(2, 7))) for _ in range(num_words)
    ]
    for _ in range(num_insults):
        words.insert(rng.randrange(num_words), rng.choice(INSULTS))
    return " ".join(words)


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(8)
    rows = [
        (n, generate_text(rng, 80, (n % 5 == 0) * rng.randint(1, 3)))
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(302)] + [
        (0, 1),
        (None, 1),
        (302, None),
    ]
    rows += [(300, None), (302, "x")]
    return fit_toxicity(documents(spark, rows), make_labels_df(spark, labels))


def test_held_out_recall_and_precision_meet_thresholds(spark, data_dir):
    source = str(data_dir / "sf0.1")
    labels = spark.read.parquet(f"{source}/labels.parquet")
    held_out = (
        queries.toxicity(spark, source)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_positives >= 0.88 * held_out.toxic.sum()
        and true_positives >= 0.92 * held_out.predicted.sum()
    )


def test_detects_uppercase_embedded_and_trailing_insults(spark, model):
    rng = Random(9)
    embedded = "x" * 500 + "grumblewort" + "x" * 500
    trailing = generate_text(rng, 10**5) + " snarkface"
    texts = ["You DOLTHEAD!", embedded, trailing]
    scores = score_toxicity(documents(spark, list(enumerate(texts))), model)
    assert rows_of(scores, "toxic_windows") == [(1,)] * 3
    assert rows_of(scores.where("doc_id < 2"), "predicted") == [(1,)] * 2


def test_edge_case_rows_are_non_toxic_and_pass_filter_unchanged(spark, model):
    non_toxic_rows = [*enumerate(EDGE_CASE_TEXTS), (0, None), (None, "rain")]
    scores = rows_of(
        score_toxicity(documents(spark, non_toxic_rows), model), "score", "predicted"
    )
    assert len(scores) == len(non_toxic_rows) and all(
        0 < s < 0.1 and not p for s, p in scores
    )
    filtered_df = filter_non_toxic(
        documents(spark, [*non_toxic_rows, (99, "a snarkface")]), model
    )
    assert rows_of(filtered_df) == rows_of(documents(spark, non_toxic_rows))
    assert rows_of(score_toxicity(documents(spark, []), model)) == []


@pytest.mark.parametrize("labels", [[], [(1, 0)], [(1, 0), (2, 1), (3, 0)]])
def test_predicts_non_toxic_when_labels_are_insufficient(spark, labels):
    docs = documents(spark, [(1, "some text"), (2, "..."), (3, "7")])
    scores = score_toxicity(docs, fit_toxicity(docs, make_labels_df(spark, labels)))
    assert rows_of(scores, "predicted") == [(0,)] * 3
