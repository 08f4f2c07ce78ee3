"""Tests that each pipeline stage removes the content it targets and preserves the rest."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from jobmart.llm.stages import stored
from tests.comparing import rows_of
from tests.llm.corpora import documents
from tests.llm.test_toxicity import generate_text


def write_corpus(
    spark, folder, texts: dict[int, str], toxic_by_id: dict[int, int]
) -> str:
    documents(spark, list(texts.items())).write.parquet(
        str(folder / "documents.parquet")
    )
    labels = {
        "doc_id": pa.array(toxic_by_id, pa.int64()),
        "toxic": pa.array(toxic_by_id.values(), pa.int32()),
    }
    pq.write_table(pa.table(labels), folder / "labels.parquet")
    return str(folder)


def write_toxicity_corpus(spark, folder, rng: Random) -> tuple[dict[int, str], str]:
    texts = {n: generate_text(rng, 100, 2 * (n % 5 == 0)) for n in range(200)}
    return texts, write_corpus(
        spark, folder, texts, {n: int(n % 5 == 0) for n in texts}
    )


def test_toxicity_filter_classifies_new_documents_by_text_not_id(spark, tmp_path):
    rng = Random(12)
    _, source_dir = write_toxicity_corpus(spark, tmp_path, rng)
    insult_counts = {0: 0, 1: 2, 1000: 0, 1001: 2}
    docs_df = documents(
        spark,
        [(n, generate_text(rng, 100, count)) for n, count in insult_counts.items()],
    )
    assert rows_of(
        corpus_pipeline.drop_toxic(spark, docs_df, source_dir), "doc_id"
    ) == [(0,), (1000,)]


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rng = Random(12)
    texts, source_dir = write_toxicity_corpus(spark, tmp_path, rng)
    unique_text = generate_text(rng, 3000)
    duplicate_passage = " ".join(texts[3].split()[20:80])
    texts |= {
        200: generate_text(rng, 100, 2),
        201: texts[1].upper(),
        202: texts[2] + " the end",
        203: f"{duplicate_passage}\n{unique_text}",
        204: duplicate_passage,
        205: "",
        206: None,
    }
    docs_df = documents(spark, [*texts.items(), (4, texts[4]), (None, "no id")])
    docs_df = docs_df.selectExpr(
        "string(NULL) AS lang", "*", "bigint(length(text)) AS n_chars"
    )
    dropped_ids_by_stage = [set(range(0, 201, 5)), {1, 205, None}, {202}, {204}]

    remaining_ids = {*texts, None}
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        input_df, docs_df = docs_df, stored(stage(spark, docs_df, source_dir))
        remaining_ids -= dropped_ids
        assert (
            docs_df.dtypes == input_df.dtypes
            and {n for (n,) in rows_of(docs_df, "doc_id")} == remaining_ids
        )
    texts |= {203: unique_text, 206: ""}
    expected = [(n, texts[n], len(texts[n]), "extra") for n in sorted(remaining_ids)]
    assert rows_of(docs_df, "doc_id", "text", "n_chars", "n_words") == expected

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, source_dir)
    assert rows_of(packed_df.where("piece = 0"), "doc_id") == [
        (n,) for n in sorted(remaining_ids)
    ]


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        rows_of(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, {}, {}))) == []
    )
