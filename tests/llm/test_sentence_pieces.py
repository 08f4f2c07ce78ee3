"""Tests that lattice segmentation matches the SentencePiece library and decoding is lossless."""

import pytest
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor

from jobmart.llm.lattice import BPE_MERGE_SQL
from jobmart.llm.piece_models import get_tokenizer_path
from jobmart.llm.queries import PIECE_FILE
from jobmart.llm.sentence_pieces import decode_ids, encode
from tests.comparing import rows_of
from tests.llm.corpora import documents, sort_rows, with_edge_case_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_FILE))


def round_trip(spark, rows, model, **options):
    """Assert that all rows decode to their original text, then return token ids by text."""
    encoded_df = encode(documents(spark, rows), model, **options)
    actual = encoded_df.select("doc_id", decode_ids(col("ids"), model), "ids").collect()
    assert sort_rows(row[:2] for row in actual) == sort_rows(
        (n, text or "") for n, text in rows
    )
    # The library treats its whitespace marker as a space and never splits overlong words.
    return {
        text: ids
        for _, text, ids in actual
        if "▁" not in text and "x" * 1025 not in text
    }


def best_score(text, pieces, unk_score):
    best = [0.0]
    for end in range(1, len(text) + 1):
        starts = (
            start for start in range(max(0, end - 16), end) if text[start:end] in pieces
        )
        path_scores = [best[start] + pieces[text[start:end]][1] for start in starts]
        best.append(
            max(
                path_scores
                if text[end - 1] in pieces
                else [*path_scores, best[-1] + unk_score]
            )
        )
    return best[-1]


def test_viterbi_finds_best_path_over_full_text(
    spark, piece_model, library, sample_texts
):
    rows = with_edge_case_rows(sample_texts[:25])
    unk_score = min(score for _, score in piece_model.pieces.values()) - 10
    for text, ids in round_trip(spark, rows, piece_model, held_words=200).items():
        byte_fallback_text = b"".join(
            piece_model.surfaces[n] for n in ids if library.is_byte(n)
        ).decode()
        score = sum(map(library.get_score, ids)) + unk_score * len(byte_fallback_text)
        assert score == best_score(text and f" {text}", piece_model.pieces, unk_score)
        assert library.decode(ids) == text


def test_bpe_ids_match_sentencepiece(spark, piece_model, library, sample_texts):
    rows = with_edge_case_rows(sample_texts[:25])
    for text, ids in round_trip(
        spark, rows, piece_model, fold=BPE_MERGE_SQL, longest_word=100
    ).items():
        assert ids == library.encode(text)


def test_empty_input_returns_no_rows(spark, piece_model):
    assert rows_of(encode(documents(spark, []), piece_model)) == []


def test_decode_skips_special_and_out_of_range_ids(spark, piece_model, library):
    ids = lit([1, *library.encode("so far"), 2, 0, -1, 10**6])
    assert spark.range(1).select(decode_ids(ids, piece_model)).first()[0] == "so far"
