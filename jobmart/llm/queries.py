"""Queries that run each operator with production settings on a directory's full Parquet tables."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, regexp_replace, sha2, size, trim

from jobmart.llm import sentence_pieces
from jobmart.llm.exact_dedup import find_exact_duplicates_in_path
from jobmart.llm.jaccard_join import near_duplicates
from jobmart.llm.language_id import fit_language_model, identify_languages
from jobmart.llm.packing import chunk_documents, pack_chunks
from jobmart.llm.piece_models import read_piece_model, get_tokenizer_path
from jobmart.llm.pseudo_likelihood import pseudo_likelihoods, train_masked_model
from jobmart.llm.substring_dedup import remove_duplicate_substrings
from jobmart.llm.token_counts import LongestMatchAutomaton, count_tokens
from jobmart.llm.topk_search import quantise_embeddings, top_k
from jobmart.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity

BYTE_PAIR_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def exact_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    groups = find_exact_duplicates_in_path(spark, f"{source}/documents.parquet")
    return groups.withColumnRenamed("digest", "text_sha256")


def topk_search(spark: SparkSession, source: str) -> DataFrame:
    """Find the top five matches, excluding self, for each embedding whose id is divisible by 50."""
    vectors = quantise_embeddings(_read_table(spark, source, "embeddings"))
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def jaccard_join(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_duplicates(_read_table(spark, source, "documents"))


def lm_scoring(spark: SparkSession, source: str) -> DataFrame:
    """Score each document with a masked language model trained on the full corpus."""
    docs = _read_table(spark, source, "documents")
    return pseudo_likelihoods(docs, train_masked_model(docs))


def best_fit_packing(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_layout(_read_table(spark, source, "documents"), tokenizers)


def substring_dedup(spark: SparkSession, source: str) -> DataFrame:
    """Count the words each document duplicates from earlier ones and hash the remaining text."""
    deduped = remove_duplicate_substrings(
        _read_table(spark, source, "documents").select("doc_id", "text")
    )
    normalised = trim(regexp_replace("text", r"[\t-\r][\t-\r ]*| [\t-\r ]+", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(normalised, 256).alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Count the tokens in each document using greedy longest-match tokenization."""
    model = read_piece_model(get_tokenizer_path(PIECE_FILE, tokenizers))
    automaton = LongestMatchAutomaton.of_piece_model(model)
    return count_tokens(_read_table(spark, source, "documents"), automaton)


def toxicity(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    docs = _read_table(spark, source, "documents")
    scores = score_toxicity(docs, train_toxicity_model(docs, source))
    return scores.select(
        "doc_id", _in_fold(0, of=5), "score", "predicted", "toxic_windows"
    )


def sentencepiece_round_trip(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that decoding restores its text."""
    model = read_piece_model(get_tokenizer_path(PIECE_FILE, tokenizers))
    encoded = sentence_pieces.encode(_read_table(spark, source, "documents"), model)
    is_restored = crc32(sentence_pieces.decode_ids(col("ids"), model)) == col(
        "text_crc32"
    )
    columns = {"n_tokens": size("ids"), "restored": is_restored}
    return encoded.withColumns(columns).drop("text_crc32")


def language_id(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of each document and flag those held out from training."""
    docs = _read_table(spark, source, "documents")
    held_out = _in_fold(2, of=4)
    predictions = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def train_toxicity_model(docs: DataFrame, source: str) -> ToxicityModel:
    """Train on 80% of the labels in `source`, holding out the rest for evaluation."""
    labels = _read_table(docs.sparkSession, source, "labels")
    return fit_toxicity(docs, labels.where(~_in_fold(0, of=5)))


def packing_layout(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Chunk and pack documents, replacing each chunk's token ids with a checksum."""
    chunks = chunk_documents(docs, get_tokenizer_path(BYTE_PAIR_FILE, tokenizers))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def reference_sql(name: str) -> str:
    """Load the straightforward DuckDB reference implementation of a query."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")


def _read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of == fold).alias("held_out")
