"""Score toxicity by compression distance.

Each text is split into short windows on whitespace and punctuation. Each window is compressed with
two Zstandard dictionaries, trained on toxic and non-toxic text, and is a hit if the toxic one saves
enough bytes. That threshold, and the mapping from hit count and density to a document score, are
calibrated on labelled texts held out from dictionary training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, struct

from jobmart.llm.batches import (
    Columns,
    select_id_and_text,
    map_batches,
    map_groups,
    quoted_columns,
    segment_sums,
)
from jobmart.llm.dictionaries import (
    WINDOW_BYTES,
    DictionaryTrainer,
    make_compressed_size_fn,
)
from jobmart.llm.sampling import sample_by_label, texts_by_label
from jobmart.llm.words import EncodedWords, to_binary_array, split_words, text_bytes
from jobmart.sources.scratch import tidy

_FOLDS = 3
_THRESHOLDS = range(1, 6)
_BATCH_BYTES = 6 << 20
# Lowercase A-Z and replace every non-letter ASCII character with a space.
_CASE_FOLD_TABLE = bytes(
    byte if byte >= 0x80 else byte | 0x20 if chr(byte).isalpha() else 0x20
    for byte in range(256)
)


@dataclass(frozen=True)
class ToxicityModel:
    """Two dictionaries, the minimum bytes saved per hit, and logistic weights for `_features`."""

    toxic: bytes
    ordinary: bytes
    least_saving: int
    weights: Sequence[float]


@tidy
def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 2000,
    sample_bytes: int = 4 << 20,
    dictionary_bytes: int = 1 << 16,
) -> ToxicityModel:
    """Fit a model on the documents whose `toxic` label is 0 or 1; other values are ignored.

    Samples at most `sample_rows` documents or about `sample_bytes` of text per class. If either
    class is missing, every text gets the same score, roughly the fraction of toxic labels.
    """
    labels = labels.select("doc_id", col("toxic").cast("int").alias("label"))
    labels = labels.where("label IN (0, 1)")
    label_counts = dict(labels.groupBy("label").count().collect())
    sample = sample_by_label(docs, labels, sample_rows, sample_bytes)
    toxic_prior = (label_counts.get(1, 0) + 0.1) / (sum(label_counts.values()) + 1)

    def fit(table: pa.Table) -> Columns:
        texts = texts_by_label(table)
        model = fit_on_texts(
            texts.get(1, []), texts.get(0, []), toxic_prior, dictionary_bytes
        )
        return {name: [value] for name, value in vars(model).items()}

    schema = "toxic binary, ordinary binary, least_saving int, weights array<double>"
    model_rows = map_groups(
        sample.withColumn("whole", lit(True)), ["whole"], fit, schema
    ).collect()
    return (
        ToxicityModel(*model_rows[0])
        if model_rows
        else fit_on_texts([], [], toxic_prior, 0)
    )


def fit_on_texts(
    toxic: Sequence[bytes],
    non_toxic: Sequence[bytes],
    toxic_prior: float,
    dictionary_bytes: int,
) -> ToxicityModel:
    """Train dictionaries on all texts, and calibrate on out-of-fold compression savings."""
    if not toxic or not non_toxic:
        return ToxicityModel(
            b"", b"", 1, [np.log(toxic_prior / (1 - toxic_prior)), 0, 0, 0]
        )
    texts = pa.array([*toxic, *non_toxic], pa.binary())
    labels = np.arange(len(texts)) < len(toxic)
    folds = np.arange(len(texts)) % _FOLDS
    trainer = DictionaryTrainer(_extract_windows(texts))

    def train_dictionaries(train_mask: np.ndarray | bool) -> tuple[bytes, bytes]:
        return trainer.train(
            labels & train_mask, ~labels & train_mask, dictionary_bytes
        )

    out_of_fold, is_toxic = [], []
    for fold in range(_FOLDS):
        windows = _extract_windows(texts.filter(folds == fold))
        out_of_fold.append(
            (_compression_savings(*train_dictionaries(folds != fold), windows), windows)
        )
        is_toxic += labels[folds == fold].tolist()

    sample_weights = np.where(
        is_toxic, toxic_prior / len(toxic), (1 - toxic_prior) / len(non_toxic)
    )
    fits = {}
    for threshold in _THRESHOLDS:
        features = np.concatenate(
            [
                _features(savings >= threshold, windows)
                for savings, windows in out_of_fold
            ]
        )
        fits[threshold] = _fit_logistic_regression(
            features, np.array(is_toxic), sample_weights * len(sample_weights)
        )
    best_threshold = min(fits, key=lambda threshold: fits[threshold][0])
    return ToxicityModel(
        *train_dictionaries(True), best_threshold, fits[best_threshold][1]
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, `score`, `predicted` and `toxic_windows` for each row, without a shuffle.

    `score` ranges from 0 to 1 and depends only on the full text; `predicted` is 1 if it is at
    least 0.5. Null or empty texts score like any text with no hits. Duplicate rows and rows with
    a null ID are scored like any other.
    """
    schema = "doc_id long, score double, predicted int, toxic_windows long"
    return map_batches(
        select_id_and_text(docs),
        partial(_score_batch, model),
        schema,
        batch_bytes=_BATCH_BYTES,
    )


def filter_non_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that `score_toxicity` predicts as non-toxic, unchanged and with no shuffle."""
    other_columns = struct(*quoted_columns(docs.drop("text").columns)).alias("others")
    input_df = select_id_and_text(
        docs, isnotnull("text").alias("has_text"), other_columns
    )

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(_score_batch(model, batch)["predicted"] == 0)

    non_toxic_df = map_batches(
        input_df, filter_batch, input_df.schema, batch_bytes=_BATCH_BYTES
    )
    non_toxic_df = non_toxic_df.selectExpr(
        "others.*", "if(has_text, text, NULL) AS text"
    )
    return non_toxic_df.select(quoted_columns(docs.columns))


def _score_batch(model: ToxicityModel, batch: pa.RecordBatch) -> Columns:
    windows = _extract_windows(batch["text"])
    hits = (
        _compression_savings(model.toxic, model.ordinary, windows) >= model.least_saving
    )
    scores = _sigmoid(_features(hits, windows) @ model.weights)
    return {
        "doc_id": batch["doc_id"],
        "score": scores,
        "predicted": (scores >= 0.5).astype(np.int32),
        "toxic_windows": segment_sums(hits.astype(np.int64), windows.bounds),
    }


def _extract_windows(texts: pa.Array) -> EncodedWords:
    data, offsets = text_bytes(texts)
    normalised = np.frombuffer(data.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    return split_words(to_binary_array(normalised, offsets).view(pa.string()))


def _split_long_word(word: bytes) -> list[bytes]:
    """Split a long word into sliding windows with 50% overlap."""
    stride = WINDOW_BYTES // 2
    return [
        word[start : start + WINDOW_BYTES]
        for start in range(0, len(word) - stride, stride)
    ]


def _compression_savings(
    toxic_dict: bytes, non_toxic_dict: bytes, windows: EncodedWords
) -> np.ndarray:
    """Return the bytes saved by `toxic_dict` over `non_toxic_dict` on each word's best window."""
    toxic_size_fn = make_compressed_size_fn(toxic_dict)
    non_toxic_size_fn = make_compressed_size_fn(non_toxic_dict)
    overhead = toxic_size_fn(b"")

    def compute_saving(word: bytes) -> int:
        if len(word) > WINDOW_BYTES:
            return max(map(compute_saving, _split_long_word(word)))
        toxic_size = toxic_size_fn(word)
        # If the toxic dictionary does not compress the word, the non-toxic one cannot do worse.
        return (
            non_toxic_size_fn(word) - toxic_size
            if toxic_size < overhead + len(word)
            else 0
        )

    words = windows.distinct.to_numpy(zero_copy_only=False)
    return np.fromiter(map(compute_saving, words), np.int8, len(words))[windows.codes]


def _features(hits: np.ndarray, windows: EncodedWords) -> np.ndarray:
    """Return each text's intercept, hit indicator, and log hit count and density (0 if no hits)."""
    counts = segment_sums(hits.astype(np.int32), windows.bounds)
    has_hits = counts > 0
    clamped_counts = np.maximum(counts, 1)
    hit_percent = 100 * clamped_counts / np.maximum(windows.counts, 100)
    log_density = has_hits * np.log(hit_percent)
    return np.column_stack(
        [np.ones(len(has_hits)), has_hits, np.log(clamped_counts), log_density]
    )


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a weakly L2-regularised logistic model by Newton's method; return loss and weights."""
    weights = np.zeros(features.shape[1])
    ridge = 0.1 * np.eye(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ weights)
        gradient = features.T @ (sample_weights * (probs - labels)) + ridge @ weights
        hessian = features.T * (sample_weights * probs * (1 - probs)) @ features + ridge
        weights -= np.linalg.solve(hessian, gradient)
    return (
        sample_weights @ np.logaddexp(0, (1 - 2 * labels) * (features @ weights)),
        weights,
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
