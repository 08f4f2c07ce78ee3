"""Score documents by masked pseudo-likelihood (Salazar et al., 2020) with a corpus-trained model.

Each word is masked in turn and predicted from its left and right context:

    P(word | context) = P(class | context classes) * P(word | class)

The most frequent words each get a dedicated class; the rest are bucketed by their last byte, which
captures punctuation and inflection. A `WindowNetwork` models the first factor: each task trains a
replica on its partition, and Spark averages the weights. The second factor comes from corpus word
counts. These stay in a DataFrame: tasks cache frequent words and look up the rest with a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    expr,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    posexplode,
    try_divide,
    xxhash64,
)

from jobmart.llm.batches import (
    Columns,
    arrow_schema,
    to_arrow_table,
    split_batches,
    sizes_to_offsets,
    select_id_and_text,
    to_list_array,
    map_batches,
    lookup_sorted,
    concat_ranges,
    segment_sums,
)
from jobmart.llm.stages import stored
from jobmart.llm.window_network import WindowNetwork
from jobmart.llm.word_counts import count_words, filter_most_frequent
from jobmart.llm.words import (
    EncodedWords,
    fingerprint_words,
    split_lower_case_words,
    text_bytes,
)
from jobmart.operators.skew import lookup
from jobmart.sources.scratch import tidy

_OWN_CLASSES, _ENDING_CLASSES = 40, 23
# Each epoch splits the corpus into shards at these hash bucket boundaries. Replicas are averaged
# after every shard. Early shards are smaller because that is when replicas can still diverge.
_SHARES = (0, 1, 4, 16)
_REPLICA_SCHEMA = "words long, weights array<double>"


@dataclass(frozen=True)
class Lexicon:
    """Vocabulary statistics shipped to every task. Words are stored as sorted fingerprints."""

    own_class: np.ndarray
    frequent: np.ndarray
    frequent_uses: np.ndarray
    # Per-class counts, with add-one smoothing for out-of-vocabulary words.
    class_uses: np.ndarray

    def classes(self, words: pa.BinaryArray, hashes: np.ndarray) -> np.ndarray:
        dedicated = lookup_sorted(self.own_class, hashes)
        return np.where(dedicated >= 0, dedicated, _suffix_classes(words)).astype(
            np.uint8
        )


@dataclass(frozen=True)
class MaskedModel:
    """A word-class network, its lexicon, and the corpus word `counts` (`word`, `uses`)."""

    network: WindowNetwork
    lexicon: Lexicon
    counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    radius: int = 2,
    hidden_size: int = 16,
    epochs: int = 1,
    held_words: int = 1_000_000,
) -> MaskedModel:
    """Count words and train on the full corpus, using `radius` context words on each side.

    Text is split on ASCII whitespace and A-Z is lowercased. Tasks cache at most `held_words` word
    counts; this limit does not affect scores. Weights vary slightly with input partitioning.
    """
    docs = select_id_and_text(docs)
    raw_counts = count_words(docs, split_lower_case_words)
    counts = stored(
        map_batches(raw_counts, _entries, "word long, ending int, uses long", "word")
    )
    lexicon = _build_lexicon(counts, held_words)
    network = WindowNetwork(_OWN_CLASSES + _ENDING_CLASSES, radius, hidden_size)
    bucket = pmod(xxhash64("doc_id"), lit(_SHARES[-1]))
    for start, end in list(pairwise(_SHARES)) * epochs:
        network = _train_and_average(
            docs.where(bucket.between(start, end - 1)), network, lexicon
        )
    return MaskedModel(network, lexicon, counts.select("word", "uses"))


@tidy
def pseudo_likelihoods(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Return `doc_id`, `n_words`, `log_likelihood` and `perplexity` for each row.

    The log-likelihood is the sum of the words' conditional log-probabilities, and perplexity is
    exp(-log_likelihood / n_words). Out-of-vocabulary words get a count of 1. Null or blank text has
    a log-likelihood of 0 and null perplexity. Duplicate rows and null ids are scored normally.
    """
    score_fn = partial(_score_batch, model.network, model.lexicon)
    schema = "doc_id long, n_words long, known double, rare array<long>"
    scored = map_batches(select_id_and_text(docs), score_fn, schema)
    scored = stored(scored.withColumn("row", monotonically_increasing_id()))
    rare_words = scored.select("row", explode("rare").alias("word"))
    # Words with a count of 1 contribute log(1) = 0, so they can be left out of the join.
    rare_words = lookup(rare_words, model.counts.where("uses > 1"), ["word"])
    rare_scores = rare_words.groupBy("row").agg(F.sum(log("uses")).alias("rest"))
    log_likelihood = col("known") + coalesce("rest", lit(0.0))
    return stored(
        scored.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_words",
            log_likelihood.alias("log_likelihood"),
            exp(try_divide(-log_likelihood, "n_words")).alias("perplexity"),
        )
    )


def _entries(batch: pa.RecordBatch) -> Columns:
    words = batch["word"]
    return {
        "word": _hashes(words),
        "ending": _suffix_classes(words),
        "uses": batch["uses"],
    }


def _build_lexicon(counts: DataFrame, held_words: int) -> Lexicon:
    top_words = sorted(
        counts.orderBy(desc("uses"), "word").limit(_OWN_CLASSES).collect()
    )
    class_counts = np.ones(_OWN_CLASSES + _ENDING_CLASSES)
    for suffix_class, count in counts.groupBy("ending").agg(F.sum("uses")).collect():
        class_counts[suffix_class] += count
    for dedicated_class, (_, suffix_class, count) in enumerate(top_words):
        class_counts[[dedicated_class, suffix_class]] += count, -count
    frequent = filter_most_frequent(counts, held_words).toArrow().sort_by("word")
    top_hashes = np.array([row.word for row in top_words], np.int64)
    return Lexicon(
        top_hashes,
        frequent["word"].to_numpy(),
        frequent["uses"].to_numpy(),
        class_counts,
    )


def _train_and_average(
    docs: DataFrame, network: WindowNetwork, lexicon: Lexicon
) -> WindowNetwork:
    """Train one replica per partition and average their parameters, weighted by word count."""
    schema = arrow_schema(_REPLICA_SCHEMA)

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        replica = network.with_weights(network.weights)
        n_words = 0
        for batch in split_batches(batches):
            words = split_lower_case_words(batch["text"])
            classes = lexicon.classes(words.distinct, _hashes(words.distinct))[
                words.codes
            ]
            replica.learn(_context_windows(classes, words, network), classes)
            n_words += len(classes)
        if n_words:
            columns = {"words": [n_words], "weights": [replica.weights.astype(float)]}
            yield from to_arrow_table(columns, schema).to_batches()

    replicas = docs.mapInArrow(train_partition, _REPLICA_SCHEMA).select(
        "words", posexplode("weights")
    )
    means = replicas.groupBy("pos").agg(expr("sum(col * words) / sum(words)")).collect()
    return (
        network.with_weights([mean for _, mean in sorted(means)]) if means else network
    )


def _score_batch(
    network: WindowNetwork, lexicon: Lexicon, batch: pa.RecordBatch
) -> Columns:
    """Compute partial scores. The log counts of `rare` words are added later by a join."""
    words = split_lower_case_words(batch["text"])
    hashes = _hashes(words.distinct)
    classes = lexicon.classes(words.distinct, hashes)
    indices = lookup_sorted(lexicon.frequent, hashes)
    counts = np.append(lexicon.frequent_uses, 1)[indices]
    word_log_probs = np.log(counts / lexicon.class_uses[classes])[words.codes]
    classes = classes[words.codes]
    is_rare = (indices < 0)[words.codes]
    class_log_probs = network.log_probabilities(
        _context_windows(classes, words, network), classes
    )
    return {
        "doc_id": batch["doc_id"],
        "n_words": words.counts,
        "known": segment_sums(class_log_probs + word_log_probs, words.bounds),
        "rare": to_list_array(
            hashes[words.codes[is_rare]], sizes_to_offsets(is_rare)[words.bounds]
        ),
    }


def _context_windows(
    classes: np.ndarray, words: EncodedWords, network: WindowNetwork
) -> np.ndarray:
    """Return a matrix of context classes, one column per word, padded at document boundaries."""
    radius, n_docs = network.reach, len(words.counts)
    indices = concat_ranges(
        words.bounds[:-1] + radius * np.arange(n_docs), words.counts
    )
    padded = np.full(len(classes) + radius * (n_docs + 1), network.classes, np.uint8)
    padded[indices + radius] = classes
    return np.stack(
        [padded[shift:][indices] for shift in range(2 * radius + 1) if shift != radius]
    )


def _suffix_classes(words: pa.BinaryArray) -> np.ndarray:
    data, offsets = text_bytes(words)
    return _OWN_CLASSES + data[offsets[1:] - 1] % _ENDING_CLASSES


def _hashes(words: pa.BinaryArray) -> np.ndarray:
    return fingerprint_words(words).view(np.int64)
