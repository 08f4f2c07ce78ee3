"""Count word frequencies across a corpus and select the most frequent words, up to a limit."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from jobmart.llm.batches import Columns, select_id_and_text, map_batches
from jobmart.llm.words import EncodedWords

_BATCH_BYTES = 8 << 20


def count_words(
    docs: DataFrame, split_fn: Callable[[pa.Array], EncodedWords]
) -> DataFrame:
    """Return each distinct `word` from `split_fn` as bytes, with its frequency in `uses`."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        words = split_fn(batch["text"])
        return {"word": words.distinct, "uses": np.bincount(words.codes)}

    schema = "word binary, uses long"
    counts = map_batches(
        select_id_and_text(docs), count_batch, schema, batch_bytes=_BATCH_BYTES
    )
    return counts.groupBy("word").agg(F.sum("uses").alias("uses"))


def filter_most_frequent(counts: DataFrame, max_words: int) -> DataFrame:
    """Filter by the lowest `uses` threshold that keeps at most `max_words` rows.

    A corpus of N words has fewer than sqrt(2 N) distinct frequencies, so the histogram is small
    enough to collect.
    """
    cumulative_words = 0
    for frequency, n_words in sorted(
        counts.groupBy("uses").count().collect(), reverse=True
    ):
        cumulative_words += n_words
        if cumulative_words > max_words:
            return counts.where(col("uses") > frequency)
    return counts
