"""Remove substrings duplicated from earlier documents, using suffix trees to find them."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list
from pyspark.sql.types import StructType

from jobmart.llm.batches import Columns, select_id_and_text, map_batches, quoted_columns
from jobmart.llm.stages import stored
from jobmart.llm.suffix_trees import find_candidate_repeats, find_repeats, sketch_texts
from jobmart.sources.scratch import tidy

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)
_PASSAGE_SUFFIXES = 4096


def remove_duplicate_substrings(
    docs: DataFrame, min_words: int = 13, group_suffixes: int = 1_000_000
) -> DataFrame:
    """Remove every run of at least `min_words` words that also occurs under a lower `doc_id`.

    Words are split on ASCII whitespace and matched exactly against the original input. Each output
    row has the remaining `text`, the original `n_words`, `n_removed`, and `removed`, the maximal
    half-open spans of removed word positions. Input columns with these names are overwritten; all
    others pass through.

    Text without duplicates is unchanged, and null text becomes empty. Repeats within a document are
    kept, so rows with the same id are not deduplicated against each other. Rows with a null id are
    excluded from matching. `group_suffixes` sets the subtree size and does not affect results.
    """
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    extra_cols = docs.drop(*result_schema.names).columns
    aliases = [f"other_{i}" for i in range(len(extra_cols))]
    df = select_id_and_text(
        docs,
        *(
            column.alias(name)
            for column, name in zip(quoted_columns(extra_cols), aliases)
        ),
    )
    leaves = _find_duplicate_leaves(
        select_id_and_text(docs).dropna(), min_words, group_suffixes
    )
    schema = StructType([*result_schema, *(df.schema[name] for name in aliases)])
    deduped = map_batches(
        df.join(leaves, "doc_id", "left"), partial(_remove_spans, min_words), schema
    )
    return deduped.toDF(*result_schema.names, *extra_cols)


@tidy
def _find_duplicate_leaves(
    docs: DataFrame, depth: int, group_suffixes: int
) -> DataFrame:
    """Collect `position` and `same_as` per document for leaves under nodes of depth >= `depth`."""
    leaves = find_repeats(
        _find_candidate_passages(docs, depth, group_suffixes), depth, group_suffixes
    )
    agg_exprs = (collect_list(name).alias(name) for name in ("position", "same_as"))
    return stored(leaves.repartition("doc_id").groupBy("doc_id").agg(*agg_exprs))


@tidy
def _find_candidate_passages(
    docs: DataFrame, depth: int, group_suffixes: int
) -> DataFrame:
    """Return the passages whose sketch occurs more than once."""
    sketches = stored(map_batches(docs, _sketch_batch, "doc_id long, sketch binary"))
    candidates = find_candidate_repeats(sketches, depth, group_suffixes).repartition(
        "doc_id"
    )
    candidates = stored(
        candidates.groupBy("doc_id").agg(collect_list("position").alias("position"))
    )
    schema = "doc_id long, start long, text binary, sketch binary"
    return stored(
        map_batches(
            docs.join(candidates, "doc_id"), partial(_extract_passages, depth), schema
        )
    )


def _sketch_batch(batch: pa.RecordBatch) -> Columns:
    return {"doc_id": batch["doc_id"], "sketch": sketch_texts(batch["text"])}


def _extract_passages(depth: int, batch: pa.RecordBatch) -> Columns:
    doc_ids, starts, passages = [], [], []
    rows = zip(
        batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()), batch["position"]
    )
    for doc_id, text, positions in rows:
        words = text.as_py().split()
        for span_start, span_end in _merge_spans(positions.values.to_numpy(), 1):
            for start in range(span_start, span_end, _PASSAGE_SUFFIXES):
                last_position = min(span_end, start + _PASSAGE_SUFFIXES) - 1
                doc_ids.append(doc_id)
                starts.append(start)
                passages.append(b" ".join(words[start : last_position + depth]))
    texts = pa.array(passages, pa.binary())
    sketches = sketch_texts(texts.view(pa.string()))
    return {"doc_id": doc_ids, "start": starts, "text": texts, "sketch": sketches}


def _remove_spans(depth: int, batch: pa.RecordBatch) -> Columns:
    deduped, word_counts, removed_spans = [], [], []
    texts = batch["text"].cast(pa.binary()).to_pylist()
    for text, positions, same_as in zip(texts, batch["position"], batch["same_as"]):
        spans = []
        if positions.is_valid:
            positions = positions.values.to_numpy()
            same_as = same_as.values.to_numpy()
            is_duplicate = same_as < 0
            if not is_duplicate.all():
                is_duplicate |= np.isin(same_as, positions[is_duplicate])
            spans = _merge_spans(positions[is_duplicate], depth)
        offsets = _word_offsets(text)
        bounds = [
            0,
            *(offsets[word_index] for span in spans for word_index in span),
            len(text),
        ]
        deduped.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
        word_counts.append(len(offsets) - 1)
        removed_spans.append(spans)
    return dict(zip(batch.schema.names, batch.columns)) | {
        "text": pa.array(deduped, pa.binary()).view(pa.string()),
        "n_words": word_counts,
        "n_removed": [
            sum(end - start for start, end in spans) for spans in removed_spans
        ],
        "removed": removed_spans,
    }


def _merge_spans(positions: np.ndarray, length: int) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent intervals [position, position + length) into maximal spans."""
    positions = np.sort(positions)
    gaps = np.flatnonzero(np.diff(positions) > length)
    starts = positions[:1].tolist() + positions[gaps + 1].tolist()
    last_positions = positions[gaps].tolist() + positions[-1:].tolist()
    return [(start, last + length) for start, last in zip(starts, last_positions)]


def _word_offsets(text: bytes) -> np.ndarray:
    """Return the byte offset of each word, followed by the length of the text."""
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    return np.append(np.flatnonzero(is_whitespace[:-1] > is_whitespace[1:]), len(text))
