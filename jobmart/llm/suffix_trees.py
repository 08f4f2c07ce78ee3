"""Detect repeated word sequences using a partitioned suffix tree of the corpus.

Suffixes start at word boundaries and are partitioned by prefix. Overly frequent prefixes are
extended until every group fits in a task (Hunt, Atkinson and Irving, 2001; Tata, Hankins and
Patel, 2004). Each task builds the subtree for its prefixes. Leaves under the same internal node at
the target depth start with the same words, and a consecutive run of such leaves in a text is a
maximal repeat. Deeper levels do not affect the result, so the tree is truncated at that depth.

Shuffling every suffix with its words would multiply the corpus size by the depth, so the tree is
built in two passes. The first uses sketches, which hash each word to one of 16 symbols so that a
suffix fits in an integer. Equal words have equal symbols, so there are no false negatives. The
second pass uses the actual words, and only verifies the candidate suffixes from the first.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, length, shiftright, when

from jobmart.llm.batches import (
    Columns,
    duplicate_mask,
    map_batches,
    lookup_sorted,
    concat_ranges,
    run_offsets,
)
from jobmart.llm.parcels import PAYLOAD_SCHEMA, Records, ShuffleRouter, decode_payloads
from jobmart.llm.words import (
    to_binary_array,
    fingerprint_words,
    split_words,
    text_bytes,
)

_SYMBOL_BITS = 4
_MAX_SYMBOLS = 15
_PREFIX_STEP = 3
# Limits the size of the boundary list; groups exceed their target size if necessary.
_MAX_GROUPS = 1_000_000
_BATCH_SUFFIXES = 1 << 20
_BATCH_SPELLED_SUFFIXES = 1 << 17
# Memory cost of a suffix stored as words, relative to one packed into an integer.
_WORDS_COST = 6


def sketch_texts(texts: pa.Array) -> pa.BinaryArray:
    """Build a sketch of each text by hashing every word to a single symbol."""
    words = split_words(texts)
    symbols = (
        fingerprint_words(words.distinct) >> np.uint64(64 - _SYMBOL_BITS)
    ).astype(np.uint8)
    return to_binary_array(symbols[words.codes], words.bounds)


def find_candidate_repeats(
    sketches: DataFrame, depth: int, suffixes_per_group: int
) -> DataFrame:
    """Return the `doc_id` and `position` of each repeated sequence of `depth` sketch symbols."""
    boundaries = compute_group_boundaries(sketches, depth, suffixes_per_group)
    router = ShuffleRouter(sketches.sparkSession, len(boundaries))
    partition_fn = partial(_partition_sketch_suffixes, depth, boundaries, router)
    payloads = map_batches(
        sketches, partition_fn, PAYLOAD_SCHEMA, "sketch", _BATCH_SUFFIXES
    )
    return router.deliver(payloads, _find_sketch_repeats, "doc_id long, position int")


def find_repeats(passages: DataFrame, depth: int, suffixes_per_group: int) -> DataFrame:
    """Return all but the first occurrence of each repeated sequence of `depth` words.

    Each passage has a `doc_id`, a `start` word offset in that document, a single-spaced `text`
    and its `sketch`. Occurrences are identified by `doc_id` and `position`. `same_as` is -1 if the
    sequence also occurs in an earlier document. Otherwise it is the position of an earlier
    occurrence in the same document, and the two are kept or removed together.
    """
    boundaries = compute_group_boundaries(
        passages, depth, max(1, suffixes_per_group // _WORDS_COST)
    )
    router = ShuffleRouter(passages.sparkSession, len(boundaries))
    partition_fn = partial(_partition_word_suffixes, depth, boundaries, router)
    payloads = map_batches(
        passages, partition_fn, PAYLOAD_SCHEMA, "sketch", _BATCH_SPELLED_SUFFIXES
    )
    reduce_fn = partial(_find_word_repeats, depth)
    return router.deliver(payloads, reduce_fn, "doc_id long, position int, same_as int")


def compute_group_boundaries(
    sketches: DataFrame, depth: int, suffixes_per_group: int
) -> np.ndarray:
    """Return each group's first prefix in ascending order, zero-padded to the full key length.

    Sibling prefixes are packed into a group until it is full, so each group holds fewer than
    twice `suffixes_per_group` suffixes.
    """
    sketches = sketches.select("sketch")
    key_length = min(depth, _MAX_SYMBOLS)
    total_symbols = sketches.agg(F.sum(length("sketch"))).first()[0] or 0
    capacity = max(suffixes_per_group, total_symbols // _MAX_GROUPS)
    boundaries = {0}
    hot_prefixes = [0]
    prefix_length = 0
    while hot_prefixes and prefix_length < key_length:
        step = min(_PREFIX_STEP, key_length - prefix_length)
        prefix_length += step
        unused_bits, step_bits = (
            key_length - prefix_length
        ) * _SYMBOL_BITS, step * _SYMBOL_BITS
        count_fn = partial(
            _count_prefixes, depth, np.sort(hot_prefixes), unused_bits, step_bits
        )
        counts = map_batches(
            sketches, count_fn, "prefix long, n long", "sketch", _BATCH_SUFFIXES
        )
        counts = counts.groupBy("prefix").agg(F.sum("n").alias("n"))
        counts = counts.withColumn("parent", shiftright("prefix", step_bits))
        offset = F.sum("n").over(Window.partitionBy("parent").orderBy("prefix")) - col(
            "n"
        )
        groups = (
            counts.withColumn("group", floor(offset / capacity))
            .groupBy("parent", "group")
            .agg(F.min("prefix"), F.max(when(col("n") > capacity, col("prefix"))))
            .collect()
        )
        boundaries.update(min_prefix << unused_bits for _, _, min_prefix, _ in groups)
        hot_prefixes = [prefix for _, _, _, prefix in groups if prefix is not None]
    return np.array(sorted(boundaries), np.int64)


def find_deep_nodes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix tree top-down from rows of word codes, one level per column.

    Returns the indices of the rows that end under an internal node, and the ID of that node.
    A row is pruned as soon as no other row shares its branch.
    """
    leaves = np.arange(len(suffixes))
    nodes = np.zeros(len(suffixes), np.int64)
    for level in suffixes.T:
        branches = pa.array(nodes << 32 | level[leaves]).dictionary_encode()
        children = branches.indices.to_numpy().astype(np.int64)
        is_internal = np.bincount(children)[children] > 1
        leaves = leaves[is_internal]
        nodes = children[is_internal]
    return leaves, nodes


def _extract_suffixes(
    depth: int, batch: pa.RecordBatch
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the packed prefix key, row and offset of each suffix of at least `depth` symbols."""
    symbols, offsets = text_bytes(batch["sketch"])
    counts = np.maximum(np.diff(offsets) - depth + 1, 0)
    keys = np.zeros(max(len(symbols) - depth + 1, 0), np.int64)
    for step in range(min(depth, _MAX_SYMBOLS)):
        keys <<= _SYMBOL_BITS
        keys |= symbols[step : step + len(keys)]
    starts = concat_ranges(offsets[:-1], counts)
    rows = np.repeat(np.arange(batch.num_rows), counts)
    return keys[starts], rows, starts - offsets[rows]


def _count_prefixes(
    depth: int,
    parents: np.ndarray,
    unused_bits: int,
    own_bits: int,
    batch: pa.RecordBatch,
) -> Columns:
    """Count a batch's distinct suffixes for each prefix that extends one of `parents`."""
    keys = np.sort(_extract_suffixes(depth, batch)[0])
    prefixes = keys[run_offsets(keys)[:-1]] >> unused_bits
    offsets = run_offsets(prefixes)
    prefixes = prefixes[offsets[:-1]]
    matches_parent = lookup_sorted(parents, prefixes >> own_bits) >= 0
    return {"prefix": prefixes[matches_parent], "n": np.diff(offsets)[matches_parent]}


def _partition_sketch_suffixes(
    depth: int, firsts: np.ndarray, route: ShuffleRouter, batch: pa.RecordBatch
) -> Columns:
    """Route each distinct suffix to its group, so that a hot key is sent only once per batch.

    Suffixes duplicated within the batch form a separate small tree.
    """
    keys, rows, positions = _extract_suffixes(depth, batch)
    order = np.argsort(keys)
    keys, positions = keys[order], positions[order]
    doc_ids = batch["doc_id"].to_numpy()[rows[order]]
    distinct_indices = run_offsets(keys)[:-1]
    return route.address(
        Records([keys, doc_ids, positions]),
        distinct_indices,
        np.searchsorted(firsts, keys[distinct_indices], "right") - 1,
        np.flatnonzero(duplicate_mask(keys)),
    )


def _find_sketch_repeats(group: pa.Table) -> Columns:
    """Find duplicate suffixes by sorting them into leaf order; equal keys share a deep node."""
    (keys, doc_ids, positions), _ = decode_payloads(group)
    leaves = np.argsort(keys)
    duplicate_indices = np.sort(leaves[duplicate_mask(keys[leaves])])
    return {
        "doc_id": doc_ids[duplicate_indices],
        "position": positions[duplicate_indices],
    }


def _partition_word_suffixes(
    depth: int, firsts: np.ndarray, route: ShuffleRouter, batch: pa.RecordBatch
) -> Columns:
    """Route suffixes like `_partition_sketch_suffixes`, but compare the actual words.

    Duplicate suffixes are represented by their earliest occurrence.
    """
    keys, rows, offsets = _extract_suffixes(depth, batch)
    doc_ids = batch["doc_id"].to_numpy()[rows]
    positions = batch["start"].to_numpy()[rows] + offsets
    text = b" ".join([*batch["text"].to_pylist(), b""])
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")) + 1
    )
    first_words = text_bytes(batch["sketch"])[1][rows] + offsets
    spans = zip(
        word_starts[first_words].tolist(), word_starts[first_words + depth].tolist()
    )
    suffix_texts = pa.array(
        [text[start:end] for start, end in spans], pa.large_binary()
    )

    suffix_codes = suffix_texts.dictionary_encode().indices.to_numpy()
    order = np.lexsort((positions, doc_ids, suffix_codes))
    distinct_indices = order[run_offsets(suffix_codes[order])[:-1]]
    groups = np.searchsorted(firsts, keys[distinct_indices], "right") - 1
    group_order = np.argsort(groups, kind="stable")
    return route.address(
        Records([doc_ids, positions], suffix_texts),
        distinct_indices[group_order],
        groups[group_order],
        order[duplicate_mask(suffix_codes[order])],
    )


def _find_word_repeats(depth: int, group: pa.Table) -> Columns:
    (doc_ids, positions), texts = decode_payloads(group)
    words = split_words(pa.array(texts, pa.large_binary()).view(pa.large_string()))
    leaves, nodes = find_deep_nodes(words.codes.reshape(-1, depth))
    order = np.lexsort((positions[leaves], doc_ids[leaves], nodes))
    leaves = leaves[order]
    offsets = run_offsets(nodes[order])
    earliest = np.repeat(leaves[offsets[:-1]], np.diff(offsets))
    leaves, earliest = leaves[leaves != earliest], earliest[leaves != earliest]
    return {
        "doc_id": doc_ids[leaves],
        "position": positions[leaves],
        "same_as": np.where(
            doc_ids[earliest] < doc_ids[leaves], -1, positions[earliest]
        ),
    }
