"""Tests that sequence packing preserves token ids, leaves no gaps and wastes little capacity."""

import math
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobmart.llm.byte_pairs import BytePairEncoder
from jobmart.llm.packing import chunk_documents, pack_chunks, build_sequences
from jobmart.llm.packing_plan import (
    best_fit_decreasing,
    plan_sequences,
    round_up_lengths,
)
from jobmart.llm.piece_models import get_tokenizer_path
from jobmart.llm.queries import BYTE_PAIR_FILE, packing_layout
from tests.comparing import rows_of
from tests.llm.corpora import documents, sort_rows, with_edge_case_rows

fragments = st.sampled_from(
    [*" \n\t\r\xa0\u2003'.é1日", "  ", "'s", "word", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_FILE))


@pytest.fixture(scope="module")
def encoder():
    return BytePairEncoder(get_tokenizer_path(BYTE_PAIR_FILE))


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        fragments | st.characters(codec="utf-8") | st.characters(max_codepoint=0x24F)
    )
)
def test_batch_encoder_matches_reference_tokenizer(encoder, tokenizer, parts):
    text = "".join(parts)
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_sequences_contain_all_document_chunks(skewed_spark, tokenizer, sample_texts):
    boundary_texts = [" a" * n for n in (2046, 2047, 2048, 4095, 60_000)]
    rows = with_edge_case_rows(sample_texts[:300] + boundary_texts)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(
            range((len(ids) - 1) % 2048 + 1, len(ids) + 1, 2048)
        ):
            start = max(end - 2048, 0)
            expected.append(
                (doc_id, chunk_index, start, np.array(ids[start:end], "<u4").tobytes())
            )

    packed_df = pack_chunks(
        chunk_documents(
            documents(skewed_spark, rows), get_tokenizer_path(BYTE_PAIR_FILE)
        )
    )
    chunks = packed_df.orderBy("offset").collect()
    chunks_by_sequence = defaultdict(list)
    actual = [
        (chunk.doc_id, chunk.piece, chunk.start, bytes(chunk.ids)) for chunk in chunks
    ]
    assert sort_rows(actual) == sort_rows(expected)
    for chunk in chunks:
        chunks_by_sequence[chunk.sequence_id].append(chunk)
    for sequence in build_sequences(packed_df).collect():
        sequence_chunks = chunks_by_sequence[sequence.sequence_id]
        *offsets, end = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [chunk.offset for chunk in sequence_chunks] == offsets and end <= 2048
        assert sequence.ids == b"".join(chunk.ids for chunk in sequence_chunks)
    assert (
        len(chunks_by_sequence)
        <= 1.02 * sum(chunk.length for chunk in chunks) / 2048 + 1
    )


def test_empty_input_returns_no_rows(spark):
    assert rows_of(packing_layout(documents(spark, []))) == []


@settings(max_examples=100, deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 64), st.integers(1, 5) | st.integers(1, 10**12)))
def test_plan_assigns_each_chunk_exactly_once(length_counts):
    assigned_counts = Counter()
    for lengths, count in plan_sequences(length_counts, 64, 8).items():
        assert 0 < sum(lengths) <= 64 and count > 0
        for length in lengths:
            assigned_counts[length] += count
    assert assigned_counts == Counter(length_counts)


def test_lengths_round_up_to_max_of_equal_sized_buckets():
    assert round_up_lengths({9: 1, 8: 3, 5: 2, 4: 3}, 3) == {9: 3, 8: 3, 4: 3}


def test_plan_finds_optimal_packing_missed_by_best_fit():
    length_counts = {1034: 600, 532: 600, 522: 600, 492: 1200}
    assert best_fit_decreasing(Counter(), length_counts, 2048).total() == 1100
    assert plan_sequences(length_counts, 2048, 50).total() == 900


def test_large_plan_is_near_lower_bound():
    rng = Random(6)
    length_counts = Counter(
        int(rng.lognormvariate(6.5, 1)) % 2048 + 1 for _ in range(100_000)
    )
    lower_bound = math.ceil(
        sum(length * count for length, count in length_counts.items()) / 2048
    )
    assert plan_sequences(length_counts, 2048, 48).total() <= 1.001 * lower_bound
