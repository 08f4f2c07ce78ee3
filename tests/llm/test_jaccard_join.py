"""Tests that the trie-based join finds the same pairs and connected components as brute force."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.llm import stages
from jobmart.llm.jaccard_join import near_duplicates, find_similar_pairs
from jobmart.llm.parcels import FAN_OUT_CONF_KEY
from jobmart.llm.set_trie import SetTrie
from tests.comparing import rows_of
from tests.llm.corpora import (
    encode_texts_by_id,
    documents,
    apply_random_edits,
    generate_words,
    with_edge_case_rows,
)


def components(sets: dict[int, set], threshold: Fraction) -> dict[int, int]:
    roots = {set_id: set_id for set_id in sets}
    for a, b in combinations(sets, 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            new_root, old_root = sorted((roots[a], roots[b]))
            roots = {
                set_id: new_root if n == old_root else n for set_id, n in roots.items()
            }
    return roots


def shingle_sets(rows, shingle_size):
    sets = {}
    for doc_id, text in encode_texts_by_id(rows).items():
        words = text.lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        sets[doc_id] = {tuple(words[n : n + shingle_size]) for n in starts}
    return dict(sorted(sets.items()))


def brute_force_clusters(rows, shingle_size, threshold):
    sets = shingle_sets(rows, shingle_size)
    roots = components(sets, Fraction(str(threshold)))
    return [(doc_id, len(sets[doc_id]), roots[doc_id]) for doc_id in sorted(sets)]


def near_duplicate_corpus():
    rng, texts = Random(2), []
    footer = generate_words(rng, 12)
    for num_copies, max_edits in [(40, 2), (12, 3), (6, 0), (2, 1), (1, 0), (1, 0)]:
        original = generate_words(rng, 90) + footer
        texts += [
            apply_random_edits(rng, original, rng.randint(0, max_edits))
            for _ in range(num_copies)
        ]
    chain = generate_words(rng, 300)
    texts += [chain[start : start + 100] for start in range(0, 200, 10)]
    at_threshold = generate_words(rng, 14)
    texts += [at_threshold, at_threshold[:12], footer]
    texts += [generate_words(rng, 20_000), ["ONE"], ["a"] * 9]
    return with_edge_case_rows([" ".join(words) for words in texts])


@pytest.mark.parametrize(
    ("words", "threshold", "sizes"),
    [(5, 0.8, dict(block_sets=4, task_shingles=2000, common_from=20)), (2, 0.93, {})],
    ids=["hot groups split", "other settings"],
)
def test_clusters_match_brute_force(spark, words, threshold, sizes):
    rows = near_duplicate_corpus()
    clusters_df = near_duplicates(documents(spark, rows), words, threshold, **sizes)
    assert rows_of(clusters_df) == brute_force_clusters(rows, words, threshold)


def test_clusters_match_brute_force_with_multi_stage_shuffle(spark):
    rows = near_duplicate_corpus()
    with stages.settings(spark, {FAN_OUT_CONF_KEY: "3"}):
        clusters_df = near_duplicates(
            documents(spark, rows), task_shingles=2000, common_from=20
        )
    assert rows_of(clusters_df) == brute_force_clusters(rows, 5, 0.8)


def test_representative_pairs_and_link_counts_match_brute_force(spark):
    rows = near_duplicate_corpus()
    sets = shingle_sets(rows, 5)
    links = {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(sets, 2)
        if sets[a] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    }
    representatives = {
        a: min(b for b in sets if a == b or links.get((b, a)) == 1) for a in sets
    }

    result = find_similar_pairs(
        documents(spark, rows), block_sets=4, task_shingles=2000, common_from=20
    )
    assert rows_of(result.pairs) == [
        (a, b, similarity)
        for (a, b), similarity in links.items()
        if (representatives[a], representatives[b]) == (a, b)
    ]
    expected_counts = [
        (a, representatives[a], sum(a in pair for pair in links)) for a in sets
    ]
    assert rows_of(result.link_counts()) == expected_counts


def test_empty_input_returns_no_rows(spark):
    assert rows_of(near_duplicates(documents(spark, []))) == []
    assert rows_of(find_similar_pairs(documents(spark, [])).link_counts()) == []


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 2)),
        max_size=14,
    ),
    st.sampled_from([Fraction(1, 2), Fraction(4, 5), Fraction(1)]),
)
def test_trie_components_match_brute_force_for_weighted_sets(members, threshold):
    trie, sets = SetTrie(threshold), {}
    for set_id, (tokens, num_unique) in enumerate(members):
        weights = {token: token % 3 + 1 for token in sorted(tokens)}
        sets[set_id] = {(token, n) for token in tokens for n in range(weights[token])}
        sets[set_id] |= {(-1 - set_id, n) for n in range(num_unique)}
        trie.add(set_id, len(sets[set_id]), list(weights), list(weights.values()))
    assert trie.links() == {
        a: b for a, b in components(sets, threshold).items() if a != b
    }


def test_trie_avoids_quadratic_cost_on_near_duplicates():
    trie, rng = SetTrie(Fraction(4, 5)), Random(3)
    for set_id in range(2000):
        tokens = sorted(rng.sample(range(100), 97))
        trie.add(set_id, 100, tokens, [1] * 97)
    assert set(trie.links().values()) == {0} and len(trie.links()) == 1999
    assert trie.nodes_visited < 2000 * 60
