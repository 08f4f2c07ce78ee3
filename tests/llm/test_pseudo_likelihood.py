"""Tests that scores sum the conditional log-probabilities of a bidirectional masked model."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from jobmart.llm.pseudo_likelihood import pseudo_likelihoods, train_masked_model
from jobmart.llm.window_network import WindowNetwork
from jobmart.llm.words import fingerprint_words
from tests.comparing import rows_of
from tests.llm.corpora import documents, sort_rows, with_edge_case_rows


def generate_sentences(rng: Random, count: int) -> list[str]:
    def generate_sentence():
        rare_word = f"thing{int(rng.paretovariate(0.5))}"
        animal = rng.choice(["cat", "dog"])
        verb = rng.choice(["sees", "has"])
        return ["The", animal, verb, "a", rare_word, "."]

    return [word for _ in range(count) for word in generate_sentence()]


@pytest.fixture(scope="module")
def corpus():
    rng = Random(10)
    return with_edge_case_rows(
        [" ".join(generate_sentences(rng, 150)) for _ in range(400)]
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return train_masked_model(documents(spark, corpus), held_words=50)


def test_scores_match_masking_one_word_at_a_time(spark, corpus, model):
    word_counts = Counter(
        word for _, text in corpus for word in (text or "").encode().lower().split()
    )

    def get_class_ids(words):
        words = pa.array(words, pa.binary())
        return model.lexicon.classes(
            words, fingerprint_words(words).view(np.int64)
        ).tolist()

    class_counts = Counter()
    for word, class_id in zip(word_counts, get_class_ids(list(word_counts))):
        class_counts[class_id] += word_counts[word]

    rows = with_edge_case_rows([corpus[1][1], "the unheard-of cat " * 3000])
    expected = []
    for doc_id, text in rows:
        words, log_likelihood = (text or "").encode().lower().split(), 0.0
        padded = (
            [model.network.classes] * 2
            + get_class_ids(words)
            + [model.network.classes] * 2
        )
        for position, word in enumerate(words):
            window = padded[position : position + 5]
            class_id = window.pop(2)
            log_likelihood += model.network.log_probabilities(
                np.array([window]).T, np.array([class_id])
            )[0]
            log_likelihood += math.log(
                max(word_counts[word], 1) / (class_counts[class_id] + 1)
            )
        perplexity = math.exp(-log_likelihood / len(words)) if words else None
        expected.append((doc_id, len(words), log_likelihood, perplexity))

    actual = rows_of(pseudo_likelihoods(documents(spark, rows), model))
    assert [row[:2] for row in actual] == [row[:2] for row in sort_rows(expected)]
    np.testing.assert_allclose(
        np.array(actual, float), np.array(sort_rows(expected), float), 1e-4
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark, model):
    rng = Random(11)
    words = generate_sentences(rng, 50)
    rows = [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    scores_df = pseudo_likelihoods(documents(spark, rows), model)
    (_, original_perplexity), (_, shuffled_perplexity) = rows_of(
        scores_df, "doc_id", "perplexity"
    )
    assert 5 * original_perplexity < shuffled_perplexity


def test_model_trained_on_empty_corpus_can_score(spark):
    empty_df = documents(spark, [])
    model = train_masked_model(empty_df)
    assert rows_of(pseudo_likelihoods(empty_df, model)) == []
    score = pseudo_likelihoods(documents(spark, [(1, "new")]), model).first()
    assert -10 < score.log_likelihood < 0


def test_gradient_matches_finite_differences():
    network = WindowNetwork(classes=4, reach=1, hidden=3)
    rng = np.random.default_rng(1)
    windows = rng.integers(0, 5, (2, 30))
    targets = rng.integers(0, 4, 30)

    def compute_loss(delta):
        perturbed = network.with_weights(network.weights + delta)
        return -perturbed.log_probabilities(windows, targets).mean()

    numerical_gradient = [
        (compute_loss(step) - compute_loss(-step)) / 0.02
        for step in 0.01 * np.eye(len(network.weights))
    ]
    np.testing.assert_allclose(
        network.gradient(windows, targets), numerical_gradient, atol=1e-4
    )


@pytest.mark.parametrize("side", [0, 1])
def test_network_learns_from_left_or_right_context(side):
    network = WindowNetwork(classes=4, reach=1, hidden=8)
    windows = np.random.default_rng(2).integers(0, 4, (2, 200_000))
    network.learn(windows, windows[side])
    assert network.log_probabilities(windows, windows[side]).mean() > -0.05
