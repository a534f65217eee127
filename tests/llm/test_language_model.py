import math
from dataclasses import replace

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    collect_sorted_by_id,
    documents,
    create_corpus_df,
    run_reference_query,
)
from tests.support.compare import assert_same_rows
from tripweave.llm import gru, jobs
from tripweave.llm.language_model import (
    ModelSettings,
    score_documents,
    train_language_model,
)

SMALL_MODEL_SETTINGS = ModelSettings(
    words=6, units=8, classes=3, lanes=16, steps=8, learning_rate=0.01
)


@pytest.fixture
def network():
    """Return a GRU with random weights, in double precision for finite-difference gradient checks."""
    model = gru.Network(
        np.array([5.0, 90, 40, 9, 7, 3, 2, 1]), units=3, classes=4, seed=0
    )
    model.weights = np.random.default_rng(1).normal(0, 0.7, len(model.weights))
    return model


def compute_reference_likelihood(network, document) -> float:
    """Compute a document's log-likelihood token by token using the standard GRU equations."""
    layers = network._layers(network.weights)
    units = network.units
    state, log_likelihood = np.zeros(units), 0.0
    for prev_token, token in zip([gru.END, *document], document):
        input_proj = (
            layers["input"] @ layers["embedding"][prev_token]
            + layers["gate_bias"][:, 0]
        ).reshape(3, units)
        recurrent_proj = (layers["recurrent"] @ state).reshape(3, units)
        update_gate, reset_gate = 1 / (
            1 + np.exp(-2 * (input_proj + recurrent_proj)[:2])
        )
        state = (1 - update_gate) * state + update_gate * np.tanh(
            input_proj[2] + reset_gate * recurrent_proj[2]
        )
        class_scores, token_scores = (
            np.exp(layers[name] @ np.r_[state, 1]) for name in ("classes", "symbols")
        )
        token_class = network.class_of[token]
        prob_in_class = (
            token_scores[token] / token_scores[network.class_of == token_class].sum()
        )
        log_likelihood += math.log(
            class_scores[token_class] / class_scores.sum() * prob_in_class
        )
    return log_likelihood


def test_hidden_state_persists_across_windows_and_resets_between_documents(
    network, monkeypatch
):
    monkeypatch.setattr(gru, "WINDOW_POSITIONS", 7)
    sequences = [
        [*np.random.default_rng(size).integers(1, 8, size), gru.END]
        for size in (0, 50, 3, 0, 11, 3)
    ]
    actual = network.log_likelihoods(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )
    assert actual == pytest.approx(
        [compute_reference_likelihood(network, sequence) for sequence in sequences]
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    window = rng.integers(0, 8, (7, 5))
    state = rng.normal(0, 0.5, (3, 5))
    _, gradient, _ = network.backpropagate(window, state)
    weights, numerical_gradient = network.weights, []
    for perturbation in np.eye(len(weights)) * 1e-6:
        losses = []
        for network.weights in (weights + perturbation, weights - perturbation):
            losses.append(network.backpropagate(window, state)[0])
        numerical_gradient.append((losses[0] - losses[1]) / 2e-6)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-7)


def test_baseline_matches_reference_and_model_outperforms_it_on_held_out_text(
    spark, sample_corpus
):
    scores = jobs.language_model_scores(spark, sample_corpus).toArrow()
    expected = run_reference_query(sample_corpus, "unigram_scores")
    assert_same_rows(scores.select(expected.column_names), expected)
    held_out = scores.filter(scores["held_out"]).to_pandas()
    assert (held_out.score - held_out.base_score).sum() / held_out.n_tokens.sum() > 0.1


def test_handles_edge_case_rows(spark, odd_corpus):
    scores = jobs.language_model_scores(spark, odd_corpus).toArrow()
    expected = run_reference_query(odd_corpus, "unigram_scores")
    assert_same_rows(scores.select(expected.column_names), expected)
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())


def test_joined_and_broadcast_counts_produce_same_scores(spark):
    docs = create_corpus_df(spark, "documents", EDGE_CASE_DOCUMENTS)
    train_df = docs.where("source = 'a'")
    broadcast_model, join_model = (
        train_language_model(
            train_df, replace(SMALL_MODEL_SETTINGS, broadcast_words=limit)
        )
        for limit in (10**5, 9)
    )
    assert_same_rows(
        score_documents(docs, join_model),
        score_documents(docs, broadcast_model),
        tolerance=1e-6,
    )


def test_learns_word_order_from_all_partitions(spark):
    train_df = documents(spark, *["a b c d e f " * 20] * 200).repartition(4)
    model = train_language_model(
        train_df, replace(SMALL_MODEL_SETTINGS, warm_up_tokens=300, epochs=2)
    )
    scored_df = score_documents(
        documents(spark, "a b c d e f " * 5, "f e d c b a " * 5), model
    ).cache()
    forward_score, reversed_score = collect_sorted_by_id(scored_df, "score")
    assert (
        forward_score
        > max(collect_sorted_by_id(scored_df, "base_score")) + 10
        > reversed_score + 10
    )


def test_handles_empty_training_corpus(spark):
    scored_df = score_documents(
        documents(spark, "two words", None), train_language_model(documents(spark))
    ).cache()
    assert collect_sorted_by_id(scored_df, "n_known") == [0, 0]
    assert collect_sorted_by_id(scored_df, "score") == pytest.approx(
        [3 * math.log10(0.5), math.log10(0.5)]
    )
    # The baseline maps every token, including the end token, to the same out-of-vocabulary token.
    assert collect_sorted_by_id(scored_df, "base_score") == pytest.approx([0, 0])
