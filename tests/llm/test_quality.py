"""Quality model tests using synthetic high- and low-quality documents."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.builders import make_df, collect_rows, collect_values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_preserves_extra_columns,
    documents,
    make_documents,
    random_text,
)
from tillbook.llm.factorisation_machine import FactorisationMachine, SparseRows
from tillbook.llm.quality import fit_quality_model

pytestmark = pytest.mark.usefixtures("spark")


def labels(*rows):
    return make_df(rows, "doc_id bigint, quality int")


def alternating_texts(count: int, seed: int) -> list[str]:
    """Generate low-quality texts at even indices and high-quality texts at odd indices."""
    rng = random.Random(seed)
    texts = [random_text(rng, rng.randrange(30, 200)) for _ in range(count)]
    return [
        text if i % 2 else text.upper().replace(" ", " $$$ ")
        for i, text in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    labels_df = labels(*((n, n % 2) for n in range(60)))
    return fit_quality_model(make_documents(alternating_texts(60, seed=0)), labels_df)


@pytest.fixture
def small_machine():
    rng = np.random.default_rng(0)
    fm = FactorisationMachine(*(rng.normal(0, 0.4, shape) for shape in (1, 6, (3, 6))))
    dense = rng.standard_normal((5, 6)) * (rng.random((5, 6)) < 0.7)
    return fm, dense, SparseRows(5, *np.nonzero(dense), dense[np.nonzero(dense)])


def test_sum_of_squares_matches_explicit_pairwise_interactions(small_machine):
    fm, dense, sparse = small_machine
    pair_weights = fm.factors.T @ fm.factors
    interactions = sum(
        pair_weights[i, j] * dense[:, i] * dense[:, j]
        for i, j in combinations(range(6), 2)
    )
    logits = fm.bias + dense @ fm.weights + interactions
    assert fm.probabilities(sparse) == pytest.approx(1 / (1 + np.exp(-logits)))


def test_log_loss_gradients_match_finite_differences(small_machine):
    fm, _, sparse = small_machine
    y_true = np.array([0, 1, 1, 0, 1])

    def log_loss():
        return -np.log(np.abs(1 - y_true - fm.probabilities(sparse))).mean()

    for parameters, gradient in zip(fm, fm.gradients(sparse, y_true)):
        for index in np.ndindex(parameters.shape):
            baseline_loss = log_loss()
            parameters[index] += 1e-7
            assert (log_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_learns_interaction_between_word_and_metadata():
    """Neither the word nor `kind` predicts the label alone, so a linear model would fail."""
    rows = [
        (n, ["left", "rest"][n % 2], ["blog", "shop"][n // 2 % 2]) for n in range(80)
    ]
    input_df = make_df(rows, "doc_id bigint, text string, kind string")
    true_labels = [(n, int(n % 2 == n // 2 % 2)) for n in range(80)]
    model = fit_quality_model(
        input_df, labels(*true_labels[:40]), metadata_columns=["kind"]
    )
    assert collect_rows(model.score(input_df), "doc_id", "predicted") == true_labels


def test_classifies_unseen_documents_using_full_text(model):
    texts = alternating_texts(40, seed=1)
    texts.append(" ".join([texts[1], *texts[::2] * 30]))
    predicted = collect_rows(model.score(make_documents(texts)), "doc_id", "predicted")
    assert predicted == [(n, n % 2) for n in range(41)]


def test_edge_case_scores_are_valid_and_depend_only_on_text(model):
    scores = [
        row.score
        for row in sorted(model.score(make_documents(EDGE_CASE_TEXTS * 2)).collect())
    ]
    assert all(0 <= score <= 1 for score in scores)
    assert (
        scores[: len(EDGE_CASE_TEXTS)] == scores[len(EDGE_CASE_TEXTS) :]
        and scores[0] == scores[1]
    )


def test_training_sample_is_bounded_and_ignores_order_duplicates_and_invalid_labels():
    rows = list(enumerate(alternating_texts(60, seed=0)))
    valid_labels = [(n, n % 2) for n in range(60)]
    invalid_labels = [(None, 1), (3, None), (4, 7), *((n, 0) for n in range(100, 400))]
    baseline, noisy, unbounded = (
        fit_quality_model(
            documents(*doc_rows), labels(*label_rows), max_training_rows=max_rows
        ).machine
        for doc_rows, label_rows, max_rows in (
            (rows, valid_labels, 20),
            (
                rows[::-1] * 2 + [(None, "no id")],
                invalid_labels + valid_labels[::-1] * 2,
                20,
            ),
            (rows, valid_labels, 60),
        )
    )
    assert all(map(np.array_equal, baseline, noisy))
    assert not np.array_equal(baseline.weights, unbounded.weights)


def test_handles_empty_input_and_column_name_collisions(model):
    untrained_model = fit_quality_model(documents(), labels())
    assert collect_values(
        untrained_model.score(make_documents(["a", None])), "score"
    ) == [0.5, 0.5]
    assert model.score(documents()).isEmpty()

    def fit_and_score(df):
        return fit_quality_model(df, labels((0, 0), (1, 1))).score(df)

    assert_preserves_extra_columns(
        fit_and_score, make_documents(alternating_texts(2, seed=0))
    )
