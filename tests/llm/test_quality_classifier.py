"""Tests for ordinal regression fitting and grade prediction on held-out texts."""

import numpy as np
import pytest

from portal_lake.llm.cumulative_link import CumulativeLink
from portal_lake.llm.quality_classifier import fit_grade_model
from portal_lake.llm.text_features import SparseRows
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

RATINGS_SCHEMA = "doc_id bigint, grade int"


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    n_rows, n_cols = dense.shape
    return SparseRows(
        np.arange(n_rows + 1) * n_cols,
        np.tile(np.arange(n_cols), n_rows),
        dense.ravel(),
    )


def graded_text(number: int) -> str:
    """Return synthetic text of grade `number % 3`: symbol-heavy (0), prose with an insult (1) or clean prose (2)."""
    text = generate_prose(number, 3 + number % 7)
    return [text.replace(" ", "### "), text.replace(". ", ". Blockhead, "), text][
        number % 3
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    features = to_sparse_rows(rng.normal(size=(50, 3)))
    levels = np.arange(50) % 4
    point = np.array([0.3, -0.2, 0.5, -1.0, 0.1, 0.8])

    def loss(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        return CumulativeLink(parameters[:3], parameters[3:]).loss(
            features, levels, penalty=0.7
        )

    numerical_gradient = [
        (loss(point + step)[0] - loss(point - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(6)
    ]
    assert loss(point)[1] == pytest.approx(numerical_gradient, abs=1e-5)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(1)
    dense = rng.normal(size=(20_000, 3))
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-2.0, 0.5, 0.7])
    levels = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    model = CumulativeLink.fit(
        to_sparse_rows(dense), 3, levels, penalty=0.01, iterations=100
    )
    assert model.weights == pytest.approx(weights, abs=0.06)
    assert model.thresholds == pytest.approx(thresholds, abs=0.06)


def test_sparse_rows_can_drop_unused_columns():
    dense = np.arange(12.0).reshape(3, 4)
    is_used = np.array([False, True, False, True])
    assert (
        to_sparse_rows(dense).only(is_used).times(np.array([2.0, -3.0])).tolist()
        == (dense[:, is_used] @ [2, -3]).tolist()
    )


def test_predicts_grades_for_held_out_texts(spark):
    docs_df = make_documents_df(spark, map(graded_text, range(900)))
    grades = (1, 3, 4)
    model = fit_grade_model(
        docs_df,
        make_df(spark, RATINGS_SCHEMA, [(n, grades[n % 3]) for n in range(600)]),
        max_training_rows=450,
    )
    predictions = collect_sorted_rows(
        model.score(docs_df.where("doc_id >= 600"), min_grade=4),
        "doc_id",
        "expected_grade",
        "kept",
    )
    assert model.grades == grades
    assert (
        np.mean([abs(predicted - grades[n % 3]) for n, predicted, _ in predictions])
        < 0.15
    )
    assert np.mean([is_kept == (n % 3 == 2) for n, _, is_kept in predictions]) > 0.97


def test_handles_edge_case_rows_and_ratings(spark):
    rows = [
        (0, graded_text(0)),
        (0, graded_text(0)),
        (1, generate_prose(1, 9_000)),
        (2, None),
        (3, ""),
        (None, graded_text(0)),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    ratings_df = make_df(
        spark, RATINGS_SCHEMA, [(0, 0), (0, 5), (1, 1), (2, None), (None, 7), (99, 8)]
    )
    model = fit_grade_model(docs_df, ratings_df)
    null_id, low_quality, duplicate, clean, null_text, empty_text = collect_sorted_rows(
        model.score(docs_df, min_grade=1), "doc_id", "score", "kept"
    )
    assert model.grades == (0, 1)
    assert null_id[1:] == low_quality[1:] == duplicate[1:] and (
        low_quality[2],
        clean[2],
    ) == (False, True)
    assert null_text[1] == empty_text[1] == 0


@pytest.mark.parametrize(
    ("ratings", "expected"), [([], (None, None, True)), ([(0, 1)], (1.0, 0.0, False))]
)
def test_handles_fewer_than_two_grades(spark, ratings, expected):
    docs_df = make_documents_df(spark, [generate_prose(0)])
    scored_df = fit_grade_model(docs_df, make_df(spark, RATINGS_SCHEMA, ratings)).score(
        docs_df, min_grade=2
    )
    assert collect_sorted_rows(
        scored_df, "expected_grade", "tail_probability", "kept"
    ) == [expected]


def test_predicts_mean_grade_for_identical_texts_with_conflicting_ratings(spark):
    docs_df = make_documents_df(spark, ["", ""])
    scored_df = fit_grade_model(
        docs_df, make_df(spark, RATINGS_SCHEMA, [(0, 0), (1, 1)])
    ).score(docs_df, min_grade=1)
    assert collect_sorted_rows(scored_df, "expected_grade") == [(0.5,), (0.5,)]


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    assert (
        fit_grade_model(docs_df, make_df(spark, RATINGS_SCHEMA, [(0, 1)]))
        .score(docs_df, min_grade=1)
        .isEmpty()
    )
