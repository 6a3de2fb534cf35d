"""Tests that the trained models outperform their baselines on held-out data."""

import random
import statistics
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from portal_lake.models.categories import category_accuracy, suggest_categories
from portal_lake.models.imputation import imputation_error, impute
from portal_lake.models.peer_groups import cluster_peer_groups
from portal_lake.plans.catalog import category_model
from portal_lake.plans.indicators import indicator_imputation, location_clusters
from portal_lake.plans.sql import expand_references
from tests.helpers import PORTAL, descriptor, make_df, collect_sorted_rows, run_sql

INDICATORS_SCHEMA = "row_id bigint, measure_id string, location_code string, report_year bigint, data_value double"


def make_fetches_df(spark, descriptor_fields: list[dict]):
    rows = [
        {
            "fetch_id": i,
            "portal": PORTAL,
            "dataset_id": f"d{i}",
            "raw_json": descriptor("d", **fields),
        }
        for i, fields in enumerate(descriptor_fields)
    ]
    return make_df(spark, "descriptor_fetches", rows)


def test_category_model_halves_majority_class_baseline_error(spark, data_root):
    predictions = category_model(spark, str(data_root / "sf0.1"))
    rows = predictions.collect()
    train_label_counts = Counter(
        row.known_category for row in rows if row.split_name == "train"
    )
    test_rows = [row for row in rows if row.split_name == "test"]
    error_count = sum(row.predicted_category != row.known_category for row in test_rows)
    assert {row.predicted_category for row in rows} <= set(train_label_counts)
    assert (
        error_count
        <= sum(
            row.known_category != train_label_counts.most_common()[0][0]
            for row in test_rows
        )
        / 2
    )
    assert tuple(category_accuracy(predictions).first()) == pytest.approx(
        (len(test_rows), 1 - error_count / len(test_rows))
    )


def test_category_model_fits_on_training_split_only(spark):
    descriptor_fields = [
        {"name": "bus stops", "category": "held out"},
        {"name": "Bus routes", "category": " TRANSPORT "},
        {"name": None, "tags": ["clinic"], "category": "Health"},
        {"name": None, "description": "clinic hours", "category": " "},
        {"name": None, "tags": 7, "category": "health"},
    ]
    assert collect_sorted_rows(
        suggest_categories(make_fetches_df(spark, descriptor_fields)).drop("portal")
    ) == [
        ("d0", "test", "held out", "transport"),
        ("d1", "train", "transport", "transport"),
        ("d2", "train", "health", "health"),
        ("d3", "unlabelled", None, "health"),
        ("d4", "train", "health", "health"),
    ]


def test_rare_word_determines_category_in_large_vocabulary(spark):
    common_words = " ".join(f"w{i}" for i in range(70_000))
    descriptor_fields = [
        {"name": "zebra"},
        {"name": f"{common_words} zebra", "category": "wildlife"},
        {"name": f"{common_words} tram", "category": "transport"},
        {"name": "tram"},
    ]
    predictions = dict(
        collect_sorted_rows(
            suggest_categories(make_fetches_df(spark, descriptor_fields)),
            "dataset_id",
            "predicted_category",
        )
    )
    assert (predictions["d0"], predictions["d3"]) == ("wildlife", "transport")


@pytest.mark.parametrize(
    ("category", "name"), [(None, "text"), ("only", "text"), ("only", None)]
)
def test_category_model_handles_minimal_training_data(spark, category, name):
    predictions = suggest_categories(
        make_fetches_df(spark, [{}, {"name": name, "category": category}])
    )
    assert collect_sorted_rows(predictions, "predicted_category") == [(category,)] * 2


def test_imputation_outperforms_per_measure_median_baseline(spark, data_root):
    data_dir = data_root / "sf0.01"
    query = "SELECT measure_id, median(data_value) FROM @cast_projection WHERE row_id % 10 <> 0 GROUP BY ALL"
    medians = dict(collect_sorted_rows(run_sql(expand_references(query), data_dir)))
    test_rows = (
        indicator_imputation(spark, str(data_dir))
        .where("split_name = 'test' AND data_value <> 0")
        .collect()
    )
    error = statistics.median(
        abs(row.estimate / row.data_value - 1) for row in test_rows
    )
    assert len(test_rows) > 100
    assert error < 0.5 * statistics.median(
        abs(medians[row.measure_id] / row.data_value - 1) for row in test_rows
    )


def test_imputation_does_not_leak_held_out_values(spark):
    location_years = [
        (location, year) for location in range(1, 30) for year in range(7)
    ]
    rows = [
        (row_id, "m", f"p{location}", year, 100.0 * location * 1.1**year)
        for row_id, (location, year) in enumerate(location_years)
    ]
    clean_df = make_df(spark, INDICATORS_SCHEMA, rows)
    corrupted_df = clean_df.withColumn(
        "data_value", F.expr("if(row_id % 10 = 0, -1e9, data_value)")
    )
    imputed_df = impute(clean_df)
    assert collect_sorted_rows(imputed_df, "row_id", "estimate") == collect_sorted_rows(
        impute(corrupted_df), "row_id", "estimate"
    )
    metrics = imputation_error(imputed_df).first()
    assert metrics.estimate_error < 0.1 < metrics.baseline_error


def test_imputation_handles_edge_case_series(spark):
    rows = [
        (1, "huge", "a", 2020, -1.7e308),
        (2, "huge", "new place", 1900, None),
        (3, "zero", "a", 2020, 0.0),
        (4, "zero", "a", 2021, None),
        (10, "untrained", "a", 2020, 5.0),
        (11, None, "a", 2020, None),
    ]
    estimates = dict(
        collect_sorted_rows(
            impute(make_df(spark, INDICATORS_SCHEMA, rows)), "row_id", "estimate"
        )
    )
    assert np.isfinite(estimates.pop(2))
    assert estimates == {4: 0.0, 10: None}


def min_kmeans_cost(points: np.ndarray, groups: int, runs: int) -> float:
    """Return the lowest sum of squared distances across seeded runs of standard k-means."""
    costs = []
    for seed in range(runs):
        centroids = points[random.Random(seed).sample(range(len(points)), groups)]
        for _ in range(50):
            squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            centroids = (
                pd.DataFrame(points)
                .groupby(squared_distances.argmin(axis=1))
                .mean()
                .to_numpy()
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_peer_group_cost_is_comparable_to_reference_kmeans(spark, data_root, scale):
    query = "SELECT location_code, measure_id, median(data_value) AS value FROM @observations GROUP BY ALL"
    medians = (
        run_sql(expand_references(query), data_root / scale)
        .to_pandas()
        .pivot(index="location_code", columns="measure_id")
    )
    features = ((medians - medians.mean()) / medians.std(ddof=0)).fillna(0)
    assignments = (
        location_clusters(spark, str(data_root / scale))
        .toPandas()
        .set_index("location_code")
        .sort_index()
    )

    assert assignments.measures.to_dict() == medians.count(axis=1).to_dict()
    assert set(assignments.cluster_no) == set(range(5))
    centroids = features.groupby(assignments.cluster_no).mean().to_numpy()
    distances = np.linalg.norm(features.to_numpy()[:, None] - centroids, axis=2)
    assert assignments.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(assignments)), assignments.cluster_no]
    )
    assert (distances.argmin(axis=1) == assignments.cluster_no).mean() >= 0.98
    assert (assignments.distance**2).sum() <= 1.1 * min_kmeans_cost(
        features.to_numpy(), groups=5, runs=10
    )


def test_peer_groups_handle_fewer_locations_than_clusters(spark):
    rows = [
        (1, "m", "a", 2020, 1.0),
        (2, "m", "b", 2020, 3.0),
        (3, "flat", "b", 2020, 7.0),
        (4, "m", "c", 2020, None),
    ]
    assignments = cluster_peer_groups(make_df(spark, INDICATORS_SCHEMA, rows))
    assert collect_sorted_rows(
        assignments, "location_code", "measures", "distance"
    ) == [("a", 1, 0.0), ("b", 2, 0.0)]


@pytest.mark.parametrize(
    "plan", [category_model, indicator_imputation, location_clusters]
)
def test_empty_input_returns_no_predictions(spark, empty_dir, plan):
    assert plan(spark, str(empty_dir)).collect() == []
