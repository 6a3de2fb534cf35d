"""Test that sketch estimates stay within their error bounds on inputs that exceed sketch capacity."""

import json
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from datetime import datetime
from pathlib import Path

import pytest

from portal_lake.plans.records import (
    approx_column_cardinality,
    approx_column_quantiles,
    approx_frequent_values,
)
from tests.awkward_tables import write_tables
from tests.helpers import PORTAL, descriptor

TIMESTAMP = datetime(2024, 1, 1)
DATASETS = ("large", "small", "tiny")


@pytest.fixture(scope="module")
def records() -> list[tuple[str, dict]]:
    rng = random.Random(0)

    def make_record(index: int) -> dict:
        amount = rng.choices(
            [f"{rng.lognormvariate(0, 2):.4f}", "NA", "1,2", None], [90, 6, 2, 2]
        )[0]
        status = rng.choices(
            ["", "barely in", "barely out", f"rare {index}"], [300, 54, 36, 610]
        )[0]
        return {"code": str(index % 30_000), "amount": amount, "status": status}

    sizes = dict(zip(DATASETS, (40_000, 300, 1), strict=True))
    rows = [
        (name, make_record(index))
        for name, size in sizes.items()
        for index in range(size)
    ]
    return [*rows, *[("tiny", {"seldom": "x"})] * 99]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory: pytest.TempPathFactory, records) -> Path:
    json_records = [(name, json.dumps(record)) for name, record in records] + [
        ("tiny", record_json) for record_json in (None, "{", "[]")
    ]
    rows = [
        (row_id, PORTAL, name, TIMESTAMP, record_json)
        for row_id, (name, record_json) in enumerate(json_records)
    ]
    fields = {"amount": "double", "status": "string", "never": "bigint"}
    fetches = [
        (fetch_id, PORTAL, name, TIMESTAMP, descriptor(name, fields))
        for fetch_id, name in enumerate(DATASETS)
    ]
    tables = {"portal_records": rows + rows[:1] * 20_000, "descriptor_fetches": fetches}
    return write_tables(tmp_path_factory.mktemp("sketches"), tables)


def iter_non_null_cells(
    records: list[tuple[str, dict]],
) -> Iterator[tuple[str, str, str]]:
    for dataset_id, record in records:
        yield from (
            (dataset_id, name, value)
            for name, value in record.items()
            if value is not None
        )


def test_cardinality_estimates_are_within_error_bounds(spark, data_dir, records):
    values_by_column = defaultdict(list)
    for dataset_id, name, value in iter_non_null_cells(records):
        values_by_column["dataset", dataset_id, name].append(value)
        values_by_column["portal", "ALL", name].append(value)
    estimates = approx_column_cardinality(spark, str(data_dir)).collect()
    assert sorted(
        (row.grain, row.dataset_id, row.field_name) for row in estimates
    ) == sorted(values_by_column)
    for row in estimates:
        values = values_by_column[row.grain, row.dataset_id, row.field_name]
        assert 1 <= row.distinct_estimate <= row.cells == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.05, abs=1)


def test_quantile_estimates_are_within_error_bounds(spark, data_dir, records):
    values_by_column = defaultdict(list)
    for dataset_id, name, value in iter_non_null_cells(records):
        if name == "amount" and value not in ("NA", "1,2"):
            values_by_column[dataset_id, name].append(float(value))
    estimates = approx_column_quantiles(spark, str(data_dir)).collect()
    assert sorted((row.dataset_id, row.field_name) for row in estimates) == sorted(
        values_by_column
    )
    for row in estimates:
        values = sorted(values_by_column[row.dataset_id, row.field_name])
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert estimate in values
            assert bisect_left(values, estimate) <= (quantile + 0.005) * len(values) + 1
            assert (
                bisect_right(values, estimate) >= (quantile - 0.005) * len(values) - 1
            )


def test_frequency_estimates_are_within_error_bounds(spark, data_dir, records):
    value_counts = Counter(
        (name, value) for _, name, value in iter_non_null_cells(records)
    )
    non_null_counts = Counter(name for _, name, _ in iter_non_null_cells(records))
    estimates = approx_frequent_values(spark, str(data_dir)).collect()
    assert sorted(row[:2] for row in estimates) == [
        ("amount", "NA"),
        ("status", ""),
        ("status", "barely in"),
    ]
    for row in estimates:
        assert row.cells == non_null_counts[row.field_name]
        assert row.count_estimate == pytest.approx(
            value_counts[row.field_name, row.item], abs=0.005 * row.cells
        )


@pytest.mark.parametrize(
    "plan", [approx_column_cardinality, approx_column_quantiles, approx_frequent_values]
)
def test_empty_input_returns_no_estimates(spark, empty_dir, plan):
    assert plan(spark, str(empty_dir)).collect() == []
