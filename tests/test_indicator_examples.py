"""Example-based tests for the indicator analysis plans."""

from collections.abc import Callable

import pytest
from pytest import approx

from portal_lake.plans import indicators
from tests.helpers import collect_sorted_rows


def make_observation(
    measure_id: str,
    location_code: str,
    year: int | None,
    value: object,
    **extra_fields: str | None,
) -> dict:
    string_fields = {"report_year": year and str(year), "data_value": str(value)}
    return {
        "measure_id": measure_id,
        "location_code": location_code,
        **string_fields,
        **extra_fields,
    }


@pytest.fixture
def analyse(spark, tables) -> Callable[..., list[tuple]]:
    def run_plan(plan: Callable, rows: list[dict], *columns: str) -> list[tuple]:
        rows_with_ids = [{"row_id": row_id, **row} for row_id, row in enumerate(rows)]
        return collect_sorted_rows(
            plan(spark, tables(indicator_rows=rows_with_ids)), *columns
        )

    return run_plan


def test_published_view_matches_notes_ignoring_case_and_sorts_nulls_last(analyse):
    notes = [
        (2020, None, "table 12"),
        (None, "A", "TABLE 123"),
        (2020, "a", "Table 12: x"),
        (2021, "b", "Table 12"),
    ]
    notes += [(2020, "B", "Table 12"), (2022, "A", " Table 12"), (2022, "A", None)]
    rows = [
        make_observation("M01", "p", year, 1, location_name=name, source_note=note)
        for year, name, note in notes
    ]
    assert analyse(indicators.published_view, rows, "row_no", "row_id") == [
        (1, 3),
        (2, 4),
        (3, 2),
        (4, 0),
        (5, 1),
    ]


def test_rollup_uses_latest_valid_revision(analyse):
    revisions = [
        make_observation("M01", "a", 2020, value) for value in (99, 1, "NA", "<5")
    ]
    rows = [
        *revisions,
        make_observation("M01", "b", 2020, 4),
        make_observation("M01", "a", 2021, 10),
    ]
    assert analyse(indicators.indicator_rollup, rows) == [
        ("M01", "2020", 2, 2, 2.5, 1, 2.5, 4),
        ("M01", "2021", 1, 1, 10, 10, 10, 10),
        ("M01", "ALL", 3, 2, 5, 1, 4, 10),
    ]


def test_year_over_year_change_uses_calendar_years(analyse):
    rows = [
        make_observation("M01", "a", year, value)
        for year, value in {2018: 0, 2019: 2, 2020: 4, 2022: 8}.items()
    ]
    output_columns = (
        "report_year",
        "previous_value",
        "change_ratio",
        "three_year_mean",
    )
    assert analyse(indicators.indicator_yearly_change, rows, *output_columns) == [
        (2018, None, None, 0),
        (2019, 0, None, 1),
        (2020, 2, 2, 2),
        (2022, None, None, 6),
    ]


def test_pivot_counts_measures_without_a_pivot_column(analyse):
    rows = [
        make_observation("M01", "a", 2020, 1),
        make_observation("M12", "a", 2020, 12),
        make_observation("m02", "a", 2020, 2),
        make_observation("X", "b", 2020, 3),
    ]
    expected = [("a", 2020, 3, 1, *[None] * 10, 12), ("b", 2020, 1, *[None] * 12)]
    assert analyse(indicators.indicator_pivot, rows) == expected


def test_ties_share_rank_and_are_included_at_cutoff(analyse):
    values = [20, 20, 18, 17, 16, 15, 14, 13, 12, 11, 11, 10]
    rows = [
        make_observation("M01", f"p{i}", 2020, value) for i, value in enumerate(values)
    ]
    ranks = analyse(indicators.indicator_ranking, rows, "place", "ranked")
    assert ranks == [(rank, 12) for rank in (1, 1, 3, 4, 5, 6, 7, 8, 9, 10, 10)]


def test_correlation_requires_three_locations_and_nonzero_variance(analyse):
    series = {"A": (1, 2, 3), "B": (1, 3, 2), "C": (0.1, 0.1, 0.1), "D": (5, 6)}
    rows = [
        make_observation(measure, f"p{i}", 2020, value)
        for measure, values in series.items()
        for i, value in enumerate(values)
    ]
    assert analyse(indicators.indicator_correlation, rows) == [
        (2020, "A", "B", 3, approx(0.5)),
        (2020, "A", "C", 3, None),
        (2020, "B", "C", 3, None),
    ]


def test_map_grid_floors_coordinates_and_skips_malformed_points(analyse):
    points = ["POINT (-0.5 1.9)", "POINT (-1 1)", "POINT (180 -90)"]
    points += ["POINT (181 0)", "POINT(1 1)", "POINT (1 1)\n", None]
    rows = [
        make_observation("M01", f"p{i}", 2020, i, geolocation=point)
        for i, point in enumerate(points)
    ]
    assert analyse(indicators.indicator_map_grid, rows) == [
        ("M01", 2020, -1, 1, 2, 0.5),
        ("M01", 2020, 180, -90, 1, 2),
    ]


def test_outlier_detection_requires_five_values_and_nonzero_median_absolute_deviation(
    analyse,
):
    series = {
        "slipped": (9, 10, 11, 12, 13, 115),
        "flat": (1, 1, 1, 1, 99),
        "short": (1, 2, 3, 99),
    }
    rows = [
        make_observation("M01", location, 2010 + i, value)
        for location, values in series.items()
        for i, value in enumerate(values)
    ]
    expected = [(5, "M01", "slipped", 2015, 115, 11.5, 1.5, approx(0.6745 * 69))]
    assert analyse(indicators.indicator_outliers, rows) == expected


def test_forecast_extrapolates_linear_trend_despite_missing_years(analyse):
    series = {
        "rising": {2010: 1, 2011: 3, 2014: 9},
        "flat": {2010: 7, 2011: 7, 2012: 7},
        "short": {2010: 1, 2011: 2},
    }
    rows = [
        make_observation("M01", location, *point)
        for location, points in series.items()
        for point in points.items()
    ]
    assert analyse(indicators.indicator_forecast, rows) == [
        ("M01", "flat", 3, 2013, approx(7)),
        ("M01", "rising", 3, 2015, approx(11)),
    ]
