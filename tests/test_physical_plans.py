"""Regression tests for the physical plan properties that queries need to scale."""

import re

import pytest
from pyspark.sql import DataFrame

from portal_lake.jobs.publish import table_targets
from portal_lake.operators.chunks import build_file_chunks
from portal_lake.operators.pages import find_unreadable_pages
from portal_lake.operators.records import join_blocks_to_targets, build_record_blocks
from portal_lake.operators.stage import filter_staged_files
from portal_lake.plans.common import read_listed_datasets
from portal_lake.plans.registry import PLANS
from portal_lake.sources.inputs import read_input
from tests.helpers import configured, collect_sorted_rows


@pytest.fixture
def explain(spark, data_root, capsys):
    def get_formatted_plan(plan: DataFrame | str) -> str:
        with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            (
                PLANS[plan](spark, str(data_root / "sf0.001"))
                if isinstance(plan, str)
                else plan
            ).explain("formatted")
        return capsys.readouterr().out

    return get_formatted_plan


def get_shuffle_inputs(plan: str) -> list[str]:
    """Return the header and input columns of each Exchange node in a formatted plan."""
    return re.findall(r"^\(\d+\) Exchange\s*\nInput.*", plan, re.MULTILINE)


def test_file_validation_and_conversion_avoid_shuffles_and_python_udfs(
    spark, data_root, explain
):
    data_dir = str(data_root / "sf0.001")
    files = table_targets(read_listed_datasets(spark, data_dir)).attach(
        filter_staged_files(read_input(spark, data_dir, "stage_files"))
    )
    plan = explain(build_file_chunks(files))
    assert get_shuffle_inputs(plan) == []
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("column_types", 1),
        ("csv_page_rows", 1),
        ("cast_projection", 0),
        ("infer_types", 2),
        ("records_as_of", 1),
    ],
)
def test_number_of_shuffles(explain, name, shuffles):
    assert len(get_shuffle_inputs(explain(name))) == shuffles


def test_descriptor_validation_does_not_shuffle_raw_json(explain):
    assert "raw_json" not in "".join(
        get_shuffle_inputs(explain("descriptor_validation"))
    )


def test_payload_columns_are_shuffled_at_most_once(spark, data_root, explain):
    def count_shuffles(column_pattern: str, plan: DataFrame | str) -> int:
        return sum(
            bool(re.search(column_pattern, columns))
            for columns in get_shuffle_inputs(explain(plan))
        )

    data_dir = str(data_root / "sf0.001")
    records, responses = (
        read_input(spark, data_dir, name) for name in ("portal_records", "api_pages")
    )
    blocks = join_blocks_to_targets(
        records, read_listed_datasets(spark, data_dir).select("portal", "fields").rows
    )
    assert count_shuffles("record_json|records|buf#", blocks) == 1
    assert count_shuffles("raw_json|valueWithExtremumOrdering", "descriptor_scan") == 1
    assert count_shuffles("json_body|valueWithExtremumOrdering", "json_page_rows") == 1
    assert "json_body" not in "".join(
        re.findall(
            "partial_max_by.*", explain(find_unreadable_pages(responses, "json"))
        )
    )


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("csv_page_rows", "EqualTo(http_status,200)"),
        ("catalog_entries", "EqualTo(step_name,publish)"),
        ("download_time_model", "EqualTo(step_name,stage)"),
        ("records_as_of", "LessThanOrEqual(updated_at"),
    ],
)
def test_filters_are_pushed_down_to_scan(explain, name, pushed):
    assert pushed in "".join(re.findall("PushedFilters.*", explain(name)))


@pytest.mark.parametrize(
    ("name", "unused"),
    [("indicator_pivot", "source_note"), ("refresh_plan", "error_text")],
)
def test_unused_columns_are_pruned(explain, name, unused):
    assert unused not in "".join(re.findall("ReadSchema.*", explain(name)))


def test_top_values_apply_partial_window_limit_before_shuffle(explain):
    assert re.search(r"row_number\(\), 20, Partial", explain("column_top_values"))


def test_skewed_row_id_is_deduplicated_for_large_inputs(spark, as_if_large):
    records = spark.range(3_000).selectExpr(
        "'p' portal", "'d' dataset_id", "least(id, 999) row_id", "'' record_json"
    )
    blocks = join_blocks_to_targets(
        records, records.select("portal", "dataset_id").distinct()
    )
    assert collect_sorted_rows(blocks.selectExpr("explode(records.row_id)")) == [
        (row_id,) for row_id in range(1_000)
    ]


def test_record_block_size_is_bounded_for_single_dataset_with_skewed_row_id(spark):
    records = spark.range(30_000).selectExpr(
        "'p' portal", "'d' dataset_id", "least(id, 9999) row_id", "'' record_json"
    )
    sizes = [
        size
        for [size] in collect_sorted_rows(
            build_record_blocks(records).selectExpr("size(records)")
        )
    ]
    assert (sum(sizes), max(sizes)) == (10_000, 256)
