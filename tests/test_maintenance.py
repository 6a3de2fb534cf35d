"""Tests that file layout, compaction, rollback and partition upserts preserve data integrity."""

import io

import pyarrow.parquet as pq
import pytest

from portal_lake.jobs.maintenance import compact, roll_back, upsert_partitions
from portal_lake.jobs.manifest import verify_tables
from portal_lake.jobs.publish import STRICT, publish_stage
from portal_lake.plans.indicators import cast_projection, table_layout
from portal_lake.sources.table_writer import TableLayout, write_table
from tests.helpers import (
    descriptor,
    files_in,
    make_df,
    make_dataset_lookup,
    write_files,
    collect_sorted_rows,
    dataset_table_path,
)

YEARLY_SCHEMA = "id bigint, year bigint, text string"


def read_row_group_sizes(lake, table_path: str) -> list[int]:
    file_contents = (
        lake.folder.read(file.path) for file in lake.folder.data_files(table_path)
    )
    footers = (pq.read_metadata(io.BytesIO(content)) for content in file_contents)
    return [
        footer.row_group(group).num_rows
        for footer in footers
        for group in range(footer.num_row_groups)
    ]


def test_layout_report_matches_stored_files(spark, lake, data_root):
    data_dir = str(data_root / "sf0.01")
    expected_rows = collect_sorted_rows(cast_projection(spark, data_dir))
    report = table_layout(spark, data_dir, lake.folder.root).collect()
    assert sorted((row.min_rows, row.max_rows) for row in report) == [
        (0, 100_000),
        (1_000, 2_000),
    ]
    for row in report:
        table_path = f"delta/indicators-{row.max_rows}"
        sizes = read_row_group_sizes(lake, table_path)
        assert max(sizes) <= row.max_rows
        assert row[2:] == (len(expected_rows), 0, len(sizes), max(sizes))
        assert collect_sorted_rows(lake.read(table_path)) == expected_rows


def test_layout_report_handles_empty_table(spark, empty_dir):
    assert collect_sorted_rows(
        table_layout(spark, str(empty_dir)), "max_rows", "row_count"
    ) == [(2_000, 0), (100_000, 0)]


def test_min_rows_merges_small_partitions_into_full_row_groups(spark, lake):
    write_table(lake, spark.range(250, numPartitions=25), "t", TableLayout(50, 100))
    assert read_row_group_sizes(lake, "t") == [100, 100, 50]


def test_layout_rejects_min_rows_above_max_rows():
    with pytest.raises(ValueError, match="minimum"):
        TableLayout(2, 1)


def test_compaction_reduces_file_count_and_preserves_rows(spark, lake):
    write_table(lake, spark.range(100, numPartitions=1), "t", max_rows_per_file=10)
    old_names = {file.base_name for file in lake.folder.data_files("t")}
    assert compact(lake, "t") == (100, 10, 1)
    compacted_files = files_in(lake, "t")
    assert old_names.isdisjoint(compacted_files)
    assert collect_sorted_rows(lake.read("t")) == [(n,) for n in range(100)]
    assert compact(lake, "t") == (100, 1, 1)
    assert files_in(lake, "t") == compacted_files


def test_compaction_and_rollback_keep_manifest_consistent(spark, lake):
    write_files(
        lake, {f"stage/d/PART-{page:03d}.csv": f"n\n{page}\n" for page in range(20)}
    )
    publish_stage(lake, make_dataset_lookup(spark, descriptor("d", {"n": "bigint"})))
    assert compact(lake, dataset_table_path("d")).files_after == 1
    assert collect_sorted_rows(verify_tables(lake), "row_count", "verdict") == [
        (20, "intact")
    ]

    publish_stage(
        lake, make_dataset_lookup(spark, descriptor("d", {"renamed": "string"})), STRICT
    )
    assert collect_sorted_rows(roll_back(lake, dataset_table_path("d"))) == [
        (page,) for page in range(20)
    ]
    assert collect_sorted_rows(verify_tables(lake), "row_count", "verdict") == [
        (20, "intact")
    ]


@pytest.mark.parametrize("upkeep", [compact, roll_back])
def test_maintenance_rejects_table_with_delta_log(lake, upkeep):
    write_files(lake, {"t/_delta_log/0.json": "{}"})
    with pytest.raises(ValueError, match="Delta log"):
        upkeep(lake, "t")


def test_partition_upsert_does_not_read_or_write_other_partitions(spark, lake):
    old_rows = [(1, 2020, "old"), (2, 2021, "old"), (3, 2021, "old"), (4, None, "old")]
    new_rows = [(3, 2021, "new"), (5, 2022, "new"), (6, None, "new")]
    upsert_partitions(lake, "t", make_df(spark, YEARLY_SCHEMA, old_rows), "year", "id")
    unaffected_files = {
        f"t/year=2020/{name}": content
        for name, content in files_in(lake, "t/year=2020").items()
    }

    # Corrupt these files so that the upsert fails if it reads them.
    write_files(lake, dict.fromkeys(unaffected_files, "not a data file"))
    for _ in range(2):
        upsert_partitions(
            lake, "t", make_df(spark, YEARLY_SCHEMA, new_rows), "year", "id"
        )
    assert set(files_in(lake, "t/year=2020").values()) == {b"not a data file"}

    write_files(lake, unaffected_files)
    assert collect_sorted_rows(lake.read("t"), "id", "year", "text") == sorted(
        [*old_rows[:2], old_rows[3], *new_rows]
    )
