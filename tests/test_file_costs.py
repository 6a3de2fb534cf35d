"""Tests for per-file overhead. Staging writes one file per page, so shared work must not be repeated per file."""

import re

from pyspark.sql import functions as F

from portal_lake.jobs.publish import table_targets
from portal_lake.jobs.stage import write_draft_pages, pages_to_stage
from portal_lake.settings import MIB
from portal_lake.sources.files import read_files, partition_files
from portal_lake.sources.folder import Folder
from tests.helpers import (
    descriptor,
    files_in,
    make_df,
    make_dataset_lookup,
    write_files,
    make_api_page_row,
    collect_sorted_rows,
    dataset_table_path,
)

LISTING_SCHEMA = "dataset_id string, object_key string, size_bytes bigint"


def test_parent_directory_is_created_once_for_multiple_moves(lake, monkeypatch):
    files = {str(i): b"x" for i in range(5)}
    write_files(lake, {f"from/{name}": content for name, content in files.items()})
    make_parent_calls = []
    original_make_parent = Folder._make_parent
    monkeypatch.setattr(
        Folder,
        "_make_parent",
        lambda folder, key: make_parent_calls.append(key)
        or original_make_parent(folder, key),
    )
    for name in files:
        lake.folder.move(f"from/{name}", f"to/deep/{name}")
    assert (files_in(lake, "to/deep"), make_parent_calls) == (files, ["to/deep/0"])


def test_each_attempt_writes_draft_pages_to_separate_directory(spark, lake):
    responses_df = make_df(
        spark, "api_pages", [make_api_page_row(1, "d", 0, '[{"s":"a","x":1.50}]')]
    )
    pages_df = pages_to_stage(
        make_dataset_lookup(spark, descriptor("d", {"s": "string", "x": "double"})),
        responses_df,
    )
    with lake.draft() as draft:
        object_keys = {
            write_draft_pages(draft, pages_df).first().object_key for _ in range(2)
        }
        assert [lake.folder.read(key) for key in object_keys] == [b"s,x\na,1.50\n"] * 2


def test_schemas_are_not_shuffled_with_each_file(spark, lake, capsys):
    write_files(lake, {"stage/d/a.csv": "s\n"})
    files_df = make_df(
        spark,
        LISTING_SCHEMA,
        [("d", "stage/d/a.csv", 2), ("unlisted", "stage/unlisted/absent.csv", 2)],
    )
    contents_df = read_files(
        lake.folder,
        files_df,
        table_targets(make_dataset_lookup(spark, descriptor("d", {"s": "string"}))),
    )
    contents_df.explain("formatted")
    exchange_inputs = "".join(
        re.findall(
            r"^\(\d+\) Exchange\s*\nInput.*", capsys.readouterr().out, re.MULTILINE
        )
    )
    assert "object_key" in exchange_inputs
    assert "table_spec" not in exchange_inputs
    assert collect_sorted_rows(contents_df, "table_path", "file_bytes") == [
        (dataset_table_path("d"), b"s\n")
    ]


def test_large_input_uses_balanced_partitions_in_multiples_of_core_count(spark):
    num_cores = spark.sparkContext.defaultParallelism
    files_df = make_df(
        spark,
        LISTING_SCHEMA,
        [(f"d{i % 7}", f"{i}.csv", 2 * MIB) for i in range(300 * num_cores)],
    )
    partition_counts_df = (
        partition_files(files_df, "dataset_id").groupBy(F.spark_partition_id()).count()
    )
    files_per_partition = [
        count for [count] in collect_sorted_rows(partition_counts_df, "count")
    ]
    assert (len(files_per_partition), sum(files_per_partition)) == (
        2 * num_cores,
        300 * num_cores,
    )
    assert max(files_per_partition) < 190
