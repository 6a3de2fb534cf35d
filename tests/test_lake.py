"""Tests that folders and versioned tables are replaced atomically and without data loss."""

from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from portal_lake.sources.folder import Folder
from portal_lake.sources.lake import Lake
from portal_lake.sources.versioned import KeyedTable, SnapshotTable, superseded_versions
from portal_lake.workspace import new_output_location, materialize, scratch_scope
from tests.helpers import (
    configured,
    files_in,
    make_df,
    write_files,
    collect_sorted_rows,
)

VERSIONS_SCHEMA = "key int, version int, text string"


def replace(lake: Lake, files: dict[str, bytes]) -> None:
    with lake.draft() as draft:
        for name, content in files.items():
            draft.folder.write(f"table/{name}", content)
        draft.promote("table")


def test_replaced_folder_is_retained_and_can_be_restored(any_lake):
    versions = [{"a": b"1"}, {"a": b"2", "deep/b": b"2"}, {"c": b"3"}]
    for files in versions:
        replace(any_lake, files)
        assert files_in(any_lake, "table") == files
    for files in (versions[1], versions[2], versions[1]):
        any_lake.bring_back("table")
        assert files_in(any_lake, "table") == files
    assert sorted(files_in(any_lake, "retired").values()) == [b"1", b"3"]
    assert files_in(any_lake, "drafts") == {}


def test_restore_raises_without_previous_version(lake):
    replace(lake, {"a": b"1"})
    with pytest.raises(FileNotFoundError):
        lake.bring_back("table")


@pytest.mark.parametrize("key", ["", "..", "a/../..", "/a", "a//b"])
def test_rejects_path_traversal_and_malformed_keys(lake, key):
    with pytest.raises(ValueError, match="inside the folder"):
        lake.folder.uri(key)


def test_root_path_supports_glob_and_uri_special_characters(spark, tmp_path):
    table = SnapshotTable(Lake(spark, tmp_path / "my [lake] *#%20"), "t", "id bigint")
    assert (
        collect_sorted_rows(table.replace(spark.range(2)))
        == collect_sorted_rows(table.read())
        == [(0,), (1,)]
    )


def test_folder_inherits_s3_options_from_session(spark):
    # The endpoint and secret key are dummy values.
    settings = {
        "spark.hadoop.fs.s3a.endpoint": "https://store.example",
        "fs.s3a.secret.key": "made-up",
    }
    with configured(spark, settings):
        folder = Folder.at(spark, "s3a://bucket/lake/").child("stage")
    assert folder.s3_options == {
        "endpoint_override": "https://store.example",
        "secret_key": "made-up",
    }
    assert repr(folder) == "Folder('s3a://bucket/lake/stage')"
    assert not folder.renames_folders


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = SnapshotTable(lake, "t", "id bigint")
    table.replace(spark.range(2))
    failing_df = spark.range(8, numPartitions=4).select(
        F.when(F.col("id") == 7, F.raise_error("stop")).otherwise(0)
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df.toDF("id"))
    assert collect_sorted_rows(table.read()) == [(0,), (1,)]
    assert collect_sorted_rows(table.replace(table.read().where("id = 1"))) == [(1,)]


@pytest.mark.parametrize("is_large", [False, True])
def test_upsert_handles_late_and_duplicate_rows_across_compactions(
    request, spark, lake, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    table = KeyedTable.by_latest(lake, "t", VERSIONS_SCHEMA, ["key"], ["version"])
    table.fold_after = 3
    expected = {}
    for batch in (
        [(1, 5), (2, 1)],
        [(1, 3), (3, 1)],
        [(2, 2), (2, 2)],
        [(1, 3), (4, 1)],
        [(3, 2)],
    ):
        table.upsert(
            make_df(
                spark,
                VERSIONS_SCHEMA,
                [(key, version, f"v{version}") for key, version in batch],
            )
        )
        expected |= {key: max(version, expected.get(key, 0)) for key, version in batch}
        assert collect_sorted_rows(table.read()) == [
            (key, version, f"v{version}") for key, version in sorted(expected.items())
        ]


def test_small_upserts_are_compacted_without_rewriting_large_base(spark, lake):
    table = KeyedTable(
        lake, "t", "key bigint", ["key"], merge=lambda df: df, fold_after=8
    )
    table.replace(spark.range(1_000, 200_000).select(F.xxhash64("id").alias("key")))
    [base_version] = table._live_versions()
    for key in range(100):
        table.upsert(spark.range(key, key + 1, numPartitions=1).toDF("key"))
        assert (
            table._live_versions()[0] == base_version
            and len(table._live_versions()) <= 8
        )
    assert collect_sorted_rows(table.read().where("key BETWEEN 0 AND 999")) == [
        (key,) for key in range(100)
    ]
    stored_versions = {
        entry.path for entry in lake.folder.entries("t") if not entry.is_file
    }
    assert set(superseded_versions(lake.folder, "t")) == stored_versions - set(
        table._live_versions()
    )


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_tables(
    spark, tmp_path
):
    session = spark.newSession()
    shared_lake = Lake(spark, tmp_path)
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    write_files(shared_lake, {"portal-lake/scratch/of-another-process": "kept"})
    with scratch_scope(session):
        assert all(
            path.startswith(tmp_path.as_uri())
            for path in materialize(session.range(3)).inputFiles()
        )
    assert files_in(shared_lake, "portal-lake") == {
        "scratch/of-another-process": b"kept"
    }


def test_cluster_requires_checkpoint_dir():
    session = Mock()
    session.sparkContext.master = "yarn"
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_output_location(session, "lake")
