"""Identify lake folders that have been superseded by later runs. This module does not delete anything."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.naming import STAGE_FOLDER, TABLE_FOLDER
from portal_lake.jobs.catalog import catalog
from portal_lake.operators.joins import with_group_aggregates
from portal_lake.sources.files import list_files, list_subfolders, list_subfolders_of
from portal_lake.sources.folder import Folder
from portal_lake.sources.lake import DRAFT_FOLDER, RETIRED_FOLDER, Lake
from portal_lake.sources.table_reader import read_footers
from portal_lake.sources.table_writer import UNCOMMITTED_FOLDER
from portal_lake.sources.tasks import (
    flat_map,
    create_single_row_df,
    repartition_across_cores,
)
from portal_lake.sources.versioned import LIVE_FILE, superseded_versions
from portal_lake.workspace import materialize

# Matches a stored copy's folder. Group 1 is the run that retired it, if any; group 2 is its live folder key.
_COPY_PATH_PATTERN = rf"\A(?:{RETIRED_FOLDER}/([^/]+)/)?({STAGE_FOLDER}/[^/]+|{TABLE_FOLDER}/[^/]+/[^/]+)"
# Skipped when scanning: these folders can be very large and contain none of the lake's internal versioned tables.
_EXCLUDED_FOLDERS = (
    STAGE_FOLDER,
    TABLE_FOLDER,
    RETIRED_FOLDER,
    DRAFT_FOLDER,
    UNCOMMITTED_FOLDER,
    "checkpoint",
    "inbox",
)


def list_stored_copies(lake: Lake) -> DataFrame:
    """Return ``folder, live_folder, dataset_id, kind, retired_by`` for every stage and table, live or retired."""
    run_prefixes = list_subfolders(lake.spark, lake.folder, RETIRED_FOLDER).select(
        F.concat("folder_key", F.lit("/"))
    )
    roots = materialize(
        repartition_across_cores(
            create_single_row_df(lake.spark, root="").union(run_prefixes)
        )
    )

    def list_under_roots(name: str) -> DataFrame:
        return list_subfolders_of(
            lake.folder, roots.select(F.concat("root", F.lit(name)))
        )

    stages = list_under_roots(STAGE_FOLDER).withColumn("kind", F.lit("stage"))
    tables = list_subfolders_of(
        lake.folder, repartition_across_cores(list_under_roots(TABLE_FOLDER))
    ).withColumn("kind", F.lit("table"))
    return materialize(
        stages.union(tables).select(
            F.col("folder_key").alias("folder"),
            F.regexp_extract("folder_key", _COPY_PATH_PATTERN, 2).alias("live_folder"),
            F.substring_index("folder_key", "/", -1).alias("dataset_id"),
            "kind",
            F.nullif(
                F.regexp_extract("folder_key", _COPY_PATH_PATTERN, 1), F.lit("")
            ).alias("retired_by"),
        )
    )


def plan_retention(lake: Lake) -> DataFrame:
    """Return non-empty copies from :func:`list_stored_copies` with ``action, staged_files, row_count, total_bytes``.

    The action is ``delete`` if a newer copy of the same stage or table exists and the catalog does not reference this one.
    Otherwise it is ``keep``, regardless of age. Once a retired table is deleted, it can no longer be used for rollback.
    """
    copies = list_stored_copies(lake)
    sizes = (
        list_files(lake.folder, copies.select("folder"), recursive=True)
        .groupBy(F.regexp_extract("object_key", _COPY_PATH_PATTERN, 0).alias("folder"))
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("total_bytes"))
    )
    footers = read_footers(
        lake, copies.where(F.col("kind") == "table").select("folder")
    )
    row_counts = footers.groupBy(F.col("table_path").alias("folder")).agg(
        F.sum("row_count").alias("row_count")
    )
    registered = (
        catalog(lake)
        .read()
        .select(F.col("table_path").alias("folder"), F.lit(True).alias("is_registered"))
    )
    # Run names sort chronologically, and the live copy sorts after all retired copies.
    recency = F.struct(F.col("retired_by").isNull().alias("is_live"), "retired_by")
    action = F.when(
        (recency < F.col("latest")) & F.col("is_registered").isNull(), "delete"
    ).otherwise("keep")
    return (
        with_group_aggregates(
            materialize(copies.join(sizes, "folder")),
            ["live_folder"],
            F.max(recency).alias("latest"),
        )
        .join(row_counts, "folder", "left")
        .join(registered.distinct(), "folder", "left")
        .withColumns(
            {
                "action": action,
                "staged_files": F.when(F.col("kind") == "stage", F.col("files")),
            }
        )
        .select(*copies.columns, "action", "staged_files", "row_count", "total_bytes")
    )


def superseded_folders(lake: Lake) -> DataFrame:
    """Return ``folder, total_bytes`` for unused version folders of the catalog and the lake's other versioned tables."""
    folder = lake.folder

    def find_superseded(row: dict) -> Iterator[dict]:
        return (
            {"folder": key} for key in _find_superseded_versions(folder, row["top"])
        )

    def add_total_bytes(row: dict) -> Iterator[dict]:
        files = (
            entry
            for entry in folder.scan(row["folder"], recursive=True)
            if entry.is_file
        )
        yield {
            **row,
            "total_bytes": sum(
                file.size or folder.info(file.path).size for file in files
            ),
        }

    top_folders = lake.spark.createDataFrame(
        [(name,) for name in folder.top_folders()], "top string"
    )
    return flat_map(
        repartition_across_cores(
            flat_map(top_folders, find_superseded, "folder string")
        ),
        add_total_bytes,
        "folder string, total_bytes bigint",
    )


def _find_superseded_versions(folder: Folder, key: str) -> Iterator[str]:
    if folder.exists(f"{key}/{LIVE_FILE}"):
        yield from superseded_versions(folder, key)
    elif key.rpartition("/")[2] not in _EXCLUDED_FOLDERS:
        for entry in folder.scan(key):
            if not entry.is_file:
                yield from _find_superseded_versions(folder, entry.path)
