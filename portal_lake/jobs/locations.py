"""Expose table locations to other query engines, and reconcile the catalog with storage."""

import re
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.naming import TABLE_FOLDER
from portal_lake.operators.catalog import TABLE_KEY
from portal_lake.sources.files import list_subfolders, list_subfolders_of
from portal_lake.sources.folder import Folder
from portal_lake.sources.lake import Lake
from portal_lake.sources.tasks import flat_map, repartition_across_cores


def table_uri(lake: Lake) -> Column:
    """Return the row's ``table_path`` as an absolute, percent-encoded URI."""
    root = quote(re.sub(r"\Afile:/(?!/)", "file:///", lake.folder.root), safe="/:@")
    path = F.replace(
        F.replace(F.url_encode("table_path"), F.lit("%2F"), F.lit("/")),
        F.lit("+"),
        F.lit("%20"),
    )
    return F.concat(F.lit(f"{root}/"), path).alias("table_uri")


def locate_tables(lake: Lake, entries: DataFrame) -> DataFrame:
    """Return one row per ``table_path`` found in the catalog or in storage, with its ``entry_names``.

    ``state`` is ``ready`` if found in both, ``unregistered`` without a catalog entry and ``dangling`` without a
    table. Stored tables include ``table_uri``, plus the ``column_count`` and ``row_count`` read from that URI.
    Only existing folders are opened, so catalog paths do not need to be valid.
    """
    portals = list_subfolders(lake.spark, lake.folder, TABLE_FOLDER)
    folders = (
        list_subfolders_of(lake.folder, repartition_across_cores(portals))
        .toDF("table_path")
        .select("*", table_uri(lake))
    )
    entry_names = F.sort_array(F.collect_list(F.concat_ws(".", *TABLE_KEY))).alias(
        "entry_names"
    )
    state = (
        F.when(F.isnull("table_uri"), "dangling")
        .when(F.isnull("entry_names"), "unregistered")
        .otherwise("ready")
    )
    return (
        entries.groupBy("table_path")
        .agg(entry_names)
        .join(
            _compute_table_stats(folders, lake.folder.s3_options), "table_path", "full"
        )
        .withColumns(
            {"state": state, "entry_names": F.coalesce("entry_names", F.array())}
        )
        .select(
            "table_path",
            "entry_names",
            "state",
            "table_uri",
            "column_count",
            "row_count",
        )
    )


def _compute_table_stats(tables: DataFrame, s3_options: dict[str, str]) -> DataFrame:
    folder_cache: dict[str, Folder] = {}

    def open_parent(uri: str) -> tuple[Folder, str]:
        parent, _, name = unquote(uri).rpartition("/")
        return folder_cache.setdefault(parent, Folder(parent, s3_options)), name

    def list_data_files(table: dict) -> Iterator[dict]:
        folder, name = open_parent(table["table_uri"])
        data_files = (
            file
            for file in folder.scan(name)
            if file.is_file and file.base_name[0] not in "._"
        )
        return ({**table, "key": file.path} for file in data_files)

    def read_footer(file: dict) -> Iterator[dict]:
        with open_parent(file["table_uri"])[0].open(file["key"]) as source:
            metadata = pq.read_metadata(source)
        yield {**file, "columns": metadata.num_columns, "rows": metadata.num_rows}

    base_schema = "table_path string, table_uri string"
    listing = flat_map(
        repartition_across_cores(tables), list_data_files, f"{base_schema}, key string"
    )
    footers = flat_map(
        repartition_across_cores(listing),
        read_footer,
        f"{base_schema}, columns int, rows bigint",
    )
    aggregates = F.max("columns").alias("column_count"), F.sum("rows").alias(
        "row_count"
    )
    return footers.groupBy(*tables.columns).agg(*aggregates)
