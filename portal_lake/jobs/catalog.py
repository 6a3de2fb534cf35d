"""Maintain the lake's catalog and register its tables with Spark SQL."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.naming import DEFAULT_CATALOG
from portal_lake.operators.casting import quote_identifier
from portal_lake.operators.catalog import (
    ENTRY_COLUMNS,
    TABLE_KEY,
    get_latest_entries,
    merge_entries,
)
from portal_lake.sources import delta
from portal_lake.sources.lake import Lake
from portal_lake.sources.versioned import SnapshotTable

_ENTRY_SCHEMA = """
    catalog_name string, schema_name string, table_name string, title string, description string,
    table_path string, license_name string, pub_date timestamp_ntz"""
_PROPERTIES = ("catalog_name", "description", "license_name", "pub_date")


def catalog(lake: Lake) -> SnapshotTable:
    """Return the catalog table: one entry per table name, with the action taken by the last registration."""
    return SnapshotTable(lake, "catalog/entries", f"{_ENTRY_SCHEMA}, action string")


def rejected_entries(lake: Lake) -> SnapshotTable:
    """Return the table of entries the last registration rejected because their name maps to another location."""
    return SnapshotTable(lake, "catalog/refused", _ENTRY_SCHEMA)


def import_catalog(lake: Lake, registrations_df: DataFrame) -> None:
    """Initialize the catalog from a registration log, unless the catalog already exists."""
    if not catalog(lake).exists():
        catalog(lake).replace(
            get_latest_entries(registrations_df).withColumn("action", F.lit("kept"))
        )


def register(lake: Lake, entries_df: DataFrame) -> DataFrame:
    """Upsert ``entries_df`` and return the stored catalog. The input is evaluated twice."""
    catalog_df = catalog(lake).replace(merge_entries(catalog(lake).read(), entries_df))
    rejected_df = entries_df.join(catalog_df, [*TABLE_KEY, "table_path"], "anti")
    rejected_entries(lake).replace(rejected_df.select(*ENTRY_COLUMNS))
    return catalog_df


def open_table(
    lake: Lake, schema_name: str, table_name: str, catalog_name: str = DEFAULT_CATALOG
) -> DataFrame:
    """Look up a table in the lake's catalog, register it in the session with its metadata, and return it."""
    matches_key = F.array(*TABLE_KEY) == F.lit([catalog_name, schema_name, table_name])
    entry = catalog(lake).read().where(matches_key).first()
    if entry is None:
        raise LookupError(
            f"the catalog has no table {catalog_name}.{schema_name}.{table_name}"
        )
    properties = {
        name: str(entry[name]) for name in _PROPERTIES if entry[name] is not None
    }
    return register_session_table(
        lake, schema_name, table_name, entry.table_path, entry.title, properties
    )


def register_session_table(
    lake: Lake,
    schema_name: str,
    table_name: str,
    table_path: str,
    title: str | None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Register a published table with Spark SQL as ``schema_name.table_name`` and return it as a DataFrame.

    Any existing external table is dropped first, since the schema may have changed. Its data files are unaffected.
    """
    spark = lake.spark
    qualified_name = f"{quote_identifier(schema_name)}.{quote_identifier(table_name)}"
    table_format = "delta" if delta.is_delta_table(lake, table_path) else "parquet"
    if table_format == "delta":
        delta.require_connector(spark)
    if spark.catalog.tableExists(qualified_name):
        if spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise ValueError(f"{qualified_name} exists and is not an external table")
        spark.sql(f"DROP TABLE {qualified_name}")
    schema_uri = lake.folder.uri(f"schemas/{schema_name}")
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quote_identifier(schema_name)} LOCATION :home",
        {"home": schema_uri},
    )
    spark.catalog.createTable(
        qualified_name,
        path=lake.folder.uri(table_path),
        source=table_format,
        description=title,
    )
    if properties:
        assignments = ", ".join(f"{key} = :{key}" for key in properties)
        spark.sql(
            f"ALTER TABLE {qualified_name} SET TBLPROPERTIES ({assignments})",
            dict(properties),
        )
    return spark.table(qualified_name)
