"""Keep stored portal records up to date with incremental merges instead of full reloads."""

from pyspark.sql import DataFrame

from portal_lake.operators.records import (
    ROW_KEY,
    VERSION_SCHEMA,
    changes_to_versions,
    filter_active_rows,
    merge_versions,
    records_to_versions,
)
from portal_lake.sources.lake import Lake
from portal_lake.sources.versioned import KeyedTable


def record_table(lake: Lake) -> KeyedTable:
    """Return the table that stores the latest version of every row, including deleted rows."""
    return KeyedTable(lake, "records", VERSION_SCHEMA, ROW_KEY, merge_versions)


def store_records(lake: Lake, records: DataFrame) -> None:
    """Overwrite the stored records with a full snapshot."""
    record_table(lake).replace(merge_versions(records_to_versions(records)))


def merge_changes(lake: Lake, changes: DataFrame) -> DataFrame:
    """Merge updates, inserts and deletes into the stored records, and return the active rows."""
    table = record_table(lake)
    table.upsert(changes_to_versions(changes))
    return filter_active_rows(table.read())
