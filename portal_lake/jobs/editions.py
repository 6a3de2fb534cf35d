"""Load the yearly editions of each dataset into one typed table, so that they can be queried across years."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.naming import DATASET_KEY
from portal_lake.jobs.mirror import write_draft_tables
from portal_lake.jobs.publish import LENIENT, PublishResult, commit_tables
from portal_lake.operators.editions import (
    SERIES_KEY,
    edition_fields,
    find_editions,
    merge_series_columns,
    with_provenance_columns,
)
from portal_lake.operators.joins import Lookup
from portal_lake.sources.lake import Lake
from portal_lake.sources.table_reader import read_footers
from portal_lake.sources.table_writer import DEFAULT_LAYOUT, TableLayout, table_spec
from portal_lake.workspace import materialize

SERIES_FOLDER = "series"


def union_series(
    lake: Lake,
    descriptors: DataFrame,
    records: DataFrame,
    layout: TableLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write one table per series, with the merged schema of its editions plus each row's dataset id and year.

    The schema is derived only from the descriptors, and records that do not match it are quarantined. The report
    has one row per table and declared column, with ``row_count`` and ``filled_values`` from the Parquet footers.
    """
    editions = find_editions(descriptors)
    columns = materialize(merge_series_columns(editions))
    schema = F.sort_array(F.collect_list(F.struct("field_name", "spark_type"))).alias(
        "columns"
    )
    # Titles can contain any character, so hash the title to get a safe folder name.
    table_name = F.concat(
        F.lit("series_"), F.left(F.sha2("series_title", 256), F.lit(32))
    )
    table_path = F.concat_ws("/", F.lit(SERIES_FOLDER), "portal", table_name).alias(
        "table_path"
    )
    spec = table_spec(
        table_name, F.col("series_title"), with_provenance_columns(F.col("columns"))
    )
    tables = Lookup.of(
        columns.groupBy(*SERIES_KEY).agg(schema).select("*", table_path, spec),
        SERIES_KEY,
    )
    fields = edition_fields(F.col("columns")).alias("fields")
    targets = materialize(
        tables.attach(editions).select(*DATASET_KEY, fields, "table_path", "table_spec")
    )
    with lake.draft() as draft:
        written_files, invalid_records = write_draft_tables(
            draft, targets, records, layout
        )
        loaded_tables = tables.rows.select(
            "table_path", F.lit("loaded").alias("status")
        )
        commit_tables(
            draft, PublishResult(loaded_tables, written_files, invalid_records), LENIENT
        )
    return columns.select("*", table_path).join(
        _stored_columns(lake, loaded_tables), ["table_path", "field_name"]
    )


def _stored_columns(lake: Lake, tables: DataFrame) -> DataFrame:
    field_null_counts = F.inline(F.arrays_zip("field_names", "null_counts")).alias(
        "field_name", "nulls"
    )
    return (
        read_footers(lake, tables.select("table_path"))
        .select("table_path", "row_count", field_null_counts)
        .groupBy("table_path", "field_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum(F.col("row_count") - F.col("nulls")).alias("filled_values"),
        )
    )
