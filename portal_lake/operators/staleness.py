"""Compare a recorded download with the portal's current rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.evaluation import let
from portal_lake.functions.json_text import json_object
from portal_lake.functions.records import (
    values_by_name,
    digest,
    values_at_positions,
    field_positions,
)
from portal_lake.operators.datasets import filter_loadable
from portal_lake.operators.joins import Lookup
from portal_lake.operators.ordering import Ordered, preceding_count
from portal_lake.operators.pages import explode_page_rows
from portal_lake.workspace import materialize


def download_staleness(
    datasets: Lookup, pages: DataFrame, source_records: DataFrame
) -> DataFrame:
    """Compare downloaded rows with the current source rows at the same offsets, for each loadable dataset.

    A row is ``unchanged`` if its declared fields match as text, treating missing values as empty strings, and
    ``vanished`` if its offset is now past the end of the dataset. Source rows that no page covers are ``missed``.
    A repair only backfills missed rows, so many changed rows call for a new download. Only hashes are shuffled.
    """
    schemas = filter_loadable(datasets).select("fields")
    declared = F.col("fields.field_name")
    downloaded = explode_page_rows(schemas.attach(pages)).select(
        "dataset_id",
        (F.col("page_offset") + F.col("row_no") - 1).alias("row_offset"),
        _content_hash(
            values_at_positions(
                F.col("cells"), field_positions(F.col("names"), declared)
            )
        ).alias("then"),
    )
    record = json_object(F.col("record_json"))
    current_hash = let(
        record,
        lambda cells: F.when(
            cells.isNotNull(), _content_hash(values_by_name(cells, declared))
        ),
    )
    source_hashes = materialize(
        schemas.attach(source_records).select(
            "dataset_id", "row_id", current_hash.alias("now")
        )
    )
    current = (
        Ordered.of(source_hashes, ["dataset_id"], ["row_id"])
        .with_running(row_offset=preceding_count())
        .rows
    )
    was_downloaded = F.isnotnull("then")
    is_in_source = F.isnotnull("row_id")
    counts = (
        downloaded.join(current, ["dataset_id", "row_offset"], "full")
        .groupBy("dataset_id")
        .agg(
            F.count_if(F.col("then") == F.col("now")).alias("unchanged_rows"),
            F.count_if(
                was_downloaded & is_in_source & ~F.col("then").eqNullSafe(F.col("now"))
            ).alias("changed_rows"),
            F.count_if(~is_in_source).alias("vanished_rows"),
            F.count_if(~was_downloaded).alias("missed_rows"),
        )
    )
    return (
        schemas.rows.select("dataset_id").join(counts, "dataset_id", "left").fillna(0)
    )


def _content_hash(cells: Column) -> Column:
    return digest(F.transform(cells, lambda cell: F.coalesce(cell, F.lit(""))))
