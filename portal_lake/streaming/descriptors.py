"""Streaming jobs that process descriptor fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.descriptor import declared_fields
from portal_lake.functions.naming import DATASET_KEY
from portal_lake.functions.records import id_block
from portal_lake.operators.descriptors import (
    FETCH_ORDER,
    filter_valid_fetches,
    summarize_descriptors,
)
from portal_lake.operators.joins import with_group_aggregates
from portal_lake.sources.lake import Lake
from portal_lake.sources.versioned import KeyedTable
from portal_lake.streaming.job import StreamJob
from portal_lake.workspace import materialize


class CatalogUpsertJob(StreamJob):
    """Maintains one catalog entry per dataset, based on its latest valid fetch."""

    name = "catalog_upsert"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = """
            portal string, dataset_id string, fetch_id bigint, fetched_at timestamp_ntz, table_name string,
            title string, description string, table_path string, license_name string, pub_date timestamp_ntz"""
        self.table = KeyedTable.by_latest(
            lake, f"{self.key}/entries", schema, DATASET_KEY, FETCH_ORDER
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return summarize_descriptors(filter_valid_fetches(stream_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)


class SchemaRegistryJob(StreamJob):
    """Tracks each dataset's schema history. Schemas are stored as strings, and column order is significant.

    The streaming state holds each schema's fetch IDs, grouped into ID blocks. The table has one row per block.
    """

    name = "schema_registry"

    _SCHEMA_KEY = (*DATASET_KEY, "schema_text")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = """
            portal string, dataset_id string, schema_text string, block bigint, fetches bigint,
            first_seen timestamp_ntz, last_fetch struct<fetched_at: timestamp_ntz, fetch_id: bigint>"""
        # A block's count increases monotonically, so the row with the most fetches is the latest.
        key_columns = [*self._SCHEMA_KEY, "block"]
        self.table = KeyedTable.by_latest(
            lake, f"{self.key}/schemas", schema, key_columns, ["fetches"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        column_definitions = F.transform(
            declared_fields(F.col("raw_json")),
            lambda field: F.concat_ws(" ", field["field_name"], field["spark_type"]),
        )
        return (
            filter_valid_fetches(stream_df)
            .select(
                *DATASET_KEY,
                *FETCH_ORDER,
                F.array_join(column_definitions, ", ").alias("schema_text"),
            )
            .groupBy(*self._SCHEMA_KEY, id_block("fetch_id"))
            .agg(
                F.size(F.collect_set("fetch_id")).cast("bigint").alias("fetches"),
                F.min("fetched_at").alias("first_seen"),
                F.max(F.struct(*FETCH_ORDER)).alias("last_fetch"),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)

    def schemas(self) -> DataFrame:
        """Return the schema registry, where ``is_current`` flags the schema from each dataset's latest fetch."""
        aggregates = F.sum("fetches"), F.min("first_seen"), F.max("last_fetch")
        aggregated_df = self.table.read().groupBy(*self._SCHEMA_KEY).agg(*aggregates)
        registry_df = materialize(
            aggregated_df.toDF(*self._SCHEMA_KEY, "fetches", "first_seen", "last_fetch")
        )
        return with_group_aggregates(
            registry_df, DATASET_KEY, F.max("last_fetch").alias("newest")
        ).select(
            *self._SCHEMA_KEY,
            "fetches",
            "first_seen",
            F.col("last_fetch.fetched_at").alias("last_seen"),
            (F.col("last_fetch") == F.col("newest")).alias("is_current"),
        )
