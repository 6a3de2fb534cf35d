"""Streaming jobs that process responses to page requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.records import id_block
from portal_lake.operators.joins import Lookup
from portal_lake.operators.pages import (
    PAGE_KEY,
    get_successful_pages,
    page_records,
    explode_page_rows,
)
from portal_lake.sources.lake import Lake
from portal_lake.sources.versioned import KeyedTable
from portal_lake.streaming.job import StreamJob


class PageIngestJob(StreamJob):
    """Ingests the parsed records of each page.

    A page's records are stored in one row, so a later response replaces all of them, even if it is empty.
    """

    name = "page_ingest"

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = """
            dataset_id string, page_offset bigint, request_id bigint,
            records array<struct<names: array<string>, cells: array<string>>>"""
        self.table = KeyedTable.by_latest(
            lake, f"{self.key}/pages", schema, PAGE_KEY, ["request_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(
            get_successful_pages(batch_df).withColumn("records", page_records())
        )

    def rows(self) -> DataFrame:
        """Explode the stored pages into one row per record."""
        return explode_page_rows(self.table.read(), F.col("records")).drop("records")

    def page_totals(self) -> DataFrame:
        """Count the rows and non-empty cells in each non-empty page."""
        non_empty_cells = F.filter(
            F.flatten(
                F.transform(
                    "records",
                    lambda record: F.slice(record["cells"], 1, F.size(record["names"])),
                )
            ),
            lambda cell: cell != "",
        )
        return (
            self.table.read()
            .where(F.size("records") > 0)
            .select(
                *PAGE_KEY,
                "request_id",
                F.size("records").cast("bigint").alias("row_count"),
                F.size(non_empty_cells).cast("bigint").alias("filled_cells"),
            )
        )


class RequestHealthJob(StreamJob):
    """Tracks hourly request counts and latency, and reports them per portal.

    The streaming state holds the distinct requests per dataset and hour, grouped into ID blocks.
    Each micro-batch upserts new totals for the blocks it updated.
    """

    name = "request_health"

    _BLOCK_KEY = ("dataset_id", "window_start", "block")
    _COUNTS = ("requests", "succeeded", "throttled", "timed_out", "other_errors")

    def __init__(self, lake: Lake):
        super().__init__(lake)
        schema = """
            dataset_id string, window_start timestamp_ntz, block bigint, requests bigint, succeeded bigint,
            throttled bigint, timed_out bigint, other_errors bigint, timings bigint, total_elapsed_ms bigint,
            max_elapsed_ms int"""
        # A block's totals increase monotonically, so the row with the most requests is the latest.
        self.table = KeyedTable.by_latest(
            lake, f"{self.key}/hours", schema, self._BLOCK_KEY, ["requests"]
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        distinct_requests = F.collect_set(
            F.struct("request_id", "http_status", "elapsed_ms")
        ).alias("requests")
        return stream_df.groupBy(
            "dataset_id", F.window("requested_at", "1 hour"), id_block("request_id")
        ).agg(distinct_requests)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        status = F.col("http_status")
        success_latency_ms = F.when(status == 200, F.col("elapsed_ms"))
        self.table.upsert(
            batch_df.select(
                "dataset_id",
                F.col("window.start").alias("window_start"),
                "block",
                F.inline("requests"),
            )
            .groupBy(*self._BLOCK_KEY)
            .agg(
                F.count("*").alias("requests"),
                F.count_if(status == 200).alias("succeeded"),
                F.count_if(status == 429).alias("throttled"),
                F.count_if(status.isNull()).alias("timed_out"),
                F.count_if(~status.isin(200, 429)).alias("other_errors"),
                F.count(success_latency_ms).alias("timings"),
                F.sum(success_latency_ms).alias("total_elapsed_ms"),
                F.max(success_latency_ms).alias("max_elapsed_ms"),
            )
        )

    def by_portal(self, datasets_df: DataFrame) -> DataFrame:
        """Aggregate hourly metrics by portal. Datasets missing from ``datasets_df`` are grouped under ``unlisted``."""
        return (
            Lookup.of(datasets_df.select("dataset_id", "portal"), ["dataset_id"])
            .attach(self.table.read(), "left")
            .groupBy(
                F.coalesce("portal", F.lit("unlisted")).alias("portal"), "window_start"
            )
            .agg(
                *(F.sum(name).alias(name) for name in self._COUNTS),
                F.try_divide(F.sum("total_elapsed_ms"), F.sum("timings")).alias(
                    "mean_elapsed_ms"
                ),
                F.max("max_elapsed_ms").alias("max_elapsed_ms"),
            )
        )
