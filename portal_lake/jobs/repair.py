"""Backfill a recorded download by requesting only the missing rows, and load the result."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.jobs.ingest import INGEST_PAGING, load_staged
from portal_lake.jobs.publish import STRICT, PublishOptions
from portal_lake.jobs.stage import commit_stage, write_draft_pages, pages_to_stage
from portal_lake.operators.datasets import filter_loadable
from portal_lake.operators.joins import Lookup
from portal_lake.operators.ordering import Ordered, preceding_max
from portal_lake.sources.lake import Lake
from portal_lake.sources.paging import Paging, download_pages
from portal_lake.sources.portal import PortalClient


def repair_downloads(
    lake: Lake,
    dataset_lookup: Lookup,
    responses: DataFrame,
    client: PortalClient,
    paging: Paging = INGEST_PAGING,
    options: PublishOptions = STRICT,
) -> DataFrame:
    """Stage the readable pages of ``responses``, backfill the missing offsets, then publish and register the tables.

    Return the ingest report plus ``rows_kept`` (reused from the responses), ``rows_missed`` (backfilled from the
    portal) and, for loaded datasets, ``added_chars`` (code points in the backfilled cells). A dataset stays
    ``incomplete`` if a missing row cannot be read, or if the portal returns nothing for a gap before a reused row.
    """
    options.check(lake.spark)
    loadable = filter_loadable(dataset_lookup).select("portal", "fields")
    cell_chars = F.length(
        F.array_join(F.flatten(F.slice("grid", 2, F.size("grid"))), "")
    )
    with lake.draft() as draft:
        reused_pages = write_draft_pages(
            draft, pages_to_stage(dataset_lookup, responses)
        ).where(F.col("row_count") > 0)
        missing_pages = download_pages(
            loadable.attach(find_missing_ranges(loadable.rows, reused_pages)),
            client,
            paging,
        )
        added_pages = write_draft_pages(draft, missing_pages, added_chars=cell_chars)
        all_pages = reused_pages.withColumn(
            "rows_kept", F.col("row_count")
        ).unionByName(added_pages, allowMissingColumns=True)
        staged = commit_stage(draft, dataset_lookup, all_pages)
    counts = all_pages.groupBy("dataset_id").agg(
        F.sum("rows_kept").alias("rows_kept"),
        F.sum("rows_received").alias("rows_missed"),
        F.sum("added_chars").alias("added_chars"),
    )
    report = load_staged(lake, dataset_lookup, staged, options).join(
        counts.fillna(0), "dataset_id", "left"
    )
    return report.withColumn(
        "added_chars", F.when(F.col("status") == "loaded", F.col("added_chars"))
    )


def find_missing_ranges(datasets: DataFrame, pages: DataFrame) -> DataFrame:
    """Return ``dataset_id, gap_start, gap_stop`` for offsets not in ``pages``. Each dataset's last gap is open-ended."""
    offset = F.col("page_offset")
    covered_ranges = pages.select(
        "dataset_id", offset, (offset + F.col("row_count")).alias("page_end")
    )
    boundaries = covered_ranges.unionByName(
        datasets.select("dataset_id"), allowMissingColumns=True
    )
    return (
        Ordered.of(boundaries, ["dataset_id"], [offset.asc_nulls_last()])
        .with_running(covered_to=preceding_max(F.col("page_end")))
        .rows.select(
            "dataset_id",
            F.greatest("covered_to", F.lit(0)).alias("gap_start"),
            offset.alias("gap_stop"),
        )
        .where(F.col("gap_stop").isNull() | (F.col("gap_stop") > F.col("gap_start")))
    )
