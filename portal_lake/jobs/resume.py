"""Checkpointed downloads that can be interrupted at any point and resumed from storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.descriptor import descriptor_field
from portal_lake.jobs.stage import (
    StageResult,
    commit_stage,
    complete_downloads,
    pages_to_stage,
    write_pages,
)
from portal_lake.operators.datasets import filter_loadable
from portal_lake.operators.joins import Lookup
from portal_lake.operators.pages import PAGE_KEY
from portal_lake.sources.lake import Lake
from portal_lake.sources.paging import Paging, download_ranges, plan_ranges
from portal_lake.sources.portal import PortalClient
from portal_lake.sources.versioned import KeyedTable

_CHECKPOINT_SCHEMA = """
    dataset_id string, page_offset bigint, request_id bigint, object_key string, size_bytes bigint, row_count int,
    range_no int, range_stop bigint, known_rows bigint, edition bigint"""


class ResumableDownload:
    """A download that stages pages under ``downloads/{name}/`` and tracks them in a checkpoint table, ``ledger``.

    A page is checkpointed only after its file is fully written, and only checkpointed files are published.
    Partial and superseded files are therefore never read. An entry with a null ``row_count`` marks a
    pending page.
    """

    def __init__(self, lake: Lake, name: str):
        self.lake = lake
        self.key = f"downloads/{name}"
        self.ledger = KeyedTable.by_latest(
            lake, f"{self.key}/ledger", _CHECKPOINT_SCHEMA, PAGE_KEY, ["request_id"]
        )

    def stage(self, dataset_lookup: Lookup, responses: DataFrame) -> DataFrame:
        """Stage the recorded pages that are new or supersede a staged page, and return their checkpoint entries."""
        staged_pages = self.ledger.read().select(
            *PAGE_KEY, F.col("request_id").alias("staged_id")
        )
        return self._write(
            pages_to_stage(dataset_lookup, responses)
            .join(staged_pages, list(PAGE_KEY), "left")
            .where(
                F.col("staged_id").isNull() | (F.col("request_id") > F.col("staged_id"))
            )
        )

    def fetch(
        self,
        dataset_lookup: Lookup,
        client: PortalClient,
        paging: Paging,
        pages_per_pass: int = 1_000,
    ) -> None:
        """Fetch pending pages from the portals until none remain or a pass makes no progress.

        Progress is checkpointed every ``pages_per_pass`` pages of each range, which bounds the work lost on interruption.
        A dataset's download restarts if its columns or last update time have changed since it began.
        """
        updated_at = descriptor_field(F.col("raw_json"), "rowsUpdatedAt")
        version_hash = F.xxhash64(
            F.to_json(F.struct("portal", "fields.field_name", updated_at))
        ).alias("edition")
        datasets = filter_loadable(dataset_lookup).select(
            "portal", "fields", version_hash
        )
        versioned_entries = datasets.select(F.col("edition").alias("current")).attach(
            self.ledger.read(), "left"
        )
        valid_entries = versioned_entries.where(
            F.col("current").isNull() | (F.col("current") == F.col("edition"))
        )
        started_ids = self.ledger.replace(valid_entries).select("dataset_id").distinct()
        ranges = plan_ranges(
            datasets.rows.join(started_ids, "dataset_id", "anti"), client, paging
        )
        self._record(
            ranges.withColumns(
                {"page_offset": F.col("range_start"), "request_id": F.lit(0)}
            )
        )

        is_fetched = F.col("row_count").isNotNull()
        while True:
            pending_pages = (
                self.ledger.read()
                .where(~is_fetched)
                .withColumn("request_id", F.col("request_id") + 1)
            )
            range_start = F.col("page_offset").alias("range_start")
            ranges = pending_pages.select(
                "dataset_id",
                "request_id",
                "range_no",
                range_start,
                "range_stop",
                "known_rows",
            )
            entries = self._write(
                download_ranges(datasets.attach(ranges), client, paging, pages_per_pass)
            )
            fetched_count, pending_count = entries.agg(
                F.count_if(is_fetched), F.count_if(~is_fetched)
            ).first()
            if fetched_count == 0 or pending_count == 0:
                return

    def staged(self, dataset_lookup: Lookup) -> StageResult:
        """Return the fully downloaded datasets and the staged files of all datasets."""
        entries = self.ledger.fold()
        return StageResult(
            Lookup.of(complete_downloads(dataset_lookup, entries), dataset_lookup.keys),
            entries.where(F.col("row_count") > 0),
        )

    def finish(self, dataset_lookup: Lookup) -> StageResult:
        """Move complete datasets to the staging area and clear their checkpoints, so their next download starts over."""
        entries = self.ledger.fold()
        # Clear the checkpoint entries first, so that a crash cannot leave them pointing to moved files.
        self.ledger.replace(
            Lookup.of(
                complete_downloads(filter_loadable(dataset_lookup), entries),
                dataset_lookup.keys,
            ).attach(entries, "anti")
        )
        with self.lake.draft() as draft:
            return commit_stage(draft, filter_loadable(dataset_lookup), entries)

    def _write(self, pages: DataFrame) -> DataFrame:
        object_key = F.format_string(
            "%s/stage/%s/PAGE-%012d-%d.csv", F.lit(self.key), *PAGE_KEY, "request_id"
        )
        entries = write_pages(self.lake.folder, pages, object_key)
        self._record(entries)
        return entries

    def _record(self, entries: DataFrame) -> None:
        self.ledger.upsert(entries.to(self.ledger.schema))
