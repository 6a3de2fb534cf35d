"""Download descriptors and full datasets from portals as Spark jobs with bounded concurrency.

Portals do not report a total row count and may return fewer rows than requested. A dataset's size is
therefore estimated with a few single-row probes and split into offset ranges. Each range is read by one task,
which advances by the number of rows received. The last range is open-ended and stops at an empty page, which
is accepted as the end only if no request has found a row beyond it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portal_lake.functions.naming import DATASET_KEY
from portal_lake.operators.pages import page_records, explode_page_rows
from portal_lake.sources.portal import Page, PortalClient
from portal_lake.sources.tasks import flat_map
from portal_lake.workspace import materialize

CONTENT_TYPES = ("json", "csv")

_RANGE_COLUMNS = (
    "range_no int, range_start bigint, range_stop bigint, known_rows bigint"
)
_PAGE_COLUMNS = """
    page_offset bigint, page_limit int, http_status int, rows_received int, json_body string,
    csv_rows array<array<string>>"""


@dataclass(frozen=True)
class Paging:
    """Pagination settings: page size, response format and maximum number of concurrent requests."""

    limit: int = 1_000
    content_type: str = "json"
    readers: int = 8

    def __post_init__(self):
        if self.limit < 1 or self.readers < 1:
            raise ValueError("limit and readers must be at least 1")
        if self.content_type not in CONTENT_TYPES:
            raise ValueError(f"content_type must be one of {', '.join(CONTENT_TYPES)}")


DEFAULT_PAGING = Paging()


def fetch_descriptors(
    datasets_df: DataFrame, client: PortalClient, readers: int = DEFAULT_PAGING.readers
) -> DataFrame:
    """Fetch the descriptor of each ``portal, dataset_id`` into ``raw_json``, which is null if the request failed.

    Like all downloads in this module, it is lazy: each action on the result sends the requests again.
    """

    def fetch_descriptor(row: dict) -> Iterator[dict]:
        yield {**row, "raw_json": client.descriptor(row["portal"], row["dataset_id"])}

    requests_df = datasets_df.drop("raw_json")
    return flat_map(
        requests_df.repartition(readers),
        fetch_descriptor,
        _extend_schema(requests_df, "raw_json string"),
    )


def plan_ranges(
    datasets_df: DataFrame, client: PortalClient, paging: Paging = DEFAULT_PAGING
) -> DataFrame:
    """Split each ``portal, dataset_id`` into ``range_no, range_start, range_stop``, preserving other columns.

    A row with ``gap_start`` and ``gap_stop`` covers only those offsets; a null stop makes it open-ended.
    ``known_rows`` is a lower bound on the dataset's row count. The ranges are materialized so that a retried task
    reads the same ones even if the dataset has grown.
    """

    def split_into_ranges(row: dict) -> Iterator[dict]:
        gap_start = row.get("gap_start", 0)
        gap_stop = row.get("gap_stop")
        known_rows = gap_stop or _probe_min_row_count(
            partial(_has_row_from, client, paging, row), gap_start, paging.limit
        )
        num_pages = max(ceil((known_rows - gap_start) / paging.limit), 1)
        range_starts = range(
            gap_start,
            gap_start + num_pages * paging.limit,
            ceil(num_pages / paging.readers) * paging.limit,
        )
        for range_no, (start, stop) in enumerate(
            pairwise([*range_starts, gap_stop]), gap_start % paging.readers
        ):
            yield {
                **row,
                "range_no": range_no,
                "range_start": start,
                "range_stop": stop,
                "known_rows": known_rows,
            }

    return materialize(
        flat_map(
            datasets_df.repartition(paging.readers),
            split_into_ranges,
            _extend_schema(datasets_df, _RANGE_COLUMNS),
        )
    )


def download_ranges(
    ranges_df: DataFrame,
    client: PortalClient,
    paging: Paging = DEFAULT_PAGING,
    max_pages: int | None = None,
) -> DataFrame:
    """Download the pages of each range, including a dataset's final empty page, and preserve other columns.

    A range truncated by a failed request or by ``max_pages`` ends with a placeholder page without content at the
    offset to resume from, so missing data is always detectable.
    """

    def fetch_range(row: dict) -> Iterator[dict]:
        offset = row["range_start"]
        stop = row["range_stop"]
        pages_fetched = 0
        while stop is None or offset < stop:
            limit = paging.limit if stop is None else min(paging.limit, stop - offset)
            page = (
                Page(None)
                if pages_fetched == max_pages
                else _fetch_verified_page(client, paging, row, offset, limit)
            )
            yield {
                **row,
                **vars(page),
                "page_offset": offset,
                "page_limit": limit,
                "rows_received": page.row_count,
            }
            if not page.row_count:
                return
            offset = offset + page.row_count
            pages_fetched = pages_fetched + 1

    if "content_type" not in ranges_df.columns:
        ranges_df = ranges_df.withColumn("content_type", F.lit(paging.content_type))
    # Assign each range of a dataset to a different partition so they can be read in parallel.
    partition_id = (
        F.pmod(F.hash(*DATASET_KEY), F.lit(paging.readers)) + F.col("range_no")
    ) % paging.readers
    partitioned_df = ranges_df.repartitionById(paging.readers, partition_id)
    return flat_map(
        partitioned_df,
        fetch_range,
        _extend_schema(ranges_df, _PAGE_COLUMNS),
        lambda page: page["rows_received"] or 1,
    )


def download_pages(
    datasets_df: DataFrame, client: PortalClient, paging: Paging = DEFAULT_PAGING
) -> DataFrame:
    """Download all pages of each ``portal, dataset_id``. A ``content_type`` column overrides the ``paging`` setting."""
    return download_ranges(plan_ranges(datasets_df, client, paging), client, paging)


def download_rows(
    datasets_df: DataFrame, client: PortalClient, paging: Paging = DEFAULT_PAGING
) -> DataFrame:
    """Return each dataset row once, as ``row_offset``, ``names`` and ``cells``. A missing page raises an error."""
    error_message = F.format_string(
        "no readable page of %s/%s at offset %d (status %s)",
        "portal",
        "dataset_id",
        "page_offset",
        "http_status",
    )
    rows_df = explode_page_rows(
        download_pages(datasets_df, client, paging),
        F.coalesce(page_records(), F.raise_error(error_message)),
    )
    row_offset = F.col("page_offset") + F.col("row_no") - 1
    return rows_df.select(
        *datasets_df.columns, row_offset.alias("row_offset"), "names", "cells"
    )


def _page(
    client: PortalClient,
    paging: Paging,
    dataset: dict,
    offset: int,
    limit: int,
    has_rows: bool = False,
) -> Page:
    content_type = dataset.get("content_type", paging.content_type)
    field_names = [field["field_name"] for field in dataset.get("fields") or ()]
    return client.page(
        dataset["portal"],
        dataset["dataset_id"],
        content_type,
        offset,
        limit,
        field_names,
        has_rows,
    )


def _fetch_verified_page(
    client: PortalClient, paging: Paging, dataset: dict, offset: int, limit: int
) -> Page:
    """Fetch a page, retrying an empty one if a probe of the next offset shows that the dataset has more rows."""
    page = _page(
        client, paging, dataset, offset, limit, has_rows=offset < dataset["known_rows"]
    )
    if page.row_count == 0 and _page(client, paging, dataset, offset + 1, 1).row_count:
        return _page(client, paging, dataset, offset, limit, has_rows=True)
    return page


def _has_row_from(
    client: PortalClient, paging: Paging, dataset: dict, offset: int
) -> bool:
    """Probe for a row at or after ``offset``. A failed request is inconclusive, so fall back to a later offset."""
    probe_offsets = (offset, offset + 1, offset + paging.limit, 2 * offset + 1)
    row_counts = (
        _page(client, paging, dataset, probe_offset, 1).row_count
        for probe_offset in probe_offsets
    )
    return next((count > 0 for count in row_counts if count is not None), False)


def _probe_min_row_count(
    has_row_from: Callable[[int], bool], start_offset: int, limit: int
) -> int:
    """Return a lower bound on a dataset's row count, using exponential search to find the start of its last page."""
    low, high = 0, 1
    while has_row_from(start_offset + high * limit):
        low, high = high, high * 2
    while high - low > 1:
        mid = (low + high) // 2
        low, high = (
            (mid, high) if has_row_from(start_offset + mid * limit) else (low, mid)
        )
    return start_offset + low * limit + 1 if low else 0


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])
