"""Parse and audit the responses of a paginated download.

The *page* at an offset is the successful response with the highest ``request_id``. A JSON page is an
array of objects; a CSV page is a header followed by data rows. Any other page is *unreadable*.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.evaluation import let, evaluate_once
from portal_lake.functions.json_text import json_objects
from portal_lake.functions.records import values_by_name, digest
from portal_lake.operators.joins import Lookup
from portal_lake.operators.ordering import Ordered, get_latest_per_key, preceding_max
from portal_lake.workspace import materialize

PAGE_KEY = ("dataset_id", "page_offset")

_PAYLOAD_COLUMNS = ("request_id", "content_type", "json_body", "csv_rows")


def get_successful_pages(responses: DataFrame) -> DataFrame:
    """Return the latest successful response for each dataset and offset."""
    return get_latest_per_key(
        responses.where(_is_successful()).select(*PAGE_KEY, *_PAYLOAD_COLUMNS),
        PAGE_KEY,
        ["request_id"],
    )


def get_requested_pages(responses: DataFrame) -> DataFrame:
    """Return the page for every requested offset, with a null (unreadable) payload if no request succeeded."""
    page = F.max_by(
        F.struct(*_PAYLOAD_COLUMNS), F.when(_is_successful(), F.col("request_id"))
    )
    return (
        responses.groupBy(*PAGE_KEY).agg(page.alias("page")).select(*PAGE_KEY, "page.*")
    )


def page_records() -> Column:
    """Parse a page into one ``(names, cells)`` struct per data row, or null if the page is unreadable."""
    csv_rows = F.col("csv_rows")
    header = F.coalesce(F.get(csv_rows, 0), F.array())
    from_csv = F.transform(
        F.filter(csv_rows, lambda _, index: index > 0),
        lambda row: _record(header, F.coalesce(row, F.array())),
    )
    from_json = F.transform(
        json_objects(F.col("json_body")),
        lambda row: _record(F.map_keys(row), F.map_values(row)),
    )
    return _by_content_type(from_json, from_csv)


def page_grid(field_names: Column) -> Column:
    """Return the page as a header followed by rows of cells, or null if the page is unreadable.

    CSV pages keep their own header. JSON pages have none, so they use ``field_names``.
    """

    def build_json_grid(header: Column) -> Column:
        return F.concat(
            F.array(header),
            F.transform(
                json_objects(F.col("json_body")),
                lambda row: values_by_name(row, header),
            ),
        )

    return _by_content_type(let(field_names, build_json_grid), F.col("csv_rows"))


def explode_page_rows(pages: DataFrame, records: Column | None = None) -> DataFrame:
    """Explode pages into data rows with a 1-based ``row_no``, ``names``, ``cells`` and a ``ragged`` flag."""
    records = page_records() if records is None else records
    return (
        pages.select("*", F.posexplode(records).alias("index", "record"))
        .select("*", "record.*", (F.col("index") + 1).alias("row_no"))
        .withColumn("ragged", F.size("names") != F.size("cells"))
        .drop("json_body", "csv_rows", "index", "record")
    )


def explode_page_cells(pages: DataFrame) -> DataFrame:
    """Return one row per data row and field name. Short rows are padded with nulls; extra cells are dropped."""
    return (
        explode_page_rows(pages)
        .select("*", F.posexplode("names").alias("index", "field_name"))
        .select(
            *PAGE_KEY,
            "row_no",
            (F.col("index") + 1).alias("field_no"),
            "field_name",
            F.get("cells", "index").alias("cell_value"),
            "ragged",
        )
    )


def find_unreadable_pages(responses: DataFrame, content_type: str) -> DataFrame:
    """Return the key and ``request_id`` of each unreadable page of the given content type.

    Pages are validated before the shuffle so that their payloads are not shuffled.
    """
    is_unreadable = (
        (F.col("content_type") == content_type) & page_records().isNull()
    ).alias("is_unreadable")
    validated = responses.where(_is_successful()).select(
        *PAGE_KEY, "request_id", is_unreadable
    )
    return (
        get_latest_per_key(validated, PAGE_KEY, ["request_id"])
        .where("is_unreadable")
        .drop("is_unreadable")
    )


def find_download_gaps(responses: DataFrame) -> DataFrame:
    """Find the row offset ranges below the last requested offset that no page covers."""
    # Count each response's rows on the map side to avoid shuffling payloads.
    response_size = F.when(
        _is_successful(),
        F.struct("request_id", F.array_size(page_records()).alias("rows")),
    )
    page_sizes = (
        responses.select(*PAGE_KEY, "request_id", response_size.alias("answer"))
        .distinct()
        .groupBy(*PAGE_KEY)
        .agg(
            F.count("*").alias("requests"),
            F.max_by("answer.rows", "answer.request_id").alias("rows"),
        )
    )
    page_end = F.when(F.col("rows") > 0, F.col("page_offset") + F.col("rows"))
    offsets = Ordered.of(page_sizes, ["dataset_id"], ["page_offset"])
    # Offsets at or beyond the same gap_start belong to one gap; the highest is its exclusive end.
    return (
        offsets.with_running(covered_to=preceding_max(page_end))
        .rows.withColumn("gap_start", F.greatest("covered_to", F.lit(0)))
        .where(F.col("page_offset") >= F.col("gap_start"))
        .groupBy("dataset_id", "gap_start")
        .agg(
            (F.max("page_offset") - F.col("gap_start")).alias("missing_rows"),
            (F.sum("requests") - F.max_by("requests", "page_offset")).alias("requests"),
        )
        .where(F.col("missing_rows") > 0)
    )


def find_duplicate_rows(pages: DataFrame) -> DataFrame:
    """Find rows whose non-empty cells duplicate an earlier row in the same dataset, ignoring field order."""
    non_empty_cells = F.filter(
        F.arrays_zip("names", "cells"),
        lambda pair: (pair["names"] != "") & (pair["cells"] != ""),
    )
    row_hashes = materialize(
        explode_page_rows(pages)
        .withColumn(
            "content", evaluate_once(F.sort_array(F.array_distinct(non_empty_cells)))
        )
        .where(F.size("content") > 0)
        .select(*PAGE_KEY, "row_no", digest(F.col("content")).alias("content"))
    )
    position = F.struct(
        F.col("page_offset").alias("first_offset"),
        F.col("row_no").alias("first_row_no"),
    )
    duplicates = (
        row_hashes.groupBy("dataset_id", "content")
        .agg(F.min(position).alias("first"), F.count("*").alias("copies"))
        .where(F.col("copies") > 1)
    )
    return (
        Lookup.of(duplicates, ["dataset_id", "content"])
        .attach(row_hashes)
        .where(position != F.col("first"))
        .select(*PAGE_KEY, "row_no", "first.*", "copies")
    )


def _is_successful() -> Column:
    return F.col("http_status") == 200


def _record(names: Column, cells: Column) -> Column:
    return F.struct(names.alias("names"), cells.alias("cells"))


def _by_content_type(from_json: Column, from_csv: Column) -> Column:
    return F.when(F.col("content_type") == "json", from_json).when(
        F.col("content_type") == "csv", from_csv
    )
