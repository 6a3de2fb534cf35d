"""Plans for parsing the latest download's pages and detecting pagination gaps and duplicates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portal_lake.operators import overlap, pages, staleness
from portal_lake.plans.common import save_and_reload, read_listed_datasets, open_lake
from portal_lake.sources.inputs import read_input


def csv_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode all CSV pages into cells, using each page's header for the column names."""
    return pages.explode_page_cells(
        _read_pages(spark, data_dir).where(F.col("content_type") == "csv")
    )


def json_page_rows(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Explode the records of all JSON pages into cells and write a report of unreadable pages to the lake."""
    unreadable_pages = pages.find_unreadable_pages(
        read_input(spark, data_dir, "api_pages"), "json"
    )
    save_and_reload(
        open_lake(spark, root), "reports/unreadable_pages", unreadable_pages
    )
    return pages.explode_page_cells(
        _read_pages(spark, data_dir).where(F.col("content_type") == "json")
    ).drop("field_no", "ragged")


def download_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row ranges that need to be refetched because of failed, skipped or incomplete pages."""
    return pages.find_download_gaps(read_input(spark, data_dir, "api_pages"))


def download_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each dataset has changed since its download, to choose between repair and re-download."""
    served_rows = read_input(spark, data_dir, "served_rows")
    return staleness.download_staleness(
        read_listed_datasets(spark, data_dir), _read_pages(spark, data_dir), served_rows
    )


def repeated_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate rows within a download, which can result from paginating without a sort order."""
    return pages.find_duplicate_rows(_read_pages(spark, data_dir))


def joinable_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text columns in different datasets with enough overlapping values to serve as join keys."""
    return overlap.find_joinable_columns(
        read_listed_datasets(spark, data_dir), _read_pages(spark, data_dir)
    )


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.get_successful_pages(read_input(spark, data_dir, "api_pages"))
