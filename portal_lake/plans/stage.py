"""Plans for writing to and inspecting the staging area."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portal_lake.jobs.stage import (
    list_stage,
    load_descriptors,
    pages_to_stage,
    stage_pages,
    staged_csv_files,
)
from portal_lake.operators import stage
from portal_lake.operators.datasets import filter_loadable
from portal_lake.operators.pages import PAGE_KEY, get_successful_pages
from portal_lake.plans.common import read_listed_datasets, open_lake, open_staged_lake
from portal_lake.sources.files import read_files
from portal_lake.sources.inputs import read_input
from portal_lake.sources.tasks import repartition_if_small


def stage_write(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage each complete download as a new folder of CSV files and return statistics for the written files."""
    lake = open_lake(spark, root)
    datasets = read_listed_datasets(spark, data_dir)
    stage_result = stage_pages(
        lake,
        datasets,
        pages_to_stage(datasets, read_input(spark, data_dir, "api_pages")),
    )
    file_stats = stage.with_file_statistics(read_files(lake.folder, stage_result.files))
    return file_stats.select("object_key", *PAGE_KEY, "row_count", "text_chars")


def stage_list(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """List staged CSV files with each dataset's file count and total size."""
    files = stage.with_dataset_totals(
        stage.filter_csv_files(list_stage(open_staged_lake(spark, data_dir, root)))
    )
    return files.select(
        "object_key",
        "dataset_id",
        "file_name",
        "size_bytes",
        "dataset_files",
        "dataset_bytes",
    )


def descriptor_load(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load the descriptors saved alongside staged data and flag unreadable ones."""
    return load_descriptors(open_staged_lake(spark, data_dir, root))


def stage_valid_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each staged file is valid CSV for its dataset and report the reason for any rejection."""
    return _read_validated_archive(spark, data_dir).select(
        "object_key", "dataset_id", "verdict", "declared_found"
    )


def stage_scan(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Explode all staged files into cells, mapped to each dataset's declared columns by header name."""
    lake = open_staged_lake(spark, data_dir, root)
    datasets = read_listed_datasets(spark, data_dir)
    files = read_files(
        lake.folder,
        staged_csv_files(lake, datasets),
        filter_loadable(datasets).select("fields"),
    )
    return stage.explode_stage_cells(stage.validate_files(files))


def stage_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between staged file headers and the declared columns."""
    return stage.detect_header_drift(_read_validated_archive(spark, data_dir))


def stage_cleanup_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report storage usage per staging folder and flag orphaned folders."""
    return stage.cleanup_plan(
        _read_archive(spark, data_dir), read_input(spark, data_dir, "datasets")
    )


def refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what a full refresh from the latest download would add to and remove from each staged dataset."""
    pages = get_successful_pages(read_input(spark, data_dir, "api_pages"))
    return stage.refresh_diff(
        read_listed_datasets(spark, data_dir),
        repartition_if_small(_read_archive(spark, data_dir)),
        pages,
    )


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "stage_files").withColumn(
        "size_bytes", F.octet_length("file_bytes")
    )


def _read_validated_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    schemas = filter_loadable(read_listed_datasets(spark, data_dir)).select("fields")
    return stage.validate_files(
        schemas.attach(stage.filter_csv_files(_read_archive(spark, data_dir)))
    )
