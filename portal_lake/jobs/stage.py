"""Stage downloaded pages as CSV files alongside each dataset's descriptor."""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from portal_lake.functions import naming
from portal_lake.functions.csv_text import csv_document
from portal_lake.operators.datasets import filter_loadable
from portal_lake.operators.joins import Lookup
from portal_lake.operators.pages import PAGE_KEY, page_grid, get_requested_pages
from portal_lake.operators.stage import (
    filter_csv_files,
    filter_staged_files,
    parse_descriptors,
)
from portal_lake.sources import files as storage
from portal_lake.sources.folder import Folder
from portal_lake.sources.lake import Draft, Lake
from portal_lake.sources.table_writer import UNCOMMITTED_FOLDER
from portal_lake.sources.tasks import repartition_if_small
from portal_lake.sources.versioned import SnapshotTable
from portal_lake.workspace import materialize

# Pages are numbered in two levels: within blocks of about a million offsets, then across a dataset's blocks.
_LOG2_BLOCK_OFFSETS = 20
# Stage subfolder for archived files whose keys are nested or are not valid paths.
_NESTED_FOLDER = "_nested"

logger = logging.getLogger(__name__)


class StageResult(NamedTuple):
    """The datasets whose stage was replaced, and their CSV files."""

    datasets: Lookup
    files: DataFrame


def pages_to_stage(datasets: Lookup, responses: DataFrame) -> DataFrame:
    """Return the requested pages of loadable datasets, joined with each dataset's ``fields``."""
    return (
        filter_loadable(datasets)
        .select("fields")
        .attach(get_requested_pages(responses))
    )


def stage_pages(lake: Lake, datasets: Lookup, pages: DataFrame) -> StageResult:
    """Replace the stage of each fully downloaded dataset, leaving other stages unchanged.

    Pages are decoded and written in a single pass. Download completeness and page row counts are only
    known after that pass, so part numbers are assigned afterwards by renaming the files.
    """
    with lake.draft() as draft:
        return commit_stage(draft, datasets, write_draft_pages(draft, pages))


def write_draft_pages(draft: Draft, pages: DataFrame, **metrics: Column) -> DataFrame:
    """Write pages as uncommitted files in ``draft`` using :func:`write_pages`."""
    logger.info("Staging pages in %s", draft.folder.root)
    return write_pages(
        draft.lake.folder,
        pages,
        F.concat_ws("/", *PAGE_KEY),
        draft.prefix + UNCOMMITTED_FOLDER,
        **metrics,
    )


def commit_stage(
    draft: Draft, datasets: Lookup, page_manifest: DataFrame
) -> StageResult:
    """Replace each fully downloaded dataset's stage with its descriptor and its files from ``page_manifest``."""
    lake = draft.lake
    descriptor_key = _uncommitted_key(draft, F.lit(naming.DESCRIPTOR_FILE))
    descriptor_cols = {
        "object_key": descriptor_key,
        "file_bytes": F.encode("raw_json", "UTF-8"),
    }
    pending_writes = storage.write_files_lazily(
        lake.folder,
        complete_downloads(datasets, page_manifest).withColumns(descriptor_cols),
    )
    complete = Lookup.of(pending_writes.drop("object_key"), datasets.keys)
    files = materialize(
        complete.attach(_number_files(page_manifest), "semi", count_in=page_manifest)
    )
    moves = files.select("loose_key", "object_key").union(
        complete.rows.select(descriptor_key, naming.descriptor_key())
    )
    folders = complete.rows.select(naming.stage_path())
    if lake.folder.renames_folders:
        draft.promote_files(folders, moves)
    else:
        tracked_files = stage_manifest(lake).read()
        # Remove the old manifest entries first, so after a crash readers list these folders instead of using stale entries.
        unchanged_files = stage_manifest(lake).replace(
            complete.attach(tracked_files, "anti")
        )
        draft.promote_files(
            folders, moves, complete.attach(tracked_files, "semi").select("object_key")
        )
        stage_manifest(lake).replace(
            unchanged_files.unionByName(files.select(tracked_files.columns))
        )
    return StageResult(complete, files.drop("loose_key"))


def stage_manifest(lake: Lake) -> SnapshotTable:
    """Return the manifest of staged CSV files, used on object stores where listing a large folder is expensive."""
    return SnapshotTable(
        lake, "stage_ledger", "dataset_id string, object_key string, size_bytes bigint"
    )


def write_pages(
    folder: Folder,
    pages: DataFrame,
    object_key: Column,
    temp_prefix: str | None = None,
    **metrics: Column,
) -> DataFrame:
    """Write each page that has data rows as a CSV file, and return a manifest row for every page.

    Each row has the page's metadata columns plus ``object_key``, ``size_bytes`` and ``row_count``, which is
    null for an unreadable page. ``metrics`` are additional columns that may reference the page's header and
    rows as ``grid``. ``temp_prefix`` is passed to :func:`~portal_lake.sources.files.write_and_list`.
    """
    grid = F.col("grid")
    row_count = F.col("row_count")
    files = (
        pages.withColumn("grid", page_grid(F.col("fields.field_name")))
        .withColumn(
            "row_count",
            F.when(grid.isNotNull(), F.greatest(F.size(grid) - 1, F.lit(0))),
        )
        .withColumns({"object_key": object_key, **metrics})
        .withColumn(
            "file_bytes", F.when(row_count > 0, csv_document(grid).cast("binary"))
        )
        .drop("grid", "fields", "json_body", "csv_rows")
    )
    return storage.write_and_list(folder, files, temp_prefix)


def complete_downloads(datasets: Lookup, page_manifest: DataFrame) -> DataFrame:
    """Return the datasets that have at least one page in ``page_manifest`` and no unreadable pages."""
    completeness = page_manifest.groupBy("dataset_id").agg(
        F.bool_and(F.col("row_count").isNotNull()).alias("is_complete")
    )
    return datasets.rows.join(completeness.where("is_complete"), "dataset_id", "semi")


def restore_stage(lake: Lake, archive: DataFrame) -> None:
    """Extract ``object_key, file_bytes`` rows into the stage, preventing path traversal out of a dataset's folder."""
    nested_key = F.concat(
        naming.stage_path(), F.lit(f"{_NESTED_FOLDER}/"), F.sha2("file_name", 256)
    )
    safe_key = F.when(
        naming.is_path_segment(F.col("file_name")), F.col("object_key")
    ).otherwise(nested_key)
    files = filter_staged_files(archive).where(
        naming.is_path_segment(F.col("dataset_id"))
    )
    storage.write_files(
        lake.folder,
        repartition_if_small(files.select(safe_key.alias("object_key"), "file_bytes")),
    )


def list_stage(lake: Lake) -> DataFrame:
    """List the files in every stage folder non-recursively, including those of unlisted datasets."""
    return storage.list_files(lake.folder, _stage_folders(lake))


def staged_csv_files(lake: Lake, datasets: Lookup) -> DataFrame:
    """Return the staged CSV files of loadable datasets, listing only the folders missing from the manifest."""
    loadable = filter_loadable(datasets)
    manifest = stage_manifest(lake)
    if not manifest.exists():
        return filter_csv_files(
            storage.list_files(lake.folder, loadable.rows.select(naming.stage_path()))
        )
    tracked_files = loadable.attach(manifest.read(), "semi")
    untracked_datasets = loadable.rows.join(
        tracked_files.select("dataset_id").distinct(), "dataset_id", "anti"
    )
    untracked_files = storage.list_files(
        lake.folder, untracked_datasets.select(naming.stage_path())
    )
    return filter_csv_files(
        untracked_files.unionByName(tracked_files, allowMissingColumns=True)
    )


def load_descriptors(lake: Lake) -> DataFrame:
    """Load the descriptor from each stage folder, looking it up by name to avoid listing the page files."""
    key = F.concat_ws("/", "folder_key", F.lit(naming.DESCRIPTOR_FILE))
    keys = _stage_folders(lake).select(key.alias("object_key"))
    return parse_descriptors(
        storage.read_files(
            lake.folder, filter_staged_files(storage.stat_files(lake.folder, keys))
        )
    )


def with_staged_descriptors(lake: Lake, datasets: DataFrame) -> DataFrame:
    """Replace each dataset's ``raw_json`` with its staged descriptor, or null if that is missing or unreadable."""
    descriptors = materialize(load_descriptors(lake).select("dataset_id", "raw_json"))
    return datasets.drop("raw_json").join(descriptors, "dataset_id", "left")


def _stage_folders(lake: Lake) -> DataFrame:
    return storage.list_subfolders(lake.spark, lake.folder, naming.STAGE_FOLDER)


def _uncommitted_key(draft: Draft, name: Column) -> Column:
    return F.concat_ws(
        "/", F.lit(draft.prefix + UNCOMMITTED_FOLDER), "dataset_id", name
    ).alias("object_key")


def _number_files(page_manifest: DataFrame) -> DataFrame:
    """Assign part keys to written pages in offset order, and add the read costs used to balance them across tasks."""
    block_keys = ["dataset_id", "block"]
    cost = storage.read_cost_bytes()
    written_pages = page_manifest.where(F.col("row_count") > 0).withColumn(
        "block", F.shiftright("page_offset", _LOG2_BLOCK_OFFSETS)
    )
    dataset_window = Window.partitionBy("dataset_id")
    block_window = Window.partitionBy(*block_keys).orderBy("page_offset")

    def exclusive_cumsum(value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(window) - value

    blocks = written_pages.groupBy(*block_keys).agg(
        F.count("*").alias("files"), F.sum(cost).alias("cost")
    )
    blocks = blocks.select(
        *block_keys,
        *(
            exclusive_cumsum(F.col(name), dataset_window.orderBy("block")).alias(
                f"earlier_{name}"
            )
            for name in ("files", "cost")
        ),
        F.sum("cost").over(dataset_window).alias("group_cost"),
    )
    return written_pages.join(blocks.hint("merge"), block_keys).select(
        *PAGE_KEY,
        F.col("object_key").alias("loose_key"),
        naming.part_key(
            F.col("earlier_files") + exclusive_cumsum(F.lit(1), block_window)
        ),
        "size_bytes",
        (F.col("earlier_cost") + exclusive_cumsum(cost, block_window)).alias(
            "cost_before"
        ),
        "group_cost",
    )
