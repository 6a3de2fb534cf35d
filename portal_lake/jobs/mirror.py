"""Publish every dataset of every portal from one table of JSON records.

The number of Spark jobs is independent of the number of datasets. Small datasets share a task and
get one file each, while large datasets are split across as many tasks as needed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from portal_lake.functions.naming import DATASET_KEY
from portal_lake.jobs import publish
from portal_lake.jobs.publish import LENIENT, PublishResult, PublishOptions
from portal_lake.operators.chunks import build_block_chunks
from portal_lake.operators.datasets import describe_datasets
from portal_lake.operators.joins import Lookup
from portal_lake.operators.records import join_blocks_to_targets
from portal_lake.sources.lake import Draft, Lake
from portal_lake.sources.table_writer import TableLayout, write_data_files


def mirror(
    lake: Lake,
    descriptors: DataFrame,
    records: DataFrame,
    options: PublishOptions = LENIENT,
) -> DataFrame:
    """Overwrite the table of each valid descriptor with its records, and report on every descriptor.

    Records that are not JSON objects or that contain invalid values are quarantined.
    """
    options.check(lake.spark)
    metadata = describe_datasets(descriptors.select(*DATASET_KEY, "raw_json")).drop(
        "raw_json"
    )
    dataset_lookup = Lookup.of(metadata, DATASET_KEY)
    with lake.draft() as draft:
        written_files, invalid_records = write_draft_tables(
            draft, publish.table_targets(dataset_lookup).rows, records, options.layout
        )
        report = _build_report(
            dataset_lookup.rows, written_files, invalid_records, options
        )
        return publish.commit_tables(
            draft, PublishResult(report, written_files, invalid_records), options
        ).report


def write_draft_tables(
    draft: Draft, targets: DataFrame, records: DataFrame, layout: TableLayout
) -> tuple[DataFrame, DataFrame]:
    """Convert records to their target schemas and write them to the draft. Return the data files and invalid records."""
    clustered = join_blocks_to_targets(records, targets).sortWithinPartitions(
        "table_path"
    )
    return write_data_files(draft.folder, build_block_chunks(clustered), layout)


def _build_report(
    datasets: DataFrame,
    written_files: DataFrame,
    invalid_records: DataFrame,
    options: PublishOptions,
) -> DataFrame:
    is_refused = F.col("verdict") != "ok"
    is_failed = F.lit(options.on_fault == "fail") & (F.col("quarantined_rows") > 0)
    loaded_only_columns = ("table_path", "column_count", "row_count", "null_cells")
    return (
        datasets.join(publish.table_totals(written_files), "table_path", "left")
        .join(
            invalid_records.groupBy(*DATASET_KEY).agg(
                F.count("*").alias("quarantined_rows")
            ),
            list(DATASET_KEY),
            "left",
        )
        .withColumn(
            "quarantined_rows",
            F.when(~is_refused, F.coalesce("quarantined_rows", F.lit(0))),
        )
        .withColumn("column_count", F.size("fields"))
        .withColumn(
            "status",
            F.when(is_refused, "refused").when(is_failed, "failed").otherwise("loaded"),
        )
        .withColumns(
            {
                name: F.when(F.col("status") == "loaded", F.col(name))
                for name in loaded_only_columns
            }
        )
    )
