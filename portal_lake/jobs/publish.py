"""Convert staged CSV files into one typed table per dataset.

All datasets are processed in a single pass that reads, validates and converts each file and writes it to a draft.
Rows are never shuffled. A dataset's table is replaced only after all its values have been validated.
"""

import logging
from dataclasses import dataclass, replace
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portal_lake.concurrency import run_concurrently
from portal_lake.functions import naming
from portal_lake.functions.conversion import convert, wider_type
from portal_lake.functions.descriptor import override_types
from portal_lake.jobs.manifest import last_refresh, manifest, record_files
from portal_lake.jobs.stage import staged_csv_files
from portal_lake.operators.chunks import build_file_chunks, get_quarantined_records
from portal_lake.operators.datasets import filter_loadable
from portal_lake.operators.joins import Lookup
from portal_lake.sources import delta, table_writer
from portal_lake.sources.files import read_files
from portal_lake.sources.lake import Draft, Lake
from portal_lake.sources.table_writer import (
    DEFAULT_LAYOUT,
    TableLayout,
    table_spec,
    write_data_files,
)
from portal_lake.sources.versioned import SnapshotTable

QUARANTINE_FOLDER = "quarantine"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PublishOptions:
    """Options for publishing tables.

    ``on_fault`` controls whether a ragged row or invalid value fails the whole dataset or only that row; the row is
    quarantined either way. The ``delta`` format requires the Delta Lake connector and runs one job per table.
    """

    on_fault: Literal["fail", "quarantine"] = "fail"
    table_format: Literal["parquet", "delta"] = "parquet"
    layout: TableLayout = DEFAULT_LAYOUT

    def __post_init__(self):
        if self.on_fault not in ("fail", "quarantine"):
            raise ValueError(
                f"on_fault must be 'fail' or 'quarantine', not {self.on_fault!r}"
            )
        if self.table_format not in ("parquet", "delta"):
            raise ValueError(
                f"table_format must be 'parquet' or 'delta', not {self.table_format!r}"
            )

    def check(self, spark: SparkSession) -> None:
        """Fail fast if the session cannot write the table format."""
        if self.table_format == "delta":
            delta.require_connector(spark)


STRICT = PublishOptions()
LENIENT = PublishOptions(on_fault="quarantine")


class PublishResult(NamedTuple):
    """The per-dataset report, the data files of the loaded datasets, and the quarantined files and records."""

    report: DataFrame
    data_files: DataFrame
    quarantine: DataFrame


def publish_stage(
    lake: Lake, dataset_lookup: Lookup, options: PublishOptions = STRICT
) -> PublishResult:
    """Publish the CSV files in each dataset's staging folder."""
    return publish_files(
        lake, dataset_lookup, staged_csv_files(lake, dataset_lookup), options
    )


def publish_files(
    lake: Lake,
    dataset_lookup: Lookup,
    files: DataFrame,
    options: PublishOptions = STRICT,
) -> PublishResult:
    """Publish ``files`` (``dataset_id, object_key, size_bytes``). A dataset with no files gets an empty table."""
    options.check(lake.spark)
    targets = table_targets(dataset_lookup)
    # Add a placeholder row per dataset so that datasets with no files still reach the writer.
    placeholders = targets.rows.select(
        "dataset_id", naming.stage_path().alias("object_key")
    )
    listing = files.unionByName(placeholders, allowMissingColumns=True)
    contents = read_files(
        lake.folder, listing, targets, options.layout.least_input_bytes
    )
    with lake.draft() as draft:
        logger.info("Converting staged files to tables in %s", draft.folder.root)
        written_files, diagnostics = write_data_files(
            draft.folder, build_file_chunks(contents), options.layout
        )
        report = _build_report(dataset_lookup.rows, written_files, diagnostics, options)
        return commit_tables(
            draft,
            PublishResult(report, written_files, get_quarantined_records(diagnostics)),
            options,
        )


def publish_with_type_widening(
    lake: Lake, dataset_lookup: Lookup, options: PublishOptions = STRICT
) -> DataFrame:
    """Publish the staged files, widening each column with invalid values to the narrowest type that fits them all.

    The declared types are tried first, and only the datasets that fail are read a second time. The
    report lists the changed columns of each dataset in ``widened``.
    """
    first_pass = publish_stage(lake, dataset_lookup, replace(options, on_fault="fail"))
    failed = first_pass.report.where(F.col("status") == "failed")
    to_retry = dataset_lookup.rows.join(failed, "dataset_id", "semi").join(
        _widening_overrides(first_pass.quarantine), "dataset_id", "left"
    )
    to_retry = to_retry.withColumn(
        "fields", override_types(F.col("fields"), F.col("widened"))
    )
    second_pass = publish_stage(lake, Lookup.of(to_retry, dataset_lookup.keys), options)
    return (
        first_pass.report.where(F.col("status") != "failed")
        .unionByName(second_pass.report, allowMissingColumns=True)
        .withColumn("widened", F.coalesce("widened", F.array()))
    )


def column_report(publish_result: PublishResult) -> DataFrame:
    """Return each column's type and its counts of invalid and stored non-null values, excluding refused datasets."""
    column_key = ["dataset_id", "field_name"]
    invalid_counts = (
        _invalid_values(publish_result.quarantine)
        .groupBy(*column_key)
        .agg(F.count("*").alias("bad_values"))
    )
    non_null_counts = (
        publish_result.data_files.select(
            "table_path",
            "row_count",
            F.posexplode("null_counts").alias("place", "nulls"),
        )
        .groupBy("table_path", "place")
        .agg(F.sum(F.col("row_count") - F.col("nulls")).alias("filled_values"))
    )
    return (
        publish_result.report.where(F.col("status") != "refused")
        .select(
            "dataset_id",
            "status",
            "table_path",
            F.posexplode("fields").alias("place", "field"),
        )
        .withColumns(
            {
                "field_name": F.col("field.field_name"),
                "stored_type": F.col("field.spark_type"),
            }
        )
        .join(invalid_counts, column_key, "left")
        .join(non_null_counts, ["table_path", "place"], "left")
        .select(*column_key, "stored_type", "bad_values", "status", "filled_values")
        .fillna(0, ["bad_values"])
    )


def table_targets(dataset_lookup: Lookup) -> Lookup:
    """Return the schema and destination of each loadable dataset."""
    spec = table_spec(F.col("table_name"), F.col("title"), F.col("fields"))
    return filter_loadable(dataset_lookup).select("fields", "table_path", spec)


def store_quarantine(lake: Lake, name: str, rejected_rows: DataFrame) -> DataFrame:
    """Write a job's rejected rows to ``quarantine/{name}``, and return the stored rows."""
    return SnapshotTable(
        lake, f"{QUARANTINE_FOLDER}/{name}", rejected_rows.schema
    ).replace(rejected_rows)


def commit_tables(
    draft: Draft, draft_result: PublishResult, options: PublishOptions
) -> PublishResult:
    """Overwrite the ``loaded`` tables with the draft's uncommitted data files, and return the committed result."""
    lake = draft.lake
    report, quarantine = run_concurrently(
        lake.spark,
        lambda: Lookup.of(draft_result.report, ["table_path"]),
        lambda: store_quarantine(lake, draft.run, draft_result.quarantine),
    )
    loaded_tables = report.where(F.col("status") == "loaded")
    data_files = loaded_tables.attach(draft_result.data_files, "semi")
    commit = _commit_delta if options.table_format == "delta" else _commit_parquet
    commit(draft, loaded_tables, data_files)
    logger.info(
        "Published run %s; what it set aside is under %s/%s",
        draft.run,
        QUARANTINE_FOLDER,
        draft.run,
    )
    return PublishResult(report.rows, data_files, quarantine)


def table_totals(data_files: DataFrame) -> DataFrame:
    """Return the total ``row_count`` and ``null_cells`` of each table."""
    return data_files.groupBy("table_path").agg(*_total_aggregates())


def _total_aggregates() -> tuple[Column, Column]:
    null_cells = F.aggregate(
        "null_counts", F.lit(0).cast("bigint"), lambda acc, null_count: acc + null_count
    )
    return F.sum("row_count").alias("row_count"), F.sum(null_cells).alias("null_cells")


def _commit_parquet(draft: Draft, tables: Lookup, data_files: DataFrame) -> None:
    lake = draft.lake
    paths = tables.rows.select("table_path")
    recorded_files = tables.attach(manifest(lake).read(), "semi").select(
        F.concat_ws("/", "table_path", "file_name")
    )
    draft.promote_files(
        paths,
        table_writer.plan_data_file_moves(data_files, draft.prefix),
        recorded_files,
    )
    run_concurrently(
        lake.spark,
        lambda: record_files(lake, tables, data_files),
        lambda: last_refresh(lake).replace(paths.withColumn("run", F.lit(draft.run))),
    )


def _commit_delta(draft: Draft, tables: Lookup, data_files: DataFrame) -> None:
    """Write Delta tables one at a time, as the connector requires. They use a transaction log instead of the manifest."""
    lake = draft.lake
    table_writer.commit_data_files(draft.folder, data_files)
    for table in tables.rows.select("table_path", "title").toLocalIterator():
        delta.overwrite_delta_table(
            lake,
            lake.read(draft.prefix + table.table_path),
            table.table_path,
            table.title,
        )
    record_files(lake, tables, data_files.limit(0))
    last_refresh(lake).replace(last_refresh(lake).read().limit(0))


def _invalid_values(quarantine: DataFrame) -> DataFrame:
    return quarantine.select("dataset_id", F.inline("faults")).where(
        F.col("reason") == "bad_value"
    )


def _widening_overrides(quarantine: DataFrame) -> DataFrame:
    """Return each dataset's type overrides, one per column with invalid values."""
    fits_double = F.bool_and(convert(F.col("cell_value"), "double").isNotNull())
    override = F.struct(
        "field_name", wider_type(F.col("spark_type"), fits_double).alias("spark_type")
    )
    return (
        _invalid_values(quarantine)
        .groupBy("dataset_id", "field_name", "spark_type")
        .agg(override.alias("override"))
        .groupBy("dataset_id")
        .agg(F.sort_array(F.collect_list("override")).alias("widened"))
    )


def _build_report(
    datasets: DataFrame,
    written_files: DataFrame,
    diagnostics: DataFrame,
    options: PublishOptions,
) -> DataFrame:
    def count_errors(reason: str) -> Column:
        return F.sum(
            F.size(F.filter("faults", lambda error: error["reason"] == reason))
        )

    is_accepted = F.col("verdict") == "accepted"
    counts = {
        "files_used": F.count_if(is_accepted & (F.col("row_no") == 0)),
        "files_rejected": F.count_if(~is_accepted),
        "quarantined_rows": F.count_if(F.col("row_no") > 0),
        "ragged_rows": count_errors("ragged"),
        "bad_values": count_errors("bad_value"),
    }
    is_refused = F.col("verdict") != "ok"
    is_failed = F.lit(options.on_fault == "fail") & (
        F.col("ragged_rows") + F.col("bad_values") > 0
    )
    is_loaded = F.col("status") == "loaded"
    write_results = diagnostics.unionByName(
        written_files.select(naming.dataset_of_table(), "*"), allowMissingColumns=True
    )
    metrics = write_results.groupBy("dataset_id").agg(
        *(count.alias(name) for name, count in counts.items()), *_total_aggregates()
    )
    return (
        datasets.drop("raw_json")
        .join(metrics, "dataset_id", "left")
        .withColumns(
            {name: F.when(~is_refused, F.coalesce(name, F.lit(0))) for name in counts}
        )
        .withColumn(
            "status",
            F.when(is_refused, "refused").when(is_failed, "failed").otherwise("loaded"),
        )
        .withColumns(
            {
                name: F.when(is_loaded, F.col(name))
                for name in ("table_path", "row_count", "null_cells")
            }
        )
    )
