"""End-to-end batch ingestion: fetch descriptors and pages, stage CSV files, then publish and register typed tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portal_lake.functions.conversion import STORED_TYPES
from portal_lake.functions.naming import (
    DATASET_KEY,
    DEFAULT_CATALOG,
    DEFAULT_SCHEMA,
    dataset_of_table,
)
from portal_lake.jobs.catalog import open_table, rejected_entries, register
from portal_lake.jobs.publish import (
    LENIENT,
    STRICT,
    PublishResult,
    PublishOptions,
    publish_files,
)
from portal_lake.jobs.resume import ResumableDownload
from portal_lake.jobs.run_log import RunRecorder, run_log
from portal_lake.jobs.stage import StageResult, pages_to_stage, stage_pages
from portal_lake.operators.catalog import (
    ENTRY_COLUMNS,
    build_entries,
    with_default_namespace,
)
from portal_lake.operators.datasets import list_datasets, filter_loadable
from portal_lake.operators.joins import Lookup
from portal_lake.operators.pages import PAGE_KEY
from portal_lake.operators.runs import refresh_plan
from portal_lake.sources.lake import Lake
from portal_lake.sources.paging import Paging, download_pages, fetch_descriptors
from portal_lake.sources.portal import PortalClient
from portal_lake.sources.tasks import create_single_row_df
from portal_lake.workspace import materialize

# Request 2,000 rows per page. Each page is staged as one file.
INGEST_PAGING = Paging(limit=2_000)

_TOTAL_COLUMNS = ("row_count", "null_cells", "files_rejected", "quarantined_rows")


class IngestError(RuntimeError):
    """Raised when a single-dataset ingest fails to load the dataset."""


def build_dataset_list(
    spark: SparkSession,
    portal: str,
    dataset_ids: Sequence[str],
    catalog_name: str = DEFAULT_CATALOG,
    schema_name: str = DEFAULT_SCHEMA,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build one row per dataset id, all with the same portal, catalog and schema. ``types`` overrides field types."""
    types = types or {}
    if unsupported := set(types.values()).difference(STORED_TYPES):
        raise ValueError(
            f"cannot store {', '.join(sorted(unsupported))}; the stored types are {', '.join(STORED_TYPES)}"
        )
    overrides = F.array(
        *(
            F.struct(F.lit(name), F.lit(spark_type))
            for name, spark_type in types.items()
        )
    )
    return create_single_row_df(
        spark, portal=portal, catalog_name=catalog_name, schema_name=schema_name
    ).select(
        "*",
        F.explode(F.lit(sorted(set(dataset_ids))).cast("array<string>")).alias(
            "dataset_id"
        ),
        overrides.cast("array<struct<field_name: string, spark_type: string>>").alias(
            "type_overrides"
        ),
    )


def ingest_responses(
    lake: Lake,
    datasets: DataFrame,
    responses: DataFrame,
    options: PublishOptions = STRICT,
    apply_overrides: bool = False,
) -> DataFrame:
    """Ingest datasets whose descriptors and page responses have already been downloaded."""
    dataset_lookup = list_datasets(datasets, apply_overrides)
    return load_staged(
        lake,
        dataset_lookup,
        stage_pages(lake, dataset_lookup, pages_to_stage(dataset_lookup, responses)),
        options,
    )


def resume_responses(
    download: ResumableDownload,
    dataset_lookup: Lookup,
    responses: DataFrame,
    options: PublishOptions = STRICT,
) -> DataFrame:
    """Stage the recorded pages missing from an interrupted ``download``, then publish and register the tables.

    The report also counts the files staged by earlier runs (``pages_kept``) and by this run (``pages_added``).
    """
    added_pages = download.stage(dataset_lookup, responses).select(
        *PAGE_KEY, F.lit(True).alias("is_added")
    )
    staged = download.staged(dataset_lookup)
    page_counts = (
        staged.files.join(added_pages, list(PAGE_KEY), "left")
        .groupBy("dataset_id")
        .agg(
            F.count_if(F.col("is_added").isNull()).alias("pages_kept"),
            F.count("is_added").alias("pages_added"),
        )
    )
    report = load_staged(download.lake, dataset_lookup, staged, options)
    return report.join(page_counts, "dataset_id", "left").fillna(
        0, ["pages_kept", "pages_added"]
    )


def ingest_from_portals(
    lake: Lake,
    datasets: DataFrame,
    client: PortalClient,
    paging: Paging = INGEST_PAGING,
    options: PublishOptions = STRICT,
    *,
    apply_overrides: bool = False,
    only_changed: bool = False,
    resume_as: str | None = None,
) -> DataFrame:
    """Ingest each ``portal, dataset_id`` from its portal, and append the run to the lake's run log.

    Each page is staged by the task that fetched it. The report matches that of :func:`load_staged`, except that
    a table whose name is already registered to another location has status ``name_taken``. With ``only_changed``,
    datasets not updated on the portal since their last completed run are skipped and omitted from the report.
    With ``resume_as``, incomplete downloads are checkpointed under that name, and a run with the same name fetches
    only the remaining pages. Duplicate dataset ids are ``refused`` because they would share a staging folder.
    """
    options.check(lake.spark)
    recorder = RunRecorder(lake)

    duplicate_ids = datasets.groupBy("dataset_id").count().where(F.col("count") > 1)
    refused = datasets.join(duplicate_ids, "dataset_id", "semi").select(
        *DATASET_KEY, F.lit("refused").alias("status")
    )
    descriptors = fetch_descriptors(
        datasets.join(duplicate_ids, "dataset_id", "anti"), client, paging.readers
    )
    dataset_lookup = list_datasets(descriptors, apply_overrides)
    if only_changed:
        to_refresh = refresh_plan(dataset_lookup.rows, run_log(lake)).where(
            F.col("action") != "skip"
        )
        dataset_lookup = Lookup.of(
            dataset_lookup.rows.join(to_refresh, "dataset_id", "semi"),
            dataset_lookup.keys,
        )
    recorder.end_step()

    staged = _download(lake, dataset_lookup, client, paging, resume_as)
    recorder.end_step()

    publish_result = publish_files(lake, staged.datasets, staged.files, options)
    recorder.end_step()

    report = _with_name_conflicts(lake, _register(lake, dataset_lookup, publish_result))
    report = materialize(
        report.unionByName(refused.distinct(), allowMissingColumns=True)
    )
    recorder.end_step()

    recorder.log(report)
    return report


def ingest_dataset(
    lake: Lake,
    client: PortalClient,
    portal: str,
    dataset_id: str,
    paging: Paging = INGEST_PAGING,
    options: PublishOptions = LENIENT,
    catalog_name: str = DEFAULT_CATALOG,
    schema_name: str = DEFAULT_SCHEMA,
) -> DataFrame:
    """Ingest one dataset of any size, register it with Spark SQL and return its table."""
    datasets = build_dataset_list(
        lake.spark, portal, [dataset_id], catalog_name, schema_name
    )
    [result] = ingest_from_portals(lake, datasets, client, paging, options).collect()
    if result.status != "loaded":
        raise IngestError(
            f"dataset {dataset_id} of {portal} was not loaded: {result.status}"
        )
    return open_table(lake, schema_name, result.table_name, catalog_name)


def load_staged(
    lake: Lake,
    dataset_lookup: Lookup,
    staged: StageResult,
    options: PublishOptions = STRICT,
) -> DataFrame:
    """Publish and register the staged datasets, and report on every dataset in ``dataset_lookup``.

    ``status`` is ``refused`` for an invalid descriptor, ``incomplete`` for a missing or unreadable page,
    ``failed`` for invalid rows, and otherwise ``loaded``, with the catalog entry and the table's totals.
    ``files_rejected`` and ``quarantined_rows`` count the files and rows excluded from the table.
    """
    return _register(
        lake,
        dataset_lookup,
        publish_files(lake, staged.datasets, staged.files, options),
    )


def _download(
    lake: Lake,
    dataset_lookup: Lookup,
    client: PortalClient,
    paging: Paging,
    resume_as: str | None,
) -> StageResult:
    if resume_as is None:
        loadable = filter_loadable(dataset_lookup).select("portal", "fields")
        return stage_pages(
            lake, dataset_lookup, download_pages(loadable.rows, client, paging)
        )
    download = ResumableDownload(lake, resume_as)
    download.fetch(dataset_lookup, client, paging)
    return download.finish(dataset_lookup)


def _register(
    lake: Lake, dataset_lookup: Lookup, publish_result: PublishResult
) -> DataFrame:
    publish_report = with_default_namespace(publish_result.report)
    is_loaded = F.col("status") == "loaded"
    register(lake, build_entries(publish_report.where(is_loaded)))
    fallback_status = F.when(F.col("verdict") == "ok", "incomplete").otherwise(
        "refused"
    )
    entry_columns = (
        F.when(is_loaded, F.col(name)).alias(name) for name in ENTRY_COLUMNS
    )
    outcomes = publish_report.select(
        "dataset_id", "status", *entry_columns, *_TOTAL_COLUMNS
    )
    return (
        dataset_lookup.rows.select("dataset_id", "portal", "verdict")
        .join(outcomes, "dataset_id", "left")
        .withColumn("status", F.coalesce("status", fallback_status))
        .drop("verdict")
    )


def _with_name_conflicts(lake: Lake, report: DataFrame) -> DataFrame:
    conflicts = (
        rejected_entries(lake)
        .read()
        .select(dataset_of_table(), F.lit("name_taken").alias("clash"))
    )
    return (
        report.join(conflicts, "dataset_id", "left")
        .withColumn("status", F.coalesce("clash", "status"))
        .drop("clash")
    )
