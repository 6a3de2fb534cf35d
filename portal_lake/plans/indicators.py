"""Plans for type casting, storage optimization and analysis of a large indicators dataset."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portal_lake.functions.naming import DEFAULT_SCHEMA, TABLE_FOLDER
from portal_lake.functions.times import utc_literal
from portal_lake.jobs.catalog import register_session_table
from portal_lake.jobs.maintenance import compact, upsert_partitions
from portal_lake.jobs.publish import store_quarantine
from portal_lake.models.imputation import imputation_error, impute
from portal_lake.models.peer_groups import cluster_peer_groups
from portal_lake.models.regression import forecast
from portal_lake.operators import indicators
from portal_lake.operators.casting import CastResult, cast_rows
from portal_lake.plans.common import save_and_reload, open_lake
from portal_lake.sources.inputs import read_input
from portal_lake.sources.table_reader import read_footers
from portal_lake.sources.table_writer import TableLayout, write_table
from portal_lake.sources.tasks import create_single_row_df

_TABLE_PATH = f"{TABLE_FOLDER}/indicators"
_ROW_GROUP_BOUNDS = ((0, 100_000), (1_000, 2_000))
_MEASURES = tuple(f"M{number:02d}" for number in range(1, 13))


def cast_projection(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Cast string columns to their declared types and quarantine rows that fail to cast."""
    cast_result = _cast_indicators(spark, data_dir)
    store_quarantine(open_lake(spark, root), "indicators", cast_result.rejected)
    return cast_result.typed


def table_layout(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the table with large and with small row groups, then check the size limits against the file footers."""
    lake = open_lake(spark, root)
    df = _read_typed_indicators(spark, data_dir)
    layout_dfs = []
    for min_rows, max_rows in _ROW_GROUP_BOUNDS:
        table_path = f"{_TABLE_PATH}-{max_rows}"
        write_table(lake, df, table_path, TableLayout(min_rows, max_rows))
        layout_dfs.append(
            create_single_row_df(
                spark, table_path=table_path, max_rows=max_rows, min_rows=min_rows
            )
        )
        df = lake.read(table_path)
    layout_settings = reduce(DataFrame.union, layout_dfs)
    return (
        read_footers(lake, layout_settings.select("table_path"))
        .join(layout_settings, "table_path")
        .withColumn("rows", F.explode_outer("group_rows"))
        .groupBy("max_rows", "min_rows")
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_if(F.col("rows") > F.col("max_rows")).alias("oversized_groups"),
            F.count("rows").alias("row_groups"),
            F.max("rows").alias("largest_group"),
        )
        .fillna(0)
    )


def table_compaction(
    spark: SparkSession, data_dir: str, root: str | None = None, page_rows: int = 2_000
) -> DataFrame:
    """Write the table as page-sized files, compact them into a few large files, and read it back."""
    lake = open_lake(spark, root)
    write_table(
        lake,
        _read_typed_indicators(spark, data_dir),
        _TABLE_PATH,
        max_rows_per_file=page_rows,
    )
    save_and_reload(
        lake,
        "reports/compaction",
        create_single_row_df(
            spark, table_path=_TABLE_PATH, **compact(lake, _TABLE_PATH)._asdict()
        ),
    )
    return lake.read(_TABLE_PATH)


def partition_refresh(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    released_from: datetime = datetime(2023, 1, 1),
) -> DataFrame:
    """Write older rows partitioned by year, then upsert the new release, rewriting only affected partitions."""
    lake = open_lake(spark, root)
    df = _read_typed_indicators(spark, data_dir)
    table_path = f"{_TABLE_PATH}-by-year"
    is_new = (F.col("released_at") >= utc_literal(released_from)).eqNullSafe(True)
    upsert_partitions(
        lake, table_path, df.where(~is_new), partition="report_year", key="row_id"
    )
    refreshed_df = upsert_partitions(
        lake, table_path, df.where(is_new), partition="report_year", key="row_id"
    )
    return refreshed_df.groupBy(
        F.coalesce(F.col("report_year").cast("string"), F.lit("none")).alias(
            "year_label"
        )
    ).agg(
        F.count_if(~is_new).alias("rows_before"),
        F.count("*").alias("row_count"),
        F.bool_or(is_new).alias("rewritten"),
    )


def published_view(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    source: str = "Table 12",
) -> DataFrame:
    """Publish the table and query it by name like a portal view: filter by source, select columns and sort."""
    lake = open_lake(spark, root)
    write_table(lake, _read_typed_indicators(spark, data_dir), _TABLE_PATH)
    return indicators.filter_by_source(
        register_session_table(
            lake, DEFAULT_SCHEMA, "indicators", _TABLE_PATH, "Indicators"
        ),
        source,
    )


def indicator_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each measure by year and across all years."""
    return indicators.rollup_measures(_read_typed_indicators(spark, data_dir))


def indicator_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision per location, measure and year, with year-over-year change and three-year mean."""
    return indicators.year_over_year_change(_read_typed_indicators(spark, data_dir))


def indicator_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one row per location and year, with one column per measure."""
    return indicators.pivot(_read_typed_indicators(spark, data_dir), _MEASURES)


def indicator_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten locations by value for each measure and year."""
    return indicators.rank_locations(_read_typed_indicators(spark, data_dir))


def indicator_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between measures across locations for each year."""
    return indicators.correlate_measures(_read_typed_indicators(spark, data_dir))


def indicator_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each measure by spatial grid cell, using point coordinates ingested as strings."""
    return indicators.aggregate_by_grid_cell(_read_typed_indicators(spark, data_dir))


def indicator_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers within each series, such as values with a misplaced decimal point."""
    return indicators.detect_outliers(_read_typed_indicators(spark, data_dir))


def indicator_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's value for each series from its linear trend."""
    return forecast(_read_typed_indicators(spark, data_dir))


def indicator_imputation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Impute missing values and write a holdout error report to the lake."""
    lake = open_lake(spark, root)
    imputed_df = save_and_reload(
        lake,
        "models/imputed_indicators",
        impute(_read_typed_indicators(spark, data_dir)),
    )
    save_and_reload(lake, "reports/imputation_error", imputation_error(imputed_df))
    return imputed_df.drop("baseline")


def location_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster locations with similar indicators into five peer groups."""
    return cluster_peer_groups(_read_typed_indicators(spark, data_dir))


def _cast_indicators(spark: SparkSession, data_dir: str) -> CastResult:
    return cast_rows(
        read_input(spark, data_dir, "indicator_rows"), indicators.INDICATOR_SCHEMA
    )


def _read_typed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cast_indicators(spark, data_dir).typed
