"""Analyses of a published indicator table: yearly values of measures for places.

An *observation* is the latest revision of one measure, place and year. A *series* is the observations
of one measure and place; it has one row per year, so it is small enough for a window. A measure or a
year can hold any share of the table, and is only ever aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from portal_lake.functions.evaluation import let, evaluate_once
from portal_lake.functions.text import parse_point
from portal_lake.operators.joins import Lookup
from portal_lake.operators.ordering import Ordered, exact_median, preceding_count
from portal_lake.workspace import materialize

INDICATOR_SCHEMA = """
    row_id bigint, location_code string, location_name string, report_year bigint, data_source string,
    topic_id string, topic_name string, measure_id string, measure_name string, data_value double,
    value_unit string, value_type string, geolocation string, source_note string, released_at timestamp_ntz,
    is_final boolean"""

SERIES_KEY = ("measure_id", "location_code")
OBSERVATION_KEY = (*SERIES_KEY, "report_year")

# The modified z-score of Iglewicz and Hoaglin: its factor, and the limit that they recommend.
_MAD_FACTOR = 0.6745
_OUTLIER_SCORE_THRESHOLD = 3.5


def observations(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Key, ``row_id``, ``data_value`` and ``extra_columns`` of each observation."""
    # Column by column rather than as a struct, so that numbers alone are aggregated by hash and not by sort.
    revised = (
        F.max_by(name, "row_id").alias(name) for name in ("data_value", *extra_columns)
    )
    complete = rows.dropna(subset=[*OBSERVATION_KEY, "data_value"])
    return complete.groupBy(*OBSERVATION_KEY).agg(
        F.max("row_id").alias("row_id"), *revised
    )


def filter_by_source(rows: DataFrame, source: str) -> DataFrame:
    """The rows whose source note starts with ``source`` in any case, numbered from the latest year."""
    columns = (
        "row_id",
        "report_year",
        "location_code",
        "location_name",
        "measure_id",
        "data_value",
        "value_unit",
    )
    chosen = rows.where(F.upper("source_note").startswith(source.upper())).select(
        *columns, "source_note"
    )
    order = [
        F.desc_nulls_last("report_year"),
        F.asc_nulls_last("location_name"),
        "row_id",
    ]
    numbered = Ordered.of(chosen, [], order).with_running(place=preceding_count()).rows
    return numbered.select((F.col("place") + 1).alias("row_no"), *chosen.columns)


def rollup_measures(rows: DataFrame) -> DataFrame:
    """Counts, mean, range and exact median of each measure per year, and over ``'ALL'`` years."""
    group = ["measure_id", "year_label"]
    labels = F.array(F.col("report_year").cast("string"), F.lit("ALL"))
    labelled = materialize(observations(rows)).withColumn(
        "year_label", F.explode(labels)
    )
    return (
        labelled.groupBy(*group)
        .agg(
            F.count("*").alias("observations"),
            F.count_distinct("location_code").alias("locations"),
            F.avg("data_value").alias("mean_value"),
            F.min("data_value").alias("min_value"),
            F.max("data_value").alias("max_value"),
        )
        .join(exact_median(labelled, group, "data_value", "median_value"), group)
        .select(
            *group,
            "observations",
            "locations",
            "mean_value",
            "min_value",
            "median_value",
            "max_value",
        )
    )


def year_over_year_change(rows: DataFrame) -> DataFrame:
    """Each observation against the calendar year before, and its mean with the two years before."""
    years = Window.partitionBy(*SERIES_KEY).orderBy("report_year")
    return (
        observations(rows)
        .select(*OBSERVATION_KEY, "row_id", "data_value")
        .withColumn(
            "previous_value", F.max("data_value").over(years.rangeBetween(-1, -1))
        )
        .withColumn("change_ratio", F.try_divide("data_value", "previous_value"))
        .withColumn(
            "three_year_mean", F.avg("data_value").over(years.rangeBetween(-2, 0))
        )
    )


def pivot(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """A row per place and year, with its number of measures and a lower-cased column for each given one."""
    values = (
        F.max(F.when(F.col("measure_id") == name, F.col("data_value"))).alias(
            name.lower()
        )
        for name in measures
    )
    return (
        observations(rows)
        .groupBy("location_code", "report_year")
        .agg(F.count("*").alias("measures"), *values)
    )


def rank_locations(rows: DataFrame, top: int = 10) -> DataFrame:
    """The places ranked up to ``top`` for each measure and year. Ties share a place and leave a gap.

    Places are worked out on distinct values, so that a value that many locations share is one row.
    """
    group = ["measure_id", "report_year"]
    observed = materialize(observations(rows, "location_name"))
    highest_first = Window.partitionBy(*group).orderBy(F.desc("data_value"))
    places = (
        observed.groupBy(*group, "data_value")
        .count()
        .withColumn("step", F.row_number().over(highest_first))
        .where(F.col("step") <= top)
        .withColumn("place", F.sum("count").over(highest_first) - F.col("count") + 1)
        .where(F.col("place") <= top)
        .join(observed.groupBy(*group).agg(F.count("*").alias("ranked")), group)
    )
    return (
        Lookup.of(places, [*group, "data_value"])
        .attach(observed)
        .select(
            *group,
            "location_code",
            "location_name",
            "data_value",
            F.col("place").cast("int"),
            "ranked",
        )
    )


def correlate_measures(rows: DataFrame, min_locations: int = 3) -> DataFrame:
    """Pearson's coefficient of each two measures across places, per year; null if either is constant.

    The measures of one place and year are paired inside their row and aggregated before any shuffle.
    """
    a = F.col("a.data_value")
    b = F.col("b.data_value")
    both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    coefficient = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return (
        observations(rows)
        .groupBy("location_code", "report_year")
        .agg(
            F.sort_array(F.collect_list(F.struct("measure_id", "data_value"))).alias(
                "measures"
            )
        )
        .select("report_year", "measures", F.posexplode("measures").alias("index", "a"))
        .withColumn(
            "b", F.explode(F.slice("measures", F.col("index") + 2, F.size("measures")))
        )
        .groupBy(
            "report_year",
            F.col("a.measure_id").alias("measure_a"),
            F.col("b.measure_id").alias("measure_b"),
        )
        .agg(
            F.count("*").alias("locations"),
            F.when(both_vary, coefficient).alias("correlation"),
        )
        .where(F.col("locations") >= min_locations)
    )


def aggregate_by_grid_cell(rows: DataFrame) -> DataFrame:
    """The mean of each measure and year in cells of one degree; observations without a point are left out."""
    cell = (
        F.floor(f"point.{axis}").cast("int").alias(f"cell_{axis}")
        for axis in ("lon", "lat")
    )
    return (
        observations(rows, "geolocation")
        .withColumn("point", evaluate_once(parse_point(F.col("geolocation"))))
        .where(F.col("point").isNotNull())
        .groupBy("measure_id", "report_year", *cell)
        .agg(F.count("*").alias("locations"), F.avg("data_value").alias("mean_value"))
    )


def detect_outliers(rows: DataFrame, min_observations: int = 5) -> DataFrame:
    """The observations far from their series' median, measured in its median absolute deviation."""
    values = F.col("series.data_value")
    deviations = F.transform(
        values, lambda value: F.abs(value - F.col("series_median"))
    )
    score = (
        _MAD_FACTOR
        * (F.col("data_value") - F.col("series_median"))
        / F.col("series_mad")
    )
    return (
        observations(rows)
        .groupBy(*SERIES_KEY)
        .agg(
            F.collect_list(F.struct("row_id", "report_year", "data_value")).alias(
                "series"
            )
        )
        .where(F.size("series") >= min_observations)
        .withColumn("series_median", evaluate_once(_median(values)))
        .withColumn("series_mad", evaluate_once(_median(deviations)))
        .where(F.col("series_mad") > 0)
        .select("*", F.inline("series"))
        .select(
            "row_id",
            *OBSERVATION_KEY,
            "data_value",
            "series_median",
            "series_mad",
            score.alias("score"),
        )
        .where(F.abs("score") > _OUTLIER_SCORE_THRESHOLD)
    )


def _median(values: Column) -> Column:
    def middle(ordered: Column) -> Column:
        upper = F.shiftright(F.size(ordered), 1)
        return (ordered[upper] + ordered[F.size(ordered) - 1 - upper]) / 2

    return let(F.sort_array(values), middle)
