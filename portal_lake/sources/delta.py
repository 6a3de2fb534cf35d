"""Delta tables, written and read through the Delta Lake connector of the session."""

from pyspark.sql import DataFrame, SparkSession

from portal_lake.operators.casting import quote_identifier
from portal_lake.sources.lake import Lake

_EXTENSION = "io.delta.sql.DeltaSparkSessionExtension"
_LOG_FOLDER = "_delta_log"


def require_connector(spark: SparkSession) -> None:
    if _EXTENSION not in (spark.conf.get("spark.sql.extensions", None) or ""):
        raise ValueError(
            f"the delta format needs the Delta Lake connector, with {_EXTENSION} in spark.sql.extensions"
        )


def is_delta_table(lake: Lake, table_path: str) -> bool:
    return lake.folder.exists(f"{table_path}/{_LOG_FOLDER}")


def overwrite_delta_table(
    lake: Lake, rows: DataFrame, table_path: str, title: str | None
) -> None:
    """Overwrite a table's data and schema with ``rows``, and set its comment to ``title`` if given."""
    location = lake.folder.uri(table_path)
    rows.write.format("delta").mode("overwrite").option("overwriteSchema", True).save(
        location
    )
    if title is not None:
        lake.spark.sql(
            f"ALTER TABLE delta.{quote_identifier(location)} SET TBLPROPERTIES (comment = :title)",
            {"title": title},
        )
