"""SparkSession builder tuned for the lake's jobs. The library also works with any other session."""

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Rows are cheap to shuffle but expensive to parse, so small shuffles should still use every core.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # One ingest run overflows the default 100-class codegen cache, forcing the next run to recompile everything.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression triples the time to build a query plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session; ``conf`` overrides the defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("portal-lake").config(
        map={**_DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
