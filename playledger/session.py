"""Build a Spark session with the configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Disable the relation cache so that every session sees catalog updates immediately.
    "spark.sql.filesourceTableRelationCacheSize": "0",
    # Recording the Python call site of every Column operation doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs repeat the same stages, so share the codegen cache across jobs and the sessions cloned by streaming queries.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session. The recommended configuration does not affect job results."""
    builder = SparkSession.builder.appName("playledger").config(
        map=RECOMMENDED_CONF | (overrides or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()
