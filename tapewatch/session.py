"""SparkSession setup with defaults tuned for these jobs. The library also works with any other session."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # The default INT96 timestamps have no statistics, which prevents time filters from skipping row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A streaming micro-batch generates more classes than the default cache of 100 holds, forcing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression slows down building large plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tapewatch", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` and ``spark-submit`` options take precedence over ``DEFAULTS``.

    The Spark UI is disabled unless enabled in ``settings``.
    """
    conf = SparkConf().setAppName(app_name).set("spark.ui.enabled", "false")
    context = SparkContext.getOrCreate(conf.setAll(list((settings or {}).items())))
    active_conf = context.getConf()
    missing_defaults = {
        key: value for key, value in DEFAULTS.items() if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=missing_defaults).getOrCreate()
