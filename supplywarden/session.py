"""SparkSession factory with this library's default configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from supplywarden.settings import SHUFFLE_PARTITIONS

DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # A single job generates more than the default 100 classes, and later stages reuse many of them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Recording a Python call site for every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "supplywarden", extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with sessions created elsewhere."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(
        map={**DEFAULT_SPARK_CONF, **(extra_conf or {})}
    ).getOrCreate()
    sc = spark.sparkContext
    # In local mode, the default of 200 shuffle partitions wastes time scheduling empty tasks.
    if sc.master.startswith("local") and not spark.conf.get(
        SHUFFLE_PARTITIONS.key, None
    ):
        spark.conf.set(SHUFFLE_PARTITIONS.key, str(sc.defaultParallelism))
    return spark
