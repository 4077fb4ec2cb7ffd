"""SparkSession setup with defaults tuned for these jobs. The defaults do not affect results."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    # Capturing the Python call site of each column expression makes plan construction much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Clean up checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The jobs share most of their stages, so generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # The Spark UI is disabled, so skip generating detailed plan descriptions for it.
    "spark.sql.ui.explainMode": "simple",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("wardline").config(
        map={**DEFAULT_SPARK_CONF, **(conf or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
