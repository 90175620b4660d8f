"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "casewatch",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.log.level": "ERROR",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The JVM does not JIT-compile methods over 8000 bytes, and codegen for wide case rows can exceed that.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording a Python call site for every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. `settings` override the defaults, and both override `spark-submit` options."""
    return SparkSession.builder.config(
        map=DEFAULT_SETTINGS | (settings or {})
    ).getOrCreate()
