"""Spark session configuration required by the library."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

CASE_SENSITIVE_SETTING = "spark.sql.caseSensitive"
SETTINGS = {
    # Split skewed join keys across tasks, even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clinical text compresses about tenfold, so even a small file split justifies a task.
    "spark.sql.files.openCostInBytes": "256k",
    # The JVM does not JIT-compile methods above this size, which flattening would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Keep streaming state on disk so it does not have to fit in executor memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
XML_SETTINGS = {
    # Shredding silver's deeply nested VARIANTs slows down both writes and full-document reads.
    "spark.sql.variant.inferShreddingSchema": "false",
    # A Python worker holds several copies of each Arrow batch, which can reach 64 MB by default.
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**20),
}
# Files keep their senders' modification times, so streams must not skip new files based on age.
NO_FILE_AGE_LIMIT = {"maxFileAge": "36500d"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SETTINGS`` to a running session without overriding explicitly set values."""
    # Cap listing parallelism; given many explicit paths, Spark would launch one task per file.
    parallelism = str(max(spark.sparkContext.defaultParallelism, 8))
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
    }
    return _apply_defaults(spark, SETTINGS | listing_settings)


def _apply_defaults(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def configure_for_xml(spark: SparkSession) -> SparkSession:
    """Configure a session for XML parsing, which requires case sensitivity."""
    if spark.conf.get(CASE_SENSITIVE_SETTING, "true").lower() != "true":
        raise ValueError(
            f"with {CASE_SENSITIVE_SETTING}=false Spark's parser would read <Title> as <title>"
        )
    spark.conf.set(CASE_SENSITIVE_SETTING, "true")
    return _apply_defaults(configure(spark), XML_SETTINGS)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session; master and resources come from ``spark-submit`` or ``settings``."""
    defaults = {
        CASE_SENSITIVE_SETTING: "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        # Recording the Python call site of every column doubles the time to build a wide plan.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName("chartlake")
    return configure(builder.config(map={**defaults, **(settings or {})}).getOrCreate())
