"""Spark session settings.

Results do not depend on the session's time zone or ANSI mode, so the library also runs in an
externally created session.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default, AQE coalesces shuffle partitions to at least 1 MB. That leaves cores idle when small
# inputs are expensive to process, such as when parsing JSON or opening many files.
PARALLELISM_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"}

DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128KB",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with library defaults. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("tickloom").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def build_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a local-mode session, preferring driver-side file listing to a costlier Spark job."""
    local_defaults = {
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        "spark.buffer.pageSize": "4m",
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session(f"local[{cores}]", {**local_defaults, **(settings or {})})


@contextmanager
def overriding(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override runtime settings, restoring the original values on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
