"""Live tick feed: a directory to which producers append Parquet files of processed ticks."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.schema import TICK_SCHEMA
from tickloom.sources.files import NO_FILE_AGE_LIMIT_OPTIONS

# SQL expression for a streamed row's arrival time in the feed.
DELIVERED_AT = "_metadata.file_modification_time"


def deliver_ticks(ticks: DataFrame, feed: str) -> None:
    ticks.write.parquet(feed, mode="append")


def stream_ticks(
    spark: SparkSession, feed: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the feed as a stream with the tick schema, processing each new file once."""
    reader = spark.readStream.schema(TICK_SCHEMA).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(feed, recursiveFileLookup=True)
