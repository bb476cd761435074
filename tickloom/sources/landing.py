"""Landing zone: raw API responses as JSON Lines, partitioned by coin and landing date.

Each line holds one response with its body as a raw string, so a record with a malformed body is
still readable. A corrupt line is read as the body of a response with no status, which routes it
to quarantine. API pollers write here, and all downstream jobs read from here. A stream lists
every directory on each trigger, so move old date partitions elsewhere once they are ingested.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.functions.expressions import folder_name, named_columns, is_in, text
from tickloom.schema import RESPONSE_SCHEMA
from tickloom.session import PARALLELISM_SETTINGS, overriding
from tickloom.sources.files import NO_FILE_AGE_LIMIT_OPTIONS

# Spark's default format would truncate timestamps to milliseconds.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_LANDED_SCHEMA = f"{RESPONSE_SCHEMA}, torn_line string, coin string, landed_on date"
_READ_OPTIONS = {"timeZone": "UTC", "columnNameOfCorruptRecord": "torn_line"}


def land_responses(responses: DataFrame, landing: str) -> None:
    """Append responses to the landing zone."""
    partition_columns = named_columns(
        coin=folder_name("coin_id"), landed_on=f"DATE '{datetime.now(UTC).date()}'"
    )
    rebalanced = responses.select("*", *partition_columns).hint("rebalance", "coin")
    writer = rebalanced.write.options(timeZone="UTC", timestampFormat=_TIME_FORMAT)
    with overriding(responses.sparkSession, PARALLELISM_SETTINGS):
        writer.partitionBy("coin", "landed_on").json(landing, mode="append")


def read_responses(
    spark: SparkSession,
    landing: str,
    coins: Collection[str] | None = None,
    since: date | None = None,
) -> DataFrame:
    """Read responses from the landing zone, pruning partitions by ``coins`` and ``since``."""
    responses = spark.read.schema(_LANDED_SCHEMA).options(**_READ_OPTIONS).json(landing)
    if since is not None:
        responses = responses.filter(
            f"landed_on IS NULL OR landed_on >= DATE '{since}'"
        )
    return _filter_by_coins(responses, coins)


def stream_responses(
    spark: SparkSession,
    landing: str,
    coins: Collection[str] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream responses from the landing zone, processing each new file once."""
    reader = spark.readStream.schema(_LANDED_SCHEMA).options(
        **_READ_OPTIONS, **NO_FILE_AGE_LIMIT_OPTIONS
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _filter_by_coins(reader.json(landing), coins)


def _filter_by_coins(responses: DataFrame, coins: Collection[str] | None) -> DataFrame:
    if coins is not None:
        partition_values = (
            ", ".join(folder_name(text(coin)) for coin in coins) or "NULL"
        )
        coin_filter = f"coin_id IS NULL OR {is_in('coin_id', coins)}"
        responses = responses.filter(
            f"coin IN ({partition_values}) AND ({coin_filter})"
        )
    with_body = responses.withColumn("body", expr("coalesce(body, torn_line)"))
    return with_body.drop("coin", "landed_on", "torn_line")
