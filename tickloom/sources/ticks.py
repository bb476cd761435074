"""The append-only tick table, partitioned by UTC day and sorted by timestamp within each file."""

from collections.abc import Iterable
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tickloom.functions.clock import timestamp_literal
from tickloom.schema import TICK_COLUMNS, TICK_SCHEMA
from tickloom.sources.partitions import (
    partition_by_period,
    filter_partitions_by_date,
    get_date_bounds,
)
from tickloom.sources.table import BatchId, Table

# The source of an ingested tick; null for ticks that were loaded already parsed.
LINEAGE_FIELDS = (
    StructField("run_id", LongType()),
    StructField("response_id", LongType()),
    StructField("ticker_no", IntegerType()),
)
STORED_TICK_SCHEMA = StructType([*TICK_SCHEMA, *LINEAGE_FIELDS])


class TickTable(Table):
    @classmethod
    def at(cls, spark: SparkSession, location: str) -> Self:
        """Open the tick table, creating it if it does not exist."""
        partition_spec = partition_by_period("day", "timestamp")
        return cls.create_if_absent(spark, location, STORED_TICK_SCHEMA, partition_spec)

    @property
    def last_id(self) -> int:
        """The highest id assigned so far. It persists after archiving, so ids are never reused."""
        return self.version.notes.get("last_id", 0)

    def add(
        self,
        ticks: DataFrame,
        last_id: int,
        batch: BatchId | None = None,
        rebalance: bool = True,
    ) -> None:
        """Append ticks and advance the id high-water mark to ``last_id`` in the same commit."""
        notes = {"last_id": last_id} if last_id > self.last_id else {}
        self.append(ticks, batch, rebalance, **notes)


def with_null_lineage(ticks: DataFrame) -> DataFrame:
    """Add null lineage columns so that already parsed ticks match the tick table schema."""
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in LINEAGE_FIELDS
    )
    return ticks.selectExpr("*", *null_exprs)


def filter_time_range(
    ticks: DataFrame, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Filter ticks to ``[start, end)``, using literal bounds for Parquet predicate pushdown."""
    if start is not None:
        ticks = ticks.filter(f"timestamp >= {timestamp_literal(start)}")
    if end is not None:
        ticks = ticks.filter(f"timestamp < {timestamp_literal(end)}")
    return ticks


def read_ticks(
    spark: SparkSession,
    location: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read ``TICK_COLUMNS`` from a tick table or plain Parquet, optionally within a time range."""
    if not Table.exists(spark, location):
        return filter_time_range(
            spark.read.schema(TICK_SCHEMA).parquet(location), start, end
        )
    table = TickTable.at(spark, location)
    days = table.partitions
    if start is not None or end is not None:
        days = filter_partitions_by_date(days, *get_date_bounds(start, end))
    return filter_time_range(table.read(days).selectExpr(*TICK_COLUMNS), start, end)


def read_tiers(
    active: Table, archive: Table, days: Iterable[str] | None = None
) -> DataFrame:
    """Union active and archived ticks, adding a ``tier`` column.

    A tick that an interrupted archive job copied but did not remove is returned once, as active.
    Only the days present in both tiers are joined to find these duplicates.
    """
    days = {*active.partitions, *archive.partitions} if days is None else set(days)
    common_days = days.intersection(active.partitions, archive.partitions)
    archived = archive.read(days - common_days)
    if common_days:
        archive_only = archive.read(common_days).join(
            active.read(common_days).select("id"), "id", "left_anti"
        )
        archived = archived.unionByName(archive_only)
    return (
        active.read(days)
        .selectExpr("*", "'active' AS tier")
        .unionByName(archived.selectExpr("*", "'archive' AS tier"))
    )
