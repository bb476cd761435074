"""A copy of the tick table partitioned by period and asset, for queries on a few assets."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.expressions import folder_name, is_in, text
from tickloom.schema import TICK_SCHEMA
from tickloom.sources.partitions import (
    Period,
    partition_by_period,
    filter_partitions_by_date,
    get_date_bounds,
)
from tickloom.sources.table import Table
from tickloom.sources.ticks import filter_time_range


def write_by_asset(ticks: DataFrame, location: str, period: Period) -> Table:
    """Overwrite the table at ``location``. Assets with many ticks are split across write tasks."""
    partitioning = {
        **partition_by_period(period, "timestamp"),
        "asset": folder_name("base"),
    }
    table = Table.create_if_absent(
        ticks.sparkSession, location, TICK_SCHEMA, partitioning
    )
    table.overwrite(ticks)
    return table


def read_assets(
    spark: SparkSession,
    location: str,
    assets: Collection[str],
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Read the ticks for ``assets`` in ``[start, end)``, scanning only matching partitions."""
    table = Table(spark, location)
    first_day, last_day = get_date_bounds(start, end)
    days_into_period = {
        "utc_day": 0,
        "utc_week": first_day.weekday(),
        "utc_month": first_day.day - 1,
    }
    first_day -= timedelta(days=days_into_period[next(iter(table.version.layout))])

    folder_exprs = ", ".join(folder_name(text(asset)) for asset in assets)
    suffixes = tuple(
        f"/asset={name}"
        for name in spark.sql(f"VALUES (array({folder_exprs}))").first()[0]
    )
    partitions = [
        p
        for p in filter_partitions_by_date(table.partitions, first_day, last_day)
        if p.endswith(suffixes)
    ]
    return filter_time_range(table.read(partitions), start, end).filter(
        is_in("base", assets)
    )
