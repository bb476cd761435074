"""Merging, partitioning and archiving the tick table. Results are read back from storage."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import trunc_date, utc_date
from tickloom.functions.expressions import named_columns
from tickloom.jobs import layouts, merge, upkeep
from tickloom.operators.profiles import reconciliation_summary
from tickloom.plans.bars import ADDED_TICKS_SQL
from tickloom.schema import SERIES_KEY, SNAPSHOT_KEY
from tickloom.sources.dataset import load
from tickloom.sources.table import Table
from tickloom.sources.ticks import TickTable, read_tiers
from tickloom.workspace import make_output_path

SERIES_TICK_COLUMNS = ("id", *SERIES_KEY, "timestamp", "last_price", "volume")
SNAPSHOT_TICK_COLUMNS = ("id", *SNAPSHOT_KEY, "market_name", "last_price", "volume")

_INVENTORY_AGGREGATES = """
    count(*) AS n_ticks, min(id) AS min_id, max(id) AS max_id, sum(volume) AS total_volume
"""


def dedup_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by snapshot key, returning the first stored tick and the occurrence count."""
    deduplicated = upkeep.write_deduplicated(
        load(spark, data_dir, "ticks"), make_output_path(spark, "snapshots")
    )
    return deduplicated.read().selectExpr(
        *SNAPSHOT_TICK_COLUMNS, "copies", "conflicting"
    )


DEDUPLICATED_TICKS_SQL = """
SELECT id, base, target, market_identifier, timestamp, market_name, last_price, volume,
       count(*) OVER snapshot AS copies,
       count(DISTINCT (last_price, volume)) OVER snapshot > 1 AS conflicting
FROM ticks WINDOW snapshot AS (PARTITION BY base, target, market_identifier, timestamp)
QUALIFY id = min(id) OVER snapshot
"""


def append_new_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tick table after merging ``new_ticks`` twice; ``is_new`` flags inserted rows."""
    location = make_output_path(spark, "ticks")
    before = merge.append_ticks(load(spark, data_dir, "ticks"), location)
    new_ticks = load(spark, data_dir, "new_ticks")
    merge.append_unseen_ticks(new_ticks, location)
    after = merge.append_unseen_ticks(new_ticks, location)
    inserted = after.read_written_after(before.version.number)
    return (
        before.read()
        .selectExpr(*SERIES_TICK_COLUMNS, "false AS is_new")
        .unionByName(inserted.selectExpr(*SERIES_TICK_COLUMNS, "true AS is_new"))
    )


APPENDED_TICKS_SQL = f"""
SELECT id, base, target, market_name, timestamp, last_price, volume, is_new
FROM (SELECT *, false AS is_new FROM ticks UNION ALL SELECT *, true FROM ({ADDED_TICKS_SQL}))
"""


def upsert_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert ``new_ticks`` and return the latest fetch of each snapshot with its merge outcome."""
    location = make_output_path(spark, "snapshots")
    # Hourly partitioning has no benefit for two bulk loads.
    merge.upsert_snapshots(load(spark, data_dir, "ticks"), location, hourly=False)
    load_id = merge.upsert_snapshots(
        load(spark, data_dir, "new_ticks"), location, hourly=False
    )
    outcome = f"""CASE {load_id}
        WHEN first_load THEN 'inserted' WHEN last_load THEN 'updated' ELSE 'kept' END AS outcome"""
    snapshots = Table(spark, location).read()
    return snapshots.selectExpr(
        *SNAPSHOT_KEY, "id", "last_price", "volume", "last_fetch_at", outcome
    )


LATEST_FETCHES_SQL = """
SELECT base, target, market_identifier, timestamp, id, last_price, volume, last_fetch_at,
       CASE WHEN bool_and(is_new) OVER snapshot THEN 'inserted'
            WHEN is_new THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT *, false AS is_new FROM ticks UNION ALL SELECT *, true FROM new_ticks)
WINDOW snapshot AS (PARTITION BY base, target, market_identifier, timestamp)
QUALIFY row_number() OVER (snapshot ORDER BY last_fetch_at DESC NULLS LAST, id DESC, is_new) = 1
"""


def partition_by_month_and_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ticks partitioned by month and asset, and return a summary of each partition."""
    ticks = load(spark, data_dir, "ticks")
    table = layouts.write_by_asset(ticks, make_output_path(spark, "by-month"), "month")
    return reconciliation_summary(
        table.read(), *named_columns(month=trunc_date("timestamp", "month")), "base"
    )


MONTH_AND_ASSET_INVENTORY_SQL = f"""
SELECT date_trunc('month', timestamp)::DATE AS month, base, {_INVENTORY_AGGREGATES} FROM ticks GROUP BY ALL
"""


def weekly_store_range_read(
    spark: SparkSession,
    data_dir: str,
    assets: tuple[str, ...] = ("VNTX", "ELQR"),
    start: datetime = datetime(2025, 2, 5, 12, tzinfo=UTC),
    end: datetime = datetime(2025, 2, 19, 12, tzinfo=UTC),
) -> DataFrame:
    """Write ticks partitioned by week and asset, then read back ``assets`` in ``[start, end)``."""
    location = make_output_path(spark, "by-week")
    layouts.write_by_asset(load(spark, data_dir, "ticks"), location, "week")
    ticks = layouts.read_assets(spark, location, assets, start, end)
    return ticks.selectExpr(
        *SERIES_TICK_COLUMNS, f"{trunc_date('timestamp', 'week')} AS week_start"
    )


ASSET_RANGE_SQL = """
SELECT id, base, target, market_name, timestamp, last_price, volume,
       date_trunc('week', timestamp)::DATE AS week_start
FROM ticks WHERE base IN ('VNTX', 'ELQR')
    AND timestamp >= '2025-02-05 12:00:00+00' AND timestamp < '2025-02-19 12:00:00+00'
"""


def archive_old_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize both storage tiers by day after an interrupted archive run and a full rerun."""
    output_dir = make_output_path(spark, "tiers")
    active_path = f"{output_dir}/active"
    archive_path = f"{output_dir}/archive"
    active = merge.append_ticks(load(spark, data_dir, "ticks"), active_path)
    upkeep.copy_days(active, TickTable.at(spark, archive_path), upkeep.old_days(active))
    upkeep.archive_old_days(spark, active_path, archive_path)
    ticks = read_tiers(Table(spark, active_path), Table(spark, archive_path))
    return reconciliation_summary(
        ticks, "tier", *named_columns(day=utc_date("timestamp"))
    )


TIER_INVENTORY_SQL = f"""
SELECT if(timestamp::DATE < (SELECT max(timestamp)::DATE - 30 FROM ticks), 'archive', 'active')
           AS tier,
       timestamp::DATE AS day, {_INVENTORY_AGGREGATES}
FROM ticks GROUP BY ALL
"""
