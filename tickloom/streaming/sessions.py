"""Streaming sessionization of ticks to track each market's feed uptime."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tickloom.functions.clock import MINUTE, elapsed_micros, to_micros, period_number
from tickloom.functions.expressions import PRECEDING_FRAME, named_columns, over
from tickloom.operators.pruning import value_range
from tickloom.sources.partitions import UNPARTITIONED, partition_by_period
from tickloom.sources.table import BatchId, Table
from tickloom.streaming.alerts import WATERMARK_DELAY
from tickloom.streaming.job import StreamJob
from tickloom.workspace import checkpoint_dataframe

SESSION_SCHEMA = (
    "market_identifier string, session_start timestamp, session_end timestamp, "
    "n_ticks bigint, n_stale bigint"
)
_MARKET_KEY = ["market_identifier"]


def track_sessions(
    ticks: DataFrame,
    sessions_path: str,
    gap: timedelta = 15 * MINUTE,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Group a market's ticks at most ``gap`` apart into sessions, and append the closed sessions.

    A session closes when the latest tick of any market is ``gap + watermark_delay`` past its end.
    Closed sessions are never updated, so ticks that arrive afterwards form a separate session.

    Open sessions, including the one with the latest tick, are kept in a small state table under
    ``sessions_path``. It is written last, so a retried batch starts from the same state.
    """

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        state_table = Table(batch_df.sparkSession, state_path)
        if state_table.has_applied(batch):
            return
        sessions = checkpoint_dataframe(
            _merge_sessions(
                _build_partial_sessions(batch_df, gap).unionByName(state_table.read()),
                gap,
            )
        )
        if end_range := value_range(sessions, "unix_micros(session_end)"):
            is_closed = f"unix_micros(session_end) <= {end_range[1] - to_micros(gap + watermark_delay)}"
            Table(batch_df.sparkSession, sessions_path).append(
                sessions.filter(is_closed), batch
            )
            state_table.overwrite(sessions.filter(f"NOT {is_closed}"), batch=batch)

    spark = ticks.sparkSession
    state_path = f"{sessions_path}/unfinished"
    Table.create_if_absent(
        spark,
        sessions_path,
        SESSION_SCHEMA,
        partition_by_period("month", "session_start"),
    )
    Table.create_if_absent(spark, state_path, SESSION_SCHEMA, UNPARTITIONED)
    timestamped_ticks = ticks.filter("timestamp IS NOT NULL")
    return StreamJob(
        timestamped_ticks.select(*_MARKET_KEY, "timestamp", "is_stale"), write_batch
    )


def _build_partial_sessions(ticks: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate ticks by market and tumbling window of length ``gap``.

    Ticks in the same window always share a session, which allows map-side aggregation.
    """
    aggregates = named_columns(
        session_start="min(timestamp)",
        session_end="max(timestamp)",
        n_ticks="count(*)",
        n_stale="count_if(is_stale)",
    )
    grouped = ticks.groupBy(
        *_MARKET_KEY, *named_columns(period=period_number("timestamp", gap))
    )
    return grouped.agg(*aggregates).drop("period")


def _merge_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each market's partial sessions that are at most ``gap`` apart."""
    previous_end = (
        f"max(session_end) {over(_MARKET_KEY, 'session_start', PRECEDING_FRAME)}"
    )
    return (
        partial_sessions.selectExpr(
            "*",
            f"{elapsed_micros(previous_end, 'session_start')} > {to_micros(gap)} AS opens",
        )
        .selectExpr(
            "*", f"count_if(opens) {over(_MARKET_KEY, 'session_start')} AS session"
        )
        .groupBy(*_MARKET_KEY, "session")
        .agg(
            *named_columns(
                session_start="min(session_start)",
                session_end="max(session_end)",
                n_ticks="sum(n_ticks)",
                n_stale="sum(n_stale)",
            )
        )
        .drop("session")
    )
