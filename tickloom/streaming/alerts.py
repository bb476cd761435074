"""Streaming alerts that are emitted once and never updated.

A window closes when the latest tick is ``watermark_delay`` past its end. Spark then emits the
result and evicts the window's state; ticks that arrive for it afterwards are dropped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.clock import MINUTE, interval_string, shift_timestamp
from tickloom.operators.alerts import detect_alerts
from tickloom.operators.changes import (
    DEFAULT_RULE,
    Rule,
    comparison_aggregates,
    evaluate_comparisons,
)
from tickloom.operators.cooldown import (
    SENT_SCHEMA,
    COOLDOWN_STATE_SCHEMA,
    apply_cooldown,
    filter_sent_alerts,
    update_cooldown_state,
)
from tickloom.operators.messages import MAIN_TOPIC, encode_messages
from tickloom.schema import SERIES_KEY
from tickloom.sources.partitions import UNPARTITIONED, partition_by_period
from tickloom.sources.table import BatchId, Table
from tickloom.sources.topics import Topics
from tickloom.streaming.job import StreamJob, write_to_noop_sink
from tickloom.workspace import checkpoint_dataframe

WATERMARK_DELAY = 10 * MINUTE

# The watermark starts at the Unix epoch and would drop older rows, so event time is shifted forward
# by about this offset (half of Spark's range). Query progress reports show the shifted times.
_EVENT_TIME_OFFSET = timedelta(microseconds=2**62)


def compare_closed_windows(
    ticks: DataFrame, window: timedelta, watermark_delay: timedelta
) -> DataFrame:
    """Return one comparison per series and closed window.

    A sliding window of twice the duration covers both the previous and the current window, so one
    stateful aggregation replaces two aggregations and a join.
    """
    offset = _EVENT_TIME_OFFSET // window * window
    sliding_window = F.window(
        "clock", interval_string(2 * window), interval_string(window)
    )
    return (
        ticks.selectExpr(
            *SERIES_KEY,
            "last_price",
            "volume",
            f"{shift_timestamp('timestamp', offset)} AS clock",
        )
        .filter("clock IS NOT NULL")
        .withWatermark("clock", interval_string(watermark_delay))
        .withColumn("span", sliding_window)
        .groupBy("span", *SERIES_KEY)
        .agg(
            *comparison_aggregates(f"clock >= {shift_timestamp('span.start', window)}")
        )
        .selectExpr(f"{shift_timestamp('span.end', -offset)} AS as_of", "*")
        .drop("span")
    )


def route_alerts(
    ticks: DataFrame,
    publisher: Topics,
    rule: Rule = DEFAULT_RULE,
    topic: str = MAIN_TOPIC,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Publish each closed window to the main topic, and large changes to the anomaly topics."""

    def write_batch(comparisons: DataFrame, batch: BatchId) -> None:
        if publisher.has_published(comparisons.sparkSession, batch):
            write_to_noop_sink(comparisons)
        else:
            publisher.publish(
                encode_messages(evaluate_comparisons(comparisons, rule), topic), batch
            )

    return StreamJob(
        compare_closed_windows(ticks, rule.window, watermark_delay),
        write_batch,
        stateful=True,
    )


def alert_with_cooldown(
    ticks: DataFrame,
    sent_path: str,
    state_path: str,
    rule: Rule = DEFAULT_RULE,
    cooldown: timedelta = 30 * MINUTE,
    watermark_delay: timedelta = WATERMARK_DELAY,
) -> StreamJob:
    """Append price alerts to ``sent_path``, suppressing a series for ``cooldown`` after each one.

    The table at ``state_path`` has one row per series that has alerted and persists cooldowns
    across restarts. It is written last, so a retried batch sees the same state as its first attempt.
    """

    def write_batch(comparisons: DataFrame, batch: BatchId) -> None:
        state_table = Table(comparisons.sparkSession, state_path)
        alerts = detect_alerts(comparisons, rule, ["price"])
        cooldown_results = checkpoint_dataframe(
            apply_cooldown(alerts, state_table.read(), cooldown)
        )
        if not cooldown_results.isEmpty():
            Table(comparisons.sparkSession, sent_path).append(
                filter_sent_alerts(cooldown_results), batch
            )
            state_table.overwrite(
                update_cooldown_state(cooldown_results, state_table.read()), batch=batch
            )

    Table.create_if_absent(
        ticks.sparkSession, state_path, COOLDOWN_STATE_SCHEMA, UNPARTITIONED
    )
    Table.create_if_absent(
        ticks.sparkSession,
        sent_path,
        SENT_SCHEMA,
        partition_by_period("month", "as_of"),
    )
    return StreamJob(
        compare_closed_windows(ticks, rule.window, watermark_delay),
        write_batch,
        stateful=True,
    )
