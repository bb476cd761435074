"""The monitoring job: publish each series' change, and copy large moves to anomaly topics."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import (
    DAY,
    HOUR,
    epoch_micros,
    from_epoch_micros,
    timestamp_literal,
    to_micros,
    period_end,
)
from tickloom.functions.expressions import named_columns
from tickloom.operators.changes import (
    DEFAULT_RULE,
    Rule,
    changes_at,
    changes_at_marks,
    compare_at_instants,
    evaluate_comparisons,
)
from tickloom.operators.messages import (
    MAIN_TOPIC,
    format_alert_lines,
    anomaly_topics,
    encode_messages,
)
from tickloom.operators.pruning import prune_by_periods, value_range
from tickloom.sources.partitions import partition_by_period, filter_partitions_by_date
from tickloom.sources.table import Table
from tickloom.sources.ticks import TickTable, read_ticks
from tickloom.sources.topics import Topics
from tickloom.workspace import checkpoint_dataframe


def monitor(
    spark: SparkSession,
    table: str,
    publisher: Topics,
    as_of: datetime | None = None,
    rule: Rule = DEFAULT_RULE,
    topic: str = MAIN_TOPIC,
) -> DataFrame:
    """Publish the monitoring result at ``as_of`` (default: now) and return its alert lines.

    Only the two windows before ``as_of`` are read. A timestamp already in the topic is never
    republished, regardless of what was published since. Alert lines are stored with the messages.
    """
    as_of = as_of or datetime.now(UTC)
    as_of_filter = f"as_of = {timestamp_literal(as_of)}"
    since = _micros_to_date(epoch_micros(as_of))
    high_watermark = publisher.notes(spark).get(f"newest:{topic}", -(2**63))
    is_newest = epoch_micros(as_of) > high_watermark
    if (
        is_newest
        or publisher.read(spark, [topic], since).filter(as_of_filter).isEmpty()
    ):
        ticks = read_ticks(spark, table, as_of - 2 * rule.window, as_of)
        messages = encode_messages(changes_at(ticks, as_of, rule), topic)
        publisher.publish(
            messages, **{f"newest:{topic}": max(high_watermark, epoch_micros(as_of))}
        )
    alerts = publisher.read(spark, anomaly_topics(topic).values(), since)
    return format_alert_lines(alerts.filter(as_of_filter), topic)


def monitor_new_marks(
    spark: SparkSession,
    table: str,
    publisher: Topics,
    until: datetime | None = None,
    rule: Rule = DEFAULT_RULE,
    topic: str = MAIN_TOPIC,
) -> DataFrame:
    """Publish results for marks missing from the topic, and return the new alert lines.

    A mark is the end of an epoch-aligned window. Marks after ``until`` or in the future are
    deferred. The rest are derived from ticks written since the last run or deferred by it, so
    skipped or failed runs leave no gaps, and a future-dated tick cannot cause later arrivals to be
    skipped.
    """
    tick_table = TickTable(spark, table)
    metadata = publisher.notes(spark)
    window_micros = to_micros(rule.window)
    cutoff = (
        min(map(epoch_micros, filter(None, (until, datetime.now(UTC)))))
        // window_micros
        * window_micros
    )
    tick_times = tick_table.read_written_after(
        metadata.get(f"ticks:{topic}", 0)
    ).select("timestamp")
    if (processed_until := metadata.get(f"marks:{topic}")) is not None:
        tick_times = tick_times.union(
            read_ticks(spark, table, from_epoch_micros(processed_until)).select(
                "timestamp"
            )
        )
    eligible_times = tick_times.filter(f"timestamp < timestamp_micros({cutoff})")
    pending_marks = checkpoint_dataframe(
        eligible_times.selectExpr(
            f"{period_end('timestamp', rule.window)} AS as_of"
        ).distinct()
    )
    if not (mark_range := value_range(pending_marks, "unix_micros(as_of)")):
        return format_alert_lines(publisher.read(spark, []))

    (first_mark, last_mark), high_watermark = mark_range, metadata.get(
        f"newest:{topic}", -(2**63)
    )
    if first_mark <= high_watermark:
        published = prune_by_periods(
            publisher.read(spark, [topic], _micros_to_date(first_mark)),
            pending_marks,
            HOUR,
            "as_of",
        )
        pending_marks = checkpoint_dataframe(
            pending_marks.join(
                published.select("as_of").distinct(), "as_of", "left_anti"
            )
        )
    ticks = (
        tick_table.read()
        if processed_until is None
        else _read_lookback_ticks(pending_marks, tick_table, rule.window)
    )
    changes = changes_at_marks(ticks, rule).join(pending_marks, "as_of", "left_semi")
    progress = {
        f"ticks:{topic}": tick_table.version.number,
        f"marks:{topic}": min(max(last_mark, high_watermark), cutoff),
        f"newest:{topic}": max(last_mark, high_watermark),
    }
    return format_alert_lines(
        publisher.publish(encode_messages(changes, topic), **progress), topic
    )


def monitor_scheduled(
    attempts: DataFrame,
    table: str,
    publisher: Topics,
    rule: Rule = DEFAULT_RULE,
    topic: str = MAIN_TOPIC,
) -> DataFrame:
    """Publish results for scheduled runs missing from the topic, and return the new alert lines.

    ``attempts`` are grouped into runs by ``scheduled_at``, and each run is evaluated at its latest
    ``started_at``. Messages identify their run, so runs can arrive out of order or be replayed.
    """
    spark = attempts.sparkSession
    started_attempts = attempts.filter("started_at IS NOT NULL")
    min_micros, max_micros = started_attempts.selectExpr(
        "unix_micros(min(least(scheduled_at, started_at)))",
        "unix_micros(max(started_at))",
    ).first()
    if min_micros is None:
        return format_alert_lines(publisher.read(spark, []))

    runs = started_attempts.groupBy("scheduled_at").agg(
        *named_columns(as_of="max(started_at)")
    )
    published = prune_by_periods(
        publisher.read(spark, [topic], _micros_to_date(min_micros)),
        runs,
        HOUR,
        "scheduled_at",
    )
    pending_runs = checkpoint_dataframe(
        runs.join(
            published.select("scheduled_at").distinct(), "scheduled_at", "left_anti"
        )
    )
    if pending_runs.isEmpty():
        return format_alert_lines(publisher.read(spark, []))

    start = from_epoch_micros(min_micros) - 2 * rule.window
    end = from_epoch_micros(max_micros)
    comparisons = compare_at_instants(
        read_ticks(spark, table, start, end), pending_runs, rule.window
    )
    messages = encode_messages(
        evaluate_comparisons(comparisons, rule).join(pending_runs, "as_of"), topic
    )
    high_watermark = max(
        max_micros, publisher.notes(spark).get(f"newest:{topic}", max_micros)
    )
    return format_alert_lines(
        publisher.publish(messages, **{f"newest:{topic}": high_watermark}), topic
    )


def _micros_to_date(micros: int) -> date:
    return from_epoch_micros(max(micros, epoch_micros(datetime.min))).date()


def _read_lookback_ticks(
    marks: DataFrame, tick_table: Table, window: timedelta
) -> DataFrame:
    """Read the ticks in the two windows before each mark, scanning only the days they cover.

    The result may also include ticks outside those windows.
    """
    lookback_micros = to_micros(2 * window)
    step_micros = to_micros(min(window, DAY))
    offsets = f"array_append(sequence({lookback_micros}L, 1L, -{step_micros}L), 1L)"
    timestamps = (
        f"transform({offsets}, back -> timestamp_micros(unix_micros(as_of) - back))"
    )
    lookback_times = marks.selectExpr(f"explode({timestamps}) AS timestamp")
    return prune_by_periods(
        tick_table.read(tick_table.partitions_of(lookback_times)),
        lookback_times,
        window,
    )


def backfill(
    spark: SparkSession,
    table: str,
    history_location: str,
    rule: Rule = DEFAULT_RULE,
    date_range: tuple[date, date] | None = None,
) -> Table:
    """Overwrite the history table with the monitoring result for every mark.

    If ``date_range`` (inclusive UTC dates) is given, only the marks in that range are recomputed.
    """
    if date_range is None:
        changes = changes_at_marks(read_ticks(spark, table), rule)
    else:
        start, end = (
            datetime.combine(day, time(), UTC)
            for day in (date_range[0], date_range[1] + DAY)
        )
        changes = changes_at_marks(
            read_ticks(spark, table, start - 2 * rule.window, end), rule
        )
        changes = changes.filter(
            f"as_of >= {timestamp_literal(start)} AND as_of < {timestamp_literal(end)}"
        )
    history_table = Table.create_if_absent(
        spark, history_location, changes.schema, partition_by_period("day", "as_of")
    )
    history_table.overwrite(
        changes,
        date_range and filter_partitions_by_date(history_table.partitions, *date_range),
    )
    return history_table
