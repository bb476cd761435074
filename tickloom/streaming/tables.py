"""Tables maintained incrementally from the tick stream, including arbitrarily late ticks.

With unbounded lateness, no watermark could evict state from Spark's state store. These jobs are
therefore stateless and reduce each batch to mergeable partial aggregates. Daily bars and quotes are
merged on write. Window comparisons are appended and merged on read, because a day of comparisons is
hundreds of times larger than a batch.
"""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import to_micros
from tickloom.jobs.merge import append_unseen_snapshots, merge_into
from tickloom.jobs.views import VIEW_LAYOUT
from tickloom.operators.alerts import detect_alerts, with_alert_text
from tickloom.operators.bars import merge_daily_bars, partial_daily_bars
from tickloom.operators.changes import (
    DEFAULT_RULE,
    Rule,
    evaluate_comparisons,
    merge_comparisons,
    partial_comparisons,
)
from tickloom.operators.pruning import prune_by_periods
from tickloom.operators.snapshots import deduplicate_by_key
from tickloom.schema import SERIES_KEY, TICK_SCHEMA
from tickloom.sources.feed import DELIVERED_AT
from tickloom.sources.partitions import UNPARTITIONED, partition_by_period
from tickloom.sources.table import BatchId, Table
from tickloom.streaming.job import StreamJob
from tickloom.workspace import checkpoint_dataframe

QUOTE_COLUMNS = ("id", "timestamp", "last_price", "volume", "is_stale")

_ALERT_KEY = ("as_of", *SERIES_KEY)
_REVISION_SCHEMA = (
    "as_of timestamp, base string, target string, market_name string, percent_change double, "
    "alert_text string, revision bigint"
)


def deduplicate_tick_stream(ticks: DataFrame, table_path: str) -> StreamJob:
    """Append each snapshot's first tick to a tick table, dropping duplicates and null timestamps."""
    return StreamJob(
        ticks.filter("timestamp IS NOT NULL"),
        lambda batch_df, batch: append_unseen_snapshots(batch_df, table_path, batch),
    )


def maintain_daily_view(ticks: DataFrame, view_path: str) -> StreamJob:
    """Incrementally update daily bars, including the current day. Read them with ``read_view``."""

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        table = Table(batch_df.sparkSession, view_path)
        merge_into(table, partial_daily_bars(batch_df), merge_daily_bars, batch)

    Table.create_if_absent(
        ticks.sparkSession, view_path, partial_daily_bars(ticks).schema, VIEW_LAYOUT
    )
    return StreamJob(
        ticks.selectExpr(*SERIES_KEY, "id", "timestamp", "last_price", "volume"),
        write_batch,
    )


def maintain_changes(
    ticks: DataFrame, changes: str, rule: Rule = DEFAULT_RULE
) -> StreamJob:
    """Incrementally update each window's monitoring result. Read it with ``read_changes``."""
    create_changes_table(ticks.sparkSession, changes, rule)
    return StreamJob(
        ticks.selectExpr(*SERIES_KEY, "timestamp", "last_price", "volume"),
        lambda batch_df, batch: revise_changes(batch_df, changes, batch),
    )


def create_changes_table(
    spark: SparkSession, changes: str, rule: Rule = DEFAULT_RULE
) -> None:
    """Create the table of exact partial sums if needed, storing ``rule`` in its metadata."""
    partials = partial_comparisons(spark.createDataFrame([], TICK_SCHEMA), rule.window)
    schema = merge_comparisons(partials).schema
    table = Table.create_if_absent(
        spark, changes, schema, partition_by_period("day", "as_of")
    )
    if "window" not in table.version.notes:
        table.note(window=to_micros(rule.window), threshold=str(rule.threshold))
    if (stored_rule := _get_stored_rule(table)) != Rule(
        rule.window, Decimal(str(rule.threshold))
    ):
        raise ValueError(f"{changes} was made for {stored_rule}")


def revise_changes(
    ticks: DataFrame, changes: str, batch: BatchId | None = None
) -> None:
    """Append partial aggregates for the two comparisons that each new tick belongs to."""
    table = Table(ticks.sparkSession, changes)
    table.append(
        merge_comparisons(partial_comparisons(ticks, _get_stored_rule(table).window)),
        batch,
    )


def read_changes(spark: SparkSession, changes: str) -> DataFrame:
    """Read the monitoring results, excluding comparisons whose current window has no ticks yet."""
    table = Table(spark, changes)
    return evaluate_comparisons(
        merge_comparisons(table.read()), _get_stored_rule(table)
    )


def refresh_price_alerts(spark: SparkSession, changes: str, alerts_path: str) -> None:
    """Append a revision for each alert that new ticks triggered, updated or retracted."""
    changes_table = Table(spark, changes)
    alerts_table = Table.create_if_absent(
        spark, alerts_path, _REVISION_SCHEMA, changes_table.version.layout
    )
    processed_version = alerts_table.version.notes.get("changes", 0)
    current_version = changes_table.version.number
    if not (changed_days := changes_table.changed_since(processed_version)):
        return
    rule = _get_stored_rule(changes_table)
    new_partials = changes_table.read_written_after(processed_version)
    affected_windows = checkpoint_dataframe(new_partials.select("as_of").distinct())
    partials, previous_revisions = (
        prune_by_periods(
            table.read(changed_days), affected_windows, rule.window, "as_of"
        )
        for table in (changes_table, alerts_table)
    )
    recomputed_alerts = detect_alerts(
        merge_comparisons(partials), rule, ["price"]
    ).select(*_ALERT_KEY, "percent_change")
    active_alerts = standing_alerts(previous_revisions).selectExpr(
        *_ALERT_KEY, "percent_change AS was"
    )
    changed_alerts = (
        recomputed_alerts.join(active_alerts, [*_ALERT_KEY], "full")
        .filter("NOT percent_change <=> was")
        .drop("was")
    )
    revisions = with_alert_text(changed_alerts, "'price'").selectExpr(
        "*", f"{current_version}L AS revision"
    )
    alerts_table.append(revisions, changes=current_version)


def standing_alerts(revisions: DataFrame) -> DataFrame:
    """Return each alert's latest revision, unless it is a retraction (null ``percent_change``)."""
    return deduplicate_by_key(revisions, _ALERT_KEY, "max_by", "revision").filter(
        "percent_change IS NOT NULL"
    )


def read_price_alerts(spark: SparkSession, alerts_path: str) -> DataFrame:
    """Read the active price alerts, including their alert text."""
    return standing_alerts(Table(spark, alerts_path).read()).drop("revision")


def _get_stored_rule(changes: Table) -> Rule:
    notes = changes.version.notes
    return Rule(timedelta(microseconds=notes["window"]), Decimal(notes["threshold"]))


def upsert_latest_quotes(
    ticks: DataFrame, quotes_path: str, arrival_expr: str = DELIVERED_AT
) -> StreamJob:
    """Upsert the latest priced tick per series. Late or redelivered ticks never roll a quote back.

    Ticks are ranked by latest timestamp, then highest id. Remaining ties go to the earlier batch
    or, within a batch, to the earlier ``arrival_expr`` time.
    """

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        table = Table(batch_df.sparkSession, quotes_path)
        combined_df = batch_df.unionByName(table.read(), allowMissingColumns=True)
        order_by = "struct(timestamp, id, arrived_at IS NULL, -unix_micros(arrived_at))"
        table.overwrite(
            deduplicate_by_key(combined_df, SERIES_KEY, "max_by", order_by).drop(
                "arrived_at"
            ),
            batch=batch,
        )

    priced_ticks = ticks.filter("timestamp IS NOT NULL AND last_price IS NOT NULL")
    columns = (*SERIES_KEY, *QUOTE_COLUMNS)
    Table.create_if_absent(
        ticks.sparkSession, quotes_path, ticks.select(*columns).schema, UNPARTITIONED
    )
    return StreamJob(
        priced_ticks.selectExpr(*columns, f"{arrival_expr} AS arrived_at"), write_batch
    )
