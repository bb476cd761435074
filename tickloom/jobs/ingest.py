"""Ingest API responses into the tick table and quarantine invalid records."""

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import HOUR
from tickloom.functions.expressions import named_columns
from tickloom.operators.joins import BROADCAST_BYTES, broadcast_if_small, null_safe_join
from tickloom.operators.numbering import NumberedRows, assign_sequential_ids
from tickloom.operators.pruning import prune_by_periods
from tickloom.operators.runs import first_usable_responses, validate_runs
from tickloom.operators.snapshots import filter_new_snapshots
from tickloom.operators.tickers import (
    REJECTED,
    VALID,
    check_tickers,
    get_rejected_tickers,
)
from tickloom.sources.partitions import partition_by_period
from tickloom.sources.table import BatchId, Table
from tickloom.sources.ticks import STORED_TICK_SCHEMA, TickTable
from tickloom.workspace import checkpoint_dataframe, staged_briefly

log = logging.getLogger(__name__)

QUARANTINE_SCHEMA = (
    "response_id bigint, ticker_no int, coin_id string, reason string, payload string, "
    "fetched_at timestamp"
)
_RUN_SCHEMA = "run_id bigint, status string, n_tickers bigint, n_invalid bigint"
_RUN_PARTITIONING = {"runs": "run_id div 100000"}


class TickerReconciliationError(RuntimeError):
    """Valid and rejected ticker counts do not sum to the received count. Nothing was written."""


def open_quarantine_table(spark: SparkSession, location: str) -> Table:
    """Open the table of rejected responses and tickers, creating it if it does not exist."""
    partitioning = partition_by_period("month", "fetched_at")
    return Table.create_if_absent(spark, location, QUARANTINE_SCHEMA, partitioning)


def ingest(
    responses: DataFrame,
    table: str,
    quarantine: str,
    batch: BatchId | None = None,
    drop_repeats: bool = False,
    then: Callable[[DataFrame], object] | None = None,
) -> None:
    """Append the valid tickers in ``responses`` with new ids, and quarantine everything else.

    Ids are ordered by response, then ticker position. ``drop_repeats`` deduplicates snapshots
    within and across batches, keeping the first ticker of each. Replaying a ``batch`` is
    idempotent: only missing output is written. The ``then`` callback receives the valid tickers,
    including duplicates, while they are still staged.
    """
    spark = responses.sparkSession
    tick_table = TickTable.at(spark, table)
    with _validate_responses(responses) as validated:
        valid_ticks, last_id = _assign_tick_ids(validated, tick_table.last_id)
        open_quarantine_table(spark, quarantine).append(
            get_rejected_tickers(validated), batch
        )
        new_ticks = valid_ticks
        if drop_repeats:
            existing_ticks = tick_table.read(tick_table.partitions_of(valid_ticks))
            new_ticks = filter_new_snapshots(
                valid_ticks, prune_by_periods(existing_ticks, valid_ticks, HOUR)
            )
        tick_table.add(new_ticks, last_id, batch, rebalance=not drop_repeats)
        if then:
            then(valid_ticks)


def quarantine_invalid(
    responses: DataFrame, quarantine: str, batch: BatchId | None = None
) -> None:
    """Quarantine the records that ``ingest`` would reject, without writing any ticks."""
    with _validate_responses(responses) as validated:
        _reconcile_counts(_count_tickers_per_response(validated))
        open_quarantine_table(responses.sparkSession, quarantine).append(
            get_rejected_tickers(validated), batch
        )


def ingest_runs_atomically(responses: DataFrame, table: str, run_log: str) -> None:
    """Ingest each run as one transaction, and record its status in ``run_log``.

    The whole run is rejected if any coin has no usable response or any ticker is invalid.
    ``responses`` must contain complete runs. Runs logged as committed are skipped before parsing.
    """
    spark = responses.sparkSession
    tick_table = TickTable.at(spark, table)
    run_table = Table.create_if_absent(spark, run_log, _RUN_SCHEMA, _RUN_PARTITIONING)
    if run_table.partitions:
        committed_runs = (
            run_table.read().filter("status = 'committed'").select("run_id")
        )
        responses = responses.join(
            broadcast_if_small(committed_runs), "run_id", "left_anti"
        )
    with _validate_responses(responses) as validated:
        valid_ticks, last_id = _assign_tick_ids(validated, tick_table.last_id)
        selected_responses = checkpoint_dataframe(first_usable_responses(validated))
        run_statuses = validate_runs(selected_responses)

        # A failure between the two writes below leaves runs that are stored but not logged.
        unlogged_ticks = tick_table.read_written_after(
            run_table.version.notes.get("ticks", 0)
        )
        stored_runs = unlogged_ticks.select("run_id").dropna().distinct()
        pending_runs = run_statuses.filter("status = 'committed'").join(
            stored_runs, "run_id", "left_anti"
        )
        accepted_ids = selected_responses.join(
            pending_runs, "run_id", "left_semi"
        ).select("response_id")
        tick_table.add(
            valid_ticks.join(accepted_ids, "response_id", "left_semi"), last_id
        )

    affected_partitions = run_table.partitions_of(run_statuses)
    unchanged_runs = null_safe_join(
        run_table.read(affected_partitions),
        run_statuses.select("run_id"),
        ["run_id"],
        "left_anti",
    )
    run_table.overwrite(unchanged_runs.unionByName(run_statuses), affected_partitions)
    if stored_runs.join(
        run_table.read().filter("status = 'committed'"), "run_id", "left_anti"
    ).isEmpty():
        run_table.note(ticks=tick_table.version.number)


def get_run_statuses(spark: SparkSession, table: str, run_log: str) -> DataFrame:
    """Return each run's logged status and its row count in the tick table."""
    row_counts = (
        Table(spark, table)
        .read()
        .groupBy("run_id")
        .agg(*named_columns(n_written="count(*)"))
    )
    return (
        Table(spark, run_log)
        .read()
        .join(row_counts, "run_id", "left")
        .fillna({"n_written": 0})
    )


def _validate_responses(responses: DataFrame) -> AbstractContextManager[DataFrame]:
    """Parse and validate the response bodies once, without a shuffle, and stage the result.

    The ``arrival`` column distinguishes responses that share an id.
    """
    with_arrival_id = responses.selectExpr(
        "*", "monotonically_increasing_id() AS arrival"
    )
    return staged_briefly(check_tickers(with_arrival_id, "arrival"))


def _count_tickers_per_response(validated: DataFrame) -> DataFrame:
    return validated.groupBy("response_id", "arrival").agg(
        *named_columns(
            n_rows="count(*)",
            received="max(n_tickers)",
            valid=f"count_if({VALID})",
            rejected=f"count_if(ticker_no > 0 AND {REJECTED})",
            unusable=f"count_if(ticker_no = 0 AND {REJECTED})",
        )
    )


def _assign_tick_ids(validated: DataFrame, after: int) -> NumberedRows:
    """Assign new ids to the valid tickers, sorting only one narrow row per response."""
    ticker_counts = _count_tickers_per_response(validated).orderBy(
        "response_id", "arrival"
    )
    ticker_counts, last_id = assign_sequential_ids(ticker_counts, after, width="n_rows")
    _reconcile_counts(ticker_counts)
    first_ids = ticker_counts.selectExpr("arrival", "id AS first_id")
    # Upper bound on the size: each response uses at least one id and 16 bytes in first_ids.
    if 16 * (last_id - after) <= BROADCAST_BYTES:
        first_ids = first_ids.hint("broadcast")
    valid_ticks = validated.filter(VALID).join(first_ids, "arrival")
    ticks_with_ids = valid_ticks.selectExpr("*", "first_id + ticker_no - 1 AS id")
    return NumberedRows(ticks_with_ids.selectExpr(*STORED_TICK_SCHEMA.names), last_id)


def _reconcile_counts(ticker_counts: DataFrame) -> None:
    sum_exprs = (
        f"coalesce(sum({name}), 0)"
        for name in ("received", "valid", "rejected", "unusable")
    )
    received, valid, rejected, unusable = ticker_counts.selectExpr(*sum_exprs).first()
    log.info(
        "%d valid and %d rejected tickers; %d unusable responses",
        valid,
        rejected,
        unusable,
    )
    if valid + rejected != received:
        raise TickerReconciliationError(
            f"{received} tickers received, but {valid} valid and {rejected} rejected"
        )
