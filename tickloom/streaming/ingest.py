"""Streaming ingestion of responses from the landing zone."""

from functools import partial

from pyspark.sql import DataFrame

from tickloom.jobs.ingest import ingest
from tickloom.operators.changes import DEFAULT_RULE, Rule
from tickloom.sources.table import BatchId
from tickloom.sources.ticks import TickTable
from tickloom.streaming.job import StreamJob
from tickloom.streaming.tables import (
    create_changes_table,
    refresh_price_alerts,
    revise_changes,
)


def ingest_stream(
    responses: DataFrame,
    table_path: str,
    quarantine_path: str,
    deduplicate: bool = False,
) -> StreamJob:
    """Append tickers from incoming responses exactly once, and quarantine rejected records."""

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        if not TickTable.at(batch_df.sparkSession, table_path).has_applied(batch):
            ingest(batch_df, table_path, quarantine_path, batch, deduplicate)

    return StreamJob(responses, write_batch)


def ingest_and_alert(
    responses: DataFrame,
    table_path: str,
    quarantine_path: str,
    changes: str,
    alerts_path: str,
    rule: Rule = DEFAULT_RULE,
) -> StreamJob:
    """Build the end-to-end job that ingests ticks, updates ``changes`` and refreshes price alerts.

    Each of the four tables detects a replayed batch independently, so a restart recovers from a
    failure between any two of the writes.
    """

    def write_batch(batch_df: DataFrame, batch: BatchId) -> None:
        update_changes = partial(revise_changes, changes=changes, batch=batch)
        ingest(batch_df, table_path, quarantine_path, batch, then=update_changes)
        refresh_price_alerts(batch_df.sparkSession, changes, alerts_path)

    create_changes_table(responses.sparkSession, changes, rule)
    refresh_price_alerts(responses.sparkSession, changes, alerts_path)
    return StreamJob(responses, write_batch)
