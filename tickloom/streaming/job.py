"""A streaming DataFrame paired with its ``foreachBatch`` handler."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tickloom.session import overriding
from tickloom.sources.table import BatchId


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that passes each micro-batch of ``rows`` to ``write``.

    Spark may replay the last batch on restart, so ``write`` receives a ``BatchId`` to detect that.
    ``stateful`` means that ``rows`` uses Spark's state store. ``settings`` apply only to this job.
    """

    rows: DataFrame
    write: Callable[[DataFrame, BatchId], object]
    stateful: bool = False
    settings: Mapping[str, str] = field(default_factory=dict)

    def with_state_partitions(self, num_partitions: int) -> Self:
        """Return a copy that uses ``num_partitions`` state store partitions, if it is stateful.

        The partition count is fixed when the query first starts.
        """
        overrides = (
            {"spark.sql.shuffle.partitions": str(num_partitions)}
            if self.stateful
            else {}
        )
        return replace(self, settings={**self.settings, **overrides})

    def start(
        self, checkpoint: str, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query from ``checkpoint``. Without a trigger interval, stop once caught up."""

        def write_batch(batch_df: DataFrame, batch_number: int) -> None:
            # The query id is stored in the checkpoint, so it resets exactly when batch numbers do.
            query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.write(batch_df, BatchId(query_id or checkpoint, batch_number))

        writer = self.rows.writeStream.foreachBatch(write_batch)
        if trigger_interval is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{trigger_interval.total_seconds()} seconds"
            )
        with overriding(self.rows.sparkSession, self.settings):
            return writer.start(checkpointLocation=checkpoint)

    def catch_up(self, checkpoint: str) -> None:
        """Process everything that arrived since the last run, then stop."""
        self.start(checkpoint).awaitTermination()


def write_to_noop_sink(batch_df: DataFrame) -> None:
    """Compute a replayed batch without writing it, so that a stateful query rebuilds its state."""
    batch_df.write.save(format="noop", mode="append")
