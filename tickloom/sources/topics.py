"""Sinks for keyed messages: a table partitioned by topic, and a Kafka-compatible broker.

A message is a row of ``topic``, ``key`` and ``value`` (both UTF-8 bytes) and ``as_of``, its event
time. The table also stores ``alert_text`` for alerts and ``scheduled_at`` for scheduled runs.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.partitions import partition_by_period, parse_partition_date
from tickloom.sources.table import BatchId, Table

MESSAGE_SCHEMA = (
    "topic string, key binary, value binary, as_of timestamp, scheduled_at timestamp, "
    "alert_text string"
)


class Broker(Protocol):
    def send(self, messages: DataFrame) -> None:
        """Deliver all messages before returning."""


@dataclass(frozen=True)
class Topics:
    """Publishes messages to a table partitioned by topic and, optionally, to a broker.

    A batch is committed atomically across all its topics. The commit happens only after the broker
    has accepted the batch, so delivery to the broker is at-least-once.
    """

    location: str
    broker: Broker | None = None

    def publish(
        self, messages: DataFrame, batch: BatchId | None = None, **notes: int
    ) -> DataFrame:
        """Publish messages, commit them with ``batch`` and ``notes``, and return the stored rows."""
        table = self._table(messages.sparkSession)
        staged = table.stage(messages)
        staged_df = table.read_staged(staged)
        if self.broker and staged.partitions:
            self.broker.send(staged_df)
        table.commit(staged, batch=batch, **notes)
        return staged_df

    def has_published(self, spark: SparkSession, batch: BatchId) -> bool:
        return self._table(spark).has_applied(batch)

    def notes(self, spark: SparkSession) -> dict[str, int]:
        return self._table(spark).version.notes

    def read(
        self,
        spark: SparkSession,
        topics: Iterable[str] | None = None,
        since: date = date.min,
    ) -> DataFrame:
        """Read the given topics (all by default), pruning months that end before ``since``."""
        table = self._table(spark)
        prefixes = (
            "name=" if topics is None else tuple(f"name={topic}/" for topic in topics)
        )
        partitions = (name for name in table.partitions if name.startswith(prefixes))
        start_month = since.replace(day=1)
        return table.read(
            name
            for name in partitions
            if parse_partition_date(name.split("/")[1]) >= start_month
        )

    def _table(self, spark: SparkSession) -> Table:
        partition_spec = {"name": "topic", **partition_by_period("month", "as_of")}
        return Table.create_if_absent(
            spark, self.location, MESSAGE_SCHEMA, partition_spec
        )


@dataclass(frozen=True)
class Kafka:
    """Sends messages to a Kafka-compatible broker using the ``spark-sql-kafka`` package."""

    servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def send(self, messages: DataFrame) -> None:
        options = {**self.options, "kafka.bootstrap.servers": self.servers}
        to_kafka_records(messages).write.save(format="kafka", mode="append", **options)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the schema that Spark's Kafka sink expects.

    ``as_of`` is sent as a header, in epoch microseconds, so consumers can deduplicate messages.
    """
    header = "named_struct('key', 'as_of', 'value', binary(string(unix_micros(as_of))))"
    return messages.selectExpr("topic", "key", "value", f"array({header}) AS headers")
