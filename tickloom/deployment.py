"""Run ingestion, view refresh and monitoring in order under a shared output directory."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.clock import shift_timestamp, utc_date
from tickloom.functions.expressions import named_columns
from tickloom.jobs.monitor import monitor_new_marks
from tickloom.jobs.views import read_view, refresh_changed_days
from tickloom.operators.changes import DEFAULT_RULE, Rule
from tickloom.operators.messages import MAIN_TOPIC, anomaly_topics
from tickloom.sources.landing import stream_responses
from tickloom.sources.ticks import TickTable, read_ticks
from tickloom.sources.topics import Broker, Topics
from tickloom.streaming.ingest import ingest_stream
from tickloom.streaming.job import StreamJob

JOBS = ("ingest", "view", "monitor")


@dataclass(frozen=True)
class Deployment:
    """Pipeline configuration: landing path, output paths and monitoring settings."""

    landing: str
    root: str
    coins: Collection[str] | None = None
    drop_repeats: bool = False
    rule: Rule = DEFAULT_RULE
    topic: str = MAIN_TOPIC
    broker: Broker | None = None
    archive: str | None = None

    @property
    def table(self) -> str:
        return f"{self.root}/ticks"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def view(self) -> str:
        return f"{self.root}/daily_view"

    @property
    def topics(self) -> Topics:
        return Topics(f"{self.root}/topics", self.broker)

    @property
    def ingest_progress(self) -> str:
        return f"{self.root}/ingest_progress"

    def ingest_job(self, spark: SparkSession) -> StreamJob:
        responses_df = stream_responses(spark, self.landing, self.coins)
        return ingest_stream(
            responses_df, self.table, self.quarantine, self.drop_repeats
        )


def run_jobs(
    spark: SparkSession,
    deployment: Deployment,
    jobs: Collection[str] = JOBS,
    until: datetime | None = None,
) -> DataFrame | None:
    """Run the selected jobs (default: all three). Each is incremental, so retries are safe.

    Monitoring covers windows ending at or before ``until`` (default: now) and returns alert lines.
    """
    if unknown_jobs := set(jobs) - set(JOBS):
        raise ValueError(f"unknown jobs {sorted(unknown_jobs)}; choose from {JOBS}")
    TickTable.at(spark, deployment.table)
    if "ingest" in jobs:
        deployment.ingest_job(spark).catch_up(deployment.ingest_progress)
    if "view" in jobs:
        refresh_changed_days(
            spark, deployment.table, deployment.view, archive=deployment.archive
        )
    if "monitor" in jobs:
        return monitor_new_marks(
            spark,
            deployment.table,
            deployment.topics,
            until,
            deployment.rule,
            deployment.topic,
        )
    return None


def daily_report(spark: SparkSession, deployment: Deployment) -> DataFrame:
    """Count ticks, bars, messages and alerts per UTC day from the job outputs."""
    topics = {"n_messages": deployment.topic}
    topics |= {
        f"{metric}_alerts": name
        for metric, name in anomaly_topics(deployment.topic).items()
    }
    window_start = shift_timestamp("as_of", -deployment.rule.window)
    output_dfs = (
        read_ticks(spark, deployment.table).select(
            *named_columns(day=utc_date("timestamp"), n_ticks="true")
        ),
        read_view(spark, deployment.view).select(
            *named_columns(day=utc_date("day"), n_bars="true")
        ),
        deployment.topics.read(spark).select(
            *named_columns(
                day=utc_date(window_start),
                **{c: f"topic = '{t}'" for c, t in topics.items()},
            )
        ),
    )
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), output_dfs)
        .groupBy("day")
        .agg(
            *named_columns(
                **{name: f"count_if({name})" for name in ("n_ticks", "n_bars", *topics)}
            )
        )
    )
