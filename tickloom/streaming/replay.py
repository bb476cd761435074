"""Replay historical data through a streaming job to backfill its tables or to test it.

The history is split into several deliveries. The job stops after each one and resumes from its
checkpoint for the next, just as it would under a scheduler.
"""

from collections.abc import Callable
from dataclasses import replace
from math import ceil

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from tickloom.session import overriding
from tickloom.sources.feed import stream_ticks
from tickloom.sources.files import Folder
from tickloom.sources.landing import land_responses, stream_responses
from tickloom.sources.table import BatchId
from tickloom.streaming.job import StreamJob
from tickloom.workspace import get_shared_folder

ARRIVAL_ORDER = "id"
EVENT_TIME_ORDER = "unix_micros(timestamp)"

JobFactory = Callable[[DataFrame], StreamJob]

_MIN_DELIVERIES = 3
_ROWS_PER_CORE = 2_000_000

# Small row groups let several tasks read a delivered file in parallel.
_ROW_GROUP_OPTIONS = {"parquet.block.row.count.limit": "100000"}

# With one open file per task, Spark would sort all of a task's rows by delivery and spill them.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "8"}


def with_delivery(
    df: DataFrame, order_by: str, num_deliveries: int | None = None
) -> DataFrame:
    """Add a ``delivery`` column that buckets rows by approximate quantile of integer ``order_by``.

    Deliveries are numbered from 0, and rows with a null sort key go in the first. The default
    number of deliveries keeps the batch size, and therefore the streaming state, small per core.
    """
    if num_deliveries is None:
        rows_per_batch = (
            _ROWS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
        )
        num_deliveries = max(_MIN_DELIVERIES, ceil(df.count() / rows_per_batch))
    quantiles = ", ".join(
        str(index / num_deliveries) for index in range(num_deliveries)
    )
    lower_bounds = (
        df.selectExpr(
            f"percentile_approx({order_by}, array({quantiles}), 100)"
        ).first()[0]
        or []
    )
    when_clauses = [
        f"WHEN {order_by} > {bound} THEN {index}"
        for index, bound in enumerate(lower_bounds)
        if index
    ]
    return df.selectExpr(
        "*", f"CASE {' '.join(when_clauses[::-1])} WHEN true THEN 0 END AS delivery"
    )


def split_into_deliveries(
    df: DataFrame, order_by: str, num_deliveries: int = _MIN_DELIVERIES
) -> list[DataFrame]:
    """Return one DataFrame per ``with_delivery`` bucket. Every row appears in exactly one."""
    bucketed_df = with_delivery(df, order_by, num_deliveries)
    return [
        bucketed_df.filter(f"delivery = {index}").drop("delivery")
        for index in range(num_deliveries)
    ]


def replay_ticks(ticks: DataFrame, job_factory: JobFactory) -> None:
    """Feed ticks to a job in ``delivery`` order, letting it catch up after each delivery.

    All deliveries are staged in a single pass, then moved into the feed folder one at a time.
    """
    spark = ticks.sparkSession
    with Folder(spark, get_shared_folder(spark)).scratch() as folder:
        writer = ticks.write.options(**_ROW_GROUP_OPTIONS).partitionBy("delivery")
        with overriding(spark, _CONCURRENT_WRITER_SETTINGS):
            writer.parquet(f"{folder.location}/waiting", compression="zstd")
        folder.create_folder("feed")
        job = job_factory(stream_ticks(spark, f"{folder.location}/feed"))
        # Each batch commits every state partition, so more partitions than cores only add overhead.
        job = job.with_state_partitions(spark.sparkContext.defaultParallelism)
        for index in sorted(
            int(name.rpartition("=")[2]) for name in folder.find("waiting/*=*")
        ):
            folder.move(f"waiting/delivery={index}", f"feed/{index}")
            job.catch_up(f"{folder.location}/progress")


def replay_responses(responses: DataFrame, job_factory: JobFactory) -> None:
    """Land responses in id order, letting the job catch up after each delivery."""
    spark = responses.sparkSession
    with Folder(spark, get_shared_folder(spark)).scratch() as folder:
        folder.create_folder("landing")
        job = job_factory(stream_responses(spark, f"{folder.location}/landing"))
        for delivery in split_into_deliveries(responses, "response_id"):
            land_responses(delivery, f"{folder.location}/landing")
            job.catch_up(f"{folder.location}/progress")


def simulate_crash_before_commit(job: StreamJob, checkpoint: str) -> None:
    """Fail the job after a batch is written but before Spark commits it to the checkpoint."""
    written_batches = []

    def write_and_fail(batch_df: DataFrame, batch: BatchId) -> None:
        job.write(batch_df, batch)
        written_batches.append(batch)
        raise InterruptedError("stopped on purpose, to rehearse a restart")

    try:
        replace(job, write=write_and_fail).catch_up(checkpoint)
    except StreamingQueryException:
        if not written_batches:
            raise
