"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.files import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tickloom-")
    if urlparse(folder).path.rstrip("/") not in (sc.getCheckpointDir() or ""):
        sc.setCheckpointDir(folder)
    return folder


def make_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, for use as a default output location."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def checkpoint_dataframe(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared folder, so it survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def materialize_as_parquet(
    frame: DataFrame, prefix: str, divided_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` to the shared folder as Parquet and read it back.

    Like ``checkpoint_dataframe``, but with compression, size statistics and column pruning.
    """
    return _write_and_read_back(
        frame, make_output_path(frame.sparkSession, prefix), divided_by
    )


@contextmanager
def staged_briefly(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``frame`` as temporary Parquet files that are deleted when the context exits."""
    spark = frame.sparkSession
    with Folder(spark, get_shared_folder(spark)).scratch() as folder:
        yield _write_and_read_back(frame, f"{folder.location}/rows")


def _write_and_read_back(
    frame: DataFrame, location: str, divided_by: Sequence[str] = ()
) -> DataFrame:
    frame.write.partitionBy(*divided_by).parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)
