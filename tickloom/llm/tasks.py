"""Run Python functions over Arrow data in Spark tasks, per batch or per bounded logical partition.

Logical partitions (the ``part`` column) exchange data as payloads. A payload is a single row holding
all records that one partition sends to another, with each field packed as raw bytes, so shuffle
overhead is per payload rather than per record.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from io import BytesIO
from itertools import chain, groupby, pairwise
from math import ceil
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.expressions import named_columns
from tickloom.llm.arrays import (
    to_binary_array,
    bytes_of,
    slice_spans,
    portions,
    run_bounds,
)
from tickloom.sources.files import Folder
from tickloom.workspace import get_shared_folder, materialize_as_parquet

# Approximate bytes of text passed to a function per call, which bounds its working memory.
BATCH_BYTES = 2**21

# Approximate maximum size of each table in a streamed partition.
STREAM_BYTES = 32 * 2**20

# Set to a small multiple of BATCH_BYTES unless the session already configures it.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Estimated row size: text bytes plus a fixed overhead.
_ROW_BYTES = "coalesce(octet_length(text), 0) + 16L"
_PARTS_PER_TASK = 32
_MIN_COMPRESS_BYTES = 256
_shipped_app_ids: set[str] = set()

type Columns = Mapping[str, object]


def ship_library(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    package_dir = Path(__file__).parents[1]
    zip_buffer = BytesIO()
    if package_dir.is_dir():
        with ZipFile(zip_buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder = Folder(spark, get_shared_folder(spark))
        name = f"tickloom-{uuid4().hex}.zip"
        folder.create_file(name, zip_buffer.getvalue())
        sc.addPyFile(f"{folder.location}/{name}")
    _shipped_app_ids.add(sc.applicationId)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields mappings of column names to arrays or lists."""
    arrow_schema = _prepare_arrow_schema(df.sparkSession, schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(result, arrow_schema) for result in func(batches)
        ),
        schema,
    )


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to batches that hold about ``BATCH_BYTES`` of the ``text`` column."""
    return map_partitions(
        df,
        lambda batches: chain.from_iterable(map(func, split_batches(batches))),
        schema,
    )


def per_text(
    spark: SparkSession,
    func: Callable[..., Columns],
    schema: str,
    *inputs: Column | str,
) -> Column:
    """Compute a struct column with ``func`` as a batched Arrow UDF. The first input must be text."""
    arrow_schema = _prepare_arrow_schema(spark, schema)

    def apply(*columns: pa.Array) -> pa.Array:
        results = (
            func(*(column[row_slice] for column in columns))
            for row_slice in _batch_slices(columns[0])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    return arrow_udf(apply, schema)(*inputs)


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _batch_slices(batch["text"])
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def batch_by_weight[Item](
    items: Iterable[Item], get_weight: Callable[[Item], int], max_weight: int
) -> Iterator[list[Item]]:
    """Yield batches with a total weight of at most ``max_weight``. Oversized items are yielded alone."""
    batch, total = [], 0
    for item in items:
        weight = get_weight(item)
        if batch and total + weight > max_weight:
            yield batch
            batch, total = [], 0
        batch.append(item)
        total += weight
    if batch:
        yield batch


def rows_to_columns(rows: Iterable[tuple], names: Iterable[str]) -> Columns:
    rows = list(rows)
    return {name: [row[index] for row in rows] for index, name in enumerate(names)}


def total_text_bytes(docs: DataFrame) -> int:
    return docs.selectExpr(f"sum({_ROW_BYTES})").first()[0] or 0


def assign_partitions(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return the documents with a ``part`` that is stable across reads, and the partition count."""
    keyed_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "text", "xxhash64(doc_id, text) AS lot"
    )
    key_stats = keyed_df.groupBy("lot").agg(
        *named_columns(size=f"sum({_ROW_BYTES})", copies="count(*)")
    )
    total_bytes, max_duplicate_bytes = key_stats.selectExpr(
        "sum(size)", "max(size) FILTER (WHERE copies > 1)"
    ).first()
    if (max_duplicate_bytes or 0) > block_bytes:
        # Identical rows differ only by position, which is nondeterministic unless materialized.
        keyed_df = materialize_as_parquet(
            keyed_df.withColumn("lot", xxhash64(monotonically_increasing_id())),
            "blocks",
        )
    num_partitions = choose_partition_count(
        docs.sparkSession, total_bytes or 0, block_bytes
    )
    return (
        keyed_df.selectExpr(
            f"int(pmod(lot, {num_partitions})) AS part", "doc_id", "text"
        ),
        num_partitions,
    )


def choose_partition_count(
    spark: SparkSession, total_size: int, partition_size: int
) -> int:
    """Return the partition count for the target size, at least ``spark.sql.shuffle.partitions``."""
    return max(ceil(total_size / partition_size), _shuffle_partitions(spark))


def apply_per_partition(
    dfs: list[DataFrame],
    num_partitions: int,
    func: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group one DataFrame, or cogroup two, by ``part`` and call ``func(partition_id, *tables)``."""
    arrow_schema = _prepare_arrow_schema(dfs[0].sparkSession, schema)
    first, *others = (_dealt(df, num_partitions).groupBy("part") for df in dfs)

    def process_group(key, *tables):
        results = func(key[0].as_py(), *tables)
        return pa.Table.from_batches(
            [_to_record_batch(result, arrow_schema) for result in results], arrow_schema
        )

    if others:
        return first.cogroup(*others).applyInArrow(
            lambda key, left, right: process_group(key, left, right), schema
        )
    return first.applyInArrow(lambda key, table: process_group(key, table), schema)


def stream_partitions(
    df: DataFrame,
    num_partitions: int,
    func: Callable[[int, Iterator[pa.Table]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Call ``func(partition_id, tables)`` with bounded tables of payloads, sorted by ``sender``.

    The reducer of a hot key can receive a payload from every sender, and the number of senders grows
    with the corpus. Reducers therefore aggregate incrementally instead of loading all payloads.
    """
    max_bytes = STREAM_BYTES

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        runs = (
            batch[start:stop]
            for batch in batches
            for start, stop in pairwise(run_bounds(batch["part"].to_numpy()).tolist())
        )
        for partition_id, group in groupby(
            runs, lambda batch: batch["part"][0].as_py()
        ):
            tables = map(
                pa.Table.from_batches,
                batch_by_weight(group, lambda batch: batch.nbytes, max_bytes),
            )
            yield from func(partition_id, tables)

    return map_partitions(
        _dealt(df, num_partitions).sortWithinPartitions("part", "sender"),
        process_batches,
        schema,
    )


def payload_schema(*fields: str) -> str:
    return ", ".join(
        ["part int", "sender int", *(f"{field} binary" for field in fields)]
    )


def pack(
    target_partitions: np.ndarray, sender: int, **fields: np.ndarray | pa.Array
) -> Columns:
    """Pack records into one payload per target partition. Strings are concatenated."""
    order = np.argsort(target_partitions, kind="stable")
    bounds = run_bounds(target_partitions[order])
    payloads = {
        "part": target_partitions[order[bounds[:-1]]],
        "sender": np.full(len(bounds) - 1, sender),
    }
    for name, values in fields.items():
        if isinstance(values, np.ndarray):
            payloads[name] = to_binary_array(values[order], bounds)
        else:
            data, string_bounds = bytes_of(values.take(order))
            offsets = string_bounds[bounds]
            payloads[name] = list(
                map(_compress, slice_spans(data, offsets[:-1], offsets[1:]))
            )
    return payloads


def unpack(payloads: pa.Table, field: str, dtype: type) -> np.ndarray:
    return bytes_of(payloads[field])[0].view(dtype)


def unpack_strings(payloads: pa.Table, field: str) -> np.ndarray:
    """Return the decompressed, concatenated bytes of a string field."""
    packed = payloads[field].to_pylist()
    decompressed = (
        zstandard.decompress(blob[1:]) if blob[0] else blob[1:] for blob in packed
    )
    return np.frombuffer(b"".join(decompressed), np.uint8)


def senders(payloads: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Return the source partition of each value that ``unpack`` returns."""
    counts = pc.binary_length(payloads[field]).to_numpy() // np.dtype(dtype).itemsize
    return np.repeat(payloads["sender"].to_numpy(), counts)


def hash_to_partition(hashes: np.ndarray, num_partitions: int) -> np.ndarray:
    """Map 64-bit hashes to partition ids by range, ignoring the low 32 bits."""
    return ((hashes >> 32) * num_partitions >> 32).astype(np.int32)


def _compress(strings: bytes) -> bytes:
    """Compress text fragments, which Spark's shuffle codec can't shrink. Byte 0 flags compression."""
    if len(strings) < _MIN_COMPRESS_BYTES:
        return b"\0" + strings
    return b"\1" + zstandard.compress(strings, 1)


def _dealt(df: DataFrame, num_partitions: int) -> DataFrame:
    num_tasks = max(
        _shuffle_partitions(df.sparkSession), num_partitions // _PARTS_PER_TASK
    )
    return df.repartitionById(num_tasks, "part")


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _batch_slices(texts: pa.Array) -> Iterator[slice]:
    return portions(pc.binary_length(texts).fill_null(0).to_numpy() + 1, BATCH_BYTES)


def _prepare_arrow_schema(spark: SparkSession, schema: str) -> pa.Schema:
    ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2 * BATCH_BYTES)
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [pa.array(columns[field.name], field.type) for field in arrow_schema]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
