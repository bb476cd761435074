"""Partitioned Parquet tables with atomic commits.

Spark's ``append`` exposes files one at a time, and its ``overwrite`` deletes before it writes. Here
Spark writes every change to a new folder, and a small JSON manifest then lists the folders that
make up the table::

    <location>/data/<write_id>/<partition>/part-*.parquet
    <location>/_versions/<n>.json

Files are never deleted, so writes do not affect concurrent readers and an interrupted job leaves
only an unreferenced folder. ``unused_folders`` lists the candidates for cleanup.
"""

import json
import logging
from bisect import bisect_left
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from typing import Literal, NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tickloom.functions.expressions import aliased_exprs, named_columns
from tickloom.session import PARALLELISM_SETTINGS, overriding
from tickloom.sources.files import Folder
from tickloom.sources.partitions import PartitionSpec, build_partition_name_sql

log = logging.getLogger(__name__)

_WRITE_SETTINGS = {
    # Spark's default timestamp encoding has no statistics, so time filters cannot skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    **PARALLELISM_SETTINGS,
}


class SchemaMismatch(ValueError):
    """The given schema or partition spec does not match the table's."""


class WriteConflict(RuntimeError):
    """A concurrent job changed the state this write was based on. The job is safe to retry."""


class BatchId(NamedTuple):
    """Identifies one batch of one writer. Committed with the data to make replays idempotent."""

    writer: str
    number: int


class StagedWrite(NamedTuple):
    """Files that have been written but not yet committed to the table."""

    write: str
    partitions: list[str]


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: write ids per partition (``writes``) and job metadata (``notes``).

    ``compacted`` maps a partition to the last write that changed its rows, if the partition has
    been compacted since.
    """

    columns: dict[str, str]
    layout: PartitionSpec
    number: int = 0
    appends: int = 0
    writes: dict[str, list[str]] = field(default_factory=dict)
    notes: dict[str, int | str] = field(default_factory=dict)
    compacted: dict[str, str] = field(default_factory=dict)

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        names = sorted(self.writes if partitions is None else set(partitions))
        return [
            f"data/{write_id}/{name}"
            for name in names
            for write_id in self.writes.get(name, ())
        ]

    def last_change(self, partition: str) -> str | None:
        return self.compacted.get(partition) or self.writes.get(partition, [None])[-1]

    def differing_from(self, other: Self) -> list[str]:
        """Return the partitions whose data changed between this version and ``other``."""
        names = {*self.writes, *other.writes}
        return sorted(
            name for name in names if self.last_change(name) != other.last_change(name)
        )

    def writes_after(
        self, dropped: Iterable[str], staged: StagedWrite
    ) -> dict[str, list[str]]:
        dropped = set(dropped)
        folders = self.folders()
        writes = {}
        if not dropped.issubset(folders):
            raise WriteConflict(
                "another job has replaced the folders that this one read"
            )
        for folder in (
            *folders,
            *(f"data/{staged.write}/{name}" for name in staged.partitions),
        ):
            if folder not in dropped:
                _, write_id, partition = folder.split("/", 2)
                writes.setdefault(partition, []).append(write_id)
        return writes


def get_column_types(schema: StructType | str) -> dict[str, str]:
    columns = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return {column.name: column.dataType.simpleString() for column in columns}


def require_columns(actual: StructType | str, expected: dict[str, str]) -> None:
    mismatched = set(get_column_types(actual).items()) ^ set(expected.items())
    if mismatched:
        raise SchemaMismatch(
            f"columns differ from those of the table: {sorted(mismatched)}"
        )


class Table:
    """A snapshot of a table taken when it was opened, plus changes made through this instance.

    Only one job may append at a time. Other jobs may concurrently overwrite partitions that the
    append does not touch.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = Folder(spark, location)
        if not self.folder.has(_get_version_path(0)):
            raise FileNotFoundError(f"no table at {location}")
        self.version = self._load(self._newest_number(0))

    @staticmethod
    def exists(spark: SparkSession, location: str) -> bool:
        return Folder(spark, location).has(_get_version_path(0))

    @classmethod
    def create_if_absent(
        cls,
        spark: SparkSession,
        location: str,
        schema: StructType | str,
        partition_spec: PartitionSpec,
    ) -> Self:
        """Open or create a table. An existing table must match the schema and partition spec."""
        folder = Folder(spark, location)
        if not folder.has(_get_version_path(0)):
            _commit_version(
                folder, TableVersion(get_column_types(schema), partition_spec)
            )
        table = cls(spark, location)
        require_columns(schema, table.version.columns)
        if list(table.version.layout) != list(partition_spec):
            raise SchemaMismatch(
                f"{location} is divided by {list(table.version.layout)}"
            )
        return table

    @property
    def partitions(self) -> list[str]:
        return sorted(self.version.writes)

    @property
    def partition_of_row(self) -> str:
        return build_partition_name_sql(self.version.layout)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the partitions that the rows of ``df`` belong to."""
        return self.partition_names(
            df.selectExpr(*aliased_exprs(self.version.layout)).distinct()
        )

    def partition_names(self, partition_values: DataFrame) -> list[str]:
        """Return sorted partition names from a DataFrame with one column per partition key."""
        names = partition_values.selectExpr(
            build_partition_name_sql({name: name for name in self.version.layout})
        )
        return sorted(name for (name,) in names.collect())

    def changed_since(self, version_number: int) -> list[str]:
        """Return the partitions whose data changed after the given version."""
        return self.version.differing_from(self._load(version_number))

    def has_applied(self, batch: BatchId | None) -> bool:
        return (
            batch is not None and self.version.notes.get(batch.writer) == batch.number
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        return self.read_folders(self.version.folders(partitions))

    def read_written_after(self, version_number: int) -> DataFrame:
        """Read the folders added after the given version."""
        previous_folders = self._load(version_number).folders()
        return self.read_folders(
            sorted(set(self.version.folders()).difference(previous_folders))
        )

    def read_staged(self, staged: StagedWrite) -> DataFrame:
        return self.read_folders(
            [f"data/{staged.write}/{name}" for name in staged.partitions]
        )

    def read_folders(self, folders: list[str]) -> DataFrame:
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in self.version.columns.items()
        )
        return self._list(self.spark.read.format("parquet").schema(schema), folders)

    def folder_of(self, path: str = "_metadata.file_path") -> str:
        """Build SQL for a file's table-relative folder, defaulting to the row's source file."""
        depth = len(self.version.layout) + 2
        return f"array_join(slice(split({path}, '/'), -{depth + 1}, {depth}), '/')"

    def file_counts(
        self, group_by: Literal["partition", "folder"] = "partition"
    ) -> DataFrame:
        """Return the data file count and total bytes per group, using only file listings."""
        return (
            self._list(self.spark.read.format("binaryFile"), self.version.folders())
            .selectExpr("length", f"{self.folder_of('path')} AS folder")
            .selectExpr("*", "split(folder, '/', 3)[2] AS partition")
            .groupBy(group_by)
            .agg(*named_columns(n_files="count(*)", n_bytes="sum(length)"))
        )

    def unused_folders(self) -> list[str]:
        """List folders not in this version: superseded, orphaned, or still being written."""
        all_folders = self.folder.find("data/*" + "/*=*" * len(self.version.layout))
        return self._paths(sorted(set(all_folders) - set(self.version.folders())))

    def append(
        self,
        df: DataFrame,
        batch: BatchId | None = None,
        rebalance: bool = True,
        **notes: int,
    ) -> None:
        """Append ``df``, unless ``batch`` is its writer's last committed batch."""
        if not self.has_applied(batch):
            self.commit(self.stage(df, rebalance=rebalance), batch=batch, **notes)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        batch: BatchId | None = None,
        rebalance: bool = True,
        **notes: int | str,
    ) -> None:
        """Overwrite the whole table, or the given partitions and any others present in ``df``."""
        if not self.has_applied(batch):
            staged = self.stage(df, rebalance=rebalance)
            to_replace = self.partitions if partitions is None else partitions
            self.commit(
                staged,
                replacing={*to_replace, *staged.partitions},
                batch=batch,
                **notes,
            )

    def drop(self, partitions: Iterable[str]) -> None:
        self.commit(StagedWrite("", []), replacing=partitions)

    def note(self, **notes: int | str) -> None:
        self.commit(StagedWrite("", []), **notes)

    def stage(self, df: DataFrame, rebalance: bool = True) -> StagedWrite:
        """Write ``df`` to a new folder without committing it.

        Rebalancing coalesces small partitions and splits skewed ones.
        """
        require_columns(df.schema, self.version.columns)
        write_id = uuid4().hex
        partition_spec = self.version.layout
        output_df = df.selectExpr(*self.version.columns, *aliased_exprs(partition_spec))
        if rebalance:
            output_df = output_df.hint("rebalance", *partition_spec)
        # Sort by timestamp so that queries for a short time range can skip the rest of the day.
        sorted_df = output_df.sortWithinPartitions(
            *partition_spec, *{"timestamp"} & set(self.version.columns)
        )
        with overriding(df.sparkSession, _WRITE_SETTINGS):
            sorted_df.write.partitionBy(*partition_spec).parquet(
                f"{self.folder.location}/data/{write_id}"
            )
        folders = self.folder.find(f"data/{write_id}" + "/*=*" * len(partition_spec))
        return StagedWrite(
            write_id, [name.removeprefix(f"data/{write_id}/") for name in folders]
        )

    def commit(
        self,
        staged: StagedWrite,
        replacing: Iterable[str] = (),
        batch: BatchId | None = None,
        superseded: Iterable[str] = (),
        **notes: int | str,
    ) -> None:
        """Atomically commit staged files and metadata, replacing the given partitions or folders."""
        replaced, latest = set(replacing), self._newest()
        is_append = bool(set(staged.partitions) - replaced)
        has_append_conflict = is_append and latest.appends != self.version.appends
        if has_append_conflict or replaced.intersection(
            latest.differing_from(self.version)
        ):
            raise WriteConflict(f"{self.folder.location} changed during the write")

        if batch:
            notes[batch.writer] = batch.number
        modified = replaced.union(staged.partitions)
        self._advance(
            latest,
            writes=latest.writes_after(
                [*latest.folders(replaced), *superseded], staged
            ),
            notes=latest.notes | notes,
            compacted={
                name: write_id
                for name, write_id in latest.compacted.items()
                if name not in modified
            },
            appends=latest.appends + is_append,
        )

    def swap(self, folders: Iterable[str], staged: StagedWrite) -> None:
        """Commit a compaction, replacing ``folders`` with staged files that hold the same rows.

        This does not count as a data change.
        """
        latest = self._newest()
        last_changes = {name: latest.last_change(name) for name in staged.partitions}
        writes = latest.writes_after(folders, staged)
        self._advance(latest, writes=writes, compacted=latest.compacted | last_changes)

    def _newest(self) -> TableVersion:
        latest_number = self._newest_number(self.version.number)
        return (
            self.version
            if latest_number == self.version.number
            else self._load(latest_number)
        )

    def _advance(self, latest: TableVersion, **changes) -> None:
        if replace(latest, **changes) != latest:
            latest = replace(latest, number=latest.number + 1, **changes)
            _commit_version(self.folder, latest)
        self.version = latest

    def _paths(self, folders: list[str]) -> list[str]:
        return [f"{self.folder.location}/{name}" for name in folders]

    def _list(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        """Load folders with one listing task per core instead of Spark's one per folder."""
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        settings = {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
        }
        with overriding(self.spark, settings):
            df = reader.load(self._paths(folders), recursiveFileLookup=True)
        return df if folders else df.limit(0)

    def _load(self, version_number: int) -> TableVersion:
        return TableVersion(
            **json.loads(self.folder.read_text(_get_version_path(version_number)))
        )

    def _newest_number(self, known_version: int) -> int:
        """Find the latest version number by exponential search.

        Version numbers are contiguous, so there is no need to list the full history.
        """

        def is_missing(version_number: int) -> bool:
            return not self.folder.has(_get_version_path(version_number))

        step = 1
        while not is_missing(known_version + step):
            step *= 2
        return known_version + bisect_left(
            range(known_version + 1, known_version + step), True, key=is_missing
        )


def _get_version_path(version_number: int) -> str:
    return f"_versions/{version_number:012d}.json"


def _commit_version(folder: Folder, version: TableVersion) -> None:
    try:
        folder.create_text(
            _get_version_path(version.number), json.dumps(asdict(version))
        )
    except FileExistsError as error:
        raise WriteConflict(f"{folder.location} changed during the write") from error
    log.info("%s is at version %d", folder.location, version.number)
