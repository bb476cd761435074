"""Build the SCD Type 2 history of each market's name and incentive flag."""

from pyspark.sql import DataFrame

from tickloom.functions.clock import HOUR
from tickloom.functions.expressions import CUMULATIVE_FRAME, named_columns, over
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.slices import number_runs, with_time_slice
from tickloom.workspace import checkpoint_dataframe

_MARKET = "market_identifier"
_TRACKED_COLUMNS = ("market_name", "has_trading_incentive")
_CHUNK_KEYS = ("chunk", _MARKET)


def build_market_versions(ticks: DataFrame) -> DataFrame:
    """Return every version of each market's name and incentive flag, with its validity interval.

    Any tick can start a version, even among ticks with the same timestamp, so rows are range
    partitioned by (market, timestamp, id) into balanced chunks. Runs are numbered within each chunk,
    then converted to version numbers using offsets computed from one summary row per chunk.
    """
    chunks = checkpoint_dataframe(
        _attribute_observations(ticks)
        .repartitionByRange(_MARKET, "timestamp", "id")
        .selectExpr("*", "spark_partition_id() AS chunk")
    )
    chunk_runs = (
        number_runs(
            chunks, _CHUNK_KEYS, "timestamp, id", ", ".join(_TRACKED_COLUMNS), "piece"
        )
        .groupBy(*_CHUNK_KEYS, "piece", *_TRACKED_COLUMNS)
        .agg(*named_columns(start="min(timestamp)", n_ticks="sum(n_ticks)"))
    )
    return (
        chunk_runs.selectExpr(
            "*", f"lead(start) {over(_CHUNK_KEYS, 'piece')} AS next_start"
        )
        .join(_chunk_offsets(chunk_runs), list(_CHUNK_KEYS))
        .groupBy(
            _MARKET, *named_columns(version="int(shift + piece)"), *_TRACKED_COLUMNS
        )
        .agg(
            *named_columns(
                valid_from="min(start)",
                valid_to="max_by(coalesce(next_start, next_chunk_start), chunk)",
                n_ticks="sum(n_ticks)",
            )
        )
    )


def _attribute_observations(ticks: DataFrame) -> DataFrame:
    """Return one row per market and hour, or one per tick if tracked columns change in that hour."""
    keys = ["slice", _MARKET]
    sliced_ticks = with_time_slice(
        ticks.dropna(subset=[_MARKET, "timestamp", "has_trading_incentive"]), HOUR
    )
    slice_summaries = checkpoint_dataframe(
        sliced_ticks.groupBy(*keys, *_TRACKED_COLUMNS)
        .agg(
            *named_columns(timestamp="min(timestamp)", id="min(id)", n_ticks="count(*)")
        )
        .selectExpr("*", f"count(*) {over(keys)} > 1 AS mixed")
    )
    mixed_slice_keys = broadcast_if_small(
        slice_summaries.filter("mixed").select(*keys).distinct()
    )
    return (
        sliced_ticks.join(mixed_slice_keys, keys, "left_semi")
        .selectExpr(*keys, *_TRACKED_COLUMNS, "timestamp", "id", "1L AS n_ticks")
        .unionByName(slice_summaries.filter("NOT mixed").drop("mixed"))
    )


def _chunk_offsets(chunk_runs: DataFrame) -> DataFrame:
    """Return each chunk's offset from run number to version number, and the next chunk's start time."""
    attributes = f"struct({', '.join(_TRACKED_COLUMNS)})"
    chunk_window = over([_MARKET], "chunk")
    return (
        chunk_runs.groupBy(*_CHUNK_KEYS)
        .agg(
            *named_columns(
                n_pieces="count(*)",
                opening=f"min_by({attributes}, piece)",
                closing=f"max_by({attributes}, piece)",
                start="min(start)",
            )
        )
        .selectExpr(
            "*", f"n_pieces - int(opening <=> lag(closing) {chunk_window}) AS n_new"
        )
        .selectExpr(
            *_CHUNK_KEYS,
            f"sum(n_new) {over([_MARKET], 'chunk', CUMULATIVE_FRAME)} - n_pieces AS shift",
            f"lead(start) {chunk_window} AS next_chunk_start",
        )
    )
