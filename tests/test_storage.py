"""Tests for table storage: atomic writes, merges, partition layouts, archiving and compaction."""

from pathlib import Path

import pytest

from tests.building import NOON, at_minute, tick, ticks
from tests.comparing import assert_same_rows, collect_sorted_values
from tickloom.jobs import layouts
from tickloom.sources.table import BatchId, Table
from tickloom.sources.ticks import TickTable, read_ticks, with_null_lineage


def make_daily_ticks_df(days: int, first_id: int = 1):
    return ticks(*(tick(at_minute(0, day)) for day in range(days)), first_id=first_id)


def test_staged_rows_are_not_visible_until_commit(spark, at):
    table = TickTable.at(spark, at("ticks"))
    staged = table.stage(with_null_lineage(make_daily_ticks_df(2)))
    assert read_ticks(spark, at("ticks")).isEmpty()
    assert len(table.unused_folders()) == 2

    table.commit(staged)
    assert read_ticks(spark, at("ticks")).count() == 2
    assert table.unused_folders() == []


def test_append_is_idempotent_per_batch_id(spark, at):
    for batch_id in (
        BatchId("a", 0),
        BatchId("b", 0),
        BatchId("a", 0),
        BatchId("a", 1),
    ):
        TickTable.at(spark, at("ticks")).append(
            with_null_lineage(make_daily_ticks_df(1)), batch_id
        )
    assert read_ticks(spark, at("ticks")).count() == 3


def test_asset_layout_round_trips_special_symbols_and_prunes_partitions(spark, at):
    symbols = ["", " ", "007", "7", "a", "A", "a/b:c=%2F", "..", "é" * 500, "'; --"]
    ticks_df = ticks(
        *(tick(ts, base=s) for s in symbols for ts in (NOON, at_minute(0, 7), None))
    )
    layouts.write_by_asset(make_daily_ticks_df(1), at("store"), "week")
    assert_same_rows(
        layouts.write_by_asset(ticks_df, at("store"), "week").read(), ticks_df
    )

    requested_symbols = ["", "'; --", "a"]
    result_df = layouts.read_assets(
        spark, at("store"), requested_symbols, NOON, at_minute(-720, 7)
    )
    assert collect_sorted_values(result_df, "base") == requested_symbols
    assert len({Path(file).parent for file in result_df.inputFiles()}) == len(
        requested_symbols
    )
    assert layouts.read_assets(spark, at("store"), [], NOON, at_minute(1)).isEmpty()
