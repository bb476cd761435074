"""Tests for the physical plan properties that determine query scalability."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from tests.building import (
    NOON,
    at_minute,
    response,
    make_responses_df,
    tick,
    ticks,
    windows,
)
from tests.comparing import assert_same_rows, run_sql, collect_sorted_values
from tickloom.functions.clock import DAY
from tickloom.operators import slices
from tickloom.operators.alerts import alerts_at_ticks
from tickloom.operators.backtests import sweep_thresholds
from tickloom.operators.conversion import check_conversions
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.pruning import prune_by_periods
from tickloom.operators.snapshots import first_ticks
from tickloom.plans import bars, feeds, indicators, ingest, markets, monitoring
from tickloom.session import overriding
from tickloom.sources.landing import land_responses, read_responses
from tickloom.sources.table import Table
from tickloom.streaming.job import StreamJob
from tickloom.streaming.replay import replay_ticks
from tickloom.workspace import checkpoint_dataframe, make_output_path, get_shared_folder


@pytest.fixture
def plan_of(spark, capsys):
    def explain_plan(df) -> str:
        with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            df.explain("formatted")
        return capsys.readouterr().out

    return explain_plan


def get_plan_operators(plan: str) -> list[str]:
    return re.findall(r"(?m)^\(\d+\) (\w+)", plan)


def test_daily_bars_use_one_hash_aggregation_and_read_seven_columns(
    spark, sample_dir, plan_of
):
    plan = plan_of(bars.ohlcv_daily(spark, sample_dir))
    assert get_plan_operators(plan)[:-1] == [
        "Scan",
        "Project",
        "HashAggregate",
        "Exchange",
        "HashAggregate",
    ]
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 7


def test_monitoring_pushes_down_time_filter_with_one_scan_and_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(monitoring.monitor_window_change(spark, sample_dir))
    assert [get_plan_operators(plan).count(op) for op in ("Scan", "Exchange")] == [1, 1]
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp.*LessThan\(timestamp", plan
    )


ORDERED_QUERIES = {
    bars.time_weighted_price: bars.TIME_WEIGHTED_PRICES_SQL,
    feeds.frozen_price_runs: feeds.CONSTANT_PRICE_RUNS_SQL,
    indicators.max_drawdown: indicators.MAX_DRAWDOWN_SQL,
    markets.usd_conversion_check: markets.CONVERSION_CHECK_SQL,
    monitoring.tick_level_alerts: monitoring.TICK_LEVEL_ALERTS_SQL,
}


def test_slice_length_shrinks_to_fit_tick_limit(spark, monkeypatch):
    burst_df = ticks(
        *(tick(at_minute(second / 60)) for second in range(120)), *[tick(None)] * 200
    )
    for limit, expected_seconds in {120: 3600, 60: 60, 59: 10, 0: 1}.items():
        monkeypatch.setattr(slices, "MAX_SLICE_TICKS", limit)
        assert slices.choose_slice_length(burst_df).total_seconds() == expected_seconds


def test_tick_alerts_split_bursts_into_slices_shorter_than_window(
    spark, monkeypatch, plan_of
):
    burst_df = ticks(
        *(tick(at_minute(n / 60), 100 + 3 * (n >= 300)) for n in range(600))
    )
    monkeypatch.setattr(slices, "MAX_SLICE_TICKS", 10)
    alerts_df = alerts_at_ticks(burst_df)
    assert re.search(r"div 10000000\) AS slice", plan_of(alerts_df))
    # The current window's mean is at least 102 from the 200th of the 300 higher-priced ticks on.
    assert collect_sorted_values(alerts_df, "as_of") == [
        at_minute(n / 60) for n in range(499, 600)
    ]


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_query_matches_reference_sql_at_min_slice_length(
    spark, awkward_dir, monkeypatch, query
):
    monkeypatch.setattr(slices, "MAX_SLICE_TICKS", 0)
    assert_same_rows(
        query(spark, awkward_dir), run_sql(ORDERED_QUERIES[query], awkward_dir)
    )


@pytest.mark.parametrize("query", ORDERED_QUERIES)
def test_window_input_is_preaggregated_and_partitioned_by_slice(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert get_plan_operators(plan).index("HashAggregate") < get_plan_operators(
        plan
    ).index("Window")
    ordered_window_pattern = (
        r"windowspecdefinition\((\w+)[^(]*(?:timestamp|position)#\w+ ASC"
    )
    assert set(re.findall(ordered_window_pattern, plan)) == {"slice"}


@pytest.mark.parametrize(
    "query",
    [
        indicators.ema_macd,
        indicators.rsi_wilder,
        ingest.payload_field_drift,
        markets.coin_return_correlation,
        monitoring.alert_threshold_sweep,
    ],
)
def test_no_python_udf_cross_join_broadcast_or_single_partition(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert not re.search("Python|Pandas|Cartesian|Broadcast|SinglePartition", plan)


def test_sweep_partitions_long_series_and_evaluates_each_window_once(
    spark, monkeypatch, plan_of
):
    # Fifteen days of ticks where the price doubles or halves every hour, on the hour.
    history_df = ticks(*windows(*(100 * (1 + n // 12 % 2) for n in range(4320))))
    monkeypatch.setattr(slices, "MAX_TASK_ROWS", 432)
    sweep_df = sweep_thresholds(history_df, thresholds=[10]).where("metric = 'price'")
    assert re.search(r"hashpartitioning\(slice#[^)]*, 10\)", plan_of(sweep_df))
    counts = collect_sorted_values(
        sweep_df, "window_minutes", "n_compared", "n_alerts", "n_series"
    )
    assert counts == [(5, 4319, 359, 1), (15, 1439, 359, 1), (60, 359, 359, 1)]
    unaligned_df = sweep_thresholds(history_df, (45, 80), [10]).where(
        "metric = 'price'"
    )
    assert collect_sorted_values(unaligned_df, "window_minutes", "n_compared") == [
        (45, 479),
        (80, 269),
    ]


def test_run_replay_uses_equi_join_and_aggregates_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(monitoring.monitor_replay_runs(spark, sample_dir))
    positions = [
        get_plan_operators(plan).index(op)
        for op in ("BroadcastHashJoin", "HashAggregate", "Exchange")
    ]
    assert positions == sorted(positions)
    assert not re.search("Python|Pandas|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.fixture
def hot_copies(spark):
    """Yield many duplicates of one tick, with AQE partition size and skew thresholds at 16 KB."""
    tick_df = ticks(
        tick(NOON, coin_id="a", target_coin_id="a", converted_last_usd=1)
    ).drop("id")
    duplicates_df = tick_df.selectExpr(
        "explode(sequence(1L, 20000)) AS id", "*"
    ).repartition(8)
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16KB",
    }
    with overriding(spark, skew_conf):
        yield checkpoint_dataframe(duplicates_df)


def test_rate_lookup_uses_skew_join_for_hot_timestamp(hot_copies, plan_of):
    checked_df = check_conversions(hot_copies)
    assert {row.rate_id for row in checked_df.collect()} == {20000}
    assert "skew=true" in plan_of(checked_df)


@pytest.fixture
def written_plans(monkeypatch, plan_of):
    """Capture the physical plan of each DataFrame written to Parquet, in write order."""
    plans = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, *args, **options):
        plans.append(plan_of(writer._df))
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    return plans


def assert_one_shuffle_before_any_sort(plan: str) -> None:
    assert get_plan_operators(plan).count("Exchange") == 1
    assert get_plan_operators(plan).index("Exchange") < get_plan_operators(plan).index(
        "Sort"
    )


def test_partition_size_stays_constant_as_snapshot_count_grows(spark, monkeypatch):
    monkeypatch.setattr(slices, "MAX_TASK_ROWS", 50)
    for count in (200, 800):
        deduped_df = first_ticks(
            ticks(*(tick(NOON, base=str(n)) for n in range(count)))
        )
        partition_ids = collect_sorted_values(deduped_df, "spark_partition_id()")
        assert [partition_ids.count(pid) for pid in set(partition_ids)] == [50] * (
            count // 50
        )


def test_hot_snapshot_key_is_preaggregated_before_shuffle(
    hot_copies, monkeypatch, plan_of
):
    monkeypatch.setattr(slices, "MAX_TASK_ROWS", 1000)
    other_ticks_df = ticks(
        tick(at_minute(1)), tick(at_minute(1)), tick(None), first_id=30000
    )
    deduped_df = first_ticks(hot_copies.unionByName(other_ticks_df), copies="count(*)")
    assert "SortAggregate Exchange" in " ".join(get_plan_operators(plan_of(deduped_df)))
    assert collect_sorted_values(deduped_df, "id", "copies") == [
        (1, 20000),
        (30000, 2),
        (30002, 1),
    ]


def test_replay_uses_concurrent_writers_for_interleaved_deliveries(spark, monkeypatch):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_write = DataFrameWriter.parquet
    writer_limits, batches = [], []

    def spy_write(writer, *args, **options):
        writer_limits.append(int(spark.conf.get(conf_key)))
        original_write(writer, *args, **options)

    def make_job(stream_df):
        return StreamJob(
            stream_df, lambda df, _: batches.append(collect_sorted_values(df, "id"))
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    replay_ticks(
        ticks(*[tick(NOON)] * 6).selectExpr("*", "id % 3 AS delivery").coalesce(1),
        make_job,
    )
    assert batches == [[3, 6], [1, 4], [2, 5]]
    assert writer_limits[0] > len(batches) and spark.conf.get(conf_key) == "0"


def test_coin_filter_uses_partition_pruning(spark, at, plan_of):
    land_responses(make_responses_df(response(1, [])), at("landing"))
    plan = plan_of(read_responses(spark, at("landing"), ["aaa", "bbb"]))
    assert re.search(r"PartitionFilters: \[.*coin#", plan)


def test_pruning_sparse_periods_pushes_down_filter_and_keeps_matching_ticks(
    spark, at, plan_of
):
    ticks(tick(None), *(tick(at_minute(0, day)) for day in range(200))).write.parquet(
        at("stored")
    )
    affected_times = [None, *(at_minute(0, day) for day in (*range(0, 100, 2), 199))]
    pruned_df = prune_by_periods(
        spark.read.parquet(at("stored")), ticks(*map(tick, affected_times)), DAY
    )

    assert set(affected_times) <= set(collect_sorted_values(pruned_df, "timestamp"))
    assert at_minute(0, 150) not in collect_sorted_values(pruned_df, "timestamp")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(timestamp", plan_of(pruned_df)
    )


def test_lookup_is_broadcast_only_below_size_limit(spark, plan_of):
    df, lookup_df = spark.range(9), ticks(tick(NOON))
    assert "BroadcastHashJoin" in get_plan_operators(
        plan_of(df.join(broadcast_if_small(lookup_df), "id"))
    )
    assert "SortMergeJoin" in get_plan_operators(
        plan_of(df.join(broadcast_if_small(lookup_df, limit=10), "id"))
    )


def test_output_paths_are_under_checkpoint_dir(spark):
    assert make_output_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
