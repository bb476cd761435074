"""Tests for the ingest job: ID assignment, quarantine, crash recovery and end-to-end runs."""

import json
import re
from datetime import date
from pathlib import Path

import pytest

from tests.building import (
    MICROSECOND,
    NOON,
    at_minute,
    response,
    make_responses_df,
    ticker,
    ticks,
)
from tests.comparing import assert_same_rows, collect_sorted_values
from tickloom.deployment import Deployment, daily_report, run_jobs
from tickloom.jobs import ingest
from tickloom.operators.api_reports import summarize_response_outcomes
from tickloom.sources.landing import land_responses, read_responses
from tickloom.sources.table import BatchId, Table
from tickloom.sources.ticks import TickTable
from tickloom.streaming.replay import simulate_crash_before_commit
from tickloom.workspace import get_shared_folder


def test_body_with_duplicate_json_key_is_ingested_and_reported_ok(spark, at):
    responses_df = make_responses_df(
        response(1, f'{{"tickers": null, "tickers": [{json.dumps(ticker())}]}}')
    )
    ingest.ingest(responses_df, at("ticks"), at("quarantine"))
    assert Table(spark, at("ticks")).read().count() == 1
    assert collect_sorted_values(
        summarize_response_outcomes(responses_df), "outcome"
    ) == ["ok"]


def test_empty_input_creates_tables_without_appending(spark, at):
    ingest.ingest(make_responses_df(), at("ticks"), at("quarantine"))
    assert [
        Table(spark, at(name)).version.number for name in ("ticks", "quarantine")
    ] == [0, 0]


def test_replay_recovers_from_crash_between_quarantine_and_tick_commits(
    spark, at, monkeypatch
):
    def fail_commit(*_, **__):
        raise OSError("disk full")

    responses_df = make_responses_df(response(1, [ticker(), ticker(base=None)]))
    batch_id = BatchId("job", 0)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(TickTable, "commit", fail_commit)
        ingest.ingest(responses_df, at("ticks"), at("quarantine"), batch_id)
    ingest.ingest(responses_df, at("ticks"), at("quarantine"), batch_id)

    assert collect_sorted_values(Table(spark, at("ticks")).read(), "ticker_no") == [1]
    assert collect_sorted_values(
        Table(spark, at("quarantine")).read(), "ticker_no"
    ) == [2]


def test_no_ticks_are_written_when_reconciliation_fails(spark, at, monkeypatch):
    original_check = ingest.check_tickers
    monkeypatch.setattr(
        ingest,
        "check_tickers",
        lambda *args: original_check(*args).filter("ticker_no != 2"),
    )
    with pytest.raises(ingest.TickerReconciliationError):
        ingest.ingest(
            make_responses_df(response(1, [ticker(), ticker()])),
            at("ticks"),
            at("quarantine"),
        )
    assert Table(spark, at("ticks")).read().isEmpty()


def test_retry_ingests_failed_run_and_skips_committed_run(spark, at):
    responses = [response(1, [ticker()]), response(2, None, http_status=429)]
    ingest.ingest_runs_atomically(
        make_responses_df(*responses), at("ticks"), at("runs")
    )
    statuses_df = ingest.get_run_statuses(spark, at("ticks"), at("runs"))
    assert collect_sorted_values(statuses_df, "status", "n_written") == [
        ("committed", 1),
        ("fetch_failed", 0),
    ]

    retry = response(3, [ticker(), ticker()], run_id=2)
    ingest.ingest_runs_atomically(
        make_responses_df(*responses, retry), at("ticks"), at("runs")
    )
    statuses_df = ingest.get_run_statuses(spark, at("ticks"), at("runs"))
    assert collect_sorted_values(statuses_df, "status", "n_written") == [
        ("committed", 1),
        ("committed", 2),
    ]


def test_landed_responses_round_trip_and_filter_by_coin_and_date(spark, at):
    coins = ["aaa", "AAA", "007", "a/b", ""]
    fields = {"body": 'é\n"', "fetched_at": NOON + MICROSECOND}
    responses_df = make_responses_df(
        *(response(n, coin_id=coin, **fields) for n, coin in enumerate(coins))
    )
    land_responses(responses_df, at("landing"))
    assert_same_rows(read_responses(spark, at("landing")), responses_df)
    assert collect_sorted_values(
        read_responses(spark, at("landing"), ["aaa", ""]), "coin_id"
    ) == ["", "aaa"]
    assert read_responses(spark, at("landing"), []).isEmpty()
    assert read_responses(spark, at("landing"), since=NOON.date()).count() == len(coins)
    assert read_responses(spark, at("landing"), since=date.max).isEmpty()


def test_truncated_json_line_is_quarantined(spark, at):
    deployment = Deployment(at("landing"), at("out"), coins=["aaa"])
    land_responses(make_responses_df(response(1, [ticker()])), deployment.landing)
    # Synthetic example of a truncated JSON line.
    truncated_line = '{"response_id": 2, "coin_id": "aaa", "bo'
    (
        next(Path(deployment.landing).glob("coin=*/landed_on=*")) / "torn.json"
    ).write_text(truncated_line)

    run_jobs(spark, deployment, ["ingest"])
    assert collect_sorted_values(
        Table(spark, deployment.quarantine).read(), "payload"
    ) == [truncated_line]
    assert Table(spark, deployment.table).read().count() == 1


def test_jobs_recover_from_crash_and_rerun_is_idempotent(spark, at):
    def get_table_versions():
        outputs = (
            deployment.table,
            deployment.quarantine,
            deployment.view,
            deployment.topics.location,
        )
        return [Table(spark, location).version for location in outputs]

    deployment = Deployment(at("landing"), at("out"), drop_repeats=True)
    land_responses(
        make_responses_df(response(1, [ticker(), ticker(last=7)])), deployment.landing
    )
    run_jobs(spark, deployment)
    land_responses(
        make_responses_df(response(2, [ticker(), ticker(at_minute(5), last=102)])),
        deployment.landing,
    )
    simulate_crash_before_commit(
        deployment.ingest_job(spark), deployment.ingest_progress
    )
    run_jobs(spark, deployment)
    versions_before_rerun = get_table_versions()
    run_jobs(spark, deployment)

    assert get_table_versions() == versions_before_rerun
    assert collect_sorted_values(
        Table(spark, deployment.table).read(), "id", "last_price"
    ) == [(1, 100), (4, 102)]
    count_columns = ("n_ticks", "n_bars", "n_messages", "price_alerts", "volume_alerts")
    assert collect_sorted_values(daily_report(spark, deployment), *count_columns) == [
        (2, 1, 2, 1, 0)
    ]


def test_ids_are_unique_and_deterministic_regardless_of_partitioning(spark, at):
    responses = [response(n // 2 or None, [ticker()] * (n // 2 % 4)) for n in range(60)]
    for n_partitions in (1, 7):
        ingest.ingest(
            make_responses_df(*responses).repartition(n_partitions),
            at(f"ticks{n_partitions}"),
            at("quarantine"),
        )
    single_partition_df, multi_partition_df = (
        Table(spark, at(f"ticks{n_partitions}")).read() for n_partitions in (1, 7)
    )
    assert_same_rows(single_partition_df, multi_partition_df)
    assert (
        len(set(collect_sorted_values(single_partition_df, "id")))
        == single_partition_df.count()
        == 86
    )
    assert not list(Path(get_shared_folder(spark)).glob("scratch-*"))


def test_response_bodies_are_not_shuffled(spark, at):
    land_responses(
        make_responses_df(response(2, [ticker()]), response(1, [ticker()])),
        at("landing"),
    )
    wait_for_listeners = spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty
    status_store = spark._jsparkSession.sharedState().statusStore()
    wait_for_listeners()
    first_id = status_store.executionsList().last().executionId() + 1
    ingest.ingest(read_responses(spark, at("landing")), at("ticks"), at("quarantine"))
    wait_for_listeners()
    execution_ids = range(
        first_id, status_store.executionsList().last().executionId() + 1
    )
    plans = [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    ]
    (parsing_plan,) = [plan for plan in plans if re.search(r"\bbody#", plan)]
    assert "Exchange" not in parsing_plan


def test_committed_run_is_not_reparsed(spark, at, monkeypatch):
    def spy_check_tickers(df, *args):
        parsed_run_ids.extend(collect_sorted_values(df, "run_id"))
        return original_check(df, *args)

    original_check = ingest.check_tickers
    parsed_run_ids = []
    monkeypatch.setattr(ingest, "check_tickers", spy_check_tickers)
    responses = [response(1, [ticker()]), response(2, [None]), response(3, [ticker()])]
    for count in (2, 3):
        ingest.ingest_runs_atomically(
            make_responses_df(*responses[:count]), at("ticks"), at("runs")
        )
    assert parsed_run_ids == [1, 2, 2, 3]


def test_committed_run_is_not_duplicated_after_run_log_write_failure(
    spark, at, monkeypatch
):
    first_df, second_df = (make_responses_df(response(n, [ticker()])) for n in (1, 2))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Table, "overwrite", None)
        ingest.ingest_runs_atomically(first_df, at("ticks"), at("runs"))
    for responses_df in (second_df, first_df):
        ingest.ingest_runs_atomically(responses_df, at("ticks"), at("runs"))
    assert collect_sorted_values(Table(spark, at("ticks")).read(), "run_id") == [1, 2]
