"""End-to-end CLI tests, from the landing zone to each output."""

from unittest.mock import patch

import pytest

from tests.building import (
    NOON,
    at_minute,
    response,
    make_responses_df,
    tick,
    ticker,
    ticks,
)
from tests.comparing import collect_sorted_values
from tickloom.cli import main
from tickloom.sources.landing import land_responses
from tickloom.sources.table import Table
from tickloom.sources.topics import Kafka


@pytest.fixture
def run(spark, at):
    """Return a CLI runner that expands ``@name`` to a path in the test directory."""
    return lambda command: main(
        [at(arg[1:]) if arg.startswith("@") else arg for arg in command.split()]
    )


@pytest.fixture
def stored(spark, at):
    return lambda name, *columns: collect_sorted_values(
        Table(spark, at(name)).read(), *columns
    )


@pytest.fixture
def landed(spark, at):
    price_drop = response(
        1, [ticker(at_minute(-8), last=100), ticker(at_minute(-3), last=99), None]
    )
    land_responses(
        make_responses_df(price_drop, response(2, [ticker()], coin_id="other")),
        at("landing"),
    )


def test_each_job_runs_standalone(run, stored, landed, capsys):
    run(
        "ingest --landing @landing --table @ticks --quarantine @bad --checkpoint @done --coins aaa"
    )
    run("view --table @ticks --view @view")
    run("view --table @ticks --view @true --open first --incremental")
    run(
        "monitor --table @ticks --topics @topics --as-of 2025-02-10T12:00 --threshold 1 --topic t"
    )
    run("backfill --table @ticks --history @history --days 2025-02-10 2025-02-10")
    run("ingest-runs --landing @landing --table @strict --run-log @runs")

    assert stored("bad", "reason") == ["missing_pair"]
    assert stored("view", "open_price") + stored("true", "open_price") == [99, 100]
    assert stored("topics", "topic") == ["t", "t_price_anomalies"]
    assert "change in price was detected for AAA!" in capsys.readouterr().out
    assert stored("history", "percent_change_last_price") == [-1, 0]
    assert stored("runs", "run_id", "status") == [(1, "rolled_back"), (2, "committed")]


def test_run_command_runs_all_jobs(run, stored, landed):
    run("run --landing @landing --root @out --until 2025-02-10T12:01Z")
    assert stored("out/daily_view", "close_price") == [100]
    assert stored("out/topics", "as_of") == [at_minute(-5), NOON]


def test_live_pipeline_and_table_compaction(spark, at, run, stored, landed):
    run("live --landing @landing --root @out --coins aaa --threshold 1")
    alert_text = "Alert: a significant percentual change in price was detected for AAA!"
    assert stored("out/alerts", "as_of", "percent_change", "alert_text") == [
        (NOON, -1, alert_text)
    ]
    land_responses(
        make_responses_df(response(3, [ticker(at_minute(-2), last=101)])), at("landing")
    )
    run("live --landing @landing --root @out --coins aaa --threshold 1")
    run("compact --table @out/alerts --fold alerts")
    run("compact --table @out/changes --fold changes")
    assert (stored("out/alerts", "as_of"), stored("out/changes", "n_ticks")) == (
        [],
        [0, 1, 2],
    )


def test_prints_one_line_per_alert(spark, at, run, stored, capsys):
    tickers = [
        ticker(at_minute(minute), base=f"C{n}", last=-minute)
        for n in range(50)
        for minute in (-8, -3)
    ]
    land_responses(make_responses_df(response(1, tickers)), at("landing"))
    run("run --landing @landing --root @out")
    assert "50 alert lines" in capsys.readouterr().out
    run("alerts --topics @out/topics --since 2025-02-10")
    run("monitor --table @out/ticks --topics @topics --as-of 2025-02-10T12:00")
    assert capsys.readouterr().out.count("was detected for C") == 100
    assert [stored(name, "count(alert_text)") for name in ("topics", "out/topics")] == [
        [50],
        [50],
    ]


def test_kafka_producer_options_are_passed_to_broker(run, landed):
    with patch.object(Kafka, "send", autospec=True) as mock_send:
        run(
            "run --landing @landing --root @out --kafka made.up:1 --kafka-option client.id=a=b"
        )
    assert mock_send.call_args.args[0] == Kafka("made.up:1", {"kafka.client.id": "a=b"})


def test_table_maintenance_commands(at, run, stored, capsys):
    for tick_id in (1, 2):
        ticks(tick(NOON), first_id=tick_id).write.parquet(at(f"new{tick_id}"))
        run(f"append --increment @new{tick_id} --table @ticks")
        run(f"upsert --increment @new{tick_id} --table @snapshots")
    run("layout --table @ticks --store @by_asset")
    run("compact --table @ticks")
    run("archive --table @ticks --archive @archive --keep-days 1 --today 2025-02-12")
    run("unused --table @ticks")

    assert [stored(name, "id") for name in ("ticks", "archive", "by_asset")] == [
        [],
        [1, 2],
        [1, 2],
    ]
    assert stored("snapshots", "id") == [2]
    assert len(capsys.readouterr().out.splitlines()) == 3


def test_stream_and_query_commands(spark, at, run, stored):
    ticks(tick(NOON, 7)).write.parquet(at("data/ticks.parquet"))
    run("stream quotes --feed @data/ticks.parquet --output @quotes --checkpoint @done")
    run("query ohlcv_daily --data @data --output @bars")
    assert stored("quotes", "last_price") == [7]
    assert collect_sorted_values(spark.read.parquet(at("bars")), "close_price") == [7]


def test_builtin_queries_are_listed_with_descriptions(run, capsys):
    run("queries")
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert {"ohlcv_daily", "stream_ingest"} <= set(descriptions)
    assert all(description.endswith(".") for description in descriptions.values())
