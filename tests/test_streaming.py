"""Tests for streaming jobs, restarted after a crash between sink write and checkpoint commit."""

import os
import time
from datetime import UTC, datetime
from pathlib import Path

import pytest

from tests.building import (
    MICROSECOND,
    NOON,
    at_minute,
    response,
    make_responses_df,
    tick,
    ticker,
    ticks,
)
from tests.comparing import collect_sorted_values
from tickloom.functions.clock import DAY, MINUTE
from tickloom.operators.alerts import alerts_at_marks
from tickloom.operators.messages import decode_messages
from tickloom.sources.feed import deliver_ticks, stream_ticks
from tickloom.sources.landing import land_responses, stream_responses
from tickloom.sources.table import Table
from tickloom.sources.topics import Topics
from tickloom.streaming import alerts, ingest, sessions, tables
from tickloom.streaming.job import StreamJob
from tickloom.streaming.replay import (
    split_into_deliveries,
    replay_ticks,
    simulate_crash_before_commit,
    with_delivery,
)
from tickloom.workspace import get_shared_folder


@pytest.fixture
def play(spark, at):
    """Return a helper that runs a job on ticks, crashes before commit, then replays the batch."""
    delivered_rows = []

    def run_with_restart(job_factory, *rows: dict) -> None:
        deliver_ticks(ticks(*rows, first_id=len(delivered_rows) + 1), at("feed"))
        delivered_rows.extend(rows)
        job = job_factory(stream_ticks(spark, at("feed")))
        simulate_crash_before_commit(job, at("progress"))
        job.catch_up(at("progress"))

    return run_with_restart


def test_deliveries_contain_every_row_once_in_order(spark):
    ticks_df = ticks(
        *(tick(at_minute(offset // 2)) for offset in range(12)), tick(None)
    )
    batches = [
        collect_sorted_values(df, "timestamp")
        for df in split_into_deliveries(ticks_df, "unix_micros(timestamp)")
    ]
    assert all(batches)
    assert sum(batches, []) == collect_sorted_values(ticks_df, "timestamp")


def test_replay_runs_one_batch_per_delivery_and_deletes_only_its_scratch_dir(spark):
    shared_dir = Path(get_shared_folder(spark))
    batch_sizes = []
    (shared_dir / "kept.txt").touch()
    history_df = with_delivery(ticks(*[tick(NOON)] * 9), "id")
    replay_ticks(
        history_df,
        lambda stream_df: StreamJob(
            stream_df, lambda df, _: batch_sizes.append(df.count())
        ),
    )
    assert batch_sizes == [3, 3, 3]
    assert (shared_dir / "kept.txt").exists() and not list(shared_dir.glob("scratch-*"))


def test_deduplication_keeps_first_occurrence_regardless_of_lateness(spark, at, play):
    def make_job(stream_df):
        return tables.deduplicate_tick_stream(stream_df, at("out"))

    play(
        make_job,
        tick(NOON, 1, market_identifier=None),
        tick(at_minute(0, 99), 2),
        tick(None, 3),
    )
    play(
        make_job,
        tick(NOON, 4, market_identifier=None),
        tick(at_minute(-1), 5),
        tick(at_minute(-1), 6),
    )
    assert collect_sorted_values(Table(spark, at("out")).read(), "last_price") == [
        1,
        2,
        5,
    ]


def test_late_tick_updates_changes_for_its_window_and_the_next(spark, at, play):
    def make_job(stream_df):
        return tables.maintain_changes(stream_df, at("out"))

    def collect_changes():
        changes_df = tables.read_changes(spark, at("out"))
        return collect_sorted_values(changes_df, "as_of", "percent_change_last_price")

    play(make_job, tick(at_minute(706), 100), tick(at_minute(716), 100))
    assert collect_changes() == [(at_minute(710), 0), (at_minute(720), 0)]
    play(make_job, tick(at_minute(711), 200))
    assert collect_changes() == [
        (at_minute(710), 0),
        (at_minute(715), 100),
        (at_minute(720), -50),
    ]


def test_latest_quote_upsert_ignores_stale_ticks_within_and_across_batches(
    spark, at, play
):
    def make_job(stream_df):
        return tables.upsert_latest_quotes(stream_df, at("out"))

    deliver_ticks(ticks(tick(NOON, 1, id=50)), at("feed"))
    play(make_job, tick(NOON, 2, id=50), tick(NOON, 3, id=49))
    play(
        make_job,
        tick(at_minute(-1), 4, id=51),
        tick(at_minute(1), None, id=52),
        tick(NOON, 5, id=50),
    )
    assert collect_sorted_values(
        Table(spark, at("out")).read(), "id", "last_price"
    ) == [(50, 1)]


def test_window_is_published_on_close_and_never_revised(spark, at, play):
    def make_job(stream_df):
        return alerts.route_alerts(stream_df, publisher, topic="t")

    def collect_published():
        return collect_sorted_values(
            decode_messages(publisher.read(spark)), "as_of", "topic", "avg_last_price"
        )

    publisher = Topics(at("topics"))
    play(
        make_job,
        tick(at_minute(1), 100),
        tick(at_minute(6), 110),
        tick(at_minute(20) - MICROSECOND),
    )
    assert collect_published() == [(at_minute(5), "t", 100)]
    play(make_job, tick(at_minute(20)))
    expected = [
        (at_minute(5), "t", 100),
        (at_minute(10), "t", 110),
        (at_minute(10), "t_price_anomalies", 110),
    ]
    assert collect_published() == expected
    play(make_job, tick(at_minute(2), 999))
    assert collect_published() == expected


def test_cooldown_persists_across_batches_and_restarts(spark, at, play):
    def make_job(stream_df):
        return alerts.alert_with_cooldown(stream_df, at("sent"), at("silences"))

    oscillating_ticks = [
        tick(at_minute(5 * step), 100 + 10 * (step % 2)) for step in range(11)
    ]
    play(make_job, *oscillating_ticks[:7])
    play(make_job, *oscillating_ticks[7:])
    sent_alerts = collect_sorted_values(
        Table(spark, at("sent")).read(), "as_of", "n_suppressed"
    )
    assert sent_alerts == [(at_minute(10), 0), (at_minute(40), 5)]


def test_session_allows_15_minute_gap_and_closes_after_25_minutes(spark, at, play):
    def make_job(stream_df):
        return sessions.track_sessions(stream_df, at("out"))

    def collect_closed_sessions():
        return collect_sorted_values(
            Table(spark, at("out")).read(), "session_start", "session_end", "n_ticks"
        )

    start = NOON + 500 * MICROSECOND
    end = at_minute(15) + 500 * MICROSECOND
    play(make_job, tick(start))
    after_gap = end + 15 * MINUTE + MICROSECOND
    before_close = end + 25 * MINUTE - MICROSECOND
    play(make_job, tick(end), tick(after_gap), tick(before_close))
    assert collect_closed_sessions() == []
    play(make_job, tick(end + 25 * MINUTE, market_identifier=None))
    assert collect_closed_sessions() == [(start, end, 2)]


def test_alert_is_retracted_when_later_tickers_invalidate_it(spark, at):
    output_paths = [at(name) for name in ("ticks", "quarantine", "changes", "alerts")]
    alert_response = response(1, [ticker(), ticker(at_minute(5), last=104), None])
    for api_response, expected in (
        (alert_response, [4]),
        (response(2, [ticker(at_minute(6), last=96)]), []),
    ):
        land_responses(make_responses_df(api_response), at("landing"))
        job = ingest.ingest_and_alert(
            stream_responses(spark, at("landing")), *output_paths
        )
        simulate_crash_before_commit(job, at("progress"))
        job.catch_up(at("progress"))
        assert (
            collect_sorted_values(
                tables.read_price_alerts(spark, output_paths[3]), "percent_change"
            )
            == expected
        )
    assert [Table(spark, path).read().count() for path in output_paths[:2]] == [3, 1]


@pytest.mark.parametrize(
    "deliver, follow",
    [
        (
            lambda row_id, path: deliver_ticks(
                ticks(tick(NOON), first_id=row_id), path
            ),
            stream_ticks,
        ),
        (
            lambda row_id, path: land_responses(
                make_responses_df(response(row_id, [])), path
            ),
            stream_responses,
        ),
    ],
    ids=["feed", "landing"],
)
def test_file_with_old_mtime_is_read_exactly_once(spark, at, deliver, follow):
    def catch_up():
        job = StreamJob(
            follow(spark, at("in")), lambda df, _: seen_rows.extend(df.collect())
        )
        job.catch_up(at("progress"))

    seen_rows = []
    month_ago = time.time() - (30 * DAY).total_seconds()
    deliver(1, at("in"))
    catch_up()
    existing_files = set(Path(at("in")).rglob("part-*"))
    deliver(2, at("in"))
    for file in set(Path(at("in")).rglob("part-*")) - existing_files:
        os.utime(file, (month_ago, month_ago))
    deliver(3, at("in"))
    catch_up()
    catch_up()
    assert sorted(row[0] for row in seen_rows) == [1, 2, 3]


def test_streaming_jobs_handle_extreme_timestamps(spark, at):
    starts = [datetime(year, 6, 1, tzinfo=UTC) for year in (1, 1969, 2300, 9999)]
    rows = [
        tick(t + n * MINUTE, p)
        for t in starts
        for n, p in ((1, 100), (6, 110), (40, 110))
    ]
    history_df = ticks(*rows).selectExpr("*", "(id - 1) div 6 AS delivery")
    publisher = Topics(at("t"))
    replay_ticks(
        history_df,
        lambda stream_df: alerts.route_alerts(stream_df, publisher, topic="t"),
    )
    replay_ticks(
        history_df,
        lambda stream_df: alerts.alert_with_cooldown(
            stream_df, at("sent"), at("quiet")
        ),
    )
    replay_ticks(
        history_df, lambda stream_df: sessions.track_sessions(stream_df, at("up"))
    )

    alert_times = [start + 10 * MINUTE for start in starts]
    assert (
        collect_sorted_values(publisher.read(spark, ["t_price_anomalies"]), "as_of")
        == alert_times
    )
    assert (
        collect_sorted_values(Table(spark, at("sent")).read(), "as_of") == alert_times
    )
    closed_sessions = [
        (t + n * MINUTE, n_ticks) for t in starts for n, n_ticks in ((1, 2), (40, 1))
    ][:-1]
    assert (
        collect_sorted_values(Table(spark, at("up")).read(), "session_start", "n_ticks")
        == closed_sessions
    )


def test_daily_view_computes_each_batch_once(spark, at):
    for first_id in (1, 3):
        deliver_ticks(ticks(tick(NOON), tick(NOON), first_id=first_id), at("feed"))
        job = tables.maintain_daily_view(stream_ticks(spark, at("feed")), at("view"))
        query = job.start(at("progress"))
        query.awaitTermination()
        assert query.lastProgress.numInputRows == 2
