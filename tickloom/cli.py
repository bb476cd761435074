"""Run the jobs from a shell or a scheduler: ``python -m tickloom <command> --help``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tickloom.deployment import JOBS, Deployment, run_jobs
from tickloom.functions.clock import from_epoch_micros, utc_date
from tickloom.jobs import databases, ingest, layouts, merge, monitor, upkeep, views
from tickloom.operators.changes import DEFAULT_RULE, Rule, merge_comparisons
from tickloom.operators.messages import MAIN_TOPIC, format_alert_lines, anomaly_topics
from tickloom.plans import discover_queries
from tickloom.schema import SERIES_KEY
from tickloom.session import build_session
from tickloom.sources.database import Database, Export
from tickloom.sources.feed import stream_ticks
from tickloom.sources.landing import read_responses, stream_responses
from tickloom.sources.table import Table
from tickloom.sources.ticks import read_ticks
from tickloom.sources.topics import Kafka, Topics
from tickloom.streaming import alerts, sessions, tables
from tickloom.streaming.ingest import ingest_and_alert, ingest_stream

Command = Callable[[SparkSession, Namespace], None]


def _run(spark: SparkSession, args: Namespace) -> None:
    """Run ingestion, the daily view refresh and monitoring incrementally."""
    deployment = Deployment(
        args.landing,
        args.root,
        coins=args.coins,
        drop_repeats=args.drop_repeats,
        rule=_build_rule(args),
        topic=args.topic,
        broker=_build_kafka_config(args),
        archive=args.archive,
    )
    if (lines_df := run_jobs(spark, deployment, args.jobs, args.until)) is not None:
        print(f"{lines_df.count()} alert lines stored in {deployment.topics.location}")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append newly landed responses to the tick table and quarantine invalid records."""
    responses_df = stream_responses(
        spark, args.landing, args.coins, args.files_per_batch
    )
    job = ingest_stream(responses_df, args.table, args.quarantine, args.drop_repeats)
    job.start(args.checkpoint, args.every).awaitTermination()


def _live(spark: SparkSession, args: Namespace) -> None:
    """Ingest landed responses and maintain a price alert table in a single stream."""
    responses_df = stream_responses(
        spark, args.landing, args.coins, args.files_per_batch
    )
    output_paths = (
        f"{args.root}/{name}" for name in ("ticks", "quarantine", "changes", "alerts")
    )
    job = ingest_and_alert(responses_df, *output_paths, _build_rule(args))
    job.start(f"{args.root}/live_progress", args.every).awaitTermination()


def _ingest_runs(spark: SparkSession, args: Namespace) -> None:
    """Ingest each run atomically and log its status."""
    responses_df = read_responses(spark, args.landing, since=args.since)
    ingest.ingest_runs_atomically(responses_df, args.table, args.run_log)


def _view(spark: SparkSession, args: Namespace) -> None:
    """Create or refresh the materialized view of daily bars."""
    refresh = views.refresh_changed_days if args.incremental else views.refresh_view
    refresh(spark, args.table, args.view, args.open, args.archive)


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Publish each series' change as of a timestamp, and store and print the alert lines."""
    publisher = Topics(args.topics, _build_kafka_config(args))
    lines_df = monitor.monitor(
        spark, args.table, publisher, args.as_of, _build_rule(args), args.topic
    )
    print(f"{_print_alert_lines(lines_df)} alert lines stored in {args.topics}")


def _monitor_runs(spark: SparkSession, args: Namespace) -> None:
    """Publish each unpublished run in a Parquet log of scheduler attempts."""
    attempts_df = spark.read.parquet(args.runs)
    publisher = Topics(args.topics, _build_kafka_config(args))
    lines_df = monitor.monitor_scheduled(
        attempts_df, args.table, publisher, _build_rule(args), args.topic
    )
    print(f"{lines_df.count()} alert lines stored in {args.topics}")


def _alerts(spark: SparkSession, args: Namespace) -> None:
    """Print the stored line for each published alert."""
    since = args.since or date.min
    messages_df = Topics(args.topics).read(
        spark, anomaly_topics(args.topic).values(), since
    )
    lines_df = format_alert_lines(messages_df, args.topic)
    _print_alert_lines(lines_df.filter(f"{utc_date('as_of')} >= DATE '{since}'"))


def _backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill monitoring results for every window in the full history or a date range."""
    monitor.backfill(spark, args.table, args.history, _build_rule(args), args.days)


_STREAMING_JOBS = {
    "dedup": lambda df, args: tables.deduplicate_tick_stream(df, args.output),
    "bars": lambda df, args: tables.maintain_daily_view(df, args.output),
    "changes": lambda df, args: tables.maintain_changes(
        df, args.output, _build_rule(args)
    ),
    "quotes": lambda df, args: tables.upsert_latest_quotes(df, args.output),
    "sessions": lambda df, args: sessions.track_sessions(df, args.output),
    "routing": lambda df, args: alerts.route_alerts(
        df,
        Topics(args.output, _build_kafka_config(args)),
        _build_rule(args),
        args.topic,
    ),
    "cooldown": lambda df, args: alerts.alert_with_cooldown(
        df, f"{args.output}/sent", f"{args.output}/silences", _build_rule(args)
    ),
}


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run the selected streaming job on a tick feed."""
    job = _STREAMING_JOBS[args.job](
        stream_ticks(spark, args.feed, args.files_per_batch), args
    )
    job.start(args.checkpoint, args.every).awaitTermination()


def _append(spark: SparkSession, args: Namespace) -> None:
    """Append an incremental Parquet batch to the tick table, skipping existing IDs."""
    merge.append_unseen_ticks(spark.read.parquet(args.increment), args.table)


def _upsert(spark: SparkSession, args: Namespace) -> None:
    """Upsert an incremental Parquet batch into a table with one row per snapshot."""
    merge.upsert_snapshots(
        spark.read.parquet(args.increment), args.table, not args.daily
    )


def _migrate(spark: SparkSession, args: Namespace) -> None:
    """Import missing ticks from a SQL database into the tick table over JDBC."""
    databases.import_ticks(
        spark, _build_database_config(args), args.source, args.table, args.archive
    )


def _mirror(spark: SparkSession, args: Namespace) -> None:
    """Sync the tick table and daily view to a SQL database in a single transaction."""
    targets = args.tick_target, args.view_target
    databases.export_store(
        spark, args.table, args.view, _build_database_config(args), *targets
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export any stored table to a SQL database atomically."""
    _build_database_config(args).export(
        Export(Table(spark, args.table).read(), args.target, args.replace)
    )


def _layout(spark: SparkSession, args: Namespace) -> None:
    """Write a copy of the ticks partitioned by period and asset."""
    layouts.write_by_asset(read_ticks(spark, args.table), args.store, args.period)


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Move days past the retention period from the tick table to the archive."""
    today = args.today or datetime.now(UTC).date()
    upkeep.archive_old_days(spark, args.table, args.archive, args.keep_days, today)


_COMPACTION_REDUCERS = {"changes": merge_comparisons, "alerts": tables.standing_alerts}


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files of any stored table into fewer, larger files."""
    if args.fold:
        upkeep.fold(spark, args.table, _COMPACTION_REDUCERS[args.fold])
    upkeep.compact(spark, args.table)


def _unused(spark: SparkSession, args: Namespace) -> None:
    """List the directories that a stored table no longer references."""
    print(*Table(spark, args.table).unused_folders(), sep="\n")


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query on a data directory, and show or write its result."""
    result_df = discover_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _queries(spark: SparkSession, args: Namespace) -> None:
    """List the built-in queries and their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name}: {query.__doc__}")


def _build_rule(args: Namespace) -> Rule:
    return Rule(args.window, args.threshold)


def _build_kafka_config(args: Namespace) -> Kafka | None:
    settings = (setting.partition("=") for setting in args.kafka_option)
    return args.kafka and Kafka(
        args.kafka, {f"kafka.{name}": value for name, _, value in settings}
    )


def _print_alert_lines(lines_df: DataFrame) -> int:
    """Print alert lines, fetching one partition at a time, and return the count."""
    sorted_df = lines_df.orderBy("as_of", *SERIES_KEY, "metric")
    count = 0
    output_df = sorted_df.selectExpr(
        "unix_micros(as_of)", "alert_text", "target", "market_name"
    )
    for count, (as_of_micros, line, target, market) in enumerate(
        output_df.toLocalIterator(), 1
    ):
        print(
            f"{from_epoch_micros(as_of_micros).isoformat()} {line} ({target}, {market})"
        )
    return count


def _build_database_config(args: Namespace) -> Database:
    lines = Path(args.credentials).read_text().splitlines() if args.credentials else ()
    return Database(args.url, dict(line.split("=", 1) for line in lines if "=" in line))


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


_OPTIONS = {
    "job": {"choices": list(_STREAMING_JOBS)},
    "name": {"help": "a name that the command 'queries' lists"},
    "--jobs": {"nargs": "+", "choices": JOBS, "default": JOBS},
    "--coins": {"nargs": "+", "help": "read only these coins' folders"},
    "--drop-repeats": {"action": "store_true", "help": "store each snapshot only once"},
    "--every": {
        "type": _minutes,
        "help": "keep running, with a batch every so many minutes",
    },
    "--files-per-batch": {"type": int},
    "--credentials": {
        "help": "a file of JDBC properties, such as user=... and password=..."
    },
    "--daily": {
        "action": "store_true",
        "help": "divide by day and not by hour, for small tables",
    },
    "--fold": {
        "choices": list(_COMPACTION_REDUCERS),
        "help": "first fold a live table of this kind",
    },
    "--replace": {
        "action": "store_true",
        "help": "replace the target's rows instead of adding",
    },
    "--since": {
        "type": date.fromisoformat,
        "help": "leave out the UTC days before this one",
    },
    "--incremental": {
        "action": "store_true",
        "help": "rebuild only the days that changed",
    },
    "--open": {"choices": ("lowest", "first"), "default": "lowest"},
    "--archive": {"help": "the archive, so that archived days keep their bars"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "an ISO-8601 instant; by default now",
    },
    "--until": {
        "type": datetime.fromisoformat,
        "help": "the last mark; by default now",
    },
    "--window": {
        "type": _minutes,
        "default": DEFAULT_RULE.window,
        "help": "in minutes",
    },
    "--threshold": {
        "type": Decimal,
        "default": DEFAULT_RULE.threshold,
        "help": "in percent",
    },
    "--topic": {"default": MAIN_TOPIC},
    "--kafka": {"metavar": "SERVERS", "help": "also send to this broker"},
    "--kafka-option": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a producer setting such as client.id=monitor; may be repeated",
    },
    "--days": {"type": date.fromisoformat, "nargs": 2, "metavar": ("FIRST", "LAST")},
    "--period": {"choices": ("day", "week", "month"), "default": "month"},
    "--keep-days": {"type": int, "default": 30},
    "--today": {"type": date.fromisoformat, "help": "the UTC day to count back from"},
    "--output": {"help": "a new folder for the result as Parquet"},
}

_PUBLISH_OPTIONS = "--window --threshold --topic --kafka --kafka-option"

# Maps each command to its required location arguments and its supported options.
_COMMANDS: dict[Command, tuple[str, str]] = {
    _run: (
        "--landing --root",
        f"--jobs --coins --drop-repeats --archive --until {_PUBLISH_OPTIONS}",
    ),
    _ingest: (
        "--landing --table --quarantine --checkpoint",
        "--coins --drop-repeats --every --files-per-batch",
    ),
    _live: (
        "--landing --root",
        "--coins --every --files-per-batch --window --threshold",
    ),
    _ingest_runs: ("--landing --table --run-log", "--since"),
    _view: ("--table --view", "--incremental --open --archive"),
    _monitor: ("--table --topics", f"--as-of {_PUBLISH_OPTIONS}"),
    _monitor_runs: ("--table --runs --topics", _PUBLISH_OPTIONS),
    _alerts: ("--topics", "--since --topic"),
    _backfill: ("--table --history", "--days --window --threshold"),
    _stream: (
        "--feed --output --checkpoint",
        f"job --every --files-per-batch {_PUBLISH_OPTIONS}",
    ),
    _append: ("--increment --table", ""),
    _upsert: ("--increment --table", "--daily"),
    _migrate: ("--url --source --table", "--credentials --archive"),
    _mirror: ("--table --view --url --tick-target --view-target", "--credentials"),
    _export: ("--table --url --target", "--credentials --replace"),
    _layout: ("--table --store", "--period"),
    _archive: ("--table --archive", "--keep-days --today"),
    _compact: ("--table", "--fold"),
    _unused: ("--table", ""),
    _query: ("--data", "name --output"),
    _queries: ("", ""),
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickloom", description="Market-tick analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, (locations, options) in _COMMANDS.items():
        name = command.__name__.strip("_").replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for location in locations.split():
            subparser.add_argument(location, required=True)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)
