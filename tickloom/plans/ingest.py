"""Ingestion of API responses into the tick table, and API data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from tickloom.deployment import Deployment, daily_report, run_jobs
from tickloom.jobs import ingest
from tickloom.jobs.views import read_view
from tickloom.operators import api_reports, batches, listings, tickers
from tickloom.operators.profiles import response_yield
from tickloom.operators.snapshots import get_max_id
from tickloom.plans.bars import DAILY_BARS_SQL
from tickloom.plans.monitoring import CHANGES_AT_MARKS_SQL
from tickloom.schema import FLAG, NESTED_OBJECTS, TEXT, TICKER_FIELDS, TIME, TickerField
from tickloom.sources.dataset import load
from tickloom.sources.landing import land_responses, read_responses
from tickloom.sources.table import Table
from tickloom.streaming.replay import (
    split_into_deliveries,
    simulate_crash_before_commit,
)
from tickloom.workspace import checkpoint_dataframe, make_output_path

_FIELD_NAMES = [field.column for field in TICKER_FIELDS]


def _create_deployment(spark: SparkSession, drop_repeats: bool = False) -> Deployment:
    output_dir = make_output_path(spark, "ingest")
    return Deployment(f"{output_dir}/landing", output_dir, drop_repeats=drop_repeats)


def _create_seeded_deployment(
    spark: SparkSession, data_dir: str, drop_repeats: bool = False
) -> Deployment:
    deployment = _create_deployment(spark, drop_repeats)
    land_responses(load(spark, data_dir, "api_responses"), deployment.landing)
    return deployment


def _parse_iso_timestamp(text_expr: str) -> str:
    return rf"if(regexp_matches({text_expr}, '^\d{{4}}-\d\d-\d\d'), try({text_expr}::TIMESTAMPTZ), NULL)"


def _try_cast_field(field: TickerField) -> str:
    text_expr = f"(ticker ->> '$.{field.path}')"
    if field.type == FLAG:
        return f"if(json_exists(ticker, '$.{field.path}'), {text_expr} = 'true', false)"
    return (
        _parse_iso_timestamp(text_expr)
        if field.type == TIME
        else f"try({text_expr}::{field.type.simpleString()})"
    )


def _has_type_mismatch(field: TickerField) -> str:
    type_expr = f"json_type(ticker, '$.{field.path}')"
    if field.type == FLAG:
        return f"{type_expr} NOT IN ('BOOLEAN', 'NULL')"
    if field.type == TEXT:
        return f"{type_expr} NOT IN ('VARCHAR', 'NULL')"
    return f"{type_expr} IN ('OBJECT', 'ARRAY') OR {type_expr} != 'NULL' AND {field.column} IS NULL"


PARSED_RESPONSES_SQL = """
SELECT *, CASE WHEN http_status != 200 THEN 'http_error'
               WHEN json_valid(body) IS NOT TRUE THEN 'malformed'
               WHEN try(json_type(body, '$.tickers')) IS DISTINCT FROM 'ARRAY' THEN 'no_tickers'
               WHEN try(json_array_length(body, '$.tickers')) = 0 THEN 'empty'
               ELSE 'ok' END AS outcome,
       outcome IN ('ok', 'empty') AS usable,
       if(usable, try(json_extract(body, '$.tickers[*]')), []) AS tickers
FROM api_responses
"""
EXPLODED_TICKERS_SQL = f"""
SELECT run_id, response_id, coin_id AS asked, fetched_at, unnest(tickers) AS ticker,
       generate_subscripts(tickers, 1)::INT AS ticker_no
FROM ({PARSED_RESPONSES_SQL})
"""
_LENGTH_LIMITED_COLUMNS = [
    f.column for f in TICKER_FIELDS if f.type == TEXT and f.column != "trade_url"
]
_NON_OBJECT_CHECKS = [
    f"json_type(ticker, '$.{name}') NOT IN ('OBJECT', 'NULL')"
    for name in NESTED_OBJECTS
]
CHECKED_TICKERS_SQL = f"""
SELECT *, CASE WHEN base IS NULL OR target IS NULL THEN 'missing_pair'
               WHEN timestamp IS NULL OR last_traded_at IS NULL OR last_fetch_at IS NULL
                   THEN 'bad_time'
               WHEN {" OR ".join(f"length({name}) > 500" for name in _LENGTH_LIMITED_COLUMNS)}
                   THEN 'too_long'
               WHEN {" OR ".join([*map(_has_type_mismatch, TICKER_FIELDS), *_NON_OBJECT_CHECKS])}
                   THEN 'bad_value' END AS reason
FROM (SELECT *, {", ".join(f"{_try_cast_field(f)} AS {f.column}" for f in TICKER_FIELDS)}
      FROM ({EXPLODED_TICKERS_SQL}))
"""


def ingest_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed responses and return the validated, typed rows appended to the tick table."""
    deployment = _create_seeded_deployment(spark, data_dir)
    ingest.ingest(
        read_responses(spark, deployment.landing),
        deployment.table,
        deployment.quarantine,
    )
    return (
        Table(spark, deployment.table)
        .read()
        .selectExpr("response_id", "ticker_no", *_FIELD_NAMES)
    )


VALID_TICKERS_SQL = f"""
SELECT response_id, ticker_no, {", ".join(_FIELD_NAMES)}
FROM ({CHECKED_TICKERS_SQL}) WHERE reason IS NULL
"""


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid responses and tickers and return them with their rejection reasons."""
    quarantine_path = make_output_path(spark, "quarantine")
    ingest.quarantine_invalid(load(spark, data_dir, "api_responses"), quarantine_path)
    return Table(spark, quarantine_path).read().drop("fetched_at")


# Exclude the payload because engines serialize JSON differently.
REJECTION_REASONS_SQL = f"""
SELECT response_id, ticker_no, asked AS coin_id, reason
FROM ({CHECKED_TICKERS_SQL}) WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, 0, coin_id, if(outcome = 'http_error', outcome, 'bad_body')
FROM ({PARSED_RESPONSES_SQL}) WHERE NOT usable
"""


def ingest_all_or_nothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each run atomically and return its status.

    A single failed coin fetch or invalid ticker rejects the entire run.
    """
    output_dir = make_output_path(spark, "whole-runs")
    table_path = f"{output_dir}/ticks"
    run_log_path = f"{output_dir}/runs"
    ingest.ingest_runs_atomically(
        load(spark, data_dir, "api_responses"), table_path, run_log_path
    )
    return ingest.get_run_statuses(spark, table_path, run_log_path)


RUN_STATUSES_SQL = f"""
WITH counted AS (
    FROM ({PARSED_RESPONSES_SQL}) QUALIFY row_number()
        OVER (PARTITION BY run_id, coin_id ORDER BY usable DESC, fetched_at, response_id) = 1
), runs AS (
    SELECT run_id, bool_and(usable) AS fetched, sum(len(tickers))::BIGINT AS n_tickers,
           coalesce(sum(invalid), 0)::BIGINT AS n_invalid
    FROM counted LEFT JOIN (SELECT response_id, count(reason) AS invalid
                            FROM ({CHECKED_TICKERS_SQL}) GROUP BY ALL) USING (response_id)
    GROUP BY ALL
)
SELECT run_id, CASE WHEN NOT fetched THEN 'fetch_failed' WHEN n_invalid > 0 THEN 'rolled_back'
                    WHEN n_tickers = 0 THEN 'empty' ELSE 'committed' END AS status,
       n_tickers, n_invalid, if(status = 'committed', n_tickers, 0) AS n_written
FROM runs
"""


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incrementally and summarize the ticks written per response.

    Covers three increments, recovery from a simulated crash and a rerun with no new data.
    """
    deployment = _create_deployment(spark)
    increments = split_into_deliveries(
        load(spark, data_dir, "api_responses"), "response_id"
    )
    for increment in increments:
        land_responses(increment, deployment.landing)
        if increment is increments[1]:
            simulate_crash_before_commit(
                deployment.ingest_job(spark), deployment.ingest_progress
            )
        run_jobs(spark, deployment, ["ingest"])
    run_jobs(spark, deployment, ["ingest"])
    return response_yield(Table(spark, deployment.table).read())


RESPONSE_YIELD_SQL = f"""
SELECT response_id, count(*) AS n_ticks, sum(last_price) AS price_sum,
       max(timestamp) AS last_timestamp
FROM ({VALID_TICKERS_SQL}) GROUP BY ALL
"""


def responses_to_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily bars view from the landed responses' deduplicated snapshots.

    The jobs run twice to exercise idempotency: the rerun must not change the view.
    """
    deployment = _create_seeded_deployment(spark, data_dir, drop_repeats=True)
    run_jobs(spark, deployment, ["ingest", "view"])
    run_jobs(spark, deployment, ["ingest", "view"])
    return read_view(spark, deployment.view)


RESPONSE_BARS_SQL = f"""
WITH ticks AS (
    SELECT *, [response_id, ticker_no] AS id FROM ({VALID_TICKERS_SQL})
    QUALIFY id = min(id) OVER (PARTITION BY base, target, market_identifier, timestamp)
) {DAILY_BARS_SQL}
"""


def run_all_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion, view refresh and monitoring in order and report their daily output counts."""
    deployment = _create_seeded_deployment(spark, data_dir)
    run_jobs(spark, deployment)
    return daily_report(spark, deployment)


DAILY_OUTPUTS_SQL = f"""
WITH ticks AS MATERIALIZED ({VALID_TICKERS_SQL})
FROM (SELECT timestamp::DATE AS day, count(*) AS n_ticks,
             count(DISTINCT (base, target, market_name)) AS n_bars
      FROM ticks GROUP BY ALL)
JOIN (SELECT (as_of - INTERVAL 5 MINUTE)::DATE AS day, count(*) AS n_messages,
             count(*) FILTER (price_alert) AS price_alerts,
             count(*) FILTER (volume_alert) AS volume_alerts
      FROM ({CHANGES_AT_MARKS_SQL}) GROUP BY ALL) USING (day)
"""


def coin_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize responses per tracked coin, reading only those coins' landing directories."""
    deployment = _create_seeded_deployment(spark, data_dir)
    tracked_coins = load(spark, data_dir, "tracked_coins").select("coin_id")
    responses = read_responses(
        spark, deployment.landing, {row.coin_id for row in tracked_coins.collect()}
    )
    return api_reports.summarize_coin_deliveries(responses, tracked_coins)


COIN_DELIVERIES_SQL = f"""
SELECT coin_id, count(response_id) AS n_responses, count(*) FILTER (usable) AS n_usable,
       coalesce(sum(len(tickers)), 0)::BIGINT AS n_tickers, coalesce(max(markets), 0) AS n_markets,
       max(fetched_at) FILTER (usable) AS last_usable_at
FROM (SELECT DISTINCT coin_id FROM tracked_coins)
LEFT JOIN ({PARSED_RESPONSES_SQL}) USING (coin_id)
LEFT JOIN (SELECT asked AS coin_id, count(DISTINCT ticker ->> '$.market.identifier') AS markets
           FROM ({EXPLODED_TICKERS_SQL}) GROUP BY ALL) USING (coin_id)
GROUP BY ALL
"""


def flatten_fetch_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each run's per-coin ticker arrays into rows in the tick table's column order."""
    return batches.flatten_batches(load(spark, data_dir, "fetch_batches"))


def _flatten_field(field: TickerField) -> str:
    field_expr = f"ticker.{field.path}"
    return {
        FLAG: f"coalesce({field_expr}, false)",
        TIME: _parse_iso_timestamp(field_expr),
    }.get(field.type, field_expr)


BATCH_TICKERS_SQL = """
SELECT *, unnest(coin.tickers) AS ticker, generate_subscripts(coin.tickers, 1)::INT AS ticker_no
FROM (SELECT batch_id, fetched_at, unnest(coins) AS coin,
             generate_subscripts(coins, 1)::INT AS coin_no
      FROM fetch_batches)
"""
FLAT_BATCHES_SQL = f"""
SELECT batch_id, coin_no, ticker_no, {", ".join(f"{_flatten_field(f)} AS {f.column}" for f in TICKER_FIELDS)}
FROM ({BATCH_TICKERS_SQL}) WHERE ticker IS NOT NULL
"""


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential IDs to fetched tickers in arrival order, after the tick table's max ID."""
    max_id = get_max_id(load(spark, data_dir, "ticks"))
    return batches.assign_ticker_ids(load(spark, data_dir, "fetch_batches"), max_id)


SERIAL_IDS_SQL = f"""
SELECT (SELECT coalesce(max(id), 0) FROM ticks)
           + row_number() OVER (ORDER BY fetched_at, batch_id, coin_no, ticker_no) AS id,
       batch_id, coin_no, ticker_no, ticker.base, ticker.target
FROM ({BATCH_TICKERS_SQL}) WHERE ticker.base IS NOT NULL AND ticker.target IS NOT NULL
"""


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed, malformed, empty and successful responses per coin and day."""
    return api_reports.summarize_response_outcomes(
        load(spark, data_dir, "api_responses")
    )


RESPONSE_OUTCOMES_SQL = f"""
SELECT coin_id, fetched_at::DATE AS day, outcome, count(*) AS n_responses,
       count(DISTINCT run_id) AS n_runs, sum(len(tickers))::BIGINT AS n_tickers
FROM ({PARSED_RESPONSES_SQL}) GROUP BY ALL
"""


def polling_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new and total valid ticker counts per coin and day to help tune polling intervals."""
    checked_tickers = checkpoint_dataframe(
        tickers.check_tickers(load(spark, data_dir, "api_responses"))
    )
    return api_reports.compute_polling_yield(checked_tickers)


POLLING_YIELD_SQL = f"""
SELECT asked AS coin_id, fetched_at::DATE AS day, count(*) AS n_tickers,
       count(*) FILTER (sighting = 1) AS n_new,
       avg(epoch_us(fetched_at) - epoch_us(timestamp)) FILTER (sighting = 1) / 1e6
           AS mean_age_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY asked, base, target, market_identifier, timestamp
                                   ORDER BY fetched_at) AS sighting
      FROM ({CHECKED_TICKERS_SQL}) WHERE reason IS NULL)
GROUP BY ALL
"""


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ticker schema drift: unknown fields, observed types, missing fields and nulls."""
    return api_reports.detect_schema_drift(load(spark, data_dir, "api_responses"))


_KNOWN_PATHS = [
    *(f.path for f in TICKER_FIELDS),
    "market",
    "converted_last",
    "converted_volume",
]
SCHEMA_DRIFT_SQL = f"""
WITH objects AS MATERIALIZED (FROM ({EXPLODED_TICKERS_SQL}) WHERE json_type(ticker) = 'OBJECT'),
members AS (SELECT *, unnest(json_keys(ticker)) AS path FROM objects),
paths AS (
    FROM members
    UNION SELECT * REPLACE (path || '.' || unnest(json_keys(ticker, '$.' || path)) AS path)
          FROM members
    UNION SELECT *, unnest({_KNOWN_PATHS}) FROM objects
)
SELECT path, CASE WHEN type IS NULL THEN 'absent' WHEN type = 'VARCHAR' THEN 'string'
                  WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                  ELSE lower(type) END AS kind,
       path IN {_KNOWN_PATHS} AS known, count(*) AS n_tickers,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT *, json_type(ticker, '$.' || path) AS type FROM paths) GROUP BY ALL
"""


def listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect listed, delisted and relisted pairs, ignoring failed or empty polls."""
    return listings.detect_listing_changes(load(spark, data_dir, "api_responses"))


LISTING_CHANGES_SQL = f"""
WITH held AS MATERIALIZED (
    SELECT DISTINCT response_id, asked AS coin_id, fetched_at, ticker ->> '$.base' AS base,
           ticker ->> '$.target' AS target, ticker ->> '$.market.identifier' AS market_identifier,
           fetched_at AS seen
    FROM ({EXPLODED_TICKERS_SQL})
    WHERE json_type(ticker, '$.base') = 'VARCHAR' AND json_type(ticker, '$.target') = 'VARCHAR'
        AND json_type(ticker, '$.market.identifier') = 'VARCHAR'
)
SELECT response_id, coin_id, fetched_at, base, target, market_identifier,
       CASE WHEN seen IS NULL THEN 'dropped' WHEN max(seen) OVER earlier IS NULL THEN 'new'
            ELSE 'returned' END AS change_type,
       max(seen) OVER earlier AS last_seen_at
FROM (SELECT DISTINCT response_id, coin_id, fetched_at FROM held)
JOIN (SELECT DISTINCT coin_id, base, target, market_identifier FROM held) USING (coin_id)
LEFT JOIN held USING (response_id, coin_id, fetched_at, base, target, market_identifier)
WINDOW polls AS (
    PARTITION BY coin_id, base, target, market_identifier ORDER BY fetched_at, response_id
), earlier AS (polls ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY (seen IS NULL) != (lag(seen) OVER polls IS NULL)
"""
