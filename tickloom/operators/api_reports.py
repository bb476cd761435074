"""Reports on ticker API responses: failures, polling yield per coin, and schema drift."""

from pyspark.sql import DataFrame

from tickloom.functions.clock import elapsed_micros, utc_date
from tickloom.functions.expressions import named_columns, over
from tickloom.operators.responses import USABLE, parse_responses
from tickloom.operators.tickers import VALID
from tickloom.schema import SNAPSHOT_KEY, TICKER_FIELDS

_DECLARED = sorted(
    {path for f in TICKER_FIELDS for path in (f.path, f.path.partition(".")[0])}
)
_DECLARED_PATHS = f"array({', '.join(map(repr, _DECLARED))})"


def summarize_response_outcomes(responses: DataFrame) -> DataFrame:
    """Count responses, runs and tickers per coin, UTC day and outcome."""
    return (
        parse_responses(responses)
        .groupBy("coin_id", *named_columns(day=utc_date("fetched_at")), "outcome")
        .agg(
            *named_columns(
                n_responses="count(*)",
                n_runs="count(DISTINCT run_id)",
                n_tickers="sum(n_tickers)",
            )
        )
    )


def summarize_coin_deliveries(responses: DataFrame, coins: DataFrame) -> DataFrame:
    """Summarize the responses for each coin in ``coins``; coins without responses get zero counts."""
    # Count each response only on its first exploded row, so one pass counts responses and markets.
    is_first_row = "coalesce(position, 0) = 0"
    coin_stats = (
        parse_responses(responses)
        .selectExpr("*", "posexplode_outer(tickers) AS (position, ticker)")
        .selectExpr(
            "*", "try_variant_get(ticker, '$.market.identifier', 'string') AS market"
        )
        .groupBy("coin_id")
        .agg(
            *named_columns(
                n_responses=f"count_if({is_first_row})",
                n_usable=f"count_if({is_first_row} AND {USABLE})",
                n_tickers="count(position)",
                n_markets="count(DISTINCT market)",
                last_usable_at=f"max(CASE WHEN {USABLE} THEN fetched_at END)",
            )
        )
    )
    count_columns = ("n_responses", "n_usable", "n_tickers", "n_markets")
    return (
        coins.select("coin_id")
        .distinct()
        .join(coin_stats, "coin_id", "left")
        .selectExpr(
            "coin_id",
            *(f"coalesce({c}, 0) AS {c}" for c in count_columns),
            "last_usable_at",
        )
    )


def compute_polling_yield(validated_tickers: DataFrame) -> DataFrame:
    """Count total and new valid tickers per requested coin and UTC fetch date.

    A ticker is new if no earlier response for that coin contained its snapshot. ``mean_age_seconds``
    is the mean age of new tickers at fetch time. A low yield means the coin is polled too often.
    """
    snapshot_keys = ("requested_coin", *SNAPSHOT_KEY)
    return (
        validated_tickers.filter(VALID)
        .groupBy(*snapshot_keys, *named_columns(day=utc_date("fetched_at")))
        .agg(*named_columns(copies="count(*)", seen_at="min(fetched_at)"))
        .selectExpr("*", f"day = min(day) {over(reversed(snapshot_keys))} AS is_new")
        .groupBy(*named_columns(coin_id="requested_coin"), "day")
        .agg(
            *named_columns(
                n_tickers="sum(copies)",
                n_new="count_if(is_new)",
                mean_age_seconds=f"avg(if(is_new, {elapsed_micros('timestamp', 'seen_at')}, NULL)) / 1e6",
            )
        )
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count tickers by field path (up to one level of nesting) and JSON type.

    Declared paths missing from a ticker are counted with ``kind`` set to ``absent``. Tickers are
    grouped by schema first, so only one sample per schema needs to be flattened.
    """
    schema_expr = r"regexp_replace(schema_of_variant(ticker), r': (DECIMAL\(\d+,\d+\)|BIGINT)', ': N')"
    time_range_aggs = {"since": "min(fetched_at)", "until": "max(fetched_at)"}
    missing_fields = f"""transform(array_except({_DECLARED_PATHS}, present.path),
        path -> named_struct('path', path, 'kind', 'absent'))"""
    return (
        parse_responses(responses)
        .selectExpr("fetched_at", "explode_outer(tickers) AS ticker")
        .selectExpr("*", f"{schema_expr} AS shape")
        .groupBy(*named_columns(sort_key="xxhash64(shape)"), "shape")
        .agg(
            *named_columns(ticker="any_value(ticker)", n="count(*)", **time_range_aggs)
        )
        .selectExpr("*", f"{_paths_and_kinds('ticker')} AS present")
        .selectExpr("*", f"inline(concat(present, {missing_fields}))")
        .groupBy(
            "path",
            "kind",
            *named_columns(known=f"array_contains({_DECLARED_PATHS}, path)"),
        )
        .agg(
            *named_columns(
                n_tickers="sum(n)", first_seen="min(since)", last_seen="max(until)"
            )
        )
    )


def _paths_and_kinds(ticker: str) -> str:
    """Build SQL listing the ``path`` and ``kind`` of each field and direct subfield; null for non-objects."""

    def object_entries(value: str) -> str:
        return f"map_entries(try_variant_get({value}, '$', 'map<string, variant>'))"

    def field_struct(path: str, value: str) -> str:
        json_type = f"""CASE substring_index(schema_of_variant({value}), '<', 1)
            WHEN 'VOID' THEN 'null' WHEN 'STRING' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END"""
        return f"named_struct('path', {path}, 'kind', {json_type})"

    nested_fields = f"""transform(coalesce({object_entries("member.value")}, array()),
        child -> {field_struct("concat(member.key, '.', child.key)", "child.value")})"""
    return f"""array_distinct(flatten(transform({object_entries(ticker)},
        member -> array_append({nested_fields}, {field_struct("member.key", "member.value")}))))"""
