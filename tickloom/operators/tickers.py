"""Flatten, cast and validate nested tickers."""

from pyspark.sql import DataFrame

from tickloom.functions.clock import iso_time
from tickloom.operators.responses import USABLE, parse_responses, original_json
from tickloom.schema import (
    FLAG,
    MAX_TEXT_LENGTH,
    NESTED_OBJECTS,
    TEXT,
    TICKER_FIELDS,
    TIME,
    UNBOUNDED_TEXT_COLUMNS,
    TickerField,
    build_ticker_type,
)

VALID = "ticker_no > 0 AND reason IS NULL"
REJECTED = "reason IS NOT NULL"

_LINEAGE_COLUMNS = (
    "run_id",
    "response_id",
    "requested_coin",
    "fetched_at",
    "n_tickers",
)
# String forms of non-string JSON values that do not start like an object, array or number.
_JSON_LITERALS = ("true", "false", "Infinity")


def check_tickers(responses: DataFrame, *carried: str) -> DataFrame:
    """Explode each response's ``tickers`` array into typed, validated rows.

    ``ticker_no`` is 1-based; a response with no tickers produces one row, numbered 0. ``reason``
    is null unless the row is rejected, in which case ``payload`` holds the ticker or response body.
    Responses are rejected as ``http_error`` or ``bad_body``, tickers as ``missing_pair``,
    ``bad_time``, ``too_long`` or ``bad_value``. There is no shuffle, so row order is preserved.
    ``carried`` lists additional response columns to pass through.

    Materialize the result before filtering it, or Spark will parse each ticker again for the filter.
    """
    raw_type = build_ticker_type(
        lambda field: "variant" if field.type == FLAG else "string"
    )
    return (
        parse_responses(responses, exact_numbers=True)
        .withColumnRenamed("coin_id", "requested_coin")
        .selectExpr(
            *_LINEAGE_COLUMNS,
            *carried,
            "outcome",
            f"CASE WHEN NOT {USABLE} THEN body END AS unusable_body",
            "tickers",
        )
        .selectExpr("*", "posexplode_outer(tickers) AS (position, ticker)")
        .selectExpr("*", f"try_variant_get(ticker, '$', '{raw_type}') AS raw")
        .selectExpr(
            "*", *(f"{_try_cast_field(f)} AS {f.column}" for f in TICKER_FIELDS)
        )
        .selectExpr("*", f"{_rejection_reason()} AS reason")
        .selectExpr(
            *_LINEAGE_COLUMNS,
            *carried,
            "coalesce(position + 1, 0) AS ticker_no",
            *(field.column for field in TICKER_FIELDS),
            "reason",
            f"if({REJECTED}, coalesce({original_json('ticker')}, unusable_body), NULL) AS payload",
        )
    )


def _try_cast_field(field: TickerField) -> str:
    """Build SQL that casts a raw field to its column type, or to null if the cast fails."""
    value = f"raw.{field.path}"
    if field.type == TIME:
        return iso_time(value)
    if field.type == FLAG:
        # As a VARIANT, only a missing flag is SQL NULL; an explicit JSON null becomes NULL when cast.
        return f"if({value} IS NULL, false, try_cast({value} AS BOOLEAN))"
    if field.is_number:
        # Expanding an extreme exponent such as 1e-999999999 would hang or fail the task.
        magnitude = f"abs(try_cast({value} AS DOUBLE))"
        return f"""try_cast(CASE
            WHEN NOT (contains({value}, 'e') OR contains({value}, 'E')) THEN {value}
            WHEN {magnitude} < 1e38 THEN if({magnitude} = 0, '0', {value})
        END AS {field.type.simpleString()})"""
    return value


def _rejection_reason() -> str:
    """Build the SQL expression for a row's rejection reason.

    Once cast to a string, the number 20250210 parses as a date and any value is a valid name.
    Looking up the JSON type is slow, so it is only checked for values whose type is ambiguous.
    """

    def json_type_expr(path: str) -> str:
        return f"schema_of_variant(try_variant_get(ticker, '$.{path}'))"

    time_checks, length_checks = [], []
    value_checks = [
        f"raw.{name} IS NULL AND {json_type_expr(name)} != 'VOID'"
        for name in NESTED_OBJECTS
    ]
    for field in TICKER_FIELDS:
        column = field.column
        raw_value = f"raw.{field.path}"
        is_not_string = f"{json_type_expr(field.path)} != 'STRING'"
        if field.type == TIME:
            time_checks.append(
                f"{column} IS NULL OR octet_length({raw_value}) = 8 AND {is_not_string}"
            )
        elif field.type == FLAG:
            value_checks.append(
                f"schema_of_variant({raw_value}) NOT IN ('BOOLEAN', 'VOID')"
            )
        elif field.type == TEXT:
            is_ambiguous = f"contains('{{[-0123456789', left({column}, 1)) OR {column} IN {_JSON_LITERALS}"
            value_checks.append(f"({is_ambiguous}) AND {is_not_string}")
            if column not in UNBOUNDED_TEXT_COLUMNS:
                length_checks.append(f"length({column}) > {MAX_TEXT_LENGTH}")
        else:
            value_checks.append(f"{column} IS NULL AND {raw_value} IS NOT NULL")
    return f"""CASE
        WHEN outcome = 'http_error' THEN 'http_error'
        WHEN NOT {USABLE} THEN 'bad_body'
        WHEN outcome = 'empty' THEN NULL
        WHEN base IS NULL OR target IS NULL THEN 'missing_pair'
        WHEN {" OR ".join(time_checks)} THEN 'bad_time'
        WHEN {" OR ".join(length_checks)} THEN 'too_long'
        WHEN {" OR ".join(value_checks)} THEN 'bad_value'
    END"""


def get_rejected_tickers(checked_tickers: DataFrame) -> DataFrame:
    """Return the rows rejected by ``check_tickers``, with the requested coin as ``coin_id``."""
    return checked_tickers.filter(REJECTED).selectExpr(
        "response_id",
        "ticker_no",
        "requested_coin AS coin_id",
        "reason",
        "payload",
        "fetched_at",
    )
