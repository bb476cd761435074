"""Parse raw API responses.

Bodies are parsed once into VARIANT, which, unlike ``from_json``, distinguishes a missing key from
an explicit null and never silently converts a value of the wrong type to null.
"""

from pyspark.sql import DataFrame

from tickloom.schema import TICKER_FIELDS
from tickloom.session import overriding

USABLE = "outcome IN ('ok', 'empty')"

_NUMBER = r"(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)"
_NUMBER_KEYS = "|".join(
    sorted({f.path.rpartition(".")[2] for f in TICKER_FIELDS if f.is_number})
)
# VARIANT stores a number as a double if it has an exponent or more than 38 digits.
_INEXACT = r"(?=\s*+[-0-9.]{1,37}+[eE0-9.])"


def _quote_inexact(json_expr: str) -> str:
    """Quote numeric fields that would lose precision, marking them with trailing spaces that casts ignore."""
    pattern = rf'("(?:{_NUMBER_KEYS})")\s*+:{_INEXACT}\s*+{_NUMBER}'
    return f"""regexp_replace({json_expr}, r'{pattern}', '$1:"$2   "')"""


def original_json(ticker_expr: str) -> str:
    """Build SQL that serializes a ticker to JSON and unquotes the numbers ``parse_responses`` quoted."""
    return f"""regexp_replace(to_json({ticker_expr}), r':"{_NUMBER}   "', ':$1')"""


def parse_responses(responses: DataFrame, exact_numbers: bool = False) -> DataFrame:
    """Parse response bodies, adding ``tickers``, ``outcome`` and ``n_tickers`` columns.

    ``tickers`` is an array of VARIANT, or null if the response is unusable. ``outcome`` is
    ``http_error``, ``malformed``, ``no_tickers``, ``empty`` or ``ok``. With ``exact_numbers``,
    numbers that would be parsed as doubles are quoted to preserve their precision.
    """
    body_expr = _quote_inexact("body") if exact_numbers else "body"
    # The parser ignores content after the first value, so append a sentinel to detect trailing data.
    parse_expr = f"try_parse_json(concat('[', {body_expr}, ',', xxhash64(body), ']'))"
    is_well_formed = "try_variant_get(_parsed, '$[1]', 'bigint') <=> xxhash64(body)"
    tickers_expr = "try_variant_get(_parsed, '$[0].tickers', 'array<variant>')"
    outcome_expr = """CASE
        WHEN NOT http_status <=> 200 THEN 'http_error'
        WHEN NOT _well_formed THEN 'malformed'
        WHEN tickers IS NULL THEN 'no_tickers'
        WHEN size(tickers) = 0 THEN 'empty'
        ELSE 'ok' END"""
    # JSON allows duplicate keys; the last value is kept.
    with overriding(
        responses.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        parsed = responses.selectExpr(
            "*", f"if(http_status = 200, {parse_expr}, NULL) AS _parsed"
        )
    return (
        parsed.selectExpr("*", f"{is_well_formed} AS _well_formed")
        .selectExpr("*", f"CASE WHEN _well_formed THEN {tickers_expr} END AS tickers")
        .selectExpr(
            "*",
            f"{outcome_expr} AS outcome",
            "coalesce(array_size(tickers), 0) AS n_tickers",
        )
        .drop("_parsed", "_well_formed")
    )
