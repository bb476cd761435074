"""Operators on fetch batches: each run's per-coin lists of parsed but unvalidated tickers."""

from pyspark.sql import DataFrame

from tickloom.functions.clock import iso_time
from tickloom.operators.numbering import assign_sequential_ids
from tickloom.schema import FLAG, TICKER_FIELDS, TIME, TickerField


def _explode_batch_tickers(batches: DataFrame) -> DataFrame:
    return (
        batches.selectExpr(
            "batch_id", "fetched_at", "posexplode(coins) AS (coin_at, coin)"
        )
        .selectExpr("*", "posexplode(coin.tickers) AS (ticker_at, ticker)")
        .selectExpr(
            "batch_id",
            "fetched_at",
            "coin_at + 1 AS coin_no",
            "ticker_at + 1 AS ticker_no",
            "ticker",
        )
    )


def flatten_batches(batches: DataFrame) -> DataFrame:
    """Flatten the per-coin lists into one row per non-null ticker, without validation."""

    def field_expr(field: TickerField) -> str:
        value = f"ticker.{field.path}"
        if field.type == FLAG:
            return f"coalesce({value}, false)"
        return iso_time(value) if field.type == TIME else value

    return (
        _explode_batch_tickers(batches)
        .filter("ticker IS NOT NULL")
        .selectExpr(
            "batch_id",
            "coin_no",
            "ticker_no",
            *(f"{field_expr(f)} AS {f.column}" for f in TICKER_FIELDS),
        )
    )


def assign_ticker_ids(batches: DataFrame, last_id: int) -> DataFrame:
    """Assign sequential IDs, in arrival order, to tickers with a non-null base and target."""
    sorted_tickers = (
        _explode_batch_tickers(batches)
        .select(
            "fetched_at",
            "batch_id",
            "coin_no",
            "ticker_no",
            "ticker.base",
            "ticker.target",
        )
        .filter("base IS NOT NULL AND target IS NOT NULL")
        .orderBy("fetched_at", "batch_id", "coin_no", "ticker_no")
    )
    return assign_sequential_ids(sorted_tickers.drop("fetched_at"), last_id).rows
