"""Run-level ingestion validation, based on the output of ``tickers.check_tickers``."""

from pyspark.sql import DataFrame

from tickloom.functions.expressions import named_columns


def first_usable_responses(checked_tickers: DataFrame) -> DataFrame:
    """Return the earliest usable response per run and coin; ``response_id`` is null if none exists."""
    first_usable_expr = """min(CASE WHEN usable
        THEN struct(fetched_at, response_id, n_tickers, n_invalid) END)"""
    return (
        checked_tickers.groupBy("run_id", "requested_coin", "response_id", "fetched_at")
        .agg(
            *named_columns(
                usable="bool_and(ticker_no > 0 OR reason IS NULL)",
                n_tickers="count_if(ticker_no > 0)",
                n_invalid="count(reason)",
            )
        )
        .groupBy("run_id", "requested_coin")
        .agg(*named_columns(counted=first_usable_expr))
        .select("run_id", "counted.*")
    )


def validate_runs(selected_responses: DataFrame) -> DataFrame:
    """Compute each run's commit status. Any failed coin or invalid ticker rejects the entire run."""
    status_expr = """CASE
        WHEN bool_or(response_id IS NULL) THEN 'fetch_failed'
        WHEN sum(n_invalid) > 0 THEN 'rolled_back'
        WHEN sum(n_tickers) = 0 THEN 'empty'
        ELSE 'committed' END"""
    return selected_responses.groupBy("run_id").agg(
        *named_columns(
            status=status_expr,
            n_tickers="coalesce(sum(n_tickers), 0)",
            n_invalid="coalesce(sum(n_invalid), 0)",
        )
    )
