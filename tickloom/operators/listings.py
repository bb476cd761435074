"""Detect pairs that are listed, delisted or relisted in a coin's ticker list."""

from pyspark.sql import DataFrame

from tickloom.functions.expressions import named_columns, over
from tickloom.operators.numbering import assign_sequential_ids
from tickloom.operators.responses import parse_responses
from tickloom.workspace import materialize_as_parquet

LISTING = {"base": "base", "target": "target", "market_identifier": "market.identifier"}
POLLS_PER_BLOCK = 2**16


def detect_listing_changes(responses: DataFrame) -> DataFrame:
    """Find listings that are ``new``, ``dropped`` or ``returned`` since the coin's previous poll.

    Failed or empty responses do not count as polls, so an outage causes no delistings. Each
    listing's polls are sorted within blocks, and one summary row per block links the blocks.
    """
    response_listings = parse_responses(responses).selectExpr(
        "response_id",
        "coin_id",
        "fetched_at",
        f"{_distinct_listings('tickers')} AS listings",
    )
    response_listings = materialize_as_parquet(response_listings, "listings").filter(
        "array_size(listings) > 0"
    )
    sorted_responses = response_listings.drop("listings").orderBy(
        "coin_id", "fetched_at", "response_id"
    )
    polls = assign_sequential_ids(sorted_responses, after=0).rows
    poll_listings = response_listings.join(
        polls.select("response_id", "id"), "response_id"
    ).selectExpr(
        "coin_id",
        "inline(listings)",
        "id",
        "fetched_at",
        f"id div {POLLS_PER_BLOCK} AS block",
    )
    listed_event = "(id AS id, if(before IS NULL, 'new', 'returned') AS kind, before.fetched_at AS seen)"
    delisted_event = "(id + 1 AS id, 'dropped' AS kind, fetched_at AS seen)"
    changes = _with_adjacent_polls(poll_listings).selectExpr(
        "coin_id",
        *LISTING,
        f"""inline(array_compact(array(
            if(before.id = id - 1, NULL, {listed_event}), if(after = id + 1, NULL, {delisted_event}))))""",
    )
    return changes.join(polls, ["coin_id", "id"]).selectExpr(
        *sorted_responses.columns,
        *LISTING,
        "kind AS change_type",
        "seen AS last_seen_at",
    )


def _distinct_listings(tickers: str) -> str:
    """Build SQL for the distinct listings of tickers whose key fields are all JSON strings."""
    string_checks = (
        f"schema_of_variant(try_variant_get(t, '$.{path}')) = 'STRING'"
        for path in LISTING.values()
    )
    field_exprs = (
        f"try_variant_get(t, '$.{path}', 'string') AS {name}"
        for name, path in LISTING.items()
    )
    valid_tickers = f"filter({tickers}, t -> {' AND '.join(string_checks)})"
    return f"array_distinct(transform({valid_tickers}, t -> struct({', '.join(field_exprs)})))"


def _with_adjacent_polls(held: DataFrame) -> DataFrame:
    """Add the previous poll (``before``) and next poll id (``after``) containing each listing."""
    listing_key = ("coin_id", *LISTING)
    poll_struct = "struct(id, fetched_at)"
    across_blocks = over(listing_key, "block")
    within_block = over(("block", *listing_key), "id")
    blocks = (
        held.groupBy("block", *listing_key)
        .agg(
            *named_columns(first="min(id)", id="max(id)", fetched_at="max(fetched_at)")
        )
        .select(
            "block",
            *listing_key,
            *named_columns(
                earlier=f"lag({poll_struct}) {across_blocks}",
                later=f"lead(first) {across_blocks}",
            ),
        )
    )
    return held.join(blocks, ["block", *listing_key]).selectExpr(
        "*",
        f"coalesce(lag({poll_struct}) {within_block}, earlier) AS before",
        f"coalesce(lead(id) {within_block}, later) AS after",
    )
