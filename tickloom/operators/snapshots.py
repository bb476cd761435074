"""Remove duplicate ticks caused by repeated polling and redelivery.

Ticks are shuffled once into time-range partitions, whose count scales with the input, and
deduplicated there by aggregation. Snapshots with too many duplicates for one task are first reduced
map-side, so one stored a billion times costs no more to shuffle than any other.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tickloom.functions.expressions import named_columns, row_hash
from tickloom.operators import slices
from tickloom.operators.pruning import prune_by_range
from tickloom.schema import SNAPSHOT_KEY

# Full-row aggregations sort their input, which is fastest with the timestamp as the leading key.
_BY_SNAPSHOT = SNAPSHOT_KEY[::-1]

_NUM_BUCKETS = 1024
_BUCKET = f"pmod({row_hash(SNAPSHOT_KEY)}, {_NUM_BUCKETS})"


def deduplicate_by_key(
    df: DataFrame, keys: Iterable[str], agg_func: str, order_by: str, **extra: str
) -> DataFrame:
    """Keep one row per key, selected by ``agg_func`` on ``order_by``, and add the ``extra`` aggregates."""
    keys, columns = tuple(keys), df.columns
    value_columns = [name for name in columns if name not in keys and name not in extra]
    return (
        df.groupBy(*keys)
        .agg(
            *named_columns(
                _row=f"{agg_func}(struct({', '.join(value_columns)}), {order_by})",
                **extra,
            )
        )
        .selectExpr(
            *(f"_row.{name}" if name in value_columns else name for name in columns),
            *(name for name in extra if name not in columns),
        )
    )


def deduplicate_snapshots(
    ticks: DataFrame, agg_func: str, order_by: str, **extra: str
) -> DataFrame:
    """Deduplicate by snapshot key, into even time-range partitions that need no rebalance on write.

    Ticks are counted eagerly by hash bucket. The counts determine the number of partitions and
    identify skewed buckets, where a snapshot may have too many duplicates for one task.
    """

    def deduplicate(df: DataFrame) -> DataFrame:
        return deduplicate_by_key(df, _BY_SNAPSHOT, agg_func, order_by, **extra)

    bucket_sizes = dict(ticks.groupBy(*named_columns(bucket=_BUCKET)).count().collect())
    threshold = sum(bucket_sizes.values()) / _NUM_BUCKETS + slices.MAX_TASK_ROWS
    skewed_buckets = ", ".join(
        str(bucket) for bucket, size in bucket_sizes.items() if size > threshold
    )
    num_tasks = slices.choose_task_count(
        ticks.sparkSession, sum(n for n in bucket_sizes.values() if n <= threshold)
    )
    if not skewed_buckets:
        return deduplicate(ticks.repartitionByRange(num_tasks, *_BY_SNAPSHOT))
    non_skewed = ticks.filter(
        f"{_BUCKET} NOT IN ({skewed_buckets})"
    ).repartitionByRange(num_tasks, *_BY_SNAPSHOT)
    deduplicated_skewed = deduplicate(ticks.filter(f"{_BUCKET} IN ({skewed_buckets})"))
    return deduplicate(non_skewed).unionByName(
        deduplicated_skewed.repartitionByRange(*_BY_SNAPSHOT)
    )


def first_ticks(ticks: DataFrame, **extra: str) -> DataFrame:
    """Return the tick with the lowest id for each snapshot, with any ``extra`` aggregates."""
    return deduplicate_snapshots(ticks, "min_by", "id", **extra)


def first_ticks_with_duplicate_stats(ticks: DataFrame) -> DataFrame:
    """Return ``first_ticks`` with a ``copies`` count and a flag for ``conflicting`` prices or volumes."""
    quote_expr = "struct(last_price, volume)"
    has_conflict = f"min({quote_expr}) != max({quote_expr})"
    return first_ticks(ticks, copies="count(*)", conflicting=has_conflict)


def clean_quotes(ticks: DataFrame) -> DataFrame:
    """Return the price and volume of each snapshot's first tick.

    Drops snapshots with a null timestamp or whose first tick the provider flagged as anomalous or stale.
    """
    quotes = ticks.filter("timestamp IS NOT NULL").selectExpr(
        *SNAPSHOT_KEY,
        "id",
        "market_name",
        "last_price",
        "volume",
        "is_anomaly IS TRUE OR is_stale IS TRUE AS flagged",
    )
    return first_ticks(quotes).filter("NOT flagged").drop("flagged")


def latest_fetches(loaded_ticks: DataFrame, **extra: str) -> DataFrame:
    """Keep the latest fetch per snapshot, breaking ties by highest id and then earliest load.

    The input must have ``first_load`` and ``last_load`` columns. Preferring the earliest load makes
    reloading the same ticks idempotent. ``extra`` specifies additional aggregates.
    """
    order_by = "struct(last_fetch_at, id, -last_load)"
    return deduplicate_snapshots(
        loaded_ticks, "max_by", order_by, first_load="min(first_load)", **extra
    )


def get_max_id(ticks: DataFrame) -> int:
    """Return the maximum id (the sequence's high-water mark), or 0 if there are no ticks."""
    return ticks.selectExpr("coalesce(max(id), 0)").first()[0]


def filter_new_ticks(increment: DataFrame, stored: DataFrame) -> DataFrame:
    """Deduplicate ``increment`` by id and drop ticks whose id is already in ``stored``."""
    existing_ids = prune_by_range(stored, increment, "id").select("id")
    return increment.dropDuplicates(["id"]).join(existing_ids, "id", "left_anti")


def filter_new_snapshots(ticks: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the first tick of each snapshot not in ``stored``, which must already be deduplicated."""
    # Union the stored keys with the ticks, because a join would shuffle the full rows again.
    existing_keys = stored.selectExpr(*SNAPSHOT_KEY, "true AS _known")
    combined = ticks.selectExpr("*", "false AS _known").unionByName(
        existing_keys, allowMissingColumns=True
    )
    return (
        first_ticks(combined, _known="bool_or(_known)")
        .filter("NOT _known")
        .drop("_known")
    )
