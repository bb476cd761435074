"""Mix data sources to target weights, following a curriculum that varies them over time.

A source's schedule gives its relative weight at evenly spaced points in training, with linear
interpolation in between. Its integral, scaled to the source's target, is the cumulative demand in
words. Each source's documents are shuffled and repeated as needed. Inverting the cumulative demand
at a document's midpoint gives its scheduled time, and the total demand across sources at that time
gives its position in the training stream. Everything is implemented with the DataFrame API.
"""

from itertools import accumulate, pairwise

from pyspark.sql import DataFrame

from tickloom.functions.expressions import PRECEDING_FRAME, named_columns, over
from tickloom.llm.rows import restore_columns, alias_passthrough_columns
from tickloom.llm.texts import word_count
from tickloom.operators.joins import broadcast_if_small, null_safe_join
from tickloom.workspace import checkpoint_dataframe


def plan_curriculum(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and each row's ``positions`` in the training stream.

    ``weights`` has one row per ``source`` with its ``weight`` and an optional ``schedule``. All
    schedules must have the same length, at least two. A budget of ``share`` of the corpus' words is
    allocated by weight. Each target is capped at ``max_epochs`` times the source size, and the
    excess is redistributed to the other sources. Documents are never split, so a source misses its
    target by at most half a document.

    Null is treated as its own source. A source with no weight or no words has target 0 and no
    positions. Every row counts as a document, including duplicates. The plan is deterministic for
    a given seed.
    """
    bucket_bits = max(1, docs.count().bit_length() // 2)
    hashed_df = alias_passthrough_columns(docs, "doc_id", "text", "source").selectExpr(
        "*", f"{word_count('text')} AS size", f"xxhash64({seed}L, doc_id, text) AS lot"
    )
    # Split each source into about sqrt(n) hash buckets for a corpus of n rows, so the windows
    # across buckets and within a bucket each process at most about sqrt(n) rows per partition.
    hashed_df = hashed_df.selectExpr(
        "*", f"shiftright(lot, {64 - bucket_bits}) AS bucket"
    )
    buckets_df = checkpoint_dataframe(
        hashed_df.groupBy("source", "bucket").agg(*named_columns(words="sum(size)"))
    )
    sizes_df = buckets_df.groupBy("source").agg(
        *named_columns(source_size="sum(words)")
    )
    sources_df = _with_demand(
        _with_targets(_with_weights(sizes_df, weights), share, max_epochs)
    )
    offsets_df = buckets_df.selectExpr(
        "source",
        "bucket",
        f"coalesce(sum(words) {over(['source'], 'bucket', PRECEDING_FRAME)}, 0) AS ahead",
    )
    offsets_df = null_safe_join(offsets_df, broadcast_if_small(sources_df), ["source"])
    offset_in_bucket = f"coalesce(sum(size) {over(['source', 'bucket'], 'lot, doc_id', PRECEDING_FRAME)}, 0)"
    midpoints_df = hashed_df.selectExpr("*", f"{offset_in_bucket} + size / 2 AS middle")
    midpoints_df = null_safe_join(
        midpoints_df, broadcast_if_small(offsets_df), ["source", "bucket"]
    )
    epoch_midpoints = f"transform(sequence(0, {max_epochs - 1}), n -> n * source_size + ahead + middle)"
    scheduled_times = f"transform(filter({epoch_midpoints}, words -> words < target), words -> {_time_at_demand('words')})"
    return restore_columns(
        midpoints_df,
        docs,
        size="size",
        source_size="source_size",
        target="target",
        positions=f"transform({scheduled_times}, moment -> {_total_demand(sources_df, 'moment')})",
    )


def sort_in_training_order(plan: DataFrame) -> DataFrame:
    """Explode each plan row into one row per ``epoch`` and ``position``, range-sorted by position."""
    exploded_df = alias_passthrough_columns(plan, "doc_id", "positions").selectExpr(
        "*", "posexplode(positions) AS (epoch, position)"
    )
    sorted_df = exploded_df.orderBy("position", "doc_id", "epoch")
    return restore_columns(sorted_df, plan, epoch="epoch", position="position").drop(
        "positions"
    )


def mix_sources(docs: DataFrame, weights: DataFrame, **options) -> DataFrame:
    """Return the documents in ``plan_curriculum`` order, dropping or repeating them as planned."""
    plan_df = plan_curriculum(
        alias_passthrough_columns(docs, "doc_id", "text", "source"), weights, **options
    )
    return restore_columns(sort_in_training_order(plan_df), docs)


def _with_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    schedule_expr = "schedule" if "schedule" in weights.columns else "NULL"
    weights = weights.selectExpr(
        "source",
        "double(weight) AS weight",
        f"CAST({schedule_expr} AS ARRAY<DOUBLE>) AS schedule",
    )
    invalid_condition = """weight < 0 OR isnan(weight) OR array_size(schedule) < 2 OR array_max(schedule) = 0
        OR exists(schedule, w -> w IS NULL OR w < 0 OR isnan(w))"""
    n_knots, is_invalid = weights.selectExpr(
        "max(array_size(schedule))",
        f"""any({invalid_condition}) OR min(array_size(schedule)) < max(array_size(schedule))
            OR count(DISTINCT struct(source)) < count(*)""",
    ).first()
    if is_invalid:
        raise ValueError(
            "each source needs one weight of 0 or more, and schedules of equal length"
        )
    return checkpoint_dataframe(
        null_safe_join(sizes, weights, ["source"], "left").selectExpr(
            "source",
            "source_size",
            "coalesce(weight, 0) AS weight",
            f"coalesce(schedule, array_repeat(1D, {n_knots or 2})) AS schedule",
        )
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count using water-filling.

    Increase the words per unit of weight until the uncapped sources use up the remaining budget.
    """
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "share must not be negative, and max_epochs must be at least 1"
        )
    cap, level = f"source_size * {max_epochs}D", 0.0
    while True:
        is_capped = f"{cap} <= weight * {level!r}D"
        remaining_budget = (
            f"sum(source_size) * {share!r}D - sum(if({is_capped}, {cap}, 0))"
        )
        next_level = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(if({is_capped}, 0, weight)))"
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.selectExpr(
                "*", f"least({cap}, weight * {level!r}D) AS target"
            )
        level = next_level


def _with_demand(sources: DataFrame) -> DataFrame:
    """Compute ``rate`` (words per interval) and ``demand`` (its cumulative integral) at each knot."""
    cumulative_area = """aggregate(sequence(1, size(schedule) - 1), array(0D), (areas, k) ->
        array_append(areas, areas[k - 1] + (schedule[k - 1] + schedule[k]) / 2))"""
    return sources.selectExpr("*", f"{cumulative_area} AS area").selectExpr(
        "source",
        "source_size",
        "target",
        "transform(schedule, w -> w * target / element_at(area, -1)) AS rate",
        "transform(area, a -> a * target / element_at(area, -1)) AS demand",
    )


def _time_at_demand(n_words: str) -> str:
    """Build SQL for when a source's demand reaches ``n_words``, as (interval, elapsed fraction)."""
    interval = f"size(filter(slice(demand, 2, size(demand) - 2), reached -> reached <= {n_words}))"
    remaining_words = f"({n_words} - demand[k])"
    sqrt_discriminant = f"sqrt(greatest(0, rate[k] * rate[k] + 2 * (rate[k + 1] - rate[k]) * {remaining_words}))"
    fraction = (
        f"coalesce(try_divide(2 * {remaining_words}, rate[k] + {sqrt_discriminant}), 0)"
    )
    return f"transform(array({interval}), k -> named_struct('k', k, 'passed', {fraction}))[0]"


def _total_demand(sources: DataFrame, time_expr: str) -> str:
    """Build SQL for the cumulative word demand across all sources at ``time_expr``.

    Rates are summed as decimals so the result does not depend on row order.
    """
    rates_by_knot = sources.selectExpr("posexplode(rate) AS (k, rate)").groupBy("k")
    totals = sorted(
        rates_by_knot.agg(
            *named_columns(rate="double(sum(CAST(rate AS DECIMAL(28, 9))))")
        ).collect()
    )
    rates = [rate for _, rate in totals] or [0.0, 0.0]
    demands = accumulate(
        ((left + right) / 2 for left, right in pairwise(rates)), initial=0.0
    )
    rate_array, demand_array = (
        f"array({', '.join(f'{v!r}D' for v in values)})" for values in (rates, demands)
    )
    interval = f"{time_expr}.k"
    fraction = f"{time_expr}.passed"
    slope = f"({rate_array}[{interval} + 1] - {rate_array}[{interval}])"
    return f"{demand_array}[{interval}] + {fraction} * ({rate_array}[{interval}] + {slope} * {fraction} / 2)"
