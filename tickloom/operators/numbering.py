"""Global row numbering and running aggregates without moving a table to a single partition."""

from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame

from tickloom.functions.expressions import PRECEDING_FRAME, named_columns, over
from tickloom.workspace import checkpoint_dataframe

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_BITS = 33

_BLOCK_BITS, _REGION_BITS = 18, 23


class NumberedRows(NamedTuple):
    rows: DataFrame
    last_id: int


def assign_sequential_ids(
    sorted_df: DataFrame, after: int, width: str | None = None
) -> NumberedRows:
    """Add a gapless sequential ``id`` to a sorted DataFrame, starting at ``after + 1``.

    If ``width`` names a column, each row reserves that many ids and is assigned the first.

    Rows are numbered within each partition, and only partition sizes are collected to the driver.
    The rows are checkpointed first so that ids stay deterministic across task retries.
    """
    indexed = checkpoint_dataframe(
        sorted_df.selectExpr("monotonically_increasing_id() AS _place", "*")
    )
    partition_id = f"int(shiftright(_place, {_ROW_BITS}))"
    row_offset = f"_place % {2**_ROW_BITS}"
    if width:
        row_offset = f"coalesce(sum({width}) {over([partition_id], '_place', PRECEDING_FRAME)}, 0)"
    sizes = dict(
        indexed.groupBy(*named_columns(part=partition_id))
        .agg(*named_columns(size=f"sum({width or 1})"))
        .collect()
    )
    counts = (sizes.get(partition, 0) for partition in range(max(sizes, default=0) + 1))
    offsets = list(accumulate(counts, initial=after))
    partition_offset = (
        f"array({', '.join(f'{value}L' for value in offsets)})[{partition_id}]"
    )
    rows = indexed.selectExpr(f"{partition_offset} + {row_offset} + 1 AS id", "*")
    return NumberedRows(rows.drop("_place"), offsets[-1])


def with_preceding_max(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Add ``output_col`` with the maximum ``value_col`` over all rows with a lower ``id``.

    The unique 64-bit id is split into three levels (region, block and row), each propagating its
    running maximum to the next. No window exceeds 2**23 rows, regardless of the id distribution.
    """
    df = df.selectExpr("*", f"shiftright(id, {_BLOCK_BITS}) AS _block")
    blocks = checkpoint_dataframe(
        df.groupBy("_block")
        .agg(*named_columns(top=f"max({value_col})"))
        .selectExpr("*", f"shiftright(_block, {_REGION_BITS}) AS region")
    )
    regions = (
        blocks.groupBy("region")
        .agg(*named_columns(top="max(top)"))
        .selectExpr(
            "region",
            f"max(top) OVER (ORDER BY region {PRECEDING_FRAME}) AS before_region",
        )
    )
    region_running_max = f"max(top) {over(['region'], '_block', PRECEDING_FRAME)}"
    block_seeds = blocks.join(regions, "region").selectExpr(
        "_block", f"greatest(before_region, {region_running_max}) AS _before_block"
    )
    block_running_max = f"max({value_col}) {over(['_block'], 'id', PRECEDING_FRAME)}"
    return (
        df.join(block_seeds, "_block")
        .selectExpr(
            "*", f"greatest(_before_block, {block_running_max}) AS {output_col}"
        )
        .drop("_block", "_before_block")
    )
