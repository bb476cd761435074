"""Helpers for passing input columns through an operator and joining aggregates back to rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.expressions import aliased_exprs, named_columns
from tickloom.operators.joins import null_safe_join

# Maximum number of salted join keys per group.
NUM_SALTS = 4096

# IDs may be duplicated or null, so results are joined to documents on both ID and text hash.
DOCUMENT_KEY = ("doc_id", "text_hash")
TEXT_HASH = "xxhash64(coalesce(text, '')) AS text_hash"


def alias_passthrough_columns(table: DataFrame, *required_cols: str) -> DataFrame:
    """Alias all columns except ``required_cols`` to avoid collisions with intermediate columns."""
    return table.toDF(
        *(
            _passthrough_alias(name, index, required_cols)
            for index, name in enumerate(table.columns)
        )
    )


def restore_columns(df: DataFrame, table: DataFrame, **extra_exprs: str) -> DataFrame:
    """Select the columns of ``table`` from ``df`` by original name, followed by ``extra_exprs``."""
    available_cols = set(df.columns)
    restored_exprs = [
        f"{alias if (alias := _passthrough_alias(name, index)) in available_cols else name} AS {_quote_identifier(name)}"
        for index, name in enumerate(table.columns)
        if name.lower() not in extra_exprs
    ]
    return df.selectExpr(*restored_exprs, *aliased_exprs(extra_exprs))


def salt(*columns: str) -> str:
    return f"pmod(hash({', '.join(columns)}), {NUM_SALTS}) AS salt"


def aggregate_salted(df: DataFrame, keys: Sequence[str], **agg_exprs: str) -> DataFrame:
    """Aggregate salted rows by key, collecting each group's salt values into ``salts``."""
    return df.groupBy(*keys).agg(*named_columns(**agg_exprs, salts="collect_set(salt)"))


def join_salted_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join rows to their group's aggregates on a salted key to avoid skew from large groups."""
    replicated = aggregates.selectExpr("*", "explode(salts) AS salt").drop("salts")
    return df.join(replicated, [*keys, "salt"])


def join_document_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Alias passthrough columns and join documents to results with one row per ``DOCUMENT_KEY``."""
    keyed_docs = alias_passthrough_columns(docs, "doc_id", "text").selectExpr(
        "*", TEXT_HASH
    )
    return null_safe_join(keyed_docs, results, DOCUMENT_KEY, how)


def _passthrough_alias(name: str, index: int, required_cols: Sequence[str] = ()) -> str:
    return name if name.lower() in required_cols else f"_aside_{index}"


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
