"""Apply span replacements to text."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tickloom.llm.tasks import Columns, per_text


def apply_edits(df: DataFrame, edits: str) -> DataFrame:
    """Apply a sorted array of ``(start, length, replacement)`` edits, in code points, to ``text``.

    Texts whose ``edits`` are null never leave the JVM. The others are edited in Python, because
    SQL's ``substring`` scans from the start and would take quadratic time on a long text.
    """
    inputs = expr(f"if({edits} IS NULL, NULL, text)"), expr(edits)
    edited = per_text(df.sparkSession, _edit_batch, "text string", *inputs)
    return df.withColumn("text", coalesce(edited["text"], "text"))


def _edit_batch(texts: pa.Array, edits: pa.Array) -> Columns:
    return {"text": list(map(_edit_text, texts.to_pylist(), edits.to_pylist()))}


def _edit_text(text: str | None, edits: list[dict] | None) -> str | None:
    if text is None:
        return None
    parts, offset = [], 0
    for start, length, replacement in map(dict.values, edits):
        parts += text[offset:start], replacement
        offset = start + length
    return "".join(parts) + text[offset:]
