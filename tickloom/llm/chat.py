"""Format conversations for training, with a loss mask aligned by token offsets.

A conversation is rendered in full and encoded once. A binary search over the token offsets then
finds the tokens in each assistant turn. The template's markers are special tokens, so no token
crosses a turn boundary, and the mask covers exactly the assistant's content.

A conversation too long for one row is split at turn boundaries into chunks, ordered by ``chapter``.
No token crosses a split, so concatenating the chunks equals encoding the full conversation.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, expr

from tickloom.functions.expressions import named_columns
from tickloom.llm import arrays
from tickloom.llm.chat_template import ChatTemplate
from tickloom.llm.tasks import (
    BATCH_BYTES,
    Columns,
    batch_by_weight,
    rows_to_columns,
    map_partitions,
    iter_rows,
    split_batches,
)
from tickloom.llm.tokenizing import broadcast_tokenizer, offset_tokenizer
from tickloom.operators.joins import broadcast_if_small, null_safe_join

CHAPTER_CHARS = 2**18

# Per-turn overhead added to the role and text lengths when sizing chunks.
_TURN_OVERHEAD_CHARS = 32
# Spark samples range partition keys, so only a prefix of the text goes into the key.
_KEY_CHARS = 64
_COLUMNS = (
    "conv_id",
    "chapter",
    "text",
    "input_ids",
    "token_starts",
    "token_ends",
    "loss_mask",
)
_SCHEMA = """
    conv_id long, chapter array<long>, text string, input_ids array<int>,
    token_starts array<int>, token_ends array<int>, loss_mask array<boolean>
"""


def format_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    chapter_chars: int = CHAPTER_CHARS,
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows into one training row per conversation.

    ``tokenizer_path`` is a ``tokenizers`` JSON file or a ``tiktoken`` ranks file.

    Each row has the formatted ``text`` and, per token, ``input_ids``, ``loss_mask`` and the code
    point offsets ``token_starts`` and ``token_ends``. Markers are assigned ids after the
    tokenizer's vocabulary, and its special tokens are escaped like markers. ``chapter`` is null
    unless a conversation exceeds ``chapter_chars``, in which case it orders the chunks. Chunk
    boundaries may vary between runs, but the concatenated result is deterministic.

    A null role or text is treated as empty, and rows with a null id form one conversation. Turns
    are not deduplicated. Ties are broken by role and text, and a null ``turn`` sorts last. Other
    columns are ignored.
    """
    turns_df = turns.selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "coalesce(role, '') AS role",
        "coalesce(text, '') AS text",
    )
    size = f"sum(length(role) + length(text) + {_TURN_OVERHEAD_CHARS}L)"
    long_convs_df = (
        turns_df.groupBy("conv_id")
        .agg(*named_columns(is_long=f"{size} > {chapter_chars}"))
        .filter("is_long")
    )
    # A short conversation has one partition key. Long ones are range-partitioned by turn order.
    turn, *tiebreakers = (
        expr(f"if(is_long, {key}, NULL)")
        for key in ("turn", "role", f"left(text, {_KEY_CHARS})")
    )
    sorted_df = (
        null_safe_join(turns_df, broadcast_if_small(long_convs_df), ["conv_id"], "left")
        .repartitionByRange("conv_id", turn.asc_nulls_last(), *tiebreakers)
        .sortWithinPartitions("conv_id", asc_nulls_last("turn"), "role", "text")
        .selectExpr(
            "conv_id", "if(is_long, spark_partition_id(), NULL) AS part", "role", "text"
        )
    )
    definition = broadcast_tokenizer(turns.sparkSession, tokenizer_path)
    format_fn = partial(
        _format_partition, definition, template, trained_role, chapter_chars
    )
    return map_partitions(sorted_df, format_fn, _SCHEMA)


def token_overlap_mask(
    starts: np.ndarray, ends: np.ndarray, spans: np.ndarray
) -> np.ndarray:
    """Return a mask of tokens that overlap any non-empty span. Tokens and spans must be sorted."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    first = np.searchsorted(ends, spans[:, 0], "right")
    stop = np.searchsorted(starts, spans[:, 1])
    return arrays.spans_to_mask(first, np.maximum(first, stop), len(starts))


def _format_partition(
    definition: Broadcast,
    template: ChatTemplate,
    trained_role: str,
    chapter_chars: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    def encode(turns: list[tuple[str, str]]) -> tuple:
        text, spans = escaping_template.render(turns)
        ids, starts, ends = tokenizer.encode(text)
        loss_spans = np.array(
            [span for role, *span in spans if role == trained_role], int
        )
        return (
            text,
            ids,
            starts,
            ends,
            token_overlap_mask(starts, ends, loss_spans.reshape(-1, 2)),
        )

    def generate_rows() -> Iterator[tuple]:
        for (conv_id, part), group in groupby(
            iter_rows(split_batches(batches)), itemgetter(0, 1)
        ):
            chunks = batch_by_weight(
                map(itemgetter(2, 3), group), _estimate_turn_chars, chapter_chars
            )
            for chunk_idx, turns in enumerate(chunks):
                yield conv_id, None if part is None else [part, chunk_idx], *encode(
                    turns
                )

    tokenizer = offset_tokenizer(definition.value, *template.markers)
    escaping_template = replace(
        template, reserved=(*template.reserved, *tokenizer.special_tokens)
    )
    for batch in batch_by_weight(generate_rows(), lambda row: len(row[2]), BATCH_BYTES):
        yield rows_to_columns(batch, _COLUMNS)


def _estimate_turn_chars(turn: tuple[str, str]) -> int:
    return sum(map(len, turn)) + _TURN_OVERHEAD_CHARS
