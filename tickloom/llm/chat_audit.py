"""Compute checksums of formatted conversations to verify that formatting was lossless."""

from collections.abc import Iterator
from functools import partial
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm.arrays import merge_spans
from tickloom.llm.chat_template import ChatTemplate
from tickloom.llm.tasks import (
    Columns,
    rows_to_columns,
    map_partitions,
    map_texts,
    iter_rows,
)

_COUNT_COLUMNS = ("n_turns", "loss_chars", "formatted_chars", "n_tokens", "loss_tokens")
_PARSED_COLUMNS = ("conv_id", "chapter", "counts", "transcript", "trained")
_PARSED_SCHEMA = """
    conv_id long, chapter array<long>, counts array<long>, transcript string, trained string
"""
_DIGEST_COLUMNS = ("conv_id", "counts", "digests")
_DIGEST_SCHEMA = "conv_id long, counts array<long>, digests array<string>"


def audit_conversations(
    formatted: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of ``format_conversations`` and return counts and digests per conversation.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text of the tokens selected by the loss mask. Unsplit
    conversations are hashed before the shuffle. Only chunks of split conversations are shuffled
    with their text, then hashed incrementally in ``chapter`` order.
    """
    input_df = formatted.select(
        "conv_id", "chapter", "text", "token_starts", "token_ends", "loss_mask"
    )
    parsed_df = map_texts(
        input_df, partial(_parse_formatted_batch, template=template), _PARSED_SCHEMA
    ).selectExpr(
        "conv_id",
        "chapter",
        "counts",
        "if(chapter IS NULL, array(sha2(transcript, 256), sha2(trained, 256)), NULL) AS digests",
        "if(chapter IS NULL, array(), array(binary(transcript), binary(trained))) AS texts",
    )
    sorted_df = (
        parsed_df.repartition("conv_id")
        .sortWithinPartitions("conv_id", "chapter")
        .drop("chapter")
    )
    return map_partitions(sorted_df, _digest_conversations, _DIGEST_SCHEMA).selectExpr(
        "conv_id",
        "digests[0] AS turns_sha256",
        "digests[1] AS loss_sha256",
        *(f"counts[{i}] AS {name}" for i, name in enumerate(_COUNT_COLUMNS)),
    )


def _parse_formatted_batch(
    batch: pa.RecordBatch, template: ChatTemplate
) -> Iterator[Columns]:
    rows = []
    for conv_id, chapter, text, *token_cols in zip(*batch.columns):
        text = text.as_py()
        starts, ends, mask = (
            col.values.to_numpy(zero_copy_only=False) for col in token_cols
        )
        turns = [f"{role}\n{content}\n" for role, content in template.parse(text)]
        spans = zip(*merge_spans(starts[mask], ends[mask]))
        loss_text = "".join(template.unescape(text[start:end]) for start, end in spans)
        counts = [len(turns), len(loss_text), len(text), len(mask), mask.sum()]
        rows.append(
            (conv_id.as_py(), chapter.as_py(), counts, "".join(turns), loss_text)
        )
    yield rows_to_columns(rows, _PARSED_COLUMNS)


def _digest_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def generate_rows() -> Iterator[tuple]:
        for conv_id, chunks in groupby(iter_rows(batches), itemgetter(0)):
            totals, hashers = np.zeros(len(_COUNT_COLUMNS), np.int64), (
                sha256(),
                sha256(),
            )
            for _, counts, digests, texts in chunks:
                totals += counts
                for hasher, text in zip(hashers, texts):
                    hasher.update(text)
            yield conv_id, totals, digests or [hasher.hexdigest() for hasher in hashers]

    return (
        rows_to_columns(rows, _DIGEST_COLUMNS)
        for rows in batched(generate_rows(), 4096)
    )
