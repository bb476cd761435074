"""Pseudonymization of PII and secrets using realistic surrogate values.

Each entity maps to one surrogate regardless of location or formatting, so references stay
consistent. Candidates are checked across the whole corpus and regenerated if they collide with a
real entity or another entity's surrogate, so distinct entities stay distinct. Only given names may
replace one another, because there are few of them. The check runs on deduplicated entities, so an
address that appears in every document is a single row.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickloom.functions.expressions import named_columns
from tickloom.llm.editing import apply_edits
from tickloom.llm.entities import PREFILTER_PATTERN, find_mentions
from tickloom.llm.rows import (
    DOCUMENT_KEY,
    TEXT_HASH,
    join_salted_aggregates,
    restore_columns,
    salt,
    aggregate_salted,
    join_document_results,
)
from tickloom.llm.surrogates import generate_surrogate, write_like
from tickloom.llm.tasks import Columns, rows_to_columns, map_texts, per_text, iter_rows
from tickloom.workspace import checkpoint_dataframe

MAX_ATTEMPTS = 40

_ENTITY_KEY = ["kind", "value"]
_MENTION_COLUMNS = (*DOCUMENT_KEY, "start", "kind", "written", "value")
_MENTION_SCHEMA = """
    doc_id long, text_hash long, start int, kind string, written string, value string
"""


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Pseudonymize ``text`` and add ``n_entities`` and the replaced ``entities``.

    Each entity has a ``start`` and ``length`` in code points of the original text, a ``surrogate``
    and a ``kind``. Original values are not returned, but anyone with ``key`` can verify guesses of
    them, so keep the key secret. Null text and text without entities are unchanged. IDs may be null
    or duplicated, and identical texts always produce identical results.
    """
    if len(key) < 16:
        raise ValueError("the key must have at least 16 bytes")
    keyed_docs = docs.selectExpr("bigint(doc_id) AS doc_id", TEXT_HASH, "text")
    mentions = checkpoint_dataframe(
        map_texts(keyed_docs, _detect_mentions, _MENTION_SCHEMA)
    )
    mentions = mentions.selectExpr("*", salt(*DOCUMENT_KEY))
    surrogates = assign_surrogates(aggregate_salted(mentions, _ENTITY_KEY), key)
    input_cols = "written", "kind", "surrogate"
    formatted_surrogate = per_text(
        docs.sparkSession, _format_surrogates, "surrogate string", *input_cols
    )["surrogate"]
    entity_expr = "struct(start, length(written) AS length, surrogate, kind)"
    doc_entities = (
        join_salted_aggregates(mentions, surrogates, _ENTITY_KEY)
        .withColumn("surrogate", formatted_surrogate)
        .groupBy(*DOCUMENT_KEY)
        .agg(*named_columns(found=f"sort_array(collect_set({entity_expr}))"))
    )
    edits_expr = (
        "transform(found, entity -> (entity.start, entity.length, entity.surrogate))"
    )
    return restore_columns(
        apply_edits(join_document_results(docs, doc_entities), edits_expr),
        docs,
        n_entities="bigint(coalesce(array_size(found), 0))",
        entities="coalesce(found, array())",
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Add a ``surrogate`` column to distinct ``(kind, value)`` rows.

    If several entities generate the same unused surrogate, the smallest value keeps it and the rest
    retry. Raises if a format runs out of unused values, since its entities could not stay distinct.
    """
    pending = checkpoint_dataframe(entities)
    real_values = pending.filter("kind != 'given_name'").selectExpr(
        "kind", "value AS surrogate"
    )
    assigned = pending.selectExpr("*", "value AS surrogate").limit(0)
    for attempt in range(MAX_ATTEMPTS):
        propose = partial(_propose_surrogates, key=key, attempt=attempt)
        candidates = per_text(
            entities.sparkSession, propose, "surrogate string", "value", "kind"
        )
        reserved = real_values.union(assigned.select("kind", "surrogate")).selectExpr(
            "*", "true AS taken"
        )
        attempt_results = checkpoint_dataframe(
            pending.withColumn("surrogate", candidates["surrogate"])
            .join(reserved, ["kind", "surrogate"], "left")
            .selectExpr(
                *assigned.columns,
                "taken IS NULL AND value = min(value) OVER (PARTITION BY kind, surrogate) AS won",
            )
        )
        assigned = assigned.union(attempt_results.filter("won").drop("won"))
        pending = attempt_results.filter("NOT won").drop("won", "surrogate")
        if not pending.count():
            return assigned
    raise RuntimeError(
        f"no free surrogates for some entities of kind {pending.first().kind}"
    )


def _detect_mentions(batch: pa.RecordBatch) -> Iterator[Columns]:
    candidate_rows = iter_rows(
        [batch.filter(pc.match_substring_regex(batch["text"], PREFILTER_PATTERN))]
    )
    mentions = (
        (doc_id, text_hash, *mention, mention.value)
        for doc_id, text_hash, text in candidate_rows
        for mention in find_mentions(text)
    )
    yield rows_to_columns(mentions, _MENTION_COLUMNS)


def _propose_surrogates(
    values: pa.Array, kinds: pa.Array, key: bytes, attempt: int
) -> Columns:
    entities = zip(kinds.to_pylist(), values.to_pylist())
    return {
        "surrogate": [
            generate_surrogate(key, kind, value, attempt) for kind, value in entities
        ]
    }


def _format_surrogates(
    written: pa.Array, kinds: pa.Array, surrogates: pa.Array
) -> Columns:
    columns = (column.to_pylist() for column in (kinds, written, surrogates))
    return {"surrogate": list(map(write_like, *columns))}
