"""Exact deduplication using Patricia tries, which compare whole texts byte for byte.

Each map task first combines its own duplicates in a trie, so a heavily skewed text is shuffled once
per spill instead of once per row. Texts are then partitioned by length and content hash, and each
reduce task merges its input in a trie whose terminal nodes hold the smallest id.

A trie that exceeds its memory budget spills by subtree. Map tasks spill into the shuffle. Reduce
input is sorted by subtree, so all subtrees except the current one are final and can be emitted.
"""

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.functions.expressions import over
from tickloom.llm.rows import (
    join_salted_aggregates,
    restore_columns,
    salt,
    alias_passthrough_columns,
)
from tickloom.llm.tasks import (
    Columns,
    rows_to_columns,
    map_partitions,
    iter_rows,
    split_batches,
)
from tickloom.llm.texts import SPACE
from tickloom.llm.trie import PatriciaTrie

TRIE_BYTES = 32 * 2**20

# Collapse each whitespace run to one space. Single spaces, the common case, need no replacement.
_NORMALISED_TEXT = (
    rf"binary(regexp_replace(coalesce(text, ''), r'{SPACE}{{2,}}|[\x09-\x0D]', ' '))"
)
_GROUP_COLUMNS = ("subtree", "text", "keep_id", "group_size", "salts")
_GROUP_SCHEMA = (
    "subtree int, text binary, keep_id long, group_size long, salts array<int>"
)


def mark_exact_copies(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every document.

    Texts are duplicates if they match after collapsing each whitespace run to one space; null is
    treated as empty. Exactly one row per group is kept, the one with the smallest id, even if that
    row is duplicated. ``group_size`` counts rows, and ``keep_id`` is null only if every id in the
    group is null. ``trie_bytes`` limits each task's trie size and does not affect the result.
    """
    salted_df = alias_passthrough_columns(docs, "doc_id", "text").selectExpr(
        "*", salt("doc_id")
    )
    singleton_groups_df = salted_df.selectExpr(
        f"{_NORMALISED_TEXT} AS text", "doc_id", "salt"
    ).selectExpr("pmod(hash(text), 256)", "text", "bigint(doc_id)", "1L", "array(salt)")
    merge = partial(_merge_duplicates, budget=trie_bytes)
    shuffled_df = (
        map_partitions(singleton_groups_df.toDF(*_GROUP_COLUMNS), merge, _GROUP_SCHEMA)
        .selectExpr(
            "*", "octet_length(text) AS length", "xxhash64(text) AS content_hash"
        )
        .repartition("length", "content_hash")
        .select(*_GROUP_COLUMNS)
        .sortWithinPartitions("subtree")
    )
    groups_df = map_partitions(shuffled_df, merge, _GROUP_SCHEMA).selectExpr(
        "sha2(text, 256) AS digest", "keep_id", "group_size", "salts"
    )
    hashed_df = salted_df.selectExpr(
        "*",
        f"coalesce(sha2({_NORMALISED_TEXT}, 256), '') AS digest",
        "xxhash64(text) AS spelling",
    )
    row_number_expr = (
        f"row_number() {over(['digest', 'salt'], 'doc_id NULLS LAST, spelling')}"
    )
    return restore_columns(
        join_salted_aggregates(hashed_df, groups_df, ["digest"]),
        docs,
        keep_id="keep_id",
        group_size="group_size",
        kept=f"doc_id <=> keep_id AND {row_number_expr} = 1",
        text_sha256="digest",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Return the rows that ``mark_exact_copies`` marks as kept, unchanged."""
    return restore_columns(
        mark_exact_copies(alias_passthrough_columns(docs, "doc_id", "text")).filter(
            "kept"
        ),
        docs,
    )


@dataclass(slots=True)
class _DuplicateGroup:
    keep_id: int | None = None
    size: int = 0
    salts: set[int] = field(default_factory=set)

    def absorb(self, keep_id: int | None, size: int, salts: list[int]) -> None:
        if self.keep_id is None or (keep_id is not None and keep_id < self.keep_id):
            self.keep_id = keep_id
        self.size += size
        self.salts.update(salts)


def _merge_duplicates(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[Columns]:
    """Merge partial groups with the same text, spilling when the trie exceeds ``budget``.

    Keys are prefixed with one byte of the text's hash, so a common heading cannot skew a subtree.
    """
    trie = PatriciaTrie(_DuplicateGroup)
    for subtree, text, *partial_group in iter_rows(split_batches(batches)):
        trie.insert(bytes([subtree]) + text).absorb(*partial_group)
        if trie.size > budget:
            yield from _groups_to_columns(trie.spill(keep=subtree))
    yield from _groups_to_columns(trie.spill())


def _groups_to_columns(
    terminals: Iterator[tuple[bytes, _DuplicateGroup]],
) -> Iterator[Columns]:
    rows = (
        (key[0], key[1:], group.keep_id, group.size, list(group.salts))
        for key, group in terminals
    )
    return (rows_to_columns(batch, _GROUP_COLUMNS) for batch in batched(rows, 1024))
