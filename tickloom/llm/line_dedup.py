"""Hash-based deduplication of lines or paragraphs across a corpus.

Only a 128-bit digest and the offsets of each unit are grouped. Each task reads its documents in
order and caches recently seen digests, so a line that appears in every document enters its group
once per task. The texts are shuffled at most once, to join them with their removal spans.

Whole-line matching misses a passage copied into the middle of a line, so runs of sentences within
each unit are also hashed and deduplicated in the same way.
"""

import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last
from xxhash import xxh3_128_digest

from tickloom.functions.expressions import PRECEDING_FRAME, named_columns, over
from tickloom.llm.editing import apply_edits
from tickloom.llm.rows import (
    DOCUMENT_KEY,
    TEXT_HASH,
    restore_columns,
    join_document_results,
)
from tickloom.llm.tasks import (
    Columns,
    rows_to_columns,
    map_partitions,
    iter_rows,
    split_batches,
)

# Each pattern matches a unit and its trailing line breaks. Paragraphs end at a blank line.
UNIT_PATTERNS = {
    "line": re.compile(r"[^\n]+\n?"),
    "paragraph": re.compile(r"(?:[^\S\n]*+\S[^\n]*+\n?)++(?:[^\S\n]*+\n)*+|\s++"),
}

# A task evicts a digest only after seeing this many others, and caches at most twice as many.
REMEMBERED = 2**19

_UNITS_PER_BATCH = 2**15
_SENTENCE_END = re.compile(r"""[.!?。！？](?:["')»”]*+\s++|(?<=[。！？]))(?=\S)""")
_UNIT_COLUMNS = (*DOCUMENT_KEY, "start", "stop", "digest")
_UNIT_SCHEMA = "doc_id long, text_hash long, start int, stop int, digest binary"


def remove_repeated_units(
    docs: DataFrame, unit: str = "line", min_chars: int = 50, sentences: bool = True
) -> DataFrame:
    """Keep only the first occurrence of each line or paragraph, ordered by id and then by offset.

    Units are compared after NFKC normalisation, case folding and whitespace collapsing. Lines and
    paragraphs have no minimum length, but blank ones are always kept. With ``sentences``, each
    sentence within a unit also starts a unit of its own, extended with following sentences until
    it reaches ``min_chars``.

    ``text`` is replaced by the remaining text. ``removed`` lists the merged removal spans by
    ``start`` and ``length`` in code points of the original text, and ``n_removed`` is their total
    length. Null texts and texts with nothing to remove are unchanged. Ties on id are broken by text
    hash. Rows with the same id and text are treated as one document and get the same result.
    """
    if unit not in UNIT_PATTERNS or min_chars < 1:
        raise ValueError(
            f"unit must be one of {', '.join(UNIT_PATTERNS)}, and min_chars at least 1"
        )
    keyed_df = docs.selectExpr("bigint(doc_id) AS doc_id", TEXT_HASH, "text")
    # Sort so that each task sees its earliest units first and retries are deterministic.
    keyed_df = keyed_df.sortWithinPartitions(asc_nulls_last("doc_id"), "text_hash")
    splitter = _UnitSplitter(UNIT_PATTERNS[unit], min_chars, sentences, REMEMBERED)
    units_df = map_partitions(keyed_df, splitter.of_partition, _UNIT_SCHEMA)
    partition_keys = [
        "digest",
        "if(digest IS NULL, xxhash64(doc_id, text_hash, start), 0)",
    ]
    rank_expr = f"rank() {over(partition_keys, 'doc_id NULLS LAST, text_hash, start')}"
    duplicates_df = units_df.selectExpr(
        "*", f"digest IS NULL OR {rank_expr} > 1 AS later"
    ).filter("later")
    edits_expr = "transform(cuts, cut -> (cut.start, cut.length, ''))"
    return restore_columns(
        apply_edits(
            join_document_results(docs, _merge_removal_spans(duplicates_df)), edits_expr
        ),
        docs,
        n_removed="coalesce(aggregate(cuts, 0L, (total, cut) -> total + cut.length), 0)",
        removed="coalesce(cuts, array())",
    )


def _merge_removal_spans(units: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent units into a sorted array of spans per document."""
    max_previous_stop = f"max(stop) {over(DOCUMENT_KEY, 'start', PRECEDING_FRAME)}"
    new_span_start = f"if(start <= {max_previous_stop}, NULL, start) AS opens"
    merged_span_start = f"max(opens) {over(DOCUMENT_KEY, 'start')} AS start"
    return (
        units.selectExpr(*DOCUMENT_KEY, "start", "stop", new_span_start)
        .selectExpr(*DOCUMENT_KEY, merged_span_start, "stop")
        .groupBy(*DOCUMENT_KEY, "start")
        .agg(*named_columns(length="max(stop) - start"))
        .groupBy(*DOCUMENT_KEY)
        .agg(*named_columns(cuts="sort_array(collect_list(struct(start, length)))"))
    )


@dataclass(frozen=True)
class _UnitSplitter:
    unit: re.Pattern
    min_chars: int
    sentences: bool
    remembered: int

    def of_partition(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        distinct_rows = (row for row, _ in groupby(iter_rows(split_batches(batches))))
        for units in batched(self._of_documents(distinct_rows), _UNITS_PER_BATCH):
            yield rows_to_columns(units, _UNIT_COLUMNS)

    def _of_documents(self, documents: Iterator[tuple]) -> Iterator[tuple]:
        """Yield each document's units, with a null digest for those already known to be duplicates."""
        recent_digests, older_digests = set(), set()
        for doc_id, text_hash, text in documents:
            for start, stop, normalised_text in self._of_text(text or ""):
                digest = xxh3_128_digest(normalised_text.encode())
                is_duplicate = digest in recent_digests or digest in older_digests
                yield doc_id, text_hash, start, stop, None if is_duplicate else digest
                recent_digests.add(digest)
                if len(recent_digests) >= self.remembered:
                    recent_digests, older_digests = set(), recent_digests

    def _of_text(self, text: str) -> Iterator[tuple[int, int, str]]:
        for unit in self.unit.finditer(text):
            sentence_ends = (
                _SENTENCE_END.finditer(text, *unit.span()) if self.sentences else ()
            )
            offsets = [
                unit.start(),
                *(match.end() for match in sentence_ends),
                unit.end(),
            ]
            segments = [
                _normalise(text[start:stop]) for start, stop in pairwise(offsets)
            ]
            if not (unit_text := " ".join(segments)):
                continue
            yield *unit.span(), unit_text
            for first, passage in enumerate(segments):
                stop = first + 1
                while len(passage) < self.min_chars and stop < len(segments):
                    passage, stop = f"{passage} {segments[stop]}", stop + 1
                if self.min_chars <= len(passage) < len(unit_text):
                    yield offsets[first], offsets[stop], passage


def _normalise(text: str) -> str:
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())
