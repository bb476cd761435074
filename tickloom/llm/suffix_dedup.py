"""Exact substring deduplication across documents using longest-previous-factor (LPF) arrays.

A corpus-wide suffix array would shuffle every byte dozens of times. Instead, suffixes are
partitioned so that any two with the same window (their first ``min_length`` bytes) land in the same
small suffix array. The partition key is the window's anchor, or minimizer: the minimum hash of its
short substrings. Equal windows have equal anchors, and consecutive windows usually share an anchor,
so they are shuffled as a single run, called a stretch.

1. Documents are partitioned into blocks. Each block sends its anchor counts to the reducers.
2. Reducers return the anchors seen more than once. Only their windows can be duplicates.
3. Blocks deduplicate and send the stretches of those anchors. Stretches of a hot anchor are split
   into single windows and partitioned by window hash to avoid skew.
4. Reducers sort the suffixes and report those whose longest previous factor is a full window.
5. Blocks remove these windows.

Hashes are only used for partitioning; every match is verified on the bytes. Reducers stream their
input and drop resolved records, so a passage that occurs in every block cannot exhaust their memory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm import arrays
from tickloom.llm.factors import longest_previous_factors
from tickloom.llm.tasks import (
    Columns,
    assign_partitions,
    pack,
    payload_schema,
    hash_to_partition,
    apply_per_partition,
    senders,
    stream_partitions,
    unpack,
    unpack_strings,
)
from tickloom.llm.texts import TextBatch

BLOCK_BYTES = 4 * 2**20
HOT_KEY_THRESHOLD = 1024

# Number of windows hashed, or suffixes sorted, at a time. Sized to fit in the CPU cache.
_CHUNK_SIZE = 2**15
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# A stretch's ``source`` is a sentinel, or the start of an identical stretch whose result it inherits.
_UNDECIDED, _REPEATED = -1, -2
_MATCH_FIELDS = ("start", "count", "source")

_RESULT_SCHEMA = "doc_id long, n_bytes long, removed array<struct<start: long, length: long>>, kept binary"


def remove_repeated_strings(
    docs: DataFrame,
    min_length: int = 50,
    block_bytes: int = BLOCK_BYTES,
    crowded: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Remove substrings of at least ``min_length`` bytes that occur in a document with a smaller id.

    Returns one row per input row: ``doc_id``, ``n_bytes``, the maximal ``removed`` spans as offsets
    into the UTF-8 text, the ``kept`` bytes, and those bytes decoded as ``text``, with U+FFFD where a
    removal split a character. Matches are found in the original input and never cross document
    boundaries. Duplicates within a document are retained, as are those between rows whose ids are
    equal or both null. Other columns are ignored.

    ``block_bytes`` and ``crowded``, the stretch count above which an anchor is split as a hot key,
    bound task memory and do not affect the result.
    """
    if min_length < 8:
        raise ValueError("min_length must be at least 8 bytes")
    blocks, num_partitions = assign_partitions(docs, block_bytes)
    stages = _DedupStages(min_length, num_partitions, crowded)
    counts_schema = payload_schema("tag", "weight")
    stretch_schema = payload_schema(*_MATCH_FIELDS, "rank", "lane", "text")
    anchors = apply_per_partition(
        [blocks], num_partitions, stages.report_anchors, counts_schema
    )
    shared_anchors = stream_partitions(
        anchors, num_partitions, stages.find_shared, counts_schema
    )
    stretches = apply_per_partition(
        [blocks, shared_anchors], num_partitions, stages.send_stretches, stretch_schema
    )
    matches = stream_partitions(
        stretches, num_partitions, stages.find_repeats, payload_schema(*_MATCH_FIELDS)
    )
    deduplicated = apply_per_partition(
        [blocks, matches], num_partitions, stages.cut_repeats, _RESULT_SCHEMA
    )
    return deduplicated.selectExpr("*", "make_valid_utf8(string(kept)) AS text")


class _Stretches(NamedTuple):
    """Runs of ``count`` consecutive windows, each with its partitioning hash in ``route``."""

    start: np.ndarray
    count: np.ndarray
    route: np.ndarray

    def only(self, mask: np.ndarray) -> "_Stretches":
        return _Stretches(*(values[mask] for values in self))


class _Block:
    """A block's documents, sorted by id so that offsets are stable across stages and retries."""

    def __init__(self, docs: pa.Table, window: int):
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = TextBatch(docs["text"])
        self.window = window
        self.data = texts.data
        self.bounds = texts.bounds
        self.ids = docs["doc_id"].combine_chunks()
        self._ranks = self.ids.fill_null(np.iinfo(np.int64).max).to_numpy()

    def rank_at(self, offsets: np.ndarray) -> np.ndarray:
        return self._ranks[np.searchsorted(self.bounds, offsets, "right") - 1]

    def bytes_of(self, start: np.ndarray, count: np.ndarray) -> Iterator[bytes]:
        return arrays.slice_spans(self.data, start, start + count + self.window - 1)

    def stretches(self) -> _Stretches:
        first = self.bounds[:-1]
        stop = self.bounds[1:] - self.window
        is_full_window = arrays.spans_to_mask(
            first, np.maximum(first, stop), len(self.data)
        )
        chunks = [
            (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
        ]
        for offset in range(0, len(self.data) - self.window, _CHUNK_SIZE):
            anchors = _compute_minimizers(
                self.data[offset : offset + _CHUNK_SIZE + self.window - 1], self.window
            )
            anchors *= is_full_window[offset : offset + len(anchors)]
            bounds = arrays.run_bounds(anchors)
            runs = _Stretches(
                offset + bounds[:-1], np.diff(bounds), anchors[bounds[:-1]]
            )
            chunks.append(runs.only(runs.route != 0))
        start, count, anchor = map(np.concatenate, zip(*chunks))
        return _Stretches(start, count, arrays.mix64(anchor))

    def sources(self, stretches: _Stretches) -> np.ndarray:
        """Return each stretch's ``source``, leaving only first occurrences ``_UNDECIDED``."""
        start, count, _ = stretches
        first_start = start[
            arrays.first_occurrence_indices(
                pa.array(self.bytes_of(start, count), pa.large_binary())
            )
        ]
        in_later_doc = self.rank_at(first_start) < self.rank_at(start)
        return np.select(
            [first_start == start, in_later_doc], [_UNDECIDED, _REPEATED], first_start
        )


def _compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum n-gram hash (never 0), where n is 2/5 of its length, at least 8."""
    ngram_size = max(8, window * 2 // 5)
    words64 = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for offset in (*range(0, ngram_size - 8, 8), ngram_size - 8):
        hashes ^= words64[offset : offset + len(hashes)]
        hashes *= _HASH_MULTIPLIER
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while step := min(covered, ngrams_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes | 1


@dataclass(frozen=True)
class _DedupStages:
    window: int
    parts: int
    crowded: int

    def report_anchors(self, block_id: int, docs: pa.Table) -> Iterator[Columns]:
        _, count, hashes = _Block(docs, self.window).stretches()
        # Only periodic text produces a stretch longer than a window. It is weighted as several.
        keys, weight = arrays.sum_by_key(self._keys(hashes), -(-count // self.window))
        yield pack(
            keys >> 32,
            block_id,
            tag=keys.astype(np.uint32),
            weight=weight.astype(np.int32),
        )

    def find_shared(
        self, partition_id: int, tables: Iterator[pa.Table]
    ) -> Iterator[Columns]:
        """Emit anchors seen more than once, flushing buffered counts as soon as an anchor is hot."""
        pending, hot_tags = [], np.empty(0, np.uint32)
        for payloads in tables:
            tag = unpack(payloads, "tag", np.uint32)
            weight = unpack(payloads, "weight", np.int32)
            incoming = senders(payloads, "tag", np.uint32), tag, weight
            block_id, tag, weight = map(np.concatenate, zip(*pending, incoming))
            anchor = arrays.factorize(tag)
            total = np.bincount(anchor, weight)[anchor]
            is_hot = (total > self.crowded) | np.isin(tag, hot_tags)
            total = np.where(is_hot, self.crowded + 1, total).astype(np.int32)
            yield pack(
                block_id[is_hot], partition_id, tag=tag[is_hot], weight=total[is_hot]
            )
            pending = [(block_id[~is_hot], tag[~is_hot], weight[~is_hot])]
            hot_tags = np.union1d(hot_tags, tag[is_hot])
        is_shared = (total > 1) & ~is_hot
        yield pack(
            block_id[is_shared],
            partition_id,
            tag=tag[is_shared],
            weight=total[is_shared],
        )

    def send_stretches(
        self, block_id: int, docs: pa.Table, shared_anchors: pa.Table
    ) -> Iterator[Columns]:
        block = _Block(docs, self.window)
        stretches = block.stretches()
        reducer_ids = senders(shared_anchors, "tag", np.uint32).astype(np.uint64)
        keys = reducer_ids << 32 | unpack(shared_anchors, "tag", np.uint32)
        anchor_counts = arrays.sum_by_key(
            keys, unpack(shared_anchors, "weight", np.int32)
        )
        weight = arrays.look_up(*anchor_counts, self._keys(stretches.route))
        stretches = stretches.only(weight > 0)
        weight = weight[weight > 0]
        source = block.sources(stretches)
        needs_split = (weight > self.crowded) & (source == _UNDECIDED)
        yield self._parcels(
            block_id, block, stretches.only(~needs_split), source[~needs_split]
        )

        start = arrays.concat_ranges(
            stretches.start[needs_split], stretches.count[needs_split]
        )
        count = np.ones_like(start)
        windows = _Stretches(
            start, count, arrays.hash_strings(block.bytes_of(start, count))
        )
        yield self._parcels(block_id, block, windows, block.sources(windows))

    def find_repeats(
        self, partition_id: int, tables: Iterator[pa.Table]
    ) -> Iterator[Columns]:
        """Emit duplicate windows, carrying over only stretches with a window's earliest occurrence."""
        carryover = []
        for payloads in tables:
            block_id = senders(payloads, "start", np.int32)
            start, count, source = (
                unpack(payloads, name, np.int32) for name in _MATCH_FIELDS
            )
            resolved = source != _UNDECIDED
            yield _pack_matches(
                block_id[resolved],
                partition_id,
                start[resolved],
                count[resolved],
                source[resolved],
            )

            rank, bucket = unpack(payloads, "rank", np.int64), unpack(
                payloads, "lane", np.uint8
            )
            incoming = [
                values[~resolved] for values in (block_id, start, count, rank, bucket)
            ]
            incoming.append(unpack_strings(payloads, "text"))
            *fields, data = map(np.concatenate, zip(*carryover, incoming))
            block_id, start, count, rank, bucket = fields
            offset = arrays.sizes_to_bounds(count + self.window - 1)
            is_duplicate = self._repeated_windows(data, offset, count, rank, bucket)
            first, stop = arrays.mask_to_spans(is_duplicate)
            stretch_idx = np.searchsorted(offset, first, "right") - 1
            match_start = start[stretch_idx] + first - offset[stretch_idx]
            yield _pack_matches(
                block_id[stretch_idx],
                partition_id,
                match_start,
                stop - first,
                np.full(len(match_start), _REPEATED),
            )

            retain = np.bincount(stretch_idx, stop - first, len(count)) < count
            retained_bytes = data[np.repeat(retain, np.diff(offset))]
            carryover = [(*(values[retain] for values in fields), retained_bytes)]

    def cut_repeats(
        self, _: int, docs: pa.Table, matches: pa.Table
    ) -> Iterator[Columns]:
        block = _Block(docs, self.window)
        start, count, source = (
            unpack(matches, name, np.int32) for name in _MATCH_FIELDS
        )
        confirmed = source == _REPEATED
        is_duplicate = arrays.spans_to_mask(
            start[confirmed], (start + count)[confirmed], len(block.data)
        )
        copies, originals = (
            arrays.concat_ranges(offsets[~confirmed], count[~confirmed])
            for offsets in (start, source)
        )
        # Propagate twice: a stretch can reference one whose individual windows reference others.
        is_duplicate[copies] = is_duplicate[originals]
        is_duplicate[copies] = is_duplicate[originals]
        first, stop = arrays.mask_to_spans(is_duplicate)
        first, stop = arrays.merge_spans(first, stop + self.window - 1)
        span_bounds = np.searchsorted(first, block.bounds)
        start_in_doc = first - np.repeat(block.bounds[:-1], np.diff(span_bounds))
        spans = pa.StructArray.from_arrays(
            [start_in_doc, stop - first], ["start", "length"]
        )
        keep_mask = ~arrays.spans_to_mask(first, stop, len(block.data))
        keep_mask[block.bounds[1:] - 1] = False
        sizes = np.diff(block.bounds) - 1
        kept_bounds = arrays.sizes_to_bounds(
            sizes - arrays.run_sums(stop - first, span_bounds)
        )
        yield {
            "doc_id": block.ids,
            "n_bytes": sizes,
            "removed": pa.ListArray.from_arrays(span_bounds, spans),
            "kept": arrays.to_binary_array(block.data[keep_mask], kept_bounds),
        }

    def _repeated_windows(
        self,
        data: np.ndarray,
        offset: np.ndarray,
        count: np.ndarray,
        rank: np.ndarray,
        bucket: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of offsets in ``data`` whose window also occurs in a lower-rank stretch."""
        is_duplicate = np.zeros(len(data), bool)
        for bucket_range in arrays.portions(
            np.bincount(bucket, count).astype(np.int64), _CHUNK_SIZE
        ):
            indices = np.flatnonzero(
                (bucket >= bucket_range.start) & (bucket < bucket_range.stop)
            )
            suffixes = arrays.concat_ranges(offset[indices], count[indices])
            positions = np.repeat(rank[indices], count[indices])
            factors = longest_previous_factors(data, suffixes, positions, self.window)
            is_duplicate[suffixes] = factors == self.window
        return is_duplicate

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build anchor keys from the partition id and 32 hash bits. Collisions only add work."""
        return hash_to_partition(hashes, self.parts).astype(
            np.uint64
        ) << 32 | hashes.astype(np.uint32)

    def _parcels(
        self, block_id: int, block: _Block, stretches: _Stretches, source: np.ndarray
    ) -> Columns:
        """Pack stretches into payloads. Resolved ones go to the block's own partition, without text."""
        start, count, hashes = stretches
        unresolved = source == _UNDECIDED
        text = block.bytes_of(start, np.where(unresolved, count, 1 - self.window))
        return _pack_matches(
            np.where(unresolved, hash_to_partition(hashes, self.parts), block_id),
            block_id,
            start,
            count,
            source,
            rank=block.rank_at(start),
            lane=hashes.astype(np.uint8),
            text=pa.array(text, pa.large_binary()),
        )


def _pack_matches(
    target_partitions: np.ndarray,
    sender: int,
    *match_columns: np.ndarray,
    **extra_fields,
) -> Columns:
    fields = {
        name: values.astype(np.int32)
        for name, values in zip(_MATCH_FIELDS, match_columns)
    }
    return pack(target_partitions, sender, **fields, **extra_fields)
