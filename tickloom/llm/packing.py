"""Online, bounded-memory packing of tokenized documents into training sequences.

Each task runs best-fit bin packing over a fixed number of open windows (bins). If a document fits
in none of them, the fullest is emitted and a new one is opened. Windows still open at the end of a
task are repacked with the leftovers from other tasks, so only those few windows are shuffled.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from itertools import batched
from math import ceil
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame

from tickloom.llm.tasks import (
    Columns,
    map_partitions,
    apply_per_partition,
    iter_rows,
    split_batches,
)
from tickloom.llm.tokenizing import TOKEN_DTYPE, broadcast_tokenizer, shared_encoder
from tickloom.operators.joins import broadcast_if_small
from tickloom.operators.numbering import assign_sequential_ids
from tickloom.workspace import materialize_as_parquet

# A sequence ID is the partition ID followed by a per-partition counter of this many bits.
_COUNTER_BITS = 32
_MERGED_ID_FLAG = 1 << (_COUNTER_BITS - 1)

_POSITION = "array_min(pieces.position) AS position"
_SEQUENCE_SCHEMA = """
    sequence_id long, n_tokens int, ids binary, leftover boolean,
    pieces array<struct<
        doc_id: long, start: long, length: long, doc_tokens: long, offset: long, position: double>>
"""


@dataclass(frozen=True)
class PackingConfig:
    """Configuration for sequence packing.

    If a window about to be emitted has a free fraction above ``max_padding``, it is first filled
    with a prefix of the document that did not fit. A value of 0 wastes no space, and 1 splits only
    documents longer than a sequence. Leftovers are repacked in groups of ``merge_windows``, and
    only the last sequence of each group can exceed ``max_padding``.
    """

    sequence_length: int = 4096
    open_windows: int = 64
    max_padding: float = 0.01
    merge_windows: int = 256

    def __post_init__(self):
        if min(self.sequence_length, self.open_windows, self.merge_windows) < 1:
            raise ValueError(
                "sequence_length, open_windows and merge_windows must be positive"
            )
        if not 0 <= self.max_padding <= 1:
            raise ValueError("max_padding is a share from 0 to 1")


def build_piece_manifest(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packing: PackingConfig = PackingConfig(),
    by_word: bool = False,
    position: str = "0",
) -> DataFrame:
    """Tokenize documents and pack them into sequences, placing every token exactly once.

    Returns ``(sequence_id, position, n_tokens, ids, pieces, n_padding)``.

    Each document is encoded as its token IDs followed by ``end_id``, so null or empty text yields
    only ``end_id``. Duplicate rows are each packed, null document IDs are preserved, and other
    columns are ignored. ``ids`` holds little-endian uint32 token IDs, excluding padding. A sequence
    whose length is a power of two needs no padding; any other is padded to the full length. Each
    piece maps a token range of a document to its ``offset`` in the sequence.

    ``by_word`` encodes each distinct word once, which is exact for tokenizers that drop whitespace.
    ``position`` is a SQL expression for a document's curriculum position. A sequence takes the
    minimum over its pieces, so sorting by ``position`` and ``sequence_id`` gives training order.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    tokenize = partial(
        _tokenize_documents, definition=definition, end_id=end_id, by_word=by_word
    )
    first_pass = map_partitions(
        docs.selectExpr(
            "bigint(doc_id) AS doc_id", "text", f"double({position}) AS position"
        ),
        lambda batches: _pack_partition(tokenize(batches), packing),
        _SEQUENCE_SCHEMA,
    )
    # Materialize so that both branches below see the same packing, even after a task retry.
    windows = materialize_as_parquet(first_pass, "sequences", divided_by=["leftover"])
    leftovers = windows.filter("leftover")
    ordered = leftovers.selectExpr(_POSITION, "sequence_id").orderBy(
        "position", "sequence_id"
    )
    numbered, count = assign_sequential_ids(ordered, after=0)
    n_groups = ceil(count / packing.merge_windows)
    assignments = numbered.selectExpr(
        "sequence_id", f"int((id - 1) * {n_groups} DIV {count or 1}) AS part"
    )
    leftovers = leftovers.join(broadcast_if_small(assignments), "sequence_id")
    merged = apply_per_partition(
        [leftovers],
        n_groups,
        partial(_repack_leftovers, packing=packing),
        _SEQUENCE_SCHEMA,
    )
    padding_expr = f"if(bit_count(n_tokens) = 1, 0, {packing.sequence_length} - n_tokens) AS n_padding"
    sequences = windows.filter("NOT leftover").unionByName(merged)
    return sequences.selectExpr(
        "sequence_id", _POSITION, "n_tokens", "ids", "pieces", padding_expr
    )


def piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with the CRC-32 of the token IDs actually stored at its offset."""
    token_bytes = TOKEN_DTYPE.itemsize
    return sequences.selectExpr(
        f"""inline(transform(pieces, piece -> named_struct(
        'doc_id', piece.doc_id, 'start', piece.start, 'length', piece.length,
        'ids_crc32', crc32(substring(ids, piece.offset * {token_bytes} + 1, piece.length * {token_bytes})),
        'doc_tokens', piece.doc_tokens, 'sequence_id', sequence_id, 'offset', piece.offset)))"""
    )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray
    position: float = 0.0

    def split(self, length: int) -> tuple["_Piece", "_Piece"]:
        head = self._replace(ids=self.ids[:length])
        return head, self._replace(start=self.start + length, ids=self.ids[length:])


@dataclass(slots=True)
class _Window:
    free: int
    pieces: list[_Piece] = field(default_factory=list)

    def fill(self, piece: _Piece) -> _Piece:
        """Append as much of the piece as fits and return the remainder."""
        head, remainder = piece.split(self.free)
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.free -= len(head.ids)
        return remainder


_get_free_space = attrgetter("free")


class _Packer:
    """Best-fit bin packer. ``windows`` holds the open windows, sorted by ascending free space."""

    def __init__(self, packing: PackingConfig):
        self._length = packing.sequence_length
        self._limit = packing.open_windows
        self._slack = packing.max_padding * packing.sequence_length
        self.windows: list[_Window] = []

    def pack(self, pieces: Iterable[_Piece]) -> Iterator[_Window]:
        for piece in pieces:
            while len(piece.ids):
                best_fit_index = bisect_left(
                    self.windows, len(piece.ids), key=_get_free_space
                )
                if best_fit_index < len(self.windows):
                    window = self.windows.pop(best_fit_index)
                elif len(self.windows) < self._limit or len(piece.ids) >= self._length:
                    window = _Window(self._length)
                elif (window := self.windows.pop(0)).free <= self._slack:
                    yield window
                    continue
                piece = window.fill(piece)
                if window.free:
                    insort(self.windows, window, key=_get_free_space)
                else:
                    yield window

    def finish(self) -> Iterator[_Window]:
        """Flush windows within the padding limit, then repack the remaining pieces contiguously."""
        underfilled = [window for window in self.windows if window.free > self._slack]
        yield from (window for window in self.windows if window.free <= self._slack)
        self.windows, self._limit = [], 1
        yield from self.pack(piece for window in underfilled for piece in window.pieces)
        yield from self.windows


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, end_id: int, by_word: bool
) -> Iterator[_Piece]:
    for batch in split_batches(batches):
        encoder = shared_encoder(definition.value)
        ids, bounds = (encoder.encode_by_word if by_word else encoder.encode)(
            batch["text"]
        )
        encoded_docs = np.split(
            np.insert(ids, bounds[1:], end_id), bounds[1:] + np.arange(1, len(bounds))
        )
        for (doc_id, position), token_ids in zip(
            iter_rows([batch.select(["doc_id", "position"])]), encoded_docs
        ):
            yield _Piece(doc_id, 0, len(token_ids), token_ids, position or 0.0)


def _pack_partition(
    documents: Iterator[_Piece], packing: PackingConfig
) -> Iterator[Columns]:
    packer = _Packer(packing)
    next_id = TaskContext.get().partitionId() << _COUNTER_BITS
    for windows in batched(packer.pack(documents), 128):
        yield _windows_to_columns(windows, next_id, leftover=False)
        next_id += len(windows)
    yield _windows_to_columns(packer.windows, next_id, leftover=True)


def _repack_leftovers(
    group: int, leftovers: pa.Table, packing: PackingConfig
) -> Iterator[Columns]:
    """Repack leftover pieces longest first (best-fit decreasing) to reduce padding."""
    pieces = []
    for window in leftovers.sort_by("sequence_id").to_pylist():
        ids = np.frombuffer(window["ids"], TOKEN_DTYPE)
        for piece in window["pieces"]:
            doc_id, start, length, doc_tokens, offset, position = piece.values()
            piece_tokens = ids[offset : offset + length]
            pieces.append(_Piece(doc_id, start, doc_tokens, piece_tokens, position))
    packer = _Packer(packing)
    windows = [
        *packer.pack(sorted(pieces, key=lambda piece: -len(piece.ids))),
        *packer.finish(),
    ]
    yield _windows_to_columns(
        windows, group << _COUNTER_BITS | _MERGED_ID_FLAG, leftover=False
    )


def _windows_to_columns(
    windows: Iterable[_Window], first_id: int, leftover: bool
) -> Columns:
    columns = {"n_tokens": [], "ids": [], "pieces": []}
    for window in windows:
        piece_records, offset = [], 0
        for doc_id, start, doc_tokens, ids, position in window.pieces:
            piece_records.append(
                (doc_id, start, len(ids), doc_tokens, offset, position)
            )
            offset += len(ids)
        columns["n_tokens"].append(offset)
        columns["ids"].append(b"".join(piece.ids for piece in window.pieces))
        columns["pieces"].append(piece_records)
    count = len(columns["ids"])
    return columns | {
        "sequence_id": first_id + np.arange(count),
        "leftover": [leftover] * count,
    }
