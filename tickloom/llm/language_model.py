"""An n-gram language model with counts stored in a log-frequency Bloom filter.

Texts are tokenised into ASCII-lowercased words, followed by one end token. Every n-gram in the
training data is counted, without pruning. Unigrams have exact counts keyed by a 64-bit hash, and
higher-order n-grams go into the filter. Counts are pre-aggregated before the shuffle, so a word in
every document produces one record per batch, and each shard's task sums its records incrementally.

A small model is broadcast so that scoring needs no shuffle. A larger model stays sharded, and each
block of documents sends its distinct n-grams to the shards for lookup. Both strategies produce the
same scores.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from tickloom.llm import arrays
from tickloom.llm.bloom import LogFrequencyCode
from tickloom.llm.tasks import (
    Columns,
    batch_by_weight,
    assign_partitions,
    map_texts,
    pack,
    payload_schema,
    choose_partition_count,
    hash_to_partition,
    apply_per_partition,
    senders,
    stream_partitions,
    total_text_bytes,
    unpack,
)
from tickloom.llm.texts import TextBatch
from tickloom.workspace import materialize_as_parquet

BROADCAST_BYTES = 256 * 2**20
TEXT_BYTES_PER_PARTITION = 4 * 2**20

# Words never contain spaces, so these sentinels cannot be mistaken for real words.
_START, _END = arrays.hash_strings([b" start", b" end"])
_PORTION_BYTES = 8 * 2**20

_SHARD_SCHEMA = (
    "part int, filter binary, words binary, counts binary, n_tokens long, n_texts long"
)
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Sorted distinct keys and their counts.
type _Totals = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class ModelSettings:
    """Maximum n-gram order, Bloom filter encoding and smoothing parameters.

    A context seen ``c`` times is interpolated with the next lower order, as in Witten-Bell:
    ``(count + s * lower_order_prob) / (c + s)``. Its number of distinct successors ``s`` is
    estimated by Heaps' law as ``novelty * c ** growth``, so the filter only needs to store counts.
    """

    order: int = 3
    code: LogFrequencyCode = LogFrequencyCode()
    novelty: float = 16.0
    growth: float = 0.8

    def __post_init__(self):
        if self.order < 2 or self.novelty <= 0:
            raise ValueError("order must be at least 2, and novelty positive")


@dataclass(frozen=True)
class CorpusStatistics:
    """Training corpus metadata that scoring needs in addition to the shards."""

    settings: ModelSettings
    shard_count: int
    n_texts: int
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained model with materialised ``shards`` totalling ``n_bytes``."""

    shards: DataFrame
    n_bytes: int
    statistics: CorpusStatistics


def train_model(
    docs: DataFrame, settings: ModelSettings = ModelSettings()
) -> LanguageModel:
    """Train a model on the ``text`` of every row, including duplicate rows."""
    parts = choose_partition_count(
        docs.sparkSession, total_text_bytes(docs), TEXT_BYTES_PER_PARTITION
    )
    count_ngrams = partial(_count, settings.order, parts, 0)
    counts_df = map_texts(
        docs.select("text"), count_ngrams, _tagged_message_schema("key", "count")
    )
    build_shard = partial(_build_shard, code=settings.code)
    shards_df = materialize_as_parquet(
        stream_partitions(counts_df, parts, build_shard, _SHARD_SCHEMA),
        "language-model",
    )
    n_bytes, *totals = shards_df.selectExpr(
        "sum(length(filter) + length(words) + length(counts))",
        "sum(n_texts)",
        "sum(n_tokens)",
        "sum(length(words) DIV 8)",
    ).first()
    statistics = CorpusStatistics(settings, parts, *(total or 0 for total in totals))
    return LanguageModel(shards_df, n_bytes or 0, statistics)


def score_documents(
    docs: DataFrame, model: LanguageModel, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the text's log10 probability. ``base_score`` is its unigram log10 probability with
    add-0.5 smoothing, and ``n_known`` counts tokens seen in training. A null or empty text is
    scored as a single end token. A model trained on an empty corpus scores every text 0. Null and
    duplicate ids are passed through, and other columns are ignored.
    """
    docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    statistics = model.statistics
    if model.n_bytes > broadcast_bytes:
        return _score_with_shuffle(docs, model.shards, statistics)
    broadcast_chunks = _broadcast_shard_chunks(model)

    def score_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        reader = _ShardReader(statistics, [chunk.value for chunk in broadcast_chunks])
        tokens = _TokenBatch(batch["text"])
        yield _score_tokens(
            batch["doc_id"], tokens, statistics, reader.word_counts, reader.levels
        )

    return map_texts(docs, score_batch, _SCORE_SCHEMA)


class _Portion(NamedTuple):
    """A chunk of concatenated shards: Bloom filters, sorted word hashes and exact word counts."""

    parts: np.ndarray
    filters: np.ndarray
    bounds: np.ndarray
    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, shards: list) -> "_Portion":
        def concat_field(field: str, dtype: type) -> np.ndarray:
            return np.frombuffer(b"".join(shard[field] for shard in shards), dtype)

        counts = concat_field("counts", np.int64)
        return cls(
            np.array([shard["part"] for shard in shards]),
            concat_field("filter", np.uint8),
            arrays.sizes_to_bounds([len(shard["filter"]) for shard in shards]),
            concat_field("words", np.uint64),
            counts.astype(np.min_scalar_type(counts.max(initial=0))),
        )


class _ShardReader(NamedTuple):
    """Looks up keys in shard chunks. Keys must be sorted by shard; missing keys return 0."""

    statistics: CorpusStatistics
    portions: list[_Portion]

    def word_counts(self, words: np.ndarray) -> np.ndarray:
        result = np.zeros(len(words), np.int64)
        for chunk, key_indices, _ in self._dealt(
            hash_to_partition(words, self.statistics.shard_count)
        ):
            result[key_indices] = arrays.look_up(
                chunk.words, chunk.counts, words[key_indices]
            )
        return result

    def levels(self, ngrams: np.ndarray) -> np.ndarray:
        result = np.zeros(len(ngrams), np.uint8)
        code = self.statistics.settings.code
        for chunk, key_indices, shard_indices in self._dealt(_get_shard_ids(ngrams)):
            keys = ngrams[key_indices].astype(np.uint32)
            result[key_indices] = code.levels(
                chunk.filters, chunk.bounds, shard_indices, keys
            )
        return result

    def _dealt(
        self, parts: np.ndarray
    ) -> Iterator[tuple[_Portion, np.ndarray, np.ndarray]]:
        """Yield each chunk, the indices of its keys, and each key's shard index within the chunk."""
        for chunk in self.portions:
            starts = np.searchsorted(parts, chunk.parts)
            sizes = np.searchsorted(parts, chunk.parts, "right") - starts
            yield chunk, arrays.concat_ranges(starts, sizes), np.repeat(
                np.arange(len(sizes)), sizes
            )


def _broadcast_shard_chunks(model: LanguageModel) -> list[Broadcast]:
    """Broadcast the shards in chunks, holding only one chunk at a time in the Python driver."""
    partitioned_df = model.shards.repartitionByRange(
        1 + 2 * model.n_bytes // _PORTION_BYTES, "part"
    )
    shards = partitioned_df.sortWithinPartitions("part").toLocalIterator()
    chunks = batch_by_weight(
        shards, lambda row: len(row.filter) + 2 * len(row.words), _PORTION_BYTES
    )
    return [
        partitioned_df.sparkSession.sparkContext.broadcast(_Portion.of(chunk))
        for chunk in chunks
    ]


class _TokenBatch:
    """Token hashes for a batch of texts, with the offsets that delimit each text."""

    def __init__(self, column: pa.Array):
        texts = TextBatch(column, lower_case=True)
        encoded = texts.coded_words()
        word_hashes = arrays.hash_strings(
            encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        self.hashes = np.insert(
            word_hashes[encoded.indices.to_numpy()], texts.word_bounds[1:], _END
        )
        self.bounds = texts.word_bounds + np.arange(len(texts) + 1)

    def before(self, values: np.ndarray, fill_value) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1]] = fill_value
        return shifted

    def grams(self, order: int, parts: int) -> Iterator[np.ndarray]:
        """Yield the n-grams ending at each token, for n from 2 to ``order``.

        Each n-gram is encoded as a shard id in the high 32 bits and a key in the low 32 bits.
        """
        hashes = self.hashes
        for length in range(2, order + 1):
            hashes = arrays.mix64(self.before(hashes, _START) + length) ^ self.hashes
            yield hash_to_partition(hashes, parts).astype(
                np.uint64
            ) << 32 | hashes.astype(np.uint32)


def _get_shard_ids(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams >> 32).astype(np.int32)


def _score_tokens(
    doc_ids: pa.Array | pa.ChunkedArray,
    tokens: _TokenBatch,
    statistics: CorpusStatistics,
    lookup_word_counts: Callable[[np.ndarray], np.ndarray],
    lookup_levels: Callable[[np.ndarray], np.ndarray],
) -> Columns:
    settings = statistics.settings
    counts = unigram_counts = _lookup_deduplicated(
        lookup_word_counts, tokens.hashes
    ).astype(float)
    probs = unigram_probs = (counts + 0.5) / (
        statistics.n_tokens + 0.5 * (statistics.n_distinct + 1)
    )
    for ngrams in tokens.grams(settings.order, statistics.shard_count):
        context_counts = tokens.before(counts, statistics.n_texts)
        # An n-gram cannot outnumber its prefix or suffix. This saves lookups and limits false positives.
        counts = np.minimum(context_counts, counts)
        candidates = np.flatnonzero(counts)
        stored_counts = settings.code.count_of(
            _lookup_deduplicated(lookup_levels, ngrams[candidates])
        )
        counts[candidates] = np.minimum(counts[candidates], stored_counts)
        n_successors = (
            settings.novelty * np.maximum(context_counts, 1) ** settings.growth
        )
        probs = (counts + n_successors * probs) / (context_counts + n_successors)
    return {
        "doc_id": pa.chunked_array(doc_ids).combine_chunks(),
        "n_tokens": np.diff(tokens.bounds),
        "n_known": arrays.run_sums(unigram_counts > 0, tokens.bounds),
        "base_score": np.add.reduceat(np.log10(unigram_probs), tokens.bounds[:-1]),
        "score": np.add.reduceat(np.log10(probs), tokens.bounds[:-1]),
    }


def _lookup_deduplicated(
    lookup: Callable[[np.ndarray], np.ndarray], keys: np.ndarray
) -> np.ndarray:
    unique_keys, inverse_indices = np.unique(keys, return_inverse=True)
    return lookup(unique_keys)[inverse_indices]


def _tagged_message_schema(*fields: str) -> str:
    return f"{payload_schema(*fields)}, of_words boolean"


def _tag_messages(parcels: Columns, of_words: bool) -> Columns:
    return {**parcels, "of_words": np.full(len(parcels["part"]), of_words)}


def _split_words_and_ngrams(parcels: pa.Table) -> tuple[pa.Table, pa.Table]:
    word_mask = parcels["of_words"].to_numpy()
    return parcels.filter(word_mask), parcels.filter(~word_mask)


def _count(
    order: int, parts: int, sender: int, docs: pa.RecordBatch | pa.Table
) -> Iterator[Columns]:
    """Count each word and n-gram in a batch and yield the counts as messages keyed by shard."""
    tokens = _TokenBatch(docs["text"])
    words, counts = np.unique(tokens.hashes, return_counts=True)
    messages = pack(
        hash_to_partition(words, parts),
        sender,
        key=words,
        count=counts.astype(np.int32),
    )
    yield _tag_messages(messages, of_words=True)
    ngrams, counts = np.unique(
        np.concatenate([*tokens.grams(order, parts)]), return_counts=True
    )
    messages = pack(
        _get_shard_ids(ngrams),
        sender,
        key=ngrams.astype(np.uint32),
        count=counts.astype(np.int32),
    )
    yield _tag_messages(messages, of_words=False)


def _add_counts(totals: _Totals, parcels: pa.Table) -> _Totals:
    keys, counts = totals
    return arrays.sum_by_key(
        np.append(keys, unpack(parcels, "key", keys.dtype)),
        np.append(counts, unpack(parcels, "count", np.int32)),
    )


def _build_shard(
    part: int, tables: Iterator[pa.Table], code: LogFrequencyCode
) -> Iterator[Columns]:
    totals = [
        (np.empty(0, dtype), np.empty(0, np.int64)) for dtype in (np.uint64, np.uint32)
    ]
    for messages in tables:
        totals = list(map(_add_counts, totals, _split_words_and_ngrams(messages)))
    (words, counts), ngram_totals = totals
    yield {
        "part": [part],
        "filter": [code.build_shard(*ngram_totals).tobytes()],
        "words": [words.tobytes()],
        "counts": [counts.tobytes()],
        "n_tokens": [counts.sum()],
        "n_texts": [counts[words == _END].sum()],
    }


def _score_with_shuffle(
    docs: DataFrame, shards: DataFrame, statistics: CorpusStatistics
) -> DataFrame:
    """Score documents by shuffling lookup requests to the shards.

    Responses omit their keys but preserve request order, which each block can recompute.
    """
    blocks_df, parts = assign_partitions(docs, TEXT_BYTES_PER_PARTITION)
    build_requests = partial(_count, statistics.settings.order, statistics.shard_count)
    requests_df = apply_per_partition(
        [blocks_df], parts, build_requests, _tagged_message_schema("key")
    )
    serve_lookups = partial(_serve_lookups, statistics)
    combined_df = requests_df.unionByName(shards, allowMissingColumns=True)
    responses_df = stream_partitions(
        combined_df,
        statistics.shard_count,
        serve_lookups,
        _tagged_message_schema("value"),
    )
    return apply_per_partition(
        [blocks_df, responses_df],
        parts,
        partial(_score_block, statistics),
        _SCORE_SCHEMA,
    )


def _serve_lookups(
    statistics: CorpusStatistics, part: int, tables: Iterator[pa.Table]
) -> Iterator[Columns]:
    """Serve one shard's lookups. The shard row has a null sender, so it precedes all requests."""
    reader = _ShardReader(statistics, [])
    for table in tables:
        if not table["sender"][0].is_valid:
            reader = _ShardReader(statistics, [_Portion.of(table[:1].to_pylist())])
            table = table[1:]
        words, ngrams = _split_words_and_ngrams(table)
        counts = reader.word_counts(unpack(words, "key", np.uint64))
        yield _tag_messages(
            pack(senders(words, "key", np.uint64), part, value=counts), of_words=True
        )
        levels = reader.levels(
            unpack(ngrams, "key", np.uint32).astype(np.uint64) | part << 32
        )
        yield _tag_messages(
            pack(senders(ngrams, "key", np.uint32), part, value=levels), of_words=False
        )


def _score_block(
    statistics: CorpusStatistics, _: int, docs: pa.Table, told: pa.Table
) -> Iterator[Columns]:
    tokens, (words, ngrams) = _TokenBatch(docs["text"]), _split_words_and_ngrams(
        told.sort_by("sender")
    )
    requested_keys = np.concatenate(
        [*tokens.grams(statistics.settings.order, statistics.shard_count)]
    )
    lookup_word_counts = partial(
        arrays.look_up, _sorted_unique(tokens.hashes), unpack(words, "value", np.int64)
    )
    lookup_levels = partial(
        arrays.look_up,
        _sorted_unique(requested_keys),
        unpack(ngrams, "value", np.uint8),
    )
    yield _score_tokens(
        docs["doc_id"], tokens, statistics, lookup_word_counts, lookup_levels
    )


def _sorted_unique(keys: np.ndarray) -> np.ndarray:
    sorted_keys = np.sort(keys)
    return sorted_keys[arrays.run_bounds(sorted_keys)[:-1]]
