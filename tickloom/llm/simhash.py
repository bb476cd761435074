"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-tree search.

Fingerprints are deduplicated, then sharded so that any two within the Hamming radius share a shard:
if the varying bits are split into ``radius + 1`` bands, such a pair must match on at least one
band. Oversized buckets are split recursively on the bits that vary within them, which bounds shard
size without losing matches. Each shard is indexed as a BK-tree. The trees are broadcast-joined to
slices of probes, falling back to a shuffle join when they exceed the broadcast threshold.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tickloom.functions.expressions import over
from tickloom.llm import arrays
from tickloom.llm.bktree import BKTree
from tickloom.llm.components import connected_components, local_connected_components
from tickloom.llm.rows import (
    DOCUMENT_KEY,
    TEXT_HASH,
    join_salted_aggregates,
    restore_columns,
    salt,
    aggregate_salted,
    join_document_results,
)
from tickloom.llm.tasks import (
    Columns,
    map_partitions,
    choose_partition_count,
    apply_per_partition,
    per_text,
)
from tickloom.llm.texts import TextBatch
from tickloom.workspace import materialize_as_parquet

SHARD_SIZE = 2048
BROADCAST_BYTES = 16 * 2**20

_PROBES_PER_SLICE = 256
_NODE_BYTES = 16
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    shard_size: int = SHARD_SIZE,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component_id`` and ``kept`` for each row.

    Documents are connected if their fingerprints differ in at most ``radius`` bits.
    ``component_id`` is the smallest ID in the connected component, or null if all its IDs are null.
    That document is marked ``kept``. Ties on ID are broken by text hash, and rows equal in both get
    the same result. Other columns are ignored.

    ``shard_size`` and ``broadcast_bytes`` limit memory usage and do not affect the result.
    """
    if not 0 <= radius < 64 or shard_size < 2**radius:
        raise ValueError(
            "radius must be from 0 to 63, and shard_size at least 2 ** radius"
        )
    doc_fingerprints = materialize_as_parquet(
        fingerprints(docs, shingle_words), "fingerprints"
    )
    doc_fingerprints = doc_fingerprints.selectExpr("*", salt(*DOCUMENT_KEY))
    sort_key = "struct(doc_id IS NULL AS nameless, doc_id, text_hash)"
    distinct_fingerprints = materialize_as_parquet(
        aggregate_salted(doc_fingerprints, ["fingerprint"], first=f"min({sort_key})"),
        "fingerprints",
    )
    trees = build_sharded_trees(
        distinct_fingerprints.select("fingerprint"), radius, shard_size
    )
    roots = connected_components(
        find_edges_within_radius(trees, radius, broadcast_bytes)
    )
    nodes = distinct_fingerprints.join(
        roots, expr("fingerprint = node"), "left"
    ).selectExpr(
        "fingerprint",
        "first",
        "salts AS row_salts",
        "coalesce(root, fingerprint) AS root",
        salt("fingerprint"),
    )
    canonical_docs = join_salted_aggregates(
        nodes, aggregate_salted(nodes, ["root"], leader="min(first)"), ["root"]
    )
    canonical_docs = canonical_docs.selectExpr(
        "fingerprint", "leader", "row_salts AS salts"
    )
    return join_salted_aggregates(
        doc_fingerprints, canonical_docs, ["fingerprint"]
    ).selectExpr(
        *DOCUMENT_KEY,
        "fingerprint",
        "leader.doc_id AS component_id",
        f"leader = {sort_key} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return exactly one unchanged row per cluster found by ``cluster_near_duplicates``."""
    canonical_keys = (
        cluster_near_duplicates(docs, shingle_words, radius)
        .filter("kept")
        .select(*DOCUMENT_KEY)
    )
    canonical_docs = join_document_results(docs, canonical_keys, "left_semi")
    canonical_docs = canonical_docs.selectExpr(
        "*", f"row_number() {over(DOCUMENT_KEY, 'doc_id')} AS copy"
    )
    return restore_columns(canonical_docs.filter("copy = 1"), docs)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the 64-bit SimHash ``fingerprint`` for each row.

    A bit is set if it is set in over half of the XXH64 hashes of the text's ASCII-lowercased
    shingles. Text shorter than ``shingle_words`` is one shingle; text without words hashes to 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    compute_simhash = partial(_compute_fingerprints, width=shingle_words)
    result = per_text(docs.sparkSession, compute_simhash, "fingerprint long", "text")
    return docs.select(
        "doc_id", expr(TEXT_HASH), result["fingerprint"].alias("fingerprint")
    )


def build_sharded_trees(
    distinct_fingerprints: DataFrame, radius: int, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Build and materialize one BK-tree per shard as ``(shard, nodes, edges)``.

    Any two fingerprints within ``radius`` appear together in at least one tree.
    """
    pending = distinct_fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "-1L AS varying"
    )
    leaf_buckets, n_members, n_pending = [], 0, True
    while n_pending:
        bucketed = materialize_as_parquet(_split_buckets(pending, radius), "buckets")
        fits_shard = f"size <= {shard_size}"
        is_oversized = f"size > {shard_size}"
        n_assigned, n_pending = bucketed.selectExpr(
            f"count_if({fits_shard})", f"count_if({is_oversized})"
        ).first()
        leaf_buckets.append(bucketed.filter(fits_shard))
        n_members = n_members + n_assigned
        pending = bucketed.filter(is_oversized)
    n_shards = choose_partition_count(
        distinct_fingerprints.sparkSession, n_members, shard_size
    )
    sharded = reduce(DataFrame.union, leaf_buckets).selectExpr(
        f"int(pmod(bucket, {n_shards})) AS part", "fingerprint"
    )
    schema = "shard int, nodes array<long>, edges array<long>"
    return materialize_as_parquet(
        apply_per_partition([sharded], n_shards, _build_tree, schema), "trees"
    )


def find_edges_within_radius(
    trees: DataFrame, radius: int, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return edges ``(one, other)`` with the same connectivity as all pairs within ``radius``."""
    spark = trees.sparkSession
    n_nodes = trees.selectExpr("sum(size(nodes))").first()[0] or 0
    probe_slices = trees.selectExpr(
        "shard",
        f"""posexplode(transform(sequence(1, size(nodes), {_PROBES_PER_SLICE}),
                first -> slice(nodes, first, {_PROBES_PER_SLICE}))) AS (place, probes)""",
    )
    if n_nodes * _NODE_BYTES <= broadcast_bytes:
        n_partitions = choose_partition_count(
            spark, ceil(n_nodes / _PROBES_PER_SLICE), 256
        )
        joined = probe_slices.repartition(n_partitions, "shard", "place").join(
            broadcast(trees), "shard"
        )
    else:
        joined = probe_slices.join(trees.hint("merge"), "shard")
    search = partial(_search_trees, radius=radius)
    return map_partitions(
        joined.select("probes", "nodes", "edges"), search, "one long, other long"
    )


def _split_buckets(bucketed: DataFrame, radius: int) -> DataFrame:
    """Assign each fingerprint to ``radius + 1`` sub-buckets and drop singleton buckets."""
    sub_buckets = map_partitions(
        bucketed.select("fingerprint", "bucket", "varying"),
        partial(_assign_sub_buckets, groups=radius + 1),
        "fingerprint long, bucket long",
    ).selectExpr("*", salt("fingerprint"))
    bucket_stats = aggregate_salted(
        sub_buckets,
        ["bucket"],
        size="count(*)",
        varying="bit_or(fingerprint) ^ bit_and(fingerprint)",
    )
    return join_salted_aggregates(
        sub_buckets, bucket_stats.filter("varying != 0"), ["bucket"]
    ).drop("salt")


def _assign_sub_buckets(
    batches: Iterator[pa.RecordBatch], groups: int
) -> Iterator[Columns]:
    """Split a bucket's varying bits round-robin into bands; emit a key per fingerprint and band."""
    for batch in batches:
        fingerprint, bucket, varying = (
            c.to_numpy().view(np.uint64) for c in batch.columns
        )
        bits = np.unpackbits(varying.view(np.uint8)).reshape(-1, 64)
        band_ids = bits.cumsum(axis=1, dtype=np.uint8) % groups
        for band in range(groups):
            mask = np.packbits(bits & (band_ids == band)).view(np.uint64)
            key = arrays.mix64(arrays.mix64(bucket + band + 1) ^ (fingerprint & mask))
            yield {
                "fingerprint": fingerprint.view(np.int64),
                "bucket": key.view(np.int64),
            }


def _build_tree(shard: int, members: pa.Table) -> Iterator[Columns]:
    tree = BKTree.of(members["fingerprint"].to_numpy())
    yield {"shard": [shard], "nodes": [tree.nodes], "edges": [tree.edges]}


def _search_trees(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[Columns]:
    """Find matches for each probe slice and emit a spanning forest instead of all pairs."""
    for batch in batches:
        for row in zip(*batch.columns):
            probes, *tree_arrays = (
                list_scalar.values.to_numpy() for list_scalar in row
            )
            nodes, roots = local_connected_components(
                *BKTree(*tree_arrays).search(probes, radius)
            )
            yield {"one": nodes[nodes != roots], "other": roots[nodes != roots]}


def _compute_fingerprints(column: pa.Array, width: int) -> Columns:
    texts = TextBatch(column, lower_case=True)
    starts, ends = texts.word_spans
    # Normalize to one space after each word so that every shingle is a contiguous slice.
    texts.data[ends], texts.in_word[ends] = ord(" "), True
    normalized = texts.data[texts.in_word]
    word_offsets = arrays.sizes_to_bounds(ends - starts + 1)
    word_counts = np.diff(texts.word_bounds)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_starts = arrays.concat_ranges(texts.word_bounds[:-1], shingle_counts)
    shingle_ends = shingle_starts + np.repeat(
        np.minimum(word_counts, width), shingle_counts
    )
    hashes = arrays.hash_strings(
        arrays.slice_spans(
            normalized, word_offsets[shingle_starts], word_offsets[shingle_ends] - 1
        )
    )
    row_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(row_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8").view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return {"fingerprint": np.packbits(majority, bitorder="little").view("<i8")}
