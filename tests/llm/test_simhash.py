import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    bag,
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    rank,
    split_words,
)
from tickloom.llm.bktree import BKTree
from tickloom.llm.components import connected_components
from tickloom.llm.simhash import (
    drop_near_duplicates,
    find_edges_within_radius,
    cluster_near_duplicates,
    build_sharded_trees,
)


def to_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def fingerprint(text):
    words = split_words(text, lower=True)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_int64(
        sum(
            1 << b
            for b in range(64)
            if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
        )
    )


def pairs_within_radius(values, radius):
    return {
        (a, b)
        for a in values
        for b in values
        if ((a ^ b) % 2**64).bit_count() <= radius
    }


def expected_components(edges):
    components = {}
    for src, dst in edges:
        if components.setdefault(src, {src}) is not components.setdefault(dst, {dst}):
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def without_roots(roots):
    return Counter((node, root) for node, root in roots.items() if node != root)


@settings(deadline=None)
@given(st.sets(st.integers(-300, 300), min_size=1), st.integers(0, 4))
def test_bktree_radius_search_matches_brute_force(values, radius):
    fingerprints = np.array(list(values))
    matches = BKTree.of(fingerprints).search(fingerprints, radius)
    assert sorted(zip(*(side.tolist() for side in matches))) == sorted(
        pairs_within_radius(values, radius)
    )


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1000, 1200), 200)
    edges = [*zip(chain, chain[1:]), *((9999, n) for n in range(5000, 5400)), (7, 7)]
    edges += [(rng.randrange(-300, 300), rng.randrange(-300, 300)) for _ in range(350)]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert bag(components_df) == without_roots(expected_components(edges))


def test_dense_cluster_is_sharded_without_losing_connectivity(spark):
    rng = random.Random(2)
    centre = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 22)
    cluster = {
        to_int64(centre ^ sum(1 << b for b in rng.sample(variable_bits, 4)))
        for _ in range(300)
    }
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in cluster], "fingerprint long"
    )
    trees_df = build_sharded_trees(fingerprints_df, radius=2, shard_size=16)
    assert trees_df.selectExpr("max(size(nodes))").first()[0] < len(cluster) / 4
    for threshold in (2**20, 0):
        edges_df = find_edges_within_radius(trees_df, 2, broadcast_bytes=threshold)
        actual = expected_components(edges_df.collect())
        assert without_roots(actual) == without_roots(
            expected_components(pairs_within_radius(cluster, 2))
        )
        assert ("BroadcastHashJoin" in get_physical_plan(edges_df)) == bool(threshold)


def test_near_duplicate_clusters_match_brute_force(spark):
    rows = edge_case_rows() + [
        (100 + n, f"{generate_text(n % 6, 500)} {n}") for n in range(90)
    ]
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    roots = expected_components(
        pairs_within_radius({value for _, value in fingerprints}, 2)
    )
    assert len(set(roots.values())) < len(roots)
    expected = Counter(
        (
            doc_id,
            value,
            min((i for i, v in fingerprints if roots[v] == roots[value]), key=rank),
        )
        for doc_id, value in fingerprints
    )
    docs = documents(spark, rows)
    assert (
        bag(cluster_near_duplicates(docs), "doc_id", "fingerprint", "component_id")
        == expected
    )
    retained = [
        (roots[fingerprint(text)], i)
        for i, text in drop_near_duplicates(docs).collect()
    ]
    assert Counter(retained) == Counter(
        {(roots[value], component_id) for _, value, component_id in expected}
    )
