import random

import numpy as np
import pytest

from tests.llm.corpora import bag, get_physical_plan
from tickloom.llm.mixing import mix_sources, plan_curriculum, sort_in_training_order
from tickloom.llm.queries import assign_cyclic_weights


def make_corpus(spark, rows, num_partitions=3):
    """Build a documents DataFrame from ``(doc_id, word_count, source)`` tuples."""
    rows = [
        (doc_id, None if n is None else "w " * n, source) for doc_id, n, source in rows
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return docs.repartition(num_partitions)


def weights(spark, *rows):
    return spark.createDataFrame(
        list(rows), "source string, weight int, schedule array<double>"
    )


def test_redistributes_excess_until_no_target_exceeds_cap(spark):
    doc_counts = {"B": 1, "a": 9, "é": 60, None: 30}
    rows = [
        (None, 10, source) for source, count in doc_counts.items() for _ in range(count)
    ]
    docs = make_corpus(spark, rows + [(1, None, "a"), (2, 0, "é")])
    plan = plan_curriculum(docs, assign_cyclic_weights(docs))
    # 1000 words are split 1:2:3:1. B is capped at 30 and a at 270; the remaining 700 are split 3:1.
    targets = {("B", 10, 30), ("a", 90, 270), ("é", 600, 525), (None, 300, 175)}
    assert set(bag(plan, "source", "source_size", "target")) == targets
    assert set(
        bag(plan.filter("source IN ('B', 'a') AND size > 0"), "size(positions)")
    ) == {(3,)}
    sampled_sizes_df = sort_in_training_order(plan).groupBy("source").sum("size")
    assert dict(sampled_sizes_df.collect()) == {"B": 30, "a": 270, "é": 520, None: 170}


def test_training_order_follows_source_schedules(spark):
    rng = random.Random(1)
    rows = [(n, rng.randint(1, 9), "aab"[n % 3]) for n in range(3000)]
    weights_df = weights(
        spark, ("a", 1, [3.0, 1.0, 0.0, 0.0]), ("b", 1, [0.0, 0.0, 1.0, 3.0])
    )
    samples = sort_in_training_order(
        plan_curriculum(make_corpus(spark, rows), weights_df)
    ).collect()
    assert [row.position for row in samples] == sorted(row.position for row in samples)
    sizes = np.array([row.size for row in samples])
    assert (
        np.abs(sizes.cumsum() - sizes / 2 - [row.position for row in samples]).max() < 9
    )

    time_grid = np.linspace(0, 3, 30_001)
    target_size = sum(row[1] for row in rows) / 2
    expected_a, expected_b = (
        np.interp(time_grid, range(4), w).cumsum() for w in ([3, 1, 0, 0], [0, 0, 1, 3])
    )
    expected_a = expected_a / expected_a[-1] * target_size
    expected_b = expected_b / expected_b[-1] * target_size
    actual_a = (sizes * [row.source == "a" for row in samples]).cumsum()
    assert (
        np.abs(
            actual_a - np.interp(sizes.cumsum(), expected_a + expected_b, expected_a)
        ).max()
        < 10
    )


def test_plan_depends_on_seed_but_not_partitioning(spark):
    rows = [(n, n % 11, "xy"[n % 2]) for n in range(200)]
    weights_df = weights(spark, ("x", 1, None), ("y", 3, [1.0, 2.0]))

    def collect_positions(num_partitions, seed):
        plan = plan_curriculum(
            make_corpus(spark, rows, num_partitions), weights_df, seed=seed
        )
        assert "Python" not in get_physical_plan(
            plan
        ) and "SinglePartition" not in get_physical_plan(plan)
        return bag(plan, "doc_id", "string(positions)")

    assert (
        collect_positions(2, seed=0)
        == collect_positions(5, seed=0)
        != collect_positions(5, seed=1)
    )


def test_excludes_unweighted_and_empty_sources(spark):
    docs = make_corpus(spark, [(1, 4, "listed"), (2, 50, "unlisted"), (3, 0, "empty")])
    mixed_df = mix_sources(
        docs, weights(spark, ("listed", 1, None), ("empty", 1, None))
    )
    assert bag(mixed_df, "doc_id") == {(1,): 3}


@pytest.mark.parametrize(
    "rows",
    [
        [("a", -1, None)],
        [("a", 1, [0.0, 0.0])],
        [(None, 1, None), (None, 2, None)],
        [("a", 1, [1.0, 2.0]), ("b", 1, [1.0, 2.0, 3.0])],
    ],
)
def test_rejects_invalid_weights(spark, rows):
    with pytest.raises(ValueError, match="weight"):
        plan_curriculum(make_corpus(spark, [(1, 1, "a")]), weights(spark, *rows))
