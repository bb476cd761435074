"""Contract tests for all operators: empty input, extra columns and data skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.llm.corpora import bag, documents, edge_case_rows
from tickloom.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from tickloom.llm.language_model import score_documents, train_model
from tickloom.llm.line_dedup import remove_repeated_units
from tickloom.llm.mixing import mix_sources, plan_curriculum
from tickloom.llm.pii import replace_personal_data
from tickloom.llm.quality import drop_low_quality, judge_quality
from tickloom.llm.queries import assign_cyclic_weights, training_sequences
from tickloom.llm.rows import join_salted_aggregates, salt, aggregate_salted
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.llm.suffix_dedup import remove_repeated_strings
from tickloom.llm.tasks import assign_partitions

FILTERS = {
    "drop_low_quality": drop_low_quality,
    "drop_exact_copies": drop_exact_copies,
    "drop_near_duplicates": drop_near_duplicates,
    "mix_sources": lambda docs: mix_sources(docs, assign_cyclic_weights(docs)),
}
OPERATORS = FILTERS | {
    "judge_quality": judge_quality,
    "mark_exact_copies": mark_exact_copies,
    "plan_curriculum": lambda docs: plan_curriculum(docs, assign_cyclic_weights(docs)),
    "remove_repeated_units": remove_repeated_units,
    "remove_repeated_strings": remove_repeated_strings,
    "replace_personal_data": lambda docs: replace_personal_data(
        docs, b"a key for the tests"
    ),
    "score_documents": lambda docs: score_documents(docs, train_model(docs)),
    "training_sequences": lambda docs: training_sequences(docs)
    .agg(F.sum("n_tokens"))
    .dropna(),
}
CONFLICTING_COLUMNS = """kept KEEP_ID salt salts digest part sender size bucket target positions position epoch
    found cuts removed entities text_hash fingerprint copy weight k score _aside_0 _their_doc_id
    a.b `c""".split()


def with_source(docs):
    return docs.selectExpr("*", "nullif(string(pmod(doc_id, 3)), '0') AS source")


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_no_rows(spark, name):
    assert OPERATORS[name](with_source(documents(spark, []))).collect() == []


@pytest.mark.parametrize("name", OPERATORS)
def test_extra_columns_do_not_affect_results(spark, name):
    # The email address is fictitious.
    docs = with_source(
        documents(spark, [*edge_case_rows(), (20, "write to kim@example.org")])
    )
    wide_df = docs.select(
        *(lit("mine").alias(column) for column in CONFLICTING_COLUMNS), "*"
    )
    baseline_df = OPERATORS[name](docs)
    result_df = OPERATORS[name](wide_df)
    rows = result_df.collect()
    actual = [[row[column] for column in baseline_df.columns] for row in rows]
    assert sorted(map(repr, actual)) == sorted(
        repr(list(row)) for row in baseline_df.collect()
    )
    assert {
        row[c]
        for row in rows
        for c in result_df.columns
        if c not in baseline_df.columns
    } <= {"mine"}
    if name in FILTERS:
        assert result_df.columns == wide_df.columns
        assert set(map(tuple, actual)) < set(bag(docs))


def test_salted_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "id", "if(id % 10 = 0, id, -1) AS key", salt("id")
    )
    joined_df = join_salted_aggregates(
        skewed_df,
        aggregate_salted(skewed_df, ["key"], size="count(*)").hint("merge"),
        ["key"],
    )
    partition_sizes = bag(joined_df.filter("size = 18000"), "spark_partition_id()")
    assert partition_sizes.total() == 18_000 and max(partition_sizes.values()) < 10_000


def test_identical_rows_are_spread_across_all_partitions(spark):
    partitioned_df, n_partitions = assign_partitions(
        documents(spark, [(None, "the same text")] * 3000), 10_000
    )
    sizes = bag(partitioned_df, "part")
    assert (
        sizes == bag(partitioned_df, "part")
        and len(sizes) == n_partitions
        and max(sizes.values()) < 500
    )
