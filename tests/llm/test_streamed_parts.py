"""Test that partitions with hot keys give the same results when streamed in small batches."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import bag, documents, edge_case_rows, generate_text
from tickloom.llm.language_model import score_documents, train_model
from tickloom.llm.suffix_dedup import remove_repeated_strings
from tickloom.llm.tasks import stream_partitions
from tickloom.session import overriding


@contextmanager
def parcel_by_parcel(spark):
    single_row_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}
    with overriding(spark, single_row_conf), patch(
        "tickloom.llm.tasks.STREAM_BYTES", 1
    ):
        yield


def make_docs_with_shared_passage(spark):
    rows = [
        (
            100 + n,
            f"{generate_text(n % 7, 10 + n)} {generate_text(99, 30)} {generate_text(n, 9)}",
        )
        for n in range(40)
    ]
    return documents(spark, edge_case_rows() + rows)


def test_partition_is_streamed_in_bounded_batches_ordered_by_sender(spark):
    def collect_senders(partition_id, tables):
        yield {
            "part": [partition_id],
            "senders": [[table["sender"].to_pylist() for table in tables]],
        }

    input_df = spark.range(18).selectExpr(
        "int(id % 6) AS part", "int(2 - id DIV 6) AS sender"
    )
    with parcel_by_parcel(spark):
        result_df = stream_partitions(
            input_df, 6, collect_senders, "part int, senders array<array<int>>"
        )
        assert sorted(result_df.collect()) == [
            (partition_id, [[0], [1], [2]]) for partition_id in range(6)
        ]


@pytest.mark.parametrize("crowded", [15, 1024])
def test_substring_dedup_is_independent_of_batch_size(spark, crowded):
    docs = make_docs_with_shared_passage(spark)
    columns = ("doc_id", "string(removed)", "text")
    expected = bag(remove_repeated_strings(docs), *columns)
    with parcel_by_parcel(spark):
        assert bag(remove_repeated_strings(docs, crowded=crowded), *columns) == expected


def test_training_and_scoring_are_independent_of_batch_size(spark):
    docs = make_docs_with_shared_passage(spark)
    expected = [
        row.asDict() for row in score_documents(docs, train_model(docs)).collect()
    ]
    with parcel_by_parcel(spark):
        assert_same_rows(
            score_documents(docs, train_model(docs), broadcast_bytes=-1), expected
        )
