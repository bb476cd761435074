"""Tests for the built-in queries and the pipeline on the sample corpus."""

from collections import Counter

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.comparing import assert_same_rows
from tests.llm.corpora import bag, documents, edge_case_rows, generate_text
from tickloom.llm import queries
from tickloom.llm.exact_dedup import mark_exact_copies
from tickloom.llm.packing import piece_manifest
from tickloom.llm.simhash import cluster_near_duplicates
from tickloom.workspace import materialize_as_parquet


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.exact_copies, queries.EXACT_DUPLICATES_SQL),
        (queries.quality_verdicts, queries.QUALITY_MEASURES_SQL),
    ],
    ids=["exact_copies", "quality_verdicts"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = pa.table(connection.sql(sql))
    assert_same_rows(
        query(spark, sample_dir).select(expected.column_names), expected.to_pylist()
    )


def test_model_outperforms_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir).groupBy(
        "held_out", "train_tokens"
    )
    training, held_out = sorted(
        scores.sum("n_tokens", "n_known", "base_score", "score").collect()
    )
    assert (
        training.train_tokens == training["sum(n_tokens)"] == training["sum(n_known)"]
    )
    assert held_out["sum(n_known)"] < held_out["sum(n_tokens)"]
    assert held_out["sum(base_score)"] < held_out["sum(score)"] < 0


def test_source_totals_are_within_half_a_document_of_target(spark, sample_dir):
    mix_df = queries.curriculum_mix(spark, sample_dir)
    sources = (
        mix_df.groupBy("source", "target")
        .agg({"taken": "sum", "size": "max"})
        .collect()
    )
    assert all(
        abs(row["sum(taken)"] - row.target) <= row["max(size)"] / 2 for row in sources
    )
    assert sum(row.target for row in sources) == pytest.approx(
        mix_df.groupBy().sum("size").first()[0]
    )
    assert mix_df.filter("taken > 3 * size").isEmpty()


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs = queries.load_table(spark, sample_dir, "documents")
    near_duplicates_df = docs.filter("n_chars > 9000").withColumns(
        {"doc_id": expr("doc_id + 1000000"), "text": expr("text || ' again'")}
    )
    stage_dfs = [docs.union(near_duplicates_df)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(
            materialize_as_parquet(stage(spark, stage_dfs[-1], sample_dir), name)
        )
    *doc_dfs, sequences_df = stage_dfs
    assert all(df.dtypes == doc_dfs[0].dtypes for df in doc_dfs)
    raw, filtered, exact_deduped, near_deduped, mixed = map(bag, doc_dfs)
    assert raw > filtered > exact_deduped > near_deduped and set(near_deduped) > set(
        mixed
    )
    assert set(mixed.values()) <= {1, 2, 3} and max(mixed.values()) > 1
    assert mark_exact_copies(doc_dfs[2]).filter("group_size > 1").isEmpty()
    assert cluster_near_duplicates(doc_dfs[3]).filter("NOT kept").isEmpty()
    packed = bag(piece_manifest(sequences_df).filter("start = 0"), "doc_id")
    assert packed == Counter({row[:1]: count for row, count in mixed.items()})


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_requires_only_documents_table(spark, at, rows):
    docs = documents(spark, rows).selectExpr("*", "string(NULL) AS source")
    docs.write.parquet(at("documents.parquet"))
    assert corpus_pipeline.run(spark, at("")).isEmpty() == (not rows)


def test_packing_preserves_input_file_order(spark, at):
    rows = [(n, generate_text(n, 100 * n)) for n in range(60)]
    documents(spark, rows).repartitionByRange(6, "doc_id").write.parquet(at("mix"))
    sequences_df = corpus_pipeline.pack(spark, spark.read.parquet(at("mix")), at(""))
    min_ids_df = sequences_df.groupBy("position").agg(
        expr("min(array_min(pieces.doc_id))")
    )
    min_ids = [doc_id for _, doc_id in sorted(min_ids_df.collect())]
    assert len(min_ids) == 6 and min_ids == sorted(min_ids)
