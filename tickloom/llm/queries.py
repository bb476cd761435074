"""Predefined queries that take ``(spark, data_dir)`` and apply one operator to a whole corpus.

The data directory contains ``documents.parquet``. The quality model also trains on
``labels.parquet`` and ``pages.parquet`` if present. Where columns can be expressed in SQL, the
query is paired with a DuckDB reference query that the tests validate it against.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, expr

from tickloom.llm.crf import ChainCRF
from tickloom.llm.exact_dedup import mark_exact_copies
from tickloom.llm.language_model import score_documents, train_model
from tickloom.llm.line_dedup import remove_repeated_units
from tickloom.llm.line_examples import examples_from_pages, examples_from_ratings
from tickloom.llm.mixing import plan_curriculum
from tickloom.llm.packing import build_piece_manifest, piece_manifest
from tickloom.llm.pii import replace_personal_data
from tickloom.llm.quality import PRIOR, judge_quality, train_line_model
from tickloom.llm.simhash import cluster_near_duplicates
from tickloom.llm.suffix_dedup import remove_repeated_strings
from tickloom.llm.tokenizing import resolve_tokenizer_path
from tickloom.operators.numbering import assign_sequential_ids
from tickloom.sources.dataset import get_table_location
from tickloom.sources.files import Folder
from tickloom.workspace import checkpoint_dataframe

PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
CHAT_TOKENIZER = "byte_bpe_50k.tiktoken"

# The Spark config for the pseudonymization key, and a public default for trying out the query.
# Spark redacts configs whose name contains "secret" from its logs.
SURROGATE_KEY_SETTING = "spark.tickloom.surrogates.secret"
TRIAL_KEY = "a public key for trials"

# (weight, schedule) pairs assigned to sources round-robin. Low-weight sources ramp down over
# training and high-weight sources ramp up.
WEIGHT_CYCLE = ((1, (2.0, 1.0, 0.5)), (2, (1.0, 1.0, 1.0)), (3, (0.5, 1.0, 2.0)))


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_location(data_dir, name))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a newly read DataFrame if it has too few partitions to keep the cluster busy."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() * 3 < parallelism * 2
        else df
    )


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(load_table(spark, data_dir, "documents"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on an 80% split of the corpus."""
    docs = load_documents(spark, data_dir)
    held_out_expr = "crc32(binary(string(doc_id))) % 5 <=> 1"
    model = train_model(docs.filter(f"NOT ({held_out_expr})"))
    return score_documents(docs, model).selectExpr(
        "doc_id",
        f"{held_out_expr} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.statistics.n_tokens}L AS train_tokens",
        "base_score",
        "score",
        "power(10, -score / n_tokens) AS perplexity",
    )


def repeated_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in an earlier document and return per-document statistics."""
    return remove_repeated_strings(load_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def learned_line_model(spark: SparkSession, data_dir: str) -> ChainCRF:
    """Train the line classifier on any rated documents and web pages in ``data_dir``."""
    folder, examples = Folder(spark, data_dir), []
    if folder.has("labels.parquet"):
        tables = (load_table(spark, data_dir, name) for name in ("documents", "labels"))
        examples.append(examples_from_ratings(*tables))
    if folder.has("pages.parquet"):
        examples.append(examples_from_pages(load_table(spark, data_dir, "pages")))
    return train_line_model(reduce(DataFrame.union, examples)) if examples else PRIOR


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, content share and ``kept`` flag."""
    docs = load_documents(spark, data_dir).select("doc_id", "text")
    return judge_quality(docs, learned_line_model(spark, data_dir)).drop("text")


QUALITY_MEASURES_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS row, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT row, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs
), triples AS (
    SELECT row, place,
           word || ' ' || lead(word) OVER next || ' ' || lead(word, 2) OVER next AS triple
    FROM placed WINDOW next AS (PARTITION BY row ORDER BY place)
), again AS (
    SELECT row, place FROM triples WHERE triple IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row, triple) > 1
), repeats AS (
    SELECT row, count(DISTINCT covered) AS n
    FROM (SELECT row, unnest([place, place + 1, place + 2]) AS covered FROM again) GROUP BY row
), lines AS (
    SELECT row, count(*) - count(DISTINCT line) AS n
    FROM (SELECT row, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]') GROUP BY row
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines, coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM docs LEFT JOIN repeats USING (row) LEFT JOIN lines USING (row)
"""


def assign_cyclic_weights(docs: DataFrame) -> DataFrame:
    """Assign ``WEIGHT_CYCLE`` entries round-robin to sources in code point order, nulls last."""
    sources = docs.select("source").distinct().orderBy(asc_nulls_last("source"))
    weight_structs = ", ".join(
        f"({weight} AS weight, array{schedule} AS schedule)"
        for weight, schedule in WEIGHT_CYCLE
    )
    weight_expr = f"array({weight_structs})[int((id - 1) % {len(WEIGHT_CYCLE)})] AS own"
    return (
        assign_sequential_ids(sources, after=0)
        .rows.selectExpr("source", weight_expr)
        .select("source", "own.*")
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the mix, ordered by first use."""
    docs = load_documents(spark, data_dir).select("doc_id", "text", "source")
    plan = plan_curriculum(docs, assign_cyclic_weights(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * size(positions) AS taken",
        "source",
        "positions",
    )
    return checkpoint_dataframe(plan).orderBy(
        expr("get(positions, 0)").asc_nulls_last(), "doc_id"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    return mark_exact_copies(
        load_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")


EXACT_DUPLICATES_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       row_number() OVER (PARTITION BY body ORDER BY doc_id NULLS LAST) = 1 AS kept,
       sha256(body) AS text_sha256
FROM (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body
    FROM documents
) WINDOW same AS (PARTITION BY body)
"""


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines from each document and report their locations."""
    return remove_repeated_units(
        load_documents(spark, data_dir).select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate cluster."""
    return cluster_near_duplicates(load_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each document with surrogate values."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_KEY).encode()
    return replace_personal_data(
        load_documents(spark, data_dir).select("doc_id", "text"), key
    )


def training_sequences(docs: DataFrame, position: str = "0") -> DataFrame:
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    return build_piece_manifest(
        docs, tokenizer_path, END_OF_DOCUMENT, by_word=True, position=position
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences and return the location of each piece."""
    return piece_manifest(training_sequences(load_documents(spark, data_dir)))
