"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All stages but
the last return rows of ``docs`` with the columns unchanged. The mixing stage also repeats rows.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tickloom.llm.exact_dedup import drop_exact_copies
from tickloom.llm.mixing import mix_sources
from tickloom.llm.quality import drop_low_quality
from tickloom.llm.queries import (
    assign_cyclic_weights,
    learned_line_model,
    load_table,
    ensure_parallelism,
    training_sequences,
)
from tickloom.llm.simhash import drop_near_duplicates
from tickloom.session import build_session
from tickloom.workspace import materialize_as_parquet

# The mixing stage's sort order is preserved only by the order of its output files, which Spark does
# not read in order. Recover it from each row's part-file number plus its split offset as a fraction.
_FILE_POSITION_SQL = r"""
    try_cast(regexp_extract(input_file_name(), r'part-(\d+)[^/]*$') AS DOUBLE)
        + input_file_block_start() / 1e12
"""


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive or mostly boilerplate."""
    return drop_low_quality(ensure_parallelism(docs), learned_line_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents on whitespace-normalized text, keeping the first of each group."""
    return drop_exact_copies(ensure_parallelism(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return drop_near_duplicates(ensure_parallelism(docs), shingle_words=3, radius=2)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source up to its target size and sort the result in training order."""
    return mix_sources(ensure_parallelism(docs), assign_cyclic_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 4096-token sequences, in training order."""
    return training_sequences(docs, _FILE_POSITION_SQL)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn a folder's documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the sequences"
    )
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
