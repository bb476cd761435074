"""Small test corpora and related helpers. All text is synthetic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYLLABLES = "ka lo mi ne ru sta ver ung ée ñi the on pra dul".split()


def generate_text(seed: int, num_words: int, per_line: int = 25) -> str:
    """Generate sentences of random pseudo-words, one sentence per line."""
    rng, parts = random.Random(seed), []
    for index in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        word = word.capitalize() if index % per_line == 0 else word
        parts.append(word + (".\n" if index % per_line == per_line - 1 else " "))
    return "".join(parts).strip()


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty and long text, unusual whitespace, duplicate rows and IDs."""
    passage = generate_text(1, 60)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c "),
        (4, "one"),
        (5, "ONE  two"),
        (6, "non breaking   İstanbul ÀB 😀 é \x00 \x1c\x85 <|endoftext|> it's"),
        (7, passage),
        (7, passage),
        (8, passage.replace(" ", " \t")),
        (9, f"{generate_text(2, 80)}\n{passage}\n{generate_text(3, 40)}"),
        (10, generate_text(4, 70)),
        (10, generate_text(5, 70)),
        (None, passage),
        (None, generate_text(6, 55)),
        (None, None),
        (-(2**63), generate_text(7, 90)),
        (2**62, generate_text(7, 90)),
        (11, "spam " * 400),
        (12, "a" * 3000),
        (13, "b" + "a" * 70),
        (14, generate_text(8, 30_000)),
        (15, "same line here\n\nsame line here\n \nsame line here\r\n"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        num_partitions
    )


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace. ``lower`` lowercases ASCII letters only."""
    return WORD.findall((text or "").encode().lower().decode() if lower else text or "")


def rank(doc_id: int | None) -> tuple:
    return doc_id is None, doc_id or 0


def bag(frame: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, frame.selectExpr(*columns or "*").collect()))


def get_physical_plan(frame: DataFrame) -> str:
    return frame._jdf.queryExecution().executedPlan().toString()
