"""Quality filtering by sequence labelling: classify each line as content or boilerplate.

A linear-chain conditional random field (CRF) labels each line from its features and its neighbours,
so a short sentence within prose counts as content while a plausible one within menus does not. A
document is kept if a large enough fraction of it is content. Scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.llm import arrays
from tickloom.llm.crf import ChainCRF
from tickloom.llm.rows import restore_columns, alias_passthrough_columns
from tickloom.llm.tasks import Columns, map_texts, per_text
from tickloom.llm.texts import NEWLINE, TextBatch

# Feature weights before training. Positive weights indicate content, negative ones boilerplate.
PRIOR_WEIGHTS = {
    "constant": 0.0,
    "log_words": 0.7,
    "ends_sentence": 1.5,
    "symbols_per_word": -12.0,
    "capitals_per_character": -6.0,
    "digits_per_character": -6.0,
    "marks_per_character": -4.0,
    "capitalised_words": -1.5,
    "repeated_words": -5.0,
    "doubled_words": -8.0,
    "repeats_a_line": -2.0,
}
PRIOR = ChainCRF(np.array(list(PRIOR_WEIGHTS.values())), np.eye(2))

SYMBOLS = b"#*$%&|<>"
_BYTE_CLASSES = {
    "symbols": SYMBOLS,
    "capitals": bytes(range(ord("A"), ord("Z") + 1)),
    "digits": b"0123456789",
    "marks": b"!+/=@[\\]^_`{}~",
    "continuations": bytes(range(0x80, 0xC0)),
}
_TRAINING_LINES = 16
_SENTENCE_ENDS = list(b".!?\"')")

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _METRIC_COLUMNS),
        "content_share double, boilerplate_lines array<int>",
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    ``min_words`` and ``max_repeat_percent`` are hard filters. Documents that pass both are kept if
    they reach ``min_content_share``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def train_line_model(examples: DataFrame, regularization: float = 4.0) -> ChainCRF:
    """Fit the CRF on a bounded sample from ``line_examples``, falling back to ``PRIOR`` if empty.

    Each example has a ``text`` and one label per line in ``content``. Examples are shuffled,
    concatenated and re-chunked. Otherwise the model would learn from rated documents that labels
    never change, and from web pages that every text starts and ends with boilerplate.
    """
    schema = "features array<double>, labels array<boolean>"
    table = map_texts(
        examples.select("text", "content"), _featurize_examples, schema
    ).toArrow()
    rows = sorted(zip(table["features"].to_pylist(), table["labels"].to_pylist()))
    Random(0).shuffle(rows)
    features = np.concatenate([[], *(row[0] for row in rows)]).reshape(
        -1, len(PRIOR_WEIGHTS)
    )
    labels = np.concatenate([[], *(row[1] for row in rows)])
    bounds = np.append(np.arange(0, len(labels), _TRAINING_LINES), len(labels))
    return PRIOR.fitted(features, bounds, labels, regularization)


def judge_quality(
    docs: DataFrame, model: ChainCRF = PRIOR, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and filter flags. Null or empty text scores 0 and is not kept.

    - ``n_words`` and ``word_chars``: number of words and total code points in them.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words covered by a repeated trigram.
    - ``boilerplate_lines``: zero-based numbers of boilerplate lines. Blank lines are not labelled.
    - ``content_share``: fraction of ``word_chars`` in content lines.
    - ``base_failed`` and ``kept``: flags derived from ``rules``.
    """
    compute_metrics = partial(_compute_quality_metrics, model=model)
    metrics = per_text(
        docs.sparkSession, compute_metrics, _METRICS_SCHEMA, "text"
    ).alias("found")
    failed_expr = f"""(found.n_words < {rules.min_words}
        OR 100 * found.n_repeat_words > {rules.max_repeat_percent} * found.n_words)"""
    return restore_columns(
        alias_passthrough_columns(docs, "text").select("*", metrics),
        docs,
        **{name: f"found.{name}" for name in _METRIC_COLUMNS},
        base_failed=failed_expr,
        kept=f"NOT {failed_expr} AND found.content_share >= {rules.min_content_share!r}D",
        content_share="found.content_share",
        boilerplate_lines="found.boilerplate_lines",
    )


def drop_low_quality(
    docs: DataFrame, model: ChainCRF = PRIOR, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, unchanged."""
    return restore_columns(
        judge_quality(alias_passthrough_columns(docs, "text"), model, rules).filter(
            "kept"
        ),
        docs,
    )


class _LineStats:
    """Statistics for the non-blank lines in a batch, with the line offsets of each text."""

    def __init__(self, column: pa.Array):
        texts = TextBatch(column)
        data, (word_starts, word_ends) = texts.data, texts.word_spans
        line_offsets = np.append(0, np.flatnonzero(data == NEWLINE) + 1)
        words_before = np.searchsorted(word_starts, line_offsets)
        self.index = np.flatnonzero(np.diff(words_before))
        line_starts = line_offsets[self.index]
        word_bounds = np.append(words_before[self.index], len(word_starts))
        self.bounds = np.searchsorted(line_starts, texts.bounds)
        text_ids = arrays.run_ids(self.bounds)
        self.number = self.index - np.searchsorted(line_offsets, texts.bounds)[text_ids]

        self.classes = _count_byte_classes(data, line_starts)
        self.words = np.diff(word_bounds)
        self.chars = (
            arrays.run_sums(word_ends - word_starts, word_bounds)
            - self.classes["continuations"]
        )
        word_codes = texts.coded_words().indices.to_numpy()
        self.repeated = arrays.run_sums(
            _repeated_trigram_mask(word_codes, texts.word_bounds), word_bounds
        )
        repeats_previous = np.diff(word_codes, prepend=-1) == 0
        repeats_previous[word_bounds[:-1]] = False
        self.doubled = arrays.run_sums(repeats_previous, word_bounds)
        self.capitalised = arrays.run_sums(
            data[word_starts] - ord("A") < 26, word_bounds
        )
        self.ends_sentence = np.isin(
            data[word_ends[word_bounds[1:] - 1] - 1], _SENTENCE_ENDS
        )
        line_codes = arrays.factorize(arrays.to_binary_array(data, line_offsets))[
            self.index
        ]
        self.duplicate = arrays.first_occurrence_indices(
            text_ids * len(line_offsets) + line_codes
        ) < np.arange(len(text_ids))

    def features(self) -> np.ndarray:
        values = {
            "constant": np.ones(len(self.words)),
            "log_words": np.log(np.minimum(self.words, 30)),
            "ends_sentence": self.ends_sentence,
            "symbols_per_word": np.minimum(self.classes["symbols"] / self.words, 1),
            "capitals_per_character": self.classes["capitals"] / self.chars,
            "digits_per_character": self.classes["digits"] / self.chars,
            "marks_per_character": self.classes["marks"] / self.chars,
            "capitalised_words": self.capitalised / self.words,
            "repeated_words": self.repeated / self.words,
            "doubled_words": self.doubled / self.words,
            "repeats_a_line": self.duplicate,
        }
        return np.column_stack([values[name] for name in PRIOR_WEIGHTS])

    def per_text(self, counts: np.ndarray) -> np.ndarray:
        return arrays.run_sums(counts, self.bounds)


def _count_byte_classes(
    data: np.ndarray, line_starts: np.ndarray
) -> dict[str, np.ndarray]:
    lookup_table = np.zeros(256, np.uint8)
    for class_id, byte_values in enumerate(_BYTE_CLASSES.values(), 1):
        lookup_table[list(byte_values)] = class_id
    classes = np.frombuffer(data.tobytes().translate(lookup_table.tobytes()), np.uint8)
    offsets = np.flatnonzero(classes > 0)
    classes, bounds = classes[offsets], np.append(
        np.searchsorted(offsets, line_starts), len(offsets)
    )
    return {
        name: arrays.run_sums(classes == class_id, bounds)
        for class_id, name in enumerate(_BYTE_CLASSES, 1)
    }


def _repeated_trigram_mask(word_codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text."""
    text_ids = arrays.run_ids(bounds)
    vocab_size = int(word_codes.max(initial=0)) + 1
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    key, key_space = text_ids[starts], len(bounds)
    for offset in range(3):
        if key_space * vocab_size >= 2**63:
            key, key_space = arrays.factorize(key), len(key)
        key = key * vocab_size + word_codes[starts + offset]
        key_space = key_space * vocab_size
    trigram_ids = arrays.factorize(key)
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    return arrays.spans_to_mask(repeated_starts, repeated_starts + 3, len(word_codes))


def _compute_quality_metrics(column: pa.Array, model: ChainCRF) -> Columns:
    lines = _LineStats(column)
    is_content = model.decode(lines.features(), lines.bounds)
    counts = (
        lines.words,
        lines.chars,
        lines.classes["symbols"],
        lines.duplicate,
        lines.repeated,
    )
    metrics = dict(zip(_METRIC_COLUMNS, map(lines.per_text, counts)))
    boilerplate = (
        arrays.sizes_to_bounds(lines.per_text(~is_content)),
        lines.number[~is_content],
    )
    return metrics | {
        "content_share": lines.per_text(lines.chars * is_content)
        / np.maximum(metrics["word_chars"], 1),
        "boilerplate_lines": pa.ListArray.from_arrays(*boilerplate),
    }


def _featurize_examples(batch: pa.RecordBatch) -> Iterator[Columns]:
    lines = _LineStats(batch["text"])
    features = lines.features().ravel()
    labels = batch["content"].flatten().take(lines.index)
    yield {
        "features": pa.ListArray.from_arrays(
            lines.bounds * len(PRIOR_WEIGHTS), features
        ),
        "labels": pa.ListArray.from_arrays(lines.bounds, labels),
    }
