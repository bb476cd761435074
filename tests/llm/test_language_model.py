import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    split_words,
)
from tickloom.llm.bloom import LogFrequencyCode
from tickloom.llm.language_model import ModelSettings, score_documents, train_model

# Use enough bits per entry to make Bloom filter false positives negligible.
LOW_ERROR_CODE = LogFrequencyCode(bits_per_entry=48)


def ngrams_per_token(text, order):
    tokens = [" start"] * order + split_words(text, lower=True) + [" end"]
    for end in range(order + 1, len(tokens) + 1):
        yield [tuple(tokens[end - n : end]) for n in range(1, order + 1)]


def brute_force(training_rows, rows, model):
    counts = Counter(
        g
        for _, t in training_rows
        for ngrams in ngrams_per_token(t, model.order)
        for g in ngrams
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]

    def estimate_count(ngram):
        if ngram[-1] == " start":
            return len(training_rows)
        if len(ngram) == 1:
            return counts[ngram]
        quantized_count = model.code.count_of(model.code.level_of(counts[ngram]))
        return min(
            quantized_count, estimate_count(ngram[:-1]), estimate_count(ngram[1:])
        )

    for doc_id, text in rows:
        row = {
            "doc_id": doc_id,
            "n_tokens": 0,
            "n_known": 0,
            "base_score": 0.0,
            "score": 0.0,
        }
        for unigram, *higher_order_ngrams in ngrams_per_token(text, model.order):
            prob = (counts[unigram] + 0.5) / (
                sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)
            )
            row["n_tokens"] += 1
            row["n_known"] += unigram in counts
            row["base_score"] += log10(prob)
            for ngram in higher_order_ngrams:
                successors = (
                    model.novelty * max(estimate_count(ngram[:-1]), 1) ** model.growth
                )
                prob = (estimate_count(ngram) + successors * prob) / (
                    estimate_count(ngram[:-1]) + successors
                )
            row["score"] += log10(prob)
        yield row


def test_bloom_filter_never_underestimates_and_rarely_overestimates():
    code = LogFrequencyCode()
    rng = np.random.default_rng(1)
    keys = rng.choice(2**32, 100_000, replace=False).astype(np.uint32)
    counts = np.append(rng.zipf(1.8, 50_000), np.zeros(50_000, int))
    shard = code.build_shard(keys, counts)
    levels = code.levels(
        shard, np.array([0, len(shard)]), np.zeros(len(keys), int), keys
    )
    assert (levels >= code.level_of(counts)).all()
    assert (levels > code.level_of(counts)).mean() < 1.3 * 0.6185**code.bits_per_entry
    ratio = code.count_of(code.level_of(counts[:50_000])) / counts[:50_000]
    assert code.base**-0.5 <= ratio.min() and ratio.max() <= code.base**0.5


@pytest.mark.parametrize("order", [2, 4])
def test_scores_match_brute_force(spark, order):
    rows = [row for row in edge_case_rows() if row[0] != 14] + [
        (n, generate_text(n, 40)) for n in range(20, 60)
    ]
    settings = ModelSettings(order, LOW_ERROR_CODE)
    model = train_model(documents(spark, rows[::2]), settings)
    expected = list(brute_force(rows[::2], rows, settings))
    assert_same_rows(score_documents(documents(spark, rows), model), expected)


@pytest.mark.parametrize(
    "training", [edge_case_rows(), [(1, "one")], []], ids=["odd", "tiny", "empty"]
)
def test_sharded_scoring_matches_broadcast_scoring(spark, monkeypatch, training):
    monkeypatch.setattr("tickloom.llm.language_model._PORTION_BYTES", 200_000)
    docs = documents(spark, edge_case_rows() + [(20, generate_text(20, 300))])
    model = train_model(documents(spark, training))
    broadcast_df = score_documents(docs, model)
    sharded_df = score_documents(docs, model, -1)
    assert_same_rows(sharded_df, broadcast_df)
    assert "CoGroups" in get_physical_plan(
        sharded_df
    ) and "CoGroups" not in get_physical_plan(broadcast_df)


def test_held_out_text_scores_above_unigram_baseline_and_shuffled_text(spark):
    rng = random.Random(3)

    def sample_markov_chain():
        """Generate a word sequence in which each word has only three possible successors."""
        state, words = rng.randrange(300), []
        for _ in range(200):
            words.append(f"w{(state := (state * 7 + rng.randrange(3)) % 300)}")
        return words

    model = train_model(
        documents(spark, [(n, " ".join(sample_markov_chain())) for n in range(300)])
    )
    held_out = sample_markov_chain()
    docs = documents(
        spark, [(1, " ".join(held_out)), (2, " ".join(rng.sample(held_out, 200)))]
    )
    original, shuffled = score_documents(docs, model).orderBy("doc_id").collect()
    assert original.base_score == pytest.approx(shuffled.base_score)
    assert (
        original.score > 0.6 * original.base_score
        and shuffled.score < shuffled.base_score
    )
