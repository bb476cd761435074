from collections import Counter
from itertools import pairwise, product

import numpy as np
import pytest

from tests.llm.corpora import (
    bag,
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    split_words,
)
from tickloom.llm.crf import ChainCRF
from tickloom.llm.line_examples import examples_from_pages, examples_from_ratings
from tickloom.llm.quality import PRIOR, judge_quality, train_line_model
from tickloom.llm.queries import load_table

BOUNDS = np.array([0, 0, 1, 6, 6, 13, 15])


def path_scores(model, features):
    return {
        labels: (features @ model.weights) @ labels
        + sum(model.transitions[transition] for transition in pairwise(labels))
        for labels in product((0, 1), repeat=len(features))
    }


def expected_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


@pytest.mark.parametrize("seed", range(5))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    model = ChainCRF(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(15, 3))
    labels = model.decode(features, BOUNDS)
    for start, stop in pairwise(BOUNDS):
        scores = path_scores(model, features[start:stop])
        assert tuple(labels[start:stop]) == max(scores, key=scores.get)


def test_crf_fit_maximises_posterior():
    rng = np.random.default_rng(7)
    features = rng.normal(size=(15, 3))
    labels = rng.integers(2, size=15)

    def log_posterior(model):
        total = -(np.append(*model) ** 2).sum() / 2
        for start, stop in pairwise(BOUNDS):
            scores = path_scores(model, features[start:stop])
            total += scores[tuple(labels[start:stop])] - np.logaddexp.reduce(
                [*scores.values()]
            )
        return total

    fitted = ChainCRF(np.zeros(3), np.zeros((2, 2))).fitted(
        features, BOUNDS, labels, stiffness=1
    )
    for _ in range(20):
        perturbed = ChainCRF(
            *(params + rng.normal(0, 0.02, params.shape) for params in fitted)
        )
        assert log_posterior(perturbed) < log_posterior(fitted)


def test_quality_metrics_match_brute_force(spark):
    unique_words = [f"w{n}" for n in range(50)]
    rows = edge_case_rows() + [
        (20, " ".join(unique_words)),
        (21, " ".join(unique_words[1:])),
        (22, "<a|b> #*$%&"),
    ]
    rows += [
        (23 + n, " ".join(unique_words[: 25 - n] + ["x"] * (25 + n))) for n in range(2)
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    quality_df = judge_quality(documents(spark, rows))
    assert bag(quality_df, "doc_id", *columns) == Counter(
        (i, *expected_metrics(text)) for i, text in rows
    )
    assert quality_df.filter("base_failed AND kept").isEmpty()
    assert get_physical_plan(quality_df).count("ArrowEvalPython") == 1


def test_rejects_documents_with_low_content_share(spark):
    menu = [f"Home{n} | Shop{n} | Help{n} | Login{n}" for n in range(40)]
    article = "\n".join([*menu[:2], "", generate_text(1, 100), menu[2]])
    portal = "\n".join([*menu, generate_text(1, 25)])
    quality_df = judge_quality(documents(spark, [(1, article), (2, portal)]))
    article_row, portal_row = quality_df.sort("doc_id").collect()
    assert article_row.kept and article_row.boilerplate_lines == [0, 1, 7]
    assert (
        not portal_row.kept
        and not portal_row.base_failed
        and portal_row.content_share < 0.2
    )


def test_ambiguous_line_is_classified_by_adjacent_lines(spark):
    rows = [
        (1, f"{generate_text(1, 25)}\nRead more\n{generate_text(2, 25)}"),
        (2, "A | B\nRead more\nC | D"),
    ]
    results = judge_quality(documents(spark, rows)).sort("doc_id").collect()
    assert [row.boilerplate_lines for row in results] == [[], [0, 1, 2]]


def test_pages_are_labelled_by_html_structure(spark):
    html = f"""<head><title>T</title></head><nav><li><a>Home</a></li></nav><!-- x --><script>"<p>"
        </script><article><p>{generate_text(1, 60, 60)}</p><p>A &amp; <b>B</b></p></article>
        <footer>&copy; Us</footer>"""
    rows = [
        (1, html),
        (2, f"<p>{generate_text(2, 60)}</p>"),
        (3, None),
        (4, f"<main>{'spam ' * 99}</main>"),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    ((text, labels),) = examples_from_pages(pages).collect()
    labelled = [pair for pair in zip(text.split("\n"), labels, strict=True) if pair[0]]
    assert labelled == [
        ("Home", False),
        (generate_text(1, 60, 60), True),
        ("A & B", True),
        ("© Us", False),
    ]


def test_model_falls_back_to_prior_without_usable_ratings(spark):
    ratings = spark.createDataFrame(
        [(1, 1), (7, 0), (7, 1), (8, None), (None, 1)], "doc_id long, quality int"
    )
    model = train_line_model(
        examples_from_ratings(documents(spark, edge_case_rows()), ratings)
    )
    assert np.array_equal(np.append(*model), np.append(*PRIOR))


def test_model_predicts_held_out_ratings(spark, sample_dir):
    docs, ratings, pages = (
        load_table(spark, sample_dir, name) for name in ("documents", "labels", "pages")
    )
    examples = examples_from_ratings(
        docs, ratings.filter("doc_id % 2 = 0"), max_examples=150
    )
    assert 100 < examples.count() <= 150
    model = train_line_model(examples.union(examples_from_pages(pages)))
    quality_df = judge_quality(
        docs.join(ratings.filter("doc_id % 2 = 1"), "doc_id"), model
    )
    predictions_df = quality_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept) AS kept"
    )
    pass_rates = dict(predictions_df.groupBy("quality").avg("kept").collect())
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.1
