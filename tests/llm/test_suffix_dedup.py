import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import (
    documents,
    edge_case_rows,
    get_physical_plan,
    generate_text,
    rank,
)
from tickloom.llm.factors import longest_previous_factors
from tickloom.llm.suffix_dedup import remove_repeated_strings


def brute_force(rows, length):
    rows, first_ranks, results = (
        [(i, (text or "").encode()) for i, text in rows],
        {},
        Counter(),
    )
    for doc_id, data in sorted(rows, key=lambda row: rank(row[0])):
        removal_mask = [False] * len(data)
        for start in range(len(data) - length + 1):
            if first_ranks.setdefault(
                data[start : start + length], rank(doc_id)
            ) < rank(doc_id):
                removal_mask[start : start + length] = [True] * length
        spans = [
            list(span)
            for removed, span in groupby(range(len(data)), removal_mask.__getitem__)
            if removed
        ]
        retained = bytes(
            byte for byte, removed in zip(data, removal_mask) if not removed
        )
        results[
            doc_id, len(data), tuple((span[0], len(span)) for span in spans), retained
        ] += 1
    return results


def collect_results(df):
    rows = df.collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.removed)), bytes(r.kept)) for r in rows
    )


@settings(deadline=None)
@given(st.text("ab", min_size=6, max_size=60), st.randoms())
def test_longest_previous_factors_match_brute_force(text, rng):
    starts = np.arange(len(text) - 5)
    positions = np.array([rng.randrange(8) for _ in starts])
    prefixes = [text[start : start + 6] for start in starts]
    expected = [
        max(
            (
                len(commonprefix([prefix, other]))
                for other, other_pos in zip(prefixes, positions)
                if other_pos < pos
            ),
            default=0,
        )
        for prefix, pos in zip(prefixes, positions)
    ]
    data = np.frombuffer(text.encode(), np.uint8)
    assert longest_previous_factors(data, starts, positions, 6).tolist() == expected


@pytest.mark.parametrize("limits", [{}, {"block_bytes": 9000, "crowded": 2}])
def test_edge_cases_and_frequent_duplicates_match_brute_force(spark, limits):
    rows = edge_case_rows() + [
        (200 + n, f"{generate_text(n, 9)} {generate_text(99, 20)} {n}")
        for n in range(120)
    ]
    rows += [
        (90, "spam " * 30 + "x" + "spam " * 30),
        (91, generate_text(8, 30_000)[40_000:140_000]),
    ]
    result_df = remove_repeated_strings(documents(spark, rows), **limits)
    assert collect_results(result_df) == brute_force(rows, 50)


@pytest.mark.parametrize(("length", "crowded"), [(8, 1000), (13, 3), (21, 1)])
def test_binary_alphabet_texts_match_brute_force(spark, length, crowded):
    rng = random.Random(length)
    fragments = ["".join(rng.choices("ab", k=rng.randrange(30))) for _ in range(25)]
    rows = [
        (rng.randrange(40), "".join(rng.choices(fragments, k=6)) * 2) for _ in range(60)
    ]
    result_df = remove_repeated_strings(documents(spark, rows), length, crowded=crowded)
    assert collect_results(result_df) == brute_force(rows, length)


def test_default_min_match_length_is_fifty_bytes(spark):
    shared = "".join(chr(ord("A") + n) for n in range(50))
    rows = [
        (1, shared),
        (2, f"<{shared}>"),
        (3, shared[:49]),
        (4, shared[49:] + shared[:49]),
    ]
    result_df = remove_repeated_strings(documents(spark, rows))
    assert {row.doc_id: row.text for row in result_df.collect()} == dict(rows) | {
        2: "<>"
    }
    assert get_physical_plan(result_df).count("ReusedExchange") == 2
