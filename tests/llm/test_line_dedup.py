import re
import unicodedata
from collections import Counter

import pytest

from tests.llm.corpora import bag, documents, edge_case_rows, generate_text, rank
from tickloom.llm.line_dedup import remove_repeated_units
from tickloom.llm.queries import repeated_line_removal


def normalize_text(text):
    return " ".join(unicodedata.normalize("NFKC", text).casefold().split())


def iter_unit_spans(text, min_chars, split_sentences):
    for line in re.finditer(".+\n?", text):
        yield line.span()
        ends = [line.start() + end.end() for end in re.finditer(r"\.\s+", line[0])] + [
            line.end()
        ]
        for start in [line.start(), *ends] if split_sentences else ():
            yield start, next(
                (e for e in ends if len(normalize_text(text[start:e])) >= min_chars),
                start,
            )


def brute_force(rows, min_chars, split_sentences):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: rank(row[0])):
        removed_offsets = set()
        for start, stop in sorted(
            set(iter_unit_spans(text or "", min_chars, split_sentences))
        ):
            if (unit := normalize_text(text[start:stop])) and unit in seen:
                removed_offsets.update(range(start, stop))
            seen.add(unit)
        cleaned[doc_id, text] = text and "".join(
            c for i, c in enumerate(text) if i not in removed_offsets
        )
    return Counter(
        (i, cleaned[i, t], len(t or "") - len(cleaned[i, t] or "")) for i, t in rows
    )


@pytest.mark.parametrize(
    ("sentences", "memory"), [(False, 10**6), (True, 10**6), (True, 5)]
)
def test_line_dedup_matches_brute_force(spark, monkeypatch, sentences, memory):
    monkeypatch.setattr("tickloom.llm.line_dedup.REMEMBERED", memory)
    rows = edge_case_rows() + [
        (100 + n, f"a footer on every page\n{generate_text(n % 40, 50)}")
        for n in range(200)
    ]
    rows += [
        (400 + n, generate_text(n % 9, 20 + n, per_line=2).replace("\n", " "))
        for n in range(40)
    ]
    cleaned_df = remove_repeated_units(documents(spark, rows), "line", 14, sentences)
    assert bag(cleaned_df, "doc_id", "text", "n_removed") == brute_force(
        rows, 14, sentences
    )


def test_removed_spans_use_original_text_offsets(spark):
    rows = [
        (1, "intro\nThe ﬁrst Straße\n"),
        (2, "😀 é\n the  FIRST strasse\r\nintro\nend"),
    ]
    cleaned_df = remove_repeated_units(documents(spark, rows), min_chars=9)
    first, second = cleaned_df.sort("doc_id").collect()
    assert (first.text, first.removed) == (rows[0][1], [])
    assert (second.text, second.removed) == ("😀 é\nend", [(4, 27)])


def test_keeps_only_first_occurrence_of_short_lines(spark, tmp_path):
    # The documents and their license notices are synthetic test data.
    notices = [
        "Licensed under the Apache License, Version 2.0.",
        "Released under the MIT License.",
        "Licensed under CC BY-NC 4.0.",
        "All rights reserved.",
        "©",
    ]
    rows = [(n, f"Page {n}\n{notices[n % 5]}") for n in range(30)]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    cleaned_df = repeated_line_removal(spark, str(tmp_path))
    assert bag(cleaned_df, "doc_id", "text") == Counter(
        rows[:5] + [(n, f"Page {n}\n") for n in range(5, 30)]
    )


def test_removes_entire_duplicate_passage_of_short_lines(spark):
    passage = generate_text(1, 60, per_line=3)
    assert max(map(len, passage.split("\n"))) < 50
    rows = [(1, passage), (2, f"Before\n{passage}\nAfter")]
    first, second = (
        remove_repeated_units(documents(spark, rows)).sort("doc_id").collect()
    )
    assert (first.text, first.removed) == (passage, [])
    assert (second.text, second.removed) == ("Before\nAfter", [(7, len(passage) + 1)])


@pytest.mark.parametrize(
    ("unit", "left"),
    [("line", " \n\nYes. It snows.\n \n"), ("paragraph", " \nYes. It snows.\n \n")],
    ids=["line", "paragraph"],
)
def test_keeps_blank_lines_and_short_sentences_in_unique_lines(spark, unit, left):
    rows = [(1, " \nYes.\n\nYes. It rains."), (2, " \nYes.\n\nYes. It snows.\n \nYES.")]
    cleaned_df = remove_repeated_units(documents(spark, rows), unit)
    assert bag(cleaned_df, "doc_id", "text") == Counter([rows[0], (2, left)])


def test_removes_inline_duplicate_passage_from_first_full_sentence(spark):
    first, *rest = generate_text(1, 60, per_line=6).split("\n")
    passage = " ".join([first, *rest])
    rows = [
        (1, f"He wrote {passage} So it ends."),
        (2, f"She read {passage} And on it goes."),
    ]
    cleaned_df = remove_repeated_units(documents(spark, rows))
    assert bag(cleaned_df, "doc_id", "text") == Counter(
        [rows[0], (2, f"She read {first} And on it goes.")]
    )


def test_paragraph_dedup_ignores_line_wrapping(spark):
    rows = [(1, "a b\nc d\n\nx y z"), (2, "\n\nx y\n \na\nb c d\n\n\nx y z\nmore")]
    cleaned_df = remove_repeated_units(documents(spark, rows), "paragraph", min_chars=3)
    assert bag(cleaned_df, "doc_id", "text") == Counter(
        [rows[0], (2, "\n\nx y\n \nx y z\nmore")]
    )
