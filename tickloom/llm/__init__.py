"""Preparation of text corpora for language-model training: filter, deduplicate, mix and pack.

A documents table has an integer ``doc_id`` and a ``text``. All operators follow these conventions:

- A null text is treated as an empty string. A null ``doc_id`` sorts last.
- A word is a run of characters other than the space and U+0009 to U+000D.
- Texts are never truncated, and an empty input table produces an empty result.
- When an operator passes its input columns through, any column it adds overwrites an input column
  of the same name. No other column names are reserved.
"""
