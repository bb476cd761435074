"""Whitespace tokenization, in Spark SQL and over batches of texts inside a task."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from tickloom.llm.arrays import to_binary_array, bytes_of, mask_to_spans

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"
NEWLINE = ord("\n")


def word_count(text_expr: str) -> str:
    return f"CAST(regexp_count(coalesce({text_expr}, ''), r'{WORD}') AS BIGINT)"


class TextBatch:
    """A batch of texts stored as one UTF-8 byte array, with a newline after each text."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower_case: bool = False):
        data, bounds = bytes_of(column.fill_null(""))
        self.data = np.insert(data, bounds[1:], NEWLINE)
        self.bounds = bounds + np.arange(len(bounds))
        if lower_case:
            self.data |= (self.data - ord("A") < 26).view(np.uint8) * (
                ord("a") - ord("A")
            )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def in_word(self) -> np.ndarray:
        return (self.data != ord(" ")) & (self.data - ord("\t") > ord("\r") - ord("\t"))

    @cached_property
    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        return mask_to_spans(self.in_word)

    @cached_property
    def word_bounds(self) -> np.ndarray:
        """The cumulative word count before each text, followed by the total."""
        return np.searchsorted(self.word_spans[0], self.bounds)

    def coded_words(self) -> pa.DictionaryArray:
        """Return the words of the batch as a dictionary-encoded array."""
        offsets = np.append(np.column_stack(self.word_spans), len(self.data))
        words_and_separators = to_binary_array(self.data, offsets)
        return words_and_separators.take(
            np.arange(0, len(offsets) - 1, 2)
        ).dictionary_encode()
