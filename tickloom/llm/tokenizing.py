"""Tokenizers for use on executors. Only the driver needs access to the tokenizer file."""

import os
from base64 import b64decode
from collections.abc import Callable, Sequence
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tickloom.llm import arrays
from tickloom.llm.texts import TextBatch

TOKEN_DTYPE = np.dtype("<u4")

# The GPT-2 pre-tokenization pattern. BPE rank files do not include one.
RANKS_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_DEFINITION_BYTES = 64 * 2**20
_REMEMBERED_WORDS = 600_000
_EMPTY_BINARY_ARRAY = pa.array([], pa.large_binary())


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file to the executors."""
    if os.path.getsize(path) > _DEFINITION_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def load_tokenizer(definition: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled, regardless of its definition."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Encoder:
    """Encodes batches of texts as a flat array of token ids and the offsets of each text."""

    def __init__(self, definition: str):
        self._tokenizer = load_tokenizer(definition)
        self._known = _WordCache()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        texts = column.fill_null("").to_pylist()
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        ids = [np.array(encoding.ids, TOKEN_DTYPE) for encoding in encodings]
        return np.concatenate(ids), arrays.sizes_to_bounds(
            [len(text_ids) for text_ids in ids]
        )

    def encode_by_word(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Like ``encode``, but much faster. Requires a tokenizer that discards whitespace."""
        texts = TextBatch(column)
        words = texts.coded_words()
        ids = self._known.recall(words.dictionary, self._encode_words)
        data, bounds = arrays.bytes_of(ids.take(words.indices))
        return data.view(TOKEN_DTYPE), bounds[texts.word_bounds] // TOKEN_DTYPE.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        chunks = [_EMPTY_BINARY_ARRAY]
        for batch in batched(
            words.cast(pa.large_string()).to_numpy(zero_copy_only=False), 1024
        ):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            bounds = np.searchsorted(encoding.word_ids, np.arange(len(batch) + 1))
            chunks.append(
                arrays.to_binary_array(np.array(encoding.ids, TOKEN_DTYPE), bounds)
            )
        return pa.concat_arrays(chunks)


class _WordCache:
    """An LFU cache of token ids by word, in flat arrays that use a quarter of a dict's memory.

    Lookups are direct-mapped: a word hashes to a single slot, and a hit is verified on its bytes.
    """

    def __init__(self):
        # Entry 0 is an empty sentinel, so an unused slot never matches.
        self._words = self._ids = pa.array([b""], pa.large_binary())
        self._uses = np.array([np.inf], np.float32)
        self._slots = np.zeros(8 * _REMEMBERED_WORDS, np.int32)

    def recall(
        self, words: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids of the distinct ``words``, calling ``encode`` for cache misses."""
        slot = arrays.hash_strings(words.to_numpy(zero_copy_only=False)) % len(
            self._slots
        )
        entry = self._slots[slot]
        is_miss = pc.not_equal(self._words.take(entry), words).to_numpy(
            zero_copy_only=False
        )
        self._ids = pa.concat_arrays([self._ids, encode(words.filter(is_miss))])
        self._slots[slot[is_miss]] = entry[is_miss] = len(self._words) + np.arange(
            is_miss.sum()
        )
        self._words = pa.concat_arrays([self._words, words.filter(is_miss)])
        self._uses = np.pad(self._uses, (0, is_miss.sum()))
        self._uses[entry] += 1
        ids = self._ids.take(entry)
        if len(self._words) > _REMEMBERED_WORDS:
            self._forget()
        return ids

    def _forget(self) -> None:
        retained = np.sort(
            np.argsort(-self._uses, kind="stable")[: _REMEMBERED_WORDS * 3 // 4]
        )
        new_indices = np.zeros(len(self._uses), np.int32)
        new_indices[retained] = np.arange(len(retained))
        self._words, self._ids = self._words.take(retained), self._ids.take(retained)
        self._uses, self._slots = self._uses[retained], new_indices[self._slots]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> Encoder:
    """Return an encoder that is cached per worker process and reused across tasks."""
    return Encoder(definition)


class JsonTokenizer:
    """Wraps a ``tokenizers`` tokenizer, registering ``markers`` as additional special tokens."""

    def __init__(self, definition: str, markers: Sequence[str]):
        self._tokenizer = load_tokenizer(definition)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.special_tokens = [token.content for token in added_tokens if token.special]
        self._tokenizer.add_special_tokens(list(markers))
        # A post-processor may trim spaces from offsets, which would leave gaps between tokens.
        self._tokenizer.post_processor = None

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids and their start and end offsets in code points."""
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        offsets = np.fromiter(chain.from_iterable(encoding.offsets), np.int32)
        return np.array(encoding.ids, np.int32), offsets[0::2], offsets[1::2]


class RankTokenizer:
    """Like ``JsonTokenizer``, but for ``tiktoken`` BPE rank files and several times faster."""

    special_tokens = ["<|endoftext|>"]

    def __init__(self, definition: str, markers: Sequence[str]):
        lines = map(str.split, definition.splitlines())
        ranks = {b64decode(token): int(rank) for token, rank in lines}
        first_special_id = max(ranks.values()) + 1
        added_tokens = {
            text: token_id
            for token_id, text in enumerate(
                (*self.special_tokens, *markers), first_special_id
            )
        }
        self._encoding = tiktoken.Encoding(
            "ranks",
            pat_str=RANKS_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        self._sizes = np.zeros(first_special_id + len(added_tokens), np.int64)
        self._sizes[list(ranks.values())] = list(map(len, ranks))
        self._sizes[first_special_id:] = [len(text.encode()) for text in added_tokens]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return token ids and offsets. Tokens cover every byte, so their sizes give the offsets."""
        ids = self._encoding.encode_to_numpy(text, allowed_special="all").astype(
            np.int32
        )
        is_char_start = np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        cumulative_chars = is_char_start.cumsum(dtype=np.int32)
        sizes = self._sizes[ids]
        ends = sizes.cumsum()
        return ids, cumulative_chars[ends - sizes] - 1, cumulative_chars[ends - 1]


@lru_cache(maxsize=1)
def offset_tokenizer(definition: str, *markers: str) -> JsonTokenizer | RankTokenizer:
    tokenizer_cls = (
        JsonTokenizer if definition.lstrip().startswith("{") else RankTokenizer
    )
    return tokenizer_cls(definition, markers)
