import random
from collections import Counter, defaultdict
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import bag, documents, edge_case_rows, generate_text
from tickloom.llm.packing import (
    PackingConfig,
    _Packer,
    _Piece,
    build_piece_manifest,
    piece_manifest,
)
from tickloom.llm.tokenizing import Encoder, resolve_tokenizer_path


def make_pieces(lengths):
    return (_Piece(n, 0, length, np.arange(length)) for n, length in enumerate(lengths))


def layout(windows):
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


def test_packer_uses_best_fit_and_emits_fullest_window():
    packer = _Packer(PackingConfig(sequence_length=10, open_windows=2, max_padding=1))
    assert layout(packer.pack(make_pieces([5, 7, 2, 6, 4, 23]))) == [
        [7, 2],
        [6, 4],
        [10],
        [10],
    ]
    assert layout(packer.windows) == [[5, 3]]


def test_window_exceeding_max_padding_is_filled_before_emitting():
    packer = _Packer(PackingConfig(sequence_length=10, open_windows=1, max_padding=0.1))
    assert layout(packer.pack(make_pieces([9, 7, 8]))) == [[9], [7, 3]]


@settings(deadline=None)
@given(st.lists(st.integers(1, 70)), st.integers(1, 5))
def test_packer_bounds_open_windows_and_padding_without_losing_tokens(
    lengths, open_windows
):
    packer, windows = _Packer(PackingConfig(20, open_windows, max_padding=0.1)), []
    for piece in make_pieces(lengths):
        windows += packer.pack([piece])
        assert len(packer.windows) <= open_windows
    windows += packer.finish()
    assert all(18 <= sum(sizes) <= 20 for sizes in layout(windows)[:-1])
    packed_tokens = [
        (p.doc_id, p.start + n, i)
        for w in windows
        for p in w.pieces
        for n, i in enumerate(p.ids)
    ]
    assert sorted(packed_tokens) == [
        (doc_id, n, n) for doc_id, length in enumerate(lengths) for n in range(length)
    ]


@pytest.mark.parametrize(
    ("name", "by_word", "packing"),
    [
        ("word_bpe_49k.json", True, PackingConfig()),
        (
            "byte_bpe_50k.json",
            False,
            PackingConfig(256, open_windows=4, merge_windows=8),
        ),
    ],
)
def test_packed_sequences_match_tokenized_documents(spark, name, by_word, packing):
    rng = random.Random(1)
    rows = list(enumerate(text for _, text in edge_case_rows()))
    rows += [(100 + n, generate_text(n, rng.randrange(900))) for n in range(150)]
    rows += [(300 + n, "".join(rng.choices("aΣ's \t́ .1<|>", k=40))) for n in range(50)]
    sequences_df = build_piece_manifest(
        documents(spark, rows, 5), resolve_tokenizer_path(name), 2, packing, by_word
    )
    sequences = sequences_df.collect()
    tokens_by_doc = defaultdict(list)
    manifest = Counter()
    assert len({row.sequence_id for row in sequences}) == len(sequences)
    assert sum(row.n_padding for row in sequences) < 0.02 * sum(
        row.n_tokens for row in sequences
    )
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4")
        next_offset = 0
        for doc_id, start, length, doc_tokens, offset, _ in row.pieces:
            assert offset == next_offset and length > 0
            piece_ids = ids[offset : offset + length]
            next_offset = next_offset + length
            tokens_by_doc[doc_id, doc_tokens] += enumerate(piece_ids.tolist(), start)
            manifest[
                doc_id,
                start,
                length,
                crc32(piece_ids),
                doc_tokens,
                row.sequence_id,
                offset,
            ] += 1
        assert next_offset == len(ids) == row.n_tokens <= packing.sequence_length
    assert bag(piece_manifest(sequences_df)) == manifest
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert sorted(tokens_by_doc.pop((doc_id, len(ids)))) == list(enumerate(ids))
    assert not tokens_by_doc


@pytest.mark.parametrize(("count", "padding"), [(4, 0), (5, 4091)])
def test_power_of_two_length_is_not_padded(spark, count, padding):
    docs = documents(spark, [(None, None)] * count)
    sequences_df = build_piece_manifest(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), 2, by_word=True
    )
    assert bag(sequences_df, "n_tokens", "n_padding") == {(count, padding): 1}


def test_sequence_position_is_minimum_piece_position(spark):
    docs = documents(spark, [(n, generate_text(n, 20)) for n in range(200)])
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    packing = PackingConfig(128, open_windows=4)
    sequences_df = build_piece_manifest(
        docs, tokenizer_path, 2, packing, position="doc_id * 10"
    )
    assert set(bag(sequences_df, "position = array_min(pieces.doc_id) * 10")) == {
        (True,)
    }


def test_encode_by_word_matches_encode_with_small_cache(monkeypatch):
    monkeypatch.setattr("tickloom.llm.tokenizing._REMEMBERED_WORDS", 20)
    encoder = Encoder(Path(resolve_tokenizer_path("word_bpe_49k.json")).read_text())
    for seed in range(30):
        texts = pa.array(
            [generate_text(seed % 7, seed * 3), None, generate_text(seed, 5)]
        )
        assert all(
            map(np.array_equal, encoder.encode_by_word(texts), encoder.encode(texts))
        )
