"""Tests for tokenization against the reference tokenizer, and for lossless sequence packing."""

import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fitloom.llm.packing import assemble_sequences, pack_pieces
from fitloom.llm.packing_plan import (
    enumerate_exact_fills,
    non_negative_least_squares,
    plan_layouts,
)
from fitloom.llm.queries import TOKENIZER, packed_pieces
from fitloom.llm.tokens import Encoder, tokenize_into_pieces, resolve_tokenizer_path
from tests.llm.support import create_documents_df, generate_text, to_string_array, table
from tests.support import assert_rows_equal, load_arrow_table

FRAGMENTS = [*"aZ7'.-é中😀 \n\t\r\x1c\x85\xa0 　", "'s", "'ll", " the", "<|endoftext|>"]


def load_tokenizer(
    name: str = TOKENIZER, encode_special_tokens: bool = False
) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = encode_special_tokens
    return tokenizer


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER))
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.mark.parametrize("defuse", [False, True])
@pytest.mark.parametrize(
    "name, examples", [(TOKENIZER, 500), ("word_bpe_49k.json", 30)]
)
def test_per_word_encoding_matches_full_text_encoding(name, examples, defuse):
    tokenizer = load_tokenizer(name, defuse)
    encoder = Encoder(load_tokenizer(name, defuse))

    @settings(max_examples=examples, deadline=None)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), min_size=1
        )
    )
    def check(texts):
        ids, offsets = encoder.encode(to_string_array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
        ] == expected

    check()


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from([0, 0, 1, 2, 7, 300, 10**12]), min_size=1, max_size=24))
def test_layouts_place_each_piece_exactly_once(counts):
    placed = Counter()
    for layout, repeats in plan_layouts(np.array([0, *counts])).items():
        assert 0 < sum(layout) <= len(counts) and repeats > 0
        placed.update({length: n * repeats for length, n in Counter(layout).items()})
    assert [placed[length + 1] for length in range(len(counts))] == counts


@pytest.mark.parametrize("seed", range(5))
def test_nnls_solution_satisfies_kkt_conditions(seed):
    histogram = np.append(0, np.random.default_rng(seed).integers(0, 1_000, 48))
    fills = enumerate_exact_fills(histogram)
    repeats = non_negative_least_squares(fills, histogram, tolerance=1e-7)
    matrix = np.array([np.bincount(fill, minlength=49)[1:] for fill in fills]).T
    gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (fills.sum(axis=1) == 48).all() and len(np.unique(fills, axis=0)) == len(
        fills
    )
    assert repeats.min() >= 0 and gradient.max() < 1e-5
    assert np.abs(gradient[repeats > 0]).max() < 1e-5 and (repeats > 0).sum() <= 48


def test_least_squares_finds_exact_fills_missed_by_greedy_packing():
    histogram = np.zeros(11, int)
    histogram[[3, 4]] = 2_000, 1_000
    assert plan_layouts(histogram) == {(4, 3, 3): 1_000}


def test_documents_round_trip_through_packed_sequences(spark, ids_of):
    texts = [
        None,
        "",
        " the" * 63,
        " the" * 64,
        "<|endoftext|>",
        generate_text("long", 20_000),
    ]
    texts += [generate_text(n, n % 30, "south") for n in range(100)] + [
        "again and again"
    ] * 60
    rows = [*enumerate(texts), (None, "no id"), (200, "twice"), (200, "twice")]
    pieces = tokenize_into_pieces(
        create_documents_df(spark, rows),
        resolve_tokenizer_path(TOKENIZER),
        64,
        end_id=0,
    )
    sequences = assemble_sequences(pack_pieces(pieces, 64), 64, pad_id=-1).collect()

    actual = Counter()
    for sequence in sequences:
        ids = iter(sequence.input_ids)
        for doc_id, start, length in zip(
            sequence.doc_ids, sequence.starts, sequence.lengths
        ):
            actual.update((doc_id, start + n, next(ids)) for n in range(length))
        assert list(ids) == [-1] * (64 - sequence.n_tokens)
    assert actual == Counter(
        (key, *indexed_token)
        for key, text in rows
        for indexed_token in enumerate(ids_of(text))
    )
    assert sorted(sequence.sequence_id for sequence in sequences) == list(
        range(len(sequences))
    )


def test_special_token_literal_encodes_as_special_token_unless_escaped(
    spark, tmp_path, ids_of
):
    text = "a <|endoftext|> b"
    docs = create_documents_df(spark, [(1, text)])
    ids = np.array(ids_of(text), "<u4")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        packed_pieces(spark, str(tmp_path)), [(1, 0, 5, zlib.crc32(ids), 5, 0, 0)]
    )
    assert (
        tokenize_into_pieces(
            docs, resolve_tokenizer_path(TOKENIZER), 64, 0, defuse=True
        )
        .first()
        .length
        == 10
    )


def test_packs_any_rows_with_valid_length_column(spark):
    df = table(spark, [(3, -1), (7, -1), (10, -1)], "length int, offset int")
    packed = pack_pieces(df, 10).select("length", "offset", "rank")
    assert_rows_equal(packed, [(3, 7, "other"), (7, 0, "other"), (10, 0, "other")])
    with pytest.raises(ValueError, match="3 pieces have no length"):
        pack_pieces(table(spark, [(None,), (0,), (11,), (5,)], "length int"), 10)


def test_empty_input(spark):
    pieces = tokenize_into_pieces(
        create_documents_df(spark, []), resolve_tokenizer_path(TOKENIZER), 64, end_id=0
    )
    assert assemble_sequences(pack_pieces(pieces, 64), 64, pad_id=0).collect() == []


def test_packs_full_corpus_losslessly_with_little_padding(spark, medium_dir, ids_of):
    pieces = (
        packed_pieces(spark, medium_dir)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    ids = {
        doc["doc_id"]: ids_of(doc["text"])
        for doc in load_arrow_table(medium_dir, "documents").to_pylist()
    }
    for piece in pieces.itertuples():
        tokens = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(tokens),
            len(ids[piece.doc_id]),
        )
    assert pieces.length.sum() == sum(map(len, ids.values()))
    assert not pieces.duplicated(["doc_id", "start"]).any()

    lengths = pieces.groupby("sequence_id").length
    assert (lengths.cumsum() - pieces.length == pieces.offset).all()
    assert lengths.sum().max() <= 1024 and lengths.sum().mean() > 0.98 * 1024
