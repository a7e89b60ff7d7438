"""Tests for the rebuilt tokenizer: parity with SentencePiece and lossless round trips."""

import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from quadweave.llm.piece_model import PieceType, PieceModel
from quadweave.llm.tokenization import (
    DEFAULT_MODEL,
    PieceCodec,
    decode_ids,
    encode_texts,
)
from tests.llm.corpora import make_docs_df, make_edge_case_rows
from tests.support.rows import to_multiset

FRAGMENTS = [
    *"ab c\n\té梦\U0001f9ec▁ﬁ",
    " " * 15,
    "<s>",
    "<unk>",
    "<0x41>",
    " the",
    "==",
]
edge_case_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join)


def encode_varint(value):
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number, value):
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def unigram_model(byte_fallback=True, normaliser=b"", extra=()):
    """Build a small serialized unigram model with synthetic scores."""
    texts = [
        "▁",
        "a",
        "b",
        "c",
        "f",
        "i",
        "▁a",
        "ab",
        "▁ab",
        "bc",
        "ba",
        "abc",
        "▁the",
        "<",
        "s",
    ]
    pieces = [
        ("<unk>", 0.0, PieceType.UNKNOWN),
        ("<s>", 0.0, PieceType.CONTROL),
        *extra,
    ]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, PieceType.BYTE) for byte in range(256 * byte_fallback)
    ]
    pieces += [
        (text, -2.0 - (rank + 2) ** 0.5, PieceType.NORMAL)
        for rank, text in enumerate(texts)
    ]
    serialized_pieces = [
        field(1, field(1, t.encode()) + field(2, s) + field(3, k)) for t, s, k in pieces
    ]
    return b"".join(
        [
            *serialized_pieces,
            field(2, field(35, int(byte_fallback))),
            field(3, normaliser),
        ]
    )


@pytest.fixture(scope="module")
def public_model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(
    scope="module", params=["bpe", "unigram", "no_bytes", "plain_spaces", "nfkc"]
)
def both(request, public_model):
    model_bytes = {
        "bpe": lambda: public_model,
        "unigram": unigram_model,
        "no_bytes": lambda: unigram_model(byte_fallback=False),
        "plain_spaces": lambda: unigram_model(normaliser=field(3, 0) + field(4, 0)),
        "nfkc": lambda: unigram_model(
            normaliser=SentencePieceNormalizer(
                rule_name="nmt_nfkc"
            ).serialized_normalizer_spec()
        ),
    }[request.param]()
    return PieceCodec(model_bytes), SentencePieceProcessor(model_proto=model_bytes)


@settings(deadline=None, max_examples=150, derandomize=True)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=4))
def test_encode_and_decode_match_sentencepiece(both, texts):
    codec, reference = both
    token_ids, parity = codec.encode(texts, threads=2)
    assert token_ids.to_pylist() == reference.encode(texts)
    assert all(parity)
    assert codec.decode(token_ids) == [
        reference.decode(ids) for ids in token_ids.to_pylist()
    ]


def test_parity_mismatch_is_reported_on_every_call(public_model, monkeypatch):
    mismatched_tokenizer = PieceModel.parse(unigram_model()).tokenizer()
    monkeypatch.setattr(PieceModel, "tokenizer", lambda _: mismatched_tokenizer)
    codec = PieceCodec(public_model)
    for _ in range(2):
        assert codec.encode(["", "some words"], threads=1)[1] == [True, False]


@pytest.mark.parametrize(
    "content",
    [b"", b"\x0a\x7f", unigram_model(extra=[("<sep>", 0.0, PieceType.USER_DEFINED)])],
)
def test_rejects_malformed_or_unsupported_model(content):
    with pytest.raises(ValueError):
        PieceModel.parse(content)


def test_edge_case_rows_round_trip_losslessly(spark, public_model):
    rows = make_edge_case_rows()
    reference = SentencePieceProcessor(model_proto=public_model)
    encoded_df = encode_texts(make_docs_df(spark, rows))
    assert to_multiset(encoded_df) == to_multiset(
        (i, reference.encode(text or ""), True, True) for i, text in rows
    )
    assert to_multiset(decode_ids(encoded_df)) == to_multiset(
        (i, text or "") for i, text in rows
    )


def test_flags_text_that_fails_round_trip(spark, tmp_path):
    (tmp_path / "small.model").write_bytes(unigram_model())
    docs_df = make_docs_df(spark, [(1, "ab c"), (2, "ab   c")])
    encoded_df = encode_texts(docs_df, str(tmp_path / "small.model"))
    assert dict(encoded_df.select("doc_id", "round_trip").collect()) == {
        1: True,
        2: False,
    }


def test_decode_handles_null_special_and_invalid_ids(public_model):
    ids = pa.array([None, [], [1, 2], [None, -1, 10**9], [3 + 0xE6, 3 + 0xA2]])
    assert PieceCodec(public_model).decode(ids) == ["", "", "", " ⁇ " * 3, "�" * 2]


def test_empty_input_returns_no_rows(spark):
    assert decode_ids(encode_texts(make_docs_df(spark, []))).collect() == []
