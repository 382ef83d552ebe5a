import os
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from starloom.llm.piece_model import PieceModel
from starloom.llm.tokenization import DEFAULT_MODEL, Decoder, Encoder, decode, encode
from starloom.llm.words import CHUNK_BYTES, Lists
from starloom.sources.tables import create_small_dataframe
from tests.llm.corpora import documents, in_order, generate_text, collect_results
from tests.support import collect_tuples

# Serialized protobuf fields that override a model's settings when appended to it.
VARIANTS = {
    "as published": b"",
    "as unigram": b"\x12\x02\x18\x01",
    "without prefix": b"\x1a\x02\x18\x00",
    "squeezing spaces": b"\x1a\x02\x20\x01",
}
TEXT_FRAGMENTS = [
    " ",
    " " * 7,
    " " * 19,
    "\n",
    "\t",
    "the",
    "ing",
    "<s>",
    "</s>",
    "<unk>",
    "<0x41>",
    "ꙮ",
]
TEXTS = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=5), max_size=12
).map("".join)


@cache
def codec(variant):
    model_bytes = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
        + VARIANTS[variant]
    )
    model = PieceModel.parse(model_bytes)
    reference = SentencePieceProcessor(model_proto=model_bytes)
    return Encoder(model_bytes, model, threads=2), Decoder(model), reference


@pytest.mark.parametrize(
    "variant", ["as published", "without prefix", "squeezing spaces"]
)
@settings(deadline=None, derandomize=True)
@given(texts=st.lists(TEXTS, min_size=1, max_size=5))
def test_encode_and_decode_match_sentencepiece(variant, texts):
    encoder, decoder, reference = codec(variant)
    tokens, parity = encoder.encode(pa.array(texts))
    expected = reference.encode(texts)
    assert tokens.to_arrow().to_pylist() == expected and parity.all()
    assert decoder.decode(tokens).to_pylist() == [
        reference.decode(ids) for ids in expected
    ]


def test_unigram_scores_and_byte_fallback():
    encoder, _, reference = codec("as unigram")
    texts = [
        "",
        "Hello, wörld ꙮ!",
        "<s> </s> <0x41>",
        "unbelievably\nstrange words",
        generate_text(1, 50),
    ]
    tokens, parity = encoder.encode(pa.array(texts))
    assert tokens.to_arrow().to_pylist() == reference.encode(texts) and parity.all()
    assert reference.encode(texts) != codec("as published")[2].encode(texts)


def test_parity_flag_reports_sentencepiece_mismatch():
    model_bytes = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    mismatched_encoder = Encoder(
        model_bytes, PieceModel.parse(model_bytes + VARIANTS["as unigram"]), threads=1
    )
    assert mismatched_encoder.encode(pa.array(["", "unbelievably"]))[1].tolist() == [
        True,
        False,
    ]


def test_decoding_control_and_unknown_pieces_matches_sentencepiece():
    _, decoder, reference = codec("as published")
    for ids in ([1, 272, 2, 272], [0, 272], [35, 272], [200, 272], [259, 272]):
        decoded = decoder.decode(Lists(np.array(ids), np.array([0, len(ids)])))
        assert decoded.to_pylist() == [reference.decode(ids)]


def test_document_encode_decode_round_trip(spark):
    reference = codec("as published")[2]
    texts = ["", " ", "Two  words\n", "same", "same", "a▁ b▁", generate_text(1, 60_000)]
    rows = [(len(text), text) for text in texts]
    round_trip_df = encode(documents(spark, [*rows, (None, None)])).withColumn(
        "back", decode("token_ids")
    )
    expected = [(None,) * 6]
    for doc_id, text in rows:
        ids = reference.encode(text)
        expected.append(
            (doc_id, ids, len(ids), True, "▁" not in text, text.replace("▁", " "))
        )
    columns = ("doc_id", "token_ids", "n_tokens", "parity", "round_trip", "back")
    assert collect_results(round_trip_df, *columns) == in_order(expected)
    assert encode(documents(spark, [])).collect() == []


def test_multi_chunk_batch_keeps_token_ids_aligned_with_rows(spark):
    reference = codec("as published")[2]
    rows = [
        (doc_id, generate_text(doc_id, 9000, vocabulary=20_000)) for doc_id in range(50)
    ]
    assert sum(len(text) for _, text in rows) > CHUNK_BYTES
    encoded_df = encode(documents(spark, rows).coalesce(1))
    expected = [(doc_id, reference.encode(text), True, True) for doc_id, text in rows]
    assert collect_results(
        encoded_df, "doc_id", "token_ids", "parity", "round_trip"
    ) == in_order(expected)


def test_invalid_token_ids_decode_as_unknown(spark):
    ids_df = create_small_dataframe(
        spark, [([272, None],), ([-1],), ([32_000],)], "ids array<int>"
    )
    assert collect_tuples(ids_df.select(decode("ids"))) == [
        ("the ⁇ ",),
        (" ⁇ ",),
        (" ⁇ ",),
    ]


def test_rejects_non_sentencepiece_model_file():
    with pytest.raises(ValueError):
        PieceModel.parse(b'{"model": "BPE"}')
