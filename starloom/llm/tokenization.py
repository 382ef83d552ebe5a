"""SentencePiece encoding and decoding built on the ``tokenizers`` library.

If no piece in the model spans a space, each batch is split into words and each distinct word is
encoded once. The same words are encoded with the ``sentencepiece`` library to verify parity.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from starloom.llm.corpus import with_struct_fields
from starloom.llm.piece_model import METASPACE, PieceType, PieceModel
from starloom.llm.words import (
    Lists,
    from_byte_buffers,
    sizes_to_offsets,
    apply_in_chunks,
    to_byte_buffers,
)

DEFAULT_MODEL = "piece_bpe_32k.model"
# The libraries use about 100x a batch's size in memory and have a high per-text overhead.
_BYTES_PER_CALL = 64 * 1024
_WORDS_PER_TEXT = 24
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode(
    docs: DataFrame, model_path: str | None = None, threads: int = 2
) -> DataFrame:
    """Tokenize each full text, adding ``token_ids``, ``n_tokens`` and two validation columns.

    ``parity`` is true if SentencePiece produces the same ids. ``round_trip`` is true if they decode
    to the exact input, which fails if the model normalizes it or it contains the metaspace marker.
    Empty text has no tokens, and null text gives null in all four columns. Requires no shuffle.

    The model is read on the driver, by default from the ``TOKENIZER_DIR`` directory.
    """
    model_bytes = _read_model(model_path)
    model = PieceModel.parse(model_bytes)
    encoder = Encoder(model_bytes, model, threads)
    decoder = Decoder(model)

    def encode_chunk(texts: pa.Array) -> pa.StructArray:
        tokens, parity = encoder.encode(texts.fill_null(""))
        round_trip = pc.equal(decoder.decode(tokens), texts)
        return pa.StructArray.from_arrays(
            [tokens.to_arrow(), pa.array(tokens.sizes), pa.array(parity), round_trip],
            ["token_ids", "n_tokens", "parity", "round_trip"],
            mask=texts.is_null(),
        )

    @arrow_udf(
        "token_ids array<int>, n_tokens bigint, parity boolean, round_trip boolean"
    )
    def encode_udf(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(encode_chunk, texts)

    return with_struct_fields(docs, encode_udf("text"))


def decode(token_ids: Column | str, model_path: str | None = None) -> Column:
    """Decode each array of token ids to text, returning null for a null array.

    Null and out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 to U+FFFD.
    """
    decoder = Decoder(PieceModel.parse(_read_model(model_path)))

    @arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        sizes = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        return pc.if_else(
            id_lists.is_null(),
            None,
            decoder.decode(Lists(ids, sizes_to_offsets(sizes))),
        )

    return decode_udf(token_ids)


class Encoder:
    """Encoder that ships the serialized model with each task and loads both tokenizers lazily."""

    def __init__(self, model_bytes: bytes, model: PieceModel, threads: int):
        self._serialized = model_bytes
        self._threads = threads
        self._definition = model.tokenizer().to_str()
        self._by_words = model.splits_at_spaces() and model.byte_fallback
        self._widths = np.array([len(surface) for surface in model.surfaces()])
        self._tokenizer = self._original = None

    def encode(self, texts: pa.Array) -> tuple[Lists, np.ndarray]:
        """Return each text's token ids and whether they all match the SentencePiece output."""
        if not self._by_words:
            actual, expected = self._encode_both_ways(texts)
            return actual, _check_parity(actual, expected)
        words, bounds = _split_into_words(texts)
        words = words.dictionary_encode()
        actual, expected = self._encode_words(words.dictionary)
        tokens = Lists.from_arrow(actual.to_arrow().take(words.indices))
        mismatch_idx = np.flatnonzero(
            ~_check_parity(actual, expected)[words.indices.to_numpy()]
        )
        parity = np.diff(mismatch_idx.searchsorted(bounds)) == 0
        return Lists(tokens.values, tokens.bounds[bounds]), parity

    def _encode_words(self, words: pa.Array) -> list[Lists]:
        """Encode a few dozen words per text, then recover word boundaries from token widths."""
        data, offsets = to_byte_buffers(words)
        is_boundary = np.arange(len(offsets)) % _WORDS_PER_TEXT == 0
        # A word with a trailing space would merge with the next word, so encode it separately.
        trailing_space_idx = np.flatnonzero(data[offsets[1:] - 1] == ord(" "))
        is_boundary[trailing_space_idx] = is_boundary[trailing_space_idx + 1] = (
            is_boundary[-1]
        ) = True
        texts = pc.binary_slice(
            from_byte_buffers(data, offsets[is_boundary]), 1, len(data)
        ).cast(pa.string())
        widths = np.diff(offsets)
        word_ends = sizes_to_offsets(np.where(widths == 1, 0, widths))
        return [
            Lists(
                tokens.values,
                sizes_to_offsets(self._widths[tokens.values]).searchsorted(word_ends),
            )
            for tokens in self._encode_both_ways(texts)
        ]

    def _encode_both_ways(self, texts: pa.Array) -> list[Lists]:
        """Return the token ids from both the rebuilt tokenizer and SentencePiece."""
        if self._tokenizer is None:
            os.environ.update(
                TOKENIZERS_PARALLELISM="true", RAYON_NUM_THREADS=str(self._threads)
            )
            self._tokenizer = Tokenizer.from_str(self._definition)
            # Disable the per-thread cache: it would store whole texts, which rarely repeat.
            self._tokenizer.model._resize_cache(0)
            self._original = SentencePieceProcessor(model_proto=self._serialized)

        def encode_with_tokenizers(chunk: pa.Array) -> pa.Array:
            batch = chunk.to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

        def encode_with_sentencepiece(chunk: pa.Array) -> pa.Array:
            return pa.array(
                self._original.encode(chunk.to_pylist(), num_threads=1), _TOKEN_IDS_TYPE
            )

        return [
            Lists.from_arrow(apply_in_chunks(func, texts, _BYTES_PER_CALL))
            for func in (encode_with_tokenizers, encode_with_sentencepiece)
        ]


class Decoder:
    """Decoder that concatenates piece bytes, which also undoes byte fallback and metaspaces."""

    def __init__(self, model: PieceModel):
        surfaces = [*model.surfaces(), model.unknown_surface.encode()]
        strip_leading_space = model.adds_prefix or model.squeezes_spaces
        strip_mask = [
            strip_leading_space and piece.kind == PieceType.NORMAL
            for piece in model.pieces
        ] + [False]
        initial_surfaces = [
            text.removeprefix(b" " * should_strip)
            for text, should_strip in zip(surfaces, strip_mask)
        ]
        self._size = len(surfaces)
        self._is_visible = np.array([bool(text) for text in surfaces])
        # The second half holds each piece's surface form at the start of a text.
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())

    def decode(self, tokens: Lists) -> pa.Array:
        ids = tokens.values
        ids = np.where((ids >= 0) & (ids < self._size), ids, self._size - 1).astype(
            np.int32
        )
        visible = Lists(ids, tokens.bounds).where(self._is_visible[ids])
        visible.values[visible.bounds[:-1][visible.sizes > 0]] += self._size
        data, offsets = to_byte_buffers(self._surfaces.take(visible.values))
        texts = from_byte_buffers(data, offsets[visible.bounds]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


def _read_model(path: str | None) -> bytes:
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words with their leading spaces, and the offset of each text's first word.

    A space is prepended to each text to match the dummy prefix that the model adds.
    """
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    normalized = pc.replace_substring(texts, METASPACE, " ")
    data, offsets = to_byte_buffers(
        pc.binary_join_element_wise(empty, normalized, space)
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
    # Keep a trailing space with its word, since a lone space represents the empty text.
    is_start[offsets[1:] - 1] = False
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return from_byte_buffers(data, starts), starts.searchsorted(offsets)


def _check_parity(actual: Lists, expected: Lists) -> np.ndarray:
    if np.array_equal(actual.values, expected.values) and np.array_equal(
        actual.bounds, expected.bounds
    ):
        return np.ones(len(actual), bool)
    return np.array(
        [np.array_equal(actual[row], expected[row]) for row in range(len(actual))]
    )
