"""Parse a SentencePiece model file and convert it to a ``tokenizers`` tokenizer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from io import BytesIO
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, models, normalizers

METASPACE = "▁"


class PieceType(IntEnum):
    """Piece types, numbered as in the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class ModelType(IntEnum):
    """Supported model types, numbered as in the SentencePiece protobuf schema."""

    UNIGRAM = 1
    BPE = 2


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    pieces: tuple[Piece, ...]
    algorithm: ModelType
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    adds_prefix: bool
    squeezes_spaces: bool

    @classmethod
    def parse(cls, serialized: bytes) -> "PieceModel":
        """Parse a serialized ``ModelProto``. Field numbers and defaults follow its schema."""
        fields = list(_iter_proto_fields(serialized))
        pieces = [
            dict(_iter_proto_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_proto_fields(
                    b"".join(
                        value
                        for field_number, value in fields
                        if field_number == spec_field
                    )
                )
            )
            for spec_field in (2, 3)
        )
        if trainer_spec.get(24, False) or not normalizer_spec.get(5, True):
            raise ValueError(
                "only models that mark a space at the start of a word are supported"
            )
        if any(piece.get(3) == PieceType.USER_DEFINED for piece in pieces):
            raise ValueError("models with user-defined pieces are not supported")
        return cls(
            pieces=tuple(
                Piece(
                    text=piece[1].decode(),
                    score=struct.unpack("<f", piece.get(2, bytes(4)))[0],
                    kind=PieceType(piece.get(3, PieceType.NORMAL)),
                )
                for piece in pieces
            ),
            algorithm=ModelType(trainer_spec.get(3, ModelType.UNIGRAM)),
            byte_fallback=bool(trainer_spec.get(35, False)),
            unknown_surface=trainer_spec.get(44, " ⁇ ".encode()).decode(),
            character_map=normalizer_spec.get(2, b""),
            adds_prefix=bool(normalizer_spec.get(3, True)),
            squeezes_spaces=bool(normalizer_spec.get(4, True)),
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer with the same token ids. Control strings such as ``<s>`` are plain text."""
        tokenizer = Tokenizer(
            self._bpe() if self.algorithm == ModelType.BPE else self._unigram()
        )
        tokenizer.normalizer = self._normalizer()
        return tokenizer

    def splits_at_spaces(self) -> bool:
        """Return whether encoding each word with its leading spaces matches encoding the full text."""
        only_adds_prefix = (
            self.adds_prefix and not self.squeezes_spaces and not self.character_map
        )
        inner_spaces = (
            METASPACE in piece.text.lstrip(METASPACE) for piece in self.pieces
        )
        return only_adds_prefix and not any(inner_spaces)

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each token id."""
        special_surfaces = {
            PieceType.CONTROL: b"",
            PieceType.UNKNOWN: self.unknown_surface.encode(),
        }
        return [
            (
                bytes.fromhex(text[3:5])
                if kind == PieceType.BYTE
                else special_surfaces.get(kind, text.replace(METASPACE, " ").encode())
            )
            for text, _, kind in self.pieces
        ]

    def _normalizer(self) -> normalizers.Normalizer:
        steps = (
            [normalizers.Precompiled(self.character_map)] if self.character_map else []
        )
        if self.squeezes_spaces:
            steps.append(normalizers.Replace(Regex(r"\A +| +\z| +(?= )"), ""))
        if self.adds_prefix:
            steps.append(normalizers.Prepend(METASPACE))
        return normalizers.Sequence([*steps, normalizers.Replace(" ", METASPACE)])

    def _unknown_id(self) -> int:
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def _unigram(self) -> models.Model:
        """Build the Unigram model.

        Special pieces must never match input text, so they score below any other segmentation.
        """
        min_score = min(
            piece.score for piece in self.pieces if piece.kind == PieceType.NORMAL
        )
        vocab = [
            (
                text,
                (
                    score
                    if kind == PieceType.NORMAL
                    else (min_score - 1) * (len(text) + 1)
                ),
            )
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self._unknown_id(), self.byte_fallback)

    def _bpe(self) -> models.Model:
        """Build the BPE model, ranking merges by the score of the resulting piece.

        SentencePiece breaks ties by merging leftmost first, so longer left parts take priority.
        """
        scores = {
            piece.text: piece.score
            for piece in self.pieces
            if piece.kind == PieceType.NORMAL
        }
        merges = [
            (text[:split], text[split:])
            for text in scores
            for split in range(1, len(text))
            if text[:split] in scores and text[split:] in scores
        ]
        merges.sort(key=lambda pair: (-scores["".join(pair)], -len(pair[0])))
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            unk_token=self.pieces[self._unknown_id()].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a protobuf message."""
    stream = BytesIO(message)
    while stream.tell() < len(message):
        field_number, wire_type = divmod(_read_varint(stream), 8)
        if wire_type == 0:
            yield field_number, _read_varint(stream)
        elif wire_type in (1, 2, 5):
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or _read_varint(stream)
            )
        else:
            raise ValueError("not a SentencePiece model")


def _read_varint(stream: BytesIO) -> int:
    value = shift = 0
    while byte := stream.read(1):
        value |= (byte[0] & 0x7F) << shift
        if byte[0] < 0x80:
            return value
        shift += 7
    raise ValueError("the SentencePiece model is cut off")
