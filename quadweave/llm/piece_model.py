"""Parse a SentencePiece model file and convert it for the tokenizers library."""

import enum
import struct
from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

MARKER = "\u2581"

# Protobuf field numbers, one line per message: model, piece, trainer spec, normaliser spec.
_PIECES, _TRAINER, _NORMALISER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARSMAP = 2
_DUMMY_PREFIX = 3
_TRIMS_SPACES = 4
_ESCAPES_SPACES = 5

_UNIGRAM, _BPE = 1, 2


class PieceType(enum.IntEnum):
    """Piece types, as defined in the SentencePiece protobuf schema."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its token id is its index in the vocabulary."""

    text: str
    score: float
    kind: PieceType


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = 0
    for i, byte in enumerate(message[offset : offset + 10]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value, offset + i + 1
    raise ValueError("not a SentencePiece model: a number is cut off")


def _fields(message: bytes) -> dict[int, list]:
    """Parse a protobuf message into values by field number: varints as ints, the rest as bytes."""
    fields, offset = defaultdict(list), 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}.get(wire_type), offset)
            )
            if size is None or offset + size > len(message):
                raise ValueError("not a SentencePiece model: a field is malformed")
            value = message[offset : offset + size]
            offset = offset + size
        fields[field_number].append(value)
    return fields


def _parse_settings(*messages: bytes) -> dict:
    return {
        field_number: values[-1]
        for field_number, values in _fields(b"".join(messages)).items()
    }


def _parse_piece(message: bytes) -> Piece:
    fields = _parse_settings(message)
    (score,) = struct.unpack("<f", fields.get(_SCORE, bytes(4)))
    return Piece(
        fields[_TEXT].decode(), score, PieceType(fields.get(_KIND, PieceType.NORMAL))
    )


@dataclass(frozen=True)
class PieceModel:
    """The vocabulary and the encoding and decoding settings of a SentencePiece model."""

    pieces: list[Piece]
    is_unigram: bool
    byte_fallback: bool
    unknown_surface: str
    charsmap: bytes
    dummy_prefix: bool
    trims_spaces: bool

    @classmethod
    def parse(cls, content: bytes) -> "PieceModel":
        """Parse a unigram or BPE model. Raises ValueError if it cannot be converted exactly."""
        fields = _fields(content)
        trainer = _parse_settings(*fields[_TRAINER])
        normaliser = _parse_settings(*fields[_NORMALISER])
        pieces = [_parse_piece(message) for message in fields[_PIECES]]
        piece_types = {piece.kind for piece in pieces}
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        unsupported_checks = {
            "no piece for unknown text": PieceType.UNKNOWN not in piece_types,
            "a type other than unigram or BPE": model_type not in (_UNIGRAM, _BPE),
            "user-defined or unused pieces": piece_types
            & {PieceType.USER_DEFINED, PieceType.UNUSED},
            "the space marker as a suffix": trainer.get(_SPACE_AS_SUFFIX),
            "no space marker": not normaliser.get(_ESCAPES_SPACES, True),
        }
        if reasons := [
            reason for reason, applies in unsupported_checks.items() if applies
        ]:
            raise ValueError(f"cannot rebuild a model that has {' and '.join(reasons)}")
        return cls(
            pieces,
            is_unigram=model_type == _UNIGRAM,
            byte_fallback=bool(trainer.get(_BYTE_FALLBACK)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode()).decode(),
            charsmap=normaliser.get(_CHARSMAP, b""),
            dummy_prefix=bool(normaliser.get(_DUMMY_PREFIX, True)),
            trims_spaces=bool(normaliser.get(_TRIMS_SPACES, True)),
        )

    @property
    def unknown_id(self) -> int:
        """The id of the unknown token."""
        return [piece.kind for piece in self.pieces].index(PieceType.UNKNOWN)

    def encodes_words_apart(self) -> bool:
        """Return whether a word always gets the same ids alone as after a space in a longer text."""
        texts = [piece.text for piece in self.pieces if piece.kind == PieceType.NORMAL]
        spans_words = any(MARKER in text.lstrip(MARKER) for text in texts)
        is_plain_bpe = (
            not self.is_unigram and not self.charsmap and not self.trims_spaces
        )
        return (
            is_plain_bpe and self.dummy_prefix and MARKER in texts and not spans_words
        )

    def _normaliser(self) -> normalizers.Normalizer:
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.trims_spaces:
            steps.append(normalizers.Replace(Regex(" {2,}"), " "))
            steps.append(normalizers.Replace(Regex(rf"\A |[ {MARKER}]+\z"), ""))
        if self.dummy_prefix:
            steps.append(normalizers.Prepend(" "))
        return normalizers.Sequence(steps)

    def _unigram(self) -> models.Model:
        """Build the unigram model so that only normal pieces can match the input text.

        The library matches every vocabulary entry, so special pieces are prefixed with a space,
        which cannot match once spaces are replaced by markers. Byte pieces must keep their names,
        so `tokenizer` splits any literal occurrence of those names in the input instead.
        """
        vocab = [
            (text if kind in (PieceType.NORMAL, PieceType.BYTE) else f" {text}", score)
            for text, score, kind in self.pieces
        ]
        return models.Unigram(vocab, self.unknown_id, self.byte_fallback)

    def _bpe(self) -> models.Model:
        """Build the BPE model, with a merge for any two pieces that concatenate to a third.

        Merges are ranked by the merged piece's score. Ties prefer the longer left part, which
        reproduces SentencePiece's leftmost-first tie-breaking.
        """
        scores = {
            text: score for text, score, kind in self.pieces if kind == PieceType.NORMAL
        }
        splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
        merges = [
            (left, right)
            for left, right in splits
            if left in scores and right in scores
        ]
        merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
        return models.BPE(
            {piece.text: token_id for token_id, piece in enumerate(self.pieces)},
            merges,
            cache_capacity=0,
            unk_token=self.pieces[self.unknown_id].text,
            fuse_unk=True,
            byte_fallback=self.byte_fallback,
        )

    def tokenizer(self) -> Tokenizer:
        """Build a tokenizer that produces the same token ids as SentencePiece."""
        tokenizer = Tokenizer(self._unigram() if self.is_unigram else self._bpe())
        tokenizer.normalizer = self._normaliser()
        steps = [pre_tokenizers.Metaspace(MARKER, "never", split=False)]
        if self.is_unigram and self.byte_fallback:
            steps.append(
                pre_tokenizers.Split(
                    Regex("<0(?=x[0-9A-F]{2}>)"), "merged_with_previous"
                )
            )
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(steps)
        tokenizer.decoder = decoders.Metaspace(MARKER, "never")
        return tokenizer

    def without_prefix(self, joined_pieces: str) -> str:
        """Strip leading space markers that do not correspond to a space in the text."""
        if self.trims_spaces:
            return joined_pieces.lstrip(MARKER)
        return (
            joined_pieces.removeprefix(MARKER) if self.dummy_prefix else joined_pieces
        )

    def surfaces(self) -> list[bytes]:
        """Return the UTF-8 surface form of each token id, with space markers left in place."""

        def encode_surface(text: str, _: float, kind: PieceType) -> bytes:
            if kind == PieceType.BYTE:
                return bytes([int(text.strip("<>"), 16)])
            return (
                {PieceType.UNKNOWN: self.unknown_surface, PieceType.CONTROL: ""}
                .get(kind, text)
                .encode()
            )

        return [encode_surface(*piece) for piece in self.pieces]
