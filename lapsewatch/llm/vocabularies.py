"""Load the vocabulary files of pretrained tokenizers."""

import json
import os
import struct
from collections.abc import Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from lapsewatch.llm.batches import python_values

MAX_VOCABULARY_BYTES = 64 << 20
SPACE_MARK = "▁"

# Protobuf field numbers and enum values of the SentencePiece model format.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _ADD_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_BPE_MODEL_TYPE = 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def read_vocabulary(path: str) -> bytes:
    """Read a vocabulary file, checking that it is small enough to broadcast. Executors do not need the file."""
    if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    return Path(path).read_bytes()


def is_plain_byte_level(content: bytes) -> bool:
    """Return whether a ``tokenizers`` file is byte-level BPE in which no token spans from a word into whitespace."""
    spec = json.loads(content)
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model = spec["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_boundary_sensitive = [
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or any(map(str.isspace, token["content"]))
        for token in spec["added_tokens"]
    ]
    return (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not any(
            [
                pre_tokenizer["add_prefix_space"],
                spec.get("normalizer"),
                *map(model.get, unsupported_options),
                *is_boundary_sensitive,
            ]
        )
    )


def byte_level_boundaries(content: bytes) -> np.ndarray:
    """Return a mask of the byte pairs that always form a pre-token boundary in a plain byte-level vocabulary."""
    letters = [code for code in range(128) if chr(code).isalpha()]
    split_mask = np.zeros((256, 256), bool)
    split_mask[0x21:, list(b" \n")] = True
    split_mask[
        np.ix_(letters, [code for code in range(128) if code not in letters])
    ] = True
    _forbid_splits_within_tokens(
        split_mask, (token["content"] for token in json.loads(content)["added_tokens"])
    )
    return split_mask


def _forbid_splits_within_tokens(split_mask: np.ndarray, tokens: Iterable[str]) -> None:
    for pair in {
        pair for token in map(str.encode, tokens) for pair in zip(token, token[1:])
    }:
        split_mask[pair] = False


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte = message[offset]
            value, shift, offset = value | (byte & 0x7F) << shift, shift + 7, offset + 1
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]


class SentencePieceModel:
    """A SentencePiece BPE model. Pieces are stored with the whitespace marker replaced by a plain space.

    ``ids`` and ``scores`` hold the normal pieces, ``byte_ids`` the byte-fallback pieces by byte value, ``surfaces``
    the bytes that each id decodes to, and ``may_cut`` a mask of the byte pairs that no piece spans. Other model types
    are rejected, as are models with user-defined or unused pieces, whitespace as a suffix or denormalization rules.
    """

    def __init__(self, content: bytes):
        self.library = SentencePieceProcessor(model_proto=content)
        fields = list(_fields(content))
        pieces = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        specs = {
            field_number: dict(_fields(value))
            for field_number, value in fields
            if field_number != _PIECES
        }
        trainer = specs[_TRAINER]
        normalizer = specs[_NORMALIZER]
        denormalization_rules = specs.get(_DENORMALIZER, {}).get(_CHARACTER_MAP)
        if (
            trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE
            or trainer.get(_SPACE_AS_SUFFIX)
            or denormalization_rules
        ):
            raise ValueError(
                "only SentencePiece models of the plain merge (BPE) type are supported"
            )
        self.adds_prefix = bool(normalizer.get(_ADD_PREFIX, True))
        self.squeezes_spaces = bool(normalizer.get(_SQUEEZE_SPACES, True))
        self._rewrites = self.squeezes_spaces or bool(normalizer.get(_CHARACTER_MAP))

        self.ids = {}
        self.scores = {}
        self.byte_ids = {}
        self.surfaces = []
        for piece_id, piece in enumerate(pieces):
            text = piece[_PIECE_TEXT].decode().replace(SPACE_MARK, " ")
            piece_type = piece.get(_PIECE_KIND, _NORMAL)
            if piece_type == _NORMAL:
                self.ids[text], surface = piece_id, text.encode()
                (self.scores[text],) = struct.unpack(
                    "<f", piece.get(_PIECE_SCORE, bytes(4))
                )
            elif piece_type == _BYTE:
                surface = bytes.fromhex(text.removeprefix("<0x").removesuffix(">"))
                self.byte_ids[surface[0]] = piece_id
            elif piece_type == _UNKNOWN:
                self.unknown_id = piece_id
                surface = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())
            elif piece_type == _CONTROL:
                surface = b""
            else:
                raise ValueError(
                    f"user-defined and unused pieces such as {text!r} are not supported"
                )
            self.surfaces.append(surface)

        self.may_cut = np.ones((256, 256), bool)
        self.may_cut[:, 0x80:0xC0] = False
        _forbid_splits_within_tokens(self.may_cut, self.ids)
        if not self.byte_ids:
            # Consecutive unknown characters collapse into one id, so they must not be split.
            self.may_cut[
                :,
                [
                    code
                    for code in range(256)
                    if code >= 0x80 or chr(code) not in self.ids
                ],
            ] = False

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the text normalization that precedes the BPE merges."""
        if self._rewrites:
            texts = pa.array(self.library.normalize(python_values(texts)), pa.string())
        elif self.adds_prefix:
            texts = pc.if_else(
                pc.equal(texts, ""), texts, pc.binary_replace_slice(texts, 0, 0, " ")
            )
        return pc.replace_substring_regex(texts, SPACE_MARK, " ")
