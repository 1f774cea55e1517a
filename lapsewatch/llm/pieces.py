"""SentencePiece encoding and decoding for BPE vocabularies.

Each Arrow batch is normalised and split into pre-tokens at boundaries that no piece can span. Each distinct pre-token
is encoded once, merging adjacent pairs from a priority queue ordered by score, and the ids are then expanded to the
whole batch. No shuffle is needed, and a task holds only one slice of text and a bounded cache at a time.
"""

import codecs
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.agenda import merge_by_priority
from lapsewatch.llm.batches import (
    flatten_bytes,
    flatten_lists,
    list_array,
    python_values,
    split_batches,
)
from lapsewatch.llm.staging import corpus_strings, doc_id, cache_per_worker
from lapsewatch.llm.vocabularies import SentencePieceModel, read_vocabulary
from lapsewatch.llm.words import PretokenCache, expand_token_ids, split_pretokens

_DECODE_ERROR_HANDLER = "lapsewatch.replace_each_byte"


class SentencePieceCodec:
    """Batch encoder and decoder. Token ids are passed as a flat array with per-text offsets."""

    def __init__(self, model_bytes: bytes):
        self._model = SentencePieceModel(model_bytes)
        self._priorities = {
            piece: -score for piece, score in self._model.scores.items()
        }
        self._memo = PretokenCache(
            lambda pretokens: map(self._encode_pretoken, pretokens)
        )
        self._surfaces = pa.array(self._model.surfaces, pa.binary())
        self._silent = np.array([not surface for surface in self._model.surfaces])
        self._spaced = {
            piece_id
            for piece, piece_id in self._model.ids.items()
            if piece.startswith(" ")
        }
        codecs.register_error(
            _DECODE_ERROR_HANDLER, lambda error: ("�", error.start + 1)
        )

    def _encode_pretoken(self, pretoken: str) -> bytes:
        model, ids = self._model, array("i")
        for symbol in merge_by_priority(pretoken, self._priorities):
            if symbol in model.ids:
                ids.append(model.ids[symbol])
            elif model.byte_ids:
                ids.extend(model.byte_ids[byte] for byte in symbol.encode())
            elif not ids or ids[-1] != model.unknown_id:
                ids.append(model.unknown_id)
        return ids.tobytes()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode texts as token ids and offsets, without BOS or EOS tokens."""
        pretokens = split_pretokens(self._model.normalize(texts), self._model.may_cut)
        return expand_token_ids(pretokens, self._memo(pretokens.distinct))

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids into one string per text."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._surfaces):
            raise ValueError(
                f"piece ids must lie between 0 and {len(self._surfaces) - 1}"
            )
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        # Control tokens produce no output, but the bytes on either side must not combine into one character.
        breaks = np.flatnonzero(self._silent[ids])
        first_break = np.searchsorted(breaks, offsets)
        texts = []
        for row, (start, end) in enumerate(zip(offsets, offsets[1:])):
            text_start = byte_offsets[start] + self._leading_spaces(ids[start:end])
            bounds = [
                text_start,
                *byte_offsets[breaks[first_break[row] : first_break[row + 1]]].clip(
                    text_start
                ),
                byte_offsets[end],
            ]
            texts.append(
                "".join(
                    str(data[a:b], "utf-8", _DECODE_ERROR_HANDLER)
                    for a, b in zip(bounds, bounds[1:])
                )
            )
        return texts

    def _leading_spaces(self, ids: np.ndarray) -> int:
        """Count the leading spaces that are normalisation markers rather than part of the text."""
        model, count = self._model, 0
        if model.adds_prefix or model.squeezes_spaces:
            for piece_id in filter(model.surfaces.__getitem__, ids):
                count += piece_id in self._spaced
                if not model.squeezes_spaces or piece_id != model.ids.get(" "):
                    break
        return count

    def check(
        self,
        batch: pa.RecordBatch,
        ids: np.ndarray,
        offsets: np.ndarray,
        decoded: list[str] | None,
    ) -> None:
        """Raise ``ValueError`` if ``ids``, or ``decoded`` when given, differ from the sentencepiece library's output."""
        library = self._model.library
        for row, text in enumerate(python_values(batch["text"])):
            expected = library.encode(text, out_type="numpy")
            ids_match = np.array_equal(ids[offsets[row] : offsets[row + 1]], expected)
            if (
                not ids_match
                or decoded is not None
                and decoded[row] != library.decode(expected)
            ):
                raise ValueError(
                    f"the sentencepiece library disagrees on document {batch['doc_id'][row]}"
                )


def encode_pieces(
    docs: DataFrame, model_path: str, round_trip: bool = False, check: bool = True
) -> DataFrame:
    """Tokenise each text in full, returning ``doc_id`` and ``ids``, plus the ``decoded`` text if ``round_trip`` is set.

    With ``check``, every batch is validated against the sentencepiece library, and a mismatch fails the job.
    Each input row produces one output row, even if its id is null or duplicated. Null or empty text has no tokens.
    Other columns are ignored, and empty input returns no rows.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, SentencePieceCodec, read_vocabulary(model_path)
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            ids, offsets = get_codec().encode(batch["text"])
            decoded = get_codec().decode(ids, offsets) if round_trip else None
            if check:
                get_codec().check(batch, ids, offsets, decoded)
            columns = {"doc_id": batch["doc_id"], "ids": list_array(ids, offsets)}
            yield pa.record_batch(
                columns
                | ({"decoded": pa.array(decoded, pa.string())} if round_trip else {})
            )

    return corpus_strings(docs).mapInArrow(
        encode_batches, "doc_id long, ids array<int>" + ", decoded string" * round_trip
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    Null ids are skipped, and a null array decodes to an empty string. Control tokens produce no output, each invalid
    UTF-8 byte becomes U+FFFD, and an out-of-vocabulary id fails the job.
    """
    get_codec = cache_per_worker(
        encoded.sparkSession, SentencePieceCodec, read_vocabulary(model_path)
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "ids"):
            texts = get_codec().decode(*flatten_lists(batch["ids"]))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    ids = F.array_compact(F.col("ids").cast("array<int>")).alias("ids")
    return encoded.select(doc_id(), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )
