"""Count n-grams of every order in a trusted corpus.

N-grams are small and numerous, so they are shuffled and stored in *chunks*: matrices with one row per token position
(last token first) and a final row of counts. Counts are pre-aggregated before the shuffle, and all n-grams with the
same context end up in the same chunk.
"""

import math
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import run_offsets, sort_hashes_with_indices, segment_sums
from lapsewatch.llm.batches import python_values, split_batches
from lapsewatch.llm.packing import pack_matrix, unpack_matrix
from lapsewatch.llm.staging import PartitionedScratchTable
from lapsewatch.llm.word_grams import END, hash_ngrams, build_ngrams, tokenize

SHARD_GRAMS = 400_000
# N-grams are partitioned by their second-to-last token, which they share with their context and multi-token suffixes.
N_PARTS = 8
_BYTES_PER_WORD = 6
_FIGURES = ("size", "total", "n_ends", "n1", "n2", "n3", "n4")


class NgramCounts(NamedTuple):
    """N-gram counts for one order. ``parcels`` exposes the chunks as ``part`` and ``body`` columns.

    ``size`` is the number of distinct n-grams, and ``rare`` holds the counts of counts for 1 to 4. ``total`` is the sum
    of all counts, and ``n_ends`` is the sum for n-grams that end a text.
    """

    parts: PartitionedScratchTable
    size: int
    total: int
    n_ends: int
    rare: list[int]

    @property
    def parcels(self) -> DataFrame:
        return self.parts.read().select("part", "body")


def unpack_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Deserialize each chunk into an n-gram matrix."""
    return (
        unpack_matrix(body)
        for batch in batches
        for body in python_values(batch["body"])
    )


def coalesce_chunks(parcels: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate chunks into matrices of about ``SHARD_GRAMS`` n-grams."""
    buffer, size = [], 0
    for chunk in parcels:
        buffer.append(chunk)
        size += chunk.shape[1]
        if size >= SHARD_GRAMS:
            combined, buffer, size = np.hstack(buffer), [], 0
            yield combined
    if buffer:
        yield np.hstack(buffer)


def partition_by_shard(matrix: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    """Group n-grams by shard id and serialize one chunk per ``shard``."""
    sort_indices = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max())), kind="stable"
    )
    offsets = run_offsets(shard_ids[sort_indices])
    packed_chunks = [
        pack_matrix(matrix.take(indices, axis=1))
        for indices in np.split(sort_indices, offsets[1:-1])
    ]
    return pa.record_batch(
        {
            "shard": shard_ids[sort_indices[offsets[:-1]]].astype(np.int32),
            "body": packed_chunks,
        }
    )


def _sum_ngram_counts(ngrams: np.ndarray) -> np.ndarray:
    """Deduplicate n-grams and sum their counts."""
    keys, sort_indices = sort_hashes_with_indices(hash_ngrams(ngrams[:-1]))
    offsets = run_offsets(keys)
    distinct = ngrams.take(sort_indices[offsets[:-1]], axis=1)
    distinct[-1] = segment_sums(ngrams[-1][sort_indices], offsets)
    return distinct


def _count_and_partition_by_context(
    tokens: Iterable[np.ndarray], shards_per_partition: int
) -> pa.RecordBatch:
    """Count n-grams and partition them by context. Unigrams have no context and are partitioned by their own token."""
    last_tokens, *context_tokens = tokens
    ngrams = _sum_ngram_counts(
        np.stack([last_tokens, *context_tokens, np.ones_like(last_tokens)])
    )
    context = ngrams[1:-1] if context_tokens else ngrams[:1]
    return partition_by_shard(
        ngrams,
        hash_ngrams(context) % shards_per_partition * N_PARTS + context[0] % N_PARTS,
    )


def _count_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate a shard's n-grams into one chunk sorted by context, and yield it with the shard's statistics."""
    ngrams = None
    for chunk in coalesce_chunks(unpack_chunks(batches)):
        ngrams = _sum_ngram_counts(
            chunk if ngrams is None else np.hstack([ngrams, chunk])
        )
    if ngrams is None:
        return
    context = ngrams[1:-1] if len(ngrams) > 2 else ngrams[:1]
    sort_indices = np.arange(ngrams.shape[1])
    for tokens in context[::-1]:
        sort_indices = sort_indices.take(
            sort_hashes_with_indices(tokens.take(sort_indices))[1]
        )
    ngrams = ngrams.take(sort_indices, axis=1)
    counts = ngrams[-1]
    stats = [
        len(counts),
        counts.sum(),
        counts[ngrams[0] == END].sum(),
        *(np.count_nonzero(counts == k) for k in (1, 2, 3, 4)),
    ]
    row = {
        "part": context[0, 0] % N_PARTS,
        "body": pack_matrix(ngrams),
        **dict(zip(_FIGURES, stats)),
    }
    yield pa.RecordBatch.from_pylist([row])


def _count_ngrams(
    source: DataFrame, order: int, estimated_ngrams: float
) -> NgramCounts:
    """Count n-grams from texts or from the suffixes of higher-order chunks, sizing the shuffle by ``estimated_ngrams``."""
    shards_per_partition = max(1, math.ceil(estimated_ngrams / (N_PARTS * SHARD_GRAMS)))

    def count_text_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            yield _count_and_partition_by_context(
                build_ngrams(*tokenize(batch["text"], mark_loops=False), order)[0],
                shards_per_partition,
            )

    def count_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_and_partition_by_context(chunk[:order], shards_per_partition)
            for chunk in unpack_chunks(batches)
        )

    partial_counts = source.mapInArrow(
        count_text_ngrams if "text" in source.columns else count_suffixes,
        "shard int, body binary",
    )
    schema = ", ".join(
        ["part long", "body binary", *(f"{name} long" for name in _FIGURES)]
    )
    shard_counts = partial_counts.repartitionById(
        shards_per_partition * N_PARTS, "shard"
    ).mapInArrow(_count_shard, schema)
    table = PartitionedScratchTable(shard_counts, N_PARTS)
    size, total, n_ends, *counts_of_counts = (
        stat or 0 for stat in table.read().agg(*map(F.sum, _FIGURES)).first()
    )
    return NgramCounts(table, size, total, n_ends, counts_of_counts)


def count_grams(texts: DataFrame, order: int) -> list[NgramCounts]:
    """Count n-grams of orders 1 to ``order``. Lower orders use continuation counts (distinct preceding tokens)."""
    n_bytes = texts.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    counts = [_count_ngrams(texts, order, n_bytes / _BYTES_PER_WORD)]
    for lower_order in range(order - 1, 0, -1):
        counts.insert(0, _count_ngrams(counts[0].parcels, lower_order, counts[0].size))
    return counts
