"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman 1998), trained and applied with distributed joins.

With counts c, discounts D, a context h, and h' denoting h without its oldest token,

    P(w | h) = (c(hw) - D(c(hw))) / c(h) + backoff(h) * P(w | h'),    backoff(h) = sum of D after h, over c(h).

So log P(w | h) = log P(w | h') + log backoff(h) + gain(hw), where the gain of an unseen n-gram is 0. A context is
itself the n-gram that ended one token earlier. The model is therefore stored as one table of *weights*, and the
log-probability of a text is the sum of the weights of all its n-grams of every order. That table grows with the
training corpus, so it is sharded and never collected or broadcast. Each *block* of texts sends lookup requests for its
distinct n-grams to the shards and sums the responses. Shards therefore hold no per-document state, and adding shards
does not increase the work per shard.

The vocabulary includes every training word. The lowest order is interpolated with a uniform distribution over those
words, the end-of-text token and an estimated number of unseen words; an unseen word gets only that backoff probability.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.arrays import (
    HashTable,
    run_start_mask,
    run_offsets,
    sort_hashes_with_indices,
    segment_sums,
)
from lapsewatch.llm.batches import python_values, split_batches
from lapsewatch.llm.gram_counts import (
    N_PARTS,
    SHARD_GRAMS,
    NgramCounts,
    count_grams,
    partition_by_shard,
    coalesce_chunks,
    unpack_chunks,
)
from lapsewatch.llm.packing import pack_columns, unpack_columns, unpack_matrix
from lapsewatch.llm.staging import corpus_bytes, stored
from lapsewatch.llm.word_grams import (
    BEGIN,
    EMPTY_NGRAM_HASH,
    hash_ngrams,
    build_ngrams,
    hash_suffixes,
    tokenize,
)
from lapsewatch.runtime import estimate_size_bytes, create_scratch_dir, scratch_scope

SHARD_WEIGHTS = 1 << 20
MIN_SHARDS = 16
# Corpus bytes per model weight required to justify each additional replica (lane) of the model.
_LANE_BYTES_PER_WEIGHT = 32
# Block size scales with the number of shards queried, within bounds, to amortize the per-message overhead.
_PARCEL_GRAMS = 1 << 13
BLOCK_GRAMS = (1 << 20, 1 << 22)
# The arrays for this much text fit in the CPU cache.
_BYTES_AT_ONCE = 512 << 10
# Training takes multiple passes if an order has more n-grams than this, and scoring adds a pass per this many weights.
# This limits how much of the model and the corpus is held in shuffle files at once.
ONE_PASS_GRAMS = 1 << 22
_MAX_SCORING_PASSES = 5
# Weights are fixed-point multiples of this unit, so their sums do not depend on summation order.
_UNIT = 2.0**-24
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
_PARCEL = pa.schema(
    {
        "shard": pa.int32(),
        "block": pa.int64(),
        "start": pa.int64(),
        "body": pa.binary(),
        "doc_ids": pa.binary(),
    }
)
_PARCEL_DDL = "shard int, block long, start long, body binary, doc_ids binary"
_DEALT_DDL = "shard int, body binary"
_ESTIMATE_DDL = f"{_DEALT_DDL}, is_chance boolean"


class LanguageModel(NamedTuple):
    """A model of at most ``n_weights`` weights, materialized in ``parcels`` as (``shard``, ``body``) chunks."""

    order: int
    parcels: DataFrame
    n_weights: int

    @property
    def weights(self) -> DataFrame:
        """Unpacked (``gram``, ``weight``) rows for all orders. An n-gram can have two rows, which must be summed."""

        def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for deltas, values in map(unpack_columns, python_values(batch["body"])):
                    yield pa.record_batch({"gram": np.cumsum(deltas), "weight": values})

        return self.parcels.mapInArrow(unpack, "gram long, weight long")


def discounts(counts_of_counts: list[int]) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3+ from the numbers of n-grams that occur 1 to 4 times.

    Falls back to fixed discounts if there is too little data.
    """
    n = counts_of_counts
    if not all(n):
        return _FALLBACK_DISCOUNTS
    estimates = tuple(
        k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1] for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


def _estimate_vocabulary_size(unigrams: NgramCounts) -> int:
    """Count the training words, ``END`` and ``UNKNOWN``, plus the bias-corrected Chao1 estimate of unseen words.

    If all unseen words counted as one, any random string would be nearly as likely as a rare training word.
    """
    n_singletons, n_doubletons = (
        unigrams.rare[n - 1] - (unigrams.n_ends == n) for n in (1, 2)
    )
    return (
        unigrams.size
        - (unigrams.n_ends > 0)
        + 2
        + n_singletons * (n_singletons - 1) // (2 * (n_doubletons + 1))
    )


def _choose_shard_count(n_weights: int) -> int:
    """Choose the shard count so that a large model divides evenly across the scoring passes."""
    return max(
        MIN_SHARDS,
        _MAX_SCORING_PASSES
        * math.ceil(n_weights / (_MAX_SCORING_PASSES * SHARD_WEIGHTS)),
    )


def _assign_shards(ngrams: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition n-gram hashes into shards."""
    return ((ngrams >> 32) + (1 << 31)) * n_shards >> 32


def _shard_min_key(shard: int, n_shards: int) -> int:
    return -(-shard * 2**32 // n_shards) * 2**32 - 2**63


def _shard_slices(ngrams: np.ndarray, n_shards: int) -> list[tuple[int, slice]]:
    """Return a (shard, slice) pair for each non-empty shard of the sorted n-grams."""
    starts = np.searchsorted(
        ngrams, [_shard_min_key(shard, n_shards) for shard in range(n_shards)]
    ).tolist()
    slices = map(slice, starts, [*starts[1:], len(ngrams)])
    return [
        (shard, span) for shard, span in enumerate(slices) if span.start < span.stop
    ]


def _pack_weight_chunks(
    ngrams: np.ndarray, weights: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Pack delta-encoded n-gram hashes and their fixed-point weights into one chunk per shard."""
    ngrams, sort_indices = sort_hashes_with_indices(ngrams)
    quantized = np.rint(weights[sort_indices] / _UNIT).astype(np.int64)
    shards, slices = zip(*_shard_slices(ngrams, n_shards))
    payloads = [
        pack_columns([np.diff(ngrams[span], prepend=0), quantized[span]])
        for span in slices
    ]
    return pa.record_batch({"shard": pa.array(shards, pa.int32()), "body": payloads})


class _OrderEstimator(NamedTuple):
    """Executor-side estimator for one order. The model has ``n_shards``; orders are joined in ``n_joins`` tasks."""

    discounts: tuple[float, ...]
    n_shards: int
    n_joins: int
    is_highest: bool

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts - np.take(self.discounts, counts - 1, mode="clip")

    def spare(self, size, n1, n2):
        """Return the total discount of ``size`` n-grams, of which ``n1`` occur once and ``n2`` occur twice."""
        return (
            self.discounts[0] * n1
            + self.discounts[1] * n2
            + self.discounts[2] * (size - n1 - n2)
        )

    def contexts(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the offsets, total discounts and backoff factors of the contexts in a chunk of counts."""
        offsets = run_offsets(*ngrams[1:-1])
        counts = ngrams[-1]
        discount_mass = self.spare(
            np.diff(offsets),
            segment_sums(counts == 1, offsets),
            segment_sums(counts == 2, offsets),
        )
        return offsets, discount_mass, discount_mass / segment_sums(counts, offsets)

    def backoffs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the log backoff weight of each context, packed by shard."""
        for ngrams in unpack_chunks(batches):
            offsets, _, backoff = self.contexts(ngrams)
            yield _pack_weight_chunks(
                hash_ngrams(ngrams[1:-1].take(offsets[:-1], axis=1)),
                np.log(backoff),
                self.n_shards,
            )

    def by_suffix(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Partition n-grams by suffix as (suffix, oldest token, discounted count / context discount mass, backoff)."""
        for ngrams in unpack_chunks(batches):
            offsets, *context_stats = self.contexts(ngrams)
            discount_mass, backoff = np.repeat(context_stats, np.diff(offsets), axis=1)
            terms = np.stack(
                [self.discounted(ngrams[-1]) / discount_mass, backoff][
                    : 1 if self.is_highest else 2
                ]
            )
            suffixes = hash_ngrams(ngrams[:-2])
            yield partition_by_shard(
                np.vstack([suffixes, ngrams[-2], terms.view(np.int64)]),
                _assign_shards(suffixes, self.n_joins),
            )

    def estimates(
        self, ngrams: np.ndarray, lower, count_ratio: np.ndarray, backoff=None
    ) -> Iterator[pa.RecordBatch]:
        """Yield n-gram gains, and the probabilities (flagged ``is_chance``) that the next order uses as ``lower``."""
        gains = _pack_weight_chunks(
            ngrams, np.log1p(count_ratio / lower), self.n_shards
        )
        yield gains.append_column("is_chance", pa.repeat(False, len(gains)))
        if not self.is_highest:
            probs = partition_by_shard(
                np.stack([ngrams, (backoff * (count_ratio + lower)).view(np.int64)]),
                _assign_shards(ngrams, self.n_joins),
            )
            yield probs.append_column("is_chance", pa.repeat(True, len(probs)))

    def interpolate(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Interpolate streamed n-grams with their suffix probabilities, which must arrive first and are buffered."""
        chunks = (
            row for batch in batches for row in zip(*map(python_values, batch.columns))
        )
        for is_probability, group in groupby(chunks, lambda chunk: chunk[0]):
            matrices = (unpack_matrix(payload) for _, payload in group)
            if is_probability:
                table = np.hstack(list(matrices))
                suffix_keys, suffix_probs = table.take(
                    sort_hashes_with_indices(table[0])[1], axis=1
                )
                continue
            for ngrams in coalesce_chunks(matrices):
                suffixes, oldest_tokens, *terms = ngrams.take(
                    sort_hashes_with_indices(ngrams[0])[1], axis=1
                )
                lower = suffix_probs[np.searchsorted(suffix_keys, suffixes)]
                float_columns = (column.view(np.float64) for column in (lower, *terms))
                yield from self.estimates(
                    hash_ngrams([oldest_tokens], suffixes), *float_columns
                )


def _longer_weights(
    lower: DataFrame, counts: list[DataFrame], orders: list[_OrderEstimator]
) -> DataFrame:
    """Compute the weights for orders 2 and above, starting from the unigram estimates."""
    weight_dfs = []
    for ngrams, estimator in zip(counts, orders):
        by_suffix = ngrams.mapInArrow(estimator.by_suffix, _DEALT_DDL).withColumn(
            "is_chance", F.lit(False)
        )
        shuffled = (
            by_suffix.union(lower.filter("is_chance"))
            .repartitionById(estimator.n_joins, "shard")
            .select("is_chance", "body")
        )
        lower = shuffled.sortWithinPartitions(F.desc("is_chance")).mapInArrow(
            estimator.interpolate, _ESTIMATE_DDL
        )
        lower = lower if estimator.is_highest else stored(lower)
        weight_dfs += [
            lower.filter("NOT is_chance").drop("is_chance"),
            ngrams.mapInArrow(estimator.backoffs, _DEALT_DDL),
        ]
    return reduce(DataFrame.union, weight_dfs)


def _estimate_unigram_weights(
    unigrams: NgramCounts, order: _OrderEstimator
) -> tuple[DataFrame, DataFrame]:
    """Return the weights of the unigrams and the empty n-gram, along with the unigram estimates."""
    discount_mass = order.spare(unigrams.size, *unigrams.rare[:2])
    uniform_prob = 1 / _estimate_vocabulary_size(unigrams)
    backoff = discount_mass / unigrams.total if unigrams.total else 1

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, counts in unpack_chunks(batches):
            yield from order.estimates(
                hash_ngrams([words]),
                uniform_prob,
                order.discounted(counts) / discount_mass,
                backoff,
            )

    estimates = stored(unigrams.parcels.mapInArrow(estimate, _ESTIMATE_DDL))
    (base_chunk,) = _pack_weight_chunks(
        np.full(2, EMPTY_NGRAM_HASH), np.log([backoff, uniform_prob]), order.n_shards
    ).to_pylist()
    empty_ngram = estimates.sparkSession.range(0, 1, 1, 1).select(
        *map(F.lit, base_chunk.values())
    )
    return (
        estimates.filter("NOT is_chance").drop("is_chance").union(empty_ngram),
        estimates,
    )


def train_language_model(training_docs: DataFrame, order: int = 3) -> LanguageModel:
    """Train the model on all words in ``training_docs``. A corpus with no words gives a uniform model."""
    if order < 2:
        raise ValueError("the order must be at least 2")
    model_dir = create_scratch_dir(training_docs.sparkSession)
    with scratch_scope():
        counts = count_grams(corpus_bytes(training_docs).select("text"), order)
        unigrams, *higher_orders = counts
        # Except at the start of a text, every context is an n-gram of the next lower order.
        n_weights = (
            higher_orders[-1].size
            + sum(2 * ngrams.size + 1 for ngrams in counts[:-1])
            + 2
        )
        n_passes = N_PARTS if higher_orders[-1].size > ONE_PASS_GRAMS else 1
        n_joins = math.ceil(
            (higher_orders[-1].size / n_passes + unigrams.size + 1) / SHARD_GRAMS
        )
        unigram_estimator, *estimators = (
            _OrderEstimator(
                discounts(ngrams.rare),
                _choose_shard_count(n_weights),
                n_joins,
                ngrams is higher_orders[-1],
            )
            for ngrams in counts
        )
        weights, lower = _estimate_unigram_weights(unigrams, unigram_estimator)
        paths = [f"{model_dir}/{i}" for i in range(n_passes + 1)]
        stored(weights, paths[-1])
        for i in range(n_passes):
            pass_slice = slice(i, None, n_passes)
            count_dfs = [
                ngrams.parts.read(pass_slice).select("body").coalesce(n_joins)
                for ngrams in higher_orders
            ]
            with scratch_scope():
                stored(_longer_weights(lower, count_dfs, estimators), paths[i])
            for ngrams in higher_orders:
                ngrams.parts.free(pass_slice)
    return LanguageModel(
        order,
        training_docs.sparkSession.read.schema(_DEALT_DDL).parquet(*paths),
        n_weights,
    )


class _ScoringMessage(NamedTuple):
    """A row shuffled between text blocks and model shards during scoring.

    If ``start`` is set, it is a lookup request or response for a block's distinct n-grams from that offset. If
    ``doc_ids`` is set, it is the block's *index* of n-gram occurrences. If ``block`` is null, it holds model weights.
    """

    shard: int | None
    block: int | None
    start: int | None
    body: bytes
    doc_ids: bytes | None = None


def _messages_to_batch(parcels: Iterable[_ScoringMessage]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [message._asdict() for message in parcels], _PARCEL
    )


def _iter_messages(batch: pa.RecordBatch) -> Iterator[_ScoringMessage]:
    return (
        _ScoringMessage(**row)
        for sub_batch in split_batches([batch], "body")
        for row in sub_batch.to_pylist()
    )


def _build_block_messages(
    chunks: list[tuple[np.ndarray, ...]], n_shards: int
) -> Iterator[_ScoringMessage]:
    """Yield a block's index and requests. Each chunk is (row numbers, doc ids, n-grams, row number per n-gram)."""
    row_numbers, doc_ids, ngrams, ngram_rows = map(np.concatenate, zip(*chunks))
    block_id = int(row_numbers[0])
    ngrams, sort_indices = sort_hashes_with_indices(ngrams)
    is_first = run_start_mask(ngrams)
    index = pack_columns([(ngram_rows.take(sort_indices) - block_id) << 1 | is_first])
    yield _ScoringMessage(None, block_id, None, index, pack_columns([doc_ids]))
    distinct = ngrams.compress(is_first)
    for shard, span in _shard_slices(distinct, n_shards):
        yield _ScoringMessage(
            shard,
            block_id,
            span.start,
            pack_columns([np.diff(distinct[span], prepend=0)]),
        )


def _build_lookup_requests(
    texts: DataFrame, order: int, n_shards: int, shards: range
) -> DataFrame:
    """Group texts into blocks and request each block's distinct n-grams, of any order, that belong to ``shards``."""
    min_key = _shard_min_key(shards.start, n_shards)
    max_key = _shard_min_key(shards.stop, n_shards) - 1
    block_size = np.clip(len(shards) * _PARCEL_GRAMS, *BLOCK_GRAMS)

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, size = [], 0
        for batch in split_batches(batches, "text", _BYTES_AT_ONCE):
            columns, ngram_rows = build_ngrams(
                *tokenize(batch["text"], mark_loops=True), order
            )
            ngrams = hash_suffixes(columns)
            indices = np.flatnonzero((ngrams >= min_key) & (ngrams <= max_key))
            row_numbers, doc_ids = (
                batch[name].to_numpy().copy() for name in ("row_no", "doc_id")
            )
            chunks.append(
                (
                    row_numbers,
                    doc_ids,
                    ngrams.take(indices),
                    row_numbers[0] + ngram_rows.take(indices, mode="wrap"),
                )
            )
            size += len(indices)
            if size >= block_size:
                yield _messages_to_batch(_build_block_messages(chunks, n_shards))
                chunks, size = [], 0
        if chunks:
            yield _messages_to_batch(_build_block_messages(chunks, n_shards))

    # Sort so that a retried task produces the same blocks, as some of their requests may already have been served.
    sorted_texts = texts.sortWithinPartitions("doc_id", "text")
    return sorted_texts.withColumn(
        "row_no", F.monotonically_increasing_id()
    ).mapInArrow(build_requests, _PARCEL_DDL)


def _plan_partitions(docs: DataFrame, n_weights: int) -> tuple[int, int]:
    """Return the numbers of model shards and lanes (document groups). Each task joins one shard with one lane.

    Every block queries every shard, so the shard count depends only on model size. A corpus that is large relative to
    the model gets extra parallelism from lanes, each with its own replica of the model.
    """
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = _choose_shard_count(n_weights)
    max_replicas = estimate_size_bytes(docs) // (
        _LANE_BYTES_PER_WEIGHT * max(n_weights, 1)
    )
    return n_shards, max(1, min(n_tasks // n_shards, max_replicas))


def _fixed_weights(model: LanguageModel) -> tuple[int, int]:
    """Return the constant weights per token (the unseen-word baseline) and per text (the start-of-text backoffs)."""
    start_contexts = hash_suffixes([np.array([BEGIN])] * (model.order - 1)).tolist()
    shards = _assign_shards(
        np.array([EMPTY_NGRAM_HASH, *start_contexts]),
        _choose_shard_count(model.n_weights),
    ).tolist()
    n_cores = model.parcels.sparkSession.sparkContext.defaultParallelism
    filtered_model = model._replace(
        parcels=model.parcels.filter(F.col("shard").isin(shards)).coalesce(n_cores)
    )
    fixed = filtered_model.weights.filter(
        F.col("gram").isin(EMPTY_NGRAM_HASH, *start_contexts)
    )
    weights = Counter(dict(fixed.groupBy("gram").sum("weight").collect()))
    return weights[EMPTY_NGRAM_HASH], sum(weights[ngram] for ngram in start_contexts)


def _build_weight_table(payloads: Iterable[bytes]) -> HashTable:
    """Build a hash table of the total weight per n-gram from a shard's packed chunks."""
    columns = (
        (np.cumsum(deltas), values) for deltas, values in map(unpack_columns, payloads)
    )
    ngrams, weights = np.hstack([np.zeros((2, 0), np.int64), *columns])
    ngrams, sort_indices = sort_hashes_with_indices(ngrams)
    offsets = run_offsets(ngrams)
    return HashTable(ngrams[offsets[:-1]], segment_sums(weights[sort_indices], offsets))


def _join_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Respond to each request with the positions and weights of its matched n-grams. Block indexes pass through.

    This is a hash join: the shard's weights arrive first and form the build side, then the requests are streamed.
    """
    payloads, table = [], None

    def lookup_weights(request: _ScoringMessage) -> _ScoringMessage:
        weights = table.get(np.cumsum(*unpack_columns(request.body)))
        matched = np.flatnonzero(weights != 0)
        return request._replace(
            body=pack_columns([np.diff(matched, prepend=0), weights[matched]])
        )

    for batch in split_batches(batches, "body"):
        messages = list(_iter_messages(batch))
        payloads += [message.body for message in messages if message.block is None]
        if block_messages := [
            message for message in messages if message.block is not None
        ]:
            table, payloads = table or _build_weight_table(payloads), []
            yield _messages_to_batch(
                message if message.doc_ids else lookup_weights(message)
                for message in block_messages
            )


def _sum_block_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the total weight and count of requested n-grams per text. A block's index must precede its responses."""
    for _, (index, *responses) in groupby(
        chain.from_iterable(map(_iter_messages, batches)), lambda message: message.block
    ):
        (doc_ids,), (occurrences,) = unpack_columns(index.doc_ids), unpack_columns(
            index.body
        )
        ngram_rows = occurrences >> 1
        ngram_indices = np.cumsum(occurrences & 1) - 1
        weights = np.zeros(len(ngram_rows), np.int64)
        totals = np.zeros(len(doc_ids), np.int64)
        for response in responses:
            deltas, matched_weights = unpack_columns(response.body)
            weights[response.start + np.cumsum(deltas)] = matched_weights
        np.add.at(totals, ngram_rows, weights.take(ngram_indices))
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "weight": totals,
                "n": np.bincount(ngram_rows, minlength=len(doc_ids)),
            }
        )


def _compute_partial_sums(
    texts: DataFrame, model: LanguageModel, shards: range, n_lanes: int
) -> DataFrame:
    """Return each text's ``doc_id`` with the total ``weight`` and count ``n`` of its n-grams in ``shards``."""
    requests = _build_lookup_requests(
        texts, model.order, _choose_shard_count(model.n_weights), shards
    )
    shard_weights = model.parcels.filter(F.col("shard").between(shards[0], shards[-1]))
    replicas = shard_weights.withColumn(
        "lane", F.expr(f"explode(sequence(0, {n_lanes - 1}))")
    )
    messages = requests.withColumn(
        "lane", F.spark_partition_id() % n_lanes
    ).unionByName(replicas, allowMissingColumns=True)
    n_tasks = len(shards) * n_lanes
    block_partition_id = F.pmod(F.hash("block"), F.lit(n_tasks))
    partition_id = F.coalesce(
        F.col("lane") * len(shards) + F.col("shard") - shards[0], block_partition_id
    )
    by_shard = (
        messages.repartitionById(n_tasks, partition_id)
        .drop("lane")
        .sortWithinPartitions("block")
    )
    responses = by_shard.mapInArrow(_join_shard, _PARCEL_DDL)
    by_block = responses.repartitionById(
        n_tasks, block_partition_id
    ).sortWithinPartitions("block", "start")
    return by_block.mapInArrow(_sum_block_weights, "doc_id long, weight long, n long")


def sum_document_weights(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the total ``weight``, predicted token count ``n`` and ``n_texts`` for each ``doc_id``.

    Lookups are deduplicated within each block to limit skew: a hot n-gram sends its shard at most one entry per block.
    """
    n_shards, n_lanes = _plan_partitions(docs, model.n_weights)
    per_token, per_text = _fixed_weights(model)
    texts = corpus_bytes(docs).dropna(subset="doc_id")
    n_passes = min(_MAX_SCORING_PASSES, model.n_weights // (ONE_PASS_GRAMS + 1) + 1)
    bounds = [i * n_shards // n_passes for i in range(n_passes + 1)]
    partial_sums = [
        _compute_partial_sums(texts, model, shards, n_lanes)
        for shards in map(range, bounds, bounds[1:])
    ]
    totals = reduce(
        DataFrame.union, map(stored, partial_sums) if n_passes > 1 else partial_sums
    ).groupBy("doc_id")
    # Each token ends one n-gram of each order, and each pass emits one row per text.
    n_tokens = F.expr(f"sum(n) div {model.order}")
    n_texts = F.expr(f"count(*) div {n_passes}")
    weight = F.sum("weight") + per_token * n_tokens + per_text * n_texts
    return totals.agg(
        weight.alias("weight"), n_tokens.alias("n"), n_texts.alias("n_texts")
    )


def totals_to_perplexities(totals: DataFrame) -> DataFrame:
    """Aggregate any number of ``sum_document_weights`` rows per ``doc_id`` into ``n_words`` and ``perplexity``."""
    perplexity = F.expr(
        f"if(sum(n) > sum(n_texts), exp(-{_UNIT} * sum(weight) / sum(n)), NULL) AS perplexity"
    )
    return totals.groupBy("doc_id").agg(
        F.expr("sum(n) - sum(n_texts) AS n_words"), perplexity
    )


def compute_perplexities(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the ``perplexity`` of the full text, including its end-of-text token.

    Perplexity is null for a text that is null or has no words. Rows that share an id are scored as one document, and
    rows with a null id are dropped.
    """
    return totals_to_perplexities(sum_document_weights(docs, model))
