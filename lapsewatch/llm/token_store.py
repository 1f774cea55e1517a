"""Write a corpus as shards of raw token ids with a minimal perfect hash index, and read it back by key.

The texts are shuffled once, to range-partition by ``doc_id``. Each task encodes its range and streams ids into shards.
Only the narrow catalog is shuffled again, into index partitions of bounded size. See ``token_files`` for the format.
"""

import math
import os
from array import array
from collections.abc import Iterator
from itertools import batched, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lapsewatch.llm.arrays import lengths_to_offsets, slice_by_weight, run_offsets
from lapsewatch.llm.batches import SLICE_SIZE, binary_array, list_array, split_batches
from lapsewatch.llm.staging import corpus_strings, doc_id, cache_per_worker, stored
from lapsewatch.llm.token_files import LOCATION_FIELDS, TokenFiles
from lapsewatch.llm.vocabularies import (
    byte_level_boundaries,
    is_plain_byte_level,
    read_vocabulary,
)
from lapsewatch.llm.words import PretokenCache, expand_token_ids, split_pretokens
from lapsewatch.operators.ordering import with_running_totals
from lapsewatch.runtime import scratch_scope
from lapsewatch.sources import files

_SHARDS_PER_RANGE = 100_000
_PRETOKENS_PER_CALL = 200
_LOCATION_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"


class BatchEncoder:
    """Encodes texts with the tokenizers library, caching by pre-token when the vocabulary allows it."""

    def __init__(self, vocab_bytes: bytes):
        # Each task has one core, so disable the library's multithreading.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(vocab_bytes)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        if is_plain_byte_level(vocab_bytes):
            self._may_cut, self._memo = byte_level_boundaries(
                vocab_bytes
            ), PretokenCache(self._encode_pretokens)
            # Byte-level tokens represent each byte as one character.
            sizes = {
                token_id: len(token)
                for token, token_id in self._tokenizer.get_vocab().items()
            }
            added_tokens = self._tokenizer.get_added_tokens_decoder()
            sizes |= {
                token_id: len(token.content.encode())
                for token_id, token in added_tokens.items()
            }
            self._token_bytes = np.array(
                [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
            )
        else:
            self._may_cut, self._memo = np.zeros((256, 256), bool), PretokenCache(
                self._encode_texts
            )

    def _encode_texts(self, texts: list[str]) -> Iterator[bytes]:
        return (
            array(
                "i", self._tokenizer.encode(text, add_special_tokens=False).ids
            ).tobytes()
            for text in texts
        )

    def _encode_pretokens(self, pretokens: list[str]) -> Iterator[bytes]:
        """Encode pre-tokens in batches, then use byte offsets to split the token ids by pre-token."""
        ids = array("i")
        for batch in batched(pretokens, _PRETOKENS_PER_CALL):
            (encoded,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoded.ids)
        byte_offsets = lengths_to_offsets(
            [len(pretoken.encode()) for pretoken in pretokens]
        )
        boundaries = ids.itemsize * np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        packed = ids.tobytes()
        return (packed[start:end] for start, end in pairwise(boundaries.tolist()))

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the offsets of the texts."""
        pretokens = split_pretokens(texts, self._may_cut)
        ids, offsets = expand_token_ids(pretokens, self._memo(pretokens.distinct))
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))


def _index_partition_id(n_partitions: int) -> Column:
    """Compute the index partition from the digest's first 32 bits. Must match ``TokenFiles.locate``."""
    hash_prefix = F.conv(
        F.substring(F.md5(F.col("doc_id").cast("string")), 1, 8), 16, 10
    ).cast("long")
    return (hash_prefix % n_partitions).alias("part")


@scratch_scope()
def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary_path: str,
    end_id: int,
    shard_tokens: int = 1 << 28,
    keys_per_index_part: int = 1 << 18,
) -> None:
    """Write each full text's token ids, followed by ``end_id``, to a new ``path`` in ascending ``doc_id`` order.

    Token ids use two bytes if the vocabulary allows, otherwise four. A shard rolls over on reaching ``shard_tokens``.
    Null text is treated as empty and stored as just ``end_id``. Every row is stored: duplicate ``doc_id`` values in a
    deterministic order, and nulls last. The index points to the first row for each ``doc_id``. Extra columns are
    ignored, and empty input produces a valid store with no keys.
    """
    spark = docs.sparkSession
    if files.list_names(spark, path):
        raise FileExistsError(f"{path} is not empty")
    vocab_bytes = read_vocabulary(vocabulary_path)
    id_type = (
        "<u2"
        if max(end_id, *Tokenizer.from_buffer(vocab_bytes).get_vocab().values())
        < 1 << 16
        else "<u4"
    )
    get_encoder = cache_per_worker(spark, BatchEncoder, vocab_bytes)

    def encode_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray, pa.RecordBatch]]:
        shard = TaskContext.get().partitionId() * _SHARDS_PER_RANGE
        shard_offset = 0
        for batch in split_batches(batches, "text", min(SLICE_SIZE, shard_tokens)):
            ids, offsets = get_encoder().encode(batch["text"], end_id)
            locations = {
                "shard": np.full(len(batch), shard),
                "offset": shard_offset + offsets[:-1],
            }
            yield shard, ids, pa.record_batch(
                {"doc_id": batch["doc_id"], **locations, "n_tokens": np.diff(offsets)}
            )
            shard_offset += len(ids)
            if shard_offset >= shard_tokens and (shard + 1) % _SHARDS_PER_RANGE:
                shard, shard_offset = shard + 1, 0

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, encoded_batches in groupby(
            encode_partition(batches), lambda item: item[0]
        ):
            with TokenFiles(path).create_shard(shard) as file:
                for _, ids, locations in encoded_batches:
                    file.write(ids.astype(id_type))
                    yield locations

    sort_keys = [F.col("doc_id").asc_nulls_last(), F.xxhash64("text")]
    sorted_docs = (
        corpus_strings(docs)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    locations = stored(sorted_docs.mapInArrow(write_shards, _LOCATION_SCHEMA))
    shard_totals = with_running_totals(
        locations.groupBy("shard").agg(F.sum("n_tokens").alias("size")),
        [],
        ["shard"],
        ["size"],
    )
    catalog_rows = locations.join(shard_totals, "shard").select(
        *locations.columns, F.expr("size_through - size + offset AS start")
    )
    catalog = stored(catalog_rows, f"{path}/catalog")

    n_partitions = max(1, math.ceil(catalog.count() / keys_per_index_part))
    _write_index(catalog, path, n_partitions)
    TokenFiles(path).finish(id_type, n_partitions)


def _write_index(catalog: DataFrame, path: str, n_partitions: int) -> None:
    def write_partition(partition: pa.Table, locations: pa.Table) -> pa.Table:
        columns = {name: locations[name].to_numpy() for name in LOCATION_FIELDS}
        TokenFiles(path).write_index_part(
            partition["part"][0].as_py(),
            locations["doc_id"].to_numpy().tolist(),
            columns,
        )
        return partition

    by_doc_id = catalog.dropna(subset="doc_id").groupBy("doc_id")
    entries = by_doc_id.agg(
        *[F.min_by(name, "start").alias(name) for name in LOCATION_FIELDS]
    ).select("*", _index_partition_id(n_partitions))
    partitions = catalog.sparkSession.range(n_partitions).toDF("part")
    partitions.groupBy("part").cogroup(entries.groupBy("part")).applyInArrow(
        write_partition, "part long"
    ).count()


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a completed store's catalog: ``doc_id``, ``shard``, ``offset``, ``n_tokens`` and ``start`` for every row.

    ``start`` is the document's global token offset, and ``offset`` is its token offset within the shard.
    """
    if not files.exists(spark, f"{path}/store.json"):
        raise FileNotFoundError(f"{path} holds no finished token store")
    return spark.read.parquet(f"{path}/catalog")


def locate_documents(keys: DataFrame, path: str) -> DataFrame:
    """Look up each distinct ``doc_id`` in the index and return the catalog columns, dropping unknown and null keys."""

    def lookup_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = TokenFiles(path)
        for batch in batches:
            found, entries = store.locate(batch["doc_id"].to_numpy().tolist())
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].filter(found),
                    **{name: entries[name] for name in LOCATION_FIELDS},
                }
            )

    partition_id = _index_partition_id(TokenFiles(path).settings["n_index_parts"])
    lookup_keys = (
        keys.select(doc_id()).dropna().distinct().select("doc_id", partition_id)
    )
    return (
        lookup_keys.hint("rebalance", "part")
        .sortWithinPartitions("part")
        .mapInArrow(lookup_batches, f"{_LOCATION_SCHEMA}, start long")
    )


def read_documents(
    locations: DataFrame, path: str, packed_as: str | None = None
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and the token ``ids`` for rows with the catalog schema.

    If ``packed_as`` is a NumPy dtype such as ``<u4``, the ids are returned as packed bytes instead of an array.
    """

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = TokenFiles(path)
        for batch in batches:
            shard_boundaries = run_offsets(batch["shard"].to_numpy())
            for shard_batch in map(
                batch.slice, shard_boundaries[:-1], np.diff(shard_boundaries)
            ):
                for row_slice in slice_by_weight(
                    shard_batch["n_tokens"].to_numpy(), SLICE_SIZE
                ):
                    rows = shard_batch[row_slice]
                    lengths = rows["n_tokens"].to_numpy()
                    ids = store.read_ids(
                        rows["shard"][0].as_py(), rows["offset"].to_numpy(), lengths
                    )
                    build_column, dtype = (
                        (binary_array, packed_as)
                        if packed_as
                        else (list_array, np.int32)
                    )
                    column = build_column(
                        ids.astype(dtype), lengths_to_offsets(lengths)
                    )
                    yield rows.select(["doc_id", "start", "n_tokens"]).append_column(
                        "ids", column
                    )

    # Location rows are tiny compared with the tokens they reference, so fix the task count to prevent AQE coalescing.
    n_tasks = int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    token_range_id = F.floor(F.col("start") / SLICE_SIZE)
    sorted_locations = (
        locations.select("doc_id", *LOCATION_FIELDS)
        .repartition(n_tasks, token_range_id)
        .sortWithinPartitions("start")
    )
    ids_type = "binary" if packed_as else "array<int>"
    return sorted_locations.mapInArrow(
        read_batches, f"doc_id long, start long, n_tokens long, ids {ids_type}"
    )
