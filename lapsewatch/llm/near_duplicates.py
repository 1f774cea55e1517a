"""Group near-duplicate documents using MinHash with tensored banding (see ``minhash``).

1. Compute each document's signature once. Deduplicate identical shingle sets, keeping the minimum id.
2. Two documents share a table key only if they share its left half-band, so shuffle documents by their m left
   half-bands instead of all m * m keys. Documents that share a half-band form a *bucket*; singletons are dropped.
3. Split buckets into *tiles* of bounded weight and prefilter each tile on signatures alone. Only documents with a
   candidate are joined to their texts and verified on their full shingle sets. Each emits at most one edge per tile.
4. Before step 3, connect the documents in oversized buckets in one linear-cost pass. Tiles then skip pairs that are
   already connected, which avoids all-pairs comparison of a huge near-duplicate group without losing connectivity.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lapsewatch.llm.batches import (
    matrix_to_binary,
    flatten_lists,
    list_array,
    binary_to_matrix,
    split_batches,
    rebatch_by_key,
)
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.minhash import (
    ANY_HALF,
    HALF_BYTES,
    SimilarityConfig,
    Tiles,
    compute_shingle_sets,
    signatures,
)
from lapsewatch.llm.staging import filter_by_ids, corpus_bytes, staged, stored
from lapsewatch.operators.joins import salted_join, split_join

# A document's weight is its shingle count plus a fixed overhead, so a block is bounded in both bytes and documents.
BLOCK_WEIGHT = 1 << 20
DOCUMENT_WEIGHT = 1 << 10
_TILE_ASSIGNMENT_SCHEMA = "tile long, half_no int, doc_id long, component long"


def _compute_signatures(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingles, offsets = compute_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            digests = pa.array(
                map(xxh3_128_digest, np.split(shingles, offsets[1:-1])), pa.binary()
            )
            packed_signatures = matrix_to_binary(
                signatures(shingles, offsets, similarity.n_hashes)
            )
            columns = {
                "n_shingles": np.diff(offsets),
                "digest": digests,
                "signature": packed_signatures,
            }
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    return texts.mapInArrow(
        hash_batches, "doc_id long, n_shingles long, digest binary, signature binary"
    )


def _hash_half_bands(start: int, count: int, *salt: Column | str) -> Column:
    """Hash ``count`` consecutive half-bands of the signature, beginning at index ``start``."""
    indices = range(start, start + count)
    half_bands = [
        (F.lit(i), F.substring("signature", i * HALF_BYTES + 1, HALF_BYTES))
        for i in indices
    ]
    return F.array(*[F.xxhash64(*salt, *half_band) for half_band in half_bands])


@staged
def _get_bucket_members(originals: DataFrame, n_halves: int) -> DataFrame:
    """Return a row per document and shared left half-band, with the bucket's weight (``load``) and min id (``pivot``)."""
    weight = (F.col("n_shingles") + DOCUMENT_WEIGHT).alias("weight")
    members = originals.select(
        "doc_id",
        weight,
        F.posexplode(_hash_half_bands(0, n_halves)).alias("half_no", "bucket"),
    )
    buckets = members.groupBy("bucket").agg(
        F.sum("weight").alias("load"),
        F.min("doc_id").alias("pivot"),
        F.count("*").alias("n"),
    )
    return salted_join(
        members,
        stored(buckets.filter("n > 1").drop("n")).hint("shuffle_hash"),
        ["bucket"],
    )


def _assign_tiles_by_pivot(members: DataFrame, block_weight: int) -> DataFrame:
    """Assign each document to two blocks: one for its most frequent pivot and one for a random pivot of its own.

    The second assignment connects the blocks and pivots of one group. Each pivot is replicated to all its blocks.
    """
    pivots = F.array(
        F.mode("pivot", deterministic=True),
        F.min_by("pivot", F.xxhash64("doc_id", "bucket")),
    )
    pivots_by_doc = members.groupBy("doc_id", "weight").agg(pivots.alias("pivots"))
    doc_pivots = stored(
        pivots_by_doc.select(
            "doc_id", "weight", F.posexplode("pivots").alias("draw", "pivot")
        )
    )
    block_counts = stored(
        doc_pivots.groupBy("pivot").agg(
            F.ceil(F.sum("weight") / block_weight).alias("n_blocks")
        )
    )
    block = "pmod(xxhash64(doc_id, draw), n_blocks) AS block"
    doc_blocks = split_join(doc_pivots, block_counts, ["pivot"]).selectExpr(
        "doc_id", "pivot", block
    )
    assignments = doc_blocks.union(
        block_counts.selectExpr("pivot", "pivot", "explode(sequence(0, n_blocks - 1))")
    )
    return assignments.selectExpr(
        "xxhash64(pivot, block) AS tile",
        f"{ANY_HALF} AS half_no",
        "doc_id",
        "doc_id AS component",
    )


def _plan_bucket_blocks(members: DataFrame, block_weight: int) -> DataFrame:
    """Compute the block counts for each bucket that contains more than one component.

    The ``largest`` component gets ``n_inner`` dedicated blocks if it exceeds half a block; the rest share ``n_outer``.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("part")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.sum("part").alias("load"),
        F.max_by("component", "part").alias("largest"),
        F.expr(f"if(2 * max(part) > {block_weight}, max(part), 0) AS inner_load"),
    )
    block_counts = (
        f"ceil(inner_load / {block_weight}) AS n_inner",
        f"ceil((load - inner_load) / {block_weight}) AS n_outer",
    )
    return stored(
        buckets.filter("n > 1").selectExpr("bucket", "largest", *block_counts)
    )


def _assign_tiles_across_components(
    members: DataFrame, layouts: DataFrame
) -> DataFrame:
    """Assign tiles so that any two documents in a bucket share one, unless both are in its inner blocks.

    A tile is a pair of blocks, at least one of which is an outer block.
    """
    is_inner = "n_inner > 0 AND component = largest"
    block = f"if({is_inner}, n_outer + pmod(xxhash64(doc_id), n_inner), pmod(xxhash64(doc_id), n_outer)) AS block"
    paired_block = (
        f"explode(sequence(0, n_outer + if({is_inner}, 0, n_inner) - 1)) AS partner"
    )
    assignments = split_join(members, layouts, ["bucket"]).selectExpr(
        "*", block, paired_block
    )
    tile = "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile"
    return assignments.selectExpr(tile, "half_no", "doc_id", "component")


def _partition_by_tile(seats: DataFrame) -> DataFrame:
    return seats.repartition("tile").sortWithinPartitions("tile")


def _batch_to_tiles(
    batch: pa.RecordBatch,
    similarity: SimilarityConfig,
    sizes: np.ndarray,
    minhashes: np.ndarray,
) -> Tiles:
    columns = (
        batch[name].to_numpy().copy() for name in ("tile", "half_no", "component")
    )
    return Tiles(similarity, *columns, sizes, minhashes)


def _filter_by_signature(
    seats: DataFrame, originals: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the tile assignments (``seats``) whose signatures have a candidate match in the same tile."""

    def filter_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile", "signature", BLOCK_WEIGHT):
            tiles = _batch_to_tiles(
                batch,
                similarity,
                batch["n_shingles"].to_numpy(),
                binary_to_matrix(batch["signature"], np.uint8),
            )
            yield batch.select(["tile", "half_no", "doc_id", "component"]).filter(
                tiles.rows_with_candidates()
            )

    with_signatures = seats.join(
        originals.select("doc_id", "n_shingles", "signature"), "doc_id"
    )
    return _partition_by_tile(with_signatures).mapInArrow(
        filter_candidates, _TILE_ASSIGNMENT_SCHEMA
    )


@staged
def _find_verified_edges(
    seats: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between components that are connected by verified matches within a tile."""

    def add_shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            shingle_sets = list_array(
                *compute_shingle_sets(batch["text"], similarity.shingle_words)
            )
            yield batch.drop_columns("text").append_column("shingles", shingle_sets)

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(
            add_shingle_sets(batches), "tile", "shingles", BLOCK_WEIGHT
        ):
            shingles, offsets = flatten_lists(batch["shingles"])
            tiles = _batch_to_tiles(
                batch,
                similarity,
                np.diff(offsets),
                signatures(shingles, offsets, similarity.n_hashes),
            )
            tiles.connect(shingles, offsets)
            edges = pa.record_batch(
                {"doc_id": batch["component"], "component_id": tiles.components}
            )
            yield edges.filter(tiles.components != batch["component"].to_numpy())

    seats = stored(seats)
    non_blank_texts = filter_by_ids(texts, seats).filter(
        F.col("text").cast("string").rlike(r"\S")
    )
    return _partition_by_tile(seats.join(non_blank_texts, "doc_id")).mapInArrow(
        verify, "doc_id long, component_id long"
    )


def _find_all_edges(
    originals: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return enough edges to connect every near-duplicate group in ``originals``."""
    n_halves = similarity.n_halves
    members = _get_bucket_members(originals, n_halves)
    oversized_buckets = members.filter(F.col("load") > block_weight)
    if oversized_buckets.isEmpty():
        assignments = members.selectExpr(
            "bucket AS tile", "half_no", "doc_id", "doc_id AS component"
        )
        return _find_verified_edges(
            _filter_by_signature(assignments, originals, similarity), texts, similarity
        )

    # Skip the signature prefilter: this pass shuffles a text at most twice, and near-duplicates would all pass it.
    initial_components = connected_components(
        _find_verified_edges(
            _assign_tiles_by_pivot(oversized_buckets, block_weight), texts, similarity
        )
    )
    columns = (
        "bucket",
        "half_no",
        "doc_id",
        "weight",
        "nvl(component_id, doc_id) AS component",
    )
    members = stored(
        members.join(initial_components, "doc_id", "left").selectExpr(*columns)
    )
    layouts = _plan_bucket_blocks(members, block_weight)
    # Above this many blocks, rebucketing by full table key replicates a document fewer times than tiling does.
    needs_rebucketing = F.col("n_outer") > n_halves
    assignments = _assign_tiles_across_components(
        members, layouts.filter(~needs_rebucketing)
    )
    if not layouts.filter(needs_rebucketing).isEmpty():
        with_signatures = split_join(
            members, layouts.filter(needs_rebucketing), ["bucket"], "left_semi"
        ).join(originals, "doc_id")
        table_keys = F.explode(_hash_half_bands(n_halves, n_halves, "bucket"))
        by_table_key = stored(
            with_signatures.withColumn("bucket", table_keys).select(*members.columns)
        )
        assignments = assignments.union(
            _assign_tiles_across_components(
                by_table_key, _plan_bucket_blocks(by_table_key, block_weight)
            )
        )
    return initial_components.union(
        _find_verified_edges(
            _filter_by_signature(assignments, originals, similarity), texts, similarity
        )
    )


@staged
def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Group near-duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts are split on ASCII whitespace, with A to Z lowercased. ``component_id`` is the minimum id in the connected
    component, and the document with that id is ``kept``. Every edge is verified on the full sets of 64-bit shingle
    hashes. A text that is null or has no words matches nothing. Neither does a row with a null id: it is kept and has
    no component. Rows that share an id form one node with the edges of all their texts. Texts are shingled without
    truncation, other columns are ignored, and empty input returns no rows.

    ``block_weight`` bounds how much a task holds in memory at once; it never changes the result.
    """
    texts = corpus_bytes(docs)
    doc_signatures = stored(_compute_signatures(texts, similarity))
    valid_docs = doc_signatures.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    by_shingle_set = valid_docs.groupBy("digest", "n_shingles", "signature")
    originals = stored(
        by_shingle_set.agg(
            F.min("doc_id").alias("doc_id"), (F.count("*") > 1).alias("is_copied")
        )
    )
    duplicated_originals = stored(
        originals.filter("is_copied").selectExpr("digest", "doc_id AS original")
    )
    exact_duplicates = split_join(
        valid_docs.select("digest", "doc_id"), duplicated_originals, ["digest"]
    )
    similarity_edges = _find_all_edges(originals, texts, similarity, block_weight)
    components = connected_components(
        similarity_edges.union(exact_duplicates.select("doc_id", "original"))
    )
    with_components = doc_signatures.join(components, "doc_id", "left")
    return with_components.selectExpr(
        "doc_id",
        "n_shingles",
        "nvl(component_id, doc_id) AS component_id",
        "component_id IS NULL AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the minimum id in each group, with all its columns. Rows with a null id are all kept.

    If several rows share that minimum id, only one is kept.
    """
    retained_docs = filter_by_ids(
        docs,
        group_near_duplicates(docs, similarity).filter(~F.col("kept")),
        "left_anti",
    )
    return (
        retained_docs.dropna(subset="doc_id")
        .dropDuplicates(["doc_id"])
        .union(docs.filter("doc_id IS NULL"))
    )
