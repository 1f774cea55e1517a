"""Exact substring deduplication: remove every repeated passage in a corpus by merging Burrows-Wheeler transforms.

1. Split all texts into excerpts (see ``excerpts``), keeping only positions and digests. All occurrences of a window
   fall in excerpts with the same partition key, ``route``, so a route that occurs once has no repeats and is dropped.
2. Deduplicate the excerpts and fetch the bytes of one representative each. Duplicates only add to a count.
3. Shuffle the excerpts by route. Each task computes a BWT per shard, merges the BWTs by interleave refinement,
   and derives the repeated ranges from the common prefixes.
4. Split skewed routes into finer routes first. These have too many distinct excerpts, as happens at the boundary
   of a very common passage.
5. Join the repeated ranges back to every occurrence of their excerpts, and merge them per document.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lapsewatch.functions.arrays import bind_once
from lapsewatch.llm.arrays import (
    lengths_to_offsets,
    lengths_to_sequence_ids,
    run_totals,
)
from lapsewatch.llm.batches import (
    flatten_bytes,
    row_sizes,
    split_batches,
    rebatch_by_key,
)
from lapsewatch.llm.excerpts import (
    SYMBOL_BYTES,
    ExcerptExtractor,
    contained_in_spans,
    find_repeated_windows,
    extract_word_excerpts,
)
from lapsewatch.llm.staging import (
    materialise_bucketed,
    doc_id,
    merge_spans,
    staged,
    stored,
    text_or_empty,
)
from lapsewatch.llm.words import WHITE_SPACE, find_word_spans
from lapsewatch.operators.joins import salted_join, split_join

MAX_ROUTE_EXCERPTS = 256
_MAX_REACH = 1024
_MERGE_BYTES = 512 << 10
_FINER = 8
_DOC = "doc struct<doc_id long, text_hash long>"
_PLACES = "start long, size long, lead long, stretch long, copies long, route long, digest binary"


def _text_key() -> Column:
    """Build a composite key of id and text hash, to distinguish rows with null or duplicate ids."""
    return F.struct(doc_id(), F.xxhash64(text_or_empty()).alias("text_hash")).alias(
        "doc"
    )


def _select_keyed_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        _text_key(), *extra_cols, text_or_empty().cast("binary").alias("bytes")
    )


def _collect_merged_spans(spans: DataFrame, name: str) -> DataFrame:
    """Merge the spans of each ``doc`` and collect them into a sorted array column called ``name``."""
    merged = merge_spans(spans, ["doc"])
    return merged.groupBy("doc").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias(name)
    )


def _transform_with_bytes(
    array_col: str, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to the row's ``bytes`` and each array item. Binding once avoids copying a long text per item."""
    return bind_once(
        F.col("bytes"),
        then=lambda text: F.transform(array_col, lambda item: func(text, item)),
    )


def _slice_bytes(text: Column, start: Column, end: Column) -> Column:
    return F.substring(text, start + 1, end - start)


@staged
def _find_candidate_positions(texts: DataFrame, window: int, reach: int) -> DataFrame:
    """Return the positions of all excerpts whose route occurs more than once."""

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = ExcerptExtractor(window, reach)
        for batch in split_batches(batches, "bytes"):
            for rows, columns in extractor.cut(batch["bytes"]):
                yield pa.record_batch({"doc": batch["doc"].take(rows), **columns})

    positions = stored(texts.mapInArrow(extract_excerpts, f"{_DOC}, {_PLACES}"))
    repeated_routes = (
        positions.groupBy("route")
        .agg(F.sum("copies").alias("n"))
        .filter("n > 1")
        .select("route")
    )
    return salted_join(
        positions, stored(repeated_routes).hint("shuffle_hash"), ["route"], "left_semi"
    )


def _deduplicate_excerpts(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per digest, with its ``body`` and its number of ``copies``."""
    first_occurrence = F.min(F.struct("doc", "start", "size", "lead", "route")).alias(
        "first"
    )
    distinct = positions.groupBy("digest").agg(
        F.sum("copies").alias("copies"), first_occurrence
    )
    excerpts_by_doc = distinct.groupBy("first.doc").agg(
        F.collect_list(F.struct("digest", "copies", "first")).alias("wanted")
    )

    def build_excerpt(text: Column, item: Column) -> Column:
        position = item["first"]
        body = _slice_bytes(text, position.start, position.start + position.size)
        return F.struct(
            item.digest, position.route, position.lead, item.copies, body.alias("body")
        )

    return texts.join(stored(excerpts_by_doc).hint("shuffle_hash"), "doc").select(
        F.inline_outer(_transform_with_bytes("wanted", build_excerpt))
    )


def _split_excerpts(excerpts: DataFrame, window: int, reach: int) -> DataFrame:
    """Split excerpts into bands of ``reach`` lead offsets, each routed by a hash of the bytes all its windows share."""
    last_lead = f"lead - length(body) + {window}"
    bands = excerpts.select(
        "*",
        F.expr(
            f"explode(sequence(({last_lead}) div {reach}, lead div {reach})) AS band"
        ),
    )
    bands = bands.selectExpr(
        "*",
        f"least(lead, (band + 1) * {reach} - 1) AS high",
        f"greatest({last_lead}, band * {reach}) AS low",
    )
    sub_excerpts = bands.selectExpr(
        "digest AS parent",
        "lead - high AS offset",
        f"xxhash64(band, substring(body, lead - band * {reach} + 1, {window - reach + 1})) AS route",
        "high AS lead",
        "copies",
        f"substring(body, lead - high + 1, {window} + high - low) AS body",
    )
    return sub_excerpts.withColumn("digest", F.unhex(F.md5("body")))


@staged
def _find_repeated_ranges(
    excerpts: DataFrame, window: int, reach: int, max_route_excerpts: int
) -> DataFrame:
    """Return ``digest``, ``start`` and ``end`` for the ranges of distinct excerpts covered by repeated windows."""

    def find_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "route", "body", _MERGE_BYTES):
            batch = batch.filter(
                run_totals(batch["copies"].to_numpy(), batch["route"].to_numpy()) > 1
            )
            if len(batch):
                leads = batch["lead"].to_numpy()
                copies = batch["copies"].to_numpy()
                rows, starts, ends = find_repeated_windows(
                    batch["body"], leads, copies, window
                )
                yield pa.record_batch(
                    {"digest": batch["digest"].take(rows), "start": starts, "end": ends}
                )

    def find_by_route(df: DataFrame) -> DataFrame:
        partitioned = df.repartition("route").sortWithinPartitions("route")
        return partitioned.mapInArrow(
            find_in_partition, "digest binary, start long, end long"
        )

    if reach == 1:
        return find_by_route(excerpts)
    excerpts = stored(excerpts)
    skewed_routes = stored(
        excerpts.groupBy("route")
        .count()
        .filter(F.col("count") > max_route_excerpts)
        .select("route")
    )
    if skewed_routes.isEmpty():
        return find_by_route(excerpts)

    reach = max(1, reach // _FINER)
    sub_excerpts = _split_excerpts(
        split_join(excerpts, skewed_routes, ["route"], "left_semi"), window, reach
    )
    distinct = sub_excerpts.groupBy("digest", "route", "lead", "body").agg(
        F.sum("copies").alias("copies")
    )
    sub_ranges = _find_repeated_ranges(distinct, window, reach, max_route_excerpts)
    parent_ranges = split_join(sub_excerpts, sub_ranges, ["digest"]).selectExpr(
        "parent", "offset + start", "offset + end"
    )
    return find_by_route(
        split_join(excerpts, skewed_routes, ["route"], "left_anti")
    ).union(parent_ranges)


def _find_short_passages(texts: DataFrame, window: int, min_words: int) -> DataFrame:
    """Return ``doc``, ``start`` and ``end`` for repeated n-grams of ``min_words`` words under ``window`` bytes long.

    If ``texts`` has a ``stretches`` column, only those ranges are searched. If it has a ``spans`` column, n-grams
    inside those spans count as occurrences but are not returned.
    """

    def extract_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes"):
            data, offsets = flatten_bytes(batch["bytes"])
            raw = data.tobytes()
            starts, lengths = find_word_spans(raw, offsets, WHITE_SPACE)
            word_rows, ends = (
                lengths_to_sequence_ids(np.diff(np.searchsorted(starts, offsets))),
                (starts + lengths)[min_words - 1 :],
            )
            starts, rows = starts[: len(ends)], word_rows[: len(ends)]
            is_candidate = (rows == word_rows[min_words - 1 :]) & (
                ends - starts < window
            )
            if "stretches" in batch.column_names:
                is_candidate &= contained_in_spans(
                    batch["stretches"], offsets, starts, ends
                )
            starts, ends, rows = (
                starts[is_candidate],
                ends[is_candidate],
                rows[is_candidate],
            )
            digests = pa.array(
                [xxh3_128_digest(raw[start:end]) for start, end in zip(starts, ends)],
                pa.binary(),
            )
            columns = {
                "start": starts - offsets[rows],
                "end": ends - offsets[rows],
                "digest": digests,
            }
            has_spans = "spans" in batch.column_names
            covered = (
                contained_in_spans(batch["spans"], offsets, starts, ends)
                if has_spans
                else np.zeros(len(rows), bool)
            )
            yield pa.record_batch(
                {"doc": batch["doc"].take(rows), **columns, "covered": covered}
            )

    ngrams = stored(
        texts.mapInArrow(
            extract_ngrams,
            f"{_DOC}, start long, end long, digest binary, covered boolean",
        )
    )
    repeated_digests = stored(
        ngrams.groupBy("digest").count().filter("count > 1").select("digest")
    )
    return split_join(
        ngrams.filter("NOT covered"), repeated_digests, ["digest"], "left_semi"
    ).select("doc", "start", "end")


@staged
def _find_unresolved_ranges(texts: DataFrame, window: int, min_words: int) -> DataFrame:
    """Return, as ``stretches``, the ranges that may hold a short repeated n-gram with an occurrence ``spans`` miss.

    Nearly every word starts an n-gram, so most are pruned first by dropping routes that occur once or only in spans.
    """

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "bytes"):
            offsets = lengths_to_offsets(row_sizes(batch["bytes"]))
            for rows, columns in extract_word_excerpts(
                batch["bytes"], min_words, window
            ):
                starts = offsets[rows] + columns["start"]
                ends = offsets[rows] + columns["end"]
                covered = contained_in_spans(batch["spans"], offsets, starts, ends)
                yield pa.record_batch(
                    {"doc": batch["doc"].take(rows), **columns, "covered": covered}
                )

    positions = stored(
        texts.mapInArrow(
            extract_excerpts,
            f"{_DOC}, start long, end long, route long, covered boolean",
        )
    )
    is_unresolved = F.expr("count(*) > 1 AND any(NOT covered) AS unsettled")
    routes = (
        positions.groupBy("route")
        .agg(is_unresolved)
        .filter("unsettled")
        .select("route")
    )
    return _collect_merged_spans(
        split_join(positions.drop("covered"), stored(routes), ["route"], "left_semi"),
        "stretches",
    )


@staged
def _with_passages(
    spans: DataFrame, texts: DataFrame, window: int, min_words: int
) -> DataFrame:
    """Return each text's ``spans`` and, as ``passages``, their union with repeated n-grams of ``min_words`` words."""
    texts_with_spans = texts.join(spans.hint("shuffle_hash"), "doc", "left")
    candidates = texts_with_spans.join(
        _find_unresolved_ranges(texts_with_spans, window, min_words).hint(
            "shuffle_hash"
        ),
        "doc",
    )
    long_spans = spans.select("doc", F.inline("spans"))
    short_spans = _find_short_passages(candidates, window, min_words)
    return _collect_merged_spans(long_spans.union(short_spans), "passages").join(
        spans.hint("shuffle_hash"), "doc", "left"
    )


def _validate_lengths(window: int, min_words: int | None) -> None:
    if window < 2 * SYMBOL_BYTES:
        raise ValueError(f"repeats must be at least {2 * SYMBOL_BYTES} bytes long")
    if min_words is not None and min_words < 1:
        raise ValueError("a passage needs a word")


@staged
def _find_spans_by_text(
    texts: DataFrame, window: int, max_route_excerpts: int, min_words: int | None = None
) -> DataFrame:
    # Anchors cover at least a third of a window to keep chance matches rare.
    reach = min(_MAX_REACH, 1 << (2 * window // 3).bit_length() - 1)
    positions = _find_candidate_positions(texts, window, reach)
    repeated_ranges = _find_repeated_ranges(
        _deduplicate_excerpts(positions, texts), window, reach, max_route_excerpts
    )
    matches = split_join(
        positions.withColumnRenamed("start", "place"), repeated_ranges, ["digest"]
    )
    spans = matches.selectExpr(
        "doc", "place + start AS start", "place + end + stretch AS end"
    )
    if min_words is not None:
        spans = spans.union(_find_short_passages(texts, window, min_words))
    return _collect_merged_spans(spans, "spans")


def _with_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Add each text's repeated ``spans`` and the ``gaps`` between them."""
    joined = texts.join(spans.hint("shuffle_hash"), "doc", "left").withColumn(
        "spans", F.nvl("spans", F.array())
    )
    starts = "array_prepend(spans.end, 0)"
    ends = "array_append(spans.start, length(bytes))"
    return joined.withColumn(
        "gaps",
        F.expr(f"zip_with({starts}, {ends}, (start, end) -> struct(start, end))"),
    )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    max_route_excerpts: int = MAX_ROUTE_EXCERPTS,
    min_words: int | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the repeated ``spans`` and the ``kept`` bytes of each UTF-8 encoded text.

    A byte is repeated if it is part of a substring of ``min_bytes`` bytes that also occurs at another position in any
    text, including overlapping occurrences. Spans are maximal, sorted, zero-based ``[start, end)`` ranges. Each input
    row produces one output row and counts as an occurrence regardless of id, so duplicate rows repeat each other.
    Null text is treated as empty. Texts are never truncated, other columns are ignored, and empty input returns no rows.

    With ``min_words``, an extra ``passages`` column holds the union of the spans and all byte-identical repeated
    n-grams of that many whole words, regardless of byte length. ``spans`` and ``kept`` are unaffected.

    Duplicate excerpts are identified by 128-bit digests. ``max_route_excerpts`` bounds per-task memory and never
    changes the result. The texts are shuffled once, into a scratch table from which the result is read.
    """
    _validate_lengths(min_bytes, min_words)
    texts = materialise_bucketed(_select_keyed_texts(docs), "doc", sized_like=docs)
    spans = _find_spans_by_text(texts, min_bytes, max_route_excerpts)
    columns = [
        "doc.doc_id",
        "bigint(length(bytes)) AS n_bytes",
        "spans",
        "binary(kept) AS kept",
    ]
    if min_words is not None:
        spans = _with_passages(spans, texts, min_bytes, min_words)
        columns.append("nvl(passages, array()) AS passages")
    parts = _transform_with_bytes(
        "gaps", lambda text, gap: _slice_bytes(text, gap.start, gap.end).cast("string")
    )
    return (
        _with_spans(texts, spans)
        .withColumn("kept", F.array_join(parts, ""))
        .selectExpr(*columns)
    )


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, min_words: int | None = None
) -> DataFrame:
    """Remove the spans reported by ``find_repeats`` from ``text``, preserving all other columns.

    With ``min_words``, byte-identical repeated n-grams of that many whole words are also removed, regardless of
    byte length. Words are delimited by ASCII whitespace.

    A character partly covered by a span is removed entirely. Documents left blank by the removal are dropped.
    Documents without repeats are returned unchanged, even if their text is null or empty.
    """

    def align_to_char_boundary(text: Column, position: Column, step: int) -> Column:
        boundary = position + 3 * step
        for distance in (2, 1, 0):
            offset = position + distance * step
            is_continuation_byte = _slice_bytes(text, offset, offset + 1).between(
                b"\x80", b"\xbf"
            )
            boundary = F.when(is_continuation_byte, boundary).otherwise(offset)
        return boundary

    def extract_gap_text(text: Column, gap: Column) -> Column:
        return _slice_bytes(
            text,
            align_to_char_boundary(text, gap.start, 1),
            align_to_char_boundary(text, gap.end, -1),
        ).cast("string")

    _validate_lengths(min_bytes, min_words)
    spans = _find_spans_by_text(
        _select_keyed_texts(docs), min_bytes, MAX_ROUTE_EXCERPTS, min_words
    )
    # Nest the passthrough columns in a struct to avoid name collisions with intermediate columns.
    other_cols = [docs[i] for i, name in enumerate(docs.columns) if name != "text"]
    passthrough = F.struct(*other_cols, docs.text.isNotNull().alias("text")).alias(
        "carried"
    )
    df = _with_spans(_select_keyed_texts(docs, passthrough), spans)
    remaining_text = F.when(
        F.col("carried.text"),
        F.array_join(_transform_with_bytes("gaps", extract_gap_text), ""),
    )
    df = df.withColumn("left", remaining_text).filter(
        (F.size("spans") == 0) | F.col("left").rlike(r"\S")
    )
    return df.select(
        [
            (F.col("left") if name == "text" else df.carried[name]).alias(name)
            for name in docs.columns
        ]
    )
