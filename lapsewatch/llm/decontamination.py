"""Detect benchmark text in a training corpus using a distributed positional inverted index.

The index is partitioned by document: each stored row is one *segment*, holding the posting lists for a few megabytes
of text. It is built without a shuffle, and even the most frequent word's posting list is bounded by the segment size.
A stored index can be reused for any number of benchmarks, each matched against the segments in bounded-size blocks.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.batches import list_array, split_batches
from lapsewatch.llm.postings import Phrases, SegmentSearcher, build_inverted_index
from lapsewatch.llm.staging import (
    filter_by_ids,
    corpus_bytes,
    merge_spans,
    cache_per_worker,
    staged,
    stored,
    text_or_empty,
)
from lapsewatch.operators.ordering import with_running_totals

SEGMENT_BYTES = 4 << 20
BLOCK_BYTES = 2 << 20
_SEGMENT_SCHEMA = "doc_ids array<long>, n_words array<int>, terms array<binary>, frequencies array<int>, postings array<int>"
# Each segment row is several megabytes, so Parquet must check its page size after every row and keep row groups small.
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.block.size": str(8 << 20),
}


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> DataFrame:
    """Index every word of every row, write the index to ``path`` or scratch storage, and return its segments."""

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", segment_bytes):
            columns = {
                "doc_ids": batch["doc_id"],
                **build_inverted_index(batch["text"]),
            }
            yield pa.record_batch(
                {
                    name: list_array(values, np.array([0, len(values)]))
                    for name, values in columns.items()
                }
            )

    segments = (
        corpus_bytes(docs)
        .mapInArrow(build_segments, _SEGMENT_SCHEMA)
        .withColumn("segment", F.monotonically_increasing_id())
    )
    return stored(segments, path, **_LARGE_ROW_PARQUET_OPTIONS)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[pa.Table]:
    """Yield distinct benchmark items in blocks of at most ``block_bytes`` plus one item. Yields at least one block."""
    items = benchmark.select(
        F.col("item_id").cast("string"), text_or_empty().cast("binary").alias("text")
    )
    items = items.distinct().withColumn(
        "size", F.expr("length(text) + nvl(length(item_id), 0) + 16")
    )
    total_bytes = items.agg(F.sum("size")).first()[0] or 0
    if total_bytes <= block_bytes:
        yield items.toArrow()
        return
    bucketed_items = with_running_totals(items, [], ["item_id", "text"], ["size"])
    bucketed_items = stored(
        bucketed_items.selectExpr(
            "item_id", "text", f"size_through div {block_bytes} AS block"
        )
    )
    for block_id in range(total_bytes // block_bytes + 1):
        yield bucketed_items.filter(F.col("block") == block_id).toArrow()


def _find_block_matches(
    index: DataFrame, items: pa.Table, window: int, slop: int
) -> DataFrame:
    def build_phrases(item_ids: pa.Array, texts: pa.Array) -> tuple[pa.Array, Phrases]:
        return item_ids, Phrases.of_windows(texts, window)

    get_cached_block = cache_per_worker(
        index.sparkSession,
        build_phrases,
        items["item_id"].combine_chunks(),
        items["text"].combine_chunks(),
    )

    def search_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids, phrases = get_cached_block()
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            doc_ids, n_words, terms, frequencies, postings = (
                column.flatten() for column in row.columns[1:]
            )
            searcher = SegmentSearcher(
                n_words.to_numpy(), terms, frequencies.to_numpy(), postings.to_numpy()
            )
            for text_indices, item_indices, starts, ends, n_skipped in searcher.matches(
                phrases, slop
            ):
                key_columns = {
                    "segment": np.full(len(text_indices), row["segment"][0].as_py()),
                    "text_no": text_indices,
                }
                match_columns = {
                    "item_id": item_ids.take(item_indices),
                    "start": starts,
                    "end": ends,
                    "n_skipped": n_skipped,
                }
                yield pa.record_batch(
                    {
                        **key_columns,
                        "doc_id": doc_ids.take(text_indices),
                        **match_columns,
                    }
                )

    schema = "segment long, text_no long, doc_id long, item_id string, start long, end long, n_skipped long"
    return index.select(
        "segment", "doc_ids", "n_words", "terms", "frequencies", "postings"
    ).mapInArrow(search_segments, schema)


def find_matches(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find every occurrence of ``window`` consecutive words from a benchmark item (``item_id``, ``text``).

    Each result has ``doc_id``, ``item_id`` as a string, and the zero-based word range ``[start, end)`` in the document.
    ``segment`` and ``text_no`` identify the indexed row. A ``slop`` of 0 matches exact phrases. Higher values allow
    proximity matches: starting from an occurrence of the first word, each subsequent word is matched greedily at its
    next position, and the number of intervening words, ``n_skipped``, must not exceed ``slop``. Items shorter than
    ``window`` are matched in full, items without words match nothing, and duplicate items count once.
    """
    if window < 1 or slop < 0:
        raise ValueError("a window needs a word, and slop must not be negative")
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    return reduce(
        DataFrame.union,
        (stored(_find_block_matches(index, items, window, slop)) for items in blocks),
    )


def contamination(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Report ``doc_id``, ``n_words``, ``n_hit``, matched ``spans``, sorted ``item_ids`` and ``contaminated`` per row.

    Every indexed row produces one output row, even if its id is null or duplicated. A null text has no words. Items
    that share an id are listed once; items with a null id count toward hits but are not listed. Other columns are
    ignored. An empty corpus produces no rows, and an empty benchmark flags no documents.
    """
    join_keys = ["segment", "text_no"]
    indexed_docs = index.select(
        "segment",
        F.posexplode(F.arrays_zip("doc_ids", "n_words")).alias("text_no", "text"),
    )
    spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    hits = (
        merge_spans(matches, join_keys)
        .groupBy(join_keys)
        .agg(F.expr("sum(end - start) AS n_hit"), spans)
    )
    matched_items = matches.groupBy(join_keys).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    return indexed_docs.join(
        hits.join(matched_items, join_keys), join_keys, "left"
    ).selectExpr(
        "text.doc_ids AS doc_id",
        "bigint(text.n_words) AS n_words",
        "nvl(n_hit, 0) AS n_hit",
        "nvl(spans, array()) AS spans",
        "nvl(item_ids, array()) AS item_ids",
        "n_hit IS NOT NULL AS contaminated",
    )


@staged
def measure_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Build a temporary index of the documents and return the ``contamination`` report for one benchmark."""
    index = build_index(docs)
    return contamination(index, find_matches(index, benchmark, window, slop))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that contain a benchmark window, preserving all columns.

    Rows that share an id are all dropped if any is contaminated. Rows with a null id cannot be verified as clean
    and are also dropped.
    """
    contaminated_docs = measure_contamination(docs, benchmark, window, slop).filter(
        "contaminated"
    )
    return filter_by_ids(docs.dropna(subset="doc_id"), contaminated_docs, "left_anti")
