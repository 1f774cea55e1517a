"""Test the corpus queries against their DuckDB equivalents on the sample tables and an edge-case corpus."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapsewatch.llm import queries, queries_sql
from lapsewatch.operators import joins
from tests.llm.corpora import make_edge_case_texts, random_words
from tests.support import assert_same_rows, run_duckdb_query

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.near_duplicate_groups,
            queries_sql.NEAR_DUPLICATE_GROUPS,
            id="near duplicates",
        ),
        pytest.param(
            queries.repeated_passages, queries_sql.REPEATED_PASSAGES, id="repeats"
        ),
        pytest.param(
            queries.benchmark_contamination,
            queries_sql.BENCHMARK_CONTAMINATION,
            id="contamination",
        ),
    ],
)


@pytest.fixture
def crowded_dir(tmp_path):
    """Write a skewed synthetic corpus: edge cases, many exact and near duplicates, and a widely repeated passage."""
    rng = random.Random(2)
    original, passage = (" ".join(random_words(rng, 120)) for _ in range(2))
    near_duplicates = [f"{original} variant{i}" for i in range(60)]
    texts_with_passage = [
        " ".join([*random_words(rng, 100), passage, *random_words(rng, 30)])
        for _ in range(300)
    ]
    texts = [
        *make_edge_case_texts(50),
        *[original] * 200,
        *near_duplicates,
        *texts_with_passage,
    ]
    benchmark_texts = [None, "", "THE", passage[:100], original[-70:].upper()]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"item_id": range(7, 12), "text": benchmark_texts}),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


@parametrize_queries
def test_matches_duckdb_on_sample_tables(spark, data_dir, query, sql):
    assert_same_rows(query(spark, data_dir), run_duckdb_query(data_dir, sql))


@parametrize_queries
def test_matches_duckdb_on_skewed_edge_case_corpus_with_salted_joins(
    at_scale, crowded_dir, monkeypatch, query, sql
):
    monkeypatch.setattr(joins, "MIN_ROWS_PER_SALT", 1)
    assert_same_rows(query(at_scale, crowded_dir), run_duckdb_query(crowded_dir, sql))
