"""Test multiprobe LSH search against brute-force search."""

from itertools import product

import numpy as np
import pytest

from lapsewatch.llm import queries
from lapsewatch.llm.multiprobe import PStableLSH, iter_candidates
from lapsewatch.llm.vector_search import (
    build_index,
    exact_neighbours,
    nearest_neighbours,
    recall,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    sort_rows,
    read_table_rows,
    collect_sorted,
    with_conflicting_columns,
)


def make_vector_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def assert_same_ranking(actual, expected):
    actual, expected = collect_sorted(actual), sort_rows(expected)
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in expected], abs=1e-14
    )


def test_probes_are_ordered_by_distance_from_query():
    lsh = PStableLSH(dimension=8, width=1.0, n_tables=1, n_hashes=5, n_probes=20)
    query = np.random.default_rng(1).standard_normal((1, 8))
    (key,), (bucket_offsets,) = (part[0] for part in lsh._locate(query))
    perturbations = np.array(list(product([-1, 0, 1], repeat=5)))
    costs = (
        (perturbations < 0) * bucket_offsets**2
        + (perturbations > 0) * (1 - bucket_offsets) ** 2
    ).sum(axis=1)
    expected = (key + perturbations @ lsh._drawn[2][0, 1:]).astype(np.int32)[
        np.argsort(costs)[:20]
    ]
    assert lsh.probes(query)[0].tolist() == expected.tolist()


def test_clustered_vectors_have_high_recall_with_few_candidates(at_scale):
    rng = np.random.default_rng(2)
    points = np.repeat(
        rng.standard_normal((200, 32)), 10, axis=0
    ) + 0.3 * rng.standard_normal((2000, 32))
    vectors = make_vector_df(at_scale, list(enumerate(points.tolist())))
    index = build_index(vectors, k=5)
    query_vectors = vectors.filter("vec_id % 10 = 0")
    neighbours = nearest_neighbours(index, query_vectors, k=5, shard_numbers=10_000)
    assert recall(neighbours, exact_neighbours(vectors, query_vectors, k=5)) >= 0.9
    candidates = iter_candidates(
        index.hashes.keys(points), index.hashes.probes(points[::10])
    )
    assert np.mean([len(rows) for rows in candidates]) < 0.05 * len(points)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = list(
        enumerate(
            [[1.0, 0.0]] * 8 + [[-1e200, 1e200], [1e-200, 3e-200]] + invalid_vectors
        )
    )
    vectors = make_vector_df(
        spark, [*rows, rows[0], (None, [1.0, 0.0]), (99, [1.0, 0.0, 0.0])]
    )
    neighbours = nearest_neighbours(
        build_index(vectors, k=12), vectors, k=12, shard_numbers=8
    )
    assert_same_ranking(neighbours, brute_force.nearest(rows, range(len(rows)), 12))


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_neighbours_without_other_vectors(spark, rows):
    vectors = make_vector_df(spark, rows)
    assert (
        collect_sorted(nearest_neighbours(build_index(vectors, k=5), vectors, k=5))
        == []
    )


def test_query_reaches_90_percent_recall_with_exact_scores(spark, large_dir):
    vectors = read_table_rows(large_dir, "embeddings", "vec_id", "embedding")
    expected = {
        (q, i): score
        for q, _, i, score in brute_force.nearest(
            vectors, range(0, len(vectors), 50), 5
        )
    }
    actual = {
        (q, i): score
        for q, _, i, score in collect_sorted(
            queries.embedding_neighbours(spark, large_dir)
        )
    }
    hits = actual.keys() & expected.keys()
    assert len(actual) == len(expected) and len(hits) >= 0.9 * len(expected)
    assert all(
        actual[pair] == pytest.approx(expected[pair], abs=1e-14) for pair in hits
    )
