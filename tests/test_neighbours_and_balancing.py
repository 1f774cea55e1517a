"""Tests for nearest-neighbour search against a brute-force reference, and for SMOTE oversampling."""

import numpy as np
import pytest

from lapsewatch.jobs.datasets import build_development_set, write_balanced_set
from lapsewatch.ml import cells
from lapsewatch.ml.balancing import oversampled
from lapsewatch.ml.neighbours import near_neighbours, nearest_neighbours
from lapsewatch.ml.regions import RegionTree, squared_distances
from lapsewatch.plans import datasets, datasets_sql
from lapsewatch.sources.tables import read_panel_and_lexicon
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    make_df,
    make_synthetic_panel,
)

POINTS_SCHEMA = {"id": "bigint", "numbers": "array<double>", "slots": "array<int>"}


def random_points(n_points, levels, decimals):
    """Generate points with skewed and missing categories, tied numeric values and about one third duplicates."""
    rng = np.random.default_rng(5)
    numbers = rng.beta(5, 2, (n_points, 4)).round(decimals)
    slots = (
        np.minimum(rng.geometric(0.4, (n_points, len(levels))), levels)
        - 1
        + np.cumsum([0, *levels[:-1]])
    )
    slots[rng.random(slots.shape) < 0.05] = -1
    is_duplicate = rng.random(n_points) < 1 / 3
    numbers[is_duplicate] = numbers[0]
    slots[is_duplicate] = slots[0]
    return rng.permutation(n_points * 3)[:n_points] - 10, numbers, slots


def brute_force_neighbours(ids, numbers, slots):
    one_hot = (slots[:, :, None] == np.arange(slots.max() + 1)).any(axis=1)
    dense = np.hstack([numbers, one_hot])
    nearest = {}
    for point_id, point in zip(ids, dense):
        sq_dist = np.square(dense - point).sum(axis=1)
        order = [
            index
            for index in np.lexsort((ids, sq_dist.round(9)))[:6]
            if ids[index] != point_id
        ][:5]
        nearest |= {
            (point_id, rank): (ids[index], sq_dist[index] ** 0.5)
            for rank, index in enumerate(order, start=1)
        }
    return nearest


def search(spark, ids, numbers, slots, search_fn, cell_size):
    records = [
        dict(zip(POINTS_SCHEMA, values))
        for values in zip(ids.tolist(), numbers.tolist(), slots.tolist())
    ]
    pairs = search_fn(
        make_df(spark, POINTS_SCHEMA, records), "id", cell_size=cell_size
    ).collect()
    neighbours = {
        (row.id, row.ranking): (row.neighbour_id, row.distance) for row in pairs
    }
    assert len(neighbours) == len(pairs)
    return neighbours


@pytest.mark.parametrize(
    ("n_points", "levels", "decimals", "cell_size"),
    [
        (3000, (12, 3, 2), 6, 150),
        (3000, (2,), 1, 100),
        (600, (40, 5), 2, 5000),
        (4, (2,), 2, 2),
        (1, (2,), 2, 10),
    ],
    ids=["many cells", "ties", "one cell", "fewer than six", "alone"],
)
def test_exact_search_matches_brute_force(spark, n_points, levels, decimals, cell_size):
    session = spark.newSession()
    points = random_points(n_points, levels, decimals)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "97")
    actual = search(session, *points, nearest_neighbours, cell_size)
    expected = brute_force_neighbours(*points)
    assert {key: pair[0] for key, pair in actual.items()} == {
        key: pair[0] for key, pair in expected.items()
    }
    assert [actual[key][1] for key in expected] == pytest.approx(
        [pair[1] for pair in expected.values()], abs=1e-12
    )


@pytest.mark.parametrize("from_sample", [True, False])
def test_pruning_keeps_every_region_with_a_point_within_radius(from_sample):
    rng = np.random.default_rng(9)
    for _ in range(100):
        numbers = rng.normal(size=(300, 3)).round(rng.integers(0, 3))
        points = np.hstack(
            [numbers, rng.integers(-1, rng.integers(1, 6, size=2), (300, 2))]
        )
        tree = RegionTree(
            points[:100] if from_sample else points, 3, 10, 2, from_sample
        )
        squared_radii = rng.choice([0.0, 0.05, 1.0, 2.0, 3.5], len(points))
        in_radius = squared_distances(points, points, 3) <= squared_radii[:, None]
        queries_by_leaf = dict(tree.within(points, squared_radii))
        for leaf, members in tree.homes(points):
            assert set(np.flatnonzero(in_radius[:, members].any(axis=1))) <= set(
                queries_by_leaf[leaf]
            )


@pytest.mark.parametrize("levels", [(12, 3, 2), (1,)])
def test_approximate_search_has_high_recall(spark, levels):
    points = random_points(4000, levels, 6)
    actual = search(spark, *points, near_neighbours, 300)
    expected = brute_force_neighbours(*points)
    assert actual.keys() == expected.keys()
    assert (
        np.mean(
            [
                dist <= expected[point_id, 5][1] + 1e-9
                for (point_id, _), (_, dist) in actual.items()
            ]
        )
        > 0.95
    )


def test_splitting_cells_on_executors_bounds_size_and_preserves_results(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "FAN_OUT", 4)
    monkeypatch.setattr(cells, "_POINTS_PER_TASK", 500)
    points = random_points(4000, (3, 2), 6)
    expected = brute_force_neighbours(*points)
    exact, approx = (
        search(spark, *points, search_fn, 100)
        for search_fn in (nearest_neighbours, near_neighbours)
    )
    assert {key: pair[0] for key, pair in exact.items()} == {
        key: pair[0] for key, pair in expected.items()
    }
    assert approx.keys() == expected.keys()
    assert (
        np.mean(
            [
                dist <= expected[point_id, 5][1] + 1e-9
                for (point_id, _), (_, dist) in approx.items()
            ]
        )
        > 0.9
    )

    df = spark.range(20_000).selectExpr(
        "id", "array(double(id)) AS point", "1 AS n_numeric"
    )
    sizes = (
        cells.CellPartitioner(df, 6, 400)
        .route(df, cells.to_home)
        .groupBy("cell")
        .count()
        .toPandas()["count"]
    )
    assert sizes.sum() == 20_000 and sizes.max() < 600


@pytest.mark.parametrize("n_points", [1, 4])
def test_approximate_search_returns_all_neighbours_for_small_inputs(spark, n_points):
    points = random_points(n_points, (2,), 2)
    assert (
        search(spark, *points, near_neighbours, 100).keys()
        == brute_force_neighbours(*points).keys()
    )


def test_approximate_minority_neighbours_have_high_recall(spark, data_dir):
    exact = run_duckdb_query(data_dir, datasets_sql.MINORITY_NEIGHBOURS).to_pandas()
    approx = datasets.approx_minority_neighbours(spark, data_dir).toPandas()
    assert (
        len(approx)
        == len(exact)
        == len(approx.drop_duplicates(["row_id", "neighbour_row_id"]))
    )
    assert (
        approx.distance
        <= approx.row_id.map(exact.groupby("row_id").distance.max()) + 1e-9
    ).mean() > 0.95


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_smote_balances_classes_and_interpolates_between_exact_neighbours(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    synthetic = datasets.smote_oversampling(spark, folder).toPandas()
    matrix = run_duckdb_query(folder, datasets_sql.MODEL_MATRIX).to_pandas()
    points = matrix.pivot(
        index="row_id", columns="feature", values="feature_value"
    ).fillna(0)
    pairs = run_duckdb_query(folder, datasets_sql.MINORITY_NEIGHBOURS).to_pandas()
    labels = (
        run_duckdb_query(
            folder, "SELECT churn FROM guest_panel WHERE year(ref_date) < 2025"
        )
        .to_pandas()
        .churn
    )

    assert sorted(synthetic.synthetic_id) == list(
        range(1, len(labels) - 2 * labels.sum() + 1)
    )
    assert (synthetic.churn == 1).all() and synthetic.gap.between(
        0, 1, inclusive="left"
    ).all()
    assert synthetic.gap.mean() == pytest.approx(0.5, abs=1 / len(synthetic) ** 0.5)
    assert synthetic.base_row_id.nunique() > 0.8 * labels.sum()
    assert set(zip(synthetic.base_row_id, synthetic.neighbour_row_id)) <= set(
        zip(pairs.row_id, pairs.neighbour_row_id)
    )
    for row in synthetic.itertuples():
        base = points.loc[row.base_row_id]
        neighbour = points.loc[row.neighbour_row_id]
        expected = (base + row.gap * (neighbour - base)).loc[lambda values: values != 0]
        assert list(row.feature_names) == sorted(expected.index)
        np.testing.assert_allclose(
            row.feature_values, expected.sort_index(), atol=1e-12
        )


def test_training_vectors_match_model_matrix_plus_smote_samples(spark, awkward_dir):
    training = build_development_set(*read_panel_and_lexicon(spark, awkward_dir))
    names = [
        row.feature for row in sorted(training.preparation.feature_table().collect())
    ]
    with training.vectors(oversampled) as examples:
        vectors = [
            (row.label, row.features.indices, row.features.values)
            for row in examples.rows.collect()
        ]
    actual = [
        (label, sorted(zip([names[i] for i in indices], values)))
        for label, indices, values in vectors
    ]

    matrix = datasets.model_matrix(spark, awkward_dir).join(
        training.points.select("row_id", "churn"), "row_id"
    )
    real_samples = (
        matrix.where("feature_value <> 0").toPandas().groupby(["row_id", "churn"])
    )
    expected = [
        (label, sorted(zip(group.feature, group.feature_value)))
        for (_, label), group in real_samples
    ]
    for row in datasets.smote_oversampling(spark, awkward_dir).collect():
        expected.append((row.churn, list(zip(row.feature_names, row.feature_values))))
    assert sorted(actual) == sorted(expected)


def test_oversampling_supports_high_cardinality_categories(
    spark, awkward_dir, tmp_path
):
    panel = make_synthetic_panel(
        spark, 110_000, hotel_name="string(id)", churn="int(id % 1000 = 1)"
    )
    balanced = write_balanced_set(
        panel, read_panel_and_lexicon(spark, awkward_dir)[1], str(tmp_path)
    )
    assert dict(balanced.groupBy("churn").count().collect()) == {0: 109_890, 1: 109_890}
    for endpoint in ("base", "neighbour"):
        assert (
            balanced.where(
                f"NOT array_contains(feature_names, 'hotel_name=' || {endpoint}.row_id)"
            ).count()
            == 0
        )


def test_smote_is_independent_of_physical_plan(spark, at_scale, awkward_dir):
    assert_same_rows(
        *(
            datasets.smote_oversampling(session, awkward_dir)
            for session in (spark, at_scale)
        )
    )


@pytest.mark.parametrize(
    ("n_stayed", "expected"),
    [(6, {0: 234, 1: 234}), (5, {0: 5, 1: 235}), (0, {1: 240})],
)
def test_written_dataset_is_balanced_unless_minority_is_too_small(
    spark, awkward_dir, tmp_path, n_stayed, expected
):
    panel, lexicon = read_panel_and_lexicon(spark, awkward_dir)
    retained_ids = [
        row.row_id for row in panel.orderBy("ref_date", "row_id").take(n_stayed)
    ]
    relabelled = panel.withColumn(
        "churn", (~panel.row_id.isin(retained_ids)).cast("int")
    )
    assert (
        dict(
            write_balanced_set(relabelled, lexicon, str(tmp_path))
            .groupBy("churn")
            .count()
            .collect()
        )
        == expected
    )
