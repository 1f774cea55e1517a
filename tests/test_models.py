"""Tests for splits, training and experiments: invariants, brute-force comparisons and holdout performance."""

import math
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import functions as F

from lapsewatch.columns import MODEL_INPUTS, NUMERIC_INPUTS
from lapsewatch.jobs import experiments
from lapsewatch.jobs.datasets import build_development_set, write_splits
from lapsewatch.jobs.scoring import newest_scores
from lapsewatch.jobs.training import publish_tree, train_and_publish
from lapsewatch.ml import clustering, fitting, splits
from lapsewatch.ml.balancing import oversampled, weighted
from lapsewatch.ml.exact_tree import fit_exact_tree
from lapsewatch.ml.fitting import fit_tree, with_probability
from lapsewatch.ml.inputs import ModelInputs
from lapsewatch.ml.inspection import compare_versions
from lapsewatch.ml.logistic import fit_logistic
from lapsewatch.ml.preparation import Preparation
from lapsewatch.ml.registry import load_latest_model, load_registry
from lapsewatch.operators.panel import get_latest_snapshot
from lapsewatch.operators.sentiment import with_sentiment
from lapsewatch.plans import datasets, datasets_sql, models, scoring_sql, study_sql
from lapsewatch.sources.schemas import SchemaError
from lapsewatch.sources.tables import read_panel_and_lexicon, read_table
from lapsewatch.sources.versions import VersionedStore, read_published
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    make_synthetic_panel,
    pairwise_auc,
)


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return read_panel_and_lexicon(spark, awkward_dir)


def with_flipped_labels(panel, condition):
    return panel.withColumn(
        "churn", F.when(condition, 1 - panel.churn).otherwise(panel.churn)
    )


def dense_matrix(folder):
    matrix = run_duckdb_query(folder, datasets_sql.MODEL_MATRIX).to_pandas()
    return matrix.pivot(
        index="row_id", columns="feature", values="feature_value"
    ).fillna(0)


def assert_about_one_fifth_selected(mask):
    assert abs(mask.sum() - len(mask) / 5) <= 2 * math.sqrt(len(mask)) + 1


def test_split_has_exact_size_and_is_proportional_across_snapshots_and_classes(
    spark, data_dir
):
    pdf = datasets.train_test_oot_split(spark, data_dir).toPandas()
    assert ((pdf.split_name == "oot") == (pdf.ref_date == pdf.ref_date.max())).all()
    development = pdf[pdf.split_name != "oot"]
    assert (development.split_name == "test").sum() == math.ceil(len(development) / 5)
    for _, group in (*development.groupby("ref_date"), *development.groupby("churn")):
        assert_about_one_fifth_selected(group.split_name == "test")


def test_write_splits_preserves_columns_and_respects_test_share_and_seed(
    awkward, tmp_path
):
    panel = awkward[0]
    path = str(tmp_path)
    first, reseeded = (
        write_splits(panel, path, test_share=0.55, seed=seed) for seed in (1, 2)
    )
    assert_same_rows(first.drop("split_name"), panel)
    assert_same_rows(
        write_splits(panel.repartition(7), path, test_share=0.55, seed=1), first
    )
    assert first.where("split_name = 'test'").count() == 132
    assert first.exceptAll(reseeded).count() > 0


@pytest.mark.parametrize("size", [0, 1, 12_345, 50_000])
def test_sample_size_is_exact_with_multiple_histogram_passes(spark, monkeypatch, size):
    monkeypatch.setattr(splits, "_ROWS_SORTED_AT_ONCE", 2)
    df = spark.range(50_000).toDF("row_id")
    assert (
        df.where(splits.exact_sample_condition(df, lambda _: size, 42, "test")).count()
        == size
    )


def test_folds_are_grouped_by_guest_and_similar_in_size(spark, data_dir):
    guests = (
        datasets.guest_grouped_folds(spark, data_dir)
        .toPandas()
        .drop_duplicates(["user_id", "fold"])
    )
    assert guests.user_id.is_unique
    for fold in range(5):
        assert_about_one_fifth_selected(guests.fold == fold)


def test_published_tree_meets_holdout_auc_threshold_and_scores_match_after_reload(
    spark, large_dir, tmp_path
):
    panel, lexicon = read_panel_and_lexicon(spark, large_dir)
    version = train_and_publish(panel, lexicon, str(tmp_path))
    scores = version.read("scores").toPandas()
    metrics = version.read("metrics").toPandas().set_index("split_name")
    curves = (
        version.read("roc_curves")
        .toPandas()
        .sort_values("point_no")
        .groupby("split_name")
    )

    assert scores.churn_score.between(0, 1).all() and scores.churn_score.nunique() <= 32
    for split_name, group in scores.groupby("split_name"):
        auc = pairwise_auc(group)
        curve = curves.get_group(split_name)
        assert auc > 0.75
        assert [
            metrics.auc[split_name],
            np.trapezoid(curve.tpr, curve.fpr),
        ] == pytest.approx([auc, auc])
        assert metrics.accuracy[split_name] == pytest.approx(
            (group.predicted == group.churn).mean()
        )
    assert version.read("importances").toPandas().importance.is_monotonic_decreasing
    assert dict(version.read("parameters").collect())["max_depth"] == "5"
    score = (
        load_latest_model(load_registry(spark, str(tmp_path)))
        .tree.score()
        .alias("churn_score")
    )
    reloaded = with_sentiment(panel, lexicon).select("row_id", score)
    assert_same_rows(reloaded, version.read("scores").select("row_id", "churn_score"))


def test_scores_are_independent_of_holdout_labels_partitioning_and_plan(
    spark, at_scale, awkward_dir, awkward, tmp_path
):
    first = train_and_publish(*awkward, str(tmp_path))
    holdout_ids = [
        row.row_id
        for row in first.read("scores").where("split_name <> 'train'").collect()
    ]
    panel, lexicon = read_panel_and_lexicon(at_scale, awkward_dir)
    flipped_panel = with_flipped_labels(
        panel, panel.row_id.isin(holdout_ids)
    ).repartition(5)
    second = train_and_publish(flipped_panel, lexicon, str(tmp_path))
    assert_same_rows(
        second.read("scores").drop("churn"), first.read("scores").drop("churn")
    )
    assert sorted(
        row.model_version for row in load_registry(spark, str(tmp_path)).collect()
    ) == ["1", "2"]


def test_training_queries_agree_on_auc_per_split(spark, awkward_dir):
    scores = models.train_and_register_model(spark, awkward_dir).toPandas()
    auc_by_split = dict(
        models.trained_model_metrics(spark, awkward_dir)
        .select("split_name", "auc")
        .collect()
    )
    assert auc_by_split == pytest.approx(
        {name: pairwise_auc(group) for name, group in scores.groupby("split_name")}
    )


def test_training_rejects_invalid_data_without_publishing(spark, awkward, tmp_path):
    panel = awkward[0]
    train = partial(train_and_publish, lexicon=awkward[1], store_path=str(tmp_path))
    with pytest.raises(SchemaError, match="churn is string"):
        train(panel.withColumn("churn", panel.churn.cast("string")))
    with pytest.raises(ValueError, match="must be 0 or 1"):
        train(panel.withColumn("churn", panel.churn * 2))
    with pytest.raises(
        ValueError, match="infinite values cannot be scaled: avg_comfort"
    ):
        train(panel.fillna({"avg_comfort": math.inf}))
    with pytest.raises(ValueError, match="no rows to train on"):
        train(panel.where("year(ref_date) = 2025"))
    assert not VersionedStore(spark, str(tmp_path)).versions()


def test_shallow_tree_matches_truncated_deep_tree(spark, data_dir):
    training = build_development_set(*read_panel_and_lexicon(spark, data_dir))
    shallow, deep = (fit_tree(training, max_depth=depth).tree for depth in (3, 7))
    assert training.points.where(shallow.score() != deep.cut_to(3).score()).count() == 0


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_decision_rules_reproduce_node_counts(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rules = {
        rule.node_id: rule
        for rule in models.decision_tree_rules(spark, folder).collect()
    }
    pdf = (
        with_sentiment(*read_panel_and_lexicon(spark, folder))
        .where("year(ref_date) < 2025")
        .toPandas()
    )
    rows_by_node = {1: pdf.fillna(pdf[list(NUMERIC_INPUTS)].median())}
    leaves = []
    for node_id, rule in sorted(rules.items()):
        node_rows = rows_by_node.pop(node_id)
        assert (rule.n_rows, rule.n_churned) == (len(node_rows), node_rows.churn.sum())
        if rule.feature is None:
            leaves.append(node_rows.assign(churn_score=rule.churn_score))
            continue
        right_mask = (
            node_rows[rule.feature] > rule.threshold
            if rule.category is None
            else node_rows[rule.feature] == rule.category
        )
        rows_by_node |= {
            2 * node_id: node_rows[~right_mask],
            2 * node_id + 1: node_rows[right_mask],
        }
    assert not rows_by_node and max(rules) < 64 and rules[1].churn_score == 0.5
    assert pairwise_auc(pd.concat(leaves)) > 0.7


def test_importances_cover_all_features_and_rank_best_split_feature_in_top_three(
    spark, large_dir
):
    ranked = (
        models.feature_importance(spark, large_dir).toPandas().sort_values("ranking")
    )
    names = run_duckdb_query(
        large_dir, f"SELECT DISTINCT feature FROM ({datasets_sql.MODEL_MATRIX})"
    )["feature"]
    gains = (
        run_duckdb_query(large_dir, study_sql.BEST_CHURN_CUTOFFS)
        .to_pandas()
        .set_index("feature")
        .gain
    )
    assert sorted(ranked.feature) == sorted(names.to_pylist())
    assert (
        ranked.importance.sum() == pytest.approx(1)
        and ranked.importance.is_monotonic_decreasing
    )
    assert gains[gains.index.isin(MODEL_INPUTS)].idxmax() in set(ranked.feature[:3])


def test_depth_selection_picks_best_auc_without_label_leakage(spark, awkward, tmp_path):
    panel, lexicon = awkward
    original = experiments.select_depth(panel, lexicon, str(tmp_path))
    scores = original.toPandas()
    metrics = read_published(spark, str(tmp_path), "metrics").collect()
    auc_by_depth = {
        depth: pairwise_auc(group) for depth, group in scores.groupby("max_depth")
    }
    assert (
        scores.chosen == (scores.max_depth == max(auc_by_depth, key=auc_by_depth.get))
    ).all() and len(metrics) == 9
    for row in metrics:
        fold_scores = scores[
            (scores.max_depth == row.max_depth) & (scores.fold == row.fold)
        ]
        assert (
            row.auc == pytest.approx(pairwise_auc(fold_scores))
            and fold_scores.churn_score.nunique() <= 2**row.max_depth
        )

    flipped_panel = with_flipped_labels(
        splits.with_fold(panel, 3), F.col("fold") == 0
    ).drop("fold")
    rescored = experiments.select_depth(flipped_panel, lexicon, str(tmp_path))
    assert_same_rows(
        *(df.where("fold = 0").drop("churn", "chosen") for df in (rescored, original))
    )


def test_backtest_meets_out_of_time_auc_threshold(spark, large_dir):
    scores = models.walk_forward_backtest(spark, large_dir).toPandas()
    dates = (
        read_table(spark, large_dir, "guest_panel")
        .select("ref_date")
        .toPandas()
        .ref_date
    )
    assert len(scores) == (dates > dates.min()).sum()
    for ref_date, group in scores.groupby("ref_date"):
        assert set(group.n_train) == {(dates < ref_date).sum()}
        assert pairwise_auc(group) > 0.72 and group.churn_score.nunique() <= 32


def test_backtest_skips_single_class_training_sets_and_has_no_lookahead(
    awkward, tmp_path
):
    panel = awkward[0]
    run = partial(experiments.backtest, lexicon=awkward[1], path=str(tmp_path))
    panel = panel.where("year(ref_date) > 2022 OR churn = 0")
    scores = run(panel)
    assert {row.ref_date.year for row in scores.collect()} == {2024, 2025}
    rescored = run(
        with_flipped_labels(panel, F.year("ref_date") == 2024).where(
            "year(ref_date) < 2025"
        )
    )
    assert_same_rows(
        rescored.drop("churn"), scores.where("year(ref_date) = 2024").drop("churn")
    )
    assert run(panel.where("churn = 0")).count() == 0


def test_class_balancing_strategies_increase_mean_score_and_meet_auc_threshold(
    spark, large_dir, tmp_path
):
    panel, lexicon = read_panel_and_lexicon(spark, large_dir)
    scores = dict(
        iter(
            experiments.compare_balancing(panel, lexicon, str(tmp_path))
            .toPandas()
            .groupby("strategy")
        )
    )
    n_retained, n_churned = (
        panel.where(f"year(ref_date) < 2025 AND churn = {label}").count()
        for label in (0, 1)
    )
    sizes = {
        "none": n_retained + n_churned,
        "weights": n_retained + n_churned,
        "synthetic": 2 * n_retained,
        "undersample": 2 * n_churned,
    }
    assert {name: group.n_fit.max() for name, group in scores.items()} == sizes
    for metrics in (
        read_published(spark, str(tmp_path), "metrics")
        .where("strategy <> 'none'")
        .collect()
    ):
        group = scores[metrics.strategy]
        assert metrics.auc == pytest.approx(pairwise_auc(group)) and metrics.auc > 0.75
        assert metrics.churn_precision == pytest.approx(
            group.churn[group.churn_score > 0.5].mean()
        )
        assert group.churn_score.mean() > scores["none"].churn_score.mean()


def test_ensembles_meet_auc_threshold_and_scores_match_after_reload(
    spark, large_dir, tmp_path
):
    panel, lexicon = read_panel_and_lexicon(spark, large_dir)
    scores = experiments.challenge_with_ensembles(panel, lexicon, str(tmp_path))
    version = VersionedStore(spark, str(tmp_path)).latest()
    preparation = Preparation.from_tables(
        version.read("numeric_inputs"), version.read("vocabulary")
    )
    latest_snapshot = with_sentiment(get_latest_snapshot(panel), lexicon)
    for kind, model_cls in (
        ("forest", RandomForestClassificationModel),
        ("boosted", GBTClassificationModel),
    ):
        model_scores = scores.where(scores.model_kind == kind).drop("model_kind")
        assert (
            pairwise_auc(model_scores.toPandas()) > 0.8
            and model_scores.select("churn_score").distinct().count() > 32
        )
        reloaded = with_probability(
            latest_snapshot, model_cls.load(f"{version.path}/{kind}"), preparation
        )
        assert_same_rows(reloaded.select(model_scores.columns), model_scores)


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_logistic_regression_converges_to_zero_gradient(
    spark, request, tmp_path, folder
):
    folder = request.getfixturevalue(folder)
    panel, lexicon = read_panel_and_lexicon(spark, folder)
    scores = dict(
        experiments.fit_logistic_baseline(panel, lexicon, str(tmp_path)).collect()
    )
    fit = read_published(spark, str(tmp_path), "fit").first()
    weights = (
        read_published(spark, str(tmp_path), "weights")
        .toPandas()
        .set_index("feature")
        .weight
    )
    labels = pd.Series(
        dict(panel.where("year(ref_date) < 2025").select("row_id", "churn").collect())
    )
    matrix = dense_matrix(folder)

    probability = 1 / (1 + np.exp(-(matrix @ weights + fit.intercept)))
    errors = probability[labels.index] - labels
    gradient = matrix.loc[labels.index].T @ errors / len(labels) + 0.001 * weights
    assert fit.converged and gradient.abs().max() < 1e-11 and abs(errors.mean()) < 1e-11
    assert scores == pytest.approx(probability.drop(labels.index).to_dict(), rel=1e-9)


def test_high_dimensional_logistic_regression_converges_with_fractional_median(
    spark, awkward
):
    categories = {
        "hotel_name": "pmod(hash(id), 3000)",
        "age_group": "pmod(hash(id, 1), 60)",
        "user_gender": "id % 3",
    }
    churn_expr = "int(pmod(hash(id, 2), 10) < if(id % 6 > 3, 6, 1))"
    panel = make_synthetic_panel(
        spark,
        6000,
        n_reviews="if(id % 6 < 4, id % 6 + 1, NULL)",
        churn=churn_expr,
        **categories,
    )
    training = build_development_set(panel, awkward[1])
    model = fit_logistic(training)

    pdf = training.points.toPandas()
    matrix = np.zeros((len(pdf), len(model.weights)))
    matrix[:, :6] = np.stack(pdf.numbers)
    np.put_along_axis(matrix, np.stack(pdf.slots)[:, :3] + 6, 1, axis=1)
    errors = 1 / (1 + np.exp(-(matrix @ model.weights + model.intercept))) - pdf.churn
    gradient = matrix.T @ errors / len(pdf) + 0.001 * np.array(model.weights)
    assert len(model.weights) > 2000 and 0.5 in matrix[:, 5]
    assert model.converged and np.abs(gradient).max() < 1e-11 and model.iterations < 50
    assert not fit_logistic(training, max_passes=2).converged


def test_fractional_median_imputation_is_consistent_between_training_and_scoring(
    spark, awkward
):
    count_expr = "if(id % 6 < 4, id % 6 + 1, NULL)"
    panel = make_synthetic_panel(
        spark, 150, n_reviews=count_expr, churn=f"int(nvl({count_expr}, 3) = 3)"
    )
    training = build_development_set(panel, awkward[1])
    assert (
        training.points.where(fit_tree(training).tree.score() != F.col("churn")).count()
        == 0
    )


def test_node_scores_equal_churn_rate_in_oversampled_data(spark, data_dir):
    training = build_development_set(*read_panel_and_lexicon(spark, data_dir))
    feature_indices = {
        row.feature: row.feature_no
        for row in training.preparation.feature_table().collect()
    }
    with training.vectors(oversampled) as examples:
        labels, matrix = map(
            np.array,
            zip(
                *[
                    (row.label, row.features.toArray())
                    for row in examples.rows.collect()
                ]
            ),
        )
    for path in fit_tree(training).tree.paths():
        mask = np.ones(len(labels), bool)
        for node, child in zip(path, path[1:]):
            name = (
                node.feature
                if node.category is None
                else f"{node.feature}={node.category}"
            )
            mask &= (matrix[:, feature_indices[name]] <= node.threshold) == (
                child.node_id == node.left_node
            )
        assert path[-1].score == pytest.approx(labels[mask].mean())


def exact_tree_by_brute_force(matrix, labels):
    weights = 1 / labels.map(labels.value_counts()).to_numpy()
    churned = labels.to_numpy()
    values = {name: matrix[name].to_numpy() for name in sorted(matrix)}

    def churn_rate(indices):
        return weights[indices] @ churned[indices] / weights[indices].sum()

    def weighted_gini(indices):
        return (
            weights[indices].sum() * 2 * churn_rate(indices) * (1 - churn_rate(indices))
        )

    def build_nodes(node_id, indices):
        candidates = []
        for name, column in values.items() if node_id < 32 else ():
            distinct = np.unique(column[indices])
            for low, high in zip(distinct, distinct[1:]):
                children = (
                    indices[column[indices] <= low],
                    indices[column[indices] > low],
                )
                gain = (
                    weighted_gini(indices) - sum(map(weighted_gini, children))
                ) / weights[indices].sum()
                candidates.append((gain, name, (low + high) / 2, children))
        best_gain = max((split[0] for split in candidates), default=0)
        leaf = (0, None, None, ())
        _, name, threshold, children = (
            next(split for split in candidates if split[0] >= best_gain - 1e-9)
            if best_gain > 1e-9
            else leaf
        )
        yield node_id, name, threshold, len(indices), churned[
            indices
        ].sum(), churn_rate(indices)
        for child_offset, child_indices in enumerate(children):
            yield from build_nodes(2 * node_id + child_offset, child_indices)

    return sorted(build_nodes(1, np.arange(len(labels))))


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_exact_tree_matches_brute_force_before_and_after_reload(
    at_scale, request, folder, tmp_path
):
    folder = request.getfixturevalue(folder)
    training = build_development_set(*read_panel_and_lexicon(at_scale, folder))
    labels = pd.Series(dict(training.points.select("row_id", "churn").collect()))
    fit, nodes = fit_exact_tree(training)
    expected = exact_tree_by_brute_force(dense_matrix(folder).loc[labels.index], labels)
    assert [tuple(row) for row in sorted(nodes.collect())] == [
        pytest.approx(node) for node in expected
    ]

    publish_tree(at_scale, fit, str(tmp_path))
    leaf = load_latest_model(load_registry(at_scale, str(tmp_path))).tree.leaf()
    leaf_counts = dict(training.points.groupBy(leaf.node_id + 1).count().collect())
    assert leaf_counts == {node[0]: node[3] for node in expected if node[1] is None}


def test_exact_tree_is_not_fitted_on_single_class_data(spark, awkward):
    fit, nodes = fit_exact_tree(
        build_development_set(make_synthetic_panel(spark, 9, churn="0"), awkward[1])
    )
    assert fit is None and nodes.count() == 0


@pytest.mark.parametrize(
    "inputs",
    [(["tenure_days"], ["city"]), (["n_hotels"], []), ([], ["country", "city"])],
)
def test_tree_trains_reloads_and_scores_with_only_custom_inputs(
    spark, awkward, tmp_path, inputs
):
    inputs, (panel, lexicon) = ModelInputs(*inputs), awkward
    panel = panel.select("row_id", "ref_date", "user_id", "churn", *inputs.names)
    version = train_and_publish(panel, lexicon, str(tmp_path), inputs=inputs)
    registry = load_registry(spark, str(tmp_path))
    rescored = newest_scores(panel.drop("churn"), lexicon, registry).select(
        "row_id", "churn_score"
    )
    assert load_latest_model(registry).tree.columns.names == inputs.names
    assert_same_rows(
        rescored,
        version.read("scores").where("split_name = 'oot'").select(rescored.columns),
    )


def test_invalid_model_inputs_are_rejected(awkward, tmp_path):
    for inputs, error_pattern in [
        ((["churn"], []), "cannot be an input"),
        (([], []), "at least one"),
        ((["height"], []), "height is missing"),
        ((["city"], ["n_hotels"]), "city is string.*n_hotels is bigint"),
    ]:
        with pytest.raises(ValueError, match=error_pattern):
            train_and_publish(*awkward, str(tmp_path), inputs=ModelInputs(*inputs))


def test_screening_selects_significant_non_redundant_features_for_training(
    spark, large_dir
):
    significant_sql = (
        f"SELECT feature FROM ({study_sql.EXPLORATORY_ANALYSIS}) WHERE significant"
    )
    redundant_sql = f"SELECT feature FROM ({study_sql.REDUNDANT_FEATURE_PRUNING}) WHERE status = 'redundant'"
    expected = sorted(
        run_duckdb_query(large_dir, f"{significant_sql} EXCEPT {redundant_sql}")[
            "feature"
        ].to_pylist()
    )
    scores = models.screened_model_training(spark, large_dir).toPandas()
    assert (
        set(map(tuple, scores.inputs)) == {tuple(expected)}
        and scores.churn_score.nunique() <= 32
    )
    assert all(pairwise_auc(group) > 0.72 for _, group in scores.groupby("split_name"))


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_guests_are_assigned_to_nearest_centroid(spark, request, folder):
    folder = request.getfixturevalue(folder)
    guests = get_latest_snapshot(read_table(spark, folder, "guest_panel"))
    pdf = models.guest_clusters(spark, folder).join(guests, "user_id").toPandas()
    values = pdf[list(clustering.BEHAVIOUR_FEATURES)]
    points = ((values - values.mean()) / values.std(ddof=0)).fillna(0)
    centroids = points.groupby(pdf.cluster_no).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4] and len(pdf) == guests.count()
    np.testing.assert_allclose(
        pdf.distance, distances[np.arange(len(pdf)), pdf.cluster_no], atol=1e-9
    )
    assert (distances.argmin(axis=1) == pdf.cluster_no).mean() >= 0.99
    assert np.square(pdf.distance).sum() <= 0.6 * np.square(points.to_numpy()).sum()


@pytest.mark.parametrize("n_points", [1, 3, 5])
def test_up_to_k_distinct_points_form_separate_clusters(spark, n_points):
    df = spark.range(200).selectExpr(f"IF(id < {n_points}, id, 0) AS x", "0 AS churn")
    assignments, clusters = clustering.segment(df, ["x"])
    assert (
        clusters.count() == n_points
        and assignments.where("distance > 1e-9").count() == 0
    )


def test_empty_cluster_is_reseeded_at_farthest_point(spark):
    points = spark.createDataFrame(
        [([x], 1) for x in (0.0, 1.0, 10.0, 11.0, 50.0)],
        "point array<double>, count long",
    )
    assert sorted(clustering.refine_centroids(points, [[5.0], [-900.0]], k=3)) == [
        [0.5],
        [10.5],
        [50.0],
    ]


def test_paginated_version_comparison_matches_reference_sql(
    spark, awkward_dir, awkward
):
    df = with_sentiment(get_latest_snapshot(awkward[0]), awkward[1])
    registry = read_table(spark, awkward_dir, "model_registry")
    expected = run_duckdb_query(awkward_dir, scoring_sql.MODEL_VERSION_COMPARISON)
    assert_same_rows(compare_versions(df, registry, page_size=2), expected)


def max_partition_rows(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_partition_sizing_accounts_for_feature_count(spark):
    panel = make_synthetic_panel(
        spark, 10_000, churn="id % 5 = 0", avg_overall="id % 10", hotel_name="id"
    )
    training = fitting.TrainingSet.of(
        panel, ModelInputs(["avg_overall"], ["hotel_name"])
    )
    with training.vectors(weighted) as examples:
        assert examples.rows.count() == 10_001
        assert (
            max_partition_rows(examples.rows) * training.preparation.model_width()
            < 20_000_000
        )


def test_partition_sizing_accounts_for_oversampled_rows_with_custom_inputs(
    spark, monkeypatch
):
    monkeypatch.setattr(fitting, "BYTES_PER_PARTITION", 50_000)
    panel = make_synthetic_panel(
        spark, 999, churn="id % 10 = 0", recency_days="id", city="id % 7"
    )
    with fitting.TrainingSet.of(panel, ModelInputs(["recency_days"], ["city"])).vectors(
        oversampled
    ) as examples:
        assert examples.rows.count() == 1800 and max_partition_rows(examples.rows) < 350


def test_depth_selection_bounds_partition_size_in_every_fold(
    spark, awkward, tmp_path, monkeypatch
):
    original_fit = fitting.DecisionTreeRegressor.fit
    partition_sizes = []

    def spy_fit(estimator, df):
        partition_sizes.append(max_partition_rows(df))
        return original_fit(estimator, df)

    monkeypatch.setattr(fitting, "BYTES_PER_PARTITION", 20_000)
    monkeypatch.setattr(fitting.DecisionTreeRegressor, "fit", spy_fit)
    panel = make_synthetic_panel(
        spark, 600, churn="id % 5 = 0", avg_overall="id % 10", hotel_name="id % 7"
    )
    scores = experiments.select_depth(
        panel, awkward[1], str(tmp_path), depths=[2], n_folds=2
    )
    assert (
        scores.count() == 600
        and len(partition_sizes) == 2
        and max(partition_sizes) < 170
    )
