"""Churn model experiments. Each writes its scores and metrics, and returns the scores."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL, SCORE
from lapsewatch.functions.constants import nested_literal, create_small_df
from lapsewatch.functions.dates import add_days
from lapsewatch.functions.hashing import SEED
from lapsewatch.jobs.training import build_parameter_table
from lapsewatch.ml import balancing, clustering, fitting
from lapsewatch.ml.fitting import TrainingSet, fit_tree
from lapsewatch.ml.inputs import build_training_inputs
from lapsewatch.ml.logistic import L2_PENALTY, fit_logistic
from lapsewatch.ml.splits import get_key_columns, with_fold
from lapsewatch.ml.tree import ChurnTree, predict_leaf
from lapsewatch.operators.evaluation import ScoreRanking, compute_confusion_metrics
from lapsewatch.operators.joins import dimension_join
from lapsewatch.operators.panel import (
    class_counts,
    get_development_rows,
    get_latest_snapshot,
    split_out_of_time,
)
from lapsewatch.operators.timeline import HORIZON_DAYS
from lapsewatch.runtime import run_concurrently, materialize, scratch_scope
from lapsewatch.sources.versions import Version, VersionedStore, publish_tables

CANDIDATE_DEPTHS = (3, 5, 7)
N_FOLDS = 3


def _compute_roc_auc(scores: DataFrame, *group_cols: str) -> DataFrame:
    return ScoreRanking.of(scores.withColumnRenamed(SCORE, "score"), group_cols).area()


def _write_scores(version: Version, scores: DataFrame, group_col: str) -> DataFrame:
    """Write the scores, plus accuracy, ROC AUC, and churn precision and recall per ``group_col``."""
    scores = version.write(scores, "scores")
    confusion_df = compute_confusion_metrics(
        scores.withColumnRenamed(SCORE, "score"), [group_col]
    )
    metric_exprs = (
        "try_divide(tp, tp + fp) AS churn_precision",
        "try_divide(tp, tp + fn) AS churn_recall",
    )
    version.write(
        confusion_df.selectExpr(group_col, "accuracy", *metric_exprs).join(
            _compute_roc_auc(scores, group_col), group_col
        ),
        "metrics",
    )
    return scores


def _fit_balanced_tree(rows: DataFrame, max_depth: int, seed: int) -> ChurnTree:
    return fit_tree(TrainingSet.of(rows), max_depth=max_depth, seed=seed).tree


@scratch_scope()
def select_depth(
    labelled: DataFrame,
    lexicon: DataFrame,
    path: str,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Cross-validate the tree depth with folds grouped by guest, and flag the best depth as ``chosen``.

    Each fold is preprocessed, balanced and fitted once; shallower trees are derived by truncating the deepest.
    """
    depths = sorted(set(depths))
    df = with_fold(
        build_training_inputs(get_development_rows(labelled), lexicon), n_folds, seed
    )
    fit_tasks = [
        partial(_fit_balanced_tree, df.filter(f"fold <> {fold}"), depths[-1], seed)
        for fold in range(n_folds)
    ]
    trees = [
        tree.cut_to(depth)
        for tree in run_concurrently(df.sparkSession, fit_tasks)
        for depth in depths
    ]
    score = predict_leaf(trees, F.expr(f"fold * {len(depths)} + depth_no"))["score"]
    per_depth_df = df.select(
        "*", F.posexplode(F.lit(depths)).alias("depth_no", "max_depth")
    )
    scores = materialize(
        per_depth_df.select(
            "max_depth", *get_key_columns(df), LABEL, "fold", score.alias(SCORE)
        )
    )

    best_depth = (
        _compute_roc_auc(scores, "max_depth")
        .orderBy(F.desc("auc"), "max_depth")
        .first()
        .max_depth
    )
    flagged_scores = scores.withColumn("chosen", F.col("max_depth") == best_depth)
    return publish_tables(
        path,
        {
            "scores": flagged_scores,
            "metrics": _compute_roc_auc(scores, "max_depth", "fold"),
        },
    )["scores"]


@scratch_scope()
def backtest(
    labelled: DataFrame,
    lexicon: DataFrame,
    path: str,
    horizon: int = HORIZON_DAYS,
    seed: int = SEED,
) -> DataFrame:
    """Score each snapshot with a tree trained only on labels available as of its reference date.

    A snapshot is skipped if those labels do not include both classes.
    """
    spark = labelled.sparkSession
    df = build_training_inputs(labelled, lexicon)
    snapshots = sorted(df.groupBy("ref_date").agg(*class_counts()).collect())
    schedule_records = []
    fit_tasks = []
    for snapshot in snapshots:
        train_cutoff = add_days(snapshot.ref_date, -horizon)
        train_snapshots = [row for row in snapshots if row.ref_date <= train_cutoff]
        n_stayed = sum(row.n_stayed for row in train_snapshots)
        n_churned = sum(row.n_churned for row in train_snapshots)
        if n_stayed and n_churned:
            schedule_records.append(
                {
                    "ref_date": snapshot.ref_date,
                    "n_train": n_stayed + n_churned,
                    "tree_no": len(fit_tasks),
                }
            )
            fit_tasks.append(
                partial(
                    _fit_balanced_tree,
                    df.filter(F.col("ref_date") <= train_cutoff),
                    fitting.MAX_DEPTH,
                    seed,
                )
            )

    score = predict_leaf(run_concurrently(spark, fit_tasks), F.col("tree_no"))[
        "score"
    ].alias(SCORE)
    schedule_df = create_small_df(
        spark, schedule_records, "ref_date date, n_train bigint, tree_no int"
    )
    test_df = dimension_join(df, schedule_df, ["ref_date"])
    scores = test_df.select(
        *dict.fromkeys([*get_key_columns(df), "ref_date"]), LABEL, "n_train", score
    )
    with VersionedStore(spark, path).publishing() as version:
        return _write_scores(version, scores, "ref_date")


@scratch_scope()
def compare_balancing(
    labelled: DataFrame, lexicon: DataFrame, path: str, seed: int = SEED
) -> DataFrame:
    """Fit one tree per balancing strategy on the development snapshots, and score the latest snapshot with each."""
    spark = labelled.sparkSession
    development_df, holdout_df = split_out_of_time(
        build_training_inputs(labelled, lexicon)
    )
    training_set = TrainingSet.of(development_df)
    fits = run_concurrently(
        spark,
        [
            partial(fit_tree, training_set, strategy, seed=seed)
            for strategy in balancing.BALANCING_STRATEGIES.values()
        ],
    )
    runs = [
        {"strategy": name, "n_fit": fit.n_fit, "tree_no": index}
        for index, (name, fit) in enumerate(zip(balancing.BALANCING_STRATEGIES, fits))
    ]
    strategies = nested_literal(
        runs, "array<struct<strategy string, n_fit bigint, tree_no int>>"
    )
    per_strategy_df = holdout_df.select("*", F.inline(strategies))
    score = predict_leaf([fit.tree for fit in fits], F.col("tree_no"))["score"].alias(
        SCORE
    )
    scores = per_strategy_df.select(
        "strategy", *get_key_columns(holdout_df), LABEL, "n_fit", score
    )
    with VersionedStore(spark, path).publishing() as version:
        return _write_scores(version, scores, "strategy")


@scratch_scope()
def challenge_with_ensembles(
    labelled: DataFrame, lexicon: DataFrame, path: str, seed: int = SEED
) -> DataFrame:
    """Fit and save class-weighted random forest and boosted tree models, and score the latest snapshot with each."""
    spark = labelled.sparkSession
    development_df, holdout_df = split_out_of_time(
        build_training_inputs(labelled, lexicon)
    )
    training_set = TrainingSet.of(development_df)
    estimators = fitting.build_ensemble_estimators(seed=seed)

    with VersionedStore(spark, path).publishing() as version, training_set.vectors(
        balancing.weighted, seed
    ) as examples:

        def fit_and_save(model_kind: str) -> DataFrame:
            model = estimators[model_kind].fit(examples.rows)
            model.save(f"{version.path}/{model_kind}")
            parameters = {
                param.name: value
                for param, value in estimators[model_kind].extractParamMap().items()
            }
            version.write(
                build_parameter_table(spark, parameters), f"{model_kind}_parameters"
            )
            scored_df = fitting.with_probability(
                holdout_df, model, training_set.preparation
            )
            return scored_df.select(
                F.lit(model_kind).alias("model_kind"),
                *get_key_columns(holdout_df),
                LABEL,
                SCORE,
            )

        save_preprocessing = partial(
            version.write_all, training_set.preparation.tables()
        )
        *score_dfs, _ = run_concurrently(
            spark,
            [
                *(partial(fit_and_save, model_kind) for model_kind in estimators),
                save_preprocessing,
            ],
        )
        return _write_scores(
            version, reduce(DataFrame.unionByName, score_dfs), "model_kind"
        )


def fit_logistic_baseline(
    labelled: DataFrame, lexicon: DataFrame, path: str, l2_penalty: float = L2_PENALTY
) -> DataFrame:
    """Fit an L2-regularised logistic regression without class balancing, so its probabilities stay calibrated.

    Writes the coefficients by feature name to ``weights``, and the intercept and convergence status
    to ``fit``. If the training data has only one class, no model is fitted and the result is empty.
    """
    spark = labelled.sparkSession
    development_df, holdout_df = split_out_of_time(
        build_training_inputs(labelled, lexicon)
    )
    training_set = TrainingSet.of(development_df)
    if not min(training_set.sizes):
        return holdout_df.selectExpr(
            *get_key_columns(holdout_df), f"double(NULL) AS {SCORE}"
        ).filter(F.lit(False))
    model = fit_logistic(training_set, l2_penalty)
    fit_summary = {
        "intercept": model.intercept,
        "iterations": model.iterations,
        "converged": model.converged,
    }
    weight = nested_literal(model.weights, "array<double>")[F.col("feature_no")]
    score = model.probability(training_set.preparation).alias(SCORE)
    tables = {
        "scores": training_set.preparation.with_points(holdout_df).select(
            *get_key_columns(holdout_df), score
        ),
        "weights": training_set.preparation.feature_table().withColumn(
            "weight", weight
        ),
        "fit": create_small_df(
            spark, [fit_summary], "intercept double, iterations int, converged boolean"
        ),
    }
    return publish_tables(path, {**tables, **training_set.preparation.tables()})[
        "scores"
    ]


@scratch_scope()
def segment_guests(
    labelled: DataFrame, path: str, k: int = clustering.N_CLUSTERS, seed: int = SEED
) -> DataFrame:
    """Cluster the latest snapshot's guests by behaviour, and write the cluster assignments and summaries."""
    assignments, clusters = clustering.segment(
        get_latest_snapshot(labelled), k=k, seed=seed
    )
    tables = {
        "members": assignments.select("user_id", "cluster_no", "distance"),
        "clusters": clusters,
    }
    return publish_tables(path, tables)["members"]
