"""Exact evaluation metrics for churn predictions.

Every function takes rows with a ``score`` and a ``churn`` label, and computes metrics per group of
``keys``. Rows with a missing score or label are excluded.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.columns import LABEL
from lapsewatch.functions.numbers import zero_if_tiny
from lapsewatch.operators.joins import dimension_join
from lapsewatch.operators.ordering import with_running_totals
from lapsewatch.operators.panel import class_counts

RUN_SPLIT_KEYS = ("run_name", "split_name")
DECISION_BOUNDARY = 0.5
LOG_LOSS_EPSILON = 1e-15


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Return the rows that have both a score and a label."""
    return predictions.filter(
        f"{LABEL} IS NOT NULL AND score IS NOT NULL AND NOT isnan(score)"
    )


def predicts_churn(score: Column) -> Column:
    return score > DECISION_BOUNDARY


def compute_confusion_metrics(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion matrix counts, accuracy and log loss, with churn as the positive class."""
    score = F.col("score")
    actual_churn = F.col(LABEL) == 1
    predicted_churn = predicts_churn(score)
    likelihood = F.greatest(
        F.when(actual_churn, score).otherwise(1 - score), F.lit(LOG_LOSS_EPSILON)
    )
    return (
        filter_valid_predictions(predictions)
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(predicted_churn & actual_churn).alias("tp"),
            F.count_if(predicted_churn & ~actual_churn).alias("fp"),
            F.count_if(~predicted_churn & ~actual_churn).alias("tn"),
            F.count_if(~predicted_churn & actual_churn).alias("fn"),
            F.avg((predicted_churn == actual_churn).cast("int")).alias("accuracy"),
            F.avg(-F.log(likelihood)).alias("log_loss"),
        )
    )


def compute_classification_metrics(
    predictions: DataFrame, keys: Sequence[str] = RUN_SPLIT_KEYS
) -> DataFrame:
    """Extend ``compute_confusion_metrics`` with precision, recall and F1, each weighted by class support."""

    def weighted_avg_sql(name: str, positive_metric: str, negative_metric: str) -> str:
        return f"((tp + fn) * nvl({positive_metric}, 0) + (tn + fp) * nvl({negative_metric}, 0)) / n_rows AS weighted_{name}"

    return compute_confusion_metrics(predictions, keys).selectExpr(
        "* EXCEPT (log_loss)",
        weighted_avg_sql(
            "precision", "try_divide(tp, tp + fp)", "try_divide(tn, tn + fn)"
        ),
        weighted_avg_sql(
            "recall", "try_divide(tp, tp + fn)", "try_divide(tn, tn + fp)"
        ),
        weighted_avg_sql(
            "f1",
            "try_divide(2 * tp, 2 * tp + fp + fn)",
            "try_divide(2 * tn, 2 * tn + fp + fn)",
        ),
        "log_loss",
    )


def count_classes_by_score(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``n_stayed`` and ``n_churned`` per distinct score."""
    return (
        filter_valid_predictions(predictions)
        .groupBy(*keys, "score")
        .agg(*class_counts())
    )


class ScoreRanking:
    """Ranking metrics computed from each group's distinct scores in descending order."""

    def __init__(self, counts: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self._ranked = with_running_totals(
            counts, keys, [F.desc("score")], ["n_stayed", "n_churned"]
        )

    @classmethod
    def of(
        cls, predictions: DataFrame, keys: Sequence[str] = RUN_SPLIT_KEYS
    ) -> "ScoreRanking":
        return cls(count_classes_by_score(predictions, keys), keys)

    def area(self, *extra_aggs: Column) -> DataFrame:
        """Compute ROC AUC, counting ties as half. The AUC is null if either class is absent.

        ``extra_aggs`` are additional aggregates over the counts, computed in the same pass.
        """
        concordant_pairs = "sum(n_stayed * (n_churned_through - n_churned / 2))"
        return self._ranked.groupBy(*self.keys).agg(
            F.sum("n_churned").alias("n_churned"),
            F.sum("n_stayed").alias("n_stayed"),
            F.expr(
                f"try_divide({concordant_pairs}, double(sum(n_churned)) * sum(n_stayed)) AS auc"
            ),
            *extra_aggs,
        )

    def curve(self) -> DataFrame:
        """Return every point of the ROC curve. Point 0 is the origin and has no threshold."""
        points = self._ranked.selectExpr(
            *self.keys,
            "n_stayed_total",
            "n_churned_total",
            """stack(2,
                position, score, n_stayed_through, n_churned_through,
                IF(position = 1, 0L, NULL), NULL, 0L, 0L
            ) AS (point_no, threshold, false_alarms, caught)""",
        )
        return points.filter("point_no IS NOT NULL").selectExpr(
            *self.keys,
            "point_no",
            "threshold",
            "try_divide(false_alarms, n_stayed_total) AS fpr",
            "try_divide(caught, n_churned_total) AS tpr",
        )

    def best_thresholds(self) -> DataFrame:
        """Return the inclusive score threshold that maximises F1, for groups with at least one churner."""
        f1 = "2 * n_churned_through / (n_stayed_through + n_churned_through + n_churned_total)"
        groups_with_churners = self._ranked.filter("n_churned_total > 0").groupBy(
            *self.keys
        )
        return groups_with_churners.agg(
            F.expr(f"max(struct({f1} AS f1, score)).score AS threshold")
        )

    def deciles(self) -> DataFrame:
        """Compute churn rate, lift and cumulative gain per score decile. Tied scores share a decile."""
        n_higher = "n_stayed_through + n_churned_through - n_stayed - n_churned"
        decile = F.expr(
            f"int(1 + 10 * ({n_higher}) DIV (n_stayed_total + n_churned_total)) AS decile"
        )
        decile_stats = self._ranked.groupBy(*self.keys, decile).agg(
            F.expr("sum(n_stayed + n_churned) AS n_rows"),
            F.expr("sum(n_churned) AS n_churned"),
            F.expr("sum(score * (n_stayed + n_churned)) AS score_sum"),
            F.expr(
                "max(n_churned_total / (n_stayed_total + n_churned_total)) AS base_rate"
            ),
            F.expr(
                "max(try_divide(n_churned_through, n_churned_total)) AS captured_share"
            ),
        )
        return decile_stats.selectExpr(
            *self.keys,
            "decile",
            "n_rows",
            "n_churned",
            "score_sum / n_rows AS mean_score",
            "n_churned / n_rows AS churn_rate",
            "try_divide(n_churned / n_rows, base_rate) AS lift",
            "captured_share",
        )


def compute_auc_gaps(prediction_log: DataFrame) -> DataFrame:
    """Compute ROC AUC per run and split, and its drop from the run's training AUC."""
    train_auc = F.expr("max(IF(split_name = 'train', auc, NULL))").over(
        Window.partitionBy("run_name")
    )
    return (
        ScoreRanking.of(prediction_log)
        .area()
        .withColumn("drop_from_train", zero_if_tiny(train_auc - F.col("auc")))
    )


def evaluate_thresholds(
    prediction_log: DataFrame, tuning_split: str = "test"
) -> DataFrame:
    """Tune each run's threshold on ``tuning_split`` and evaluate it on every split."""
    tuning_ranking = ScoreRanking.of(
        prediction_log.filter(F.col("split_name") == tuning_split), ["run_name"]
    )
    predicted_churn = F.expr("score >= threshold")
    actual_churn = F.col(LABEL) == 1
    return (
        dimension_join(
            filter_valid_predictions(prediction_log),
            tuning_ranking.best_thresholds(),
            ["run_name"],
        )
        .groupBy(*RUN_SPLIT_KEYS, "threshold")
        .agg(
            F.count_if(predicted_churn).alias("n_flagged"),
            F.count_if(predicted_churn & actual_churn).alias("n_caught"),
            F.count_if(actual_churn).alias("n_churned"),
        )
        .selectExpr(
            "*",
            "try_divide(n_caught, n_flagged) AS churn_precision",
            "try_divide(n_caught, n_churned) AS churn_recall",
            "try_divide(2 * n_caught, n_flagged + n_churned) AS f1",
        )
    )
