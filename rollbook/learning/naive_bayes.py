"""A naive Bayes classifier that makes out-of-fold predictions.

The model consists only of counts. Subtracting a fold's counts from the totals gives the model
trained on all other folds, so one pass handles any number of folds, including leave-one-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.joins import lookup_join
from rollbook.storage.scratch import materialize

# A feature added to every example. Its counts are the class sizes, which give the priors.
_BIAS_FEATURE = ""

# Pseudo-count that smooths a feature's per-class frequency toward its overall frequency.
_SMOOTHING = 1.0


def cross_val_predict(examples: DataFrame) -> DataFrame:
    """Add out-of-fold `predicted` and `confidence` columns to `examples`.

    Each example has an `id`, a `task` (an independent classification problem with a few classes),
    a `fold`, a nullable `label` and an array of string `features`. Both new columns are null if no
    other fold of the task has a labelled example.
    """
    examples = materialize(examples, "examples")
    example_features = examples.selectExpr(
        "id",
        "task",
        "fold",
        "label",
        f"explode(array_union(array_compact(features), array('{_BIAS_FEATURE}'))) AS feature",
    )
    labelled = example_features.filter("label IS NOT NULL")
    fold_counts = labelled.groupBy("task", "feature", "label", "fold").count()
    total_counts = fold_counts.groupBy("task", "feature", "label").agg(
        F.sum("count").alias("total")
    )

    train_counts = lookup_join(
        example_features.drop("label"), total_counts, ["task", "feature"]
    )
    train_counts = (
        lookup_join(
            train_counts, fold_counts, ["task", "feature", "label", "fold"], "left"
        )
        .selectExpr("id", "feature", "label", "total - coalesce(count, 0) AS seen")
        .filter("seen > 0")
    )
    return examples.drop("features").join(_predict_labels(train_counts), "id", "left")


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the held-out accuracy and the majority-class baseline for each task."""
    per_label = (
        predictions.filter("label IS NOT NULL")
        .groupBy("task", "label")
        .agg(
            F.count("*").alias("examples"),
            F.expr("count_if(predicted = label) AS hits"),
        )
    )
    return per_label.groupBy("task").agg(
        F.expr("sum(examples) AS labels"),
        F.expr("sum(hits) / sum(examples) AS held_out_accuracy"),
        F.expr("max(examples) / sum(examples) AS commonest_label_accuracy"),
    )


def _predict_labels(train_counts: DataFrame) -> DataFrame:
    """Predict the most likely label for each id from out-of-fold feature-label counts (`seen`).

    With smoothing m and overall feature frequency p, the likelihood of a feature in a class of n
    examples is (seen + m p) / (n + m). Dividing by m p, which is the same for all classes, makes
    the numerator one for unseen feature-label pairs, so those need no rows.
    """
    is_prior = F.col("feature") == _BIAS_FEATURE
    example_window = Window.partitionBy("id")
    stats = train_counts.withColumns(
        {
            "examples": F.sum(F.when(is_prior, F.col("seen"))).over(example_window),
            "features": F.size(F.collect_set("feature").over(example_window)) - 1,
        }
    ).withColumn(
        "with_feature", F.sum("seen").over(Window.partitionBy("id", "feature"))
    )
    log_term = F.when(
        is_prior, F.expr(f"ln(seen) - features * ln(seen + {_SMOOTHING})")
    ).otherwise(
        F.expr(f"ln(1 + seen * double(examples) / ({_SMOOTHING} * with_feature))")
    )
    # Sum as decimals, which are order-independent, so that reruns are deterministic.
    scores = stats.groupBy("id", "label").agg(
        F.sum(log_term.cast("decimal(18, 9)")).alias("score")
    )
    ranked = scores.groupBy("id").agg(
        F.expr(
            "sort_array(collect_list(struct(double(-score) AS cost, label))) AS ranked"
        )
    )
    return ranked.selectExpr(
        "id",
        "ranked[0].label AS predicted",
        "1 / aggregate(ranked, 0D, (sum, r) -> sum + exp(ranked[0].cost - r.cost)) AS confidence",
    )
