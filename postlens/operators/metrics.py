"""Classification metrics for any DataFrame with a true ``label`` and a ``prediction``.

Fake is the positive class. Ratios with a zero denominator evaluate to 0.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    split,
    when,
)

from postlens.functions.shapes import explode_rows, alias_columns
from postlens.plans.numbering import with_running_sums, top_n_per_group
from postlens.plans.staging import materialize, materialize_measured
from postlens.schema import FAKE, LABELS, REAL

COUNT_METRICS = ("tp", "fp", "tn", "fn")
RATIO_METRICS = ("accuracy", "precision_fake", "recall_fake", "f1_fake", "f1_real")


def join_true_labels(
    predictions: DataFrame, ground_truth: DataFrame, keys: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Left join the true ``label`` onto unlabelled predictions. Unmatched rows get a null label."""
    return predictions.join(ground_truth.select(*keys, "label"), list(keys), "left")


def _confusion_exprs(prediction_col: str, negative_condition: str) -> dict[str, str]:
    tp, fn = (
        f"count_if(label = '{FAKE}' AND {prediction_col} = '{predicted}')"
        for predicted in LABELS
    )
    fp, tn = (
        f"count_if({negative_condition} AND {prediction_col} = '{predicted}')"
        for predicted in LABELS
    )
    return _metric_exprs_from_counts(tp, fp, tn, fn)


def _metric_exprs_from_counts(tp: str, fp: str, tn: str, fn: str) -> dict[str, str]:
    return {
        "tp": tp,
        "fp": fp,
        "tn": tn,
        "fn": fn,
        "precision_fake": _safe_divide(tp, f"{tp} + {fp}"),
        "recall_fake": _safe_divide(tp, f"{tp} + {fn}"),
        "f1_fake": _safe_divide(f"2 * {tp}", f"2 * {tp} + {fp} + {fn}"),
        "f1_real": _safe_divide(f"2 * {tn}", f"2 * {tn} + {fp} + {fn}"),
    }


def _safe_divide(numerator: str, denominator: str) -> str:
    return f"coalesce(try_divide({numerator}, {denominator}), 0)"


def measures(
    *names: str, of: str = "prediction", lenient: bool = False
) -> dict[str, Column]:
    """Return aggregate expressions for the named metrics of the prediction column ``of``.

    - ``tp``, ``fp``, ``tn``, ``fn`` and the derived ``precision_fake``, ``recall_fake``, ``f1_fake`` and
      ``f1_real`` ignore rows labelled neither fake nor real, or count them as negatives if ``lenient`` is set.
    - ``tally_f1`` is always the lenient ``f1_fake``.
    - ``n_test`` counts the labelled rows. ``accuracy`` and ``accuracy_percent`` are computed over those rows,
      so an unrecognized label always counts as an error.
    """
    strict_exprs = _confusion_exprs(of, f"label = '{REAL}'")
    lenient_exprs = _confusion_exprs(of, f"label IS DISTINCT FROM '{FAKE}'")
    accuracy = _safe_divide(f"count_if(label = {of})", "count(label)")
    metric_exprs = (lenient_exprs if lenient else strict_exprs) | {
        "tally_f1": lenient_exprs["f1_fake"],
        "n_test": "count(label)",
        "accuracy": accuracy,
        "accuracy_percent": f"100 * {accuracy}",
    }
    return {name: expr(metric_exprs[name]) for name in names}


def compute_metrics(
    predictions: DataFrame, *names: str, by: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute the named metrics (see :func:`measures`), overall or grouped by ``by``."""
    return predictions.groupBy(*by).agg(*alias_columns(**measures(*names)))


def binary_report(predictions: DataFrame) -> DataFrame:
    """Return confusion counts, precision, recall and F1 under lenient and strict handling of unrecognized labels."""
    metric_names = (*COUNT_METRICS, "precision_fake", "recall_fake", "f1_fake")
    rows = (
        {"tally": mode} | measures(*metric_names, lenient=mode == "lenient")
        for mode in ("lenient", "strict")
    )
    return predictions.agg(explode_rows(rows)).withColumnRenamed("f1_fake", "f1")


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    """Return ``(label, prediction, n_rows)`` for all four cells, including those with a zero count."""
    return predictions.agg(
        explode_rows(
            {
                "label": label,
                "prediction": predicted,
                "n_rows": count_if(
                    (col("label") == label) & (col("prediction") == predicted)
                ),
            }
            for label, predicted in product(LABELS, LABELS)
        )
    )


def confident_errors(predictions: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` misclassified rows per true label, ranked by the ``margin`` between class scores."""
    misclassified = predictions.filter(
        col("label").isin(*LABELS) & (col("label") != col("prediction"))
    )
    with_margin = misclassified.withColumn(
        "margin", F.abs(col("score_fake") - col("score_real"))
    )
    return top_n_per_group(
        with_margin,
        ["label"],
        [F.round("margin", 9).desc(), "row_id"],
        limit,
        "error_rank",
    )


def threshold_curve(predictions: DataFrame) -> DataFrame:
    """Return confusion counts, precision, recall and F1 using each distinct margin as a threshold, plus ``roc_auc``.

    The margin is ``score_fake - score_real`` rounded to six decimals, and posts at or above the threshold are
    predicted fake. Points are numbered by descending threshold. The AUC gives ties half credit, and is null
    unless both labels occur.
    """
    margin = (F.round(col("score_fake") - col("score_real"), 6) + 0.0).alias(
        "threshold"
    )
    label_counts = (count_if(col("label") == label).alias(label) for label in LABELS)
    threshold_counts = materialize(
        predictions.filter(col("label").isin(*LABELS))
        .groupBy(margin)
        .agg(*label_counts)
    )
    points, stats = materialize_measured(
        with_running_sums(
            threshold_counts,
            [desc("threshold")],
            point_no=lit(1),
            tp=col(FAKE),
            fp=col(REAL),
        ),
        n_fake=F.sum(FAKE),
        n_real=F.sum(REAL),
        n_ordered=F.sum(col(REAL) * (col("tp") - col(FAKE) / 2)),
    )
    n_fake = stats["n_fake"] or 0
    n_real = stats["n_real"] or 0
    metric_exprs = _metric_exprs_from_counts(*COUNT_METRICS)
    roc_auc = stats["n_ordered"] / (n_fake * n_real) if n_fake and n_real else None
    return points.withColumns(
        {"tn": n_real - col("fp"), "fn": n_fake - col("tp")}
    ).select(
        *("point_no", "threshold", *COUNT_METRICS),
        *(
            expr(metric_exprs[name]).alias(name)
            for name in ("precision_fake", "recall_fake", "f1_fake")
        ),
        lit(roc_auc).cast("double").alias("roc_auc"),
    )


def image_verdicts(predictions: DataFrame) -> DataFrame:
    """Return the majority prediction and majority true label across the posts of each image in ``image_ids``.

    Tied predictions resolve to fake; tied labels give a null ``majority_label``.
    """
    image_id = explode(array_remove(array_distinct(split("image_ids", ",")), "")).alias(
        "image_id"
    )
    n_rows = count("*")
    n_predicted_fake = count_if(col("prediction") == FAKE)
    n_fake, n_real = (count_if(col("label") == label) for label in LABELS)
    vote_aggs = alias_columns(
        n_rows=n_rows,
        n_predicted_fake=n_predicted_fake,
        verdict=when(2 * n_predicted_fake >= n_rows, FAKE).otherwise(REAL),
        n_fake=n_fake,
        n_real=n_real,
        majority_label=when(n_fake > n_real, FAKE).when(n_real > n_fake, REAL),
    )
    return (
        predictions.select(image_id, "label", "prediction")
        .groupBy("image_id")
        .agg(*vote_aggs)
    )
