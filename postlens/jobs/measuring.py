"""Evaluate stored predictions against late-arriving labels, without needing the model or the post text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from postlens.functions.fields import merged_label
from postlens.functions.shapes import alias_columns
from postlens.operators import metrics
from postlens.sources.store import Store


def measure_stored(
    spark: SparkSession, predictions: str, labels: str, output: str, key: str = "row_id"
) -> DataFrame:
    """Join Parquet tables of predictions and raw labels on ``key``, and publish ``pairs`` and ``metrics``.

    Each input must have one row per key. Unlabelled predictions are counted but excluded from the evaluation.
    """
    true_labels = spark.read.parquet(labels).select(key, merged_label())
    joined = metrics.join_true_labels(
        spark.read.parquet(predictions).select(key, "prediction"), true_labels, [key]
    )
    counts = {
        "n_predictions": count("*"),
        "n_unlabelled": count_if(col("label").isNull()),
    }
    metric_cols = alias_columns(
        **counts,
        **metrics.measures("n_test", *metrics.COUNT_METRICS, *metrics.RATIO_METRICS)
    )
    with Store(spark, output).commit() as commit:
        return commit.replace(
            "metrics", commit.replace("pairs", joined).agg(*metric_cols)
        )
