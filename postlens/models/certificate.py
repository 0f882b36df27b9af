"""Bound the suboptimality of a logistic regression model on data far too large for an exact fit.

By weak duality, any dual variables in [0, 1] whose sums are equal for both labels give a lower bound on the objective:
``c`` times their total entropy, minus half the squared norm of the weights they imply. The duals are taken from the
loss derivatives at the model's own margins and rescaled to equal sums, which makes the bound tight at the optimum.
The check is independent of the solver and its state.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    exp,
    greatest,
    lit,
    ln,
    log1p,
    row_number,
    size,
    try_divide,
    when,
)

from postlens.functions.fields import is_fake, is_real
from postlens.functions.shapes import bigint, alias_columns, union_with_tag
from postlens.models.linear import LinearModel
from postlens.operators.features import feature_values
from postlens.plans.staging import materialize_measured, get_shuffle_partitions
from postlens.schema import FAKE, LABELS, REAL

# Approximate maximum number of term rows sorted by a single task.
TASK_CELLS = 500_000


def certify_logistic(model: LinearModel, bags: DataFrame, c: float = 1.0) -> DataFrame:
    """Return one row of ``(n_examples, objective, lower_bound, excess_share)`` for ``model`` on the labelled ``bags``.

    No weights over the model's vocabulary achieve an objective below ``lower_bound``, so further training can reduce
    it by at most ``excess_share``, the relative duality gap. A small gap proves near-optimality; a large one only
    suggests retraining, because the bound loosens as ``c`` and the number of examples grow. Examples with a null or
    unrecognised label are excluded.
    """
    row_window = Window.partitionBy("row_id")
    score = model.biases["score"] + coalesce(
        F.sum(col("value") * col("score")).over(row_window), lit(0.0)
    )
    sign = when(is_real(), 1.0).otherwise(-1.0)
    labelled_df = bags.filter(col("label").isin(*LABELS)).select(
        "row_id", "label", "bag"
    )
    window_cols = alias_columns(
        margin=sign * score, is_first=row_number().over(row_window.orderBy("term")) == 1
    )
    (n_term_rows,) = labelled_df.agg(_sum_or_zero(size("bag.ends") + 1)).first()
    n_partitions = max(
        get_shuffle_partitions(bags.sparkSession), ceil(n_term_rows / TASK_CELLS)
    )
    features_df = feature_values(
        labelled_df,
        model.weights,
        model.weighting,
        place=lambda df: df.repartition(n_partitions, "row_id"),
    )
    features_df = features_df.select("label", "term", "value", *window_cols)
    loss = _softplus(-col("margin"))
    dual = exp(-_softplus(col("margin")))
    metric_cols = {
        "loss": loss,
        FAKE: when(is_fake(), dual),
        REAL: when(is_real(), dual),
    }
    metric_aggs = {
        name: _sum_or_zero(when(col("is_first"), value))
        for name, value in metric_cols.items()
    }
    features_df, metrics = materialize_measured(
        features_df, n_examples=count_if("is_first"), **metric_aggs
    )

    fake_scale, real_scale = (
        min(metrics[FAKE], metrics[REAL]) / (metrics[label] or 1.0)
        for label in (FAKE, REAL)
    )
    scaled_dual = dual * when(is_real(), real_scale).otherwise(fake_scale)
    implied_weights_df = (
        features_df.dropna(subset="value")
        .groupBy("term")
        .agg(F.sum(c * sign * scaled_dual * col("value")).alias("w"))
    )
    components = {
        "penalty": model.vocabulary.select(col("score") ** 2 / 2),
        "entropy": features_df.filter("is_first").select(
            -c * (_x_log_x(scaled_dual) + _x_log_x(1 - scaled_dual))
        ),
        "implied": implied_weights_df.select(col("w") ** 2 / 2),
    }
    totals = {
        name: _sum_or_zero(when(col("part") == name, col("amount")))
        for name in components
    }
    objective = totals["penalty"] + c * metrics["loss"]
    lower_bound = greatest(totals["entropy"] - totals["implied"], lit(0.0))
    relative_gap = greatest(try_divide(objective - lower_bound, objective), lit(0.0))
    report_cols = alias_columns(
        n_examples=bigint(metrics["n_examples"]),
        objective=objective,
        lower_bound=lower_bound,
        excess_share=relative_gap,
    )
    return union_with_tag(
        "part", {name: df.toDF("amount") for name, df in components.items()}
    ).agg(*report_cols)


def _sum_or_zero(values: Column) -> Column:
    return coalesce(F.sum(values), lit(0.0))


def _softplus(x: Column) -> Column:
    """Compute ``ln(1 + exp(x))`` without overflow."""
    return log1p(exp(-F.abs(x))) + greatest(x, lit(0.0))


def _x_log_x(x: Column) -> Column:
    return when(x > 0, x * ln(x)).otherwise(0.0)
