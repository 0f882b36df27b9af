"""Combine the supplied training and test sets into one table. Jobs never compute their own train/test split."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from postlens.functions.fields import extract_event, merged_label
from postlens.functions.shapes import union_with_tag
from postlens.plans.numbering import with_row_number
from postlens.plans.staging import Scratch
from postlens.schema import TEST, TRAIN


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union both sets, tagged with a ``split`` column. ``row_id`` is unique only within a split."""
    return union_with_tag("split", {TRAIN: train, TEST: test})


def union_labelled_splits(posts: DataFrame) -> DataFrame:
    """Return the posts of both splits with their event, merged label and a global row number, training rows first."""
    labelled = posts.select(
        "split", "row_id", "post_id", extract_event(), "post_text", merged_label()
    )
    numbered = with_row_number(
        labelled, [col("split") != TRAIN, "row_id"], "example_no"
    )
    return numbered.select(
        "split", "row_id", "example_no", "post_id", "event", "post_text", "label"
    )


def with_stratified_folds(
    df: DataFrame, n_folds: int, by: str = "label", order: str = "row_id"
) -> DataFrame:
    """Add a ``fold`` column that splits each class, in order, into ``n_folds`` contiguous ranges of near-equal size."""
    numbered = with_row_number(
        df, [order], "_number", within=[by], group_size="_class_size"
    )
    fold = expr(f"_number * {n_folds:d} div _class_size").cast("int")
    return numbered.select(*df.columns, fold.alias("fold"))


def stratified_fold_column(
    df: DataFrame, n_folds: int, by: str = "label", order: str = "row_id"
) -> Column:
    """Return the ``fold`` of :func:`with_stratified_folds` as an expression over each fold's lower bound.

    Only the ``by`` and ``order`` columns are sorted or materialized.
    """
    with Scratch() as scratch:
        fold_assignments = with_stratified_folds(
            df.select(by, order), n_folds, by, order
        )
    boundaries = fold_assignments.groupBy("fold", by).agg(F.min(order)).collect()
    scratch.release()
    fold = when(col(order).isNull(), 0)
    for fold_no, class_value, lower_bound in sorted(
        boundaries, key=lambda row: -row.fold
    ):
        fold = fold.when(
            col(by).eqNullSafe(class_value) & (col(order) >= lower_bound), fold_no
        )
    return fold.otherwise(0)
