"""Tests for classification metrics."""

from postlens.operators import metrics
from tests.support import assert_same_rows, create_df, rows

LABEL_PREDICTION_PAIRS = (
    [("fake", "fake")] * 4
    + [("fake", "real")] * 2
    + [("real", "fake")]
    + [("real", "real")] * 3
)


def predictions(spark, pairs):
    return create_df(spark, "label string, prediction string", pairs)


def test_compute_metrics(spark):
    names = (
        "n_test",
        *metrics.COUNT_METRICS,
        "accuracy",
        "accuracy_percent",
        "precision_fake",
        "recall_fake",
        "f1_real",
    )
    expected = (10, 4, 1, 3, 2, 0.7, 70.0, 0.8, 2 / 3, 2 / 3)
    assert_same_rows(
        rows(
            metrics.compute_metrics(predictions(spark, LABEL_PREDICTION_PAIRS), *names)
        ),
        [expected],
    )


def test_invalid_labels_count_only_in_lenient_report(spark):
    df = predictions(
        spark, [*LABEL_PREDICTION_PAIRS, ("Humor", "fake"), (None, "real")]
    )
    expected = [
        ("lenient", 4, 2, 4, 2, 2 / 3, 2 / 3, 2 / 3),
        ("strict", 4, 1, 3, 2, 0.8, 2 / 3, 8 / 11),
    ]
    assert_same_rows(rows(metrics.binary_report(df)), expected)
    assert_same_rows(
        rows(metrics.compute_metrics(df, "n_test", "accuracy", "tally_f1")),
        [(11, 7 / 11, 2 / 3)],
    )


def test_zero_denominators_return_zero(spark):
    empty_df = predictions(spark, [])
    assert rows(
        metrics.compute_metrics(
            empty_df, "accuracy", "precision_fake", "f1_fake", "f1_real"
        )
    ) == [(0.0,) * 4]


def test_confusion_matrix_includes_zero_counts(spark):
    matrix_df = metrics.confusion_matrix(
        predictions(spark, [("fake", "real"), ("other", "real")])
    )
    assert rows(matrix_df) == [
        ("fake", "fake", 0),
        ("fake", "real", 1),
        ("real", "fake", 0),
        ("real", "real", 0),
    ]


def test_labels_are_joined_by_row_id_not_position(spark):
    predictions_df = create_df(
        spark, "row_id long, prediction string", [(2, "real"), (1, "fake")]
    )
    labels_df = create_df(spark, "row_id long, label string", [(1, "real"), (2, None)])
    assert rows(metrics.join_true_labels(predictions_df, labels_df)) == [
        (1, "fake", "real"),
        (2, "real", None),
    ]
