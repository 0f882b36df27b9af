"""Tests for TF-IDF features and Naive Bayes against hand-computed values on a small dataset."""

from math import exp, log

import pytest

from postlens.errors import TrainingError
from postlens.models import bayes
from postlens.operators.features import (
    TFIDF,
    WORDS,
    TrainingSet,
    Weighting,
    feature_values,
    to_bags,
)
from tests.support import assert_same_rows, create_df, rows

EXAMPLES_SCHEMA = "row_id long, example_text string, label string"
TRAIN_ROWS = [
    (1, "shark shark street storm", "fake"),
    (2, "shark statue storm", "fake"),
    (3, "flood street storm", "real"),
    (4, "the flood rescue", "real"),
    (5, "flood x", "real"),
]


def training_set(spark, examples=TRAIN_ROWS, kind=TFIDF, max_df_percent=40):
    stop_words_df = create_df(spark, "word string", [("the",)])
    return TrainingSet.of(
        create_df(spark, EXAMPLES_SCHEMA, examples), stop_words_df, kind, max_df_percent
    )


def predict(spark, model, *texts):
    return rows(
        model.predict(
            to_bags(create_df(spark, "i int, example_text string", enumerate(texts)))
        )
    )


def test_max_df_threshold_is_inclusive(spark):
    train_set = training_set(spark)
    rare_idf = log(6 / 2) + 1
    common_idf = log(6 / 3) + 1
    expected = [
        ("rescue", 0, 1, rare_idf),
        ("shark", 1, 2, common_idf),
        ("statue", 2, 1, rare_idf),
        ("street", 3, 2, common_idf),
    ]
    assert_same_rows(rows(train_set.numbered_vocabulary()), expected)
    assert rows(train_set.pruned_terms()) == [
        ("flood", 3, 0, 0.6),
        ("storm", 3, 2, 0.6),
    ]


def test_tfidf_is_l2_normalized_after_pruning(spark, either_join):
    train_set = training_set(spark)
    features_df = feature_values(
        train_set.bags, train_set.terms, Weighting.TFIDF
    ).select("row_id", "term", "value")
    expected = [
        (1, "shark", 0.894427),
        (1, "street", 0.447214),
        (2, "shark", 0.627914),
        (2, "statue", 0.778283),
        (3, "street", 1.0),
        (4, "rescue", 1.0),
    ]
    assert_same_rows(rows(features_df.dropna()), expected, tolerance=1e-6)


def test_multinomial_scores(spark, either_join):
    model = bayes.fit_multinomial(training_set(spark))
    expected = [
        (0, -1.900325, -2.302585, "fake"),
        (1, -2.825513, -1.609438, "real"),
        (2, log(0.4), log(0.6), "real"),
    ]
    assert_same_rows(
        predict(spark, model, "shark", "rescue boat storm", ""),
        expected,
        tolerance=1e-6,
    )
    assert sum(
        exp(row.weight) for row in bayes.multinomial_parameters(model).collect()
    ) == pytest.approx(2)


def test_multinomial_on_counts(spark):
    model = bayes.fit_multinomial(training_set(spark, kind=WORDS, max_df_percent=100))
    expected = (0, log(0.4) + 2 * log(4 / 13), log(0.6) + 2 * log(1 / 12), "fake")
    assert_same_rows(predict(spark, model, "shark shark"), [expected])


def test_bernoulli_counts_absent_terms_and_ignores_repeats(spark):
    examples = [(1, "aa aa", "fake"), (2, "bb", "real"), (3, "", "real")]
    model = bayes.fit_bernoulli(training_set(spark, examples, WORDS, 100))
    scores = (log(1 / 3 * 2 / 3 * 2 / 3), log(2 / 3 * 1 / 4 * 2 / 4), "fake")
    assert_same_rows(
        predict(spark, model, "aa", "aa aa cc"), [(0, *scores), (1, *scores)]
    )


def test_tied_scores_predict_fake(spark):
    model = bayes.fit_multinomial(
        training_set(spark, [(1, "aa", "fake"), (2, "bb", "real")], max_df_percent=100)
    )
    assert [row[-1] for row in predict(spark, model, "", "aa bb", "bb")] == [
        "fake",
        "fake",
        "real",
    ]


@pytest.mark.parametrize("fit", [bayes.fit_multinomial, bayes.fit_bernoulli])
@pytest.mark.parametrize(
    ("examples", "limit", "message"),
    [
        (TRAIN_ROWS[:2], 100, "label 'real'"),
        (TRAIN_ROWS, 5, "vocabulary is empty"),
        ([], 100, "label 'fake'"),
    ],
)
def test_missing_label_or_empty_vocabulary_raises_training_error(
    spark, fit, examples, limit, message
):
    with pytest.raises(TrainingError, match=message):
        fit(training_set(spark, examples, max_df_percent=limit))
