"""Queries that evaluate the classifiers, overall and by segment."""

from pyspark.sql import DataFrame, SparkSession

from postlens.corpus import Corpus
from postlens.functions.shapes import union_with_tag
from postlens.jobs import studies
from postlens.jobs.measuring import measure_stored
from postlens.models import bayes
from postlens.operators import metrics
from postlens.operators.features import WORDS
from postlens.operators.recipes import LIGHT, NO_REPOSTS, STANDARD
from postlens.plans.concurrency import map_concurrently, run_concurrently
from postlens.plans.staging import scratch_folder


def holdout_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute accuracy, precision, recall and both F1 scores of the standard Naive Bayes model on the test set."""
    predictions = studies.predict_with_bayes(Corpus(spark, folder), STANDARD)
    return metrics.compute_metrics(
        predictions, "n_test", *metrics.COUNT_METRICS, *metrics.RATIO_METRICS
    )


def measure_stored_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standard model's holdout metrics from separately stored predictions and test labels."""
    corpus = Corpus(spark, folder)
    predictions_path, labels_path, output_path = (
        scratch_folder(spark, name) for name in ("predictions", "labels", "measured")
    )
    run_concurrently(
        spark,
        lambda: studies.predict_with_bayes(corpus, STANDARD)
        .select("row_id", "prediction")
        .write.parquet(predictions_path),
        lambda: corpus.test.select("row_id", "label")
        .dropna()
        .write.parquet(labels_path),
    )
    return measure_stored(spark, predictions_path, labels_path, output_path)


def threshold_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standard model's precision and recall at every decision threshold, for threshold tuning."""
    return metrics.threshold_curve(
        studies.predict_with_bayes(Corpus(spark, folder), STANDARD)
    )


def image_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each test image as real or fake from the standard model's predictions and compare with the labels."""
    return studies.image_verdicts(Corpus(spark, folder), STANDARD)


def binary_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the standard model's results with unexpected true labels counted as negatives and with them excluded."""
    return metrics.binary_report(
        studies.predict_with_bayes(Corpus(spark, folder), STANDARD)
    )


def confusion_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Compute confusion matrices for the multinomial and Bernoulli models, including zero-count cells."""
    corpus = Corpus(spark, folder)
    multinomial_df, bernoulli_model = run_concurrently(
        spark,
        lambda: studies.predict_with_bayes(corpus, STANDARD),
        lambda: bayes.fit_bernoulli(corpus.training_set(NO_REPOSTS, WORDS)),
    )
    predictions = {
        "multinomial": multinomial_df,
        "bernoulli": bernoulli_model.predict(corpus.test_bags(NO_REPOSTS, WORDS)),
    }
    return union_with_tag(
        "model",
        {model: metrics.confusion_matrix(df) for model, df in predictions.items()},
    )


def cleaning_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the effect of preprocessing test text like training text for the two recipes that score it raw."""
    corpus = Corpus(spark, folder)
    recipes = (NO_REPOSTS, LIGHT)
    effects = map_concurrently(
        spark, lambda recipe: studies.cleaning_effect(corpus, recipe), recipes
    )
    return union_with_tag(
        "recipe",
        {recipe.name: effect for recipe, effect in zip(recipes, effects, strict=True)},
    )


def pruning_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standard model's test metrics at maximum document frequencies of 5, 10, 20 and 100% (no pruning)."""
    return studies.pruning_sweep(
        Corpus(spark, folder), STANDARD, limits=(5, 10, 20, 100)
    )


def bayes_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standard model's five-fold cross-validation accuracy, for comparison with its test accuracy."""
    return studies.cross_validate(Corpus(spark, folder), STANDARD, n_folds=5)


def metrics_by_event(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standard model's metrics per test event, and flag events that appear in the training set."""
    return studies.metrics_by_event(Corpus(spark, folder), STANDARD)


def metrics_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standard model's metrics per detected language."""
    return studies.metrics_by_language(Corpus(spark, folder), STANDARD)


def confident_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 50 test posts per label that the standard model misclassifies with the highest confidence."""
    return studies.confident_errors(Corpus(spark, folder), STANDARD, limit=50)
