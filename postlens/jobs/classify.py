"""Four end-to-end jobs, one per recipe, that train and evaluate a classifier on posts.

Each job publishes its tables in one commit and returns its single-row ``metrics`` table. Test posts never
influence a model. A label with no examples or an empty vocabulary raises ``TrainingError``.

A long-running logistic regression hyperparameter search checkpoints its progress in the output folder. If the
job is interrupted and restarted on the same examples, the search resumes from that checkpoint.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from postlens.corpus import Corpus
from postlens.functions.shapes import bigint, alias_columns, union_with_tag
from postlens.jobs.profile import write_profile, write_reports
from postlens.jobs.publish import publishing, build_iterations_table
from postlens.models import bayes, hinge, logistic
from postlens.operators import duplicates, language, metrics
from postlens.operators.features import TrainingSet
from postlens.operators.recipes import LIGHT, LOWERCASE, NO_REPOSTS, STANDARD, Recipe
from postlens.plans.concurrency import run_concurrently
from postlens.plans.staging import materialize
from postlens.schema import TRAIN
from postlens.sources.store import Commit

PROGRESS_FOLDER = "_progress"


def _sizes(training_set: TrainingSet) -> list[Column]:
    return alias_columns(
        n_train=bigint(training_set.n_examples), n_terms=bigint(training_set.n_terms)
    )


def _compare_bayes_and_logistic(
    corpus: Corpus,
    commit: Commit,
    output: str,
    recipe: Recipe,
    n_folds: int,
    max_iterations: int,
    metric_names: Sequence[str],
) -> DataFrame:
    """Train Naive Bayes and cross-validated logistic regression on shared features, and evaluate both."""
    spark = corpus.spark
    training_set, test_df = run_concurrently(
        spark,
        lambda: corpus.training_set(recipe),
        lambda: materialize(corpus.test_bags(recipe)),
    )

    def run_bayes() -> None:
        commit.replace(
            "bayes_predictions", bayes.fit_multinomial(training_set).predict(test_df)
        )

    def run_logistic() -> logistic.Search:
        model, search = logistic.fit_logistic_cv(
            training_set,
            n_folds,
            max_iterations=max_iterations,
            progress_folder=f"{output}/{PROGRESS_FOLDER}",
        )
        iterations = {
            f"folds at C = {c:.3g}": n for c, n in search.n_rounds.items()
        } | {"logistic": model.n_rounds}
        predictions = logistic.predict_probability(model, test_df)
        commit.replace_all(
            {
                "logistic_predictions": predictions,
                "training_rounds": build_iterations_table(spark, iterations),
            }
        )
        return search

    search, _ = run_concurrently(spark, run_logistic, run_bayes)
    predictions = {
        model: commit.read(f"{model}_predictions").select("label", "prediction")
        for model in ("bayes", "logistic")
    }
    metrics_df = metrics.compute_metrics(
        union_with_tag("model", predictions), "n_test", *metric_names, by=["model"]
    )

    def pivot_metrics(model: str) -> list[Column]:
        return [
            F.max(when(col("model") == model, col(name))).alias(f"{model}_{name}")
            for name in metric_names
        ]

    commit.replace_all(
        {
            "logistic_cv_scores": search.table(spark),
            "confusion_matrices": union_with_tag(
                "model",
                {m: metrics.confusion_matrix(p) for m, p in predictions.items()},
            ),
            "metrics": metrics_df.agg(
                *_sizes(training_set),
                F.max("n_test").alias("n_test"),
                *pivot_metrics("bayes"),
                lit(search.best_c).alias("logistic_c"),
                *pivot_metrics("logistic"),
            ),
        }
    )
    return commit.read("metrics")


def run_standard(
    corpus: Corpus, output: str, n_folds: int = 20, max_iterations: int = 7_500
) -> DataFrame:
    """Profile, fully clean and deduplicate posts, then evaluate Naive Bayes and cross-validated logistic regression."""
    metric_names = (
        *metrics.COUNT_METRICS,
        "accuracy",
        "f1_fake",
        "f1_real",
        "tally_f1",
    )
    with publishing(corpus, output) as commit:
        metrics_df, _ = run_concurrently(
            corpus.spark,
            lambda: _compare_bayes_and_logistic(
                corpus, commit, output, STANDARD, n_folds, max_iterations, metric_names
            ),
            lambda: write_profile(corpus, commit),
        )
    return metrics_df


def run_lowercase(
    corpus: Corpus, output: str, n_folds: int = 5, max_iterations: int = 7_600
) -> DataFrame:
    """Profile, lowercase and deduplicate posts ignoring links, then evaluate Naive Bayes and logistic regression."""
    metric_names = (*metrics.COUNT_METRICS, "accuracy", "f1_real")
    histogram = duplicates.duplicate_histogram(
        duplicates.with_bare_text(corpus.train), "bare_text"
    )
    with publishing(corpus, output) as commit:
        metrics_df, *_ = run_concurrently(
            corpus.spark,
            lambda: _compare_bayes_and_logistic(
                corpus, commit, output, LOWERCASE, n_folds, max_iterations, metric_names
            ),
            lambda: write_reports(
                corpus, commit, ["column_info", "describe_strings", "event_counts"]
            ),
            lambda: commit.replace("duplicate_histogram", materialize(histogram)),
        )
    return metrics_df


def run_no_reposts(corpus: Corpus, output: str) -> DataFrame:
    """Train a hinge-loss classifier on original posts only, and evaluate it on raw test text."""

    def write_language_counts(commit: Commit) -> None:
        posts = union_with_tag("split", {TRAIN: corpus.train})
        commit.replace(
            "language_counts", language.language_counts(posts, corpus.language_detector)
        )

    def train_and_evaluate(commit: Commit) -> DataFrame:
        training_set = corpus.training_set(NO_REPOSTS)
        model = hinge.fit_hinge(training_set)
        predictions, objective, *_ = run_concurrently(
            corpus.spark,
            lambda: commit.replace(
                "predictions", model.predict(corpus.test_bags(NO_REPOSTS))
            ),
            lambda: hinge.hinge_objective(model, training_set),
            lambda: commit.replace("model", model.coefficients()),
            lambda: commit.replace(
                "training_rounds",
                build_iterations_table(corpus.spark, {"hinge": model.n_rounds}),
            ),
        )
        metrics_df = metrics.compute_metrics(
            predictions, "n_test", *metrics.COUNT_METRICS, "accuracy", "f1_real"
        )
        leading_cols = [
            *_sizes(training_set),
            "n_test",
            lit(objective).alias("objective"),
        ]
        return commit.replace(
            "metrics", metrics_df.select(*leading_cols, *metrics_df.columns[1:])
        )

    with publishing(corpus, output) as commit:
        metrics_df, *_ = run_concurrently(
            corpus.spark,
            lambda: train_and_evaluate(commit),
            lambda: write_language_counts(commit),
            lambda: write_reports(corpus, commit, ["event_counts"]),
        )
    return metrics_df


def run_light(corpus: Corpus, output: str) -> DataFrame:
    """Apply light cleaning without deduplication, train Naive Bayes and evaluate it on raw test text."""
    training_set = corpus.training_set(LIGHT)
    predictions = bayes.fit_multinomial(training_set).predict(corpus.test_bags(LIGHT))
    metrics_df = metrics.compute_metrics(
        predictions, "n_test", *metrics.COUNT_METRICS, "accuracy_percent", "f1_fake"
    )
    with publishing(corpus, output) as commit:
        return commit.replace("metrics", metrics_df.select(*_sizes(training_set), "*"))
