"""End-to-end classification job with translation, evaluated per language against an untranslated baseline."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from postlens.corpus import Corpus
from postlens.functions.shapes import bigint, alias_columns
from postlens.jobs.publish import publishing
from postlens.jobs.studies import predict_with_bayes
from postlens.models import bayes
from postlens.models.linear import LinearModel
from postlens.operators import metrics
from postlens.operators.features import to_bags
from postlens.operators.holdout import union_splits
from postlens.operators.recipes import STANDARD, Recipe
from postlens.plans.concurrency import run_concurrently
from postlens.plans.staging import materialize
from postlens.schema import SPLITS
from postlens.sources.store import Commit


def _split_train_test(df: DataFrame) -> list[DataFrame]:
    return [df.filter(col("split") == split).drop("split") for split in SPLITS]


def _train_and_predict_translated(
    corpus: Corpus, commit: Commit, recipe: Recipe
) -> tuple[LinearModel, DataFrame]:
    translated = corpus.translated_posts("label").withColumnRenamed(
        "translated_text", "post_text"
    )
    train, test = _split_train_test(materialize(translated))
    examples = union_splits(
        recipe.training_examples(train, corpus.lexicon),
        recipe.test_examples(test, corpus.lexicon),
    )
    train_examples, test_examples = _split_train_test(
        commit.replace("examples", examples, partition_by=["split"])
    )
    model = bayes.fit_multinomial(corpus.training_set(recipe, examples=train_examples))
    return model, model.predict(to_bags(test_examples)).join(
        test.select("row_id", "lang"), "row_id"
    )


def run_translated(corpus: Corpus, output: str, recipe: Recipe = STANDARD) -> DataFrame:
    """Translate and preprocess posts, fit Naive Bayes on a shared vocabulary, and report the effect per language."""
    with publishing(corpus, output) as commit:
        (model, predictions), baseline = run_concurrently(
            corpus.spark,
            lambda: _train_and_predict_translated(corpus, commit, recipe),
            lambda: predict_with_bayes(corpus, recipe),
        )
        baseline = baseline.select(
            "row_id", col("prediction").alias("plain_prediction")
        )
        labelled = commit.replace(
            "predictions", predictions.join(baseline, "row_id")
        ).dropna(subset="label")
        baseline_metrics = metrics.measures(
            "accuracy", "f1_fake", of="plain_prediction"
        )
        metric_cols = alias_columns(
            n_train=bigint(model.n_examples),
            n_terms=bigint(model.n_terms),
            **metrics.measures("n_test", *metrics.COUNT_METRICS, "accuracy", "f1_fake"),
            **{f"plain_{name}": metric for name, metric in baseline_metrics.items()},
            n_changed=count_if(col("prediction") != col("plain_prediction")),
        )
        commit.replace_all(
            {
                "metrics": labelled.agg(*metric_cols),
                "metrics_by_language": labelled.groupBy("lang").agg(*metric_cols),
            }
        )
        return commit.read("metrics_by_language")
