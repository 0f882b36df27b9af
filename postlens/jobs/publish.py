"""Helpers for publishing results, and jobs that publish an intermediate table for other teams and models to reuse."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from postlens.corpus import Corpus
from postlens.functions.shapes import create_literal_table, union_with_tag
from postlens.models import bayes
from postlens.operators.features import Weighting, feature_values
from postlens.operators.holdout import union_splits, union_labelled_splits
from postlens.operators.recipes import STANDARD, Recipe
from postlens.sources import post_files
from postlens.sources.store import Commit, Store


@contextmanager
def publishing(corpus: Corpus, output: str) -> Iterator[Commit]:
    """Open a commit on the store at ``output``, including a ``quarantine`` table if the posts were read from files."""
    with Store(corpus.spark, output).commit() as commit:
        if corpus.file_records:
            rejected = {
                split: post_files.get_rejected_records(records)
                for split, records in corpus.file_records.items()
            }
            commit.replace("quarantine", union_with_tag("split", rejected))
        yield commit


def build_iterations_table(
    spark: SparkSession, iterations: Mapping[str, int]
) -> DataFrame:
    """Build a ``(fit, n_rounds)`` table with the number of passes over the examples for each iterative fit in a job."""
    return create_literal_table(
        spark,
        ({"fit": fit, "n_rounds": n_rounds} for fit, n_rounds in iterations.items()),
    )


def publish_holdout(corpus: Corpus, output: str) -> DataFrame:
    """Overwrite the ``holdout`` table with the training and test posts, partitioned by split."""
    with publishing(corpus, output) as commit:
        return commit.replace(
            "holdout", union_labelled_splits(corpus.posts), partition_by=["split"]
        )


def publish_features(
    corpus: Corpus, output: str, recipe: Recipe = STANDARD
) -> DataFrame:
    """Publish the TF-IDF ``features`` of both splits, using the training vocabulary."""
    training = corpus.training_set(recipe)
    vocabulary = training.numbered_terms().select("term_id", "idf")
    bags = union_splits(training.bags, corpus.test_bags(recipe)).drop("label")
    tfidf = feature_values(
        bags, vocabulary, Weighting.TFIDF, example=["row_id", "split"]
    ).dropna(subset="value")
    features = tfidf.select(
        "split", "row_id", "term", "term_id", "value"
    ).withColumnRenamed("value", "weight")
    with publishing(corpus, output) as commit:
        return commit.replace("features", features)


def publish_bayes_model(
    corpus: Corpus, output: str, recipe: Recipe = STANDARD
) -> DataFrame:
    """Fit multinomial Naive Bayes with the given recipe and publish its parameters as the ``model`` table."""
    model = bayes.fit_multinomial(corpus.training_set(recipe))
    with publishing(corpus, output) as commit:
        return commit.replace("model", bayes.multinomial_parameters(model))
