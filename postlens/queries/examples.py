"""Queries for duplicate texts and the preprocessed examples of each recipe."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from postlens.corpus import Corpus
from postlens.operators import duplicates, holdout, recipes
from postlens.plans.staging import materialize


def _load_bare_texts(spark: SparkSession, folder: str) -> DataFrame:
    return duplicates.with_bare_text(Corpus(spark, folder).train)


def text_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Return each training post with the number of posts that have the same text, ignoring URLs."""
    return duplicates.with_frequency(
        _load_bare_texts(spark, folder).select("row_id", "bare_text"), "bare_text"
    )


def duplicate_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Count training rows by the number of times their text occurs."""
    return duplicates.duplicate_histogram(_load_bare_texts(spark, folder), "bare_text")


def most_repeated_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 100 most frequent training texts with their labels."""
    return duplicates.most_frequent_values(
        _load_bare_texts(spark, folder), "bare_text", limit=100
    )


def dedup_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate training posts by text, ignoring URLs and keeping the earliest post."""
    return duplicates.dedup_posts(Corpus(spark, folder).train)


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find standard-recipe texts with conflicting labels, and flag where the first label differs from the majority."""
    no_dedup_recipe = replace(recipes.STANDARD, dedups_on=None)
    return duplicates.label_conflicts(
        Corpus(spark, folder).training_examples(no_dedup_recipe)
    )


def _load_examples(
    spark: SparkSession, folder: str, recipe: recipes.Recipe
) -> DataFrame:
    corpus = Corpus(spark, folder)
    return holdout.union_splits(
        corpus.training_examples(recipe), corpus.test_examples(recipe)
    )


def examples_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Return fully cleaned, lemmatized examples, with training rows deduplicated on their final text."""
    return _load_examples(spark, folder, recipes.STANDARD)


def examples_lowercase(spark: SparkSession, folder: str) -> DataFrame:
    """Return lowercased, lemmatized examples, with training rows deduplicated on their raw text without URLs."""
    return _load_examples(spark, folder, recipes.LOWERCASE)


def examples_no_reposts(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned, lemmatized training examples, excluding reposts, and raw test examples."""
    return _load_examples(spark, folder, recipes.NO_REPOSTS)


def examples_light(spark: SparkSession, folder: str) -> DataFrame:
    """Return lightly cleaned, lemmatized training examples, including duplicates, and raw test examples."""
    return _load_examples(spark, folder, recipes.LIGHT)


def recipe_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the training rows each recipe drops for invalid labels, reposts and duplicates, and the rows remaining."""
    corpus = Corpus(spark, folder)
    return recipes.recipe_funnel(
        corpus.train, corpus.lexicon, list(recipes.RECIPES.values())
    )


def stratified_folds(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the standard training examples to 20 unshuffled folds, stratified by label."""
    examples = Corpus(spark, folder).training_examples(recipes.STANDARD)
    return holdout.with_stratified_folds(
        materialize(examples.select("row_id", "label")), n_folds=20
    )
