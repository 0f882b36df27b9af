"""Queries for language detection and translation."""

from pyspark.sql import DataFrame, SparkSession

from postlens.corpus import Corpus
from postlens.operators import language
from postlens.plans.concurrency import run_concurrently


def language_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Build a character n-gram profile for each language from labeled samples."""
    return language.language_profiles(Corpus(spark, folder).table("language_samples"))


def detect_language(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the language of each raw post, returning N/A when it has no scorable text."""
    corpus = Corpus(spark, folder)
    return corpus.language_detector.detect(
        corpus.posts.select("split", "row_id", "post_text"), "post_text"
    )


def language_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per detected language in each split and rank the languages by count."""
    corpus = Corpus(spark, folder)
    return language.language_counts(
        *run_concurrently(spark, lambda: corpus.posts, lambda: corpus.language_detector)
    )


def language_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run five-fold cross-validation to show which languages the detector confuses on held-out samples."""
    return language.cross_validate(
        Corpus(spark, folder).table("language_samples"), n_folds=5
    )


def translate_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Translate the words of each cleaned post into the main language so that all languages share one vocabulary."""
    return Corpus(spark, folder).translated_posts()
