"""Queries for exact and approximate data profiling of the raw posts."""

from pyspark.sql import DataFrame, SparkSession

from postlens.corpus import Corpus
from postlens.operators import profiling, sketches
from postlens.plans.staging import spread


def table_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows, columns and null values in each split."""
    return Corpus(spark, folder).per_split(profiling.table_shape)


def first_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five posts of each split, in file order."""
    return Corpus(spark, folder).per_split(profiling.first_rows)


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    """Return the data type and null count of every column in each split."""
    return Corpus(spark, folder).per_split(profiling.column_info)


def describe_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, distinct count and most frequent value of each string column, to reveal duplicates."""
    return Corpus(spark, folder).per_split(profiling.describe_strings)


def label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank raw labels by distinct post count, showing the class balance before humor is merged into fake."""
    return profiling.label_counts(Corpus(spark, folder).posts)


def event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rank news events by distinct post count."""
    return profiling.event_counts(Corpus(spark, folder).posts)


def event_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Count fake, real, reposted and duplicate posts per news event."""
    return profiling.event_summary(Corpus(spark, folder).posts)


def event_preview(
    spark: SparkSession, folder: str, word: str = "sandy", n: int = 61
) -> DataFrame:
    """Preview an event by returning the first ``n`` training posts whose image IDs contain ``word``."""
    matching_df = profiling.filter_contains(
        Corpus(spark, folder).train, "image_ids", word
    )
    return profiling.first_rows(
        matching_df.select("row_id", "post_id", "image_ids", "post_text", "label"), n
    )


def noise_census(spark: SparkSession, folder: str) -> DataFrame:
    """Measure what each cleaning rule would remove from the training text in isolation, to help choose a recipe."""
    return profiling.noise_census(spread(Corpus(spark, folder).train))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute non-null and approximate distinct counts per column, without shuffling the values."""
    return Corpus(spark, folder).per_split(sketches.approx_column_profile)


def approx_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the row count and approximate distinct post and author counts per news event."""
    return sketches.approx_event_counts(Corpus(spark, folder).posts)


def approx_common_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Find terms that occur in more than about 5% of the raw training posts and would be pruned from a vocabulary."""
    corpus = Corpus(spark, folder)
    return sketches.approx_common_terms(
        spread(corpus.train), corpus.table("term_stop_words")
    )
