"""Queries for text cleaning, repost detection, tokenization and lemmatization."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from postlens.corpus import Corpus
from postlens.functions import cleaning
from postlens.functions.fields import merged_label
from postlens.functions.tokens import whitespace_tokens
from postlens.operators import lexicon, reposts, stop_words
from postlens.plans.numbering import with_row_number
from postlens.plans.staging import spread


def _clean_posts(posts: DataFrame, clean: cleaning.Cleaner) -> DataFrame:
    return spread(posts).select("row_id", clean("post_text").alias("clean_text"))


def clean_standard(spark: SparkSession, folder: str) -> DataFrame:
    """Remove URLs, mentions, escape sequences, punctuation, emoji and digits from all posts, preserving case."""
    return Corpus(spark, folder).per_split(
        lambda posts: _clean_posts(posts, cleaning.clean_standard)
    )


def clean_lowercase(spark: SparkSession, folder: str) -> DataFrame:
    """Lowercase all posts and remove URLs, entities, punctuation, digits and symbols."""
    return Corpus(spark, folder).per_split(
        lambda posts: _clean_posts(posts, cleaning.clean_lowercase)
    )


def clean_no_reposts(spark: SparkSession, folder: str) -> DataFrame:
    """Remove mentions, symbols, escape sequences and URLs from training posts and normalize whitespace."""
    return _clean_posts(Corpus(spark, folder).train, cleaning.clean_no_reposts)


def clean_light(spark: SparkSession, folder: str) -> DataFrame:
    """Remove URLs, mentions, escape sequences and common emoji from training posts.

    Punctuation, digits and case are preserved.
    """
    return _clean_posts(Corpus(spark, folder).train, cleaning.clean_light)


def repost_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the repost indicators in each training post's raw text."""
    return reposts.flag_reposts(
        spread(Corpus(spark, folder).train).select("row_id", "post_text")
    ).drop("post_text")


def original_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training posts that are not reposts, renumbered from 0 in file order."""
    originals_df = reposts.drop_reposts(Corpus(spark, folder).train)
    numbered_df = with_row_number(
        originals_df.select("row_id", "post_id", "post_text", merged_label()),
        ["row_id"],
        "row_no",
    )
    return numbered_df.select("row_id", "row_no", "post_id", "post_text", "label")


def repost_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the training posts matched by each repost rule, both in isolation and after the preceding rules."""
    return reposts.repost_funnel(spread(Corpus(spark, folder).train))


def whole_word_repost_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the repost funnel matching markers such as ``RT`` as whole words anywhere, to assess the stricter rule."""
    return reposts.repost_funnel(spread(Corpus(spark, folder).train), word_markers=True)


def kept_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each cleaned training post, removing stop words of all languages and standalone punctuation."""
    corpus = Corpus(spark, folder)
    tokens = whitespace_tokens(cleaning.clean_no_reposts("post_text")).alias("tokens")
    tokens_df = (
        spread(corpus.train)
        .select("row_id", tokens)
        .withColumn("n_tokens", size("tokens"))
    )
    filtered_df = stop_words.remove_stop_words(
        tokens_df, "tokens", stop_words.extend_stop_words(corpus.table("stop_words"))
    )
    return filtered_df.select(
        "row_id",
        "tokens",
        (col("n_tokens") - size("tokens")).cast("long").alias("n_removed"),
    )


def stop_word_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences in the training text of each entry in the combined stop word list."""
    corpus = Corpus(spark, folder)
    tokens = whitespace_tokens(cleaning.clean_no_reposts("post_text"))
    stop_words_df = stop_words.extend_stop_words(corpus.table("stop_words"))
    return stop_words.stop_word_hits(spread(corpus.train), tokens, stop_words_df)


def token_lemmas(spark: SparkSession, folder: str) -> DataFrame:
    """Map each distinct token in the cleaned training text to its noun lemma."""
    corpus = Corpus(spark, folder)
    tokens = whitespace_tokens(cleaning.clean_standard("post_text"))
    return lexicon.token_lemmas(
        spread(corpus.train),
        tokens,
        corpus.table("noun_lemmas"),
        corpus.table("noun_exceptions"),
    )
