"""Queries for terms, vocabularies and feature tables."""

from pyspark.sql import DataFrame, SparkSession

from postlens.corpus import Corpus
from postlens.functions import tokens
from postlens.functions.fields import extract_event
from postlens.functions.shapes import union_with_tag
from postlens.jobs.publish import publish_features
from postlens.operators import features
from postlens.operators.holdout import union_splits
from postlens.operators.recipes import NO_REPOSTS, RECIPES, STANDARD
from postlens.operators.stop_words import remove_stop_words
from postlens.plans.concurrency import map_concurrently
from postlens.plans.staging import scratch_folder, spread


def word_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each raw post into lowercase terms, removing stop words and preserving order."""
    corpus = Corpus(spark, folder)
    terms_df = corpus.per_split(spread).select(
        "split", "row_id", tokens.word_terms("post_text").alias("terms")
    )
    return remove_stop_words(terms_df, "terms", corpus.table("term_stop_words"))


def term_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the vocabulary and inverse document frequencies of the standard training examples."""
    return Corpus(spark, folder).training_set(STANDARD).numbered_vocabulary()


def pruned_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Return the terms each recipe prunes as too frequent, with the number of fake examples containing them."""
    training_sets = map_concurrently(
        spark, Corpus(spark, folder).training_set, RECIPES.values()
    )
    return union_with_tag(
        "recipe",
        {
            name: training_set.pruned_terms()
            for name, training_set in zip(RECIPES, training_sets, strict=True)
        },
    )


def tfidf_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return L2-normalized TF-IDF features for the standard examples of both splits."""
    return publish_features(Corpus(spark, folder), scratch_folder(spark, "features"))


def _count_terms(corpus: Corpus, kind: features.FeatureKind) -> DataFrame:
    training_set = corpus.training_set(NO_REPOSTS, kind)
    bags = union_splits(training_set.bags, corpus.test_bags(NO_REPOSTS, kind)).drop(
        "label"
    )
    return features.term_counts(bags, training_set.terms).select(
        "split", "row_id", "term", "n"
    )


def bag_of_words(spark: SparkSession, folder: str) -> DataFrame:
    """Count words in the no-reposts examples, using the unpruned training vocabulary."""
    return _count_terms(Corpus(spark, folder), features.WORDS)


def char_bigrams(spark: SparkSession, folder: str) -> DataFrame:
    """Count character bigrams within the words of the no-reposts examples."""
    return _count_terms(Corpus(spark, folder), features.BIGRAMS).withColumnRenamed(
        "term", "bigram"
    )


def vocabulary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the standard vocabulary's coverage of each test event, to detect drift between events."""
    corpus = Corpus(spark, folder)
    training_set = corpus.training_set(STANDARD)
    examples = STANDARD.test_examples(
        corpus.test.dropna(subset="image_ids"), corpus.lexicon, [extract_event()]
    )
    return features.vocabulary_coverage(
        features.to_bags(examples),
        training_set,
        corpus.table("term_stop_words"),
        "event",
    )
