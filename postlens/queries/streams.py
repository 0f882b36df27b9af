"""Backfill queries. Each replays a full input table through a streaming job and returns the final table."""

from pyspark.sql import DataFrame, SparkSession

from postlens.corpus import Corpus
from postlens.jobs.ingest import load_files
from postlens.jobs.serving import SavedModel, train_and_save
from postlens.operators.recipes import LIGHT
from postlens.plans.concurrency import run_concurrently
from postlens.plans.staging import scratch_folder
from postlens.sources.filesystem import SharedPath
from postlens.sources.store import Store
from postlens.sources.tables import table_location
from postlens.streaming import feed, files, training
from postlens.streaming.sources import replay_as_stream, replay_files


def _replay_feed(corpus: Corpus) -> DataFrame:
    return replay_as_stream(corpus.table("post_feed"), "post_feed")


def _feed_size_bytes(corpus: Corpus) -> int:
    return SharedPath(corpus.spark, table_location(corpus.folder, "post_feed")).size()


def _load_feed_and_frozen_model(corpus: Corpus) -> list:
    def train_and_load_model() -> SavedModel:
        model_path = scratch_folder(corpus.spark, "model")
        train_and_save(corpus, model_path, LIGHT)
        return SavedModel.load(corpus.spark, model_path)

    return run_concurrently(
        corpus.spark, lambda: _replay_feed(corpus), train_and_load_model
    )


def stream_load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archived files in batches, resuming the stream for each, and return record counts per file."""
    output_path = scratch_folder(spark, "loaded")
    for inbox in replay_files(Corpus(spark, folder).table("post_lines")):
        files.load_arriving_files(spark, inbox, output_path).awaitTermination()
    snapshot = Store(spark, output_path).snapshot()
    # With no input files the stream runs no micro-batch, so use the batch loader to create the empty tables.
    files_df = (
        snapshot if snapshot.version else load_files(spark, inbox, output_path)
    ).read("files")
    return files_df.select(
        "file_name", "n_records", "n_accepted", "n_rejected", "n_labelled"
    )


def stream_score_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Score each message exactly once, despite redeliveries, with the pretrained light-recipe model."""
    corpus = Corpus(spark, folder)
    output_path = scratch_folder(spark, "scores")
    messages, model = _load_feed_and_frozen_model(corpus)
    feed.score_messages(
        messages, model, output_path, expected_bytes=_feed_size_bytes(corpus)
    ).awaitTermination()
    return Store(spark, output_path).read("predictions")


def stream_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running counts of distinct messages, posts and authors per news event."""
    corpus = Corpus(spark, folder)
    output_path = scratch_folder(spark, "events")
    feed.count_events(
        _replay_feed(corpus), output_path, expected_bytes=_feed_size_bytes(corpus)
    ).awaitTermination()
    return Store(spark, output_path).read("event_counts")


def stream_hourly_fakes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the messages that the pretrained model classifies as fake, per event and posting hour."""
    corpus = Corpus(spark, folder)
    output_path = scratch_folder(spark, "hourly")
    messages, model = _load_feed_and_frozen_model(corpus)
    feed.count_hourly_fakes(
        messages, model, output_path, expected_bytes=_feed_size_bytes(corpus)
    ).awaitTermination()
    return Store(spark, output_path).read("hourly_fakes")


def stream_dedup_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the feed by text, ignoring URLs, and return the first message of each with its occurrence count."""
    corpus = Corpus(spark, folder)
    output_path = scratch_folder(spark, "texts")
    feed.dedup_texts(
        _replay_feed(corpus), output_path, expected_bytes=_feed_size_bytes(corpus)
    ).awaitTermination()
    return Store(spark, output_path).read("texts")


def stream_bayes_training(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally train a word-count Naive Bayes model in one pass over the training posts and return it."""
    corpus = Corpus(spark, folder)
    output_path = scratch_folder(spark, "model")
    inputs = run_concurrently(
        spark,
        lambda: replay_as_stream(corpus.train, "train_posts"),
        lambda: corpus.lexicon,
        lambda: corpus.table("term_stop_words"),
    )
    training.train_bayes(*inputs, output_path).awaitTermination()
    return training.get_current_model(Store(spark, output_path).snapshot())
