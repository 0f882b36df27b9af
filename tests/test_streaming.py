"""Tests that streaming jobs match their batch results across failures and restarts."""

from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from postlens.jobs.serving import SavedModel, train_and_save
from postlens.operators.recipes import LIGHT
from postlens.queries import streams
from postlens.sources import post_files
from postlens.sources.filesystem import SharedPath
from postlens.sources.store import Store
from postlens.streaming import feed, files, runner, training
from postlens.streaming.sources import read_file_stream
from tests.support import (
    assert_matches_sql,
    read_records,
    rows,
    stopped_before_commit,
    write_table,
)


def run_with_interruptions(write_batch, start_query) -> None:
    """Process three batches, injecting failures just before the first commits and just after the second does."""
    original_create = SharedPath.create

    def create_then_fail(*args, **kwargs):
        original_create(*args, **kwargs)
        raise OSError("stopped")

    write_batch(0)
    with stopped_before_commit():
        start_query().awaitTermination()
    start_query().awaitTermination()
    write_batch(1)
    with patch.object(SharedPath, "create", create_then_fail), pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        start_query().awaitTermination()
    write_batch(2)
    start_query().awaitTermination()


@pytest.fixture
def interrupted(spark, awkward, tmp_path):
    """Run a job over an input table in three batches with injected failures, and return the store's final snapshot."""

    def run(table_name, job):
        records = read_records(awkward, table_name)
        input_dir = tmp_path / "inbox"
        output_dir = str(tmp_path / "output")

        def write_batch(batch_id):
            (input_dir / str(batch_id)).mkdir(parents=True)
            write_table(input_dir / str(batch_id), table_name, records[batch_id::3])

        run_with_interruptions(
            write_batch,
            lambda: job(
                read_file_stream(spark, f"{input_dir}/*", table_name), output_dir
            ),
        )
        assert Store(spark, output_dir).snapshot().version == 3
        return Store(spark, output_dir).snapshot()

    return run


def test_event_counts_are_correct_after_restarts(interrupted, awkward):
    assert_matches_sql(
        interrupted("post_feed", feed.count_events).read("event_counts"),
        awkward,
        "stream_event_counts",
    )


def test_deduplication_is_correct_after_restarts(interrupted, awkward):
    assert_matches_sql(
        interrupted("post_feed", feed.dedup_texts).read("texts"),
        awkward,
        "stream_dedup_posts",
    )


def test_training_is_correct_after_restarts(interrupted, corpus, awkward):
    word_lists = corpus.lexicon, corpus.table("term_stop_words")
    snapshot = interrupted(
        "train_posts",
        lambda df, output_dir: training.train_bayes(df, *word_lists, output_dir),
    )
    assert_matches_sql(
        training.get_current_model(snapshot), awkward, "stream_bayes_training"
    )


def test_ingestion_is_correct_after_restarts(spark, corpus, awkward, tmp_path):
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "output")
    lines_df = corpus.table("post_lines")
    names = [name for (name,) in rows(lines_df.select("file_name").distinct())]
    run_with_interruptions(
        lambda batch_id: post_files.restore_files(
            lines_df.filter(lines_df.file_name.isin(names[batch_id::3])), input_dir
        ),
        lambda: files.load_arriving_files(spark, input_dir, output_dir),
    )
    assert_matches_sql(
        Store(spark, output_dir).read("posts"), awkward, "load_post_files"
    )
    assert_matches_sql(
        post_files.summarize_rejections(Store(spark, output_dir).read("quarantine")),
        awkward,
        "rejected_records",
    )


def test_processing_time_trigger_picks_up_new_files(spark, awkward, tmp_path):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "output")
    input_dir.mkdir()
    query = feed.dedup_texts(
        read_file_stream(spark, str(input_dir), "post_feed"),
        output_dir,
        every="100 milliseconds",
    )
    try:
        write_table(tmp_path, "post_feed", read_records(awkward, "post_feed"))
        Path(tmp_path / "post_feed.parquet").rename(input_dir / "arrived.parquet")
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_matches_sql(
        Store(spark, output_dir).read("texts"), awkward, "stream_dedup_posts"
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_state_partition_count_is_configurable(spark, awkward, tmp_path, set_conf):
    set_conf(runner.STATE_PARTITIONS_SETTING, 3)
    feed.dedup_texts(
        read_file_stream(spark, f"{awkward}/post_feed*", "post_feed"), str(tmp_path)
    ).awaitTermination()
    assert len(list(tmp_path.glob("_stream/state/0/[0-9]*"))) == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_cluster_state_partitions_use_shuffle_setting_or_default(
    spark, monkeypatch, set_conf
):
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    set_conf("spark.sql.shuffle.partitions", 500)
    assert runner.get_state_partitions(spark) == 500
    spark.conf.unset("spark.sql.shuffle.partitions")
    assert runner.get_state_partitions(spark) == max(
        200, spark.sparkContext.defaultParallelism
    )


def test_stream_runs_on_cluster_without_partition_settings(
    spark, awkward, tmp_path, monkeypatch, set_conf
):
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    set_conf("spark.sql.shuffle.partitions", 8)
    spark.conf.unset("spark.sql.shuffle.partitions")
    feed.dedup_texts(
        read_file_stream(spark, f"{awkward}/post_feed*", "post_feed"), str(tmp_path)
    ).awaitTermination()
    assert_matches_sql(
        Store(spark, str(tmp_path)).read("texts"), awkward, "stream_dedup_posts"
    )
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None


@pytest.fixture(scope="module")
def frozen_model(spark, corpus, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    train_and_save(corpus, model_dir, LIGHT)
    return SavedModel.load(spark, model_dir)


@pytest.fixture
def backfill_width(spark, awkward, monkeypatch, set_conf, tmp_path):
    """Run a backfill on a simulated cluster with no partition settings, and return its state partition count."""
    monkeypatch.setattr(runner, "is_local", lambda _: False)
    monkeypatch.setattr(
        streams, "scratch_folder", lambda _, purpose: str(tmp_path / purpose)
    )
    set_conf("spark.sql.shuffle.partitions", 8)
    spark.conf.unset("spark.sql.shuffle.partitions")

    def run(backfill):
        backfill(spark, awkward)
        return len(list(tmp_path.glob("*/_stream/state/0/[0-9]*")))

    return run


def test_state_partitions_scale_with_input_size_unless_configured(spark, set_conf):
    assert (
        runner.get_state_partitions(spark, 0) == spark.sparkContext.defaultParallelism
    )
    assert runner.get_state_partitions(spark, 5_000 * runner.STATE_INPUT_BYTES) == 5_000
    set_conf(runner.STATE_PARTITIONS_SETTING, 3)
    assert runner.get_state_partitions(spark, 5_000 * runner.STATE_INPUT_BYTES) == 3


def test_small_dedup_backfill_uses_one_state_partition_per_core(spark, backfill_width):
    assert (
        backfill_width(streams.stream_dedup_posts)
        == spark.sparkContext.defaultParallelism
    )


def test_small_event_counts_backfill_uses_one_state_partition_per_core(
    spark, backfill_width
):
    assert (
        backfill_width(streams.stream_event_counts)
        == spark.sparkContext.defaultParallelism
    )


def test_small_hourly_fakes_backfill_uses_one_state_partition_per_core(
    spark, backfill_width
):
    assert (
        backfill_width(streams.stream_hourly_fakes)
        == spark.sparkContext.defaultParallelism
    )


def test_small_scoring_backfill_uses_one_state_partition_per_core(
    spark, backfill_width
):
    assert (
        backfill_width(streams.stream_score_posts)
        == spark.sparkContext.defaultParallelism
    )
