"""Queries that ingest and export post files and publish the resulting tables."""

from pyspark.sql import DataFrame, SparkSession

from postlens.corpus import Corpus
from postlens.jobs import ingest
from postlens.jobs.publish import publish_holdout
from postlens.plans.concurrency import run_concurrently
from postlens.plans.staging import scratch_folder
from postlens.sources import post_files


def _restore_inbox(corpus: Corpus) -> str:
    return post_files.restore_inbox(corpus.table("post_lines"))


def load_post_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files archived in ``post_lines`` into a table and return the typed records."""
    inbox = _restore_inbox(Corpus(spark, folder))
    return ingest.load_files(spark, inbox, scratch_folder(spark, "loaded")).read(
        "posts"
    )


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source location and rejection reason of each record quarantined during loading."""
    inbox = _restore_inbox(Corpus(spark, folder))
    return post_files.summarize_rejections(
        ingest.load_files(spark, inbox, scratch_folder(spark, "loaded")).read(
            "quarantine"
        )
    )


def export_post_files(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip the training posts through post files to show that values and row order are preserved."""
    export_path = scratch_folder(spark, "export")
    post_files.write_posts(Corpus(spark, folder).train, export_path)
    return post_files.number_in_file_order(
        post_files.read_records(spark, export_path), "row_no"
    )


def holdout_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish both splits as one table with global row numbers and the humor label merged into fake."""
    return publish_holdout(Corpus(spark, folder), scratch_folder(spark, "holdout"))


def merge_new_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the incoming files into the deduplicated training table in two incremental runs and return the result."""
    corpus = Corpus(spark, folder)
    output_path = scratch_folder(spark, "examples")
    inbox, _ = run_concurrently(
        spark,
        lambda: _restore_inbox(corpus),
        lambda: ingest.start_examples(corpus.train, output_path),
    )
    ingest.merge_examples(
        spark,
        inbox,
        output_path,
        max_files=len(post_files.list_files(spark, inbox)) // 2,
    )
    return ingest.merge_examples(spark, inbox, output_path)


def upsert_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the incoming posts and corrections, and return the current row and change status of each post."""
    corpus = Corpus(spark, folder)
    output_path = scratch_folder(spark, "posts")
    inbox, _ = run_concurrently(
        spark,
        lambda: _restore_inbox(corpus),
        lambda: ingest.start_current_posts(corpus.train, output_path),
    )
    return ingest.upsert_posts(spark, inbox, output_path)
