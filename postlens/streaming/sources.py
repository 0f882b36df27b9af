"""File-based streaming sources, either live or replayed from a table."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from postlens.plans.staging import scratch_folder
from postlens.schema import TABLE_SCHEMAS
from postlens.sources.filesystem import SharedPath
from postlens.sources.post_files import restore_inbox


def read_file_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, using the declared schema of the input table ``table``."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    ).parquet(folder)


def replay_as_stream(df: DataFrame, table: str, n_batches: int = 3) -> DataFrame:
    """Replay the archived rows of an input table as a stream of ``n_batches`` micro-batches, for a backfill.

    Rows are partitioned round-robin, so they arrive out of order and duplicates are spread across batches.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "replay")
    files_per_batch = spark.sparkContext.defaultParallelism
    df.repartition(n_batches * files_per_batch).write.parquet(folder)
    return read_file_stream(spark, folder, table, files_per_batch)


def replay_files(post_lines: DataFrame, n_batches: int = 3) -> Iterator[str]:
    """Move all archived post files into a new inbox in batches, yielding the inbox URI after each batch."""
    spark = post_lines.sparkSession
    restored = SharedPath(spark, restore_inbox(post_lines))
    inbox = SharedPath(spark, scratch_folder(spark, "inbox"))
    inbox.make_folder()
    file_names = restored.names()
    for batch_idx in range(n_batches):
        for file_name in file_names[batch_idx::n_batches]:
            (restored / file_name).move_to(inbox / file_name)
        yield inbox.uri
