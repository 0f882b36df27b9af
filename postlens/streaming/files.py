"""Watch a folder for post files, and validate and load each one as it arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postlens.jobs.ingest import ingest_batch
from postlens.sources import post_files
from postlens.sources.records import assemble_records
from postlens.sources.store import Commit
from postlens.streaming.runner import start


def load_arriving_files(
    spark: SparkSession, inbox: str, output: str, every: str | None = None
) -> StreamingQuery:
    """Ingest new files into the ``posts``, ``quarantine`` and ``files`` tables, as the batch loader does.

    Each file or parts folder must appear in ``inbox`` atomically, for example by being renamed into place.
    File names already recorded in the ``files`` table are skipped, regardless of their path.
    """

    def process_batch(commit: Commit, lines: DataFrame) -> None:
        records = post_files.parse_records(assemble_records(lines))
        if "files" in commit:
            records = records.join(commit.read("files"), "file_name", "left_anti")
        ingest_batch(commit, records)

    return start(
        post_files.scan_lines(spark.readStream, inbox), output, process_batch, every
    )
