"""Incrementally ingest post files into stored tables, processing each file exactly once.

Each ingestion job commits three tables atomically: its target table, the ``quarantine`` table of rejected records,
and the ingestion log ``files``. Logged files are never read again, and a run that fails before its
commit leaves all three tables unchanged, so every run is safe to retry.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, when

from postlens.errors import StoreError
from postlens.functions.fields import has_usable_label
from postlens.functions.shapes import alias_columns, union_with_tag
from postlens.operators.duplicates import dedup_posts, keep_first, keep_last
from postlens.plans.concurrency import run_concurrently
from postlens.plans.staging import materialize
from postlens.schema import POST_COLUMNS
from postlens.sources import post_files
from postlens.sources.store import Commit, Snapshot, Store

BatchHandler = Callable[[Commit, DataFrame], object]


def _quarantine_and_log_files(commit: Commit, records: DataFrame) -> None:
    """Quarantine rejected records and log each file with its record counts and header validation results."""
    is_accepted = post_files.is_accepted()
    # A file's accepted records aggregate into one row, so the text is parsed only once for both tables.
    position_cols = (
        when(~is_accepted, col(name)).alias(name) for name in ("record_no", "piece_no")
    )
    counts = alias_columns(
        n_accepted=count_if(is_accepted),
        n_labelled=count_if(is_accepted & has_usable_label()),
    )
    aggregated = materialize(
        records.groupBy("file_name", *position_cols, "reason", "record").agg(*counts)
    )
    n_rejected = count_if(post_files.is_record_start())
    file_stats = alias_columns(
        n_records=F.sum("n_accepted") + n_rejected,
        n_accepted=F.sum("n_accepted"),
        n_rejected=n_rejected,
        n_labelled=F.sum("n_labelled"),
        header=F.max(when(col("record_no") == 0, col("record"))),
    )
    file_log = (
        aggregated.groupBy("file_name")
        .agg(*file_stats)
        .withColumns(post_files.validate_header(col("header")))
    )
    run_concurrently(
        records.sparkSession,
        lambda: commit.append(
            "quarantine", post_files.get_rejected_records(aggregated)
        ),
        lambda: commit.append("files", file_log.drop("header")),
    )


def append_posts(commit: Commit, posts: DataFrame) -> None:
    """Append accepted records to the ``posts`` table."""
    commit.append("posts", posts)


def ingest_batch(
    commit: Commit, records: DataFrame, handler: BatchHandler = append_posts
) -> None:
    """Pass accepted records to ``handler``, quarantine the rest and add the source files to the ingestion log."""
    run_concurrently(
        records.sparkSession,
        lambda: handler(commit, post_files.get_accepted_records(records)),
        lambda: _quarantine_and_log_files(commit, records),
    )


def _list_new_paths(
    spark: SparkSession, inbox: str, snapshot: Snapshot, max_files: int | None
) -> list[str]:
    paths_by_name = post_files.list_files(spark, inbox)
    names = list(paths_by_name)
    if names and "files" in snapshot:
        inbox_files = spark.createDataFrame(pa.table({"file_name": names}))
        names = sorted(
            inbox_files.join(snapshot.read("files"), "file_name", "left_anti")
            .toArrow()[0]
            .to_pylist()
        )
    return [path for name in names[:max_files] for path in paths_by_name[name]]


def _apply_new_files(
    store: Store,
    inbox: str,
    handler: BatchHandler,
    max_files: int | None,
    by_header: bool = False,
    recover: bool = False,
) -> Snapshot:
    paths = _list_new_paths(store.spark, inbox, store.snapshot(), max_files)
    # The first run commits even with no input files, so that readers see empty tables instead of missing ones.
    if paths or "files" not in store.snapshot():
        with store.commit() as commit:
            ingest_batch(
                commit,
                post_files.read_records(store.spark, paths, by_header, recover),
                handler,
            )
    return store.snapshot()


def _start(df: DataFrame, output: str, table_name: str, key: str) -> None:
    with Store(df.sparkSession, output).commit() as commit:
        if table_name in commit:
            raise StoreError(f"{output} already holds the table '{table_name}'")
        commit.upsert(table_name, df, keys=[key])


def load_files(
    spark: SparkSession,
    inbox: str,
    output: str,
    max_files: int | None = None,
    by_header: bool = False,
    recover: bool = False,
) -> Snapshot:
    """Append records from new files in ``inbox`` to ``posts``, optionally only the first ``max_files`` by name.

    Fields are mapped by position unless ``by_header`` is set. The ingestion log records header mismatches either way.
    Set ``recover`` for files with malformed quoting or mixed line endings; see :mod:`postlens.sources.post_files`.
    """
    return _apply_new_files(
        Store(spark, output), inbox, append_posts, max_files, by_header, recover
    )


def get_record_statuses(snapshot: Snapshot) -> DataFrame:
    """Return every record read by :func:`load_files`, as ``loaded`` with its values or with its rejection reason."""
    rejected = post_files.summarize_rejections(
        snapshot.read("quarantine")
    ).withColumnRenamed("reason", "status")
    records = (
        snapshot.read("posts")
        .withColumn("status", lit("loaded"))
        .unionByName(rejected, True)
    )
    return records.select("file_name", "record_no", "status", *POST_COLUMNS)


def start_examples(posts: DataFrame, output: str, source: str = "train_posts") -> None:
    """Initialize the ``examples`` table with the first post for each ``bare_text`` and its occurrence count."""
    deduplicated = dedup_posts(posts).withColumnRenamed("row_id", "source_no")
    _start(
        union_with_tag("source", {source: deduplicated}),
        output,
        "examples",
        "bare_text",
    )


def merge_examples(
    spark: SparkSession, inbox: str, output: str, max_files: int | None = None
) -> DataFrame:
    """Merge new files into ``examples``, inserting new texts and only incrementing ``n_copies`` for existing ones."""

    def merge_batch(commit: Commit, posts: DataFrame) -> None:
        with_source = posts.withColumnsRenamed(
            {"file_name": "source", "record_no": "source_no"}
        )
        incoming = materialize(dedup_posts(with_source, order=["source", "source_no"]))
        combined = union_with_tag(
            "_is_new", {False: commit.rows_for("examples", incoming), True: incoming}
        )
        merged = keep_first(
            combined, ["bare_text"], ["_is_new"], _total=F.sum("n_copies")
        )
        merged = merged.withColumn("n_copies", col("_total")).select(*incoming.columns)
        commit.upsert("examples", merged, keys=["bare_text"])

    return _apply_new_files(Store(spark, output), inbox, merge_batch, max_files).read(
        "examples"
    )


def start_current_posts(posts: DataFrame, output: str) -> None:
    """Initialize the ``current_posts`` table with the latest record for each ``post_id``."""
    latest = keep_last(posts.dropna(subset="post_id"), ["post_id"], ["row_id"])
    _start(latest.select(*POST_COLUMNS), output, "current_posts", "post_id")


def upsert_posts(
    spark: SparkSession, inbox: str, output: str, max_files: int | None = None
) -> DataFrame:
    """Upsert new files into ``current_posts``; the latest record for each post replaces the entire row.

    Returns the table with each post's ``status`` relative to the initial table: inserted, updated or unchanged.
    Only changed posts are written. The ``changes`` table stores the initial row of each one, so the
    status does not depend on how the files were batched across runs.
    """
    row = struct(*POST_COLUMNS)
    initial_row = col("starting_row")

    def upsert_batch(commit: Commit, posts: DataFrame) -> None:
        incoming = materialize(
            keep_last(
                posts.dropna(subset="post_id"), ["post_id"], ["file_name", "record_no"]
            )
        )
        existing = commit.rows_for("current_posts", incoming).select(
            "post_id", row.alias("starting_row")
        )
        changed = incoming.join(existing, "post_id", "left").filter(
            ~initial_row.eqNullSafe(row)
        )
        if "changes" in commit:
            prior_changes = commit.rows_for("changes", incoming).select(
                "post_id", struct(initial_row).alias("_earlier")
            )
            first_seen = when(col("_earlier").isNull(), initial_row).otherwise(
                col("_earlier.starting_row")
            )
            changed = changed.join(prior_changes, "post_id", "left").withColumn(
                "starting_row", first_seen
            )
        status = (
            when(initial_row.isNull(), "inserted")
            .when(initial_row.eqNullSafe(row), "unchanged")
            .otherwise("updated")
        )
        changed = materialize(
            changed.select(*POST_COLUMNS, initial_row, status.alias("status"))
        )
        run_concurrently(
            spark,
            lambda: commit.upsert(
                "current_posts", changed.select(*POST_COLUMNS), keys=["post_id"]
            ),
            lambda: commit.upsert(
                "changes",
                changed.select("post_id", "status", initial_row),
                keys=["post_id"],
            ),
        )

    snapshot = _apply_new_files(Store(spark, output), inbox, upsert_batch, max_files)
    posts = snapshot.read("current_posts").join(
        snapshot.read("changes").drop("starting_row"), "post_id", "left"
    )
    return posts.fillna("unchanged", "status")
