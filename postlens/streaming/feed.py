"""Streaming jobs that maintain tables from a message feed with at-least-once delivery.

No job sets a watermark, so arbitrarily late messages and redeliveries are counted correctly, and results do not
depend on arrival order or batching. The trade-off is one RocksDB state entry per message.
If the total size of the feed's files is known, as in a backfill, ``expected_bytes`` sizes the state partition count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    hour,
    min_by,
    pmod,
    posexplode,
    to_date,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from postlens.functions.fields import extract_event
from postlens.functions.shapes import alias_columns
from postlens.jobs.serving import SavedModel
from postlens.operators.duplicates import with_bare_text
from postlens.plans.staging import materialize
from postlens.schema import FAKE
from postlens.sources.store import Commit
from postlens.streaming.runner import increment_counts, start

_LATENESS_THRESHOLD = "INTERVAL 1 HOUR"
# Spread a hot key, such as a prolific author or viral post, across up to this many tasks.
_N_SALT_BUCKETS = 256


def _once(messages: DataFrame) -> DataFrame:
    return messages.dropDuplicates(["feed_id"])


def score_messages(
    feed: DataFrame,
    model: SavedModel,
    output: str,
    every: str | None = None,
    expected_bytes: int | None = None,
) -> StreamingQuery:
    """Append each message's scores and prediction to the ``predictions`` table."""

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.append("predictions", model.predict(materialize(batch_df)))

    messages = _once(feed.select("feed_id", "post_id", "post_text"))
    return start(messages, output, process_batch, every, expected_bytes=expected_bytes)


def count_events(
    feed: DataFrame,
    output: str,
    every: str | None = None,
    expected_bytes: int | None = None,
) -> StreamingQuery:
    """Maintain exact distinct counts of messages, posts and authors per event in ``event_counts``.

    Structured Streaming does not support distinct aggregations, so each micro-batch increments the counts by the
    number of IDs not yet in the state store. Deduplication runs in two stages, the first on
    a salted key, so that a prolific author's messages do not all go to one task.
    """
    id_columns = {"n_messages": "feed_id", "n_posts": "post_id", "n_authors": "user_id"}
    salt = pmod(xxhash64("feed_id"), _N_SALT_BUCKETS).alias("salt")
    distinct_ids = (
        feed.dropna(subset="image_ids")
        .select(
            extract_event(),
            salt,
            posexplode(array(*id_columns.values())).alias("kind", "id"),
        )
        .dropna(subset="id")
        .dropDuplicates(["event", "kind", "id", "salt"])
        .dropDuplicates(["event", "kind", "id"])
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        counts = (
            count_if(col("kind") == kind).alias(name)
            for kind, name in enumerate(id_columns)
        )
        increment_counts(
            commit, "event_counts", batch_df.groupBy("event").agg(*counts), ["event"]
        )

    return start(
        distinct_ids, output, process_batch, every, expected_bytes=expected_bytes
    )


def count_hourly_fakes(
    feed: DataFrame,
    model: SavedModel,
    output: str,
    every: str | None = None,
    expected_bytes: int | None = None,
) -> StreamingQuery:
    """Maintain total, predicted-fake and late message counts per event and posting hour in ``hourly_fakes``."""
    keys = ["event", "post_day", "post_hour"]
    is_late = col("received_at") > col("created_at") + expr(_LATENESS_THRESHOLD)
    time_columns = alias_columns(
        post_day=to_date("created_at"), post_hour=hour("created_at"), late=is_late
    )
    messages = feed.dropna(subset=["image_ids", "created_at"]).select(
        "feed_id", "post_text", extract_event(), *time_columns
    )
    counts = alias_columns(
        n_messages=count("*"),
        n_fake=count_if(col("prediction") == FAKE),
        n_late=count_if("late"),
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        increment_counts(
            commit,
            "hourly_fakes",
            model.predict(materialize(batch_df)).groupBy(*keys).agg(*counts),
            keys,
        )

    return start(
        _once(messages), output, process_batch, every, expected_bytes=expected_bytes
    )


def dedup_texts(
    feed: DataFrame,
    output: str,
    every: str | None = None,
    expected_bytes: int | None = None,
) -> StreamingQuery:
    """Deduplicate messages by ``bare_text`` into ``texts``, keeping the lowest ``feed_id`` and the number of copies."""
    texts = (
        _once(with_bare_text(feed).select("feed_id", "post_id", "bare_text"))
        .groupBy("bare_text")
        .agg(
            *alias_columns(
                feed_id=F.min("feed_id"),
                post_id=min_by("post_id", "feed_id"),
                n_copies=count("*"),
            )
        )
        .select("feed_id", "post_id", "bare_text", "n_copies")
    )

    def process_batch(commit: Commit, batch_df: DataFrame) -> None:
        commit.upsert("texts", batch_df, keys=["bare_text"])

    return start(
        texts,
        output,
        process_batch,
        every,
        mode="update",
        expected_bytes=expected_bytes,
    )
