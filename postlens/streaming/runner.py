"""Write a stream to an output store with exactly-once semantics for each micro-batch."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.plans.staging import is_local, materialize, get_shuffle_partitions
from postlens.sources.store import Commit, Store

logger = logging.getLogger(__name__)

STATE_PARTITIONS_SETTING = "spark.postlens.statePartitions"
_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
# Approximate number of input file bytes per state partition.
STATE_INPUT_BYTES = 32 << 20

# State that is never evicted must stay off-heap and be checkpointed incrementally, not in full on every batch.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def get_state_partitions(spark: SparkSession, expected_bytes: int | None = None) -> int:
    """Return the state partition count for a new stream, which Spark fixes for the stream's lifetime.

    Each partition has one database per stateful operator, using megabytes of disk and several open files even when
    empty. Unless configured explicitly, the count therefore scales with ``expected_bytes``, the stream's total input
    size. Without that estimate, a cluster uses Spark's default shuffle partition count and at least one per core,
    because the initial number of executors does not predict how large the state will grow.
    """
    configured = spark.conf.get(STATE_PARTITIONS_SETTING, None)
    if not configured and expected_bytes is not None:
        return max(
            spark.sparkContext.defaultParallelism,
            ceil(expected_bytes / STATE_INPUT_BYTES),
        )
    configured = configured or spark.conf.get(_SHUFFLE_PARTITIONS_SETTING, None)
    if configured or is_local(spark):
        return int(configured or get_shuffle_partitions(spark))
    n_partitions = max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS_SETTING)), get_shuffle_partitions(spark)
    )
    logger.warning(
        "a new stream keeps its state in %d partitions; %s sets others",
        n_partitions,
        STATE_PARTITIONS_SETTING,
    )
    return n_partitions


@contextmanager
def _apply_state_settings(
    spark: SparkSession, expected_bytes: int | None
) -> Iterator[None]:
    """Temporarily apply the state store settings while a query starts; the query keeps its own copy."""
    original_conf = {
        key: spark.conf.get(key, None)
        for key in (*_STATE_DEFAULTS, _SHUFFLE_PARTITIONS_SETTING)
    }
    settings = {
        key: original_conf[key] or value for key, value in _STATE_DEFAULTS.items()
    }
    for key, value in (
        settings
        | {_SHUFFLE_PARTITIONS_SETTING: get_state_partitions(spark, expected_bytes)}
    ).items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def start(
    stream_df: DataFrame,
    output: str,
    process_batch: Callable[[Commit, DataFrame], object],
    every: str | None = None,
    mode: str = "append",
    expected_bytes: int | None = None,
) -> StreamingQuery:
    """Start a query that commits ``process_batch(commit, batch_df)`` to the store at ``output`` for each batch.

    The query stops after processing all available data, or triggers at the interval ``every``, such as "1 minute".
    It checkpoints inside the store, so a restart resumes where it left off. Each commit records its batch
    ID, so a batch that Spark replays after a restart is not applied twice.

    ``process_batch`` should read the batch once, in full, and materialize it if it needs to reuse it.
    ``expected_bytes`` sizes the state of a new stream; see :func:`get_state_partitions`.
    """
    store = Store(stream_df.sparkSession, output)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if store.snapshot().notes.get("batch_id", -1) >= batch_id:
            # Stateful operators save their state only when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        with store.commit() as commit:
            process_batch(commit, batch_df)
            commit.notes["batch_id"] = batch_id

    writer = stream_df.writeStream.outputMode(mode).foreachBatch(commit_batch)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    with _apply_state_settings(stream_df.sparkSession, expected_bytes):
        return writer.option("checkpointLocation", (store.root / "_stream").uri).start()


def increment_counts(
    commit: Commit, name: str, increments: DataFrame, keys: Sequence[str]
) -> None:
    """Add ``increments``, which must be unique on ``keys``, to a stored counts table, upserting only affected rows."""
    if name in commit:
        increments = materialize(increments)
        sums = (
            F.sum(column).alias(column)
            for column in increments.columns
            if column not in keys
        )
        increments = (
            commit.rows_for(name, increments)
            .unionByName(increments)
            .groupBy(*keys)
            .agg(*sums)
        )
    commit.upsert(name, increments, keys)
