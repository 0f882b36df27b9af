"""Iterative training: in each round every block computes a local update, and the partials are summed by coordinate.

A single Spark job runs one round for all active learners. All state between rounds lives in one checkpointed table, so
losing an executor costs only part of a round, and an interrupted run can resume from a saved copy. Partials are split
into coordinate slices and summed by tree aggregation with bounded fan-in, and each block receives a reply covering
only its own coordinates. The driver collects just a few metrics per model, regardless of the number of blocks or terms.

A round's checkpoint is deleted once the next one is complete, unless a learner finished in that round, so disk usage
does not grow with the number of rounds.
"""

from __future__ import annotations

import gc
import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import closing, nullcontext
from itertools import pairwise
from math import ceil
from typing import Any, NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

from postlens.models.blocks import (
    MIN_BLOCKS,
    Block,
    PackedDataset,
    deserialize_block,
    serialize_payloads,
    deserialize_payloads,
)
from postlens.models.linear import LinearModel
from postlens.plans.shipping import pickle_once, register_pickle_by_value
from postlens.plans.staging import Scratch, materialize
from postlens.sources.store import Store

register_pickle_by_value(__name__)

logger = logging.getLogger(__name__)

# Maximum number of partials for one slice that a single task aggregates.
FAN_IN = 32
_MAX_SLICE_WIDTH = 1 << 15
# Config key for the interval between progress saves, used when a run has a progress folder.
SAVE_SECONDS_SETTING = "spark.postlens.saveSeconds"
_DEFAULT_SAVE_SECONDS = 600

# For each learner, a block has one state row, plus one row per slice that holds its partial and later the reply.
_STATE_SLICE = -1
_ROUND_STATE_SCHEMA = StructType(
    [
        *(StructField(key, IntegerType()) for key in ("learner", "block", "slice")),
        StructField("payload", BinaryType()),
    ]
)
# Disabled for rounds: partitioning is known in advance and rows are few, so AQE and codegen would only add overhead.
_ROUND_SETTINGS = (
    "adaptive.enabled",
    "codegen.wholeStage",
    "constraintPropagation.enabled",
)


class BlockContext(NamedTuple):
    """A block's input from the previous round: its state and the reply to its partial."""

    state: Any
    reply: np.ndarray


class BlockUpdate(NamedTuple):
    """A block's output for one round.

    ``share`` is its partial, with one row per shared column. ``figures`` holds metrics that are summed over all blocks.
    """

    state: Any
    share: np.ndarray
    figures: np.ndarray


class Learner(Protocol):
    """A training algorithm for one model, or several that finish together. Its ``repr`` includes its parameters."""

    n_figures: int

    def step(
        self, block: Block, round_index: int, context: BlockContext | None
    ) -> BlockUpdate:
        """Compute the local update for one block. ``round_index`` is zero-based."""

    def reply(
        self, coordinates: np.ndarray, partial: np.ndarray, sums: np.ndarray
    ) -> np.ndarray:
        """Compute the values to send back to a block for ``coordinates``, from its partial and the global sums."""

    def is_done(self, n_rounds: int, metrics: np.ndarray) -> bool:
        """Return whether to stop after ``n_rounds``, given the summed metrics of the latest round."""

    def weights(self, state: Any) -> np.ndarray:
        """Return the weight of each of a block's columns. Shared columns have the same weight in every block."""


class LearnerResult(NamedTuple):
    """A finished learner's round count, final metrics (``figures``) and final block state (``carried``).

    ``scratch`` holds the checkpoint of ``carried`` and is shared by learners that finished in the same round.
    """

    n_rounds: int
    figures: np.ndarray
    carried: DataFrame
    scratch: Scratch | None = None


class TrainingProgress(NamedTuple):
    """A snapshot of a run after ``n_rounds``: the block state, and the results so far keyed by learner index."""

    n_rounds: int
    carried: DataFrame
    endings: dict[int, LearnerResult]


class CachedBlocks:
    """The blocks of a dataset, cached with one block per partition.

    Repartitioning leaves shuffle files on the executors' disks, so runs over the same dataset should share an instance.
    """

    def __init__(self, data: PackedDataset):
        self._session = session = data.blocks.sparkSession.newSession()
        # An isolated session starts its own Python workers on every executor, and these would accumulate across runs.
        session.conf.set("spark.sql.artifact.isolation.enabled", False)
        session.conf.set("spark.sql.shuffle.partitions", max(data.n_blocks, 2))
        for setting in _ROUND_SETTINGS:
            session.conf.set(f"spark.sql.{setting}", False)
        blocks_df = self.adopt(data.blocks).toDF("number", "payload")
        self.blocks = blocks_df.repartitionById(data.n_blocks, "number").persist()

    def adopt(self, df: DataFrame) -> DataFrame:
        """Bind ``df`` to the training session and its config. A union inherits the session of its first input."""
        return _empty_dataframe(self._session, df.schema).union(df)

    def close(self) -> None:
        """Unpersist the cached blocks."""
        self.blocks.unpersist()


def train(
    data: PackedDataset,
    learners: Sequence[Learner],
    warm_start: LearnerResult | None = None,
    progress_folder: str | None = None,
    cached_blocks: CachedBlocks | None = None,
) -> list[LearnerResult]:
    """Train all ``learners`` to completion in shared rounds, initialising the first from ``warm_start`` if given.

    With a ``progress_folder``, a later call with the same examples and learners resumes from the last saved round.
    If ``cached_blocks`` is not given, the blocks of ``data`` are cached for the duration of the run.
    """
    carried = (
        warm_start.carried.withColumn("learner", lit(0))
        if warm_start
        else _empty_dataframe(data.blocks.sparkSession, _ROUND_STATE_SCHEMA)
    )
    progress_store = (
        ProgressStore(data, learners, progress_folder) if progress_folder else None
    )
    n_rounds, carried, results = (
        progress_store and progress_store.load()
    ) or TrainingProgress(0, carried, {})
    with (
        nullcontext(cached_blocks) if cached_blocks else closing(CachedBlocks(data))
    ) as cache:
        round_state = _RoundState(data, cache, learners, carried)
        while active := {
            i: learner for i, learner in enumerate(learners) if i not in results
        }:
            previous_scratch = round_state.scratch
            metrics = round_state.run(n_rounds, active)
            if all(
                result.scratch is not previous_scratch for result in results.values()
            ):
                previous_scratch.release()
            n_rounds += 1
            for i, learner in active.items():
                if learner.is_done(n_rounds, metrics[i]):
                    results[i] = LearnerResult(
                        n_rounds,
                        metrics[i],
                        round_state.carried.filter(f"learner = {i}"),
                        round_state.scratch,
                    )
            if progress_store:
                progress_store.note(
                    TrainingProgress(n_rounds, round_state.carried, results)
                )
    logger.info(
        "trained %d learners on %d blocks in %d rounds",
        len(learners),
        data.n_blocks,
        n_rounds,
    )
    return [results[i] for i in range(len(learners))]


def build_trained_model(
    data: PackedDataset, learner: Learner, result: LearnerResult
) -> LinearModel:
    """Build a model from the final state of ``learner``."""

    def extract_coordinates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            yield pa.record_batch(
                {
                    "number": row["block"],
                    "payload": serialize_payloads(deserialize_block(row).coordinates),
                }
            )

    def extract_weights(block_row: pa.Table, state_row: pa.Table) -> pa.Table:
        (coordinates,), weights = deserialize_payloads(block_row), learner.weights(
            *deserialize_payloads(state_row)
        )
        return pa.table(
            {"coordinate": coordinates, "weight": weights.astype(np.float64)}
        )

    blocks = data.blocks.mapInArrow(
        extract_coordinates, "number int, payload binary"
    ).groupBy("number")
    states = result.carried.filter(f"slice = {_STATE_SLICE}").groupBy("block")
    block_weights_df = blocks.cogroup(states).applyInArrow(
        extract_weights, "coordinate long, weight double"
    )
    return data.model(
        block_weights_df.groupBy("coordinate").agg(F.min("weight").alias("weight")),
        result.n_rounds,
    )


def _empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(*(lit(None).cast(field.dataType).alias(field.name) for field in schema))
        .limit(0)
    )


class _RoundTasks(NamedTuple):
    """The executor-side functions of a training run. Each slice spans ``width`` coordinates."""

    learners: Sequence[Learner]
    width: int

    def work(
        self, round_index: int, active: list[int], block_row: pa.Table, rows: pa.Table
    ) -> tuple[pa.Table, np.ndarray]:
        """Run one round on a block, returning its state and partial rows and the metrics of the ``active`` learners."""
        _freeze_gc()
        block = deserialize_block(block_row)
        block_id = block_row["number"][0].as_py()
        update_tables, metrics = [], []
        for i in active:
            update = self.learners[i].step(
                block, round_index, _load_block_context(rows, i)
            )
            update_tables.append(
                _serialize_update(i, block_id, block, update, self.width)
            )
            metrics.append(update.figures)
        return pa.concat_tables(update_tables), np.concatenate(
            metrics, dtype=np.float64
        )

    def add(self, rows: pa.Table, to_blocks: bool) -> pa.Table:
        """Sum all partials of a slice and return a reply for each sender."""
        return self._answers(rows, *_total(rows), to_blocks)

    def pool(self, rows: pa.Table) -> pa.Table:
        """Pre-aggregate the partials of a pool of adjacent senders into one row."""
        key = (
            rows.select(["learner", "pool", "slice"])
            .slice(0, 1)
            .rename_columns({"pool": "block"})
        )
        return key.append_column("payload", serialize_payloads(_total(rows)))

    def pass_on(self, rows: pa.Table, to_blocks: bool) -> pa.Table:
        """Build replies for a pool's members from the global sums, which are in the row with a null ``block``."""
        (sums,) = deserialize_payloads(rows.filter(rows["block"].is_null()))
        return self._answers(rows.filter(rows["block"].is_valid()), *sums, to_blocks)

    def _answers(
        self, rows: pa.Table, offsets: np.ndarray, sums: np.ndarray, to_blocks: bool
    ) -> pa.Table:
        """Build one reply per sender: the sums at its offsets for a pool, or the learner's reply for a block."""
        _freeze_gc()
        learner = self.learners[rows["learner"][0].as_py()]
        slice_start = rows["slice"][0].as_py() * self.width
        replies = []
        for sender_offsets, partial in deserialize_payloads(rows):
            sender_sums = sums.take(np.searchsorted(offsets, sender_offsets), axis=0)
            replies.append(
                (
                    sender_offsets,
                    (
                        learner.reply(
                            sender_offsets.astype(np.int64) + slice_start,
                            partial,
                            sender_sums,
                        )
                        if to_blocks
                        else sender_sums
                    ),
                )
            )
        return rows.select(["learner", "block", "slice"]).append_column(
            "payload", serialize_payloads(*replies)
        )


class _RoundState:
    """Runs rounds over the cached blocks and tracks the checkpointed state between them."""

    def __init__(
        self,
        data: PackedDataset,
        cached_blocks: CachedBlocks,
        learners: Sequence[Learner],
        carried: DataFrame,
    ):
        self.carried = cached_blocks.adopt(carried)
        self.scratch = Scratch()
        self._n_blocks = data.n_blocks
        self._by_block = cached_blocks.blocks.groupBy("number")
        slice_width = min(
            ceil(data.n_coordinates / min(data.n_blocks, MIN_BLOCKS)), _MAX_SLICE_WIDTH
        )
        self._tasks = pickle_once(_RoundTasks(learners, slice_width))
        # Metrics are accumulated in the job's result stage, where Spark counts a retried task only once.
        self._figures = carried.sparkSession.sparkContext.accumulator(0.0)

    def run(
        self, round_index: int, learners: dict[int, Learner]
    ) -> dict[int, np.ndarray]:
        """Run one round for ``learners`` and return their metrics. Both are keyed by learner index."""
        tasks = self._tasks
        active = list(learners)
        accumulator = self._figures
        accumulator.value = 0.0

        def update_block(block_row: pa.Table, rows: pa.Table) -> pa.Table:
            updated_rows, metrics = tasks.work(round_index, active, block_row, rows)
            accumulator.add(metrics)
            return updated_rows

        is_active = f"learner IN ({', '.join(map(str, active))})"
        states_df, partials_df = (
            self.carried.filter(f"{is_active} AND slice {op} {_STATE_SLICE}")
            for op in ("=", "!=")
        )
        context_df = states_df.union(
            self._answers(partials_df, self._n_blocks)
        ).repartitionById(self._n_blocks, "block")
        with Scratch() as self.scratch:
            self.carried = materialize(
                self._by_block.cogroup(context_df.groupBy("block")).applyInArrow(
                    update_block, _ROUND_STATE_SCHEMA
                )
            )
        split_points = np.cumsum([learner.n_figures for learner in learners.values()])
        return dict(
            zip(learners, np.split(accumulator.value, split_points), strict=False)
        )

    def _answers(
        self, partials_df: DataFrame, n_senders: int, to_blocks: bool = True
    ) -> DataFrame:
        """Sum the partials by learner and slice, and replace each partial with the reply to its sender.

        With more than ``FAN_IN`` senders this is a tree aggregation: adjacent senders are pre-aggregated into pools,
        and the global sums are then propagated back down to each pool's members.
        """
        tasks = self._tasks
        group_cols = ("learner", "slice", "pool")

        def sum_and_reply(rows: pa.Table) -> pa.Table:
            return tasks.add(rows, to_blocks)

        def pre_aggregate(rows: pa.Table) -> pa.Table:
            return tasks.pool(rows)

        def propagate_sums(rows: pa.Table) -> pa.Table:
            return tasks.pass_on(rows, to_blocks)

        if n_senders <= FAN_IN:
            return partials_df.groupBy("learner", "slice").applyInArrow(
                sum_and_reply, _ROUND_STATE_SCHEMA
            )
        members_df = partials_df.withColumn("pool", expr(f"int(block div {FAN_IN:d})"))
        pools_df = members_df.groupBy(*group_cols).applyInArrow(
            pre_aggregate, _ROUND_STATE_SCHEMA
        )
        sums_df = self._answers(
            pools_df, ceil(n_senders / FAN_IN), to_blocks=False
        ).withColumnRenamed("block", "pool")
        # Avoid cogroup: Spark estimates its size as the product of both sides, and checkpoints preserve that estimate.
        # The estimate would be squared every round, until computing it alone took minutes.
        return (
            members_df.unionByName(sums_df, allowMissingColumns=True)
            .groupBy(*group_cols)
            .applyInArrow(propagate_sums, _ROUND_STATE_SCHEMA)
        )


def _freeze_gc() -> None:
    """Exclude existing objects from garbage collection.

    Python workers run GC after each task, and traversing their imported libraries can take longer than a round.
    """
    if not gc.get_freeze_count():
        gc.freeze()


def _load_block_context(rows: pa.Table, learner_index: int) -> BlockContext | None:
    row_indices = np.flatnonzero(rows["learner"].to_numpy() == learner_index)
    if not len(row_indices):
        return None
    state, *replies = (
        deserialize_payloads(rows.slice(i, 1))[0]
        for i in row_indices[np.argsort(rows["slice"].to_numpy()[row_indices])]
    )
    return BlockContext(state, np.concatenate([values for _, values in replies]))


def _serialize_update(
    learner_index: int,
    block_id: int,
    block: Block,
    update: BlockUpdate,
    slice_width: int,
) -> pa.Table:
    slice_ids, offsets = np.divmod(block.coordinates[: block.n_shared], slice_width)
    unique_slice_ids, starts = np.unique(slice_ids, return_index=True)
    partials = (
        (offsets[start:end].astype(np.uint16), update.share[start:end])
        for start, end in pairwise([*starts, None])
    )
    payloads = serialize_payloads(update.state, *partials)
    keys = {
        "learner": [learner_index] * len(payloads),
        "block": [block_id] * len(payloads),
        "slice": [_STATE_SLICE, *unique_slice_ids],
    }
    return pa.table(
        {name: pa.array(values, pa.int32()) for name, values in keys.items()}
        | {"payload": payloads}
    )


def _total(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct offsets in the partials and the sum at each, adding in block order for determinism."""
    partials = deserialize_payloads(rows)
    offsets = np.flatnonzero(
        np.bincount(np.concatenate([sender_offsets for sender_offsets, _ in partials]))
    ).astype(np.uint16)
    sums = np.zeros_like(
        partials[0][1], shape=(len(offsets), *partials[0][1].shape[1:])
    )
    for sender in np.argsort(rows["block"].to_numpy()):
        sender_offsets, partial = partials[sender]
        sums[np.searchsorted(offsets, sender_offsets)] += partial
    return offsets, sums


class ProgressStore:
    """Persists a run's progress to a dedicated store, at the interval set by ``SAVE_SECONDS_SETTING``."""

    def __init__(self, data: PackedDataset, learners: Sequence[Learner], folder: str):
        spark = data.blocks.sparkSession
        self._data = data
        self._learners = learners
        self._store = Store(spark, folder)
        self._interval = float(
            spark.conf.get(SAVE_SECONDS_SETTING, str(_DEFAULT_SAVE_SECONDS))
        )
        self._due = time.monotonic() + self._interval
        self._saved_rounds = 0

    def _subject(self) -> list:
        return [
            self._data.fingerprint,
            str(self._data.training.kind.weighting),
            [*map(repr, self._learners)],
        ]

    def load(self) -> TrainingProgress | None:
        """Return the saved progress, or ``None`` if there is none for these examples and learners."""
        snapshot = self._store.snapshot()
        if not snapshot.notes or snapshot.notes["subject"] != self._subject():
            return None
        self._saved_rounds = snapshot.notes["n_rounds"]
        logger.info(
            "going on after round %d, as saved in %s",
            self._saved_rounds,
            self._store.root.uri,
        )
        results = {
            i: LearnerResult(
                n_rounds, np.array(metrics), snapshot.read(f"finished_{i}")
            )
            for i, n_rounds, metrics in snapshot.notes["endings"]
        }
        return TrainingProgress(self._saved_rounds, snapshot.read("carried"), results)

    def results(self) -> list:
        """Return the results last saved by :meth:`note_results` for these examples and learners, or an empty list."""
        metadata = self._store.snapshot().notes
        return (
            metadata["results"]
            if metadata and metadata["subject"] == self._subject()
            else []
        )

    def note_results(self, results: list) -> None:
        """Save summary metrics for the finished learners, without their state."""
        with self._store.commit() as commit:
            commit.notes.update(subject=self._subject(), results=results)

    def note(self, progress: TrainingProgress) -> None:
        """Save ``progress`` if the save interval has elapsed, or if it completes a previously saved run."""
        n_rounds, carried, results = progress
        needs_final_save = self._saved_rounds and len(results) == len(self._learners)
        if time.monotonic() < self._due and not needs_final_save:
            return
        new_tables = {
            f"finished_{i}": result.carried
            for i, result in results.items()
            if result.n_rounds > self._saved_rounds
        }
        with self._store.commit() as commit:
            commit.replace_all(
                new_tables
                | {"carried": carried.filter(~col("learner").isin([*results]))}
            )
            serialized_results = [
                [i, result.n_rounds, result.figures.tolist()]
                for i, result in results.items()
            ]
            commit.notes.update(
                subject=self._subject(), n_rounds=n_rounds, endings=serialized_results
            )
        self._saved_rounds, self._due = n_rounds, time.monotonic() + self._interval
