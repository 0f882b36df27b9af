"""Pack training examples into sparse blocks for iterative classifiers.

Examples are hash-partitioned by ``row_id`` into *shards* of about 128, and each block consists of whole shards. Neither
assignment depends on the cluster, and the shards are also independent of the number of blocks.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise
from math import ceil, sqrt
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, lit, pmod, when, xxhash64

from postlens.functions.fields import is_real
from postlens.functions.shapes import alias_columns
from postlens.models.linear import LinearModel
from postlens.models.sparse import Bands, build_row_bands
from postlens.operators.features import (
    TrainingSet,
    Weighting,
    raw_feature_value,
    term_rows_by_example,
)
from postlens.operators.holdout import stratified_fold_column
from postlens.plans.concurrency import run_concurrently
from postlens.plans.lookup import Lookup
from postlens.plans.shipping import register_pickle_by_value
from postlens.plans.staging import materialize

register_pickle_by_value(__name__)

# Weights are indexed by coordinate: the intercept comes first, followed by the terms.
INTERCEPT = 0

SHARD_EXAMPLES = 128
# Per-task memory budget, expressed as a number of packed feature values.
BLOCK_VALUES_SETTING = "spark.postlens.blockValues"
_DEFAULT_BLOCK_VALUES = 4_000_000
# The state of this many models uses about as much memory as the block they train on.
_MODELS_PER_BLOCK_BUDGET = 16
# Packing a block, or unpacking it into individual entries, needs at least this multiple of its in-memory size.
_PACKING_FACTOR = 4
MIN_BLOCKS = 4
# Until blocks are full, block count and size both scale with the square root of the data size, in units of this many values.
_MIN_VALUES_PER_TASK = 80_000
_N_BATCHES = 16


class Batch(NamedTuple):
    """A mini-batch of a block's examples in the range ``[first, end)``, which are updated together.

    ``by_column`` is the transposed feature matrix. Its rows correspond to ``columns``, and ``crowding`` counts the
    examples that have a value in each of those columns.
    """

    first: int
    end: int
    by_example: Bands
    columns: np.ndarray
    crowding: np.ndarray
    by_column: Bands


class _RowDeduplicator:
    """Deduplicate batches of rows, keyed on the first column. Duplicates are stored only as an index."""

    def __init__(self) -> None:
        self._rows, self._places, self._n_rows = [], [], 0

    def add(self, *columns: np.ndarray, ranked: np.ndarray | slice = np.s_[:]) -> None:
        """Add a batch of rows. ``ranked`` selects the rows for which :meth:`finish` returns a rank."""
        _, first_indices, inverse = np.unique(
            columns[0], return_index=True, return_inverse=True
        )
        self._rows.append([column[first_indices] for column in columns])
        self._places.append((inverse[ranked] + self._n_rows).astype(np.int32))
        self._n_rows += len(first_indices)

    def finish(self) -> tuple[np.ndarray, ...]:
        """Return the selected rows' dense ranks, then the deduplicated columns sorted by key. Resets the buffers."""
        columns = [*map(np.concatenate, zip(*self._rows, strict=True))]
        row_indices = np.concatenate(self._places)
        self._rows, self._places, self._n_rows = [], [], 0
        _, first_indices, ranks = np.unique(
            columns[0], return_index=True, return_inverse=True
        )
        return ranks.astype(np.int32)[row_indices], *(
            column[first_indices] for column in columns
        )


class Block(NamedTuple):
    """A bounded number of training examples in sparse format.

    Every example has an intercept feature of 1. Values are multiplied by the label sign (positive for real), so an
    example's dot product with the weights is its margin. A *column* is an index into ``coordinates``. The first
    ``n_shared`` coordinates are sorted and cover the intercept and the terms shared with other blocks; the rest are
    local to this block. For each column, ``portions`` is this block's fraction of all examples containing it, and
    ``squares`` is its sum of squared values. ``places`` is each example's position within its shard.
    """

    coordinates: np.ndarray
    n_shared: int
    portions: np.ndarray
    squares: np.ndarray
    signs: np.ndarray
    folds: np.ndarray
    shards: np.ndarray
    places: np.ndarray
    batches: list[Batch]

    @classmethod
    def of(
        cls,
        rows: pa.Table | Iterable[pa.RecordBatch],
        n_examples: int,
        unit_length: bool = False,
    ) -> Block:
        """Build a block from ``(draw, shard, sign, fold, coordinate, df, value)`` rows.

        ``n_examples`` is the size of the full training set, and ``draw`` is the example key. The last three columns are
        null for out-of-vocabulary terms. With ``unit_length``, each example is L2-normalized here, which avoids sorting
        all term rows in Spark. The input is several times larger than the block, so it is streamed batch by batch.
        """
        examples = _RowDeduplicator()
        terms = _RowDeduplicator()
        values = []
        for batch in rows.to_batches() if isinstance(rows, pa.Table) else rows:
            in_vocabulary = batch["value"].is_valid()
            example_fields = (
                batch[name].to_numpy() for name in ("draw", "shard", "sign", "fold")
            )
            examples.add(
                *example_fields, ranked=in_vocabulary.to_numpy(zero_copy_only=False)
            )
            terms.add(
                *(
                    batch[name].filter(in_vocabulary).to_numpy()
                    for name in ("coordinate", "df")
                )
            )
            values.append(batch["value"].filter(in_vocabulary).to_numpy().copy())
        example_ids, _, shards, signs, folds = examples.finish()
        columns, coordinates, doc_freqs = terms.finish()
        shards, block_size = np.unique(shards, return_inverse=True)[1], len(signs)

        example_ids = np.concatenate(
            [np.arange(block_size, dtype=np.int32), example_ids]
        )
        columns = np.concatenate([np.zeros(block_size, np.int32), columns + 1])
        values = np.concatenate([np.ones(block_size), *values])
        values *= signs[example_ids]
        if unit_length:
            values[block_size:] /= np.sqrt(
                np.bincount(example_ids[block_size:], np.square(values[block_size:]))
            )[example_ids[block_size:]]
        coordinates = np.insert(coordinates, 0, INTERCEPT)
        local_fractions = np.bincount(columns) / np.insert(doc_freqs, 0, n_examples)
        is_local = (local_fractions == 1) & (coordinates != INTERCEPT)
        column_order = np.argsort(is_local, kind="stable")
        columns = np.argsort(column_order).astype(np.int32)[columns]

        shard_order = np.argsort(shards, kind="stable")
        shard_positions = np.argsort(shard_order) - np.searchsorted(
            shards[shard_order], shards
        )
        example_order, batches = _split_into_batches(example_ids, columns, values)
        return cls(
            coordinates[column_order],
            int((~is_local).sum()),
            local_fractions[column_order].astype(np.float32),
            np.bincount(columns, values * values),
            *(
                field[example_order]
                for field in (signs, folds, shards, shard_positions)
            ),
            batches,
        )


def _split_into_batches(
    example_ids: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, list[Batch]]:
    """Assign examples to mini-batches round-robin. Return the example indices in batch row order, and the batches."""
    row_lengths = np.bincount(example_ids)
    batch_ids = np.arange(len(row_lengths)) % _N_BATCHES
    batches = []
    for batch_id, (start, end) in enumerate(
        pairwise([0, *np.cumsum(np.bincount(batch_ids))])
    ):
        in_batch = batch_ids[example_ids] == batch_id
        *_, by_example = build_row_bands(
            example_ids[in_batch], columns[in_batch], values[in_batch]
        )
        active_columns, column_counts, by_column = build_row_bands(
            columns[in_batch], example_ids[in_batch], values[in_batch]
        )
        rank = np.argsort(
            np.argsort(row_lengths[batch_ids == batch_id], kind="stable")
        ).astype(np.int32)
        by_column = [
            (rank[band_indices // _N_BATCHES], band_values)
            for band_indices, band_values in by_column
        ]
        batches.append(
            Batch(
                start,
                end,
                by_example,
                active_columns.astype(np.intp),
                column_counts.astype(np.float32),
                by_column,
            )
        )
    return np.lexsort((row_lengths, batch_ids)), batches


def serialize_payloads(*values: Any) -> pa.Array:
    """Pickle ``values`` into a binary column, one per row. Values should contain only arrays and built-in types."""
    return pa.array(
        [pickle.dumps(value, pickle.HIGHEST_PROTOCOL) for value in values], pa.binary()
    )


def deserialize_payloads(rows: pa.RecordBatch | pa.Table) -> list[Any]:
    """Unpickle the ``payload`` column written by :func:`serialize_payloads`."""
    return [pickle.loads(payload.as_buffer()) for payload in rows["payload"]]


def deserialize_block(row: pa.Table) -> Block:
    """Deserialize the block stored in one row of :attr:`PackedDataset.blocks`."""
    ((*arrays, batches),) = deserialize_payloads(row)
    return Block(*arrays, [Batch(*batch) for batch in batches])


@dataclass(frozen=True)
class PackedDataset:
    """A training set stored as ``(block, payload)`` rows, with block IDs in ``[0, n_blocks)``."""

    training: TrainingSet
    vocabulary: Lookup
    blocks: DataFrame
    n_blocks: int
    n_folds: int | None

    @property
    def n_coordinates(self) -> int:
        """The length of a weight vector."""
        return self.training.n_terms + 1

    @cached_property
    def fingerprint(self) -> list[int | None]:
        """Checksums and packing parameters that match across runs only if the blocks are identical."""
        examples_checksum = self.training.bags.agg(
            bit_xor(xxhash64("row_id", "label", "bag"))
        ).first()[0]
        terms_checksum = self.vocabulary.table.agg(
            bit_xor(xxhash64("term", "df"))
        ).first()[0]
        return [examples_checksum, terms_checksum, self.n_blocks, self.n_folds]

    def model(self, weights: DataFrame, n_rounds: int) -> LinearModel:
        """Build a model from the ``(coordinate, weight)`` rows learned in ``n_rounds`` iterations."""
        joined_df = weights.join(
            self.vocabulary.table.hint("merge"), "coordinate", "left"
        )
        term_weights_df = joined_df.select(
            "term", "idf", col("weight").cast("double").alias("score")
        )
        # The intercept row has a null term, so it never matches in a join on term.
        terms = Lookup.of(
            term_weights_df,
            ["term"],
            score=F.max(when(col("term").isNull(), col("score"))),
        )
        training_stats = self.training.n_terms, self.training.n_examples, n_rounds
        return LinearModel(
            terms, terms.measures, self.training.kind.weighting, *training_stats
        )


def pack_training_set(
    training: TrainingSet,
    n_folds: int | None = None,
    n_models: int = 1,
    n_blocks: int | None = None,
) -> PackedDataset:
    """Pack ``training`` into checkpointed blocks, optionally assigning stratified folds.

    The default block count is at least ``MIN_BLOCKS``, and is large enough for a task to pack one block and hold the
    state of ``n_models`` models within its memory budget. The block count is always capped at the shard count.
    """
    training.check_trainable()
    spark = training.bags.sparkSession
    n_examples = training.n_examples
    n_shards = ceil(n_examples / SHARD_EXAMPLES)
    unit_length = training.kind.weighting is Weighting.TFIDF
    n_values = training.n_values + n_examples
    estimated_size = n_values * (1 + n_models / _MODELS_PER_BLOCK_BUDGET)
    max_block_values = int(
        spark.conf.get(BLOCK_VALUES_SETTING, str(_DEFAULT_BLOCK_VALUES))
    )
    n_required_blocks = (
        max(estimated_size, _PACKING_FACTOR * n_values) / max_block_values
    )
    n_blocks = min(
        n_blocks
        or ceil(
            max(
                MIN_BLOCKS,
                sqrt(estimated_size / _MIN_VALUES_PER_TASK),
                n_required_blocks,
            )
        ),
        n_shards,
    )

    def assign_coordinates() -> Lookup:
        return training.numbered_terms().select(
            "df", "idf", (col("term_id") + 1).alias("coordinate")
        )

    def assign_folds() -> DataFrame:
        return training.bags.withColumn(
            "fold",
            stratified_fold_column(training.bags, n_folds) if n_folds else lit(0),
        )

    def build_payload(batches: Iterable[pa.RecordBatch]) -> pa.Array:
        *arrays, mini_batches = Block.of(batches, n_examples, unit_length)
        return serialize_payloads((*arrays, [*map(tuple, mini_batches)]))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            yield pa.record_batch(
                {
                    "block": first_batch["block"][:1],
                    "payload": build_payload(chain([first_batch], batches)),
                }
            )
            # Python workers are reused across tasks, and their allocators would otherwise retain the packing memory.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()

    vocabulary, bags = run_concurrently(spark, assign_coordinates, assign_folds)
    # xxhash64 of a single long is a bijection, so the hash is both a unique example key and a pseudorandom sort order.
    row_hash = xxhash64("row_id")
    shard = pmod(row_hash, n_shards)
    sign = when(is_real(), 1).otherwise(-1).cast("byte")
    sharded_df = bags.select(
        "bag",
        "fold",
        *alias_columns(
            draw=row_hash, shard=shard, sign=sign, block=(shard % n_blocks).cast("int")
        ),
    )
    term_rows_df = term_rows_by_example(
        sharded_df,
        vocabulary,
        ["draw"],
        lambda df: df.repartitionById(n_blocks, "block"),
    )
    value = raw_feature_value(training.kind.weighting).alias("value")
    term_rows_df = term_rows_df.select(
        "block", "draw", "shard", "sign", "fold", "coordinate", "df", value
    )
    blocks_df = materialize(
        term_rows_df.mapInArrow(pack_partition, "block int, payload binary")
    )
    return PackedDataset(training, vocabulary, blocks_df, n_blocks, n_folds)
