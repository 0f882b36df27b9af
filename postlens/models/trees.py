"""Decision trees and random forests on sparse features, trained level by level (Panda et al., 2009).

Examples are packed once into read-only blocks of bounded size. At each level, every block routes its examples to
nodes using the trees' split terms, then counts labels per node, term and value. Spark shuffles the counts into slices,
each slice evaluates its candidate splits, and the best split per node is selected. Only non-zero values are processed,
since counts for examples without a term equal the node totals minus the counts with it. All trees share each pass.

The driver collects one row per split, and the hyperparameters bound the number of splits regardless of data size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    struct,
    when,
    xxhash64,
)

from postlens.errors import InputError
from postlens.functions.fields import is_fake
from postlens.functions.shapes import alias_columns
from postlens.models.blocks import serialize_payloads, deserialize_payloads
from postlens.operators.features import (
    TrainingSet,
    Weighting,
    feature_values,
    raw_feature_value,
    term_rows_by_example,
)
from postlens.plans.lookup import Lookup
from postlens.plans.shipping import register_pickle_by_value
from postlens.plans.staging import (
    Scratch,
    materialize,
    get_shuffle_partitions,
    with_shuffle_cleanup,
)
from postlens.schema import FAKE, REAL

register_pickle_by_value(__name__)

# Values within _MIN_GAP are treated as equal, and a split's gain must exceed _MIN_GAIN.
_MIN_GAP, _MIN_GAIN = 1e-7, 1e-6
# Cap the model size because it is broadcast to every executor, at 40 bytes per node.
MAX_NODES = 1 << 22
_NONE = -1
# CDF of Poisson(1): the probability that a bootstrap sample contains an example at most 0, 1, 2, ... times.
_POISSON_CDF = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 16)]))
# A hash's leading bits almost always determine that count, and a table lookup is faster than a binary search.
_PREFIX_BITS = 10
_PREFIX_EDGES = np.searchsorted(_POISSON_CDF, np.linspace(0, 1, 2**_PREFIX_BITS + 1))
_BOOTSTRAP_COUNTS_BY_PREFIX = np.where(
    np.diff(_PREFIX_EDGES) == 0, _PREFIX_EDGES[:-1], _NONE
)
# Approximate number of feature values, or count records, that one task processes at a time.
TASK_VALUES = 1_000_000
# Number of examples whose values are hashed per chunk, sized to fit in the CPU cache.
_CACHED_EXAMPLES = 1 << 11
# A block's label counts for one histogram bin. The key is node * n_terms + term.
_COUNT_DTYPE = np.dtype(
    [("key", "i8"), ("low", "f8"), ("high", "f8"), ("fake", "i4"), ("real", "i4")]
)
_SPLIT_SCHEMA = (
    "node long, term long, threshold double, fake long, real long, gain double"
)
# Value ranges per term used to bound the gain: a coarse pass over all terms, then a fine pass over those remaining.
_BOUNDING_RANGES = (1, 32)
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TreeParams:
    """Hyperparameters for tree training.

    A node shallower than ``max_depth`` is split unless it holds less than ``min_share`` of its tree's examples. Each
    node samples its candidate terms with probability ``term_share`` or ``1 / sqrt(n_terms)``, whichever is greater.
    Values are grouped into bins of width ``resolution``, and thresholds lie between bins. If ``resampled`` is set,
    each tree is trained on its own bootstrap sample. All sampling is hash-based, so training is deterministic.
    """

    n_trees: int = 1
    max_depth: int = 20
    min_share: float = 0.0
    term_share: float = 1.0
    resolution: float = _MIN_GAP
    resampled: bool = False

    @property
    def most_nodes(self) -> int:
        """An upper bound on the total number of nodes across all trees."""
        max_width = ceil(1 / self.min_share) if self.min_share else 2**self.max_depth
        return self.n_trees * (
            1 + 2 * sum(min(2**level, max_width) for level in range(self.max_depth))
        )


DECISION_TREE = TreeParams()
RANDOM_FOREST = TreeParams(
    100,
    max_depth=24,
    min_share=1 / 1024,
    term_share=0.015,
    resolution=1 / 8,
    resampled=True,
)


class TreeNodes(NamedTuple):
    """The nodes of one or more trees as parallel arrays, numbered in level order with the roots first.

    An example goes to node ``left`` if its value for ``term`` is at most ``threshold``, and otherwise to ``left + 1``.
    A leaf has -1 for ``term`` and ``left``. ``n_fake`` and ``n_real`` count the training examples that reach the node.
    """

    term: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    n_fake: np.ndarray
    n_real: np.ndarray

    @classmethod
    def leaves(cls, n_fake: np.ndarray, n_real: np.ndarray) -> TreeNodes:
        """Create leaf nodes with the given label counts."""
        return cls(
            np.full(len(n_fake), _NONE),
            np.zeros(len(n_fake)),
            np.full(len(n_fake), _NONE),
            n_fake,
            n_real,
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> TreeNodes:
        """Load nodes from a table produced by :func:`build_node_table`."""
        rows = (
            table.select("node", "term_id", *cls._fields[1:])
            .toArrow()
            .sort_by("node")
            .drop_columns("node")
        )
        return cls(*(column.fill_null(_NONE).to_numpy() for column in rows.columns))

    @property
    def n_trees(self) -> int:
        """The number of root nodes."""
        return len(self.left) - 2 * np.count_nonzero(self.left != _NONE)

    def split(self, splits: pa.Table) -> TreeNodes:
        """Return a copy with two new leaves per split. ``fake`` and ``real`` are the right child's label counts."""
        parents, term, threshold, fake, real = (
            column.to_numpy() for column in splits.sort_by("node").columns
        )
        child_counts = (
            np.column_stack([totals[parents] - right, right])
            for totals, right in ((self.n_fake, fake), (self.n_real, real))
        )
        grown = TreeNodes(
            *map(
                np.concatenate,
                zip(self, TreeNodes.leaves(*map(np.ravel, child_counts)), strict=True),
            )
        )
        grown.term[parents], grown.threshold[parents], grown.left[parents] = (
            term,
            threshold,
            len(self.left) + 2 * np.arange(len(parents)),
        )
        return grown


class _Postings(NamedTuple):
    """An inverted index of non-zero values, sorted by term and value. ``starts[i]`` is the offset of ``terms[i]``."""

    n_examples: int
    terms: np.ndarray
    starts: np.ndarray
    examples: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.ListArray) -> _Postings:
        arrays = pc.list_parent_indices(vectors), *vectors.flatten().flatten()
        return cls.of_cells(len(vectors), *(array.to_numpy() for array in arrays))

    @classmethod
    def of_cells(
        cls,
        n_examples: int,
        examples: np.ndarray,
        terms: np.ndarray,
        values: np.ndarray,
    ) -> _Postings:
        order = _order_by(terms, values)
        unique_terms, starts = np.unique(terms[order], return_index=True)
        return cls(
            n_examples,
            unique_terms,
            np.append(starts, len(order)),
            examples[order].astype("i4"),
            values[order],
        )

    def leaves(self, nodes: TreeNodes) -> Iterator[np.ndarray]:
        """Yield each example's leaf, one array per tree. Each level reads only the postings of its split terms.

        Most examples go left, so each stores only an anchor: the last right child it entered, or else the root.
        ``current_node`` maps each anchor to the node reached by following left branches from it.
        """
        current_node = np.arange(len(nodes.left))
        split_terms = nodes.term.copy()
        starts, ends = (
            self.starts[self.terms.searchsorted(nodes.term, side)]
            for side in ("left", "right")
        )
        for tree in range(nodes.n_trees):
            anchors = np.full(self.n_examples, tree)
            active = np.array([tree])
            while len(active := active[split_terms[active] != _NONE]):
                internal_nodes = current_node[active]
                node_per_term = internal_nodes[
                    np.unique(split_terms[active], return_index=True)[1]
                ]
                sizes = ends[node_per_term] - starts[node_per_term]
                indices = _concat_ranges(starts[node_per_term], sizes)
                indices = indices[
                    split_terms.take(anchors.take(self.examples.take(indices)))
                    == nodes.term[node_per_term].repeat(sizes)
                ]
                examples = self.examples.take(indices).astype(np.intp)
                node_ids = current_node.take(anchors.take(examples))
                goes_right = self.values.take(indices) > nodes.threshold.take(node_ids)
                anchors[examples[goes_right]] = (
                    nodes.left.take(node_ids[goes_right]) + 1
                )
                left_children = nodes.left[internal_nodes]
                current_node[active], split_terms[active] = (
                    left_children,
                    nodes.term[left_children],
                )
                active = np.concatenate([active, left_children + 1])
            yield current_node.take(anchors)


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + sizes[i])``."""
    indices = (starts + sizes - sizes.cumsum()).repeat(sizes)
    indices += np.arange(len(indices))
    return indices


def _order_by(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the indices that sort by key and then by value. Keys must be non-negative."""
    by_value = np.argsort(values)
    if (int(keys.max(initial=0)) + 1) * len(keys) >= 2**63:
        return by_value[np.argsort(keys[by_value], kind="stable")]
    # Packing each key and its position into one integer and sorting those is several times faster than a stable sort.
    return by_value[
        np.sort(keys[by_value] * len(keys) + np.arange(len(keys))) % max(len(keys), 1)
    ]


def _mix(bits: np.ndarray) -> np.ndarray:
    """Hash ``bits`` in place with the SplitMix64 finalizer."""
    bits ^= bits >> 30
    bits *= 0xBF58476D1CE4E5B9
    bits ^= bits >> 27
    bits *= 0x94D049BB133111EB
    return bits


def _bootstrap_counts(
    example_hashes: np.ndarray, tree: int, params: TreeParams
) -> np.ndarray:
    """Return the number of times each example appears in a tree's training sample."""
    if not params.resampled:
        return np.ones(len(example_hashes), np.int64)
    bits = _mix(example_hashes.astype(np.uint64) + tree * _GOLDEN_GAMMA % 2**64)
    counts = _BOOTSTRAP_COUNTS_BY_PREFIX.take(
        (bits >> 64 - _PREFIX_BITS).view(np.int64)
    )
    unresolved = np.flatnonzero(counts == _NONE)
    counts[unresolved] = np.searchsorted(
        _POISSON_CDF, (bits[unresolved] >> 11).view(np.int64) * 2.0**-53
    )
    return counts


class _TermSampler:
    """Per-node feature subsampling for one block. Each node samples each term with probability ``sample_rate``."""

    def __init__(self, postings: _Postings, terms: np.ndarray, sample_rate: float):
        self._postings = postings
        self._limit = ceil(sample_rate * 2**53) << 11
        self._by_example = (
            np.sort(postings.examples.astype(np.int64) << 32 | np.arange(len(terms)))
            & 0xFFFFFFFF
        )
        self._terms = terms[self._by_example]
        self._lengths = np.bincount(postings.examples, minlength=postings.n_examples)
        self._firsts = self._lengths.cumsum() - self._lengths

    def cells(self, node_ids: np.ndarray) -> np.ndarray:
        """Return the indices of the postings whose term is sampled by their example's node in ``node_ids``.

        Splits on sparse features leave most examples in one node. That node is sampled once per term, and only examples
        in other nodes are checked value by value. The result does not depend on which node is treated as the largest.
        """
        postings = self._postings
        largest_node = np.bincount(node_ids[::64]).argmax(keepdims=True)
        sampled = np.flatnonzero(
            self._draws(largest_node, len(postings.terms), postings.terms)
        )
        indices = _concat_ranges(
            postings.starts[sampled],
            postings.starts[sampled + 1] - postings.starts[sampled],
        )
        selected = [
            indices[node_ids.take(postings.examples.take(indices)) == largest_node]
        ]
        other_examples = np.flatnonzero(node_ids != largest_node)
        for start in range(0, len(other_examples), _CACHED_EXAMPLES):
            examples = other_examples[start : start + _CACHED_EXAMPLES]
            lengths = self._lengths.take(examples)
            positions = _concat_ranges(self._firsts.take(examples), lengths)
            selected.append(
                self._by_example[
                    positions[
                        self._draws(
                            node_ids.take(examples),
                            lengths,
                            self._terms.take(positions),
                        )
                    ]
                ]
            )
        return np.concatenate(selected)

    def _draws(
        self, node_ids: np.ndarray, lengths: np.ndarray | int, terms: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the sampled ``terms``, where the next ``lengths[i]`` terms belong to ``node_ids[i]``."""
        bits = ((node_ids + 1).astype(np.uint64) * _GOLDEN_GAMMA).repeat(lengths)
        bits += terms.view(np.uint64)
        return _mix(bits) < self._limit


def vectors(
    bags: DataFrame,
    vocabulary: Lookup,
    weighting: Weighting,
    example: tuple[str, ...] = ("row_id",),
) -> DataFrame:
    """Replace ``bag`` with a sparse ``vector`` of ``(term_id, value)``. ``example`` lists the example's key columns."""
    other_cols = [name for name in bags.columns if name != "bag"]
    n_partitions = get_shuffle_partitions(bags.sparkSession)
    values = feature_values(
        bags,
        vocabulary,
        weighting,
        example,
        lambda df: df.repartition(n_partitions, *example),
    )
    entry = when(col("value").isNotNull(), struct("term_id", "value"))
    return values.groupBy(*other_cols).agg(collect_list(entry).alias("vector"))


def grow_trees(
    training: TrainingSet, vocabulary: Lookup, params: TreeParams = DECISION_TREE
) -> TreeNodes:
    """Train trees on ``training``, looking up each term's ``term_id`` and ``idf`` in ``vocabulary``.

    Node impurity is ``2 * n_fake * n_real / (n_fake + n_real)``. Each node takes the split that reduces it most, with
    ties going to the lowest term and threshold. A threshold is the midpoint of two adjacent values within the node.
    """
    training.check_trainable()
    if params.most_nodes > MAX_NODES:
        raise InputError(
            f"{params} could give more than {MAX_NODES} nodes; lower max_depth or raise min_share"
        )
    with Scratch() as scratch:
        blocks = materialize(_build_blocks(training, vocabulary))
    sc = blocks.sparkSession.sparkContext
    sample_rate = max(params.term_share, training.n_terms**-0.5)
    n_slices = max(
        sc.defaultParallelism,
        ceil(training.n_values * params.n_trees * sample_rate / TASK_VALUES),
    )
    nodes = _build_root_nodes(blocks, params)
    level_start = 0
    min_node_size = max(params.min_share * (nodes.n_fake + nodes.n_real))
    for _ in range(params.max_depth):
        is_splittable = (np.minimum(nodes.n_fake, nodes.n_real) > 0) & (
            nodes.n_fake + nodes.n_real >= min_node_size
        )
        is_splittable[:level_start] = False
        if not is_splittable.any():
            break
        broadcast_state = sc.broadcast((tuple(nodes), is_splittable))
        splits = with_shuffle_cleanup(
            _find_best_splits(
                blocks,
                _LevelSplitSearch(
                    broadcast_state, params, sample_rate, training.n_terms, n_slices
                ),
            )
        ).toArrow()
        broadcast_state.unpersist()
        nodes = nodes.split(splits)
        level_start = len(is_splittable)
    scratch.release()
    return nodes


def _build_blocks(training: TrainingSet, vocabulary: Lookup) -> DataFrame:
    """Serialize each partition into one ``payload`` of example hashes, fake-label flags and postings."""

    weighting = training.kind.weighting
    unit_length = weighting is Weighting.TFIDF

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            yield pa.record_batch(
                {
                    "payload": serialize_payloads(
                        _block(pa.Table.from_batches(batches), unit_length)
                    )
                }
            )

    bags = training.bags.select(
        *alias_columns(draw=xxhash64("row_id"), is_fake=is_fake()), "bag"
    )
    n_partitions = max(
        get_shuffle_partitions(bags.sparkSession),
        ceil((training.n_values + training.n_examples) / TASK_VALUES),
    )
    term_rows = term_rows_by_example(
        bags, vocabulary, ["draw"], lambda df: df.repartition(n_partitions, "draw")
    )
    term_rows = term_rows.select(
        "draw", "is_fake", "term_id", raw_feature_value(weighting).alias("value")
    )
    return term_rows.mapInArrow(pack_partition, "payload binary")


def _block(term_rows: pa.Table, unit_length: bool) -> tuple:
    """Build a block from the term rows of complete examples. Normalizing here avoids two full sorts in Spark."""
    example_hashes, hash_indices = np.unique(
        term_rows["draw"].to_numpy(), return_inverse=True
    )
    example_keys = 2 * hash_indices + term_rows["is_fake"].to_numpy()
    key_exists = np.bincount(example_keys) > 0
    in_vocab = term_rows["value"].is_valid()
    terms, values = (
        term_rows[name].filter(in_vocab).to_numpy() for name in ("term_id", "value")
    )
    hash_indices = hash_indices[in_vocab.to_numpy()]
    examples = (key_exists.cumsum() - 1)[example_keys[in_vocab.to_numpy()]]
    if unit_length:
        values = (
            values / np.sqrt(np.bincount(hash_indices, values * values))[hash_indices]
        )
    hash_indices, fake_mask = np.divmod(np.flatnonzero(key_exists), 2)
    return (
        example_hashes[hash_indices],
        fake_mask.astype(bool),
        tuple(_Postings.of_cells(len(hash_indices), examples, terms, values)),
    )


def _build_root_nodes(blocks: DataFrame, params: TreeParams) -> TreeNodes:
    def count_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for example_hashes, fake_mask, _ in deserialize_payloads(batch):
                tree_weights = (
                    _bootstrap_counts(example_hashes, tree, params)
                    for tree in range(params.n_trees)
                )
                fake, real = zip(
                    *(
                        (weights @ fake_mask, weights @ ~fake_mask)
                        for weights in tree_weights
                    ),
                    strict=True,
                )
                yield pa.record_batch(
                    {
                        "tree": np.arange(len(fake)),
                        "fake": np.array(fake),
                        "real": np.array(real),
                    }
                )

    label_counts = blocks.mapInArrow(count_labels, "tree long, fake long, real long")
    _, fake, real = (
        label_counts.groupBy("tree")
        .sum("fake", "real")
        .toArrow()
        .sort_by("tree")
        .columns
    )
    return TreeNodes.leaves(fake.to_numpy(), real.to_numpy())


class _LevelSplitSearch(NamedTuple):
    """The split search for one tree level. ``shared`` broadcasts the current nodes and a mask of splittable ones."""

    shared: Broadcast
    growth: TreeParams
    chance: float
    n_terms: int
    n_slices: int

    def count(
        self, example_hashes: np.ndarray, fake_mask: np.ndarray, postings: _Postings
    ) -> pa.RecordBatch:
        """Build a block's histograms as ``(slice, payload)`` rows.

        The payloads hold one ``_COUNT_DTYPE`` record per splittable node, sampled term and bin.
        """
        nodes = TreeNodes(*self.shared.value[0])
        is_splittable = self.shared.value[1]
        terms = postings.terms.repeat(np.diff(postings.starts))
        examples = postings.examples.astype(np.intp)
        histograms = []
        sampler = (
            _TermSampler(postings, terms, self.chance) if self.chance < 1 else None
        )
        for tree, node_ids in enumerate(postings.leaves(nodes)):
            indices = sampler.cells(node_ids) if sampler else np.arange(len(terms))
            posting_nodes = node_ids.take(examples.take(indices))
            by_node = np.sort(
                (posting_nodes << 32 | indices)[is_splittable.take(posting_nodes)]
            )
            weights = _bootstrap_counts(
                example_hashes[examples[by_node & 0xFFFFFFFF]], tree, self.growth
            )
            if not weights.all():
                sampled = np.flatnonzero(weights > 0)
                by_node = by_node.take(sampled)
                weights = weights.take(sampled)
            indices = by_node & 0xFFFFFFFF
            values = postings.values[indices]
            fake = weights * fake_mask[examples[indices]]
            bins = self._binned(
                (by_node >> 32) * self.n_terms + terms[indices],
                values,
                values,
                fake,
                weights - fake,
            )
            histograms.append(np.asarray(np.rec.fromarrays(bins, dtype=_COUNT_DTYPE)))
        counts = np.concatenate(histograms)
        slice_ids = (_mix(counts["key"].astype(np.uint64)) >> 32) % self.n_slices
        slice_ids = slice_ids.astype(np.min_scalar_type(self.n_slices))
        parts = np.split(
            counts.take(np.argsort(slice_ids, kind="stable")),
            np.cumsum(np.bincount(slice_ids)),
        )
        payloads = {
            slice_id: part.tobytes() for slice_id, part in enumerate(parts) if len(part)
        }
        return pa.record_batch(
            {
                "slice": pa.array([*payloads], "int32"),
                "payload": pa.array(payloads.values(), "binary"),
            }
        )

    def _binned(self, *fields: np.ndarray) -> tuple[np.ndarray, ...]:
        """Merge count records into one per key and bin. ``fields`` must be sorted by key and lowest value."""
        keys, low, high, *label_counts = fields
        bins = (low / self.growth.resolution).astype(np.int64)
        starts = np.flatnonzero(
            (np.diff(keys, prepend=-1) != 0) | (np.diff(bins, prepend=-1) != 0)
        )
        sums = (
            np.diff(counts.cumsum(dtype=np.int64)[np.roll(starts, -1) - 1], prepend=0)
            for counts in label_counts
        )
        return keys[starts], low[starts], np.maximum.reduceat(high, starts), *sums

    def _contenders(
        self, counts: np.ndarray, nodes: TreeNodes, n_ranges: int
    ) -> np.ndarray:
        """Prune the counts of terms that cannot yield their node's best split, which avoids sorting most values.

        A threshold sends all higher value ranges right, plus some of the fake and real examples in its own range. Gain
        is convex in those two counts, so it peaks with none or all of each. A term is pruned if this upper bound is
        below the gain from splitting the node on the presence of another term.
        """
        run_starts = np.flatnonzero(np.diff(counts["key"], prepend=-1))
        low = counts["low"]
        keys, key_indices = np.unique(counts["key"][run_starts], return_inverse=True)
        n_buckets = len(keys) * n_ranges
        node_ids = keys // self.n_terms
        if 2 * n_buckets > len(counts) or low.min() <= _MIN_GAP:
            return counts
        run_lengths = np.diff(run_starts, append=len(counts))
        buckets = (key_indices * n_ranges).repeat(run_lengths)
        if n_ranges > 1:
            buckets += ((1 - low / low.max()) * (n_ranges - 1)).astype(np.intp)
        range_counts = [
            np.bincount(buckets, counts[label], n_buckets).reshape(-1, n_ranges)
            for label in ("fake", "real")
        ]
        fake_bounds, real_bounds = (
            (sizes.cumsum(axis=1), sizes.cumsum(axis=1) - sizes)
            for sizes in range_counts
        )
        n_fake = nodes.n_fake[node_ids, None]
        n_real = nodes.n_real[node_ids, None]
        corner_gains = [
            _split_gain(n_fake, n_real, fake, real)
            for fake in fake_bounds
            for real in real_bounds
        ]
        lower_bound = np.zeros(len(nodes.left))
        np.maximum.at(lower_bound, node_ids, corner_gains[0][:, -1])
        tolerance = 1e-12 * (n_fake + n_real)
        is_candidate = (
            np.maximum.reduce(corner_gains) + tolerance >= lower_bound[node_ids, None]
        ).any(axis=1)
        return counts.compress(is_candidate[key_indices].repeat(run_lengths))

    def rate(self, counts: np.ndarray) -> pa.RecordBatch:
        """Return each node's best split within one slice, if its gain exceeds ``_MIN_GAIN``. Ties go to the first."""
        nodes = TreeNodes(*self.shared.value[0])
        for n_ranges in _BOUNDING_RANGES:
            counts = self._contenders(counts, nodes, n_ranges)
        counts = counts.take(_order_by(counts["key"], counts["low"]))
        keys, low, high, *label_counts = self._binned(
            *(counts[name] for name in _COUNT_DTYPE.names)
        )
        is_first_bin = np.diff(keys, prepend=-1) != 0
        prev_high = np.where(is_first_bin, 0.0, np.roll(high, 1))
        last_bin = (np.roll(np.flatnonzero(is_first_bin), -1) - 1)[
            np.cumsum(is_first_bin) - 1
        ]
        fake, real = (
            cumulative[last_bin] - cumulative + bin_counts
            for bin_counts, cumulative in zip(
                label_counts, map(np.cumsum, label_counts), strict=True
            )
        )
        node_ids = keys // self.n_terms
        gain = _split_gain(nodes.n_fake[node_ids], nodes.n_real[node_ids], fake, real)
        gain[low - prev_high <= _MIN_GAP] = 0
        max_gain = np.zeros(len(nodes.left))
        np.maximum.at(max_gain, node_ids, gain)
        best = np.flatnonzero((gain == max_gain[node_ids]) & (gain > _MIN_GAIN))
        best = best[np.unique(node_ids[best], return_index=True)[1]]
        split = (
            node_ids[best],
            keys[best] % self.n_terms,
            (low[best] + prev_high[best]) / 2,
        )
        return pa.record_batch(
            [*split, fake[best], real[best], gain[best]], _SPLIT_SCHEMA.split()[::2]
        )


def _impurity(fake: np.ndarray, real: np.ndarray) -> np.ndarray:
    return 2.0 * fake * real / np.maximum(fake + real, 1)


def _split_gain(
    n_fake: np.ndarray, n_real: np.ndarray, fake: np.ndarray, real: np.ndarray
) -> np.ndarray:
    """Return the impurity decrease from sending ``fake`` of ``n_fake`` and ``real`` of ``n_real`` examples right."""
    return (
        _impurity(n_fake, n_real)
        - _impurity(fake, real)
        - _impurity(n_fake - fake, n_real - real)
    )


def _find_best_splits(blocks: DataFrame, search: _LevelSplitSearch) -> DataFrame:
    """Return ``(node, term, threshold, fake, real)`` for each node worth splitting, with the right child's counts.

    All counts for a given node and term are shuffled to the same slice, with at most one record per block and bin.
    """

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for example_hashes, fake_mask, postings in deserialize_payloads(batch):
                yield search.count(example_hashes, fake_mask, _Postings(*postings))

    def evaluate_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if counts := b"".join(
            payload.as_buffer() for batch in batches for payload in batch["payload"]
        ):
            yield search.rate(np.frombuffer(counts, _COUNT_DTYPE))

    counts = blocks.mapInArrow(
        build_histograms, "slice int, payload binary"
    ).repartitionById(search.n_slices, "slice")
    best = expr(
        "max_by(struct(term, threshold, fake, real), struct(gain, -term, -threshold)) AS best"
    )
    return (
        counts.mapInArrow(evaluate_splits, _SPLIT_SCHEMA)
        .groupBy("node")
        .agg(best)
        .select("node", "best.*")
    )


def build_node_table(nodes: TreeNodes, vocabulary: Lookup) -> DataFrame:
    """Return one human-readable row per node. ``node_path`` is T for the root, followed by L or R for each branch."""
    trees, paths = list(range(nodes.n_trees)), ["T"] * nodes.n_trees
    is_leaf = nodes.left == _NONE
    for parent in np.flatnonzero(~is_leaf):
        trees += [trees[parent]] * 2
        paths += [paths[parent] + side for side in "LR"]
    split_cols = {
        "term_id": nodes.term,
        "threshold": nodes.threshold,
        "left": nodes.left,
    }
    rows = pa.table(
        {"tree": trees, "node": np.arange(len(paths)), "node_path": paths}
        | {name: pa.array(values, mask=is_leaf) for name, values in split_cols.items()}
        | {"n_fake": nodes.n_fake, "n_real": nodes.n_real}
    )
    nodes_df = vocabulary.table.sparkSession.createDataFrame(rows)
    return nodes_df.join(vocabulary.table.select("term_id", "term"), "term_id", "left")


def with_leaf_predictions(examples: DataFrame, nodes: TreeNodes) -> DataFrame:
    """Replace ``vector`` with its ``leaves``, one per tree, and ``p_fake``, their mean fraction of fake examples."""
    broadcast_nodes = examples.sparkSession.sparkContext.broadcast(tuple(nodes))

    @arrow_udf("leaves array<long>, p_fake double")
    def predict_leaves(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tree_nodes = TreeNodes(*broadcast_nodes.value)
        sizes = tree_nodes.n_fake + tree_nodes.n_real
        # A bootstrap sample of very few examples can be empty.
        fake_fractions = np.divide(
            tree_nodes.n_fake, sizes, out=np.full(len(sizes), 0.5), where=sizes > 0
        )
        for batch in batches:
            leaves = np.stack([*_Postings.of(batch).leaves(tree_nodes)])
            leaf_lists = pa.ListArray.from_arrays(
                np.arange(0, leaves.size + 1, len(leaves)), leaves.T.ravel()
            )
            p_fake = sum(fake_fractions[leaf_ids] for leaf_ids in leaves) / len(leaves)
            yield pa.StructArray.from_arrays(
                [leaf_lists, pa.array(p_fake)], ["leaves", "p_fake"]
            )

    other_cols = [name for name in examples.columns if name != "vector"]
    return examples.withColumn("vector", predict_leaves("vector")).select(
        *other_cols, "vector.*"
    )


@dataclass(frozen=True)
class Forest:
    """A classifier made of one or more trees, over a vocabulary of ``(term, term_id, idf)``."""

    vocabulary: Lookup
    nodes: TreeNodes
    weighting: Weighting = Weighting.TFIDF

    def predict(self, bags: DataFrame) -> DataFrame:
        """Replace ``bag`` with ``p_fake`` and ``prediction``. The other columns must uniquely identify an example."""
        key_cols = tuple(name for name in bags.columns if name != "bag")
        scored = with_leaf_predictions(
            vectors(bags, self.vocabulary, self.weighting, key_cols), self.nodes
        )
        prediction = when(col("p_fake") >= 0.5, FAKE).otherwise(REAL)
        return scored.select(*key_cols, "p_fake", prediction.alias("prediction"))
