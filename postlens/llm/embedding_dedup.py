"""Find near-duplicate embeddings with a pivot-permutation index (Chavez, Figueroa and Navarro, 2008).

Each vector's signature is its nearest pivots in order, and the vector is added to the inverted lists of the first few.
Two vectors in a list are a candidate pair if their signatures share enough pivots, and candidates are verified by
exact cosine similarity. A pair is counted only in the lowest-numbered list that contains both vectors, so links can be
counted without materializing the pairs.

By the triangle inequality, vectors within half the threshold angle of the same nearest pivot are all linked to each
other. Such a *core* is counted in aggregate, which avoids quadratic work on very large groups of duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    pmod,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from postlens.functions.shapes import alias_columns
from postlens.llm.batches import make_list_array, make_struct_array
from postlens.llm.components import connected_components
from postlens.llm.tables import deduplicate_by_id, with_struct_fields
from postlens.llm.tiles import TILE_COLUMNS, deal_tiles
from postlens.plans.shipping import register_pickle_by_value
from postlens.plans.staging import materialize

register_pickle_by_value(__name__)

_MAX_SCORES_PER_BATCH = 1 << 22
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class PivotIndexConfig:
    """Configuration for the pivot-permutation index.

    The number of pivots is ``pivots_per_root`` times the square root of the vector count, which balances the cost of
    computing signatures against that of searching the lists. The pivot sample is capped at ``max_sample_bytes``, but
    every vector is indexed. Each vector has a signature of ``n_nearest`` pivots and is added to ``n_lists`` inverted
    lists. A candidate pair must share at least ``min_shared`` pivots.
    ``block_vectors`` limits the work per task and does not affect the result.
    """

    n_nearest: int = 16
    n_lists: int = 6
    min_shared: int = 3
    pivots_per_root: float = 2.0
    max_sample_bytes: int = 64 << 20
    block_vectors: int = 1024


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    threshold: float = 0.93,
    index: PivotIndexConfig = PivotIndexConfig(),
) -> DataFrame:
    """Return one row per integer id with ``n_links``, ``component_id`` (the component's minimum id) and ``kept``.

    Two vectors are linked if the index retrieves the pair and their double-precision cosine similarity is at least
    ``threshold``. They must have the same dimension and, if ``within`` names a column, the same value in that column.

    A vector that is null, empty, all zeros or contains a null or non-finite element is never linked, nor is a row with
    a null id or a null ``within`` value. Rows are deduplicated by id, keeping the greatest vector.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the cosine limit must be above 0 and at most 1")
    all_vectors, valid_vectors = _prepare_vectors(
        embeddings, id_column, vector_column, within
    )
    core_threshold = math.sqrt((1 + threshold) / 2) + _ROUNDING_MARGIN
    signature = _assign_nearest_pivots(
        valid_vectors,
        _sample_pivots(valid_vectors, threshold, index),
        core_threshold,
        index,
    )
    indexed_vectors = materialize(with_struct_fields(valid_vectors, signature))

    postings = indexed_vectors.select(
        "*",
        explode(F.slice("pivots", 1, index.n_lists)).alias("pivot"),
        *alias_columns(load=1),
    )
    tiles = deal_tiles(postings, ["label", "width", "pivot"], index.block_vectors)
    tile_links = tiles.groupBy("label", "width", "pivot", *TILE_COLUMNS).applyInArrow(
        lambda tile: _link_tile(tile, threshold, index),
        "id long, n_links long, least long",
    )
    links = materialize(tile_links.unionByName(_link_cores(indexed_vectors)))

    link_counts = links.groupBy(col("id").alias("node")).agg(
        F.sum("n_links").alias("n_links")
    )
    linked_nodes = link_counts.join(
        connected_components(links.select("id", "least")), "node", "left"
    )
    return all_vectors.join(linked_nodes, col("id") == col("node"), "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("component", "id").alias("component_id"),
        col("component").isNull().alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    dedup_result: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    threshold: float = 0.93,
    every: int = 100,
    block_bytes: int = 32 << 20,
) -> float:
    """Return the fraction of true links found in ``dedup_result``, or 1 if there are no true links.

    ``dedup_result`` is the output of :func:`find_near_duplicate_vectors`. Vectors whose id is divisible by ``every``
    are used as queries and compared with all other vectors, about ``block_bytes`` of queries per pass.
    """
    valid_vectors = _prepare_vectors(embeddings, id_column, vector_column, within)[
        1
    ].withColumn("group", xxhash64("label", "width"))
    queries = valid_vectors.filter(col("id") % every == 0)
    n_passes = -(-8 * (queries.agg(F.sum("width")).first()[0] or 0) // block_bytes)
    query_blocks = (
        queries.filter(pmod(xxhash64("id"), n_passes) == pass_index).toArrow()
        for pass_index in range(n_passes)
    )
    n_true_links = sum(
        _count_all_links(valid_vectors, block, threshold) for block in query_blocks
    )
    return (
        dedup_result.filter(col(id_column) % every == 0)
        .agg(F.sum("n_links"))
        .first()[0]
        / n_true_links
        if n_true_links
        else 1.0
    )


def _iter_groups(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    rows = rows.sort_by("group")
    for group, start, size in zip(
        *np.unique(rows["group"], return_index=True, return_counts=True), strict=True
    ):
        yield group, (
            rows["id"][start : start + size].to_numpy(),
            _to_unit_vectors(rows["vector"][start : start + size]),
        )


def _count_all_links(
    valid_vectors: DataFrame, queries: pa.Table, threshold: float
) -> int:
    broadcast_queries = valid_vectors.sparkSession.sparkContext.broadcast(
        dict(_iter_groups(queries))
    )

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for group, (ids, unit_vectors) in (
            entry for batch in batches for entry in _iter_groups(batch)
        ):
            query_ids, query_vectors = broadcast_queries.value.get(
                group, (ids[:0], unit_vectors[:0])
            )
            chunk_size = max(1, _MAX_SCORES_PER_BATCH // len(ids))
            for chunk in (
                slice(start, start + chunk_size)
                for start in range(0, len(query_ids), chunk_size)
            ):
                total += np.count_nonzero(
                    (query_vectors[chunk] @ unit_vectors.T >= threshold)
                    & (query_ids[chunk, None] != ids)
                )
        yield pa.record_batch({"n": [total]})

    return (
        valid_vectors.mapInArrow(count_partition_links, "n long")
        .agg(F.sum("n"))
        .first()[0]
    )


def _prepare_vectors(
    embeddings: DataFrame, id_column: str, vector_column: str, within: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return ``(id, label, vector)`` deduplicated by id, and the rows valid for linking with their ``width`` added."""
    columns = (
        col(id_column).cast("long"),
        col(within) if within else lit(0),
        col(vector_column),
    )
    all_vectors = deduplicate_by_id(
        embeddings.select(*columns).toDF("id", "label", "vector"), "id", "vector"
    )
    valid_vectors = all_vectors.filter(
        col("id").isNotNull()
        & col("label").isNotNull()
        & _is_finite_nonzero(col("vector"))
    )
    return all_vectors, valid_vectors.withColumn("width", F.size("vector"))


def _is_finite_nonzero(vector: Column) -> Column:
    return forall(vector, lambda value: F.abs(value) < math.inf) & exists(
        vector, lambda value: value != 0
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _to_unit_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return _normalize_rows(_to_matrix(vectors).astype(np.float64))


def _sample_pivots(
    valid_vectors: DataFrame, threshold: float, index: PivotIndexConfig
) -> dict[int, np.ndarray]:
    """Sample pivots for each vector width by hashing the ids, so the sample does not depend on partitioning."""
    n_vectors, n_values = valid_vectors.agg(count("*"), F.sum("width")).first()
    if not n_vectors:
        return {}
    fraction = min(
        index.pivots_per_root / math.sqrt(n_vectors),
        index.max_sample_bytes / (8 * n_values),
    )
    is_sampled = (
        shiftrightunsigned(xxhash64("id", lit("pivot")), 1) < fraction * 2.0**63
    )
    sample = (
        valid_vectors.filter(is_sampled)
        .select("id", "width", "vector")
        .toArrow()
        .sort_by("id")
    )
    return {
        width: _merge_near_duplicate_pivots(
            _to_unit_vectors(sample.filter(pc.field("width") == width)["vector"]),
            threshold,
        )
        for width in pc.unique(sample["width"]).to_pylist()
    }


def _merge_near_duplicate_pivots(pivots: np.ndarray, threshold: float) -> np.ndarray:
    """Replace near-duplicate pivots with their normalized mean, so a large cluster has one pivot at its centroid."""
    chunk_size = max(1, _MAX_SCORES_PER_BATCH // len(pivots))
    similarity_chunks = (
        pivots[start : start + chunk_size] @ pivots[: start + chunk_size].T
        for start in range(0, len(pivots), chunk_size)
    )
    parents = np.concatenate(
        [
            (similarities >= threshold - _ROUNDING_MARGIN).argmax(axis=1)
            for similarities in similarity_chunks
        ]
    )
    while (parents != parents[parents]).any():
        parents = parents[parents]
    sums = np.zeros_like(pivots)
    np.add.at(sums, parents, pivots)
    return _normalize_rows(sums[sums.any(axis=1)])


def _assign_nearest_pivots(
    valid_vectors: DataFrame,
    pivots_by_width: dict[int, np.ndarray],
    core_threshold: float,
    index: PivotIndexConfig,
) -> Column:
    """Return a struct column of each vector's nearest ``pivots`` in order and its core id, ``kin``.

    ``kin`` is the nearest pivot if the vector is in that pivot's core, and null otherwise.
    """
    broadcast_pivots = valid_vectors.sparkSession.sparkContext.broadcast(
        pivots_by_width
    )

    def get_pivots(width: int) -> np.ndarray:
        # Add random pivots to keep the inverted lists distinct when the sample is small or homogeneous.
        random_pivots = _normalize_rows(
            np.random.default_rng(width).standard_normal((2 * index.n_nearest, width))
        )
        return np.concatenate(
            [broadcast_pivots.value.get(width, random_pivots[:0]), random_pivots]
        )

    @arrow_udf("pivots array<int>, kin int")
    def compute_signatures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            widths = pc.list_value_length(vectors).to_numpy()
            nearest_pivots = np.empty((len(vectors), index.n_nearest), np.int32)
            max_similarity = np.empty(len(vectors))
            for width in np.unique(widths).tolist():
                pivots = get_pivots(width)
                row_indices = np.flatnonzero(widths == width)
                for chunk in np.array_split(
                    row_indices,
                    -(
                        -len(row_indices)
                        // max(1, _MAX_SCORES_PER_BATCH // max(pivots.shape))
                    ),
                ):
                    similarities = _to_unit_vectors(vectors.take(chunk)) @ pivots.T
                    top_k = np.argpartition(-similarities, index.n_nearest, axis=1)[
                        :, : index.n_nearest
                    ]
                    order = np.argsort(
                        -np.take_along_axis(similarities, top_k, axis=1), axis=1
                    )
                    nearest_pivots[chunk], max_similarity[chunk] = np.take_along_axis(
                        top_k, order, axis=1
                    ), similarities.max(axis=1)
            offsets = np.arange(len(vectors) + 1) * index.n_nearest
            yield make_struct_array(
                pivots=make_list_array(offsets, nearest_pivots.ravel()),
                kin=pa.array(
                    nearest_pivots[:, 0], mask=max_similarity < core_threshold
                ),
            )

    return compute_signatures("vector")


def _link_cores(indexed_vectors: DataFrame) -> DataFrame:
    """Return ``(id, n_links, least)`` for the links within each core, where ``least`` is the core's minimum id."""
    members = indexed_vectors.filter(col("kin").isNotNull()).select(
        "id", struct("label", "width", "kin").alias("core")
    )
    cores = members.groupBy("core").agg(
        *alias_columns(n_links=count("*") - 1, least=F.min("id"))
    )
    return members.join(materialize(cores.filter("n_links > 0")), "core").drop("core")


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = math.inf
) -> np.ndarray:
    """Count the shared pivots with an id less than ``below`` for each pair of left and right signatures."""
    pivots, codes = np.unique(np.concatenate([left, right]), return_inverse=True)
    inverted_index = np.zeros((len(pivots), len(right)), np.uint8)
    inverted_index[codes[len(left) :], np.arange(len(right))[:, None]] = 1
    inverted_index[pivots >= below] = 0
    return sum(inverted_index[column] for column in codes[: len(left)].T)


def _link_tile(tile: pa.Table, threshold: float, index: PivotIndexConfig) -> pa.Table:
    """Return the link count and minimum connected id for each vector that has links in this tile."""
    tile = tile.sort_by("id")
    pivot, left_block, right_block = (
        tile[name][0].as_py() for name in ("pivot", *TILE_COLUMNS)
    )
    ids = tile["id"].to_numpy()
    blocks = tile["block"].to_numpy()
    core_ids = tile["kin"].fill_null(-1).to_numpy()
    left = np.flatnonzero(blocks == left_block)
    right = np.flatnonzero(blocks == right_block)
    signatures = _to_matrix(tile["pivots"])
    list_ids = signatures[:, : index.n_lists]

    is_candidate = (
        _count_shared_pivots(signatures[left], signatures[right]) >= index.min_shared
    )
    is_candidate &= (
        _count_shared_pivots(list_ids[left], list_ids[right], below=pivot) == 0
    )
    is_candidate &= (core_ids[left, None] != core_ids[right]) | (core_ids[right] < 0)
    if left_block == right_block:
        is_candidate = np.triu(is_candidate, 1)
    row_mask = is_candidate.any(axis=1)
    column_mask = is_candidate.any(axis=0)
    left = left[row_mask]
    right = right[column_mask]
    unit_vectors = _to_unit_vectors(tile["vector"])
    src, dst = np.nonzero(
        is_candidate[row_mask][:, column_mask]
        & (unit_vectors[left] @ unit_vectors[right].T >= threshold)
    )
    src, dst = left[src], right[dst]

    n_links = np.bincount(np.concatenate([src, dst]), minlength=len(ids))
    component_ids = ids[_label_components(len(ids), src, dst)]
    return pa.table({"id": ids, "n_links": n_links, "least": component_ids}).filter(
        n_links > 0
    )


def _label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node index in its connected component."""
    labels = np.arange(n_nodes)
    while len(src):
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while (labels != labels[labels]).any():
            labels = labels[labels]
        is_unmerged = labels[src] != labels[dst]
        src = labels[src[is_unmerged]]
        dst = labels[dst[is_unmerged]]
    return labels
