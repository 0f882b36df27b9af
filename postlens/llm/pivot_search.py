"""Exact top-k inner product search using a pivot distance table (LAESA; Micó, Oncina and Vidal, 1994).

By the triangle inequality, the distance between two vectors is at least the difference of their distances to any
pivot. The largest such difference is a lower bound on their distance which, combined with their norms, gives an upper
bound on their inner product. A query scores candidates in descending order of this bound and stops once no remaining
candidate can enter its top k.

The same bound prunes whole *regions* before the shuffle. A region contains the vectors nearest to one centre and is
summarised by its minimum and maximum distance to each pivot. A query's k-th best score on a sample is a lower bound
(its ``floor``) on its true k-th best score, so it is routed only to regions whose upper bound meets that threshold.

A region's vectors and the queries routed to it are each hash-partitioned into blocks of bounded size. A task searches
a *tile*: one vector block against one query block. Only the sample and the region statistics are collected or sent to
every task, and duplicates of a vector are distributed across all blocks of their region.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from postlens.errors import InputError
from postlens.functions.shapes import alias_columns
from postlens.llm.batches import lengths_to_offsets, make_list_array, make_struct_array
from postlens.llm.tables import with_struct_fields
from postlens.plans.numbering import top_n_per_group
from postlens.plans.shipping import register_pickle_by_value
from postlens.plans.staging import stage_as_parquet

register_pickle_by_value(__name__)

SCALE, N_PIVOTS = 1024, 32
BLOCK_BYTES = 32 << 20
# Maximum size of the sample used for pivots, centres and score thresholds. Affects performance only, not results.
SAMPLE_BYTES = 2 << 20
REGION_ROWS, MAX_REGIONS = 4096, 1024
# Each task processes its vectors in strips small enough to fit in the CPU cache.
_STRIP_ROWS = 4096
_MAX_TASKS = 1 << 17
# Stored distances are rounded, so every bound is relaxed by a margin that exceeds the worst-case rounding error.
_ROUNDING_MARGIN = 1e-6
_INT64_INFO = np.iinfo(np.int64)
_EMPTY_RESULT = (np.empty(0, np.int64),) * 2
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


class VectorBatch(NamedTuple):
    """Integer vectors with their ids, squared norms and pivot distances (one row per pivot)."""

    ids: np.ndarray
    vectors: np.ndarray
    squares: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table, width: int) -> VectorBatch:
        """Build a batch from ``(id, vector, distances)`` rows."""
        vectors = _to_padded_matrix(rows["vector"].combine_chunks(), width)
        distances = (
            pc.list_flatten(rows["distances"])
            .to_numpy()
            .reshape(len(rows), -1)
            .T.copy()
        )
        return cls(rows["id"].to_numpy(), vectors, _squared_norms(vectors), distances)

    @classmethod
    def measured(cls, rows: pa.Table, pivots: np.ndarray) -> VectorBatch:
        """Build a batch from ``(id, vector)`` rows, computing the distances to ``pivots``."""
        vectors = _to_padded_matrix(rows["vector"].combine_chunks(), pivots.shape[1])
        return cls(
            rows["id"].to_numpy(),
            vectors,
            _squared_norms(vectors),
            _compute_pivot_distances(vectors, pivots).T.copy(),
        )


class RegionStats(NamedTuple):
    """Statistics for the non-empty regions: id, row count, and minimum and maximum distance to each pivot."""

    numbers: np.ndarray
    sizes: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray

    def bounds(self, queries: VectorBatch) -> np.ndarray:
        """Return an upper bound on the score for each query and region. Assumes the first pivot is the origin."""
        min_distances = np.zeros((len(queries.ids), len(self.numbers)))
        for query_dist, region_min, region_max in zip(
            queries.distances[..., None], self.nearest, self.farthest, strict=True
        ):
            np.maximum(
                min_distances,
                np.maximum(region_min - query_dist, query_dist - region_max),
                out=min_distances,
            )
        slack = (
            2
            * _ROUNDING_MARGIN
            * (self.farthest.max(axis=0) + queries.distances.max(axis=0)[:, None])
        )
        return _inner_product_upper_bound(
            (self.farthest[0] + slack) ** 2 + queries.squares[:, None],
            min_distances - slack,
        )


def _inner_product_upper_bound(
    squared_norm_sums: np.ndarray, min_distances: np.ndarray
) -> np.ndarray:
    """Return an integer upper bound on the inner product, given the summed squared norms and a minimum distance."""
    return np.maximum(
        np.floor(
            (squared_norm_sums * (1 + 1e-9) - np.maximum(min_distances, 0) ** 2) / 2
        ),
        _INT64_INFO.min,
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to ``width``."""
    matrix = np.zeros((len(vectors), width), np.int64)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _compute_pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    squared_distances = (
        _squared_norms(vectors)[:, None]
        + _squared_norms(pivots)
        - 2 * vectors @ pivots.T
    )
    return np.sqrt(np.maximum(squared_distances, 0)).astype(np.float32)


def select_farthest_first_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select pivots from ``sample`` by farthest-first traversal, with the origin as the first pivot."""
    pivots = [np.zeros(sample.shape[1])]
    min_squared_distances = np.inf
    while len(pivots) < min(n_pivots, len(sample) + 1):
        min_squared_distances = np.minimum(
            min_squared_distances, _squared_norms(sample - pivots[-1])
        )
        pivots.append(sample[min_squared_distances.argmax()].astype(np.float64))
    return np.array(pivots)


class CandidateStrip:
    """A chunk of candidate vectors prepared for repeated queries. ``n_scored`` counts the exact scores computed."""

    def __init__(self, candidates: VectorBatch, queries: VectorBatch):
        self._points = candidates
        self._queries = queries
        self.n_scored = 0
        max_squared_norms = candidates.squares.max(), queries.squares.max()
        self._slack = _ROUNDING_MARGIN * (
            float(candidates.distances.max() + queries.distances.max())
            + np.sqrt(max_squared_norms).sum()
        )
        # Floating-point arithmetic is much faster, and is exact as long as every partial sum fits in the mantissa.
        max_abs_score = np.sqrt(max_squared_norms).prod()
        dtype = (
            np.float32
            if max_abs_score < 2**23
            else np.float64 if max_abs_score < 2**52 else object
        )
        self._vectors = candidates.vectors.astype(dtype)
        self._asked = queries.vectors.astype(dtype)

    def _bounds(self, query_idx: int) -> np.ndarray:
        """Return an integer upper bound on each candidate's score."""
        min_distances = np.abs(
            self._points.distances - self._queries.distances[:, query_idx, None]
        ).max(axis=0)
        return _inner_product_upper_bound(
            self._points.squares + self._queries.squares[query_idx],
            min_distances.astype(np.float64) - self._slack,
        )

    def improve(
        self,
        query_idx: int,
        ids: np.ndarray,
        scores: np.ndarray,
        k: int,
        min_score: int = _INT64_INFO.min,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge candidates scoring at least ``min_score`` into the query's running top ``k`` ids and scores."""
        bounds = self._bounds(query_idx)
        candidate_ids = self._points.ids
        remaining = np.flatnonzero(
            (candidate_ids != self._queries.ids[query_idx]) & (bounds >= min_score)
        )
        batch_size = 2 * k
        while True:
            if len(ids) == k:
                remaining_bounds = bounds[remaining]
                remaining = remaining[
                    (remaining_bounds > scores[-1])
                    | (
                        (remaining_bounds == scores[-1])
                        & (candidate_ids[remaining] < ids[-1])
                    )
                ]
            if not len(remaining):
                return ids, scores
            remaining = remaining[
                np.argpartition(-bounds[remaining], min(batch_size, len(remaining) - 1))
            ]
            batch = remaining[:batch_size]
            remaining = remaining[batch_size:]
            batch_size = 8 * batch_size
            batch_scores = self._vectors.take(batch, axis=0) @ self._asked[query_idx]
            batch_scores = (
                batch_scores.clip(_INT64_INFO.min, _INT64_INFO.max)
                if batch_scores.dtype == object
                else batch_scores
            ).astype(np.int64)
            meets_threshold = batch_scores >= (
                scores[-1] if len(ids) == k else min_score
            )
            ids, scores = _best(
                np.append(ids, candidate_ids[batch[meets_threshold]]),
                np.append(scores, batch_scores[meets_threshold]),
                k,
            )
            self.n_scored += len(batch)


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, ~scores))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], scores[order]


def _search_tile(rows: pa.Table, width: int, k: int) -> pa.Table:
    candidate_rows = rows.filter(pc.invert(rows["is_query"]))
    query_rows = rows.filter(rows["is_query"])
    if not len(candidate_rows) or not len(query_rows):
        return _RESULT_SCHEMA.empty_table()
    queries = VectorBatch.of(query_rows, width)
    min_scores = query_rows["floor"].to_numpy()
    top_k = [_EMPTY_RESULT] * len(query_rows)
    for offset in range(0, len(candidate_rows), _STRIP_ROWS):
        strip = CandidateStrip(
            VectorBatch.of(candidate_rows.slice(offset, _STRIP_ROWS), width), queries
        )
        top_k = [
            strip.improve(query_idx, *current, k, min_scores[query_idx])
            for query_idx, current in enumerate(top_k)
        ]
    ids, scores = zip(*top_k, strict=True)
    results = pa.table(
        [
            np.repeat(queries.ids, [*map(len, ids)]),
            np.concatenate(ids),
            np.concatenate(scores),
        ],
        _RESULT_SCHEMA,
    )
    return (
        results.group_by(["query_id", "vec_id"])
        .aggregate([("score", "max")])
        .rename_columns(_RESULT_SCHEMA.names)
    )


def _quantise_vectors(
    vectors: DataFrame, id_column: str, vector_column: str, scale: float
) -> DataFrame:
    is_finite = forall(
        vector_column,
        lambda x: coalesce(F.abs(x.cast("double")) < float("inf"), lit(False)),
    )
    quantised = transform(vector_column, lambda x: floor(x.cast("double") * scale))
    valid_vectors = vectors.filter(col(id_column).isNotNull() & is_finite)
    return valid_vectors.select(
        *alias_columns(id=col(id_column).cast("long"), vector=quantised)
    )


def _assign_regions(
    vectors: DataFrame, pivots: np.ndarray, centres: np.ndarray
) -> DataFrame:
    """Add the ``distances`` to each pivot and the ``region``, which is the index of the nearest centre."""
    chunk_size = max(1, BLOCK_BYTES // (pivots[0].nbytes + 8 * len(centres)))

    @arrow_udf("distances array<float>, region long")
    def assign_region(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch), chunk_size):
                chunk = _to_padded_matrix(
                    batch[offset : offset + chunk_size], pivots.shape[1]
                )
                yield make_struct_array(
                    distances=_to_list_array(_compute_pivot_distances(chunk, pivots)),
                    region=_compute_pivot_distances(chunk, centres).argmin(1),
                )

    return with_struct_fields(vectors, assign_region("vector"))


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return make_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def _compute_region_stats(rows: DataFrame, n_pivots: int) -> RegionStats:
    exploded = rows.select("region", posexplode("distances").alias("pivot", "distance"))
    stats = (
        exploded.groupBy("pivot", "region")
        .agg(count("*"), F.min("distance"), F.max("distance"))
        .toArrow()
    )
    stats = stats.sort_by([("pivot", "ascending"), ("region", "ascending")])
    _, region_ids, sizes, *min_max = (
        column.to_numpy().reshape(n_pivots, len(stats) // n_pivots)
        for column in stats.columns
    )
    return RegionStats(
        region_ids[0],
        sizes[0],
        *(distances.astype(np.float64) for distances in min_max),
    )


@dataclass(frozen=True)
class PivotTable:
    """A reusable search index. ``rows`` holds ``(id, vector, distances, region)`` for every vector."""

    rows: DataFrame
    regions: RegionStats
    sample: VectorBatch
    pivots: np.ndarray
    scale: float

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        scale: float = SCALE,
        n_pivots: int = N_PIVOTS,
        sample_bytes: int = SAMPLE_BYTES,
        region_rows: int = REGION_ROWS,
    ) -> PivotTable:
        """Build the index and stage it in shared storage. Components are quantised to longs as ``floor(scale * x)``.

        One region is created per ``region_rows`` vectors, capped by ``MAX_REGIONS`` and the sample size.

        Rows with a null id, a null vector, or a null or non-finite component are dropped. Shorter vectors, including
        empty ones, are zero-padded. Other columns are ignored, regardless of their names.
        """
        quantised = _quantise_vectors(vectors, id_column, vector_column, scale)
        n_rows, width = quantised.agg(
            count("*"), greatest(F.max(size("vector")), lit(1))
        ).first()
        sample_size = sample_bytes // (8 * width)
        oversampled = quantised.filter(
            pmod(xxhash64("id"), max(n_rows, 1)) < 2 * sample_size
        )
        sample = oversampled.orderBy(xxhash64("id")).limit(sample_size).toArrow()
        n_regions = min(ceil(n_rows / region_rows), MAX_REGIONS)
        selected = select_farthest_first_pivots(
            _to_padded_matrix(sample["vector"].combine_chunks(), width),
            max(n_pivots, n_regions + 1),
        )
        pivots = selected[:n_pivots]
        centres = selected[1 : n_regions + 1] if len(sample) else selected
        rows = stage_as_parquet(
            _assign_regions(quantised, pivots, centres), "pivot-table"
        )
        return cls(
            rows,
            _compute_region_stats(rows, len(pivots)),
            VectorBatch.measured(sample, pivots),
            pivots,
            scale,
        )

    def route(
        self,
        queries: DataFrame,
        k: int = 10,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
    ) -> DataFrame:
        """Route each valid query to the regions that may contain its top ``k``.

        Returns ``(id, vector, distances, floor, regions)``. Routing is linear in the number of queries, and the
        lengths of the ``regions`` arrays can be used to estimate the cost of a search.
        """
        if k < 1:
            raise InputError("a search has to ask for at least one neighbour")
        regions = self.regions
        sample = self.sample
        pivots = self.pivots
        chunk_size = max(
            1, BLOCK_BYTES // (pivots[0].nbytes + 32 * len(regions.numbers))
        )

        def route_chunk(rows: pa.RecordBatch) -> pa.RecordBatch:
            query_batch = VectorBatch.measured(pa.table(rows), pivots)
            min_scores = np.full(len(rows), _INT64_INFO.min)
            if len(sample.ids):
                strip = CandidateStrip(sample, query_batch)
                for query_idx in range(len(rows)):
                    _, scores = strip.improve(query_idx, *_EMPTY_RESULT, k)
                    min_scores[query_idx] = (
                        scores[-1] if len(scores) == k else _INT64_INFO.min
                    )
            region_mask = regions.bounds(query_batch) >= min_scores[:, None]
            target_regions = make_list_array(
                lengths_to_offsets(region_mask.sum(axis=1)),
                regions.numbers[region_mask.nonzero()[1]],
            )
            routing_columns = {
                "distances": _to_list_array(query_batch.distances.T),
                "floor": min_scores,
                "regions": target_regions,
            }
            return pa.record_batch(
                {"id": rows["id"], "vector": rows["vector"], **routing_columns}
            )

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from (
                    route_chunk(batch.slice(offset, chunk_size))
                    for offset in range(0, len(batch), chunk_size)
                )

        # Truncate to the index dimension: any extra components would only be multiplied by zero padding.
        truncated = F.slice("vector", 1, pivots.shape[1])
        schema = "id long, vector array<long>, distances array<float>, floor long, regions array<long>"
        valid_queries = _quantise_vectors(
            queries, id_column, vector_column, self.scale
        ).withColumn("vector", truncated)
        return valid_queries.mapInArrow(route_batches, schema)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        id_column: str = "vec_id",
        vector_column: str = "embedding",
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return up to ``k`` highest inner products for each query as ``(query_id, rank, vec_id, score)``.

        Queries are filtered and quantised as in :meth:`build`, and never match their own id. Ties are broken by the
        smaller id. If rows are duplicated or share an id, each id pair appears once, with its highest score.
        Components and scores are clamped to the range of a long. The result is empty if there are no vectors or no
        queries.
        """
        n_pivots, width = self.pivots.shape
        routed_queries = stage_as_parquet(
            self.route(queries, k, id_column, vector_column), "queries"
        )
        region_queries = routed_queries.withColumn("region", explode("regions")).drop(
            "regions"
        )
        grids, n_tiles = self._grids(
            region_queries, max(1, block_bytes // (8 * width + 4 * n_pivots))
        )

        first_tile, n_vector_blocks, n_query_blocks = map(
            col, ("first", "n_across", "n_down")
        )
        vector_block, query_block = (
            pmod(xxhash64("id"), n_blocks)
            for n_blocks in (n_vector_blocks, n_query_blocks)
        )
        vector_tiles = sequence(
            first_tile + vector_block,
            first_tile + n_vector_blocks * n_query_blocks - 1,
            n_vector_blocks,
        )
        query_tiles = sequence(
            first_tile + query_block * n_vector_blocks,
            first_tile + (query_block + 1) * n_vector_blocks - 1,
        )
        combined = self.rows.unionByName(region_queries, allowMissingColumns=True).join(
            broadcast(grids), "region"
        )
        is_query = col("floor").isNotNull()
        tile = explode(when(is_query, query_tiles).otherwise(vector_tiles))
        tiles = combined.select(
            "id",
            "vector",
            "distances",
            "floor",
            *alias_columns(is_query=is_query, tile=tile),
        )

        def search_tile(rows: pa.Table) -> pa.Table:
            return _search_tile(rows, width, k)

        n_tasks = min(max(n_tiles, 1), _MAX_TASKS)
        tiles = tiles.withColumn(
            "task", (col("tile") % n_tasks).cast("int")
        ).repartitionById(n_tasks, "task")
        tile_results = tiles.groupBy("task", "tile").applyInArrow(
            search_tile, "query_id long, vec_id long, score long"
        )
        ranked = top_n_per_group(
            tile_results, ["query_id"], [desc("score"), "vec_id"], k, "rank"
        )
        return ranked.select("query_id", "rank", "vec_id", "score")

    def _grids(
        self, region_queries: DataFrame, block_rows: int
    ) -> tuple[DataFrame, int]:
        """Return each queried region's tile grid (``first`` tile, vector and query block counts) and the tile total."""
        spark = self.rows.sparkSession
        region_ids, query_counts = (
            column.to_numpy()
            for column in region_queries.groupBy("region").count().toArrow().columns
        )
        rows_per_core = max(
            _STRIP_ROWS,
            ceil(self.regions.sizes.sum() / spark.sparkContext.defaultParallelism),
        )
        sizes = self.regions.sizes[np.searchsorted(self.regions.numbers, region_ids)]
        n_vector_blocks = -(-sizes // min(block_rows, rows_per_core))
        n_query_blocks = -(-query_counts // block_rows)
        tile_offsets = lengths_to_offsets(n_vector_blocks * n_query_blocks)
        grids = pa.table(
            {
                "region": region_ids,
                "first": tile_offsets[:-1],
                "n_across": n_vector_blocks,
                "n_down": n_query_blocks,
            }
        )
        return spark.createDataFrame(grids), int(tile_offsets[-1])
