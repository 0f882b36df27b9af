"""Exact Jaccard similarity self-join over word shingles, using T-occurrence search.

1. Identical texts are deduplicated, and an inverted index is built over the shingles of the remaining texts.
2. A match must occur in ``T = ceil(percent * size / 100)`` of a document's posting lists. Most documents share
   fewer shingles than that with the entire corpus and are pruned.
3. Prefix filtering: two similar documents co-occur in one of the ``size - T + 1`` shortest lists of each. Each such
   list is assigned to the *cell* of its most typical member (the *leader*), so a cluster of near-duplicates falls
   into few cells, and the long lists produced by boilerplate generate no candidate pairs.
4. Cells are split into bounded tiles, in which DivideSkip merges the short lists and probes the long ones. Each
   block is first compared with its cell's leader. Only documents still outside the cell's largest component are
   compared with the other blocks, so a huge cluster takes linear work and no link between components is missed.
5. Jaccard distance is a metric, so all documents within half the distance threshold of a leader (its *core*) are
   linked to each other. Their link counts follow from the core size; only the remaining links are counted in tiles.

Shingles and posting lists are identified by 64-bit hashes. This is the only approximation.
"""

from __future__ import annotations

from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sequence,
    size,
    struct,
    when,
)

from postlens.functions.shapes import alias_columns, union_all
from postlens.llm.components import connected_components
from postlens.llm.divide_skip import TileIndex, find_spanning_links
from postlens.llm.shingles import count_distinct_shingles, build_shared_posting_lists
from postlens.llm.tables import (
    deduplicate_by_id,
    text_digest,
    with_unambiguous_id,
    working_name,
)
from postlens.llm.tiles import TILE_COLUMNS, assign_block, deal_tiles, n_blocks
from postlens.plans.lookup import Lookup
from postlens.plans.shipping import register_pickle_by_value
from postlens.plans.staging import materialize, materialize_measured

register_pickle_by_value(__name__)

# A document with more posting lists than this occupies multiple slots in a block.
_LISTS_PER_SLOT = 512
# Maximum number of texts deduplicated before shingling. Any remaining duplicates are dropped one step later.
_MAX_DUPLICATED_TEXTS = 200_000
# For link counting: the longest list to expand into pairs, and the batch size for matrix products over longer lists.
_LONGEST_PAIRED_LIST = 16
_LISTS_PER_PRODUCT = 1024
_SET_COLUMNS = ("size", "typicality", "list_ids", "weights")


def cluster_by_jaccard(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
    block_documents: int = 512,
    count_links: bool = False,
) -> DataFrame:
    """Return one row per integer id with ``n_shingles`` and ``component_id``, the smallest id in its component.

    Two documents are linked when the intersection of their sets of ``width``-word shingles is at least ``percent``
    of the union. ``block_documents`` bounds the work per task and does not affect the result.

    ``count_links`` adds ``n_links``, the exact number of directly linked documents, without materializing the pairs.
    The cost is linear in a cluster's core, plus the cluster size times the number of its texts outside the core.

    A null or blank text has no shingles and no links. Rows with the same id are deduplicated, keeping the maximum
    text. A row with a null id has no links and no component. Very long texts are not truncated, and all other columns
    are ignored, regardless of their names.
    """
    docs = deduplicate_by_id(
        documents.select(col(id_column).cast("long"), text).toDF("id", "text"),
        "id",
        "text",
    )
    return _compute_clusters(
        docs, width, percent, block_documents, count_links
    ).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    width: int = 5,
    percent: int = 80,
    block_documents: int = 512,
) -> DataFrame:
    """Keep the row with the smallest id in each cluster found by :func:`cluster_by_jaccard`.

    Rows with the same id and text are deduplicated. Rows with a null id, or an id that also appears with a different
    text, cannot be uniquely identified. They are always kept and never cause another row to be dropped.
    """
    key_col = working_name("id")
    duplicate_of_col = working_name("copy_of")
    keyed = with_unambiguous_id(documents, id_column, text, key_col)
    clusters = _compute_clusters(
        keyed.select(key_col, text).toDF("id", "text"), width, percent, block_documents
    )
    duplicates = (
        clusters.filter("id != component_id")
        .select("id", "component_id")
        .toDF(key_col, duplicate_of_col)
    )
    return (
        Lookup.of(duplicates, [key_col])
        .attach(keyed)
        .filter(col(duplicate_of_col).isNull())
        .drop(key_col, duplicate_of_col)
    )


def _compute_clusters(
    docs: DataFrame,
    width: int,
    percent: int,
    block_documents: int,
    count_links: bool = False,
) -> DataFrame:
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need at least one word, and the similarity must be from 1 to 100 percent"
        )
    doc_stats = materialize(
        docs.select(
            "id",
            *alias_columns(
                digest=text_digest("text"), size=count_distinct_shingles("text", width)
            ),
        )
    )
    is_linkable = (col("size") > 0) & col("id").isNotNull()
    text_stats = (
        doc_stats.filter(is_linkable)
        .groupBy("digest")
        .agg(*alias_columns(first=F.min("id"), size=F.max("size"), n=count("*")))
    )
    text_stats, metrics = materialize_measured(
        text_stats, n_postings=F.sum(col("size") * col("n"))
    )
    posting_lists = build_shared_posting_lists(
        _drop_frequent_duplicates(docs, text_stats), width, metrics["n_postings"] or 0
    )
    candidates = materialize(
        _find_candidates(
            posting_lists, text_stats.select(col("first").alias("id"), "size"), percent
        )
    )
    cells = materialize(_assign_cells(candidates))
    shingle_sets = candidates.select("id", *_SET_COLUMNS)
    block_counts = cells.groupBy("cell").agg(
        n_blocks(F.sum("load"), block_documents).alias("n_blocks")
    )
    large_cells = Lookup.of(block_counts.filter("n_blocks > 1"), ["cell"])
    cells = large_cells.attach(cells).fillna({"n_blocks": 1})
    has_large_cells = large_cells.n_rows > 0

    components = _find_components(
        cells, has_large_cells, shingle_sets, percent, block_documents
    )
    clusters = text_stats.join(components.toDF("first", "least"), "first", "left")
    output_columns = {
        "n_shingles": col("size"),
        "component_id": when(is_linkable, col("least")).otherwise(col("id")),
    }
    if count_links:
        doc_counts = text_stats.select(col("first").alias("id"), "n")
        link_counts = _count_links(
            cells, has_large_cells, shingle_sets, doc_counts, percent, block_documents
        )
        clusters = clusters.join(
            link_counts.toDF("first", "n_others"), "first", "left"
        ).fillna(0, "n_others")
        output_columns["n_links"] = when(
            is_linkable, col("n") - 1 + col("n_others")
        ).otherwise(0)
    clusters = materialize(
        clusters.withColumn("least", coalesce("least", "first")).drop("first", "size")
    )
    return doc_stats.join(clusters, "digest", "left").select(
        "id", *alias_columns(**output_columns)
    )


def _drop_frequent_duplicates(docs: DataFrame, text_stats: DataFrame) -> DataFrame:
    redundant_postings = (col("n") - 1) * col("size")
    top_duplicates = (
        text_stats.filter(redundant_postings > 0)
        .orderBy(redundant_postings.desc(), "first")
        .limit(_MAX_DUPLICATED_TEXTS)
    )
    canonical_ids = broadcast(materialize(top_duplicates.select("digest", "first")))
    joined = docs.join(canonical_ids, text_digest("text") == col("digest"), "left")
    return joined.filter(col("id") == coalesce("first", "id")).select("id", "text")


def _find_candidates(
    posting_lists: DataFrame, sizes: DataFrame, percent: int
) -> DataFrame:
    """Return documents that share enough shingles to have a match, with their posting lists and ``shortest`` prefix."""
    merged = (
        posting_lists.repartition("id")
        .groupBy("id", "list_id", "length")
        .agg(F.sum("weight").alias("weight"))
    )
    longest_first = Window.partitionBy("id").orderBy(desc("length"), desc("list_id"))
    cumulative_weight = F.sum("weight").over(
        longest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # A list can be the shortest one shared by a matching pair only if it and the longer lists hold enough shingles.
    in_prefix = 100 * col("from_here") >= percent * col("size")
    return (
        merged.withColumn("from_here", cumulative_weight)
        .join(sizes, "id")
        .groupBy("id", "size")
        .agg(
            collect_list(
                struct("list_id", col("weight").cast("int").alias("weight"))
            ).alias("lists"),
            collect_list(when(in_prefix, col("list_id"))).alias("shortest"),
            (F.sum(col("weight") * col("length")) / col("size")).alias("typicality"),
        )
        .filter(size("shortest") > 0)
        .select(
            "id",
            "size",
            "shortest",
            "typicality",
            n_blocks(size("lists"), _LISTS_PER_SLOT).alias("load"),
            *alias_columns(list_ids=col("lists.list_id"), weights=col("lists.weight")),
        )
    )


def _assign_cells(candidates: DataFrame) -> DataFrame:
    """Return ``(cell, id, load)`` such that any two similar documents share a cell, keyed by its leader's id."""
    postings = candidates.select(
        "id", "typicality", "load", explode("shortest").alias("list_id")
    )
    leaders = postings.groupBy(col("list_id").alias("led")).agg(
        F.max(struct("typicality", "id"))["id"].alias("cell"), count("*").alias("n")
    )
    leaders = materialize(leaders.filter("n > 1").drop("n"))
    return (
        postings.join(leaders, col("list_id") == col("led"))
        .select("cell", "id", "load")
        .distinct()
    )


def _build_blocks_with_leaders(cells: DataFrame, shingle_sets: DataFrame) -> DataFrame:
    """Assign each cell member to a ``block``, replicating the leader to every block."""
    all_blocks = sequence(lit(0), col("n_blocks") - 1)
    assigned_block = array(assign_block(col("n_blocks")))
    target_blocks = when(col("id") == col("cell"), all_blocks).otherwise(assigned_block)
    return cells.join(shingle_sets, "id").select(
        "*", col("id").alias("kin"), explode(target_blocks).alias("block")
    )


def _find_components(
    cells: DataFrame,
    has_large_cells: bool,
    shingle_sets: DataFrame,
    percent: int,
    block_documents: int,
) -> DataFrame:
    """Return ``(node, component)`` for candidates linked to a smaller id, directly or transitively."""
    components = connected_components(
        _search_tiles(
            _build_blocks_with_leaders(cells, shingle_sets), ["cell", "block"], percent
        )
    )
    if not has_large_cells:
        return components

    members = cells.filter("n_blocks > 1").join(
        components, col("id") == col("node"), "left"
    )
    members = materialize(
        members.select("cell", "id", "load", coalesce("component", "id").alias("kin"))
    )
    tiles = deal_tiles(
        members.join(shingle_sets, "id"), ["cell"], block_documents, census=members
    )
    return connected_components(
        components.union(_search_tiles(tiles, ["cell", *TILE_COLUMNS], percent))
    )


def _search_tiles(members: DataFrame, tile: list[str], percent: int) -> DataFrame:
    """Return spanning links that connect the similar documents within each tile."""

    def search_tile(table: pa.Table) -> pa.Table:
        table = table.sort_by([("typicality", "descending"), ("id", "descending")])
        links = np.array(
            list(
                find_spanning_links(
                    _build_tile_index(table, percent), table["kin"].to_pylist()
                )
            ),
            np.intp,
        ).reshape(-1, 2)
        return pa.table([*table["id"].to_numpy()[links.T]], ["one", "other"])

    members = members.select(*tile, "id", "kin", *_SET_COLUMNS)
    return members.groupBy(*tile).applyInArrow(search_tile, "one long, other long")


def _assign_cores(cells: DataFrame, shingle_sets: DataFrame, percent: int) -> DataFrame:
    """Return ``(id, kin)``, mapping each text to the most typical leader within half the distance threshold, if any."""

    def find_core_members(table: pa.Table) -> pa.Table:
        leader_idx = pc.index(table["id"], table["cell"][0]).as_py()
        core = table.select(["id", "cell"]).take(
            [
                leader_idx,
                *_build_tile_index(table, ceil((100 + percent) / 2)).partners(
                    leader_idx
                ),
            ]
        )
        return core.append_column(
            "typicality", pa.repeat(table["typicality"][leader_idx], len(core))
        )

    blocks = _build_blocks_with_leaders(cells, shingle_sets).groupBy("cell", "block")
    core_members = blocks.applyInArrow(
        find_core_members, "id long, cell long, typicality double"
    )
    return core_members.groupBy("id").agg(
        F.max(struct("typicality", "cell"))["cell"].alias("kin")
    )


def _count_links(
    cells: DataFrame,
    has_large_cells: bool,
    shingle_sets: DataFrame,
    doc_counts: DataFrame,
    percent: int,
    block_documents: int,
) -> DataFrame:
    """For each distinct text, count the linked documents that have a different text, including their duplicates.

    Each pair is counted once: in its shared core if it has one, otherwise in the shared cell with the smallest id.
    """

    def count_tile_links(table: pa.Table) -> pa.Table:
        cell, low_block, high_block = (
            table[name][0].as_py() for name in ("cell", *TILE_COLUMNS)
        )
        sizes, blocks, n_docs = (
            table[name].to_numpy().astype(np.int64) for name in ("size", "block", "n")
        )
        weights, cell_ids = (
            pc.list_flatten(table[name]).to_numpy() for name in ("weights", "cells")
        )
        adjacency = (100 + percent) * _compute_pairwise_overlaps(
            table["list_ids"], weights
        ) >= percent * (sizes[:, None] + sizes)
        adjacency &= _compute_pairwise_overlaps(table["cells"], cell_ids < cell) == 0
        core_ids = table["kin"].fill_null(0).to_numpy()
        in_core = table["kin"].is_valid().to_numpy()
        adjacency &= ~((core_ids[:, None] == core_ids) & in_core[:, None] & in_core)
        if low_block != high_block:
            adjacency &= blocks[:, None] != blocks
        return pa.table({"id": table["id"], "n_links": adjacency @ n_docs})

    members = cells.withColumn("kin", lit(None).cast("long"))
    partial_counts = []
    if has_large_cells:
        cores = materialize(
            _assign_cores(cells.filter("n_blocks > 1"), shingle_sets, percent).join(
                doc_counts, "id"
            )
        )
        core_sizes = Lookup.of(
            cores.groupBy("kin").agg(F.sum("n").alias("total")), ["kin"]
        )
        partial_counts.append(
            core_sizes.attach(cores).selectExpr("id", "total - n AS n_links")
        )
        members = cells.join(cores.drop("n"), "id", "left")
    enriched_sets = shingle_sets.join(doc_counts, "id").join(
        cells.groupBy("id").agg(collect_list("cell").alias("cells")), "id"
    )
    tiles = deal_tiles(
        members.join(enriched_sets, "id"), ["cell"], block_documents, census=members
    )
    partial_counts.append(
        tiles.groupBy("cell", *TILE_COLUMNS).applyInArrow(
            count_tile_links, "id long, n_links long"
        )
    )
    return union_all(partial_counts).groupBy("id").sum("n_links")


def _compute_pairwise_overlaps(
    list_ids: pa.ChunkedArray, weights: np.ndarray
) -> np.ndarray:
    """Sum the weights of the lists shared by each pair of distinct rows. ``weights`` aligns with the flattened ids."""
    list_ids = list_ids.combine_chunks()
    weights = weights.astype(np.float64)
    row_indices = pc.list_parent_indices(list_ids).to_numpy()
    _, list_codes, lengths = np.unique(
        list_ids.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    order = np.argsort(list_codes)
    is_short = lengths[list_codes[order]] <= _LONGEST_PAIRED_LIST
    short_idx = order[is_short]
    long_idx = order[~is_short]
    # float64 represents these integer sums exactly.
    overlaps = np.zeros((len(list_ids), len(list_ids)))
    for lag in range(1, lengths[list_codes[short_idx]].max(initial=0)):
        same_list = list_codes[short_idx[lag:]] == list_codes[short_idx[:-lag]]
        left = short_idx[lag:][same_list]
        right = short_idx[:-lag][same_list]
        np.add.at(overlaps, (row_indices[left], row_indices[right]), weights[left])
        np.add.at(overlaps, (row_indices[right], row_indices[left]), weights[right])
    batch_ids, columns = np.divmod(
        np.unique(list_codes[long_idx], return_inverse=True)[1], _LISTS_PER_PRODUCT
    )
    for batch_id in np.unique(batch_ids):
        in_batch = batch_ids == batch_id
        dense = np.zeros((len(list_ids), columns[in_batch].max() + 1))
        dense[row_indices[long_idx[in_batch]], columns[in_batch]] = weights[
            long_idx[in_batch]
        ]
        overlaps += dense @ np.sign(dense).T
    np.fill_diagonal(overlaps, 0)
    return overlaps


def _build_tile_index(table: pa.Table, percent: int) -> TileIndex:
    return TileIndex(
        table["size"].to_pylist(),
        _to_python_lists(table["list_ids"]),
        _to_python_lists(table["weights"]),
        percent,
    )


def _to_python_lists(column: pa.ChunkedArray) -> list[list[int]]:
    column = column.combine_chunks()
    values = column.values.to_numpy().tolist()
    return [
        values[start:stop]
        for start, stop in pairwise(column.offsets.to_numpy().tolist())
    ]
