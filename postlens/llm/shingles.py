"""Hash word shingles to 64 bits and build a corpus-wide inverted index of the shingles that documents share."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc

from postlens.llm.batches import (
    WHITESPACE,
    TokenizedTexts,
    lengths_to_offsets,
    pack_binary_array,
    find_sorted_positions,
    concat_ranges,
    releases_memory,
    iter_slices,
    unpack_binary_array,
)
from postlens.plans.shipping import register_pickle_by_value
from postlens.plans.staging import get_shuffle_partitions

register_pickle_by_value(__name__)

# A task sorts one bucket of postings at a time.
_POSTINGS_PER_BUCKET = 2_000_000
# Hot shingles are estimated from a sample. This only affects how their postings are partitioned, never the results.
_SAMPLE_EVERY = 100
_HOT_IN_SAMPLE = 5
_MAX_HOT = 1_000_000


def _mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 mixing function, which is bijective."""
    values = values.view(np.uint64) + 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= factor
    return (values ^ (values >> 31)).view(np.int64)


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated in input order, and the count per text.

    Texts are split on ASCII whitespace, with A-Z lowercased. A non-empty text with fewer than ``width`` words
    produces a single shingle.
    """
    words = TokenizedTexts.of(texts, WHITESPACE)
    vocabulary = words.distinct.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    ).view(np.int64)
    # Zero-pad each text so that shingles never span two texts and a short text still fills one shingle.
    padded_offsets = lengths_to_offsets(words.counts + width - 1)
    padded = np.zeros(padded_offsets[-1] + width, np.int64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = word_hashes[words.codes]
    window_hashes = padded[:-width]
    for step in range(1, width):
        window_hashes = _mix(window_hashes) ^ padded[step : step - width]
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    shingles = window_hashes[concat_ranges(padded_offsets[:-1], counts)]
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        shingles[start:stop].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], np.diff(lengths_to_offsets(is_first)[offsets])


def count_distinct_shingles(text: Column | str, width: int) -> Column:
    """Return the number of distinct shingles in a text."""

    @arrow_udf("long")
    @releases_memory
    def count_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_slices(texts):
                yield pa.array(compute_shingle_sets(texts[row_slice], width)[1])

    return count_shingles(text)


def build_shared_posting_lists(
    documents: DataFrame, width: int, n_postings: int
) -> DataFrame:
    """Return ``(id, list_id, length, weight)`` for the posting lists that each ``(id, text)`` shares with others.

    ``list_id`` is a fingerprint of the list's document ids, so shingles that occur in the same documents collapse
    into one list, and ``weight`` is the number of those shingles. The same document and list can appear in several
    rows, whose weights should be summed.

    Postings are shuffled once, as packed hashes. To avoid skew, a hot shingle's postings are salted by document id
    rather than collected in one task; its ``list_id`` is the shingle hash, and its ``length`` is an estimate.
    """
    spark = documents.sparkSession
    n_buckets = max(
        get_shuffle_partitions(spark), -(-n_postings // _POSTINGS_PER_BUCKET)
    )
    hot = spark.sparkContext.broadcast(_find_hot_shingles(documents, width))

    @releases_memory
    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                shingles, counts = compute_shingle_sets(batch["text"][row_slice], width)
                yield _pack_postings(
                    shingles,
                    np.repeat(batch["id"][row_slice].to_numpy(), counts),
                    hot.value[0],
                    n_buckets,
                )

    def index_bucket(postings: pa.Table) -> pa.Table:
        shingles, ids = (
            unpack_binary_array(postings[name].combine_chunks())[0].view(np.int64)
            for name in ("shingles", "ids")
        )
        return _build_inverted_lists(shingles, ids, *hot.value)

    postings = documents.mapInArrow(
        emit_postings, "bucket int, shingles binary, ids binary"
    )
    return postings.groupBy("bucket").applyInArrow(
        index_bucket, "id long, list_id long, length long, weight int"
    )


def _find_hot_shingles(
    documents: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles, sorted by hash, and their estimated document frequencies."""

    @releases_memory
    def count_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                shingles, _ = compute_shingle_sets(batch["text"][row_slice], width)
                yield pa.record_batch(
                    [*np.unique(shingles, return_counts=True)], ["shingle", "n"]
                )

    partial_counts = (
        documents.sample(1 / _SAMPLE_EVERY, seed=0)
        .select("text")
        .mapInArrow(count_frequencies, "shingle long, n long")
    )
    counts = (
        partial_counts.groupBy("shingle")
        .agg(F.sum("n").alias("n"))
        .filter(col("n") >= _HOT_IN_SAMPLE)
    )
    top_shingles = (
        counts.orderBy(desc("n"), "shingle")
        .limit(_MAX_HOT)
        .toArrow()
        .sort_by("shingle")
    )
    return (
        top_shingles["shingle"].to_numpy(),
        top_shingles["n"].to_numpy() * _SAMPLE_EVERY,
    )


def _pack_postings(
    shingles: np.ndarray, ids: np.ndarray, hot: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    buckets = (
        np.where(find_sorted_positions(hot, shingles) < 0, shingles, _mix(ids))
        % n_buckets
    )
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    offsets = _find_run_offsets(buckets[order])
    packed = [
        pack_binary_array(values[order], 8 * offsets, pa.large_binary()).cast(
            pa.binary()
        )
        for values in (shingles, ids)
    ]
    return pa.record_batch(
        [buckets[order[offsets[:-1]]].astype(np.int32), *packed],
        ["bucket", "shingles", "ids"],
    )


def _find_run_offsets(ordered: np.ndarray) -> np.ndarray:
    is_boundary = np.ones(len(ordered) + 1, bool)
    is_boundary[1:-1] = ordered[1:] != ordered[:-1]
    return np.flatnonzero(is_boundary)


def _build_inverted_lists(
    shingles: np.ndarray, ids: np.ndarray, hot: np.ndarray, hot_lengths: np.ndarray
) -> pa.Table:
    order = np.argsort(shingles)
    shingles = shingles[order]
    offsets = _find_run_offsets(shingles)
    lengths = np.diff(offsets)
    hot_positions = find_sorted_positions(shingles[offsets[:-1]], hot)
    estimated_lengths = np.zeros_like(lengths)
    estimated_lengths[hot_positions[hot_positions >= 0]] = hot_lengths[
        hot_positions >= 0
    ]
    is_shared = (lengths > 1) | (estimated_lengths > 0)
    starts = offsets[:-1][is_shared]
    lengths = lengths[is_shared]
    estimated_lengths = estimated_lengths[is_shared]
    doc_ids = ids[order[concat_ranges(starts, lengths)]]
    list_starts = lengths_to_offsets(lengths)[:-1]
    list_ids = np.where(
        estimated_lengths > 0,
        shingles[starts],
        np.add.reduceat(_mix(doc_ids), list_starts),
    )
    list_ids, unique_indices, weights = np.unique(
        list_ids, return_index=True, return_counts=True
    )
    lengths = lengths[unique_indices]
    estimated_lengths = estimated_lengths[unique_indices]
    return pa.table(
        {
            "id": doc_ids[concat_ranges(list_starts[unique_indices], lengths)],
            "list_id": np.repeat(list_ids, lengths),
            "length": np.repeat(
                np.where(estimated_lengths > 0, estimated_lengths, lengths), lengths
            ),
            "weight": np.repeat(weights.astype(np.int32), lengths),
        }
    )
