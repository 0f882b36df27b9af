"""Detect and remove benchmark passages from training documents using a suffix automaton of the benchmark items.

The automaton is built on an executor and written to shared storage. Documents are scanned in the partitions where
they are read, so the corpus is not shuffled. A benchmark too large for one automaton is split into shards, which are
built in parallel. The corpus is still read once: each batch of texts is tokenized and then matched against all shards.
Each task caches a few shards and loads the rest one at a time, so its memory does not grow with the benchmark.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)

from postlens.llm.batches import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    lengths_to_offsets,
    make_list_array,
    concat_ranges,
    releases_memory,
    iter_slices,
    make_struct_array,
    unpack_binary_array,
)
from postlens.llm.suffix_automaton import WindowMatches, SuffixAutomaton
from postlens.llm.tables import working_name
from postlens.plans.shipping import register_pickle_by_value
from postlens.plans.staging import scratch_folder

register_pickle_by_value(__name__)

_SCAN_SCHEMA = (
    "spans array<struct<first_word: long, n_words: long>>, item_ids array<string>, longest_match long, "
    "n_words long, n_hit long, cut_text string"
)
_MAX_CACHED_SHARDS = 2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text_column: str = "text",
    window: int = 13,
    max_percent: int = 5,
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark``, a table of ``(item_id, text)``.

    Texts are split into words on ASCII punctuation, whitespace and control characters, with A-Z lowercased. A word
    is a hit if it is part of a match of at least ``window`` words, or of a match that covers an entire shorter item.
    The added columns are ``n_words``, ``n_hit``, the ``spans`` of hit words, the ``longest_match`` among them, the
    ``item_ids`` as sorted strings, ``clean_text`` with each span replaced by a newline, and ``contaminated``, which
    is true if hits make up at least ``max_percent`` of the words. ``shard_bytes`` is the target amount of item text
    per automaton and does not affect the result.

    No rows are dropped. A null or empty text has no words in either input. Duplicate items count once, and an item
    with a null id produces hits but is omitted from ``item_ids``. Very long texts are not truncated. An input column
    with the same name as an added column is overwritten.
    """
    scan_column = working_name("scan")
    scanned = documents.withColumn(
        scan_column,
        _scan(_distribute_automata(benchmark, window, shard_bytes), text_column),
    )
    result = col(scan_column)
    return scanned.withColumns(
        {
            "n_words": result["n_words"],
            "n_hit": result["n_hit"],
            "spans": result["spans"],
            "longest_match": result["longest_match"],
            "item_ids": sort_array(array_distinct(array_compact(result["item_ids"]))),
            "clean_text": coalesce(result["cut_text"], text_column),
            "contaminated": (result["n_hit"] > 0)
            & (100 * result["n_hit"] >= max_percent * result["n_words"]),
        }
    ).drop(scan_column)


def _distribute_automata(
    benchmark: DataFrame, window: int, shard_bytes: int
) -> list[str]:
    """Build one automaton per shard on the executors, write each to its own file and return the ``SparkFiles`` names."""

    def build_automaton(shard: pa.Table) -> pa.Table:
        automaton = SuffixAutomaton.of(
            TokenizedTexts.of(shard["text"].combine_chunks(), NON_ALPHANUMERIC), window
        )
        return pa.table(
            {
                "payload": [
                    pickle.dumps((vars(automaton), shard["item_id"].combine_chunks()))
                ]
            }
        )

    spark = benchmark.sparkSession
    # A placeholder item ensures that even an empty benchmark has an automaton, so document words are still counted.
    placeholder = spark.sql("SELECT string(NULL), string(NULL)")
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .union(placeholder)
        .distinct()
    )
    n_shards = max(
        1, -(-(items.agg(F.sum(octet_length("text"))).first()[0] or 0) // shard_bytes)
    )
    shards = items.withColumn(
        "shard", pmod(xxhash64("item_id", "text"), n_shards)
    ).groupBy("shard")
    automata = shards.applyInArrow(build_automaton, "payload binary")
    output_dir = scratch_folder(spark, "automata")
    automata.write.option("maxRecordsPerFile", 1).parquet(
        output_dir, compression="none"
    )
    stored_automata = spark.read.schema(automata.schema).parquet(output_dir)
    files = stored_automata.select(
        "_metadata.file_path", "_metadata.file_name"
    ).collect()
    # Let Spark distribute the files to executors, since Python may not be able to access the shared file system.
    for file in files:
        spark.sparkContext.addFile(file.file_path)
    return sorted(file.file_name for file in files)


def _load_shard(shard: str) -> tuple[SuffixAutomaton, pa.Array]:
    with pq.ParquetFile(SparkFiles.get(shard), memory_map=True) as file:
        fields, item_ids = pickle.loads(
            file.read(use_threads=False)["payload"][0].as_buffer()
        )
    return SuffixAutomaton(**fields), item_ids


def _scan(shard_files: list[str], text_column: str) -> Column:
    @arrow_udf(_SCAN_SCHEMA)
    @releases_memory
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cached_shards = [*map(_load_shard, shard_files[:_MAX_CACHED_SHARDS])]
        for texts in batches:
            for batch_slice in iter_slices(texts):
                yield _scan_texts(
                    chain(
                        cached_shards,
                        map(_load_shard, shard_files[_MAX_CACHED_SHARDS:]),
                    ),
                    texts[batch_slice],
                )

    # Mark the UDF nondeterministic, or a filter on its result would be pushed down and scan every text twice.
    return scan.asNondeterministic()(text_column)


def _scan_texts(
    shards: Iterable[tuple[SuffixAutomaton, pa.Array]], texts: pa.Array
) -> pa.StructArray:
    words = TokenizedTexts.of(texts, NON_ALPHANUMERIC)
    longest_match = np.zeros(len(texts), np.int64)
    spans = []
    matched_items = []
    for automaton, item_ids in shards:
        matches = automaton.find(words)
        text_indices = np.searchsorted(words.bounds, matches.ends, "right") - 1
        np.maximum.at(longest_match, text_indices, matches.match_lengths)
        stops = matches.ends + 1
        spans.append(
            _merge_spans(
                stops - automaton.window_lengths[matches.windows], stops, words.bounds
            )
        )
        matched_items.append(_items_by_text(automaton, item_ids, matches, text_indices))
    starts, stops = _merge_spans(*np.hstack(spans), words.bounds)
    text_indices, item_ids = pa.concat_tables(matched_items).sort_by("text").columns
    span_offsets = np.searchsorted(starts, words.bounds)
    first_words = starts - np.repeat(words.bounds[:-1], np.diff(span_offsets))
    return make_struct_array(
        spans=make_list_array(
            span_offsets,
            make_struct_array(first_word=first_words, n_words=stops - starts),
        ),
        item_ids=make_list_array(
            np.searchsorted(text_indices.to_numpy(), np.arange(len(texts) + 1)),
            item_ids.combine_chunks(),
        ),
        longest_match=longest_match,
        n_words=words.counts,
        n_hit=np.diff(lengths_to_offsets(stops - starts)[span_offsets]),
        cut_text=_remove_spans(
            texts, words.starts[starts], words.ends[stops - 1], span_offsets
        ),
    )


def _merge_spans(
    starts: np.ndarray, stops: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent word spans within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_stops = np.maximum.accumulate(stops[order])
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] + np.isin(starts[1:], text_offsets) > max_stops[:-1]
    return starts[is_boundary[:-1]], max_stops[is_boundary[1:]]


def _items_by_text(
    automaton: SuffixAutomaton,
    item_ids: pa.Array,
    matches: WindowMatches,
    text_indices: np.ndarray,
) -> pa.Table:
    text_indices, windows = _distinct_pairs(text_indices, matches.windows)
    starts = automaton.item_bounds[windows]
    counts = automaton.item_bounds[windows + 1] - starts
    text_indices, item_indices = _distinct_pairs(
        np.repeat(text_indices, counts),
        automaton.item_numbers[concat_ranges(starts, counts)],
    )
    return pa.table({"text": text_indices, "item_id": item_ids.take(item_indices)})


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((first << 32) + second), 1 << 32)


def _remove_spans(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray, span_offsets: np.ndarray
) -> pa.Array:
    """Replace each byte span with a newline, returning null for texts that have no spans."""
    data, byte_offsets = unpack_binary_array(texts)
    cleaned_texts = [None] * len(texts)
    for text_index in np.flatnonzero(np.diff(span_offsets)).tolist():
        span_slice = slice(span_offsets[text_index], span_offsets[text_index + 1])
        retained_ranges = zip(
            [byte_offsets[text_index], *ends[span_slice]],
            [*starts[span_slice], byte_offsets[text_index + 1]],
            strict=True,
        )
        cleaned_texts[text_index] = b"\n".join(
            data[start:stop].data for start, stop in retained_ranges
        )
    return pa.array(cleaned_texts, pa.binary()).view(pa.string())
