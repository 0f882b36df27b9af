"""Byte-level BPE encoding and decoding as relational queries, run by an embedded DuckDB in each partition.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers. This is the
layout that training data loaders memory-map, and it can be read with ``numpy.frombuffer(token_ids, "<u4")``.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, length, substring

from postlens.errors import InputError
from postlens.llm.batches import (
    BoundedCache,
    lengths_to_offsets,
    pack_binary_array,
    releases_memory,
    iter_slices,
    make_struct_array,
    unpack_binary_array,
)
from postlens.llm.tables import with_struct_fields
from postlens.llm.word_split import SPLIT_PATTERN, make_splitter
from postlens.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The recursive CTE scans all of a word's rows once per merge, so its cost is quadratic in the word's length.
MAX_RECURSIVE_BYTES = 128
_TOKEN_ID_DTYPE = np.dtype("<u4")
_ENCODE_BYTES, _DECODE_BYTES = 2 << 20, 1 << 20

# Each row holds a token, its position in a word and the id of the next token. Each iteration joins these pairs with
# the merge table and merges the pair with the lowest (rank, position) in each word. A word with no mergeable pair is
# emitted once more, marked as finished. As in tiktoken, a word that is already in the vocabulary starts as finished.
ENCODE_WORDS_SQL = f"""
WITH RECURSIVE tokens(word_no, position, id, next_id, finished) AS (
    (
        WITH whole AS (SELECT word_no, id FROM words JOIN vocabulary USING (bytes))
        SELECT word_no, position, id, next_id, false FROM word_bytes ANTI JOIN whole USING (word_no)
        UNION ALL
        SELECT word_no, 0, id, NULL, true FROM whole
    )
    UNION ALL
    (
        WITH first_pairs AS (
            SELECT word_no, min(merges.id * {MAX_RECURSIVE_BYTES} + position) AS rank_and_place
            FROM tokens JOIN merges ON merges.left_id = tokens.id AND merges.right_id = tokens.next_id
            WHERE NOT finished
            GROUP BY word_no
        ),
        contractions AS (
            SELECT
                word_no,
                rank_and_place // {MAX_RECURSIVE_BYTES} AS merged,
                rank_and_place % {MAX_RECURSIVE_BYTES} AS place
            FROM first_pairs
        )
        SELECT
            word_no,
            position - if(position > place, 1, 0),
            if(position = place + 1, merged, id),
            if(position = place - 1, merged, next_id),
            place IS NULL
        FROM tokens LEFT JOIN contractions USING (word_no)
        WHERE NOT finished AND position IS DISTINCT FROM place
    )
)
SELECT word_no, id
FROM (SELECT word_no, position, id FROM tokens WHERE finished UNION ALL SELECT * FROM long_word_tokens)
ORDER BY word_no, position
"""

# Positions are numbered across all texts in a batch, so a single aggregation decodes them all. Out-of-vocabulary
# ids decode to the replacement character U+FFFD.
DECODE_SQL = r"""
SELECT list(coalesce(bytes, '\xEF\xBF\xBD'::BLOB) ORDER BY position) AS pieces
FROM text_tokens LEFT JOIN vocabulary USING (id)
"""


def encode(
    documents: DataFrame,
    ranks_path: str | Path,
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    verify: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, matching tiktoken's output for ``ranks_path`` without special tokens.

    With ``verify``, the same pass also decodes the ids into the binary column ``decoded``. There is no shuffle, and
    all rows are preserved, including duplicates. A null or empty text has no ids. Words longer than
    ``MAX_RECURSIVE_BYTES`` use a heap-based fallback that applies the same merges in the same order. Input columns
    with the same name as an output column are overwritten.
    """
    spark = documents.sparkSession
    split_words = make_splitter(pattern)
    bpe_tables = _broadcast_bpe_tables(spark, ranks_path)
    word_cache = spark.sparkContext.broadcast({})

    @arrow_udf("token_ids binary, n_tokens long" + ", decoded binary" * verify)
    @releases_memory
    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(*bpe_tables.value)) as codec:
            encode_words = BoundedCache(codec.encode_words, store=word_cache.value)
            for texts in batches:
                for batch_slice in iter_slices(texts, _ENCODE_BYTES):
                    words, word_offsets = split_words(texts[batch_slice])
                    encoded = encode_words(words)
                    token_offsets = encoded.offsets.to_numpy()[word_offsets]
                    ids = pack_binary_array(
                        encoded.values.to_numpy().astype(_TOKEN_ID_DTYPE),
                        _TOKEN_ID_DTYPE.itemsize * token_offsets,
                        pa.large_binary(),
                    )
                    verify_fields = {"decoded": codec.decode(ids)} if verify else {}
                    yield make_struct_array(
                        token_ids=ids.cast(pa.binary()),
                        n_tokens=np.diff(token_offsets),
                        **verify_fields,
                    )

    return with_struct_fields(documents, encode_texts(text_col))


def decode(
    documents: DataFrame, ranks_path: str | Path, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Decode packed token ids into the binary column ``decoded``, which may contain incomplete UTF-8 characters.

    Null ids decode to empty bytes, unknown ids decode to U+FFFD, and trailing bytes after the last complete id are
    ignored. An existing ``decoded`` column is overwritten.
    """
    bpe_tables = _broadcast_bpe_tables(documents.sparkSession, ranks_path)

    @arrow_udf("binary")
    @releases_memory
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with closing(_Codec(*bpe_tables.value)) as codec:
            yield from map(codec.decode, batches)

    complete_ids = substring(
        token_ids_col,
        1,
        length(token_ids_col) - length(token_ids_col) % _TOKEN_ID_DTYPE.itemsize,
    )
    return documents.withColumn("decoded", decode_ids(complete_ids))


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise InputError(
            f"{path} is not a byte-level vocabulary: it lacks a token for some byte"
        )
    return ranks


def _broadcast_bpe_tables(spark: SparkSession, path: str | Path) -> Broadcast:
    """Broadcast the vocabulary and the merge table, which lists every token pair whose concatenation is a token."""
    ranks = read_ranks(path)
    merges = [
        {
            "left_id": ranks[token[:split_at]],
            "right_id": ranks[token[split_at:]],
            "id": rank,
        }
        for token, rank in ranks.items()
        for split_at in range(1, len(token))
        if token[:split_at] in ranks and token[split_at:] in ranks
    ]
    vocabulary = pa.table(
        {"bytes": list(ranks), "id": pa.array(ranks.values(), pa.int32())}
    )
    schema = pa.schema(dict.fromkeys(("left_id", "right_id", "id"), pa.int32()))
    return spark.sparkContext.broadcast(
        (vocabulary, pa.Table.from_pylist(merges, schema))
    )


def _get_segment_indices(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and its position within that segment, given the segment offsets."""
    segment_ids = np.repeat(
        np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets)
    )
    return segment_ids, (np.arange(offsets[-1]) - offsets[segment_ids]).astype(np.int32)


class _Codec:
    """A per-task BPE codec backed by an in-memory DuckDB database that holds the vocabulary and the merge table."""

    def __init__(self, vocabulary: pa.Table, merges: pa.Table) -> None:
        self._vocabulary = vocabulary
        single_byte_tokens = vocabulary.filter(
            pc.equal(pc.binary_length(vocabulary["bytes"]), 1)
        )
        self._byte_ids = single_byte_tokens.sort_by("bytes")["id"].to_numpy()
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(vocabulary).create("vocabulary")
        self._database.from_arrow(merges).create("merges")

    def close(self) -> None:
        self._database.close()

    def _query(self, statement: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(statement).to_arrow_table()

    def encode_words(self, words: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each word."""
        words = words.cast(pa.large_binary())
        data, offsets = unpack_binary_array(words)
        word_indices, positions = _get_segment_indices(offsets)
        ids = self._byte_ids[data]
        next_ids = pa.array(np.roll(ids, -1), mask=np.roll(positions, -1) == 0)
        word_bytes = pa.table(
            {
                "word_no": word_indices,
                "position": positions,
                "id": ids,
                "next_id": next_ids,
            }
        )
        is_short = np.diff(offsets) <= MAX_RECURSIVE_BYTES
        long_word_rows = [
            (word_index, position, token_id)
            for word_index in np.flatnonzero(~is_short).tolist()
            for position, token_id in enumerate(
                merge_by_heap(words[word_index].as_py(), self._ranks)
            )
        ]
        tokens = self._query(
            ENCODE_WORDS_SQL,
            words=pa.table(
                {"word_no": np.arange(len(words), dtype=np.int32), "bytes": words}
            ).filter(is_short),
            word_bytes=word_bytes.filter(is_short[word_indices]),
            long_word_tokens=pa.table(
                [*np.array(long_word_rows, np.int32).reshape(-1, 3).T],
                ["word_no", "position", "id"],
            ),
        )
        counts = np.bincount(tokens["word_no"].to_numpy(), minlength=len(words))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(counts), tokens["id"].combine_chunks()
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each value of packed token ids to bytes."""
        decoded = []
        for batch_slice in iter_slices(packed_ids, _DECODE_BYTES):
            data, offsets = unpack_binary_array(packed_ids[batch_slice])
            ids = data.view(_TOKEN_ID_DTYPE).astype(np.int32)
            tokens = pa.table(
                {"position": np.arange(len(ids), dtype=np.int32), "id": ids}
            )
            token_bytes, token_offsets = unpack_binary_array(
                self._query(DECODE_SQL, text_tokens=tokens)["pieces"]
                .combine_chunks()
                .flatten()
            )
            decoded.append(
                pack_binary_array(
                    token_bytes,
                    token_offsets[offsets // _TOKEN_ID_DTYPE.itemsize],
                    pa.large_binary(),
                ).cast(pa.binary())
            )
        return pa.chunked_array(decoded, pa.binary()).combine_chunks()

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return dict(zip(*self._vocabulary.to_pydict().values(), strict=True))


def merge_by_heap(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Encode a word in ``O(n log n)`` time by repeatedly merging the leftmost lowest-rank pair until none remains."""
    if word in ranks:
        return [ranks[word]]
    ends = dict(enumerate(range(1, len(word) + 1)))
    prev_starts = list(range(-1, len(word)))
    heap = []

    def push_pair(start: int) -> None:
        if (end := ends.get(ends.get(start))) and (
            rank := ranks.get(word[start:end])
        ) is not None:
            heapq.heappush(heap, (rank, start, end))

    for start in range(len(word)):
        push_pair(start)
    while heap:
        _, start, end = heapq.heappop(heap)
        if ends.get(ends.get(start)) == end:
            del ends[ends[start]]
            ends[start], prev_starts[end] = end, start
            push_pair(prev_starts[start])
            push_pair(start)
    return [ranks[word[start:end]] for start, end in ends.items()]
