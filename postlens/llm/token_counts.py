"""Exact token counts for documents of any length, computed by aligning overlapping chunks.

A long text is split into overlapping chunks, which are encoded in parallel with offsets. Tokens near a split point
may be wrong, so adjacent chunks are spliced only at a *stable boundary*: the start of a word that both chunks encode
identically, at the same offsets, and far enough from both split points to be unaffected by them. The tokenizer keeps
no state across such a boundary. The left chunk is therefore correct up to the boundary and the right chunk from the
boundary on, and by induction the spliced count equals the count for the whole text.

Each junction between chunks (a *seam*) contributes a token delta, stored as ``gain``: the token count from the start
of the left chunk onward minus the count from the start of the right chunk onward. The delta does not depend on which
boundary is used, so a seam with no stable boundary can be retried on its own, as a *bridge* with a wider overlap,
without re-encoding the rest of the text. Consecutive failed seams share one bridge.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    array_position,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    get,
    lead,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from postlens.functions.shapes import explode_rows, alias_columns, union_all
from postlens.llm.batches import releases_memory, iter_slices
from postlens.llm.tables import text_digest, working_name
from postlens.llm.tokenizing import (
    JsonTokenizer,
    SentencePieceTokenizer,
    TokenizerLoader,
    broadcast_tokenizer,
)
from postlens.plans.lookup import Lookup
from postlens.plans.shipping import register_pickle_by_value
from postlens.plans.staging import materialize_measured

register_pickle_by_value(__name__)

_OVERLAP_GROWTH_FACTOR = 8
# Encoding with offsets takes a few seconds for this many characters.
_CHARS_PER_TASK = 4 << 20
_BOUNDARIES_SCHEMA = "array<struct<word: struct<start: int, end: int, ids: array<int>>, tokens_before: long>>"
_ENCODED_CHUNK_SCHEMA = (
    f"n_tokens long, head {_BOUNDARIES_SCHEMA}, tail {_BOUNDARIES_SCHEMA}"
)


def count_tokens(
    documents: DataFrame,
    tokenizer: str | Path,
    text: str = "text",
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
) -> DataFrame:
    """Add ``n_tokens``, the tokenizer's count for the whole text, excluding BOS, EOS and padding tokens.

    ``tokenizer`` is a ``.json`` file for ``tokenizers`` or a ``.model`` file for ``sentencepiece``. A text of up to
    ``chunk_chars`` characters is a single chunk and is counted in place. Duplicates of a longer text are encoded
    only once. An existing ``n_tokens`` column is replaced.

    All rows are preserved, including duplicates. A null or empty text has zero tokens. A text with no stable
    boundary, such as one very long word, ends up as a single bridge.
    """
    if not 0 < overlap_chars <= chunk_chars:
        raise ValueError("the overlap must be positive and no longer than a chunk")
    load = broadcast_tokenizer(documents.sparkSession, tokenizer)
    digest_col = working_name("digest")
    chunked_count_col = working_name("spliced")
    is_long = length(text) > chunk_chars
    long_texts = documents.where(is_long).select(
        *alias_columns(digest=text_digest(text), text=col(text))
    )
    chunked_counts = _count_chunked_tokens(long_texts, load, chunk_chars, overlap_chars)
    with_digest = documents.withColumn(digest_col, when(is_long, text_digest(text)))
    with_counts = Lookup.of(
        chunked_counts.toDF(digest_col, chunked_count_col), [digest_col]
    ).attach(with_digest)
    unchunked_count = _count_unchunked_tokens(
        when(col(digest_col).isNull(), col(text)), load
    )
    return with_counts.withColumn(
        "n_tokens", coalesce(chunked_count_col, unchunked_count)
    ).drop(digest_col, chunked_count_col)


def _count_unchunked_tokens(text: Column, load: TokenizerLoader) -> Column:
    @arrow_udf("long")
    @releases_memory
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = None
        for texts in batches:
            tokenizer = tokenizer or load()
            for row_slice in iter_slices(texts):
                yield pa.array(tokenizer.count(texts[row_slice]))

    return count(text)


def _count_chunked_tokens(
    texts: DataFrame, load: TokenizerLoader, stride: int, overlap: int
) -> DataFrame:
    """Return ``(digest, n_tokens)`` per distinct text, retrying failed seams with wider overlaps until all align."""
    has_failed = col("gain").isNull()
    chunks, metrics = materialize_measured(
        _split_into_chunks(texts, stride, overlap), n_chunks=F.count("*")
    )
    encoded = _encode_chunks(
        _repartition_by_chars(
            chunks, metrics["n_chunks"], stride, "digest", "chunk_no"
        ),
        load,
        stride,
        overlap,
    )
    seams, metrics = materialize_measured(
        _align_chunk_overlaps(encoded), n_failed=count_if(has_failed)
    )
    token_deltas = [seams.select("digest", "gain")]
    bridges = _group_failed_seams(seams.where(has_failed))
    while metrics["n_failed"]:
        overlap *= _OVERLAP_GROWTH_FACTOR
        retried, metrics = materialize_measured(
            _splice_bridges(
                bridges, chunks, metrics["n_failed"], load, stride, overlap
            ),
            n_failed=F.sum(when(has_failed, col("last") - col("first"))),
        )
        token_deltas.append(retried.select("digest", "gain"))
        bridges = retried.where(has_failed).drop("gain")
    return (
        union_all(token_deltas).groupBy("digest").agg(F.sum("gain").alias("n_tokens"))
    )


def _repartition_by_chars(
    df: DataFrame, n_segments: int, segment_chars: int, *keys: str
) -> DataFrame:
    """Repartition by characters to encode. Spark would size partitions by shuffle bytes, which understate the work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        n_segments, max(parallelism, n_segments * segment_chars // _CHARS_PER_TASK)
    )
    return df.repartition(max(n_partitions, 1), *keys)


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    """Split texts into chunks. Chunk ``i`` starts at ``i * stride`` and overlaps the next by ``overlap`` characters.

    A remainder that fits entirely within the overlap does not get its own chunk.
    """
    # A single regex scan takes linear time, whereas each substring call would count characters from the start.
    pattern = rf"(?s).{{1,{stride}}}+(?:.{{1,{overlap}}}+\z)?"
    parts = texts.select(
        "digest", regexp_extract_all("text", lit(pattern), 0).alias("parts")
    )
    chunks = transform(
        "parts",
        lambda part, i: concat_ws("", part, F.left(get("parts", i + 1), lit(overlap))),
    )
    return (
        parts.select("digest", size("parts").alias("n_chunks"), chunks.alias("chunks"))
        .select(
            "digest", "n_chunks", posexplode_outer("chunks").alias("chunk_no", "chunk")
        )
        .distinct()
    )


def _encode_chunk(
    tokenizer: JsonTokenizer | SentencePieceTokenizer,
    chunk: str,
    cut: int,
    overlap: int,
) -> tuple[int, list, list]:
    """Return a chunk's token count and the words unaffected by splitting in its overlaps at 0 and at ``cut``."""
    n_tokens, words = tokenizer.encode_edges(chunk, overlap, cut)
    head, tail = (
        [
            (
                (word.start - overlap_start, word.end - overlap_start, word.ids),
                word.tokens_before,
            )
            for word in words[1:-1]
            if overlap_start + tokenizer.reach <= word.start
            and word.end <= overlap_start + overlap - tokenizer.reach
        ]
        for overlap_start in (0, cut)
    )
    return n_tokens, head, tail


def _encode_chunks(
    chunks: DataFrame, load: TokenizerLoader, stride: int, overlap: int
) -> DataFrame:
    """Apply :func:`_encode_chunk` to each chunk."""
    schema = StructType.fromDDL(_ENCODED_CHUNK_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    @releases_memory
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = None
        for texts in batches:
            tokenizer = tokenizer or load()
            for row_slice in iter_slices(texts):
                encoded = [
                    _encode_chunk(tokenizer, chunk, stride, overlap)
                    for chunk in texts[row_slice].to_pylist()
                ]
                yield pa.array(encoded, arrow_type)

    return chunks.withColumn("encoded", encode("chunk")).select(
        "digest", "chunk_no", "n_chunks", "encoded.*"
    )


def _align_chunk_overlaps(chunks: DataFrame) -> DataFrame:
    """Return ``(digest, seam, gain)``, where seam ``i`` ends chunk ``i - 1``.

    Each seam adds the left chunk's tokens before the boundary and subtracts the right chunk's, so the sum over all
    seams and the last chunk counts every token exactly once. ``gain`` is null if there is no stable boundary.
    """
    last_chunk_tokens = when(col("chunk_no") == col("n_chunks") - 1, col("n_tokens"))
    left = {
        "seam": col("chunk_no") + 1,
        "side": 0,
        "words": col("tail"),
        "rest": last_chunk_tokens,
    }
    right = {
        "seam": col("chunk_no"),
        "side": 1,
        "words": col("head"),
        "rest": last_chunk_tokens,
    }
    right_words = lead("words").over(
        Window.partitionBy("digest", "seam").orderBy("side")
    )
    seams = (
        chunks.select("digest", explode_rows([left, right]))
        .withColumn("across", right_words)
        .where("side = 0")
    )
    left_boundary = get(
        F.filter(
            "words", lambda candidate: array_contains("across.word", candidate["word"])
        ),
        0,
    )
    right_boundary = get(
        "across", (array_position("across.word", left_boundary["word"]) - 1).cast("int")
    )
    token_delta = coalesce(
        "rest", left_boundary["tokens_before"] - right_boundary["tokens_before"]
    )
    return seams.select("digest", "seam", token_delta.alias("gain"))


def _group_failed_seams(failed_seams: DataFrame) -> DataFrame:
    """Return ``(digest, first, last)``, the chunk numbers before and after each run of consecutive failed seams."""
    run_id = col("seam") - row_number().over(
        Window.partitionBy("digest").orderBy("seam")
    )
    run_bounds = alias_columns(first=F.min("seam") - 1, last=F.max("seam"))
    return (
        failed_seams.withColumn("run", run_id)
        .groupBy("digest", "run")
        .agg(*run_bounds)
        .drop("run")
    )


def _splice_bridges(
    bridges: DataFrame,
    chunks: DataFrame,
    n_seams: int,
    load: TokenizerLoader,
    stride: int,
    overlap: int,
) -> DataFrame:
    """Add each bridge's ``gain`` for the given overlap, reassembling its text from the materialized chunks."""

    @arrow_udf("long")
    @releases_memory
    def compute_token_deltas(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [
                    _compute_bridge_token_delta(load(), overlap, **bridge.as_py())
                    for bridge in batch
                ],
                pa.int64(),
            )

    chunk_numbers = sequence("first", col("last") + ceil(overlap / stride) - 1)
    bridge_chunks = bridges.withColumn("chunk_no", explode(chunk_numbers)).join(
        chunks, ["digest", "chunk_no"]
    )
    is_last = col("chunk_no") == col("n_chunks") - 1
    trimmed_chunk = (
        when(is_last, col("chunk")).otherwise(F.left("chunk", lit(stride))).alias("own")
    )
    text = array_join(
        sort_array(collect_list(struct("chunk_no", trimmed_chunk)))["own"], ""
    )
    grouped = _repartition_by_chars(
        bridge_chunks, n_seams, stride + 2 * overlap, "digest", "first"
    ).groupBy(*bridges.columns)
    cut = ((col("last") - col("first")) * stride).alias("cut")
    bridge_texts = grouped.agg(*alias_columns(text=text, reaches_end=bool_or(is_last)))
    return bridge_texts.select(
        *bridges.columns,
        compute_token_deltas(struct("text", cut, "reaches_end")).alias("gain"),
    )


def _compute_bridge_token_delta(
    tokenizer: JsonTokenizer | SentencePieceTokenizer,
    overlap: int,
    text: str,
    cut: int,
    reaches_end: bool,
) -> int | None:
    """Return the token count from the start of ``text`` minus the count from ``cut``, or None if alignment fails."""
    if reaches_end:
        from_start, from_cut = tokenizer.count(
            pa.array([text, text[cut:]], pa.large_string())
        )
        return int(from_start - from_cut)
    _, _, tail = _encode_chunk(tokenizer, text[: cut + overlap], cut, overlap)
    head = dict(
        _encode_chunk(tokenizer, text[cut : cut + overlap], overlap, overlap)[1]
    )
    return next(
        (tokens_before - head[word] for word, tokens_before in tail if word in head),
        None,
    )
