"""Group the lines of tab-separated files into records, in parallel within each file.

A quoted field may contain newlines, so whether a line starts a record depends on all preceding
lines. Spark's multi-line CSV reader therefore reads each file in a single task. This module reads files as
splittable text instead. Each line is reduced to a transition on one boolean state, "inside a
quoted field"; transitions are composed within chunks of lines, and then across each file's chunks.

An unclosed quote must not consume the following lines. A second flag, propagated backwards in the same way, tracks
whether the quote will close: a line opens a multi-line field only if a later line closes it before a record
boundary is forced.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    lag,
    last,
    lead,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
)

from postlens.functions.shapes import alias_columns
from postlens.plans.lookup import Lookup
from postlens.plans.staging import materialize, materialize_measured

CHUNK_LINES = 1 << 15
# Larger records only result from a stray quote, and are emitted line by line instead of as a single value.
MAX_RECORD_BYTES = 256 << 20

# Possessive quantifiers keep matching linear and avoid stack overflows for fields of any length.
QUOTED_BODY = '(?:[^"]++|"")*+'
FIELD = rf'(?:"{QUOTED_BODY}"|(?!"))[^\t]*+'
ENDS_IN_QUOTES = rf'\A(?:{FIELD}\t)*+"{QUOTED_BODY}\z'
# In recovery mode, a line that begins with a full post ID starts a new record, even inside quotes.
RECORD_START = r"\A[0-9]{10,}+\t"

_POSITION_COLUMNS = ("_path", "_block", "_run")
_CHUNK_KEYS = ("file_name", *_POSITION_COLUMNS, "_rest")
_RECORD_KEYS = ("file_name", "record_no")


def assemble_records(
    lines: DataFrame,
    chunk_lines: int = CHUNK_LINES,
    max_record_bytes: int = MAX_RECORD_BYTES,
    recover: bool = False,
) -> DataFrame:
    """Assemble lines into ``(file_name, record_no, piece_no, record, oversized)`` rows.

    ``lines`` must come directly from :func:`postlens.sources.post_files.scan_lines`. A file's first line
    is record 0, and empty lines between records are skipped. Each record is one row with ``piece_no`` 0.
    Multi-line records over ``max_record_bytes`` are flagged and emitted as one row per line, numbered from 0.

    If a quoted field is still open at the end of the file, the record consists of its first line only, and parsing
    resumes on the next line. With ``recover``, the same applies on reaching a ``RECORD_START``, and one trailing
    carriage return is stripped from every line.
    """
    lines = lines.withColumn("_filled", ~col("line").isin("", "\r"))
    if recover:
        lines = lines.withColumn("line", strip_carriage_return(col("line")))
    # The ID only orders lines within a block, which a retried task reads in the same order.
    indexed_df = lines.withColumn("_pos", monotonically_increasing_id())
    indexed_df = indexed_df.withColumn("_run", col("_pos") - col("_pos") % chunk_lines)
    # Lookahead costs an extra pass, and has no effect if all files already end outside quotes.
    result = (
        None
        if recover
        else _parse_lines(indexed_df.withColumn("_will_close", lit(True)))
    )
    if not result or result.ends_in_quotes:
        result = _parse_lines(_with_quote_lookahead(materialize(indexed_df), recover))
    pieces = result.pieces
    if result.n_bytes > max_record_bytes:
        pieces = _mark_oversized_records(pieces, max_record_bytes)
    else:
        pieces = pieces.withColumn("_runaway_from", lit(None).cast("long"))
    is_oversized = col("_runaway_from").isNotNull()
    piece_no = coalesce(col("_line_no") - col("_runaway_from"), lit(0))
    single_lines = pieces.filter(col("_whole") | is_oversized).select(
        *_RECORD_KEYS,
        *alias_columns(piece_no=piece_no, record=col("line"), oversized=is_oversized),
    )
    sorted_lines = sort_array(collect_list(struct("_line_no", "line")))
    aggs = alias_columns(
        piece_no=0, record=array_join(sorted_lines["line"], "\n"), oversized=False
    )
    return single_lines.unionByName(
        pieces.filter(~col("_whole") & ~is_oversized).groupBy(*_RECORD_KEYS).agg(*aggs)
    )


def strip_carriage_return(line: Column) -> Column:
    """Strip one trailing carriage return, as left by Windows (CRLF) line endings."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


class _ParseResult(NamedTuple):
    pieces: DataFrame
    n_bytes: int
    ends_in_quotes: bool


def _parse_lines(indexed_df: DataFrame) -> _ParseResult:
    scanned_df, metrics = materialize_measured(
        _scan_chunks(indexed_df), n_bytes=F.sum(_line_bytes())
    )
    pieces, ends_in_quotes = _number_records(scanned_df)
    return _ParseResult(pieces, metrics["n_bytes"] or 0, ends_in_quotes)


def _stays_in_quotes(line: Column) -> Column:
    """Return whether a line that starts inside a quoted field also ends inside one."""
    return ~line.contains('"') | concat(lit('"'), line).rlike(ENDS_IN_QUOTES)


def _with_quote_lookahead(indexed_df: DataFrame, recover: bool) -> DataFrame:
    """Add ``_will_close``: whether a field left open by this line closes before EOF or a forced record start.

    The next line that determines the outcome is looked up in the current run (``_run``), falling back to later runs.
    """
    line = col("line")
    run_keys = ("file_name", *_POSITION_COLUMNS)
    outcome = when(lit(recover) & line.rlike(RECORD_START), False).when(
        ~_stays_in_quotes(line), True
    )
    flagged_df = indexed_df.withColumn("_settles", outcome)

    def get_next_outcome(keys: Sequence[str], order_by: Sequence[str]) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*map(desc, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return last("_settles", ignorenulls=True).over(window)

    first_outcome = min_by(
        "_settles", when(col("_settles").isNotNull(), col("_pos"))
    ).alias("_settles")
    runs = (
        flagged_df.groupBy(*run_keys)
        .agg(first_outcome)
        .select(
            *run_keys,
            get_next_outcome(["file_name"], _POSITION_COLUMNS).alias("_beyond"),
        )
    )
    will_close = coalesce(get_next_outcome(run_keys, ["_pos"]), "_beyond", lit(False))
    return (
        Lookup.of(runs, run_keys)
        .attach(flagged_df)
        .select(*indexed_df.columns, will_close.alias("_will_close"))
    )


def _line_bytes() -> Column:
    return octet_length("line") + 1


def _accumulate_quote_state(running_window: WindowSpec, df: DataFrame) -> DataFrame:
    """Compose quote state transitions over ``running_window``.

    ``_out`` and ``_in`` indicate whether a row ends inside quotes when it starts outside or inside them, respectively.
    ``_out_after`` and ``_in_after`` are the cumulative equivalents through the current row. Each row preserves,
    toggles or sets the state, so only the last row that sets it and any subsequent toggles matter.
    """
    is_flipped = count_if(col("_out") & ~col("_in")).over(running_window) % 2 == 1
    reset_state = when(col("_out") == col("_in"), col("_out") != col("_flipped"))
    last_reset_state = last(reset_state, ignorenulls=True).over(running_window)
    return df.withColumn("_flipped", is_flipped).withColumns(
        {
            "_out_after": coalesce(last_reset_state, lit(False)) != col("_flipped"),
            "_in_after": coalesce(last_reset_state, lit(True)) != col("_flipped"),
        }
    )


def _scan_chunks(indexed_df: DataFrame) -> DataFrame:
    """Compute each line's quote state and running record count within its chunk, for both possible entry states."""
    line = col("line")
    # The first line of each run gets its own chunk, so the header can later be handled as a separate chunk.
    run_window = Window.partitionBy("file_name", *_POSITION_COLUMNS).orderBy("_pos")
    indexed_df = indexed_df.withColumns(
        {
            "_rest": row_number().over(run_window) > 1,
            "_out": col("_will_close")
            & line.contains('"')
            & line.rlike(ENDS_IN_QUOTES),
            "_in": _stays_in_quotes(line),
        }
    )
    chunk_window = Window.partitionBy(*_CHUNK_KEYS).orderBy("_pos")
    running_window = chunk_window.rowsBetween(Window.unboundedPreceding, 0)
    is_nonempty = col("_filled")
    scanned_df = _accumulate_quote_state(running_window, indexed_df).withColumns(
        {
            "_out_before": lag("_out_after", 1, False).over(chunk_window),
            "_in_before": lag("_in_after", 1, True).over(chunk_window),
            "_lines": row_number().over(chunk_window),
            "_last": lead("_pos").over(chunk_window).isNull(),
        }
    )
    counted_df = scanned_df.withColumns(
        {
            f"{state}_records": count_if(is_nonempty & ~col(f"{state}_before")).over(
                running_window
            )
            for state in ("_out", "_in")
        }
    )
    return counted_df.drop("_pos", "_out", "_in", "_flipped", "_will_close")


def _select_by_entry_state(suffix: str) -> Column:
    return when(col("_entered_in"), col(f"_in_{suffix}")).otherwise(
        col(f"_out_{suffix}")
    )


def _number_records(scanned_df: DataFrame) -> tuple[DataFrame, bool]:
    """Resolve chunk entry states; return the lines with record numbers and whether any file ends inside quotes."""
    file_window = Window.partitionBy("file_name").orderBy(*_POSITION_COLUMNS, "_rest")
    running_window = file_window.rowsBetween(Window.unboundedPreceding, 0)
    is_header = col("_header")
    chunks = (
        scanned_df.filter("_last")
        .withColumn("_header", row_number().over(file_window) == 1)
        .withColumns(
            {
                "_out": col("_out_after") & ~is_header,
                "_in": col("_in_after") & ~is_header,
            }
        )
    )
    chunks = _accumulate_quote_state(running_window, chunks).withColumn(
        "_entered_in", lag("_out_after", 1, False).over(file_window)
    )
    n_records = when(is_header, 0).otherwise(_select_by_entry_state("records"))
    record_offset = (F.sum(n_records).over(running_window) - n_records).alias(
        "_earlier"
    )
    line_offset = (F.sum("_lines").over(running_window) - col("_lines")).alias(
        "_earlier_lines"
    )
    ends_in_quotes = (
        col("_out_after") & lead("_run").over(file_window).isNull()
    ).alias("_left_open")
    entry_states = chunks.select(
        *_CHUNK_KEYS,
        "_header",
        "_entered_in",
        record_offset,
        line_offset,
        ends_in_quotes,
    )
    entry_states = Lookup.of(
        entry_states, _CHUNK_KEYS, any_left_open=F.max("_left_open")
    )
    pieces = (
        entry_states.attach(scanned_df)
        .filter(is_header | col("_filled") | _select_by_entry_state("before"))
        .select(
            "file_name",
            (col("_earlier") + n_records).alias("record_no"),
            (col("_earlier_lines") + col("_lines")).alias("_line_no"),
            (
                is_header
                | ~(_select_by_entry_state("before") | _select_by_entry_state("after"))
            ).alias("_whole"),
            "line",
        )
    )
    return pieces, bool(entry_states.measures["any_left_open"])


def _mark_oversized_records(pieces: DataFrame, max_record_bytes: int) -> DataFrame:
    """Add ``_runaway_from``: the record's first line number if the record is oversized, otherwise null."""
    aggs = alias_columns(_bytes=F.sum(_line_bytes()), _runaway_from=F.min("_line_no"))
    oversized_df = (
        pieces.filter("NOT _whole")
        .groupBy(*_RECORD_KEYS)
        .agg(*aggs)
        .filter(col("_bytes") > max_record_bytes)
    )
    return Lookup.of(oversized_df.drop("_bytes"), _RECORD_KEYS).attach(pieces)
