"""Format conversations as training windows that fit a token budget.

A turn is rendered as ``<turn>role<text>text</turn>`` followed by a newline. Spans of whole turns are selected using
prefix sums of their token counts. Every window starts with the conversation's system turn and a short history. These
repeated turns are context only: each assistant text is included in the loss mask of exactly one window.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    floor,
    get,
    greatest,
    inline_outer,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    zip_with,
)

from postlens.functions.shapes import alias_columns
from postlens.llm.token_counts import count_tokens
from postlens.plans.lookup import Lookup
from postlens.plans.numbering import with_row_number
from postlens.plans.shipping import register_pickle_by_value
from postlens.plans.staging import materialize

register_pickle_by_value(__name__)

SYSTEM, ASSISTANT = "system", "assistant"
OPEN = "<turn>"
TEXT = "<text>"
CLOSE = "</turn>\n"
# Matches the part after "<" in a control string: a template marker or a special token such as <|endoftext|>.
_CONTROL_PATTERN = r"turn>|text>|/turn>|\|"
_TURN_SORT_COLUMNS = ("unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class WindowBudget:
    """Window size limits: ``max_tokens`` in total, with history capped at ``history_tokens`` and ``history_turns``.

    Long conversations are split into sections of about ``section_turns`` turns, which can be processed in parallel.
    Splits always fall on window boundaries, so this setting does not affect the resulting windows.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 256
    section_turns: int = 1024

    def spans(
        self, token_offsets: Sequence[int], first_new: int, n_system: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(history, start, stop)`` per window. ``token_offsets[i]`` is the token count before turn ``i``."""
        capacity = self.max_tokens - token_offsets[n_system]
        start = first_new
        n_turns = len(token_offsets) - 1
        while start < n_turns:
            body_start = max(start, n_system)
            min_stop = min(body_start + 1, n_turns)
            history_budget = min(
                self.history_tokens,
                capacity - (token_offsets[min_stop] - token_offsets[body_start]),
            )
            history_start = bisect_left(
                token_offsets,
                token_offsets[body_start] - history_budget,
                max(n_system, body_start - self.history_turns),
                body_start,
            )
            stop = max(
                min_stop,
                bisect_right(token_offsets, token_offsets[history_start] + capacity)
                - 1,
            )
            yield history_start, start, stop
            start = stop

    def exits(
        self, token_offsets: Sequence[int], first_new: int, n_system: int
    ) -> list[int]:
        """Map each possible start of a section's first window to the start of the next section's first window.

        Both are relative to ``first_new``. The input must include a full window of lookahead past the section.
        """
        end = min(first_new + self.section_turns, len(token_offsets) - 1)
        exit_offsets = {}
        for start in reversed(range(first_new, end)):
            *_, stop = next(self.spans(token_offsets, start, n_system))
            exit_offsets[start] = exit_offsets.get(stop, stop - first_new)
        entry_limit = max(
            bisect_right(token_offsets, token_offsets[first_new] + self.max_tokens),
            first_new + 2,
        )
        return [
            exit_offsets[start] for start in range(first_new, min(end, entry_limit))
        ]


def escape(text: Column | str) -> Column:
    """Double every backslash, then escape each control string by inserting a backslash after its ``<``."""
    return regexp_replace(
        replace(text, lit("\\"), lit("\\\\")), f"<(?={_CONTROL_PATTERN})", r"<\\"
    )


def unescape(text: Column | str) -> Column:
    """Undo :func:`escape`."""
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def parse_turns(window_text: Column | str) -> Column:
    """Parse a formatted window back into the original ``(role, text)`` of each turn."""
    pattern = lit(f"(?s){OPEN}(.*?){TEXT}(.*?){CLOSE}")
    roles, texts = (regexp_extract_all(window_text, pattern, group) for group in (1, 2))
    return zip_with(
        roles,
        texts,
        lambda role, text: struct(
            *alias_columns(role=unescape(role), text=unescape(text))
        ),
    )


def extract_loss_targets(window_text: Column | str, loss_spans: Column | str) -> Column:
    """Return the unescaped texts included in a window's loss mask."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substring(window_text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def build_chat_windows(
    conversations: DataFrame,
    tokenizer: str | Path,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Return one row per training window, given conversations as ``(conv_id, turn, role, text)`` rows.

    The output columns are ``conv_id``, ``first_turn`` (zero-based position of the first new turn), the turn counts
    ``n_repeated`` and ``n_new``, ``text``, ``loss_spans`` (code points, end exclusive), ``n_tokens`` and
    ``over_budget``.

    Turns are never split: an oversized turn gets its own window, which is flagged as over budget. The first turn is
    the system turn if it has that role. A null role or text is treated as empty. Null turn numbers sort last, ties
    are broken by role and rendered text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id``
    form one conversation. Other columns are ignored, regardless of their names.
    """
    return build_chat_sections(conversations, tokenizer, budget).select(
        "conv_id", inline_outer("windows")
    )


def build_chat_sections(
    conversations: DataFrame,
    tokenizer: str | Path,
    budget: WindowBudget = WindowBudget(),
) -> DataFrame:
    """Like :func:`build_chat_windows`, but return ``(conv_id, section, windows)``, with a null section if unsplit."""
    if not 0 <= budget.history_turns <= budget.section_turns:
        raise ValueError("the history cannot be longer than a section")
    turns = conversations.select(
        # Wrap the id in a struct to make the join key null-safe.
        struct("conv_id").alias("conversation"),
        col("turn").isNull().alias("unnumbered"),
        "turn",
        *(
            escape(coalesce(column, lit(""))).alias(column)
            for column in ("role", "text")
        ),
    )
    rendered = concat(lit(OPEN), "role", lit(TEXT), "text", lit(CLOSE))
    turns = turns.withColumn("text", rendered)
    turn_counts = turns.groupBy("conversation").agg(count("*").alias("n_turns"))
    long_conversations = Lookup.of(
        turn_counts.filter(col("n_turns") > budget.section_turns), ["conversation"]
    )
    short_conv_turns = (
        long_conversations.attach(turns).filter("n_turns IS NULL").drop("n_turns")
        if long_conversations.n_rows
        else turns
    )
    counted_turns = count_tokens(short_conv_turns, tokenizer).withColumns(
        dict.fromkeys(("place", "section"), lit(None).cast("long"))
    )
    if long_conversations.n_rows:
        long_conv_turns = count_tokens(
            long_conversations.attach(turns)
            .filter("n_turns IS NOT NULL")
            .drop("n_turns"),
            tokenizer,
        )
        counted_turns = counted_turns.unionByName(
            _split_into_sections(
                materialize(long_conv_turns), long_conversations.table, budget
            )
        )
    return _build_windows(_with_prefix_sums(counted_turns), budget)


def _split_into_sections(
    turns: DataFrame, turn_counts: DataFrame, budget: WindowBudget
) -> DataFrame:
    """Add each turn's position as ``place`` and split long conversations into sections aligned to window boundaries.

    A window's start depends on all preceding turns. Each chunk of ``section_turns`` therefore first computes its exit
    offset for every possible entry offset, using only token counts. Only these small lists are scanned sequentially.
    """
    numbered_turns = with_row_number(
        turns, ["conversation", *_TURN_SORT_COLUMNS], "row_no"
    )
    first_row_numbers = Lookup.of(
        numbered_turns.groupBy("conversation").agg(F.min("row_no").alias("first")),
        ["conversation"],
    )
    indexed_turns = first_row_numbers.attach(numbered_turns).select(
        *turns.columns, (col("row_no") - col("first")).alias("place")
    )

    @arrow_udf("array<long>")
    def compute_exit_offsets(
        token_offsets: pa.Array, first_new: pa.Array, n_system: pa.Array
    ) -> pa.Array:
        arguments = zip(
            token_offsets.to_pylist(),
            first_new.to_pylist(),
            n_system.to_pylist(),
            strict=True,
        )
        return pa.array(
            [budget.exits(*section) for section in arguments], pa.list_(pa.int64())
        )

    def resolve_section_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        end = 0
        for batch in batches:
            bounds = []
            for chunk_start, exit_offsets in zip(
                batch["section"].to_pylist(), batch["exits"].to_pylist(), strict=True
            ):
                start = end if chunk_start else 0
                end = (
                    chunk_start + exit_offsets[start - chunk_start]
                    if start - chunk_start < len(exit_offsets)
                    else start
                )
                bounds.append((start, end))
            starts, ends = np.array(bounds, np.int64).T
            yield pa.record_batch(
                {"conversation": batch["conversation"], "section": starts, "end": ends}
            )

    chunk_starts = explode(
        sequence(lit(0), col("n_turns") - 1, lit(budget.section_turns))
    ).alias("section")
    # Every turn has at least one token, so no window can extend past this position.
    lookahead_end = col("section") + budget.section_turns + budget.max_tokens + 1
    chunks = turn_counts.select("conversation", chunk_starts).withColumn(
        "end", lookahead_end
    )
    prefix_sums = _with_prefix_sums(
        _assign_turns_to_sections(
            indexed_turns.withColumn("text", lit("")), chunks, budget
        )
    )
    exit_cols = alias_columns(
        conversation=struct("conv_id"),
        exits=compute_exit_offsets("tokens", "n_carried", "n_system"),
    )
    chunk_exits = prefix_sums.select("section", *exit_cols).repartition("conversation")
    chunk_exits = chunk_exits.sortWithinPartitions("conversation", "section")
    sections = materialize(
        chunk_exits.mapInArrow(
            resolve_section_bounds, chunks.schema.toNullable()
        ).filter("`end` > section")
    )
    return _assign_turns_to_sections(indexed_turns, sections, budget)


def _assign_turns_to_sections(
    turns: DataFrame, sections: DataFrame, budget: WindowBudget
) -> DataFrame:
    """Join each section to its turns in ``[section, end)``, plus the system turn and the preceding history."""
    bucket_size = budget.section_turns
    history_start = greatest(col("section") - budget.history_turns, lit(0))
    buckets = explode(
        sequence(
            floor(history_start / bucket_size), floor((col("end") - 1) / bucket_size)
        )
    )
    candidates = turns.withColumn("stretch", floor(col("place") / bucket_size))
    candidates = candidates.join(
        sections.withColumn("stretch", buckets), ["conversation", "stretch"]
    )
    turns_in_range = candidates.filter(
        (col("place") >= history_start) & (col("place") < col("end"))
    ).drop("stretch")
    system_turns = Lookup.of(
        turns.filter((col("place") == 0) & (col("role") == SYSTEM)), ["conversation"]
    )
    return turns_in_range.unionByName(
        system_turns.attach(sections.filter(history_start > 0)).dropna(subset="place")
    ).drop("end")


def _with_prefix_sums(turns: DataFrame) -> DataFrame:
    """Aggregate to one row per section, with ordered arrays of its turns and their token and character prefix sums."""
    turns = turns.select("*", "conversation.conv_id")
    section_window = Window.partitionBy("conv_id", "section").orderBy(
        "place", *_TURN_SORT_COLUMNS
    )
    cumulative_window = section_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    turn_fields = alias_columns(
        place=coalesce("place", row_number().over(section_window) - 1),
        tokens=F.sum("n_tokens").over(cumulative_window),
        chars=F.sum(length("text")).over(cumulative_window),
    )
    running_totals = turns.select(
        "conv_id", "section", struct(*turn_fields, "role", "text").alias("turn")
    )
    sections = running_totals.groupBy("conv_id", "section").agg(
        sort_array(collect_list("turn")).alias("turns")
    )
    first_turn = get("turns", 0)
    return sections.withColumns(
        {
            **{f"{field}s": col("turns")[field] for field in ("place", "role", "text")},
            "tokens": array_prepend("turns.tokens", 0),
            "chars": array_prepend("turns.chars", 0),
            "n_system": (
                (first_turn["place"] == 0) & (first_turn["role"] == SYSTEM)
            ).cast("int"),
            "n_carried": size(
                F.filter("turns.place", lambda position: position < col("section"))
            ),
        }
    )


def _build_windows(sections: DataFrame, budget: WindowBudget) -> DataFrame:
    span_type = pa.list_(
        pa.struct(dict.fromkeys(("history", "start", "stop"), pa.int32()))
    )

    @arrow_udf("array<struct<history: int, start: int, stop: int>>")
    def compute_spans(
        token_offsets: pa.Array, first_new: pa.Array, n_system: pa.Array
    ) -> pa.Array:
        arguments = zip(
            token_offsets.to_pylist(),
            first_new.to_pylist(),
            n_system.to_pylist(),
            strict=True,
        )
        return pa.array(
            [list(budget.spans(*section)) for section in arguments], span_type
        )

    spans = sections.withColumn(
        "spans", compute_spans("tokens", "n_carried", "n_system")
    )
    windows = transform("spans", lambda span: _format_window(span, budget.max_tokens))
    return spans.select("conv_id", "section", windows.alias("windows"))


def _format_window(span: Column, max_tokens: int) -> Column:
    n_system = col("n_system")
    history_start = span["history"]
    start = span["start"]
    stop = span["stop"]

    def get_window_offset(turn_index: Column, prefix_sum_col: str) -> Column:
        """Return the token or character offset of a new turn within the window."""
        return (
            get(prefix_sum_col, n_system)
            + get(prefix_sum_col, turn_index)
            - get(prefix_sum_col, history_start)
        )

    def build_loss_span(turn_index: Column) -> Column:
        header_length = len(OPEN + ASSISTANT + TEXT)
        return struct(
            *alias_columns(
                start=get_window_offset(turn_index, "chars") + header_length,
                end=get_window_offset(turn_index + 1, "chars") - len(CLOSE),
            )
        )

    window_texts = concat(
        F.slice("texts", 1, n_system),
        F.slice("texts", history_start + 1, stop - history_start),
    )
    assistant_indices = F.filter(
        sequence(start, stop - 1),
        lambda turn_index: get("roles", turn_index) == ASSISTANT,
    )
    fields = alias_columns(
        first_turn=get("places", start),
        n_repeated=n_system + start - history_start,
        n_new=stop - start,
        text=array_join(window_texts, ""),
        loss_spans=transform(assistant_indices, build_loss_span),
        n_tokens=get_window_offset(stop, "tokens"),
        over_budget=get_window_offset(stop, "tokens") > max_tokens,
    )
    return struct(*fields)
