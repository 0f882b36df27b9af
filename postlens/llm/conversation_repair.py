"""Detect faults in conversations and repair their structure with minimum-cost edits.

Turns are validated and edited in the JVM; Python receives one digit per turn and looks up edits in ``edit_tables``.
A conversation too large for one row is split into *sections* that are processed in parallel. Section effects are
composed by tree reduction and boundary conditions are propagated back down, so the edits do not depend on the split.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    try_subtract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from postlens.errors import InputError
from postlens.functions.shapes import alias_columns
from postlens.llm import edit_tables
from postlens.llm.edit_tables import (
    DELETE,
    INSERT,
    REROLE,
    STATES,
    EditCosts,
    EditTables,
    SegmentEffect,
    get_closing_edits,
    compose_effects,
)
from postlens.llm.tables import text_digest
from postlens.plans.lookup import Lookup
from postlens.plans.numbering import with_running_sums
from postlens.plans.shipping import register_pickle_by_value
from postlens.plans.staging import materialize

register_pickle_by_value(__name__)

BLANK, DUPLICATE, TRUNCATED = FAULTS = "blank", "duplicate", "truncated"
DEFAULT_COSTS = EditCosts()
SECTION_BYTES = 4 << 20
# Per-turn overhead counted towards the section size, in addition to the role and text.
_TURN_OVERHEAD_BYTES = 256
# Maximum number of section effects combined per group in the tree reduction.
FAN_IN = 4096
_SENTENCE_END_PATTERN = r"[.!?][\x20\x09-\x0D]*+\z"


def repair_conversations(
    conversations: DataFrame, costs: EditCosts = DEFAULT_COSTS
) -> DataFrame:
    """Return repaired turns as ``(conv_id, section, place, role, text)``. ``section`` and ``place`` give their order.

    See :func:`plan_repairs`, which also reports the detected faults and the applied edits.
    """
    retained_steps = F.filter("steps", lambda step: step["edit"] != DELETE)
    turns = plan_repairs(conversations, costs).select(
        "conv_id", "section", posexplode(retained_steps).alias("place", "step")
    )
    return turns.select("conv_id", "section", "place", "step.role", "step.text")


def plan_repairs(
    conversations: DataFrame,
    costs: EditCosts = DEFAULT_COSTS,
    section_bytes: int = SECTION_BYTES,
) -> DataFrame:
    """Return the repair plan ``(conv_id, section, steps)`` for a table of ``(conv_id, turn, role, text)``.

    Each conversation produces one row with a null ``section``, unless it exceeds ``section_bytes``. Applying the steps
    leaves it either empty or with role initials matching ``s?(ua)+``, at minimum total cost. Ties are broken by
    choosing the lexicographically smallest edit sequence.

    - ``edit`` is K (keep), R (reassign role), D (delete) or I (insert an empty turn), and ``cost`` is the edit's cost.
    - ``turn``, ``role`` and ``text`` are the row's values after the edit.
    - ``fault`` is the first match among ``blank`` (only ASCII whitespace), ``duplicate`` (same role and text as an
      earlier row) and ``truncated`` (not ending in ``.!?``). Blank and duplicate rows are always deleted.
    - ``gap`` counts the turn numbers missing before the row, and ``illegal`` flags an invalid transition from the
      previous row's original role to this row's.

    Rows are ordered by turn with nulls first, then by role and text, so a repeated row counts as a duplicate. A null
    role or text is treated as empty, and rows with a null id form one conversation. Very long texts are compared and
    kept in full. Other columns are ignored, regardless of their names, and empty input produces empty output.
    """
    if min(costs) < 1:
        raise InputError("every cost has to be a positive integer")
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    # Wrap the id in a struct to make the join key null-safe.
    turns = conversations.select(
        *alias_columns(
            key=struct("conv_id"), turn=col("turn").cast("long"), role=role, text=text
        )
    )
    sizes = turns.groupBy("key").agg(F.sum(_estimate_turn_bytes()).alias("size"))
    large_conversations = Lookup.of(
        sizes.where(col("size") > section_bytes), ["key"], size=F.sum("size")
    )
    tables = EditTables(costs)
    if large_conversations.n_rows:
        turns = large_conversations.attach(turns)
        n_sections = large_conversations.measures["size"] // section_bytes + 1
        split_sections = _split_into_sections(
            turns.where("size IS NOT NULL"), tables, section_bytes, n_sections
        )
        sections = _group_as_single_section(turns.where("size IS NULL")).unionByName(
            split_sections
        )
    else:
        sections = _group_as_single_section(turns)

    @arrow_udf("array<struct<edit: string, role: string, row: int>>")
    def compute_edits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        edits_type = pa.list_(
            pa.struct({"edit": pa.string(), "role": pa.string(), "row": pa.int32()})
        )
        for batch in batches:
            yield pa.array(
                [
                    _compute_section_edits(tables, **section)
                    for section in batch.to_pylist()
                ],
                edits_type,
            )

    section_edits = sections.withColumn(
        "edits",
        compute_edits(
            struct(
                _encode_turn_symbols().alias("symbols"), "state", "vector", "is_last"
            )
        ),
    )
    return section_edits.select(
        "key.conv_id",
        "section",
        transform("edits", lambda edit: _build_repair_step(edit, costs)).alias("steps"),
    )


def _estimate_turn_bytes() -> Column:
    return (
        octet_length("text").cast("long") + octet_length("role") + _TURN_OVERHEAD_BYTES
    )


def _collect_turns_with_faults(is_duplicate: Column) -> Column:
    """Return an aggregate expression that collects a section's turns in order, each labelled with its fault."""
    text = col("text")
    fault = when(~text.rlike(r"[^\x20\x09-\x0D]"), BLANK).when(is_duplicate, DUPLICATE)
    fault = fault.when(~text.rlike(_SENTENCE_END_PATTERN), TRUNCATED).alias("fault")
    turn = struct("turn", "role", "text", is_duplicate.alias("repeat"), fault)
    return sort_array(collect_list(turn)).alias("turns")


def _default_boundary_conditions() -> dict[str, Column]:
    """Return the boundary conditions for a whole conversation."""
    prev_turn_cols = {
        "turn_before": lit(None).cast("long"),
        "initial_before": lit(None).cast("string"),
    }
    return {
        "state": lit(edit_tables.START),
        "vector": lit(edit_tables.FINAL),
        "is_last": lit(True),
        **prev_turn_cols,
    }


def _group_as_single_section(turns: DataFrame) -> DataFrame:
    occurrence = row_number().over(
        Window.partitionBy("key", "role", "text").orderBy("turn")
    )
    grouped = turns.repartition("key").withColumn("copy_no", occurrence).groupBy("key")
    section = lit(None).cast("long")
    return grouped.agg(_collect_turns_with_faults(col("copy_no") > 1)).withColumns(
        {"section": section, **_default_boundary_conditions()}
    )


def _split_into_sections(
    turns: DataFrame, tables: EditTables, section_bytes: int, n_sections: int
) -> DataFrame:
    """Split turns into sections with boundary conditions. Sections are numbered globally across conversations."""
    # A unique id lets even a large number of identical rows be distributed across tasks.
    turns_with_id = materialize(turns.withColumn("id", monotonically_increasing_id()))
    turns_with_offsets = with_running_sums(
        turns_with_id, ["key", "turn", "role", "text", "id"], end=_estimate_turn_bytes()
    )
    turns_with_offsets = turns_with_offsets.withColumns(
        {"digest": text_digest("text"), "section": expr(f"`end` div {section_bytes:d}")}
    )
    dedup_keys = ["key", "role", "digest"]
    first_occurrences = Lookup.of(
        turns_with_offsets.groupBy(*dedup_keys).agg(F.min("end").alias("first_end")),
        dedup_keys,
    )
    grouped = first_occurrences.attach(turns_with_offsets).groupBy("key", "section")
    sections = materialize(
        grouped.agg(_collect_turns_with_faults(col("end") > col("first_end")))
    )

    @arrow_udf("binary")
    def compute_effect(symbols: pa.Array) -> pa.Array:
        return pa.array(
            [
                _serialize_effect(tables.effect(section_symbols))
                for section_symbols in symbols.to_pylist()
            ],
            pa.binary(),
        )

    last_turn = element_at("turns", -1)
    summary_cols = alias_columns(
        effect=compute_effect(_encode_turn_symbols()),
        last_turn=last_turn["turn"],
        last_initial=substring(last_turn["role"], 1, 1),
    )
    return sections.join(
        _compute_boundary_conditions(
            sections.select("key", "section", *summary_cols), n_sections
        ),
        ["key", "section"],
    )


def _compute_boundary_conditions(effects: DataFrame, n_sections: int) -> DataFrame:
    """Compute each section's entry state, the vector at its end and the turn that precedes it."""
    root_conditions = effects.select(
        "key", "section", *alias_columns(**_default_boundary_conditions())
    )
    if n_sections == 1:
        return root_conditions
    schema = root_conditions.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def combine_effects(children: pa.Table) -> pa.Table:
        children = children.sort_by("section")
        last_row = (
            children.slice(len(children) - 1)
            .drop_columns("section")
            .rename_columns({"parent": "section"})
        )
        combined_effect = compose_effects(
            [*map(_deserialize_effect, children["effect"].to_pylist())]
        )
        return last_row.drop_columns("effect").append_column(
            "effect", pa.array([_serialize_effect(combined_effect)])
        )

    def propagate_conditions(children: pa.Table, parent: pa.Table) -> pa.Table:
        sections, (conditions,) = (
            children.sort_by("section").to_pylist(),
            parent.to_pylist(),
        )
        vectors = [conditions["vector"]]
        child_conditions = []
        for section in sections[:0:-1]:
            vectors.append(
                int(_deserialize_effect(section["effect"]).vectors[vectors[-1]])
            )
        for section, vector in zip(sections, reversed(vectors), strict=True):
            is_last = conditions["is_last"] and section is sections[-1]
            child_conditions.append(
                conditions
                | {"section": section["section"], "vector": vector, "is_last": is_last}
            )
            state = int(
                _deserialize_effect(section["effect"]).states[
                    vector, conditions["state"]
                ]
            )
            conditions |= {
                "state": state,
                "turn_before": section["last_turn"],
                "initial_before": section["last_initial"],
            }
        return pa.Table.from_pylist(child_conditions, arrow_schema)

    grouped_by_parent = (
        materialize(effects)
        .withColumn("parent", expr(f"section div {FAN_IN:d}"))
        .groupBy("key", "parent")
    )
    parent_conditions = _compute_boundary_conditions(
        grouped_by_parent.applyInArrow(combine_effects, effects.schema),
        ceil(n_sections / FAN_IN),
    )
    return grouped_by_parent.cogroup(
        parent_conditions.groupBy("key", "section")
    ).applyInArrow(propagate_conditions, schema)


def _serialize_effect(effect: SegmentEffect) -> bytes:
    return np.column_stack(effect).astype(np.uint16).tobytes()


def _deserialize_effect(data: bytes) -> SegmentEffect:
    columns = np.frombuffer(data, np.uint16).reshape(-1, 1 + len(STATES))
    return SegmentEffect(columns[:, 0], columns[:, 1:])


def _encode_turn_symbols() -> Column:
    def encode_turn(turn: Column) -> Column:
        role_code = array_position(
            lit(list(edit_tables.ROLE_INITIALS)), substring(turn["role"], 1, 1)
        )
        truncated_code = when(
            turn["fault"] == TRUNCATED, role_code + edit_tables.TRUNCATED
        )
        return (
            truncated_code.when(turn["fault"].isNull(), role_code)
            .otherwise(edit_tables.UNUSABLE)
            .cast("string")
        )

    return array_join(transform("turns", encode_turn), "")


def _compute_section_edits(
    tables: EditTables, symbols: str, state: int, vector: int, is_last: bool
) -> list[tuple]:
    """Return a section's edits, each with the index of the row it applies to (``None`` for inserts)."""
    edits, state = tables.trace(symbols, state, vector)
    edits += get_closing_edits(state) if is_last else ()
    row_indices = iter(range(len(symbols)))
    return [
        (edit_type, role, None if edit_type == INSERT else next(row_indices))
        for edit_type, role in edits
    ]


def _build_repair_step(edit: Column, costs: EditCosts) -> Column:
    edit_type, row_index = edit["edit"], edit["row"]
    turn = get("turns", row_index)
    prev_turn = get("turns", row_index - 1)
    prev_turn_number = when(row_index == 0, col("turn_before")).otherwise(
        prev_turn["turn"]
    )
    prev_role_initial = when(row_index == 0, col("initial_before")).otherwise(
        substring(prev_turn["role"], 1, 1)
    )
    base_cost = (
        when(edit_type == INSERT, costs.insert)
        .when(edit_type == REROLE, costs.rerole)
        .otherwise(0)
    )
    truncation_penalty = when(turn["fault"] == TRUNCATED, costs.truncated).otherwise(0)
    role_transition = concat(prev_role_initial, substring(turn["role"], 1, 1))
    fields = alias_columns(
        edit=edit_type,
        cost=when(edit_type == DELETE, costs.delete).otherwise(
            base_cost + truncation_penalty
        ),
        turn=turn["turn"],
        role=coalesce(edit["role"], turn["role"]),
        text=coalesce(turn["text"], lit("")),
        fault=turn["fault"],
        gap=greatest(try_subtract(turn["turn"], prev_turn_number) - 1, lit(0)),
        illegal=coalesce(~role_transition.isin("su", "ua", "au"), lit(False)),
    )
    return struct(*fields)
