"""Consecutive row numbers and running sums that avoid moving a large table or group into a single partition."""

from collections import Counter
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from postlens.plans.staging import materialize, materialize_measured

ONE_TASK_ROWS = 100_000


def with_row_number(
    table: DataFrame,
    order: Sequence[Column | str],
    name: str,
    within: Sequence[str] = (),
    group_size: str | None = None,
) -> DataFrame:
    """Add a zero-based row number column ``name``, sorted by ``order``, which must be unique.

    Rows are range-partitioned and numbered in parallel; each partition is then offset by the row count
    of the preceding partitions. ``within`` lists low-cardinality grouping columns, such as split or label,
    that restart the numbering. ``group_size`` names an optional column for the group's row count.
    """
    partitioned_df = materialize(
        table.repartitionByRange(*within, *order)
        .sortWithinPartitions(*within, *order)
        .withColumns(
            {"_range": spark_partition_id(), "_slot": monotonically_increasing_id()}
        )
    )
    # Groups are contiguous, so the number of (partition, group) runs is less than partitions plus groups.
    runs = partitioned_df.groupBy("_range", *within).agg(
        count("*").alias("n"), F.min("_slot").alias("first")
    )
    offsets_df = table.sparkSession.createDataFrame(
        _compute_range_offsets(runs.toArrow(), within)
    )
    new_cols = [(col("_slot") + col("_shift")).alias(name)]
    if group_size:
        new_cols.append(col("_size").alias(group_size))
    join_condition = [
        partitioned_df[key].eqNullSafe(offsets_df[key]) for key in ("_range", *within)
    ]
    return partitioned_df.join(broadcast(offsets_df), join_condition).select(
        *(partitioned_df[c] for c in table.columns), *new_cols
    )


def with_row_number_known_size(
    table: DataFrame, n_rows: int, order: Sequence[Column | str], name: str
) -> DataFrame:
    """Add row numbers like :func:`with_row_number`, but sort small tables in one task without a checkpoint."""
    if n_rows > ONE_TASK_ROWS:
        return with_row_number(table, order, name)
    return (
        table.coalesce(1)
        .sortWithinPartitions(*order)
        .withColumn(name, monotonically_increasing_id())
    )


def _compute_range_offsets(runs: pa.Table, within: Sequence[str]) -> pa.Table:
    runs = runs.sort_by("_range")
    group_sizes, groups, offsets = Counter(), [], []
    for run in runs.to_pylist():
        group = tuple(run[key] for key in within)
        groups.append(group)
        offsets.append(group_sizes[group] - run["first"])
        group_sizes[group] += run["n"]
    return (
        runs.select(["_range", *within])
        .append_column("_shift", pa.array(offsets, pa.int64()))
        .append_column(
            "_size", pa.array([group_sizes[group] for group in groups], pa.int64())
        )
    )


def with_running_sums(
    table: DataFrame, order: Sequence[Column | str], **exprs: Column
) -> DataFrame:
    """Add a cumulative sum column for each of ``exprs``, sorted by ``order``, which must be unique.

    Range partitions are summed in parallel, then each is offset by the totals of the preceding partitions.
    """
    partitioned_df = materialize(
        table.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )
    totals = partitioned_df.groupBy("_range").agg(
        *(F.sum(expr).alias(name) for name, expr in exprs.items())
    )
    totals = totals.toArrow().sort_by("_range")
    offsets = {
        f"_before_{name}": pc.subtract(pc.cumulative_sum(totals[name]), totals[name])
        for name in exprs
    }
    offsets_df = table.sparkSession.createDataFrame(
        pa.table({"_range": totals["_range"], **offsets})
    )
    window = Window.partitionBy("_range").orderBy(*order)
    running_sums = {
        name: F.sum(expr).over(window) + col(f"_before_{name}")
        for name, expr in exprs.items()
    }
    return (
        partitioned_df.join(broadcast(offsets_df), "_range")
        .withColumns(running_sums)
        .drop("_range", *offsets)
    )


def rank_counts(
    counts_df: DataFrame, key: str, count_col: str, within: Sequence[str]
) -> DataFrame:
    """Add a one-based ``count_rank`` within each group, ordered by ``count_col`` descending and then by ``key``.

    Small inputs use a window function; larger ones use :func:`with_row_number`.
    """
    counts_df, metrics = materialize_measured(counts_df, n_rows=count("*"))
    order = [desc(count_col), asc(key)]
    if metrics["n_rows"] <= ONE_TASK_ROWS:
        rank = row_number().over(Window.partitionBy(*within).orderBy(*order))
        return counts_df.withColumn("count_rank", rank.cast("long"))
    return with_row_number(counts_df, order, "count_rank", within).withColumn(
        "count_rank", col("count_rank") + 1
    )


def top_n_per_group(
    table: DataFrame,
    within: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, ranked from 1. Spark pushes the limit below the shuffle."""
    rank = row_number().over(Window.partitionBy(*within).orderBy(*order))
    return table.withColumn(name, rank).filter(col(name) <= limit)
