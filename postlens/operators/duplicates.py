"""Count and remove duplicate texts.

One viral text can account for a large share of all posts. To handle this skew, every step uses an
aggregation with map-side combine or a :class:`~postlens.plans.lookup.Lookup`, never a window function.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    lit,
    min_by,
    posexplode,
    sort_array,
    struct,
    when,
)

from postlens.functions.cleaning import strip_links
from postlens.functions.fields import is_fake, is_real, merged_label
from postlens.functions.shapes import alias_columns
from postlens.plans.lookup import Lookup
from postlens.schema import FAKE


def with_bare_text(posts: DataFrame) -> DataFrame:
    """Add ``bare_text``, the text without links. Posts with the same ``bare_text`` are duplicates."""
    return posts.withColumn("bare_text", strip_links("post_text"))


def value_counts(
    df: DataFrame, column: str, count_col: str = "n_rows", **aggregations: Column
) -> DataFrame:
    """Count the rows per non-null value of ``column``, along with any extra ``aggregations``."""
    counts = df.groupBy(column).agg(
        count(column).alias(count_col), *alias_columns(**aggregations)
    )
    # A null filter on the column itself would be pushed down and evaluate a derived column twice.
    return counts.filter(col(count_col) > 0)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("row_id",),
    **aggregations: Column,
) -> DataFrame:
    """Return the first row by ``order`` for each key, with its group's ``aggregations``. Null is a valid key."""
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    groups = df.groupBy(*keys).agg(
        F.min(struct(*order, *other_cols)).alias("_first"),
        *alias_columns(**aggregations),
    )
    return groups.select(*keys, "_first.*", *aggregations).select(
        *df.columns, *aggregations
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row by ``order`` for each key."""
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    groups = df.groupBy(*keys).agg(F.max(struct(*order, *other_cols)).alias("_last"))
    return groups.select(*keys, "_last.*").select(*df.columns)


def dedup_posts(posts: DataFrame, order: Sequence[str] = ("row_id",)) -> DataFrame:
    """Deduplicate on ``bare_text``, keeping the earliest post with its own merged label and adding ``n_copies``."""
    stripped_posts = with_bare_text(posts).select(
        *order, "post_id", "bare_text", merged_label()
    )
    return keep_first(stripped_posts, ["bare_text"], order, n_copies=count("*"))


def with_frequency(df: DataFrame, column: str) -> DataFrame:
    """Add ``frequency``, the number of rows with the same value in ``column``, or null if the value is null."""
    duplicate_counts = value_counts(df, column, "frequency").filter(
        col("frequency") > 1
    )
    frequency = when(col(column).isNotNull(), coalesce("frequency", lit(1)))
    return (
        Lookup.of(duplicate_counts, [column])
        .attach(df)
        .select(*df.columns, frequency.alias("frequency"))
    )


def duplicate_histogram(df: DataFrame, column: str) -> DataFrame:
    """Count the distinct values and total rows for each frequency."""
    counts = value_counts(df, column, "frequency")
    return counts.groupBy("frequency").agg(
        count("*").alias("n_texts"), F.sum("frequency").alias("n_rows")
    )


def most_frequent_values(posts: DataFrame, column: str, limit: int) -> DataFrame:
    """Return the ``limit`` most frequent values of ``column``, with their rank, first row ID and label counts."""
    counts = value_counts(
        posts,
        column,
        first_row_id=F.min("row_id"),
        n_fake=count_if(is_fake()),
        n_real=count_if(is_real()),
    )
    top_values = counts.orderBy(desc("n_rows"), column).limit(limit)
    sorted_rows = sort_array(
        collect_list(struct((-col("n_rows")).alias("_rarity"), *counts.columns))
    )
    return top_values.agg(posexplode(sorted_rows)).select(
        (col("pos") + 1).cast("long").alias("count_rank"),
        *(f"col.{name}" for name in counts.columns),
    )


def label_conflicts(examples: DataFrame) -> DataFrame:
    """Return texts that appear with both labels, flagging those whose first occurrence has the minority label."""
    groups = examples.groupBy("example_text").agg(
        *alias_columns(
            kept_row_id=F.min("row_id"),
            kept_label=min_by("label", "row_id"),
            n_fake=count_if(is_fake()),
            n_real=count_if(is_real()),
        )
    )
    n_fake, n_real = col("n_fake"), col("n_real")
    is_minority_label = when(col("kept_label") == FAKE, n_real > n_fake).otherwise(
        n_fake > n_real
    )
    return groups.filter((n_fake > 0) & (n_real > 0)).select(
        "kept_row_id",
        "example_text",
        "kept_label",
        n_fake,
        n_real,
        is_minority_label.alias("outvoted"),
    )
