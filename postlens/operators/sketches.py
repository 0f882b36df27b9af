"""Approximate data profiling with sketches, for datasets too large to shuffle for initial exploration.

Sketches are merged in two stages, so that no single task has to merge a sketch from every input partition.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    octet_length,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from postlens.functions.fields import extract_event
from postlens.functions.shapes import explode_rows, bigint, alias_columns
from postlens.functions.tokens import word_terms
from postlens.plans.lookup import Lookup
from postlens.schema import POST_COLUMNS

# 2**15 HyperLogLog registers give a standard error of 0.6% and are nearly exact at low cardinalities.
_LOG2_REGISTERS = 15
_MERGE_GROUPS = 256
# The error of a frequent-items sketch is at most this factor * input size / number of slots.
_FREQUENT_ITEMS_ERROR = 3.5


def _merge_group_id() -> Column:
    return (spark_partition_id() % _MERGE_GROUPS).alias("_group")


def _hll_sketch(column: str) -> Column:
    # Hash first so that the empty string counts as a value; the sketch would otherwise skip it.
    return hll_sketch_agg(
        when(col(column).isNotNull(), xxhash64(column)), _LOG2_REGISTERS
    )


def _estimate_distinct(sketch_col: str) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch_col))


def approx_column_profile(
    table: DataFrame, columns: Sequence[str] = POST_COLUMNS
) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    partial_aggs = (
        table.select(_merge_group_id(), *columns)
        .groupBy("_group")
        .agg(
            *(
                struct(
                    *alias_columns(filled=count(name), sketch=_hll_sketch(name))
                ).alias(name)
                for name in columns
            )
        )
    )
    return partial_aggs.agg(
        explode_rows(
            {
                "column_name": name,
                "n_non_null": coalesce(F.sum(f"{name}.filled"), bigint(0)),
                "approx_distinct": _estimate_distinct(f"{name}.sketch"),
            }
            for name in columns
        )
    )


def approx_event_counts(posts: DataFrame) -> DataFrame:
    """Return the exact row count and approximate distinct post and author counts per split and event."""
    return (
        posts.filter(col("image_ids").isNotNull())
        .select("split", extract_event(), _merge_group_id(), "post_id", "user_id")
        .groupBy("split", "event", "_group")
        .agg(
            *alias_columns(
                n_rows=count("*"),
                posts=_hll_sketch("post_id"),
                authors=_hll_sketch("user_id"),
            )
        )
        .groupBy("split", "event")
        .agg(
            *alias_columns(
                n_rows=F.sum("n_rows"),
                approx_posts=_estimate_distinct("posts"),
                approx_authors=_estimate_distinct("authors"),
            )
        )
    )


def approx_common_terms(
    posts: DataFrame,
    stop_terms: DataFrame,
    min_share: float = 0.05,
    slots: int = 10_000,
) -> DataFrame:
    """Find the terms that occur in more than ``min_share`` of the posts, without counting the whole vocabulary.

    Frequent-items sketches of ``slots`` terms select the candidates, and only those are counted. Terms are
    hash-partitioned across enough sketches to keep each one's error within a quarter of the count threshold,
    regardless of text length.
    """
    # Upper bound on the term count: each term takes at least two characters plus a separator.
    n_posts, max_terms = posts.agg(
        count("*"), F.sum((octet_length("post_text") + 1) / 3)
    ).first()
    threshold = min_share * n_posts
    n_sketches = (
        ceil(4 * _FREQUENT_ITEMS_ERROR * max_terms / (slots * threshold))
        if max_terms
        else 1
    )
    terms = posts.select(
        _merge_group_id(),
        explode(array_distinct(word_terms("post_text"))).alias("term"),
    )
    sketch = call_function("approx_top_k_accumulate", col("term"), lit(slots))
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), lit(slots))
    estimates = (
        terms.groupBy(pmod(xxhash64("term"), n_sketches).alias("sketch_no"), "_group")
        .agg(sketch.alias("sketch"))
        .groupBy("sketch_no")
        .agg(
            call_function("approx_top_k_estimate", merged_sketch, lit(slots)).alias(
                "frequent"
            )
        )
        .select(inline("frequent").alias("term", "estimate"))
    )
    frequent_terms = estimates.filter(col("estimate") > threshold / 2)
    candidates = Lookup.of(
        frequent_terms.join(
            stop_terms.select(col("word").alias("term")), "term", "left_anti"
        ),
        ["term"],
    )
    counts = (
        candidates.attach(terms.select("term"))
        .dropna(subset="estimate")
        .groupBy("term")
        .count()
    )
    return counts.filter(col("count") > threshold).select(
        "term", (col("count") / max(n_posts, 1)).alias("approx_share")
    )
