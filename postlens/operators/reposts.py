"""Flag, drop and count reposts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, lit

from postlens.functions.fields import is_fake
from postlens.functions.reposts import (
    has_marker_word,
    is_repost,
    build_repost_predicates,
)
from postlens.functions.shapes import explode_rows, alias_columns


def flag_reposts(
    posts: DataFrame, text_col: str = "post_text", word_markers: bool = False
) -> DataFrame:
    """Add a flag per repost rule, ``is_repost`` if any rule matches, and ``whole_word_marker`` for comparison."""
    predicates = build_repost_predicates(text_col, word_markers)
    return posts.withColumns(predicates).withColumns(
        {
            "is_repost": greatest(*predicates),
            "whole_word_marker": has_marker_word(text_col),
        }
    )


def drop_reposts(
    posts: DataFrame, text_col: str = "post_text", word_markers: bool = False
) -> DataFrame:
    """Filter out posts that match any repost rule. Posts without text are kept."""
    return posts.filter(~is_repost(text_col, word_markers))


def repost_funnel(
    posts: DataFrame, text_col: str = "post_text", word_markers: bool = False
) -> DataFrame:
    """Return one row per rule, counting the posts it matches, those it is first to match, and those remaining."""
    predicates = build_repost_predicates(text_col, word_markers)
    flagged = posts.select(is_fake().alias("_fake"), *alias_columns(**predicates))
    rows, any_match = [], lit(False)
    for rule_no, rule in enumerate(predicates, start=1):
        is_first_match = col(rule) & ~any_match
        any_match = col(rule) | any_match
        rows.append(
            {
                "rule_no": rule_no,
                "rule_name": rule,
                "n_matching": count_if(rule),
                "n_dropped": count_if(is_first_match),
                "n_dropped_fake": count_if(is_first_match & col("_fake")),
                "n_left": count_if(~any_match),
            }
        )
    return flagged.agg(explode_rows(rows))
