"""Tests for duplicate counting and deduplication."""

import pytest
from pyspark.sql.functions import count

from postlens.operators import duplicates
from tests.support import create_df, rows

POSTS = [
    (5, "a", "fake"),
    (0, "a", "real"),
    (1, "a", "fake"),
    (2, "A", None),
    (4, "", "real"),
    (3, "", "fake"),
    (7, None, "fake"),
    (6, None, None),
]


@pytest.fixture(params=[1, 5])
def posts(request, spark):
    return create_df(
        spark, "row_id long, text string, label string", POSTS
    ).repartition(request.param)


def test_keep_first_preserves_label_of_first_occurrence(posts):
    deduplicated_df = duplicates.keep_first(posts, ["text"], n=count("*"))
    assert rows(deduplicated_df) == [
        (0, "a", "real", 3),
        (2, "A", None, 1),
        (3, "", "fake", 2),
        (6, None, None, 2),
    ]
    assert rows(duplicates.keep_first(deduplicated_df, ["text"])) == rows(
        deduplicated_df
    )


def test_keep_last(posts):
    assert [
        row[0] for row in rows(duplicates.keep_last(posts, ["text"], ["row_id"]))
    ] == [2, 4, 5, 7]


def test_frequencies_ignore_null_but_not_empty_text(posts, either_join):
    assert [row[-1] for row in rows(duplicates.with_frequency(posts, "text"))] == [
        3,
        3,
        1,
        2,
        2,
        3,
        None,
        None,
    ]
    assert rows(duplicates.value_counts(posts, "text")) == [("", 2), ("A", 1), ("a", 3)]
    assert rows(duplicates.duplicate_histogram(posts, "text")) == [
        (1, 1, 1),
        (2, 1, 2),
        (3, 1, 3),
    ]
