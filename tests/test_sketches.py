"""Tests that sketch estimates stay within their error bounds relative to exact counts."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from postlens.corpus import Corpus
from postlens.operators import sketches
from postlens.plans.lookup import Lookup
from postlens.queries import profiling
from postlens.schema import POST_COLUMNS, SPLITS
from tests.support import create_df, read_records, rows, run_reference_sql


@pytest.fixture(params=["awkward", "sample"])
def folder(request):
    return request.getfixturevalue(request.param)


def approx_expected_count(posts, column):
    n_distinct = len({post[column] for post in posts} - {None})
    return pytest.approx(n_distinct, rel=0.03) if n_distinct else 0


def test_approx_column_profile(spark, folder):
    posts_by_split = {
        split: read_records(folder, f"{split}_posts") for split in sorted(SPLITS)
    }
    assert rows(profiling.approx_column_profile(spark, folder)) == [
        (
            split,
            column,
            sum(post[column] is not None for post in posts),
            approx_expected_count(posts, column),
        )
        for split, posts in posts_by_split.items()
        for column in sorted(POST_COLUMNS)
    ]


def test_approx_event_counts(spark, folder):
    event_posts = {}
    for post in run_reference_sql(folder, "all_posts"):
        if post["event"] is not None:
            event_posts.setdefault((post["split"], post["event"]), []).append(post)
    assert rows(profiling.approx_event_counts(spark, folder)) == [
        (
            *key,
            len(event_posts[key]),
            approx_expected_count(event_posts[key], "post_id"),
            approx_expected_count(event_posts[key], "user_id"),
        )
        for key in sorted(event_posts)
    ]


def test_profiles_high_cardinality_column_across_partitions(spark):
    df = spark.range(0, 1_000_000, 1, 20).select((col("id") % 400_000).alias("value"))
    expected = ("value", 1_000_000, pytest.approx(400_000, rel=0.03))
    assert rows(sketches.approx_column_profile(df, ["value"])) == [expected]
    assert rows(sketches.approx_column_profile(df.limit(0), ["value"])) == [
        ("value", 0, 0)
    ]


@pytest.mark.parametrize("slots", [10_000, 50])
def test_common_terms_with_few_large_or_many_small_sketches(spark, folder, slots):
    term_sets = [
        set(row["terms"])
        for row in run_reference_sql(folder, "word_terms")
        if row["split"] == "train"
    ]
    doc_freqs = {
        term: n / len(term_sets)
        for term, n in Counter(term for terms in term_sets for term in terms).items()
    }
    corpus = Corpus(spark, folder)
    result_df = sketches.approx_common_terms(
        corpus.train.repartition(5), corpus.table("term_stop_words"), slots=slots
    )
    actual = dict(rows(result_df))
    assert {term for term, freq in doc_freqs.items() if freq > 0.05} <= actual.keys()
    assert all(
        doc_freqs[term] >= 0.04 and abs(doc_freqs[term] - freq) <= 0.005
        for term, freq in actual.items()
    )


@pytest.mark.parametrize("n_terms", [50, 500])
def test_counts_only_candidate_terms_regardless_of_post_length(
    spark, monkeypatch, n_terms
):
    def make_post(post_idx):
        common_terms = (
            ["above"] * (post_idx < 21) + ["limit"] * (post_idx < 20) + ["always"]
        )
        return " ".join(
            [*common_terms, *(f"t{post_idx}_{term_idx}" for term_idx in range(n_terms))]
        )

    lookups, original_attach = [], Lookup.attach
    monkeypatch.setattr(
        Lookup,
        "attach",
        lambda lookup, df: lookups.append(lookup) or original_attach(lookup, df),
    )
    posts_df = create_df(spark, "post_text string", zip(map(make_post, range(400))))
    result_df = sketches.approx_common_terms(
        posts_df, create_df(spark, "word string", []), slots=2_000
    )
    assert rows(result_df) == [("above", 21 / 400), ("always", 1.0)]
    assert [lookup.n_rows for lookup in lookups] == [3]


@pytest.mark.parametrize("texts", [[], [None, "", "a"]])
def test_common_terms_is_empty_when_input_has_no_terms(spark, texts):
    posts_df = create_df(spark, "post_text string", zip(texts))
    assert (
        rows(
            sketches.approx_common_terms(posts_df, create_df(spark, "word string", []))
        )
        == []
    )
