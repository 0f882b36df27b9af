"""Tests that queries handle empty input tables without errors."""

import pytest

from postlens.queries import catalog

QUERIES = catalog()


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("noise_census", 12),
        ("repost_funnel", 5),
        ("recipe_funnel", 4),
        ("most_repeated_texts", 0),
        ("text_frequency", 0),
        ("tfidf_weights", 0),
        ("pruned_terms", 0),
        ("language_profiles", 0),
        ("language_cross_validation", 0),
        ("export_post_files", 0),
        ("holdout_table", 0),
        ("merge_new_examples", 0),
        ("upsert_posts", 0),
        ("stream_load_files", 0),
        ("stream_event_counts", 0),
        ("stream_dedup_posts", 0),
        ("stream_bayes_training", 0),
    ],
)
def test_query_row_count_on_empty_input(spark, altered, name, n_rows):
    data_dir = altered(
        train_posts=[], test_posts=[], post_lines=[], post_feed=[], language_samples=[]
    )
    assert len(QUERIES[name](spark, data_dir).collect()) == n_rows


def test_all_metrics_are_zero_on_empty_test_set(spark, altered):
    assert set(QUERIES["holdout_metrics"](spark, altered(test_posts=[])).first()) == {0}
