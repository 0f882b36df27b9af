"""Tests for reports against hand-computed values on two small synthetic corpora."""

from math import log

import pytest

from postlens.queries import catalog
from postlens.schema import TABLE_SCHEMAS
from tests.support import assert_same_rows, rows, write_table

QUERIES = catalog()
RETWEET_TEXT = "RT @ann: the sharks "


def _write_corpus(data_dir, **tables):
    columns = {
        "train_posts": ("row_id", "post_id", "post_text", "image_ids", "label"),
        "test_posts": ("row_id", "post_id", "post_text", "image_ids", "label"),
    }
    for name, schema in TABLE_SCHEMAS.items():
        write_table(
            data_dir,
            name,
            [
                dict(zip(columns.get(name, schema.names), row))
                for row in tables.get(name, [])
            ],
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def noisy(tmp_path_factory):
    return _write_corpus(
        tmp_path_factory.mktemp("noisy"),
        train_posts=[
            (7, 14, "", "flood_sandy", None),
            (1, 10, RETWEET_TEXT + "http://a", "sandy_1,flood_2", "fake"),
            (2, 10, RETWEET_TEXT + "http://b", "sandy_2", "humor"),
            (3, 11, "shark &amp; 2 😱", "sandy_1", "real"),
            (4, 12, "shark", "flood_1", "humor"),
            (5, None, "the flood  via @bo #rt", "Sandy", "real"),
            (6, 13, None, None, "fake_photo"),
        ],
        test_posts=[(1, 20, "ab", "ice_1", "real"), (2,)],
        stop_words=[("the", "en"), ("the", "de"), (":", "en")],
        noun_lemmas=[("shark",)],
        language_samples=[(1, "aa", "Ab"), (2, "bb", "b!")],
    )


def _expected_column_info(split, n_rows, null_counts):
    column_names = (
        "post_id",
        "post_text",
        "user_id",
        "image_ids",
        "username",
        "posted_at",
        "label",
    )
    return [
        (
            split,
            name,
            position,
            "bigint" if name.endswith("_id") else "string",
            n_rows,
            n_rows - n_nulls,
            n_nulls,
            sum(null_counts),
        )
        for position, (name, n_nulls) in enumerate(
            zip(column_names, null_counts, strict=True)
        )
    ]


EXPECTED_ON_NOISY_POSTS = {
    "table_shapes": [("train", 7, 7, 25), ("test", 2, 7, 10)],
    "column_info": _expected_column_info("train", 7, [1, 1, 7, 1, 7, 7, 1])
    + _expected_column_info("test", 2, [1, 1, 2, 1, 2, 2, 1]),
    "label_counts": [
        ("train", "fake", 2, 1),
        ("train", "humor", 2, 2),
        ("train", "real", 1, 3),
        ("test", "real", 1, 1),
    ],
    "event_counts": [
        ("train", "flood", 2, 1),
        ("train", "sandy", 2, 2),
        ("train", "Sandy", 0, 3),
        ("test", "ice", 1, 1),
    ],
    "event_summary": [
        ("train", "sandy", 3, 2, 2, 1, 2 / 3, 2, 2),
        ("train", "flood", 2, 2, 1, 0, 1.0, 0, 2),
        ("train", "Sandy", 1, 0, 0, 1, 0.0, 1, 1),
        ("test", "ice", 1, 1, 0, 1, 0.0, 0, 1),
    ],
    "event_preview": [
        (1, 10, "sandy_1,flood_2", RETWEET_TEXT + "http://a", "fake"),
        (2, 10, "sandy_2", RETWEET_TEXT + "http://b", "humor"),
        (3, 11, "sandy_1", "shark &amp; 2 😱", "real"),
        (7, 14, "flood_sandy", "", None),
    ],
    "noise_census": [
        *(("link", 2, 16), ("escaped_link", 0, 0), ("entity", 1, 5), ("amp", 1, 5)),
        *(
            ("mention", 3, 11),
            ("bare_mention", 3, 11),
            ("escaped_newline", 0, 0),
            ("non_word", 4, 15),
        ),
        *(
            ("digit", 1, 1),
            ("emoji", 1, 1),
            ("wide_emoji", 1, 1),
            ("white_space", 1, 1),
        ),
    ],
    "repost_funnel": [
        (1, "marker_handle", 2, 2, 2, 5),
        (2, "marker_word", 0, 0, 0, 5),
        (3, "handle_colon", 2, 0, 0, 5),
        (4, "hashtag", 1, 1, 0, 4),
        (5, "via", 1, 0, 0, 4),
    ],
    "whole_word_repost_funnel": [
        (1, "marker_handle", 2, 2, 2, 5),
        (2, "marker_word", 3, 1, 0, 4),
        (3, "handle_colon", 2, 0, 0, 4),
        (4, "hashtag", 1, 0, 0, 4),
        (5, "via", 1, 0, 0, 4),
    ],
    "stop_word_hits": [
        ("the", 2, 3, 3),
        (":", 1, 2, 2),
        *((punctuation, 0, 0, 0) for punctuation in [*";[]\"'().?#@", "..."]),
    ],
    "most_repeated_texts": [
        (1, RETWEET_TEXT, 2, 1, 2, 0),
        (2, "", 1, 7, 0, 0),
        (3, "shark", 1, 4, 1, 0),
        (4, "shark &amp; 2 😱", 1, 3, 0, 1),
        (5, "the flood  via @bo #rt", 1, 5, 0, 1),
    ],
    "label_conflicts": [(3, "shark", "real", 1, 1, False)],
    "recipe_funnel": [
        ("standard", 7, 2, 0, 2, 3, 1, 0),
        ("lowercase", 7, 2, 0, 1, 4, 2, 0),
        ("no_reposts", 7, 2, 3, 0, 2, 1, 0),
        ("light", 7, 2, 0, 0, 5, 3, 0),
    ],
    # The two samples have 7 and 4 character n-grams, with 9 distinct n-grams in total.
    "language_profiles": [
        *(
            ("aa", ngram, 1, log(2 / 16))
            for ngram in ("a", "b", " a", "ab", "b ", " ab", "ab ")
        ),
        *(("bb", ngram, 1, log(2 / 13)) for ngram in ("b", " b", "b ", " b ")),
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ON_NOISY_POSTS)
def test_reports_on_noisy_posts(spark, noisy, name):
    assert_same_rows(rows(QUERIES[name](spark, noisy)), EXPECTED_ON_NOISY_POSTS[name])


def test_first_posts(spark, noisy):
    expected = [
        ("test", 1, 20),
        ("test", 2, None),
        *zip(["train"] * 5, range(1, 6), [10, 10, 11, 12, None]),
    ]
    assert [row[:3] for row in rows(QUERIES["first_posts"](spark, noisy))] == expected


@pytest.fixture(scope="module")
def plain(tmp_path_factory):
    """Write a corpus of 30 fake and 20 real examples with at most one term each, so every feature value is 1.

    Single-letter padding keeps texts distinct without adding terms. Each fold has six consecutive fake rows
    and four consecutive real rows.
    """
    row_ids_by_term = {
        "hoax": (0, 6),
        "wow": range(12, 22),
        "true": (30, 34),
        "calm": (38, 39, 40, 42, 46),
    }
    term_by_row_id = {
        row_id: term for term, row_ids in row_ids_by_term.items() for row_id in row_ids
    }
    return _write_corpus(
        tmp_path_factory.mktemp("plain"),
        train_posts=[
            (
                n,
                n,
                "x " * n + term_by_row_id.get(n, ""),
                "sandy_9",
                "fake" if n < 30 else "real",
            )
            for n in range(50)
        ],
        test_posts=[
            (1, 1, "hoax", "sandy_1", "fake"),
            (2, 2, "true", "sandy_1,,ice_2,sandy_1", "real"),
            (3, 3, "calm calm", "ice_1", "real"),
            (4, 4, "hoax news", "ice_1", "real"),
            (5, 5, "true", "ice_2", "humor"),
            (6, 6, None, None, "Fake"),
            (7, 7, "wow", "ice_2", None),
            (8, 8, "@true hello", "sandy_3", "real"),
        ],
        language_samples=[(1, "hh", "hoax"), (2, "tt", "true")],
    )


# Class prior times term likelihood, as fake : real. With no in-vocabulary term, only the priors apply (0.6 : 0.4).
#   max_df  5%: hoax 0.45 : 0.1,      true 0.15 : 0.3
#   max_df 10%: hoax 0.36 : 0.04,     true 0.12 : 0.12 (ties predict fake),  calm 0.12 : 0.24
#   max_df 20%: hoax 0.1125 : 0.036,  true 0.0375 : 0.109,                   calm 0.0375 : 0.218
EXPECTED_ON_PLAIN_POSTS = {
    "pruning_sweep": [
        (5, 2, 7, 2 / 7, 2 / 6, 2 / 6),
        (10, 3, 7, 3 / 7, 4 / 7, 2 / 5),
        (20, 4, 7, 3 / 7, 2 / 5, 4 / 7),
        (100, 4, 7, 3 / 7, 2 / 5, 4 / 7),
    ],
    # "calm" passes the document frequency threshold only when fold 2 is held out.
    "bayes_cross_validation": [
        (0, 40, 2, 10, 0.7),
        (1, 40, 2, 10, 0.7),
        (2, 40, 3, 10, 0.9),
        (3, 40, 2, 10, 0.6),
        (4, 40, 2, 10, 0.6),
    ],
    "cleaning_effect": [
        ("no_reposts", "raw", 7, 0, 4 / 7, 2 / 4, 6 / 8),
        ("no_reposts", "prepared", 7, 1, 3 / 7, 2 / 5, 4 / 7),
        ("light", "raw", 7, 0, 3 / 7, 4 / 7, 2 / 5),
        ("light", "prepared", 7, 0, 3 / 7, 4 / 7, 2 / 5),
    ],
    "confident_errors": [
        ("fake", 1, 5, "true", log(2)),
        ("real", 1, 4, "hoax news", log(4.5)),
        ("real", 2, 3, "calm calm", log(1.5)),
        ("real", 3, 8, "@true hello", log(1.5)),
    ],
    "vocabulary_coverage": [("sandy", 3, 2, 0, 1, 1), ("ice", 4, 2, 3, 1, 2)],
    "metrics_by_event": [
        ("sandy", True, 3, 1, 1, 1, 0, 2 / 3, 2 / 3),
        ("ice", False, 3, 0, 2, 0, 1, 0.0, 0.0),
    ],
    "metrics_by_language": [
        ("hh", 3, 1, 2, 0, 0, 1 / 3, 2 / 4),
        ("tt", 3, 0, 1, 1, 1, 1 / 3, 0.0),
        ("N/A", 1, 0, 0, 0, 0, 0.0, 0.0),
    ],
    "threshold_curve": [
        (1, 1.504077, 1, 1, 3, 1, 1 / 2, 1 / 2, 2 / 4, 4 / 8),
        (2, 0.405465, 1, 3, 1, 1, 1 / 4, 1 / 2, 2 / 6, 4 / 8),
        (3, -0.693147, 2, 4, 0, 0, 2 / 6, 2 / 2, 4 / 8, 4 / 8),
    ],
    "image_verdicts": [
        ("sandy_1", 2, 1, "fake", 1, 1, None),
        ("sandy_3", 1, 1, "fake", 0, 1, "real"),
        ("ice_1", 2, 2, "fake", 0, 2, "real"),
        ("ice_2", 3, 1, "real", 1, 1, None),
    ],
    "measure_stored_predictions": [
        (8, 1, 7, 1, 3, 1, 1, 2 / 7, 1 / 4, 1 / 2, 2 / 6, 2 / 6)
    ],
}


@pytest.mark.parametrize("name", EXPECTED_ON_PLAIN_POSTS)
def test_model_reports_on_plain_posts(spark, plain, name):
    assert_same_rows(rows(QUERIES[name](spark, plain)), EXPECTED_ON_PLAIN_POSTS[name])
