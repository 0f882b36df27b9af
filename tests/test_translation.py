"""Tests for glossary-based translation and its evaluation job, using synthetic languages and words."""

import pytest
from postlens.jobs.translated import run_translated
from postlens.operators.language import LanguageDetector
from postlens.operators.translation import translate, build_translation_lookup
from tests.support import create_df, read_records, rows


def test_translate_cleans_all_posts_and_translates_foreign_post_tokens_once(
    spark, either_join
):
    samples = [
        ("en", "the cat sat on the mat"),
        ("xx", "zuk vöb d'zuk vób kuz"),
        ("yy", "жук"),
    ]
    glossary = [
        ("zuk", "xx", 2, "worse"),
        ("Zuk ", "xx", 1, "storm"),
        ("zuk", "xx", 1, "wind"),
        ("zuk", "yy", 1, "a"),
    ]
    glossary += [
        ("vöb", "xx", 1, None),
        ("vöb", "xx", 2, ""),
        ("vöb", "xx", 3, "New York"),
        ("cat", "xx", 1, "dog"),
    ]
    glossary += [
        ("d'zuk", "xx", 1, "\u3000to-day! "),
        ("vo\u0301b", "xx", 1, "zuk"),
        ("kuz", "xx", 1, "42"),
    ]
    expected_by_text = {
        "ZUK, vöb!\n#zuk kuz": ("xx", "storm New York\nstorm kuz", 3, 1),
        " 'd'zuk'\xa0vo\u0301b @zuk http://zuk &amp;\\nzuk ": (
            "xx",
            " today\xa0zuk   storm ",
            3,
            0,
        ),
        "zuk " * 20_000: ("xx", "storm " * 20_000, 20_000, 0),
        "the cat sat on the zuk!": ("en", "the cat sat on the zuk", 0, 0),
        "123": ("N/A", "", 0, 0),
        None: ("N/A", None, 0, 0),
    }
    translated_df = translate(
        create_df(
            spark,
            "split string, row_id long, post_text string",
            [("test", *post) for post in enumerate(expected_by_text)],
        ),
        LanguageDetector.fit(
            create_df(spark, "lang string, sample_text string", samples)
        ),
        build_translation_lookup(
            create_df(
                spark,
                "word string, lang string, sense_no long, main_word string",
                glossary,
            )
        ),
    )
    assert [row[2:] for row in rows(translated_df)] == list(expected_by_text.values())
