"""Unit tests for text cleaners, tokenisers and repost rules. All texts are synthetic."""

import sys
from collections import Counter
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import sort_array

from postlens.functions import cleaning, fields, patterns, reposts, tokens
from postlens.operators.bags import explode_bags, with_bag
from tests.support import create_df

TEXTS = st.lists(st.text("ab É𝐀😱\n\t\xa0\x1f", max_size=30), min_size=10, max_size=30)


def apply(spark, function, *texts):
    df = create_df(spark, "i int, text string", enumerate(texts))
    return [
        row.result
        for row in sorted(df.select("i", function("text").alias("result")).collect())
    ]


@pytest.mark.parametrize(
    ("function", "text", "expected"),
    [
        (fields.key_prefix, "flood_img_1,quake_img_2", "flood"),
        (fields.key_prefix, "plain", "plain"),
        (fields.merged_label, "humor", "fake"),
        (fields.merged_label, "Humor", "Humor"),
        (partial(cleaning.remove_pattern, pattern="a+"), "banaana", "bnn"),
        (
            cleaning.strip_links,
            "a http://x.example/1 HTTP://y http",
            "a  HTTP://y http",
        ),
        (cleaning.strip_links, "http://x\xa0next", "\xa0next"),
        (cleaning.strip_escaped_links, "see \\/pic now", "see  now"),
        (cleaning.strip_mentions, "@usér_9 @ a@b.example", " @ a.example"),
        (partial(cleaning.strip_mentions, bare=True), "@usér_9 @ x", "  x"),
        (cleaning.strip_entities, "a&amp;b &gt;", "ab &gt;"),
        (partial(cleaning.strip_entities, greedy=True), "a&amp;b &gt; & c", "a  & c"),
        (cleaning.strip_escaped_newlines, "one\\ntwo\nthree", "onetwo\nthree"),
        (cleaning.strip_non_word, "#café_1 don't 東京! é", "café_1 dont 東京 e"),
        (cleaning.strip_digits, "a1²٣", "a²٣"),
        (cleaning.strip_emoji, "😱❤東京🤔", "❤東京🤔"),
        (partial(cleaning.strip_emoji, wide=True), "😱❤東京🤔", "🤔"),
        (cleaning.lowercase, "İ ΟΔΟΣ ẞ", "i̇ οδος ß"),
        (cleaning.normalize_whitespace, "　a\t \x1cb\n", "a b"),
        (cleaning.clean_standard, "@bob Big sharks! 2012", " Big sharks "),
        (cleaning.clean_lowercase, "@bob Big sharks! 2012", "bob big sharks "),
        (cleaning.clean_no_reposts, "@bob Big sharks! 2012", "Big sharks! 2012"),
        (cleaning.clean_light, "@bob Big sharks! 2012", " Big sharks! 2012"),
        (cleaning.clean_standard, "\\&amp;n", ""),
        (cleaning.clean_light, "\\&amp;n", "\\n"),
    ],
)
def test_text_function_transforms_text_and_preserves_null(
    spark, function, text, expected
):
    assert apply(spark, function, text, None) == [expected, None]


@pytest.mark.parametrize(
    ("function", "text", "expected"),
    [
        (tokens.whitespace_tokens, " a,\xa0b  a,", ["a,", "b", "a,"]),
        (
            tokens.word_terms,
            "The U.S. storm's 2012 𝐀 𝐀𝐁",
            ["the", "storm", "2012", "𝐀𝐁"],
        ),
        (tokens.letter_runs, "Ab1c_déf", ["ab", "c", "de", "f"]),
        (
            lambda text: sort_array(tokens.char_bigrams(text)),
            "Hi a",
            [" a", " h", "a ", "hi", "i "],
        ),
    ],
)
def test_tokeniser_returns_empty_array_for_null_or_blank_text(
    spark, function, text, expected
):
    assert apply(spark, function, text, None, "", " \n") == [expected, [], [], []]


def test_word_grams_exclude_space_unigrams(spark):
    assert sorted(*apply(spark, tokens.word_grams, "ab")) == sorted(
        ["a", "b", " a", "ab", "b ", " ab", "ab "]
    )


def test_whitespace_matches_python_isspace(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    (whitespace,) = apply(
        spark, partial(cleaning.remove_pattern, pattern=patterns.TOKEN), all_chars
    )
    assert whitespace == "".join(filter(str.isspace, all_chars))


def test_word_and_letter_classes_match_python_regardless_of_jvm_unicode_version(spark):
    all_chars = "".join(
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if not 0xD800 <= code_point < 0xE000
    )
    expected_chars = "".join(
        c for c in all_chars if c.isalnum() or c.isspace() or c == "_"
    )
    strip_letters = partial(cleaning.remove_pattern, pattern=patterns.LETTER_RUN)
    assert (
        set(apply(spark, cleaning.strip_non_word, all_chars)[0]) ^ set(expected_chars)
        == set()
    )
    assert (
        set(apply(spark, strip_letters, all_chars)[0])
        ^ {c for c in all_chars if not c.isalpha()}
        == set()
    )


def test_cleaning_and_tokenising_support_unicode_14_letters(spark):
    # Old Polish O and Vithkuqi A, with their lowercase forms. Both are from Unicode 14, which the JVM may predate.
    text = "@\ua7c0x M\ua7c0ka, \U00010570\U00010597!"
    assert apply(spark, cleaning.clean_standard, text) == [
        " M\ua7c0ka \U00010570\U00010597"
    ]
    assert apply(spark, tokens.word_terms, text) == [
        ["\ua7c1x", "m\ua7c1ka", "\U00010597\U00010597"]
    ]


@given(TEXTS)
def test_whitespace_tokens_and_normalize_whitespace_match_python_split(spark, texts):
    assert apply(spark, tokens.whitespace_tokens, *texts) == [
        text.split() for text in texts
    ]
    assert apply(spark, cleaning.normalize_whitespace, *texts) == [
        " ".join(text.split()) for text in texts
    ]


@given(TEXTS, st.integers(1, 4))
def test_bags_count_every_ngram(spark, texts, n):
    bags_df = with_bag(
        create_df(spark, "i int, text string", enumerate(texts)),
        tokens.char_ngrams("text", n),
    )
    term_counts = explode_bags(bags_df).collect()
    assert {row.i for row in term_counts} == set(range(len(texts)))
    assert {(row.i, row.term): row.n for row in term_counts if row.n} == Counter(
        (i, text[start : start + n])
        for i, text in enumerate(texts)
        for start in range(len(text) - n + 1)
    )


@pytest.mark.parametrize(
    ("text", "word_markers", "expected"),
    [
        ("RT @a: storm", False, {"marker_handle", "handle_colon"}),
        ("airport @gate", False, {"marker_handle"}),
        ("@: storm", False, {"handle_colon"}),
        ("watching #mtv", False, {"hashtag"}),
        ("Bolivia @x", False, {"via"}),
        ("a\bRT\bb", False, {"marker_word"}),
        ("RT this please", False, set()),
        ("RT this please", True, {"marker_word"}),
        ("𝐀RT RT𝐀 art", True, set()),
        ("#RP Via @x", False, set()),
        (None, True, set()),
    ],
)
def test_repost_predicates(spark, text, word_markers, expected):
    df = create_df(spark, "text string", [(text,)])
    flags = (
        df.withColumns(reposts.build_repost_predicates("text", word_markers))
        .drop("text")
        .first()
        .asDict()
    )
    assert flags == {name: name in expected for name in flags}
    assert apply(
        spark, partial(reposts.is_repost, word_markers=word_markers), text
    ) == [bool(expected)]
