"""Tests for stop word removal and lemmatization, with and without broadcasting the word lists."""

import sys

import pytest
from hypothesis import given
from hypothesis import strategies as st

from postlens.operators import stop_words
from postlens.operators.lexicon import NOUN_SUFFIX_RULES, Lexicon, build_lemma_table
from tests.support import create_df, rows

NOUNS = "shark city goose box church wolf fireman glass glasses the".split()
STEMS = ("", "a", "é")
WORD_FORMS = [
    stem + suffix
    for stem in STEMS
    for rule in NOUN_SUFFIX_RULES
    for suffix in (*rule, rule[0][:-1])
    if stem + suffix
]


def lexicon(
    spark, stop_list=("the", "boxes"), nouns=NOUNS, exceptions=(("geese", "goose"),)
):
    return Lexicon.of(
        create_df(spark, "word string", zip(stop_list)),
        create_df(spark, "lemma string", zip(nouns)),
        create_df(spark, "form string, lemma string", exceptions),
    )


def lemmatize_texts(spark, lemmatizer, texts, extra=()):
    df = create_df(spark, "i int, text string", enumerate(texts))
    return [text for _, text in rows(lemmatizer.lemmatize(df, "text", extra))]


def test_lemmatize_preserves_token_order_and_duplicates(spark, either_join):
    cases = {
        "sharks cities geese churches wolves firemen sharks": "shark city goose church wolf fireman shark",
        "glasses glass Sharks sharks! running": "glass glass Sharks sharks! running",
        "The the the, boxes thes ...": "The the, the",
        "the": "",
        " \t": "",
        None: "",
    }
    assert lemmatize_texts(spark, lexicon(spark), cases, extra=["..."]) == list(
        cases.values()
    )


def test_lemmatize_splits_on_all_unicode_whitespace(spark, either_join):
    whitespace_chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode + 1)
        if chr(code_point).isspace()
    ]
    text = "x".join(["", *whitespace_chars, "​᠎"])
    assert lemmatize_texts(spark, lexicon(spark), [text]) == [" ".join(text.split())]


def test_lemmatize_with_empty_word_lists(spark):
    assert lemmatize_texts(spark, lexicon(spark, (), (), ()), [" two  sharks "]) == [
        "two sharks"
    ]


@given(
    st.sets(st.sampled_from(WORD_FORMS), min_size=15),
    st.lists(st.tuples(*[st.sampled_from(WORD_FORMS)] * 2), min_size=8),
)
def test_lemma_table_matches_reference_implementation(spark, nouns, exceptions):
    def lemmatize_token(token):
        exception_lemmas = [lemma for form, lemma in exceptions if form == token]
        rule_lemmas = [
            token.removesuffix(suffix) + singular
            for suffix, singular in NOUN_SUFFIX_RULES
            if token.endswith(suffix)
        ]
        candidates = nouns.intersection([token, *(exception_lemmas or rule_lemmas)])
        return min(
            candidates,
            key=lambda lemma: (len(lemma), lemma != token, lemma),
            default=token,
        )

    lemmas_df = build_lemma_table(
        create_df(spark, "lemma string", zip(nouns)),
        create_df(spark, "form string, lemma string", exceptions),
    )
    lemmas = dict(rows(lemmas_df))
    assert lemmas == {
        token: lemmatize_token(token)
        for token in {*WORD_FORMS, *lemmas}
        if lemmatize_token(token) != token
    }


@pytest.mark.parametrize("listed", [["the", "the", "it's"], []])
def test_remove_stop_words_drops_only_exact_matches(spark, either_join, listed):
    records = [
        (1, ["The", "storm", "the", "storm", "the,", "it's"]),
        (2, ["the"]),
        (3, []),
    ]
    df = create_df(spark, "i int, tokens array<string>", records)
    filtered_df = stop_words.remove_stop_words(
        df, "tokens", create_df(spark, "word string", zip(listed))
    )
    assert rows(filtered_df) == [
        (i, [token for token in tokens if token not in listed]) for i, tokens in records
    ]


def test_builtin_stop_words_can_be_extended(spark):
    words = rows(
        stop_words.extend_stop_words(
            stop_words.builtin_stop_words(spark, ["english", "german"])
        )
    )
    assert {("the", "english"), ("die", "german"), ("...", None), ('"', None)} <= set(
        words
    )
    assert sum(lang is None for _, lang in words) == 13
