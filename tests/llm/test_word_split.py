"""Tests comparing the batch word splitter with direct regex matching."""

from itertools import pairwise, product

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from postlens.llm.word_split import SPLIT_PATTERN, make_splitter
from tests.llm.samples import EDGE_CASE_TEXTS

FRAGMENTS = [*"'  \n\t\x1c\x85\xa0　stmdrevlSé語7²٣.!́\x00😀", "'re", "'ve", "'ll"]


def _words(texts, pattern=SPLIT_PATTERN):
    words, offsets = make_splitter(pattern)(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    words = words.to_pylist()
    return [words[start:stop] for start, stop in pairwise(offsets)]


def _reference_words(texts):
    return [regex.findall(SPLIT_PATTERN, text or "") for text in texts]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=5,
    )
)
def test_matches_regex_without_crossing_text_boundaries(texts):
    assert _words(texts) == _reference_words(texts)


def test_matches_regex_on_exhaustive_short_texts_and_edge_cases():
    texts = [
        "".join(characters)
        for length in range(6)
        for characters in product("' \nls1.", repeat=length)
    ]
    assert _words(texts + EDGE_CASE_TEXTS) == _reference_words(texts + EDGE_CASE_TEXTS)


def test_custom_pattern_returns_full_non_empty_matches():
    assert _words(["ab 12345", None, ""], r"(\d){1,3}|\p{L}*") == [
        ["ab", "123", "45"],
        [],
        [],
    ]
    assert _words([], r"\S+") == []
