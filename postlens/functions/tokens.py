"""Tokenizers that split text into arrays of tokens or n-grams. Null text yields an empty array."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substr,
)

from postlens.functions import patterns


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def _pad_with_spaces(text: Column | str) -> Column:
    return concat(lit(" "), text, lit(" "))


def whitespace_tokens(text: Column | str) -> Column:
    """Split on whitespace and return the non-empty tokens in order."""
    return _extract_matches(text, patterns.TOKEN)


def word_terms(text: Column | str) -> Column:
    """Extract lowercased sequences of two or more word characters, in order."""
    return _extract_matches(lower(text), patterns.TERM)


def letter_runs(text: Column | str) -> Column:
    """Extract lowercased sequences of letters, in order."""
    return _extract_matches(lower(text), patterns.LETTER_RUN)


def char_ngrams(text: Column | str, n: int) -> Column:
    """Return every substring of ``n`` code points, including duplicates, in no particular order.

    The text is split into non-overlapping chunks from each of its first ``n`` offsets. This takes linear
    time, whereas one ``substring`` call per position rescans the UTF-8 bytes and is quadratic on long texts.
    """
    return concat(
        *(
            _extract_matches(substr(text, lit(start + 1)), "(?s)" + "." * n)
            for start in range(n)
        )
    )


def char_bigrams(text: Column | str) -> Column:
    """Return the character bigrams of each lowercased, space-padded token, in no particular order."""
    padded_text = regexp_replace(_pad_with_spaces(lower(text)), patterns.SPACE_RUN, " ")
    return char_ngrams(padded_text, 2)


def word_grams(word: Column | str) -> Column:
    """Return the character 1-, 2- and 3-grams of a space-padded word, excluding the padding unigrams."""
    return concat(
        char_ngrams(word, 1),
        char_ngrams(_pad_with_spaces(word), 2),
        char_ngrams(_pad_with_spaces(word), 3),
    )
