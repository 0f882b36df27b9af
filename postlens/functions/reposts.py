"""Predicates that detect reposts from raw text. They never evaluate to null."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, lit

from postlens.functions import patterns


def _build_repost_rules(word_markers: bool) -> dict[str, tuple[str, str]]:
    """Map each rule to ``(prefilter, pattern)``. The prefilter is a cheap-to-find substring of every match."""
    return {
        "marker_handle": (" @", patterns.MARKER_HANDLE),
        "marker_word": (
            ("", patterns.MARKER_AS_WORD)
            if word_markers
            else ("\b", patterns.MARKER_IN_BACKSPACES)
        ),
        "handle_colon": ("@", patterns.HANDLE_COLON),
        "hashtag": ("#", patterns.REPOST_HASHTAG),
        "via": (" @", patterns.VIA_HANDLE),
    }


def _matches_with_prefilter(text: Column | str, prefilter: str, pattern: str) -> Column:
    non_null_text = coalesce(text, lit(""))
    return non_null_text.contains(prefilter) & non_null_text.rlike(pattern)


def build_repost_predicates(
    text: Column | str, word_markers: bool = False
) -> dict[str, Column]:
    """Return one predicate per repost rule, in the order the rules are applied.

    Rules are case-sensitive and match inside longer words, so "airport @gate" is a match. A marker
    without a handle matches only between two backspace characters. If ``word_markers`` is set, it
    matches wherever it appears as a standalone word.
    """
    return {
        name: _matches_with_prefilter(text, *rule)
        for name, rule in _build_repost_rules(word_markers).items()
    }


def is_repost(text: Column | str, word_markers: bool = False) -> Column:
    """Return whether any rule from :func:`build_repost_predicates` matches."""
    return greatest(*build_repost_predicates(text, word_markers).values())


def has_marker_word(text: Column | str) -> Column:
    """Return whether a repost marker such as ``RT`` appears as a standalone word."""
    return _matches_with_prefilter(text, "", patterns.MARKER_AS_WORD)
