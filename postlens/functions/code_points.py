"""Java regex character classes that do not depend on the JVM's Unicode version.

Java 17 only supports Unicode 13, so its ``\\p{L}`` misses newer letters and two clusters can clean the same text
differently. These classes list explicit code point ranges, taken from the Python interpreter that builds the plan.
"""

import sys
from collections.abc import Callable, Sequence
from math import ceil

import numpy as np

CodePointRange = tuple[int, int]

_ASCII_END = 0x80
_BRANCHING_FACTOR = 4


def find_code_point_ranges(
    predicate: Callable[[np.ndarray], np.ndarray],
) -> list[CodePointRange]:
    """Return the inclusive ranges of code points that satisfy a NumPy string predicate."""
    mask = predicate(np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1"))
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(
        -1, 2
    )
    return [(start, end - 1) for start, end in boundaries.tolist()]


def build_char_class_body(ranges: Sequence[CodePointRange]) -> str:
    """Build a character class body, without brackets, from ascending ``ranges`` that contain no ASCII punctuation.

    Java tests the members of a class sequentially, so ASCII ranges come first, starting with lowercase letters, and
    the hundreds of remaining ranges are nested as a search tree.
    """
    ascii_ranges = [bounds for bounds in ranges if bounds[0] < _ASCII_END]
    return "".join(map(_format_range, reversed(ascii_ranges))) + _build_search_tree(
        ranges[len(ascii_ranges) :]
    )


def _format_range(own: CodePointRange) -> str:
    return "-".join(map(chr, own))


def _build_search_tree(ranges: Sequence[CodePointRange]) -> str:
    if len(ranges) < _BRANCHING_FACTOR:
        return "".join(map(_format_range, ranges))
    chunk_size = ceil(len(ranges) / _BRANCHING_FACTOR)
    branches = "".join(
        _build_search_tree(ranges[i : i + chunk_size])
        for i in range(0, len(ranges), chunk_size)
    )
    return f"[{_format_range((ranges[0][0], ranges[-1][1]))}&&[{branches}]]"
