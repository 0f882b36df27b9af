"""Pre-tokenize texts into the words that byte-level BPE encodes independently.

The default split pattern depends almost entirely on the character classes of adjacent characters, so it is vectorized
over a whole batch. Any other pattern falls back to regex matching on each text.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from postlens.llm.batches import (
    lengths_to_offsets,
    pack_binary_array,
    iter_slices,
    unpack_binary_array,
)
from postlens.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# The published pre-tokenization regex for the 50k byte-level vocabularies, and the contractions it matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]


def make_splitter(pattern: str = SPLIT_PATTERN) -> Splitter:
    """Build a function that returns a flat array of all ``pattern`` matches and each text's offsets into it.

    Null or empty texts produce no words.
    """
    if pattern == SPLIT_PATTERN:
        return partial(_split_by_classes, _character_classes())
    return partial(_split_by_pattern, regex.compile(pattern))


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to character class.

    The set of letters depends on the Unicode version, so the classes are derived from tiktoken's own regex engine:
    with a vocabulary of single bytes, it encodes exactly the characters that match the pattern.
    """
    characters = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}"),
        (_NUMBER, r"\p{N}"),
        (_SPACE, r"\s"),
    ):
        encoding = tiktoken.Encoding(
            "classes", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        classes[_decode_code_points(bytes(encoding.encode_ordinary(characters)))] = (
            char_class
        )
    return classes


def _decode_code_points(data: bytes | np.ndarray) -> np.ndarray:
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")


def _split_by_classes(
    classes: np.ndarray, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    data, text_offsets = unpack_binary_array(texts)
    code_points = _decode_code_points(data)
    char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
    char_classes = classes[code_points]
    text_starts = np.searchsorted(char_offsets, text_offsets)
    # Both masks have one entry for the position before each character, plus one for the end.
    is_text_boundary, is_word_boundary = np.zeros((2, len(char_offsets)), bool)
    is_text_boundary[text_starts] = True

    # Words are runs of one character class. The last whitespace character before a word is split from its run,
    # and becomes the word's prefix if it is a space.
    is_word_boundary[1:-1] = (char_classes[1:] != char_classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_boundary[:-2] |= (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_text_boundary[1:-1]
    )
    is_word_boundary |= is_text_boundary

    apostrophes = np.flatnonzero(is_word_boundary[:-1] & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        starts = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            starts = starts[~is_text_boundary[starts + offset]]
            starts = starts[code_points[starts + offset] == ord(letter)]
        is_word_boundary[starts + 1], is_word_boundary[starts + len(contraction)] = (
            False,
            True,
        )

    word_offsets = char_offsets[is_word_boundary]
    return pack_binary_array(data, word_offsets, pa.large_string()), np.searchsorted(
        word_offsets, text_offsets
    )


def _split_by_pattern(
    pattern: regex.Pattern, texts: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    words, counts = [], []
    # Process small chunks so that the live Python strings fit in the CPU cache.
    for chunk in iter_slices(texts, 32 << 10):
        matches = [
            [match[0] for match in pattern.finditer(text or "") if match[0]]
            for text in texts[chunk].to_pylist()
        ]
        counts.extend(map(len, matches))
        words.append(pa.array(chain.from_iterable(matches), pa.large_string()))
    return pa.chunked_array(
        words, pa.large_string()
    ).combine_chunks(), lengths_to_offsets(counts)
