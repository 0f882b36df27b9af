"""A common interface to ``tokenizers`` and ``sentencepiece`` for counting tokens and finding safe split points."""

from __future__ import annotations

import json
import os
from bisect import bisect_left, bisect_right
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from string import ascii_letters

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from postlens.errors import InputError
from postlens.llm.batches import (
    BoundedCache,
    lengths_to_offsets,
    pack_binary_array,
    iter_slices,
    unpack_binary_array,
)
from postlens.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# An encoding takes over 100 bytes per token, so text is encoded in small batches.
_ENCODE_BATCH_BYTES = 64 << 10
# Number of characters after a word that the pre-tokenizer pattern may inspect, as in "'ll".
_LOOKAHEAD = 4
_WORD_START_MARKER = "▁"
_SPACES, _STOPS = " \n", ",.;:!?"


@dataclass(frozen=True)
class WordSpan:
    """A span of tokens that depends only on the characters from ``start`` to ``end``."""

    start: int
    end: int
    ids: tuple[int, ...]
    tokens_before: int


def _words(
    word_ids: list[int],
    token_ids: list[int],
    get_offsets: Callable[[int], tuple[int, int]],
    head: int,
    tail: int,
) -> list[WordSpan]:
    """Return the words that start before ``head`` or at or after ``tail``, given each token's ascending word id."""

    def get_word_start(token_index: int) -> int:
        return get_offsets(bisect_left(word_ids, word_ids[token_index]))[0]

    words, first_token = [], 0
    while first_token < len(token_ids):
        if head <= (start := get_offsets(first_token)[0]) < tail:
            first_token = bisect_left(
                range(len(token_ids)), tail, first_token + 1, key=get_word_start
            )
        else:
            stop_token = bisect_right(word_ids, word_ids[first_token], first_token)
            words.append(
                WordSpan(
                    start,
                    get_offsets(stop_token - 1)[1],
                    tuple(token_ids[first_token:stop_token]),
                    first_token,
                )
            )
            first_token = stop_token
    return words


def _byte_membership_mask(data: np.ndarray, characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))[data]


class JsonTokenizer:
    """Wrapper for a ``tokenizers`` JSON file that disables truncation, padding and special token insertion."""

    def __init__(self, content: bytes) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        # A post-processor only adds special tokens and trims offsets, and neither is wanted.
        config = json.loads(content) | {
            "post_processor": None,
            "truncation": None,
            "padding": None,
        }
        self._library = Tokenizer.from_str(json.dumps(config))
        added_tokens = config.get("added_tokens") or []
        pre_tokenizer = config.get("pre_tokenizer") or {}
        self.reach = _LOOKAHEAD + max(
            (len(token["content"]) for token in added_tokens), default=0
        )
        can_count_by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            # A prefix space would be added to every separately encoded word, not just to the start of the text.
            and not pre_tokenizer.get("add_prefix_space", True)
            and not config.get("normalizer")
            and not any(
                set(token["content"]) & set(_SPACES + _STOPS) or token["rstrip"]
                for token in added_tokens
            )
        )
        self._count_words = (
            BoundedCache(self._count_whole) if can_count_by_word else None
        )

    def _count_whole(self, texts: pa.Array) -> pa.Array:
        counts = []
        for row_slice in iter_slices(texts, _ENCODE_BATCH_BYTES):
            strings = (
                texts[row_slice].fill_null("").to_numpy(zero_copy_only=False).tolist()
            )
            counts.extend(
                map(
                    len,
                    self._library.encode_batch_fast(strings, add_special_tokens=False),
                )
            )
        return pa.array(counts, pa.int64())

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text.

        The byte-level pre-tokenizer always splits between a visible character and whitespace, and between a letter
        and punctuation. Unless it adds a prefix space, counts can therefore be cached per word, so that a repeated
        word is encoded only once.
        """
        if self._count_words is None:
            return self._count_whole(texts).to_numpy()
        data, text_offsets = unpack_binary_array(texts)
        is_visible = (data > 0x20) & (data < 0x7F)
        # Include the second byte of characters from U+00C0 to U+07FF, a range that contains no whitespace.
        is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & _byte_membership_mask(data[1:], _SPACES)
        is_boundary[1:-1] |= _byte_membership_mask(
            data[:-1], ascii_letters
        ) & _byte_membership_mask(data[1:], _STOPS)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        token_offsets = lengths_to_offsets(
            self._count_words(
                pack_binary_array(data, word_offsets, pa.large_string())
            ).to_numpy()
        )
        return np.diff(token_offsets[np.searchsorted(word_offsets, text_offsets)])

    def encode_edges(
        self, text: str, head: int, tail: int
    ) -> tuple[int, list[WordSpan]]:
        """Return the token count of ``text`` and the words that start before ``head`` or at or after ``tail``."""
        encoding = self._library.encode(text, add_special_tokens=False)
        return len(encoding), _words(
            encoding.word_ids, encoding.ids, encoding.token_to_chars, head, tail
        )


class SentencePieceTokenizer:
    """Wrapper for a ``sentencepiece`` model that encodes without BOS and EOS tokens."""

    def __init__(self, content: bytes) -> None:
        self._library = SentencePieceProcessor(model_proto=content)
        pieces = self._library.id_to_piece(list(range(self._library.get_piece_size())))
        self.reach = max(map(len, pieces))
        # If any piece spans a word boundary, no split point is provably safe, so each text is treated as one word.
        is_separable = not any(
            _WORD_START_MARKER in piece.lstrip(_WORD_START_MARKER) for piece in pieces
        )
        self._opens = np.array(
            [is_separable and piece.startswith(_WORD_START_MARKER) for piece in pieces]
        )
        self._blank = np.array([piece.endswith(_WORD_START_MARKER) for piece in pieces])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.array(
            [len(self._library.encode(text or "")) for text in texts.to_pylist()],
            np.int64,
        )

    def encode_edges(
        self, text: str, head: int, tail: int
    ) -> tuple[int, list[WordSpan]]:
        """Return the token count of ``text`` and the words that start before ``head`` or at or after ``tail``."""
        encoding = self._library.encode(text, out_type="offset_mapping")
        token_ids = encoding["ids"]
        is_word_start = self._opens[token_ids]
        is_word_start[1:] &= ~self._blank[token_ids[:-1]]
        return len(token_ids), _words(
            np.cumsum(is_word_start).tolist(),
            token_ids,
            encoding["offsets"].__getitem__,
            head,
            tail,
        )


TokenizerLoader = Callable[[], JsonTokenizer | SentencePieceTokenizer]


def broadcast_tokenizer(spark: SparkSession, path: str | Path) -> TokenizerLoader:
    """Broadcast a tokenizer file and return a function that tasks call to load the tokenizer.

    Each worker parses the file once and caches the tokenizer, along with its per-word counts, in the broadcast value.
    """
    tokenizer_cls = {".json": JsonTokenizer, ".model": SentencePieceTokenizer}.get(
        Path(path).suffix
    )
    if tokenizer_cls is None:
        raise InputError(
            f"{path} is neither a tokenizers file (.json) nor a sentencepiece model (.model)"
        )
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def load_tokenizer() -> JsonTokenizer | SentencePieceTokenizer:
        if "opened" not in broadcast.value:
            broadcast.value["opened"] = tokenizer_cls(broadcast.value["content"])
        return broadcast.value["opened"]

    return load_tokenizer
