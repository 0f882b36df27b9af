"""Vectorized helpers for processing Arrow text batches in a task without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps
from itertools import pairwise, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Word separator sets: ASCII whitespace, or every non-alphanumeric ASCII character.
WHITESPACE = b" \t\n\x0b\x0c\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SLICE_BYTES = 4 << 20
_LOWERCASE_TABLE = bytes(range(256)).lower()


def releases_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to release unused memory to the OS after each result and on completion.

    Spark reuses Python workers across tasks, so they would otherwise stay at their peak memory usage.
    """

    @wraps(task)
    def wrapper(batches):
        for result in task(batches):
            yield result
            _release_memory()
        _release_memory()

    return wrapper


def _release_memory() -> None:
    """Release unused memory held by Arrow's default allocator and by the system allocator, which NumPy uses."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def iter_slices(values: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of a string or binary array, each about ``slice_bytes``, without splitting a value."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    split_points = np.linspace(
        0, offsets[-1], max(1, round(offsets[-1] / slice_bytes)), endpoint=False
    )
    return starmap(
        slice,
        pairwise(
            sorted({*np.searchsorted(offsets, split_points).tolist(), len(values)})
        ),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_sorted_positions(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``sorted_values``, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_values, values).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_binary_array(
    data: np.ndarray | bytes, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a large string or large binary array from ``data`` and its value ``offsets``."""
    return pa.Array.from_buffers(
        data_type, len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from flat ``values`` and list ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array with the given arrays as its fields."""
    return pa.record_batch(fields).to_struct_array()


@dataclass(frozen=True)
class TokenizedTexts:
    """The dictionary-encoded words of a batch of texts, in order, with A-Z lowercased unless ``keep_case`` is set.

    Word ``i`` is ``distinct[codes[i]]``, and text ``t`` has the words from ``bounds[t]`` up to ``bounds[t + 1]``.
    ``starts`` and ``ends`` are offsets into the bytes returned by :func:`unpack_binary_array`.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes, keep_case: bool = False
    ) -> TokenizedTexts:
        """Split ``texts`` into words on the given ASCII separators."""
        data, text_offsets = unpack_binary_array(texts)
        raw = data.tobytes()
        is_word_byte = np.frombuffer(
            raw.translate(bytes(code not in separators for code in range(256))), bool
        )
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        word_bytes = raw.translate(None if keep_case else _LOWERCASE_TABLE, separators)
        words = pack_binary_array(
            word_bytes, lengths_to_offsets(ends - starts), pa.large_string()
        )
        encoded = words.dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, text_offsets),
            starts,
            ends,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


class BoundedCache:
    """A memory-bounded cache that calls an expensive vectorized string function only on cache misses.

    Entries are held in ``store``. A worker retains a broadcast value for as long as its tasks use it, so a store
    inside a broadcast lets each task reuse the entries of earlier tasks. Losing the store only affects performance.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        max_bytes: int = 32 << 20,
        store: dict | None = None,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._store = {} if store is None else store

    def __call__(self, strings: pa.Array) -> pa.Array:
        """Return the function's result for each of ``strings``."""
        keys, results = self._store.get("entries") or (
            strings[:0],
            self._compute(strings[:0]),
        )
        if keys.nbytes + results.nbytes > self._max_bytes:
            # Evict the newer half, because frequent strings tend to be cached early.
            keys, results = keys[: len(keys) // 2], results[: len(keys) // 2]
        # Build the hash table on the batch, which has far fewer distinct strings than the cache.
        encoded = strings.dictionary_encode()
        codes = pc.index_in(keys, encoded.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(encoded.dictionary), -1)
        cache_indices[codes[codes >= 0]] = np.flatnonzero(codes >= 0)
        if len(misses := encoded.dictionary.filter(cache_indices < 0)):
            cache_indices[cache_indices < 0] = len(keys) + np.arange(len(misses))
            keys = pa.concat_arrays([keys, misses])
            results = pa.concat_arrays([results, self._compute(misses)])
            self._store["entries"] = keys, results
        return results.take(cache_indices).take(encoded.indices)
