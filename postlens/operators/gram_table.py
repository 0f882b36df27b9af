"""Dense matrix of language profiles, used to score batches of texts locally on each executor."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from postlens.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Scores within this tolerance of the maximum count as ties, which are broken by the smallest language code.
TIE_TOLERANCE = 1e-9
_CODE_POINT_BITS = 21


@dataclass(frozen=True)
class NgramTable:
    """N-gram ``log_probs`` with one row per language in ``codes`` and one column per n-gram in ``keys``, both sorted."""

    codes: pa.Array
    keys: np.ndarray
    log_probs: np.ndarray

    @staticmethod
    def bytes_for(counts: pa.Table) -> int:
        """Return the size in bytes of the table that :meth:`of` would build."""
        n_languages, n_grams = (
            pc.count_distinct(counts[name]).as_py() for name in ("lang", "gram")
        )
        return 8 * (n_languages + 1) * n_grams

    @classmethod
    def of(cls, counts: pa.Table) -> NgramTable:
        """Build add-one smoothed profiles from a non-empty table of ``(lang, gram, n)`` counts."""
        codes = pc.unique(counts["lang"]).sort()
        code_points = (
            np.array(counts["gram"].to_pylist(), "U3")
            .view(np.uint32)
            .reshape(-1, 3)
            .astype(np.int64)
        )
        keys, column_indices = np.unique(_key(*code_points.T), return_inverse=True)
        smoothed = np.ones((len(codes), len(keys)))
        smoothed[
            pc.index_in(counts["lang"], codes).to_numpy(), column_indices
        ] += counts["n"].to_numpy()
        return cls(codes, keys, np.log(smoothed / smoothed.sum(axis=1, keepdims=True)))

    def languages(self, texts: pa.ListArray) -> pa.Array:
        """Return the most likely language for each list of words, or null if it has no known n-grams."""
        encoded = texts.flatten().dictionary_encode()
        word_indices = encoded.indices.to_numpy()
        text_indices = pc.list_parent_indices(texts).to_numpy()
        ngram_word_indices, column_indices = self._known_grams(
            encoded.dictionary.to_pylist()
        )

        def sum_per_text(ngram_weights: np.ndarray | None) -> np.ndarray:
            word_sums = np.bincount(
                ngram_word_indices, ngram_weights, len(encoded.dictionary)
            )
            return np.bincount(text_indices, word_sums[word_indices], len(texts))

        scores = np.array(
            [sum_per_text(profile[column_indices]) for profile in self.log_probs]
        )
        best_indices = np.argmax(scores.max(axis=0) - scores <= TIE_TOLERANCE, axis=0)
        return self.codes.take(pa.array(best_indices, mask=sum_per_text(None) == 0))

    def _known_grams(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and column index of each known n-gram occurrence in the space-padded ``words``."""
        chars = np.frombuffer(
            " ".join(["", *words, ""]).encode("utf-32-le"), "<u4"
        ).astype(np.int64)
        is_letter = chars != ord(" ")
        char_to_word = np.cumsum(~is_letter) - 1
        is_mid_letter = is_letter[1:-1]
        unigrams = _key(chars[is_letter])
        bigrams = _key(chars[:-1], chars[1:])
        keys = np.concatenate(
            [unigrams, bigrams, _key(chars[:-2], chars[1:-1], chars[2:])[is_mid_letter]]
        )
        word_indices = np.concatenate(
            [
                char_to_word[is_letter],
                char_to_word[:-1],
                char_to_word[:-2][is_mid_letter],
            ]
        )
        column_indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        is_known = self.keys[column_indices] == keys
        return word_indices[is_known], column_indices[is_known]


def _key(
    first: np.ndarray, second: np.ndarray | int = 0, third: np.ndarray | int = 0
) -> np.ndarray:
    """Pack up to three code points into a single integer key."""
    return (first << _CODE_POINT_BITS | second) << _CODE_POINT_BITS | third
