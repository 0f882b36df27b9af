"""Sparse-dense matrix multiplication using only NumPy.

Rows of similar length are grouped into a *band* and zero-padded to equal length, as in the sliced ELLPACK format. A
product then takes one gather and one batched multiplication per band, regardless of the number of dense columns.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from postlens.plans.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# One (column indices, values) pair per band.
Bands = list[tuple[np.ndarray, np.ndarray]]


def build_row_bands(
    rows: np.ndarray, columns: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, Bands]:
    """Group COO entries by row. Return the distinct row IDs sorted by length then ID, their lengths and the bands."""
    row_order = np.argsort(rows, kind="stable")
    row_ids, starts, lengths = np.unique(
        rows[row_order], return_index=True, return_counts=True
    )
    length_order = np.argsort(lengths, kind="stable")
    row_ids = row_ids[length_order]
    starts = starts[length_order]
    lengths = lengths[length_order]
    boundaries = np.flatnonzero(
        np.diff(np.ceil(np.log2(lengths)), prepend=-1, append=-1)
    )
    bands = []
    for first, end in pairwise(boundaries):
        offsets = np.arange(lengths[end - 1])
        valid_mask = offsets < lengths[first:end, None]
        entry_indices = row_order[starts[first:end, None] + offsets * valid_mask]
        bands.append(
            (
                columns[entry_indices].astype(np.int32),
                (values[entry_indices] * valid_mask).astype(np.float32),
            )
        )
    return row_ids, lengths, bands


def times(bands: Bands, dense: np.ndarray, squared: bool = False) -> np.ndarray:
    """Multiply the sparse matrix by ``dense``, first squaring its values element-wise if ``squared`` is set."""
    products = [
        (values * values if squared else values)[:, None] @ dense.take(columns, axis=0)
        for columns, values in bands
    ]
    return np.concatenate(products)[:, 0]


def cells(bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of all non-padding entries (COO format)."""
    lengths = np.concatenate([np.count_nonzero(values, axis=1) for _, values in bands])
    columns, values = (
        np.concatenate([band[i][band[1] != 0] for band in bands]) for i in (0, 1)
    )
    return np.repeat(np.arange(len(lengths)), lengths), columns, values
