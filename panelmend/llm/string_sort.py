"""Sort one bucket of byte strings and compute the longest common prefix (LCP) of adjacent rows."""

import numpy as np
import pyarrow as pa

from panelmend.llm.batches import to_byte_buffer, enumerate_runs

_KEY_DTYPE = np.dtype(">u8")


def to_padded_matrix(strings: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return strings of up to ``width`` bytes as zero-padded matrix rows, and their lengths."""
    data, offsets = to_byte_buffer(strings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), width + -width % _KEY_DTYPE.itemsize), np.uint8)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = data
    return matrix, lengths


def multikey_quicksort(matrix: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a matrix from ``to_padded_matrix``.

    Each unsorted range is three-way partitioned around a pivot's key at the range's depth, and only
    the equal partition advances to the next key. Keys are eight bytes, and all ranges are
    partitioned in one vectorized step.
    """
    keys = matrix.view(_KEY_DTYPE)
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    starts = np.array([0])
    sizes = np.array([len(keys)])
    depths = np.array([0])
    while (unsorted := (sizes > 1) & (depths < keys.shape[1])).any():
        starts = starts[unsorted]
        sizes = sizes[unsorted]
        depths = depths[unsorted]
        range_ids, positions = enumerate_runs(sizes)
        indices = starts[range_ids] + positions
        rows = order[indices]
        row_keys = keys[rows, depths[range_ids]]
        pivot_keys = keys[order[starts + rng.integers(sizes)], depths][range_ids]
        partition_ids = (
            3 * range_ids + (row_keys >= pivot_keys) + (row_keys > pivot_keys)
        )
        order[indices] = rows[np.argsort(partition_ids, kind="stable")]
        counts = np.bincount(partition_ids, minlength=3 * len(sizes)).reshape(-1, 3)
        starts = (starts[:, None] + counts.cumsum(axis=1) - counts).ravel()
        sizes = counts.ravel()
        depths = (depths[:, None] + [0, 1, 0]).ravel()
    return order


def common_prefix_lengths(matrix: np.ndarray) -> np.ndarray:
    """Return each row's LCP with the previous row in bytes, or the full width for the first row."""
    mismatches = matrix[1:] != matrix[:-1]
    width = matrix.shape[1]
    return np.concatenate(
        [[width], np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), width)]
    )
