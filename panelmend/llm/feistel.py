"""A keyed permutation of ``range(size)`` that each task can evaluate independently."""

import hashlib

import numpy as np

_ROUNDS = 6


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(size)`` determined by ``key``.

    The Feistel network's domain is the smallest even power of two that covers ``size``.
    Out-of-range results are permuted again (cycle-walking), fewer than four times on average.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"only numbers from 0 to {size - 1} can be permuted")
    half_bits = np.uint64(max(1, ((size - 1).bit_length() + 1) // 2))
    half_mask = (np.uint64(1) << half_bits) - np.uint64(1)
    subkeys = np.frombuffer(
        hashlib.shake_128(str(key).encode()).digest(8 * _ROUNDS), "<u8"
    )
    permuted = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        high = permuted[pending] >> half_bits
        low = permuted[pending] & half_mask
        for subkey in subkeys:
            high, low = low, high ^ (_splitmix64_mix(low ^ subkey) & half_mask)
        permuted[pending] = high << half_bits | low
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)


def _splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)
