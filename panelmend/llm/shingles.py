"""Hash the word shingles (n-grams) of texts.

Texts are split on ASCII whitespace, and only A-Z are lowercased. A shingle is ``width`` consecutive
words, and duplicates are preserved. A text with fewer words produces one shingle containing all of
them, and a text that is null or has no words produces none.
"""

import re
from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from panelmend.llm.batches import enumerate_runs, list_offsets, sizes_to_offsets

# Matches the seed of Spark's ``xxhash64``.
HASH_SEED = 42

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Tokenize long texts in chunks of about 1 MiB that end on a word boundary.
_WORD_CHUNK_PATTERN = re.compile(rb".{1,1048576}\S*", re.DOTALL)


def shingle_hashes(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield one array per text with the XXH64 hash of each space-joined shingle."""
    for text in texts.cast(pa.large_binary()).fill_null(b"").to_pylist():
        chunk_hashes, words = [], []
        for chunk in _WORD_CHUNK_PATTERN.finditer(text):
            words = words[max(0, len(words) - width + 1) :] + chunk[0].lower().split()
            if len(words) >= width:
                chunk_hashes.append(
                    _hash_shingles(
                        zip(*(words[n:] for n in range(width)), strict=False)
                    )
                )
        yield (
            np.concatenate(chunk_hashes)
            if chunk_hashes
            else _hash_shingles([words] if words else [])
        )


def rolling_shingle_hashes(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit rolling hash of every shingle, and each text's offset into the hashes.

    Only distinct words are hashed individually, so this is faster than ``shingle_hashes`` when no
    specific hash function is required.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().cast(pa.large_binary()).dictionary_encode()
    distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
    distinct_hashes = np.fromiter(map(xxh64_intdigest, distinct_words), np.uint64)
    word_hashes = distinct_hashes[words.indices.to_numpy()[is_word]]
    offsets = sizes_to_offsets(is_word)[list_offsets(tokens)]

    # Zero-pad each text to complete a short text's only shingle and keep shingles within one text.
    padded_hashes = np.insert(word_hashes, np.repeat(offsets[1:], width), 0)
    rolling_hashes = np.zeros(len(padded_hashes) - width, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes + padded_hashes[shift : shift + len(rolling_hashes)]
        ) * _ODD_MULTIPLIER
    counts = np.maximum(np.diff(offsets) - width + 1, np.diff(offsets) > 0)
    rows, positions = enumerate_runs(counts)
    return rolling_hashes[offsets[rows] + width * rows + positions], sizes_to_offsets(
        counts
    )


def _hash_shingles(shingles: Iterable[Iterable[bytes]]) -> np.ndarray:
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
