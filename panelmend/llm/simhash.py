"""Near-duplicate detection by SimHash, with pigeonring filtering.

The 64 bits of a fingerprint form a ring of eight segments. If two fingerprints differ in at most
``d`` bits, some segment starts a chain in which the first ``n`` segments differ in at most
``n * d / 8`` bits, for every ``n`` (Qin and Xiao, "Pigeonring", 2018). The leading segments whose
threshold is below one bit form the join key, the rest of the chain prunes candidate pairs, and only
the remaining pairs get the full Hamming distance check.

Fingerprints are deduplicated before the join. A skewed bucket is split by extending its join key
along the chain, once for each combination of segments allowed to differ, so no pair is missed.
"""

import operator
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    expr,
    lit,
    posexplode,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from panelmend.llm.batches import map_column
from panelmend.llm.components import (
    connected_components,
    with_representatives,
    with_roots,
)
from panelmend.llm.frames import (
    document_key,
    unique_column_name,
    aggregate_by_key,
    checkpoint_and_cleanup,
)
from panelmend.llm.shingles import shingle_hashes

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

# Buckets with more distinct fingerprints than this are split.
LARGE_BUCKET_THRESHOLD = 32

_BITS, _SEGMENTS = 64, 8
_SEGMENT_BITS = _BITS // _SEGMENTS
_VOTE_BATCH_SIZE = 1 << 15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bitwise majority of a text's ``shingle_hashes``.

    Tied bits are 0, and a text with no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    return map_column(
        partial(_compute_fingerprints, width=shingle_words), "bigint", text
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``(doc_id, fingerprint, component_id)`` for each row.

    ``component_id`` is the smallest id in the row's connected component. Null ids are skipped, so
    it is null only if every id in the component is null. Texts are never truncated. Null texts and
    texts with no words have fingerprint 0 and are matched like any other. Duplicate rows are
    preserved. Columns other than ``doc_id`` and ``text`` are ignored, and empty input produces an
    empty result.
    """
    clustered = _cluster_documents(docs, shingle_words, max_distance)
    return clustered.select(
        "key.doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept (nulls last). Ties are broken by the smallest text
    hash, then by the smallest hash of the whole row.
    """
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_place")
    representatives = _cluster_documents(docs, shingle_words, max_distance).filter(
        col("key") == col("leader")
    )
    keyed = docs.withColumn(key_col, document_key())
    representative_docs = keyed.join(
        representatives.select(col("key").alias(key_col)), key_col, "left_semi"
    )
    dedup_window = Window.partitionBy(key_col).orderBy(rank_col)
    hashed = representative_docs.withColumn(
        rank_col, xxhash64(to_json(struct("*").dropFields("text")))
    )
    ranked = hashed.withColumn(rank_col, row_number().over(dedup_window))
    return ranked.filter(col(rank_col) == 1).drop(key_col, rank_col)


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    large_bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Find all ``(low, high)`` pairs of distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair is returned once per bucket that matches it. ``large_bucket_threshold`` only affects how
    the work is split, not which pairs are found.
    """
    if not 0 <= max_distance < _SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {_SEGMENTS - 1}")
    thresholds = {n: n * max_distance // _SEGMENTS for n in range(1, _SEGMENTS)}
    n_exact = sum(threshold == 0 for threshold in thresholds.values())
    wildcard_segments = combinations(
        range(n_exact, _SEGMENTS - 1), thresholds[_SEGMENTS - 1]
    )
    extended_masks = [
        _mask(range(_SEGMENTS - 1)) - _mask(segments) for segments in wildcard_segments
    ]

    rotations = array(
        *(_rotate_segments(col("fingerprint"), start) for start in range(_SEGMENTS))
    )
    chains = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", posexplode(rotations).alias("start", "ring"))
        .withColumn("head", col("ring").bitwiseAND(_mask(range(n_exact))))
    )
    bucket_sizes = aggregate_by_key(chains, ["start", "head"]).filter(col("count") > 1)
    masks = when(
        col("count") > large_bucket_threshold, _long_array_literal(extended_masks)
    )
    bucketed = (
        chains.join(bucket_sizes, ["start", "head"])
        .withColumn(
            "mask",
            explode(masks.otherwise(_long_array_literal([_mask(range(n_exact))]))),
        )
        .select(
            "fingerprint", "ring", "start", "mask", expr("ring & mask").alias("bucket")
        )
    )

    join_keys = ["start", "mask", "bucket"]
    candidate_pairs = bucketed.toDF("low", "low_ring", *join_keys).join(
        bucketed.toDF("high", "high_ring", *join_keys), join_keys
    )
    diff_bits = col("low_ring").bitwiseXOR(col("high_ring"))
    predicates = [col("low") < col("high")]
    for n, threshold in thresholds.items():
        if threshold > 0:
            predicates.append(
                bit_count(diff_bits.bitwiseAND(_mask(range(n)))) <= threshold
            )
    predicates.append(bit_count(diff_bits) <= max_distance)
    return candidate_pairs.filter(reduce(operator.and_, predicates)).select(
        "low", "high"
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = checkpoint_and_cleanup(
        docs.select(document_key().alias("key"), fingerprint_col)
    )
    components = connected_components(find_hamming_pairs(fingerprints, max_distance))
    return with_representatives(with_roots(fingerprints, components, "fingerprint"))


def _mask(segments) -> int:
    return sum(
        ((1 << _SEGMENT_BITS) - 1) << (_SEGMENT_BITS * segment) for segment in segments
    )


def _long_array_literal(values: list[int]) -> Column:
    return lit(values).cast("array<bigint>")


def _rotate_segments(bits: Column, start: int) -> Column:
    """Rotate ``bits`` right so that segment ``start`` is the least significant."""
    shift = _SEGMENT_BITS * start
    return shiftrightunsigned(bits, shift).bitwiseOR(shiftleft(bits, -shift % _BITS))


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    majority_bits = np.zeros((len(texts), _BITS), bool)
    for row, hashes in enumerate(shingle_hashes(texts, width)):
        votes = np.zeros(_BITS, np.int64)
        for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8)
            )
            votes += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
        majority_bits[row] = 2 * votes > len(hashes)
    return pa.array(np.packbits(majority_bits).view("<i8"))
