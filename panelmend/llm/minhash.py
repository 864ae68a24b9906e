"""MinHash fingerprinting and near-duplicate detection with locality-sensitive hashing (LSH).

A signature holds the minimum hash of a text's shingles under each of many universal hash functions.
Texts whose signatures match on an entire band share a bucket. Two texts in a bucket are linked if
the exact Jaccard similarity of their shingle sets meets the threshold.

Buckets are never expanded into all pairs. Identical texts are deduplicated first. Each text is then
compared with its bucket's most central member, which resolves a near-duplicate group of any size.
Buckets that still span multiple groups are resolved exactly by prefix filtering (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    md5,
    row_number,
    size,
    struct,
    substring,
    try_divide,
    unhex,
    xxhash64,
)

from panelmend.llm.batches import binary_array, list_array, map_column, sizes_to_offsets
from panelmend.llm.components import (
    connected_components,
    with_representatives,
    with_roots,
)
from panelmend.llm.frames import (
    Store,
    document_key,
    unique_column_name,
    aggregate_by_key,
    scratch_tables,
    checkpoint_and_cleanup,
)
from panelmend.llm.shingles import rolling_shingle_hashes
from panelmend.operators.skew import semi_join_groups

MIN_SIMILARITY = 0.8

_SIGNATURE_DTYPE = np.dtype(">u4")
_HALF_BITS = np.uint64(32)

# Small enough for a batch to stay in the CPU cache while all hash functions are applied.
_SHINGLE_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters. By default, 99.995% of pairs with similarity 0.8 share a band.

    Attributes:
        shingle_words: number of words per shingle; see ``shingles`` for tokenization.
        bands: number of bands per signature.
        band_values: number of hash functions per band.
        seed: random seed for the hash functions.
    """

    shingle_words: int = 5
    bands: int = 25
    band_values: int = 5
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_values) < 1:
            raise ValueError("shingle_words, bands and band_values must be at least 1")

    def signature(self, text: Column | str) -> Column:
        """Compute a signature over all shingles of the full text, at four bytes per hash function.

        Identical texts share a signature, as do all texts without words, including nulls.
        """
        return map_column(
            lambda texts: _pack_signatures(self._signatures(texts)), "binary", text
        )

    def compare(self, text: Column | str, *others: Column | str) -> Column:
        """Return arrays of the texts' ``signatures`` and their ``likeness`` to the first text.

        ``likeness`` is the fraction of matching signature values and estimates Jaccard similarity.
        """
        schema = "signatures array<binary>, likeness array<double>"
        return map_column(self._compared, schema, text, *others)

    def buckets(self, signature: Column | str) -> Column:
        """Hash each band of a signature to an LSH bucket."""
        band_bytes = self.band_values * _SIGNATURE_DTYPE.itemsize
        bands = (
            substring(signature, n * band_bytes + 1, band_bytes)
            for n in range(self.bands)
        )
        return array(*(xxhash64(lit(n), band) for n, band in enumerate(bands)))

    def shingle_set(self, text: Column | str) -> Column:
        """Return the distinct 64-bit hashes of a text's shingles."""
        return map_column(self._shingle_sets, "array<bigint>", text)

    def _signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute signatures by multiply-add hashing: odd ``a`` makes ``a * x + b`` permute uint32."""
        encoded = texts.fill_null("").dictionary_encode()
        hashes, offsets = rolling_shingle_hashes(encoded.dictionary, self.shingle_words)
        coeffs = np.random.PCG64(self.seed).random_raw(
            (self.bands * self.band_values, 2)
        )
        min_hashes = np.full(
            (len(coeffs), len(offsets) - 1), np.iinfo(np.uint32).max, np.uint32
        )
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            batch = (hashes[start : start + _SHINGLE_BATCH_SIZE] >> _HALF_BITS).astype(
                np.uint32
            )
            bounds = (offsets - start).clip(0, len(batch))
            rows = np.flatnonzero(np.diff(bounds))
            permuted = (batch * (a | 1) + b for a, b in coeffs.astype(np.uint32))
            batch_mins = [
                np.minimum.reduceat(values, bounds[rows]) for values in permuted
            ]
            min_hashes[:, rows] = np.minimum(min_hashes[:, rows], batch_mins)
        return min_hashes.T[encoded.indices.to_numpy()]

    def _compared(self, *text_arrays: pa.Array) -> pa.Array:
        all_signatures = self._signatures(pa.concat_arrays(text_arrays))
        signatures = np.stack(np.split(all_signatures, len(text_arrays)), axis=1)
        similarity = (signatures == signatures[:, :1]).mean(axis=2)
        offsets = np.arange(len(signatures) + 1) * len(text_arrays)
        fields = [
            list_array(_pack_signatures(signatures), offsets),
            list_array(similarity.ravel(), offsets),
        ]
        return pa.StructArray.from_arrays(fields, ["signatures", "likeness"])

    def _shingle_sets(self, texts: pa.Array) -> pa.Array:
        hashes, offsets = rolling_shingle_hashes(texts, self.shingle_words)
        sets = [
            np.unique_counts(text_hashes).values
            for text_hashes in np.split(hashes, offsets[1:-1])
        ]
        return list_array(
            np.concatenate(sets).view(np.int64), sizes_to_offsets(list(map(len, sets)))
        )


DEFAULT_MINHASH = MinHash()


def fingerprint_documents(
    docs: DataFrame,
    variant_cols: Sequence[str] = (),
    minhash: MinHash = DEFAULT_MINHASH,
) -> DataFrame:
    """Add the signature of each row's ``text`` as ``fingerprint``, without a shuffle.

    For each text column in ``variant_cols``, also add ``<name>_fingerprint`` and ``near_<name>``,
    its estimated similarity to ``text``. Existing columns with these names are replaced. Nulls are
    treated as empty strings and texts are never truncated. Rows are processed independently, so
    duplicates get identical results.
    """
    temp_col = unique_column_name(docs, "_compared")
    signatures = col(temp_col)["signatures"]
    similarity = col(temp_col)["likeness"]
    new_cols = {"fingerprint": signatures[0]}
    for index, name in enumerate(variant_cols, start=1):
        new_cols |= {
            f"{name}_fingerprint": signatures[index],
            f"near_{name}": similarity[index],
        }
    return (
        docs.withColumn(temp_col, minhash.compare("text", *variant_cols))
        .withColumns(new_cols)
        .drop(temp_col)
    )


def near_duplicate_groups(
    docs: DataFrame,
    minhash: MinHash = DEFAULT_MINHASH,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``component_id``, the minimum id in its duplicate group.

    Groups are the connected components of verified near-duplicate pairs. Texts are never truncated.
    Null texts and texts without words form a single group. Duplicate rows are preserved. Null ids
    are skipped, so ``component_id`` is null only if every id in the group is null. Columns other
    than ``doc_id`` and ``text`` are ignored. Empty input returns an empty DataFrame.
    """
    node = unhex(md5(coalesce("text", lit("")))).alias("node")
    texts = docs.select(document_key().alias("key"), node, "text")
    signatures = texts.select(
        "key", "node", minhash.signature("text").alias("signature")
    )
    with scratch_tables(docs.sparkSession) as store:
        doc_buckets = store(
            signatures.select(
                "key", "node", minhash.buckets("signature").alias("buckets")
            )
        )
        node_buckets = (
            doc_buckets.drop("key")
            .distinct()
            .select("node", explode("buckets").alias("bucket"))
        )
        shared_buckets = aggregate_by_key(node_buckets, ["bucket"]).filter(
            col("count") > 1
        )
        members = store(node_buckets.join(shared_buckets, "bucket"))
        candidates = semi_join_groups(
            texts.drop("key"), members.select("node").distinct()
        )
        shingles = minhash.shingle_set("text").alias("shingles")
        shingle_sets = store(
            candidates.dropDuplicates(["node"]).select("node", shingles)
        )

        initial_components = connected_components(
            _filter_by_jaccard(
                _pair_with_bucket_centres(members), shingle_sets, min_similarity
            )
        )
        remaining_pairs = _remaining_candidate_pairs(
            with_roots(members, initial_components, "node"),
            shingle_sets,
            min_similarity,
            store,
        )
        components = connected_components(
            initial_components.union(
                _filter_by_jaccard(remaining_pairs, shingle_sets, min_similarity)
            )
        )
        grouped = with_representatives(
            with_roots(doc_buckets.drop("buckets"), components, "node")
        )
        return checkpoint_and_cleanup(
            grouped.select("key.doc_id", col("leader.doc_id").alias("component_id"))
        )


def _pack_signatures(signatures: np.ndarray) -> pa.Array:
    packed = np.ascontiguousarray(signatures, _SIGNATURE_DTYPE).view(np.uint8)
    return binary_array(packed.ravel(), np.arange(0, packed.size + 1, packed.shape[-1]))


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each bucket member with the centre: the member with the largest sum of bucket sizes."""
    centrality = members.groupBy("node").agg(F.sum("count").alias("company"))
    centre = F.max(struct("company", "node"))["node"].alias("centre")
    centres = aggregate_by_key(members.join(centrality, "node"), ["bucket"], centre)
    return (
        members.join(centres, "bucket")
        .filter("node != centre")
        .select("centre", "node")
    )


def _remaining_candidate_pairs(
    members: DataFrame, shingle_sets: DataFrame, min_similarity: float, store: Store
) -> DataFrame:
    """Find pairs that could still merge two components, among texts in buckets with multiple roots.

    Texts with the same statistics at the same prefix shingle form an equivalence class. Classes are
    compared first, so that the many texts sharing a frequent passage are pruned together.
    """
    has_multiple_roots = (F.min("root") < F.max("root")).alias("is_mixed")
    unresolved = members.join(
        aggregate_by_key(members, ["bucket"], has_multiple_roots).filter("is_mixed"),
        "bucket",
    )
    unresolved_sets = store(
        shingle_sets.join(unresolved.select("node", "root").distinct(), "node")
    )
    prefixes = store(_prefix_shingles(unresolved_sets, min_similarity))

    root_counts = prefixes.groupBy("shingle", "root").agg(count("*").alias("n_texts"))
    largest_root = F.max(struct("n_texts", "root"))["root"].alias("largest")
    class_key = struct(
        "shingle", "size", "rest", (col("root") == col("largest")).alias("is_main")
    )
    with_largest_root = prefixes.join(
        aggregate_by_key(root_counts, ["shingle"], largest_root), "shingle"
    )
    class_members = store(
        with_largest_root.select(class_key.alias("one"), "node", "root")
    )

    classes = class_members.select("one").distinct()
    max_overlap = least("one.rest", "other.rest")
    class_pairs = classes.join(
        classes.toDF("other"), col("one.shingle") == col("other.shingle")
    ).filter(
        (col("one") <= col("other"))
        & ~(col("one.is_main") & col("other.is_main"))
        & (
            max_overlap / (col("one.size") + col("other.size") - max_overlap)
            >= min_similarity
        )
    )
    pairs = class_pairs.join(class_members, "one").join(
        class_members.toDF("other", "partner", "other_root"), "other"
    )
    return pairs.filter(col("root") != col("other_root")).select("node", "partner")


def _prefix_shingles(shingle_sets: DataFrame, min_similarity: float) -> DataFrame:
    """Return each set's prefix: the shingles that could be the rarest it shares with a similar set.

    ``rest`` counts the set's shingles from that one onward, giving an upper bound on the overlap.
    """
    shingles = shingle_sets.select("node", explode("shingles").alias("shingle"))
    shared_shingles = aggregate_by_key(shingles, ["shingle"]).filter(col("count") > 1)
    n_remaining = row_number().over(
        Window.partitionBy("node").orderBy(desc("count"), "shingle")
    )
    ranked = (
        shingles.join(shared_shingles, "shingle")
        .withColumn("rest", n_remaining)
        .drop("count")
    )
    sizes = shingle_sets.select("node", "root", size("shingles").alias("size"))
    return ranked.join(sizes, "node").filter(
        col("rest") / col("size") >= min_similarity
    )


def _filter_by_jaccard(
    pairs: DataFrame, shingle_sets: DataFrame, min_similarity: float
) -> DataFrame:
    """Keep node pairs whose shingle sets have a Jaccard similarity of at least ``min_similarity``."""
    joined = (
        pairs.toDF("one", "other")
        .distinct()
        .join(shingle_sets.toDF("one", "own"), "one")
        .join(shingle_sets.toDF("other", "others"), "other")
    )
    overlap = size(array_intersect("own", "others"))
    similarity = try_divide(overlap, size("own") + size("others") - overlap)
    return joined.filter(coalesce(similarity, lit(1.0)) >= min_similarity).select(
        "one", "other"
    )
