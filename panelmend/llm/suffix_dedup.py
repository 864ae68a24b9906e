"""Exact substring deduplication of a corpus, using a sparse suffix array.

1. Each text is reduced to its anchors (see ``suffix_buckets``), about one per 75 bytes. An anchor
   whose leading bytes occur nowhere else cannot be in a repeat, and is dropped.
2. The remaining suffixes are range-partitioned by their leading bytes, using sampled boundaries.
   Ties are split too, so a passage or document with any number of duplicates causes no skew.
3. Each bucket is sorted by multikey quicksort, and duplicate windows are identified from the common
   prefix lengths.
4. Suffixes that share their leading bytes with a bucket's first or last suffix are compared across
   bucket boundaries: they are sorted again by the bytes that precede them, and the few windows that
   lie at a boundary in both sort orders are grouped by content.

Every match is verified on the raw bytes, so the result is exact.
"""

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    inline,
    length,
    lit,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from panelmend.llm.batches import Batches, map_batches, map_column
from panelmend.llm.frames import (
    document_key,
    unique_column_name,
    aggregate_by_key,
    checkpoint_and_cleanup,
)
from panelmend.llm.suffix_buckets import BACKWARD, FORWARD, Bucket, Windows
from panelmend.session import get_shuffle_partitions

MIN_REPEAT_BYTES = 200

# A task needs about 2 KB of memory per suffix in its bucket.
BUCKET_SUFFIXES = 60_000

# Spark samples about 100 KB of suffixes per range, so beyond this a range holds several buckets.
_MAX_RANGES = 2_000

_SUFFIX_COLUMNS = ("key", "anchor", FORWARD, BACKWARD)
_SPANS_TYPE = "array<struct<start: bigint, stop: bigint>>"


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove from each ``text`` every substring of ``min_bytes`` that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within one text, so no
    tie-breaking is needed. Matches never span texts. Every row is returned with its original
    columns plus these two, which overwrite any of the same name:

    - ``removed_spans``: the maximal removed spans, as ``start`` and ``stop`` UTF-8 byte offsets;
    - ``kept_bytes``: the remaining bytes.

    A null text is treated as empty, and texts may have any length. ``doc_id`` may be null or
    non-unique. Duplicate rows count as repeats of each other. Empty input gives empty output.
    """
    spans_col = unique_column_name(docs, "_spans")
    annotated = _with_spans(
        docs, spans_col, repeated_spans(docs, min_bytes, bucket_suffixes)
    )
    kept_bytes = map_column(_retained_bytes, "binary", "text", spans_col)
    return annotated.withColumns(
        {"removed_spans": col(spans_col), "kept_bytes": kept_bytes}
    ).drop(spans_col)


def deduplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Replace each ``text`` in ``docs`` with the content that ``remove_repeats`` retains.

    Partial UTF-8 characters at span boundaries are dropped, as are rows whose entire text is
    removed. Null and empty texts are unchanged, as are all other columns.
    """
    spans_col = unique_column_name(docs, "_spans")
    annotated = _with_spans(
        docs, spans_col, repeated_spans(docs, min_bytes, bucket_suffixes)
    )
    deduplicated = annotated.withColumn(
        "text", map_column(_retained_text, "string", "text", spans_col)
    )
    return deduplicated.where((F.size(spans_col) == 0) | (col("text") != "")).drop(
        spans_col
    )


def repeated_spans(
    docs: DataFrame,
    min_bytes: int = MIN_REPEAT_BYTES,
    bucket_suffixes: int = BUCKET_SUFFIXES,
) -> DataFrame:
    """Return the maximal repeated spans as ``(key, start, stop)``, keyed by ``document_key``."""
    if not 1 <= min_bytes < 1 << 16 or bucket_suffixes < 1:
        raise ValueError(
            "min_bytes must be from 1 to 65535, and bucket_suffixes at least 1"
        )
    windows = Windows(min_bytes)
    texts = docs.select(document_key().alias("key"), "text")
    anchors = _shared_anchors(texts, windows)
    n_suffixes = anchors.agg(F.sum(F.size("extents"))).first()[0] or 0
    suffixes = map_batches(
        texts.join(anchors.hint("shuffle_hash"), "key"),
        windows.suffixes,
        f"key {dict(texts.dtypes)['key']}, anchor bigint, {FORWARD} binary, {BACKWARD} binary",
    )
    forward_pass = _compare(
        suffixes, n_suffixes, bucket_suffixes, windows, FORWARD, Bucket.open_suffixes
    )
    unresolved = _filter_unresolved_suffixes(forward_pass)
    backward_pass = _compare(
        unresolved,
        unresolved.count(),
        bucket_suffixes,
        windows,
        BACKWARD,
        Bucket.open_windows,
    )

    # Each bucket emits a window at most once, which bounds the size of these groups.
    stop = col("anchor") + length(FORWARD)
    is_duplicate = count("*").over(Window.partitionBy(FORWARD, BACKWARD)) > 1
    boundary_pass = _filter_unresolved_suffixes(backward_pass).select(
        "key", when(is_duplicate, stop - min_bytes).alias("start"), stop.alias("stop")
    )
    return _merge_spans(
        forward_pass.union(backward_pass)
        .select(*boundary_pass.columns)
        .union(boundary_pass)
        .dropna()
    )


def _with_spans(docs: DataFrame, output_col: str, spans: DataFrame) -> DataFrame:
    """Add each row's array of spans, using a shuffle hash join to avoid sorting the texts."""
    join_key = unique_column_name(docs, "_key")
    spans_by_key = spans.groupBy("key").agg(
        sort_array(collect_list(struct("start", "stop")))
    )
    keyed = docs.withColumn(join_key, document_key())
    joined = keyed.join(
        spans_by_key.toDF(join_key, output_col).hint("shuffle_hash"), join_key, "left"
    )
    return joined.withColumn(
        output_col, coalesce(output_col, array().cast(_SPANS_TYPE))
    ).drop(join_key)


def _shared_anchors(texts: DataFrame, windows: Windows) -> DataFrame:
    """Collect, per key, the ``extents`` of the anchors whose lead occurs more than once."""
    anchors_expr = map_column(
        windows.anchors, "leads array<bigint>, extents array<bigint>", "text"
    )
    per_text = checkpoint_and_cleanup(
        texts.select("key", anchors_expr.alias("found")).select("key", "found.*")
    )
    anchors = per_text.select("key", inline(arrays_zip("leads", "extents")))
    duplicate_leads = aggregate_by_key(anchors, ["leads"]).where(col("count") > 1)
    candidates = anchors.join(
        duplicate_leads.hint("shuffle_hash"), "leads", "left_semi"
    )
    return checkpoint_and_cleanup(
        candidates.groupBy("key").agg(collect_set("extents").alias("extents"))
    )


def _compare(
    suffixes: DataFrame,
    n_suffixes: int,
    bucket_suffixes: int,
    windows: Windows,
    major: str,
    get_unresolved: Callable[[Bucket], pa.Table],
) -> DataFrame:
    """Return each bucket's repeats (non-null ``start``) and unresolved rows for the next pass."""
    null_offset = lit(None).cast("bigint")
    schema = suffixes.withColumns({"start": null_offset, "stop": null_offset}).schema
    empty_table = to_arrow_schema(schema).empty_table()

    n_buckets = math.ceil(n_suffixes / bucket_suffixes)
    n_partitions = min(
        _MAX_RANGES, max(n_buckets, get_shuffle_partitions(suffixes.sparkSession))
    )
    partition_cols = dict.fromkeys([major, FORWARD, BACKWARD, "key", "anchor"])
    partitioned, rows_per_bucket = (
        suffixes.repartitionByRange(n_partitions, *partition_cols),
        math.inf,
    )
    if n_buckets > n_partitions:
        partitioned, rows_per_bucket = (
            partitioned.sortWithinPartitions(major),
            bucket_suffixes,
        )

    def compare_buckets(batches: Batches) -> Batches:
        for batch in _coalesce_batches(batches, rows_per_bucket):
            bucket = Bucket(batch, windows, major)
            parts = [empty_table, bucket.repeats(), get_unresolved(bucket)]
            yield from pa.concat_tables(parts, promote_options="default").to_batches(
                10_000
            )

    return checkpoint_and_cleanup(
        map_batches(partitioned, compare_buckets, schema.toDDL())
    )


def _coalesce_batches(batches: Batches, size: float) -> Batches:
    """Concatenate consecutive batches until they have at least ``size`` rows."""
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= size:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _filter_unresolved_suffixes(compared: DataFrame) -> DataFrame:
    return compared.where(col("start").isNull()).select(*_SUFFIX_COLUMNS)


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each text."""
    window_spec = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("is_apart", col("start") > prev_max_stop)
    with_span_id = flagged.withColumn("span", count_if("is_apart").over(window_spec))
    bounds = F.min("start").alias("start"), F.max("stop").alias("stop")
    return with_span_id.groupBy("key", "span").agg(*bounds).drop("span")


def _retained_segments(texts: pa.Array, removed: pa.Array) -> list[list[bytes]]:
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    segments = []
    for content, spans in zip(contents, removed.to_pylist(), strict=True):
        starts = [0, *(span["stop"] for span in spans)]
        stops = [*(span["start"] for span in spans), len(content)]
        segments.append(
            [content[start:stop] for start, stop in zip(starts, stops, strict=True)]
        )
    return segments


def _retained_bytes(texts: pa.Array, removed: pa.Array) -> pa.Array:
    return pa.array(map(b"".join, _retained_segments(texts, removed)), pa.binary())


def _retained_text(texts: pa.Array, removed: pa.Array) -> pa.Array:
    decoded = [
        "".join(segment.decode(errors="ignore") for segment in segments)
        for segments in _retained_segments(texts, removed)
    ]
    return pa.array(
        decoded, pa.string(), mask=texts.is_null().to_numpy(zero_copy_only=False)
    )
