"""Write a corpus as binary shards of token ids, pre-shuffled into training order.

The encoded documents are concatenated into one stream and split into fixed-length sequences. A
keyed Feistel permutation assigns each sequence its global slot without sorting by random numbers or
materializing the permutation. Document fragments are then range-partitioned by slot, and each
partition streams its range into one file (see ``shard_files``).
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, replace
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, struct, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from panelmend.llm import bpe
from panelmend.llm.batches import (
    Batches,
    binary_array,
    to_byte_buffer,
    enumerate_runs,
    list_offsets,
    map_batches,
    sizes_to_offsets,
    split_by_size,
)
from panelmend.llm.feistel import permute
from panelmend.llm.frames import releasing_shuffles
from panelmend.llm.shard_files import (
    MANIFEST,
    Manifest,
    read_sequences,
    shard_name,
    write_shard,
)
from panelmend.session import literal_table, get_shared_folder, get_shuffle_partitions
from panelmend.sources.files import SharedPath
from panelmend.sources.outputs import publish

SEQUENCE_TOKENS = 2_048
SHARD_SEQUENCES = 8_192

# Write the shards in this many passes, so that only one pass's shuffle data is on disk at a time.
PARTS = 4

_READ_BATCH_SIZE = 256

_STREAM_SCHEMA = (
    "block int, doc_id bigint, digest bigint, start bigint, size bigint, ids binary"
)
_FRAGMENT_SCHEMA = (
    "slot bigint, sequence bigint, start bigint, doc_id bigint, ids binary"
)
_INDEX_SCHEMA = pa.schema(
    {
        "slot": pa.int64(),
        "sequence": pa.int64(),
        "file": pa.string(),
        "byte_offset": pa.int64(),
        "n_tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "sha256": pa.string(),
    }
)


def write_shards(
    docs: DataFrame,
    output_dir: str,
    vocabulary: bpe.Vocabulary,
    sequence_tokens: int = SEQUENCE_TOKENS,
    shard_sequences: int = SHARD_SEQUENCES,
    key: int = 0,
    order: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Write ``docs`` as shards in ``output_dir``, and return the index stored alongside them.

    The index has one row per ``slot``: the ``sequence`` number in the stream, its ``file`` and
    ``byte_offset``, its ``n_tokens`` excluding padding, its ``doc_ids`` and its ``sha256``.

    Documents are concatenated in ``order`` (nulls first), with ties broken by ``doc_id`` and text
    hash, so the output does not depend on partitioning. Each is followed by the separator, the
    first id after the vocabulary; a null or empty text produces only the separator. Long texts span
    multiple sequences, and duplicate rows are preserved. Other columns are ignored, and empty input
    produces a manifest with no shards.

    A rerun keeps completed shards, and fails if the folder was initialized with different documents
    or settings. Executors open the folder with PyArrow, which must support its file system.
    """
    if sequence_tokens < 1 or shard_sequences < 1:
        raise ValueError("sequence_tokens and shard_sequences must be at least 1")
    spark = docs.sparkSession
    folder = SharedPath(spark, output_dir)
    manifest = Manifest(
        sequence_tokens, shard_sequences, key, max(vocabulary.ranks().values()) + 1
    )
    with SharedPath(
        spark, get_shared_folder(spark)
    ).scratch() as scratch, releasing_shuffles(spark):
        _token_stream(docs, order, vocabulary, manifest).write.parquet(
            str(scratch), compression="zstd"
        )
        stream = spark.read.schema(_STREAM_SCHEMA).parquet(str(scratch))
        block_starts, digest = _compute_block_offsets_and_digest(stream)
        content_digest = f"{vocabulary.sha256}:{digest:016x}"
        manifest = replace(
            manifest, n_tokens=int(block_starts[-1]), content=content_digest
        )
        publish(folder / MANIFEST, lambda staging: staging.write_json(asdict(manifest)))
        if (folder / MANIFEST).read_json() != asdict(manifest):
            raise FileExistsError(
                f"{folder} holds other documents or settings; choose a new one"
            )

        def write_part(shards: Sequence[int], staging: SharedPath) -> None:
            index = _write_shard_range(
                stream, block_starts, manifest, folder.uri(), shards
            )
            index.write.parquet(str(staging))

        index_paths = []
        for shards in batched(
            range(manifest.n_shards), max(1, -(-manifest.n_shards // PARTS))
        ):
            index_paths.append(folder / f"index/from-{shards[0]:06d}")
            publish(index_paths[-1], partial(write_part, shards))
    schema = from_arrow_schema(_INDEX_SCHEMA)
    if not index_paths:
        return literal_table(spark, [], schema)
    return spark.read.schema(schema).parquet(*map(str, index_paths))


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read every sequence in a shard folder as ``(slot, token_ids)``, with one task per file."""
    location = SharedPath(spark, folder)
    manifest = Manifest(**(location / MANIFEST).read_json())
    uri = location.uri()

    def read_partition(batches: Batches) -> Batches:
        for start_slot in (
            slot for batch in batches for slot in batch["id"].to_pylist()
        ):
            sequences = read_sequences(
                uri, start_slot, start_slot + manifest.shard_sequences
            )
            for rows in batched(enumerate(sequences, start_slot), _READ_BATCH_SIZE):
                ids = [sequence.astype(np.int32) for _, sequence in rows]
                yield pa.record_batch(
                    {"slot": [slot for slot, _ in rows], "token_ids": ids}
                )

    start_slots = spark.range(
        0, manifest.n_sequences, manifest.shard_sequences, manifest.n_shards or 1
    )
    return map_batches(start_slots, read_partition, "slot bigint, token_ids array<int>")


def _token_stream(
    docs: DataFrame,
    order: Sequence[str],
    vocabulary: bpe.Vocabulary,
    manifest: Manifest,
) -> DataFrame:
    """Sort and tokenize documents into packed ids, with a ``start`` offset within each ``block``."""
    sort_key = struct(struct(*order), "doc_id", xxhash64("text")).alias("rank")
    keyed = docs.select(sort_key, col("doc_id").cast("bigint"), "text")
    blocks = keyed.repartitionByRange(get_shuffle_partitions(docs.sparkSession), "rank")
    metadata_cols = spark_partition_id().alias("block"), xxhash64("rank").alias(
        "digest"
    )
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    sorted_docs = blocks.sortWithinPartitions("rank").select(
        *metadata_cols, "doc_id", "text"
    )
    return map_batches(
        sorted_docs,
        partial(_encode_block, broadcast_vocabulary, manifest),
        _STREAM_SCHEMA,
    )


def _encode_block(
    vocabulary: Broadcast, manifest: Manifest, batches: Batches
) -> Batches:
    token_count = 0
    for batch in batches:
        for row_slice in split_by_size(batch["text"], bpe.ENCODED_AT_ONCE):
            rows = batch[row_slice]
            encoded = bpe.codec_for(vocabulary.value).encode(rows["text"])
            offsets = list_offsets(encoded)
            ids = encoded.flatten().to_numpy().astype(manifest.dtype)
            delimited_ids = np.insert(ids, offsets[1:], manifest.separator)
            offsets += np.arange(len(offsets))
            columns = {name: rows[name] for name in ("block", "doc_id", "digest")}
            columns |= {"start": token_count + offsets[:-1], "size": np.diff(offsets)}
            yield pa.record_batch(
                columns
                | {"ids": binary_array(delimited_ids, offsets * delimited_ids.itemsize)}
            )
            token_count += len(delimited_ids)


def _compute_block_offsets_and_digest(stream: DataFrame) -> tuple[np.ndarray, int]:
    """Return each block's start offset and a digest of the stream, collecting one row per block."""
    totals = F.sum("size").alias("size"), F.sum(
        col("digest").cast("decimal(38)")
    ).alias("digest")
    blocks = stream.groupBy("block").agg(*totals).collect()
    sizes = np.zeros(max((row.block for row in blocks), default=0) + 1, np.int64)
    sizes[[row.block for row in blocks]] = [row.size for row in blocks]
    return sizes_to_offsets(sizes), sum(int(row.digest) for row in blocks) % 2**64


def _write_shard_range(
    stream: DataFrame,
    block_starts: np.ndarray,
    manifest: Manifest,
    uri: str,
    shards: Sequence[int],
) -> DataFrame:
    """Return the index of consecutive ``shards``. Evaluating it also writes the shard files."""
    fragments = map_batches(
        stream,
        partial(_split_at_sequence_boundaries, block_starts, manifest, shards),
        _FRAGMENT_SCHEMA,
    )
    partition_id = expr(
        f"cast(slot div {manifest.shard_sequences} - {shards[0]} as int)"
    )
    sorted_fragments = fragments.repartitionById(
        len(shards), partition_id
    ).sortWithinPartitions("slot", "start")
    schema = from_arrow_schema(_INDEX_SCHEMA).toDDL()
    return map_batches(sorted_fragments, partial(_write_files, manifest, uri), schema)


def _split_at_sequence_boundaries(
    block_starts: np.ndarray,
    manifest: Manifest,
    shards: Sequence[int],
    batches: Batches,
) -> Batches:
    """Split documents at sequence boundaries, keeping fragments whose slots fall in ``shards``."""
    seq_len = manifest.sequence_tokens
    for batch in batches:
        doc_starts = block_starts[batch["block"].to_numpy()] + batch["start"].to_numpy()
        doc_ends = doc_starts + batch["size"].to_numpy()
        rows, positions = enumerate_runs(
            (doc_ends - 1) // seq_len - doc_starts // seq_len + 1
        )
        sequence = doc_starts[rows] // seq_len + positions
        start = np.maximum(doc_starts[rows], sequence * seq_len)
        sizes = np.minimum(doc_ends[rows], (sequence + 1) * seq_len) - start
        ids = binary_array(
            to_byte_buffer(batch["ids"])[0],
            sizes_to_offsets(sizes) * manifest.dtype.itemsize,
        )
        slot = permute(sequence, manifest.n_sequences, manifest.key)
        position_cols = {"slot": slot, "sequence": sequence, "start": start}
        fragments = pa.record_batch(
            position_cols | {"doc_id": batch["doc_id"].take(rows), "ids": ids}
        )
        shard = slot // manifest.shard_sequences
        yield fragments.filter((shards[0] <= shard) & (shard <= shards[-1]))


def _write_files(manifest: Manifest, uri: str, batches: Batches) -> Batches:
    padding = np.full(
        manifest.sequence_tokens, manifest.separator, manifest.dtype
    ).tobytes()

    def assemble_sequences(
        fragments: Iterator[dict], index: list[dict]
    ) -> Iterator[bytes]:
        for (slot, sequence), group in groupby(
            fragments, itemgetter("slot", "sequence")
        ):
            doc_ids, chunks = zip(*map(itemgetter("doc_id", "ids"), group), strict=True)
            ids = b"".join(chunks)
            content = ids + padding[len(ids) :]
            shard, position = divmod(slot, manifest.shard_sequences)
            location = slot, sequence, shard_name(shard), position * manifest.stride
            metadata = (
                len(ids) // manifest.dtype.itemsize,
                doc_ids,
                hashlib.sha256(content).hexdigest(),
            )
            index.append(
                dict(zip(_INDEX_SCHEMA.names, (*location, *metadata), strict=True))
            )
            yield content

    rows = (row for batch in batches for row in batch.to_pylist())
    for shard, fragments in groupby(
        rows, lambda row: row["slot"] // manifest.shard_sequences
    ):
        index: list[dict] = []
        write_shard(uri, shard, assemble_sequences(fragments, index))
        yield pa.RecordBatch.from_pylist(index, _INDEX_SCHEMA)
