"""The binary format of training shards, and a Spark-free reader for training loops.

A folder holds ``manifest.json`` and shard files numbered from ``shard-000000.bin``. Shards contain
raw little-endian token ids as fixed-length sequences in training order. The file and byte offset of
slot ``n`` in that order can therefore be computed, so reading can resume there without an index.
"""

import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
from pyarrow import fs

MANIFEST = "manifest.json"

_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class Manifest:
    """Metadata for a folder of shards.

    Attributes:
        sequence_tokens: the number of tokens per sequence.
        shard_sequences: the number of sequences per file; the last file may have fewer.
        key: the permutation key that determines the training order.
        separator: the token id that ends each document and pads the last sequence.
        n_tokens: the total token count, including separators and excluding padding.
        content: a digest of the vocabulary and the ordered documents.
    """

    sequence_tokens: int
    shard_sequences: int
    key: int
    separator: int
    n_tokens: int = 0
    content: str = ""

    @property
    def dtype(self) -> np.dtype:
        """The token id dtype: uint16 if all ids fit, otherwise uint32."""
        return np.dtype("<u2" if self.separator < 1 << 16 else "<u4")

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_tokens * self.dtype.itemsize

    @property
    def n_sequences(self) -> int:
        """The number of sequences across all shards."""
        return -(-self.n_tokens // self.sequence_tokens)

    @property
    def n_shards(self) -> int:
        """The number of shard files."""
        return -(-self.n_sequences // self.shard_sequences)


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:06d}.bin"


def read_manifest(folder: str) -> Manifest:
    """Read the manifest from ``folder``, which must be an absolute path or a URI."""
    filesystem, root = fs.FileSystem.from_uri(folder)
    with filesystem.open_input_stream(f"{root}/{MANIFEST}") as file:
        return Manifest(**json.loads(file.read()))


def read_sequences(
    folder: str, start: int = 0, stop: int | None = None
) -> Iterator[np.ndarray]:
    """Yield the sequences in slots ``[start, stop)``, reading sequentially."""
    manifest = read_manifest(folder)
    filesystem, root = fs.FileSystem.from_uri(folder)
    slot, stop, _ = slice(start, stop).indices(manifest.n_sequences)
    while slot < stop:
        shard, position = divmod(slot, manifest.shard_sequences)
        count = min(stop - slot, manifest.shard_sequences - position)
        with filesystem.open_input_file(f"{root}/{shard_name(shard)}") as file:
            file.seek(position * manifest.stride)
            for _ in range(count):
                content = file.read(manifest.stride)
                yield np.frombuffer(content, manifest.dtype, manifest.sequence_tokens)
        slot += count


def write_shard(folder: str, shard: int, sequences: Iterable[bytes]) -> None:
    """Write a shard to a hidden staging file, and rename it once complete.

    Every attempt produces identical bytes, so a shard already committed by another attempt is kept.
    """
    filesystem, root = fs.FileSystem.from_uri(folder)
    staging = f"{root}/_staging-{uuid.uuid4().hex}"
    target = f"{root}/{shard_name(shard)}"
    with filesystem.open_output_stream(staging, buffer_size=_BUFFER_BYTES) as file:
        for content in sequences:
            file.write(content)
    if filesystem.get_file_info(target).is_file:
        filesystem.delete_file(staging)
    else:
        filesystem.move(staging, target)
