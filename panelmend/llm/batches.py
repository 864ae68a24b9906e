"""Helpers for running NumPy code on size-limited Arrow batches inside Spark tasks."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

import panelmend
from panelmend.session import get_shared_folder
from panelmend.sources.files import SharedPath

type Batches = Iterator[pa.RecordBatch]

# Target number of text bytes or list elements per kernel call. A single row may exceed it.
SLICE_SIZE = 1 << 20

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def prepare_workers(spark: SparkSession) -> None:
    """Make this library importable on executors and cap the Arrow batch size for long texts.

    A batch size already configured on the session is not overridden.
    """
    _ship_library(spark.sparkContext, get_shared_folder(spark))
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def map_batches(
    df: DataFrame, kernel: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a kernel that depends on this library."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(lambda batches: kernel(batches), schema)


def map_column(
    kernel: Callable[..., pa.Array],
    result_type: str,
    *columns: Column | str,
    slice_size: int = SLICE_SIZE,
) -> Column:
    """Apply ``kernel`` to ``columns`` as an Arrow UDF, one slice at a time.

    Each slice holds about ``slice_size`` bytes or list elements of the first column.
    """

    def apply_in_slices(*batch: pa.Array) -> pa.Array:
        slices = split_by_size(batch[0], slice_size)
        return pa.concat_arrays(
            [kernel(*(values[rows] for values in batch)) for rows in slices]
        )

    prepare_workers(SparkSession.active())
    # Mark the UDF nondeterministic so the optimizer does not rerun it for each filter on its result.
    return arrow_udf(apply_in_slices, result_type).asNondeterministic()(*columns)


def split_by_size(values: pa.Array, size: int = SLICE_SIZE) -> list[slice]:
    """Return row slices of a text or list array, each with about ``size`` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    starts = sizes_to_offsets(length_fn(values).fill_null(0).to_numpy() + 1)[:-1]
    split_points = np.flatnonzero(np.diff(starts // size)) + 1
    return [
        slice(*bounds) for bounds in pairwise([0, *split_points.tolist(), len(values)])
    ]


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return ``texts`` as a contiguous byte buffer and row offsets, treating null as empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the offsets of ``lists`` in ``lists.flatten()``, treating null as empty."""
    return sizes_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def enumerate_runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(sizes)), sizes)
    return run_ids, np.arange(len(run_ids)) - sizes_to_offsets(sizes)[run_ids]


@cache
def _ship_library(context: SparkContext, folder: str) -> None:
    root = Path(panelmend.__file__).parent
    if not root.is_dir():
        # Imported from an archive, which ``--py-files`` has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(root.rglob("*.py")):
            archive.writestr(
                module.relative_to(root.parent).as_posix(), module.read_bytes()
            )
    zip_path = (
        SharedPath(SparkSession.active(), folder)
        / f"{root.name}-{uuid.uuid4().hex}.zip"
    )
    zip_path.write_bytes(buffer.getvalue())
    context.addPyFile(str(zip_path))
