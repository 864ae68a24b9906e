"""Readers that load the input tables of a data directory with their declared schemas.

A table ``name`` resolves to ``name.parquet``, falling back to ``name.csv`` with a header row.
Either may be a single file or a directory of part files, and ``DataFolder`` can override the path.
NaN and infinite values are converted to null on read, so null is the only missing value that
operators need to handle.
"""

import posixpath
import re
from collections.abc import Iterable, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from panelmend.operators.rows import nullify_non_finite, require_columns, union_splits
from panelmend.schema import (
    CELL_KEYS,
    ESTIMATE_SCHEMA,
    LINE_SCHEMA,
    ROW_KEYS,
    TEST_SCHEMA,
    TRAIN_SCHEMA,
    UPDATE_SCHEMA,
)
from panelmend.sources.csv_files import read_panel_csv
from panelmend.sources.files import SharedPath

TABLES = {
    "panel_train": TRAIN_SCHEMA,
    "panel_test": TEST_SCHEMA,
    "panel_updates": UPDATE_SCHEMA,
    "estimates_draft": ESTIMATE_SCHEMA,
    "estimates_final": ESTIMATE_SCHEMA,
    "panel_csv_lines": LINE_SCHEMA,
    "estimate_csv_lines": LINE_SCHEMA,
}
PANEL_TABLES = ("panel_train", "panel_test")

# Text and vector tables, which are read without a declared schema.
CORPUS_TABLES = ("documents", "embeddings", "conversations")

_TABLE_NAMES = (*TABLES, *CORPUS_TABLES)
_FORMATS = ("parquet", "csv")
_CSV_PATH_PATTERN = re.compile(r"\.csv(\.\w+)?/?$", re.IGNORECASE)


class DataFolder(str):
    """A data directory path with per-table path overrides.

    Any job accepts one as ``data_dir``: ``DataFolder("in", panel_train="exports/june.csv")``.
    Paths ending in ``.csv``, with an optional compression suffix, are read as CSV, and all others
    as Parquet.
    """

    paths: dict[str, str]

    def __new__(cls, folder: str, **paths: str):
        if unknown := [name for name in paths if name not in _TABLE_NAMES]:
            raise ValueError(
                f"there is no table {unknown[0]}; tables: {', '.join(_TABLE_NAMES)}"
            )
        self = super().__new__(cls, folder)
        self.paths = _get_path_overrides(folder) | paths
        return self


def list_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """List the known tables in ``data_dir``. Raise ``FileNotFoundError`` if there are none."""
    entries = SharedPath(spark, data_dir).child_names()
    found = {
        name for name in _TABLE_NAMES for ext in _FORMATS if f"{name}.{ext}" in entries
    }
    names = [
        name
        for name in _TABLE_NAMES
        if name in found or name in _get_path_overrides(data_dir)
    ]
    if not names:
        raise FileNotFoundError(
            f"{data_dir} holds none of the tables {', '.join(_TABLE_NAMES)}"
        )
    return names


def resolve_table_path(
    spark: SparkSession, data_dir: str, name: str, formats: Sequence[str] = _FORMATS
) -> SharedPath:
    """Return the path of the table ``name`` in ``data_dir``. Overrides take precedence."""
    if override := _get_path_overrides(data_dir).get(name):
        if not SharedPath(spark, override).exists():
            raise FileNotFoundError(
                f"{override}, which was named as {name}, does not exist"
            )
        return SharedPath(spark, override)
    for extension in formats:
        path = SharedPath(spark, f"{data_dir}/{name}.{extension}")
        if path.exists():
            return path
    raise FileNotFoundError(f"{data_dir} has no table {name} ({' or '.join(formats)})")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of ``TABLES``. Missing columns raise an error instead of being filled with nulls."""
    schema = TABLES[name]
    location = resolve_table_path(spark, data_dir, name)
    path = str(location)
    if _CSV_PATH_PATTERN.search(path):
        return read_panel_csv(spark, path, schema)
    require_columns(
        _read_column_names(spark, path, location.modified()), schema.names, path
    )
    return nullify_non_finite(spark.read.schema(schema).parquet(path))


def read_panel(
    spark: SparkSession, data_dir: str, cols: Iterable[str] | None = None
) -> DataFrame:
    """Union the train and test tables, selecting the keys and ``cols`` (default: all columns)."""
    panel = union_splits(*(read_table(spark, data_dir, name) for name in PANEL_TABLES))
    return panel if cols is None else panel.select(*ROW_KEYS, *CELL_KEYS, *cols)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream that picks up new part files in its directory."""
    path = resolve_table_path(spark, data_dir, name, formats=["parquet"])
    reader = spark.readStream.schema(TABLES[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source requires a directory or glob, so wrap a single file name in a glob.
    parent_dir, file_name = posixpath.split(str(path))
    source = (
        posixpath.join(parent_dir, f"{{{file_name}}}") if path.is_file() else str(path)
    )
    return nullify_non_finite(reader.parquet(source))


def _get_path_overrides(data_dir: str) -> dict[str, str]:
    return data_dir.paths if isinstance(data_dir, DataFolder) else {}


@lru_cache(maxsize=64)
def _read_column_names(spark: SparkSession, path: str, modified: int) -> list[str]:
    """Return column names, cached by modification time since reading a footer runs a Spark job."""
    return spark.read.parquet(path).columns
