"""A versioned merge-on-read table that supports upserts without a full rewrite."""

import re
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from panelmend.operators.skew import semi_join_groups
from panelmend.operators.updates import latest_per_key
from panelmend.session import literal_table, materialize
from panelmend.sources.files import SharedPath
from panelmend.sources.outputs import publish

MAX_BUCKETS = 16_384

# Ids are assigned sequentially, so bucketing by id range colocates recent rows in a few buckets.
IDS_PER_BUCKET = 65_536

_VERSION, _BUCKET = "version", "bucket"
_VERSION_FOLDER = re.compile(rf"{_VERSION}=(\d+)")

# Compact changes into a new snapshot once they reach both this size and half the snapshot size.
_SNAPSHOT_THRESHOLD_BYTES = 64 << 20


def id_range(col: str, width: int | None = None) -> Column:
    """Map each id to the index of its range of ``width`` ids, for use as a bucketing expression."""
    return expr(f"{col} div {width or IDS_PER_BUCKET}")


class KeyedTable:
    """A Parquet table stored as ``snapshots/version=N`` and ``changes/version=N`` under one root.

    Reading a version merges the last snapshot with all subsequent changes by key. Each directory
    is committed with an atomic rename, so readers see either the old or the new table, and writing
    an existing version is a no-op. Changes are compacted into a new snapshot when they reach a size
    threshold or after ``max_changes`` upserts. The table's owner is responsible for expiring
    superseded directories.

    If ``layout`` is set, each directory is bucketed by a hash of those expressions, whose values
    must never change for a key. ``near`` and ``matching`` then scan only the required buckets.
    """

    def __init__(
        self,
        root: SharedPath,
        schema: StructType | str,
        keys: Sequence[str],
        layout: Sequence[Column | str] = (),
        max_changes: int = 256,
    ):
        self._spark = root.spark
        self._snapshots = root / "snapshots"
        self._changes = root / "changes"
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._keys = list(keys)
        self._bucket = pmod(xxhash64(*layout), MAX_BUCKETS) if layout else None
        self._max_changes = max_changes

    def latest_version(self) -> int:
        """Return the highest version written. Version 0, the initial state, is empty by default."""
        return max(
            [0, *_list_versions(self._snapshots), *_list_versions(self._changes)]
        )

    def replace(self, version: int, build: Callable[[], DataFrame]) -> None:
        """Write the result of ``build`` as a full snapshot at ``version``."""
        self._write(self._snapshots, version, build)

    def upsert(self, version: int, build: Callable[[], DataFrame]) -> None:
        """Upsert the rows from ``build``, which must be unique by key, and compact if needed."""
        self._write(self._changes, version, build)
        snapshot, deltas = self._layers(version)
        threshold = max(
            _SNAPSHOT_THRESHOLD_BYTES, _total_size_bytes(self._snapshots, snapshot) // 2
        )
        if (
            len(deltas) >= self._max_changes
            or _total_size_bytes(self._changes, deltas) >= threshold
        ):
            self.replace(version, lambda: self.read(version))

    def insert(self, version: int, build: Callable[[], DataFrame]) -> None:
        """Insert the rows from ``build``, which must be unique by key, skipping existing keys."""

        def build_new_rows() -> DataFrame:
            df = materialize(build())
            return df.join(self.matching(df, version - 1), self._keys, "left_anti")

        self.upsert(version, build_new_rows)

    def matching(
        self, df: DataFrame, version: int, on: Sequence[str] = ()
    ) -> DataFrame:
        """Semi-join the table with ``df`` on the ``on`` columns, which default to the table keys."""
        return semi_join_groups(
            self.near(df, version), df.select(*on or self._keys).distinct()
        )

    def near(self, df: DataFrame, version: int) -> DataFrame:
        """Read only the buckets that ``df`` hashes to. Bucket ids are few enough to collect."""
        if self._bucket is None:
            return self.read(version)
        buckets = df.select(self._bucket).distinct().collect()
        return self._read(version, [row[0] for row in buckets])

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, which defaults to the latest."""
        return self._read(self.latest_version() if version is None else version)

    def changes(self, version: int) -> DataFrame:
        """Return the rows upserted at ``version``."""
        return self._scan(self._changes, [version]).drop(_VERSION)

    def _read(self, version: int, buckets: Sequence[int] | None = None) -> DataFrame:
        snapshot, deltas = self._layers(version)
        snapshot_df = self._scan(self._snapshots, snapshot, buckets).drop(_VERSION)
        if not deltas:
            return snapshot_df
        delta_df = self._scan(self._changes, deltas, buckets)
        latest_df = (
            delta_df
            if len(deltas) == 1
            else latest_per_key(delta_df, self._keys, [_VERSION])
        )
        unchanged_df = snapshot_df.join(delta_df, self._keys, "left_anti")
        return latest_df.select(*self._schema.names).unionByName(unchanged_df)

    def _layers(self, version: int) -> tuple[list[int], list[int]]:
        """Return the last snapshot version, if any, and later change versions, up to ``version``."""
        snapshot = [v for v in _list_versions(self._snapshots) if v <= version][-1:]
        base_version = max(snapshot, default=-1)
        return snapshot, [
            v for v in _list_versions(self._changes) if base_version < v <= version
        ]

    def _scan(
        self,
        base_dir: SharedPath,
        versions: Sequence[int],
        buckets: Sequence[int] | None = None,
    ) -> DataFrame:
        schema = StructType([*self._schema.fields, StructField(_VERSION, LongType())])
        bucket_glob = (
            "" if buckets is None else f"/{_BUCKET}={_build_glob_alternation(buckets)}"
        )
        paths = base_dir.glob(
            f"{_VERSION}={_build_glob_alternation(versions)}{bucket_glob}"
        )
        if not paths:
            return literal_table(self._spark, [], schema)
        reader = self._spark.read.schema(schema).option("basePath", str(base_dir))
        return reader.parquet(*paths).select(*schema.names)

    def _write(
        self, base_dir: SharedPath, version: int, build: Callable[[], DataFrame]
    ) -> None:
        def write_parquet(staging_path: SharedPath) -> None:
            df = build().select(*self._schema.names)
            if self._bucket is None:
                df.write.parquet(str(staging_path))
            else:
                # Rebalance to write one file per bucket, splitting large buckets across tasks.
                rebalanced_df = df.withColumn(_BUCKET, self._bucket).hint(
                    "rebalance", _BUCKET
                )
                rebalanced_df.write.partitionBy(_BUCKET).parquet(str(staging_path))

        publish(base_dir / f"{_VERSION}={version}", write_parquet)


def _list_versions(base_dir: SharedPath) -> list[int]:
    matches = map(_VERSION_FOLDER.fullmatch, base_dir.child_names())
    return sorted(int(match[1]) for match in matches if match)


def _total_size_bytes(base_dir: SharedPath, versions: Iterable[int]) -> int:
    return sum(
        (base_dir / f"{_VERSION}={version}").fingerprint()["bytes"]
        for version in versions
    )


def _build_glob_alternation(values: Iterable[int]) -> str:
    return "{" + ",".join(map(str, values)) + "}"
