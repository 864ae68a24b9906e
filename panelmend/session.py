"""SparkSession setup and helpers that depend on the cluster configuration."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Minimum input size that justifies a task, and typical file split size, in compressed bytes.
_MIN_BYTES_PER_TASK = 128 * 1024
_SPLIT_BYTES = 8 * 1024 * 1024


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults; ``settings`` override them."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Capturing a call site for every column expression dominates the build time of wide plans.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Limit generated methods to the maximum size that the JVM will JIT-compile.
        "spark.sql.codegen.hugeMethodLimit": "8000",
    }
    builder = SparkSession.builder.appName("panelmend").config(
        map=defaults | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session, whose executors share one machine, may leave the setting out.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="panelmend-"))
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context. Lineage is preserved, so lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def configured(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark config. If contexts overlap, the one that changed it restores it."""
    previous_value = spark.conf.get(setting)
    if previous_value != value:
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(setting, previous_value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for ``df``, derived from file sizes without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition an input with too few file splits to increase parallelism for expensive stages.

    A larger input already has a split for every task, and is not shuffled.
    """
    max_tasks = get_shuffle_partitions(df.sparkSession)
    size = estimate_size_bytes(df)
    partitions = min(max_tasks, size // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(partitions)
        if partitions > 1 and size < max_tasks * _SPLIT_BYTES
        else df
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so that reading it starts no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently[Item, Result](
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Run the Spark jobs for independent items concurrently and return results in input order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
