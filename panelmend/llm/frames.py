"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when, xxhash64

from panelmend.session import materialize, get_shared_folder
from panelmend.sources.files import SharedPath

type Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key() -> Column:
    """Build a join key that identifies a document even if ``doc_id`` is null or duplicated.

    Rows with the same ``doc_id`` and ``text`` share a key.
    """
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def aggregate_by_key(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``count`` and ``aggregates`` per group, for joining back onto skewed data.

    AQE only splits a skewed join if both sides come directly from a shuffle. Wrapping the keys in
    an always-true condition forces a separate shuffle on this side.
    """
    groups = df.groupBy(*keys).agg(F.count("*").alias("count"), *aggregates)
    return groups.withColumns({key: when(col("count") > 0, col(key)) for key in keys})


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_and_cleanup(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and delete its shuffle files."""
    with releasing_shuffles(df.sparkSession):
        # A DataFrame reads the cleanup setting at creation time, so create a new one here.
        return materialize(df.select("*"))


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield a function that materializes large intermediate results as temporary Parquet tables.

    It works like ``checkpoint_and_cleanup``, but the files are deleted when the context exits.
    """
    table_ids = count()
    with SharedPath(spark, get_shared_folder(spark)).scratch() as folder:

        def store(df: DataFrame) -> DataFrame:
            path = f"{folder}/{next(table_ids)}"
            with releasing_shuffles(spark):
                df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        yield store
