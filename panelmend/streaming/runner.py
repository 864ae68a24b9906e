"""Helpers for running ``foreachBatch`` streaming queries that write to an output directory."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from panelmend.sources.keyed_table import KeyedTable
from panelmend.sources.outputs import OutputFolder

# State never expires, so store it off-heap in RocksDB and checkpoint only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a streaming query.

    Attributes:
        files_per_batch: maximum part files per micro-batch; None reads all available files.
        poll_every: processing-time trigger interval, such as ``"1 minute"``; None stops the query
            once all available input is processed.
    """

    files_per_batch: int | None = None
    poll_every: str | None = None


AVAILABLE_NOW = Pace()


def run_batches(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output: OutputFolder,
    config: Pace,
    mode: str = "append",
) -> None:
    """Call ``handler(batch, version)`` for each micro-batch, with versions starting at 1.

    On restart, an uncommitted micro-batch is replayed with the same rows and version. A handler
    that publishes its results under that version therefore has exactly-once semantics.
    """
    trigger = (
        {"processingTime": config.poll_every}
        if config.poll_every
        else {"availableNow": True}
    )
    query = (
        stream.writeStream.foreachBatch(
            lambda batch, batch_id: handler(batch, batch_id + 1)
        )
        .outputMode(mode)
        .option("checkpointLocation", str(output.root / "checkpoint"))
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_aggregate(
    aggregate: DataFrame, name: str, keys: list[str], output: OutputFolder, config: Pace
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into the persisted table ``name``."""
    table = KeyedTable(output.root / name, aggregate.schema, keys)

    def upsert_batch(batch: DataFrame, version: int) -> None:
        if version > table.latest_version():
            table.upsert(version, lambda: batch)
        else:
            # Spark commits a micro-batch's state only if its rows are consumed, even on replay.
            batch.write.format("noop").mode("append").save()

    with _with_default_settings(aggregate.sparkSession, _STATE_SETTINGS):
        run_batches(aggregate, upsert_batch, output, config, mode="update")
    return table.read()


@contextmanager
def _with_default_settings(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
