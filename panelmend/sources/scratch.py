"""Temporary storage for large intermediate results, with eager cleanup.

By default, Spark retains checkpoints and shuffle files at least until a later garbage collection,
so disk usage accumulates across consecutive steps.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame

from panelmend.session import configured, materialize, get_shared_folder
from panelmend.sources.files import SharedPath

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class ScratchStorage(ExitStack):
    """Materializes DataFrames in the shared directory and deletes their files on close.

    A DataFrame's shuffle files are deleted as soon as it is materialized.
    """

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as Parquet, which is compact and supports column pruning."""
        spark = df.sparkSession
        path = str(
            self.enter_context(SharedPath(spark, get_shared_folder(spark)).scratch())
        )
        with configured(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    def checkpoint(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``. Unlike ``table``, this preserves partitioning and ordering."""
        spark = df.sparkSession
        with configured(spark, _SHUFFLE_CLEANUP_SETTING, "true"):
            # A DataFrame captures this config at creation, so create a new one with select("*").
            checkpointed_df = materialize(df.select("*"))
        path = (
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        )
        self.callback(SharedPath(spark, path)._remove)
        return checkpointed_df

    def supersede(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``, then delete all earlier results. ``df`` may safely depend on them."""
        with self.pop_all():
            return self.checkpoint(df)
