"""Output directories with atomic, idempotent writes.

Each output is written to a hidden staging path and renamed on completion. Rerunning a job in the
same directory skips completed outputs and computes only the missing ones. Outputs are never
overwritten or deleted, so a run is rejected if its inputs or settings differ from the original run.
"""

import json
import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from panelmend.session import get_shared_folder
from panelmend.sources.csv_files import read_predictions_csv, write_predictions_csv
from panelmend.sources.files import SharedPath
from panelmend.sources.tables import resolve_table_path

logger = logging.getLogger(__name__)

RUN_RECORD = "_run.json"

OUTPUT_ROOT_SETTING = "spark.panelmend.outputRoot"


def publish(target: SharedPath, write_fn: Callable[[SharedPath], None]) -> None:
    """Call ``write_fn`` on a staging path and rename it to ``target``. Skip if ``target`` exists."""
    if target.exists():
        logger.info("keeping finished output %s", target)
        return
    with target.staged() as staging:
        write_fn(staging)
    logger.info("wrote %s", target)


class OutputFolder:
    """The output directory for one job and one set of inputs."""

    def __init__(self, root: SharedPath):
        self.root = root

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Write an output in any format unless it already exists, and return its path."""
        target = self.root / name
        publish(target, lambda staging: write_fn(str(staging)))
        return str(target)

    def table(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Return the Parquet table ``name``, calling ``build_fn`` to create it only if missing."""
        reader = self.root.spark.read

        def write_parquet(path: str) -> None:
            df = build_fn()
            df.write.parquet(path)
            reader.schema(df.schema)

        return reader.parquet(self.publish(name, write_parquet))

    def report(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Persist and return a small summary via ``table``, and log its rows."""
        summary = self.table(name, lambda: build_fn().repartition(1))
        if logger.isEnabledFor(logging.INFO):
            for row in summary.collect():
                logger.info("%s: %s", name, row.asDict())
        return summary

    def submission(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Write the ``submission`` CSV directory from ``build_fn`` if missing, and read it back."""
        path = self.publish(
            "submission", lambda staging: write_predictions_csv(build_fn(), staging)
        )
        return read_predictions_csv(self.root.spark, path)


def open_output(
    spark: SparkSession,
    output_dir: str | None,
    job: str,
    data_dir: str,
    inputs: Sequence[str],
    **settings,
) -> OutputFolder:
    """Start or resume ``job`` in ``output_dir``, or start it in a new directory if none is given.

    New directories are created under ``spark.panelmend.outputRoot``. If that is also unset, outputs
    are treated as temporary and stored alongside the checkpoints. ``inputs`` lists the tables in
    ``data_dir`` that must be unchanged for the job to resume.
    """
    if not output_dir:
        parent = spark.conf.get(OUTPUT_ROOT_SETTING, None) or get_shared_folder(spark)
        output_dir = f"{parent}/{job}-{uuid.uuid4().hex}"
    root = SharedPath(spark, output_dir)
    fingerprints = {
        name: resolve_table_path(spark, data_dir, name).fingerprint() for name in inputs
    }
    normalized_settings = json.loads(json.dumps(settings, default=str))
    manifest = {"job": job, "inputs": fingerprints, "settings": normalized_settings}
    manifest_path = root / RUN_RECORD
    if not manifest_path.exists():
        with manifest_path.staged() as staging:
            staging.write_json(manifest)
    stored_manifest = manifest_path.read_json()
    mismatched_keys = [
        key for key in manifest if manifest[key] != stored_manifest.get(key)
    ]
    if mismatched_keys:
        raise FileExistsError(
            f"{root} holds a run that differs in its {' and '.join(mismatched_keys)}; "
            "choose a new output folder"
        )
    return OutputFolder(root)
