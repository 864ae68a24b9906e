"""Ingestion plans that load source data into tables."""

from pyspark.sql import DataFrame, SparkSession

from panelmend.operators import intake
from panelmend.operators.features import with_series_labels
from panelmend.operators.series import sort_panel
from panelmend.schema import ESTIMATE_SCHEMA, MEASURES, ROW_KEYS, TRAIN_SCHEMA
from panelmend.session import cached, materialize
from panelmend.sources.outputs import open_output
from panelmend.sources.tables import PANEL_TABLES, read_panel, read_table


def load_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union both splits into the sorted ``panel`` table, with series and calendar labels.

    Facility counts are included in the stored table but not in the returned DataFrame.
    """

    def build() -> DataFrame:
        return with_series_labels(sort_panel(read_panel(spark, data_dir)))

    output = open_output(spark, output_dir, "load_panel", data_dir, PANEL_TABLES)
    dimension_cols = ("period", "region_id", "tier", "series_id", "month", "year")
    return output.table("panel", build).select(
        *ROW_KEYS, "sort_pos", *dimension_cols, *MEASURES
    )


def ingest_panel_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid panel lines into the typed ``accepted`` table and the rest into ``quarantine``.

    Files named ``train*`` contain labelled rows; all others contain unlabelled rows. Headers and
    blank lines are skipped. A line is valid if it has the expected field count, all four keys, and
    only values that match their column types. Duplicate lines and ids are kept so that the data
    quality checks can report them.
    """
    output = open_output(
        spark, output_dir, "ingest_panel_csv", data_dir, ["panel_csv_lines"]
    )
    with cached(
        intake.validate_panel_lines(read_table(spark, data_dir, "panel_csv_lines"))
    ) as validated_df:
        output.table("quarantine", lambda: intake.quarantined_lines(validated_df))
        return output.table(
            "accepted", lambda: intake.accepted_rows(validated_df, TRAIN_SCHEMA)
        )


def panel_csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write rejected panel lines and their reasons for data providers, without loading valid lines.

    ``reason`` is the first of ``field_count``, ``missing_key`` and ``bad_value`` that applies, and
    ``bad_column`` is the leftmost column with that error.
    """
    output = open_output(
        spark, output_dir, "panel_csv_quarantine", data_dir, ["panel_csv_lines"]
    )
    validated_df = intake.validate_panel_lines(
        read_table(spark, data_dir, "panel_csv_lines")
    )
    with cached(validated_df.drop(*TRAIN_SCHEMA.names)) as line_status_df:
        return output.table(
            "quarantine", lambda: intake.quarantined_lines(line_status_df)
        )


def ingest_estimates_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load valid estimates into ``accepted``, and write ``refused_files`` and ``quarantine``.

    A file is rejected entirely if its header does not exactly match the submission header, since
    its columns might be swapped.
    """
    source_table = "estimate_csv_lines"
    output = open_output(
        spark, output_dir, "ingest_estimates_csv", data_dir, [source_table]
    )
    lines_df = read_table(spark, data_dir, source_table)
    files_df = materialize(intake.validate_estimate_headers(lines_df))
    output.table(
        "refused_files", lambda: files_df.filter("NOT is_accepted").drop("is_accepted")
    )
    with cached(intake.validate_estimate_lines(lines_df, files_df)) as validated_df:
        output.table("quarantine", lambda: intake.quarantined_lines(validated_df))
        return output.table(
            "accepted", lambda: intake.accepted_rows(validated_df, ESTIMATE_SCHEMA)
        )
