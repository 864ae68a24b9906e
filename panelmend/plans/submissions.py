"""Jobs that validate, correct and publish submissions, and merge them into the panel.

A ``submission`` argument is either a table name in the data folder or the path to any CSV or
Parquet table of estimates.
"""

import re
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from panelmend.operators import estimates
from panelmend.operators.outliers import outside_history, series_spread
from panelmend.operators.rows import filter_slice, override_period, union_all
from panelmend.operators.statistics import QUARTILES, describe_columns
from panelmend.schema import (
    CELL_KEYS,
    CLOSING_MONTH,
    ESTIMATES,
    MEASURES,
    ROW_KEYS,
    SERIES_KEYS,
)
from panelmend.session import materialize, run_concurrently
from panelmend.sources.outputs import open_output
from panelmend.sources.tables import (
    PANEL_TABLES,
    DataFolder,
    read_panel,
    read_table,
    resolve_table_path,
)

FINAL = "estimates_final"
SUBMISSIONS = {"draft": "estimates_draft", "final": FINAL}


def validate_submission(
    spark: SparkSession, data_dir: str, submission: str = FINAL
) -> DataFrame:
    """Check that a submission has one valid estimate per unlabelled row and return any violations.

    An id may be ``missing``, ``unknown`` or ``repeated``, or have an estimate that is
    ``not_finite`` or, for cases, ``below_floor``. The result is empty for a valid submission.
    """
    test_df = read_table(spark, data_dir, "panel_test")
    return estimates.validate_submission(
        test_df, _read_submission(spark, data_dir, submission)
    )


def submission_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for both submissions over the unlabelled rows."""
    test_df = read_table(spark, data_dir, "panel_test").select("row_id")

    def summarize_submission(name: str) -> DataFrame:
        df = estimates.join_submission(
            test_df, read_table(spark, data_dir, SUBMISSIONS[name])
        )
        summary_df = describe_columns(materialize(df.select(*ESTIMATES)), ESTIMATES)
        return summary_df.withColumn("submission", lit(name))

    stat_cols = (
        "n_values",
        "n_null",
        "min_value",
        *QUARTILES,
        "max_value",
        "mean_value",
    )
    summaries_df = union_all(run_concurrently(spark, summarize_submission, SUBMISSIONS))
    return summaries_df.select("submission", "column_name", *stat_cols)


def submission_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift from the draft to the final submission by month and tier."""
    draft_df, final_df = (
        read_table(spark, data_dir, table) for table in SUBMISSIONS.values()
    )
    return estimates.submission_drift(
        read_table(spark, data_dir, "panel_test"), draft_df, final_df
    )


def implausible_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final case estimates that are outliers relative to their series' history.

    Series with fewer than two distinct known values have no variance and are skipped.
    """
    stats_df = series_spread(read_table(spark, data_dir, "panel_train"))
    outliers_df = outside_history(
        _read_final_estimates(spark, data_dir), "predict_case", stats_df
    )
    return outliers_df.select(
        "row_id", *CELL_KEYS, "predict_case", "series_mean", "series_sd", "side"
    )


def closing_month_override(
    spark: SparkSession, data_dir: str, month: date = CLOSING_MONTH, value: float = 1.0
) -> DataFrame:
    """Return the final submission with the incomplete month's case estimates set to ``value``."""
    flagged_df = _read_final_estimates(spark, data_dir).withColumns(
        {"original_case": F.col("predict_case"), "overridden": F.col("period") == month}
    )
    overridden_df = override_period(flagged_df, "predict_case", month, value)
    return overridden_df.select(
        "row_id", "period", "original_case", *ESTIMATES, "overridden"
    )


def publish_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the final cases and the draft's costs as one ``submission``, and read it back."""

    def merge_submissions() -> DataFrame:
        source_tables = {
            "predict_case": "estimates_final",
            "predict_unit_cost": "estimates_draft",
        }
        return estimates.combine_predictions(
            [
                estimates.mean_estimates(read_table(spark, data_dir, table), [col])
                for col, table in source_tables.items()
            ]
        )

    inputs = list(SUBMISSIONS.values())
    return open_output(
        spark, output_dir, "publish_submission", data_dir, inputs
    ).submission(merge_submissions)


def complete_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    submission: str = FINAL,
) -> DataFrame:
    """Write ``completed_panel``, imputing unknown targets with the submitted estimates.

    Only unlabelled rows are imputed. Estimates for duplicate ids are averaged.
    """
    inputs = _with_submission(spark, data_dir, submission)
    output = open_output(
        spark, output_dir, "complete_panel", inputs, [*PANEL_TABLES, FINAL]
    )
    return output.table(
        "completed_panel", lambda: _build_completed_panel(spark, inputs)
    )


def completed_period_totals(
    spark: SparkSession, data_dir: str, submission: str = FINAL
) -> DataFrame:
    """Aggregate cases and spending by month and tier after imputation, with the estimated share."""
    submission_df = _read_submission(spark, data_dir, submission)
    return estimates.completed_period_totals(read_panel(spark, data_dir), submission_df)


def region_profile(
    spark: SparkSession,
    data_dir: str,
    regions: Sequence[int] | None = None,
    submission: str = FINAL,
) -> DataFrame:
    """Return monthly members and cases before and after imputation, for all or selected regions."""
    panel_df = read_panel(spark, data_dir, MEASURES)
    if regions is not None:
        panel_df = filter_slice(panel_df, region_id=regions)
    return estimates.region_profile(
        panel_df, _read_submission(spark, data_dir, submission)
    )


def review_submissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    submissions: Mapping[str, str] = SUBMISSIONS,
) -> DataFrame:
    """Run all review steps on each submission, valid or not, and write a ``verdicts`` summary.

    Each review writes ``problems``, ``completed_panel``, ``monthly_totals`` and
    ``region_profiles`` under ``reviews/<name>``. Reviews are independent of each other.
    """
    if not submissions or not all(
        re.fullmatch(r"[^\W_][\w .-]*", name) for name in submissions
    ):
        raise ValueError(
            "name at least one submission, each with a name that suits a folder"
        )
    inputs = {
        name: _with_submission(spark, data_dir, path)
        for name, path in submissions.items()
    }
    fingerprints = {
        name: resolve_table_path(spark, folder, FINAL).fingerprint()
        for name, folder in inputs.items()
    }
    job = "review_submissions"
    output = open_output(
        spark, output_dir, job, data_dir, PANEL_TABLES, submissions=fingerprints
    )
    steps = {
        "problems": validate_submission,
        "completed_panel": _build_completed_panel,
        "monthly_totals": completed_period_totals,
        "region_profiles": region_profile,
    }

    def run_review(name: str) -> DataFrame:
        tables = {
            table: output.table(
                f"reviews/{name}/{table}", partial(step, spark, inputs[name])
            )
            for table, step in steps.items()
        }
        return estimates.summarize_review(**tables).select(
            lit(name).alias("submission"), "*"
        )

    return output.report(
        "verdicts", lambda: union_all(run_concurrently(spark, run_review, inputs))
    )


def _with_submission(spark: SparkSession, data_dir: str, submission: str) -> DataFolder:
    """Return the data folder with its final estimates table overridden by ``submission``."""
    is_table = submission in SUBMISSIONS.values()
    path = resolve_table_path(spark, data_dir, submission) if is_table else submission
    return DataFolder(data_dir, **{FINAL: str(path)})


def _read_submission(spark: SparkSession, data_dir: str, submission: str) -> DataFrame:
    return read_table(spark, _with_submission(spark, data_dir, submission), FINAL)


def _build_completed_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    panel_df = read_panel(spark, data_dir, MEASURES)
    completed_df = estimates.overlay_predictions(
        panel_df, read_table(spark, data_dir, FINAL)
    )
    return completed_df.select(*ROW_KEYS, "period", *SERIES_KEYS, *MEASURES, "imputed")


def _read_final_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    test_df = read_table(spark, data_dir, "panel_test").select("row_id", *CELL_KEYS)
    return estimates.join_submission(test_df, read_table(spark, data_dir, FINAL))
