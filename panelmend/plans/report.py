"""The exploration report: all main tables in one restartable run."""

from pyspark.sql import DataFrame, SparkSession

from panelmend.plans import (
    checks,
    correlations,
    features,
    outliers,
    profiling,
    scoring,
    submissions,
)
from panelmend.session import literal_table, run_concurrently
from panelmend.sources.outputs import open_output
from panelmend.sources.tables import PANEL_TABLES

# The longest jobs come first, so that the short ones fill the gaps they leave.
REPORT_TABLES = (
    correlations.corr_focus,
    scoring.report_baseline_scores,
    submissions.submission_summary,
    correlations.corr_shifted_pairs,
    profiling.period_stats,
    profiling.region_ratios,
    features.feature_completeness,
    outliers.outlier_mix,
    outliers.outlier_rate,
    profiling.period_totals,
    correlations.corr_matrix,
    checks.unpaired_periods,
    checks.train_only_series,
    checks.split_ratio,
)


def exploration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each report table to a folder of its name, and then ``index``, which lists them all."""
    inputs = [*PANEL_TABLES, *submissions.SUBMISSIONS.values()]
    output = open_output(spark, output_dir, "exploration_report", data_dir, inputs)

    def write(job) -> tuple[str, int]:
        return (
            job.__name__,
            output.table(job.__name__, lambda: job(spark, data_dir)).count(),
        )

    def index() -> DataFrame:
        written = run_concurrently(spark, write, REPORT_TABLES)
        return literal_table(spark, written, "table_name string, n_rows bigint")

    return output.report("index", index)
