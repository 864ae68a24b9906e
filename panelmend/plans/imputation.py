"""Target imputation plans that do not require a trained model."""

from pyspark.sql import DataFrame, SparkSession

from panelmend.operators import baselines, calendar
from panelmend.operators.effects import impute_by_effects
from panelmend.operators.rows import filter_slice, split_rows
from panelmend.schema import ESTIMATES, ROW_KEYS, TARGETS, TEST, TRAIN
from panelmend.sources.outputs import open_output
from panelmend.sources.tables import PANEL_TABLES, read_panel


def impute_unit_cost(
    spark: SparkSession, data_dir: str, leak_free: bool = False
) -> DataFrame:
    """Impute unit cost as the mean of the previous and next non-null costs (production method).

    Before the first or after the last observed cost of a series, that cost is used. The estimate is
    null if the series has no cost or, unless ``leak_free`` is set, if its only cost is in its first
    or last row.
    """
    panel = read_panel(spark, data_dir, ["unit_cost"])
    return baselines.impute_unit_cost(panel, leak_free).select(
        "row_id", "predict_unit_cost"
    )


def adjacent_mean_submission(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a baseline ``submission`` that estimates both targets from the two adjacent rows.

    Only adjacent rows are used, so a row between two other unlabelled rows gets null estimates.
    """

    def build() -> DataFrame:
        panel = read_panel(spark, data_dir, TARGETS)
        estimates_df = baselines.with_estimates(panel, baselines.predict_adjacent_mean)
        return filter_slice(estimates_df, split=TEST)

    output = open_output(
        spark, output_dir, "adjacent_mean_submission", data_dir, PANEL_TABLES
    )
    return output.submission(build).drop("split")


def naive_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute previous-value, next-value and blended estimates of both targets for every row."""
    prediction_cols = [
        f"{target}_{name}" for target in TARGETS for name in baselines.NAIVE_PREDICTORS
    ]
    predictions_df = baselines.naive_predictions(read_panel(spark, data_dir, TARGETS))
    return predictions_df.select(*ROW_KEYS, *prediction_cols)


def predict_neighbor_mean(
    spark: SparkSession, data_dir: str, leak_free: bool = False
) -> DataFrame:
    """Estimate both targets for every row using the production imputation method for unit cost."""
    estimates_df = baselines.with_estimates(
        read_panel(spark, data_dir, TARGETS),
        lambda col: baselines.predict_neighbor_mean(col, leak_free),
    )
    return estimates_df.select(*ROW_KEYS, *ESTIMATES)


def predict_lead_carried(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each row's targets from the next row, forward-filling where the lead is null."""
    panel = read_panel(spark, data_dir, TARGETS)
    estimates_df = baselines.with_estimates(panel, baselines.predict_lead_carried)
    return estimates_df.select(*ROW_KEYS, *ESTIMATES)


def predict_region_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each row's cases and unit cost as the exact medians for its region."""
    panel = read_panel(spark, data_dir, TARGETS)
    medians_df = baselines.predict_group_median(panel, filter_slice(panel, split=TRAIN))
    return baselines.as_estimates(medians_df, "median").select(
        *ROW_KEYS, "region_id", *ESTIMATES
    )


def two_way_effects_imputation(
    spark: SparkSession, data_dir: str, sweeps: int = 10
) -> DataFrame:
    """Impute cases from a per-series fixed effect and a month effect shared by all regions.

    The month effect captures shocks, such as the closing month, that neighbouring rows do not.
    """
    train, test = split_rows(read_panel(spark, data_dir, ["cases"]))
    return impute_by_effects(train, test, sweeps).select("row_id", "predict_case")


def fill_calendar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ``regular_panel`` with one row per series and month, including months with no data."""
    output = open_output(spark, output_dir, "fill_calendar", data_dir, PANEL_TABLES)
    panel = read_panel(spark, data_dir, TARGETS)
    return output.table("regular_panel", lambda: calendar.fill_calendar(panel))
