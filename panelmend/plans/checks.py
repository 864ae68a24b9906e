"""Input data quality checks: coverage, split balance and anomalies."""

from pyspark.sql import DataFrame, SparkSession

from panelmend.operators import coverage, quality, tiers
from panelmend.schema import CELL_KEYS, TIERS
from panelmend.sources.tables import read_panel, read_table

COUNT_GRAINS = {
    "region": ("region_id",),
    "period": ("period",),
    "period_tier": ("period", "tier"),
    "all": (),
}


def panel_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, region and series counts and the date range of each split."""
    return coverage.panel_overview(read_panel(spark, data_dir))


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each basic data quality check in both inputs.

    The checks cover duplicate cells, unexpected tiers, months without the sibling tier, missing or
    invalid values, and test series that have no labelled row. A row may fail several checks.
    """
    return quality.data_quality_summary(read_panel(spark, data_dir))


def group_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each split's rows by region, by month, by month and tier, and overall."""
    return coverage.group_counts(read_panel(spark, data_dir), COUNT_GRAINS)


def split_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of unlabelled rows per month, which should be stable over time."""
    return coverage.split_ratio(read_panel(spark, data_dir))


def split_grid(spark: SparkSession, data_dir: str, tier: int = TIERS[0]) -> DataFrame:
    """Report whether each region-month of one tier has train rows, test rows or both."""
    return coverage.split_grid(read_panel(spark, data_dir), tier)


def train_only_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series that have train rows but no test rows."""
    return coverage.train_only_series(read_panel(spark, data_dir))


def series_test_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of test rows per series."""
    return coverage.series_test_share(read_panel(spark, data_dir))


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of consecutive months in which a series has no rows."""
    return coverage.missing_months(read_panel(spark, data_dir))


def gap_profile(spark: SparkSession, data_dir: str, col: str = "cases") -> DataFrame:
    """Count the rows to impute by gap length and position relative to their series' known values.

    Combined with ``error_by_gap``, this shows the expected error of neighbour-mean imputation.
    """
    return coverage.gap_profile(read_panel(spark, data_dir, [col]), col)


def unpaired_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return region-months with a missing tier, duplicate rows or mismatched member counts."""
    return coverage.find_tier_mismatches(read_panel(spark, data_dir))


def tier_conflicts(
    spark: SparkSession, data_dir: str, col: str = "members"
) -> DataFrame:
    """Return labelled region-months whose two tiers report different values of ``col``."""
    return tiers.find_tier_conflicts(read_table(spark, data_dir, "panel_train"), col)


def exposure_anomalies(
    spark: SparkSession, data_dir: str, limit: float = 1
) -> DataFrame:
    """Return labelled rows that report more than ``limit`` cases per member."""
    anomalies = quality.exposure_anomalies(
        read_table(spark, data_dir, "panel_train"), limit
    )
    return anomalies.select(
        "row_id", *CELL_KEYS, "members", "cases", "cases_per_member"
    )


def floor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count single-case rows per month. These are more frequent where reporting is incomplete."""
    return quality.floor_counts(read_table(spark, data_dir, "panel_train"))


def floor_rows_in_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each single-case row falls in the last labelled month of its series."""
    floor_rows = quality.floor_rows_in_span(read_table(spark, data_dir, "panel_train"))
    return floor_rows.select(
        "row_id", *CELL_KEYS, "first_period", "last_period", "is_last"
    )
