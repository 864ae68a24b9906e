"""Data profiling plans for the panel: totals, ratios and distributions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelmend.operators import rollups, statistics
from panelmend.operators.rows import filter_period, filter_slice
from panelmend.schema import (
    CLOSING_MONTH,
    FACILITIES,
    MEASURES,
    ROW_KEYS,
    SERIES_KEYS,
    TARGETS,
    TEST,
    TIERS,
    TRAIN,
)
from panelmend.session import literal_table
from panelmend.sources.tables import read_panel, read_table

SHARED_MEASURES = ("members", *FACILITIES)


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly case and cost totals per tier, with mean cost and per-region averages."""
    return rollups.period_totals(read_table(spark, data_dir, "panel_train"))


def region_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum labelled rows by region, month, tier and facility mix, and add usage and cost ratios."""
    return rollups.region_ratios(read_table(spark, data_dir, "panel_train"))


def series_signature_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct facility signatures in each labelled series."""
    return rollups.series_signature_counts(read_table(spark, data_dir, "panel_train"))


def monthly_seasonality(
    spark: SparkSession, data_dir: str, before: date = CLOSING_MONTH
) -> DataFrame:
    """Compute the monthly seasonal index of cases per tier, normalized for region size.

    ``seasonal_index`` is 1 for an average month and 1.1 for a month with 10% more cases.
    """
    train = read_table(spark, data_dir, "panel_train")
    return rollups.monthly_seasonality(filter_period(train, before=before))


def series_drilldown(
    spark: SparkSession,
    data_dir: str,
    region_id: int = 1,
    tier: int = TIERS[0],
    before: date = CLOSING_MONTH,
) -> DataFrame:
    """Return one series for inspection, excluding the incomplete closing month by default."""
    series_df = filter_slice(
        read_panel(spark, data_dir), region_id=region_id, tier=tier
    )
    return filter_period(series_df, before=before).select(
        *ROW_KEYS, "period", *SERIES_KEYS, *MEASURES
    )


def period_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum, exact median and mean of cases per month."""
    return statistics.period_stats(read_table(spark, data_dir, "panel_train"))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for every measure in the labelled table."""
    train = read_table(spark, data_dir, "panel_train")
    return statistics.describe_columns(train, [*SHARED_MEASURES, *TARGETS])


def approx_period_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly medians of both targets in one pass, without a full sort."""
    train = read_table(spark, data_dir, "panel_train")
    stats_df = statistics.approx_describe_columns(train, ["period"], TARGETS)
    renamed_df = stats_df.withColumnsRenamed(
        {"column_name": "target", "q2": "approx_median"}
    )
    return renamed_df.filter("n_values > 0").select(
        "period", "target", "n_values", "approx_median"
    )


def approx_describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of each shared measure per split to compare distributions."""
    splits_df = literal_table(spark, [(TRAIN,), (TEST,)], "split string")
    padded_df = read_panel(spark, data_dir).unionByName(
        splits_df, allowMissingColumns=True
    )
    return statistics.approx_describe_columns(padded_df, ["split"], SHARED_MEASURES)


def approx_distinct_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly distinct counts of reporting regions and facility signatures."""
    return statistics.approx_distinct_profiles(read_panel(spark, data_dir))
