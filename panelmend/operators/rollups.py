"""Aggregate panel totals and ratios by month, region and facility mix."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_distinct,
    isnotnull,
    lit,
    try_divide,
    when,
    year,
)

from panelmend.functions.aggregates import row_count
from panelmend.functions.scalar import profile_signature, row_total
from panelmend.operators.rows import explode_records
from panelmend.schema import CELL_KEYS, FACILITIES, SERIES_KEYS

MONTH_TIER_KEYS = ("period", "tier")


def with_facility_signature(panel: DataFrame) -> DataFrame:
    """Add ``fac_signature``, a string that identifies the row's facility mix."""
    return panel.withColumn("fac_signature", profile_signature(FACILITIES))


def facility_profile(panel: DataFrame) -> DataFrame:
    """Add the facility signature and facility totals.

    ``fac_total`` ignores null counts, while ``fac_total_strict`` is null if any count is null.
    """
    # A second sum would make the generated method too long for the JVM to compile.
    strict_total = when(~F.col("fac_signature").contains("NA"), F.col("fac_total"))
    with_total = with_facility_signature(panel).withColumn(
        "fac_total", row_total(FACILITIES)
    )
    return with_total.withColumn("fac_total_strict", strict_total)


def cell_totals(train: DataFrame, keys: Sequence[str] = CELL_KEYS) -> DataFrame:
    """Aggregate row count, cases, cost and cases with a non-null cost per cell or cell subgroup."""
    return train.groupBy(*keys).agg(
        row_count().alias("n_rows"),
        F.sum("cases").alias("total_cases"),
        F.sum(F.col("unit_cost") * F.col("cases")).alias("total_cost"),
        F.sum(when(isnotnull("unit_cost"), F.col("cases"))).alias("costed_cases"),
    )


def merge_cell_totals(partial_totals: DataFrame) -> DataFrame:
    """Merge partial ``cell_totals`` aggregates into one row per cell."""
    metric_cols = ("n_rows", "total_cases", "total_cost", "costed_cases")
    return partial_totals.groupBy(*CELL_KEYS).agg(
        *(F.sum(col).alias(col) for col in metric_cols)
    )


def roll_up_cells(cells: DataFrame) -> DataFrame:
    """Roll up ``cell_totals`` by month and tier. Each non-empty cell is one distinct region."""
    return (
        cells.filter(F.col("n_rows") > 0)
        .groupBy(*MONTH_TIER_KEYS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            row_count().alias("n_regions"),
            *(
                F.sum(col).alias(col)
                for col in ("total_cases", "total_cost", "costed_cases")
            ),
        )
    )


def period_totals(train: DataFrame) -> DataFrame:
    """Compute totals, case-weighted mean cost and per-region averages by month and tier."""
    return roll_up_cells(cell_totals(train)).select(
        *MONTH_TIER_KEYS,
        "total_cases",
        "total_cost",
        try_divide("total_cost", "costed_cases").alias("avg_cost"),
        "n_regions",
        try_divide("total_cases", "n_regions").alias("cases_per_region"),
        try_divide("total_cost", "n_regions").alias("cost_per_region"),
    )


def region_ratios(train: DataFrame) -> DataFrame:
    """Sum measures by cell and facility mix, then add cases per member and unit cost over cases."""
    sums = [F.sum(col).alias(col) for col in ("members", "cases", "unit_cost")]
    return (
        with_facility_signature(train)
        .groupBy("region_id", "period", "tier", "fac_signature")
        .agg(row_count().alias("n_rows"), *sums)
        .withColumns(
            {
                "cases_per_member": try_divide("cases", "members"),
                "unit_cost_over_cases": try_divide("unit_cost", "cases"),
            }
        )
    )


def series_signature_counts(
    train: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Count distinct (month, facility signature) pairs and distinct signatures per series."""
    period_counts = (
        with_facility_signature(train)
        .groupBy(*keys, "fac_signature")
        .agg(count_distinct("period").alias("n_periods"))
    )
    return period_counts.groupBy(*keys).agg(
        F.sum("n_periods").alias("n_groups"), row_count().alias("n_signatures")
    )


def monthly_seasonality(train: DataFrame) -> DataFrame:
    """Compute the seasonal index by tier and calendar month from rows with positive cases.

    The index is the mean ratio of cases to their series' yearly mean. All twelve months are
    aggregated in one row per series and year, which avoids a join to the yearly mean.
    """
    cases = F.col("cases").cast("double")
    cases_by_month = {
        month: when(F.month("period") == month, cases) for month in range(1, 13)
    }
    monthly_ratios = (
        train.filter(cases > 0)
        .groupBy(*SERIES_KEYS, year("period").alias("year"))
        .agg(
            explode_records(
                [
                    lit(month).alias("month"),
                    count(value).alias("n_rows"),
                    (F.sum(value) / avg(cases)).alias("ratio_sum"),
                ]
                for month, value in cases_by_month.items()
            )
        )
    )
    return (
        monthly_ratios.filter(F.col("n_rows") > 0)
        .groupBy("tier", "month")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("ratio_sum") / F.sum("n_rows")).alias("seasonal_index"),
        )
    )
