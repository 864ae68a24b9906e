"""Data quality checks for invalid rows and signs of incomplete reporting."""

import operator
from collections.abc import Sequence
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, isnull, lit, try_divide, when

from panelmend.functions.aggregates import row_count
from panelmend.functions.scalar import positive_or_null, row_total
from panelmend.operators.rows import explode_records
from panelmend.operators.skew import join_lookup
from panelmend.schema import (
    FACILITIES,
    REGION_MONTH_KEYS,
    SERIES_KEYS,
    TEST,
    TIERS,
    TRAIN,
)


def exposure_anomalies(train: DataFrame, threshold: float = 1) -> DataFrame:
    """Return rows with more than ``threshold`` cases per member, adding ``cases_per_member``."""
    anomalies = train.filter(col("cases") > threshold * col("members"))
    return anomalies.withColumn("cases_per_member", try_divide("cases", "members"))


def floor_counts(train: DataFrame, floor: int = 1) -> DataFrame:
    """Count the rows per month with exactly ``floor`` cases, a sign of incomplete reporting."""
    return (
        train.filter(col("cases") == floor)
        .groupBy("period")
        .agg(row_count().alias("n_rows"))
    )


def floor_rows_in_span(
    train: DataFrame, floor: int = 1, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return rows with exactly ``floor`` cases, adding their series' date range and ``is_last``."""
    date_ranges = train.groupBy(*keys).agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period")
    )
    floor_rows = join_lookup(
        train.filter(col("cases") == floor), date_ranges, keys, "inner"
    )
    return floor_rows.withColumn("is_last", col("period") == col("last_period"))


def data_quality_summary(panel: DataFrame) -> DataFrame:
    """Return the failed and total row counts for each split and check.

    A single scan aggregates over two grouping sets: the bitmask of failed row-level checks, and
    region and month. Cross-row checks use the latter aggregates, which hold only four counts per
    group regardless of its size and are never sorted.
    """
    common_checks = {
        "odd_tier": ~col("tier").isin(*TIERS),
        "bad_members": positive_or_null("members").isNull(),
        "null_facility": reduce(operator.or_, map(isnull, FACILITIES)),
    }
    labelled_checks = {
        "bad_cases": positive_or_null("cases").isNull(),
        "bad_cost": positive_or_null("unit_cost").isNull(),
        "cases_over_members": col("cases") > col("members"),
    }
    row_checks = common_checks | labelled_checks
    check_bits = {check: 1 << index for index, check in enumerate(row_checks)}
    failure_mask = sum(
        when(row_checks[check], bit).otherwise(0) for check, bit in check_bits.items()
    )

    # The two standard tiers share a group, as sides 0 and 1. Any other tier gets its own group.
    is_second_tier = col("tier").eqNullSafe(TIERS[1])
    flagged = panel.select(
        *REGION_MONTH_KEYS,
        "split",
        when(is_second_tier, TIERS[0]).otherwise(col("tier")).alias("pair"),
        is_second_tier.cast("int").alias("side"),
        failure_mask.alias("faults"),
    )
    splits = (TRAIN, TEST)
    sides = (0, 1)
    month_keys = [*REGION_MONTH_KEYS, "pair"]
    counts = flagged.groupingSets([month_keys, ["faults"]], *month_keys, "faults").agg(
        *(
            count_if((col("split") == split) & (col("side") == side)).alias(
                f"{split}{side}"
            )
            for split, side in product(splits, sides)
        )
    )

    def count_tier_rows(side: int) -> Column:
        return col(f"{TRAIN}{side}") + col(f"{TEST}{side}")

    def aggregate_months(split: str, side: int) -> list[Column]:
        count_col = f"{split}{side}"
        return [
            F.sum(count_col).alias(count_col),
            count_if(col(count_col) > 0).alias(f"{count_col}_cells"),
            F.sum(when(count_tier_rows(1 - side) == 0, col(count_col))).alias(
                f"{count_col}_alone"
            ),
        ]

    aggregated = counts.groupBy("region_id", "pair", "faults").agg(
        *(
            expr
            for split, side in product(splits, sides)
            for expr in aggregate_months(split, side)
        )
    )

    def count_failures(split: str, side: int, check: str) -> Column:
        count_col = f"{split}{side}"
        if check in check_bits:
            return when(
                col("faults").bitwiseAND(check_bits[check]) != 0, col(count_col)
            )
        series_counts = {
            "n_rows": col(count_col),
            "repeated_cell": col(count_col) - col(f"{count_col}_cells"),
            "no_sibling": when(col("pair") == TIERS[0], col(f"{count_col}_alone")),
            "unseen_series": when(col(f"{TRAIN}{side}") == 0, col(count_col)),
        }
        return when(isnull("faults"), series_counts[check])

    def sum_counts(split: str, check: str) -> Column:
        return coalesce(
            F.sum(row_total(count_failures(split, side, check) for side in sides)),
            lit(0),
        )

    checks_by_split = {TRAIN: labelled_checks, TEST: ["unseen_series"]}
    return aggregated.agg(
        explode_records(
            [
                lit(split).alias("split"),
                lit(check).alias("check_name"),
                sum_counts(split, check).alias("n_failed"),
                sum_counts(split, "n_rows").alias("n_rows"),
            ]
            for split, split_checks in checks_by_split.items()
            for check in ("repeated_cell", "no_sibling", *common_checks, *split_checks)
        )
    )
