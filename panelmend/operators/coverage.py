"""Panel coverage statistics: row counts, missing data and the labelled/unlabelled split."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lag,
    least,
    months_between,
    trunc,
    try_divide,
    when,
)

from panelmend.functions.aggregates import row_count
from panelmend.functions.scalar import month_gap, positive_or_null
from panelmend.operators import lookups
from panelmend.operators.rows import filter_slice, unpivot_columns
from panelmend.operators.series import look_around
from panelmend.schema import REGION_MONTH_KEYS, SERIES_KEYS, TEST, TRAIN


def split_counts(panel: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count each group's rows per split, as ``n_train`` and ``n_test``."""
    return panel.groupBy(*by).agg(
        count_if(F.col("split") == TRAIN).alias("n_train"),
        count_if(F.col("split") == TEST).alias("n_test"),
    )


def share_of_group(col: str, by: Sequence[str]) -> Column:
    """Return ``col`` as a fraction of its group total. Intended for already aggregated tables."""
    return try_divide(col, F.sum(col).over(Window.partitionBy(*by)))


def panel_overview(panel: DataFrame) -> DataFrame:
    """Return each split's row, region and series counts, and its first and last month."""
    series_stats = panel.groupBy("split", *SERIES_KEYS).agg(
        row_count().alias("n_rows"),
        F.min("period").alias("first"),
        F.max("period").alias("last"),
    )
    return series_stats.groupBy("split").agg(
        F.sum("n_rows").alias("n_rows"),
        count_distinct("region_id").alias("n_regions"),
        row_count().alias("n_series"),
        F.min("first").alias("first_period"),
        F.max("last").alias("last_period"),
    )


def train_only_series(panel: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the series that have Train rows but no Test rows."""
    return filter_slice(split_counts(panel, keys), n_test=0).drop("n_test")


def series_test_share(panel: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Compute the fraction of Test rows for each series present in both splits."""
    in_both_splits = split_counts(panel, keys).filter(least("n_train", "n_test") > 0)
    return in_both_splits.withColumn(
        "test_share", F.col("n_test") / (F.col("n_train") + F.col("n_test"))
    )


def split_grid(panel: DataFrame, tier: int) -> DataFrame:
    """Classify each region and month of one tier as Train, Test or ``Both``."""
    split = (
        when(F.col("n_test") == 0, TRAIN)
        .when(F.col("n_train") == 0, TEST)
        .otherwise("Both")
    )
    cells = split_counts(filter_slice(panel, tier=tier), REGION_MONTH_KEYS)
    return cells.withColumn("split", split)


def split_ratio(panel: DataFrame, time_col: str = "period") -> DataFrame:
    """Return each month's row count per split (null if zero) and its fraction of Test rows.

    ``test_ratio`` needs both splits, whereas ``test_share`` is 1 for a month without Train rows.
    """
    n_train = positive_or_null("n_train")
    n_test = positive_or_null("n_test")
    return split_counts(panel, [time_col]).select(
        time_col,
        n_train.alias("n_train"),
        n_test.alias("n_test"),
        (n_test / (n_train + n_test)).alias("test_ratio"),
        (n_test / (F.col("n_train") + n_test)).alias("test_share"),
    )


def group_counts(panel: DataFrame, grains: Mapping[str, Sequence[str]]) -> DataFrame:
    """Count each split's rows at several named grains, in one scan using grouping sets."""
    cols = list(dict.fromkeys(col for by in grains.values() for col in by))

    def grouping_id(by: Sequence[str]) -> int:
        return sum(1 << bit for bit, col in enumerate(reversed(cols)) if col not in by)

    grain = coalesce(
        *(
            when(F.col("_grouping") == grouping_id(by), name)
            for name, by in grains.items()
        )
    )
    return (
        panel.groupingSets([("split", *by) for by in grains.values()], "split", *cols)
        .agg(F.grouping_id().alias("_grouping"), row_count().alias("n_rows"))
        .select(grain.alias("grain"), "split", *cols, "n_rows")
    )


def find_tier_mismatches(
    panel: DataFrame,
    by: Sequence[str] = (*REGION_MONTH_KEYS, "members"),
    expected: int = 2,
) -> DataFrame:
    """Find groups without one row per tier: missing tiers, duplicates or mismatched members."""
    return (
        panel.groupBy(*by)
        .agg(row_count().alias("n_rows"))
        .filter(F.col("n_rows") != expected)
    )


def missing_months(panel: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Find each run of consecutive missing months between a series' first and last month.

    Months are deduplicated first, so window partition size is bounded by the date range.
    """
    months = panel.select(*keys, trunc("period", "month").alias("month")).distinct()
    prev_month = lag("month").over(Window.partitionBy(*keys).orderBy("month"))
    candidate_gaps = months.withColumn("first_missing", add_months(prev_month, 1))
    return candidate_gaps.filter(F.col("first_missing") < F.col("month")).select(
        *keys,
        "first_missing",
        add_months("month", -1).alias("last_missing"),
        months_between("month", "first_missing").cast("long").alias("n_months"),
    )


def gap_profile(panel: DataFrame, col: str = "cases") -> DataFrame:
    """Count the Test rows by their position relative to the non-null values of ``col``.

    ``position`` is ``between``, ``before_first``, ``after_last`` or ``no_values``. ``gap_months``
    is the distance between the previous and next observations or, if only one exists, between the
    row and that observation.
    """
    date_lookups = {
        "_from": lookups.previous_observed_at(col),
        "_to": lookups.next_observed_at(col),
    }
    has_previous = isnotnull("_from")
    has_next = isnotnull("_to")
    position = when(has_previous & has_next, "between").when(has_next, "before_first")
    position = position.when(has_previous, "after_last").otherwise("no_values")
    span = month_gap(coalesce("_to", "period"), coalesce("_from", "period"))
    gap = when(has_previous | has_next, span)
    return (
        filter_slice(look_around(panel, date_lookups), split=TEST)
        .groupBy("tier", position.alias("position"), gap.alias("gap_months"))
        .agg(row_count().alias("n_rows"))
        .withColumn("tier_share", share_of_group("n_rows", ["tier"]))
    )


def feature_completeness(
    df: DataFrame, features: Sequence[str], by: str = "split"
) -> DataFrame:
    """Return the count and fraction of non-null values per group and feature."""
    non_null_counts = [count(feature).alias(feature) for feature in features]
    counts = df.groupBy(by).agg(row_count().alias("_rows"), *non_null_counts)
    unpivoted = unpivot_columns(counts, [by, "_rows"], features, "feature", "n_present")
    return unpivoted.withColumn(
        "present_share", F.col("n_present") / F.col("_rows")
    ).drop("_rows")
