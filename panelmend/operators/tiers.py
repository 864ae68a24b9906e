"""Pivot and compare the two service tiers of each region and month.

Duplicate cells resolve to the record with the highest ``row_id``, even if its values are null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, when

from panelmend.functions.scalar import first_non_null
from panelmend.operators.series import SeriesSpec
from panelmend.operators.skew import count_and_join_lookup, apply_by_group_size
from panelmend.schema import MEASURES, REGION_MONTH_KEYS, TARGETS, TIERS, TRAIN

# The pivoted table has one row per region and month, so the number of months bounds series length.
REGION_SERIES = SeriesSpec(("region_id",), ("period",), short=True)


def pivot_latest_records(
    train: DataFrame, cols: Sequence[str], tiers: Sequence[int] = TIERS
) -> DataFrame:
    """Pivot each tier's latest record into ``<col>_<tier>`` columns, one row per region and month.

    This is a single aggregation with map-side combine, and it also supports streaming input.
    """
    aggs = [
        expr.alias(name)
        for name, expr in _latest_by_tier_aggs(cols, tiers, F.col("row_id")).items()
    ]
    return (
        train.filter(F.col("tier").isin(*tiers)).groupBy(*REGION_MONTH_KEYS).agg(*aggs)
    )


def pivot_tiers(train: DataFrame, tiers: Sequence[int] = TIERS) -> DataFrame:
    """Pivot members, cases and unit cost by tier, and coalesce ``members`` in tier order."""
    members = first_non_null(f"members_{tier}" for tier in tiers)
    return pivot_latest_records(train, MEASURES, tiers).withColumn("members", members)


def find_tier_conflicts(
    train: DataFrame, col: str = "members", pair: tuple[int, int] = TIERS
) -> DataFrame:
    """Return region-months where the two tiers have different non-null values of ``col``."""
    left, right = (F.col(f"{col}_{tier}") for tier in pair)
    return pivot_latest_records(train, [col], pair).filter(left != right)


def build_tier_pairs(train: DataFrame, pair: tuple[int, int] = TIERS) -> DataFrame:
    """Return row ids, targets and a ``members_differ`` flag for region-months with both tiers."""
    member_cols = [f"members_{tier}" for tier in pair]
    return (
        pivot_latest_records(train, ["row_id", *MEASURES], pair)
        .dropna(subset=[f"row_id_{tier}" for tier in pair])
        .withColumn("members_differ", F.col(member_cols[0]) != F.col(member_cols[1]))
        .drop(*member_cols)
    )


def sibling_metrics(
    panel: DataFrame, cols: Sequence[str] = TARGETS, pair: tuple[int, int] = TIERS
) -> DataFrame:
    """Add ``sib_<col>``: the other tier's labelled value for the same region and month.

    The row count is preserved, and tiers outside ``pair`` get null sibling values.
    """
    return apply_by_group_size(
        panel,
        REGION_MONTH_KEYS,
        ordinary=lambda regular_df: add_siblings_by_window(regular_df, cols, pair),
        hot=lambda hot_df: add_siblings_by_join(hot_df, cols, pair),
    )


def add_siblings_by_window(
    panel: DataFrame, cols: Sequence[str] = TARGETS, pair: tuple[int, int] = TIERS
) -> DataFrame:
    """Compute ``sibling_metrics`` in one shuffle. Each region-month must fit in one task."""
    window = Window.partitionBy(*REGION_MONTH_KEYS)
    latest = {
        name: expr.over(window)
        for name, expr in _latest_labelled_aggs(cols, pair).items()
    }
    return panel.withColumns(latest).select(
        *panel.columns, *_build_sibling_columns(cols, pair)
    )


def add_siblings_by_join(
    panel: DataFrame, cols: Sequence[str] = TARGETS, pair: tuple[int, int] = TIERS
) -> DataFrame:
    """Compute ``sibling_metrics`` with a join, for (usually few) region-months of any size."""
    aggs = [
        expr.alias(name) for name, expr in _latest_labelled_aggs(cols, pair).items()
    ]
    latest = panel.groupBy(*REGION_MONTH_KEYS).agg(*aggs)
    joined = count_and_join_lookup(panel, latest, REGION_MONTH_KEYS)
    return joined.select(*panel.columns, *_build_sibling_columns(cols, pair))


def _latest_by_tier_aggs(
    cols: Sequence[str], tiers: Sequence[int], order_by: Column
) -> dict[str, Column]:
    """Build ``<col>_<tier>`` aggregates that take each tier's value at its highest ``order_by``."""
    tier_order = {tier: when(F.col("tier") == tier, order_by) for tier in tiers}
    return {
        f"{col}_{tier}": max_by(col, tier_order[tier]) for col in cols for tier in tiers
    }


def _latest_labelled_aggs(
    cols: Sequence[str], pair: tuple[int, int]
) -> dict[str, Column]:
    return _latest_by_tier_aggs(
        cols, pair, when(F.col("split") == TRAIN, F.col("row_id"))
    )


def _build_sibling_columns(cols: Sequence[str], pair: tuple[int, int]) -> list[Column]:
    left_tier, right_tier = pair
    return [
        when(F.col("tier") == left_tier, F.col(f"{col}_{right_tier}"))
        .when(F.col("tier") == right_tier, F.col(f"{col}_{left_tier}"))
        .alias(f"sib_{col}")
        for col in cols
    ]
