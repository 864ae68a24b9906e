"""Correlation analysis for feature selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelmend.functions.scalar import row_total
from panelmend.operators import correlation
from panelmend.operators.features import (
    TIER_TARGETS,
    WIDE_MEASURES,
    shift_features,
    wide_shift_features,
)
from panelmend.operators.rows import filter_slice, select_columns, sort_rows, union_all
from panelmend.operators.tiers import pivot_tiers
from panelmend.schema import FACILITIES, MEASURES, TARGETS, TRAIN
from panelmend.session import materialize
from panelmend.sources.tables import read_panel, read_table

# Variant -> (shifts to include with the unshifted columns, columns a pair must include one of).
SHIFT_VARIANTS = {
    "lag": (("lag1",), ()),
    "lead": (("lead1",), TIER_TARGETS),
    "both": (("lag1", "lead1"), TIER_TARGETS),
}

# This facility count has zero variance, so its correlations are undefined.
CONSTANT_COLUMN = "fac_ds"


def corr_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation matrix of members, cases and unit cost on the labelled rows."""
    return correlation.corr_matrix(read_table(spark, data_dir, "panel_train"), MEASURES)


def corr_across_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the measures of both tiers over region-months with no missing values."""
    wide_df = pivot_tiers(read_table(spark, data_dir, "panel_train"))
    return correlation.corr_complete(wide_df, WIDE_MEASURES)


def corr_focus(
    spark: SparkSession, data_dir: str, order_by: str = "cases"
) -> DataFrame:
    """Correlate numeric columns and lag/lead features with both targets, strongest first.

    Shifts are computed on the full panel, so a target's lag or lead is null when the adjacent row
    is unlabelled.
    """
    panel = read_panel(spark, data_dir).withColumn(
        "fac_total", row_total(FACILITIES, null_as=None)
    )
    train = filter_slice(
        shift_features(panel, [*FACILITIES, "fac_total", *TARGETS]), split=TRAIN
    )
    candidates_df = select_columns(
        train, numeric_only=True, drop=[*TARGETS, CONSTANT_COLUMN]
    )
    return correlation.corr_with_targets(
        train, candidates_df.columns, TARGETS, order_by
    )


def corr_shifted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank pairwise correlations among both tiers' measures and their lags and leads."""
    wide_df = materialize(
        wide_shift_features(read_table(spark, data_dir, "panel_train"), offsets=[1])
    )

    def correlate_variant(variant: str) -> DataFrame:
        shifts, target_cols = SHIFT_VARIANTS[variant]
        cols = select_columns(wide_df, keep=WIDE_MEASURES, contains=shifts).columns
        pairs_df = correlation.corr_pairs(wide_df, cols, target_cols)
        return pairs_df.select(lit(variant).alias("variant"), "*")

    all_pairs_df = union_all(map(correlate_variant, SHIFT_VARIANTS))
    return sort_rows(all_pairs_df, ["variant", "r", "x", "y"], descending=["r"])
