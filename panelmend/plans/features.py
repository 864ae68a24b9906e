"""Feature engineering and reshaping plans for the panel."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelmend.models import encoding
from panelmend.operators import coverage, features, lookups, rollups, tiers
from panelmend.operators.rows import select_columns, unpivot_columns
from panelmend.operators.series import look_around
from panelmend.schema import MEASURES, ROW_KEYS, SERIES_KEYS, TARGETS
from panelmend.sources.outputs import open_output
from panelmend.sources.tables import PANEL_TABLES, read_panel, read_table

SHIFT_OFFSETS = (1, 2, 3, 6)


def build_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ``features`` table: calendar, sibling-tier, nearest-observation and age features.

    ``_prev`` and ``_next`` are the nearest non-null values strictly before and after the row,
    across both splits. ``_age`` is the number of months since that value, so it is never positive
    for ``_next``.
    """

    def build() -> DataFrame:
        features_df = features.build_features(read_panel(spark, data_dir, MEASURES))
        return features_df.select(
            *ROW_KEYS, "period", *features.SERIES_FEATURES, *TARGETS
        )

    output = open_output(spark, output_dir, "build_features", data_dir, PANEL_TABLES)
    return output.table("features", build)


def model_matrix(
    spark: SparkSession, data_dir: str, leak_free: bool = False
) -> DataFrame:
    """Build the 24 non-null features the production model uses for training and scoring."""
    matrix_df = features.model_matrix(read_panel(spark, data_dir), leak_free)
    return matrix_df.select(*ROW_KEYS, "period", *features.MODEL_FEATURES, *TARGETS)


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the category-to-code mappings, also listing categories seen only in the Test split."""
    panel = features.with_series_labels(read_panel(spark, data_dir, []))
    return encoding.encode_categoricals(panel, features.CATEGORICAL_FEATURES)


def sibling_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the other tier's observed cases and unit cost for each row's region and month."""
    sibling_df = tiers.sibling_metrics(read_panel(spark, data_dir, TARGETS))
    return sibling_df.select(
        *ROW_KEYS, "period", *SERIES_KEYS, *features.SIBLING_TARGETS
    )


def shift_features(
    spark: SparkSession, data_dir: str, offsets: Sequence[int] = SHIFT_OFFSETS
) -> DataFrame:
    """Compute lags and leads of cases and members within each series."""
    cols = ("cases", "members")
    shifted_df = features.shift_features(
        read_panel(spark, data_dir, cols), cols, offsets
    )
    return select_columns(
        shifted_df, keep=[*ROW_KEYS, *cols], contains=["_lag", "_lead"]
    )


def feature_completeness(
    spark: SparkSession, data_dir: str, offsets: Sequence[int] = SHIFT_OFFSETS
) -> DataFrame:
    """Compute the non-null count and rate of each lag and lead feature per split."""
    shifted_df = shift_features(spark, data_dir, offsets)
    shift_cols = select_columns(shifted_df, contains=["_lag", "_lead"]).columns
    return coverage.feature_completeness(shifted_df, shift_cols)


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill and backward-fill missing targets within each series."""
    fill_fns = {"forward": lookups.forward_fill, "backward": lookups.backward_fill}
    fills = {
        f"{col}_{suffix}": fn(col) for col in TARGETS for suffix, fn in fill_fns.items()
    }
    return look_around(read_panel(spark, data_dir, TARGETS), fills).select(
        *ROW_KEYS, *fills
    )


def observation_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age in months of each row's nearest observations of both targets.

    ``_age`` is the age of the latest non-null value, or 0 if the row itself has one. ``_prev_age``
    and ``_next_age`` are the ages of the nearest non-null values strictly before and after the row.
    """
    age_fns = {
        "age": lookups.months_since_observed,
        "prev_age": lookups.months_since_previous,
        "next_age": lookups.months_to_next,
    }
    ages = {
        f"{col}_{suffix}": fn(col) for col in TARGETS for suffix, fn in age_fns.items()
    }
    return look_around(read_panel(spark, data_dir, TARGETS), ages).select(
        *ROW_KEYS, *ages
    )


def pivot_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the tiers into columns, with one row per labelled region-month."""
    return tiers.pivot_tiers(read_table(spark, data_dir, "panel_train"))


def wide_shift_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and leads 1 to 3 of both tiers' measures on the pivoted table."""
    return features.wide_shift_features(read_table(spark, data_dir, "panel_train"))


def unpivot_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the panel to long format, with one row each for members, cases and unit cost."""
    dimension_cols = ("period", *SERIES_KEYS)
    long_df = unpivot_columns(
        read_panel(spark, data_dir), [*ROW_KEYS, *dimension_cols], MEASURES
    )
    return long_df.select(*ROW_KEYS, "measure", *dimension_cols, "measure_value")


def facility_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's facility total and facility mix signature."""
    profile_df = rollups.facility_profile(read_panel(spark, data_dir))
    return profile_df.select(
        *ROW_KEYS, "fac_signature", "fac_total", "fac_total_strict"
    )
