"""Gap-aware features: each row's neighbouring observations and their age in months."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from panelmend.functions.scalar import row_total, series_key
from panelmend.operators import lookups
from panelmend.operators.rows import date_parts, fill_constant
from panelmend.operators.series import (
    PANEL_SERIES,
    SeriesSpec,
    look_around,
    look_in_blocks,
    look_in_windows,
)
from panelmend.operators.skew import apply_by_group_size
from panelmend.operators.tiers import (
    REGION_SERIES,
    pivot_tiers,
    add_siblings_by_join,
    add_siblings_by_window,
)
from panelmend.schema import FACILITIES, REGION_MONTH_KEYS, SERIES_KEYS, TARGETS, TIERS

# Replaces missing values in model inputs.
MISSING_SENTINEL = -1

SIBLING_TARGETS = tuple(f"sib_{target}" for target in TARGETS)
TIER_TARGETS = tuple(f"{target}_{tier}" for target in TARGETS for tier in TIERS)
WIDE_MEASURES = ("members", *TIER_TARGETS)

_DIRECTIONS = ("prev", "next")
_RECENCY_COLUMNS = ("cases", "sib_cases")

CATEGORICAL_FEATURES = ("region_id", "tier", "series_id", "month", "year")
NUMERIC_FEATURES = (
    "members",
    "members_lag1",
    "members_lead1",
    *SIBLING_TARGETS,
    *(
        f"{col}_{direction}"
        for col in (*TARGETS, *SIBLING_TARGETS)
        for direction in _DIRECTIONS
    ),
    "sib_cases_age",
    *(
        f"{col}_{direction}_age"
        for col in _RECENCY_COLUMNS
        for direction in _DIRECTIONS
    ),
)
SERIES_FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
MODEL_FEATURES = (*SERIES_FEATURES, "fac_total")


def with_series_labels(panel: DataFrame) -> DataFrame:
    """Add ``series_id``, ``month`` and ``year``."""
    return date_parts(panel.withColumn("series_id", series_key(SERIES_KEYS)))


def shift_features(
    df: DataFrame,
    cols: Sequence[str],
    offsets: Sequence[int] = (1,),
    series: SeriesSpec = PANEL_SERIES,
) -> DataFrame:
    """Add ``<col>_lag<k>`` and ``<col>_lead<k>`` for each column and row offset, keeping nulls.

    The columns are shifted as one struct, because every window function is a pass over the series.
    """
    shifts = {
        f"_{direction}{offset}": shift_fn("_values", offset)
        for direction, shift_fn in (("lag", lookups.lag), ("lead", lookups.lead))
        for offset in offsets
    }
    shifted = look_around(
        df.withColumn("_values", struct(*cols)).drop(*cols), shifts, series
    )
    original_cols = [f"_values.{col}" if col in cols else col for col in df.columns]
    shifted_cols = [
        f"{shift}.{col} AS {col}{shift}" for col in cols for shift in shifts
    ]
    return shifted.selectExpr(*original_cols, *shifted_cols)


def wide_shift_features(
    train: DataFrame, offsets: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Pivot both tiers' measures to columns and add their lags and leads within each region."""
    shifted_cols = [
        f"{col}_{direction}{offset}"
        for direction in ("lag", "lead")
        for offset in offsets
        for col in WIDE_MEASURES
    ]
    wide = shift_features(pivot_tiers(train), WIDE_MEASURES, offsets, REGION_SERIES)
    return wide.select(*REGION_MONTH_KEYS, *WIDE_MEASURES, *shifted_cols)


def build_features(panel: DataFrame) -> DataFrame:
    """Add ``SERIES_FEATURES`` to every row of the panel, null where a value doesn't exist."""
    return _with_features(panel, {})


def model_matrix(
    panel: DataFrame,
    leak_free: bool = False,
    keep_cols: Collection[str] = (),
    fill_nulls: bool = True,
    extra_lookups: Mapping[str, lookups.Lookup] | None = None,
) -> DataFrame:
    """Add ``MODEL_FEATURES``, which unlike ``SERIES_FEATURES`` are filled at series boundaries.

    Previous targets are backfilled at the start of a series, and ``cases_next`` defaults to 1 at
    the end. With ``fill_nulls``, every other null feature becomes ``MISSING_SENTINEL``; targets are
    never filled. Facility counts are summed into ``fac_total`` and, unless listed in ``keep_cols``,
    dropped before any shuffle. ``extra_lookups`` are evaluated in the same pass.
    """
    with_total = panel.withColumn(
        "fac_total", row_total(FACILITIES, null_as=MISSING_SENTINEL)
    )
    pruned = with_total.drop(*(col for col in FACILITIES if col not in keep_cols))
    prev_lookups = {
        f"{col}_prev": lookups.edge_filled_previous(col, leak_free) for col in TARGETS
    }
    features = _with_features(pruned, {**prev_lookups, **(extra_lookups or {})})
    fill_cols = [
        col
        for col in (*NUMERIC_FEATURES, *FACILITIES)
        if fill_nulls and col in features.columns
    ]
    return fill_constant(
        features, dict.fromkeys(fill_cols, MISSING_SENTINEL) | {"cases_next": 1}
    )


def _with_features(panel: DataFrame, overrides: dict[str, lookups.Lookup]) -> DataFrame:
    """Run all feature lookups in one pass, so sibling neighbours and ages use unfilled values."""
    lookup_specs = {
        "members_lag1": lookups.lag("members"),
        "members_lead1": lookups.lead("members"),
        "sib_cases_age": lookups.months_since_observed("sib_cases"),
    }
    for col in SIBLING_TARGETS:
        lookup_specs[col] = lookups.forward_fill(col)
    for col in (*TARGETS, *SIBLING_TARGETS):
        lookup_specs[f"{col}_prev"] = lookups.previous_observed(col)
        lookup_specs[f"{col}_next"] = lookups.next_observed(col)
    for col in _RECENCY_COLUMNS:
        lookup_specs[f"{col}_prev_age"] = lookups.months_since_previous(col)
        lookup_specs[f"{col}_next_age"] = lookups.months_to_next(col)
    lookup_specs |= overrides

    def transform_regular_keys(df: DataFrame) -> DataFrame:
        # Repartition by region so the region-month and series windows share one shuffle.
        return look_in_windows(
            add_siblings_by_window(df.repartition("region_id")), lookup_specs
        )

    def transform_hot_keys(df: DataFrame) -> DataFrame:
        return look_in_blocks(add_siblings_by_join(df), lookup_specs)

    return with_series_labels(
        apply_by_group_size(
            panel, ["region_id"], transform_regular_keys, transform_hot_keys
        )
    )
