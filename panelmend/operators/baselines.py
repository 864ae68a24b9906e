"""Baseline estimators that need no training.

A *predictor* maps a target name to a lookup on that target's series. The predictors are similar but
differ at gaps and at series boundaries. None applies distance weighting, rounding or clipping.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from panelmend.functions.scalar import hashed_uniform, mean_of_present, midpoint
from panelmend.operators import lookups
from panelmend.operators.lookups import Lookup, combine
from panelmend.operators.rows import filter_slice, override_period
from panelmend.operators.series import PANEL_SERIES, SeriesSpec, look_around
from panelmend.operators.skew import HotKeyCache, join_lookup
from panelmend.operators.statistics import group_medians, sizes_for_medians
from panelmend.schema import CLOSING_MONTH, ESTIMATE_COLUMN_BY_TARGET, TARGETS, TEST
from panelmend.session import materialize

type Predictor = Callable[[str], Lookup]

NAIVE_PREDICTORS = ("previous", "next", "blend")

# Target -> (noise factor column, seed, lower bound, upper bound).
NOISE = {
    "cases": ("case_factor", 100, 0.85, 1.15),
    "unit_cost": ("cost_factor", 1000, 0.95, 1.07),
}


def predict_previous(col: str, leak_free: bool = False) -> Lookup:
    """Predict the previous non-null value, backfilled at the start of the series."""
    return lookups.edge_filled_previous(col, leak_free)


def predict_next(col: str, default: float = 1.0) -> Lookup:
    """Predict the next non-null value, or ``default`` if there is none."""
    return combine(
        lambda value: coalesce(value, lit(default)), lookups.next_observed(col)
    )


def predict_blend(col: str) -> Lookup:
    """Average ``predict_previous`` and ``predict_next``.

    At the end of a series ``predict_next`` defaults to 1, which roughly halves the prediction.
    """
    return combine(midpoint, predict_previous(col), predict_next(col))


def predict_neighbor_mean(col: str, leak_free: bool = False) -> Lookup:
    """Average the previous and next non-null values, both filled at the series boundaries.

    The result is null for an all-null series and, unless ``leak_free``, for a series whose only
    value is in its first or last row.
    """
    neighbors = lookups.edge_filled_previous(col, leak_free), lookups.edge_filled_next(
        col, leak_free
    )
    return combine(midpoint, *neighbors)


def predict_adjacent_mean(col: str) -> Lookup:
    """Average the values of the two adjacent rows, ignoring nulls."""
    return combine(mean_of_present, lookups.lag(col), lookups.lead(col))


def predict_lead_carried(col: str) -> Lookup:
    """Predict the next row's value, forward-filled.

    This leaks the target: a labelled row may get its own value.
    """
    return lookups.lead_carried(col)


def with_predictions(
    panel: DataFrame,
    predictors: Mapping[str, Predictor],
    targets: Sequence[str] = TARGETS,
    series: SeriesSpec = PANEL_SERIES,
    sizes: HotKeyCache | None = None,
) -> DataFrame:
    """Add a double column ``<target>_<name>`` for each target and named predictor, in one pass."""
    prediction_lookups = {
        f"{target}_{name}": combine(
            lambda value: value.cast("double"), predictor(target)
        )
        for target in targets
        for name, predictor in predictors.items()
    }
    return look_around(panel, prediction_lookups, series, sizes)


def with_estimates(
    panel: DataFrame, predictor: Predictor, targets: Sequence[str] = TARGETS
) -> DataFrame:
    """Add one predictor's values using the submission column names."""
    return as_estimates(
        with_predictions(panel, {"estimate": predictor}, targets), "estimate"
    )


def as_estimates(df: DataFrame, predictor: str) -> DataFrame:
    """Rename the ``<target>_<predictor>`` columns to the submission column names."""
    return df.withColumnsRenamed(
        {f"{col}_{predictor}": name for col, name in ESTIMATE_COLUMN_BY_TARGET.items()}
    )


def impute_unit_cost(panel: DataFrame, leak_free: bool = False) -> DataFrame:
    """Return the Test rows with ``predict_unit_cost`` and the previous and next observed costs."""
    cost_lookups = {
        "prev_cost": lookups.previous_observed("unit_cost"),
        "next_cost": lookups.next_observed("unit_cost"),
        "predict_unit_cost": predict_neighbor_mean("unit_cost", leak_free),
    }
    return filter_slice(look_around(panel, cost_lookups), split=TEST)


def naive_predictions(panel: DataFrame, targets: Sequence[str] = TARGETS) -> DataFrame:
    """Add a prediction column per target for each of the ``NAIVE_PREDICTORS``."""
    predictors = zip(
        NAIVE_PREDICTORS, (predict_previous, predict_next, predict_blend), strict=True
    )
    return with_predictions(panel, dict(predictors), targets)


def with_closing_override(
    predictions: DataFrame, month: date = CLOSING_MONTH
) -> DataFrame:
    """Add the ``previous_override`` predictor: ``previous`` with cases set to 1 in ``month``."""
    override_cols = {
        f"{target}_previous_override": F.col(f"{target}_previous") for target in TARGETS
    }
    return override_period(
        predictions.withColumns(override_cols), "cases_previous_override", month, 1.0
    )


def predict_group_median(
    df: DataFrame,
    labelled: DataFrame,
    name: str = "median",
    by: Sequence[str] = ("region_id",),
    sizes: HotKeyCache | None = None,
) -> DataFrame:
    """Add ``<target>_<name>``: each group's median over ``labelled``, a subset of ``df``."""
    sizes = sizes or sizes_for_medians(df, by)
    medians = group_medians(
        labelled, by, {col: f"{col}_{name}" for col in TARGETS}, sizes
    )
    return join_lookup(
        df, materialize(medians) if sizes.hot else medians, by, sizes=sizes
    )


def perturb_actuals(train: DataFrame) -> DataFrame:
    """Add estimates of known accuracy: each target times a uniform factor seeded by ``row_id``."""
    for target, (factor_col, seed, low, high) in NOISE.items():
        with_noise = train.withColumn(
            factor_col, hashed_uniform("row_id", seed, low, high)
        )
        train = with_noise.withColumn(
            ESTIMATE_COLUMN_BY_TARGET[target], F.col(target) * F.col(factor_col)
        )
    return train
