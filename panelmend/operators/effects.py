"""A two-way fixed effects model of log cases: one effect per series, one per tier and month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log

from panelmend.functions.aggregates import row_count
from panelmend.functions.scalar import clip_lower
from panelmend.operators.rollups import MONTH_TIER_KEYS
from panelmend.operators.skew import join_lookup
from panelmend.schema import CELL_KEYS, SERIES_KEYS
from panelmend.session import cached, materialize


def impute_by_effects(
    train: DataFrame, test: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Add ``predict_case`` to the unlabelled rows; null in a series without positive cases.

    The model is fitted by backfitting. Month effects start at 0. Each iteration sets the series
    effects and then the month effects to the mean residual given the other. Rows are pre-aggregated
    per cell, so series length is bounded by the date range. The cells stay partitioned by series,
    so an iteration shuffles only monthly sums.
    """
    if n_iterations < 1:
        raise ValueError("at least one sweep is needed")
    cell_sums = (
        train.filter(col("cases") > 0)
        .groupBy(*CELL_KEYS)
        .agg(row_count().alias("n_rows"), F.sum(log("cases")).alias("log_sum"))
    )
    with cached(
        cell_sums.repartition(*SERIES_KEYS).sortWithinPartitions(*SERIES_KEYS)
    ) as cells:
        month_effects = (
            cells.select(*MONTH_TIER_KEYS)
            .distinct()
            .withColumn("month_effect", lit(0.0))
        )
        n_months = month_effects.count()
        for _ in range(n_iterations):
            fitted_cells = _with_series_effect(
                join_lookup(cells, month_effects, MONTH_TIER_KEYS, size=n_months)
            )
            month_effects = materialize(_month_effects(fitted_cells))
        series_effects = materialize(
            fitted_cells.select(*SERIES_KEYS, "series_effect").distinct()
        )

    with_effects = join_lookup(
        join_lookup(test, series_effects, SERIES_KEYS),
        month_effects,
        MONTH_TIER_KEYS,
        size=n_months,
    )
    log_cases = col("series_effect") + coalesce("month_effect", lit(0.0))
    return with_effects.select(
        *test.columns, clip_lower(exp(log_cases)).alias("predict_case")
    )


def _with_series_effect(cells: DataFrame) -> DataFrame:
    series_window = Window.partitionBy(*SERIES_KEYS)
    residual_sum = F.sum(col("log_sum") - col("n_rows") * col("month_effect"))
    effect = residual_sum.over(series_window) / F.sum("n_rows").over(series_window)
    return cells.withColumn("series_effect", effect)


def _month_effects(cells: DataFrame) -> DataFrame:
    residual_sum = F.sum(col("log_sum") - col("n_rows") * col("series_effect"))
    effect = residual_sum / F.sum("n_rows")
    return cells.groupBy(*MONTH_TIER_KEYS).agg(effect.alias("month_effect"))
