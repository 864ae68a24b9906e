"""Sigma clipping: iteratively remove outliers from each series until convergence.

Each series is first reduced to its distinct values and their counts. A low-cardinality series is
collected into one array, and all its iterations run in a single task. A high-cardinality series
stays distributed, and each iteration is an aggregation.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    isnotnull,
    lit,
    sqrt,
    struct,
    try_divide,
)

from panelmend.functions.aggregates import row_count
from panelmend.operators.outliers import DEFAULT_SIGMAS, LIMIT_TOLERANCE, beyond_limits
from panelmend.operators.skew import join_lookup, small_group_threshold
from panelmend.schema import SERIES_KEYS
from panelmend.session import materialize

_STAT_COLUMNS = ("n_values", "n_kept", "rounds", "kept_mean", "kept_sd")


def sigma_clip_series(
    df: DataFrame,
    col: str = "cases",
    sigmas: float = DEFAULT_SIGMAS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Sigma-clip each series and return its summary statistics.

    These are the number of values before and after clipping, the number of iterations that removed
    any, and the mean and standard deviation of the remaining values.

    Each iteration removes all values at or beyond the limits at once. Clipping stops when an
    iteration would remove nothing, or when all remaining values are equal.
    """
    if sigmas <= 1:
        raise ValueError(
            "limits within one standard deviation could remove every value"
        )
    value_counts = materialize(
        df.filter(isnotnull(col))
        .groupBy(*keys, F.col(col).cast("double").alias("value"))
        .agg(row_count().alias("copies"))
    )
    is_large = F.col("count") > small_group_threshold(df.sparkSession)
    large_keys = value_counts.groupBy(*keys).count().filter(is_large).select(*keys)
    n_large = large_keys.count()
    if n_large == 0:
        return _sigma_clip_local(value_counts, sigmas, keys)
    small_series = join_lookup(
        value_counts, large_keys, keys, "left_anti", size=n_large
    )
    large_series = materialize(
        join_lookup(value_counts, large_keys, keys, "left_semi", size=n_large)
    )
    large_stats = _sigma_clip_distributed(large_series, sigmas, keys, n_large)
    return _sigma_clip_local(small_series, sigmas, keys).unionByName(large_stats)


def _sigma_clip_local(
    value_counts: DataFrame, sigmas: float, keys: Sequence[str]
) -> DataFrame:
    z_threshold = sigmas - LIMIT_TOLERANCE

    @arrow_udf("n_kept long, rounds int, kept_mean double, squares double")
    def clip(values: pa.Array, counts: pa.Array) -> pa.Array:
        """Clip a batch of series at once, dropping each from the working set once it converges."""
        n_series = len(values)
        series_idx = values.value_parent_indices().to_numpy()
        value = values.flatten().to_numpy()
        weight = counts.flatten().to_numpy()
        n_kept = np.zeros(n_series, np.int64)
        rounds = np.full(n_series, -1, np.int32)
        mean = np.zeros(n_series)
        sum_squares = np.zeros(n_series)
        while len(series_idx):
            n_distinct = np.bincount(series_idx, minlength=n_series)
            active = n_distinct > 0
            rounds[active] += 1
            n_kept[active] = np.bincount(series_idx, weight, n_series)[active]
            mean[active] = (
                np.bincount(series_idx, weight * value, n_series)[active]
                / n_kept[active]
            )
            deviation = value - mean[series_idx]
            sum_squares[active] = np.bincount(
                series_idx, weight * deviation**2, n_series
            )[active]
            sd = np.sqrt(sum_squares / np.maximum(n_kept - 1, 1))
            is_outlier = (n_distinct[series_idx] > 1) & (
                np.abs(deviation) >= z_threshold * sd[series_idx]
            )
            keep_mask = (
                ~is_outlier
                & (np.bincount(series_idx[is_outlier], minlength=n_series) > 0)[
                    series_idx
                ]
            )
            series_idx = series_idx[keep_mask]
            value = value[keep_mask]
            weight = weight[keep_mask]
        names = ["n_kept", "rounds", "kept_mean", "squares"]
        return pa.StructArray.from_arrays([n_kept, rounds, mean, sum_squares], names)

    series = value_counts.groupBy(*keys).agg(
        F.sum("copies").alias("n_values"),
        collect_list(struct("value", "copies")).alias("tallies"),
    )
    clipped = series.withColumn("clipped", clip("tallies.value", "tallies.copies"))
    sd = sqrt(try_divide("squares", F.col("n_kept") - 1))
    return (
        clipped.select("*", "clipped.*")
        .withColumn("kept_sd", sd)
        .select(*keys, *_STAT_COLUMNS)
    )


def _sigma_clip_distributed(
    value_counts: DataFrame, sigmas: float, keys: Sequence[str], n_series: int
) -> DataFrame:
    """Sigma-clip large series using distributed aggregations.

    The retained values form a contiguous range, so only its bounds are tracked between iterations.
    """
    value = F.col("value")
    weight = F.col("copies")
    mean = F.col("kept_mean")

    def compute_stats(df: DataFrame) -> DataFrame:
        means = df.groupBy(*keys).agg(
            (F.sum(value * weight) / F.sum(weight)).alias("kept_mean")
        )
        variance = try_divide(
            F.sum(weight * (value - mean) * (value - mean)), F.sum(weight) - 1
        )
        return (
            join_lookup(
                df.select(*value_counts.columns), means, keys, "inner", n_series
            )
            .groupBy(*keys, "kept_mean")
            .agg(
                F.sum(weight).alias("n_kept"),
                sqrt(variance).alias("kept_sd"),
                F.min(value).alias("least"),
                F.max(value).alias("greatest"),
            )
        )

    min_value = F.col("least")
    max_value = F.col("greatest")
    is_low, is_high = beyond_limits(value, mean, F.col("kept_sd"), sigmas)
    is_inlier = (min_value == max_value) | ~(is_low | is_high)
    has_changed = F.col("n_kept") < F.col("n_before")
    initial_cols = {"n_values": F.col("n_kept"), "rounds": lit(0)}
    state = materialize(compute_stats(value_counts).withColumns(initial_cols))
    while True:
        in_range = join_lookup(value_counts, state, keys, "inner", n_series).filter(
            value.between(min_value, max_value)
        )
        prev_state = state.select(
            *keys, "n_values", "rounds", F.col("n_kept").alias("n_before")
        )
        next_state = compute_stats(in_range.filter(is_inlier)).join(
            prev_state, list(keys)
        )
        state = materialize(
            next_state.withColumn("rounds", F.col("rounds") + has_changed.cast("int"))
        )
        if state.filter(has_changed).isEmpty():
            return state.select(*keys, *_STAT_COLUMNS)
