"""Pearson correlations as long-format tables of ``(x, y, r, n_pairs)``."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    get,
    isnotnull,
    lit,
    regr_count,
    signum,
    sqrt,
    try_divide,
    when,
)

from panelmend.functions.aggregates import pearson
from panelmend.operators.rows import drop_incomplete, sort_rows
from panelmend.session import literal_table

# Up to this many pairs, exploding each row per pair is cheaper than starting Python workers.
_ROW_WISE_PAIR_THRESHOLD = 16

# Per pair and batch. ``xx``, ``yy`` and ``xy`` sum products of deviations from the batch means.
_MOMENTS = ("x_mean", "y_mean", "xx", "yy", "xy", "x_min", "x_max", "y_min", "y_max")


def correlate(df: DataFrame, pairs: Iterable[tuple[str, str]]) -> DataFrame:
    """Compute the correlation of each column pair over the rows where both are non-null.

    All pairs share one scan and are partially aggregated before any shuffle. ``r`` is null for
    fewer than two rows, for a constant column, and for a column paired with itself.
    """
    pairs = list(pairs)
    cols = list(dict.fromkeys(col for pair in pairs for col in pair))

    def get_pair_id(x: str, y: str) -> int:
        """Return an order-independent ID, so ``(x, y)`` and ``(y, x)`` are computed only once."""
        first, second = sorted((cols.index(x), cols.index(y)))
        return first * len(cols) + second

    pair_rows = [(get_pair_id(x, y), x, y) for x, y in pairs]
    pair_ids = sorted({pair_id for pair_id, _, _ in pair_rows})
    correlations = (
        _correlate_row_wise
        if len(pair_ids) <= _ROW_WISE_PAIR_THRESHOLD
        else _correlate_batched
    )(df, cols, pair_ids)
    pair_names = literal_table(
        df.sparkSession, pair_rows, "pair int, x string, y string"
    )
    return pair_names.join(correlations, "pair", "left").select(
        "x",
        "y",
        when(F.col("x") != F.col("y"), F.col("r")).alias("r"),
        coalesce("n_pairs", lit(0)).alias("n_pairs"),
    )


def corr_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Correlate every ordered pair of ``cols``, with pairwise deletion of nulls."""
    return correlate(df, product(cols, cols))


def corr_complete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute ``corr_matrix`` over the rows where all of ``cols`` are non-null."""
    return corr_matrix(drop_incomplete(df, cols), cols)


def corr_pairs(
    df: DataFrame, cols: Sequence[str], involving: Sequence[str] = ()
) -> DataFrame:
    """Return each unique pair with a non-null ``r`` over the complete rows, by descending ``r``.

    If ``involving`` is given, return only pairs that include one of those columns.
    """
    filter_cols = set(involving or cols)
    pairs = [
        pair for pair in combinations(sorted(cols), 2) if filter_cols.intersection(pair)
    ]
    correlations = correlate(drop_incomplete(df, cols), pairs).filter(isnotnull("r"))
    return sort_rows(correlations, ["r", "x", "y"], descending=["r"])


def corr_with_targets(
    df: DataFrame, features: Sequence[str], targets: Sequence[str], order_by: str
) -> DataFrame:
    """Return ``r_<target>`` and ``n_<target>`` for each feature.

    Features are sorted by descending absolute correlation with the ``order_by`` target.
    """
    agg_exprs = [
        F.max(when(F.col("y") == target, F.col(metric))).alias(f"{prefix}_{target}")
        for target in targets
        for prefix, metric in (("r", "r"), ("n", "n_pairs"))
    ]
    return (
        correlate(df, product(features, targets))
        .groupBy(F.col("x").alias("feature"))
        .agg(*agg_exprs)
        .orderBy(F.abs(f"r_{order_by}").desc_nulls_last(), "feature")
    )


def _correlate_row_wise(
    df: DataFrame, cols: Sequence[str], pairs: list[int]
) -> DataFrame:
    """Compute ``r`` and ``n_pairs`` for each pair ID by exploding every row once per pair."""
    values = df.select(array(*cols).cast("array<double>").alias("values"))
    points = values.select("values", explode(lit(pairs)).alias("pair")).select(
        "pair",
        get("values", (F.col("pair") / len(cols)).cast("int")).alias("left"),
        get("values", F.col("pair") % len(cols)).alias("right"),
    )
    return points.groupBy("pair").agg(
        pearson("left", "right").alias("r"),
        regr_count("left", "right").alias("n_pairs"),
    )


def _correlate_batched(
    df: DataFrame, cols: Sequence[str], pairs: list[int]
) -> DataFrame:
    """Compute the result of ``_correlate_row_wise`` for many pairs by pooling per-batch moments."""
    n_pairs = F.col("n_pairs")
    pair_window = Window.partitionBy("pair")

    def mean_offset(side: str) -> Column:
        mean = F.col(f"{side}_mean")
        return mean - F.sum(n_pairs * mean).over(pair_window) / F.sum(n_pairs).over(
            pair_window
        )

    def pool_moment(left: str, right: str) -> Column:
        return F.sum(
            F.col(left + right)
            + n_pairs * F.col(f"{left}_offset") * F.col(f"{right}_offset")
        )

    r = try_divide(
        pool_moment("x", "y"), sqrt(pool_moment("x", "x")) * sqrt(pool_moment("y", "y"))
    )
    clamped_r = when(F.abs(r) > 1, signum(r)).otherwise(r)
    both_vary = (F.min("x_min") < F.max("x_max")) & (F.min("y_min") < F.max("y_max"))
    return (
        _batch_moments(df, cols, pairs)
        .withColumns({f"{side}_offset": mean_offset(side) for side in "xy"})
        .groupBy("pair")
        .agg(when(both_vary, clamped_r).alias("r"), F.sum(n_pairs).alias("n_pairs"))
    )


def _batch_moments(df: DataFrame, cols: Sequence[str], pairs: list[int]) -> DataFrame:
    names = ["pair", "n_pairs", *_MOMENTS]

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            is_valid = [
                column.is_valid().to_numpy(zero_copy_only=False)
                for column in batch.columns
            ]
            rows = []
            for pair_id in pairs:
                left, right = divmod(pair_id, len(values))
                valid_idx = np.flatnonzero(is_valid[left] & is_valid[right])
                if len(valid_idx):
                    x = values[left][valid_idx]
                    y = values[right][valid_idx]
                    means = x.mean(), y.mean()
                    dx, dy = x - means[0], y - means[1]
                    products = (dx * dx).sum(), (dy * dy).sum(), (dx * dy).sum()
                    bounds = x.min(), x.max(), y.min(), y.max()
                    rows.append((pair_id, len(valid_idx), *means, *products, *bounds))
            if rows:
                yield pa.record_batch(
                    [list(column) for column in zip(*rows, strict=True)], names
                )

    schema = ", ".join(
        f"{name} {'double' if name in _MOMENTS else 'long'}" for name in names
    )
    return df.select(*(F.col(col).cast("double") for col in cols)).mapInArrow(
        compute_moments, schema
    )
