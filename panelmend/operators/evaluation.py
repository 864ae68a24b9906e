"""Cross-validation folds and error metrics for predictions of known targets.

Prediction columns follow the naming convention ``<target>_<predictor>``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    avg,
    coalesce,
    collect_list,
    count,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    pmod,
    row_number,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from panelmend.functions.aggregates import absolute_error, error_metrics, relative_error
from panelmend.functions.scalar import midpoint, month_gap
from panelmend.operators import lookups
from panelmend.operators.ordering import number_rows
from panelmend.operators.rows import filter_slice, explode_records, sort_rows
from panelmend.operators.series import look_around
from panelmend.operators.skew import HotKeyCache
from panelmend.schema import (
    CLOSING_MONTH,
    ESTIMATE_COLUMN_BY_TARGET,
    ROW_KEYS,
    SERIES_KEYS,
    TARGETS,
    TEST,
    TRAIN,
)
from panelmend.session import literal_table

FOLDS = 5
SEED = 2021


def stratified_folds(
    panel: DataFrame,
    folds: int = FOLDS,
    seed: int = SEED,
    strata: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Assign ``fold`` round-robin in each shuffled series, so its folds differ by at most one row.

    The row order and the starting fold are hashes of the keys, so short series are not biased
    towards any fold and the assignment is independent of input order and target values.
    """
    hashed = panel.withColumn("_draw", xxhash64(lit(seed), *ROW_KEYS))
    numbered = number_rows(hashed, strata, ["_draw", *ROW_KEYS], "_turn")
    start_fold = pmod(xxhash64(lit(seed), *strata), lit(folds))
    fold = (start_fold + F.col("_turn")) % folds
    return numbered.select(*panel.columns, fold.cast("int").alias("fold"))


def score_predictors(
    df: DataFrame,
    predictors: Sequence[str],
    targets: Sequence[str] = TARGETS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_scored``, ``mape`` and ``mae`` per predictor, target and group in one pass."""
    scores = explode_records(
        [
            lit(predictor).alias("predictor"),
            lit(target).alias("target"),
            *error_metrics(target, f"{target}_{predictor}"),
        ]
        for predictor in predictors
        for target in targets
    )
    return (
        df.groupBy(*by)
        .agg(scores)
        .select("predictor", "target", *by, "n_scored", "mape", "mae")
    )


def score_estimates(df: DataFrame, predictor: str) -> DataFrame:
    """Run ``score_predictors`` on a submission's estimate columns, labelled as ``predictor``."""
    renames = {
        estimate: f"{target}_{predictor}"
        for target, estimate in ESTIMATE_COLUMN_BY_TARGET.items()
    }
    return score_predictors(df.withColumnsRenamed(renames), [predictor])


def fold_scores(
    df: DataFrame,
    predictors: Sequence[str],
    targets: Sequence[str] = TARGETS,
    folds: int = FOLDS,
    pooled: bool = False,
) -> DataFrame:
    """Score every fold, including empty ones; ``pooled`` adds overall scores as a null fold."""
    all_folds = literal_table(
        df.sparkSession, [(fold,) for fold in range(folds)], "fold int"
    )
    padded = df.unionByName(all_folds, allowMissingColumns=True)
    if pooled:
        padded = padded.withColumn("fold", explode(array("fold", lit(None))))
    return score_predictors(padded, predictors, targets, by=["fold"])


def mask_incomplete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Set all of ``cols`` to null where any is null, so that they are scored on the same rows."""
    is_complete = least(lit(True), *map(isnotnull, cols))
    return df.withColumns({col: when(is_complete, F.col(col)) for col in cols})


def is_top_ranked() -> Column:
    """Flag the row with the lowest MAPE per target, with nulls last and ties broken by name."""
    window = Window.partitionBy("target").orderBy(asc_nulls_last("mape"), "predictor")
    return row_number().over(window) == 1


def mark_best(scores: DataFrame) -> DataFrame:
    """Add ``is_best``, true for each target's top-ranked predictor unless its MAPE is null."""
    return scores.withColumn("is_best", is_top_ranked() & isnotnull("mape"))


def row_errors(
    df: DataFrame, actual: str, prediction: str, suffix: str = ""
) -> DataFrame:
    """Add per-row ``abs_error`` and ``rel_error`` (a fraction), appending ``suffix`` to both."""
    return df.withColumns(
        {
            f"abs_error{suffix}": absolute_error(actual, prediction),
            f"rel_error{suffix}": relative_error(actual, prediction),
        }
    )


def compare_predictions(
    df: DataFrame, target: str, predictors: Sequence[str]
) -> DataFrame:
    """Return predictions and errors side by side, for rows that the first predictor covers."""
    comparison = df.withColumnsRenamed(
        {f"{target}_{name}": f"predict_{name}" for name in predictors}
    )
    for name in predictors:
        comparison = row_errors(
            comparison, target, f"predict_{name}", suffix=f"_{name}"
        )
    prefixes = ("predict", "abs_error", "rel_error")
    output_cols = [f"{prefix}_{name}" for prefix in prefixes for name in predictors]
    return comparison.filter(isnotnull(output_cols[0])).select(
        "row_id", target, *output_cols
    )


def worst_errors(df: DataFrame, actual: str, prediction: str, top_n: int) -> DataFrame:
    """Return the ``top_n`` rows by relative error, ranked in ``rank_no``; ``row_id`` breaks ties."""
    scored = row_errors(df, actual, prediction).filter(isnotnull("rel_error"))
    worst = sort_rows(
        scored, ["rel_error", "row_id"], descending=["rel_error"], limit=top_n
    )
    window = Window.orderBy(desc("rel_error"), "row_id")
    return worst.withColumn("rank_no", row_number().over(window))


def error_by_gap(
    panel: DataFrame, targets: Sequence[str] = TARGETS, sizes: HotKeyCache | None = None
) -> DataFrame:
    """Score midpoint interpolation by the gap in months between a row's observed neighbours."""
    lookup_specs = {}
    for col in targets:
        values = lookups.previous_observed(col), lookups.next_observed(col)
        dates = lookups.next_observed_at(col), lookups.previous_observed_at(col)
        lookup_specs[f"{col}_bridge"] = lookups.combine(midpoint, *values)
        lookup_specs[f"{col}_gap"] = lookups.combine(month_gap, *dates)
    interpolated = look_around(panel, lookup_specs, sizes=sizes).select(
        explode_records(
            [
                lit(col).alias("target"),
                F.col(f"{col}_gap").alias("gap_months"),
                F.col(col).cast("double").alias("actual"),
                F.col(f"{col}_bridge").alias("bridge"),
            ]
            for col in targets
        )
    )
    scorable = interpolated.filter(relative_error("actual", "bridge").isNotNull())
    return scorable.groupBy("target", "gap_months").agg(
        *error_metrics("actual", "bridge")
    )


def expected_error(panel: DataFrame) -> DataFrame:
    """Average ``error_by_gap`` per target, weighted by the gap distribution of unlabelled rows.

    An unmeasured gap length falls back to the nearest measured one, the wider on a tie. Rows with
    observations on one side only (``n_edge``) or neither (``n_unseen``) are counted but left out
    of the average.
    """
    hot_key_cache = HotKeyCache(panel, SERIES_KEYS)
    gap_metrics = collect_list(struct("gap_months", "mape", "mae")).alias("measured")
    gap_errors = error_by_gap(filter_slice(panel, split=TRAIN), sizes=hot_key_cache)
    errors_by_target = gap_errors.groupBy("target").agg(gap_metrics)

    def describe_gap(prev_date: Column, next_date: Column) -> Column:
        n_neighbours = prev_date.isNotNull().cast("int") + next_date.isNotNull().cast(
            "int"
        )
        return struct(
            n_neighbours.alias("sides"), month_gap(next_date, prev_date).alias("gap")
        )

    gap_lookups = {
        col: lookups.combine(
            describe_gap,
            lookups.previous_observed_at(col),
            lookups.next_observed_at(col),
        )
        for col in TARGETS
    }
    unlabelled = filter_slice(
        look_around(panel, gap_lookups, sizes=hot_key_cache), split=TEST
    )
    unpivoted = unlabelled.unpivot([], list(TARGETS), "target", "place")
    gap_counts = unpivoted.groupBy("target", "place").count()

    def distance_key(entry: Column) -> Column:
        distance = F.abs(entry["gap_months"] - F.col("place.gap")).alias("distance")
        return struct(distance, -entry["gap_months"], entry.alias("errors"))

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, F.col("count")).otherwise(0))

    def weighted_mean(metric: str) -> Column:
        total = F.sum(F.col("count") * F.col(f"closest.errors.{metric}"))
        return try_divide(total, count_where(n_neighbours == 2)).alias(
            f"expected_{metric}"
        )

    n_neighbours = F.col("place.sides")
    targets = literal_table(
        panel.sparkSession, [(col,) for col in TARGETS], "target string"
    )
    return (
        targets.join(gap_counts, "target", "left")
        .join(errors_by_target, "target", "left")
        .withColumn(
            "closest",
            when(n_neighbours == 2, array_min(transform("measured", distance_key))),
        )
        .groupBy("target")
        .agg(
            count_where(n_neighbours == 2).alias("n_bridged"),
            count_where(n_neighbours == 1).alias("n_edge"),
            count_where(n_neighbours == 0).alias("n_unseen"),
            count_where(F.col("closest.distance") == 0).alias("n_matched"),
            weighted_mean("mape"),
            weighted_mean("mae"),
        )
    )


def outlier_error_impact(
    flagged: DataFrame,
    actual: str,
    prediction: str,
    closing_month: date = CLOSING_MONTH,
) -> DataFrame:
    """Split the percentage error by ``is_outlier`` and by whether a row is in the closing month."""
    error = relative_error(actual, prediction)
    is_outlier = coalesce("is_outlier", lit(False))
    is_closing = F.col("period") == closing_month
    errors_by_segment = {
        (outlier, closing): when(
            (is_outlier == outlier) & (is_closing == closing), error
        )
        for outlier in (False, True)
        for closing in (False, True)
    }
    segment_metrics = explode_records(
        [
            lit(outlier).alias("is_outlier"),
            lit(closing).alias("is_closing"),
            count(segment_error).alias("n_scored"),
            (100 * avg(segment_error)).alias("mape"),
            try_divide(F.sum(segment_error), F.sum(error)).alias("error_share"),
        ]
        for (outlier, closing), segment_error in errors_by_segment.items()
    )
    return flagged.agg(segment_metrics).filter(F.col("n_scored") > 0)
