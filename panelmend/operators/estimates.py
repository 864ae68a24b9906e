"""Working with submissions: tables of ``(row_id, predict_case, predict_unit_cost)``.

A submission may repeat ids, miss some and name unknown ones. Every operator here reduces it to one
row per id before it joins, so repeats can neither multiply rows nor overload a task.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    concat,
    count,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    try_divide,
    when,
)

from panelmend.functions.aggregates import mape, row_count
from panelmend.functions.scalar import first_non_null
from panelmend.operators.rollups import MONTH_TIER_KEYS
from panelmend.operators.rows import filter_slice, explode_records, split_rows
from panelmend.schema import (
    ESTIMATE_COLUMN_BY_TARGET,
    ESTIMATES,
    REGION_MONTH_KEYS,
    ROW_KEYS,
    TEST,
    TIERS,
)

VALIDATION_ERRORS = ("missing", "unknown", "repeated", "not_finite", "below_floor")


def mean_estimates(submission: DataFrame, cols: Sequence[str] = ESTIMATES) -> DataFrame:
    """Deduplicate a submission by ``row_id``, averaging the values in each column."""
    return submission.groupBy("row_id").agg(*(avg(col).alias(col) for col in cols))


def combine_predictions(dfs: Sequence[DataFrame]) -> DataFrame:
    """Full outer join the estimates of different targets. Each input must have one row per id."""
    return reduce(lambda left, right: left.join(right, "row_id", "full"), dfs)


def join_submission(test: DataFrame, submission: DataFrame) -> DataFrame:
    """Left join the submitted estimates to the unlabelled rows; unmatched rows get nulls."""
    return test.join(mean_estimates(submission), "row_id", "left")


def join_submission_to_panel(panel: DataFrame, submission: DataFrame) -> DataFrame:
    """Return the panel with estimates on its Test rows. Train ids are unrelated and not joined."""
    train, test = split_rows(panel)
    return train.unionByName(
        join_submission(test, submission), allowMissingColumns=True
    )


def overlay_predictions(panel: DataFrame, submission: DataFrame) -> DataFrame:
    """Fill null targets with their estimates and flag the estimated rows as ``imputed``."""
    filled_targets = {
        col: first_non_null([col, estimate])
        for col, estimate in ESTIMATE_COLUMN_BY_TARGET.items()
    }
    imputed_flag = {"imputed": first_non_null(ESTIMATES).isNotNull()}
    return (
        join_submission_to_panel(panel, submission)
        .withColumns(filled_targets | imputed_flag)
        .drop(*ESTIMATES)
    )


def validate_submission(
    test: DataFrame, submission: DataFrame, min_cases: float = 1.0
) -> DataFrame:
    """Return one row per id and ``problem``, with the id's ``n_rows``; empty if all are valid."""
    submitted = submission.groupBy("row_id").agg(
        row_count().alias("n_rows"),
        bool_or(greatest(*map(isnull, ESTIMATES))).alias("has_gap"),
        F.min("predict_case").alias("least_case"),
    )
    expected = test.select("row_id", lit(True).alias("is_expected"))
    checks = {
        "missing": isnull("n_rows"),
        "unknown": isnull("is_expected"),
        "repeated": F.col("n_rows") > 1,
        "not_finite": F.col("has_gap"),
        "below_floor": F.col("least_case") < min_cases,
    }
    failed_checks = array(
        *(when(condition, name) for name, condition in checks.items())
    )
    return (
        expected.join(submitted, "row_id", "full")
        .select("row_id", explode(failed_checks).alias("problem"), "n_rows")
        .filter(isnotnull("problem"))
        .fillna({"n_rows": 0})
    )


def completed_period_totals(panel: DataFrame, submission: DataFrame) -> DataFrame:
    """Sum known and estimated cases and cost per month and tier; count unestimated Test rows."""

    def sum_or_zero(value: Column | str) -> Column:
        return coalesce(F.sum(value), lit(0))

    known_cost = sum_or_zero(F.col("cases") * F.col("unit_cost"))
    estimate = F.col("predict_case") * F.col("predict_unit_cost")
    return (
        join_submission_to_panel(panel, submission)
        .groupBy(*MONTH_TIER_KEYS)
        .agg(
            sum_or_zero("cases").alias("known_cases"),
            known_cost.alias("known_cost"),
            sum_or_zero("predict_case").alias("estimated_cases"),
            sum_or_zero(estimate).alias("estimated_cost"),
            count_if((F.col("split") == TEST) & estimate.isNull()).alias("n_open"),
            try_divide(sum_or_zero(estimate), known_cost + sum_or_zero(estimate)).alias(
                "estimated_share"
            ),
        )
    )


def submission_drift(
    test: DataFrame, old_submission: DataFrame, new_submission: DataFrame
) -> DataFrame:
    """Measure drift between two submissions per month, tier and estimate, on rows both cover."""
    baseline = join_submission(test, old_submission).withColumnsRenamed(
        {c: f"{c}_old" for c in ESTIMATES}
    )

    def drift_metrics(col: str) -> list[Column]:
        old, new = F.col(f"{col}_old"), F.col(col)
        return [
            lit(col).alias("column_name"),
            count(new - old).alias("n_compared"),
            avg(new - old).alias("mean_change"),
            mape(old, new).alias("mean_abs_change_pct"),
        ]

    grouped = join_submission(baseline, new_submission).groupBy(*MONTH_TIER_KEYS)
    return grouped.agg(explode_records(map(drift_metrics, ESTIMATES))).filter(
        F.col("n_compared") > 0
    )


def region_profile(panel: DataFrame, submission: DataFrame) -> DataFrame:
    """Return mean members and each tier's cases in long format, before and after imputation."""
    cases = join_submission_to_panel(
        filter_slice(panel, tier=TIERS), submission
    ).select(
        *REGION_MONTH_KEYS,
        concat(lit("cases_"), "tier").alias("metric"),
        *ROW_KEYS,
        F.col("cases").cast("double").alias("value_before"),
        first_non_null(["cases", "predict_case"]).alias("value_after"),
    )
    members = panel.groupBy(*REGION_MONTH_KEYS).agg(
        lit("members").alias("metric"),
        avg("members").alias("value_before"),
        avg("members").alias("value_after"),
    )
    return cases.unionByName(members, allowMissingColumns=True)


def summarize_review(
    problems: DataFrame,
    completed_panel: DataFrame,
    monthly_totals: DataFrame,
    region_profiles: DataFrame,
) -> DataFrame:
    """Summarize a submission's review tables in one row; ``is_sound`` means it has no problems."""
    problem_counts = (
        count_if(F.col("problem") == name).alias(f"n_{name}")
        for name in VALIDATION_ERRORS
    )
    sum_cols = ("n_open", "estimated_cases", "estimated_cost")
    is_filled = isnull("value_before") & isnotnull("value_after")
    summaries = [
        problems.agg(*problem_counts, (row_count() == 0).alias("is_sound")),
        completed_panel.agg(count_if("imputed").alias("n_imputed")),
        monthly_totals.agg(
            *(coalesce(F.sum(col), lit(0)).alias(col) for col in sum_cols)
        ),
        region_profiles.agg(count_if(is_filled).alias("n_profile_filled")),
    ]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), summaries
    )
    return combined.agg(*(F.max(col).alias(col) for col in combined.columns))
