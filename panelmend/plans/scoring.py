"""Evaluation metrics and error analysis for the baseline predictors on labelled rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from panelmend.operators import baselines, evaluation
from panelmend.operators.coverage import split_counts
from panelmend.operators.outliers import sigma_outliers
from panelmend.operators.rows import drop_incomplete, filter_slice, union_all
from panelmend.operators.statistics import describe_columns, sizes_for_medians
from panelmend.schema import ESTIMATES, ROW_KEYS, SERIES_KEYS, TARGETS, TRAIN
from panelmend.session import materialize
from panelmend.sources.outputs import open_output
from panelmend.sources.tables import read_panel, read_table

SCORED_NAIVE_PREDICTORS = (*baselines.NAIVE_PREDICTORS, "previous_override")


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    folds: int = evaluation.FOLDS,
    seed: int = evaluation.SEED,
) -> DataFrame:
    """Randomly assign each row to a validation fold, stratified by series."""
    folds_df = evaluation.stratified_folds(read_panel(spark, data_dir, []), folds, seed)
    return folds_df.select(*ROW_KEYS, *SERIES_KEYS, "fold")


def fold_sizes(
    spark: SparkSession,
    data_dir: str,
    folds: int = evaluation.FOLDS,
    seed: int = evaluation.SEED,
) -> DataFrame:
    """Count labelled and unlabelled rows per fold. Only their total is balanced by design."""
    return split_counts(stratified_folds(spark, data_dir, folds, seed), ["fold"])


def naive_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the previous-value, next-value, blended and closing-month override baselines."""
    naive_df = baselines.naive_predictions(read_panel(spark, data_dir, TARGETS))
    overridden_df = baselines.with_closing_override(filter_slice(naive_df, split=TRAIN))
    return evaluation.score_predictors(overridden_df, SCORED_NAIVE_PREDICTORS)


def baseline_fold_scores(
    spark: SparkSession, data_dir: str, pooled: bool = False
) -> DataFrame:
    """Score the naive baselines per fold to show how stable their errors are."""
    naive_df = baselines.naive_predictions(read_panel(spark, data_dir, TARGETS))
    train_df = filter_slice(evaluation.stratified_folds(naive_df), split=TRAIN)
    overridden_df = baselines.with_closing_override(train_df)
    return evaluation.fold_scores(overridden_df, SCORED_NAIVE_PREDICTORS, pooled=pooled)


def report_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the region-median, adjacent-mean and carried-lead baselines.

    Each is scored on the rows for which it predicts both targets. The adjacent mean is computed
    both with and without the unlabelled rows.
    """
    panel_df = read_panel(spark, data_dir, TARGETS)
    train_df = filter_slice(panel_df, split=TRAIN)

    def score_complete_rows(df: DataFrame, *predictors: str) -> DataFrame:
        for name in predictors:
            df = evaluation.mask_incomplete_rows(
                df, [f"{target}_{name}" for target in TARGETS]
            )
        return evaluation.score_predictors(filter_slice(df, split=TRAIN), predictors)

    panel_fns = {
        "adjacent_panel": baselines.predict_adjacent_mean,
        "lead_carried": baselines.predict_lead_carried,
    }
    train_fns = {"adjacent_train": baselines.predict_adjacent_mean}
    region_sizes = sizes_for_medians(panel_df, ["region_id"])
    medians_df = baselines.predict_group_median(
        train_df, train_df, "region_median", sizes=region_sizes
    )
    return union_all(
        [
            score_complete_rows(medians_df, "region_median"),
            score_complete_rows(
                baselines.with_predictions(panel_df, panel_fns, sizes=region_sizes),
                *panel_fns,
            ),
            score_complete_rows(
                baselines.with_predictions(train_df, train_fns, sizes=region_sizes),
                *train_fns,
            ),
        ]
    )


def edge_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure edge-fill leakage by scoring the production and leak-free neighbour means."""
    predictors = {
        "shipped": baselines.predict_neighbor_mean,
        "leak_free": partial(baselines.predict_neighbor_mean, leak_free=True),
    }
    df = baselines.with_predictions(read_panel(spark, data_dir, TARGETS), predictors)
    for target in TARGETS:
        df = evaluation.mask_incomplete_rows(
            df, [f"{target}_{name}" for name in predictors]
        )
    return evaluation.score_predictors(filter_slice(df, split=TRAIN), list(predictors))


def error_by_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neighbour-mean error by gap length between known values."""
    return evaluation.error_by_gap(
        filter_slice(read_panel(spark, data_dir, TARGETS), split=TRAIN)
    )


def expected_submission_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the neighbour-mean error on unlabelled rows from their gap lengths."""
    return evaluation.expected_error(read_panel(spark, data_dir, TARGETS))


def outlier_error_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of the previous-value MAPE due to outliers and the closing month."""
    panel_df = read_panel(spark, data_dir, ["cases"])
    estimates_df = baselines.with_estimates(
        panel_df, baselines.predict_previous, ["cases"]
    )
    flagged_df = sigma_outliers(
        filter_slice(estimates_df, split=TRAIN), ["cases"], among=panel_df
    )
    return evaluation.outlier_error_impact(flagged_df, "cases", "predict_case")


def compare_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the carried-lead and adjacent-mean case predictions and their errors per row."""
    predictors = {
        "lead": baselines.predict_lead_carried,
        "adjacent": baselines.predict_adjacent_mean,
    }
    df = baselines.with_predictions(
        read_panel(spark, data_dir, ["cases"]), predictors, ["cases"]
    )
    train_df = filter_slice(df, split=TRAIN)
    return evaluation.compare_predictions(train_df, "cases", list(predictors))


def comparison_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each value column of ``compare_predictions``."""
    comparison_df = materialize(compare_predictions(spark, data_dir).drop("row_id"))
    return describe_columns(comparison_df, comparison_df.columns)


def worst_errors(spark: SparkSession, data_dir: str, top: int = 100) -> DataFrame:
    """Return the labelled rows whose carried-lead case estimate has the largest relative error."""
    panel_df = read_panel(spark, data_dir, TARGETS)
    estimates_df = baselines.with_estimates(panel_df, baselines.predict_lead_carried)
    candidates_df = drop_incomplete(filter_slice(estimates_df, split=TRAIN), ESTIMATES)
    return evaluation.worst_errors(candidates_df, "cases", "predict_case", top).select(
        "row_id",
        "rank_no",
        "period",
        *SERIES_KEYS,
        "cases",
        "predict_case",
        "rel_error",
    )


def perturb_actuals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Multiply known targets by bounded random factors and report the errors in ``scores``."""
    output = open_output(
        spark, output_dir, "perturb_actuals", data_dir, ["panel_train"]
    )
    output.report("scores", lambda: perturbation_scores(spark, data_dir))
    perturbed_df = baselines.perturb_actuals(read_table(spark, data_dir, "panel_train"))
    return perturbed_df.select(
        "row_id", *TARGETS, "case_factor", "cost_factor", *ESTIMATES
    )


def perturbation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the perturbed actuals as a benchmark of known accuracy for the other score tables."""
    perturbed_df = baselines.perturb_actuals(read_table(spark, data_dir, "panel_train"))
    return evaluation.score_estimates(perturbed_df, "perturbed")
