"""Tests for seeded folds and noise. The draws are random, so check properties, not exact values."""

import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, least, lit

from panelmend.operators.baselines import NOISE
from panelmend.operators.evaluation import FOLDS, stratified_folds
from panelmend.plans import scoring
from panelmend.plans.scoring_sql import NAIVE_BASELINE_SCORES, SCORES_BY_GIVEN_FOLDS
from panelmend.schema import ESTIMATE_COLUMN_BY_TARGET, ROW_KEYS
from panelmend.sources.tables import read_panel
from tests.support import assert_same_rows, collect_by_key, collect_records, run_sql


def test_folds_are_balanced_within_series_and_overall(spark, sample_dir):
    rows = collect_records(scoring.stratified_folds(spark, sample_dir))
    counts_by_series = defaultdict(Counter)
    for row in rows:
        counts_by_series[row["region_id"], row["tier"]][row["fold"]] += 1
    for counts in counts_by_series.values():
        sizes = [counts[fold] for fold in range(FOLDS)]
        assert max(sizes) - min(sizes) <= 1
    overall_counts = Counter(row["fold"] for row in rows)
    assert set(overall_counts) == set(range(FOLDS))
    assert all(0.19 < size / len(rows) < 0.21 for size in overall_counts.values())


def test_fold_sizes_match_fold_assignments(spark, odd_dir):
    rows = collect_records(scoring.stratified_folds(spark, odd_dir, folds=3))
    counts = Counter((row["fold"], row["split"]) for row in rows)
    sizes = collect_by_key(
        scoring.fold_sizes(spark, odd_dir, folds=3), "fold", "n_train", "n_test"
    )
    assert sizes == {
        fold: (counts[fold, "Train"], counts[fold, "Test"]) for fold in range(3)
    }


def test_folds_are_uniform_for_single_row_series_and_not_cyclic_for_long_series(spark):
    ids_df = spark.range(4000).select(
        col("id").alias("row_id"), lit("Train").alias("split")
    )
    panel_df = ids_df.withColumns(
        {"region_id": least("row_id", lit(2000)), "tier": lit(30)}
    )
    folds = collect_by_key(stratified_folds(panel_df), "row_id", "fold")
    assert all(
        340 < size < 460 for size in Counter(folds[n] for n in range(2000)).values()
    )
    step_counts = Counter((folds[n + 1] - folds[n]) % FOLDS for n in range(2000, 3999))
    assert all(340 < size < 460 for size in step_counts.values())


def test_folds_depend_only_on_keys_and_seed(spark, odd_dir, request):
    panel_df = read_panel(spark, odd_dir, ["cases"])
    folds = collect_by_key(stratified_folds(panel_df), ROW_KEYS, "fold")
    assert collect_by_key(stratified_folds(panel_df, seed=1), ROW_KEYS, "fold") != folds
    request.getfixturevalue("tiny_tasks")
    modified_df = panel_df.withColumn("cases", lit(0)).repartition(7)
    assert collect_by_key(stratified_folds(modified_df), ROW_KEYS, "fold") == folds


def test_per_fold_and_pooled_scores_match_sql(spark, odd_dir):
    scores = scoring.baseline_fold_scores(spark, odd_dir, pooled=True).toArrow()
    folds = scoring.stratified_folds(spark, odd_dir).toArrow()
    assert scores.num_rows == 8 * (FOLDS + 1)
    pooled_scores = scores.filter(scores["fold"].is_null()).drop_columns("fold")
    assert_same_rows(pooled_scores, run_sql(odd_dir, NAIVE_BASELINE_SCORES))
    fold_scores = scores.filter(scores["fold"].is_valid())
    assert_same_rows(fold_scores, run_sql(odd_dir, SCORES_BY_GIVEN_FOLDS, folds=folds))


def test_fold_scores_include_empty_folds(spark, empty_dir):
    scores = collect_records(scoring.baseline_fold_scores(spark, empty_dir))
    assert [(row["n_scored"], row["mape"]) for row in scores] == [(0, None)] * 8 * FOLDS


def test_noise_is_uniform_independent_and_scored(spark, larger_sample_dir, tmp_path):
    perturbed = scoring.perturb_actuals(
        spark, larger_sample_dir, str(tmp_path)
    ).toArrow()
    rows = collect_records(perturbed)
    scores = collect_by_key(
        spark.read.parquet(str(tmp_path / "scores")), "target", "mape"
    )
    for target, (factor_col, _, low, high) in NOISE.items():
        bin_counts = Counter(
            (row[factor_col] - low) // ((high - low) / 10) for row in rows
        )
        assert set(bin_counts) == set(range(10))
        assert all(0.09 < size / len(rows) < 0.11 for size in bin_counts.values())
        for row in rows:
            expected = None if row[target] is None else row[target] * row[factor_col]
            assert row[ESTIMATE_COLUMN_BY_TARGET[target]] == expected
        errors = [100 * abs(row[factor_col] - 1) for row in rows if row[target]]
        assert scores[target] == pytest.approx(statistics.fmean(errors))
    factors = (perturbed[name].to_pylist() for name in ("case_factor", "cost_factor"))
    assert abs(statistics.correlation(*factors)) < 0.03
    assert_same_rows(scoring.perturb_actuals(spark, larger_sample_dir), perturbed)
