import random
import statistics as plain
from itertools import permutations

import pytest

from panelmend.functions.aggregates import error_metrics
from panelmend.functions.scalar import clip_lower, profile_signature
from panelmend.operators.clipping import sigma_clip_series
from panelmend.operators.correlation import corr_matrix
from panelmend.operators.skew import SMALL_GROUP_ROWS_SETTING
from panelmend.plans import correlations, profiling
from panelmend.plans.profiling_sql import DISTINCT_PROFILES, VALUES_BY_PERIOD
from panelmend.session import configured, literal_table
from tests.row_by_row import pearson
from tests.support import collect_by_key, month, collect_records, run_sql


def make_series_df(spark, series: dict[int, list]):
    rows = [
        (region, 30, value) for region, values in series.items() for value in values
    ]
    return literal_table(spark, rows, "region_id long, tier int, cases long")


def assert_near_rank(estimate: float, values: list, quantile: float) -> None:
    assert (
        sum(value < estimate for value in values) <= (quantile + 0.01) * len(values) + 1
    )
    assert (
        sum(value <= estimate for value in values)
        >= (quantile - 0.01) * len(values) - 1
    )


def test_error_metrics_skip_null_pairs_and_mape_skips_zero_actuals(spark):
    df = literal_table(
        spark, [(10, 5.0), (0, 1.0), (4, None), (None, 2.0)], "y long, p double"
    )
    assert collect_records(df.agg(*error_metrics("y", "p"))) == [
        {"n_scored": 1, "mape": 50, "mae": 3}
    ]


def test_clip_lower_preserves_nulls(spark):
    df = literal_table(spark, [(0.2,), (3.5,), (None,)], "x double")
    clipped = collect_by_key(df.withColumn("y", clip_lower("x")), "x", "y")
    assert clipped == {0.2: 1, 3.5: 3.5, None: None}


@pytest.mark.parametrize(
    ("sep", "expected"), [("-", ["1-11", "11-1"]), ("", ["111", "111"])]
)
def test_profile_signature_separator_prevents_collisions(spark, sep, expected):
    counts_df = literal_table(spark, [(1, 11), (11, 1)], "a long, b long")
    assert [
        row[0] for row in counts_df.select(profile_signature("ab", sep)).collect()
    ] == expected


def test_correlation_drops_nulls_pairwise_and_is_null_for_zero_variance(spark):
    rows = [(1, 1, 0.1), (2, None, 9.0), (3, 5, 0.1), (4, 6, 0.1)] * 7
    df = literal_table(spark, rows, "a long, b long, c double").repartition(3)
    actual = collect_by_key(corr_matrix(df, df.columns), ["x", "y"], "r", "n_pairs")
    assert actual["a", "b"] == pytest.approx((0.989743, 21))
    assert actual["a", "b"] == actual["b", "a"]
    assert actual["b", "c"] == (None, 21)
    assert actual["a", "a"] == (None, 28)


def test_corr_matrix_handles_many_pairs_without_exploding_rows(spark, capsys):
    # The first column's large offset would cause catastrophic cancellation in a naive variance.
    rows = [
        (10**9 + n, n * n if n % 3 else None, 0.1 if n % 3 else 9.0, None, n % 7, -n)
        for n in range(40)
    ]
    df = literal_table(spark, rows, "a long, b long, c double, d int, e int, f long")
    with configured(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "4"):
        matrix_df = corr_matrix(df.repartition(3), df.columns)
        actual = collect_by_key(matrix_df, ["x", "y"], "r", "n_pairs")
    matrix_df.explain()
    assert "Generate" not in capsys.readouterr().out
    for (i, x), (j, y) in permutations(enumerate(df.columns), 2):
        expected = pearson((row[i], row[j]) for row in rows)
        assert actual[x, y] == pytest.approx(expected, abs=1e-8)


def test_correlation_rankings_are_sorted(spark, sample_dir):
    target_corrs = collect_records(
        correlations.corr_focus(spark, sample_dir, order_by="unit_cost")
    )
    target_sort_keys = [
        (r["r_unit_cost"] is None, -abs(r["r_unit_cost"] or 0), r["feature"])
        for r in target_corrs
    ]
    assert target_sort_keys == sorted(target_sort_keys)
    pair_corrs = collect_records(correlations.corr_shifted_pairs(spark, sample_dir))
    pair_sort_keys = [
        (row["variant"], -row["r"], row["x"], row["y"]) for row in pair_corrs
    ]
    assert pair_sort_keys == sorted(pair_sort_keys)


@pytest.mark.parametrize("packed_values", [1000, 20])
def test_sigma_clipping_matches_brute_force(spark, packed_values):
    rng = random.Random(1)
    series = {
        1: [int(rng.lognormvariate(4, 0.5)) for _ in range(60)] + [10**15],
        2: [5] * 9 + [50, None],
        3: [8],
        4: [0, 0, 0, 0, 0, 0, 0, -2, 2],
        5: [None],
    }

    def clip(values: list) -> tuple:
        retained, n_passes = values, 0
        while len(set(retained)) > 1:
            threshold = (2 - 1e-9) * plain.stdev(retained)
            inliers = [
                value
                for value in retained
                if abs(value - plain.mean(retained)) < threshold
            ]
            if len(inliers) == len(retained):
                break
            retained, n_passes = inliers, n_passes + 1
        stddev = plain.stdev(retained) if len(retained) > 1 else None
        return len(values), len(retained), n_passes, plain.mean(retained), stddev

    spark.conf.set(SMALL_GROUP_ROWS_SETTING, packed_values)
    try:
        clipped_df = sigma_clip_series(make_series_df(spark, series))
    finally:
        spark.conf.unset(SMALL_GROUP_ROWS_SETTING)
    actual = collect_by_key(clipped_df, "region_id", *clipped_df.columns[2:])
    assert set(actual) == {1, 2, 3, 4}
    for region, stats in actual.items():
        assert stats == pytest.approx(
            clip([v for v in series[region] if v is not None])
        )


def test_approx_medians_are_within_rank_tolerance(spark, larger_sample_dir):
    approx_df = profiling.approx_period_medians(spark, larger_sample_dir)
    actual = collect_by_key(
        approx_df, ["period", "target"], "n_values", "approx_median"
    )
    exact = collect_by_key(
        run_sql(larger_sample_dir, VALUES_BY_PERIOD), ["period", "target"], "known"
    )
    assert actual.keys() == exact.keys()
    for group, (n_values, median) in actual.items():
        assert n_values == len(exact[group])
        assert_near_rank(median, exact[group], 0.5)


@pytest.mark.parametrize("folder", ["larger_sample_dir", "odd_dir"])
def test_approx_distinct_counts_are_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = run_sql(data_dir, DISTINCT_PROFILES)
    expected = collect_by_key(
        exact, ["period", "tier"], "n_rows", "n_regions", "n_profiles"
    )
    approx_df = profiling.approx_distinct_profiles(spark, data_dir)
    actual = collect_by_key(
        approx_df, ["period", "tier"], "n_rows", "approx_regions", "approx_profiles"
    )
    assert actual.keys() == expected.keys()
    for group, counts in expected.items():
        assert actual[group][0] == counts[0]
        assert actual[group] == pytest.approx(counts, rel=0.03)
