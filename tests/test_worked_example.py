"""Tests against hand-calculated expected values for a 13-row panel.

Series (1, 30) has null targets at both ends and no April row, (2, 30) is labelled only in its
last row, (3, 40) has no labelled rows, and (4, 40) has a single labelled row.
"""

from functools import partial

import pytest

from panelmend.operators import baselines, features
from panelmend.plans import checks, imputation, profiling, scoring
from panelmend.sources.tables import read_panel
from tests.support import collect_by_key, make_panel_row, month, write_tables

# row_id, month, region, tier, members, cases, unit cost
ROWS = [
    (1, 1, 1, 30, 100, None, None),
    (2, 2, 1, 30, 110, 10, 200.0),
    (3, 3, 1, 30, 120, None, None),
    (4, 5, 1, 30, 140, 20, 300.0),
    (5, 6, 1, 30, 150, None, None),
    (6, 1, 1, 40, 100, 4, 1000.0),
    (7, 2, 1, 40, 110, None, None),
    (8, 4, 1, 40, 130, 8, 2000.0),
    (9, 6, 1, 40, 150, 1, 4000.0),
    (10, 1, 2, 30, 50, None, None),
    (11, 2, 2, 30, 50, 5, 500.0),
    (12, 3, 3, 40, 7, None, None),
    (13, 2, 4, 40, 2, 3, 900.0),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rows = [
        make_panel_row(
            row_id,
            month(month_num),
            region,
            tier,
            members=members,
            cases=cases,
            unit_cost=cost,
        )
        for row_id, month_num, region, tier, members, cases, cost in ROWS
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        panel_train=[row for row in rows if row["cases"]],
        panel_test=[row for row in rows if not row["cases"]],
    )


@pytest.fixture(scope="module")
def panel(spark, data_dir):
    return read_panel(spark, data_dir)


def test_lag_and_lead_feature_values_and_ages(panel):
    cols = ("cases_prev", "cases_next", "cases_prev_age", "cases_next_age")
    actual = collect_by_key(features.build_features(panel), "row_id", *cols)
    assert [actual[row_id] for row_id in range(1, 6)] == [
        (None, 10, None, -1),
        (None, 20, None, -3),
        (10, 20, 1, -2),
        (10, None, 3, None),
        (20, None, 1, None),
    ]
    assert actual[11] == actual[12] == actual[13] == (None, None, None, None)


def test_sibling_features_ignore_months_missing_from_series(panel):
    cols = ("sib_cases", "sib_cases_age", "sib_cases_next")
    actual = collect_by_key(features.build_features(panel), "row_id", *cols)
    assert [actual[row_id] for row_id in range(1, 6)] == [
        (4, 0, 1),
        (4, 1, 1),
        (4, 2, 1),
        (4, 4, 1),
        (1, 0, None),
    ]


def test_model_matrix_fills_features_but_not_targets(panel):
    cols = ("cases_prev", "cases_next", "unit_cost_next", "cases")
    actual = collect_by_key(features.model_matrix(panel), "row_id", *cols)
    assert actual[2] == (10, 20, 300, 10)
    assert actual[5] == (20, 1, -1, None)
    assert actual[11] == (-1, 1, -1, 5)


def test_leak_free_matrix_prevents_target_leakage(panel):
    actual = collect_by_key(
        features.model_matrix(panel, leak_free=True), "row_id", "cases_prev"
    )
    assert (actual[2], actual[6]) == (20, 8)


@pytest.mark.parametrize(
    ("predictor", "expected"),
    [
        (
            baselines.predict_previous,
            [200, 200, 200, 200, 300, 1000, 1000, 1000, 2000, None, None],
        ),
        (baselines.predict_next, [200, 300, 300, 1, 1, 2000, 2000, 4000, 1, 500, 1]),
        (
            baselines.predict_blend,
            [200, 250, 250, 100.5, 150.5, 1500, 1500, 2500, 1000.5, None, None],
        ),
        (
            baselines.predict_neighbor_mean,
            [200, 250, 250, 250, 300, 1500, 1500, 2500, 3000, None, None],
        ),
        (
            partial(baselines.predict_neighbor_mean, leak_free=True),
            [200, 300, 250, 200, 300, 2000, 1500, 2500, 2000, 500, None],
        ),
        (
            baselines.predict_adjacent_mean,
            [200, None, 250, None, 300, None, 1500, 4000, 2000, 500, None],
        ),
        (
            baselines.predict_lead_carried,
            [200, 200, 300, 300, 300, None, 2000, 4000, 4000, 500, 500],
        ),
    ],
)
def test_predictors_differ_at_gaps_and_series_boundaries(panel, predictor, expected):
    actual = collect_by_key(
        baselines.with_estimates(panel, predictor), "row_id", "predict_unit_cost"
    )
    assert [actual[row_id] for row_id in range(1, 12)] == expected


def test_closing_month_override_reduces_mape(spark, data_dir):
    scores_df = scoring.naive_baseline_scores(spark, data_dir)
    actual = collect_by_key(
        scores_df, ["predictor", "target"], "n_scored", "mape", "mae"
    )
    assert actual["previous", "cases"] == pytest.approx((5, 160, 4.2))
    assert actual["previous_override", "cases"] == pytest.approx((5, 20, 2.8))
    assert actual["previous_override", "unit_cost"] == actual["previous", "unit_cost"]


def test_mean_cost_is_weighted_by_cases(spark, data_dir):
    cols = ("total_cases", "total_cost", "avg_cost", "n_regions", "cases_per_region")
    actual = collect_by_key(
        profiling.period_totals(spark, data_dir), ["period", "tier"], *cols
    )
    assert actual[month(2), 30] == (15, 4500, 300, 2, 7.5)


def test_coverage_checks(spark, data_dir):
    key_cols = ["region_id", "tier"]
    assert collect_by_key(
        checks.train_only_series(spark, data_dir), key_cols, "n_train"
    ) == {(4, 40): 1}
    shares = collect_by_key(
        checks.series_test_share(spark, data_dir), key_cols, "test_share"
    )
    assert shares == {(1, 30): 0.6, (1, 40): 0.25, (2, 30): 0.5}
    assert collect_by_key(
        checks.floor_rows_in_span(spark, data_dir), "row_id", "is_last"
    ) == {9: True}


@pytest.mark.parametrize(("limit", "row_ids"), [(1, {13}), (0.1, {4, 13})])
def test_exposure_anomalies_exclude_rows_at_limit(spark, data_dir, limit, row_ids):
    anomalies_df = checks.exposure_anomalies(spark, data_dir, limit)
    assert set(collect_by_key(anomalies_df, "row_id", "cases")) == row_ids


def test_leak_free_imputation_backfills_cost_when_only_last_row_is_labelled(
    spark, data_dir
):
    for leak_free, expected in ((False, None), (True, 500)):
        imputed_df = imputation.impute_unit_cost(spark, data_dir, leak_free)
        actual = collect_by_key(imputed_df, "row_id", "predict_unit_cost")
        assert actual == {1: 200, 3: 250, 5: 300, 7: 1500, 10: expected, 12: None}
