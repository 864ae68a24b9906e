"""End-to-end tests for imputation, scoring and submission review jobs on synthetic data."""

import math
import statistics
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from panelmend.plans import imputation, scoring, submissions
from tests.support import collect_by_key, make_panel_row, month, write_tables


def test_fill_calendar_uses_latest_labelled_record_per_month(spark, tmp_path):
    train = [
        make_panel_row(1, month(2), cases=99, unit_cost=9.0),
        make_panel_row(2, date(2021, 2, 17), cases=0, unit_cost=math.nan),
        make_panel_row(3, month(5), cases=-7, unit_cost=3.0),
    ]
    test = [
        make_panel_row(9, month(1)),
        make_panel_row(8, month(2)),
        make_panel_row(7, month(4)),
        make_panel_row(6, month(1), 2),
    ]
    data_dir = write_tables(tmp_path, panel_train=train, panel_test=test)
    filled_df = imputation.fill_calendar(spark, data_dir)
    assert sorted(map(tuple, filled_df.collect())) == [
        (1, 30, month(1), 1, "Test", 0.0, 3.0, True, True),
        (1, 30, month(2), 3, "Train", 0.0, 3.0, False, True),
        (1, 30, month(3), 0, "Absent", -3.5, 3.0, True, True),
        (1, 30, month(4), 1, "Test", -3.5, 3.0, True, True),
        (1, 30, month(5), 1, "Train", -7.0, 3.0, False, False),
        (2, 30, month(1), 1, "Test", None, None, False, False),
    ]


def test_expected_error_uses_nearest_measured_gap_length(spark, tmp_path, empty_dir):
    # Interpolation error is 5 for month 2 (2-month gap) and 10 for month 3 (4-month gap).
    cases_by_month = {1: 10, 2: 10, 3: 20, 6: 50}
    train = [
        make_panel_row(n, month(n), cases=cases) for n, cases in cases_by_month.items()
    ]
    train += [make_panel_row(10 + n, month(n), 2, cases=1) for n in (1, 3)]
    three_month_gap_rows = [
        make_panel_row(1, month(4)),
        make_panel_row(2, month(5)),
        make_panel_row(3, month(5)),
    ]
    test = [
        *three_month_gap_rows,
        make_panel_row(4, month(2), 2),
        make_panel_row(5, month(7)),
        make_panel_row(6, month(1), 3),
    ]
    data_dir = write_tables(tmp_path, panel_train=train, panel_test=test)
    assert sorted(
        map(tuple, scoring.expected_submission_error(spark, data_dir).collect())
    ) == [
        ("cases", 4, 1, 1, 1, 50.0, (3 * 10 + 5) / 4),
        ("unit_cost", 0, 0, 6, 0, None, None),
    ]
    assert (
        scoring.expected_submission_error(spark, empty_dir)
        .filter("n_unseen = 0")
        .count()
        == 2
    )


def test_review_compares_table_and_csv_submissions(spark, tmp_path):
    test = [
        make_panel_row(1, month(2)),
        make_panel_row(2, month(3)),
        make_panel_row(3, month(3), tier=50),
    ]
    valid_estimates = [
        {"row_id": n, "predict_case": 2.0, "predict_unit_cost": 5.0} for n in (1, 2, 3)
    ]
    data_dir = write_tables(
        tmp_path / "data", panel_test=test, estimates_final=valid_estimates
    )
    csv_lines = [
        "row_id,predict_case,predict_unit_cost",
        "1,4,2",
        "1,0,4",
        "3,7,",
        "9,1,1",
    ]
    (tmp_path / "mine.csv").write_text("\n".join(csv_lines))
    sources = {
        "sound": "estimates_final",
        "empty": "estimates_draft",
        "mine": f"{tmp_path}/mine.csv",
    }
    review_df = submissions.review_submissions(
        spark, data_dir, str(tmp_path / "out"), sources
    )
    assert sorted(map(tuple, review_df.collect())) == [
        ("empty", 3, 0, 0, 0, 0, False, 0, 3, 0.0, 0.0, 0),
        ("mine", 1, 1, 1, 1, 1, False, 2, 2, 9.0, 6.0, 1),
        ("sound", 0, 0, 0, 0, 0, True, 3, 0, 6.0, 30.0, 2),
    ]
    completed_panel = pq.read_table(tmp_path / "out/reviews/mine/completed_panel")
    expected = {1: (2, 3), 2: (None, None), 3: (7, None)}
    assert collect_by_key(completed_panel, "row_id", "cases", "unit_cost") == expected
