"""Check that every job with a reference SQL query returns the same result as that query."""

import importlib
import importlib.util

import pytest

from panelmend.cli import JOBS
from tests.support import assert_same_rows, run_sql


def _collect_statements() -> dict[str, str]:
    """Map each batch job to the SQL constant named after it in its companion ``_sql`` module."""
    statements = {}
    for name, job in JOBS.items():
        sql_module = f"{job.__module__}_sql"
        if importlib.util.find_spec(sql_module):
            statements[name] = getattr(
                importlib.import_module(sql_module), name.upper(), None
            )
    return {name: statement for name, statement in statements.items() if statement}


STATEMENTS = _collect_statements()


@pytest.fixture(scope="module", params=["odd_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(result_of, data_dir, name):
    assert_same_rows(result_of(name, data_dir), run_sql(data_dir, STATEMENTS[name]))


@pytest.mark.parametrize("name", STATEMENTS)
def test_reference_sql_returns_rows_on_edge_case_tables(odd_dir, name):
    assert run_sql(odd_dir, STATEMENTS[name]).num_rows > 0


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize(
    "name",
    [
        "describe_columns",
        "encode_categoricals",
        "floor_rows_in_span",
        "impute_unit_cost",
        "ingest_estimates_csv",
        "model_matrix",
        "period_stats",
        "report_baseline_scores",
        "shift_features",
        "sibling_metrics",
        "sigma_clip_series",
        "sigma_outliers",
    ],
)
def test_job_matches_sql_when_skewed_groups_are_split(spark, odd_dir, name):
    assert_same_rows(JOBS[name](spark, odd_dir), run_sql(odd_dir, STATEMENTS[name]))


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize("name", ["build_features", "period_stats"])
def test_job_matches_sql_when_lookups_exceed_broadcast_threshold(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr("panelmend.operators.skew.BROADCAST_ROWS", 1)
    assert_same_rows(JOBS[name](spark, odd_dir), run_sql(odd_dir, STATEMENTS[name]))


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("corr_matrix", 9),
        ("data_quality_summary", 14),
        ("describe_columns", 32),
        ("naive_baseline_scores", 8),
        ("submission_summary", 4),
        ("group_counts", 0),
        ("ingest_panel_csv", 0),
        ("load_panel", 0),
        ("publish_submission", 0),
        ("upsert_panel_updates", 0),
    ],
)
def test_empty_input_preserves_fixed_size_reports(spark, empty_dir, name, n_rows):
    result = JOBS[name](spark, empty_dir).toArrow()
    assert result.num_rows == n_rows
    assert_same_rows(result, run_sql(empty_dir, STATEMENTS[name]))
