"""Tests for the optional arguments of the row operators and ``mape``."""

from panelmend.functions.aggregates import mape
from panelmend.operators.rows import fill_constant, filter_period, select_columns
from panelmend.session import literal_table
from tests.support import month

ROWS = [(month(1), 4, 5.0, None), (month(2), None, None, "x"), (month(3), 10, 5.0, "y")]
SCHEMA = "period date, cases long, predict_case double, note string"


def test_filter_period_selects_single_month(spark):
    assert (
        filter_period(literal_table(spark, ROWS, SCHEMA), at=month(2)).collect()
        == ROWS[1:2]
    )


def test_select_columns_renames_after_selecting(spark):
    df = literal_table(spark, ROWS, SCHEMA)
    selected_df = select_columns(
        df, keep=["note"], contains=["case"], rename={"cases": "actual"}
    )
    assert selected_df.columns == ["note", "actual", "predict_case"]


def test_fill_constant_default_applies_only_to_unlisted_numeric_columns(spark):
    filled_df = fill_constant(
        literal_table(spark, ROWS[:2], SCHEMA), {"cases": 1}, default=-1
    )
    assert filled_df.collect() == [ROWS[0], (month(2), 1, -1.0, "x")]


def test_mape_returns_fraction_when_percent_is_false(spark):
    mape_expr = mape("cases", "predict_case", percent=False)
    assert (
        literal_table(spark, ROWS, SCHEMA).agg(mape_expr).first()[0] == (0.25 + 0.5) / 2
    )
