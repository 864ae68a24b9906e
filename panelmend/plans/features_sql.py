"""SQL equivalents of the ``features`` plans."""

from panelmend.plans.common_sql import (
    FOLLOWING_WINDOW,
    PRECEDING_WINDOW,
    BOTH_TIERS,
    BACKWARD_FILL_WINDOW,
    LATEST_CELL_RECORDS,
    PANEL,
    SERIES_WINDOW,
    FACILITY_SIGNATURE,
    STRICT_FACILITY_TOTAL,
    FORWARD_FILL_WINDOW,
    first_known,
    last_known,
    month_diff_sql,
)
from panelmend.schema import FACILITIES

_WITH_SIBLING = f"""(
    SELECT own.*, other.cases AS raw_sib_cases, other.unit_cost AS raw_sib_unit_cost
    FROM {PANEL} own LEFT JOIN {LATEST_CELL_RECORDS} other
        ON other.region_id = own.region_id AND other.period = own.period
        AND other.tier = CASE own.tier WHEN 30 THEN 40 WHEN 40 THEN 30 END)"""

_SOURCE_COLUMNS = {
    "cases": "cases",
    "unit_cost": "unit_cost",
    "sib_cases": "raw_sib_cases",
    "sib_unit_cost": "raw_sib_unit_cost",
}


def _age(lookup_fn, col: str, window: str) -> str:
    return month_diff_sql(
        "period", lookup_fn(f"if({_SOURCE_COLUMNS[col]} IS NULL, NULL, period)", window)
    )


_NUMERIC_FEATURES = {
    "members": "members",
    "members_lag1": f"lag(members) OVER ({SERIES_WINDOW})",
    "members_lead1": f"lead(members) OVER ({SERIES_WINDOW})",
    "sib_cases": last_known("raw_sib_cases", FORWARD_FILL_WINDOW),
    "sib_unit_cost": last_known("raw_sib_unit_cost", FORWARD_FILL_WINDOW),
    **{
        f"{name}_{suffix}": lookup_fn(source_col, window)
        for name, source_col in _SOURCE_COLUMNS.items()
        for suffix, lookup_fn, window in (
            ("prev", last_known, PRECEDING_WINDOW),
            ("next", first_known, FOLLOWING_WINDOW),
        )
    },
    "sib_cases_age": _age(last_known, "sib_cases", FORWARD_FILL_WINDOW),
    "cases_prev_age": _age(last_known, "cases", PRECEDING_WINDOW),
    "cases_next_age": _age(first_known, "cases", FOLLOWING_WINDOW),
    "sib_cases_prev_age": _age(last_known, "sib_cases", PRECEDING_WINDOW),
    "sib_cases_next_age": _age(first_known, "sib_cases", FOLLOWING_WINDOW),
}

BUILD_FEATURES = f"""
SELECT split, row_id, period, region_id, tier, region_id || '-' || tier AS series_id,
    month(period)::INT AS month, year(period)::INT AS year,
    {", ".join(f"{expr} AS {name}" for name, expr in _NUMERIC_FEATURES.items())}, cases, unit_cost
FROM {_WITH_SIBLING}
"""

MODEL_MATRIX = f"""
WITH covered AS (
    SELECT * REPLACE (
        {first_known("cases_prev", BACKWARD_FILL_WINDOW)} AS cases_prev,
        {first_known("unit_cost_prev", BACKWARD_FILL_WINDOW)} AS unit_cost_prev,
        coalesce(cases_next, 1) AS cases_next)
    FROM ({BUILD_FEATURES})
), totals AS (
    SELECT split, row_id, {" + ".join(f"coalesce({col}, -1)" for col in FACILITIES)} AS fac_total
    FROM {PANEL}
)
SELECT split, row_id, period, region_id, tier, series_id, month, year,
    {", ".join(f"coalesce({name}, -1) AS {name}" for name in _NUMERIC_FEATURES)},
    fac_total, cases, unit_cost
FROM covered JOIN totals USING (split, row_id)
"""

ENCODE_CATEGORICALS = " UNION ALL ".join(
    f"""
    SELECT '{feature}' AS feature, value::VARCHAR AS category,
        CASE WHEN n_train > 0 THEN count(nullif(n_train, 0)) OVER (ORDER BY value) - 1 END AS code,
        n_train, n_test
    FROM (
        SELECT {expr} AS value, count(*) FILTER (split = 'Train') AS n_train,
            count(*) FILTER (split = 'Test') AS n_test
        FROM {PANEL} GROUP BY value)"""
    for feature, expr in {
        "region_id": "region_id",
        "tier": "tier",
        "series_id": "region_id || '-' || tier",
        "month": "month(period)",
        "year": "year(period)",
    }.items()
)

SIBLING_METRICS = f"""
SELECT split, row_id, period, region_id, tier,
    raw_sib_cases AS sib_cases, raw_sib_unit_cost AS sib_unit_cost
FROM {_WITH_SIBLING}
"""

_SHIFTS = {
    f"{col}_{shift}{offset}": f"{shift}({col}, {offset}) OVER ({SERIES_WINDOW})"
    for col in ("cases", "members")
    for shift in ("lag", "lead")
    for offset in (1, 2, 3, 6)
}

SHIFT_FEATURES = f"""
SELECT split, row_id, cases, members,
    {", ".join(f"{expr} AS {name}" for name, expr in _SHIFTS.items())}
FROM {PANEL}
"""

FEATURE_COMPLETENESS = f"WITH shifted AS ({SHIFT_FEATURES}) " + " UNION ALL ".join(
    f"""SELECT split, '{name}' AS feature, count({name}) AS n_present,
        count({name}) / count(*) AS present_share
    FROM shifted GROUP BY split""" for name in _SHIFTS
)

FILL_GAPS = f"""
SELECT split, row_id,
    {last_known("cases", FORWARD_FILL_WINDOW)} AS cases_forward,
    {first_known("cases", BACKWARD_FILL_WINDOW)} AS cases_backward,
    {last_known("unit_cost", FORWARD_FILL_WINDOW)} AS unit_cost_forward,
    {first_known("unit_cost", BACKWARD_FILL_WINDOW)} AS unit_cost_backward
FROM {PANEL}
"""

_AGES = ", ".join(
    f"""{_age(last_known, col, FORWARD_FILL_WINDOW)} AS {col}_age,
    {_age(last_known, col, PRECEDING_WINDOW)} AS {col}_prev_age,
    {_age(first_known, col, FOLLOWING_WINDOW)} AS {col}_next_age"""
    for col in ("cases", "unit_cost")
)

OBSERVATION_AGES = f"SELECT split, row_id, {_AGES} FROM {PANEL}"

PIVOT_TIERS = f"SELECT * EXCLUDE (row_id_30, row_id_40) FROM {BOTH_TIERS}"

WIDE_COLUMNS = ("members", "cases_30", "cases_40", "unit_cost_30", "unit_cost_40")

_WIDE_SHIFTS = ", ".join(
    f"{shift}({col}, {offset}) OVER (PARTITION BY region_id ORDER BY period) AS {col}_{shift}{offset}"
    for shift in ("lag", "lead")
    for offset in (1, 2, 3)
    for col in WIDE_COLUMNS
)

WIDE_SHIFT_FEATURES = f"""
SELECT region_id, period, {", ".join(WIDE_COLUMNS)}, {_WIDE_SHIFTS} FROM {BOTH_TIERS}
"""

UNPIVOT_MEASURES = " UNION ALL ".join(
    f"""SELECT split, row_id, '{col}' AS measure, period, region_id, tier,
        {col}::DOUBLE AS measure_value
    FROM {PANEL}""" for col in ("members", "cases", "unit_cost")
)

FACILITY_PROFILE = f"""
SELECT split, row_id, {FACILITY_SIGNATURE} AS fac_signature,
    {" + ".join(f"coalesce({col}, 0)" for col in FACILITIES)} AS fac_total,
    {STRICT_FACILITY_TOTAL} AS fac_total_strict
FROM {PANEL}
"""
