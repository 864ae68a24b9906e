"""Reference SQL for the ``checks`` jobs."""

from panelmend.plans.common_sql import (
    FOLLOWING_WINDOW,
    PRECEDING_WINDOW,
    BOTH_TIERS,
    PANEL,
    STRICT_FACILITY_TOTAL,
    first_known,
    last_known,
    month_diff_sql,
)

_SPLIT_COUNTS = """
    count(*) FILTER (split = 'Train') AS n_train, count(*) FILTER (split = 'Test') AS n_test
"""

_COMMON_CHECKS = {
    "repeated_cell": """EXISTS (
        SELECT 1 FROM panel o WHERE o.split = r.split AND o.region_id = r.region_id
            AND o.tier = r.tier AND o.period = r.period AND o.row_id > r.row_id)""",
    "odd_tier": "tier NOT IN (30, 40)",
    "no_sibling": """tier IN (30, 40) AND NOT EXISTS (
        SELECT 1 FROM panel o
        WHERE o.region_id = r.region_id AND o.period = r.period AND o.tier = 70 - r.tier)""",
    "bad_members": "members IS NULL OR members <= 0",
    "null_facility": f"({STRICT_FACILITY_TOTAL}) IS NULL",
}
_TRAIN_CHECKS = {
    "bad_cases": "cases IS NULL OR cases <= 0",
    "bad_cost": "unit_cost IS NULL OR unit_cost <= 0",
    "cases_over_members": "cases > members",
}
_TEST_CHECKS = {
    "unseen_series": """NOT EXISTS (
        SELECT 1 FROM panel_train o WHERE o.region_id = r.region_id AND o.tier = r.tier)""",
}

PANEL_OVERVIEW = f"""
SELECT split, count(*) AS n_rows, count(DISTINCT region_id) AS n_regions,
    count(DISTINCT (region_id, tier)) AS n_series,
    min(period) AS first_period, max(period) AS last_period
FROM {PANEL} GROUP BY split
"""

DATA_QUALITY_SUMMARY = f"WITH panel AS {PANEL} " + " UNION ALL ".join(
    f"""SELECT '{split}' AS split, '{name}' AS check_name,
        count(*) FILTER (fails) AS n_failed, count(*) AS n_rows
    FROM (SELECT {predicate} AS fails FROM panel r WHERE split = '{split}')"""
    for split, checks in (
        ("Train", _COMMON_CHECKS | _TRAIN_CHECKS),
        ("Test", _COMMON_CHECKS | _TEST_CHECKS),
    )
    for name, predicate in checks.items()
)

GROUP_COUNTS = f"""
SELECT grain, split, region_id, period, tier, n_rows FROM (
    SELECT 'region' AS grain, split, region_id, count(*) AS n_rows FROM {PANEL} GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'period' AS grain, split, period, count(*) AS n_rows FROM {PANEL} GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'period_tier' AS grain, split, period, tier, count(*) AS n_rows FROM {PANEL} GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'all' AS grain, split, count(*) AS n_rows FROM {PANEL} GROUP BY ALL)
"""

SPLIT_RATIO = f"""
SELECT period, nullif(c.n_train, 0) AS n_train, nullif(c.n_test, 0) AS n_test,
    CASE WHEN c.n_train > 0 AND c.n_test > 0 THEN c.n_test / n_rows END AS test_ratio,
    CASE WHEN c.n_test > 0 THEN c.n_test / n_rows END AS test_share
FROM (SELECT period, count(*) AS n_rows, {_SPLIT_COUNTS} FROM {PANEL} GROUP BY period) c
"""

SPLIT_GRID = f"""
SELECT region_id, period, {_SPLIT_COUNTS},
    if(count(DISTINCT split) = 2, 'Both', min(split)) AS split
FROM {PANEL} WHERE tier = 30 GROUP BY region_id, period
"""

TRAIN_ONLY_SERIES = """
SELECT region_id, tier, count(*) AS n_train
FROM panel_train ANTI JOIN panel_test USING (region_id, tier) GROUP BY region_id, tier
"""

SERIES_TEST_SHARE = """
SELECT *, n_test / (n_train + n_test) AS test_share
FROM (SELECT region_id, tier, count(*) AS n_train FROM panel_train GROUP BY ALL)
JOIN (SELECT region_id, tier, count(*) AS n_test FROM panel_test GROUP BY ALL)
    USING (region_id, tier)
"""

MISSING_MONTHS = f"""
WITH steps AS (
    SELECT region_id, tier, date_trunc('month', period) AS present,
        lead(date_trunc('month', period)) OVER (PARTITION BY region_id, tier ORDER BY period)
            AS next_present
    FROM {PANEL}
)
SELECT region_id, tier, (present + INTERVAL 1 MONTH)::DATE AS first_missing,
    (next_present - INTERVAL 1 MONTH)::DATE AS last_missing,
    date_diff('month', present, next_present) - 1 AS n_months
FROM steps WHERE n_months > 0
"""

GAP_PROFILE = f"""
WITH placed AS (
    SELECT *, {last_known("if(cases IS NULL, NULL, period)", PRECEDING_WINDOW)} AS previous_at,
        {first_known("if(cases IS NULL, NULL, period)", FOLLOWING_WINDOW)} AS next_at
    FROM {PANEL} QUALIFY split = 'Test'
), counts AS (
    SELECT tier,
        CASE WHEN coalesce(previous_at, next_at) IS NULL THEN 'no_values'
            WHEN previous_at IS NULL THEN 'before_first' WHEN next_at IS NULL THEN 'after_last'
            ELSE 'between' END AS position,
        coalesce({month_diff_sql("next_at", "previous_at")}, {month_diff_sql("next_at", "period")},
            {month_diff_sql("period", "previous_at")}) AS gap_months,
        count(*) AS n_rows
    FROM placed GROUP BY ALL
)
SELECT *, n_rows / sum(n_rows) OVER (PARTITION BY tier) AS tier_share FROM counts
"""

UNPAIRED_PERIODS = f"""
SELECT region_id, period, members, count(*) AS n_rows FROM {PANEL} GROUP BY ALL HAVING n_rows <> 2
"""

TIER_CONFLICTS = f"""
SELECT region_id, period, members_30, members_40 FROM {BOTH_TIERS} WHERE members_30 <> members_40
"""

EXPOSURE_ANOMALIES = """
SELECT row_id, region_id, tier, period, members, cases,
    cases / nullif(members, 0) AS cases_per_member
FROM panel_train WHERE cases > members
"""

FLOOR_COUNTS = (
    "SELECT period, count(*) AS n_rows FROM panel_train WHERE cases = 1 GROUP BY period"
)

FLOOR_ROWS_IN_SPAN = """
SELECT row_id, region_id, tier, period, min(period) OVER series AS first_period,
    max(period) OVER series AS last_period, period = max(period) OVER series AS is_last
FROM panel_train WINDOW series AS (PARTITION BY region_id, tier) QUALIFY cases = 1
"""
