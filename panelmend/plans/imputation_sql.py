"""SQL equivalents of the ``imputation`` plans."""

from panelmend.plans.common_sql import NEIGHBOURS, PANEL

IMPUTE_UNIT_COST = f"""
SELECT row_id, (unit_cost_before_filled + unit_cost_after_filled) / 2 AS predict_unit_cost
FROM {NEIGHBOURS} WHERE split = 'Test'
"""

ADJACENT_MEAN_SUBMISSION = f"""
SELECT row_id, cases_adjacent AS predict_case, unit_cost_adjacent AS predict_unit_cost
FROM {NEIGHBOURS} WHERE split = 'Test'
"""

NAIVE_PREDICTIONS = f"""
SELECT split, row_id,
    cases_before_filled AS cases_previous,
    coalesce(cases_after, 1)::DOUBLE AS cases_next,
    (cases_previous + cases_next) / 2 AS cases_blend,
    unit_cost_before_filled AS unit_cost_previous,
    coalesce(unit_cost_after, 1) AS unit_cost_next,
    (unit_cost_previous + unit_cost_next) / 2 AS unit_cost_blend
FROM {NEIGHBOURS}
"""

PREDICT_NEIGHBOR_MEAN = f"""
SELECT split, row_id, (cases_before_filled + cases_after_filled) / 2 AS predict_case,
    (unit_cost_before_filled + unit_cost_after_filled) / 2 AS predict_unit_cost
FROM {NEIGHBOURS}
"""

PREDICT_LEAD_CARRIED = f"""
SELECT split, row_id, cases_carried AS predict_case, unit_cost_carried AS predict_unit_cost
FROM {NEIGHBOURS}
"""

PREDICT_REGION_MEDIAN = f"""
SELECT split, row_id, region_id,
    median(cases::DOUBLE) OVER (PARTITION BY region_id) AS predict_case,
    median(unit_cost) OVER (PARTITION BY region_id) AS predict_unit_cost
FROM {PANEL}
"""

_BACKFITTING_CTES = ", ".join(
    f"""series_{n} AS MATERIALIZED (
        SELECT region_id, tier, avg(y - effect) AS effect
        FROM used JOIN months_{n - 1} USING (tier, period) GROUP BY region_id, tier
    ), months_{n} AS MATERIALIZED (
        SELECT tier, period, avg(y - effect) AS effect
        FROM used JOIN series_{n} USING (region_id, tier) GROUP BY tier, period)"""
    for n in range(1, 11)
)

TWO_WAY_EFFECTS_IMPUTATION = f"""
WITH used AS (SELECT region_id, tier, period, ln(cases) AS y FROM panel_train WHERE cases > 0),
    months_0 AS (SELECT DISTINCT tier, period, 0::DOUBLE AS effect FROM used), {_BACKFITTING_CTES}
SELECT row_id,
    CASE WHEN s.effect IS NOT NULL THEN greatest(1, exp(s.effect + coalesce(m.effect, 0))) END
        AS predict_case
FROM panel_test
LEFT JOIN series_10 s USING (region_id, tier) LEFT JOIN months_10 m USING (tier, period)
"""
