"""SQL equivalents of the ``submissions`` results."""

from panelmend.plans.common_sql import (
    SERIES_CASE_STATS,
    PANEL,
    is_upper_outlier,
    is_lower_outlier,
    mean_estimates_sql,
    summary_stats_sql,
)

_FINAL = mean_estimates_sql("estimates_final")
_DRAFT = mean_estimates_sql("estimates_draft")

_ESTIMATED_PANEL = f"""(
    SELECT * FROM {PANEL}
    LEFT JOIN (SELECT *, 'Test' AS split FROM {_FINAL}) USING (split, row_id))"""

VALIDATE_SUBMISSION = """
WITH problems AS (
    SELECT row_id, 'missing' AS problem FROM panel_test ANTI JOIN estimates_final USING (row_id)
    UNION SELECT row_id, 'unknown' FROM estimates_final ANTI JOIN panel_test USING (row_id)
    UNION SELECT row_id, 'repeated' FROM estimates_final GROUP BY row_id HAVING count(*) > 1
    UNION SELECT row_id, 'not_finite' FROM estimates_final
        WHERE (isfinite(predict_case) AND isfinite(predict_unit_cost)) IS NOT TRUE
    UNION SELECT row_id, 'below_floor' FROM estimates_final
        WHERE isfinite(predict_case) AND predict_case < 1
)
SELECT *, (SELECT count(*) FROM estimates_final e WHERE e.row_id = problems.row_id) AS n_rows
FROM problems
"""

SUBMISSION_SUMMARY = " UNION ALL ".join(
    f"""SELECT '{name}' AS submission, column_name, n_values, n_null,
        min_value, q1, q2, q3, max_value, mean_value
    FROM ({summary_stats_sql(col, f"panel_test LEFT JOIN {estimates} USING (row_id)")})"""
    for name, estimates in (("draft", _DRAFT), ("final", _FINAL))
    for col in ("predict_case", "predict_unit_cost")
)

SUBMISSION_DRIFT = " UNION ALL ".join(
    f"""SELECT period, tier, '{col}' AS column_name, count(*) AS n_compared,
        avg(f.{col} - d.{col}) AS mean_change,
        100 * avg(abs((f.{col} - d.{col}) / nullif(d.{col}, 0))) AS mean_abs_change_pct
    FROM panel_test JOIN {_DRAFT} d USING (row_id) JOIN {_FINAL} f USING (row_id)
    WHERE f.{col} IS NOT NULL AND d.{col} IS NOT NULL GROUP BY period, tier"""
    for col in ("predict_case", "predict_unit_cost")
)

IMPLAUSIBLE_ESTIMATES = f"""
SELECT row_id, region_id, tier, period, predict_case, series_mean, series_sd,
    if({is_lower_outlier("predict_case")}, 'lower', 'upper') AS side
FROM panel_test JOIN {_FINAL} USING (row_id) JOIN {SERIES_CASE_STATS} USING (region_id, tier)
WHERE {is_lower_outlier("predict_case")} OR {is_upper_outlier("predict_case")}
"""

CLOSING_MONTH_OVERRIDE = f"""
SELECT row_id, period, e.predict_case AS original_case,
    if(period = '2021-06-01', 1, e.predict_case) AS predict_case, predict_unit_cost,
    period = '2021-06-01' AS overridden
FROM panel_test LEFT JOIN {_FINAL} e USING (row_id)
"""

PUBLISH_SUBMISSION = f"""
SELECT row_id, f.predict_case, d.predict_unit_cost, 'Test' AS split
FROM {_FINAL} f FULL JOIN {_DRAFT} d USING (row_id)
"""

COMPLETE_PANEL = f"""
SELECT split, row_id, period, region_id, tier, members,
    if(split = 'Train', cases, predict_case) AS cases,
    if(split = 'Train', unit_cost, predict_unit_cost) AS unit_cost,
    predict_case IS NOT NULL OR predict_unit_cost IS NOT NULL AS imputed
FROM {_ESTIMATED_PANEL}
"""

COMPLETED_PERIOD_TOTALS = f"""
SELECT *, estimated_cost / nullif(known_cost + estimated_cost, 0) AS estimated_share
FROM (
    SELECT period, tier, coalesce(sum(cases), 0)::BIGINT AS known_cases,
        coalesce(sum(cases * unit_cost), 0) AS known_cost,
        coalesce(sum(predict_case), 0) AS estimated_cases,
        coalesce(sum(predict_case * predict_unit_cost), 0) AS estimated_cost,
        count(*) FILTER (split = 'Test' AND (predict_case IS NULL OR predict_unit_cost IS NULL))
            AS n_open
    FROM {_ESTIMATED_PANEL} GROUP BY period, tier)
"""

REGION_PROFILE = f"""
SELECT region_id, period, 'cases_' || tier AS metric, split, row_id, cases::DOUBLE AS value_before,
    if(split = 'Train', cases, predict_case) AS value_after
FROM {_ESTIMATED_PANEL} WHERE tier IN (30, 40)
UNION ALL
SELECT region_id, period, 'members', NULL, NULL, avg(members), avg(members)
FROM {PANEL} GROUP BY region_id, period
"""
