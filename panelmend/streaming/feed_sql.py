"""DuckDB reference queries for the ``feed`` streaming results after all input is processed."""

from panelmend.plans.common_sql import (
    SERIES_CASE_STATS,
    UPDATED_TRAIN,
    is_upper_outlier,
    is_lower_outlier,
)

MONTHLY_TOTALS = f"""
SELECT period, tier, count(*) AS n_rows, count(DISTINCT region_id) AS n_regions,
    sum(cases)::BIGINT AS total_cases, sum(unit_cost * cases) AS total_cost
FROM {UPDATED_TRAIN} GROUP BY period, tier
"""

OUTLIER_ALERTS = f"""
SELECT DISTINCT update_id, row_id, region_id, tier, period, cases, series_mean, series_sd,
    if({is_lower_outlier("cases")}, 'lower', 'upper') AS side
FROM panel_updates JOIN {SERIES_CASE_STATS} USING (region_id, tier)
WHERE {is_lower_outlier("cases")} OR {is_upper_outlier("cases")}
"""

UPDATE_LATENESS = """
SELECT report_day, tier, count(*) AS n_updates, avg(report_day - period) AS mean_lag_days,
    max(report_day - period)::INT AS max_lag_days
FROM (
    SELECT DISTINCT update_id, tier, period,
        make_timestamp(epoch_us(reported_at))::DATE AS report_day
    FROM panel_updates)
GROUP BY report_day, tier
"""
