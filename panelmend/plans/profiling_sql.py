"""SQL equivalents of the ``profiling`` plans, using exact aggregates."""

from panelmend.plans.common_sql import (
    PANEL,
    FACILITY_SIGNATURE,
    TRAIN,
    summary_stats_sql,
)
from panelmend.schema import FACILITIES

PERIOD_TOTALS = f"""
SELECT period, tier, sum(cases)::BIGINT AS total_cases, sum(unit_cost * cases) AS total_cost,
    total_cost / nullif(sum(cases) FILTER (unit_cost IS NOT NULL), 0) AS avg_cost,
    count(DISTINCT region_id) AS n_regions,
    total_cases / n_regions AS cases_per_region, total_cost / n_regions AS cost_per_region
FROM {TRAIN} GROUP BY period, tier
"""

REGION_RATIOS = f"""
SELECT *, cases / nullif(members, 0) AS cases_per_member,
    unit_cost / nullif(cases, 0) AS unit_cost_over_cases
FROM (
    SELECT region_id, period, tier, {FACILITY_SIGNATURE} AS fac_signature, count(*) AS n_rows,
        sum(members)::BIGINT AS members, sum(cases)::BIGINT AS cases, sum(unit_cost) AS unit_cost
    FROM {TRAIN} GROUP BY ALL)
"""

SERIES_SIGNATURE_COUNTS = f"""
SELECT region_id, tier, count(*) AS n_groups, count(DISTINCT fac_signature) AS n_signatures
FROM ({REGION_RATIOS}) GROUP BY region_id, tier
"""

MONTHLY_SEASONALITY = """
SELECT tier, month(period)::INT AS month, count(*) AS n_rows, avg(ratio) AS seasonal_index
FROM (
    SELECT *, cases / avg(cases) OVER (PARTITION BY region_id, tier, year(period)) AS ratio
    FROM panel_train WHERE cases > 0 AND period < '2021-06-01')
GROUP BY ALL
"""

SERIES_DRILLDOWN = f"""
SELECT split, row_id, period, region_id, tier, members, cases, unit_cost
FROM {PANEL} WHERE region_id = 1 AND tier = 30 AND period < '2021-06-01'
"""

PERIOD_STATS = """
SELECT period, count(cases) AS n_values, min(cases) AS cases_min, max(cases) AS cases_max,
    median(cases::DOUBLE) AS cases_median, avg(cases) AS cases_mean
FROM panel_train GROUP BY period
"""

DESCRIBE_COLUMNS = " UNION ALL ".join(
    summary_stats_sql(col, TRAIN)
    for col in ("members", *FACILITIES, "cases", "unit_cost")
)

# Exact reference data for validating the approximate aggregates.
VALUES_BY_PERIOD = f"""
SELECT period, target, list(value) AS known
FROM (UNPIVOT {TRAIN} ON cases, unit_cost INTO NAME target VALUE value) GROUP BY period, target
"""

VALUES_BY_SPLIT = f"""
SELECT split, column_name, list(value) AS known
FROM (UNPIVOT {PANEL} ON members, {", ".join(FACILITIES)} INTO NAME column_name VALUE value)
GROUP BY split, column_name
"""

DISTINCT_PROFILES = f"""
SELECT period, tier, count(*) AS n_rows, count(DISTINCT region_id) AS n_regions,
    count(DISTINCT {FACILITY_SIGNATURE}) AS n_profiles
FROM {PANEL} GROUP BY period, tier
"""
