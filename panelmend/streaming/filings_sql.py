"""DuckDB reference queries for the ``filings`` streaming results after all input is processed."""

from panelmend.plans.common_sql import BOTH_TIERS, NEIGHBOURS
from panelmend.plans.loading_sql import VALIDATED_PANEL_LINES

FILE_TALLIES = f"""
SELECT file_name, split, count(*) AS n_lines, count(*) FILTER (is_skipped) AS n_skipped,
    count(*) FILTER (NOT is_skipped AND reason IS NULL) AS n_accepted,
    count(*) FILTER (NOT is_skipped AND reason IS NOT NULL) AS n_quarantined
FROM {VALIDATED_PANEL_LINES} GROUP BY file_name, split
"""

TIER_PAIRS = f"""
SELECT * EXCLUDE (members_30, members_40, members), members_30 <> members_40 AS members_differ
FROM {BOTH_TIERS} WHERE row_id_30 IS NOT NULL AND row_id_40 IS NOT NULL
"""

COST_ESTIMATES = f"""
SELECT row_id, unit_cost_before AS prev_cost, unit_cost_after AS next_cost,
    (unit_cost_before_filled + unit_cost_after_filled) / 2 AS predict_unit_cost
FROM {NEIGHBOURS} WHERE split = 'Test'
"""
