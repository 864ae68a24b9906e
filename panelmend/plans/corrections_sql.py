"""Reference SQL for the ``corrections`` jobs."""

from panelmend.plans.common_sql import UPDATED_TRAIN, build_panel_sql, with_neighbours
from panelmend.plans.imputation_sql import IMPUTE_UNIT_COST

UPSERT_PANEL_UPDATES = f"""
SELECT row_id, period, region_id, tier, members, cases, unit_cost,
    CASE WHEN update_id IS NULL THEN 'kept'
        WHEN row_id IN (SELECT row_id FROM panel_train) THEN 'updated' ELSE 'inserted'
    END AS outcome,
    update_id
FROM {UPDATED_TRAIN}
"""

UPDATED_COST_ESTIMATES = f"""
SELECT row_id, (unit_cost_before_filled + unit_cost_after_filled) / 2 AS predict_unit_cost
FROM {with_neighbours(build_panel_sql(UPDATED_TRAIN))} WHERE split = 'Test'
"""

REFRESH_COST_ESTIMATES = f"""
SELECT row_id, region_id, tier, period,
    earlier.predict_unit_cost AS old_cost, later.predict_unit_cost AS new_cost
FROM panel_test
JOIN ({IMPUTE_UNIT_COST}) earlier USING (row_id)
JOIN ({UPDATED_COST_ESTIMATES}) later USING (row_id)
WHERE old_cost IS DISTINCT FROM new_cost
"""
