"""SQL fragments shared by the reference queries. Table fragments are subqueries."""

from panelmend.schema import FACILITIES

FINITE_COST = "CASE WHEN isfinite(unit_cost) THEN unit_cost END AS unit_cost"

TRAIN = f"(SELECT * REPLACE ({FINITE_COST}), 'Train' AS split FROM panel_train)"

SERIES_WINDOW = "PARTITION BY region_id, tier ORDER BY period, split = 'Test', row_id"
PRECEDING_WINDOW = f"({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
FORWARD_FILL_WINDOW = (
    f"({SERIES_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
)
FOLLOWING_WINDOW = f"({SERIES_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
BACKWARD_FILL_WINDOW = (
    f"({SERIES_WINDOW} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)"
)

FACILITY_SIGNATURE = " || '-' || ".join(
    f"coalesce({col}::VARCHAR, 'NA')" for col in FACILITIES
)
STRICT_FACILITY_TOTAL = " + ".join(FACILITIES)

ERROR_METRICS = """
    count(abs(actual - prediction) / nullif(actual, 0)) AS n_scored,
    100 * avg(abs((actual - prediction) / nullif(actual, 0))) AS mape,
    avg(abs(actual - prediction)) AS mae
"""


def build_panel_sql(train: str) -> str:
    """Build a subquery that unions the given labelled rows with the test rows."""
    return f"(SELECT * FROM {train} UNION ALL BY NAME SELECT *, 'Test' AS split FROM panel_test)"


def last_known(value: str, frame: str) -> str:
    """Build SQL for the last non-null value in a window frame."""
    return f"last_value({value} IGNORE NULLS) OVER {frame}"


def first_known(value: str, frame: str) -> str:
    """Build SQL for the first non-null value in a window frame."""
    return f"first_value({value} IGNORE NULLS) OVER {frame}"


def month_diff_sql(end: str, start: str) -> str:
    """Build SQL for a date difference, rounded to whole months of average length."""
    return f"round(({end} - {start}) / 30.436875)::INT"


def adjacent_mean(col: str) -> str:
    """Build SQL for the mean of the previous and next rows' values, ignoring nulls."""
    return f"list_avg([lag({col}) OVER ({SERIES_WINDOW}), lead({col}) OVER ({SERIES_WINDOW})])"


def mean_estimates_sql(table: str) -> str:
    """Build a subquery that averages a submission's finite predictions per ``row_id``."""
    return f"""(
        SELECT row_id,
            avg(predict_case) FILTER (isfinite(predict_case)) AS predict_case,
            avg(predict_unit_cost) FILTER (isfinite(predict_unit_cost)) AS predict_unit_cost
        FROM {table} GROUP BY row_id)"""


def with_neighbours(panel: str) -> str:
    """Build a subquery adding each target's neighbouring values, raw and filled at series ends."""
    targets = ("cases", "unit_cost")
    neighbour_exprs = ", ".join(
        f"""{last_known(col, PRECEDING_WINDOW)} AS {col}_before, {first_known(col, FOLLOWING_WINDOW)} AS {col}_after,
        lead({col}) OVER ({SERIES_WINDOW}) AS {col}_lead, {adjacent_mean(col)} AS {col}_adjacent"""
        for col in targets
    )
    fill_exprs = ", ".join(
        f"""({first_known(f"{col}_before", BACKWARD_FILL_WINDOW)})::DOUBLE AS {col}_before_filled,
        ({last_known(f"{col}_after", FORWARD_FILL_WINDOW)})::DOUBLE AS {col}_after_filled,
        ({last_known(f"{col}_lead", FORWARD_FILL_WINDOW)})::DOUBLE AS {col}_carried"""
        for col in targets
    )
    return f"(SELECT *, {fill_exprs} FROM (SELECT *, {neighbour_exprs} FROM {panel}))"


def is_lower_outlier(value: str) -> str:
    """Build a predicate for a value at or below its series' lower two-sigma limit."""
    return f"({value} <= series_mean - 2 * series_sd + 1e-9 * series_sd)"


def is_upper_outlier(value: str) -> str:
    """Build a predicate for a value at or above its series' upper two-sigma limit."""
    return f"({value} >= series_mean + 2 * series_sd - 1e-9 * series_sd)"


def summary_stats_sql(col: str, table: str) -> str:
    """Build a query that returns one row of exact summary statistics for a column."""
    return f"""
        SELECT '{col}' AS column_name, count(v) AS n_values, count(*) - count(v) AS n_null,
            avg(v) AS mean_value, stddev_samp(v) AS sd_value, min(v) AS min_value,
            quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS q2, quantile_cont(v, 0.75) AS q3,
            max(v) AS max_value
        FROM (SELECT {col}::DOUBLE AS v FROM {table})"""


PANEL = build_panel_sql(TRAIN)
NEIGHBOURS = with_neighbours(PANEL)

LATEST_UPDATES = f"""(
    SELECT * REPLACE ({FINITE_COST}), 'Train' AS split FROM panel_updates
    QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY reported_at DESC, update_id DESC) = 1
)"""

UPDATED_TRAIN = f"""(
    SELECT * FROM {TRAIN} WHERE row_id NOT IN (SELECT row_id FROM panel_updates)
    UNION ALL BY NAME SELECT * FROM {LATEST_UPDATES})"""

LATEST_CELL_RECORDS = f"""(
    SELECT * FROM {TRAIN}
    QUALIFY row_number() OVER (PARTITION BY region_id, period, tier ORDER BY row_id DESC) = 1)"""

BOTH_TIERS = f"""(
    SELECT region_id, period, a.row_id AS row_id_30, b.row_id AS row_id_40,
        a.members AS members_30, b.members AS members_40, a.cases AS cases_30, b.cases AS cases_40,
        a.unit_cost AS unit_cost_30, b.unit_cost AS unit_cost_40,
        coalesce(a.members, b.members) AS members
    FROM (SELECT * FROM {LATEST_CELL_RECORDS} WHERE tier = 30) a
    FULL JOIN (SELECT * FROM {LATEST_CELL_RECORDS} WHERE tier = 40) b USING (region_id, period))"""

SERIES_CASE_STATS = """(
    SELECT region_id, tier, avg(cases) AS series_mean, stddev_samp(cases) AS series_sd
    FROM panel_train GROUP BY region_id, tier HAVING count(DISTINCT cases) > 1)"""
