"""SQL equivalents of the ``scoring`` results that don't depend on random sampling."""

from panelmend.plans.common_sql import (
    FOLLOWING_WINDOW,
    PRECEDING_WINDOW,
    NEIGHBOURS,
    ERROR_METRICS,
    TRAIN,
    adjacent_mean,
    first_known,
    last_known,
    month_diff_sql,
    summary_stats_sql,
)
from panelmend.plans.outliers_sql import SIGMA_OUTLIERS
from panelmend.schema import TARGETS

_LABELLED = f"SELECT * FROM {NEIGHBOURS} WHERE split = 'Train'"


def _score_predictors_sql(
    source_sql: str, predictors: dict[str, str], by: str = ""
) -> str:
    """Build a query that scores each predictor. ``$`` is a placeholder for the target name."""
    return f"WITH scored AS ({source_sql}) " + " UNION ALL ".join(
        f"""SELECT '{name}' AS predictor, '{target}' AS target, {by and f"{by},"} {ERROR_METRICS}
        FROM (SELECT *, {target} AS actual, {expr.replace("$", target)} AS prediction FROM scored)
        {by and f"GROUP BY {by}"}"""
        for name, expr in predictors.items()
        for target in TARGETS
    )


def _require_both_targets(expr: str) -> str:
    all_not_null = " AND ".join(
        f"{expr.replace('$', target)} IS NOT NULL" for target in TARGETS
    )
    return f"CASE WHEN {all_not_null} THEN {expr} END"


_NAIVE_PREDICTORS = {
    "previous": "$_before_filled",
    "next": "coalesce($_after, 1)",
    "blend": "($_before_filled + coalesce($_after, 1)) / 2",
    "previous_override": "if('$' = 'cases' AND period = '2021-06-01', 1, $_before_filled)",
}

NAIVE_BASELINE_SCORES = _score_predictors_sql(_LABELLED, _NAIVE_PREDICTORS)

# This query requires an additional ``folds`` table containing the fold assignments.
SCORES_BY_GIVEN_FOLDS = _score_predictors_sql(
    f"SELECT * FROM ({_LABELLED}) JOIN folds USING (split, row_id)",
    _NAIVE_PREDICTORS,
    by="fold",
)

REPORT_BASELINE_SCORES = _score_predictors_sql(
    f"""SELECT *,
        median(cases::DOUBLE) OVER (PARTITION BY region_id) AS cases_median,
        median(unit_cost) OVER (PARTITION BY region_id) AS unit_cost_median,
        {adjacent_mean("cases")} AS cases_among_train,
        {adjacent_mean("unit_cost")} AS unit_cost_among_train
    FROM ({_LABELLED})""",
    {
        "region_median": _require_both_targets("$_median"),
        "adjacent_panel": _require_both_targets("$_adjacent"),
        "adjacent_train": _require_both_targets("$_among_train"),
        "lead_carried": _require_both_targets("$_carried"),
    },
)

_PRODUCTION_PREDICTOR = "($_before_filled + $_after_filled) / 2"
_LEAK_FREE_PREDICTOR = "list_avg([$_before, $_after])"

EDGE_LEAKAGE_AUDIT = _score_predictors_sql(
    _LABELLED,
    {
        "shipped": f"CASE WHEN {_LEAK_FREE_PREDICTOR} IS NOT NULL THEN {_PRODUCTION_PREDICTOR} END",
        "leak_free": f"CASE WHEN {_PRODUCTION_PREDICTOR} IS NOT NULL THEN {_LEAK_FREE_PREDICTOR} END",
    },
)

ERROR_BY_GAP = " UNION ALL ".join(
    f"""
    SELECT '{col}' AS target, {month_diff_sql("next_at", "previous_at")} AS gap_months, {ERROR_METRICS}
    FROM (
        SELECT {col} AS actual,
            ({last_known(col, PRECEDING_WINDOW)} + {first_known(col, FOLLOWING_WINDOW)}) / 2 AS prediction,
            {last_known("period", PRECEDING_WINDOW)} AS previous_at, {first_known("period", FOLLOWING_WINDOW)} AS next_at
        FROM {TRAIN} WHERE {col} IS NOT NULL)
    WHERE actual <> 0 AND prediction IS NOT NULL GROUP BY gap_months"""
    for col in TARGETS
)

OUTLIER_ERROR_IMPACT = f"""
WITH errors AS (
    SELECT coalesce(is_outlier, false) AS is_outlier, period = '2021-06-01' AS is_closing,
        abs((cases - cases_before_filled) / cases) AS error
    FROM ({_LABELLED}) JOIN ({SIGMA_OUTLIERS}) USING (split, row_id)
    WHERE measure = 'cases' AND cases <> 0 AND cases_before_filled IS NOT NULL
)
SELECT is_outlier, is_closing, count(*) AS n_scored, 100 * avg(error) AS mape,
    sum(error) / nullif((SELECT sum(error) FROM errors), 0) AS error_share
FROM errors GROUP BY is_outlier, is_closing
"""

COMPARE_PREDICTIONS = f"""
SELECT row_id, cases, cases_carried AS predict_lead, cases_adjacent AS predict_adjacent,
    abs(cases - predict_lead) AS abs_error_lead,
    abs(cases - predict_adjacent) AS abs_error_adjacent,
    abs_error_lead / nullif(abs(cases), 0) AS rel_error_lead,
    abs_error_adjacent / nullif(abs(cases), 0) AS rel_error_adjacent
FROM ({_LABELLED}) WHERE cases_carried IS NOT NULL
"""

_COMPARISON_COLUMNS = [
    f"{prefix}_{predictor}"
    for prefix in ("predict", "abs_error", "rel_error")
    for predictor in ("lead", "adjacent")
]

COMPARISON_SUMMARY = f"WITH compared AS ({COMPARE_PREDICTIONS}) " + " UNION ALL ".join(
    summary_stats_sql(col, "compared") for col in ("cases", *_COMPARISON_COLUMNS)
)

WORST_ERRORS = f"""
WITH candidates AS (
    SELECT *, abs((cases - cases_carried) / cases) AS rel_error FROM ({_LABELLED})
    WHERE cases <> 0 AND cases_carried IS NOT NULL AND unit_cost_carried IS NOT NULL
)
SELECT row_id, (row_number() OVER (ORDER BY rel_error DESC, row_id))::INT AS rank_no,
    period, region_id, tier, cases, cases_carried AS predict_case, rel_error
FROM candidates ORDER BY rank_no LIMIT 100
"""
