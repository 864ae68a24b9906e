"""SQL equivalents of the ``correlations`` plans."""

from collections.abc import Iterable
from itertools import combinations, product

from panelmend.plans.common_sql import (
    BOTH_TIERS,
    PANEL,
    SERIES_WINDOW,
    STRICT_FACILITY_TOTAL,
    TRAIN,
)
from panelmend.plans.features_sql import WIDE_COLUMNS, WIDE_SHIFT_FEATURES
from panelmend.schema import FACILITIES, MEASURES, TARGETS


def _correlations_sql(relation: str, pairs: Iterable[tuple[str, str]]) -> str:
    structs = ", ".join(
        f"{{x: '{x}', y: '{y}', r: corr({x}, {y}), n_pairs: regr_count({x}, {y})::BIGINT}}"
        for x, y in pairs
    )
    return f"""
        SELECT x, y, CASE WHEN x <> y AND isfinite(r) THEN r END AS r, n_pairs
        FROM (SELECT unnest([{structs}], recursive := true) FROM {relation})"""


def _drop_nulls_sql(relation: str, cols: Iterable[str]) -> str:
    return f"(SELECT * FROM {relation} WHERE {' AND '.join(f'{col} IS NOT NULL' for col in cols)})"


def _shifted_pairs_sql(
    variant: str, shift_suffixes: list[str], targets_only: bool
) -> str:
    cols = sorted(
        col + suffix for col in WIDE_COLUMNS for suffix in ["", *shift_suffixes]
    )
    targets = set(WIDE_COLUMNS) - {"members"}
    pairs = [
        pair
        for pair in combinations(cols, 2)
        if not targets_only or targets & set(pair)
    ]
    corr_query = _correlations_sql(_drop_nulls_sql("wide", cols), pairs)
    return f"SELECT '{variant}' AS variant, * FROM ({corr_query}) WHERE r IS NOT NULL"


CORR_MATRIX = _correlations_sql(TRAIN, product(MEASURES, repeat=2))

CORR_ACROSS_TIERS = _correlations_sql(
    _drop_nulls_sql(BOTH_TIERS, WIDE_COLUMNS), product(WIDE_COLUMNS, repeat=2)
)

_SHIFTS = {
    f"{col}_{shift}1": f"{shift}({col}) OVER ({SERIES_WINDOW})"
    for col in (*FACILITIES, "fac_total", *TARGETS)
    for shift in ("lag", "lead")
}
_CANDIDATE_COLUMNS = [
    *("row_id", "region_id", "tier", "members", "fac_total"),
    *(col for col in FACILITIES if col != "fac_ds"),
    *_SHIFTS,
]

CORR_FOCUS = f"""
WITH shifted AS (
    SELECT *, {", ".join(f"{expr} AS {name}" for name, expr in _SHIFTS.items())}
    FROM (SELECT *, {STRICT_FACILITY_TOTAL} AS fac_total FROM {PANEL}) QUALIFY split = 'Train'
), found AS ({_correlations_sql("shifted", product(_CANDIDATE_COLUMNS, TARGETS))})
SELECT x AS feature, a.r AS r_cases, a.n_pairs AS n_cases,
    b.r AS r_unit_cost, b.n_pairs AS n_unit_cost
FROM found a JOIN found b USING (x) WHERE a.y = 'cases' AND b.y = 'unit_cost'
ORDER BY abs(r_cases) DESC NULLS LAST, feature
"""

CORR_SHIFTED_PAIRS = f"""
WITH wide AS ({WIDE_SHIFT_FEATURES})
{_shifted_pairs_sql("lag", ["_lag1"], targets_only=False)}
UNION ALL {_shifted_pairs_sql("lead", ["_lead1"], targets_only=True)}
UNION ALL {_shifted_pairs_sql("both", ["_lag1", "_lead1"], targets_only=True)}
ORDER BY variant, r DESC, x, y
"""
