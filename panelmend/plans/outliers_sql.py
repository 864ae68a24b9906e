"""SQL equivalents of the ``outliers`` plans."""

from panelmend.plans.common_sql import PANEL, is_upper_outlier, is_lower_outlier

SIGMA_OUTLIERS = f"""
WITH measures AS (
    SELECT *, 'cases' AS measure, cases AS measure_value FROM {PANEL}
    UNION ALL SELECT *, 'members', members FROM {PANEL}
), spreads AS (
    SELECT split, row_id, measure, measure_value,
        avg(measure_value) OVER series AS series_mean,
        stddev_samp(measure_value) OVER series AS series_sd
    FROM measures WINDOW series AS (PARTITION BY region_id, tier, measure)
)
SELECT *, {is_lower_outlier("measure_value")} AS is_lower, {is_upper_outlier("measure_value")} AS is_upper,
    is_lower OR is_upper AS is_outlier
FROM spreads
"""

OUTLIER_MIX = f"""
WITH counts AS (
    SELECT measure, split,
        CASE WHEN is_lower AND is_upper THEN 'both' WHEN is_lower THEN 'lower'
            WHEN is_upper THEN 'upper' WHEN NOT is_outlier THEN 'none' ELSE 'unknown' END AS flag,
        count(*) AS n_rows
    FROM ({SIGMA_OUTLIERS}) GROUP BY ALL
)
SELECT *, 100 * n_rows / sum(n_rows) OVER (PARTITION BY measure, split) AS pct
FROM counts WHERE NOT (measure = 'cases' AND flag = 'unknown')
"""

OUTLIER_RATE = f"""
SELECT period, count(*) FILTER (is_outlier) AS n_outliers,
    count(*) FILTER (NOT is_outlier) AS n_normal, avg(is_outlier::INT) AS outlier_share
FROM ({SIGMA_OUTLIERS}) JOIN panel_train USING (row_id)
WHERE split = 'Train' AND measure = 'cases' AND is_outlier IS NOT NULL GROUP BY period
"""

SIGMA_CLIP_SERIES = f"""
WITH RECURSIVE passes AS (
    SELECT region_id, tier, count(*) AS n_values, 0 AS rounds, list(cases) AS kept
    FROM panel_train WHERE cases IS NOT NULL GROUP BY region_id, tier
    UNION ALL
    SELECT region_id, tier, n_values, rounds + 1, survivors
    FROM (
        SELECT *, [v FOR v IN kept IF NOT ({is_lower_outlier("v")} OR {is_upper_outlier("v")})] AS survivors
        FROM (
            SELECT *, list_avg(kept) AS series_mean, list_stddev_samp(kept) AS series_sd
            FROM passes WHERE list_min(kept) < list_max(kept)))
    WHERE len(survivors) < len(kept)
)
SELECT region_id, tier, n_values, len(kept) AS n_kept, rounds,
    list_avg(kept) AS kept_mean, list_stddev_samp(kept) AS kept_sd
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY region_id, tier)
"""
