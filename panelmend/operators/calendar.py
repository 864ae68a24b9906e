"""Resample the panel to exactly one row per series and month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    months_between,
    sequence,
    trunc,
    when,
)

from panelmend.functions.aggregates import row_count
from panelmend.operators import lookups
from panelmend.operators.baselines import predict_neighbor_mean
from panelmend.operators.series import SeriesSpec, look_around
from panelmend.schema import CELL_KEYS, SERIES_KEYS, TARGETS, TEST, TRAIN

ABSENT = "Absent"

# With one row per month, series length is bounded by the date range.
_MONTHLY_SERIES = SeriesSpec(SERIES_KEYS, ("period",), short=True)


def fill_calendar(panel: DataFrame) -> DataFrame:
    """Return every month from each series' first to its last, with observed or imputed targets.

    ``n_rows`` counts a month's input rows, and ``status`` is ``Train`` if any is labelled,
    ``Absent`` if there are none, and otherwise ``Test``. Observed targets come only from the last
    labelled row. A missing target is imputed as the mean of the previous and next non-null values,
    and flagged in ``<target>_imputed``.
    """
    is_labelled = F.col("split") == TRAIN
    monthly = panel.groupBy(*SERIES_KEYS, trunc("period", "month").alias("period")).agg(
        row_count().alias("n_rows"),
        when(bool_or(is_labelled), TRAIN).otherwise(TEST).alias("status"),
        *(
            max_by(col, when(is_labelled, F.col("row_id"))).alias(col)
            for col in TARGETS
        ),
    )

    # Explode each existing month to fill the gap after it, which avoids a calendar table join.
    with_next_period = look_around(
        monthly, {"_following": lookups.lead("period")}, _MONTHLY_SERIES
    )
    n_absent = coalesce(months_between("_following", "period").cast("int") - 1, lit(0))
    is_original = F.col("_ahead") == 0
    all_months = with_next_period.withColumn(
        "_ahead", explode(sequence(lit(0), n_absent))
    ).select(
        *SERIES_KEYS,
        add_months("period", "_ahead").alias("period"),
        *(
            when(is_original, F.col(col)).alias(col)
            for col in ("n_rows", "status", *TARGETS)
        ),
    )

    fill_lookups = {
        f"_{col}": predict_neighbor_mean(col, leak_free=True) for col in TARGETS
    }
    imputed = look_around(
        all_months.fillna({"n_rows": 0, "status": ABSENT}),
        fill_lookups,
        _MONTHLY_SERIES,
    )
    return imputed.select(
        *CELL_KEYS,
        "n_rows",
        "status",
        *(coalesce(col, f"_{col}").alias(col) for col in TARGETS),
        *(
            (isnull(col) & isnotnull(f"_{col}")).alias(f"{col}_imputed")
            for col in TARGETS
        ),
    )
