"""Error metrics and statistics. All aggregates here support map-side partial aggregation."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    lit,
    signum,
    stddev_pop,
    stddev_samp,
    try_divide,
    when,
)

from panelmend.functions.scalar import ColumnOrName, as_column


def absolute_error(actual: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return ``|actual - prediction|`` for each row."""
    return F.abs(as_column(actual).cast("double") - as_column(prediction))


def relative_error(actual: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the absolute error divided by ``|actual|``, or null where ``actual`` is 0."""
    return try_divide(
        absolute_error(actual, prediction), F.abs(as_column(actual).cast("double"))
    )


def mae(actual: ColumnOrName, prediction: ColumnOrName) -> Column:
    """Return the mean absolute error over rows where both values are non-null."""
    return avg(absolute_error(actual, prediction))


def mape(
    actual: ColumnOrName, prediction: ColumnOrName, percent: bool = True
) -> Column:
    """Return the mean absolute percentage error, ignoring rows with a null or a zero actual."""
    return avg(relative_error(actual, prediction)) * (100 if percent else 1)


def error_metrics(actual: ColumnOrName, prediction: ColumnOrName) -> list[Column]:
    """Return the aggregates ``n_scored`` (rows included in the MAPE), ``mape`` and ``mae``."""
    return [
        count(relative_error(actual, prediction)).alias("n_scored"),
        mape(actual, prediction).alias("mape"),
        mae(actual, prediction).alias("mae"),
    ]


def row_count() -> Column:
    """Count the rows in a group."""
    return count(lit(1))


def has_multiple_values(value: ColumnOrName) -> Column:
    """Whether a group holds two different values.

    Merging partial variances leaves rounding noise, so a variance cannot tell this reliably.
    """
    return F.min(value) < F.max(value)


def exact_mean(value: ColumnOrName) -> Column:
    """Return the mean, with no rounding error for a constant group."""
    return when(has_multiple_values(value), avg(value)).otherwise(F.min(value))


def sample_sd(value: ColumnOrName) -> Column:
    """Return the sample standard deviation: exactly 0 for a constant group, null if n < 2."""
    return when(has_multiple_values(value), stddev_samp(value)).when(
        count(value) > 1, 0.0
    )


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Return the Pearson correlation of non-null pairs, or null if either side is constant on them.

    The built-in ``corr`` raises on constant input in ANSI mode.
    """
    paired_x = when(as_column(y).isNotNull(), as_column(x))
    paired_y = when(as_column(x).isNotNull(), as_column(y))
    r = try_divide(covar_pop(x, y), stddev_pop(paired_x) * stddev_pop(paired_y))
    clipped_r = when(F.abs(r) > 1, signum(r)).otherwise(r)
    return when(
        has_multiple_values(paired_x) & has_multiple_values(paired_y), clipped_r
    )
