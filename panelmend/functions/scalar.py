"""Scalar column expressions. Each accepts columns or column names."""

import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    datediff,
    expm1,
    lit,
    log1p,
    rint,
    shiftrightunsigned,
    when,
    xxhash64,
)

type ColumnOrName = Column | str

# Length of the average Gregorian month.
DAYS_PER_MONTH = 30.436875


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinities with null, since Spark would aggregate them as numbers."""
    return when(F.abs(value) <= sys.float_info.max, as_column(value))


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if it is positive, otherwise null."""
    return when(as_column(value) > 0, as_column(value))


def series_key(keys: Iterable[ColumnOrName], sep: str = "-") -> Column:
    """Concatenate key columns into a composite key, such as ``7-30``."""
    return concat_ws(sep, *keys)


def row_total(cols: Iterable[ColumnOrName], null_as: int | None = 0) -> Column:
    """Sum columns row-wise, replacing nulls with ``null_as``. Pass None to propagate nulls."""
    terms = [as_column(col) for col in cols]
    if null_as is not None:
        terms = [coalesce(term, lit(null_as)) for term in terms]
    return reduce(operator.add, terms)


def profile_signature(cols: Iterable[ColumnOrName], sep: str = "-") -> Column:
    """Concatenate counts into a fingerprint, writing null as ``NA``.

    ``sep`` prevents collisions such as (1, 11) and (11, 1).
    """
    na_token = lit("NA")
    return concat_ws(
        sep, *(coalesce(as_column(col).cast("string"), na_token) for col in cols)
    )


def month_gap(end: ColumnOrName, start: ColumnOrName) -> Column:
    """Return ``end`` minus ``start``, rounded to whole months of average length."""
    return rint(datediff(end, start) / DAYS_PER_MONTH).cast("int")


def log_target(value: ColumnOrName, inverse: bool = False) -> Column:
    """Return ``ln(1 + value)``, or ``exp(value) - 1`` if ``inverse`` is set."""
    return expm1(value) if inverse else log1p(value)


def clip_lower(value: ColumnOrName, floor: float = 1.0) -> Column:
    """Clip the value to a minimum of ``floor``. Unlike ``greatest``, this preserves nulls."""
    return when(as_column(value) < floor, floor).otherwise(as_column(value))


def first_non_null(cols: Iterable[ColumnOrName]) -> Column:
    """Return the first non-null value among ``cols``."""
    return coalesce(*cols)


def midpoint(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the mean of two values, or null if either is null."""
    return (as_column(left).cast("double") + as_column(right)) / 2


def mean_of_present(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the mean of two values, ignoring nulls."""
    return coalesce(midpoint(left, right), left, right)


def hashed_uniform(key: ColumnOrName, seed: int, low: float, high: float) -> Column:
    """Hash ``key`` and ``seed`` to a uniform value, deterministic across retries and reruns."""
    mantissa_bits = 53
    bits = shiftrightunsigned(xxhash64(lit(seed), key), 64 - mantissa_bits)
    return low + (high - low) * (bits / float(2**mantissa_bits))
