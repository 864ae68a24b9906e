"""Window lookups within a time series, evaluated by ``series.look_around``.

Offsets count rows, not months: series are never resampled to fill in missing months.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, isnotnull, last, lit, when

from panelmend.functions.scalar import month_gap


@dataclass(frozen=True)
class Lookup:
    """A window expression that declares which other rows it may read.

    It may read rows up to an offset of ``reach``, the nearest preceding and following non-null
    row for each column in ``seeks``, and the first and last row of the series.
    """

    over: Callable[[WindowSpec], Column]
    reach: int = 0
    seeks: tuple[str, ...] = ()


def known_before(value: Column, window: WindowSpec) -> Column:
    """Return the nearest non-null value strictly before the current row."""
    return last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )


def known_after(value: Column, window: WindowSpec) -> Column:
    """Return the nearest non-null value strictly after the current row.

    Uses ``lead(value) IGNORE NULLS``. An unbounded following frame would take quadratic time, and
    a descending window would need a second sort.
    """
    offset = lit(1)
    default = lit(None)
    ignore_nulls = lit(True)
    return call_function("lead", value, offset, default, ignore_nulls).over(window)


def combine(function: Callable[..., Column], *lookups: Lookup) -> Lookup:
    """Build a lookup that applies a row-wise function to the results of other lookups."""
    return Lookup(
        lambda window: function(*(lookup.over(window) for lookup in lookups)),
        reach=max(lookup.reach for lookup in lookups),
        seeks=tuple(col for lookup in lookups for col in lookup.seeks),
    )


def own(col: str) -> Lookup:
    """Look up the current row's value, for use in ``combine``."""
    return Lookup(lambda _: F.col(col))


def lag(col: str, rows: int = 1) -> Lookup:
    """Look up the value ``rows`` rows earlier, without skipping nulls."""
    return Lookup(lambda window: F.lag(col, rows).over(window), reach=abs(rows))


def lead(col: str, rows: int = 1) -> Lookup:
    """Look up the value ``rows`` rows later, without skipping nulls."""
    return Lookup(lambda window: F.lead(col, rows).over(window), reach=abs(rows))


def previous_observed(col: str) -> Lookup:
    """Look up the nearest non-null value strictly before the current row."""
    return Lookup(lambda window: known_before(F.col(col), window), seeks=(col,))


def next_observed(col: str) -> Lookup:
    """Look up the nearest non-null value strictly after the current row."""
    return Lookup(lambda window: known_after(F.col(col), window), seeks=(col,))


def forward_fill(col: str) -> Lookup:
    """Look up the last non-null value at or before the current row."""
    return combine(coalesce, own(col), previous_observed(col))


def backward_fill(col: str) -> Lookup:
    """Look up the first non-null value at or after the current row."""
    return combine(coalesce, own(col), next_observed(col))


def previous_observed_at(col: str, time: str = "period") -> Lookup:
    """Look up the date of the ``previous_observed`` value."""
    return Lookup(
        lambda window: known_before(_date_if_not_null(col, time), window), seeks=(col,)
    )


def next_observed_at(col: str, time: str = "period") -> Lookup:
    """Look up the date of the ``next_observed`` value."""
    return Lookup(
        lambda window: known_after(_date_if_not_null(col, time), window), seeks=(col,)
    )


def months_since_previous(col: str, time: str = "period") -> Lookup:
    """Compute the age in months of the ``previous_observed`` value."""
    return combine(month_gap, own(time), previous_observed_at(col, time))


def months_to_next(col: str, time: str = "period") -> Lookup:
    """Compute the age in months of the ``next_observed`` value; the result is never positive."""
    return combine(month_gap, own(time), next_observed_at(col, time))


def months_since_observed(col: str, time: str = "period") -> Lookup:
    """Compute the age in months of the ``forward_fill`` value: 0 if the current row is non-null."""
    zero_if_observed = combine(lambda value: when(value.isNotNull(), 0), own(col))
    return combine(coalesce, zero_if_observed, months_since_previous(col, time))


def lead_carried(col: str) -> Lookup:
    """Look up the next row's value, forward-filled where that is null or there is no next row.

    A non-null row gets its own value back when the next row has none, unless it is the first row.
    """
    return _carried(lead(col), known_before, col)


def lag_backfilled(col: str) -> Lookup:
    """Look up the previous row's value, backfilled; the counterpart of ``lead_carried``."""
    return _carried(lag(col), known_after, col)


def edge_filled_previous(col: str, leak_free: bool = False) -> Lookup:
    """Look up ``previous_observed``, backfilled at the start of the series.

    The first non-null row gets its own value if any row follows it. This target leakage makes
    validation scores optimistic; with ``leak_free`` the next observed value is used instead.
    """
    fallback = next_observed(col) if leak_free else lag_backfilled(col)
    return combine(coalesce, previous_observed(col), fallback)


def edge_filled_next(col: str, leak_free: bool = False) -> Lookup:
    """Look up ``next_observed``, forward-filled at the series end; see ``edge_filled_previous``."""
    fallback = previous_observed(col) if leak_free else lead_carried(col)
    return combine(coalesce, next_observed(col), fallback)


def _date_if_not_null(col: str, time: str) -> Column:
    return when(isnotnull(col), F.col(time))


def _carried(
    shift: Lookup, fill_fn: Callable[[Column, WindowSpec], Column], col: str
) -> Lookup:
    def shift_and_fill(window: WindowSpec) -> Column:
        shifted = shift.over(window)
        return coalesce(shifted, fill_fn(shifted, window))

    return Lookup(shift_and_fill, reach=shift.reach, seeks=(col,))
