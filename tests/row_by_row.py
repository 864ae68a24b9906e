"""Unoptimized pure-Python reference helpers for computing expected results row by row."""

import math
import statistics
from collections import defaultdict
from collections.abc import Callable, Iterable
from datetime import date
from types import SimpleNamespace

from panelmend.schema import FACILITIES, TARGETS, TEST, TRAIN


class Row(SimpleNamespace):
    """A panel row linked to the rows ``before`` and ``after`` it in its series, nearest first."""

    def __getitem__(self, name: str):
        return getattr(self, name)

    def values(self, *names: str) -> tuple:
        return tuple(self[name] for name in names)

    def lag(self, col: str, offset: int = 1):
        return self.before[offset - 1][col] if len(self.before) >= offset else None

    def lead(self, col: str, offset: int = 1):
        return self.after[offset - 1][col] if len(self.after) >= offset else None

    def prev(self, col: str, value_col: str | None = None):
        return first(
            row[value_col or col] for row in self.before if row[col] is not None
        )

    def next(self, col: str, value_col: str | None = None):
        return first(
            row[value_col or col] for row in self.after if row[col] is not None
        )

    def filled_prev(self, col: str):
        return first(row.prev(col) for row in (self, *self.after))

    def filled_next(self, col: str):
        return first(row.next(col) for row in (self, *self.before))

    def neighbor_mean(self, col: str):
        return midpoint(self.filled_prev(col), self.filled_next(col))

    def adjacent_mean(self, col: str):
        return mean([self.lag(col), self.lead(col)])

    def carried_lead(self, col: str):
        return first(row.lead(col) for row in (self, *self.before))

    def naive(self, col: str) -> tuple:
        prev_value = self.filled_prev(col)
        next_value = first([self.next(col), 1])
        return prev_value, next_value, midpoint(prev_value, next_value)

    @property
    def series(self) -> list["Row"]:
        return [*self.before[::-1], self, *self.after]

    @property
    def signature(self) -> str:
        return "-".join(
            "NA" if count is None else str(count) for count in self.values(*FACILITIES)
        )

    @property
    def fac_total(self) -> int | None:
        counts = self.values(*FACILITIES)
        return None if None in counts else sum(counts)


def build_panel(train: Iterable[dict], test: Iterable[dict] = ()) -> list[Row]:
    """Combine both splits in series order, setting unknown and non-finite targets to null."""
    rows = [
        Row(**row | {c: finite_or_none(row.get(c)) for c in TARGETS}, split=TRAIN)
        for row in train
    ]
    rows += [Row(**row | dict.fromkeys(TARGETS), split=TEST) for row in test]
    rows.sort(
        key=lambda row: (
            row.region_id,
            row.tier,
            row.period,
            row.split == TEST,
            row.row_id,
        )
    )
    return link_series_rows(rows, "region_id", "tier")


def link_series_rows(rows: list[Row], *keys: str) -> list[Row]:
    for series in group_rows(rows, *keys).values():
        for index, row in enumerate(series):
            row.before, row.after = series[:index][::-1], series[index + 1 :]
    return rows


def group_rows(rows: Iterable, *keys: str | Callable) -> dict[tuple, list]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(key(row) if callable(key) else row[key] for key in keys)].append(
            row
        )
    return groups


def finite_or_none(value):
    return value if value is None or math.isfinite(value) else None


def drop_nulls(values: Iterable) -> list:
    return [value for value in values if value is not None]


def first(values: Iterable):
    return next((value for value in values if value is not None), None)


def over_present(function: Callable) -> Callable:
    return lambda values: (
        function(non_null) if (non_null := drop_nulls(values)) else None
    )


def propagate_nulls(function: Callable) -> Callable:
    return lambda *values: None if None in values else function(*values)


total, mean, median = map(over_present, (sum, statistics.fmean, statistics.median))
least, greatest = map(over_present, (min, max))
multiply = propagate_nulls(lambda a, b: a * b)
midpoint = propagate_nulls(lambda a, b: (a + b) / 2)
distance = propagate_nulls(lambda a, b: abs(a - b))
ratio = propagate_nulls(
    lambda numerator, denominator: numerator / denominator if denominator else None
)
relative_error = propagate_nulls(
    lambda actual, predicted: ratio(abs(actual - predicted), abs(actual))
)
month_diff = propagate_nulls(lambda end, start: round((end - start).days / 30.436875))


def month_number(day: date) -> int:
    return 12 * day.year + day.month


def scores(pairs: Iterable[tuple]) -> tuple:
    """Return the count, MAPE and MAE of ``(actual, prediction)`` pairs."""
    pairs = list(pairs)
    errors = drop_nulls(relative_error(*pair) for pair in pairs)
    return (
        len(errors),
        multiply(100, mean(errors)),
        mean(distance(*pair) for pair in pairs),
    )


def quartiles(values: Iterable) -> list[float]:
    return statistics.quantiles(drop_nulls(values), method="inclusive")


def mean_and_stddev(values: Iterable) -> tuple:
    non_null = drop_nulls(values)
    return mean(non_null), statistics.stdev(non_null) if len(non_null) > 1 else None


def sigma_flags(value, history: Iterable) -> tuple:
    """Return ``(low, high)`` flags for a value at least two standard deviations from the mean."""
    avg, stddev = mean_and_stddev(history)
    if None in (value, stddev):
        return None, None
    return value <= avg - 2 * stddev, value >= avg + 2 * stddev


def pearson(pairs: Iterable[tuple]) -> tuple:
    """Return the Pearson correlation and count of the pairs that contain no nulls."""
    complete_pairs = [pair for pair in pairs if None not in pair]
    columns = list(zip(*complete_pairs, strict=True))
    has_variance = complete_pairs and all(len(set(column)) > 1 for column in columns)
    return statistics.correlation(*columns) if has_variance else None, len(
        complete_pairs
    )
