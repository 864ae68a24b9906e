"""Skew-aware window lookups of neighbouring rows in series of any length.

``look_around`` evaluates any number of lookups with one shuffle and one sort. A non-skewed series
is one window partition. A hot series is split into sorted blocks, and each block is padded with
replicas of the few rows from other blocks that a lookup can read (its *halo*). The same window
expressions then give exact results per block, and the replicas are dropped.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    concat,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    when,
)

from panelmend.operators.lookups import Lookup, known_after, known_before
from panelmend.operators.ordering import (
    BLOCK,
    POSITION,
    repartition_by_block,
    sort_and_number,
    sort_into_blocks,
)
from panelmend.operators.skew import HotKeyCache, apply_by_group_size, semi_join_groups
from panelmend.schema import LATE, SERIES_KEYS, TEST

_IS_REPLICA = "_borrowed"


@dataclass(frozen=True)
class SeriesSpec:
    """The partition keys and ordering that define a series.

    Attributes:
        keys: the columns that identify a series.
        order: SQL expressions that order the rows of a series without ties.
        short: whether all series are known to be short, so hot key detection can be skipped.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    short: bool = False

    def order_columns(self) -> dict[str, Column]:
        """Return the ordering expressions keyed by temporary column names that no table uses."""
        return {f"_order{i}": F.expr(expr) for i, expr in enumerate(self.order)}


# A month may have several records: sort labelled rows first, then by filing order within a split.
_SPLIT_ORDER = f"CASE split WHEN '{TEST}' THEN 1 WHEN '{LATE}' THEN 2 ELSE 0 END"
PANEL_SERIES = SeriesSpec(SERIES_KEYS, ("period", _SPLIT_ORDER, "row_id"))


def sort_panel(df: DataFrame, series: SeriesSpec = PANEL_SERIES) -> DataFrame:
    """Sort globally by series keys and ordering, and add the 1-based row number ``sort_pos``.

    The keys are scanned several times, so the input should come from stored tables.
    """
    order = series.order_columns()
    return sort_and_number(
        df.withColumns(order), [*series.keys, *order], "sort_pos"
    ).drop(*order)


def look_around(
    df: DataFrame,
    lookups: Mapping[str, Lookup],
    series: SeriesSpec = PANEL_SERIES,
    sizes: HotKeyCache | None = None,
) -> DataFrame:
    """Add or replace one column per lookup. Every lookup reads the original columns of ``df``.

    Rows of hot series are checkpointed with all their columns, so select the needed ones first.
    """
    if series.short:
        return look_in_windows(df, lookups, series)
    return apply_by_group_size(
        df,
        series.keys,
        ordinary=lambda regular_df: look_in_windows(regular_df, lookups, series),
        hot=lambda hot_df: look_in_blocks(hot_df, lookups, series),
        sizes=sizes,
    )


def look_in_windows(
    df: DataFrame, lookups: Mapping[str, Lookup], series: SeriesSpec = PANEL_SERIES
) -> DataFrame:
    """Evaluate lookups with one window partition per series. Each series must fit in one task."""
    order = series.order_columns()
    window = Window.partitionBy(*series.keys).orderBy(*order)
    lookup_exprs = {name: lookup.over(window) for name, lookup in lookups.items()}
    return df.withColumns(order).withColumns(lookup_exprs).drop(*order)


def look_in_blocks(
    df: DataFrame, lookups: Mapping[str, Lookup], series: SeriesSpec = PANEL_SERIES
) -> DataFrame:
    """Evaluate lookups over sorted, halo-padded blocks, supporting series of any length."""
    order = series.order_columns()
    max_offset = max(1, *(lookup.reach for lookup in lookups.values()))
    fill_cols = sorted({col for lookup in lookups.values() for col in lookup.seeks})
    blocks = sort_into_blocks(df.withColumns(order), [*series.keys, *order]).drop(
        *order
    )
    halo = _replicate_boundary_rows(
        _boundary_rows(blocks, series.keys, max_offset, fill_cols),
        series.keys,
        max_offset,
        fill_cols,
    )
    padded = repartition_by_block(blocks.unionByName(halo, allowMissingColumns=True))
    result = look_in_windows(
        padded, lookups, SeriesSpec((*series.keys, BLOCK), (POSITION,))
    )
    return result.filter(isnull(_IS_REPLICA)).drop(BLOCK, POSITION, _IS_REPLICA)


def _boundary_rows(
    blocks: DataFrame, keys: Sequence[str], max_offset: int, fill_cols: Sequence[str]
) -> DataFrame:
    """Return the rows that lookups in other blocks may need.

    For each series and block, these are the first and last ``max_offset`` rows, plus the first and
    last row with a non-null value in each of ``fill_cols``.
    """
    start, end = F.min(POSITION), F.max(POSITION)
    non_null_positions = [when(isnotnull(col), F.col(POSITION)) for col in fill_cols]
    positions = concat(
        sequence(start, least(start + max_offset - 1, end)),
        sequence(greatest(end - max_offset + 1, start), end),
        *(array(F.min(position), F.max(position)) for position in non_null_positions),
    )
    boundaries = blocks.groupBy(*keys, BLOCK).agg(
        array_distinct(positions).alias("positions")
    )
    return semi_join_groups(
        blocks, boundaries.select(explode("positions").alias(POSITION))
    )


def _replicate_boundary_rows(
    df: DataFrame, keys: Sequence[str], max_offset: int, fill_cols: Sequence[str]
) -> DataFrame:
    """Replicate each boundary row to the other blocks of its series that may need it.

    A row is needed up to ``max_offset`` rows away, a non-null value up to the nearest non-null
    value on either side, and the first and last rows of a series in all of its blocks.
    """
    window = Window.partitionBy(*keys).orderBy(POSITION)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_series_end = lag(BLOCK).over(window).isNull() | lead(BLOCK).over(window).isNull()

    def iter_bounds(
        shift: Callable, seek: Callable[[Column, WindowSpec], Column], end: Column
    ):
        yield when(is_series_end, end)
        yield coalesce(shift(BLOCK, max_offset).over(window), end)
        for col in fill_cols:
            not_null = F.col(col).isNotNull()
            yield when(
                not_null, coalesce(seek(when(not_null, F.col(BLOCK)), window), end)
            )

    first = least(*iter_bounds(lag, known_before, F.min(BLOCK).over(full_window)))
    last = greatest(*iter_bounds(lead, known_after, F.max(BLOCK).over(full_window)))
    with_targets = df.withColumn(
        "_seen_from", array_remove(sequence(first, last), F.col(BLOCK))
    )
    replicas = with_targets.withColumn(BLOCK, explode("_seen_from")).drop("_seen_from")
    return replicas.withColumn(_IS_REPLICA, lit(True))
