"""Helpers to select, union, fill and reshape rows. Only ``sort_rows`` shuffles."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    desc_nulls_last,
    inline,
    lit,
    month,
    struct,
    to_date,
    when,
    year,
)
from pyspark.sql.types import DoubleType, NumericType

from panelmend.functions.scalar import finite_or_null
from panelmend.schema import TEST, TRAIN


def require_columns(
    available: Sequence[str], required: Iterable[str], source_name: str
) -> None:
    """Raise ``ValueError`` listing any required columns missing from ``source_name``."""
    missing = [col for col in required if col not in available]
    if missing:
        raise ValueError(f"{source_name} lacks the columns: {', '.join(missing)}")


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null in every double column."""
    double_cols = [field.name for field in df.schema if field.dataType == DoubleType()]
    return (
        df.withColumns({col: finite_or_null(col) for col in double_cols})
        if double_cols
        else df
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All must have the same columns."""
    return reduce(DataFrame.unionByName, dfs)


def explode_records(records: Iterable[Sequence[Column]]) -> Column:
    """Build a generator column that emits one row per record. Records must share field names."""
    return inline(array(*(struct(*record) for record in records)))


def tag_split(df: DataFrame, split: str) -> DataFrame:
    """Set the ``split`` column to ``Train`` or ``Test`` for all rows."""
    return df.withColumn("split", lit(split))


def union_splits(train: DataFrame, test: DataFrame) -> DataFrame:
    """Tag and union both splits by name, keeping duplicates and null-filling missing columns."""
    return tag_split(train, TRAIN).unionByName(
        tag_split(test, TEST), allowMissingColumns=True
    )


def split_rows(
    panel: DataFrame, fold: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the rows to fit and to score: Train and Test, or Train outside and inside ``fold``."""
    train = filter_slice(panel, split=TRAIN)
    if fold is None:
        return train, filter_slice(panel, split=TEST)
    return train.filter(F.col("fold") != fold), filter_slice(train, fold=fold)


def select_columns(
    df: DataFrame,
    keep: Sequence[str] = (),
    contains: Sequence[str] = (),
    drop: Sequence[str] = (),
    numeric_only: bool = False,
    rename: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select columns by name or substring (default: all) and by type, then drop and rename."""
    matching = [
        col for col in df.columns if any(substring in col for substring in contains)
    ]
    selected = dict.fromkeys([*keep, *matching] if keep or contains else df.columns)
    if numeric_only:
        selected = [
            col for col in selected if isinstance(df.schema[col].dataType, NumericType)
        ]
    return df.select(*selected).drop(*drop).withColumnsRenamed(dict(rename or {}))


def filter_slice(df: DataFrame, **filters) -> DataFrame:
    """Filter to rows where each named column equals the given value or one of the given values."""
    for col, value in filters.items():
        is_collection = isinstance(value, list | tuple | set)
        df = df.filter(
            F.col(col).isin(*value) if is_collection else F.col(col) == value
        )
    return df


def filter_period(
    df: DataFrame,
    before: date | None = None,
    at: date | None = None,
    time_col: str = "period",
) -> DataFrame:
    """Filter to rows strictly before, or exactly at, a given month."""
    if before is not None:
        df = df.filter(F.col(time_col) < before)
    return df if at is None else df.filter(F.col(time_col) == at)


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a missing value in any of ``cols``."""
    return df.dropna(subset=list(cols))


def override_period(
    df: DataFrame, col: str, at: date, value: float, time_col: str = "period"
) -> DataFrame:
    """Set a column to a constant in one month."""
    return df.withColumn(col, when(F.col(time_col) == at, value).otherwise(F.col(col)))


def fill_constant(
    df: DataFrame, values: Mapping[str, float], default: float | None = None
) -> DataFrame:
    """Fill nulls with per-column ``values``, then fill remaining numeric nulls with ``default``."""
    filled = df.fillna(dict(values)) if values else df
    return filled if default is None else filled.fillna(default)


def date_parts(df: DataFrame, time_col: str = "period") -> DataFrame:
    """Add ``month`` and ``year`` columns from a date or ISO date string."""
    parsed_date = to_date(time_col)
    return df.withColumns({"month": month(parsed_date), "year": year(parsed_date)})


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str],
    value_cols: Sequence[str],
    var_name: str = "measure",
    value_name: str = "measure_value",
) -> DataFrame:
    """Unpivot columns to long format, keeping nulls and widening values to a common type."""
    return df.unpivot(list(id_cols), list(value_cols), var_name, value_name)


def sort_rows(
    df: DataFrame,
    by: Sequence[str],
    descending: Sequence[str] = (),
    limit: int | None = None,
) -> DataFrame:
    """Sort with nulls last. With ``limit``, each task emits only its local top rows."""
    order = [
        desc_nulls_last(col) if col in descending else asc_nulls_last(col) for col in by
    ]
    return df.orderBy(*order) if limit is None else df.orderBy(*order).limit(limit)
