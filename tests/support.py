"""Helpers for building small tables and for comparing results."""

import math
from collections.abc import Iterable, Sequence
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from panelmend.schema import FACILITIES
from panelmend.sources.tables import TABLES


def month(month_num: int, year: int = 2021) -> date:
    """Return the first day of a month; numbers outside 1 to 12 roll over into other years."""
    year_offset, month_index = divmod(month_num - 1, 12)
    return date(year + year_offset, month_index + 1, 1)


def make_panel_row(
    row_id: int, period: date, region_id: int = 1, tier: int = 30, **overrides
) -> dict:
    """Build a panel row with one facility of each class, then apply ``overrides``."""
    keys = {"row_id": row_id, "period": period, "region_id": region_id, "tier": tier}
    return keys | {"members": 100} | dict.fromkeys(FACILITIES, 1) | overrides


def write_part(
    data_dir: Path, table_name: str, rows: Iterable[dict], part: int = 0
) -> None:
    """Write one Parquet part file to an input table."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))
    pq.write_table(table, table_dir / f"part-{part}.parquet")


def write_tables(data_dir: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write all input tables to ``data_dir``; those missing from ``rows_by_table`` are empty."""
    for name in TABLES:
        write_part(data_dir, name, rows_by_table.get(name, []))
    return str(data_dir)


def run_sql(data_dir: str, query: str, **extra_tables: pa.Table) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        for name, table in extra_tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(query))


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect a small result as a list of dicts."""
    return _as_arrow(result).to_pylist()


def make_table_like(result: pa.Table, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of ``result``."""
    records = [dict(zip(result.schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, result.schema)


def collect_by_key(
    result: DataFrame | pa.Table, key: str | Sequence[str], *cols: str
) -> dict:
    """Collect a small result as a dict mapping each unique key to a value or tuple of values."""

    def get_values(row: dict, names: Sequence[str]):
        return row[names[0]] if len(names) == 1 else tuple(row[name] for name in names)

    rows = collect_records(result)
    by_key = {
        get_values(row, [key] if isinstance(key, str) else key): get_values(row, cols)
        for row in rows
    }
    assert len(by_key) == len(rows), f"{key} is not unique"
    return by_key


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual, expected = _as_arrow(actual), _as_arrow(expected)
    assert actual.schema.names == expected.schema.names, (
        actual.schema,
        expected.schema,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema,
        expected.schema,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    for actual_row, expected_row in zip(
        *(collect_records(t.sort_by(sort_keys)) for t in (actual, expected)),
        strict=True,
    ):
        assert actual_row == expected_row or all(
            _is_close(actual_row[col], expected_row[col]) for col in actual_row
        ), (actual_row, expected_row)


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _is_close(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-11)
    return left == right
