"""SQL equivalents of the ``loading`` plans."""

from pyspark.sql.types import StructType

from panelmend.plans.common_sql import PANEL
from panelmend.schema import ESTIMATE_SCHEMA, TRAIN_SCHEMA

_TYPE_PATTERNS = {
    "bigint": "[-+]?[0-9]+",
    "int": "[-+]?[0-9]+",
    "date": "[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "double": "[-+]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][-+]?[0-9]+)?",
}
_RANGE_CHECKS = {"date": "year({}) > 0", "double": "isfinite({})"}


def _fields(table: str, trim_chars: str) -> str:
    return f"""(
        SELECT *, line_no = 1 OR trim(raw_line, ' ' || chr(13)) = '' AS is_skipped,
            [nullif(nullif(nullif(trim(part, {trim_chars}), ''), 'NA'), 'NaN')
                FOR part IN string_split(raw_line, ',')] AS fields
        FROM {table})"""


def _cast_columns_sql(schema: StructType) -> str:
    columns = []
    for position, field in enumerate(schema, start=1):
        data_type = field.dataType.simpleString()
        cast_expr = f"try_cast(fields[{position}] AS {data_type})"
        format_check = (
            f"regexp_full_match(fields[{position}], '{_TYPE_PATTERNS[data_type]}')"
        )
        range_check = _RANGE_CHECKS.get(data_type, "true").format(cast_expr)
        columns.append(
            f"CASE WHEN {format_check} AND {range_check} THEN {cast_expr} END AS {field.name}"
        )
    return ", ".join(columns)


def _first_invalid_column_sql(schema: StructType) -> str:
    when_clauses = " ".join(
        f"WHEN fields[{position}] IS NOT NULL AND {name} IS NULL THEN '{name}'"
        for position, name in enumerate(schema.names, start=1)
    )
    return f"CASE {when_clauses} END"


LOAD_PANEL = f"""
SELECT split, row_id,
    row_number() OVER (ORDER BY region_id, tier, period, split = 'Test', row_id) AS sort_pos,
    period, region_id, tier, region_id || '-' || tier AS series_id,
    month(period)::INT AS month, year(period)::INT AS year, members, cases, unit_cost
FROM {PANEL}
"""

VALIDATED_PANEL_LINES = f"""(
    WITH typed AS (
        SELECT *, if(starts_with(file_name, 'train'), 'Train', 'Test') AS split,
            len(fields) AS n_fields, {_cast_columns_sql(TRAIN_SCHEMA)}
        FROM {_fields("panel_csv_lines", "chr(32) || chr(13) || chr(34)")}
    ), faults AS (
        SELECT *, n_fields = if(split = 'Train', 36, 34) AS fits,
            CASE WHEN fields[1] IS NULL THEN 'row_id' WHEN fields[2] IS NULL THEN 'period'
                WHEN fields[3] IS NULL THEN 'region_id' WHEN fields[4] IS NULL THEN 'tier'
            END AS absent,
            {_first_invalid_column_sql(TRAIN_SCHEMA)} AS unfit
        FROM typed
    )
    SELECT *, if(fits, coalesce(absent, unfit), NULL) AS bad_column,
        CASE WHEN NOT fits THEN 'field_count' WHEN absent IS NOT NULL THEN 'missing_key'
            WHEN unfit IS NOT NULL THEN 'bad_value' END AS reason
    FROM faults)"""

INGEST_PANEL_CSV = f"""
SELECT file_name, line_no, split, {", ".join(TRAIN_SCHEMA.names)}
FROM {VALIDATED_PANEL_LINES} WHERE NOT is_skipped AND reason IS NULL
"""

PANEL_CSV_QUARANTINE = f"""
SELECT file_name, line_no, reason, bad_column, n_fields, raw_line
FROM {VALIDATED_PANEL_LINES} WHERE NOT is_skipped AND reason IS NOT NULL
"""

INGEST_ESTIMATES_CSV = f"""
WITH typed AS (
    SELECT *, {_cast_columns_sql(ESTIMATE_SCHEMA)}
    FROM {_fields("estimate_csv_lines", "chr(32) || chr(13) || chr(34) || chr(65279)")}
)
SELECT file_name, line_no, 'Test' AS split, row_id, predict_case, predict_unit_cost
FROM typed
WHERE NOT is_skipped AND len(fields) = 3 AND row_id IS NOT NULL
    AND {_first_invalid_column_sql(ESTIMATE_SCHEMA)} IS NULL
    AND file_name IN (
        SELECT file_name FROM typed
        WHERE line_no = 1 AND fields = ['row_id', 'predict_case', 'predict_unit_cost'])
"""
