"""Validation of incoming CSV lines: each is skipped, accepted as a typed row, or quarantined.

Input rows are ``(file_name, line_no, raw_line)``. Fields never contain commas, so lines are split
on every comma and surrounding quotes are simply trimmed. A malformed line never fails the job.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    btrim,
    coalesce,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    size,
    transform,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from panelmend.functions.aggregates import row_count
from panelmend.functions.parsing import parse_count, parse_field, split_fields
from panelmend.operators.rows import filter_slice, tag_split
from panelmend.operators.skew import join_lookup
from panelmend.operators.updates import latest_per_key
from panelmend.schema import (
    CELL_KEYS,
    COUNTS,
    ESTIMATE_SCHEMA,
    ROW_KEYS,
    TEST,
    TEST_SCHEMA,
    TRAIN,
    TRAIN_SCHEMA,
)
from panelmend.session import repartition_small_input

SKIPPED = "skipped"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
LINE_STATUSES = (SKIPPED, ACCEPTED, QUARANTINED)

LABELLED_PREFIX = "train"

STATUS_COUNTS_SCHEMA = (
    "file_name string, split string, "
    "n_lines bigint, n_skipped bigint, n_accepted bigint, n_quarantined bigint"
)

# Characters that make up a blank line, and those stripped from the ends of a field.
_BLANK_CHARS = " \r"
_PANEL_TRIM_CHARS = ' \r"'
_ESTIMATE_TRIM_CHARS = ' \r"\ufeff'


def tag_split_by_file_name(
    lines: DataFrame, labelled_prefix: str = LABELLED_PREFIX
) -> DataFrame:
    """Mark the lines of files whose name starts with the prefix as Train, and others as Test."""
    is_labelled = F.col("file_name").startswith(labelled_prefix)
    return lines.withColumn("split", when(is_labelled, TRAIN).otherwise(TEST))


def validate_panel_lines(lines: DataFrame) -> DataFrame:
    """Validate lines of ``train*`` files as labelled rows, and all others as unlabelled rows."""
    return _validate_panel(tag_split_by_file_name(lines), counts=())


def validate_export_lines(lines: DataFrame) -> DataFrame:
    """Validate lines by their ``split`` column, accepting whole-number decimals as counts."""
    return _validate_panel(lines, COUNTS)


def get_latest_records(accepted: DataFrame) -> DataFrame:
    """Deduplicate accepted lines by split and id, keeping the last by file name and line number."""
    return latest_per_key(accepted, ROW_KEYS, ["file_name", "line_no"])


def validate_estimate_headers(lines: DataFrame) -> DataFrame:
    """Return each file's ``header``, ``n_lines`` and ``is_accepted`` (header matches the schema)."""
    files = lines.groupBy("file_name").agg(row_count().alias("n_lines"))
    headers = filter_slice(lines, line_no=1).select(
        "file_name", F.col("raw_line").alias("header")
    )
    column_names = split_fields(F.col("header"), _ESTIMATE_TRIM_CHARS)
    is_accepted = column_names.eqNullSafe(lit(ESTIMATE_SCHEMA.names))
    return files.join(headers, "file_name", "left").withColumn(
        "is_accepted", is_accepted
    )


def validate_estimate_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Validate the lines of the files that ``validate_estimate_headers`` accepted."""
    accepted_files = files.filter("is_accepted").select("file_name")
    tagged = tag_split(join_lookup(lines, accepted_files, ["file_name"], "inner"), TEST)
    width = lit(len(ESTIMATE_SCHEMA))
    return _validate_lines(
        tagged, ESTIMATE_SCHEMA, width, ("row_id",), _ESTIMATE_TRIM_CHARS
    )


def accepted_rows(validated: DataFrame, schema: StructType) -> DataFrame:
    """Return the accepted lines as typed rows, with their source file and line number."""
    return filter_slice(validated, fate=ACCEPTED).select(
        "file_name", "line_no", "split", *schema.names
    )


def quarantined_lines(validated: DataFrame) -> DataFrame:
    """Return the quarantined lines with their raw text and first validation error."""
    return filter_slice(validated, fate=QUARANTINED).select(
        "file_name", "line_no", "reason", "bad_column", "n_fields", "raw_line"
    )


def count_line_statuses(validated: DataFrame, previous_counts: DataFrame) -> DataFrame:
    """Count total and per-status lines for each file in ``validated``, adding previous counts."""
    status_counts = [
        count_if(F.col("fate") == status).alias(f"n_{status}")
        for status in LINE_STATUSES
    ]
    counts = validated.groupBy("file_name", "split").agg(
        row_count().alias("n_lines"), *status_counts
    )
    combined = previous_counts.join(counts, "file_name", "left_semi").unionByName(
        counts
    )
    sums = [F.sum(col).alias(col) for col in counts.drop("file_name", "split").columns]
    return combined.groupBy("file_name", "split").agg(*sums)


def _validate_panel(tagged: DataFrame, counts: Sequence[str]) -> DataFrame:
    width = when(F.col("split") == TRAIN, len(TRAIN_SCHEMA)).otherwise(len(TEST_SCHEMA))
    return _validate_lines(
        tagged, TRAIN_SCHEMA, width, ("row_id", *CELL_KEYS), _PANEL_TRIM_CHARS, counts
    )


def _validate_lines(
    lines: DataFrame,
    schema: StructType,
    width: Column,
    required_cols: Sequence[str],
    trim_chars: str,
    counts: Sequence[str] = (),
) -> DataFrame:
    """Add the typed columns, ``n_fields``, ``reason``, ``bad_column`` and ``fate`` to each line.

    A line should have ``width`` fields, which are the leading columns of ``schema``. Only
    quarantined lines keep their raw text, so that caching the result doesn't double the data.
    """
    non_null_flags = F.col("_filled")
    missing_cols = (
        when(~get(non_null_flags, index), name)
        for index, name in enumerate(schema.names)
        if name in required_cols
    )
    parse_failures = zip_with(
        non_null_flags, array(*map(isnull, schema.names)), lambda a, b: a & b
    )
    diagnostics = {
        "n_fields": size(non_null_flags).cast("long"),
        "_missing": coalesce(*missing_cols),
        "_unfit": get(
            lit(schema.names), (array_position(parse_failures, True) - 1).cast("int")
        ),
    }
    has_expected_width = F.col("n_fields") == width
    error_cols = {
        "reason": when(~has_expected_width, "field_count")
        .when(isnotnull("_missing"), "missing_key")
        .when(isnotnull("_unfit"), "bad_value"),
        "bad_column": when(has_expected_width, coalesce("_missing", "_unfit")),
    }
    is_skipped = (F.col("line_no") == 1) | (btrim("raw_line", lit(_BLANK_CHARS)) == "")
    status = (
        when(is_skipped, SKIPPED)
        .when(isnull("reason"), ACCEPTED)
        .otherwise(QUARANTINED)
    )
    return (
        _parse_lines(repartition_small_input(lines), schema, trim_chars, counts)
        .withColumns(diagnostics)
        .withColumns(error_cols)
        .select(
            *lines.columns, *schema.names, "n_fields", *error_cols, status.alias("fate")
        )
        .withColumn("raw_line", when(F.col("fate") == QUARANTINED, F.col("raw_line")))
    )


def _parse_lines(
    lines: DataFrame, schema: StructType, trim_chars: str, counts: Sequence[str]
) -> DataFrame:
    """Add the typed columns, null where parsing fails, and ``_filled`` to flag non-empty fields."""
    fields = F.col("_fields")
    parsed_cols = {
        field.name: parse_field(get(fields, index), field.dataType)
        for index, field in enumerate(schema)
    }
    parsed_cols |= {
        name: parse_count(get(fields, schema.names.index(name))) for name in counts
    }
    tokenized = lines.withColumn("_fields", split_fields(F.col("raw_line"), trim_chars))
    return tokenized.withColumns(
        parsed_cols | {"_filled": transform(fields, lambda text: text.isNotNull())}
    )
