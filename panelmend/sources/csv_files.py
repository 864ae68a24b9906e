"""Read and write well-formed CSV files: panel exports and submissions.

The CSV readers fail fast on the first malformed record. For files that may contain malformed lines,
use ``read_lines`` and ``operators.intake`` instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    trim,
    url_decode,
    when,
)
from pyspark.sql.types import IntegralType, StringType, StructField, StructType

from panelmend.functions.parsing import parse_count, unless_null_token
from panelmend.operators.ordering import number_rows
from panelmend.operators.rows import (
    nullify_non_finite,
    require_columns,
    sort_rows,
    tag_split,
)
from panelmend.schema import (
    ESTIMATE_SCHEMA,
    FACILITY_CLASSES,
    LINE_SCHEMA,
    TEST,
    TRAIN_SCHEMA,
)
from panelmend.sources.scratch import ScratchStorage

# Maps the headers in the insurer's exports to panel column names.
EXPORT_HEADERS = {
    "tglpelayanan": "period",
    "kddati2": "region_id",
    "tkp": "tier",
    "peserta": "members",
    **{name: f"fac_{name}" for name in FACILITY_CLASSES},
    "case": "cases",
}

_STRICT_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "nullValue": "NA",
}


def read_panel_csv(
    spark: SparkSession, path: str, schema: StructType = TRAIN_SCHEMA
) -> DataFrame:
    """Read a CSV with a header row, matching ``schema`` columns by name or by export header.

    Empty, ``NA`` and ``NaN`` fields are read as null, and integers may be written as whole
    decimals. Any other value that cannot be cast raises an error that names the column.
    """
    headers = spark.read.csv(path, header=True).columns
    col_names = [EXPORT_HEADERS.get(header, header) for header in headers]
    require_columns(col_names, schema.names, path)
    string_schema = StructType(
        [StructField(header, StringType()) for header in headers]
    )
    raw_df = spark.read.csv(path, string_schema, **_STRICT_CSV_OPTIONS).toDF(*col_names)
    return nullify_non_finite(
        raw_df.select(*(_cast_or_raise(field, path) for field in schema))
    )


def read_predictions_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a submission and tag its rows as ``Test``. The header must match the schema."""
    return tag_split(
        nullify_non_finite(
            spark.read.csv(path, ESTIMATE_SCHEMA, **_STRICT_CSV_OPTIONS)
        ),
        TEST,
    )


def write_predictions_csv(estimates_df: DataFrame, path: str) -> None:
    """Write a submission as CSV part files with headers, globally sorted by ``row_id``.

    The estimates are materialized first, as sampling for range partitioning would recompute them.
    """
    with ScratchStorage() as scratch:
        materialized_df = scratch.table(estimates_df.select(*ESTIMATE_SCHEMA.names))
        sort_rows(materialized_df, ["row_id"]).write.csv(path, header=True)


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read text files as ``(file_name, line_no, raw_line)``, splitting large files across tasks."""
    # Spark returns URI-encoded file names. Escape plus signs so they aren't decoded as spaces.
    file_name = url_decode(regexp_replace("_metadata.file_name", r"\+", "%2B"))
    df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path"),
        file_name.alias("file_name"),
        col("_metadata.file_block_start"),
        monotonically_increasing_id().alias("place_in_block"),
        col("value").alias("raw_line"),
    )
    numbered_df = number_rows(
        df, ["file_path"], ["file_block_start", "place_in_block"], "line_no"
    )
    return numbered_df.select(*LINE_SCHEMA.names)


def _cast_or_raise(field: StructField, path: str) -> Column:
    text = unless_null_token(trim(field.name))
    is_integer = isinstance(field.dataType, IntegralType)
    value = (parse_count(text) if is_integer else text).try_cast(field.dataType)
    message = f"{path}: {field.name} must be of type {field.dataType.simpleString()}, but holds "
    cast_error = when(text.isNotNull(), raise_error(concat(lit(message), text)))
    return coalesce(value, cast_error).alias(field.name)
