"""Strict parsing of text fields.

Spark's casts are too lenient for validation: they accept ``2021-6`` as a date and ``1d`` as a
number. A field is therefore cast only if it fully matches the pattern for its type.
"""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, regexp_replace, split, transform, when
from pyspark.sql.types import DataType, DateType, DoubleType, IntegerType, LongType

from panelmend.functions.scalar import finite_or_null

# Strings that represent a missing value in the source data.
NULL_TOKENS = ("", "NA", "NaN")

_INTEGER_PATTERN = r"[+-]?[0-9]+"
_MANTISSA_PATTERN = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
# Limit the exponent to three digits, since rounding with a longer one could hang.
_SHORT_DECIMAL_PATTERN = _MANTISSA_PATTERN + r"([eE][+-]?0*[0-9]{1,3})?"
_TYPE_PATTERNS = {
    IntegerType(): _INTEGER_PATTERN,
    LongType(): _INTEGER_PATTERN,
    DoubleType(): _MANTISSA_PATTERN + r"([eE][+-]?[0-9]+)?",
    DateType(): r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def split_fields(line: Column, trim_chars: str) -> Column:
    """Split a line on every comma, strip ``trim_chars`` and replace null tokens with null."""
    trimmed = transform(split(line, ","), lambda text: btrim(text, lit(trim_chars)))
    return transform(trimmed, unless_null_token)


def unless_null_token(text: Column) -> Column:
    """Return the text, or null if it is one of ``NULL_TOKENS``."""
    return when(~text.isin(*NULL_TOKENS), text)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Cast to ``data_type``, returning null for null, malformed, out-of-range or non-finite input."""
    value = when(_matches_type_pattern(text, data_type), text.try_cast(data_type))
    return finite_or_null(value) if data_type == DoubleType() else value


def parse_count(text: Column) -> Column:
    """Parse a 64-bit integer, also accepting whole-number decimals such as 12.0 or 1.2e+01.

    Some tools write counts that way when a column has nulls. The cast rounds, so the result is
    accepted only if it has the same significant digits as the input.
    """
    rounded = text.try_cast("decimal(38, 0)").try_cast(LongType())
    significant_digits = btrim(regexp_replace(text, "[eE].*|[^0-9]", ""), lit("0"))
    is_integer = significant_digits == btrim(rounded.cast("string"), lit("-0"))
    return when(
        _matches_type_pattern(text, LongType()), text.try_cast(LongType())
    ).when(text.rlike(rf"\A{_SHORT_DECIMAL_PATTERN}\z") & is_integer, rounded)


def _matches_type_pattern(text: Column, data_type: DataType) -> Column:
    return text.rlike(rf"\A{_TYPE_PATTERNS[data_type]}\z")
