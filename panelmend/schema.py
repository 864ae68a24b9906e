"""Column names, keys and schemas for the panel.

A *series* is one region and service tier, a *cell* is one series in one month, and the *panel* is
the union of the labelled rows (split ``Train``) and the rows to estimate (split ``Test``).
"""

from datetime import date

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TRAIN = "Train"
TEST = "Test"

# Late-arriving rows, received after a model was fitted and estimated as if they were unlabelled.
LATE = "Late"

# Facility classes that have a count column, in table column order.
FACILITY_CLASSES = tuple(
    "a b c cb d ds gd hd i1 i2 i3 i4 kb kc kg ki kj kk kl km ko kp kt ku s sa sb sc sd".split()
)
FACILITIES = tuple(f"fac_{name}" for name in FACILITY_CLASSES)

# The two standard service tiers: high volume at low cost, and low volume at high cost.
TIERS = (30, 40)

# The last month of the panel, whose reporting is incomplete.
CLOSING_MONTH = date(2021, 6, 1)

ROW_KEYS = ("split", "row_id")
SERIES_KEYS = ("region_id", "tier")
CELL_KEYS = ("region_id", "tier", "period")
REGION_MONTH_KEYS = ("region_id", "period")

TARGETS = ("cases", "unit_cost")
MEASURES = ("members", *TARGETS)
COUNTS = ("members", *FACILITIES, "cases")
ESTIMATE_COLUMN_BY_TARGET = {"cases": "predict_case", "unit_cost": "predict_unit_cost"}
ESTIMATES = tuple(ESTIMATE_COLUMN_BY_TARGET.values())


def _fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


TEST_SCHEMA = StructType(
    _fields(
        row_id=LongType(),
        period=DateType(),
        region_id=LongType(),
        tier=IntegerType(),
        members=LongType(),
        **dict.fromkeys(FACILITIES, LongType()),
    )
)
TRAIN_SCHEMA = StructType(
    TEST_SCHEMA.fields + _fields(cases=LongType(), unit_cost=DoubleType())
)
UPDATE_SCHEMA = StructType(
    _fields(update_id=LongType(), reported_at=TimestampType()) + TRAIN_SCHEMA.fields
)
ESTIMATE_SCHEMA = StructType(
    _fields(
        row_id=LongType(), predict_case=DoubleType(), predict_unit_cost=DoubleType()
    )
)
LINE_SCHEMA = StructType(
    _fields(file_name=StringType(), line_no=LongType(), raw_line=StringType())
)
