"""Outlier detection and summaries using the two-sigma rule."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from panelmend.operators import clipping, outliers
from panelmend.operators.outliers import DEFAULT_SIGMAS
from panelmend.schema import CELL_KEYS
from panelmend.sources.tables import read_panel, read_table

JUDGED_MEASURES = ("cases", "members")


def sigma_outliers(
    spark: SparkSession, data_dir: str, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Flag case and member counts at least ``sigmas`` standard deviations from the series mean.

    Bounds are inclusive, so the values of a constant series are both ``is_lower`` and ``is_upper``.
    """
    panel = read_panel(spark, data_dir, JUDGED_MEASURES)
    flags_df = outliers.sigma_outliers(panel, JUDGED_MEASURES, sigmas)
    return flags_df.drop(*CELL_KEYS, *JUDGED_MEASURES)


def outlier_mix(
    spark: SparkSession, data_dir: str, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Count low and high outliers by measure and split, excluding cases with a null flag."""
    flags_df = sigma_outliers(spark, data_dir, sigmas)
    is_unknown_case = (col("measure") == "cases") & isnull("is_outlier")
    return outliers.outlier_mix(flags_df.filter(~is_unknown_case))


def outlier_rate(
    spark: SparkSession, data_dir: str, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Compute the monthly outlier rate for cases."""
    train = read_table(spark, data_dir, "panel_train").select(*CELL_KEYS, "cases")
    return outliers.outlier_rate(outliers.sigma_outliers(train, ["cases"], sigmas))


def sigma_clip_series(
    spark: SparkSession, data_dir: str, sigmas: float = DEFAULT_SIGMAS
) -> DataFrame:
    """Compute per-series case statistics after sigma clipping until no outliers remain."""
    return clipping.sigma_clip_series(
        read_table(spark, data_dir, "panel_train"), "cases", sigmas
    )
