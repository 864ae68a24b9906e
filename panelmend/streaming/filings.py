"""Streaming jobs over new filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from panelmend.operators import intake
from panelmend.operators.baselines import impute_unit_cost
from panelmend.operators.rows import union_splits
from panelmend.operators.skew import count_and_join_lookup
from panelmend.operators.tiers import build_tier_pairs
from panelmend.operators.updates import changed_rows
from panelmend.schema import CELL_KEYS, REGION_MONTH_KEYS, SERIES_KEYS, TRAIN_SCHEMA
from panelmend.session import cached, literal_table
from panelmend.sources.keyed_table import KeyedTable, id_range
from panelmend.sources.outputs import open_output
from panelmend.sources.tables import read_table, stream_table
from panelmend.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    upsert_aggregate,
    run_batches,
)

_COST_FIGURES = ("prev_cost", "next_cost", "predict_unit_cost")

REGIONS_PER_BUCKET = 16_384


def stream_csv_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append CSV lines to ``accepted`` or ``quarantine``, and track per-file counts in ``tally``."""
    output = open_output(spark, output_dir, "stream_csv_intake", data_dir, [])
    lines = stream_table(spark, data_dir, "panel_csv_lines", pace.files_per_batch)
    counts = KeyedTable(
        output.root / "tally", intake.STATUS_COUNTS_SCHEMA, ["file_name"]
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        partition = f"batch={version}"
        with cached(intake.validate_panel_lines(batch)) as validated:
            output.table(
                f"accepted/{partition}",
                lambda: intake.accepted_rows(validated, TRAIN_SCHEMA),
            )
            output.table(
                f"quarantine/{partition}", lambda: intake.quarantined_lines(validated)
            )
            counts.upsert(
                version,
                lambda: intake.count_line_statuses(validated, counts.read(version - 1)),
            )

    run_batches(lines, process_batch, output, pace)
    return counts.read()


def stream_tier_pairs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain both tiers of each region-month in ``pairs``, upserting when either is refiled.

    A streaming aggregation holds the latest filing per tier in its state, so the cost of a
    micro-batch depends only on the region-months it affects.
    """
    output = open_output(spark, output_dir, "stream_tier_pairs", data_dir, [])
    filings = stream_table(spark, data_dir, "panel_train", pace.files_per_batch)
    return upsert_aggregate(
        build_tier_pairs(filings), "pairs", list(REGION_MONTH_KEYS), output, pace
    )


def stream_cost_imputation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update ``cost_estimates`` for unlabelled rows as labelled rows arrive.

    All unlabelled rows in a cell share one estimate, which depends only on the boundary rows of
    other cells. Each micro-batch is therefore reduced to boundary rows in ``cell_edges``, the
    affected series are re-imputed in ``cell_estimates``, and only rows in cells whose estimate
    changed are read and upserted. Work per series is bounded by its number of months, regardless
    of its row count.
    """
    output = open_output(
        spark, output_dir, "stream_cost_imputation", data_dir, ["panel_test"]
    )
    test = read_table(spark, data_dir, "panel_test").select("row_id", *CELL_KEYS)
    filings = stream_table(spark, data_dir, "panel_train", pace.files_per_batch)
    costs = filings.select(*test.columns, "unit_cost")

    region_bucket = id_range("region_id", REGIONS_PER_BUCKET)
    initial_rows = test.withColumns(
        dict.fromkeys(_COST_FIGURES, lit(None).cast("double"))
    )
    bucket_cols = [region_bucket, "period"]
    row_estimates = KeyedTable(
        output.root / "cost_estimates", initial_rows.schema, ["row_id"], bucket_cols
    )
    row_estimates.replace(0, lambda: initial_rows)
    initial_cells = initial_rows.drop("row_id").distinct()
    cell_estimates = KeyedTable(
        output.root / "cell_estimates", initial_cells.schema, CELL_KEYS, [region_bucket]
    )
    cell_estimates.replace(0, lambda: initial_cells)
    boundary_schema = _aggregate_cell_boundaries(
        literal_table(spark, [], costs.schema)
    ).schema
    boundaries = KeyedTable(
        output.root / "cell_edges", boundary_schema, CELL_KEYS, [region_bucket]
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        def merge_boundaries() -> DataFrame:
            return _aggregate_cell_boundaries(
                _explode_boundary_rows(
                    boundaries.matching(batch, version - 1)
                ).unionByName(batch)
            )

        def compute_cell_updates() -> DataFrame:
            changed_boundaries = boundaries.changes(version)
            history = _explode_boundary_rows(
                boundaries.matching(changed_boundaries, version, SERIES_KEYS)
            )
            existing = cell_estimates.matching(
                changed_boundaries, version - 1, SERIES_KEYS
            )
            imputed = impute_unit_cost(
                union_splits(history, existing.select(*CELL_KEYS))
            )
            return changed_rows(
                imputed.select(*initial_cells.columns), existing, CELL_KEYS
            )

        def compute_row_updates() -> DataFrame:
            changed_cells = cell_estimates.changes(version)
            candidates = row_estimates.near(changed_cells, version - 1).select(
                *test.columns
            )
            return count_and_join_lookup(candidates, changed_cells, CELL_KEYS, "inner")

        boundaries.upsert(version, merge_boundaries)
        cell_estimates.upsert(version, compute_cell_updates)
        row_estimates.upsert(version, compute_row_updates)

    run_batches(costs, process_batch, output, pace)
    return row_estimates.read().select("row_id", *_COST_FIGURES)


def _aggregate_cell_boundaries(costs: DataFrame) -> DataFrame:
    """Collect each cell's first and last rows, and its first and last rows with a non-null cost."""
    row = struct("row_id", "unit_cost")
    row_with_cost = when(isnotnull("unit_cost"), row)
    boundaries = array(
        F.min(row), F.max(row), F.min(row_with_cost), F.max(row_with_cost)
    )
    return costs.groupBy(*CELL_KEYS).agg(
        array_distinct(array_compact(boundaries)).alias("edges")
    )


def _explode_boundary_rows(cell_boundaries: DataFrame) -> DataFrame:
    return cell_boundaries.select(*CELL_KEYS, inline("edges"))
