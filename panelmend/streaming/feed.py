"""Streaming jobs over the update feed of corrections and late filings."""

from pyspark.sql import DataFrame, SparkSession

from panelmend.operators import updates
from panelmend.operators.outliers import outside_history, series_spread
from panelmend.operators.rollups import (
    MONTH_TIER_KEYS,
    cell_totals,
    roll_up_cells,
    merge_cell_totals,
)
from panelmend.operators.skew import semi_join_groups
from panelmend.plans.corrections import open_labelled_table
from panelmend.schema import CELL_KEYS
from panelmend.session import literal_table, materialize
from panelmend.sources.keyed_table import KeyedTable, id_range
from panelmend.sources.outputs import open_output
from panelmend.sources.tables import read_table, stream_table
from panelmend.streaming.runner import AVAILABLE_NOW, Pace, run_batches

_PART_KEYS = (*CELL_KEYS, "id_range")


def stream_upsert_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert corrections into the ``labelled`` table and incrementally update ``monthly_totals``.

    ``cell_parts`` stores partial aggregates per cell and row ID range. Each micro-batch recomputes
    only the partials that its rows move into or out of, reading the same buckets as the upsert, and
    then re-aggregates only the affected months. Nothing is subtracted, so retracting an outlier
    leaves no residual floating-point error.
    """
    output = open_output(
        spark, output_dir, "stream_upsert_totals", data_dir, ["panel_train"]
    )
    train = read_table(spark, data_dir, "panel_train")
    labelled = open_labelled_table(output, train)

    def with_id_range(df: DataFrame) -> DataFrame:
        return df.withColumn("id_range", id_range("row_id"))

    def aggregate_by_month(partials_df: DataFrame) -> DataFrame:
        return roll_up_cells(merge_cell_totals(partials_df)).drop("costed_cases")

    initial_partials = cell_totals(with_id_range(train), _PART_KEYS)
    partials = KeyedTable(
        output.root / "cell_parts", initial_partials.schema, _PART_KEYS, ["period"]
    )
    partials.replace(0, lambda: initial_partials)
    schema = aggregate_by_month(initial_partials).schema
    totals = KeyedTable(output.root / "monthly_totals", schema, MONTH_TIER_KEYS)
    totals.replace(0, lambda: aggregate_by_month(partials.read(0)))

    def recompute_affected_partials(version: int) -> DataFrame:
        changes = labelled.changes(version)
        before, after = (
            with_id_range(labelled.near(changes, v)) for v in (version - 1, version)
        )
        affected_keys = materialize(
            updates.touched_groups(before, with_id_range(changes), _PART_KEYS)
        )
        sums = cell_totals(semi_join_groups(after, affected_keys), _PART_KEYS)
        return affected_keys.join(sums, list(_PART_KEYS), "left").fillna({"n_rows": 0})

    def refresh_totals(version: int) -> DataFrame:
        affected_keys = partials.changes(version).select(*MONTH_TIER_KEYS).distinct()
        unchanged = totals.read(version - 1).join(
            affected_keys, list(MONTH_TIER_KEYS), "left_anti"
        )
        return aggregate_by_month(
            partials.matching(affected_keys, version, MONTH_TIER_KEYS)
        ).unionByName(unchanged)

    def process_batch(batch: DataFrame, version: int) -> None:
        labelled.upsert(
            version,
            lambda: updates.revisions(labelled.matching(batch, version - 1), batch),
        )
        partials.upsert(version, lambda: recompute_affected_partials(version))
        totals.replace(version, lambda: refresh_totals(version))

    feed = stream_table(spark, data_dir, "panel_updates", pace.files_per_batch)
    run_batches(feed, process_batch, output, pace)
    return totals.read()


def stream_outlier_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Append corrections to ``alerts`` when their cases are outliers against the series ``history``.

    Updates are deduplicated against the alerts table itself, so non-outliers need no state.
    """
    output = open_output(
        spark, output_dir, "stream_outlier_alerts", data_dir, ["panel_train"]
    )
    history = output.table(
        "history", lambda: series_spread(read_table(spark, data_dir, "panel_train"))
    )
    feed = stream_table(spark, data_dir, "panel_updates", pace.files_per_batch)
    case_updates = feed.select("update_id", "row_id", *CELL_KEYS, "cases")

    def detect_outliers(batch: DataFrame) -> DataFrame:
        outliers = outside_history(batch, "cases", history)
        return outliers.select(
            *case_updates.columns, "series_mean", "series_sd", "side"
        ).distinct()

    schema = detect_outliers(literal_table(spark, [], case_updates.schema)).schema
    alerts = KeyedTable(
        output.root / "alerts", schema, ["update_id"], [id_range("update_id")]
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        alerts.insert(version, lambda: detect_outliers(batch))

    run_batches(case_updates, process_batch, output, pace)
    return alerts.read()


def stream_update_lateness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain correction counts and reporting lag per day and tier in the ``lateness`` table.

    Duplicates can arrive at any time, so the IDs in ``counted`` never expire. They are stored in a
    table rather than in executor state, and duplicates within a micro-batch are combined map-side
    before the shuffle.
    """
    output = open_output(spark, output_dir, "stream_update_lateness", data_dir, [])
    feed = stream_table(spark, data_dir, "panel_updates", pace.files_per_batch)
    events = feed.select("update_id", "reported_at", "period", "tier")
    schema = updates.update_lags(events).schema
    processed = KeyedTable(
        output.root / "counted", schema, ["update_id"], [id_range("update_id")]
    )
    daily_stats = KeyedTable(
        output.root / "lateness", updates.LATENESS_SCHEMA, ["report_day", "tier"]
    )

    def process_batch(batch: DataFrame, version: int) -> None:
        processed.insert(version, lambda: updates.update_lags(batch))
        prev_stats = daily_stats.read(version - 1)
        daily_stats.replace(
            version,
            lambda: updates.add_lateness(processed.changes(version), prev_stats),
        )

    run_batches(events, process_batch, output, pace)
    return daily_stats.read().drop("total_lag_days")
