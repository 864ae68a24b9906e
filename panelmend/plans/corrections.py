"""Apply the feed of corrections and late-arriving records to stored tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import equal_null
from pyspark.sql.types import StructType

from panelmend.operators import baselines, updates
from panelmend.operators.rows import union_splits
from panelmend.operators.skew import semi_join_groups
from panelmend.schema import CELL_KEYS, ESTIMATE_SCHEMA, MEASURES, SERIES_KEYS
from panelmend.session import materialize
from panelmend.sources.keyed_table import KeyedTable, id_range
from panelmend.sources.outputs import OutputFolder, open_output
from panelmend.sources.tables import PANEL_TABLES, read_table

COST_ESTIMATE_SCHEMA = StructType(
    [ESTIMATE_SCHEMA["row_id"], ESTIMATE_SCHEMA["predict_unit_cost"]]
)


def _estimate_costs(panel: DataFrame) -> DataFrame:
    return baselines.impute_unit_cost(panel).select(
        "row_id", *CELL_KEYS, "predict_unit_cost"
    )


def open_labelled_table(output: OutputFolder, train: DataFrame) -> KeyedTable:
    """Open ``labelled``, the target table for corrections, loading ``train`` on first use."""
    original = updates.as_unrevised(train)
    table = KeyedTable(
        output.root / "labelled", original.schema, ["row_id"], [id_range("row_id")]
    )
    table.replace(0, lambda: original)
    return table


def upsert_panel_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the update feed into the ``labelled`` table and return each row with its ``outcome``.

    The upsert is atomic and writes only changed rows. It is safe to rerun with the same feed or a
    later one.
    """
    output = open_output(
        spark, output_dir, "upsert_panel_updates", data_dir, ["panel_train"]
    )
    table = open_labelled_table(output, read_table(spark, data_dir, "panel_train"))
    feed = read_table(spark, data_dir, "panel_updates")
    version = table.latest_version()
    table.upsert(
        version + 1, lambda: updates.revisions(table.matching(feed, version), feed)
    )
    return table.read().select(
        "row_id", "period", *SERIES_KEYS, *MEASURES, "outcome", "update_id"
    )


def refresh_cost_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh ``cost_estimates`` from the feed and return the changed estimates.

    Only series that contain an updated row, before or after the update, are recomputed.
    """
    inputs = [*PANEL_TABLES, "panel_updates"]
    output = open_output(spark, output_dir, "refresh_cost_estimates", data_dir, inputs)
    test = read_table(spark, data_dir, "panel_test").select("row_id", *CELL_KEYS)
    train = read_table(spark, data_dir, "panel_train").select(
        *test.columns, "unit_cost"
    )
    feed = read_table(spark, data_dir, "panel_updates")

    table = KeyedTable(output.root / "cost_estimates", COST_ESTIMATE_SCHEMA, ["row_id"])
    table.replace(0, lambda: _estimate_costs(union_splits(train, test)))

    def find_changes() -> DataFrame:
        latest = materialize(
            updates.winning_updates(feed.select(*updates.VERSION_ORDER, *train.columns))
        )
        revised = union_splits(updates.apply_updates(train, latest), test)
        affected = semi_join_groups(
            revised, updates.touched_groups(train, latest, SERIES_KEYS)
        )
        new_costs = _estimate_costs(affected).withColumnRenamed(
            "predict_unit_cost", "new_cost"
        )
        old_costs = table.read(0).withColumnRenamed("predict_unit_cost", "old_cost")
        changed = new_costs.join(old_costs, "row_id").filter(
            ~equal_null("old_cost", "new_cost")
        )
        return changed.select("row_id", *CELL_KEYS, "old_cost", "new_cost")

    changes = output.table("changes", find_changes)
    table.upsert(1, lambda: changes.withColumnRenamed("new_cost", "predict_unit_cost"))
    return changes
