import random
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql.functions import col, spark_partition_id

from panelmend.operators.ordering import sort_and_number
from panelmend.operators.series import sort_panel
from panelmend.session import literal_table
from panelmend.sources.tables import read_panel

SCHEMA = "name string, filed timestamp, row_id bigint"
ORDER = ["name", "filed", "row_id"]


def make_sorted_rows(n_rows: int) -> list[tuple]:
    """Build sorted rows with 10% null names, one hot key and timestamps only microseconds apart."""
    start = datetime(2021, 6, 1, tzinfo=UTC)
    names = [None, "", *["hot"] * 7, "é"]
    return [
        (
            names[10 * n // n_rows],
            start + timedelta(microseconds=50 * (n // 3)),
            2**62 + n,
        )
        for n in range(n_rows)
    ]


def shuffle_and_number(spark, rows: list[tuple]):
    shuffled = random.Random(0).sample(rows, len(rows))
    return sort_and_number(literal_table(spark, shuffled, SCHEMA), ORDER, "place")


@pytest.mark.parametrize("n_rows", [0, 1, 13, 3_000])
def test_rows_are_sorted_and_numbered_consecutively(spark, tiny_tasks, n_rows):
    rows = make_sorted_rows(n_rows)
    actual = shuffle_and_number(spark, rows).select("place", "row_id").collect()
    assert actual == [
        (row_number, row[-1]) for row_number, row in enumerate(rows, start=1)
    ]


def test_hot_key_is_spread_evenly_across_partitions(spark, tiny_tasks):
    partition_ids_df = shuffle_and_number(spark, make_sorted_rows(3_000)).select(
        spark_partition_id()
    )
    partition_sizes = Counter(partition_ids_df.collect())
    assert len(partition_sizes) == 12
    assert max(partition_sizes.values()) < 1.5 * 3_000 / 12


def test_downstream_filter_preserves_row_numbers(spark):
    last_row_df = shuffle_and_number(spark, make_sorted_rows(200)).filter(
        col("row_id") == 2**62 + 199
    )
    assert [row.place for row in last_row_df.collect()] == [200]


def test_sort_panel_scans_files_directly_and_shuffles_once(spark, odd_dir):
    plan = (
        sort_panel(read_panel(spark, odd_dir))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1
    assert "ExistingRDD" not in plan
    assert "from_json" not in plan
