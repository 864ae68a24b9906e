"""Tests that results are independent of input layout and no data is stored only on executors."""

import random

import pytest

from panelmend.cli import JOBS
from tests.made_up import make_edge_case_tables
from tests.support import assert_same_rows, run_sql, write_part
from tests.test_sql_agreement import STATEMENTS


@pytest.fixture(scope="module")
def scattered_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("scattered")
    for name, rows in make_edge_case_tables().items():
        random.Random(2).shuffle(rows)
        for part in range(5):
            write_part(data_dir, name, rows[part::5], part)
    return str(data_dir)


@pytest.mark.usefixtures("tiny_tasks")
@pytest.mark.parametrize(
    "name",
    ["fill_gaps", "ingest_panel_csv", "load_panel", "two_way_effects_imputation"],
)
def test_shuffled_multi_file_input_gives_same_result_and_leaves_no_persisted_rdds(
    spark, odd_dir, scattered_dir, name
):
    def get_persisted_rdd_ids() -> set[int]:
        return set(spark.sparkContext._jsc.getPersistentRDDs())

    rdd_ids_before = get_persisted_rdd_ids()
    result_df = JOBS[name](spark, scattered_dir)
    assert get_persisted_rdd_ids() <= rdd_ids_before
    assert_same_rows(result_df, run_sql(odd_dir, STATEMENTS[name]))
