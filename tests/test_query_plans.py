"""Tests for the physical plan properties that the jobs need in order to scale."""

import re
from collections import Counter
from dataclasses import replace
from unittest import mock

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from panelmend.operators import skew
from panelmend.operators.features import CATEGORICAL_FEATURES, with_series_labels
from panelmend.operators.lookups import next_observed
from panelmend.operators.series import look_around
from panelmend.operators.skew import (
    BROADCAST_ROWS,
    join_lookup,
    find_hot_keys,
    small_group_threshold,
)
from panelmend.plans import checks, features, imputation, profiling, scoring
from panelmend.session import estimate_size_bytes
from panelmend.sources.tables import read_panel
from tests.support import collect_records


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_nodes(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_impute_unit_cost_uses_one_shuffle_one_sort_and_no_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(imputation.impute_unit_cost(spark, sample_dir))
    assert (
        parse_plan_nodes(plan).count("Exchange")
        == parse_plan_nodes(plan).count("Sort")
        == 1
    )
    assert "Python" not in plan
    assert "unboundedfollowing" not in plan
    assert "fac_" not in plan


def test_model_matrix_shuffles_once_without_individual_facility_counts(
    spark, sample_dir, plan_of
):
    plan = plan_of(features.model_matrix(spark, sample_dir))
    (shuffle_input,) = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    assert re.findall(r"fac_[a-z]+", shuffle_input) == ["fac_total"]
    assert "Join" not in plan


@pytest.mark.usefixtures("tiny_tasks")
def test_hot_series_is_spread_across_partitions(spark, odd_dir):
    result_df = look_around(
        read_panel(spark, odd_dir, ["cases"]), {"x": next_observed("cases")}
    )
    tagged_df = result_df.withColumn("task", spark_partition_id())
    hot_rows = [
        row
        for row in collect_records(tagged_df)
        if (row["region_id"], row["tier"]) == (1, 30)
    ]
    assert len(hot_rows) > 100
    assert max(Counter(row["task"] for row in hot_rows).values()) < len(hot_rows) / 6


def test_detects_hot_series_in_highly_compressed_input(spark, tmp_path):
    single_series_df = spark.range(3_000_000).select(
        lit(1).alias("region_id"), lit(30).alias("tier")
    )
    single_series_df.write.parquet(str(tmp_path / "panel"))
    parquet_df = spark.read.parquet(str(tmp_path / "panel"))
    assert estimate_size_bytes(parquet_df) < small_group_threshold(spark)
    assert find_hot_keys(parquet_df, parquet_df.columns).values == [(1, 30)]


@pytest.mark.usefixtures("tiny_tasks")
def test_multi_step_report_checks_panel_for_hot_keys_once(spark, odd_dir, plan_of):
    with mock.patch.object(skew, "find_hot_keys", wraps=find_hot_keys) as spy:
        plan = plan_of(scoring.report_baseline_scores(spark, odd_dir))
    assert sum("row_id" in call.args[0].columns for call in spy.call_args_list) == 1
    assert parse_plan_nodes(plan).count("Exchange") <= 14


@pytest.fixture
def labelled_rows(spark):
    """Return synthetic rows for 20 regions whose cases quadruple month over month."""
    df = spark.range(40).selectExpr(
        "id DIV 2 AS region_id",
        "30 AS tier",
        "make_date(2021, int(1 + id % 2), 1) AS period",
        "(1 + id DIV 2) * (1 + id % 2 * 3) AS cases",
    )
    return with_series_labels(df)


def test_drilldown_pushes_filters_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(profiling.series_drilldown(spark, sample_dir, region_id=7, tier=40))
    for pushed_filter in (
        "EqualTo(region_id,7)",
        "EqualTo(tier,40)",
        "LessThan(period,2021-06-01)",
    ):
        assert plan.count(pushed_filter) == 2
    assert "Exchange" not in parse_plan_nodes(plan)


def test_worst_errors_avoids_global_sort(spark, sample_dir, plan_of):
    plan = plan_of(scoring.worst_errors(spark, sample_dir))
    assert "TakeOrderedAndProject" in parse_plan_nodes(plan)
    assert parse_plan_nodes(plan).count("Exchange") == 1


def test_quality_checks_scan_once_and_aggregate_before_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(checks.data_quality_summary(spark, sample_dir))
    assert "Join" not in plan
    assert parse_plan_nodes(plan).count("Scan") == 2
    assert parse_plan_nodes(plan).index("HashAggregate") < parse_plan_nodes(plan).index(
        "Exchange"
    )


def test_quality_checks_avoid_sorts_and_shuffle_four_counts_per_month(
    spark, sample_dir, plan_of
):
    plan = plan_of(checks.data_quality_summary(spark, sample_dir))
    assert not {"Sort", "Window"} & set(parse_plan_nodes(plan))
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    assert [
        columns.count("count#") for columns in shuffle_inputs if "period" in columns
    ] == [4]


@pytest.mark.parametrize("size", [None, BROADCAST_ROWS, BROADCAST_ROWS + 1])
def test_lookup_is_broadcast_only_when_known_size_is_within_threshold(
    spark, plan_of, size
):
    large_df = spark.range(10**9)
    plan = plan_of(join_lookup(spark.range(10), large_df, ["id"], size=size))
    assert ("BroadcastExchange" in parse_plan_nodes(plan)) == (size == BROADCAST_ROWS)
