"""Tests that block-partitioned operators match a brute-force computation over each whole group."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import col, when

from panelmend.operators import lookups
from panelmend.operators.ordering import (
    BLOCK,
    number_rows,
    running_total,
    sort_into_blocks,
)
from panelmend.operators.series import (
    SeriesSpec,
    look_around,
    look_in_blocks,
    look_in_windows,
)
from panelmend.operators.skew import HotKeys, join_lookup, find_hot_keys
from panelmend.session import literal_table
from tests.support import assert_same_rows, collect_by_key

pytestmark = pytest.mark.usefixtures("tiny_tasks")

SCHEMA = "id long, name string, place long, value long"
SERIES = SeriesSpec(("name",), ("place",))

LOOKUPS = {
    "lag1": lookups.lag("value"),
    "lag6": lookups.lag("value", 6),
    "lead3": lookups.lead("value", 3),
    "previous": lookups.previous_observed("value"),
    "next": lookups.next_observed("value"),
    "forward": lookups.forward_fill("value"),
    "backward": lookups.backward_fill("value"),
    "carried": lookups.lead_carried("value"),
    "edge_previous": lookups.edge_filled_previous("value"),
    "edge_next": lookups.edge_filled_next("value"),
}


def make_single_value_series(length: int, value_index: int) -> list:
    return [7 if i == value_index else None for i in range(length)]


def make_random_series(length: int, non_null_fraction: float, seed: int) -> list:
    rng = random.Random(seed)
    return [
        rng.randint(0, 999) if rng.random() < non_null_fraction else None
        for _ in range(length)
    ]


def series_to_rows(series: dict) -> list[tuple]:
    """Flatten series into rows with sparse sort keys, so nothing can assume they are consecutive."""
    rows = [
        (name, n**3 - 50, v)
        for name, values in series.items()
        for n, v in enumerate(values)
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def brute_force_lookups(values: list) -> list[tuple]:
    def shift(column: list, offset: int) -> list:
        value_by_index = dict(enumerate(column))
        return [value_by_index.get(i + offset) for i in value_by_index]

    def ffill(column: list) -> list:
        return list(
            accumulate(column, lambda last, value: last if value is None else value)
        )

    def bfill(column: list) -> list:
        return ffill(column[::-1])[::-1]

    previous_observed = ffill(shift(values, -1))
    next_observed = bfill(shift(values, 1))
    columns = (
        *(shift(values, offset) for offset in (-1, -6, 3)),
        previous_observed,
        next_observed,
        ffill(values),
        bfill(values),
        ffill(shift(values, 1)),
        bfill(previous_observed),
        ffill(next_observed),
    )
    return list(zip(*columns, strict=True))


@pytest.mark.parametrize("look", [look_in_windows, look_in_blocks, look_around])
@pytest.mark.parametrize(
    "series",
    [
        pytest.param(
            {"a": make_random_series(17, 0.5, 1)}, id="blocks shorter than the reach"
        ),
        pytest.param(
            {
                "a": make_random_series(200, 0.02, 2),
                None: make_random_series(90, 0.7, 3),
                "b": [1],
            },
            id="blocks without values and a null key",
        ),
        pytest.param(
            {str(i): make_single_value_series(30, i) for i in (0, 1, 28, 29)},
            id="one value near either end",
        ),
    ],
)
def test_lookups_match_brute_force(spark, look, series):
    rows = series_to_rows(series)
    random.Random(0).shuffle(rows)
    actual = collect_by_key(
        look(literal_table(spark, rows, SCHEMA), LOOKUPS, SERIES), "id", *LOOKUPS
    )
    expected = [
        row for values in series.values() for row in brute_force_lookups(values)
    ]
    assert actual == dict(enumerate(expected))


@pytest.mark.parametrize(
    "name", ["previous", "next", "carried", "edge_previous", "edge_next"]
)
def test_each_lookup_declares_all_required_rows(spark, name):
    series = {
        "a": make_random_series(150, 0.03, 4),
        "b": make_single_value_series(60, 0),
        "c": make_single_value_series(60, 57),
    }
    df = literal_table(spark, series_to_rows(series), SCHEMA)
    single_lookup = {name: LOOKUPS[name]}
    assert_same_rows(
        look_in_blocks(df, single_lookup, SERIES),
        look_in_windows(df, single_lookup, SERIES),
    )


@pytest.fixture
def skewed_rows():
    small_series = {f"small{n}": make_random_series(4, 1, n) for n in range(20)}
    return series_to_rows(
        {
            "hot": make_random_series(150, 1, 5),
            None: make_random_series(70, 1, 6),
            **small_series,
        }
    )


def test_find_hot_keys_returns_only_oversized_groups(spark, skewed_rows):
    df = literal_table(spark, skewed_rows, SCHEMA)
    assert find_hot_keys(df, ["name"]).values == [("hot",), (None,)]
    assert find_hot_keys(df, ["id"]) is None


@pytest.mark.parametrize("n_small", [0, 15])
def test_splits_hot_and_non_hot_rows_with_few_or_many_keys(spark, skewed_rows, n_small):
    df = literal_table(spark, skewed_rows, SCHEMA)
    hot_names = {"hot", None, *(f"small{n}" for n in range(n_small))}
    hot_keys = HotKeys(df.select("name").schema, [(name,) for name in hot_names])
    for subset_df, is_hot in (
        (hot_keys.inside(df), True),
        (hot_keys.outside(df), False),
    ):
        expected = {row[0] for row in skewed_rows if (row[1] in hot_names) == is_hot}
        assert collect_by_key(subset_df, "id", "name").keys() == expected


def test_detects_hot_key_without_full_count(spark):
    df = spark.range(300_000).select(when(col("id") % 3 > 0, col("id")).alias("key"))
    assert find_hot_keys(df, ["key"]).values == [(None,)]


def test_blocks_are_balanced_on_skewed_data(spark, skewed_rows):
    blocks_df = sort_into_blocks(
        literal_table(spark, skewed_rows, SCHEMA), ["name", "place"]
    )
    sizes = collect_by_key(blocks_df.groupBy(BLOCK).count(), BLOCK, "count").values()
    assert len(sizes) == 12
    assert max(sizes) <= 1.5 * len(skewed_rows) / 12


def test_row_numbers_and_running_totals_match_brute_force(spark, skewed_rows):
    df = literal_table(spark, skewed_rows[::-1], SCHEMA)
    row_numbers = collect_by_key(number_rows(df, ["name"], ["place"], "n"), "id", "n")
    totals_df = running_total(df, ["name"], ["place"], "value")
    totals = collect_by_key(totals_df, "id", "running_total", "group_total")
    for _, group in groupby(skewed_rows, key=lambda row: row[1]):
        ids, _, _, values = zip(*group, strict=True)
        assert [row_numbers[row_id] for row_id in ids] == list(range(1, len(ids) + 1))
        assert [totals[row_id] for row_id in ids] == [
            (n, sum(values)) for n in accumulate(values)
        ]


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_lookup_matches_plain_join(spark, skewed_rows, how):
    df = literal_table(spark, skewed_rows, SCHEMA)
    labels = [("hot", 1), ("small3", 2), ("absent", 3), (None, 4)]
    lookup_df = literal_table(spark, labels, "name string, label int")
    assert_same_rows(
        join_lookup(df, lookup_df, ["name"], how), df.join(lookup_df, "name", how)
    )
