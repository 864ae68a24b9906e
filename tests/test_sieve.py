from collections import Counter

import pytest
from pyspark.sql.functions import col

from panelmend.operators import skew
from panelmend.session import literal_table


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(40_000)
    keys_df = spark.range(0, 40_000, 10)
    matched_ids = {
        row.id for row in skew.apply_bloom_filter(df, keys_df, n_words=1_000).collect()
    }
    expected_ids = set(range(0, 40_000, 10))
    assert expected_ids <= matched_ids
    assert len(matched_ids - expected_ids) < 0.015 * 36_000


def test_empty_bloom_filter_returns_no_rows(spark):
    assert skew.apply_bloom_filter(spark.range(10), spark.range(0)).isEmpty()


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_semi_join_is_exact_above_broadcast_threshold(
    spark, tiny_tasks, monkeypatch, key_type
):
    monkeypatch.setattr(skew, "BROADCAST_ROWS", 10)
    rows = [(n % 90, "ab"[n % 2], n) for n in range(300)] + [(3, "b", 0)] * 200
    rows += [(None, "a", 1), (6, None, 2)]
    keys = [(n, "b") for n in range(0, 90, 3)]
    df = literal_table(spark, rows, "region bigint, kind string, value bigint")
    keys_df = literal_table(spark, [*keys, (None, "a")], "region bigint, kind string")
    matched_df = skew.semi_join_groups(
        df, keys_df.withColumn("region", col("region").cast(key_type))
    )
    assert Counter(map(tuple, matched_df.collect())) == Counter(
        r for r in rows if r[:2] in keys
    )
