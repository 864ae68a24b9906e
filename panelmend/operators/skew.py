"""Hot key detection and data skew handling.

One region reports a row per branch office, so a single series, or a single month of it, can hold a
large share of the panel. Operators that would send a whole group to one task first call
``find_hot_keys`` and distribute the hot groups across tasks. Both plans return the same rows: hot
key detection affects only how the work is partitioned.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    desc,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from panelmend.functions.aggregates import row_count
from panelmend.session import literal_table, materialize, get_shuffle_partitions

type Transform = Callable[[DataFrame], DataFrame]

SMALL_GROUP_ROWS_SETTING = "spark.panelmend.smallGroupRows"
DEFAULT_SMALL_GROUP_ROWS = 1_000_000

# Maximum row count for broadcasting a narrow table.
BROADCAST_ROWS = 500_000

# Expected sample count for a group at the size threshold, giving a relative error of about 7%.
_PROBE_HITS = 200

# Up to this many hot keys are selected with a filter, which unlike a join is pushed down to scans.
_FILTER_KEYS = 8

# Number of bits each key sets in its Bloom filter word.
_SIEVE_BITS = 3


def small_group_threshold(spark: SparkSession) -> int:
    """Return the row count up to which a group is faster to process in one task than to split."""
    return int(spark.conf.get(SMALL_GROUP_ROWS_SETTING, str(DEFAULT_SMALL_GROUP_ROWS)))


@dataclass(frozen=True)
class HotKeys:
    """The key ``values`` of oversized groups, capped at ``BROADCAST_ROWS`` entries."""

    schema: StructType
    values: list[tuple]

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that match a hot key."""
        return self._select(df, hot=True)

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` that do not match any hot key."""
        return self._select(df, hot=False)

    def _select(self, df: DataFrame, hot: bool) -> DataFrame:
        def match_key(key: Iterable) -> Column:
            fields = zip(self.schema.names, key, strict=True)
            return reduce(
                operator.and_, (col(name).eqNullSafe(value) for name, value in fields)
            )

        if len(self.values) <= _FILTER_KEYS:
            is_hot = reduce(operator.or_, map(match_key, self.values))
            return df.filter(is_hot if hot else ~is_hot)
        names = [f"_hot_{name}" for name in self.schema.names]
        keys_df = broadcast(
            literal_table(df.sparkSession, self.values, self.schema).toDF(*names)
        )
        return df.join(
            keys_df, match_key(map(col, names)), "left_semi" if hot else "left_anti"
        )


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], ceiling: int | None = None
) -> HotKeys | None:
    """Find the keys of groups larger than the average shuffle partition or ``ceiling``.

    The threshold is never below ``small_group_threshold``. Returns None if no group exceeds it.

    Rows are counted eagerly, since compressed file size is a poor proxy for row count. A large
    table is then sampled, which shuffles a few hundred keys per task regardless of table size.
    """
    spark = df.sparkSession
    keys_df = df.select(*keys)
    total = df.count()
    threshold = max(
        small_group_threshold(spark),
        min(total // get_shuffle_partitions(spark), ceiling or total),
    )
    if total <= threshold:
        return None
    fraction = min(1.0, _PROBE_HITS / threshold)
    counts = (
        keys_df.sample(fraction, seed=0).groupBy(*keys).agg(row_count().alias("_hits"))
    )
    hot_df = counts.filter(col("_hits") > threshold * fraction).orderBy(desc("_hits"))
    hot_keys = [
        row[:-1]
        for row in hot_df.limit(min(total // threshold, BROADCAST_ROWS)).collect()
    ]
    return HotKeys(keys_df.schema, hot_keys) if hot_keys else None


@dataclass(frozen=True)
class HotKeyCache:
    """A lazily computed ``find_hot_keys`` result, shared by steps over ``df`` or subsets of it.

    Steps may also group by additional keys, since a subgroup is never larger than its parent group.
    """

    df: DataFrame
    keys: Sequence[str]
    ceiling: int | None = None

    @cached_property
    def hot(self) -> HotKeys | None:
        """The hot keys, or None if there are none."""
        return find_hot_keys(self.df, self.keys, self.ceiling)


def apply_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    ordinary: Transform,
    hot: Transform,
    sizes: HotKeyCache | None = None,
) -> DataFrame:
    """Apply ``hot`` to the rows of oversized groups and ``ordinary`` to all others."""
    hot_keys = (sizes or HotKeyCache(df, keys)).hot
    if hot_keys is None:
        return ordinary(df)
    return ordinary(hot_keys.outside(df)).unionByName(hot(hot_keys.inside(df)))


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    size: int | None = None,
    sizes: HotKeyCache | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup``, which must have at most one row per join key.

    The whole lookup is broadcast if its row count ``size`` is at most ``BROADCAST_ROWS``. Otherwise
    hot keys use a broadcast join and all other keys use a shuffle join. Adaptive query execution
    alone cannot handle the skew, as it cannot split a join whose input is an aggregate.
    ``sizes``, if given, must have been computed on ``keys``.
    """
    join_keys = list(keys)
    if size is not None and size <= BROADCAST_ROWS:
        return df.join(broadcast(lookup), join_keys, how)
    hot_keys = (sizes or HotKeyCache(df, join_keys)).hot
    if hot_keys is None:
        return df.join(lookup, join_keys, how)
    hot_joined = hot_keys.inside(df).join(
        broadcast(hot_keys.inside(lookup)), join_keys, how
    )
    return hot_keys.outside(df).join(lookup, join_keys, how).unionByName(hot_joined)


def count_and_join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Materialize and count a lookup that is expected to be small, then call ``join_lookup``."""
    materialized = materialize(lookup)
    return join_lookup(df, materialized, keys, how, size=materialized.count())


def semi_join_groups(df: DataFrame, groups: DataFrame) -> DataFrame:
    """Semi-join ``df`` to the distinct ``groups``, whose columns are the join keys.

    If ``groups`` is too large to broadcast, ``apply_bloom_filter`` drops most non-matching rows
    before the shuffle.
    """
    keys = groups.columns
    materialized = materialize(groups)
    size = materialized.count()
    candidates = df if size <= BROADCAST_ROWS else apply_bloom_filter(df, materialized)
    return join_lookup(
        candidates, materialized, keys, "left_semi", size, HotKeyCache(df, keys)
    )


def apply_bloom_filter(
    df: DataFrame, groups: DataFrame, n_words: int = BROADCAST_ROWS
) -> DataFrame:
    """Drop rows whose keys are definitely not in ``groups``, without shuffling ``df``.

    This broadcasts a Bloom filter of at most ``n_words`` 64-bit words. The false positive rate is
    about 1% at four groups per word and nearly 100% at a hundred. If the key types differ between
    the two sides, their hashes would differ too, so ``df`` is returned unfiltered.
    """
    keys = groups.columns
    if df.select(*keys).dtypes != groups.dtypes:
        return df
    word_idx = pmod(xxhash64(*keys), lit(n_words))
    bit_positions = (pmod(xxhash64(*keys, lit(i)), lit(64)) for i in range(_SIEVE_BITS))
    one = lit(1).cast("bigint")
    bits = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom = groups.groupBy(word_idx.alias("_sieve_word")).agg(
        bit_or(mask).alias("_sieve_bits")
    )
    may_match = (word_idx == col("_sieve_word")) & (
        mask.bitwiseAND(col("_sieve_bits")) == mask
    )
    return df.join(broadcast(bloom), may_match, "left_semi")
