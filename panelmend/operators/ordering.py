"""Row numbers and running totals in groups of any size."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from panelmend.operators.skew import apply_by_group_size
from panelmend.session import materialize, get_shuffle_partitions

BLOCK = "_block"
POSITION = "_position"

# Keys sampled per block; enough to balance block sizes to within about 10%.
_SAMPLES_PER_BLOCK = 100

# The low bits of ``monotonically_increasing_id`` hold the row offset within a partition.
_PARTITION_OFFSET_MASK = (1 << 33) - 1


def sort_into_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition and sort rows into evenly sized blocks, one per shuffle partition.

    Adds ``BLOCK``, and ``POSITION``, which increases in sort order and is consecutive within a
    block. ``order_by`` must uniquely identify each row. The result is checkpointed, because
    recomputing it could produce different block boundaries.
    """
    partitioned = df.repartitionByRange(
        get_shuffle_partitions(df.sparkSession), *order_by
    )
    block_cols = {BLOCK: spark_partition_id(), POSITION: monotonically_increasing_id()}
    return materialize(
        partitioned.sortWithinPartitions(*order_by).withColumns(block_cols)
    )


def repartition_by_block(blocks: DataFrame) -> DataFrame:
    """Repartition by block id for per-block windows; hash partitioning would cause collisions."""
    return blocks.repartitionById(get_shuffle_partitions(blocks.sparkSession), BLOCK)


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1 by ``order_by``; without ``keys``, sort and number all."""

    def number_in_windows(subset: DataFrame) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*order_by)
        return subset.withColumn(output_col, F.row_number().over(window).cast("long"))

    def number_in_blocks(subset: DataFrame) -> DataFrame:
        blocks = _with_block_offsets(
            sort_into_blocks(subset, [*keys, *order_by]), keys, lit(1)
        )
        row_number = col("_offset") + col(POSITION) - col("_start") + 1
        return blocks.select(*df.columns, row_number.alias(output_col))

    return (
        apply_by_group_size(df, keys, number_in_windows, number_in_blocks)
        if keys
        else number_in_blocks(df)
    )


def sort_and_number(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort a wide table and number its rows from 1, with one shuffle and no checkpoint.

    Block boundaries and row counts are computed first by scanning only the ``order_by`` columns,
    so ``df`` must be deterministic across reads, as a stored table is.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    blocks = _assign_range_blocks(df, order_by, n_partitions)
    block_sizes = dict(blocks.groupBy(BLOCK).count().collect())
    block_starts = list(
        accumulate(
            (block_sizes.get(block, 0) for block in range(n_partitions)), initial=1
        )
    )
    block_start = get(from_json(lit(str(block_starts)), "array<bigint>"), BLOCK)
    row_number = block_start + monotonically_increasing_id().bitwiseAND(
        _PARTITION_OFFSET_MASK
    )
    sorted_df = repartition_by_block(blocks).sortWithinPartitions(*order_by)
    return sorted_df.select(*df.columns, row_number.alias(output_col))


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight``, and ``group_total``."""

    def sum_in_windows(subset: DataFrame) -> DataFrame:
        return running_total_in_windows(subset, keys, order_by, weight)

    def sum_in_blocks(subset: DataFrame) -> DataFrame:
        return running_total_in_blocks(subset, keys, order_by, weight)

    return apply_by_group_size(df, keys, sum_in_windows, sum_in_blocks)


def running_total_in_blocks(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    """Compute ``running_total`` for a few groups of any size, or globally without ``keys``."""
    blocks = _with_block_offsets(sort_into_blocks(df, [*keys, *order_by]), keys, weight)
    running_sum = col("_offset") + _cumulative_sum(weight, [*keys, BLOCK], [POSITION])
    totals = running_sum.alias("running_total"), "group_total"
    return repartition_by_block(blocks).select(*df.columns, *totals)


def running_total_in_windows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    """Compute ``running_total`` for groups that are known to fit in one task each."""
    total = F.sum(weight).over(Window.partitionBy(*keys)).alias("group_total")
    return df.select(
        "*", _cumulative_sum(weight, keys, order_by).alias("running_total"), total
    )


def _assign_range_blocks(
    df: DataFrame, order_by: Sequence[str], n_blocks: int
) -> DataFrame:
    """Assign each row a ``BLOCK`` by binary search over sampled range boundaries."""
    sort_key = struct(*order_by)
    keys = df.select(sort_key.alias("key"))
    fraction = min(1.0, _SAMPLES_PER_BLOCK * n_blocks / max(df.count(), 1))
    sampled = keys.sample(fraction, seed=0).agg(
        sort_array(collect_list("key")).alias("keys")
    )
    stride = ceil(size("keys") / n_blocks)
    boundary_keys = F.filter(
        "keys", lambda _, index: (index > 0) & (index % stride == 0)
    )
    boundaries_json = sampled.select(to_json(boundary_keys)).first()[0]
    boundaries = from_json(lit(boundaries_json), ArrayType(keys.schema["key"].dataType))

    blocks = df.withColumn(BLOCK, lit(0))
    for bit in reversed(range((n_blocks - 1).bit_length())):
        candidate = col(BLOCK) + (1 << bit)
        meets_lower_bound = get(boundaries, candidate - 1) <= sort_key
        blocks = blocks.withColumn(
            BLOCK, when(meets_lower_bound, candidate).otherwise(col(BLOCK))
        )
    return blocks


def _cumulative_sum(
    weight: str, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return F.sum(weight).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _with_block_offsets(
    blocks: DataFrame, keys: Sequence[str], weight: Column | str
) -> DataFrame:
    """Add each (group, block) segment's start position, preceding weight and group total.

    There are at most two segments per shuffle partition: one per block plus one per hot key.
    """
    keyed = blocks.withColumn("_piece", struct(*keys, BLOCK))
    group_cols = [f"_piece.{key}" for key in keys]
    segments = keyed.groupBy("_piece").agg(
        F.min(POSITION).alias("_start"), F.sum(weight).alias("_weight")
    )
    offsets = segments.select(
        "_piece",
        "_start",
        (_cumulative_sum("_weight", group_cols, ["_start"]) - col("_weight")).alias(
            "_offset"
        ),
        F.sum("_weight").over(Window.partitionBy(*group_cols)).alias("group_total"),
    )
    return keyed.join(broadcast(offsets), "_piece")
