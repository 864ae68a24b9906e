"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its
source's cumulative word count, including that document, divided by the source's target. All queues
are range-sorted together by finish time and truncated at the budget. Every prefix of the mix thus
matches the target proportions to within about one document per source, and no document repeats
until the rest of its source has been sampled.

Both running totals are computed over range-sorted blocks, so there is no limit on the size or
number of sources. Only keys and sizes are sorted; the texts are joined once, at the end.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from panelmend.llm.frames import (
    document_key,
    unique_column_name,
    checkpoint_and_cleanup,
)
from panelmend.operators.ordering import number_rows, running_total_in_blocks

WEIGHT_CYCLE = (5.0, 2.0, 1.0)
BUDGET_RATIO = 1.5
MAX_EPOCHS = 2

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class MixPlan:
    """A sampling plan for a mix. ``queue`` wraps the source in a struct for null-safe joins.

    Attributes:
        entries: the word count (``size``) and row count (``rows``) per ``key`` and ``queue``.
        sources: each queue's ``weight``, ``source_size`` and ``target``.
        schedule: one row per entry and ``epoch`` in which it is sampled. ``position`` is its word
            offset in the mix.
    """

    entries: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def report(self) -> DataFrame:
        """Report each input row's number of ``epochs`` and sampled word count (``taken``)."""
        epoch_counts = self.schedule.groupBy("key", "queue").agg(
            count("*").alias("epochs")
        )
        entries = self.entries.join(epoch_counts, ["key", "queue"], "left").fillna(
            {"epochs": 0}
        )
        exploded = entries.withColumn("row", explode(sequence(lit(1), "rows")))
        sampled_words = (col("size") * col("epochs")).alias("taken")
        return exploded.join(self.sources, "queue").select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "queue.source",
            "epochs",
        )

    def apply(self, docs: DataFrame, position: str | None = None) -> DataFrame:
        """Return each row of ``docs``, with all its columns, once per epoch in which it is sampled.

        To read the rows in mix order, pass a column name as ``position`` and sort by that column.
        """
        key_col, queue_col, position_col = (
            unique_column_name(docs, name) for name in ("_key", "_queue", "_position")
        )
        schedule = self.schedule.select("key", "queue", "position").toDF(
            key_col, queue_col, position_col
        )
        keyed = docs.withColumns({key_col: document_key(), queue_col: _queue()})
        mixed = keyed.join(schedule.hint("shuffle_hash"), [key_col, queue_col]).drop(
            key_col, queue_col
        )
        if position is None:
            return mixed.drop(position_col)
        return mixed.drop(*{position} - {position_col}).withColumnRenamed(
            position_col, position
        )


def word_count(text: Column | str) -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(_WORD_PATTERN)), lit(0)).cast("bigint")


def cyclic_weights(docs: DataFrame, cycle: Sequence[float] = WEIGHT_CYCLE) -> DataFrame:
    """Assign the weights in ``cycle`` to sources round-robin, in code point order, nulls last."""
    sources = (
        docs.select("source").distinct().withColumn("is_null", col("source").isNull())
    )
    numbered = number_rows(sources, [], ["is_null", "source"], "place")
    index = ((col("place") - 1) % len(cycle)).cast("int")
    return numbered.select(
        "source", get(lit(list(map(float, cycle))), index).alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = BUDGET_RATIO,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix with a budget of ``budget_share`` times the total word count of ``docs``.

    ``weights`` holds ``(source, weight)`` rows. Each source's target is capped at ``max_epochs``
    times its size, and the excess is redistributed by weight. Null is a valid source, and multiple
    weights for one source are summed. Sources without a positive, finite weight are excluded.

    Documents are never truncated; those with null text or no words are excluded. Rows with the same
    ``doc_id``, ``text`` and ``source`` all count and are sampled together. Ordering and
    tie-breaking use hashes of the seed, id and text, so the result is deterministic. Other columns
    are ignored. Empty input produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError("budget_share must be at least 0, and max_epochs at least 1")
    doc_sizes = docs.select(document_key(), _queue(), word_count("text")).toDF(
        "key", "queue", "size"
    )
    row_counts = doc_sizes.groupBy(*doc_sizes.columns).agg(count("*").alias("rows"))
    entries = checkpoint_and_cleanup(
        row_counts.withColumn("words", col("size") * col("rows"))
    )

    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    source_weights = valid_weights.groupBy(_queue().alias("queue")).agg(
        F.sum("weight").cast("double")
    )
    source_sizes = entries.groupBy("queue").agg(F.sum("words").alias("source_size"))
    joined = source_sizes.join(
        source_weights.toDF("queue", "weight"), "queue", "left"
    ).fillna({"weight": 0.0})
    capacity = when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0)
    source_stats = checkpoint_and_cleanup(joined.withColumn("supply", capacity))
    budget = budget_share * (source_stats.agg(F.sum("source_size")).first()[0] or 0)
    sources = source_stats.withColumn("target", _allocate_budget(source_stats, budget))
    return MixPlan(
        entries, sources, _schedule(entries, sources, budget, max_epochs, seed)
    )


def _queue() -> Column:
    return struct(col("source").alias("source"))


def _allocate_budget(sources: DataFrame, budget: float) -> Column:
    """Allocate the budget by weighted water-filling, capping each source at its ``supply``.

    Each iteration exhausts at least one more source, and usually most of those that end up capped.
    """
    words_per_weight = 0.0
    while True:
        is_exhausted = col("supply") <= words_per_weight * col("weight")
        allocated, remaining_weight = sources.agg(
            F.sum(when(is_exhausted, col("supply")).otherwise(0)),
            F.sum(when(~is_exhausted, col("weight"))),
        ).first()
        if (
            not remaining_weight
            or (budget - allocated) / remaining_weight <= words_per_weight
        ):
            return least(words_per_weight * col("weight"), col("supply").cast("double"))
        words_per_weight = (budget - allocated) / remaining_weight


def _schedule(
    entries: DataFrame, sources: DataFrame, budget: float, max_epochs: int, seed: int
) -> DataFrame:
    # The running total spans all queues, so each queue is offset by the supply of earlier queues.
    supply_totals = running_total_in_blocks(
        sources.filter(col("target") > 0), [], ["queue"], "supply"
    )
    queue_offset = (col("running_total") - col("supply")).alias("before")
    queued = (
        entries.filter(col("words") > 0)
        .join(supply_totals.select("queue", "target", queue_offset), "queue")
        .withColumn("epoch", explode(sequence(lit(1), lit(max_epochs))))
        .withColumn("draw", xxhash64(lit(seed), "epoch", "key"))
    )
    word_totals = running_total_in_blocks(
        queued, [], ["queue", "epoch", "draw", "key"], "words"
    )
    finish_time = ((col("running_total") - col("before")) / col("target")).alias(
        "finish"
    )
    with_finish_time = word_totals.select("key", "queue", "epoch", "words", finish_time)
    merged = running_total_in_blocks(
        with_finish_time, [], ["finish", "queue", "epoch", "key"], "words"
    )
    with_position = merged.withColumn("position", col("running_total") - col("words"))
    midpoint_within_budget = col("position") + col("words") / 2 <= budget
    return with_position.filter(midpoint_within_budget).select(
        "key", "queue", "epoch", "finish", "position"
    )
