"""Format chosen and rejected conversations as preference pairs using only Spark SQL.

The common prefix of the two versions of a conversation is rendered once, as the prompt. The
remaining turns of each form its completion, with a loss mask marking the characters to train on.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    floor,
    length,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from panelmend.operators.ordering import number_rows
from panelmend.operators.skew import apply_by_group_size

PROMPT = "prompt"
CHOSEN = "chosen"
REJECTED = "rejected"
UNKNOWN_ROLE = "unknown"

# Longer conversations are split across multiple rows to bound the row size.
TURNS_PER_ROW = 10_000

_TURN_ORDER = ("is_unnumbered", "turn", "role", "text")


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for rendering a turn. Defaults to ChatML.

    A turn is the concatenation of ``opening``, role, ``after_role``, text and ``closing``. The loss
    mask covers the text and closing delimiter of each ``trained_role`` turn.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


CHAT_ML = ChatTemplate()


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = CHAT_ML,
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Build one preference pair per conversation from two ``(conv_id, turn, role, text)`` tables.

    The result has ``conv_id``; the texts ``prompt``, ``chosen`` and ``rejected``; the turn count of
    each; and ``chosen_mask`` and ``rejected_mask``, which hold the ``start`` and ``stop`` character
    offsets of each training span within its completion. A conversation with more than
    ``turns_per_row`` turns spans multiple rows, numbered from 0 by ``section``. Concatenate their
    texts in that order to reassemble it.

    Turns are compared by role and text at the same sorted position, regardless of turn number.
    They are sorted by ``turn`` (nulls last), then role and text. Duplicate rows are dropped. A null
    text becomes empty, a null role becomes ``UNKNOWN_ROLE``, and rows with a null ``conv_id`` form
    one conversation. Texts are neither truncated nor escaped. Identical versions have empty
    completions, as does a missing version. Other columns are ignored, and empty input produces an
    empty result.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be at least 1")
    render = partial(_render_pairs, template=template, turns_per_row=turns_per_row)
    first_difference = F.min(when(~col("is_shared"), col("place")))

    def format_small_groups(turns: DataFrame) -> DataFrame:
        turn_window = Window.partitionBy("conv_id", "side").orderBy(*_TURN_ORDER)
        deduplicated = turns.repartition("conv_id").distinct()
        compared = _compared(
            deduplicated.withColumn("place", row_number().over(turn_window))
        )
        divergence_point = first_difference.over(Window.partitionBy("conv_id"))
        return render(compared.withColumn("fork", divergence_point))

    def format_skewed_groups(turns: DataFrame) -> DataFrame:
        """Format the few skewed conversations that exceed one task's share of the rows."""
        numbered = number_rows(
            turns.distinct(), ["conv_id", "side"], _TURN_ORDER, "place"
        )
        compared = _compared(numbered)
        divergence_points = (
            compared.groupBy("conv_id").agg(first_difference).toDF("forked", "fork")
        )
        return render(
            compared.join(broadcast(divergence_points), expr("conv_id <=> forked"))
        )

    all_turns = _turns(chosen, CHOSEN).union(_turns(rejected, REJECTED))
    return apply_by_group_size(
        all_turns, ["conv_id"], format_small_groups, format_skewed_groups
    )


def _turns(conversations: DataFrame, side: str) -> DataFrame:
    return conversations.select(
        "conv_id",
        lit(side).alias("side"),
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        coalesce("role", lit(UNKNOWN_ROLE)).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )


def _compared(numbered: DataFrame) -> DataFrame:
    match_window = Window.partitionBy("conv_id", "place", "role", "text")
    return numbered.withColumn("is_shared", count("*").over(match_window) == 2)


def _render_pairs(
    turns: DataFrame, template: ChatTemplate, turns_per_row: int
) -> DataFrame:
    """Render pairs from turns with a position (``place``) and divergence point (``fork``)."""
    in_prompt = col("fork").isNull() | (col("place") < col("fork"))
    header = concat(lit(template.opening), "role", lit(template.after_role))
    body = concat("text", lit(template.closing))
    rendered = turns.filter(~in_prompt | (col("side") == CHOSEN)).select(
        "conv_id",
        floor((col("place") - 1) / turns_per_row).alias("section"),
        when(in_prompt, PROMPT).otherwise(col("side")).alias("part"),
        "place",
        concat(header, body).alias("content"),
        when(col("role") == template.trained_role, length(body)).alias("trained"),
    )
    part_window = Window.partitionBy("conv_id", "section", "part").orderBy("place")
    with_offsets = rendered.withColumn(
        "stop", F.sum(length("content")).over(part_window)
    )
    start = (col("stop") - col("trained")).alias("start")
    span = when(col("trained").isNotNull(), struct(start, "stop"))

    def collect_sorted(part: str, value: Column) -> Column:
        return sort_array(collect_list(when(col("part") == part, value)))

    def concat_turns(part: str) -> Column:
        return array_join(
            collect_sorted(part, struct("place", "content"))["content"], ""
        )

    parts = (PROMPT, CHOSEN, REJECTED)
    return with_offsets.groupBy("conv_id", "section").agg(
        *(concat_turns(part).alias(part) for part in parts),
        *(count_if(col("part") == part).alias(f"n_{part}_turns") for part in parts),
        *(
            collect_sorted(part, span).alias(f"{part}_mask")
            for part in (CHOSEN, REJECTED)
        ),
    )
