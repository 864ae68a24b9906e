"""Tests for preference pair formatting. All chat turns are synthetic."""

from panelmend.llm.preferences import ChatTemplate, format_preferences
from panelmend.session import literal_table
from tests.llm.made_up import with_colliding_columns

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
BRACKET_TEMPLATE = ChatTemplate("[", ":", "]", trained_role="a")


def pairs(spark, chosen: list, rejected: list, **options):
    dfs = (
        with_colliding_columns(literal_table(spark, r, SCHEMA))
        for r in (chosen, rejected)
    )
    return format_preferences(*dfs, **{"template": BRACKET_TEMPLATE} | options)


def make_turns(conv_id: int | None, *texts: str | None) -> list[tuple]:
    return [(conv_id, n, "ua"[n % 2], text) for n, text in enumerate(texts)]


def extract_masked_spans(row, side: str) -> list[str]:
    return [row[side][start:stop] for start, stop in row[f"{side}_mask"]]


def test_common_prefix_is_rendered_once_and_masks_cover_responses(spark):
    chosen = make_turns(1, "hi", "hello", "2+2?", "4 🙂", "sure?", "yes")
    rejected = make_turns(1, "hi", "hello", "2+2?", "5", "sure?")
    [row] = pairs(spark, chosen[::-1], rejected).collect()
    assert row.prompt == "[u:hi][a:hello][u:2+2?]"
    assert (row.chosen, row.rejected) == ("[a:4 🙂][u:sure?][a:yes]", "[a:5][u:sure?]")
    assert (
        extract_masked_spans(row, "chosen"),
        extract_masked_spans(row, "rejected"),
    ) == (["4 🙂]", "yes]"], ["5]"])
    assert (row.n_prompt_turns, row.n_chosen_turns, row.n_rejected_turns) == (3, 3, 2)


def test_default_template_is_chatml(spark):
    chosen, rejected = (
        [(1, 0, "user", "q"), (1, 1, "assistant", text)] for text in ("yes", "no")
    )
    [row] = pairs(spark, chosen, rejected, template=ChatTemplate()).collect()
    assert row.prompt == "<|im_start|>user\nq<|im_end|>\n"
    assert extract_masked_spans(row, "rejected") == ["no<|im_end|>\n"]


def test_edge_case_conversations(spark):
    long_text = "x" * 2_000_000
    tied_turns = [
        (6, 0, "u", "b"),
        (6, 0, "u", "a"),
        (6, 0, "u", "a"),
        (6, None, None, "last"),
    ]
    chosen = (
        make_turns(1, "q", "same")
        + make_turns(2, "q")
        + make_turns(3, "q")
        + make_turns(4, "only")
        + tied_turns
    )
    rejected = (
        make_turns(1, "q", "same") + make_turns(2, "q", "more") + make_turns(3, "other")
    )
    rejected += [(6, 9, "u", "a")]
    chosen += make_turns(None, None, long_text)
    rejected += make_turns(None, "", long_text + "!")
    formatted = pairs(spark, chosen, rejected).collect()
    actual = {row.conv_id: (row.prompt, row.chosen, row.rejected) for row in formatted}
    assert actual == {
        1: ("[u:q][a:same]", "", ""),
        2: ("[u:q]", "", "[a:more]"),
        3: ("", "[u:q]", "[u:other]"),
        4: ("", "[u:only]", ""),
        6: ("[u:a]", "[u:b][unknown:last]", ""),
        None: ("[u:]", f"[a:{long_text}]", f"[a:{long_text}!]"),
    }
    assert pairs(spark, [], []).count() == 0


def test_skewed_conversation_is_split_into_sections(spark, tiny_tasks):
    texts = [str(n) for n in range(400)]
    chosen = make_turns(1, *texts) + make_turns(2, "q", "yes")
    rejected = make_turns(1, *texts[:251], "wrong", *texts[252:]) + make_turns(
        2, "q", "no"
    )
    formatted_df = pairs(spark, chosen, rejected, turns_per_row=100)
    assert "Union" in formatted_df._jdf.queryExecution().optimizedPlan().nodeName()
    *sections, unsplit_row = formatted_df.orderBy("conv_id", "section").collect()
    rendered = [f"[{role}:{text}]" for _, _, role, text in chosen[:400]]
    assert [row.section for row in sections] == [0, 1, 2, 3]
    assert "".join(row.prompt for row in sections) == "".join(rendered[:251])
    assert "".join(row.chosen for row in sections) == "".join(rendered[251:])
    masked_spans = [
        span for row in sections for span in extract_masked_spans(row, "chosen")
    ]
    assert masked_spans == [f"{text}]" for text in texts[251::2]]
    assert (unsplit_row.prompt, unsplit_row.rejected) == ("[u:q]", "[a:no]")


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    formatted_df = pairs(spark, make_turns(1, "q"), make_turns(1, "r"))
    plan = formatted_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
