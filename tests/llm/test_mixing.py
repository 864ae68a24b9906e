import re
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest

from panelmend.llm import jobs
from panelmend.llm.mixing import cyclic_weights, plan_mix
from panelmend.session import literal_table
from tests.llm.made_up import documents, generate_text, with_colliding_columns

SOURCES = ["hot"] * 6 + ["B", "a", "a", "é", "é", "é", "", None, None]
ROWS = [
    (n, generate_text(n, 5 + n % 20), None, SOURCES[n % len(SOURCES)])
    for n in range(600)
]
ROWS += [
    (700, None, None, "mute"),
    (701, " \n", None, "a"),
    (None, "no\xa0id", None, "a"),
    ROWS[0],
]


def count_tokens(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([5, 2, 1])))
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_meets_targets(report: list, rows: list) -> None:
    assert Counter(row[:2] for row in report) == Counter(
        (row[0], count_tokens(row[1])) for row in rows
    )
    by_source = defaultdict(list)
    for row in report:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    max_doc_size = max(row.size for row in report)
    for source, target in compute_expected_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (r.source_size, r.target) == (sizes[source], pytest.approx(target))
            for r in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 2 * max_doc_size
        epochs = {row.taken / row.size for row in source_rows if row.size}
        assert epochs <= {0, 1} or epochs <= {1, 2}
    assert (
        abs(sum(row.taken for row in report) - 1.5 * sum(sizes.values()))
        <= max_doc_size
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_colliding_columns(documents(spark, ROWS))


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, cyclic_weights(docs))


def test_sources_meet_token_targets_on_edge_cases(mix):
    assert_meets_targets(mix.report().collect(), ROWS)


def test_schedule_follows_weighted_fair_queuing(mix):
    targets = {row.queue.source: row.target for row in mix.sources.collect()}
    schedule = (
        mix.schedule.join(mix.entries, ["key", "queue"]).orderBy("position").collect()
    )
    cumulative_tokens = Counter()
    for row in schedule:
        cumulative_tokens[row.queue.source] += row.words
        assert row.finish == pytest.approx(
            cumulative_tokens[row.queue.source] / targets[row.queue.source]
        )
    assert [row.finish for row in schedule] == sorted(row.finish for row in schedule)
    assert [r.position for r in schedule] == [
        0,
        *accumulate(r.words for r in schedule[:-1]),
    ]


def test_mix_is_deterministic_and_repeats_rows_as_reported(spark, docs, mix):
    reordered_df = documents(spark, ROWS[::-1]).repartition(7)
    report = plan_mix(reordered_df, cyclic_weights(reordered_df)).report().collect()
    mixed_df = mix.apply(docs, position="training_order")
    assert mixed_df.columns == [*docs.columns, "training_order"]
    assert mix.apply(docs).columns == docs.columns
    expected = Counter(row.doc_id for row in report for _ in range(row.epochs))
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected


def test_samples_only_weighted_sources_without_truncating_long_texts(spark):
    rows = [
        (1, "word " * 300_000, None, "a"),
        (2, "x y", None, "b"),
        (3, "z", None, "unlisted"),
    ]
    weight_rows = [("a", 1.0), ("b", float("nan"))]
    weights = literal_table(spark, weight_rows, "source string, weight double")
    report = plan_mix(
        documents(spark, rows), weights, budget_share=9, max_epochs=3
    ).report()
    assert sorted(report.select("doc_id", "taken").collect()) == [
        (1, 900_000),
        (2, 0),
        (3, 0),
    ]


def test_empty_input(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, cyclic_weights(docs)).report().count() == 0


def test_job_meets_token_targets(spark, larger_sample_dir):
    rows = jobs.read_corpus_table(spark, larger_sample_dir).collect()
    assert_meets_targets(jobs.mix_sources(spark, larger_sample_dir).collect(), rows)
