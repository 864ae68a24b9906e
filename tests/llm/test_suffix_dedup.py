import hashlib
import random
from collections import Counter
from itertools import groupby

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelmend.llm import jobs, suffix_dedup
from panelmend.llm.string_sort import multikey_quicksort, to_padded_matrix
from panelmend.llm.suffix_dedup import remove_repeats, deduplicate_substrings
from tests.llm.made_up import documents, generate_text, with_colliding_columns


def brute_force_dedup(
    texts: list[str | None], length: int
) -> list[tuple[tuple, bytes]]:
    contents = [(text or "").encode() for text in texts]
    counts = Counter(
        content[pos : pos + length]
        for content in contents
        for pos in range(len(content) - length + 1)
    )
    results = []
    for content in contents:
        duplicate_mask = bytearray(len(content))
        for pos in range(len(content) - length + 1):
            if counts[content[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = b"\1" * length
        runs = groupby(range(len(content)), duplicate_mask.__getitem__)
        duplicate_runs = [list(run) for is_duplicate, run in runs if is_duplicate]
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (tuple((run[0], run[-1] + 1) for run in duplicate_runs), kept_bytes)
        )
    return results


def assert_matches_brute_force(spark, rows, length=200, **options):
    deduped_df = remove_repeats(
        with_colliding_columns(documents(spark, rows)), length, **options
    )
    actual = [
        (r.doc_id, tuple(map(tuple, r.removed_spans)), r.kept_bytes)
        for r in deduped_df.collect()
    ]
    expected = zip(
        rows, brute_force_dedup([text for _, text in rows], length), strict=True
    )
    assert Counter(actual) == Counter(
        (doc_id, *result) for (doc_id, _), result in expected
    )


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=20).map(str.encode), min_size=1))
def test_multikey_quicksort_matches_builtin_sort(strings):
    order = multikey_quicksort(to_padded_matrix(pa.array(strings), 20)[0])
    assert [strings[index] for index in order] == sorted(strings)


def test_repeats_near_minimum_length_and_edge_cases(spark):
    passage = generate_text(0, 200)
    duplicate_text = generate_text(1, 60, "жа")
    rows = [
        (None, None),
        (1, ""),
        (2, "short"),
        (3, "short"),
        (4, "a" * 200),
        (5, "b" * 201),
    ]
    rows += [
        (6, duplicate_text),
        (6, duplicate_text),
        (6, generate_text(2, 80)),
        (None, generate_text(3, 50) * 2),
        (7, "\0" * 300),
    ]
    for n, (start, size) in enumerate([(0, 199), (250, 200), (500, 201), (750, 290)]):
        substring = passage[start : start + size]
        rows += [
            (10 + n, f"{generate_text(10 + n, 30)}<{substring}>"),
            (20 + n, f"[{substring}]{generate_text(20 + n, 9)}"),
        ]
    # Documents 30 and 31 concatenate to document 32, but matches never cross document boundaries.
    full_text = generate_text(4, 60)[:260]
    rows += [(30, full_text[:130]), (31, full_text[130:]), (32, full_text)]
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize("length", [1, 9, 14])
def test_dense_matches_across_many_small_buckets(spark, length):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", [3, 1], k=rng.randrange(60)))) for n in range(70)
    ]
    assert_matches_brute_force(spark, rows, length, bucket_suffixes=40)


def test_frequent_passage_is_compared_across_bucket_boundaries(spark):
    rng = random.Random(0)
    passage = generate_text(5, 40)[:34]

    def generate_context() -> str:
        return "".join(rng.choices("wxyz", k=8))

    rows = [(n, generate_context() + passage + generate_context()) for n in range(600)]
    assert_matches_brute_force(spark, rows, 40, bucket_suffixes=50)


def test_oversized_range_is_split_into_multiple_buckets(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "_MAX_RANGES", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(0)
    rows = [(n, "".join(rng.choices("a\0", [3, 1], k=50))) for n in range(60)]
    assert_matches_brute_force(session, rows, 16, bucket_suffixes=20)


def test_very_long_texts(spark):
    long_text = generate_text(6, 60_000)
    excerpts = long_text[200_000:290_000] + "!" + long_text[-200:]
    assert_matches_brute_force(spark, [(1, long_text), (2, excerpts), (3, "ab" * 9000)])


def test_deduplication_preserves_utf8_boundaries_and_other_columns(spark):
    passage = generate_text(7, 60)
    rows = [
        (1, f"one {passage}é!"),
        (2, f"two,{passage}è?"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = with_colliding_columns(documents(spark, rows))
    deduped_df = deduplicate_substrings(docs)
    assert deduped_df.columns == docs.columns
    assert {r.doc_id: r.text for r in deduped_df.collect()} == {
        1: "one !",
        2: "two,?",
        4: None,
        5: "",
    }


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    docs = jobs.read_corpus_table(spark, sample_dir).collect()
    expected = set()
    for doc, (spans, kept_bytes) in zip(
        docs, brute_force_dedup([d.text for d in docs], 200), strict=True
    ):
        size = len(doc.text.encode())
        digest = hashlib.sha256(kept_bytes).hexdigest()
        expected.add((doc.doc_id, size, size - len(kept_bytes), len(spans), digest))
    assert (
        set(map(tuple, jobs.remove_repeated_strings(spark, sample_dir).collect()))
        == expected
    )
