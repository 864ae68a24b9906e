from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelmend.llm import jobs
from panelmend.llm.minhash import fingerprint_documents, near_duplicate_groups
from panelmend.llm.shingles import rolling_shingle_hashes
from panelmend.session import literal_table
from tests.llm.brute_force import connected_component_ids, shingles
from tests.llm.made_up import documents, edited, generate_text, with_colliding_columns


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right) if left or right else 1.0


def brute_force_clusters(rows: list[tuple]) -> Counter:
    ids = [doc_id for doc_id, _ in rows]
    sets = [set(shingles(text, 5)) for _, text in rows]
    cluster_ids = connected_component_ids(
        ids, lambda a, b: jaccard(sets[a], sets[b]) >= 0.8
    )
    return Counter(zip(ids, cluster_ids, strict=True))


def test_minhash_estimates_jaccard_similarity(spark):
    base = generate_text(0, 1000)
    long_text = generate_text(1, 180_000)
    pairs = [(base, edited(base, range(0, 1000, step))) for step in (3, 8, 15, 40, 200)]
    pairs += [(base, base.upper()), (None, ""), ("", base), ("two words", "two  words")]
    pairs += [(long_text, long_text[: len(long_text) // 2])]
    df = with_colliding_columns(
        literal_table(spark, pairs, "text string, other string")
    )
    results = fingerprint_documents(df, ["other"]).collect()
    assert len(results) == len(pairs)
    for row in results:
        exact = jaccard(set(shingles(row.text, 5)), set(shingles(row.other, 5)))
        assert row.near_other == pytest.approx(
            exact, abs=0 if exact in (0, 1) else 0.15
        )
        assert (row.fingerprint == row.other_fingerprint) == (row.near_other == 1)


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAb \n\x0b\x1c\xa0"), min_size=1), st.integers(1, 5)
)
def test_hashes_are_equal_iff_shingles_are_equal(texts, width):
    hashes, offsets = rolling_shingle_hashes(pa.array(texts, pa.string()), width)
    expected = [shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    all_shingles = [shingle for doc_shingles in expected for shingle in doc_shingles]
    assert (
        len(set(zip(hashes, all_shingles, strict=True)))
        == len(set(hashes))
        == len(set(all_shingles))
    )


def test_clusters_match_brute_force_on_edge_cases(spark):
    base = generate_text(2, 300)
    passage = generate_text(3, 100)
    boundary_text = generate_text(4, 104)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "Short"),
        (5, "short"),
        (None, generate_text(5, 30)),
    ]
    rows += [(6, base), (6, base), (None, base), (6, generate_text(6, 20_000))]
    # Jaccard similarity is exactly 0.8 for documents 7 and 8, and just below 0.8 for 7 and 9.
    rows += [
        (7, boundary_text),
        (8, boundary_text.rsplit(" ", 20)[0]),
        (9, boundary_text.split(" ", 21)[-1]),
    ]
    rows += [(100 + n, edited(base, range(0, 25 * n, 5))) for n in range(1, 10)]
    rows += [(200 + n, edited(base, [n, 299 - n], f"copy{n}")) for n in range(80)]
    rows += [
        (300 + n, f"{passage} {generate_text(100 + n, 8 + n // 2)}") for n in range(60)
    ]
    clusters = near_duplicate_groups(with_colliding_columns(documents(spark, rows)))
    assert Counter(map(tuple, clusters.collect())) == brute_force_clusters(rows)


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    assert fingerprint_documents(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark, sample_dir):
    rows = jobs.read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    clusters = jobs.minhash_groups(spark, sample_dir)
    assert Counter(map(tuple, clusters.collect())) == brute_force_clusters(rows)
