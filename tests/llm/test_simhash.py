import random
from collections import Counter
from itertools import combinations, pairwise

import pytest
import xxhash

from panelmend.llm import jobs, simhash
from panelmend.llm.components import connected_components
from panelmend.session import literal_table
from tests.llm.brute_force import connected_component_ids, shingles
from tests.llm.made_up import documents, edited, generate_text, with_colliding_columns


def brute_force_clusters(rows: list[tuple]) -> Counter:
    fingerprints = []
    for _, text in rows:
        hashes = [
            xxhash.xxh64(shingle.encode(), seed=42).intdigest()
            for shingle in shingles(text, 3)
        ]
        bit_columns = zip(*(f"{value:064b}" for value in hashes), strict=True)
        bits = "".join(
            str(int(2 * column.count("1") > len(hashes))) for column in bit_columns
        )
        fingerprints.append(int(bits or "0", 2))
    ids = [doc_id for doc_id, _ in rows]
    cluster_ids = connected_component_ids(
        ids, lambda a, b: (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    )
    return Counter(zip(ids, fingerprints, cluster_ids, strict=True))


def test_clusters_match_brute_force_on_edge_cases(spark):
    base = generate_text(0, 900)
    rows = list(
        enumerate([None, "", " \t\n", "One", "oNE", "É a\x0bb\xa0c", "a b"], start=1)
    )
    rows += [
        (8, base),
        (8, base),
        (None, base),
        (None, generate_text(1, 50)),
        (8, generate_text(2, 170_000)),
    ]
    rows += [(20 + n, edited(base, range(0, 40 * n, 40))) for n in range(15)]
    clusters = simhash.near_duplicate_groups(
        with_colliding_columns(documents(spark, rows))
    ).collect()
    assert Counter(
        (doc_id, value % 2**64, cluster_id) for doc_id, value, cluster_id in clusters
    ) == brute_force_clusters(rows)


@pytest.mark.parametrize(
    ("max_distance", "crowded"), [(0, 4), (1, 4), (2, 1), (2, 10**6), (3, 4)]
)
def test_finds_all_pairs_within_hamming_distance(spark, max_distance, crowded):
    rng = random.Random(max_distance)
    base_hashes = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = [rng.sample(range(64), size) for size in range(5) for _ in range(60)]
    bit_flips += combinations(range(3, 64, 8), 2)
    fingerprints = {
        base ^ sum(1 << bit for bit in bits)
        for base in base_hashes
        for bits in bit_flips
    }
    signed = sorted(value - 2**63 for value in fingerprints)
    df = literal_table(spark, [(value,) for value in signed * 2], "fingerprint bigint")
    actual = set(
        map(tuple, simhash.find_hamming_pairs(df, max_distance, crowded).collect())
    )
    pairs = combinations(signed, 2)
    assert actual == {
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def test_connected_components_handles_long_paths_and_high_degree_nodes(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((n, 300) for n in range(100, 300)),
        (7, 7),
        (500, 500),
        (None, 501),
    ]
    actual = connected_components(
        literal_table(spark, edges * 2, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == [
        *((n, 0) for n in range(1, 60)),
        *((n, 100) for n in range(101, 301)),
    ]


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a, text_b, text_c = (generate_text(seed, 100) for seed in range(3))
    rows = [
        (None, text_a),
        (9, text_a.upper()),
        (5, text_a),
        (5, text_a),
        (5, text_a, "ka"),
        (None, text_b),
    ]
    docs = with_colliding_columns(
        documents(spark, [*rows, (5, text_c), (7, None), (8, "")])
    )
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    expected = [(5, text_a), (None, text_b), (5, text_c), (7, None)]
    assert Counter((row.doc_id, row.text) for row in deduped_df.collect()) == Counter(
        expected
    )


def test_empty_input(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, sample_dir):
    rows = jobs.read_corpus_table(spark, sample_dir).select("doc_id", "text").collect()
    expected = {
        (doc_id, f"{value:016x}", cluster_id)
        for doc_id, value, cluster_id in brute_force_clusters(rows)
    }
    assert set(map(tuple, jobs.simhash_groups(spark, sample_dir).collect())) == expected
