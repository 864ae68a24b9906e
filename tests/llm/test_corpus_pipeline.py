from collections import Counter

import pytest

import corpus_pipeline
from panelmend.llm.mixing import MAX_EPOCHS
from tests.llm.made_up import (
    SYLLABLES,
    write_data_dir,
    documents,
    generate_text,
    with_colliding_columns,
)

PASSAGE = generate_text(900, 60)
CLEAN_DOCS = [
    (n, generate_text(n, 80 + n, lang), lang, f"s{n % 2}")
    for n, lang in enumerate([*SYLLABLES] * 8)
]
CLEAN_DOCS += [
    (None, generate_text(50, 90), None, None),
    (30, generate_text(51, 40_000), "ka", "s0"),
]
INVALID_DOCS = [
    (100, None, "ka", "s0"),
    (101, "", None, None),
    (102, "1234 ---", "ka", "s1"),
]
DUPLICATE_DOCS = [
    CLEAN_DOCS[0],
    (200, *CLEAN_DOCS[1][1:]),
    (201, CLEAN_DOCS[3][1].replace(" ", "  ", 3), "ka", "s1"),
]
SHARED_PASSAGE_DOCS = [
    (300, f"{generate_text(60, 70)}<{PASSAGE}>", "ka", "s0"),
    (301, f"[{PASSAGE}]{generate_text(61, 70)}", "ka", "s1"),
]


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Run the pipeline and return its input and each stage's persisted output, keyed by name."""
    base_dir = tmp_path_factory.mktemp("corpus")
    docs = with_colliding_columns(
        documents(
            spark, CLEAN_DOCS + INVALID_DOCS + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS
        )
    )
    corpus_pipeline.run(
        spark, write_data_dir(base_dir, documents=docs), str(base_dir / "out")
    )
    names = (name for name, _ in corpus_pipeline.STAGES)
    return {"input": docs} | {
        name: spark.read.parquet(f"{base_dir}/out/{name}") for name in names
    }


def collect_row_counts(df) -> Counter:
    return Counter(row[:4] for row in df.collect())


def test_filters_drop_only_invalid_and_duplicate_documents(run):
    assert collect_row_counts(run["language_id"]) == Counter(
        CLEAN_DOCS + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS
    )
    assert collect_row_counts(run["simhash_near_dedup"]) == Counter(
        CLEAN_DOCS + SHARED_PASSAGE_DOCS
    )


def test_removes_duplicate_passages(run):
    deduped_docs = [
        (doc_id, text.replace(PASSAGE, ""), *rest)
        for doc_id, text, *rest in SHARED_PASSAGE_DOCS
    ]
    assert collect_row_counts(run["suffix_array_dedup"]) == Counter(
        CLEAN_DOCS + deduped_docs
    )
    assert run["suffix_array_dedup"].filter("n_chars != length(text)").isEmpty()


def test_mixing_upsamples_whole_documents(run):
    mixed_counts = collect_row_counts(run["mix_sources"])
    assert set(mixed_counts) <= set(collect_row_counts(run["suffix_array_dedup"]))
    assert max(mixed_counts.values()) == MAX_EPOCHS


def test_every_mixed_row_is_encoded(run, public_encoder):
    encoded = run["bpe_encoding"].collect()
    mixed = run["mix_sources"].collect()
    expected = [
        (row.doc_id, *public_encoder.encode_ordinary(row.text)) for row in mixed
    ]
    assert Counter((row.doc_id, *row.token_ids) for row in encoded) == Counter(expected)
    assert all(
        row.round_trips and row.n_tokens == len(row.token_ids) for row in encoded
    )


def test_intermediate_stages_preserve_schema(run):
    *stage_dfs, _ = run.values()
    assert all(df.dtypes == run["input"].dtypes for df in stage_dfs)


def test_handles_empty_input(spark, tmp_path):
    data_dir = write_data_dir(tmp_path, documents=documents(spark, []))
    assert corpus_pipeline.run(spark, data_dir).count() == 0
