import base64
import hashlib
import random
import sys
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelmend.llm import bpe, jobs
from panelmend.session import literal_table
from tests.llm.made_up import documents, generate_text, with_colliding_columns

EDGE_CASE_FRAGMENTS = [
    *"aAsé1٣'.,= \t\n\r\x0b\x0c\x1c\x85\xa0  　᠎“漢🙂\0",
    "'s",
    "'re",
    "the",
]


def encoded(vocabulary: bpe.Vocabulary, texts: list[str]) -> list[list[int]]:
    return bpe.codec_for(vocabulary).encode(pa.array(texts, pa.string())).to_pylist()


@settings(deadline=None, max_examples=60)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
        min_size=5,
    )
)
def test_edge_case_texts_match_tiktoken(vocabulary, public_encoder, texts):
    assert encoded(vocabulary, texts) == [
        public_encoder.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_unicode(vocabulary, public_encoder):
    chars = (chr(n) for n in [*range(0x3100), *range(0x3100, sys.maxunicode, 61)])
    texts = [
        f"a{c}'s {c} 1{c}"
        for c in chars
        if unicodedata.category(c) not in ("Cs", "Cn", "Co")
    ]
    assert encoded(vocabulary, texts) == [
        public_encoder.encode_ordinary(text) for text in texts
    ]


@pytest.mark.parametrize(
    "letters", ["a", "=", " ", "-=", "01", "the", "é漢", "abcdefgh"]
)
def test_long_words_match_tiktoken(vocabulary, public_encoder, letters):
    rng = random.Random(letters)
    lengths = (127, 128, 129, 191, 192, 193, 4001)
    texts = [
        prefix + "".join(rng.choices(letters, k=n))
        for n in lengths
        for prefix in ("", " ")
    ]
    assert encoded(vocabulary, texts) == [
        public_encoder.encode_ordinary(text) for text in texts
    ]


def test_cache_eviction_does_not_affect_encoding(
    vocabulary, public_encoder, monkeypatch
):
    monkeypatch.setattr(bpe, "_RECENT_BYTES", 2_000)
    for text in (generate_text(seed, 300) for seed in range(4)):
        assert encoded(vocabulary, [text]) == [public_encoder.encode_ordinary(text)]


def test_merges_leftmost_lowest_rank_pair_first(tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"bc", b"aa", b"ab", b"xyz"]
    lines = (
        b"%s %d\n" % (base64.b64encode(token), rank)
        for rank, token in enumerate(tokens)
    )
    (tmp_path / "ranks").write_bytes(b"".join(lines))
    token_ids = encoded(
        bpe.Vocabulary.load(tmp_path / "ranks"), ["aaa", "abc", "aab", "xyz"]
    )
    actual = [[tokens[token_id] for token_id in ids] for ids in token_ids]
    assert actual == [[b"aa", b"a"], [b"a", b"bc"], [b"aa", b"b"], [b"xyz"]]


def test_rejects_rank_file_with_missing_bytes(tmp_path):
    (tmp_path / "ranks").write_text("YQ== 0\n")
    with pytest.raises(ValueError, match="each byte"):
        bpe.Vocabulary.load(tmp_path / "ranks")


def test_edge_case_rows_round_trip(spark, vocabulary, public_encoder):
    rows = [
        (1, None),
        (None, ""),
        *[(2, "<|endoftext|>")] * 2,
        (3, generate_text(0, 200_000)),
    ]
    docs = with_colliding_columns(documents(spark, rows))
    encoded_df = docs.select("text", bpe.encode("text", vocabulary).alias("ids"))
    results = encoded_df.select("*", bpe.decode("ids", vocabulary)).collect()
    assert len(results) == len(rows)
    for text, ids, decoded in results:
        assert (ids, decoded) == (
            public_encoder.encode_ordinary(text or ""),
            (text or "").encode(),
        )
    assert documents(spark, []).select(bpe.encode("text", vocabulary)).collect() == []


def test_unknown_ids_decode_to_null(spark, vocabulary):
    rows = [(None,), ([],), ([64, 65],), ([64, None],), ([64, -1],), ([10**6],)]
    df = literal_table(spark, rows, "ids array<int>")
    decoded = [row[0] for row in df.select(bpe.decode("ids", vocabulary)).collect()]
    assert decoded == [b"", b"", b"ab", None, None, None]


def test_job_matches_tiktoken(spark, sample_dir, public_encoder):
    expected = set()
    for doc in jobs.read_corpus_table(spark, sample_dir).collect():
        ids = public_encoder.encode_ordinary(doc.text)
        contents = " ".join(map(str, ids)), doc.text
        digests = (hashlib.sha256(content.encode()).hexdigest() for content in contents)
        expected.add((doc.doc_id, len(ids), *digests))
    assert set(map(tuple, jobs.bpe_round_trip(spark, sample_dir).collect())) == expected
