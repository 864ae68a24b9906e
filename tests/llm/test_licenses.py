import re
from collections import Counter

import pytest

from panelmend.llm import jobs
from panelmend.llm.license_templates import NOTICES, Template
from panelmend.llm.licenses import MAX_TEMPLATE_CHARS, license_spans, scan_licenses
from tests.llm.brute_force import lowercase_ascii
from tests.llm.made_up import documents, generate_text, with_colliding_columns

LICENSE_PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}


def brute_force(doc_id: int | None, text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))
    matches = [
        (start, label)
        for label, phrase in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_range = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_range, ",".join(labels)


def test_base_phrases_match_brute_force_on_edge_cases(spark):
    texts = [None, "", "MIT", "mit license", "mit, a license"]
    texts += ["MIT_License;mit\nlicense mit mit license"]
    texts += [
        "admit license",
        "mit licensed",
        "mit\xa0license",
        "MİT license",
        "general public",
    ]
    texts += [f"Apache-License {generate_text(0, 100_000)} GNU General  Public License"]
    rows = [
        *enumerate(texts),
        (3, "mit license"),
        (3, "no name"),
        (None, "the apache license"),
    ]
    scanned = scan_licenses(with_colliding_columns(documents(spark, rows))).collect()
    assert Counter(row[:6] for row in scanned) == Counter(
        brute_force(*row) for row in rows
    )
    assert all(
        row.labels == row.base_labels and row.score == (row.n_base > 0)
        for row in scanned
    )


def test_adjacent_diagonals_merge_into_one_verified_span(spark):
    words = [f"w{n}" for n in range(40)]
    variants = {
        "exact": words,
        "edited": [
            *words[:10],
            "x",
            "y",
            *words[10:20],
            *words[23:30],
            "z",
            *words[31:],
        ],
        "twice": words * 2,
        "fragment": words[:20],
        "scattered": [*words[:20], *["x"] * 30, *words[20:]],
        "swapped": [
            w for n in range(0, 40, 8) for w in words[n + 4 : n + 8] + words[n : n + 4]
        ],
    }
    rows = enumerate(
        " ".join(["before", *variant, "after"]) for variant in variants.values()
    )
    spans = license_spans(documents(spark, rows), [Template("own", " ".join(words))])
    assert sorted(spans.select("key.doc_id", "start", "stop", "score").collect()) == [
        (0, 1, 41, 1.0),
        (1, 1, 40, 36 / 40),
        (2, 1, 41, 1.0),
        (2, 41, 81, 1.0),
    ]


def test_edited_notices_and_additional_phrases_add_labels(spark):
    def perturb_text(text: str) -> str:
        words = text.upper().split()
        return "\n# ".join([*words[:12], "also", *words[12:20], *words[21:]])

    texts = [
        f"{generate_text(n, 30)} {perturb_text(notice.text)}"
        for n, notice in enumerate(NOTICES)
    ]
    texts.append("Licensed under CC BY-NC 4.0 or the MIT License. All rights reserved.")
    *notice_rows, phrase_row = sorted(
        scan_licenses(documents(spark, enumerate(texts))).collect()
    )
    assert [row.labels for row in notice_rows] == [notice.label for notice in NOTICES]
    assert all(0.8 < row.score <= 1 for row in notice_rows)
    assert (phrase_row.base_labels, phrase_row.labels) == (
        "mit",
        "all-rights-reserved,cc-by-nc,mit",
    )


def test_single_word_and_empty_templates(spark):
    templates = [Template("one", "Unlicense"), Template("none", "...")]
    spans = license_spans(documents(spark, [(1, "the unlicense")]), templates)
    assert spans.select("label", "start", "stop").collect() == [("one", 1, 2)]


def test_rejects_templates_over_broadcast_size_limit(spark):
    with pytest.raises(ValueError, match="characters"):
        license_spans(
            documents(spark, []), [Template("huge", "a" * (MAX_TEMPLATE_CHARS + 1))]
        )


def test_empty_input(spark):
    assert scan_licenses(documents(spark, [])).count() == 0


def test_job_matches_brute_force(spark, larger_sample_dir):
    rows = (
        jobs.read_corpus_table(spark, larger_sample_dir)
        .select("doc_id", "text")
        .collect()
    )
    scanned = jobs.scan_licenses(spark, larger_sample_dir).collect()
    assert {row[:6] for row in scanned} == {brute_force(*row) for row in rows}
    assert any(row.n_base for row in scanned)
    assert all(
        {*r.base_labels.split(",")} <= {"", *r.labels.split(",")} for r in scanned
    )
