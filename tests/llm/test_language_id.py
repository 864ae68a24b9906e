import zlib

import numpy as np
import pytest

from panelmend.llm import byte_cnn, jobs
from panelmend.llm.language_id import (
    MAX_LANGUAGES,
    identify_languages,
    filter_by_language,
    train_language_model,
)
from tests.llm.made_up import (
    SYLLABLES,
    write_data_dir,
    documents,
    generate_text,
    with_colliding_columns,
)

LABELLED = [
    (n, generate_text(n, 5 + 7 * n, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 15)
]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(90, None, "xx"), (91, "123", "xx"), (None, "no label")]
    return train_language_model(
        with_colliding_columns(documents(spark, LABELLED + invalid_rows))
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = byte_cnn.ByteCnn.untrained(3, rng)
    windows = rng.integers(
        257, size=(4, byte_cnn.WINDOW_BYTES + max(byte_cnn.FILTER_WIDTHS))
    )
    labels = np.array([0, 1, 2, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        perturbed = network._replace(
            **{name: (getattr(network, name) + delta).astype(np.float32)}
        )
        _, probabilities = perturbed._head(perturbed._strongest(windows))
        return -np.log(probabilities[np.arange(4), labels]).mean()

    for name, grad in network.gradient(windows, labels)._asdict().items():
        step = 0.002 * grad / np.linalg.norm(grad)
        finite_diff = (compute_loss(name, step) - compute_loss(name, -step)) / 0.004
        assert finite_diff == pytest.approx(np.linalg.norm(grad), rel=0.03), name


def test_predictions_for_edge_case_texts(spark, model):
    mixed_lang_text = (
        generate_text(1, 20_000, "ka") + " " + generate_text(2, 150_000, "ör")
    )
    expected = {
        None: "und",
        "": "und",
        "12 + 3\n": "und",
        "жаны": "жа",
        mixed_lang_text: "ör",
    }
    rows = [(None, text, "ka") for text in expected] + [(None, "жаны", "ka")]
    docs = with_colliding_columns(documents(spark, rows)).withColumnRenamed(
        "n_chars", "score"
    )
    predicted = identify_languages(docs, model).collect()
    assert model.languages == ("ka", "ör", "жа")
    assert [row.lang_pred for row in predicted] == [
        expected[text] for _, text, _ in rows
    ]
    assert all(
        0.5 < r.score <= 1 if r.lang_pred != "und" else r.score == 0 for r in predicted
    )
    assert identify_languages(documents(spark, []), model).count() == 0


def test_language_filter_returns_matching_rows_unchanged(spark, model):
    rows = [
        (1, generate_text(70, 40, "ka")),
        (2, generate_text(71, 40, "ör")),
        (3, "###"),
        (4, None),
    ]
    docs = with_colliding_columns(documents(spark, rows))
    assert filter_by_language(docs, model).collect() == docs.take(2)
    assert [
        row.doc_id for row in filter_by_language(docs, model, ["ör"]).collect()
    ] == [2]


def test_training_is_independent_of_row_order_and_partitioning(spark, model):
    retrained = train_language_model(documents(spark, LABELLED[::-1]).repartition(7))
    assert all(map(np.array_equal, retrained.network, model.network))


def test_predicts_undetermined_when_trained_without_labels(spark):
    docs = documents(spark, [(1, "words")])
    assert identify_languages(docs, train_language_model(docs)).first()[-2:] == (
        "und",
        0.0,
    )


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="different values"):
        train_language_model(
            documents(spark, [(n, "a", str(n)) for n in range(MAX_LANGUAGES + 1)])
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    rows = [
        (n, text, "hidden" if is_held_out(n) else lang) for n, text, lang in LABELLED
    ]
    predicted = jobs.identify_languages(
        spark, write_data_dir(tmp_path, documents=documents(spark, rows))
    )
    assert {row[:3] for row in predicted.collect()} == {
        (n, is_held_out(n), lang) for n, _, lang in LABELLED
    }


def test_held_out_accuracy(spark, larger_sample_dir):
    docs = jobs.read_corpus_table(spark, larger_sample_dir)
    predicted = jobs.identify_languages(spark, larger_sample_dir)
    held_out = predicted.filter("held_out").join(docs, "doc_id")
    is_correct = [row.lang == row.lang_pred for row in held_out.collect()]
    assert len(is_correct) > 200 and np.mean(is_correct) > 0.97
