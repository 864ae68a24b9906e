"""Language identification with a byte-level convolutional network trained on the corpus."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    struct,
    substring,
    when,
    xxhash64,
)

from panelmend.llm.batches import map_column
from panelmend.llm.byte_cnn import ByteCnn
from panelmend.session import literal_table

UNDETERMINED = "und"

# The product of these three limits bounds the size of the training sample.
MAX_LANGUAGES = 256
EXAMPLES_PER_LANGUAGE = 1_000
EXCERPT_CHARS = 1_024

STEPS_PER_LANGUAGE = 100

# Reject a text unless its predicted language is at least as likely as all others combined.
MIN_SCORE = 0.5

_LETTER_PATTERN = r"\p{L}"
# Oversample, because duplicates and texts without letters are dropped after sampling.
_OVERSAMPLING_FACTOR = 3
_HASH_RANGE = 1 << 52


@dataclass(frozen=True)
class LanguageModel:
    """A classifier for ``languages`` (in code point order); ``network`` is None if it is empty."""

    languages: tuple[str, ...]
    network: ByteCnn | None

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its mean probability over the full text.

        Ties resolve to the first language. Null texts and texts without letters get
        ``UNDETERMINED`` with score 0, as do all texts if the model is untrained.
        """
        valid_text = when(text.rlike(_LETTER_PATTERN), text)
        return map_column(
            self._predict_batch, "lang_pred string, score double", valid_text
        )

    def _predict_batch(self, texts: pa.Array) -> pa.Array:
        probabilities = np.zeros((len(texts), 1 + len(self.languages)))
        if self.network is not None:
            probabilities[:, 1:] = self.network.classify(texts)
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            probabilities.argmax(axis=1)
        )
        scores = probabilities.max(axis=1).round(5).clip(max=1.0)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def train_language_model(
    docs: DataFrame,
    examples_per_language: int = EXAMPLES_PER_LANGUAGE,
    excerpt_chars: int = EXCERPT_CHARS,
    seed: int = 0,
) -> LanguageModel:
    """Train a classifier on rows with a non-null ``lang`` and at least one letter in ``text``.

    The network is fitted on the driver using a bounded sample: for each of up to ``MAX_LANGUAGES``
    languages, at most ``examples_per_language`` distinct excerpts of ``excerpt_chars`` characters,
    each from a random offset in a random text. Sampling is hash-based, so the model does not depend
    on row order or partitioning, and duplicates count once.
    """
    labelled = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    counts = (
        docs.select("lang").dropna().groupBy("lang").count().take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    counts_df = literal_table(docs.sparkSession, counts, "lang string, n_rows bigint")

    sample_key = pmod(xxhash64(lit(seed), "doc_id", "text"), _HASH_RANGE) / _HASH_RANGE
    max_offset = greatest(length("text") - excerpt_chars, lit(0))
    start = pmod(xxhash64(lit(seed), "text"), max_offset + 1).cast("int") + 1
    lang_window = Window.partitionBy("lang").orderBy(
        xxhash64(lit(seed), "excerpt"), "excerpt"
    )
    examples = sorted(
        labelled.join(broadcast(counts_df), "lang")
        .filter(
            sample_key * col("n_rows") < _OVERSAMPLING_FACTOR * examples_per_language
        )
        .filter(col("text").rlike(_LETTER_PATTERN))
        .select("lang", substring("text", start, excerpt_chars).alias("excerpt"))
        .distinct()
        .withColumn("place", row_number().over(lang_window))
        .filter(col("place") <= examples_per_language)
        .collect()
    )
    if not examples:
        return LanguageModel((), None)
    languages = tuple(dict.fromkeys(row.lang for row in examples))
    labels = np.array([languages.index(row.lang) for row in examples])
    steps = STEPS_PER_LANGUAGE * len(languages)
    network = ByteCnn.train([row.excerpt for row in examples], labels, steps, seed)
    return LanguageModel(languages, network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, replacing any existing columns with those names.

    Predictions depend only on ``text``, which is never truncated, so duplicate rows get identical
    results and nulls in other columns have no effect. Empty input returns an empty DataFrame. See
    ``LanguageModel.predict`` for other edge cases.
    """
    predictions = docs.withColumn("lang_pred", model.predict(col("text")))
    fields = {name: col("lang_pred")[name] for name in ("lang_pred", "score")}
    return predictions.withColumns(fields)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return rows classified as one of ``languages`` (default: any trained language), unchanged."""
    allowed_langs = [
        lang for lang in languages or model.languages if lang != UNDETERMINED
    ]
    scored = docs.select(
        struct("*").alias("row"), model.predict(col("text")).alias("guess")
    )
    is_accepted = col("guess.lang_pred").isin(allowed_langs) & (
        col("guess.score") >= min_score
    )
    return scored.filter(is_accepted).select("row.*")
