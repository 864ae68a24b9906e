"""Detect license names and notices in documents by diagonal voting, using only Spark SQL.

Document and template word n-grams are joined on their hashes. Each match votes for a diagonal: its
document position minus its template position. Insertions and deletions shift a notice's matches to
neighbouring diagonals, so those are merged. Each candidate span is then verified by counting the
template words that it matches exactly and in order.

The templates are broadcast, so only matches are shuffled, never document text.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    get,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from panelmend.llm.frames import document_key, checkpoint_and_cleanup
from panelmend.llm.license_templates import (
    BASE_PHRASES,
    ADDITIONAL_PHRASES,
    NOTICES,
    Template,
)
from panelmend.session import literal_table

NGRAM_SIZE = 3

# Templates with fewer words are treated as phrases and must match exactly.
NOTICE_WORDS = 10

# Fuzzy matching limits for notices: maximum consecutive words inserted or deleted, minimum score.
MAX_DRIFT = 8
MIN_SCORE = 0.6

# Limits the size of the broadcast table.
MAX_TEMPLATE_CHARS = 2_000_000

# Words are delimited by non-alphanumeric ASCII characters. The JVM matches a class of individual
# characters several times faster than a class of ranges.
_WORD_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = ADDITIONAL_PHRASES + NOTICES,
    base_phrases: Sequence[Template] = BASE_PHRASES,
) -> DataFrame:
    """Summarize each row's ``license_spans``, along with its ``doc_id`` and ``n_words``.

    ``n_base`` counts matches of ``base_phrases``, and ``first_word`` and ``last_word`` are their
    minimum and maximum start positions. ``base_labels`` lists their labels and ``labels`` those of
    all matches; both are distinct, sorted and comma-separated. ``score`` is the highest span score.

    Texts without a match, including null or empty ones, get null positions, empty labels and score
    0. Texts are never truncated. Duplicate rows are preserved, ``doc_id`` may be null, and other
    columns are ignored. Empty input returns an empty DataFrame.
    """

    def when_base_phrase(name: str) -> Column:
        return when(col("template") < len(base_phrases), col(name))

    def concat_distinct(labels: Column | str) -> Column:
        return array_join(sort_array(collect_set(labels)), ",")

    ngram_matches = checkpoint_and_cleanup(
        _match_ngrams_with_end_markers(docs, [*base_phrases, *templates])
    )
    span_stats = (
        _verify_spans(ngram_matches)
        .groupBy("key")
        .agg(
            count(when_base_phrase("start")).alias("n_base"),
            F.min(when_base_phrase("start")).alias("first_word"),
            F.max(when_base_phrase("start")).alias("last_word"),
            concat_distinct(when_base_phrase("label")).alias("base_labels"),
            concat_distinct("label").alias("labels"),
            F.max("score").alias("score"),
        )
    )
    end_markers = ngram_matches.filter(col("template").isNull())
    n_words = col("place").cast("bigint").alias("n_words")
    summary = end_markers.select("key", "key.doc_id", n_words).join(
        span_stats, "key", "left"
    )
    defaults = {
        "n_words": 0,
        "n_base": 0,
        "base_labels": "",
        "labels": "",
        "score": 0.0,
    }
    return summary.drop("key").fillna(defaults)


def license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = BASE_PHRASES + ADDITIONAL_PHRASES + NOTICES,
) -> DataFrame:
    """Find every span that matches a template, including overlapping spans of different templates.

    The output columns are ``key`` (the ``document_key``), the ``template`` index and ``label``, the
    zero-based word offsets ``start`` and ``stop``, and ``score``: the matched word count divided by
    the length of the template or the span, whichever is longer.
    """
    return _verify_spans(_match_ngrams_with_end_markers(docs, templates))


def _verify_spans(ngram_matches: DataFrame) -> DataFrame:
    hits = ngram_matches.filter(col("template").isNotNull())
    group_cols = ["key", "template", "label", "length", "width"]
    votes = (
        hits.repartition("key")
        .groupBy(*group_cols, (col("place") - col("template_place")).alias("diagonal"))
        .agg(collect_set(struct("place", "template_place")).alias("votes"))
    )

    is_notice = col("length") >= NOTICE_WORDS
    diagonal_window = Window.partitionBy("key", "template").orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(diagonal_window)
    bands = (
        votes.withColumn("is_apart", gap > when(is_notice, MAX_DRIFT).otherwise(0))
        .withColumn("band", count_if("is_apart").over(diagonal_window))
        .groupBy(*group_cols, "band")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )

    chains = bands.withColumn("chain", _chain_matches(col("votes"), col("width")))
    start = col("votes")[0]["place"]
    stop = col("chain.place") + col("width")
    spans = chains.withColumns(
        {
            "start": start.cast("bigint"),
            "stop": stop.cast("bigint"),
            "score": col("chain.matched") / greatest("length", stop - start),
        }
    )
    verified = spans.filter(col("score") >= when(is_notice, MIN_SCORE).otherwise(1.0))
    return verified.select("key", "template", "label", "start", "stop", "score")


def _match_ngrams_with_end_markers(
    docs: DataFrame, templates: Sequence[Template]
) -> DataFrame:
    """Join document and template n-grams on their hashes, comparing words to rule out collisions.

    Each text also emits an end marker: a row with a null template and its word count as ``place``.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_CHARS} characters"
        )
    rows = [(index, *template) for index, template in enumerate(templates)]
    templates_df = literal_table(
        docs.sparkSession, rows, "template int, label string, text string"
    )
    length = size(_tokenize())
    with_lengths = templates_df.withColumns(
        {"length": length, "own_width": least(length, lit(NGRAM_SIZE))}
    )
    widths = sorted(
        {NGRAM_SIZE, *(row[0] for row in with_lengths.select("own_width").collect())}
        - {0}
    )
    template_ngrams = _explode_ngrams(with_lengths, widths).filter(
        "width = own_width AND place + width <= length"
    )
    lookup = template_ngrams.drop("width").withColumnsRenamed(
        {name: f"template_{name}" for name in ("place", "gram", "hash")}
    )
    doc_ngrams = _explode_ngrams(
        docs.select(document_key().alias("key"), "text"), widths
    )
    same_words = (
        (col("width") <= n) | (col("gram")[str(n)] == col("template_gram")[str(n)])
        for n in range(NGRAM_SIZE)
    )
    same_hash = (col("width") == col("own_width")) & (
        col("hash") == col("template_hash")
    )
    joined = doc_ngrams.join(
        broadcast(lookup), reduce(operator.and_, same_words, same_hash), "left"
    )
    is_end_marker = col("gram")["0"].isNull() & (col("width") == NGRAM_SIZE)
    matches = joined.filter(col("template").isNotNull() | is_end_marker)
    return matches.select(
        "key", "place", "template", "label", "length", "width", "template_place"
    )


def _tokenize() -> Column:
    lowercased = translate(coalesce("text", lit("")), ascii_uppercase, ascii_lowercase)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _explode_ngrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Explode ``text`` into one row per ``place`` and ``width``, with its ``gram`` and ``hash``.

    The last position is one past the end of the text, and its n-gram contains only nulls.
    """
    other_cols = [name for name in texts.columns if name != "text"]
    shifted = (
        F.slice("words", n + 1, size("words")).alias(str(n)) for n in range(NGRAM_SIZE)
    )
    padded_words = array_append(_tokenize(), lit(None).cast("string"))
    ngrams = texts.select(*other_cols, padded_words.alias("words")).select(
        *other_cols, posexplode(arrays_zip(*shifted)).alias("place", "gram")
    )
    hashes = (
        xxhash64(*(col("gram")[str(n)] for n in range(width))) for width in widths
    )
    hashed = ngrams.select("*", posexplode(array(*hashes)).alias("width", "hash"))
    return hashed.withColumn("width", get(lit(list(widths)), col("width")))


def _chain_matches(votes: Column, width: Column) -> Column:
    """Chain hits that advance in both texts; return the last hit and the ``matched`` word count."""

    def make_state(
        position: Column, template_position: Column, n_matched: Column
    ) -> Column:
        fields = position.alias("place"), template_position.alias("template_place")
        return struct(*fields, n_matched.alias("matched"))

    def extend_chain(chain: Column, hit: Column) -> Column:
        n_new_words = least(
            width, *(hit[name] - chain[name] for name in ("place", "template_place"))
        )
        extended = make_state(
            hit["place"], hit["template_place"], chain["matched"] + n_new_words
        )
        return when(n_new_words > 0, extended).otherwise(chain)

    return aggregate(votes, make_state(-width, -width, lit(0)), extend_chain)
