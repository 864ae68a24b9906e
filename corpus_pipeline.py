"""Filter, deduplicate, mix and tokenize a corpus of raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. Every stage accepts nulls in any column, texts of any
length, duplicate rows, extra columns of any name and empty input, for which it returns no rows.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from panelmend.llm import bpe, language_id, mixing, simhash, suffix_dedup
from panelmend.llm.jobs import read_corpus_table
from panelmend.session import build_session
from panelmend.sources.outputs import open_output


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop unidentified documents.

    Texts that are null or contain no letters are always dropped. With no labels, all are dropped.
    """
    return language_id.filter_by_language(docs, language_id.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster and drop duplicate rows."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate 200-byte substrings, dropping documents that contain nothing else."""
    deduplicated = suffix_dedup.deduplicate_substrings(docs)
    return deduplicated.withColumn("n_chars", length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0, 1 or 2 times to match the target source weights."""
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs)).apply(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and check that it round-trips, treating null as empty."""
    encoded = docs.withColumn("coded", bpe.round_trip("text", bpe.Vocabulary.load()))
    original_bytes = coalesce("text", lit("")).cast("binary")
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        col("coded.ids").alias("token_ids"),
        size("coded.ids").cast("bigint").alias("n_tokens"),
        (col("coded.decoded") == original_bytes).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_strings),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on the ``documents`` table in ``sf_dir``, writing each result as Parquet.

    Rerun with the same ``output_dir`` to resume after the last completed stage.
    """
    output = open_output(spark, output_dir, "corpus_pipeline", sf_dir, ["documents"])
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = output.table(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder with documents.parquet")
    parser.add_argument(
        "output_dir", help="folder for the results; name it again to resume"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.output_dir).show()
