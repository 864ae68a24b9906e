"""Jobs that run the corpus operators on a data directory's full tables with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from panelmend.llm import (
    bpe,
    language_id,
    licenses,
    minhash,
    mixing,
    neighbors,
    shards,
    simhash,
    suffix_dedup,
)
from panelmend.session import repartition_small_input
from panelmend.sources.outputs import open_output
from panelmend.sources.tables import resolve_table_path

# Vectors whose id is a multiple of this value are used as queries.
QUERY_ID_STEP = 50


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet table ``name``, repartitioning it if it is a single small file."""
    df = spark.read.parquet(
        str(resolve_table_path(spark, data_dir, name, formats=["parquet"]))
    )
    return repartition_small_input(df) if len(df.inputFiles()) == 1 else df


def mix_sources(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Plan a mix of all sources and report each document's sampled words and source target."""
    docs = read_corpus_table(spark, data_dir)
    return mixing.plan_mix(docs, mixing.cyclic_weights(docs), seed=seed).report()


def bpe_round_trip(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Encode and decode every document, and hash both the token ids and the decoded text."""
    vocabulary = bpe.Vocabulary.load(rank_file)
    docs = read_corpus_table(spark, data_dir)
    return docs.select(
        "doc_id", bpe.round_trip("text", vocabulary).alias("coded")
    ).select(
        "doc_id",
        size("coded.ids").cast("bigint").alias("n_tokens"),
        _sha256(array_join(col("coded.ids").cast("array<string>"), " ")).alias(
            "ids_sha256"
        ),
        _sha256(col("coded.decoded")).alias("decoded_sha256"),
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir)
    model = language_id.train_language_model(docs.filter(~is_held_out))
    predictions = language_id.identify_languages(docs, model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and report per-document deduplication statistics."""
    deduplicated = suffix_dedup.remove_repeats(read_corpus_table(spark, data_dir))
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        _sha256(col("kept_bytes")).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum id in each document's group of verified MinHash near duplicates."""
    return minhash.near_duplicate_groups(read_corpus_table(spark, data_dir))


def write_training_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rank_file: str | None = None,
    key: int = 0,
) -> DataFrame:
    """Write all documents to ``shards`` as token ids in training order, and return the index."""
    output = open_output(
        spark, output_dir, "write_training_shards", data_dir, ["documents"]
    )
    docs = read_corpus_table(spark, data_dir)
    vocabulary = bpe.Vocabulary.load(rank_file)
    return shards.write_shards(docs, str(output.root / "shards"), vocabulary, key=key)


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = neighbors.TOP_K
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for every fiftieth quantised embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", neighbors.quantize(col("embedding")).alias("vector")
    )
    return neighbors.top_k(
        vectors.filter(col("vec_id") % QUERY_ID_STEP == 0), vectors, k
    )


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect license names and notices in each document."""
    return licenses.scan_licenses(read_corpus_table(spark, data_dir))


def _sha256(content: Column) -> Column:
    return sha2(content, 256)
