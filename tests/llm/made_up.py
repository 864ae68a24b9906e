"""Synthetic documents for tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from panelmend.session import literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "ka": ("ka", "ki", "ku", "ta", "to", "mi", "na", "ro", "shi", "yo"),
    "ör": ("ör", "sch", "ung", "ei", "pf", "keit", "ber", "zü", "lich", "st"),
    "жа": ("жа", "ны", "ко", "ли", "ст", "ва", "ем", "ру", "де", "по"),
}

# Names that collide with the operators' internal columns or require quoting.
COLLIDING_NAMES = (
    *(
        "key",
        "_key",
        "_KEY_",
        "_spans",
        "_place",
        "_queue",
        "_position",
        "row",
        "guess",
        "count",
    ),
    *(
        "root",
        "node",
        "size",
        "start",
        "words",
        "weight",
        "place",
        "block",
        "a.b",
        "a `b",
    ),
)


def generate_text(seed: int, n_words: int, lang: str = "ka") -> str:
    rng = random.Random(f"{seed} {lang}")
    syllable_counts = (rng.randint(1, 4) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def edited(text: str, positions: Iterable[int], prefix: str = "edit") -> str:
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` rows with optional ``lang`` and ``source``."""
    padded_rows = [
        (*(*row, None, None)[:4], row[1] and len(row[1]) or None) for row in rows
    ]
    return literal_table(spark, padded_rows, DOCUMENT_SCHEMA)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("kept").alias(name) for name in COLLIDING_NAMES))


def write_data_dir(data_dir: Path, **tables: DataFrame) -> str:
    for name, table in tables.items():
        table.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)
