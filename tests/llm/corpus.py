"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string
import zlib
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import constant_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = "key Salt size score n node row order copies group_size component features suffix rank part epoch"


def documents(
    spark: SparkSession, rows: list[tuple], n_partitions: int = 2
) -> DataFrame:
    """Create a DataFrame with ``DOCUMENTS_SCHEMA``. Rows may omit trailing fields."""
    return constant_table(spark, rows, DOCUMENTS_SCHEMA).repartition(n_partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES.split()})


def random_text(n_words: int, seed, alphabet: str = string.ascii_lowercase) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def words_of(text: str | None, word_pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(word_pattern, (text or "").translate(ASCII_LOWER))


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def read_rows(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(Path(tables_dir, f"{name}.parquet")).to_pylist()


def index_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def runs_python(df: DataFrame) -> bool:
    return re.search("Python|Pandas|Arrow", get_physical_plan(df)) is not None
