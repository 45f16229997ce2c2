"""Join narrow tables of per-document decisions back to the full documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import stage
from marketlens.dataflow.skew import lookup_join
from marketlens.functions.columns import unique_column_name


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same ``doc_id``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def join_decisions(
    docs: DataFrame, key: Column, decisions: DataFrame, how: str
) -> DataFrame:
    """Join ``docs`` to ``decisions``, matching the ``key`` expression to the ``key`` column of ``decisions``.

    The join key gets a temporary name to avoid colliding with columns in ``docs``. The texts are not
    shuffled if the measured size of ``decisions`` is small enough for a broadcast join.
    """
    key_col = unique_column_name("key", docs)
    staged_decisions = stage(decisions.withColumnRenamed("key", key_col), "decisions")
    return lookup_join(
        docs.withColumn(key_col, key), staged_decisions, [key_col], how
    ).drop(key_col)
