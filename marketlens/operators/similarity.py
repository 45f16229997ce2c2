"""Similarity index containing every instrument's bitset and a search index over the ETFs."""

from dataclasses import dataclass
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.functions.bits import pack_bits
from marketlens.functions.columns import is_etf
from marketlens.operators.minhash import HASH_TABLES, with_signed_vector
from marketlens.schemas import INSTRUMENT_KEY
from marketlens.search.cells import CellIndex, build_index
from marketlens.search.metrics import Jaccard, MinHashJaccard

APPROXIMATE_DEPTH = (
    3.0  # In standard deviations; see ``CellIndex``. Gives about 99% recall.
)


class Search(StrEnum):
    """Search strategy. All report exact distances, but ``APPROXIMATE`` and ``MINHASH`` may miss a few matches.

    ``APPROXIMATE`` prunes cells that are unlikely to contain a match. ``MINHASH`` keeps only the pairs
    that collide in at least one hash table, which exactly reproduces MLlib's similarity join.
    """

    EXACT = "exact"
    APPROXIMATE = "approximate"
    MINHASH = "minhash"

    @property
    def metric(self) -> Jaccard:
        return MinHashJaccard(HASH_TABLES) if self is Search.MINHASH else Jaccard()

    @property
    def depth(self) -> float | None:
        return APPROXIMATE_DEPTH if self is Search.APPROXIMATE else None


def indexed_instruments(bitsets: DataFrame) -> DataFrame:
    """Materialize each instrument's ``bit_string`` and packed ``vector``.

    Empty bitsets are dropped because they have no meaningful Jaccard distance.
    """
    packed = bitsets.select(
        *INSTRUMENT_KEY, "bit_string", pack_bits(F.col("bit_string")).alias("vector")
    )
    return materialize(packed).filter(F.col("bit_string").contains("1"))


def etf_targets(instruments: DataFrame) -> DataFrame:
    return instruments.filter(is_etf()).select(F.col("ticker").alias("name"), "vector")


@dataclass(frozen=True)
class SimilarityIndex:
    """Instrument vectors and an ETF search index, built once and reused across portfolios."""

    instruments: DataFrame
    etfs: CellIndex

    @classmethod
    def build(cls, bitsets: DataFrame, strategy: Search = Search.EXACT) -> Self:
        """Build the index from (ticker, source, bit_string) rows."""
        instruments = indexed_instruments(bitsets)
        strategy = Search(strategy)
        if strategy is Search.MINHASH:
            instruments = with_signed_vector(instruments)
        return cls(
            instruments,
            build_index(etf_targets(instruments), strategy.metric, strategy.depth),
        )
