"""Principal component analysis (PCA) of behaviour vectors."""

import numpy as np
from pyspark.ml.feature import PCA
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.functions.columns import array_literal
from marketlens.operators.features import Universe
from marketlens.schemas import INSTRUMENT_KEY
from marketlens.sources.tables import constant_table

MIN_VARIANCE = 1e-9
MAGNITUDE_TOLERANCE = 1e-12
SCORES_SCHEMA = (
    "ticker string, source string, component int, score double, explained_share double"
)


def principal_components(universe: Universe, n_components: int = 10) -> DataFrame:
    """Return each instrument's scores on the top principal components, numbered from 1.

    Component signs are arbitrary, so each is normalized to make its largest-magnitude loading positive.
    """
    total_variance = sum(feature.feature_std > 0 for feature in universe.space.features)
    if not total_variance:
        return constant_table(universe.histories.sparkSession, [], SCORES_SCHEMA)
    vectors = materialize(universe.vectors()).withColumn(
        "vector", array_to_vector(F.col("vector"))
    )
    model = PCA(
        k=min(n_components, total_variance), inputCol="vector", outputCol="scores"
    ).fit(vectors)

    variance_ratios = model.explainedVariance.toArray()
    n_retained = int((variance_ratios * total_variance >= MIN_VARIANCE).sum())
    signs = map(_sign_of_largest_entry, model.pc.toArray().T)
    scores = F.posexplode(
        F.slice(vector_to_array(F.col("scores")), 1, n_retained)
    ).alias("position", "score")
    position = F.col("position")
    return (
        model.transform(vectors)
        .select(*INSTRUMENT_KEY, scores)
        .select(
            *INSTRUMENT_KEY,
            (position + 1).alias("component"),
            (F.col("score") * array_literal(signs, "double")[position]).alias("score"),
            array_literal(variance_ratios, "double")[position].alias("explained_share"),
        )
    )


def _sign_of_largest_entry(direction: np.ndarray) -> float:
    """Return the sign of the largest-magnitude entry, breaking ties by lowest index."""
    magnitudes = np.abs(direction)
    return np.sign(
        direction[np.argmax(magnitudes >= magnitudes.max() - MAGNITUDE_TOLERANCE)]
    )
