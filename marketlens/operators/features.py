"""Build monthly return and volatility features, standardised across all instruments.

With M months in the data there are 2M features: every month's mean return, then every month's
volatility. Missing months are filled with 0. The statistics have six decimal places, so they are
stored as fixed-point integers (millionths). That makes their sums exact: scaling and bits don't depend
on partitioning, and a value equal to the mean is never classified as above it.
"""

from dataclasses import dataclass
from datetime import date
from math import sqrt
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import materialize
from marketlens.dataflow.skew import lookup_join
from marketlens.functions.bits import count_set_bits, to_bit_string
from marketlens.functions.columns import array_literal
from marketlens.operators.returns import MONTHLY_PLACES, monthly_statistics
from marketlens.schemas import INSTRUMENT_KEY
from marketlens.sources.tables import constant_table

FIXED_POINT_SCALE = 10**MONTHLY_PLACES
STATISTICS = {"mean": "monthly_mean_ret", "std": "monthly_std_ret"}
UNREACHABLE_THRESHOLD = 2**63 - 1

FEATURE_SCHEMA = (
    "feature_index int, feature_name string, year_month string, feature_mean double, feature_std double, "
    "bit_cutoff bigint, n_filled bigint"
)


class Feature(NamedTuple):
    feature_index: int
    feature_name: str
    year_month: str
    feature_mean: float
    feature_std: float
    bit_cutoff: (
        int  # Fixed-point (millionths); a value above it sets the feature's bit.
    )
    n_filled: int


def monthly_histories(returns: DataFrame) -> DataFrame:
    """Return one row per instrument, whose ``history`` maps each month with returns to its statistics."""
    values = [
        F.rint(F.col(column) * FIXED_POINT_SCALE).cast("bigint").alias(name)
        for name, column in STATISTICS.items()
    ]
    entries = F.collect_list(F.struct("year_month", F.struct(*values)))
    return (
        monthly_statistics(returns)
        .groupBy(*INSTRUMENT_KEY)
        .agg(F.map_from_entries(entries).alias("history"))
    )


@dataclass(frozen=True)
class FeatureSpace:
    """The month list and scaling statistics, with methods that build expressions over a ``history`` column."""

    features: tuple[Feature, ...]

    @classmethod
    def fit(cls, histories: DataFrame) -> Self:
        """Fit the scaling statistics, collecting one row per calendar month to the driver."""
        moments = []
        for name in STATISTICS:
            value = F.col("value")[name].cast("decimal(18, 0)")
            moments += [
                F.sum(value).alias(f"{name}_sum"),
                F.sum(value * value).alias(f"{name}_squares"),
            ]
        months = sorted(
            histories.select(F.posexplode("history"))
            .groupBy(F.col("key").alias("year_month"))
            .agg(
                F.count("*").alias("n_present"),
                F.count_if(F.col("pos") == 0).alias("n_first"),
                *moments,
            )
            .collect()
        )
        n_instruments = sum(month.n_first for month in months)
        feature_specs = [(name, month) for name in STATISTICS for month in months]
        return cls(
            tuple(
                _fit_feature(index, *spec, n_instruments)
                for index, spec in enumerate(feature_specs)
            )
        )

    @classmethod
    def from_frame(cls, features: DataFrame) -> Self:
        return cls(
            tuple(
                sorted(
                    Feature(*row) for row in features.select(*Feature._fields).collect()
                )
            )
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return constant_table(spark, self.features, FEATURE_SCHEMA)

    @property
    def months(self) -> list[str]:
        return sorted({feature.year_month for feature in self.features})

    @property
    def names(self) -> list[str]:
        return [feature.feature_name for feature in self.features]

    def aligned_history(self) -> Column:
        """Return the instrument's statistics aligned to ``months``, with null for missing months."""
        return F.transform(
            array_literal(self.months, "string"), lambda month: F.col("history")[month]
        )

    def raw_values(self) -> Column:
        return F.transform(self._millionths(), lambda value: value / FIXED_POINT_SCALE)

    def z_scores(self) -> Column:
        """Return each feature's z-score, or 0 for a feature with zero variance."""
        centred = F.zip_with(
            self.raw_values(),
            self._constants("feature_mean", "double"),
            lambda a, b: a - b,
        )
        std_devs = self._constants("feature_std", "double")
        return F.zip_with(
            centred, std_devs, lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
        )

    def above_average(self) -> Column:
        """Return whether each z-score is strictly above 0."""
        return F.zip_with(
            self._millionths(),
            self._constants("bit_cutoff", "bigint"),
            lambda a, b: a > b,
        )

    def _millionths(self) -> Column:
        values = F.concat(*[self.aligned_history()[name] for name in STATISTICS])
        return F.transform(values, lambda value: F.coalesce(value, F.lit(0)))

    def _constants(self, field: str, element_type: str) -> Column:
        return array_literal(
            (getattr(feature, field) for feature in self.features), element_type
        )


def _fit_feature(index: int, statistic: str, month: Row, n: int) -> Feature:
    value_sum = int(month[f"{statistic}_sum"])
    square_sum = int(month[f"{statistic}_squares"])
    variance_numerator = n * square_sum - value_sum**2
    return Feature(
        feature_index=index,
        feature_name=f"{statistic}_{month.year_month}",
        year_month=month.year_month,
        feature_mean=value_sum / (n * FIXED_POINT_SCALE),
        feature_std=(
            sqrt(variance_numerator / (n * (n - 1))) / FIXED_POINT_SCALE
            if variance_numerator
            else 0.0
        ),
        bit_cutoff=value_sum // n if variance_numerator else UNREACHABLE_THRESHOLD,
        n_filled=n - month.n_present,
    )


@dataclass(frozen=True)
class Universe:
    """All instruments with returns, and the feature space fitted to them.

    The returns are read once. Every view below is a projection of the materialized ``histories``.
    """

    histories: DataFrame
    space: FeatureSpace

    @classmethod
    def from_returns(cls, returns: DataFrame) -> Self:
        histories = materialize(monthly_histories(returns))
        return cls(histories, FeatureSpace.fit(histories))

    def before_month(self, day: date, instruments: DataFrame) -> Self:
        """Filter to ``instruments`` and to months before the month of ``day``, then refit the feature space."""
        earlier = F.map_filter("history", lambda month, _: month < f"{day:%Y-%m}")
        histories = lookup_join(
            self.histories, instruments, INSTRUMENT_KEY, "left_semi"
        ).withColumn("history", earlier)
        histories = materialize(histories.filter(F.size("history") > 0))
        return type(self)(histories, FeatureSpace.fit(histories))

    def wide_features(self) -> DataFrame:
        """Return unscaled features with one row per instrument and one column per feature."""
        values = self.histories.select(
            *INSTRUMENT_KEY, self.space.raw_values().alias("values")
        )
        columns = [
            f"values[{index}] AS `{name}`"
            for index, name in enumerate(self.space.names)
        ]
        return values.selectExpr(*INSTRUMENT_KEY, *columns)

    def long_features(self) -> DataFrame:
        """Return unscaled features with one row per instrument and feature."""
        values = F.posexplode(self.space.raw_values()).alias(
            "feature_index", "raw_value"
        )
        name = array_literal(self.space.names, "string")[F.col("feature_index")]
        return self.histories.select(*INSTRUMENT_KEY, values).select(
            *INSTRUMENT_KEY, "feature_index", name.alias("feature_name"), "raw_value"
        )

    def vectors(self) -> DataFrame:
        """Return each instrument's *behaviour vector*: its z-scores in feature order."""
        return self.histories.select(
            *INSTRUMENT_KEY, self.space.z_scores().alias("vector")
        )

    def behaviour_bits(self) -> DataFrame:
        """Return each instrument's ``bit_string``, with a 1 for every above-average feature."""
        return self._bit_table(self.space.above_average())

    def gain_bits(self) -> DataFrame:
        """Return each instrument's ``bit_string``, with a 1 for every month with a positive mean return."""
        return self._bit_table(
            F.transform(self.space.aligned_history(), lambda month: month["mean"] > 0)
        )

    def _bit_table(self, flags: Column) -> DataFrame:
        bits = self.histories.select(
            *INSTRUMENT_KEY, to_bit_string(flags).alias("bit_string")
        )
        with_counts = bits.withColumn("n_bits", count_set_bits(F.col("bit_string")))
        return with_counts.withColumn("is_indexed", F.col("n_bits") > 0)


def scaling_statistics(universe: Universe) -> DataFrame:
    """Return each feature's mean, standard deviation, and counts of zero-filled and above-average values."""
    above_counts = (
        universe.histories.select(
            F.posexplode(universe.space.above_average()).alias(
                "feature_index", "is_above"
            )
        )
        .groupBy("feature_index")
        .agg(F.count_if("is_above").alias("n_above"))
    )
    features = universe.space.to_frame(above_counts.sparkSession).drop(
        "year_month", "bit_cutoff"
    )
    return features.join(above_counts, "feature_index")


def filled_month_report(universe: Universe) -> DataFrame:
    """Report how many of each instrument's set bits come from zero-filled months.

    Instruments with the same missing months share these bits, which inflates their similarity.
    """
    space = universe.space
    is_filled = F.transform(space.aligned_history(), lambda month: month.isNull())
    filled_bits = F.zip_with(
        space.above_average(),
        F.concat(*[is_filled] * len(STATISTICS)),
        lambda a, b: a & b,
    )
    counts = universe.histories.select(
        *INSTRUMENT_KEY,
        F.size("history").alias("n_months"),
        (len(space.months) - F.size("history")).alias("n_filled_months"),
        F.size(F.array_remove(space.above_average(), False)).alias("n_bits"),
        F.size(F.array_remove(filled_bits, False)).alias("n_filled_bits"),
    )
    return counts.withColumn("filled_share", F.try_divide("n_filled_bits", "n_bits"))
