"""Allow or block URLs by rule, falling back to boosted trees on lexical features when no rule matches.

Uses only built-in DataFrame functions; no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.dataflow.scratch import stage
from marketlens.dataflow.skew import lookup_join
from marketlens.functions.columns import unique_column_name
from marketlens.llm.boosted_trees import N_BINS, BoostedTrees, binned

ALLOW, BLOCK = "allow", "block"
URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

N_FOLDS = 5
PRIOR_ROWS = (
    10  # Pseudo-count that smooths each suffix's block rate towards the overall rate.
)


class UrlRule(NamedTuple):
    """A rule matching URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Extract the text from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lower-cased. Empty if absent."""
    return F.translate(
        _extract_url_part(url, 1), ASCII_UPPERCASE, ASCII_UPPERCASE.lower()
    )


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each ``url``'s ``host`` and ``path``, plus the longest matching ``rule`` and its ``verdict`` (null if none).

    Block rules win ties. Existing columns with these four names are replaced. The rules are inlined
    into the query plan, which scales to a few hundred rules.
    """
    url = F.col("url")
    host = F.col("host")
    path = F.col("path")
    rule_matches = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.array(F.lit(rule.host + rule.path), F.lit(rule.verdict)),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
        )
    ]
    best_match = F.coalesce(*rule_matches, F.lit(None).cast("array<string>"))
    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def lexical_features(url: Column) -> dict[str, Column]:
    """Compute lexical URL features, each scaled so that its typical range spans the bins. Null is treated as empty."""
    url = F.coalesce(url, F.lit(""))
    host, length = extract_host(url), F.length(url)
    return {
        "length": 6 * F.log2(length + 1),
        "host_length": F.length(host),
        "host_depth": F.regexp_count(host, F.lit(r"[^.]+")),
        "host_hyphens": F.regexp_count(host, F.lit("-")),
        "path_depth": F.regexp_count(extract_path(url), F.lit("[^/]+")),
        "digit_ratio": N_BINS
        * F.try_divide(F.regexp_count(url, F.lit("[0-9]")), length),
        "entropy": 10 * _entropy(url),
        "n_parameters": F.regexp_count(_extract_url_part(url, 3), F.lit("[^&]+")),
    }


@dataclass(frozen=True)
class UrlClassifier:
    """Boosted-tree URL classifier. ``block_rates`` maps each suffix kind to a table of smoothed per-suffix rates.

    The rates use out-of-fold target encoding, so a URL's label never leaks into its own features.
    """

    block_rates: dict[str, DataFrame]
    overall_rate: float
    trees: BoostedTrees

    @classmethod
    def fit(
        cls, labelled: DataFrame, n_trees: int = 12, depth: int = 3
    ) -> "UrlClassifier":
        """Train on the (url, verdict) rows labelled allow or block. Rows are not deduplicated."""
        valid = labelled.filter(F.col("verdict").isin(ALLOW, BLOCK))
        examples = stage(
            valid.select("url", (F.col("verdict") == BLOCK).alias("label")),
            "labelled-urls",
        )
        overall_rate = examples.agg(
            (F.count_if("label") + 1) / (F.count("*") + 2)
        ).first()[0]
        rates = stage(_block_rates(examples, overall_rate), "suffix-rates")
        block_rates = {
            kind: rates.filter(F.col("kind") == kind).drop("kind")
            for kind in _extract_suffixes(F.col("url"))
        }
        trees = BoostedTrees.fit(
            _with_features(examples, "features", block_rates, overall_rate),
            n_trees,
            depth,
        )
        return cls(block_rates, overall_rate, trees)

    def transform(self, pages: DataFrame) -> DataFrame:
        """Add ``block_probability`` to every row, replacing any existing column of that name."""
        features_col = unique_column_name("features", pages)
        featurized = _with_features(
            pages, features_col, self.block_rates, self.overall_rate
        )
        return featurized.withColumn(
            "block_probability", self.trees.probability(F.col(features_col))
        ).drop(features_col)


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    classifier: UrlClassifier,
    threshold: float = 0.5,
) -> DataFrame:
    """Run ``apply_rules``, then block unmatched URLs whose ``block_probability`` exceeds ``threshold``.

    All rows are kept, including duplicates. Null and empty URLs are classified with an empty host and
    path, and long URLs are not truncated. A classifier trained without labels allows everything.
    """
    with_rules = apply_rules(classifier.transform(pages), rules)
    predicted_verdict = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(
        ALLOW
    )
    return with_rules.withColumn("verdict", F.coalesce("verdict", predicted_verdict))


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), URL_PATTERN, group)


def _entropy(text: Column) -> Column:
    """Compute the Shannon entropy of ``text`` in bits per character."""

    def entropy_term(p: Column) -> Column:
        return F.coalesce(-p * F.log2(p), F.lit(0.0))

    def relative_frequency(character: Column) -> Column:
        return 1 - F.try_divide(F.length(F.replace(text, character)), F.length(text))

    probabilities = F.transform(F.array_distinct(F.split(text, "")), relative_frequency)
    return F.aggregate(probabilities, F.lit(0.0), lambda acc, p: acc + entropy_term(p))


def _extract_suffixes(url: Column) -> dict[str, Column]:
    domains = {
        f"last_{n}_labels": F.substring_index(extract_host(url), ".", -n)
        for n in [1, 2, 3]
    }
    return domains | {
        "file_ending": F.regexp_extract(extract_path(url), r"\.([^./]*+)\z", 1)
    }


def _assign_fold(url: Column) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(url, F.lit(""))), N_FOLDS).cast("int")


def _block_rates(examples: DataFrame, overall_rate: float) -> DataFrame:
    url = F.col("url")
    suffixes = [
        F.struct(F.lit(kind).alias("kind"), suffix.alias("suffix"))
        for kind, suffix in _extract_suffixes(url).items()
    ]
    exploded = examples.select(
        "label", _assign_fold(url).alias("fold"), F.inline(F.array(*suffixes))
    )
    rates = [
        (F.count_if(is_out_of_fold & F.col("label")) + PRIOR_ROWS * overall_rate)
        / (F.count_if(is_out_of_fold) + PRIOR_ROWS)
        for is_out_of_fold in (F.col("fold") != fold for fold in range(N_FOLDS))
    ]
    return exploded.groupBy("kind", "suffix").agg(F.array(*rates).alias("rates"))


def _with_features(
    pages: DataFrame,
    output_col: str,
    block_rates: dict[str, DataFrame],
    overall_rate: float,
) -> DataFrame:
    url = F.col("url")
    join_key = unique_column_name("suffix", pages)
    rate_cols = {kind: unique_column_name(kind, pages) for kind in block_rates}
    for kind, suffix in _extract_suffixes(url).items():
        rates = block_rates[kind].toDF(join_key, rate_cols[kind])
        pages = lookup_join(
            pages.withColumn(join_key, suffix), rates, [join_key], "left"
        ).drop(join_key)
    scaled_rates = [
        N_BINS * F.coalesce(F.get(column, _assign_fold(url)), F.lit(overall_rate))
        for column in rate_cols.values()
    ]
    features = F.array(*map(binned, [*lexical_features(url).values(), *scaled_rates]))
    return pages.withColumn(output_col, features).drop(*rate_cols.values())
