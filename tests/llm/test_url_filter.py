"""Tests for URL filtering. All URLs are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from marketlens.llm import queries
from marketlens.llm.boosted_trees import BoostedTrees
from marketlens.llm.url_filter import (
    UrlRule,
    UrlClassifier,
    apply_rules,
    classify_urls,
    lexical_features,
)
from marketlens.sources.tables import constant_table
from tests.llm.corpus import (
    ASCII_LOWER,
    index_by_id,
    random_text,
    read_rows,
    runs_python,
    with_clashing_columns,
)

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/no-scheme",
    "http://ORG/",
    "http://example.org",
    "http://notexample.org/es/",
    "http://a.Example.ORG/en/12?x=/es/#://y",
    "http://example.org/EN/1",
    "http://example.org:80/es/",
    "http://Ä.com/de/\nline",
    "x?next=ftp://b.com/fr/",
    "://?#",
    "http://long.com/de/" + "a1/" * 50_000,
    "http://ORG/",
]


def match_url_rules(url: str | None) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.translate(ASCII_LOWER), slash + path
    matches = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matches, key=lambda match: len(match[0]), default=(None, None)),
    )


def labelled_urls(spark, seed: int):
    rng, rows = random.Random(seed), []
    for name in random_text(300, seed).split():
        rows += [
            (
                f"https://www.{name}.{rng.choice(['org', 'com'])}/news/{name}.html",
                "allow",
            ),
            (f"https://{name}.com/shop/{name}?page={rng.randint(1, 9)}", "allow"),
            (f"https://www.{name}.top/news/{name}.html", "block"),
            (
                f"http://{name}.com/{rng.getrandbits(60)}?a=1&b=2&c={rng.getrandbits(20)}",
                "block",
            ),
        ]
    return constant_table(spark, rows, "url string, verdict string")


@pytest.fixture(scope="module")
def classifier(spark):
    return UrlClassifier.fit(labelled_urls(spark, seed=1), n_trees=3, depth=2)


def test_query_applies_rules_and_falls_back_to_classifier(spark, sample_tables_dir):
    result = queries.url_verdicts(spark, sample_tables_dir)
    verdicts = index_by_id(result, "page_id")
    pages = read_rows(sample_tables_dir, "pages")
    assert len(verdicts) == len(pages) and not runs_python(result)
    for page in pages:
        row, (*expected_fields, verdict) = verdicts[page["page_id"]], match_url_rules(
            page["url"]
        )
        assert list(row[1:5]) == [
            *expected_fields,
            verdict or ("block" if row.block_probability > 0.5 else "allow"),
        ]


def test_classifies_unseen_hosts_by_lexical_features_and_suffix(spark, classifier):
    predictions = classify_urls(
        labelled_urls(spark, seed=2).withColumnRenamed("verdict", "truth"),
        [],
        classifier,
    )
    assert (
        predictions.agg(
            F.avg((F.col("verdict") == F.col("truth")).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_handles_edge_case_urls(spark, classifier):
    pages = with_clashing_columns(
        constant_table(spark, enumerate(EDGE_CASE_URLS), "page_id long, url string")
    )
    verdicts = index_by_id(
        classify_urls(
            pages.withColumn("host", F.lit(1)), queries.URL_RULES, classifier
        ),
        "page_id",
    )
    for page_id, url in enumerate(EDGE_CASE_URLS):
        row, (*expected_fields, verdict) = verdicts[page_id], match_url_rules(url)
        assert [row.host, row.path, row.rule] == expected_fields
        assert row.verdict in ([verdict] if verdict else ["allow", "block"])
        assert 0 < row.block_probability < 1 and row.features == row.suffix == "extra"


def test_block_rule_takes_precedence_on_tie(spark):
    pages = constant_table(spark, [("http://a.org/x/",)], "url string")
    assert (
        apply_rules(
            pages, [UrlRule("allow", "a.org", "/"), UrlRule("block", "org", "/x/")]
        )
        .first()
        .verdict
        == "block"
    )


def test_allows_all_urls_without_training_labels(spark):
    pages = labelled_urls(spark, seed=1).limit(4)
    untrained = UrlClassifier.fit(pages.limit(0), n_trees=1, depth=1)
    assert {row.verdict for row in classify_urls(pages, [], untrained).collect()} == {
        "allow"
    }
    assert classify_urls(pages.limit(0), queries.URL_RULES, untrained).isEmpty()


def test_lexical_features_match_known_values(spark):
    def extract_features(url):
        return (
            spark.range(1)
            .select(*(v.alias(n) for n, v in lexical_features(F.lit(url)).items()))
            .first()
        )

    row = extract_features("http://a-b.c.de/x/12/?p=1&q#r&s&")
    assert (
        row.host_depth,
        row.host_hyphens,
        row.path_depth,
        row.n_parameters,
        row.digit_ratio,
    ) == (3, 1, 2, 2, 6)
    assert extract_features("aabc").entropy == pytest.approx(15)


def test_boosted_trees_learn_feature_interaction_regardless_of_partitioning(spark):
    rows = [([a, b], (a > 2) != (b > 6)) for a in range(10) for b in range(10)] * 5
    examples = constant_table(spark, rows, "features array<int>, label boolean")
    single_partition, multi_partition = (
        BoostedTrees.fit(examples.repartition(n), n_trees=2, depth=2) for n in [1, 5]
    )
    assert single_partition == multi_partition
    assert examples.filter(
        (single_partition.probability(F.col("features")) > 0.5) != F.col("label")
    ).isEmpty()
