"""Tests for URL rules on hand-written cases and for boosted trees on held-out data. All URLs are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from pitlake.llm.boosting import fit_boosted_trees
from pitlake.llm.queries import URL_RULES, url_verdicts
from pitlake.llm.tables import read_table
from pitlake.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    label_urls,
    train_url_model,
)
from tests.comparing import get_final_plan, rows_of
from tests.llm.corpora import make_documents_df

LONG_PATH = "/es/" + "a.b/" * 50_000

# Each case is a URL followed by its expected host, path, rule and verdict under an untrained model.
CASES = [
    ("https://shop.COM/x", "shop.com", "/x", "com/", ALLOW),
    (
        "http://example.com/en/1?a=b/c#d",
        "example.com",
        "/en/1",
        "example.com/en/",
        BLOCK,
    ),
    ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", BLOCK),
    (
        "http://a.www.example.com/en/2",
        "a.www.example.com",
        "/en/2",
        "www.example.com/en/",
        ALLOW,
    ),
    ("http://badexample.com/en/", "badexample.com", "/en/", "com/", ALLOW),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
    ("http://example.com?q=/en/", "example.com", "", None, ALLOW),
    ("ftp://net/fr/http://x.com/", "net", "/fr/http://x.com/", "net/fr/", BLOCK),
    ("http://a.net:80/fr/", "a.net:80", "/fr/", None, ALLOW),
    ("http://É.NET/es/\n", "É.net", "/es/\n", "net/es/", BLOCK),
    (f"http://a.net{LONG_PATH}", "a.net", LONG_PATH, "net/es/", BLOCK),
    ("example.com/en/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]


def make_pages_df(spark, urls):
    return make_documents_df(
        spark, ((None, url) for url in urls), "page_id bigint, url string"
    )


def made_up_address(number: int) -> tuple[int, str, bool]:
    rng = random.Random(number)
    name = rng.choice(["news", "library", "garden", "city-council"])
    topic = rng.choice(["about", "blog/2024/may", "faq"])
    url_variants = [
        f"https://www.{name}.{rng.choice(['example', 'test'])}/{topic}",
        f"https://{name}.example/{topic}.html?page={rng.randrange(9)}",
        f"https://www.{name}.invalid/{topic}",
        f"http://{rng.getrandbits(60):x}.test/{rng.getrandbits(30)}",
        f"https://{name}.example/go?a=1&b={rng.randrange(99)}&c=x&d=y",
    ]
    variant_index = rng.randrange(len(url_variants))
    return number, url_variants[variant_index], variant_index > 1


def test_longest_matching_rule_takes_precedence(spark):
    untrained_model = train_url_model(
        spark.createDataFrame([("http://a.b/", None)], "url string, blocked boolean")
    )
    classified_df = classify_urls(
        make_pages_df(spark, (case[0] for case in CASES)), untrained_model, URL_RULES
    )
    assert rows_of(classified_df) == Counter((None, *case[1:], 0.5) for case in CASES)
    assert classify_urls(make_pages_df(spark, []), untrained_model).collect() == []


def test_labels_prefer_rules_over_spam_keywords_and_block_on_ties(spark):
    rules = [UrlRule(ALLOW, "a.test", "/"), UrlRule(BLOCK, "test", "/x/")]
    expected = {
        "http://a.test/x/": True,
        "http://spam.a.test/": False,
        "http://my-casino7/": True,
        "http://b/": False,
    }
    assert dict(label_urls(make_pages_df(spark, expected), rules).collect()) == expected


def test_classifies_held_out_urls_accurately(spark):
    edge_case_rows = [(None, case[0], True) for case in CASES]
    pages_df = make_documents_df(
        spark,
        [*map(made_up_address, range(1500)), *edge_case_rows],
        "page_id bigint, url string, blocked boolean",
    )
    model = train_url_model(
        pages_df.filter("page_id >= 500 OR page_id IS NULL"), trees=4
    )
    predictions = classify_urls(pages_df, model).collect()
    assert all(0 < row.block_probability < 1 for row in predictions)
    held_out = [row for row in predictions if row.page_id in range(500)]
    assert (
        sum(
            (row.verdict == BLOCK) == made_up_address(row.page_id)[2]
            for row in held_out
        )
        >= 495
    )


def test_boosted_stumps_outperform_single_stump(spark):
    grid_df = (
        spark.range(400)
        .selectExpr("id % 20 AS x", "id DIV 20 AS y")
        .withColumn("label", F.expr("x + y > 19"))
    )

    def compute_accuracy(num_trees: int) -> float:
        model = fit_boosted_trees(grid_df, ["x", "y"], trees=num_trees, depth=1, rate=1)
        return (
            grid_df.filter((model.probability() > 0.5) == F.col("label")).count() / 400
        )

    assert compute_accuracy(1) < 0.8 < 0.9 < compute_accuracy(8)


def test_report_classifies_every_page_without_python_udf(spark, sample_dir):
    report_df = url_verdicts(spark, sample_dir)
    assert rows_of(report_df, "page_id") == rows_of(
        read_table(spark, sample_dir, "pages"), "page_id"
    )
    valid_outcomes = {(rule.name, rule.verdict) for rule in URL_RULES} | {
        (None, ALLOW),
        (None, BLOCK),
    }
    counts = rows_of(report_df, "rule", "verdict")
    assert (
        counts.keys() <= valid_outcomes
        and 0 < counts[None, BLOCK] < counts[None, ALLOW] / 4
    )
    assert "Python" not in get_final_plan(report_df)
