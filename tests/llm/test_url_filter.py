"""Tests for URL filtering. All URLs are synthetic."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from newsloom.llm.queries import URL_RULES
from newsloom.llm.url_filter import ALLOW, BLOCK, UrlRule, apply_rules, classify_urls
from newsloom.llm.url_model import (
    END,
    START,
    UNSEEN_CHAR_PROBABILITY,
    fit_url_model,
    fit_platt_scaling,
)
from tests.llm.samples import (
    assert_clashing_columns_preserved,
    with_clashing_columns,
    words,
)


def pages(spark, urls):
    return spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")


def random_domain_name(rng, is_spam):
    return (
        "-".join(rng.choices(["win", "bet", "cash", "777", "free"], k=3))
        if is_spam
        else "".join(words(rng, 2))
    )


def log_likelihood(url, examples, order, min_count):
    def extract_ngrams(text):
        padded = START * order + text + END
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    counts_by_context = defaultdict(Counter)
    for context, symbol in (
        ngram for example in examples for ngram in extract_ngrams(example)
    ):
        for start in range(order + 1):
            counts_by_context[context[start:]][symbol] += 1
    total = 0.0
    for context, symbol in extract_ngrams(url):
        probability = UNSEEN_CHAR_PROBABILITY
        for counts in (
            counts_by_context[context[start:]] for start in range(order, -1, -1)
        ):
            if counts.total() >= min_count:
                probability = (counts[symbol] + len(counts) * probability) / (
                    counts.total() + len(counts)
                )
        total += math.log(probability)
    return total / (len(url) + 1)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.NET/en/Ä?x=/de/": (
            "www.example.net",
            "/en/Ä",
            "example.net/en/",
            ALLOW,
        ),
        "http://badexample.net/en/#top": ("badexample.net", "/en/", "net/", BLOCK),
        "http://example.net?q=/": ("example.net", "", None, None),
        "x://net/a://b\nc": ("net", "/a://b\nc", "net/", BLOCK),
        "http://Ä.org/FR/": ("Ä.org", "/FR/", None, None),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
        "example.net/de/": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(pages(spark, cases), URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert [tuple(row) for row in result_df.collect()] == list(cases.values())
    tied_rules = [UrlRule(ALLOW, "a.org", "/"), UrlRule(BLOCK, "org", "/xy")]
    assert (
        apply_rules(pages(spark, ["http://a.org/xy"]), tied_rules).first().verdict
        == BLOCK
    )


def test_log_likelihood_ratios_match_reference_implementation(spark, any_limits):
    rng = random.Random(0)
    examples = {
        (random_domain_name(rng, is_spam), is_spam) for is_spam in (True, False) * 40
    }
    training_df = spark.createDataFrame(
        [*examples, *examples, (None, True), ("x", None)],
        "address string, rejected boolean",
    )
    test_urls = [
        "",
        "win-bet",
        "kalemo",
        "日本👩.org",
        *(url for url, _ in sorted(examples)[:10]),
    ]
    scored_df = fit_url_model(training_df, order=3, min_context_count=2).score(
        pages(spark, test_urls), col("url")
    )
    urls_by_class = [
        [url for url, is_rejected in examples if is_rejected == label]
        for label in (True, False)
    ]
    for row in scored_df.collect():
        rejected_score, accepted_score = (
            log_likelihood(row.url, urls, 3, 2) for urls in urls_by_class
        )
        assert row.log_ratio == pytest.approx(rejected_score - accepted_score, abs=1e-8)


def test_platt_scaling_recovers_sigmoid_coefficients():
    scores = np.linspace(-3, 3, 61)
    positives = 10_000 / (1 + np.exp(1 - 2 * scores))
    coefficients = fit_platt_scaling(
        np.tile(scores, 2),
        np.repeat([1.0, 0.0], 61),
        np.r_[positives, 10_000 - positives],
    )
    assert coefficients == pytest.approx((2, -1), abs=0.01)


def test_model_generalizes_rules_to_unseen_hosts(spark):
    rng = random.Random(1)
    known_hosts = [
        (f"{random_domain_name(rng, is_spam)}.test", is_spam)
        for is_spam in (True, False) * 40
    ]
    unseen_hosts = [
        (f"{random_domain_name(rng, is_spam)}9.test", is_spam)
        for is_spam in (True, False) * 50
    ]
    rules = [
        UrlRule(BLOCK if is_spam else ALLOW, host) for host, is_spam in known_hosts
    ]
    urls = [
        f"https://{host}/{rng.randrange(999)}"
        for host, _ in known_hosts * 3 + unseen_hosts
    ]
    predictions = (
        classify_urls(pages(spark, urls), rules)
        .filter("rule IS NULL")
        .orderBy("page_id")
        .collect()
    )
    assert (
        np.mean(
            [
                (row.verdict == BLOCK) == is_spam
                for row, (_, is_spam) in zip(predictions, unseen_hosts, strict=True)
            ]
        )
        >= 0.97
    )


def test_handles_edge_case_rows(spark):
    urls = [None, "", "http://a.net/" + "é/" * 50_000, *["http://b.org/fr/1"] * 3]
    rows = classify_urls(
        with_clashing_columns(pages(spark, urls)).withColumn("host", lit(1)), URL_RULES
    ).collect()
    assert [row.verdict for row in sorted(rows)][2:] == [BLOCK, ALLOW, ALLOW, ALLOW]
    assert all(
        row.verdict in (ALLOW, BLOCK) and 0 <= row.reject_chance <= 1 for row in rows
    )
    assert_clashing_columns_preserved(rows)


def test_handles_empty_pages_or_rules(spark):
    assert classify_urls(pages(spark, []), URL_RULES).collect() == []
    row = classify_urls(pages(spark, ["http://a.org/"]), []).first()
    assert (row.rule, row.verdict, row.reject_chance) == (None, ALLOW, 0.5)
