"""Tests for URL filter rules and the trained classifier. All URLs are synthetic."""

import random

import pytest

from martwright.llm.url_filter import ALLOW, BLOCK, fit_url_model, classify_urls
from tests.builders import collect_by_key, collect_sorted
from tests.llm.samples import LEXICON

RULES = {"org/": ALLOW, "example.org/es/": BLOCK, "example.org/en/1": BLOCK}
LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate labelled URLs. Every fifth is blocked and has a spam keyword in its host or path."""
    rng, rows = random.Random(seed), []
    for i in range(count):
        parts = rng.sample(LEXICON, 2)
        if blocked := i % 5 == 0:
            parts[i % 2] += rng.choice(["casino", "pills"])
        rows.append(("https://{}.example.net/{}".format(*parts), blocked))
    return rows


def make_pages(spark, rows):
    page_rows = [(*row, "extra", "extra") for row in rows]
    return spark.createDataFrame(
        page_rows, "page_id long, url string, host string, rule string"
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_urls(0, 500) * 2 + [
        (None, False),
        ("https://example.net/", None),
    ]
    return fit_url_model(
        spark.createDataFrame(rows, LABELLED_URL_SCHEMA), max_examples=400
    )


def test_classifies_held_out_urls_accurately(spark, model):
    urls, labels = zip(*generate_labelled_urls(1, 500))
    verdicts = collect_by_key(
        classify_urls(make_pages(spark, enumerate(urls)), model, {}),
        "page_id",
        "verdict",
    )
    assert sum((verdicts[n] == BLOCK) == label for n, label in enumerate(labels)) >= 490


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    long_path = "/" + "é" * 100_000
    cases = {
        "https://A.Example.ORG/es/X?q=/#f": (
            "a.example.org",
            "/es/X",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/10": (
            "example.org",
            "/en/10",
            "example.org/en/1",
            BLOCK,
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://casino.example.org/ES/pills": (
            "casino.example.org",
            "/ES/pills",
            "org/",
            ALLOW,
        ),
        "http://example.org?next=http://a/": ("example.org", "", None, ALLOW),
        "x://É.org" + long_path: ("É.org", long_path, "org/", ALLOW),
        "example.org/es/": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    classified_df = classify_urls(make_pages(spark, enumerate(cases)), model, RULES)
    actual = collect_by_key(classified_df, "page_id", "host", "path", "rule", "verdict")
    assert actual == dict(enumerate(cases.values()))


def test_handles_empty_tables_and_duplicate_rows(spark):
    empty_model = fit_url_model(spark.createDataFrame([], LABELLED_URL_SCHEMA))
    classified_df = classify_urls(
        make_pages(spark, [(None, None)] * 2), empty_model, RULES
    )
    assert collect_sorted(classified_df) == [(None, "", "", None, ALLOW, 0.5)] * 2
    assert classify_urls(make_pages(spark, []), empty_model, RULES).count() == 0
