"""Tests for URL filtering. All URLs in this file are synthetic."""

import random

import pytest

from riskframe.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    UrlModel,
    classify_urls,
    train_url_model,
)
from tests.llm.support import (
    assert_no_python_udfs,
    collect_by_id,
    physical_plan,
    generate_text,
)
from tests.support import assert_rows_equal, make_df

PAGES = "page_id long, url string"
LABELLED = "url string, blocked boolean"
RULES = [
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "Example.com", "/de/"),
]


def labelled_urls(seeds: range) -> list[tuple[str, bool]]:
    def generate_example(seed: int) -> tuple[str, bool]:
        rng = random.Random(seed)
        topic = rng.choice(["casino", "garden", "news", "school"])
        path_segment = rng.choice(["pills", "casino", "a", "b"])
        return (
            f"https://{generate_text(seed, 1)}{topic}.test/{path_segment}/{seed}",
            topic == "casino" or path_segment == "pills",
        )

    return list(map(generate_example, seeds))


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "HTTP://WWW.Example.NET/en/A?x=/#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("http://example.net?/en/", "example.net", "", None, ALLOW),
        (
            "http://example.com/de/\nx",
            "example.com",
            "/de/\nx",
            "Example.com/de/",
            BLOCK,
        ),
        ("http://magnet/", "magnet", "/", None, ALLOW),
        ("x?y://É.net:80/go://b.net/", "É.net:80", "/go://b.net/", None, ALLOW),
        ("example.net/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
    ]
    classified_df = classify_urls(
        make_df(spark, enumerate(case[0] for case in cases), PAGES),
        UrlModel(-1.0),
        RULES,
    )
    assert_rows_equal(
        classified_df.drop("block_probability"),
        [(page_id, *case[1:]) for page_id, case in enumerate(cases)],
    )


def test_rule_length_ties_resolve_to_block_and_unknown_verdict_raises(spark):
    pages_df = make_df(spark, [(1, "http://a.b/x/")], PAGES)
    tied_rules = [UrlRule(ALLOW, "a.b", "/"), UrlRule(BLOCK, "b", "/x/")]
    assert classify_urls(pages_df, UrlModel(-1.0), tied_rules).first().verdict == BLOCK
    with pytest.raises(ValueError, match="verdict"):
        classify_urls(pages_df, UrlModel(0.0), [UrlRule("maybe", "b")])


def test_model_distinguishes_host_from_path_on_unseen_urls_without_udfs_or_shuffle(
    spark,
):
    train_rows = labelled_urls(range(900)) + [(None, True), ("http://a.test/", None)]
    model = train_url_model(
        make_df(spark, train_rows, LABELLED), max_examples=600, buckets=2**12
    )
    test_rows = labelled_urls(range(1000, 1300))
    rows = [
        *enumerate(url for url, _ in test_rows),
        (-1, "http://a.test/" + "é" * 200_000),
        (None, None),
        (None, None),
    ]
    classified_df = classify_urls(
        make_df(spark, rows, PAGES).selectExpr(
            "*", "1 AS host", "2 AS rule", "3 AS verdict"
        ),
        model,
    )
    rows_by_id = collect_by_id(classified_df)
    assert (
        sum(
            (rows_by_id[page_id]["verdict"] == BLOCK) == blocked
            for page_id, (_, blocked) in enumerate(test_rows)
        )
        >= 297
    )
    assert (
        classified_df.count() == len(rows)
        and 0 <= rows_by_id[-1]["block_probability"] <= 1
    )
    assert_no_python_udfs(classified_df)
    assert "Exchange" not in physical_plan(classified_df)


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], ALLOW), ([False, False], ALLOW), ([True, None], BLOCK)]
)
def test_single_class_or_missing_labels_yield_constant_verdict(spark, labels, verdict):
    model = train_url_model(
        make_df(spark, [("http://a.test/", label) for label in labels], LABELLED)
    )
    assert (
        classify_urls(make_df(spark, [(1, "http://b.test/")], PAGES), model)
        .first()
        .verdict
        == verdict
    )
    assert classify_urls(make_df(spark, [], PAGES), model).count() == 0
