"""Tests for URL allow/block rules and learned path templates, using synthetic sites."""

from __future__ import annotations

from string import ascii_lowercase

import pytest
from pyspark.sql.functions import col

from reelgrid.llm import jobs
from reelgrid.llm.settings import URL_RULES
from reelgrid.llm.statements import LISTED_URL_RULES_SQL
from reelgrid.llm.url_filter import Rule, TemplateConfig, filter_urls, looks_like_junk
from tests.llm.support import assert_shared_columns_match_sql, with_conflicting_columns
from tests.support import assert_rows_equal, get_data_dir, get_executed_plan


def _run_url_filter(spark, labelled_urls, rules=(), config=None):
    rows = [
        (i % 7 or None, url, is_junk) for i, (url, is_junk) in enumerate(labelled_urls)
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, bad boolean").coalesce(2)
    )
    return filter_urls(pages_df, col("bad"), rules, config)


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/A?x=/de/#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        (
            "x://example.com/de/?to=http://a.org/fr/",
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        ("://org/fr/\n", "org", "/fr/\n", "org/fr/", "allow"),
        ("http://a.net?/", "a.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://É.net:80/", "É.net:80", "/", None, "allow"),
        (
            "http://a.net/" + "a/" * 50_000,
            "a.net",
            "/" + "a/" * 50_000,
            "net/",
            "block",
        ),
        *[(url, "", "", None, "allow") for url in (None, None, "", "a.net/en/")],
    ]
    result = _run_url_filter(
        spark,
        [(case[0], None) for case in cases],
        URL_RULES,
        TemplateConfig(max_depth=2),
    )
    assert_rows_equal(
        result.select("host", "path", "rule", "verdict"), [case[1:] for case in cases]
    )


def test_merges_similar_branches_and_blocks_low_purity_templates(spark, either_size):
    def make_labelled_urls(
        path_format: str, num_pages: int, junk_interval: int | None, host: str = "shop"
    ) -> list[tuple]:
        urls = [
            f"http://{host}{path_format.format(i, ascii_lowercase[i % 26])}"
            for i in range(num_pages)
        ]
        return [
            (url, junk_interval and i % junk_interval == 0)
            for i, url in enumerate(urls)
        ]

    urls = (
        make_labelled_urls("/news/{}", 60, 10)
        + make_labelled_urls("/blog/{}", 60, 12)
        + make_labelled_urls("/help/{}", 60, 15)
    )
    urls += (
        make_labelled_urls("/tag/{1}", 20, 1)
        + make_labelled_urls("/tag/unlabelled{1}", 2, None)
        + make_labelled_urls("/tag/listed", 1, 1)
    )
    urls += make_labelled_urls("/tag/{1}", 20, 100, "other") + make_labelled_urls(
        "/one", 1, 1, "tiny"
    )
    urls += make_labelled_urls("/item/0123456789abcdef{}/a/b", 10, None, "deep")
    result = _run_url_filter(
        spark, urls, [Rule("allow", "shop", "/tag/listed")], TemplateConfig(max_depth=2)
    )
    assert_rows_equal(
        result.groupBy("host", "template", "verdict").count(),
        [
            ("shop", "/*/{n}", "allow", 180),
            ("shop", "/tag/*", "block", 22),
            ("shop", "/tag/*", "allow", 1),
            ("other", "/tag/*", "allow", 20),
            ("tiny", "/*", "allow", 1),
            ("deep", "/item/{id}/**", "allow", 10),
        ],
    )
    host_purity = (1 + 4 * 38 / 222) / 5
    assert result.filter("host = 'tiny'").first().purity == pytest.approx(
        (1 + 4 * host_purity) / 5
    )


def test_merges_outlier_branches_with_similar_junk_rates(spark):
    junk_counts = {"pills": 30, "bets": 29, "forum": 15, "docs": 0, "news": 1}
    urls = [
        (f"http://site/{section}/{i}", i < junk_count)
        for section, junk_count in junk_counts.items()
        for i in range(30)
    ]
    assert_rows_equal(
        _run_url_filter(spark, urls).groupBy("template", "verdict").count(),
        [
            ("/{worse}/{n}", "block", 60),
            ("/*/{n}", "allow", 30),
            ("/{better}/{n}", "allow", 60),
        ],
    )


def test_distinguishes_branches_at_any_depth(spark):
    prefix, deep_path = "/a/b/c/d/e/f/g", "/x" * 5000
    urls = [
        (f"http://site{prefix}/{section}/{i}", section == "pills")
        for section in ("pills", "docs")
        for i in range(30)
    ]
    urls += [(f"http://loop{deep_path}", None)] * 5 + [
        (f"http://rare{deep_path}/{leaf}", None) for leaf in "yz"
    ]
    assert_rows_equal(
        _run_url_filter(spark, urls).groupBy("template", "verdict").count(),
        [
            (prefix + "/pills/{n}", "block", 30),
            (prefix + "/docs/{n}", "allow", 30),
            (deep_path, "allow", 5),
            ("/*" * 5001, "allow", 2),
        ],
    )


def test_empty_input_returns_no_verdicts(spark):
    assert _run_url_filter(spark, [], URL_RULES).collect() == []


def test_junk_detection_uses_only_visible_text(spark):
    cases = [
        (
            "<!DOCTYPE html><style>*{}#a{}</style><SCRIPT>$$$</script><p>Plain &amp; simple words.</p>",
            False,
        ),
        ("<p>WIN!! cash$$$ now###</p>", True),
        ("<p> </p>", None),
        (None, None),
    ]
    pages_df = spark.createDataFrame(cases, ["html", "expected"])
    assert_rows_equal(pages_df.select("html", looks_like_junk(col("html"))), cases)


def test_job_matches_reference_sql_without_python_udfs(spark):
    result = jobs.url_verdicts(spark, get_data_dir("sf0.01"))
    assert_shared_columns_match_sql(result, LISTED_URL_RULES_SQL, "pages")
    assert not any(name in get_executed_plan(result) for name in ("Python", "Arrow"))
