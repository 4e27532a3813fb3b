"""Tests for URL filtering. All URLs are synthetic."""

import pytest

from tests.support import assert_rows_equal
from wardlens.llm.jobs import URL_RULES
from wardlens.llm.url_filter import Rule, TreeSettings, classify_urls


def test_longest_matching_rule_takes_precedence(table):
    expected = [
        (
            "https://WWW.Example.ORG/es/Ñ?q=/x#y",
            "www.example.org",
            "/es/Ñ",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        (
            "a/b://com/de/\nhttp://x.org/",
            "com",
            "/de/\nhttp://x.org/",
            "com/de/",
            "block",
        ),
        ("http://É.com/fr/", "É.com", "/fr/", "com/fr/", "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = table("url string", *[row[:1] for row in expected])
    classified_df = classify_urls(
        pages_df, table("url string, good boolean"), URL_RULES, TreeSettings(depth=2)
    )
    assert_rows_equal(classified_df.drop("template", "purity"), expected)


def test_templates_generalise_labels_to_new_pages(table, as_if_large):
    labelled = [
        (f"http://a.test/{section}/{n}.html", n % 10 > 0)
        for section in ("news", "sport")
        for n in range(40)
    ]
    labelled += [
        (f"http://a.test/tag/{'xyz'[n % 3] * (n + 1)}", n % 10 == 0) for n in range(40)
    ]
    labelled += [
        ("http://a.test/rare/1", False),
        ("http://once.test/tag/x", False),
        ("http://a.test/news/1", None),
    ]
    labelled += [
        (f"http://farm.test/p/{n * 0x9E3779B1:08x}af0", False) for n in range(25)
    ]
    labelled += [("http://good.test/", True)] * 100
    expected = [
        ("http://a.test/news/999/", "/*/{n}", "allow"),
        ("http://a.test/rare/2", "/*/{n}", "allow"),
        ("http://a.test/tag/unseen", "/tag/*", "block"),
        ("http://a.test/tag/vetted", "/tag/*", "allow"),
        ("http://once.test/tag/x", "/tag/x", "allow"),
        ("http://new.test/", "", "allow"),
        ("http://farm.test/p/123e4567-e89b-12d3-a456-426614174000", "/p/{id}", "block"),
    ]
    pages_df = table("url string", *[row[:1] for row in expected])
    classified_df = classify_urls(
        pages_df,
        table("url string, good boolean", *labelled),
        [Rule("allow", "a.test", "/tag/vet")],
    )
    rows = classified_df.collect()
    assert_rows_equal([(row.url, row.template, row.verdict) for row in rows], expected)
    host_purity = (76 + 10 * (176 + 10) / (247 + 10)) / (121 + 10)
    assert [row.purity for row in rows if row.template == "/tag/*"] == pytest.approx(
        [(4 + 10 * host_purity) / 50] * 2
    )


def test_blocks_low_purity_template_at_depth_seven(table):
    prefix = "/a/b/c/d/e/f"
    slugs = ["x" * length for length in range(1, 31)]
    labelled = [
        (f"http://a.test{prefix}/{section}/{slug}", section == "news")
        for section in ("spam", "news")
        for slug in slugs
    ]
    expected = [
        (f"http://a.test{prefix}/spam/unseen", f"{prefix}/spam/*", "block"),
        (f"http://a.test{prefix}/news/unseen", f"{prefix}/news/*", "allow"),
        ("http://a.test/a/b", "/a/b", "allow"),
        ("http://b.test" + "/on" * 500 + "/left/end", "/on" * 500 + "/*/end", "allow"),
        ("http://b.test" + "/on" * 500 + "/right", "/on" * 500 + "/*", "allow"),
    ]
    pages_df = table("url string", *[row[:1] for row in expected])
    classified_df = classify_urls(
        pages_df, table("url string, good boolean", *labelled)
    )
    assert_rows_equal(classified_df.select("url", "template", "verdict"), expected)


def test_rejects_unknown_verdict(table):
    with pytest.raises(ValueError, match="not deny"):
        classify_urls(
            table("url string"),
            table("url string, good boolean"),
            [Rule("deny", "test")],
        )
