"""Test URL parsing, rule matching and the template tree on synthetic sites."""

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from assaymill.llm.queries import URL_RULES
from assaymill.llm.url_templates import TreeSettings, classify_urls
from tests.llm.samples import collect_sorted_rows, table, with_conflicting_columns


def classify_labelled_urls(spark, labelled_urls, rules=(), depth=3):
    rows = [(n, *row) for n, row in enumerate(labelled_urls)]
    pages_df = table(spark, rows, page_id=pa.int64(), url=pa.string(), spam=pa.bool_())
    return classify_urls(
        with_conflicting_columns(pages_df),
        col("spam"),
        rules,
        TreeSettings(depth=depth),
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "http://A.Example.ORG/es/x?q#f": ("a.example.org", "/es/x", "example.org/es/"),
        "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/"),
        "http://example.org/ES/": ("example.org", "/ES/", "org/"),
        "http://com/de/a://b.org/": ("com", "/de/a://b.org/", "com/de/"),
        "http://example.org?/es/": ("example.org", "", None),
        "http://É.org:80/\nx": ("É.org:80", "/\nx", None),
        "http://a.net" + "/deep" * 5000: ("a.net", "/deep" * 5000, None),
        "example.org/es/": ("", "", None),
        "": ("", "", None),
        None: ("", "", None),
    }
    actual = collect_sorted_rows(
        classify_labelled_urls(
            spark, [(url, None) for url in expected], URL_RULES, depth=2
        )
    )
    assert [row[1:4] for row in actual] == list(expected.values())
    assert [row[0] for row in actual if row[4] == "block"] == [0, 1, 4]
    assert {row[4] for row in actual} == {"allow", "block"}


def test_templates_generalise_merge_and_block_spam(spark):
    def make_site_urls(pattern, n_pages, is_spam):
        names = [a + b for a in "ghijklmn" for b in "ghijklmn"]
        return [
            ("http://" + pattern.format(n=k, name=names[k]), is_spam)
            for k in range(n_pages)
        ]

    expected_by_url = {
        "a.net/unseen/ads/77": ("block", "/*/ads/{n}", 31 / 32),
        "a.net/unseen/posts/77": ("allow", "/*/posts/{n}", 1 / 32),
        "b.net/pills/77": ("block", "/*/{n}", 25 / 26),
        "b.net/unlabelled/77": ("allow", "/unlabelled/{n}", 0.5),
        "c.net/once/77": ("allow", "/*/*", 2 / 3),
        "d.net/x/0123456789abcdef0123": ("allow", "/x/{id}", 1 / 8),
    }
    urls = [
        *((f"http://{url}", None) for url in expected_by_url),
        *make_site_urls("a.net/{name}/ads/{n}", 30, True),
        *make_site_urls("a.net/{name}/posts/{n}", 30, False),
        *make_site_urls("b.net/pills/{n}", 12, True),
        *make_site_urls("b.net/bets/7", 12, True),
        *make_site_urls("b.net/unlabelled/{n}", 12, None),
        *make_site_urls("c.net/once/{n}", 1, True),
        *make_site_urls("d.net/x/ffffffffffffffff{n}", 6, False),
    ]
    actual = collect_sorted_rows(classify_labelled_urls(spark, urls))
    assert len(actual) == len(urls)
    for row, expected in zip(actual, expected_by_url.values()):
        assert row[4:] == pytest.approx(expected)


def test_empty_table_has_no_classifications(spark):
    assert classify_labelled_urls(spark, []).isEmpty()
