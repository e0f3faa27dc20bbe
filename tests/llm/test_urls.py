import pytest
from pyspark.sql import functions as F

from reelrank.llm import jobs_sql
from reelrank.llm.recipe import URL_RULES
from reelrank.llm.tables import read_corpus_table
from reelrank.llm.urls import ALLOW, BLOCK, Rule, classify_urls
from reelrank.sources.tables import constant_table
from tests.llm.support import with_conflicting_columns
from tests.support import run_sql, collect_tuples

# All URLs in this module are synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http:///path",
    "HTTP://WWW.Example.ORG/es/a",
    "http://É.example.org/ES/",
    "http://example.org",
    "http://example.org?x=/es/",
    "http://example.org/en/12#/es/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://com/de/?u=http://example.org/es/",
    "http://a.com/de",
    "http://a.com/fr/\nx" + "/deep" * 50_000,
]


def test_hosts_paths_and_rules_match_reference_sql(spark, sample_dir):
    edge_cases = constant_table(
        spark, enumerate(EDGE_CASE_URLS, -100), "page_id long, url string"
    )
    pages = (
        read_corpus_table(spark, sample_dir, "pages")
        .select(*edge_cases.columns)
        .union(edge_cases)
    )
    expected = collect_tuples(
        run_sql(sample_dir, jobs_sql.LONGEST_URL_RULES, pages=pages.toArrow())
    )
    classified = collect_tuples(
        classify_urls(with_conflicting_columns(pages.union(pages)), URL_RULES)
    )
    assert (
        [row[:4] for row in classified[::2]]
        == [row[:4] for row in classified[1::2]]
        == expected
    )
    verdicts = {rule.host + rule.path: rule.verdict for rule in URL_RULES} | {
        None: ALLOW
    }
    assert all(verdict == verdicts[rule] for *_, rule, verdict, _, _ in classified)


def test_templates_propagate_labels_to_unlabelled_urls(spark):
    rows = [(f"a.test/tag/{name}/feed", True) for name in "abcdefghijkl"]
    rows += [(f"a.test/news/{n}.html", n == 0) for n in range(30)]
    rows += [(f"b.test/{shop}/cart/{n}", True) for shop in "xy" for n in range(4)]
    rows += [(f"b.test/{shop}/item/{n}", False) for shop in "xy" for n in range(4)]
    rows += [(f"c.test/few/{n}", True) for n in range(3)]
    expected = {
        "a.test/tag/new/feed": ("/tag/*/feed", BLOCK),
        "a.test/tag/kept/feed": ("/tag/*/feed", ALLOW),
        "a.test/news/977.html": ("/news/{n}.html", ALLOW),
        "b.test/x/cart/9": ("/*/cart/{n}", BLOCK),
        "b.test/y/item/9": ("/*/item/{n}", ALLOW),
        "c.test/few/9": ("/few/{n}", ALLOW),
        "d.test/tag/new/feed": ("/*/*/*", ALLOW),
    } | {f"e.test/{n}a3f09c1-77ab-4e0d": ("/{id}", ALLOW) for n in range(3)}
    rows += [(url, None) for url in expected]
    schema = "page_id string, url string, spam boolean"
    pages = constant_table(
        spark, [(url, f"http://{url}", is_spam) for url, is_spam in rows], schema
    )
    classified = classify_urls(
        pages, [Rule(ALLOW, "a.test", "/tag/kept/")], F.col("spam")
    ).collect()
    actual = {row.page_id: (row.template, row.verdict) for row in classified}
    assert {url: actual[url] for url in expected} == expected


def test_handles_empty_input_and_rejects_invalid_rule(spark):
    pages = constant_table(spark, [], "page_id long, url string")
    assert classify_urls(pages).isEmpty()
    with pytest.raises(ValueError):
        classify_urls(pages, [Rule("maybe", "test")])
