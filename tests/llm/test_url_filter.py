"""Tests for URL filtering. All hosts and pages are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from clickloom.llm import queries
from clickloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    is_low_quality_page,
)
from clickloom.relational import literal_rows
from tests.comparing import assert_matches_sql
from tests.llm.corpus import generate_text, with_conflicting_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?x=/en/",
    "HTTP://WWW.Example.COM/en/x#y",
    "http://www.example.com/EN/",
    "http://a.www.example.com/en/",
    "http://wwww.example.com/en/",
    "http://notexample.com/en/",
    "http://com/",
    "http://ÉXAMPLE.net/fr/\n/x",
    "http://example.net:80/es/",
    "http://example.net/es",
    "x?next=http://a.net/es/?u=http://b.com/",
    "http://deep.org" + "/a" * 5000,
]


def judge(spark, labelled_urls, rules=()):
    rows = [(page_id, *pair) for page_id, pair in enumerate(labelled_urls)]
    pages = literal_rows(spark, rows, "page_id bigint, url string, bad boolean")
    classified = classify_urls(
        with_conflicting_columns(pages), col("bad"), rules
    ).collect()
    assert len(classified) == len(rows)
    return {row.host + row.path: row for row in classified}


def get_template_and_verdict(row):
    return row.template, row.verdict


@pytest.fixture(scope="module")
def judged(spark):
    slugs = [generate_text(seed, 4).replace(" ", "-") for seed in range(40)]
    urls = [
        (f"http://a.org/{lang}/{section}/{slug}", section == "tag")
        for lang in ("en", "fr", "de")
        for section in ("news", "guide", "help", "tag")
        for slug in slugs[:6]
    ]
    urls += [(f"http://b.org/{n}.html", n > 2) for n in range(40)]
    urls += [(f"http://b.org/{slug}", False) for slug in slugs]
    urls += [(f"http://spam.org/{slug}", True) for slug in slugs]
    urls += [("http://once.org/x", True)] * 30 + [("http://c.org/en/tag/x", False)]
    unlabelled = [
        "a.org/es/tag/new",
        "a.org/es/news/new",
        "b.org/999.html",
        "b.org/new",
        "spam.org/a/b",
    ]
    urls += [
        (f"http://{url}", None)
        for url in (*unlabelled, "spam.org/ok/1", "new.org/", "a.org/*/<n>")
    ]
    return judge(spark, urls, [UrlRule(ALLOW, "spam.org", "/ok/")])


def test_similar_branches_merge_and_share_label_counts(judged):
    assert get_template_and_verdict(judged["a.org/es/tag/new"]) == ("/*/tag/*", BLOCK)
    assert get_template_and_verdict(judged["a.org/es/news/new"]) == ("/*/*/*", ALLOW)
    assert judged["c.org/en/tag/x"].verdict == ALLOW


def test_numbers_in_paths_use_numeric_wildcard(judged):
    assert get_template_and_verdict(judged["b.org/999.html"]) == ("/<n>.html", BLOCK)
    assert get_template_and_verdict(judged["b.org/new"]) == ("/*", ALLOW)


def test_purity_is_smoothed_with_host_and_global_priors(judged):
    global_prior = (18 + 37 + 40 + 1) / (72 + 80 + 40 + 2 + 5)
    host_prior = (37 + 5 * global_prior) / (80 + 5)
    assert judged["b.org/999.html"].purity == pytest.approx(
        (37 + 5 * host_prior) / (40 + 5)
    )
    assert judged["new.org/"].purity == pytest.approx(global_prior)
    assert judged["spam.org/a/b"].verdict == BLOCK
    assert judged["once.org/x"].verdict == ALLOW


def test_rules_override_template_verdict_and_block_on_ties(spark, judged):
    row = judged["spam.org/ok/1"]
    assert (row.rule, row.verdict, row.template_verdict) == (
        "spam.org/ok/",
        ALLOW,
        BLOCK,
    )
    tied_rules = [UrlRule(ALLOW, "org", "/"), UrlRule(BLOCK, "org", "/")]
    assert (
        judge(spark, [("http://a.org/", None)], tied_rules)["a.org/"].verdict == BLOCK
    )


def test_low_quality_branch_is_classified_separately_at_any_depth(spark):
    prefixes = {depth: f"deep-{depth}.org{'/a' * depth}" for depth in (7, 300)}
    urls = [
        (f"http://{prefix}/{section}/{'x' * length}", section == "spam")
        for prefix in prefixes.values()
        for section, n_pages in (("news", 30), ("spam", 20))
        for length in range(1, n_pages + 1)
    ]
    classified = judge(spark, urls)
    for depth, prefix in prefixes.items():
        assert get_template_and_verdict(classified[f"{prefix}/spam/x"]) == (
            "/*" * depth + "/spam/*",
            BLOCK,
        )
        assert get_template_and_verdict(classified[f"{prefix}/news/x"]) == (
            "/*" * (depth + 2),
            ALLOW,
        )


def test_empty_input_returns_no_verdicts(spark):
    assert judge(spark, []) == {}


def test_pages_are_labelled_by_their_visible_text(spark):
    text = generate_text(1)
    expected = {
        f"<script>casino('</p>')</script><!-- poker --><p id='pills'>{text} alphabets</p>": False,
        f"<p>{text} Casino!</p>": True,
        f"<p>{text.replace(' ', ' | ')}</p>": True,
        f"<p>short</p><style>{text}": True,
        None: None,
    }
    result = literal_rows(spark, zip(expected), "html string").select(
        "html", is_low_quality_page(col("html"))
    )
    assert dict(result.collect()) == expected


def test_url_filter_rules_match_reference_sql(spark, data_root, tmp_path):
    sample = pq.read_table(data_root / "sf0.01" / "pages.parquet")
    edge_case_rows = [
        {"page_id": -1 - i, "url": url} for i, url in enumerate(EDGE_CASE_URLS)
    ]
    pages = pa.concat_tables(
        [sample, pa.Table.from_pylist(edge_case_rows, sample.schema)]
    )
    pq.write_table(pages, tmp_path / "pages.parquet")

    result = queries.url_filter(spark, str(tmp_path))
    assert {row.verdict for row in result.collect()} == {ALLOW, BLOCK}
    rule_verdicts = result.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) verdict"
    )
    assert_matches_sql(
        rule_verdicts.toArrow(), queries.expected_sql("url_rules"), tmp_path
    )
