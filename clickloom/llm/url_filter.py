"""URL classification by explicit rules, falling back to path templates learned from labelled pages.

A tree of path templates is built for each host, one segment at a time. Numbers and identifiers are
normalized to wildcards. At each node, branches with too few labelled pages are treated as variable
and collapse to `*`, as do branches whose bad-page rate is statistically similar to their siblings';
their subtrees are merged. A template is blocked if its smoothed bad-page rate is high.

The tree is as deep as the paths, but only levels with an outlier branch require a pass. Each pass
runs a few aggregations over distinct normalized paths, so no task has to hold an entire host.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    lower,
    percentile,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    replace,
    size,
    split,
    translate,
    when,
)

from clickloom.relational import null_safe_join, named_struct, with_group_aggregates
from clickloom.runtime import materialize, scratch_folder
from clickloom.sources.parquet import write_and_reload

ALLOW, BLOCK = "allow", "block"

# A branch is an outlier if its G-test is significant at 0.1% and its bad-page rate differs enough.
MIN_G_STATISTIC = 10.83
MIN_DIFFERENCE = 0.1

# Patterns for the variable parts of a path, and the wildcards that replace them.
WILDCARDS = (
    (r"(?i)[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9a-f]{16,}", "<id>"),
    (r"[0-9]+", "<n>"),
)

# Words typical of gambling, pharmacy, adult and loan spam.
SPAM_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "viagra",
    "pills",
    "porn",
    "xxx",
    "payday",
)


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching paths with prefix `path`."""

    verdict: str
    host: str
    path: str


def classify_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Sequence[UrlRule] = (),
    min_support: int = 10,
    prior_weight: float = 5.0,
    min_purity: float = 0.7,
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule`, `verdict` and the template results for each row.

    `is_bad` is the page label, or null if unlabelled. Pages with the same host and path count once,
    and are bad if any of them is. The longest matching rule applies, with block rules winning ties.
    If no rule matches, a URL is blocked when its purity is at least `min_purity`. Purity is the
    template's bad-page rate, smoothed towards the host rate with a pseudocount of `prior_weight`;
    the host rate is likewise smoothed towards the global rate. A null URL, or one without `://`,
    gets an empty host and path and is classified normally. Duplicate rows are kept in the output.
    """
    host, path = split_url(col("url"))
    with scratch_folder(pages.sparkSession, "urls") as scratch:
        rows = pages.select(
            "page_id", host.alias("host"), path.alias("path"), is_bad.alias("bad")
        )
        rows = write_and_reload(
            rows.withColumn("shape", _normalize_path(col("path"))),
            f"{scratch.path}/rows",
        )
        urls = rows.groupBy("host", "path", "shape").agg(F.max("bad").alias("bad"))
        path_stats = urls.groupBy("host", "shape").agg(
            count("bad").alias("n_labelled"), count_if("bad").alias("n_bad")
        )
        path_stats = write_and_reload(
            path_stats.withColumn("template", lit("")), f"{scratch.path}/root"
        )
        depth = 0
        while True:
            outliers = write_and_reload(
                _find_outlier_branches(path_stats, depth, min_support),
                f"{scratch.path}/apart-{depth}",
            )
            level = outliers.agg(F.min("level")).first()[0]
            if level is None:
                break
            path_stats = write_and_reload(
                _extend_templates(path_stats, outliers, depth, level),
                f"{scratch.path}/level-{level}",
            )
            depth = level + 1
        path_stats = path_stats.withColumn(
            "template", _pad_with_wildcards(depth, size("shape"))
        )

        scored = null_safe_join(
            rows, _with_purity(path_stats, prior_weight), ["host", "shape"], "inner"
        )
        scored = scored.withColumn("rule", _match_rule(rules))
        template_verdict = when(col("purity") >= min_purity, BLOCK).otherwise(ALLOW)
        return materialize(
            scored.select(
                "page_id",
                "host",
                "path",
                col("rule.name").alias("rule"),
                coalesce("rule.verdict", template_verdict).alias("verdict"),
                when(col("template") == "", "/")
                .otherwise(col("template"))
                .alias("template"),
                "purity",
                template_verdict.alias("template_verdict"),
            )
        )


def split_url(url: Column) -> tuple[Column, Column]:
    """Return the ASCII-lowercased host and the path without its query or fragment."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), r"://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def is_low_quality_page(
    html: Column, min_chars: int = 200, max_symbol_ratio: float = 0.05
) -> Column:
    """Return a weak label flagging pages with little text, too many symbols or spam words.

    The label is null if `html` is null. Individual labels are noisy, but a template's rate is not.
    """
    markup_pattern = (
        r"(?is)<(script|style)\b.*?(</\1>|\z)|<!--.*?(-->|\z)|<[^<>]*>|&#?\w+;"
    )
    text = lower(regexp_replace(html, markup_pattern, " "))
    n_symbols = regexp_count(text, lit(r"[#*$%&|]"))
    is_spam = text.rlike(rf"(?<![a-z])({'|'.join(SPAM_WORDS)})(?![a-z])")
    return (
        (length(text) < min_chars)
        | (n_symbols > max_symbol_ratio * length(text))
        | is_spam
    )


def _match_rule(rules: Sequence[UrlRule]) -> Column:
    matched_rule = when(lit(False), named_struct(name=lit(""), verdict=lit("")))
    dotted_host = concat(lit("."), "host")
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A rule can {ALLOW} or {BLOCK}, not {rule.verdict}")
        is_match = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        rule_struct = named_struct(
            name=lit(rule.host + rule.path), verdict=lit(rule.verdict)
        )
        matched_rule = matched_rule.when(is_match, rule_struct)
    return matched_rule


def _normalize_path(path: Column) -> Column:
    """Split the path into segments, replacing numbers and identifiers with wildcards."""
    for literal, escaped in (("*", "%*"), ("<", "%<")):
        path = replace(path, lit(literal), lit(escaped))
    for pattern, wildcard in WILDCARDS:
        path = regexp_replace(path, pattern, wildcard)
    return array_remove(split(btrim(path, lit("/")), "/+"), "")


def _find_outlier_branches(
    path_stats: DataFrame, depth: int, min_support: int
) -> DataFrame:
    """Find outlier branches at each `level` from `depth` on, assuming intervening levels are `*`.

    The assumption only holds for the first level with outliers; deeper levels must be recomputed.
    """
    node_keys = ["host", "template", "level"]
    sums = [F.sum(name).alias(name) for name in ("n_labelled", "n_bad")]
    segment = col("segment")
    has_min_support = col("n_labelled") >= min_support
    segments = path_stats.select("*", posexplode("shape").alias("level", "segment"))

    branches = (
        segments.filter(col("level") >= depth).groupBy(*node_keys, "segment").agg(*sums)
    )
    branches = branches.groupBy(
        *node_keys, when(has_min_support, segment).alias("segment")
    ).agg(*sums)
    bad_rate = col("n_bad") / col("n_labelled")
    # Compare with the pooled low-support branches they would merge into, else the weighted median.
    pooled_rate = F.max(when(segment.isNull(), bad_rate))
    baseline_rate = coalesce(
        pooled_rate, percentile(F.round(bad_rate, 2), 0.5, col("n_labelled"))
    )
    branches = with_group_aggregates(
        branches.filter(has_min_support), node_keys, usual=baseline_rate
    )

    is_outlier = (F.abs(bad_rate - col("usual")) >= MIN_DIFFERENCE) & (
        _g_statistic(col("n_bad"), col("n_labelled"), col("usual")) >= MIN_G_STATISTIC
    )
    return branches.filter(segment.isNotNull() & is_outlier).select(
        *node_keys, "segment"
    )


def _extend_templates(
    path_stats: DataFrame, outliers: DataFrame, depth: int, level: int
) -> DataFrame:
    """Extend templates with `*` from `depth` through `level`, keeping that level's outliers."""
    join_keys = ["host", "template", "segment"]
    segment = col("segment")
    literals = outliers.filter(col("level") == level).select(
        *join_keys, segment.alias("literal")
    )
    next_segment = when(segment.isNotNull(), coalesce("literal", lit("*")))
    extended = null_safe_join(
        path_stats.withColumn("segment", get("shape", level)), literals, join_keys
    )
    extended = extended.withColumn(
        "template", concat_ws("/", _pad_with_wildcards(depth, lit(level)), next_segment)
    )
    return extended.drop("segment", "literal")


def _pad_with_wildcards(depth: int, end: Column) -> Column:
    """Append a `*` to the template for each path segment from `depth` to `end` (exclusive)."""
    n_segments = greatest(least(size("shape"), end) - depth, lit(0))
    return concat("template", repeat(lit("/*"), n_segments))


def _g_statistic(n_bad: Column, n_labelled: Column, baseline_rate: Column) -> Column:
    """Return the G statistic for `n_bad` against the baseline rate, clamped away from 0 and 1."""
    baseline_rate = least(greatest(baseline_rate, lit(0.02)), lit(0.98))

    def term(observed: Column, rate: Column) -> Column:
        return when(
            observed > 0, observed * log(observed / (n_labelled * rate))
        ).otherwise(0)

    return 2 * (
        term(n_bad, baseline_rate) + term(n_labelled - n_bad, 1 - baseline_rate)
    )


def _with_purity(path_stats: DataFrame, prior_weight: float) -> DataFrame:
    def smoothed_rate(prior: Column) -> Column:
        return (F.sum("n_bad") + prior_weight * prior) / (
            F.sum("n_labelled") + prior_weight
        )

    path_stats = with_group_aggregates(path_stats, overall=smoothed_rate(lit(0.0)))
    path_stats = with_group_aggregates(
        path_stats, ["host"], of_host=smoothed_rate(F.max("overall"))
    )
    path_stats = with_group_aggregates(
        path_stats, ["host", "template"], purity=smoothed_rate(F.max("of_host"))
    )
    return path_stats.select("host", "shape", "template", "purity")
