"""Queries that run each corpus operator on a full table. Each takes `(spark, data_dir)`."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    length,
    sha2,
    size,
    transform,
)

from clickloom.llm import mixing
from clickloom.llm.bpe import encode_documents
from clickloom.llm.documents import document_key, text_or_empty
from clickloom.llm.exact_dedup import find_exact_duplicates
from clickloom.llm.fertility import evaluate_fertility
from clickloom.llm.jaccard_join import cluster_near_duplicates
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.perplexity import evaluate_perplexity
from clickloom.llm.secret_scan import RULES, find_secrets
from clickloom.llm.text_measures import COUNT_FIELDS, FERTILITY_METRICS
from clickloom.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    is_low_quality_page,
)
from clickloom.llm.vocabularies import TOKEN_ID
from clickloom.queries.datasets import Datasets

TOKENIZER = "word_bpe_49k.json"

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses detected in each document."""
    return scan_licenses(_load_documents(spark, data_dir)).select(
        "doc_id",
        size("licenses").cast("bigint").alias("n_licenses"),
        array_join("licenses.license", ",").alias("licenses"),
        array_max("licenses.containment").alias("containment"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, plus counts and a digest of the rule-based matches.

    Rule spans cover the full match, so an assignment's span starts at the keyword.
    """
    rules = [rule._replace(whole_match=True) for rule in RULES]
    kinds = [rule.kind for rule in rules]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return find_secrets(_load_documents(spark, data_dir), rules).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ],
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def fertility_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts, fertility metrics and whether it passes the quality rules."""
    return evaluate_fertility(_load_documents(spark, data_dir)).select(
        "key.doc_id",
        *COUNT_FIELDS,
        "base_failed",
        "kept",
        "reason",
        "script",
        "deviation",
        *FERTILITY_METRICS,
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    docs = _load_documents(spark, data_dir)
    digests = docs.select(
        document_key().alias("key"), sha2(text_or_empty(), 256).alias("text_sha256")
    )
    groups = find_exact_duplicates(docs).join(digests.distinct(), "key")
    return groups.select("key.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    return encode_documents(
        _load_documents(spark, data_dir), TOKENIZER, decode=True
    ).select(
        "doc_id",
        (length("token_ids") / TOKEN_ID.itemsize).cast("bigint").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and number of linked documents."""
    clusters = cluster_near_duplicates(_load_documents(spark, data_dir))
    return clusters.select("key.doc_id", "class_id", "n_links", "class_size", "kept")


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and flag documents by perplexity, trusting those labeled high-quality and not toxic."""
    labels = Datasets(spark, data_dir).table("labels")
    trusted = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    return evaluate_perplexity(_load_documents(spark, data_dir), trusted)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature-sample half the tokens and return each document's probability and `kept` flag."""
    docs = _load_documents(spark, data_dir)
    profile = mixing.document_profile()
    return mixing.sample_documents(
        docs, profile, mixing.fit_mixture(docs, profile)
    ).select(
        "row.doc_id",
        "profile.*",
        col("rate").alias("probability"),
        (col("copies") > 0).alias("kept"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL by rule, falling back to the content quality of similar pages."""
    pages = Datasets(spark, data_dir).table("pages")
    return classify_urls(pages, is_low_quality_page(col("html")), URL_RULES)


def expected_sql(name: str) -> str:
    """Load the DuckDB reference query from `sql/`. It covers the columns expressible in SQL."""
    return files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Datasets(spark, data_dir).table("documents")
