import random
from collections import Counter

import pytest

from clickloom.llm import mixing, queries
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
    split_words,
)

TARGETS = {
    "source": {"web": 2, "books": 1, None: 1},
    "lang": {"en": 1, "fr": 1},
    "topic": {"art": 3, "law": 2},
}


@pytest.fixture(scope="module")
def docs(spark):
    """Return documents with correlated source, language and topic, so raking factors interact."""
    rng, rows = random.Random(1), []
    for doc_id in range(20_000):
        source = rng.choices(["web", "books", None, "spam"], [12, 4, 3, 1])[0]
        lang = "en" if rng.random() < (0.8 if source == "web" else 0.4) else "fr"
        topic = "art" if rng.random() < (0.3 if lang == "en" else 0.6) else "law"
        rows.append((doc_id, topic, lang, source))
    return documents(spark, rows).selectExpr(
        "*", "text AS topic", "doc_id % 50 + 1 AS size"
    )


def get_sampled_token_counts(docs, **options):
    profile = mixing.document_profile(n_tokens="size", topic="topic")
    sampled_df = mixing.sample_documents(
        docs, profile, mixing.fit_mixture(docs, profile, **options)
    )
    return (
        sampled_df.selectExpr(
            "profile.*",
            "rate",
            "copies",
            "rate * row.size AS expected",
            "copies * row.size AS drawn",
        )
        .toPandas()
        .fillna("null")
    )


def compute_shares(pdf, dimension, column):
    return (pdf.groupby(dimension)[column].sum() / pdf[column].sum()).to_dict()


def test_meets_source_language_and_topic_targets_simultaneously(docs):
    pdf = get_sampled_token_counts(docs, targets=TARGETS, token_share=0.4)
    assert pdf.expected.sum() == pytest.approx(0.4 * pdf.n_tokens.sum())
    assert set(pdf.copies) == {0, 1}
    for dimension, weights in TARGETS.items():
        target_shares = dict.fromkeys(pdf[dimension], 0)
        target_shares |= {
            name or "null": w / sum(weights.values()) for name, w in weights.items()
        }
        assert compute_shares(pdf, dimension, "expected") == pytest.approx(
            target_shares, abs=1e-6
        )
        assert compute_shares(pdf, dimension, "drawn") == pytest.approx(
            target_shares, abs=0.015
        )


def test_small_source_is_fully_sampled_or_oversampled(docs):
    targets = {"source": {"web": 1, "spam": 1}}
    single_epoch = get_sampled_token_counts(
        docs, targets=targets, token_share=0.3, temperature=1
    )
    assert single_epoch[single_epoch.source == "spam"].rate.min() == pytest.approx(1)
    assert single_epoch.expected.sum() == pytest.approx(
        0.3 * single_epoch.n_tokens.sum()
    )
    oversampled = get_sampled_token_counts(
        docs, targets=targets, token_share=0.3, max_epochs=10
    )
    assert compute_shares(oversampled, "source", "drawn")["spam"] == pytest.approx(
        0.5, abs=0.02
    )


def test_uses_custom_topic_and_token_count_columns(docs):
    targets = {"topic": {"art": 3, "law": 1}}
    mixed_df = mixing.mix_documents(
        docs, 0, "size", "topic", targets=targets, token_share=0.2
    )
    assert compute_shares(mixed_df.toPandas(), "topic", "size")["art"] == pytest.approx(
        0.75, abs=0.025
    )


def test_warns_on_conflicting_targets(docs):
    correlated_df = docs.withColumn("lang", docs.topic)
    with pytest.warns(UserWarning, match="No mixture meets all targets"):
        get_sampled_token_counts(
            correlated_df,
            targets={"lang": {"art": 1, "law": 4}, "topic": {"art": 4, "law": 1}},
        )


def test_small_sources_meet_targets_despite_source_skew(spark):
    sizes = {"hot": 20_000, **{f"small {i}": 20 + i for i in range(300)}}
    rows = [(size, "art", "en", source) for source, size in sizes.items()]
    skewed_df = documents(spark, rows).selectExpr(
        "*", "text AS topic", "doc_id AS size"
    )
    pdf = get_sampled_token_counts(skewed_df, token_share=0.1)
    sqrt_weights = Counter({source: size**0.5 for source, size in sizes.items()})
    target_shares = {
        source: weight / sqrt_weights.total() for source, weight in sqrt_weights.items()
    }
    assert compute_shares(pdf, "source", "expected") == pytest.approx(target_shares)
    assert pdf.expected.sum() == pytest.approx(0.1 * sum(sizes.values()))


def test_fits_one_factor_per_source_at_high_cardinality(docs):
    high_cardinality_df = docs.selectExpr(
        "doc_id AS source", "'en' AS lang", "'art' AS topic", "size"
    )
    mixture = mixing.fit_mixture(
        high_cardinality_df, mixing.document_profile("size", "topic")
    )
    assert mixture.factors["source"].count() == docs.count() and mixture.gap < 1e-6


def test_single_document_sources_miss_other_targets_but_meet_token_budget(docs):
    with pytest.warns(UserWarning, match="No mixture meets all targets"):
        pdf = get_sampled_token_counts(
            docs.withColumn("source", docs.doc_id), token_share=0.1
        )
    assert pdf.expected.sum() == pytest.approx(0.1 * pdf.n_tokens.sum())
    tokens_per_weight = pdf.expected / pdf.n_tokens**0.5
    assert tokens_per_weight.max() < 2 * tokens_per_weight.min()


def test_join_based_raking_matches_in_memory_rates(docs, monkeypatch):
    # Both implementations run the same iterations, so they must match even before convergence.
    monkeypatch.setattr(mixing, "MAX_SWEEPS", 3)
    options = {"targets": {"source": TARGETS["source"]}, "token_share": 0.7}
    with pytest.warns(UserWarning) as caught_warnings:
        in_memory = get_sampled_token_counts(docs, **options)
        monkeypatch.setattr(mixing, "SMALL_TABLE_BYTES", 0)
        join_based = get_sampled_token_counts(docs, **options)

    def sum_rates_by_stratum(pdf):
        return pdf.groupby(list(mixing.DIMENSIONS)).rate.sum().to_dict()

    assert sum_rates_by_stratum(join_based) == pytest.approx(
        sum_rates_by_stratum(in_memory), rel=1e-9
    )
    assert (join_based.rate.min(), join_based.rate.max()) == (0, 1)
    in_memory_warning, join_warning = (
        str(w.message) for w in caught_warnings if "No mixture" in str(w.message)
    )
    assert in_memory_warning == join_warning


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs = documents(
        spark, [(doc_id, generate_text(doc_id, 20)) for doc_id in range(200)]
    )

    def get_sampled_ids(df, seed):
        return sorted(row.doc_id for row in mixing.mix_documents(df, seed).collect())

    assert (
        get_sampled_ids(docs.repartition(5), 0)
        == get_sampled_ids(docs, 0)
        != get_sampled_ids(docs, 1)
    )


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, generate_text(1, 50_000), None, None),
        (9, "twice"),
        (9, "twice"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = mixing.mix_documents(docs, token_share=1.0).collect()
    assert sorted(result, key=str) == sorted(docs.collect(), key=str)
    assert mixing.mix_documents(docs.limit(0)).collect() == []
    assert mixing.mix_documents(docs.where("text IS NULL")).collect() == []


def test_query_flattens_sample_language_distribution(spark, data_root):
    pdf = queries.source_mixture(spark, str(data_root / "sf0.01")).toPandas()
    word_counts = {
        n: len(split_words(text))
        for n, text in load_sample_texts(data_root, "sf0.01").items()
    }
    assert dict(zip(pdf.doc_id, pdf.n_tokens)) == word_counts
    sqrt_weights = Counter(
        {
            lang: share**0.5
            for lang, share in compute_shares(pdf, "lang", "n_tokens").items()
        }
    )
    pdf["expected"] = pdf.probability * pdf.n_tokens
    target_shares = {
        lang: weight / sqrt_weights.total() for lang, weight in sqrt_weights.items()
    }
    assert compute_shares(pdf, "lang", "expected") == pytest.approx(
        target_shares, abs=1e-3
    )
