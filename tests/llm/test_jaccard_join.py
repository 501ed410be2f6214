import random
from itertools import combinations
from unittest.mock import patch

import pyarrow as pa
import pytest

from clickloom.llm import jaccard_join, queries
from clickloom.llm.banding import LshBanding
from clickloom.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from clickloom.llm.ngram_sets import sketch
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
    split_words,
)

COLUMNS = ("key.doc_id", "class_id", "n_links", "class_size", "kept")


def get_five_grams(text):
    words = split_words(text)
    return {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}


def cluster_by_brute_force(texts):
    ngrams = {doc_id: get_five_grams(text) for doc_id, text in texts.items()}
    degrees, clusters = dict.fromkeys(texts, 0), {doc_id: {doc_id} for doc_id in texts}
    for a, b in combinations(texts, 2):
        n_shared = len(ngrams[a] & ngrams[b])
        if 5 * n_shared >= 4 * (len(ngrams[a]) + len(ngrams[b]) - n_shared):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            clusters |= dict.fromkeys(
                clusters[a] | clusters[b], clusters[a] | clusters[b]
            )
    return [
        (n, max(clusters[n]), degrees[n], len(clusters[n]), n == max(clusters[n]))
        for n in texts
    ]


def edited(text, n_edits, rng):
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_edge_case_corpus():
    rng = random.Random(1)
    dense_cluster = [
        edited(generate_text(1, 150), rng.randrange(4), rng) for _ in range(150)
    ]
    edit_chain = [generate_text(2, 200)]
    for _ in range(40):
        edit_chain.append(edited(edit_chain[-1], 3, rng))
    unique_words = [f"w{i}" for i in range(104)]
    at_threshold = [" ".join(unique_words[:length]) for length in (104, 84, 67)]
    with_shared_prefix = [
        f"{generate_text(3, 80)} {generate_text(seed, 20)}" for seed in range(10, 60)
    ]
    texts = [
        *dense_cluster,
        *edit_chain,
        *at_threshold,
        *with_shared_prefix,
        *EDGE_CASE_TEXTS,
        "a b",
        "a  b\n",
        "b a",
    ]
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.parametrize("block_ngrams", [1_000_000, 12_000])
def test_link_counts_and_clusters_match_brute_force_across_block_sizes(
    spark, block_ngrams
):
    texts = make_edge_case_corpus()
    result = cluster_near_duplicates(
        documents(spark, texts.items()), block_ngrams=block_ngrams
    )
    assert_rows_equal(result.select(*COLUMNS), cluster_by_brute_force(texts))


def test_clusters_are_unchanged_when_link_counting_is_disabled(spark):
    texts = make_edge_case_corpus()
    docs = documents(spark, texts.items())
    result = cluster_near_duplicates(docs, count_links=False, block_ngrams=12_000)
    assert_rows_equal(
        result.select(*COLUMNS[:2]), [row[:2] for row in cluster_by_brute_force(texts)]
    )


def test_counts_highly_similar_documents_without_pairwise_comparison(spark):
    base_text = generate_text(1, 200)
    docs = documents(
        spark, [(doc_id, f"{base_text} visitor {doc_id}") for doc_id in range(3000)]
    )
    with patch.object(jaccard_join, "verify_tile", None):
        result = cluster_near_duplicates(docs)
    assert_rows_equal(
        result.groupBy("class_id", "n_links").count(), [(2999, 2999, 3000)]
    )


def test_lsh_band_collision_rate_matches_expected_probability():
    banding = LshBanding(bands=31, rows=6)
    n_pairs = 300
    words = [[f"{pair}-{i}" for i in range(104)] for pair in range(n_pairs)]
    full_bands, prefix_bands = (
        sketch(pa.array([" ".join(w[:length]) for w in words]), 5, banding)
        .field("bands")
        .flatten()
        for length in (104, 84)
    )
    assert (full_bands.to_numpy() == prefix_bands.to_numpy()).mean() == pytest.approx(
        0.8**6, abs=0.015
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 50_000)
    other_text = generate_text(2)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} end"),
        (None, other_text, None, None),
    ]
    rows += [
        (5, f"{other_text} end"),
        (6, "twice"),
        (6, "twice"),
        (6, "same id"),
        (None, "no id"),
    ]
    expected_rows = [rows[i] for i in (1, 3, 5, 6, 8, 9)]
    docs, expected = (
        with_conflicting_columns(documents(spark, r)) for r in (rows, expected_rows)
    )
    assert sorted(drop_near_duplicates(docs).collect(), key=str) == sorted(
        expected.collect(), key=str
    )
    assert drop_near_duplicates(docs.limit(0)).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, data_root):
    expected = cluster_by_brute_force(load_sample_texts(data_root))
    assert_rows_equal(queries.jaccard_join(spark, str(data_root / "sf0.001")), expected)
    assert not all(is_kept for *_, is_kept in expected)
