import math
import random
from collections import Counter
from statistics import mean

import pyarrow.parquet as pq
import pytest

from clickloom.llm import fertility, queries
from clickloom.llm.text_measures import COUNT_FIELDS, ENTROPY_WINDOW
from clickloom.llm.vocabularies import Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
    split_words,
)


def compute_reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_clean_rows():
    return [
        (n, generate_text(n, 100 + n, lang), lang)
        for n, lang in enumerate(["en", "ru"] * 40)
    ]


def test_counts_match_reference_implementation(spark, data_root):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab#  \n\t", k=rng.randrange(400))) for _ in range(200)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a b c",
        "x x x x",
        *load_sample_texts(data_root).values(),
    ]
    rows = fertility.measure_fertility(documents(spark, enumerate(texts))).collect()
    assert len(rows) == len(texts)
    for row in rows:
        counts = compute_reference_counts(texts[row.key.doc_id])
        assert tuple(row[name] for name in COUNT_FIELDS) == counts
        assert row.base_failed == (counts[0] < 50 or 2 * counts[-1] > counts[0])


def test_metrics_match_full_text_tokenization(spark):
    texts = [
        generate_text(1, 300),
        generate_text(2, 7),
        generate_text(3, 90, "ru"),
        "ᚠᚢᚦ 🙂 rune ᚨᚱᚲ" * 9,
    ]
    rows = (
        fertility.measure_fertility(documents(spark, enumerate(texts)))
        .orderBy("key")
        .collect()
    )
    assert [row.script for row in rows] == ["LATIN", "LATIN", "CYRILLIC", "RUNIC"]

    def entropy(ids):
        return -sum(
            n / len(ids) * math.log2(n / len(ids)) for n in Counter(ids).values()
        )

    for vocab_index, (path, prefix) in enumerate(
        zip(fertility.VOCABULARIES, ("", " "))
    ):
        encoder = Vocabulary.read(path).encoder()
        for row, ids in zip(rows, encoder.encode([prefix + text for text in texts])):
            window_ends = [*range(ENTROPY_WINDOW, len(ids), ENTROPY_WINDOW), len(ids)]
            entropies = [entropy(ids[:end][-ENTROPY_WINDOW:]) for end in window_ends]
            assert row.chars_per_token[vocab_index] == pytest.approx(
                row.word_chars / len(ids)
            )
            assert row.token_entropy[vocab_index] == pytest.approx(mean(entropies))
            assert (
                row.byte_fallback_share[vocab_index]
                == encoder.is_byte_fallback[ids].mean()
            )
        assert (
            rows[0].byte_fallback_share[vocab_index]
            == 0
            < rows[-1].byte_fallback_share[vocab_index]
        )


def test_bounds_are_per_language_with_script_fallback(spark):
    # Synthetic low-quality text: symbol noise, mojibake and a table of numbers.
    cases = {
        100: (generate_text(100).replace(" ", " | "), "en", False),
        101: (generate_text(101, lang="ru").encode().decode("latin-1"), "en", False),
        102: (" ".join(map(str, range(100))), "en", False),
        103: (generate_text(103, lang="ru"), None, True),
        104: (generate_text(104, lang="ru"), "rare", True),
        105: (generate_text(105, lang="ru").replace(" ", " | "), "rare", False),
        106: (" ".join(f"λόγος{n}" for n in range(60)), "el", True),
    }
    rows = make_clean_rows() + [
        (doc_id, text, lang) for doc_id, (text, lang, _) in cases.items()
    ]
    results_by_id = {
        r.key.doc_id: r
        for r in fertility.evaluate_fertility(documents(spark, rows)).collect()
    }
    assert all(results_by_id[doc_id].kept for doc_id, _, _ in make_clean_rows())
    assert {doc_id: results_by_id[doc_id].kept for doc_id in cases} == {
        n: c[2] for n, c in cases.items()
    }
    assert results_by_id[102].reason == "no_letters"


def test_duplicates_do_not_skew_bounds(spark):
    noisy_text = generate_text(100).replace(" ", " | ")
    docs = documents(
        spark, make_clean_rows() + [(doc_id, noisy_text) for doc_id in range(100, 400)]
    )
    assert sorted(row.doc_id for row in fertility.drop_low_quality(docs).collect()) == [
        *range(80)
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (None, generate_text(1), None, None),
        (50, generate_text(2, 60_000)),
        (51, generate_text(3)),
        (51, generate_text(3)),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), *valid_rows])
    )
    expected = with_conflicting_columns(documents(spark, valid_rows)).collect()
    assert sorted(fertility.drop_low_quality(docs).collect(), key=str) == sorted(
        expected, key=str
    )
    assert fertility.drop_low_quality(docs.limit(0)).collect() == []


def test_bounds_separate_sample_documents_by_quality_label(spark, data_root):
    data_dir = data_root / "sf0.01"
    labels = {
        r["doc_id"]: r["quality"]
        for r in pq.read_table(data_dir / "labels.parquet").to_pylist()
    }
    rows = (
        queries.fertility_rules(spark, str(data_dir))
        .filter("NOT base_failed")
        .collect()
    )
    pass_rates = {
        q: mean(row.kept for row in rows if labels.get(row.doc_id) == q) for q in (0, 1)
    }
    assert pass_rates[1] >= 0.99 and pass_rates[0] <= 0.1
