import math
import random
import re
from collections import Counter, defaultdict
from statistics import mean
from unittest.mock import patch

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col

from clickloom.llm import kneser_ney, queries, trigram_shards
from clickloom.llm.kneser_ney import TrigramModel
from clickloom.llm.packets import pack_arrays, unpack_arrays
from clickloom.llm.perplexity import evaluate_perplexity
from clickloom.sources.files import Folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)

EDGE, UNKNOWN = " edge", " unknown"


class ReferenceKneserNeyModel:
    """Interpolated modified Kneser-Ney, as the recursion is usually written."""

    def __init__(self, texts):
        self.known = {word for text in texts for word in split_words(text)} | {
            EDGE,
            UNKNOWN,
        }
        counts = Counter(gram for text in texts for gram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        self.freed, self.totals = Counter(), Counter()
        for order in (3, 2, 1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[order] = [
                0,
                *(k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)),
            ]
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
                self.freed[gram[:-1]] += self.discounts[order][min(count, 3)]
                self.totals[gram[:-1]] += count
            counts = Counter(gram[1:] for gram in counts)

    def trigrams(self, text):
        words = [
            EDGE,
            EDGE,
            *(w if w in self.known else UNKNOWN for w in split_words(text)),
            EDGE,
        ]
        return list(zip(words, words[1:], words[2:]))

    def probability(self, word, context):
        lower = self.probability(word, context[1:]) if context else 1 / len(self.known)
        counts = self.followers.get(context)
        discounts = self.discounts[len(context) + 1]
        if not counts:
            return lower
        own = counts.get(word, 0)
        return (
            own - discounts[min(own, 3)] + self.freed[context] * lower
        ) / self.totals[context]

    def perplexity(self, text):
        chances = [self.probability(c, (a, b)) for a, b, c in self.trigrams(text)]
        return math.exp(-mean(map(math.log, chances)))


@pytest.fixture(scope="module")
def training():
    return [generate_text(seed, 200) for seed in range(60)] + [
        f"{generate_text(seed, 30)} end" for seed in range(9)
    ]


@pytest.fixture(scope="module")
def model_path(spark, training, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("trigrams") / "model")
    TrigramModel.train(documents(spark, enumerate(training * 2)), path)
    return path


def test_the_textbook_model_is_a_distribution(training):
    model = ReferenceKneserNeyModel(training)
    assert all(min(discounts[1:]) > 0 for discounts in model.discounts.values())
    for context in [(EDGE, EDGE), ("th", "er"), (UNKNOWN, "th"), ("never", "seen")]:
        assert sum(
            model.probability(word, context) for word in model.known
        ) == pytest.approx(1)


@pytest.mark.parametrize(("passes", "lane_trigrams"), [(2, 8_000_000), (1, 40)])
def test_sharded_scores_equal_the_textbook(
    spark, training, model_path, passes, lane_trigrams
):
    texts = [
        *training[:3],
        *(generate_text(seed) for seed in range(100, 110)),
        generate_text(1, 50, "ru"),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[0])]
    with patch.multiple(kneser_ney, LANE_TRIGRAMS=lane_trigrams, LOAD_SAMPLE_SHARE=1.0):
        scores = TrigramModel.load(spark, model_path).perplexities(
            documents(spark, rows), (), passes
        )
    textbook = ReferenceKneserNeyModel(training)
    assert scores.count() == len(rows)
    for key, perplexity in scores.collect():
        assert perplexity == pytest.approx(
            textbook.perplexity(texts[key.doc_id or 0]), rel=1e-5
        )


def test_no_word_is_left_out_and_crowds_change_no_score(spark, training, tmp_path):
    # More words than short ids, many of them before and after one and the same pair.
    rare = [f"w{number}" for number in range(kneser_ney.SHORTLIST_WORDS + 5_000)]
    crowd = " of the ".join(rare[: kneser_ney.MIN_HOT_KEY_NGRAMS + 500])
    training = [*training, " ".join(rare), crowd]
    model = TrigramModel.train(
        documents(spark, enumerate(training)), str(tmp_path), passes=2
    )
    assert len(model.sharding.crowded) == 2

    texts = [
        " ".join(rare),
        " ".join(rare[::-9]),
        crowd,
        "new of the w1 of the",
        generate_text(300),
        "",
    ]
    textbook = ReferenceKneserNeyModel(training)
    assert all(min(discounts[1:]) > 0 for discounts in textbook.discounts.values())
    scores = model.perplexities(documents(spark, enumerate(texts)), passes=1).collect()
    expected = {number: textbook.perplexity(text) for number, text in enumerate(texts)}
    assert {key.doc_id: score for key, score in scores} == pytest.approx(
        expected, rel=1e-5
    )


def test_thresholds_follow_the_language(spark):
    # The model sees less Russian, so good Russian is more surprising than good English.
    trusted = [(n, generate_text(n, 150), "en") for n in range(400)]
    trusted += [(n, generate_text(n, 150, "ru"), "ru") for n in range(400, 500)]
    clean = [
        (n, generate_text(n, 150, lang), lang)
        for n, lang in enumerate(["en", "ru"] * 20, 1000)
    ]
    clean += [(None, generate_text(1, 20_000), None, None), clean[0]]
    # Made-up junk: the letters of a clean text in random order.
    junk = [
        (2000 + n, "".join(random.Random(n).sample(generate_text(n), 400)), "en")
        for n in range(10)
    ]
    docs = with_conflicting_columns(documents(spark, trusted + clean + junk))

    rows = evaluate_perplexity(
        docs, spark.range(500).toDF("doc_id"), min_texts=10
    ).collect()
    thresholds = {row.lang: row.threshold for row in rows}
    assert len(rows) == docs.count()
    assert thresholds["en"] < thresholds[None] <= thresholds["ru"]
    assert {row.doc_id for row in rows if not row.kept} == {
        number for number, _, _ in junk
    }


def test_without_trusted_text_nothing_is_rejected(spark):
    nobody = spark.range(0).toDF("doc_id")
    rows = evaluate_perplexity(
        documents(spark, enumerate(EDGE_CASE_TEXTS)), nobody
    ).collect()
    assert [(row.threshold, row.kept) for row in rows] == [(None, True)] * len(
        EDGE_CASE_TEXTS
    )
    assert evaluate_perplexity(documents(spark, []), nobody).collect() == []


def test_ordinary_words_take_no_python_call_each():
    texts = [generate_text(1, 500), generate_text(2, 500, "ru")]
    batch = pa.record_batch({"id": [1, 2], "text_hash": [3, 4], "text": texts})
    nothing = pd.Index([], np.int64)
    sharding = trigram_shards.Sharding(2, nothing)
    lanes = np.array([1, 3])
    with patch.object(
        xxhash, "xxh3_64_intdigest", wraps=xxhash.xxh3_64_intdigest
    ) as hash_one:
        (words,) = trigram_shards.count_words([batch])
        (trigrams,) = trigram_shards.extract_trigram_rows([batch], nothing, 0, 1)
        (requests,) = trigram_shards.build_request_packets(
            [batch], nothing, sharding, lanes
        )
    assert words["n"].sum().as_py() == 1000
    assert len(trigrams) == requests["size"].sum().as_py() == 1002
    assert hash_one.call_count == 0


def test_weighing_shuffles_the_grams_once_and_without_their_window_key(spark):
    counts = spark.range(9).selectExpr("id % 3 AS b", "id AS c", "id + 1 AS n")
    weights = kneser_ney._compute_ngram_weights(
        counts, col("n") / 2, kneser_ney._HotKeyThreshold(100, 5)
    )
    plan = weights._jdf.queryExecution().executedPlan().toString()
    # The other shuffle is that of the partial sums of crowded contexts.
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["xxhash64", "b"]


def test_training_leaves_no_storage_settings_behind(spark, model_path):
    assert spark.conf.get("parquet.enable.dictionary", None) is None
    assert spark.conf.get("parquet.compression.codec.zstd.level", None) is None
    assert spark.conf.get("spark.sql.parquet.compression.codec") == "snappy"


def test_a_model_of_another_format_is_refused(spark, tmp_path):
    saved = {"shortlist": [], "n_shards": 1, "crowded": [0], "unseen_probability": 1.0}
    Folder(spark, str(tmp_path)).create_record("model", saved)
    with pytest.raises(ValueError, match="trained again"):
        TrigramModel.load(spark, str(tmp_path))


def test_packets_round_trip():
    arrays = [
        np.array([-1, 2**62, 0]),
        np.array([0.5, 1e-30], np.float32),
        np.array([], np.int32),
    ]
    unpacked = unpack_arrays(pack_arrays(*arrays), np.int64, np.float32, np.int32)
    assert all(map(np.array_equal, unpacked, arrays))


def test_the_query_keeps_good_sample_documents_and_rejects_symbol_noise(
    spark, data_root
):
    folder = data_root / "sf0.01"
    docs = pq.read_table(folder / "documents.parquet").to_pandas()
    docs = docs.merge(pq.read_table(folder / "labels.parquet").to_pandas(), "left")
    docs = docs.merge(queries.perplexity_filter(spark, str(folder)).toPandas())
    assert docs[docs.quality == 1].kept.mean() >= 0.98
    assert docs[(docs.quality == 1) & (docs.toxic == 1)].kept.mean() >= 0.9
    assert docs[docs.text.str.count("###") > 10].kept.mean() <= 0.1
