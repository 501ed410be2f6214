"""A word trigram model with interpolated modified Kneser-Ney smoothing (Chen and Goodman, 1999).

Each order subtracts a discount of D1, D2 or D3 from every count and redistributes that mass to the
next lower order, which uses continuation counts (the number of contexts an n-gram appears in). With

    lift = (count - discount) / mass of the context,  backoff = mass / count of the context

the model is  P(c | a b) = backoff(a b) * (lift(a b c) + P(c | b)),  down to a uniform distribution.

The vocabulary is open: every word, bigram and trigram in the training texts is counted. The model
is sharded, and document trigrams are shuffled to their shard for scoring. A word's id is a 48-bit
hash, except for a shortlist of the most frequent words, which get short ids purely to save space.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    element_at,
    exp,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clickloom.llm import trigram_shards as shards
from clickloom.llm.batches import limit_arrow_batch_size
from clickloom.llm.documents import document_key, valid_utf8_text
from clickloom.llm.trigram_shards import (
    BOUNDARY,
    ALL_SHARDS,
    PACKET_SCHEMA,
    SHORT_BITS,
    Sharding,
)
from clickloom.relational import union_all
from clickloom.runtime import Materializer, materialize, scratch_tables
from clickloom.sources.files import Folder
from clickloom.sources.parquet import write_parquet

# A saved model is only compatible with the word hashing and sharding scheme it was written with.
MODEL_FORMAT = 2

SHORTLIST_WORDS = shards.LONG - 1
SHARD_TRIGRAMS = 1_500_000
MIN_SHARDS = 18

# A context or suffix is a hot key, and is spread across tasks, if its n-gram count exceeds both
# MIN_HOT_KEY_NGRAMS and 1 / MAX_HOT_KEYS of the total word count. This bounds the broadcast size.
MIN_HOT_KEY_NGRAMS = 10_000
MAX_HOT_KEYS = 65_000

# Large shuffles run in sequential passes to reduce peak disk usage. Scoring runs one pass for each
# combination of document partition and shard partition.
TRAINING_PASSES = 4
DOCUMENT_PASSES = 2
SHARD_PASSES = 3

# Target number of trigrams a task joins to its shard. Busier shards are replicated across tasks.
LANE_TRIGRAMS = 8_000_000
LOAD_SAMPLE_SHARE = 0.01

_LOW_DISK_CONF = {
    # Delete shuffle files when their job ends instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Word ids have high cardinality, so dictionary encoding and higher levels aren't worth the time.
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
}

# Rows are fixed-width, so limit batches by row count. A byte limit forces a size check on every row.
_ARROW_BATCH_CONF = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "25000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1),
}


@dataclass(frozen=True)
class TrigramModel:
    """A trained trigram model. `shortlist` holds word hashes, ordered by short id."""

    shortlist: pd.Index
    sharding: Sharding
    unseen_probability: float
    packets: DataFrame

    @classmethod
    def train(
        cls, docs: DataFrame, path: str, passes: int = TRAINING_PASSES
    ) -> TrigramModel:
        """Train on the distinct texts in `docs` and save the model to a new directory at `path`.

        The uniform distribution covers the observed words, the end-of-text token and one
        out-of-vocabulary token. A model trained on empty input gives everything a probability of 1.
        """
        spark = docs.sparkSession
        limit_arrow_batch_size(spark)
        with _temporary_conf(spark, _LOW_DISK_CONF), ExitStack() as cleanup:
            scopes = [cleanup.enter_context(ExitStack()) for _ in range(passes)]
            materializers = [
                scope.enter_context(scratch_tables(spark, "counts")) for scope in scopes
            ]
            shortlist, hot_key_threshold, trigrams = _count_trigrams(
                docs, materializers
            )
            bigrams = [
                checkpoint(_count_ngrams(part, "b", "c"))
                for checkpoint, part in zip(materializers, trigrams)
            ]
            sharding = _plan_sharding(
                union_all(bigrams), union_all(trigrams).count(), hot_key_threshold
            )
            trigram_discount = _estimate_discount(union_all(trigrams))
            bigram_discount = _estimate_discount(union_all(bigrams))

            def write_weights(weights: DataFrame, kind: int, part: int) -> None:
                packets = weights.mapInArrow(
                    lambda batches: shards.build_model_packets(batches, kind, sharding),
                    PACKET_SCHEMA,
                )
                with _temporary_conf(spark, _ARROW_BATCH_CONF):
                    write_parquet(packets, f"{path}/packets/{kind}-{part}")

            unigram_weights, unseen_probability = _compute_unigram_weights(
                union_all(bigrams), bigram_discount, materializers[0]
            )
            write_weights(unigram_weights, shards.WORDS, 0)
            for part, scope in enumerate(scopes):
                write_weights(
                    _compute_ngram_weights(
                        trigrams[part], trigram_discount, hot_key_threshold
                    ),
                    shards.TRIGRAMS,
                    part,
                )
                write_weights(
                    _compute_ngram_weights(
                        bigrams[part], bigram_discount, hot_key_threshold
                    ),
                    shards.BIGRAMS,
                    part,
                )
                scope.close()
        Folder(spark, path).create_record(
            "model",
            {
                "format": MODEL_FORMAT,
                "shortlist": shortlist.tolist(),
                "n_shards": sharding.n_shards,
                "crowded": sharding.crowded.tolist(),
                "unseen_probability": unseen_probability,
            },
        )
        return cls.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TrigramModel:
        metadata = Folder(spark, path).read_record("model")
        if metadata is None:
            raise FileNotFoundError(f"No model has been stored in {path}")
        if metadata.get("format") != MODEL_FORMAT:
            raise ValueError(
                f"The model in {path} has another format and must be trained again"
            )
        return cls(
            pd.Index(metadata["shortlist"], np.int64),
            Sharding(metadata["n_shards"], pd.Index(metadata["crowded"], np.int64)),
            metadata["unseen_probability"],
            spark.read.schema(PACKET_SCHEMA).parquet(
                f"{path}/packets", recursiveFileLookup=True
            ),
        )

    def perplexities(
        self,
        docs: DataFrame,
        passthrough_cols: Sequence[str] = (),
        passes: int = DOCUMENT_PASSES,
    ) -> DataFrame:
        """Return each row's `key`, the columns in `passthrough_cols`, and its `perplexity`.

        The end-of-text token is also scored, so null and empty texts still have a perplexity.
        """
        spark = docs.sparkSession
        limit_arrow_batch_size(spark)
        key = document_key()
        # Mapping null ids to zero is safe: documents that collide have the same text and score.
        join_keys = [
            zeroifnull("doc_id").cast("long").alias("id"),
            key.text_hash.alias("text_hash"),
        ]
        texts = docs.select(*join_keys, valid_utf8_text().alias("text"))
        replica_counts = self._lanes(texts, passes)
        document_part = pmod(xxhash64("id", "text_hash"), lit(passes))
        shard_part = np.arange(len(replica_counts)) % SHARD_PASSES
        with scratch_tables(spark, "scores") as checkpoint:
            with _temporary_conf(spark, _LOW_DISK_CONF):
                partial_sums = union_all(
                    checkpoint(
                        self._sums(
                            texts.where(document_part == d),
                            replica_counts * (shard_part == s),
                        )
                    )
                    for d in range(passes)
                    for s in range(SHARD_PASSES)
                )
            # Duplicate rows scale both sums equally, so the ratio is unaffected.
            mean_surprisal = F.sum("surprise").cast("double") / F.sum("n_predicted")
            perplexity = exp(mean_surprisal / shards.UNITS_PER_NAT).alias("perplexity")
            keyed_docs = docs.select(
                key.alias("key"), struct(*passthrough_cols).alias("carried"), *join_keys
            )
            scored = keyed_docs.join(
                partial_sums.groupBy("id", "text_hash").agg(perplexity),
                ["id", "text_hash"],
            )
            return materialize(scored.select("key", "carried.*", "perplexity"))

    def _lanes(self, texts: DataFrame, passes: int) -> np.ndarray:
        """Estimate each shard's replica count from a sample. Affects the plan, not the results."""
        replica_counts = np.ones(self.sharding.n_shards, np.int64)
        requests = self._requests(
            texts.sample(LOAD_SAMPLE_SHARE, seed=1), replica_counts.copy()
        )
        for shard, size in requests.groupBy("target").sum("size").collect():
            replica_counts[shard] = math.ceil(
                size / LOAD_SAMPLE_SHARE / passes / LANE_TRIGRAMS
            )
        return replica_counts

    def _requests(self, texts: DataFrame, replica_counts: np.ndarray) -> DataFrame:
        shortlist = self.shortlist
        sharding = self.sharding
        return texts.mapInArrow(
            lambda batches: shards.build_request_packets(
                batches, shortlist, sharding, replica_counts
            ),
            PACKET_SCHEMA,
        )

    def _sums(self, texts: DataFrame, replica_counts: np.ndarray) -> DataFrame:
        """Sum document scores (`SUMS_SCHEMA`) over shards with replicas, one task per replica."""
        unseen_probability = self.unseen_probability
        n_partitions = int(replica_counts.sum())
        shard = col("target")
        end = get(lit(np.cumsum(replica_counts).tolist()), shard)
        n_replicas = get(lit(replica_counts.tolist()), shard)
        partition_ids = when(
            shard == ALL_SHARDS, sequence(lit(0), lit(n_partitions - 1))
        )
        partition_ids = partition_ids.when(
            n_replicas > 0, sequence(end - n_replicas, end - 1)
        )
        return (
            self.packets.withColumn("target", explode(partition_ids))
            .unionByName(self._requests(texts, replica_counts))
            .repartitionById(n_partitions, "target")
            .sortWithinPartitions("target", "kind")
            .mapInArrow(
                lambda batches: shards.score_shards(batches, unseen_probability),
                shards.SUMS_SCHEMA,
            )
            .groupBy("id", "text_hash")
            .agg(
                F.sum(col("surprise").cast("decimal(19)")).alias("surprise"),
                F.sum("n_predicted").alias("n_predicted"),
            )
        )


class _HotKeyThreshold(NamedTuple):
    """A hot key has over `size` n-grams. Only word ids up to `last_id` are frequent enough."""

    size: int
    last_id: int

    def is_possible(self, word_cols: Sequence[str]) -> Column:
        return greatest(lit(BOUNDARY), *word_cols) <= self.last_id


def _count_trigrams(
    docs: DataFrame, materializers: Sequence[Materializer]
) -> tuple[pd.Index, _HotKeyThreshold, list[DataFrame]]:
    """Return the shortlist, hot key threshold and trigram counts `n`, one part per materializer.

    Counts are partitioned by middle word, so each part's trigram and bigram weights can be computed
    independently.
    """
    with scratch_tables(docs.sparkSession, "trusted") as checkpoint:
        texts = checkpoint(docs.select(valid_utf8_text().alias("text")).distinct())
        word_counts = texts.mapInArrow(shards.count_words, "hash bigint, n bigint")
        word_counts = checkpoint(word_counts.groupBy("hash").agg(F.sum("n").alias("n")))
        top_words = (
            word_counts.orderBy(desc("n"), "hash").limit(SHORTLIST_WORDS).toArrow()
        )
        shortlist = pd.Index(top_words["hash"].to_numpy())
        size_limit = max(
            MIN_HOT_KEY_NGRAMS,
            (word_counts.agg(F.sum("n")).first()[0] or 0) // MAX_HOT_KEYS,
        )
        hot_key_threshold = _HotKeyThreshold(
            size_limit, int((top_words["n"].to_numpy() > size_limit).sum())
        )

        def count_partition(part: int, n_parts: int) -> DataFrame:
            trigrams = texts.mapInArrow(
                lambda batches: shards.extract_trigram_rows(
                    batches, shortlist, part, n_parts
                ),
                "a bigint, b bigint, c bigint",
            )
            return _count_ngrams(trigrams, "a", "b", "c")

        return (
            shortlist,
            hot_key_threshold,
            [
                materializer(count_partition(part, len(materializers)))
                for part, materializer in enumerate(materializers)
            ],
        )


def _count_ngrams(ngrams: DataFrame, *word_cols: str) -> DataFrame:
    """Count rows by `word_cols` as `n`. Distinct higher-order n-grams give continuation counts."""
    return ngrams.groupBy(*word_cols).agg(count("*").alias("n"))


def _plan_sharding(
    bigrams: DataFrame, n_trigrams: int, hot_key_threshold: _HotKeyThreshold
) -> Sharding:
    hot_bigrams = bigrams.where(
        hot_key_threshold.is_possible(["b", "c"]) & (col("n") > hot_key_threshold.size)
    )
    hot_keys = {row.b << SHORT_BITS | row.c for row in hot_bigrams.collect()}
    # Every shard also needs the start-of-text context.
    replicated_keys = pd.Index(sorted({BOUNDARY, *hot_keys}), np.int64)
    return Sharding(
        max(MIN_SHARDS, math.ceil(n_trigrams / SHARD_TRIGRAMS)), replicated_keys
    )


def _estimate_discount(counts: DataFrame) -> Column:
    """Estimate the discount for `n` from counts of counts 1-4; use min(n, 3) / 2 if too sparse."""
    count_of_counts = [
        0,
        *counts.agg(*[count_if(col("n") == n) for n in range(1, 5)]).first(),
    ]
    discounts = [0.5, 1.0, 1.5]
    if all(count_of_counts[1:]):
        ratio = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimates = [
            n - (n + 1) * ratio * count_of_counts[n + 1] / count_of_counts[n]
            for n in (1, 2, 3)
        ]
        if min(estimates) > 0:
            discounts = estimates
    return element_at(lit(discounts), least("n", lit(3)).cast("int"))


def _compute_ngram_weights(
    counts: DataFrame, discount: Column, hot_key_threshold: _HotKeyThreshold
) -> DataFrame:
    """Return each n-gram's words, its `lift`, and its context's `backoff`.

    Context totals are computed with a window. To avoid skew, totals for hot contexts are broadcast
    instead, and their n-grams stay spread across partitions.
    """
    *context_cols, word_col, _ = counts.columns
    hot_contexts = (
        counts.where(hot_key_threshold.is_possible(context_cols))
        .groupBy(*context_cols)
        .agg(
            F.sum(discount).alias("mass"),
            F.sum("n").alias("total"),
            count("*").alias("size"),
        )
        .where(col("size") > hot_key_threshold.size)
    )
    partition_key = xxhash64(*context_cols, when(isnotnull("mass"), col(word_col)))
    context_window = Window.partitionBy(partition_key)
    # Repartition first, since the window's own shuffle would include each row's key and discount.
    ngrams = counts.join(broadcast(hot_contexts), context_cols, "left").repartition(
        partition_key
    )
    with_totals = ngrams.withColumns(
        {
            "mass": coalesce("mass", F.sum(discount).over(context_window)),
            "total": coalesce("total", F.sum("n").over(context_window)),
        }
    )
    lift = (col("n") - discount) / col("mass")
    backoff = col("mass") / col("total")
    return with_totals.select(
        *context_cols, word_col, lift.alias("lift"), backoff.alias("backoff")
    )


def _compute_unigram_weights(
    bigrams: DataFrame, bigram_discount: Column, checkpoint: Materializer
) -> tuple[DataFrame, float]:
    """Return each word's `probability` and context `backoff`, plus the unseen-word probability."""
    unigrams = checkpoint(_count_ngrams(bigrams, "c"))
    discount = _estimate_discount(unigrams)
    mass, total, n_words = unigrams.agg(F.sum(discount), F.sum("n"), count("*")).first()
    unseen_probability = mass / total / (n_words + 1) if n_words else 1.0
    probability = ((col("n") - discount) / (total or 1) + unseen_probability).alias(
        "probability"
    )
    backoff = (F.sum(bigram_discount) / F.sum("n")).alias("backoff")
    contexts = bigrams.groupBy(col("b").alias("c")).agg(backoff)
    return unigrams.select("c", probability).join(contexts, "c"), unseen_probability


@contextmanager
def _temporary_conf(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
