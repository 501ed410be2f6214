"""Resample a corpus to target token shares by source, language and topic.

Iterative proportional fitting (raking) finds one factor per source, language and topic. Their
product is a document's sampling rate, calibrated so that expected token counts match all three
target marginals at once. Sampling is hash-based, so reruns select the same documents.

Every category gets its own target and factor, however small it is. Fitting only needs token totals
per (source, language, topic) cell. A small cell table is raked on the driver, and a larger one goes
through the same steps as Spark joins.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count_if,
    exp,
    explode,
    greatest,
    least,
    lit,
    log,
    octet_length,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from clickloom.llm.batches import TokenizedTexts, as_struct, apply_batch_udf, hash_words
from clickloom.llm.documents import document_key
from clickloom.relational import null_safe_join, named_struct, union_all
from clickloom.runtime import materialize, scratch_tables

DIMENSIONS = ("source", "lang", "topic")
N_TOPICS = 8
MIN_TOPIC_WORD_CHARS = 5

MAX_SWEEPS = 1_000
TOLERANCE = 1e-9

# Size limit for collecting or broadcasting a table, estimated as key bytes plus per-row overhead.
SMALL_TABLE_BYTES = 16 << 20
ROW_BYTES = 100

Weights = Mapping[str | None, float]
Tables = dict[str, DataFrame]


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. `factors` maps each dimension to a table of category and `log_factor`.

    Factors diverge when targets conflict, so they are stored in log space to avoid overflow.
    """

    factors: Tables
    max_epochs: float
    gap: float
    """Maximum error between expected and target token counts, as a fraction of the token budget."""


def document_profile(n_tokens: str | None = None, topic: str | None = None) -> Column:
    """Return a struct of a document's `source`, `lang`, `topic` and `n_tokens`.

    If no token count column is given, the word count is used. If no topic column is given, words
    are hashed into `N_TOPICS` buckets, and the topic is the bucket with the most words of at least
    `MIN_TOPIC_WORD_CHARS` characters (the first on a tie). Text without such words has a null topic.
    """
    inferred = apply_batch_udf(
        lambda: _words_and_topics, "n_tokens bigint, topic string"
    )
    return named_struct(
        source=col("source").cast("string"),
        lang=col("lang").cast("string"),
        topic=col(topic).cast("string") if topic else inferred["topic"],
        n_tokens=zeroifnull(n_tokens) if n_tokens else inferred["n_tokens"],
    )


def fit_mixture(
    docs: DataFrame,
    profile: Column,
    targets: Mapping[str, Weights] | None = None,
    token_share: float = 0.5,
    temperature: float = 2.0,
    max_epochs: float = 1.0,
) -> Mixture:
    """Fit sampling rates, capped at `max_epochs`, that select `token_share` of all tokens.

    `targets` gives relative weights per dimension; omitted categories are not sampled. A dimension
    without targets uses temperature sampling: its shares are raised to the power 1 / `temperature`.
    Null is treated as its own category. If a category has too few tokens, the shortfall is
    redistributed to the others. If the targets conflict, a warning reports the remaining error.
    """
    targets = targets or {}
    if set(targets) - set(DIMENSIONS) or any(
        w < 0 for t in targets.values() for w in t.values()
    ):
        raise ValueError(f"Targets are non-negative weights for some of {DIMENSIONS}")
    profiles = docs.select(profile.alias("profile")).select("profile.*")
    with scratch_tables(docs.sparkSession, "mixture") as checkpoint:
        token_sum = F.sum("n_tokens").cast("double").alias("n_tokens")
        cells = checkpoint(profiles.groupBy(*DIMENSIONS).agg(token_sum))
        capacity = when(col("weight") > 0, col("n_tokens") * max_epochs).otherwise(0.0)
        marginals = {}
        for dim in DIMENSIONS:
            totals = _with_weight(
                cells.groupBy(dim).agg(token_sum), targets.get(dim), temperature
            )
            marginals[dim] = checkpoint(totals.withColumn("supply", capacity))
        capacities = [
            _collect_sum(marginal, "supply") for marginal in marginals.values()
        ]
        budget = min(token_share * _collect_sum(cells, "n_tokens"), *capacities)
        goals = {
            dim: _allocate_budget(budget, marginal)
            for dim, marginal in marginals.items()
        }

        rake = _rake_in_memory if _is_small(cells, *DIMENSIONS) else _rake_by_joins
        factors, max_error = rake(
            cells, goals, float(max_epochs), TOLERANCE * max(budget, 1)
        )
    gap = max_error / max(budget, 1)
    if gap > 1e-3:
        warnings.warn(
            f"No mixture meets all targets; one is missed by {gap:.1%}", stacklevel=2
        )
    return Mixture(factors, float(max_epochs), gap)


def sample_documents(
    docs: DataFrame, profile: Column, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Return each `row` as a struct with its `profile`, `rate` and number of sampled `copies`.

    A document with no tokens does not affect the fit and is sampled at its cell's rate, which is 0
    if any of its categories has no tokens. Rows with the same id and text share a random draw.
    """
    draw = shiftrightunsigned(xxhash64(lit(seed), document_key()), 11) / 2.0**53
    rows = docs.select(
        struct("*").alias("row"), profile.alias("profile"), draw.alias("luck")
    )
    factors = {
        dim: broadcast(table) if _is_small(table, dim) else table
        for dim, table in mixture.factors.items()
    }
    rows = _with_rate(rows.select("*", "profile.*"), factors, mixture.max_epochs)
    copies = ceil(col("rate") - col("luck")).cast("int")
    return rows.select("row", "profile", "rate", copies.alias("copies"))


def mix_documents(
    docs: DataFrame,
    seed: int = 0,
    n_tokens: str | None = None,
    topic: str | None = None,
    **options,
) -> DataFrame:
    """Fit a mixture and return the sampled rows unchanged, once per sampled copy.

    `n_tokens` and `topic` are passed to `document_profile`, and `options` to `fit_mixture`.
    """
    profile = document_profile(n_tokens, topic)
    sampled = sample_documents(
        docs, profile, fit_mixture(docs, profile, **options), seed
    )
    return sampled.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )


def _words_and_topics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedTexts.of(texts)
    buckets = (hash_words(pc.utf8_lower(words.distinct)) % N_TOPICS).astype(np.int64)
    is_long = pc.utf8_length(words.distinct).to_numpy() >= MIN_TOPIC_WORD_CHARS
    bins = words.owners * N_TOPICS + buckets[words.codes]
    counts = np.bincount(bins, is_long[words.codes], len(texts) * N_TOPICS).reshape(
        -1, N_TOPICS
    )
    topic_ids = pa.array(counts.argmax(axis=1), mask=~counts.any(axis=1))
    topics = pa.array([f"topic_{i}" for i in range(N_TOPICS)]).take(topic_ids)
    return as_struct(n_tokens=words.counts, topic=topics)


def _collect_sum(rows: DataFrame, value: Column | str) -> float:
    return rows.agg(F.sum(value)).first()[0] or 0.0


def _is_small(table: DataFrame, *keys: str) -> bool:
    return (
        _collect_sum(table, octet_length(concat_ws("", *keys)) + ROW_BYTES)
        <= SMALL_TABLE_BYTES
    )


def _with_weight(
    totals: DataFrame, target: Weights | None, temperature: float
) -> DataFrame:
    """Add each category's `weight` from `target` or, if None, its temperature-scaled token count."""
    if target is None:
        return totals.withColumn("weight", F.pow("n_tokens", 1 / temperature))
    dim = totals.columns[0]
    weights = pa.table(
        {
            dim: pa.array(list(target)).cast(pa.string()),
            "weight": pa.array(map(float, target.values()), pa.float64()),
        }
    )
    return null_safe_join(
        totals, totals.sparkSession.createDataFrame(weights), [dim]
    ).fillna(0.0, "weight")


def _with_rate(rows: DataFrame, factors: Tables, max_rate: float) -> DataFrame:
    """Add `rate`, a document's expected number of copies (its sampling probability if below 1)."""
    rows = rows.withColumn("log_rate", lit(0.0))
    log_rate = col("log_rate") + coalesce("log_factor", lit(-math.inf))
    for dim in DIMENSIONS:
        rows = null_safe_join(rows, factors[dim].select(dim, "log_factor"), [dim])
        rows = rows.withColumn("log_rate", log_rate).drop("log_factor")
    return rows.withColumn("rate", least(exp("log_rate"), lit(max_rate))).drop(
        "log_rate"
    )


def _allocate_budget(budget: float, marginal: DataFrame) -> DataFrame:
    """Split the budget by `weight` into a `goal` per category, water-filling up to its `supply`."""
    weight, cap = col("weight"), col("supply")
    level, prev_n_uncapped = 0.0, None
    while True:
        below_cap = cap > weight * level
        n_uncapped, uncapped_weight, allocated = marginal.agg(
            count_if(below_cap),
            F.sum(when(below_cap, weight)),
            F.sum(when(~below_cap, cap)),
        ).first()
        if n_uncapped in (0, prev_n_uncapped):
            return marginal.select(
                marginal.columns[0], least(cap, weight * level).alias("goal")
            )
        level = max(level, (budget - (allocated or 0.0)) / uncapped_weight)
        prev_n_uncapped = n_uncapped


def _rake_by_joins(
    cells: DataFrame, goals: Tables, max_rate: float, tolerance: float
) -> tuple[Tables, float]:
    """Rescale each dimension's factors in turn until all marginals converge to their goals.

    Returns the factors and the maximum remaining error, in tokens.
    """
    factors = {
        dim: table.withColumn("log_factor", lit(0.0)) for dim, table in goals.items()
    }
    goal = col("goal")
    step = when(goal > 0, log(goal / greatest("reached", lit(1e-100)))).otherwise(
        -math.inf
    )

    def compute_marginal(dim: str) -> DataFrame:
        expected = F.sum(col("n_tokens") * col("rate")).alias("reached")
        totals = _with_rate(cells, factors, max_rate).groupBy(dim).agg(expected)
        return null_safe_join(factors[dim], totals, [dim])

    with ExitStack() as stack:
        for _ in range(MAX_SWEEPS):
            # Drop the previous sweep's scratch tables only after this sweep's are written.
            with stack.pop_all():
                checkpoint = stack.enter_context(
                    scratch_tables(cells.sparkSession, "sweep")
                )
                for dim in DIMENSIONS:
                    scaled = compute_marginal(dim).withColumn(
                        "log_factor", col("log_factor") + step
                    )
                    factors[dim] = checkpoint(scaled.drop("reached"))
            marginals = union_all(compute_marginal(dim).drop(dim) for dim in DIMENSIONS)
            max_error = (
                marginals.agg(F.max(F.abs(col("reached") - goal))).first()[0] or 0.0
            )
            if max_error <= tolerance:
                break
        return {
            dim: materialize(table.drop("goal")) for dim, table in factors.items()
        }, max_error


def _rake_in_memory(
    cells: DataFrame, goals: Tables, max_rate: float, tolerance: float
) -> tuple[Tables, float]:
    """Driver-side version of `_rake_by_joins` for small tables; avoids a Spark job per step."""
    table = cells.toArrow().sort_by([(dim, "ascending") for dim in DIMENSIONS])
    tokens = table["n_tokens"].to_numpy()
    marginals = {dim: goals[dim].toArrow() for dim in DIMENSIONS}
    codes = {
        dim: pc.index_in(table[dim], marginals[dim][dim]).to_numpy()
        for dim in DIMENSIONS
    }
    targets = {dim: marginals[dim]["goal"].to_numpy() for dim in DIMENSIONS}
    log_factors = {dim: np.zeros(len(goal)) for dim, goal in targets.items()}

    def compute_marginal(dim: str) -> np.ndarray:
        rates = np.exp(
            sum(log_factors[other_dim][code] for other_dim, code in codes.items())
        )
        return np.bincount(
            codes[dim], tokens * np.minimum(rates, max_rate), len(targets[dim])
        )

    with np.errstate(divide="ignore", over="ignore"):
        for _ in range(MAX_SWEEPS):
            for dim, goal in targets.items():
                log_factors[dim] += np.log(
                    goal / np.maximum(compute_marginal(dim), 1e-100)
                )
            max_error = max(
                np.abs(compute_marginal(dim) - targets[dim]).max(initial=0)
                for dim in DIMENSIONS
            )
            if max_error <= tolerance:
                break

    def build_factor_table(dim: str) -> DataFrame:
        factors = pa.table({dim: marginals[dim][dim], "log_factor": log_factors[dim]})
        return cells.sparkSession.createDataFrame(factors)

    return {dim: build_factor_table(dim) for dim in DIMENSIONS}, float(max_error)
