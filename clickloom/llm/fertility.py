"""Quality filtering based on tokenizer fertility.

Public vocabularies are trained on ordinary prose, so prose in a given language tokenizes very
consistently. Markup, symbol noise, word lists and garbled text do not. Three metrics capture this:
characters per token, the share of byte-fallback tokens, and token entropy. Typical values vary by
language, so a reference range around each metric's median is fitted per language and per script.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    count,
    exp,
    explode,
    greatest,
    isnull,
    lit,
    log,
    median,
    percentile,
    size,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from clickloom.llm.documents import document_key, exclude_documents
from clickloom.llm.text_measures import FERTILITY_METRICS, text_measures
from clickloom.llm.vocabularies import Vocabulary
from clickloom.relational import null_safe_join, named_struct
from clickloom.runtime import materialize

VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# Standard deviation floors, so a range does not collapse when most texts are near-duplicates.
MIN_DEVIATION = {
    "chars_per_token": 0.04,
    "byte_fallback_share": 0.01,
    "token_entropy": 0.04,
}

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


def measure_fertility(
    docs: DataFrame, vocabularies: Sequence[str] = VOCABULARIES
) -> DataFrame:
    """Return each row's `key`, `lang`, counts, `script`, per-vocabulary metrics and `base_failed`.

    A text fails the base rules if it is too short or mostly repetitive. Null text counts as short.
    """
    metrics = text_measures([Vocabulary.read(path) for path in vocabularies])
    metrics_df = docs.select(
        document_key().alias("key"), "lang", metrics.alias("measures")
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    metrics_df = metrics_df.select("key", "lang", "measures.*")
    return materialize(
        metrics_df.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)
    )


def fit_reference_ranges(metrics_df: DataFrame, min_texts: int = 30) -> DataFrame:
    """Fit a reference range (`band`) per `script` and `lang`; null `lang` covers the whole script.

    Each distinct text that passes the base rules counts once, and a range requires `min_texts` of
    them. Metrics are rounded to three decimals so that exact quantiles fit in bounded memory.
    """
    n_vocabularies = metrics_df.agg(F.max(size(FERTILITY_METRICS[0]))).first()[0] or 1

    def aggregate_metric(metric: str) -> Column:
        values = [F.round(col(metric)[index], 3) for index in range(n_vocabularies)]
        return array(*[_robust_stats(value, MIN_DEVIATION[metric]) for value in values])

    texts = metrics_df.filter(~col("base_failed"))
    texts = texts.select(
        "key.text_hash", "script", "lang", "n_words", *FERTILITY_METRICS
    )
    lang_groups = explode(array_distinct(array("lang", lit(None))))
    median_words = exp(median(F.round(log("n_words"), 2)))
    reference_range = named_struct(
        usual_words=median_words,
        **{metric: aggregate_metric(metric) for metric in FERTILITY_METRICS},
    )
    return materialize(
        texts.withColumn("lang", lang_groups)
        .distinct()
        .groupBy("script", "lang")
        .agg(count("*").alias("n_texts"), reference_range.alias("band"))
        .filter(col("n_texts") >= min_texts)
    )


def apply_reference_ranges(
    metrics_df: DataFrame, reference_ranges: DataFrame, max_deviations: float = 6.0
) -> DataFrame:
    """Add each row's largest `deviation` from its range, any rejection `reason`, and `kept`.

    A row is checked against its language's range, falling back to its script's if the language is
    null or has no range. Rows with neither are kept if they pass the base rules and contain
    letters. The `max_deviations` limit is inclusive. Ranges widen for texts shorter than the
    median, whose metrics have higher sampling variance.
    """
    language_ranges = reference_ranges.select("script", "lang", "band")
    script_ranges = reference_ranges.filter(isnull("lang")).select(
        "script", col("band").alias("script_band")
    )
    joined = null_safe_join(
        null_safe_join(metrics_df, language_ranges, ["script", "lang"]),
        script_ranges,
        ["script"],
    )

    reference_range = coalesce("band", "script_band")
    length_factor = sqrt(
        greatest(
            (1 + try_divide(reference_range["usual_words"], "n_words")) / 2, lit(1.0)
        )
    )
    worst_metric = greatest(
        *[
            named_struct(
                size=_max_deviation(metric, reference_range) / length_factor,
                figure=lit(metric),
            )
            for metric in FERTILITY_METRICS
        ]
    )
    reason = (
        when(col("base_failed"), "base_rules")
        .when(isnull("script"), "no_letters")
        .when(worst_metric["size"] > max_deviations, worst_metric["figure"])
    )
    evaluated = joined.select(
        *metrics_df.columns,
        worst_metric["size"].alias("deviation"),
        reason.alias("reason"),
    )
    return evaluated.withColumn("kept", isnull("reason"))


def evaluate_fertility(
    docs: DataFrame, vocabularies: Sequence[str] = VOCABULARIES
) -> DataFrame:
    """Return each row's metrics and filter result, using reference ranges fitted on `docs`."""
    metrics_df = measure_fertility(docs, vocabularies)
    return apply_reference_ranges(metrics_df, fit_reference_ranges(metrics_df))


def drop_low_quality(
    docs: DataFrame, vocabularies: Sequence[str] = VOCABULARIES
) -> DataFrame:
    """Drop documents with any row rejected by `evaluate_fertility`; leave other rows unchanged."""
    rejected = evaluate_fertility(docs, vocabularies).filter(~col("kept"))
    return exclude_documents(docs, materialize(rejected.select("key")))


def _robust_stats(value: Column, min_deviation: float) -> Column:
    quartiles = percentile(value, [0.25, 0.5, 0.75])
    deviation = greatest(
        (quartiles[2] - quartiles[0]) / _IQR_PER_STDDEV, lit(min_deviation)
    )
    return named_struct(median=quartiles[1], deviation=deviation)


def _max_deviation(metric: str, reference_range: Column) -> Column:
    def abs_z_score(value: Column, stats: Column) -> Column:
        return F.abs(value - stats["median"]) / stats["deviation"]

    return array_max(zip_with(metric, reference_range[metric], abs_z_score))
