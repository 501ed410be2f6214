"""Corpus pipeline: quality filtering, exact and near deduplication, mixing and tokenization.

Each stage consumes the full output of the previous one. That output is written to shared storage
and read back, so losing an executor requires recomputing at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from clickloom.llm.bpe import encode_documents
from clickloom.llm.exact_dedup import drop_exact_duplicates
from clickloom.llm.fertility import drop_low_quality
from clickloom.llm.jaccard_join import drop_near_duplicates
from clickloom.llm.mixing import mix_documents
from clickloom.llm.queries import TOKENIZER
from clickloom.llm.vocabularies import TOKEN_ID
from clickloom.queries.datasets import Datasets
from clickloom.runtime import new_temp_path, scratch_folder
from clickloom.sources.parquet import write_and_reload


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, as well as tokenization outliers."""
    return drop_low_quality(docs)


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ID. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the largest ID in each near-duplicate cluster (80% 5-gram overlap)."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, rebalancing by source, language and topic. Null is its own group."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's packed token IDs and token count. Null or empty text has no tokens."""
    n_tokens = (
        (length("token_ids") / TOKEN_ID.itemsize).cast("bigint").alias("n_tokens")
    )
    return encode_documents(docs, TOKENIZER).select(
        "doc_id", "source", "lang", n_tokens, "token_ids"
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mix_sources", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, retaining only the final output."""
    docs = Datasets(spark, sf_dir).table("documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_folder(spark, "pipeline") as scratch:
        for name, stage in intermediate_stages:
            docs = write_and_reload(
                stage(spark, docs, sf_dir), f"{scratch.path}/{name}"
            )
        return write_and_reload(
            final_stage(spark, docs, sf_dir), new_temp_path(spark, "tokens")
        )
