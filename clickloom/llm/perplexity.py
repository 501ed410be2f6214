"""Quality filter that rejects documents with high perplexity under a model of trusted text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    percentile,
    pmod,
    when,
)

from clickloom.llm.documents import broadcast_if_small, document_key
from clickloom.llm.kneser_ney import TrigramModel
from clickloom.relational import null_safe_join
from clickloom.runtime import scratch_folder

# Hold out one in N trusted texts from training to calibrate thresholds on unseen, good text.
HOLDOUT_MODULUS = 5


def evaluate_perplexity(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.99,
    threshold_multiplier: float = 1.25,
    min_texts: int = 30,
) -> DataFrame:
    """Return each row's `doc_id`, `lang`, `perplexity`, per-language `threshold` and `kept` flag.

    The model is trained on the documents in `trusted_ids`, excluding a holdout set. A language's
    threshold is `threshold_multiplier` times the perplexity `quantile` of its distinct holdout
    texts, and rows at or below it are kept. Null is treated as its own language. Languages with
    fewer than `min_texts` holdout texts fall back to a global threshold. If the whole holdout set
    is also too small, the threshold is null and all rows are kept. Duplicate rows each get the
    same result.
    """
    trusted = broadcast_if_small(trusted_ids.select("doc_id"))
    is_train = pmod(document_key()["text_hash"], lit(HOLDOUT_MODULUS)) > 0
    train_docs = (
        docs.select("doc_id", "text")
        .join(trusted, "doc_id", "left_semi")
        .filter(is_train)
    )
    with scratch_folder(docs.sparkSession, "model") as scratch:
        scores = TrigramModel.train(train_docs, scratch.path).perplexities(
            docs, ["lang"]
        )
    scores = scores.select("key.*", "lang", "perplexity")

    holdout = scores.join(trusted, "doc_id", "left_semi")
    holdout = holdout.filter(pmod("text_hash", lit(HOLDOUT_MODULUS)) == 0)
    holdout = holdout.groupBy("lang", "text_hash").agg(
        F.max("perplexity").alias("perplexity")
    )
    # Rounding in log space bounds memory use while keeping the quantile accurate to 0.1%.
    cutoff = threshold_multiplier * exp(
        percentile(F.round(log("perplexity"), 3), quantile)
    )
    cutoff = when(count("*") >= min_texts, cutoff)
    lang_thresholds = holdout.groupBy("lang").agg(cutoff.alias("threshold"))

    threshold = coalesce("threshold", holdout.agg(cutoff).scalar())
    joined = null_safe_join(scores, lang_thresholds, ["lang"]).withColumn(
        "threshold", threshold
    )
    is_kept = coalesce(col("perplexity") <= col("threshold"), lit(True))
    return joined.select(
        "doc_id", "lang", "perplexity", "threshold", is_kept.alias("kept")
    )
