"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Totals are additive, so the corpus is never rescanned: an insert adds a document's count, a delete
subtracts it, and an update does both. A batch's cost depends on its size, not on earlier batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from clickloom.llm.batches import BatchFunction, as_lists, apply_batch_udf
from clickloom.llm.vocabularies import Vocabulary
from clickloom.relational import explode_structs, literal_rows, named_struct
from clickloom.runtime import materialize
from clickloom.sources.incremental import IncrementalTable

GROUP_KEYS = ("source", "lang", "tokenizer")
TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)


def count_tokens(docs: DataFrame, vocabulary_paths: Sequence[str]) -> DataFrame:
    """Return `doc_id`, `source`, `lang`, `tokenizer` and `n_tokens` per row and vocabulary.

    `tokenizer` identifies the file and its version. Null or empty text has zero tokens, and special
    tokens are encoded as ordinary text. Input rows are not deduplicated.
    """
    vocabularies = [Vocabulary.read(path) for path in vocabulary_paths]

    def make_batch_fn() -> BatchFunction:
        encoders = [vocabulary.encoder() for vocabulary in vocabularies]

        def count_batch_tokens(texts: pa.Array) -> pa.Array:
            strings = texts.to_pylist()
            counts = [list(map(len, encoder.encode(strings))) for encoder in encoders]
            return as_lists(np.array(counts, np.int64).T)

        return count_batch_tokens

    doc_counts = docs.select(
        "doc_id",
        "source",
        "lang",
        apply_batch_udf(make_batch_fn, "array<bigint>").alias("n"),
    )
    count_structs = [
        named_struct(tokenizer=lit(vocabulary.version), n_tokens=col("n")[index])
        for index, vocabulary in enumerate(vocabularies)
    ]
    return doc_counts.select("doc_id", "source", "lang", explode_structs(count_structs))


def insert_deltas(counts: DataFrame) -> DataFrame:
    """Return positive deltas from the token counts of inserted documents."""
    return _to_signed_deltas(counts, 1)


def delete_deltas(counts: DataFrame) -> DataFrame:
    """Return negative deltas for deleted documents, given their previously recorded counts."""
    return _to_signed_deltas(counts, -1)


def update_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose token count, source or language has changed."""
    return delete_deltas(before).union(insert_deltas(after))


class TokenRollup:
    """Token totals stored under `root`. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._table = IncrementalTable(spark, root)

    @property
    def batch_ids(self) -> list[str]:
        """The IDs of committed batches, in commit order."""
        return self._table.progress.get("batch_ids", [])

    def totals(self) -> DataFrame:
        """Return `n_docs` and `n_tokens` for each non-empty group. Null is a valid key value."""
        return (
            self._table.read()
            if self._table.exists
            else literal_rows(self._spark, [], TOTALS_SCHEMA)
        )

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch of deltas and return True, or return False if it was already committed.

        The totals and batch ID are committed atomically, so a batch is applied exactly once
        despite retries or job failures. A batch that subtracts more than a group contains is
        rejected entirely.
        """
        if batch_id in self.batch_ids:
            return False
        n_docs = col("n_docs")
        n_tokens = col("n_tokens")
        groups = self.totals().unionByName(deltas).groupBy(*GROUP_KEYS)
        totals = materialize(
            groups.agg(*[F.sum(name).alias(name) for name in ("n_docs", "n_tokens")])
        )
        is_invalid = (n_docs < 0) | (n_tokens < 0) | ((n_docs == 0) & (n_tokens > 0))
        if invalid_row := totals.filter(is_invalid).first():
            raise ValueError(
                f"Batch {batch_id} removes what was never added: {invalid_row}"
            )
        self._table.replace(
            totals.filter(n_docs > 0), {"batch_ids": [*self.batch_ids, batch_id]}
        )
        return True


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.select(
        *[col(name).cast("string") for name in GROUP_KEYS],
        lit(sign).cast("bigint").alias("n_docs"),
        (sign * zeroifnull("n_tokens").cast("bigint")).alias("n_tokens"),
    )
