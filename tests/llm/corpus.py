"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence
from itertools import accumulate, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

SYLLABLES = {
    "en": ("th", "er", "on", "an", "re", "ing", "ed", "st", "ou", "ly", "at", "es"),
    "ru": ("по", "ра", "ст", "ни", "ко", "ен", "ть", "ов", "ли", "ал", "ре", "во"),
}

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\v\f\r",
    "word",
    "nul\x00byte and\x1cseparators\x85too\xa0and\N{IDEOGRAPHIC SPACE}more",
    "cafe\N{COMBINING ACUTE ACCENT} café İstanbul ΟΔΟΣ 日本語のテキスト 🙂🙂 𝒳 ½ ٣",
    "a" * 70_000,
    "line\r\nline\r\n\r\nline\n \n \nline",
)

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "kept",
    "name",
    "node",
    "n_rows",
    "profile",
    "rate",
    "copies",
    "topic",
)


def generate_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate pseudo-language text with Zipf-distributed word frequencies."""
    words = [
        "".join(parts)
        for size in (1, 2, 3)
        for parts in product(SYLLABLES[lang], repeat=size)
    ]
    weights = list(accumulate(1 / rank for rank in range(3, len(words) + 3)))
    return " ".join(random.Random(seed).choices(words, cum_weights=weights, k=n_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` rows, with optional `lang` and `source` values."""
    return spark.createDataFrame(make_documents_table(rows))


def make_documents_table(rows: Iterable[Sequence]) -> pa.Table:
    defaults = {"lang": "en", "source": "web"}
    return pa.Table.from_pylist(
        [defaults | dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    column_exprs = [f"'own {name}' AS {name}" for name in CONFLICTING_COLUMNS]
    return docs.selectExpr("*", *column_exprs, "map('a', 1) AS `odd.name`")


def load_sample_texts(data_root: Path, scale: str = "sf0.001") -> dict[int, str]:
    table = pq.read_table(data_root / scale / "documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
