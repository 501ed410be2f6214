"""Traffic source classification and detection of attribution artifacts."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import when

from clickloom.conventions import PLACEHOLDER_SOURCES
from clickloom.functions.values import ColumnLike, as_column


def classify_source(source: ColumnLike, own_domains: Collection[str] = ()) -> Column:
    """Classify a traffic source as 'missing', 'filler' (placeholder), 'self_referral' or 'real'."""
    source = as_column(source)
    category = when(source.isNull(), "missing").when(
        source.isin(*PLACEHOLDER_SOURCES), "filler"
    )
    for domain in own_domains:
        category = category.when(
            (source == domain) | source.endswith(f".{domain}"), "self_referral"
        )
    return category.otherwise("real")


def is_attribution_artifact(
    source: ColumnLike, own_domains: Collection[str] = ()
) -> Column:
    """Return whether a source is a placeholder or self-referral, not a real channel. Never null."""
    return classify_source(source, own_domains).isin("filler", "self_referral")
