"""Role suggestions for events that are not in the vocabulary.

Each event name is represented by a weighted feature vector in each of four facets. Unmapped names
are compared with known ones by cosine similarity per facet, using a join on shared features.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    concat,
    desc,
    explode,
    lit,
    log,
    lower,
    nvl,
    regexp_extract_all,
    regexp_replace,
    sqrt,
    when,
)

from clickloom.conventions import ITEMS_PARAM
from clickloom.functions.aggregates import total
from clickloom.functions.params import param_keys
from clickloom.functions.values import list_size, site_section
from clickloom.operators.rollups import event_counts, sum_events
from clickloom.operators.sequences import session_sequences
from clickloom.relational import (
    explode_structs,
    named_struct,
    union_with_label,
    top_k,
    with_group_aggregates,
)
from clickloom.runtime import materialize

FACET_WEIGHTS = {"name": 0.55, "params": 0.15, "pages": 0.15, "neighbours": 0.15}


def suggest_event_roles(
    events: DataFrame, roles: DataFrame, likely_threshold: float = 0.4
) -> DataFrame:
    """Return one row per unmapped event name, with the role of the most similar known event.

    `score`, from 0 to 1, is a weighted sum of similarities in spelling, parameters, site sections
    and neighbouring events. `confidence` is 'misspelling' if the two names differ only in case and
    punctuation, 'likely' if the score is at least `likely_threshold`, and 'weak' otherwise.
    """
    usage = materialize(_usage_counts(events))
    unmapped = sum_events(usage).join(roles, "event_name", "left_anti")
    names = unmapped.select("event_name").union(roles.select("event_name"))
    features = union_with_label(
        "facet",
        {
            "name": names.withColumns(
                {"feature": explode(_trigrams()), "events": lit(1)}
            ),
            "params": usage.select(
                "event_name", explode("keys").alias("feature"), "events"
            ),
            "pages": usage.select(
                "event_name", col("section").alias("feature"), "events"
            ),
            "neighbours": _neighbour_counts(events),
        },
    )
    similarities = _cosine_similarities(
        materialize(_feature_vectors(features, usage)), roles
    )

    normalized_name = _normalize_name("event_name")
    same_spelling = (normalized_name == _normalize_name("closest_event")) & (
        normalized_name != ""
    )
    score = sum(
        weight * col(f"{facet}_similarity") for facet, weight in FACET_WEIGHTS.items()
    )
    scored = similarities.withColumns(
        {"same_spelling": same_spelling, "score": F.round(score, 6)}
    )
    sort_order = [desc("same_spelling"), desc("score"), "closest_event"]
    is_likely = col("score") >= likely_threshold
    confidence = when(col("same_spelling"), "misspelling").when(is_likely, "likely")
    return unmapped.join(
        top_k(scored, 1, sort_order, ["event_name"]), "event_name", "left"
    ).select(
        "event_name",
        "events",
        "suggested_role",
        "closest_event",
        confidence.otherwise("weak").alias("confidence"),
        "score",
        *[f"{facet}_similarity" for facet in FACET_WEIGHTS],
    )


def _normalize_name(column: str) -> Column:
    return regexp_replace(lower(column), r"[^\p{L}\p{N}]", "")


def _trigrams() -> Column:
    """Return the event name's distinct character trigrams, after delimiting its words with spaces."""
    words = lower(regexp_replace("event_name", r"(?<=\p{Ll})(?=\p{Lu})", " "))
    padded = regexp_replace(concat(lit(" "), words, lit(" ")), r"[^\p{L}\p{N}]+", " ")
    return array_distinct(regexp_extract_all(padded, lit("(?=(...))"), 1))


def _usage_counts(events: DataFrame) -> DataFrame:
    """Count rows per event name, site section and list of parameter keys."""
    attributes = events.dropna(subset="event_name").select(
        "event_name",
        site_section("page").alias("section"),
        nvl(param_keys(), array()).alias("keys"),
        when(list_size("item_categories") > 0, ITEMS_PARAM).alias("items"),
    )
    keys = array_distinct(array_append("keys", col("items")))
    return event_counts(attributes, attributes.columns).withColumn("keys", keys)


def _neighbour_counts(events: DataFrame) -> DataFrame:
    pairs = session_sequences(events).selectExpr(
        "event_name", "previous.event_name AS before"
    )
    features = [
        named_struct(event_name="event_name", feature=concat(lit("after "), "before")),
        named_struct(event_name="before", feature=concat(lit("before "), "event_name")),
    ]
    return event_counts(pairs.dropna(), pairs.columns).select(
        explode_structs(features), "events"
    )


def _feature_vectors(features: DataFrame, usage: DataFrame) -> DataFrame:
    """Compute feature weights for each event name, L2-normalized per facet.

    Parameters are IDF-weighted over the whole table, so one present on every row has zero weight.
    """
    counts = materialize(
        sum_events(features.dropna(), ["event_name", "facet", "feature"])
    )
    counts = with_group_aggregates(
        counts, ["facet", "feature"], everywhere=F.sum("events")
    )
    idf = log(usage.agg(F.sum("events")).scalar() / col("everywhere"))
    weight = sqrt("events") * when(col("facet") == "params", idf).otherwise(1)
    weighted = counts.withColumn("weight", weight).filter(col("weight") > 0)
    norm = sqrt(F.sum(col("weight") ** 2))
    return with_group_aggregates(weighted, ["event_name", "facet"], norm=norm).select(
        "event_name", "facet", "feature", (col("weight") / col("norm")).alias("weight")
    )


def _cosine_similarities(vectors: DataFrame, roles: DataFrame) -> DataFrame:
    """Compute cosine similarity per facet between unmapped and known names that share a feature."""
    known_vectors = vectors.join(roles, "event_name").selectExpr(
        "facet",
        "feature",
        "weight AS known_weight",
        "event_name AS closest_event",
        "event_role AS suggested_role",
    )
    weight_product = col("weight") * col("known_weight")
    return (
        vectors.join(roles, "event_name", "left_anti")
        .join(known_vectors, ["facet", "feature"])
        .groupBy("event_name", "closest_event", "suggested_role")
        .agg(
            *[
                F.round(total(weight_product, col("facet") == facet), 6).alias(
                    f"{facet}_similarity"
                )
                for facet in FACET_WEIGHTS
            ]
        )
    )
