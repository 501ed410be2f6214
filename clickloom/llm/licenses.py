"""License detection: retrieve candidate templates with MinHash LSH, then verify by containment.

Each text is split into six-word windows with 50% overlap, so every three-word shingle falls in a
window. Templates are indexed by their windows at every offset. A window that contains an entire
short template, or two adjacent shingles of a long one, therefore has a Jaccard similarity of at
least `WINDOW_SIMILARITY` to an indexed window. The banding is tuned to reach the requested recall
at that similarity.

The index is broadcast, so full texts are never shuffled, only the words around an LSH collision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from clickloom.llm.banding import LshBanding
from clickloom.llm.documents import document_key, valid_utf8_text
from clickloom.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from clickloom.relational import explode_structs, literal_rows, named_struct

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 4
STRIDE = 3
WINDOW_SIMILARITY = 1 / WINDOW_SHINGLES
MAX_HASHES = 64

# These limits cap the broadcast index at 1.6 million rows. Split long licenses into excerpts.
MAX_TEMPLATE_CHARS = 2_000
MAX_CATALOG_CHARS = 50_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Return each row's `doc_id` and detected `licenses` (name and containment, sorted by name).

    Containment is the fraction of a template's shingles found near a candidate window, within a
    span of three times the template's length. Case, punctuation and line breaks are ignored. Only
    the license with the highest containment in each family is reported, including ties. Null or
    empty text yields no licenses, and duplicate rows each get a result.
    """
    banding = LshBanding.for_recall(WINDOW_SIMILARITY, recall, MAX_HASHES)
    catalog = _build_template_catalog(docs.sparkSession, templates)
    tokenized = docs.select(
        document_key().alias("key"), _extract_words().alias("words")
    )

    n_shared = size(array_intersect("shingles", _shingles(col("stretch"))))
    matches = (
        _find_candidates(tokenized, catalog, banding)
        .join(broadcast(catalog), "template")
        .groupBy("key", "family", "license")
        .agg(F.max(n_shared / size("shingles")).alias("containment"))
        .filter(col("containment") >= min_containment)
    )
    matches_by_doc = matches.groupBy("key").agg(
        collect_list(struct("license", "containment", "family")).alias("found")
    )
    joined = tokenized.select("key").join(matches_by_doc, "key", "left")
    best_matches = _best_match_per_family(coalesce("found", array()))
    return joined.select("key.doc_id", best_matches.alias("licenses"))


def _build_template_catalog(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    lengths = [len(template.text) for template in templates]
    if max(lengths, default=0) > MAX_TEMPLATE_CHARS or sum(lengths) > MAX_CATALOG_CHARS:
        raise ValueError(
            f"A template may have {MAX_TEMPLATE_CHARS} characters, and all {MAX_CATALOG_CHARS}"
        )
    rows = [(template_id, *template) for template_id, template in enumerate(templates)]
    catalog = literal_rows(
        spark, rows, "template int, license string, family string, text string"
    )
    catalog = catalog.withColumn("words", _extract_words())
    if too_short := catalog.filter(size("words") < SHINGLE_WORDS).first():
        raise ValueError(
            f"The template {too_short.text!r} has under {SHINGLE_WORDS} words"
        )
    return catalog.withColumns(
        {"length": size("words"), "shingles": array_distinct(_shingles(col("words")))}
    )


def _find_candidates(
    docs: DataFrame, catalog: DataFrame, banding: LshBanding
) -> DataFrame:
    """Return LSH candidates: document `key`, `template` and the surrounding words (`stretch`)."""
    index = (
        _band_keys(catalog, 1, banding)
        .select("band_key", "template", "length")
        .distinct()
    )
    collisions = _band_keys(docs, STRIDE, banding).join(broadcast(index), "band_key")
    # Align spans to multiples of the template length so a notice's collisions deduplicate to a few.
    length = col("length")
    context_start = greatest(col("start") - col("start") % length - length, lit(0))
    context = F.slice("words", context_start + 1, 3 * length + WINDOW_SHINGLES)
    return collisions.select("key", "template", context.alias("stretch")).distinct()


def _band_keys(tokenized: DataFrame, stride: int, banding: LshBanding) -> DataFrame:
    """Explode `words` into one row per window and band, adding `start` and `band_key`."""
    last_start = size("words") - SHINGLE_WORDS
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(stride)))

    def hash_shingle(offset: int) -> Column:
        # Windows that run past the end repeat the last shingle, which leaves their set unchanged.
        position = least(col("start") + offset, last_start)
        return xxhash64(*[get("words", position + i) for i in range(SHINGLE_WORDS)])

    shingles = {
        f"shingle_{offset}": hash_shingle(offset) for offset in range(WINDOW_SHINGLES)
    }
    seeds = [
        named_struct(
            **{
                f"seed_{row}": xxhash64(lit(band), lit(row))
                for row in range(banding.rows)
            }
        )
        for band in range(banding.bands)
    ]
    minhashes = [
        least(
            *[xxhash64(col(name).bitwiseXOR(col(f"seed_{row}"))) for name in shingles]
        )
        for row in range(banding.rows)
    ]
    # Generators pin the evaluation order, so shingles are hashed once per window, not per band.
    return (
        tokenized.select("*", explode(starts).alias("start"))
        .select("*", explode_structs([named_struct(**shingles)]))
        .select("*", explode_structs(seeds))
        .withColumn("band_key", xxhash64(*minhashes))
    )


def _extract_words() -> Column:
    return regexp_extract_all(lower(valid_utf8_text()), lit(r"[\p{L}\p{N}]+"), 0)


def _shingles(words: Column) -> Column:
    starts = sequence(lit(1), size(words) - SHINGLE_WORDS + 1)
    return transform(
        starts, lambda i: array_join(F.slice(words, i, SHINGLE_WORDS), " ")
    )


def _best_match_per_family(matches: Column) -> Column:
    def is_best(match: Column) -> Column:
        family_matches = F.filter(
            matches, lambda other: other["family"] == match["family"]
        )
        return match["containment"] == array_max(family_matches["containment"])

    best_matches = transform(
        F.filter(matches, is_best), lambda match: match.dropFields("family")
    )
    return sort_array(best_matches)
