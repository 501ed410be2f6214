"""Exact deduplication using deterministic block ids.

Texts are split into fixed-size blocks, and a sort assigns identical blocks the same integer id (the
`name` column). Adjacent ids are then paired and assigned new ids the same way, halving each text
until a single id remains. Hashes are only used for partitioning; the values themselves are
compared, so two texts have the same identity if and only if they are byte-identical.

The text is shuffled once. Hot buckets are salted, so no task sorts a large group of duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    dense_rank,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
)

from clickloom.llm.documents import document_key, select_kept_documents, text_or_empty
from clickloom.relational import (
    null_safe_join,
    named_struct,
    union_all,
    with_group_aggregates,
)
from clickloom.runtime import materialize, scratch_folder
from clickloom.sources.parquet import write_and_reload

BLOCK_BYTES = 2048

# A bucket is salted if it holds more than MIN_LANE_BLOCKS blocks and more than 1 / MAX_HOT_BUCKETS
# of all blocks. At most MAX_HOT_BUCKETS can qualify, which bounds the broadcast size.
MIN_LANE_BLOCKS = 256
MAX_HOT_BUCKETS = 100_000


def find_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return each document's `key`, text `identity`, `keep_id`, `group_size` and `kept` flag.

    Among identical texts, the document with the largest id is kept; one with a null id is kept only
    if there is no other. Null text is treated as empty. Rows with the same id and text collapse
    into one result row, with their count in `n_rows`. `group_size` counts input rows.
    """
    with scratch_folder(docs.sparkSession, "naming") as scratch:
        block_ids = _assign_block_ids(
            _split_into_blocks(docs, block_bytes), f"{scratch.path}/sorted"
        )
        levels = [write_and_reload(block_ids, f"{scratch.path}/level-0")]
        max_blocks = levels[0].agg(F.max("length")).first()[0] or 1
        for depth in range(1, (max_blocks - 1).bit_length() + 1):
            levels.append(
                write_and_reload(
                    _assign_pair_ids(levels[-1]), f"{scratch.path}/level-{depth}"
                )
            )

        documents = union_all(
            _select_resolved_texts(level, depth) for depth, level in enumerate(levels)
        )
        documents = documents.groupBy("key", "identity").agg(
            F.sum("n_rows").alias("n_rows")
        )
        grouped = with_group_aggregates(
            documents,
            ["identity"],
            keep_id=F.max("key.doc_id"),
            group_size=F.sum("n_rows"),
        )
        is_kept = col("key.doc_id").eqNullSafe(col("keep_id"))
        return materialize(grouped.withColumn("kept", is_kept))


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one unmodified row per distinct text, as selected by `find_exact_duplicates`."""
    return select_kept_documents(docs, find_exact_duplicates(docs, block_bytes))


def _split_into_blocks(docs: DataFrame, block_bytes: int) -> DataFrame:
    """Return each block's `content`, index (`place`) and its text's block count (`length` >= 1)."""
    texts = docs.select(
        document_key().alias("key"), text_or_empty().cast("binary").alias("bytes")
    )
    n_bytes = greatest(length("bytes"), lit(1))
    starts = sequence(lit(1), n_bytes, lit(block_bytes))
    blocks = transform(starts, lambda start: substring("bytes", start, block_bytes))
    n_blocks = ceil(n_bytes / block_bytes).alias("length")
    return texts.select("key", n_blocks, posexplode(blocks).alias("place", "content"))


def _assign_block_ids(blocks: DataFrame, path: str) -> DataFrame:
    """Assign block ids in the same sort that groups identical blocks.

    Hot buckets are salted by `lane`, and each salted partition is sorted independently. Each emits
    one `sample` per distinct block, and sorting those maps per-salt ranks to bucket-wide ranks.
    """
    blocks = blocks.withColumn("bucket", F.hash("content"))
    salt = pmod(xxhash64("key", "place"), col("lanes"))
    salted = blocks.join(
        broadcast(_find_hot_buckets(blocks)), "bucket", "left"
    ).withColumn("lane", salt)

    salted_window = Window.partitionBy("bucket", "lane").orderBy("content")
    is_sample = isnotnull("lane") & (
        row_number().over(salted_window) == F.rank().over(salted_window)
    )
    ranked = salted.withColumns(
        {
            "rank": dense_rank().over(salted_window),
            "sample": when(is_sample, col("content")),
        }
    )
    ranked = write_and_reload(ranked.drop("content", "lanes"), path)

    bucket_window = Window.partitionBy("bucket").orderBy("sample")
    join_keys = ["bucket", "lane", "rank"]
    id_lookup = ranked.dropna(subset="sample").select(
        *join_keys, _pack_id(dense_rank().over(bucket_window), col("bucket"))
    )
    salted_ids = null_safe_join(
        ranked.filter(isnotnull("lane")), id_lookup, join_keys, "inner"
    )
    unsalted_ids = ranked.filter(isnull("lane")).select(
        "*", _pack_id(col("rank"), col("bucket"))
    )
    block_ids = unsalted_ids.unionByName(salted_ids)
    return block_ids.select("key", "length", "place", "name", lit(1).alias("n_rows"))


def _find_hot_buckets(blocks: DataFrame) -> DataFrame:
    """Return the buckets too large for one task, with the number of salts (`lanes`) each needs."""
    bucket_sizes = with_group_aggregates(
        blocks.groupBy("bucket").count(), total=F.sum("count")
    )
    blocks_per_salt = greatest(col("total") / MAX_HOT_BUCKETS, lit(MIN_LANE_BLOCKS))
    salt_counts = bucket_sizes.select(
        "bucket", ceil(col("count") / blocks_per_salt).alias("lanes")
    )
    return salt_counts.filter(col("lanes") > 1)


def _assign_pair_ids(level: DataFrame) -> DataFrame:
    """Build the next level for texts that still have multiple ids. Pad odd lengths with null."""
    is_left = col("place") % 2 == 0
    parent_cols = [
        ceil(col("length") / 2).alias("length"),
        shiftright("place", 1).alias("place"),
    ]
    pairs = level.filter(col("length") > 1).groupBy("key", *parent_cols)
    pairs = pairs.agg(
        F.max(when(is_left, col("name"))).alias("left"),
        F.max(when(~is_left, col("name"))).alias("right"),
        F.sum(when(is_left, col("n_rows"))).alias("n_rows"),
    )
    bucket = F.hash("left", "right")
    rank = row_number().over(Window.partitionBy(bucket).orderBy("left", "right"))
    pair_ids = (
        pairs.select("left", "right").distinct().select("*", _pack_id(rank, bucket))
    )
    return null_safe_join(pairs, pair_ids, ["left", "right"], "inner").drop(
        "left", "right"
    )


def _pack_id(rank: Column, bucket: Column) -> Column:
    """Pack a value's 32-bit bucket and its rank within that bucket into a unique 64-bit id."""
    return (shiftleft(rank.cast("bigint"), 32) + bucket).alias("name")


def _select_resolved_texts(level: DataFrame, depth: int) -> DataFrame:
    identity = named_struct(depth=lit(depth), name="name").alias("identity")
    return level.filter(col("length") == 1).select("key", identity, "n_rows")
