"""Jaccard similarity self-join on word n-gram sets, using MinHash LSH.

1. Compute a MinHash sketch of each text. Texts with the same n-gram set collapse into one `node`.
2. Shuffle nodes by band hash. Nodes with no bucket collisions need no further work. The rest are
   candidates, each assigned a `leader`: the node with the smallest hash across its buckets.
3. Compare each candidate with its leader on the full sets. By the triangle inequality, candidates
   within half the allowed Jaccard distance of a leader (its core) are all linked to each other.
4. Pack cores and the remaining candidates into blocks of bounded size. Two blocks that share a
   bucket form a comparison tile, unless they belong to the same core. A task verifies a tile on the
   full sets and returns each node's link count and one node it is connected to.

Every candidate pair falls in exactly one core or tile, and pairs are never materialized. Bucket
sizes are not capped. Exact and very close duplicates take linear time regardless of their number.
Only non-core nodes are compared with all of their collisions, using as many tiles as needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from clickloom.llm.banding import LshBanding
from clickloom.llm.batches import apply_batch_udf
from clickloom.llm.documents import (
    broadcast_if_small,
    document_key,
    select_kept_documents,
    valid_utf8_text,
)
from clickloom.llm.ngram_sets import (
    CORE_SCHEMA,
    LINKS_SCHEMA,
    SKETCH_SCHEMA,
    find_core_nodes,
    sketch,
    verify_tile,
)
from clickloom.operators.components import connected_components
from clickloom.relational import null_safe_join, named_struct, with_group_aggregates
from clickloom.runtime import materialize, scratch_tables

MAX_HASHES = 192

# Target block size in n-grams. Each node adds a fixed overhead of NODE_NGRAMS to its own count.
BLOCK_NGRAMS = 1_000_000
NODE_NGRAMS = 1_000


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    ngram_words: int = 5,
    recall: float = 0.9999,
    count_links: bool = True,
    block_ngrams: int = BLOCK_NGRAMS,
) -> DataFrame:
    """Return each document's `key`, `n_links`, and its cluster's `class_id` and `class_size`.

    Two documents are linked if the Jaccard similarity of their n-gram sets is at least `threshold`.
    A pair exactly at the threshold is found with probability `recall`, and more similar pairs with
    higher probability; there are no false positives. A cluster is a connected component. Its id is
    its largest `doc_id`, and that document is marked `kept`. Disabling `count_links` omits
    `n_links` and finds the same clusters faster, as any node linked to its leader can be in a core.

    Words are matched exactly. A text shorter than `ngram_words` is treated as a single n-gram, so
    null, empty and blank texts are linked to each other. Rows with the same id and text count as
    one document, with their row count in `n_rows`.
    """
    banding = LshBanding.for_recall(threshold, recall, MAX_HASHES)
    core_threshold = (1 + threshold) / 2 if count_links else threshold
    sketch_col = apply_batch_udf(
        lambda: lambda texts: sketch(texts, ngram_words, banding), SKETCH_SCHEMA
    )
    texts = docs.select(document_key().alias("key"), valid_utf8_text().alias("text"))

    with scratch_tables(docs.sparkSession, "jaccard") as checkpoint:
        sketches = checkpoint(
            texts.select("key", sketch_col.alias("sketch")).select("key", "sketch.*")
        )
        members = sketches.groupBy("key", "node").agg(count("*").alias("n_rows"))
        nodes = members.groupBy("node").agg(
            F.max("key").alias("key"), count("*").alias("copies")
        )
        nodes = checkpoint(nodes)

        collisions = checkpoint(_find_lsh_collisions(sketches))
        candidates = collisions.groupBy("node", "size").agg(
            F.min("leader").alias("leader")
        )
        candidates = checkpoint(candidates.join(nodes, "node"))
        candidate_texts = texts.join(
            broadcast_if_small(candidates.select("key", "node")), "key"
        )
        candidate_texts = checkpoint(
            candidate_texts.drop("key").dropDuplicates(["node"])
        )

        def with_texts(assignments: DataFrame) -> DataFrame:
            return candidate_texts.join(
                broadcast_if_small(checkpoint(assignments)), "node"
            )

        leader_blocks = with_texts(
            _build_leader_blocks(candidates, block_ngrams)
        ).groupBy("block")
        cores = checkpoint(
            leader_blocks.applyInArrow(
                lambda block: find_core_nodes(block, ngram_words, core_threshold),
                CORE_SCHEMA,
            )
        )
        candidates = candidates.join(cores, "node", "left")

        blocks = checkpoint(
            _assign_blocks(candidates, isnotnull("connected_to"), block_ngrams)
        )
        tiles = with_texts(_build_comparison_tiles(collisions, blocks)).groupBy(
            "low_block", "high_block"
        )
        links = tiles.applyInArrow(
            lambda tile: verify_tile(tile, ngram_words, threshold), LINKS_SCHEMA
        )
        clusters = _assign_clusters(
            members, nodes, checkpoint(links.unionByName(_count_core_links(blocks)))
        )
        return materialize(clusters if count_links else clusters.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, ngram_words: int = 5
) -> DataFrame:
    """Return one unmodified row per cluster found by `cluster_near_duplicates`."""
    return select_kept_documents(
        docs, cluster_near_duplicates(docs, threshold, ngram_words, count_links=False)
    )


def _find_lsh_collisions(sketches: DataFrame) -> DataFrame:
    """Return one row per `node` and shared `bucket`, with the hash of that bucket's `leader`."""
    distinct_sketches = sketches.select("node", "size", "bands").distinct()
    node_buckets = distinct_sketches.select(
        "node", "size", explode("bands").alias("bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        count("*").alias("n_nodes"), F.min(xxhash64("node")).alias("leader")
    )
    shared_buckets = buckets.filter(col("n_nodes") > 1).drop("n_nodes")
    return null_safe_join(node_buckets, shared_buckets, ["bucket"], "inner")


def _assign_blocks(
    candidates: DataFrame, is_core: Column, block_ngrams: int
) -> DataFrame:
    """Group nodes by leader and core membership (`party`) and assign each a `block` in its group."""
    nodes = candidates.withColumn(
        "party", named_struct(leader="leader", is_core=is_core)
    )
    n_parts = ceil(F.sum(col("size") + NODE_NGRAMS) / block_ngrams)
    block = named_struct(party="party", part=pmod(xxhash64("node"), col("n_parts")))
    return with_group_aggregates(nodes, ["party"], n_parts=n_parts).withColumn(
        "block", block
    )


def _build_leader_blocks(candidates: DataFrame, block_ngrams: int) -> DataFrame:
    """Assign candidates to blocks and add a row for the leader to each block."""
    blocks = _assign_blocks(candidates, lit(False), block_ngrams)
    leaders = candidates.groupBy(xxhash64("node").alias("leader")).agg(
        F.min("node").alias("node")
    )
    leader_rows = blocks.select("leader", "block").distinct().join(leaders, "leader")
    candidate_rows = blocks.select("block", "node", lit(False).alias("is_leader"))
    return candidate_rows.union(leader_rows.select("block", "node", lit(True)))


def _build_comparison_tiles(collisions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Pair each node with all blocks of the groups it shares a bucket with, except its own core."""
    node_blocks = collisions.select("bucket", "node").join(blocks, "node")
    bucket_groups = node_blocks.select(
        "bucket", struct("party", "n_parts").alias("other")
    ).distinct()
    comparisons = (
        null_safe_join(node_blocks, bucket_groups, ["bucket"], "inner")
        .filter(~col("party.is_core") | (col("party") != col("other.party")))
        .select("node", "copies", "block", "other")
        .distinct()
        .withColumn("part", explode(sequence(lit(0), col("other.n_parts") - 1)))
    )
    own_block = col("block")
    other_block = named_struct(party="other.party", part="part")
    return comparisons.select(
        least(own_block, other_block).alias("low_block"),
        greatest(own_block, other_block).alias("high_block"),
        (own_block <= other_block).alias("is_low"),
        "node",
        "copies",
    )


def _count_core_links(blocks: DataFrame) -> DataFrame:
    cores = with_group_aggregates(
        blocks.filter("party.is_core"), ["leader"], n_documents=F.sum("copies")
    )
    return cores.selectExpr("node", "n_documents - copies AS n_links", "connected_to")


def _assign_clusters(
    members: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    edges = links.filter(col("node") != col("connected_to"))
    components = connected_components(
        edges.selectExpr("node AS a", "connected_to AS b")
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes = nodes.join(components, "node", "left").join(degrees, "node", "left")
    nodes = nodes.withColumns(
        {
            "component": coalesce("component", "node"),
            "n_links": zeroifnull("n_links") + col("copies") - 1,
        }
    )
    clusters = with_group_aggregates(
        nodes, ["component"], keeper=F.max("key"), class_size=F.sum("copies")
    )
    return null_safe_join(members, clusters.drop("key"), ["node"], "inner").select(
        "key",
        "n_rows",
        col("keeper.doc_id").alias("class_id"),
        "n_links",
        "class_size",
        (col("key") == col("keeper")).alias("kept"),
    )
