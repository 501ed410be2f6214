import random
from collections import defaultdict
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from clickloom.llm import exact_dedup, queries
from clickloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.comparing import assert_matches_sql, assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns


def assert_groups_by_text(spark, rows, block_bytes):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    result = find_exact_duplicates(documents(spark, rows), block_bytes)
    assert_rows_equal(
        result.select("key.doc_id", "keep_id", "group_size", "kept"),
        [
            (n, max(ids), len(ids), n == max(ids))
            for ids in ids_by_text.values()
            for n in set(ids)
        ],
    )
    assert result.select("identity").distinct().count() == len(ids_by_text)
    return result


def make_overlapping_rows():
    """Generate rows of short texts from a small alphabet so blocks, pairs and full texts repeat."""
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aé\x00", [6, 1, 1], k=rng.randrange(9)))
        for _ in range(900)
    ]
    rows = list(enumerate([*texts, None]))
    return rows + rows[::7]


def test_identities_group_identical_texts_regardless_of_partitioning(spark):
    rows = make_overlapping_rows()
    identities = assert_groups_by_text(spark, rows, block_bytes=2).select(
        "key", "identity"
    )
    repartitioned_df = find_exact_duplicates(
        documents(spark, rows[::-1]).repartition(3), block_bytes=2
    )
    assert sorted(repartitioned_df.select("key", "identity").collect()) == sorted(
        identities.collect()
    )


def test_identities_remain_distinct_when_all_hashes_collide(spark):
    def constant_hash(*columns):
        return xxhash64(*columns).bitwiseAND(0).cast("int")

    with patch.object(F, "hash", constant_hash):
        assert_groups_by_text(spark, make_overlapping_rows(), block_bytes=4)


def test_large_duplicate_group_is_salted(spark):
    rows = [
        (doc_id, "copy" if doc_id % 3 else f"text {doc_id}") for doc_id in range(3000)
    ]
    blocks = exact_dedup._split_into_blocks(documents(spark, rows), 2048).withColumn(
        "bucket", F.hash("content")
    )
    assert [row.lanes for row in exact_dedup._find_hot_buckets(blocks).collect()] == [8]
    assert_groups_by_text(spark, rows, block_bytes=2048)


def test_handles_edge_case_rows(spark):
    long_text = "x" * 40_000
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, long_text + "a"),
        (21, long_text + "b"),
        (22, long_text + "a"),
    ]
    rows += [(30, "twice", "fr"), (30, "twice", "de"), (30, "same id"), (None, "word")]
    rows += [(None, "no id", None, None)] * 2
    expected = [
        *list(enumerate(EDGE_CASE_TEXTS))[1:],
        (21, long_text + "b"),
        (22, long_text + "a"),
    ]
    expected += [(30, "twice", "de"), (30, "same id"), (None, "no id", None, None)]
    docs, expected = (
        with_conflicting_columns(documents(spark, r)) for r in (rows, expected)
    )
    result = drop_exact_duplicates(docs, block_bytes=16_384).collect()
    assert sorted(result, key=str) == sorted(expected.collect(), key=str)
    assert drop_exact_duplicates(docs.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_query_matches_reference_sql(spark, data_root, scale):
    result = queries.exact_dedup(spark, str(data_root / scale)).toArrow()
    assert_matches_sql(result, queries.expected_sql("exact_dedup"), data_root / scale)
