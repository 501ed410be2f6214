from unittest.mock import patch

import pytest

from clickloom.llm import documents as keyed
from tests.llm.corpus import documents


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcasts_excluded_keys_only_within_limit(spark, limit, join):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = [(1, "a"), (None, "a"), (1, "b"), (None, None)]
    excluded_keys = documents(session, [(1, "a"), (None, "")]).select(
        keyed.document_key().alias("key")
    )
    with patch.object(keyed, "MAX_BROADCAST_KEYS", limit):
        result = keyed.exclude_documents(documents(session, rows), excluded_keys)
    assert {row[:2] for row in result.collect()} == {(None, "a"), (1, "b")}
    assert join in result._jdf.queryExecution().executedPlan().toString()
