import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from clickloom.llm.token_counts import (
    TokenRollup,
    count_tokens,
    delete_deltas,
    insert_deltas,
    update_deltas,
)
from clickloom.llm.vocabularies import Vocabulary
from clickloom.relational import literal_rows
from tests.comparing import assert_rows_equal
from tests.faults import SimulatedCrash, crash_at_commit
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def counts(spark, rows):
    return literal_rows(
        spark, rows, "source string, lang string, tokenizer string, n_tokens bigint"
    )


def test_token_counts_match_reference_tokenizer(spark):
    reference = Tokenizer.from_str(
        Vocabulary.read("byte_bpe_50k.json").content.decode()
    )
    reference.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|>",
        generate_text(1, 50_000),
        "a" * 1_200_000,
        " " * 1_200_000 + "x",
    ]
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(texts), (3, texts[3], None, None)])
    )
    rows = count_tokens(docs, ["byte_bpe_50k.tiktoken"]).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert row.n_tokens == len(
            reference.encode(texts[row.doc_id] or "", add_special_tokens=False)
        )


def test_counts_tokens_per_vocabulary_version(spark):
    paths = ["byte_bpe_multi_50k.tiktoken", "piece_bpe_32k.model"]
    counts_df = count_tokens(documents(spark, [(1, "Hello world")]), paths).select(
        "tokenizer", "n_tokens"
    )
    assert_rows_equal(counts_df, [(Vocabulary.read(path).version, 2) for path in paths])
    assert Vocabulary("a.model", b"1").version != Vocabulary("a.model", b"2").version
    assert count_tokens(documents(spark, []), paths).collect() == []


def test_incremental_rollup_matches_full_recompute(spark, tmp_path):
    rng, current_rows = random.Random(1), []

    def generate_rows(n_rows):
        return [
            (
                rng.choice(["web", None]),
                rng.choice(["en", "", None]),
                "v1",
                rng.randrange(99),
            )
            for _ in range(n_rows)
        ]

    for batch in range(5):
        rng.shuffle(current_rows)
        deleted, before, current_rows = (
            current_rows[:4],
            current_rows[4:9],
            current_rows[9:],
        )
        after = generate_rows(len(before))
        inserted = generate_rows(10 if batch < 3 else 0)
        current_rows += after + inserted
        deltas = insert_deltas(counts(spark, inserted)).union(
            delete_deltas(counts(spark, deleted))
        )
        deltas = deltas.union(
            update_deltas(counts(spark, before), counts(spark, after))
        )
        assert TokenRollup(spark, str(tmp_path)).commit(f"batch {batch}", deltas)

        group_sizes = Counter(row[:3] for row in current_rows)
        expected = [
            (*key, n, sum(row[3] for row in current_rows if row[:3] == key))
            for key, n in group_sizes.items()
        ]
        assert_rows_equal(TokenRollup(spark, str(tmp_path)).totals(), expected)


def test_commit_is_idempotent_across_crashes_and_retries(spark, tmp_path):
    batch = insert_deltas(
        counts(spark, [("web", "en", "v1", 5), ("web", "en", "v1", None)])
    )
    with crash_at_commit(1), pytest.raises(SimulatedCrash):
        TokenRollup(spark, str(tmp_path)).commit("a", batch)
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.totals().collect() == []
    assert [rollup.commit(batch_id, batch) for batch_id in "aaba"] == [
        True,
        False,
        True,
        False,
    ]
    assert rollup.commit("empty", batch.limit(0))
    assert_rows_equal(rollup.totals(), [("web", "en", "v1", 4, 10)])


def test_commit_rejects_deleting_more_rows_than_inserted(spark, tmp_path):
    rollup = TokenRollup(spark, str(tmp_path))
    row = ("web", "en", "v1", 5)
    rollup.commit("a", insert_deltas(counts(spark, [row])))
    with pytest.raises(ValueError, match="never added"):
        rollup.commit("b", delete_deltas(counts(spark, [row, row])))
    assert rollup.commit("b", delete_deltas(counts(spark, [row])))
    assert rollup.totals().collect() == []
