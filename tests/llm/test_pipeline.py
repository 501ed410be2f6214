import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from clickloom.llm.queries import TOKENIZER
from clickloom.llm.vocabularies import TOKEN_ID, Vocabulary
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_table,
    documents,
    generate_text,
    with_conflicting_columns,
)


def test_each_stage_drops_expected_rows(spark, tmp_path):
    clean_rows = [
        (n, generate_text(n, 200), "en", "hot" if n % 4 else None)
        for n in range(100, 300)
    ]
    # Synthetic low-quality rows, exact duplicates and near duplicates.
    low_quality_rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, generate_text(10, 200).replace(" ", " | ")),
    ]
    exact_duplicates = [(20, *clean_rows[0][1:]), (None, *clean_rows[1][1:])]
    near_duplicates = [
        (30 + n, f"{clean_rows[2][1]} {generate_text(n, 3)}", None) for n in range(5)
    ]
    rows = [
        *clean_rows,
        clean_rows[3],
        *low_quality_rows,
        *exact_duplicates,
        *near_duplicates,
    ]
    docs = with_conflicting_columns(documents(spark, rows)).coalesce(2)

    columns, ids_by_stage = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, "").write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        ids_by_stage[name] = sorted((row.doc_id for row in docs.collect()), key=str)

    def get_sorted_ids(*groups):
        return sorted((row[0] for group in groups for row in group), key=str)

    assert ids_by_stage["quality_rules"] == get_sorted_ids(
        clean_rows, [clean_rows[3]], exact_duplicates, near_duplicates
    )
    assert ids_by_stage["exact_dedup"] == get_sorted_ids(clean_rows, near_duplicates)
    assert ids_by_stage["near_dedup"] == get_sorted_ids(clean_rows)
    sampled_ids = ids_by_stage["mix_sources"]
    assert 80 <= len(sampled_ids) <= 120 and sum(
        doc_id % 4 == 0 for doc_id in sampled_ids
    ) > 0.3 * len(sampled_ids)
    assert ids_by_stage["encode"] == sampled_ids


def test_run_returns_token_ids_for_retained_documents(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id % 40) for doc_id in range(80)}
    pq.write_table(make_documents_table(texts.items()), tmp_path / "documents.parquet")
    tokenizer = Tokenizer.from_str(Vocabulary.read(TOKENIZER).content.decode())
    rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert rows and all(row.doc_id >= 40 for row in rows)
    for row in rows:
        ids = tokenizer.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert (np.frombuffer(row.token_ids, TOKEN_ID).tolist(), row.n_tokens) == (
            ids,
            len(ids),
        )


def test_run_returns_no_rows_for_empty_input(spark, tmp_path):
    pq.write_table(make_documents_table([]), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
