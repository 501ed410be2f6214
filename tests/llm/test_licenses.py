import random
import re

import pytest

from clickloom.llm import licenses, queries
from clickloom.llm.banding import LshBanding
from clickloom.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from clickloom.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    documents,
    generate_text,
    load_sample_texts,
    with_conflicting_columns,
)

PERMISSION_NOTICE = next(
    t.text for t in DEFAULT_TEMPLATES if t.text.startswith("Permission is")
)


def found(docs, **options):
    return {
        row.doc_id: dict(row.licenses)
        for row in scan_licenses(docs, **options).collect()
    }


def containment(template, text):
    def get_shingles(passage):
        words = re.findall(r"[^\W_]+", passage.lower())
        return set(zip(words, words[1:], words[2:]))

    return len(get_shingles(template) & get_shingles(text)) / len(
        get_shingles(template)
    )


def test_detects_all_templates_at_any_offset_and_at_text_boundaries(spark):
    cases = [
        (t, n_before, n_after)
        for t in DEFAULT_TEMPLATES
        for n_before in range(4)
        for n_after in (0, 9)
    ]
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, n_before)} {template.text} {generate_text(doc_id, n_after)}",
        )
        for doc_id, (template, n_before, n_after) in enumerate(cases)
    ]
    assert found(documents(spark, rows)) == {
        doc_id: {template.license: 1.0} for doc_id, (template, _, _) in enumerate(cases)
    }


def test_edited_notices_match_iff_containment_meets_threshold(spark):
    texts = {}
    for doc_id in range(60):
        words = PERMISSION_NOTICE.upper().split()
        rng = random.Random(doc_id)
        for _ in range(doc_id % 4):
            words[rng.randrange(len(words))] = "edited"
        texts[doc_id] = (
            f"{generate_text(doc_id, 200)}\n * "
            + "\n * ".join(words)
            + f" {generate_text(doc_id, 50)}"
        )
    scores = {
        doc_id: containment(PERMISSION_NOTICE, text) for doc_id, text in texts.items()
    }
    expected = {
        doc_id: {"MIT": score} if score >= 0.8 else {}
        for doc_id, score in scores.items()
    }
    assert found(documents(spark, texts.items())) == expected
    assert 10 < sum(map(bool, expected.values())) < 60


def test_widely_separated_notice_fragments_do_not_match(spark):
    words = PERMISSION_NOTICE.split()
    text = f"{' '.join(words[:16])} {generate_text(1, 500)} {' '.join(words[14:])}"
    assert containment(PERMISSION_NOTICE, text) == 1
    assert found(documents(spark, [(1, text)])) == {1: {}}


def test_reports_top_scoring_licenses_per_family_including_ties(spark):
    notice = "GNU General Public License as published by the Free Software Foundation"
    notice += "; either version"
    rows = [(1, f"{notice} 2"), (2, f"{notice} 2 or {notice} 3. All rights reserved")]
    assert found(documents(spark, rows)) == {
        1: {"GPL-2.0": 1.0},
        2: {"GPL-2.0": 1.0, "GPL-3.0": 1.0, "All-Rights-Reserved": 1.0},
    }


def test_handles_edge_case_rows(spark):
    long_text = f"{generate_text(1, 100_000)} all RIGHTS\nreserved"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, long_text),
        (50, "CC BY 4.0"),
        (50, "CC BY 4.0"),
        (50, "none"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    result = [
        (row.doc_id, [m.license for m in row.licenses])
        for row in scan_licenses(docs).collect()
    ]
    expected = [(doc_id, []) for doc_id in (*range(len(EDGE_CASE_TEXTS)), 50)]
    expected += [
        (None, ["All-Rights-Reserved"]),
        (50, ["CC-BY-4.0"]),
        (50, ["CC-BY-4.0"]),
    ]
    assert sorted(result, key=str) == sorted(expected, key=str)
    assert found(docs.limit(0)) == {}


@pytest.mark.parametrize("text", ["two words", "word " * 1000])
def test_rejects_invalid_templates(spark, text):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [LicenseTemplate("own", "own", text)])


@pytest.mark.parametrize(
    ("similarity", "max_hashes"),
    [(licenses.WINDOW_SIMILARITY, licenses.MAX_HASHES), (0.8, 192)],
)
def test_chooses_most_selective_banding_that_meets_target_recall(
    similarity, max_hashes
):
    banding = LshBanding.for_recall(similarity, 0.9999, max_hashes)
    with_more_rows = LshBanding(max_hashes // (banding.rows + 1), banding.rows + 1)
    assert banding.bands * banding.rows <= max_hashes
    assert banding.collision_chance(similarity) >= 0.9999
    for stricter_banding in (
        with_more_rows,
        LshBanding(banding.bands - 1, banding.rows),
    ):
        assert stricter_banding.collision_chance(similarity) < 0.9999


def test_query_detects_notices_in_sample_documents(spark, data_root):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "General Public License, version 3",
        "MIT": "MIT License",
    }
    result = queries.license_scan(spark, str(data_root / "sf0.01"))
    assert {row.doc_id: row.licenses for row in result.collect()} == {
        doc_id: ",".join(
            name for name, notice in notices.items() if notice in " ".join(text.split())
        )
        for doc_id, text in load_sample_texts(data_root, "sf0.01").items()
    }
    assert_no_python_udfs(result)
