"""Tests for licence scanning. The corrupted notices are synthetic."""

import re
from random import Random

import pytest

from roostcast.llm.licenses import (
    TEMPLATES,
    LicenseTemplate,
    build_rare_word_index,
    scan_licenses,
)
from roostcast.llm.queries import BASE_PHRASES
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_numbered_documents


def reference_license_matches(
    words: list[str], templates: tuple[LicenseTemplate, ...]
) -> list[tuple[int, int]]:
    matches = []
    for template_idx, template in enumerate(templates):
        template_words, min_hits, required_positions = (
            template.words,
            template.needed,
            set(template.key_places),
        )
        for start in range(-len(template_words), len(words)):
            hits = {
                n
                for n, word in enumerate(template_words)
                if 0 <= start + n < len(words) and words[start + n] == word
            }
            if len(hits) >= min_hits and required_positions <= hits:
                matches.append((max(start, 0), template_idx))
    return sorted(matches)


def test_indexed_scan_matches_brute_force(spark):
    rng = Random(1)
    templates = BASE_PHRASES + TEMPLATES
    notices = (
        [word for template in rng.sample(templates, 3) for word in template.words]
        for _ in range(150)
    )
    noisy_notices = [
        [word if rng.random() < 0.85 else "other" for word in words[1:]]
        for words in notices
    ]
    results = collect_rows(
        scan_licenses(
            make_numbered_documents(
                spark, [" ".join(words).upper() for words in noisy_notices]
            ),
            templates,
        )
    )
    positions = [
        sorted((match["start"], match["template"]) for match in matches)
        for _, _, matches in results
    ]
    assert positions == [
        reference_license_matches(words, templates) for words in noisy_notices
    ]
    assert all(
        0 < match["score"] <= 1 for _, _, matches in results for match in matches
    )


def test_only_key_phrases_must_match_exactly(spark):
    expected = {
        "# Licensed under the Apache License,\n# Version 2.0": [("apache-2.0", True)],
        "Released under the Apache Licence, Version 2.0": [("apache-2.0", False)],
        "Licensed under the Apache License, Version 1.1": [],
        "Licensed under the Acme License, Version 2.0": [],
        "mit licenseé": [],
    }
    results = collect_rows(
        scan_licenses(make_numbered_documents(spark, expected)).select("matches")
    )
    assert [
        [(hit["label"], hit["score"] == 1) for hit in matches] for (matches,) in results
    ] == [*expected.values()]


def test_only_the_rarest_words_are_indexed():
    postings = build_rare_word_index(
        [LicenseTemplate("x", "the rare and odd", 0.75)],
        {"the": 1, "and": 2, "odd": 8, "rare": 9},
    )
    assert postings == {"rare": [(0, 1)], "odd": [(0, 3)]}


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_scans_edge_case_rows_in_jvm_without_shuffle(spark, rows):
    scanned_df = scan_licenses(make_documents(spark, rows))
    assert_same_rows(
        scanned_df,
        [(doc_id, len((text or "").split()), []) for doc_id, text, *_ in rows],
    )
    assert not re.search(
        "Python|Arrow|Pandas|Exchange", scanned_df._jdf.queryExecution().simpleString()
    )
