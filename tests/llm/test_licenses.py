"""Tests for the license index, covering agreement with a brute-force name search and modified notices."""

import random

import pytest

from postlens.llm.license_templates import (
    FAMILY_NAMES,
    NOTICES,
    TEMPLATES,
    LicenseTemplate,
)
from postlens.llm.licenses import scan_licenses
from postlens.llm.queries import license_labels
from tests.llm.brute_force import find_license_mentions, words
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    random_text,
    plan_uses_python_worker,
    with_clashing_columns,
)
from tests.support import read_records, rows

MIT_LICENSE_TEXT = next(notice.text for notice in NOTICES if notice.label == "mit")


def test_finds_every_license_name_occurrence(spark):
    fragments = [
        "MIT",
        "mit",
        "License",
        "licensed",
        "Apache",
        "general",
        "PUBLIC",
        "émit",
        "general public",
    ]
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choice(fragments) + rng.choice(" \n-_.é") for _ in range(40))
        for _ in range(80)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "license",
        "public license",
        "MIT license " * 20_000,
        random_text(0, 100_000),
    ]
    docs_df = with_clashing_columns(make_documents(spark, texts))
    scanned_df = scan_licenses(docs_df.union(docs_df))
    for row, text in zip(collect_sorted_by_id(scanned_df)[::2], texts, strict=True):
        mentions = sorted(
            (match.word, match.label)
            for match in row.licenses
            if match.template < len(FAMILY_NAMES)
        )
        assert (row.n_words, mentions, row.words) == (
            len(words(text)),
            find_license_mentions(text),
            "mine",
        )
        assert row.score == bool(mentions)
    assert not plan_uses_python_worker(scanned_df)


def test_every_template_matches_its_own_text(spark):
    results = collect_sorted_by_id(
        scan_licenses(
            make_documents(
                spark, [f"one two\n{template.text} end" for template in TEMPLATES]
            )
        )
    )
    for template_id, (row, template) in enumerate(zip(results, TEMPLATES, strict=True)):
        assert (template_id, 2, template.label, 1.0) in map(tuple, row.licenses)


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    # The notices are deliberately altered for the test.
    reflowed = "/*\n * " + MIT_LICENSE_TEXT.upper().replace(", ", ",\n * ")
    padded = MIT_LICENSE_TEXT.replace("any person", "any living person or firm")
    reworded = MIT_LICENSE_TEXT.replace("Permission ", "").replace(
        "documentation", "help"
    )
    negated = MIT_LICENSE_TEXT.replace("is hereby granted", "is hereby not granted")
    key_phrases_only = (
        "is hereby granted free of charge "
        + random_text(0, 20)
        + " without restriction"
    )
    results = collect_sorted_by_id(
        scan_licenses(
            make_documents(
                spark, [reflowed, padded, reworded, negated, key_phrases_only]
            )
        )
    )
    assert [[match.label for match in row.licenses] for row in results] == [
        ["mit"]
    ] * 3 + [[]] * 2
    assert results[0].score == 1 > results[2].score > 0.75


def test_handles_custom_templates_and_empty_input(spark):
    scanned_df = scan_licenses(
        make_documents(spark, ["the WTFPL, wtfpl", "other"]),
        templates=[LicenseTemplate("own", "WTFPL")],
    )
    assert [
        [match.word for match in row.licenses]
        for row in collect_sorted_by_id(scanned_df)
    ] == [[1, 2], []]
    assert rows(scan_licenses(make_documents(spark, []))) == []
    with pytest.raises(ValueError, match="have words"):
        scan_licenses(
            make_documents(spark, []), templates=[LicenseTemplate("none", "...")]
        )


def test_query_matches_brute_force(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_records(sample, "documents")}
    results = license_labels(spark, sample).collect()
    for row in results:
        mentions = find_license_mentions(texts[row.doc_id])
        starts = [start for start, _ in mentions]
        labels = sorted({label for _, label in mentions})
        start_bounds = min(starts, default=None), max(starts, default=None)
        assert row[1:6] == (
            len(words(texts[row.doc_id])),
            len(mentions),
            *start_bounds,
            ",".join(labels),
        )
        assert set(labels) <= set(row.labels.split(","))
    assert len(results) == len(texts) and any(
        row.labels != row.base_labels for row in results
    )
