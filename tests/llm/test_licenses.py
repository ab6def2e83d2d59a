"""Tests for detecting, locating and classifying license notices in synthetic text."""

import random
import textwrap

from shelfcast.llm import queries
from shelfcast.llm.license_templates import TEMPLATES
from shelfcast.llm.licenses import align, scan_licenses
from tests.llm.texts import TextGenerator, make_documents_df, read_rows
from tests.support import assert_same_rows, get_physical_plan


def run_license_scan(spark, *texts: str) -> list:
    return (
        scan_licenses(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )


def edit_distance(source: list, target: list) -> int:
    row = list(range(len(target) + 1))
    for i, source_word in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_word in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_word != target_word),
                )
            )
    return row[-1]


def test_align_returns_span_with_minimum_edit_distance():
    rng = random.Random(2)
    for _ in range(300):
        template, words = (rng.choices("abc", k=rng.randint(1, 7)) for _ in range(2))
        start, end, missing, added = align(template, words)
        spans = (words[i:j] for j in range(len(words) + 1) for i in range(j + 1))
        min_distance = min(edit_distance(template, span) for span in spans)
        assert edit_distance(template, words[start:end]) == min_distance
        assert sorted(template + added) == sorted(words[start:end] + missing)


def test_identifies_each_template_inside_code_comment(spark):
    generator = TextGenerator(3)
    comments = (
        textwrap.indent(textwrap.fill(template.text.upper(), 40), "# ")
        for template in TEMPLATES
    )
    texts = [
        f"{generator.prose(80)}\n{comment}\n{generator.prose(80)}"
        for comment in comments
    ]
    for template, row in zip(TEMPLATES, run_license_scan(spark, *texts), strict=True):
        assert (row.licenses, row.category) == (
            [template.license_id],
            template.category,
        )
        assert [
            (finding.missing, finding.added, finding.reduction > 0)
            for finding in row.findings
        ] == [([], [], True)]


def test_accepts_harmless_rewording_and_rejects_changed_terms(spark):
    reworded, other_version, negated, unrelated = run_license_scan(
        spark,
        "😀 Available under the MIT License.",
        "Licensed under the Apache License, Version 1.1.",
        next(
            template.text for template in TEMPLATES if template.license_id == "MIT"
        ).replace("hereby", "not"),
        "He lost his driving license, and asked for permission to walk.",
    )
    (finding,) = reworded.findings
    assert (finding.start, finding.end, finding.missing) == (12, 33, ["licensed"])
    assert (reworded.licenses, reworded.needs_review) == (["MIT"], False)
    assert (other_version.licenses, other_version.needs_review) == ([], True)
    assert (negated.licenses, negated.findings[0].added) == ([], ["not"])
    assert (unrelated.findings, unrelated.category) == ([], None)


def test_most_restrictive_granted_license_sets_category(spark):
    notices = "All rights reserved. Licensed under the MIT License. Licensed under CC BY-NC 4.0.\n"
    single, repeated = run_license_scan(spark, notices, notices * 100)
    assert single.licenses == ["CC-BY-NC-4.0", "LicenseRef-All-Rights-Reserved", "MIT"]
    assert (single.category, len(single.findings), len(repeated.findings)) == (
        "restricted",
        3,
        300,
    )


def test_scans_every_row_without_shuffle(spark, data_dir):
    result_df = queries.license_scan(spark, data_dir)
    assert "Exchange" not in get_physical_plan(result_df)
    expected = [
        (doc_id, "MIT License" in (text or "")) for doc_id, text in read_rows(data_dir)
    ]
    assert_same_rows(
        result_df.selectExpr("doc_id", "array_contains(licenses, 'MIT')"), expected
    )
