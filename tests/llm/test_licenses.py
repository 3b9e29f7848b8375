from __future__ import annotations

import math
import random

import pytest
import regex

from cellwatch.llm.license_templates import LICENSE_TEMPLATES, LicenseTemplate
from cellwatch.llm.licenses import MAX_SPAN_RATIO, compute_min_bands, scan_licenses
from cellwatch.llm.queries import license_findings, read_corpus_table
from tests.llm.samples import (
    documents,
    replace_random_words,
    make_documents_from_texts,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def extract_trigrams(text):
    terms = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
    return list(zip(terms, terms[1:], terms[2:]))


TEMPLATE_TRIGRAMS = [
    (template.license, extract_trigrams(template.text))
    for template in LICENSE_TEMPLATES
]


def brute_force_matches(text):
    """Find license matches by comparing every template with every window of the text."""
    shingles, matches = extract_trigrams(text), []
    for license_id, trigrams in TEMPLATE_TRIGRAMS:
        template_shingles, window_size = set(trigrams), math.ceil(
            MAX_SPAN_RATIO * len(trigrams)
        )
        version_shingles = {
            shingle for shingle in template_shingles if shingle[-1][0].isdigit()
        }
        starts = (
            i for i, shingle in enumerate(shingles) if shingle in template_shingles
        )
        overlaps = (
            template_shingles.intersection(shingles[i : i + window_size])
            for i in starts
        )
        max_overlap = max(
            (len(overlap) for overlap in overlaps if version_shingles <= overlap),
            default=0,
        )
        if 5 * max_overlap >= 4 * len(template_shingles):
            matches.append((license_id, max_overlap / len(template_shingles)))
    return sorted(matches)


def collect_license_scan(spark, texts, **kwargs):
    return (
        scan_licenses(make_documents_from_texts(spark, texts), **kwargs)
        .orderBy("doc_id")
        .collect()
    )


def test_scan_matches_brute_force(spark):
    rng = random.Random(0)
    texts = [
        f"{generate_text(n, rng.randrange(300))} {replace_random_words(template.text, n, n % 4)} {generate_text(-n, n % 7 * 9)}"
        for n, template in enumerate(LICENSE_TEMPLATES * 8)
    ]
    expected = [brute_force_matches(text) for text in texts]
    actual = [
        sorted(match[:2] for match in row.license_matches)
        for row in collect_license_scan(spark, texts)
    ]
    assert actual == expected
    assert [] in expected and any(
        0.8 <= containment < 1 for row in expected for _, containment in row
    )


def test_match_ignores_case_and_line_breaks_and_reports_code_point_offsets(spark):
    text = "Über 😀 İ: “LICENSED under the\n * Apache license — version 2.0” is all."
    (row,) = collect_license_scan(spark, [text])
    (match,) = row.license_matches
    assert (
        text[match.start : match.end]
        == "LICENSED under the\n * Apache license — version 2.0"
    )


def test_related_template_is_matched_but_excluded_from_licenses(spark):
    (row,) = collect_license_scan(
        spark, ["SPDX-License-Identifier: GPL-3.0-or-later. All rights reserved."]
    )
    assert row.licenses == ["GPL-3.0-or-later", "LicenseRef-All-Rights-Reserved"]
    assert "GPL-3.0-only" in [match.license for match in row.license_matches]


def test_common_notices_match_only_the_exact_license_version(spark):
    cases = {
        "SPDX-License-Identifier: GPL-3.0-only": ["GPL-3.0-only"],
        "SPDX-License-Identifier: LGPL-2.1": ["LGPL-2.1-only"],
        "CC BY-NC 3.0": ["CC-BY-NC-3.0"],
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": [
            "CC-BY-NC-SA-4.0"
        ],
        "Creative Commons Attribution-NoDerivatives 4.0 International": [
            "CC-BY-ND-4.0"
        ],
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": [
            "CC-BY-NC-ND-4.0"
        ],
        "licensed under the GNU General Public License, version 1": ["GPL-1.0-only"],
        "licensed under the GNU General Public License, version 3": ["GPL-3.0-only"],
        "licensed under the GNU General Public License, version 9": [],
    }
    actual = [
        [match.license for match in row.license_matches]
        for row in collect_license_scan(spark, cases)
    ]
    assert actual == list(cases.values())


def test_scattered_and_cross_document_shingles_do_not_match(spark):
    scattered = " and so on ".join(
        ["released under the", "under the MIT", "the MIT License"]
    )
    result_df = scan_licenses(
        make_documents_from_texts(
            spark, [scattered, "All rights", "reserved"]
        ).coalesce(1)
    )
    assert [row.licenses for row in result_df.collect()] == [[], [], []]


def test_reports_first_tied_match_at_end_of_long_text(spark):
    prefix = generate_text("long", 300_000)
    (row,) = collect_license_scan(spark, [prefix + "\nAll rights reserved." * 2000])
    assert [match.start for match in row.license_matches] == [len(prefix) + 1]


@pytest.mark.parametrize("similarity", [0.15, 0.3, 0.8])
def test_band_count_is_minimal_for_false_negative_bound(similarity):
    band_miss_prob = 1 - similarity**2
    n_bands = compute_min_bands(similarity, 1e-4)
    assert band_miss_prob**n_bands <= 1e-4 < band_miss_prob ** (n_bands - 1)


def test_accepts_long_custom_templates_and_rejects_short_ones(spark):
    template_text = generate_text("made-up terms of use", 3000)
    texts = [
        f"{generate_text(1, 999)} {replace_random_words(template_text, 1, 100)}",
        template_text[: len(template_text) // 2],
    ]
    rows = collect_license_scan(
        spark, texts, templates=[LicenseTemplate("own", template_text)]
    )
    assert [row.licenses for row in rows] == [["own"], []]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        collect_license_scan(
            spark, texts, templates=[LicenseTemplate("short", "two words")]
        )


@pytest.mark.parametrize("rows", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_edge_case_rows_match_no_license(spark, rows):
    actual = scan_licenses(
        with_conflicting_columns(documents(spark, rows), "licenses", "m", "o")
    ).collect()
    assert [(row.licenses, row.license_matches, row.m) for row in actual] == [
        ([], [], ["mine"])
    ] * len(rows)


def test_license_findings_match_brute_force_on_sample_corpus(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents").collect()
    expected = {doc.doc_id: brute_force_matches(doc.text) for doc in docs}
    actual = license_findings(spark, medium_dir).collect()
    assert {
        row.doc_id: sorted(m[:2] for m in row.license_matches) for row in actual
    } == expected
    assert all(bool(row.licenses) == bool(expected[row.doc_id]) for row in actual)
    assert any(expected.values())
