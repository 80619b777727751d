from __future__ import annotations

import re

import pytest

from hearthlake.llm.license_templates import (
    COMMON_TEMPLATES,
    STANDARD_NOTICES,
    Template,
)
from hearthlake.llm.licenses import (
    ROWS_PER_BAND,
    MAX_SPAN_RATIO,
    min_lsh_bands,
    with_licenses,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)


def scan_licenses(spark, texts, **options):
    return (
        with_licenses(table(spark, enumerate(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )


def shingles(text):
    words = re.findall(r"\w+", text)
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def containment(text, template):
    doc_shingles = shingles(text)
    reference = shingles(template)
    span = int(MAX_SPAN_RATIO * len(reference))
    return max(
        len(set(doc_shingles[i : i + span]) & set(reference))
        for i in range(len(doc_shingles))
    ) / len(set(reference))


def test_detects_every_template_at_varying_offsets(spark):
    texts = [
        f"{generate_text(n, n)}\n{template.text.upper()}.\n{generate_text(n, 9)}"
        for n, template in enumerate(COMMON_TEMPLATES)
    ]
    for row, template in zip(
        scan_licenses(spark, texts), COMMON_TEMPLATES, strict=True
    ):
        (match,) = row.license_matches
        assert (row.licenses, match.containment) == ([template.license], 1.0)
        assert row.text[match.start : match.end] == template.text.upper().strip()


def test_containment_matches_brute_force_near_threshold(spark):
    templates = [
        Template(f"made-up-{size}", generate_text(size, size))
        for size in (24, 31, 60, 130)
    ]
    texts = [
        f"{generate_text(seed + 500, seed)} {replace_random_words(template.text, seed, seed % 10)} {generate_text(seed + 900, 20)}"
        for template in templates
        for seed in range(40)
    ]
    rows = scan_licenses(spark, texts, templates=templates)
    actual = [
        {match.license: match.containment for match in row.license_matches}
        for row in rows
    ]
    scores = [
        {template.license: containment(text, template.text) for template in templates}
        for text in texts
    ]
    assert actual == [
        {name: score for name, score in doc_scores.items() if score >= 0.75}
        for doc_scores in scores
    ]
    assert 40 < sum(map(len, actual)) < 140


def test_distinguishes_multiple_notices_in_long_text(spark):
    notices = [
        STANDARD_NOTICES["GPL-2.0"],
        "© 2020 — All rights\nreserved",
        STANDARD_NOTICES["GPL-3.0"],
    ]
    fragmented_notice = f" {generate_text(2, 40)} ".join(
        STANDARD_NOTICES["MIT"].split("\n")
    )
    (row,) = scan_licenses(
        spark, [f" {generate_text(1, 50_000)} ".join([fragmented_notice, *notices])]
    )
    assert [match.license for match in row.license_matches] == [
        "GPL-2.0",
        "All-Rights-Reserved",
        "GPL-3.0",
    ]


@pytest.mark.parametrize(
    "between", ["", "é 東京", generate_text(1, 500)], ids=["adjacent", "close", "far"]
)
def test_reports_every_occurrence_of_repeated_notice(spark, between):
    texts = [f" {between} ".join([template.text] * 5) for template in COMMON_TEMPLATES]
    for row, template in zip(
        scan_licenses(spark, texts), COMMON_TEMPLATES, strict=True
    ):
        actual = [
            (match.license, row.text[match.start : match.end])
            for match in row.license_matches
        ]
        assert actual == [(template.license, template.text.strip())] * 5


def test_exact_match_does_not_suppress_fuzzy_match(spark):
    # The edits to the notice are synthetic.
    words = STANDARD_NOTICES["GPL-2.0"].split()
    edited_middle, edited_start = (
        " ".join([*words[:i], "blorf", *words[i + 1 :]]) for i in (12, 1)
    )
    texts = [
        f"{STANDARD_NOTICES['GPL-3.0']} {generate_text(1, 300)} {edited_middle}",
        f"{edited_start} {STANDARD_NOTICES['GPL-2.0']}",
    ]
    actual = [
        [match.license for match in row.license_matches]
        for row in scan_licenses(spark, texts)
    ]
    assert actual == [["GPL-3.0", "GPL-2.0"], ["GPL-2.0", "GPL-2.0"]]


def test_edge_case_rows_have_no_licenses_and_preserve_columns(spark):
    docs_df = with_conflicting_columns(
        table(
            spark,
            [(None, text) for text in [*EDGE_CASE_TEXTS * 2, "all rights", "reserved"]],
        ),
        "licenses",
    )
    actual = [
        (row.licenses, row.license_matches, row["odd.name"])
        for row in with_licenses(docs_df).collect()
    ]
    assert actual == [([], [], "odd.name")] * docs_df.count()
    assert scan_licenses(spark, []) == []


def test_min_lsh_bands_meets_target_false_negative_rate():
    for similarity in (0.1, 0.3, 0.75):
        n_bands = min_lsh_bands(similarity, 1e-6)
        band_miss_prob = 1 - similarity**ROWS_PER_BAND
        assert band_miss_prob**n_bands <= 1e-6 < band_miss_prob ** (n_bands - 1)


def test_rejects_template_without_words(spark):
    with pytest.raises(ValueError, match="no words"):
        scan_licenses(spark, [], templates=[Template("blank", " - ")])
