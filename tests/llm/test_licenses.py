import random
import re
from itertools import combinations, pairwise

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    make_near_duplicate,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tripflow.llm.license_templates import (
    RIGHTS_RESERVED,
    LICENSE_TEXTS,
    build_default_templates,
)
from tripflow.llm.licenses import scan_licenses
from tripflow.llm.queries import license_scan


def collect_license_scan(spark, texts, **options):
    return (
        scan_licenses(make_documents_df(spark, texts), **options)
        .orderBy("doc_id")
        .collect()
    )


def dice(a, b):
    a, b = (
        {*zip(words, words[1:])}
        for words in (re.findall(r"\w+", text.lower()) for text in (a, b))
    )
    return 2 * len(a & b) / (len(a) + len(b))


def test_identifies_each_template_embedded_in_text(spark):
    templates = build_default_templates()
    rows = collect_license_scan(
        spark,
        [
            f"{generate_text(1, 40)}. {text} {generate_text(2, 40)}"
            for _, text in templates
        ],
    )
    assert [row.licenses for row in rows] == [
        [license_id] for license_id, _ in templates
    ]


def test_ignores_formatting_and_spelling_variants(spark):
    commented_license = "\n".join(
        f" * {line.upper()}"
        for line in LICENSE_TEXTS["MIT"].replace('"', "“").splitlines()
    )
    notice = "released under the MIT licence"
    rows = collect_license_scan(spark, [commented_license, f"Déjà vu: {notice}."])
    assert [[match[:2] for match in row.license_matches] for row in rows] == [
        [("MIT", 1.0)]
    ] * 2
    (match,) = rows[1].license_matches
    assert rows[1].text.encode()[match.start : match.stop] == notice.encode()


def test_detects_all_adjacent_notices(spark):
    text = "All rights reserved. Licensed under the MIT License. Licensed under the ISC License."
    assert [
        match.license
        for match in collect_license_scan(spark, [text])[0].license_matches
    ] == [RIGHTS_RESERVED, "MIT", "ISC"]


def test_matches_near_duplicates_that_meet_dice_threshold(spark):
    template = generate_text(1, 200, "east")
    variants = [
        make_near_duplicate(template, num_edits, num_edits)
        for num_edits in range(0, 80, 2)
    ]
    rows = collect_license_scan(
        spark,
        [
            f"{generate_text(2, 500)} {variant} {generate_text(3, 9)}"
            for variant in variants
        ],
        templates=[("own", template)],
    )
    for variant, row in zip(variants, rows):
        assert row.licenses == ["own"] or dice(variant, template) < 0.8
        for match in row.license_matches:
            matched_text = row.text.encode()[match.start : match.stop].decode()
            assert 0.8 <= match.dice == pytest.approx(dice(matched_text, template))
    assert not rows[-1].licenses


def test_license_with_inserted_clause_matches_as_single_span(spark):
    # The inserted clauses are synthetic test data.
    clause = "Anyone who ships this work on a boat must also send its keepers a postcard from every harbour along their way."
    gpl = next(
        text
        for license_id, text in build_default_templates()
        if license_id == "GPL-3.0" and "redistribute" in text
    )
    cases = [
        ("MIT", LICENSE_TEXTS["MIT"], "THE SOFTWARE IS PROVIDED", clause),
        ("MIT", LICENSE_TEXTS["MIT"], "THE SOFTWARE IS PROVIDED", "la " * 500),
        (
            "GPL-3.0",
            " ".join(gpl.split()),
            "as published",
            '(the "GPL", see file COPYING)',
        ),
    ]
    texts = [
        template.replace(marker, f"{insertion} {marker}", 1)
        for _, template, marker, insertion in cases
    ]
    for (license_id, template, *_), row in zip(
        cases, collect_license_scan(spark, texts)
    ):
        assert 0.9 < dice(row.text, template) < 1
        assert [match[:2] for match in row.license_matches] == [
            (license_id, pytest.approx(dice(row.text, template)))
        ]


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1])
def test_scan_matches_brute_force_search(spark, threshold):
    rng = random.Random(1)
    templates = [
        (f"t{size}", " ".join(rng.choices("abcdefg", k=size))) for size in (3, 5, 7, 9)
    ]
    fragments = [text[start:] for _, text in templates for start in (0, 2, 4)] + [
        *"abcdefgxy"
    ]
    texts = [" ".join(rng.choices(fragments, k=10)) for _ in range(150)]

    def find_matches_brute_force(text):
        bigrams = list(pairwise(text.split()))
        candidates = []
        covered_positions = set()
        matches = []
        for license_id, template in templates:
            template_bigrams = set(pairwise(template.split()))
            for start, stop in combinations(range(len(bigrams) + 1), 2):
                span_bigrams = set(bigrams[start:stop])
                if (
                    bigrams[start] in template_bigrams
                    and 2
                    * len(span_bigrams & template_bigrams)
                    / (len(span_bigrams) + len(template_bigrams))
                    >= threshold
                ):
                    candidates.append(
                        (
                            len(span_bigrams ^ template_bigrams)
                            - len(span_bigrams & template_bigrams),
                            license_id,
                            start,
                            stop,
                        )
                    )
        for _, license_id, start, stop in sorted(candidates):
            if covered_positions.isdisjoint(range(start, stop)):
                covered_positions.update(range(start, stop))
                matches.append((2 * start, 2 * stop + 1, license_id))
        return sorted(matches)

    for row in collect_license_scan(
        spark, texts, templates=templates, threshold=threshold
    ):
        assert [
            (match.start, match.stop, match.license) for match in row.license_matches
        ] == find_matches_brute_force(row.text)


def test_breaks_ties_by_lowest_license_id(spark):
    templates = [
        ("b", "same words here"),
        ("a", "same words here"),
        ("c", "word"),
        ("d", ""),
    ]
    assert collect_license_scan(spark, ["same words here"], templates=templates)[
        0
    ].licenses == ["a"]


def test_edge_cases_mentions_and_cross_document_notices_do_not_match(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "She studied at MIT and has a license.",
        "All rights",
        "reserved",
        "under the terms of it",
    ]
    rows = scan_licenses(
        with_conflicting_columns(make_documents_df(spark, texts * 2))
    ).collect()
    assert [row.licenses for row in rows] == [[]] * 2 * len(texts)
    assert_conflicting_columns_preserved(rows)
    assert (
        collect_license_scan(spark, []) == []
        and collect_license_scan(spark, ["All rights reserved"], templates=[])[
            0
        ].licenses
        == []
    )


def test_detects_notice_at_end_of_long_text(spark):
    assert collect_license_scan(
        spark, [f"{generate_text(1, 200_000)} Licensed under CC BY-SA 3.0"]
    )[0].licenses == ["CC-BY-SA-3.0"]


def test_sample_documents(spark, sample_dir, sample_documents):
    markers = {
        "Apache-2.0": "Apache License",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License",
        RIGHTS_RESERVED: "All rights reserved",
        "MIT": "MIT License",
    }
    expected = {
        row["doc_id"]: ",".join(
            license_id for license_id in markers if markers[license_id] in row["text"]
        )
        for row in sample_documents
    }
    assert {
        row.doc_id: row.licenses for row in license_scan(spark, sample_dir).collect()
    } == expected
