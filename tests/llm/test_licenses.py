from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import lit

from panelmill.llm.license_templates import TEMPLATES, LicenseTemplate
from panelmill.llm.licenses import ROWS_PER_BAND, bands_needed, scan_licenses
from panelmill.llm.queries import license_notices
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, data_folder, executed_plan


def test_band_count_is_minimal_for_target_probability():
    num_bands = bands_needed(2, 2, 0.999)
    miss_probability = 1 - 0.5**ROWS_PER_BAND
    assert (
        1 - miss_probability ** (num_bands - 1)
        < 0.999
        <= 1 - miss_probability**num_bands
    )


def test_detects_every_template_at_every_alignment_without_false_positives(spark):
    cases = [
        (template, before, after)
        for template in TEMPLATES
        for before in range(4)
        for after in (0, 1, 30)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, before)}\n{template.text.upper()} {generate_text(n, after)}",
        )
        for n, (template, before, after) in enumerate(cases)
    ]
    expected = [
        (n, template.license, template.category, 1.0, before)
        for n, (template, before, _) in enumerate(cases)
    ]
    assert to_multiset(scan_licenses(create_documents_df(spark, rows))) == to_multiset(
        expected
    )


def test_containment_is_exact_and_threshold_applies_per_location(spark):
    words = [f"clause{n}" for n in range(21)]
    rows = [
        (1, " ".join([*words[:9], "changed", *words[10:]])),
        (2, " ".join([*words[:9], "two", "more", *words[9:]])),
        (3, " ".join(words[:17])),
        (4, " ".join(words[:16])),
        (5, " ".join([*words[:11], generate_text(1, 100), *words[10:]])),
    ]
    matches_df = scan_licenses(
        create_documents_df(spark, rows),
        [LicenseTemplate("Made-Up", "restricted", " ".join(words))],
    )
    assert to_multiset(matches_df.select("doc_id", "containment")) == to_multiset(
        [(1, 0.9), (2, 0.95), (3, 0.8)]
    )


def test_detects_template_with_word_inserted_at_any_position(spark):
    templates, rows, expected = [], [], []
    for length in range(6, 16):
        words = [f"clause{length}x{n}" for n in range(length)]
        templates.append(
            LicenseTemplate(f"Made-Up-{length}", "restricted", " ".join(words))
        )
        for pos in range(1, length):
            expected.append(
                (len(rows), templates[-1].license, (length - 2) / (length - 1))
            )
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [
                            generate_text(pos, pos),
                            *words[:pos],
                            "extra",
                            *words[pos:],
                            generate_text(length, 7),
                        ]
                    ),
                )
            )
    matches_df = scan_licenses(create_documents_df(spark, rows), templates)
    assert to_multiset(
        matches_df.select("doc_id", "license", "containment")
    ) == to_multiset(expected)


def test_license_outscored_at_one_location_is_still_reported_at_another(spark):
    # Synthetic license notices.
    exact = "licensed under the GNU General Public License, version 3"
    reworded = "distributed under the GNU General Public License, version 2"
    notices = [(exact, reworded), (reworded, exact), (exact, exact)]
    rows = [
        (n, f"{first} {generate_text(n, 100)} {second}")
        for n, (first, second) in enumerate(notices)
    ]
    expected = [
        (0, "GPL-3.0", 1.0, 0),
        (0, "GPL-2.0", 7 / 8, 110),
        (1, "GPL-2.0", 7 / 8, 1),
        (1, "GPL-3.0", 1.0, 109),
    ]
    assert to_multiset(
        scan_licenses(create_documents_df(spark, rows)).drop("category")
    ) == to_multiset([*expected, (2, "GPL-3.0", 1.0, 0)])


def test_handles_edge_cases_and_multiple_notices_without_python_udfs(large_scale):
    notices_text = (
        "Released under the MIT License. All rights reserved. All rights reserved."
    )
    rows = [
        (1, notices_text),
        (1, notices_text),
        (None, f"{generate_text(1, 60_000)} CC BY-SA 4.0"),
        *edge_case_rows(),
    ]
    matches_df = scan_licenses(
        create_documents_df(large_scale, rows).withColumns(
            {"words": lit(1), "license": lit(1)}
        )
    )
    expected = [
        (1, "MIT", 1),
        (1, "LicenseRef-All-Rights-Reserved", 5),
        (None, "CC-BY-SA-4.0", 60_000),
    ]
    assert to_multiset(
        (row.doc_id, row.license, row.start_word) for row in matches_df.collect()
    ) == to_multiset(expected)
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop",
        executed_plan(matches_df),
    )
    assert scan_licenses(create_documents_df(large_scale, [])).collect() == []


@pytest.mark.parametrize("texts", [[], ["word"], ["long text" * 200_000]])
def test_rejects_invalid_templates(spark, texts):
    with pytest.raises(ValueError):
        scan_licenses(
            create_documents_df(spark, []),
            [LicenseTemplate("Made-Up", "restricted", text) for text in texts],
        )


def test_query_finds_same_notices_as_substring_search(spark):
    def normalize_text(text: str) -> str:
        return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "

    texts = [
        (doc_id, normalize_text(text))
        for doc_id, text in read_sample_rows("sf0.01", "documents", "doc_id", "text")
    ]
    notices = [
        (template.license, normalize_text(template.text)) for template in TEMPLATES
    ]
    expected = {
        (doc_id, name)
        for doc_id, text in texts
        for name, notice in notices
        if notice in text
    }
    assert expected and to_multiset(
        license_notices(spark, data_folder("sf0.01")).select("doc_id", "license")
    ) == to_multiset(expected)
