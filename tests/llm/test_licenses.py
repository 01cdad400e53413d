"""Tests for license notice detection on synthetic texts."""

import textwrap
import tracemalloc

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barloom.llm import queries, recipe
from barloom.llm.license_templates import standard_templates
from barloom.llm.licenses import LicenseScanner, license_findings, scan_licenses
from tests.llm.corpora import random_text, table, with_conflicting_columns

TEMPLATES = standard_templates()
NOTICES = dict(reversed(TEMPLATES))
SCANNER = LicenseScanner(TEMPLATES)


def licenses(text: str) -> list[str]:
    return [finding.license for finding in SCANNER.scan(text)]


@pytest.mark.parametrize("number", range(len(TEMPLATES)))
def test_uniquely_identifies_each_template_in_wrapped_comment(number):
    name, notice = TEMPLATES[number]
    comment = textwrap.indent(textwrap.fill(notice.upper(), 40), " * ")
    text = f"{random_text(300, number)}\n{comment}\n{random_text(300, 99)}"
    (match,) = SCANNER.scan(text)
    assert (match.license, match.missing, match.added) == (name, [], [])
    assert text[match.start : match.end] == comment.strip(" *.")


@pytest.mark.parametrize(
    "notice", ["Under the MIT License", "under CC BY 4.0", "All rights reserved"]
)
def test_detects_short_notice_regardless_of_surrounding_text_length(notice):
    for n in range(80):
        assert (
            len(licenses(f"{random_text(n, n)} {notice} {random_text(n // 3, 0)}")) == 1
        )


@pytest.mark.parametrize(
    "line, name",
    [
        ("Released under the MIT License.", "MIT"),
        ("All rights reserved.", "LicenseRef-All-Rights-Reserved"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
    ],
)
def test_detects_short_notice_at_any_position_in_sample_documents(
    large_sample_dir, line, name
):
    texts = pq.read_table(f"{large_sample_dir}/documents.parquet")["text"].drop_null()
    for text in texts.to_pylist():
        words = text.split(" ")
        for pos in (0, len(words) // 2, len(words)):
            prefix = " ".join(words[:pos][-80:])
            findings = SCANNER.scan(" ".join([prefix, line, *words[pos : pos + 80]]))
            assert [
                f.license for f in findings if 0 < f.start - len(prefix) < len(line)
            ] == [name]


@pytest.mark.parametrize(
    "text, name",
    [
        (
            "Text is available under CC BY-SA 3.0 unless otherwise noted.",
            "CC-BY-SA-3.0",
        ),
        (
            "Under a Creative Commons Attribution-NoDerivs 3.0 Unported License.",
            "CC-BY-ND-3.0",
        ),
        (
            "Under the Creative Commons Attribution-ShareAlike 4.0 License.",
            "CC-BY-SA-4.0",
        ),
        ("// SPDX-License-Identifier: Unlicense", "Unlicense"),
    ],
)
def test_detects_license_version_in_common_footers_and_tags(text, name):
    assert licenses(text) == [name]


def test_accepts_minor_edits_and_reports_differences():
    edited = (
        NOTICES["MIT"].replace("any person", "any kind person").replace("merge, ", "")
    )
    (match,) = SCANNER.scan(edited)
    assert (match.license, match.missing, match.added) == ("MIT", ["merge"], ["kind"])
    assert 0.7 < match.saving < 1.1


@pytest.mark.parametrize(
    "text",
    [
        NOTICES["MIT"].replace("is hereby granted", "is not granted"),
        NOTICES["GPL-3.0"].replace("version 3", "version 1"),
        "Licensed under the Apache License, Version 1.1.",
        "The MIT press sells a license to fish; some rights are reserved.",
        "This file is not licensed under the MIT License.",
        "It is no longer\navailable under CC BY 4.0, and isn't under the ISC License.",
        "Licensed under CC BY-SA 2.5.",
        "SPDX-License-Identifier: MIT-0",
        "SPDX-License-Identifier: BSD-3-Clause-Clear",
    ],
)
def test_rejects_similar_text_with_different_meaning(text):
    assert licenses(text) == []


@pytest.mark.parametrize(
    "notice, name, missing, added",
    [
        ("under the terms of the MIT License", "MIT", "", "terms of the"),
        ("under a CC BY 4.0", "CC-BY-4.0", "", "a"),
        ("under an MIT license", "MIT", "the", "an"),
        ("under the permissive BSD 3-Clause License", "BSD-3-Clause", "", "permissive"),
        (
            "under the terms of CC BY-NC-SA, v. 4.0",
            "CC-BY-NC-SA-4.0",
            "",
            "the terms of v",
        ),
        (
            "under the terms and rules of the ISC License",
            "ISC",
            "",
            "terms and rules of the",
        ),
        (
            "under terms of the GNU General Public License version 3",
            "GPL-3.0",
            "",
            "terms of",
        ),
        (
            "under the terms of the Creative Commons Attribution 4.0 License",
            "CC-BY-4.0",
            "international",
            "terms of the",
        ),
        ("All rights are reserved", "LicenseRef-All-Rights-Reserved", "", "are"),
    ],
)
def test_short_notice_tolerates_filler_words(notice, name, missing, added):
    for num_cues in range(0, 300, 7):
        text = f"{'Copyright. ' * num_cues}{notice}. {random_text(50, num_cues)}"
        (match,) = SCANNER.scan(text)
        assert (match.license, match.missing, match.added) == (
            name,
            missing.split(),
            added.split(),
        )
        assert text[match.start : match.end] == notice


@pytest.mark.parametrize(
    "text",
    [
        "It is not licensed under the terms of the MIT License.",
        "It is not licensed under the terms of the GNU General Public License, version 3.",
        "Licensed under terms other than the MIT License.",
        "Licensed under a non-commercial MIT License.",
        "Licensed under a NoDerivs CC BY 4.0 license.",
        "Licensed under the terms of the BSD 3-Clause Clear License.",
        "Licensed under the terms of the Apache License, Version 1.1.",
        "Licensed under a CC BY-SA 2.5 license, section 3.",
        "Licensed under CC BY. Version 4 is out.",
        "We sat under the tree. The MIT License came up.",
        "Under German law, the MIT License needs no signature.",
        "SPDX-License-Identifier: LicenseRef-MIT",
    ],
)
def test_added_words_do_not_cause_false_positives(text):
    assert licenses(text) == []


def test_added_words_do_not_mask_adjacent_notice():
    cc_notice = "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"
    assert licenses(f"Under the MIT License or the {cc_notice}.") == [
        "MIT",
        "CC-BY-NC-SA-4.0",
    ]


def test_negation_does_not_affect_other_notices():
    assert licenses("Not under the ISC License, but under the MIT License.") == ["MIT"]
    assert licenses("Do not edit\nSPDX-License-Identifier: GPL-2.0-or-later") == [
        "GPL-2.0"
    ]


def test_detects_consecutive_notices_across_block_boundaries():
    names = [
        "BSD-3-Clause",
        "LicenseRef-All-Rights-Reserved",
        "BSD-2-Clause",
        "MIT",
        "MIT",
    ] * 6
    assert licenses("\n".join(NOTICES[name] for name in names)) == names


def test_detects_two_notices_exactly_once_at_any_distance():
    for num_words in range(0, 200, 3):
        text = f"{NOTICES['ISC']} {random_text(num_words, num_words)} {NOTICES['Unlicense']}"
        assert licenses(text) == ["ISC", "Unlicense"]


def test_detects_notice_with_long_separators_between_words():
    assert licenses(f" {'*' * 5000} ".join(NOTICES["Unlicense"].split())) == [
        "Unlicense"
    ]


def test_peak_memory_stays_below_input_size_for_long_text():
    text = f"All rights reserved. {random_text(300_000, 1)} {NOTICES['MIT']}"
    tracemalloc.start()
    try:
        actual, (_, peak) = licenses(text), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert actual == ["LicenseRef-All-Rights-Reserved", "MIT"] and peak < len(text)


def test_rejects_template_without_cue_word(spark):
    with pytest.raises(ValueError, match="no cue"):
        license_findings(F.col("text"), [("Own", "do as you please")])


def test_detected_licenses_match_notices_in_sample_documents(spark, sample_dir):
    notices = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    documents = recipe.read_table(spark, sample_dir, "documents")
    rows = (
        queries.document_licenses(spark, sample_dir).join(documents, "doc_id").collect()
    )
    assert {name for row in rows for name in row.licenses} == set(notices)
    for row in rows:
        assert row.licenses == [
            name for name, notice in notices.items() if notice in row.text
        ]


def test_handles_edge_case_rows_and_empty_table(spark):
    notice = "İ Released under the MIT Licence."
    rows = [
        (1, None),
        (2, ""),
        *[(None, notice)] * 2,
        (3, f"{random_text(200_000, 1)} {notice}"),
    ]
    actual = scan_licenses(with_conflicting_columns(table(spark, rows))).collect()
    assert [row.licenses for row in actual] == [[], [], ["MIT"], ["MIT"], ["MIT"]]
    assert (actual[2].findings[0].start, actual[2].start) == (11, "mine")
    assert scan_licenses(table(spark, [])).count() == 0
