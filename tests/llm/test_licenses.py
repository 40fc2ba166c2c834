import pytest

from reelwise.llm import licenses, queries
from reelwise.llm.license_templates import TEMPLATES, LicenseTemplate
from reelwise.llm.licenses import scan_licenses
from tests.helpers import assert_rows_equal
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    with_clashing_columns,
)

NOTICES = {
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
    "Released under the MIT License": "MIT",
}


def test_lsh_bands_give_high_recall_at_min_similarity():
    assert (
        1 - (1 - licenses.MIN_SIMILARITY**licenses.BAND_ROWS) ** licenses.BANDS
        >= 0.9999
    )


def test_detects_every_template_at_every_offset_without_false_matches(spark):
    cases = [
        (template, before, after)
        for template in TEMPLATES
        for before in range(5)
        for after in (0, 1, 9)
    ]
    rows = [
        (n, f"{generate_text(n, before)} {template.text} {generate_text(-n, after)}")
        for n, (template, before, after) in enumerate(cases)
    ]
    expected = [(n, [template.license]) for n, (template, _, _) in enumerate(cases)]
    assert_rows_equal(
        scan_licenses(documents(spark, rows)).select("doc_id", "licenses"), expected
    )


def test_detects_known_spdx_tags_and_ignores_unknown_tags(spark):
    tags = {
        "MIT": ["MIT"],
        "GPL-2.0-or-later": ["GPL-2.0"],
        "LGPL-2.0": ["LGPL-2.0"],
        "CC-BY-3.0": [],
        "OFL-1.1": [],
    }
    rows = [
        (n, f"/* SPDX-License-Identifier: {tag} */\nint main(void);")
        for n, tag in enumerate(tags)
    ]
    assert_rows_equal(
        scan_licenses(documents(spark, rows)).select("doc_id", "licenses"),
        enumerate(tags.values()),
    )


@pytest.mark.parametrize("max_broadcast_words", [20, 1000])
def test_containment_is_exact_and_local(spark, max_broadcast_words):
    words = [f"clause{n}" for n in range(21)]
    templates = [
        LicenseTemplate("Long", " ".join(words)),
        LicenseTemplate("Short", "use it as you like"),
    ]
    rows = [
        (1, "// " + "\n// ".join(words).upper()),
        (2, " ".join([*words[:10], "changed", *words[11:]])),
        (3, " ".join(words[:17])),
        (4, " ".join(words[:16])),
        (5, " ".join([*words[:11], generate_text(1, 200), *words[10:]])),
        (6, "Use it as you like! " + " ".join(words)),
    ]
    result = scan_licenses(
        documents(spark, rows), templates, max_broadcast_words=max_broadcast_words
    )
    expected = [(1, [1.0]), (2, [0.9]), (3, [0.8]), (4, []), (5, []), (6, [1.0, 1.0])]
    assert_rows_equal(result.select("doc_id", "matches.containment"), expected)


def test_handles_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (None, "All rights reserved. " * 3000)]
    rows.append((9007, generate_text(3, 150_000) + " Released under the MIT License"))
    result = scan_licenses(
        with_clashing_columns(documents(spark, rows), "licenses", "template")
    )
    expected = {doc_id: [] for doc_id, _ in rows} | {
        None: ["LicenseRef-All-Rights-Reserved"],
        9007: ["MIT"],
    }
    assert_rows_equal(result.select("doc_id", "licenses"), expected.items())


def test_handles_empty_table_and_rejects_short_templates(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            documents(spark, []), [LicenseTemplate("Tiny", "This is a license")]
        )


def test_query_detects_license_notices_in_corpus(spark, data_dir):
    texts = read_table_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (n, ",".join(name for notice, name in NOTICES.items() if notice in text))
        for n, text in texts
    ]
    assert_rows_equal(
        queries.declared_licenses(spark, data_dir).select("doc_id", "licenses"),
        expected,
    )
