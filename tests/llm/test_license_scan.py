"""Test base phrase matching against reference SQL, and signature rules against known license notices."""

import re

from ebbmark.llm import queries
from ebbmark.llm.license_rules import RULES, parse_rules
from ebbmark.llm.license_scan import scan_licenses
from ebbmark.llm.queries_sql import LICENSE_BASE_MATCHES
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    run_duckdb_query,
    write_data_folder,
    with_extra_columns,
)

NOTICES = {
    "Released under the MIT License.": ["mit"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2-or-later"],
    "SPDX-License-Identifier: Apache-2.0 WITH LLVM-exception": ["apache-2-llvm"],
    "Licensed under the Apache License,\n * Version 2.0": ["apache-2"],
    "the GNU General Public License, version 3.": ["gpl-3"],
    "GNU Lesser General Public Licence v2.1": ["lgpl-2.1"],
    "GNU Affero General Public License": ["agpl"],
    "under the terms of the GNU General Public License as published by the Free Software Foundation; either "
    "version 2 of the License, or (at your option) any later version.": [
        "gpl-2-or-later"
    ],
    "Dual: GPLv3 or the Mozilla Public License, v. 2.0": ["gpl-3", "mpl-2"],
    "https://creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
    "CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-nc-sa"],
    "Creative Commons Attribution-ShareAlike 3.0": ["cc-by-sa"],
    "3-clause BSD license": ["bsd-3-clause"],
    "© Somebody. Tous droits réservés.": ["all-rights-reserved"],
    "Er kam mit dem Zug; a driving license, a permit license and an apache helicopter.": [],
}


def test_base_matches_equal_reference_sql(spark, corpus_texts, tmp_path):
    edge_cases = ["cc by nc cc_by_nc CC\nBY\nNC", "écc by nc, cc by ncé"]
    edge_cases += ["under the mİt license", "apache license version 20"]
    docs = documents([*corpus_texts.values(), *EDGE_CASE_TEXTS, *NOTICES, *edge_cases])
    result_df = queries.license_scan(spark, write_data_folder(tmp_path, documents=docs))
    assert_same_rows(
        result_df.drop("labels", "score"), run_duckdb_query(docs, LICENSE_BASE_MATCHES)
    )


def test_assigns_most_specific_label_to_notices():
    rows = scan_licenses(documents(list(NOTICES))).collect()
    assert {row.text: row.labels for row in rows} == NOTICES
    assert all(0.5 < row.score <= 1 if row.labels else row.score == 0 for row in rows)


def test_every_rule_pattern_compiles_and_contains_a_keyword():
    assert len(RULES) >= 200
    assert all(
        any(keyword in rule.pattern.replace("[cs]", "s") for keyword in rule.keywords)
        for rule in RULES
    )
    assert not any(
        re.search("[A-Z]", rule.pattern) or re.fullmatch(rule.pattern, "")
        for rule in RULES
    )
    all_keywords_text = " x ".join(
        keyword for rule in RULES for keyword in rule.keywords
    )
    assert "wtfpl" in scan_licenses(documents([all_keywords_text])).first().labels


def test_resolves_overlapping_matches_by_containment_then_priority():
    rules = parse_rules(
        "inner b b\nfirst b b c\ntwin b b c\nleft a a b\nright d c d\nouter x x b c y\ngated q z",
        0.7,
    )
    cases = {
        "b c": [(0, 1, "first")],
        "a b c d": [(1, 2, "first")],
        "x b c y": [(0, 3, "outer")],
        "a b - b b z": [(0, 1, "left"), (2, 2, "inner"), (3, 3, "inner")],
    }
    rows = scan_licenses(documents(list(cases)), rules).collect()
    assert {
        row.text: [(d.first_word, d.last_word, d.label) for d in row.detections]
        for row in rows
    } == cases


def test_preserves_columns_for_long_and_duplicate_rows():
    text = EDGE_CASE_TEXTS[-1] + " All rights reserved." * 1000
    docs = with_extra_columns(
        documents([text, text], doc_id=[None, None]), "labels", "words", "row"
    )
    actual = [
        (row.detections[-1].last_word, row.labels, row.words, row.row)
        for row in scan_licenses(docs).collect()
    ]
    assert actual == [(62_999, ["all-rights-reserved"], "extra", "extra")] * 2
    assert scan_licenses(documents([])).collect() == []
