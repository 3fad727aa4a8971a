"""Test license rules and overlap suppression, using a reference scan with no keyword prefilter."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from ordermart.llm import queries
from ordermart.llm.licenses import LicenseRule, scan_licenses, load_default_rules
from tests.llm.support import assert_matches_sql, rows_by_id, documents
from tests.support import assert_same_rows, collect_rows, collect_tuples

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "Released under the MIT License.": ["mit"],
    "Er kommt mit Lizenz und mit uns; submit licenses.": [],
    "Licensed under CC BY-NC-SA 4.0.": ["cc-by-nc-sa-4.0"],
    "Photo: CC BY. Text: CC-BY-SA\n3.0": ["cc-by", "cc-by-sa-3.0"],
    "See https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd-4.0"],
    "GNU General Public License, version 3": ["gpl-3.0"],
    "the GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0"],
    "SPDX-License-Identifier: MIT-0": ["mit-0"],
    "This is not licensed under the MIT License but the Apache License 2.0": [
        "apache-2.0"
    ],
    "A GPL-compatible tool for public domain names": [],
    "Copyright (c) 2021 Nobody. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright",
    ],
    "gnu_general\tpublic--license apache licenseé cc by cc by": ["cc-by", "gpl"],
    "": [],
    None: [],
}


def reference_scan(text: str, rules: list[LicenseRule]) -> list[tuple]:
    detections = []
    for rule_index, rule in enumerate(rules):
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", text):
            detections.append(
                (*(text.count(" ", 0, offset) for offset in match.span()), rule_index)
            )

    def suppresses(candidate: tuple, target: tuple) -> bool:
        priority_diff = rules[candidate[2]].priority - rules[target[2]].priority
        if priority_diff:
            return (
                priority_diff > 0
                and candidate[0] <= target[1]
                and target[0] <= candidate[1]
            )
        contains = candidate[0] <= target[0] and target[1] <= candidate[1]
        return contains and (candidate[:2] != target[:2] or candidate[2] < target[2])

    return sorted(
        (
            *detection[:2],
            rules[detection[2]].label,
            any(suppresses(other, detection) for other in detections),
        )
        for detection in detections
    )


def test_keyword_prefilter_has_no_false_negatives():
    rules = load_default_rules()
    assert len({rule.pattern for rule in rules}) == len(rules) > 250
    assert set(queries.BASE_LICENSE_PHRASES) <= {rule.pattern for rule in rules}

    def check_rule(rule: LicenseRule) -> None:
        @settings(
            max_examples=25, derandomize=True, deadline=None, phases=[Phase.generate]
        )
        @given(st.from_regex(rule.pattern, fullmatch=True))
        def assert_contains_keywords(match: str) -> None:
            assert set(rule.keywords) <= set(match.split(" ")), rule

        assert_contains_keywords()

    for rule in rules:
        check_rule(rule)


def test_assigns_most_specific_labels_to_notices(spark):
    rows = [
        *enumerate(NOTICES),
        *enumerate(NOTICES),
        (None, "SPDX-License-Identifier: MIT-0"),
    ]
    scanned = scan_licenses(documents(spark, rows))
    expected = [(doc_id, NOTICES[text]) for doc_id, text in rows]
    assert_same_rows(collect_tuples(scanned, "doc_id", "labels"), expected)
    scores = dict(collect_tuples(scanned, "doc_id", "score"))
    assert [scores[doc_id] for doc_id in (1, 0, 2, 7)] == [0, 0.7, 0.9, 1]


def test_suppression_matches_brute_force(spark):
    rng = random.Random(9)
    phrases = [rng.choices("abc", k=rng.randint(1, 4)) for _ in range(20)]
    rules = [
        LicenseRule(f"rule {i}", rng.randint(1, 3), 0.5, words, " ".join(words))
        for i, words in enumerate(phrases)
    ]
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(25))) for _ in range(200)]
    scanned = rows_by_id(scan_licenses(documents(spark, enumerate(texts)), rules))
    for doc_id, text in enumerate(texts):
        fields = ("first_word", "last_word", "label", "suppressed")
        actual = [
            tuple(map(detection.get, fields))
            for detection in scanned[doc_id]["detections"]
        ]
        assert sorted(actual) == reference_scan(text, rules)


def test_scans_long_text_without_truncation(spark):
    text = "Some words, then the MIT license. " * 40_000 + "CC0"
    (row,) = collect_rows(scan_licenses(documents(spark, [(1, text)])))
    assert (row["n_words"], row["labels"]) == (240_001, ["cc0-1.0", "mit"])
    assert (len(row["detections"]), row["detections"][-1]["first_word"]) == (
        40_001,
        240_000,
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(scan_licenses(documents(spark, []))) == []


def test_query_base_phrases_match_reference_sql(spark, data_dirs, tmp_path):
    notices = pa.table({"doc_id": range(len(NOTICES)), "text": list(NOTICES)})
    pq.write_table(notices, tmp_path / "documents.parquet")
    for data_dir in (data_dirs["sf0.01"], str(tmp_path)):
        licenses = queries.document_licenses(spark, data_dir)
        assert_matches_sql(licenses, "base_license_phrases", data_dir)
    assert rows_by_id(licenses)[9]["labels"] == "apache,apache-2.0,mit"
