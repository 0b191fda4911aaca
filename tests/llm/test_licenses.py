"""Test the license scan on known notices and against a reference with pairwise suppression and no keyword prefilter."""

import random
import re
from re import _parser

import pytest

from skyledger.llm.license_rules import RULES
from skyledger.llm.licenses import find_licenses, scan_licenses
from tests.comparing import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_doc_id, documents, prose

NOTICES = {
    "Released under the MIT License.": ("mit", "mit"),
    "Licensed under the Apache License, Version 2.0.": (
        "apache,apache-2.0",
        "apache-2.0",
    ),
    "under the GNU General\nPublic   License, version 3": ("gpl,gpl-3.0", "gpl-3.0"),
    "GNU Lesser General Public License v2.1": ("gpl,lgpl-2.1", "lgpl-2.1"),
    "// SPDX-License-Identifier: MIT-0": ("mit-0", "mit-0"),
    "CC BY-NC-SA 4.0. All rights reserved.": ("all-rights-reserved,cc-by-nc-sa",) * 2,
    "https://creativecommons.org/licenses/by-sa/4.0/": ("cc-by-sa", "cc-by-sa"),
    "submit license forms; mit licenses; apache\xa0license; general public": ("", ""),
    prose(1): ("", ""),
}


def generate_matching_text(parsed_pattern, rng):
    """Generate a random string that matches a parsed regex pattern."""
    text = ""
    for opcode, value in parsed_pattern:
        if opcode is _parser.LITERAL:
            text += chr(value)
        elif opcode is _parser.RANGE:
            text += chr(rng.randint(*value))
        elif opcode is _parser.IN:
            text += generate_matching_text([rng.choice(value)], rng)
        elif opcode is _parser.BRANCH:
            text += generate_matching_text(rng.choice(value[-1]), rng)
        elif opcode is _parser.SUBPATTERN or rng.random() < 0.5:
            text += generate_matching_text(value[-1], rng)
    return text


def reference_matches(text):
    matches = [
        (
            text.count(" ", 0, match.start()),
            text.count(" ", 0, match.end()) + 1,
            rule_index,
            rule,
        )
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(f"(?<![^ ])(?:{rule.pattern})(?![^ ])", text)
    ]
    for start, end, rule_index, rule in matches:
        suppressed = any(
            (
                other_rule.priority > rule.priority
                and other_start < end
                and start < other_end
            )
            or (
                other_rule.priority == rule.priority
                and other_start <= start
                and end <= other_end
            )
            and (other_start, -other_end, other_index) < (start, -end, rule_index)
            for other_start, other_end, other_index, other_rule in matches
        )
        yield rule.label, rule.priority, start, end, suppressed


def test_rules_are_unique_and_matches_contain_prefilter_keyword():
    rng = random.Random(0)

    assert len({rule.pattern for rule in RULES}) == len(RULES) > 250
    for rule in RULES:
        for _ in range(30):
            assert rule.keyword in generate_matching_text(
                _parser.parse(rule.pattern), rng
            ).split(" "), rule


def test_known_notices_have_expected_labels_and_scores(spark):
    result = (
        scan_licenses(documents(spark, list(NOTICES)))
        .toArrow()
        .sort_by("doc_id")
        .to_pylist()
    )

    assert [(row["labels"], row["resolved_labels"]) for row in result] == list(
        NOTICES.values()
    )
    assert [row["score"] for row in result] == [
        0.5,
        0.8,
        0.8,
        0.8,
        1.0,
        0.8,
        0.9,
        0.0,
        0.0,
    ]


def test_matching_and_suppression_agree_with_pairwise_reference_for_all_rules(spark):
    rng = random.Random(1)
    phrases = [
        generate_matching_text(_parser.parse(rule.pattern), rng) for rule in RULES * 2
    ]
    rng.shuffle(phrases)
    texts = [" ".join(phrases[start::20]) for start in range(20)] + [
        "spdx license identifier mit license"
    ]

    expected = sorted(
        (doc_id, *match)
        for doc_id, text in enumerate(texts)
        for match in reference_matches(text)
    )
    assert collect_sorted_rows(find_licenses(documents(spark, texts))) == expected


@pytest.mark.parametrize("copies", [1, 3])
def test_counts_all_occurrences_and_preserves_duplicate_rows(spark, copies):
    text = "Go: " + "MIT-License " * 20_000 + "Lesser general public license"
    result = scan_licenses(documents(spark, [text] * copies, doc_id=[4] * copies))

    assert (
        collect_sorted_rows(result, *result.columns[:6])
        == [(4, 40_005, 20_001, 1, 40_002, "gpl,mit")] * copies
    )


def test_counts_words_in_edge_case_texts(spark):
    expected = [
        len(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or ""))
        for text in EDGE_CASE_TEXTS
    ]

    assert (
        collect_by_doc_id(scan_licenses(documents(spark, EDGE_CASE_TEXTS)), "n_words")
        == expected
    )
