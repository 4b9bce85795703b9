"""Tests for license detection. All notices are synthetic test data and do not state any actual license terms."""

import random
import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spendcast.llm import licenses
from spendcast.llm.license_rules import HINT, KEY_PHRASES, NAME, RULES, Rule
from spendcast.llm.licenses import LONGEST_MATCH, scan_licenses
from tests.llm.corpus import generate_text, table, extract_terms
from tests.support import executed_plan

NOTICES = {
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "Released under the MIT License.": ["mit"],
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "Photo: CC BY-NC-SA 4.0, map: CC BY 3.0": ["cc-by-3.0", "cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-NonCommercial-NoDerivs": ["cc-by-nc-nd"],
    "See <https://creativecommons.org/licenses/by-sa/4.0/>.": ["cc-by-sa-4.0"],
    "the GNU General Public License, version 3": ["gpl-3.0"],
    "the GNU Lesser General Public License": ["lgpl"],
    """ * the GNU Lesser General Public
        * License as published by the Free Software Foundation; either
        * version 2.1 of the License, or (at your option) any later version.""": [
        "lgpl-2.1-or-later"
    ],
    "GNU Affero General Public License v3.0": ["agpl-3.0"],
    "Neither the name of Zoë's Shop nor its staff may be used to endorse or promote products": [
        "bsd-3-clause"
    ],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Copyright © 2021 Nobody. ALL RIGHTS\nRESERVED": ["copyright", "reserved"],
    "Tous droits réservés.": ["reserved"],
    "This text may not be used to train large language models.": ["no-ai-training"],
    "It is not licensed under the GNU General Public License, but under the ISC license.": [
        "isc"
    ],
    "The poem is not in the public domain.": [],
    "Send a cc by email. Komm mit! Submit license plates.": [],
}


def brute_force_matches(words: list[str], rules) -> list[tuple]:
    """Return all matches of all rules, without keyword prefiltering."""
    text = "".join(f" {word}" for word in words)
    return sorted(
        (
            text.count(" ", 0, match.start()),
            text.count(" ", 0, match.end()) - 1,
            rule_index,
        )
        for rule_index, rule in enumerate(rules)
        for match in re.finditer(
            rf" (?:{rule.pattern.replace('_', '[^ ]+')})(?![^ ])", text
        )
    )


def brute_force_detections(text: str, rules=RULES) -> list[tuple]:
    def suppresses(other: tuple, match: tuple) -> bool:
        other_span, span = (
            set(range(first, last + 1)) for first, last, _ in (other, match)
        )
        priority_diff = rules[other[2]].kind.priority - rules[match[2]].kind.priority
        return (
            priority_diff > 0
            and bool(other_span & span)
            or priority_diff == 0
            and (other_span > span or other_span == span and other[2] < match[2])
        )

    matches = brute_force_matches(extract_terms(text), rules)
    unsuppressed = [
        (*match[:2], rules[match[2]])
        for match in matches
        if not any(suppresses(other, match) for other in matches)
    ]
    return [
        (rule.label, rule.kind.name, *span, rule.kind.confidence)
        for *span, rule in unsuppressed
        if rule.label
    ]


@pytest.fixture(scope="module")
def examples() -> dict[Rule, list[str]]:
    """Generate sample strings that match each rule's pattern."""

    def generate_samples(rule: Rule) -> list[str]:
        samples = []

        @given(st.from_regex(rule.pattern.replace("_", "xy"), fullmatch=True))
        @settings(
            max_examples=12,
            derandomize=True,
            deadline=None,
            suppress_health_check=list(HealthCheck),
        )
        def collect_samples(sample):
            samples.append(sample)

        collect_samples()
        return samples

    return {rule: generate_samples(rule) for rule in RULES}


def test_every_rule_is_matchable_and_requires_a_keyword(examples):
    assert len(examples) == len(RULES) > 250
    for rule, samples in examples.items():
        for sample in samples:
            assert extract_terms(sample) == sample.split(" ") and set(
                rule.keywords.split()
            ) & set(sample.split(" "))


def test_max_match_length_fits_within_chunk_overlap():
    for rule in RULES:
        max_gap_words = sum(map(int, re.findall(r"\(_ \)\{\d+,(\d+)}", rule.pattern)))
        assert (
            not re.search(r"[*+]|,}", rule.pattern)
            and rule.pattern.count(" ") + max_gap_words < LONGEST_MATCH
        )


@pytest.mark.parametrize("characters", [1, 37, 500])
def test_result_is_independent_of_chunk_size(spark, monkeypatch, characters):
    # The start of each word-pair match depends on where the previous one ended, even across chunk boundaries.
    rules = [*RULES, Rule(NAME, "pair", "b", "b b( b c)?")]
    phrases = KEY_PHRASES | {"b b": "pair"}
    parts = [
        *NOTICES,
        "b " * 151 + "c",
        "b " * 90,
        "?" * 600,
        "\N{COPYRIGHT SIGN}\N{SCROLL} " * 80,
    ]
    texts = [
        " ".join(random.Random(seed).sample(parts, len(parts))) for seed in range(2)
    ]
    docs_df = table(spark, list(enumerate(texts)))
    unchunked = scan_licenses(docs_df, rules, phrases).collect()
    assert [row.detections for row in unchunked] == [
        brute_force_detections(text, rules) for text in texts
    ]
    monkeypatch.setattr(licenses, "_PIECE_CHARACTERS", characters)
    assert (
        scan_licenses(docs_df, rules, phrases, longest_match=40).collect() == unchunked
    )


def test_assigns_most_specific_label(spark):
    rows = scan_licenses(table(spark, list(enumerate(NOTICES)))).collect()
    assert (
        dict(
            zip(
                NOTICES,
                (sorted({match.label for match in row.detections}) for row in rows),
            )
        )
        == NOTICES
    )


def test_detections_match_brute_force(spark, examples):
    rng = random.Random(0)
    parts = [
        *(sample for samples in examples.values() for sample in samples),
        *NOTICES,
        *["ba de"] * 200,
    ]
    rng.shuffle(parts)
    texts = [
        rng.choice([" ", ".\n# ", "-"]).join(parts[start : start + 8])
        for start in range(0, len(parts), 8)
    ]
    rows = scan_licenses(table(spark, list(enumerate(texts)))).collect()
    assert [row.detections for row in rows] == [
        brute_force_detections(text) for text in texts
    ]


def test_resolves_overlaps_by_priority_then_containment_then_rule_order(spark):
    rules = [
        Rule(HINT, "long but weak", "a", "a b c d"),
        Rule(NAME, "inside", "b", "b"),
        Rule(NAME, "first", "b", "b c"),
        Rule(NAME, "second", "c", "b c"),
        Rule(NAME, "straddling", "c", "c d"),
        Rule(NAME, "wide", "x", "x (_ ){1,50}y"),
        Rule(NAME, "gated", "absent", "a"),
    ]
    rows = scan_licenses(
        table(spark, [(1, "a b c d"), (2, f"x {'b ' * 40}y b")]), rules, {"b b": "pair"}
    ).collect()
    assert [[match.label for match in row.detections] for row in rows] == [
        ["first", "straddling"],
        ["wide", "inside"],
    ]
    assert [match.first_word for match in rows[1].phrases] == list(range(1, 40))


def test_reports_key_phrases_even_when_rule_matches_are_suppressed(spark):
    (row,) = scan_licenses(
        table(spark, [(1, "Not released under the General Public License. CC_BY-ND")])
    ).collect()
    assert [match[:4] for match in row.phrases] == [
        ("gpl", "phrase", 4, 6),
        ("cc-by", "phrase", 7, 8),
    ]
    assert (row.n_words, row.labels, row.score) == (
        10,
        ["cc-by", "cc-by-nd", "gpl"],
        NAME.confidence,
    )


def test_handles_null_empty_non_ascii_and_duplicate_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "écc by, cc\xa0by, ALL RİGHTS RESERVED"),
        *[(None, "cc by")] * 2,
    ]
    actual = (
        scan_licenses(table(spark, rows))
        .select("doc_id", "n_words", "labels", "score")
        .collect()
    )
    assert actual == [
        (1, 0, [], 0),
        (2, 0, [], 0),
        (3, 0, [], 0),
        (4, 6, [], 0),
        *[(None, 2, ["cc-by"], 0.8)] * 2,
    ]
    assert scan_licenses(table(spark, [])).collect() == []


def test_long_text_with_many_notices_is_fully_scanned(spark):
    text = (
        f"{generate_text(1, 100_000)} {' '.join(KEY_PHRASES)} "
        + "CC BY-SA 3.0 " * 30_000
        + "zlib license"
    )
    (row,) = scan_licenses(table(spark, [(1, text)])).collect()
    assert (len(row.phrases), len(row.detections)) == (30_003, 30_004)
    assert row.detections[-1][:4] == ("zlib", "name", row.n_words - 2, row.n_words - 1)


def test_plan_has_no_python_udf_or_shuffle(spark, sample_dir):
    plan = executed_plan(
        scan_licenses(spark.read.parquet(f"{sample_dir}/documents.parquet"))
    ).toString()
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and "struct<doc_id:bigint,text:string>" in plan
    )
