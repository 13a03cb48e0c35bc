import random
import re

from shopwatch.llm.license_rules import BASE_RULES, RULES, Rule
from shopwatch.llm.licenses import scan_licenses
from shopwatch.llm.queries import license_scan
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_documents
from tests.support import get_physical_plan

# Synthetic license notices and their expected labels.
NOTICES = {
    "Licensed under the Apache License, Version 2.0.": ["apache-2.0"],
    "SPDX-License-Identifier: GPL-2.0-or-later": ["gpl-2.0-or-later"],
    "the GNU General Public License as published by the Free Software Foundation; either version 3 of the "
    "License, or (at your option) any later version": ["gpl-3.0-or-later"],
    "GNU Lesser General Public License v2.1": ["lgpl-2.1"],
    "AGPLv3, or the MIT\nlicense": ["agpl-3.0", "mit"],
    "CC BY-NC-SA 4.0": ["cc-by-nc-sa-4.0"],
    "Creative Commons Attribution-NoDerivatives": ["cc-by-nd"],
    "Redistribution and use in source and binary forms, with or without modification, are permitted. "
    "No name may be used to endorse or promote products.": ["bsd-3-clause"],
    "This is free and unencumbered software released into the public domain.": [
        "unlicense"
    ],
    "Copyright (c) 2020 Nobody. Tous droits réservés.": [
        "all-rights-reserved",
        "copyright",
    ],
    "Ich fahre mit dem Apache zu einem public domain name, submit license.": [],
}


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def detect_by_brute_force(text, rules):
    words, matches = tokenize_words(text), []
    for start in range(len(words)):
        for index, rule in enumerate(rules):
            if match := re.match(f"(?:{rule.pattern}) ", " ".join(words[start:]) + " "):
                matches.append(
                    (
                        index,
                        rule.priority,
                        set(range(start, start + match[0].count(" "))),
                    )
                )
    for index, priority, span in matches:
        suppressed = any(
            span & other_span
            and other_priority > priority
            or other_priority == priority
            and (span < other_span or span == other_span and other_index < index)
            for other_index, other_priority, other_span in matches
        )
        yield index, min(span), max(span) + 1, suppressed


def test_notices_get_their_most_specific_label(spark):
    assert collect_by_id(
        scan_licenses(make_documents(spark, list(NOTICES))), "licenses"
    ) == list(NOTICES.values())


def test_rule_set_has_over_300_unique_patterns():
    assert len({re.compile(rule.pattern) for rule in RULES}) == len(RULES) > 300


def test_suppression_matches_brute_force(spark):
    rules = [
        Rule(50, "x", "a b"),
        Rule(50, "y", "a [bc]"),
        Rule(50, "z", "c a(?: b)*"),
        Rule(70, "u", "b b c"),
        Rule(30, "v", "b"),
    ]
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcd", k=rng.randrange(40))) for _ in range(100)]
    actual = collect_by_id(
        scan_licenses(make_documents(spark, texts), rules), "detections"
    )
    assert [
        [(row["rule"], row["start"], row["end"], row["suppressed"]) for row in rows]
        for rows in actual
    ] == [list(detect_by_brute_force(text, rules)) for text in texts]


def test_counts_all_base_rule_matches_without_shuffle_or_python_udfs(spark, tmp_path):
    texts = [
        *NOTICES,
        *EDGE_CASE_TEXTS,
        "cc CC_by by cc by",
        "écc by, MİT license, mit license",
        "x cc by " * 2000,
    ]
    make_documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    scan_df = license_scan(spark, str(tmp_path))
    for text, row in zip(
        texts,
        collect_by_id(
            scan_df,
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            "base_labels",
            "labels",
        ),
    ):
        words = tokenize_words(text)
        label_by_start = {
            start: rule.label
            for start in range(len(words))
            for rule in BASE_RULES
            if words[start : start + len(rule.pattern.split())] == rule.pattern.split()
        }
        labels = sorted(set(label_by_start.values()))
        assert row[:5] == (
            len(words),
            len(label_by_start),
            min(label_by_start, default=None),
            max(label_by_start, default=None),
            ",".join(labels),
        )
        assert set(labels) <= set(row[5].split(","))
    assert not re.search("Exchange|Python", get_physical_plan(scan_df))


def test_tokenizer_avoids_character_ranges_and_lowercases_ascii_directly(spark):
    plan = get_physical_plan(scan_licenses(make_documents(spark, ["one"]), BASE_RULES))
    (separators,) = set(re.findall(r"\[\^(\\x00[^\]]*)\]\+", plan))
    assert "-" not in separators
    assert "lower(text" in plan


def test_word_splitting_and_lowercasing_are_ascii_only(spark):
    rules = [
        Rule(50, "plain", "kit b"),
        Rule(50, "small", "kit é"),
        Rule(50, "capital", "kit É"),
    ]
    texts = [f"KIT{chr(code)}B" for code in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Kit É",
        "Kit é",
        "\N{KELVIN SIGN}it b",
        "KİT B",
        "😀 KIT B",
    ]
    actual = collect_by_id(
        scan_licenses(make_documents(spark, texts), rules), "n_words", "detections"
    )
    for text, (n_words, rows) in zip(texts, actual, strict=True):
        assert n_words == len(tokenize_words(text))
        detections = [
            (row["rule"], row["start"], row["end"], row["suppressed"]) for row in rows
        ]
        assert detections == list(detect_by_brute_force(text, rules))
