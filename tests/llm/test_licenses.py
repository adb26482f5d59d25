"""License scans against a plain search, and the rules on sentences made up for the tests."""

import random
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from thermoscope.llm.license_rules import STEMS, license_rules
from thermoscope.llm.licenses import PHRASES, find_licenses, scan_licenses

SCHEMA = "doc_id long, text string, plain int"


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})))


def test_phrases_equal_a_plain_search(spark):
    draw = random.Random(5)
    words = ["Under", "the", "MIT", "license", "Apache", "version", "2", "CC", "BY-NC", "by", "nc", "é", "日本"]
    texts = ["".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(60)) for _ in range(200)]
    texts += [" cc by nc cc by nc", "under the mit license", "xcc by nc", "", None, "...", "word " * 200_000 + "cc by nc",
              "CC-BY-NC " * 30_000, "UNDER THE MIT LICENSE. apache license version 2"]
    rows = scan_licenses(spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], SCHEMA)).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: expected(t) for i, t in enumerate(texts)}
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def test_rules_name_the_most_specific_license(spark):
    sentences = {
        "This work is licensed under the GNU General Public License, version 3.": "gpl-3",
        "under the terms of the GNU Lesser General Public License": "lgpl",
        "SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl-2",
        "Licensed under CC BY-SA 4.0.": "cc-by-sa",
        "Creative Commons Attribution-ShareAlike 3.0": "cc-by-sa",
        "Permission is hereby granted, free of charge, to any person obtaining a copy": "mit",
        "Dual use: MIT License or Apache 2.0 license": "apache-2,mit",
        "Alle Rechte vorbehalten.": "proprietary",
        "Le logiciel est publié sous licence EUPL 1.2.": "eupl",
        "Er fährt mit dem Zug; his driving licence was new.": "",
        "A ruby ring": ""}
    rows = scan_licenses(spark.createDataFrame([(i, t, 1) for i, t in enumerate(sentences)], SCHEMA)).collect()
    assert {r.doc_id: r.labels for r in rows} == dict(enumerate(sentences.values()))
    assert scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_matches_within_others_are_hidden(spark):
    texts = [(1, " under the mit license and gnu gpl 3 0 "), (2, " gnu gpl gnu gpl ")]
    found = sorted((r.row, r.start, r.end, r.label) for r in find_licenses(
        spark.createDataFrame(texts, "row long, plain string")).collect())
    assert found == [(1, 11, 22, "mit"), (1, 27, 38, "gpl-3"), (2, 1, 8, "gpl"), (2, 9, 16, "gpl")]


@settings(max_examples=2000, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.data(), st.sampled_from(license_rules()))
def test_rules_can_match_only_where_they_are_tried(data, rule):
    bare = rule.pattern.removeprefix("(?<= )").removesuffix("(?= )")
    match = data.draw(st.from_regex(bare, fullmatch=True))
    assert rule.keyword in match.split(" ") and any(stem in f" {match}" for stem in STEMS)
