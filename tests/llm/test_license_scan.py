"""Test license detection on notices embedded in synthetic text at every scan window alignment."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfwatch.llm.license_scan import (
    required_hash_pairs,
    miss_probability,
    scan_licenses,
)
from shelfwatch.llm.license_templates import TEMPLATES
from tests.llm.corpus import (
    index_by_doc_id,
    make_documents_df,
    random_words,
    make_edge_case_texts,
)

RNG = random.Random(11)
LONG_MIT = max((notice for name, notice in TEMPLATES if name == "MIT"), key=len)


def embed_notice(notice, before, after=20):
    return " ".join([*random_words(RNG, before), notice, *random_words(RNG, after)])


def test_detects_every_template_at_any_offset(spark):
    cases = [
        (name, notice, offset)
        for name, notice in TEMPLATES
        for offset in (0, 1, 2, 3, 4, 5, 3000)
    ]
    texts = [
        embed_notice(notice.upper(), offset, after=offset % 4)
        for _, notice, offset in cases
    ]
    rows = index_by_doc_id(scan_licenses(make_documents_df(spark, texts)))
    for i, (name, _, offset) in enumerate(cases):
        assert [
            (m["license"], m["containment"], m["first_word"])
            for m in rows[i]["matches"]
        ] == [(name, 1, offset)]


def test_applies_containment_threshold_to_edited_notices(spark):
    notice = [f"word{i}" for i in range(52)]
    edited_notices = [
        [
            "x" if i in range(5, 10 * edits, 10) else word
            for i, word in enumerate(notice)
        ]
        for edits in range(5)
    ]
    docs_df = make_documents_df(
        spark, [embed_notice(" ".join(words), 7) for words in edited_notices]
    )
    rows = index_by_doc_id(scan_licenses(docs_df, [("Own", " ".join(notice))]))
    containments = [
        [match["containment"] for match in rows[i]["matches"]] for i in range(5)
    ]
    assert containments == [[1], [0.94], [0.88], [0.82], []]
    assert (
        rows[3]["matches"][0]["first_word"],
        rows[3]["matches"][0]["last_word"],
    ) == (7, 58)


def test_detects_multiple_licenses_without_false_positives(spark):
    words = LONG_MIT.split()
    fragmented_notice = " ".join(
        embed_notice(" ".join(words[i : i + 12]), 150) for i in range(0, len(words), 10)
    )
    texts = [
        embed_notice("Text: CC BY 4.0. Code: released under the MIT License.", 9),
        fragmented_notice,
        *make_edge_case_texts(),
    ]
    rows = index_by_doc_id(scan_licenses(make_documents_df(spark, texts)))
    licenses_by_doc = {
        doc_id: row["licenses"] for doc_id, row in rows.items() if row["licenses"]
    }
    assert licenses_by_doc == {0: ["CC-BY-4.0", "MIT"]}


@pytest.mark.parametrize("miss", [1e-2, 1e-3, 1e-6])
def test_single_row_bands_meet_miss_probability_bound_for_every_length(spark, miss):
    assert (
        spark.range(1, 500)
        .select(
            F.max(miss_probability(F.col("id"), 0.8, 1, 2 * required_hash_pairs(miss)))
        )
        .first()[0]
        <= miss
    )


def test_distinguishes_license_variants_and_prefers_grant_over_all_rights_reserved(
    spark,
):
    format_header = """This library is free software; you can redistribute it and/or modify it under the terms of the GNU
        {}General Public License as published by the Free Software Foundation; either version {} of the License,
        or (at your option) any later version.""".format
    bsd_template = max(
        (notice for name, notice in TEMPLATES if name == "BSD-3-Clause"), key=len
    )
    bsd_notice = f"Copyright 2001 Acme. All rights reserved. {bsd_template.replace('the copyright holder', 'Acme')}"
    cases = {
        format_header("", 3): ["GPL-3.0"],
        format_header("", 2): ["GPL-2.0"],
        format_header("", 1): [],
        format_header("Affero ", 3): ["AGPL-3.0"],
        format_header("Lesser ", 3): ["LGPL-3.0"],
        format_header("Lesser ", 2.1): ["LGPL-2.1"],
        "GNU Lesser General Public License, version 2.1": ["LGPL-2.1"],
        "Licensed under the Apache License, Version 2.1.": [],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["GPL-3.0"],
        "CC BY-NC-ND 4.0": ["CC-BY-NC-ND-4.0"],
        "All rights reserved.": ["LicenseRef-Proprietary"],
        bsd_notice: ["BSD-3-Clause"],
        bsd_notice.partition(" 3. ")[0]: ["BSD-2-Clause"],
    }
    rows = index_by_doc_id(
        scan_licenses(
            make_documents_df(spark, [embed_notice(notice, 8) for notice in cases])
        )
    )
    assert {notice: rows[i]["licenses"] for i, notice in enumerate(cases)} == cases


def test_keeps_all_tied_matches_at_same_position(spark):
    templates = [
        ("B", "free for all to use"),
        ("A", "Free for all to use!"),
        ("Shorter", "free for all"),
    ]
    docs_df = make_documents_df(spark, [embed_notice("free for all to use", 4)])
    assert scan_licenses(docs_df, templates).first().licenses == ["A", "B"]


def test_edited_notice_detection_agrees_with_brute_force_containment(spark):
    def get_shingles(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return list(zip(words, words[1:], words[2:]))

    def contains_notice(text, notice, margin):
        text_shingles = get_shingles(text)
        notice_shingles = set(get_shingles(notice))
        required = {
            shingle
            for phrase in re.findall(r"\{(.*?)\}", notice)
            for shingle in get_shingles(phrase)
        }
        windows = (
            set(text_shingles[i : i + len(get_shingles(notice)) + margin])
            for i in range(len(text_shingles))
        )
        return any(
            required <= window
            and len(notice_shingles & window) >= 0.8 * len(notice_shingles)
            for window in windows
        )

    def embed_edited_notice(notice):
        changes = (
            [word] if rng.random() > 0.05 else rng.choice([[], ["x"], [word, "x"]])
            for word in notice.split()
        )
        return embed_notice(
            " ".join(word for change in changes for word in change), rng.randrange(30)
        )

    rng = random.Random(2)
    templates = [
        pair for pair in TEMPLATES if len(pair[1]) > 70 and pair[0] != "BSD-2-Clause"
    ]
    cases = [
        (name, notice, embed_edited_notice(notice))
        for name, notice in templates
        for _ in range(25)
    ]
    rows = index_by_doc_id(
        scan_licenses(
            make_documents_df(spark, [text for _, _, text in cases]), templates
        )
    )
    hits = [
        name in rows[i]["licenses"]
        for i, (name, notice, text) in enumerate(cases)
        if contains_notice(text, notice, 6)
    ]
    assert len(hits) > 150 and sum(hits) >= 0.99 * len(hits)
    for i, (_, _, text) in enumerate(cases):
        for detected_license in rows[i]["licenses"]:
            assert any(
                contains_notice(text, notice, 70)
                for name, notice in templates
                if name == detected_license
            )
