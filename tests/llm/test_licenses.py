"""Tests for patience alignment and license detection."""

import random
from itertools import combinations, pairwise

import pytest

from portal_lake.llm.license_templates import Template, default_templates
from portal_lake.llm.licenses import scan_licenses
from portal_lake.llm.patience import align, longest_increasing_subsequence
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)


def lcs_length(left: list, right: list) -> int:
    lengths = [0] * (len(right) + 1)
    for left_word in left:
        previous = lengths.copy()
        for j, right_word in enumerate(right):
            lengths[j + 1] = (
                previous[j] + 1
                if left_word == right_word
                else max(previous[j + 1], lengths[j])
            )
    return lengths[-1]


def test_longest_increasing_subsequence_matches_brute_force():
    rng = random.Random(0)
    for _ in range(100):
        values = rng.sample(range(20), rng.randint(0, 8))
        subsequences = (
            seq for size in range(len(values) + 1) for seq in combinations(values, size)
        )
        increasing = [seq for seq in subsequences if list(seq) == sorted(seq)]
        actual = tuple(
            value
            for _, value in longest_increasing_subsequence(list(enumerate(values)))
        )
        assert actual in increasing and len(actual) == len(increasing[-1])


def test_alignment_is_common_subsequence_and_longest_for_unique_words():
    rng = random.Random(1)
    for _ in range(200):
        left, right = (rng.choices("abcdef", k=rng.randint(0, 15)) for _ in range(2))
        pairs = align(left, right)
        assert all(left[i] == right[j] for i, j in pairs) and all(
            i < k and j < m for (i, j), (k, m) in pairwise(pairs)
        )
        left, right = (rng.sample("abcdefghijkl", rng.randint(0, 12)) for _ in range(2))
        assert len(align(left, right)) == lcs_length(left, right)


def test_aligns_repeated_words_between_anchors():
    text = "x the cat y of the dog z the".split()
    template = "the cat of the dog the".split()
    assert align(text, template) == [(1, 0), (2, 1), (4, 2), (5, 3), (6, 4), (8, 5)]
    assert len(align(["a"] * 5, ["a"] * 3)) == 3


def test_each_embedded_template_matches_only_its_own_license(spark):
    templates = default_templates()
    result_df = scan_licenses(
        make_documents_df(
            spark,
            (
                f"{generate_prose(1)}\n{template.wording}\n{generate_prose(2)}"
                for template in templates
            ),
        )
    )
    assert collect_sorted_rows(
        result_df.selectExpr("doc_id", "matches.license", "coverage")
    ) == [
        (doc_id, [template.license], 1.0) for doc_id, template in enumerate(templates)
    ]


def test_detects_reworded_notices_with_offsets(spark):
    text = f"É RELEASED under the MIT licence. {generate_prose(1, 5_000)} (All rights reserved.) Licensed under CC-BY-NC 4.0"
    [(category, matches)] = collect_sorted_rows(
        scan_licenses(make_documents_df(spark, [text])), "category", "matches"
    )
    assert category == "non_commercial"
    assert [
        (match["license"], match["coverage"], text[match["start"] : match["stop"]])
        for match in matches
    ] == [
        ("CC-BY-NC-4.0", 1.0, "Licensed under CC-BY-NC 4.0"),
        ("MIT", 0.8, "under the MIT licence"),
        ("all-rights-reserved", 1.0, "All rights reserved"),
    ]


def test_detects_long_grant_missing_one_rare_word(spark):
    # These license variants are synthetic test data.
    edits = [
        ("MIT", "sublicense", "sub license"),
        ("MIT", "sublicense", "sub-license"),
        ("MIT", "hereby", ""),
        ("ISC", "fee", "charge"),
        ("BSD-2-Clause", "reproduce", "include"),
        ("BSD-3-Clause", "Redistribution and", "Re-distribution and"),
        ("Apache-2.0", "compliance", "accordance"),
        ("GPL-3.0", "terms of the GNU", "terms of the"),
    ]
    grants = [
        next(
            template.wording
            for template in default_templates()
            if template.license == name and old in template.wording
        ).replace(old, new)
        for name, old, new in edits
    ]
    result_df = scan_licenses(
        make_documents_df(
            spark,
            (f"{generate_prose(1)}\n{grant}\n{generate_prose(2)}" for grant in grants),
        )
    )
    assert collect_sorted_rows(
        result_df.selectExpr(
            "doc_id", "matches.license", "coverage BETWEEN 0.95 AND 0.999"
        )
    ) == [(doc_id, [name], True) for doc_id, (name, _, _) in enumerate(edits)]


def test_template_without_keywords_matches_on_shortest_words_alone(spark):
    template = Template(
        "Counting", "permissive", "one two three four five six seven eight nine ten", ""
    )
    result_df = scan_licenses(
        make_documents_df(
            spark, ["one two four five six nine ten", "one two five six nine ten"]
        ),
        [template],
    )
    assert collect_sorted_rows(result_df, "doc_id", "coverage") == [(0, 0.7), (1, 0.0)]


def test_scattered_words_and_other_versions_do_not_match(spark):
    texts = [
        f"All seats are taken. {generate_prose(1)} Human rights matter. {generate_prose(2)} A table was reserved.",
        "Reserved rights, all of them.",
        "They studied under a professor at MIT.",
        "Licensed under the Apache License, Version 1.1",
    ]
    assert (
        collect_sorted_rows(
            scan_licenses(make_documents_df(spark, texts)),
            "license",
            "coverage",
            "matches",
        )
        == [(None, 0.0, [])] * 4
    )


def test_coverage_decreases_with_missing_words(spark):
    words = "one two three four five six seven eight nine ten".split()
    texts = [
        " ".join(words[:word_count]).replace("three", "three inserted")
        for word_count in (10, 8, 6)
    ]
    result_df = scan_licenses(
        make_documents_df(spark, texts),
        [Template("Counting", "permissive", " ".join(words), "two")],
    )
    assert collect_sorted_rows(result_df, "doc_id", "coverage") == [
        (0, 1.0),
        (1, 0.8),
        (2, 0.0),
    ]
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(
            make_documents_df(spark, []),
            [Template("Counting", "permissive", "one", "eleven")],
        )


def test_handles_null_empty_and_duplicate_rows(spark):
    notice = "All rights reserved"
    rows = [
        (None, notice),
        (1, None),
        (2, ""),
        (3, f"{notice}. {notice}."),
        (3, f"{notice}. {notice}."),
    ]
    result_df = scan_licenses(
        with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    ).select("doc_id", "matches.start")
    assert collect_sorted_rows(result_df) == [
        (None, [0]),
        (1, []),
        (2, []),
        (3, [0, 21]),
        (3, [0, 21]),
    ]


def test_handles_empty_input(spark):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
