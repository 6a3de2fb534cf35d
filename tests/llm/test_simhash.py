"""Tests that SimHash groups match those from a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from portal_lake.llm import simhash
from portal_lake.llm.simhash import Ring, fingerprints, simhash_groups
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

HASH_SPACE_SIZE = 2**64


def expected_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def expected_components(values: list[int], max_distance: int) -> list[tuple[int, int]]:
    component_ids = list(range(len(values)))
    for i, j in combinations(range(len(values)), 2):
        if (
            (values[i] ^ values[j]) % HASH_SPACE_SIZE
        ).bit_count() <= max_distance and component_ids[i] != component_ids[j]:
            merged_ids = component_ids[i], component_ids[j]
            component_ids = [
                min(merged_ids) if component_id in merged_ids else component_id
                for component_id in component_ids
            ]
    return list(enumerate(component_ids))


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "two Words",
        "a b c d",
        "a a a a b",
        "É\xa0é\x0bx\x1cy  z\n",
    ]
    texts += [generate_prose(1), generate_prose(2, 2_000)]
    actual = collect_sorted_rows(fingerprints(make_documents_df(spark, texts)))
    assert [value % HASH_SPACE_SIZE for _, value in actual] == list(
        map(expected_fingerprint, texts)
    )


@pytest.mark.parametrize("max_distance", [0, 1, 2, 3])
def test_pairs_within_max_distance_share_a_key_with_viable_chain(max_distance):
    ring = Ring.over(HASH_SPACE_SIZE - 1, max_distance)
    keys = ring.keys()

    def is_viable(diff_bits: int, start: int) -> bool:
        prefix_masks = (
            sum(ring.chain(start)[:length])
            for length in range(1, len(ring.segments) + 1)
        )
        return all(
            (diff_bits & mask).bit_count() <= ring.budget(length)
            for length, mask in enumerate(prefix_masks, 1)
        )

    for bit_positions in combinations(
        range(0, 64, 1 if max_distance < 3 else 3), max_distance
    ):
        diff_bits = sum(1 << bit for bit in bit_positions)
        assert any(
            diff_bits & mask == 0 and is_viable(diff_bits, start)
            for start, mask in keys
        )


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows", "is_large"),
    [(2, 999, False), (2, 16, True), (3, 64, False)],
)
def test_groups_match_brute_force_for_clustered_fingerprints(
    request, spark, monkeypatch, max_distance, bucket_rows, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(max_distance)
    values = [0, HASH_SPACE_SIZE - 1]
    for _ in range(500):
        bit_positions = rng.sample(range(rng.choice([24, 64])), rng.randint(0, 5))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bit_positions))
    fingerprints_df = make_df(
        spark,
        "doc_id bigint, fingerprint bigint",
        list(enumerate(value - HASH_SPACE_SIZE // 2 for value in values)),
    )
    monkeypatch.setattr(simhash, "fingerprints", lambda *_: fingerprints_df)
    groups_df = simhash_groups(
        fingerprints_df, max_distance=max_distance, bucket_rows=bucket_rows
    )
    assert collect_sorted_rows(
        groups_df, "doc_id", "component_id"
    ) == expected_components(values, max_distance)


def test_groups_long_text_with_its_near_duplicate(spark):
    original = generate_prose(1, 400)
    groups_df = simhash_groups(
        make_documents_df(
            spark, [generate_prose(2, 400), original, original.upper() + " More."]
        )
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id", "kept") == [
        (0, 0, True),
        (1, 1, True),
        (2, 1, False),
    ]


def test_handles_null_blank_and_duplicate_rows(spark):
    rows = [
        (5, None),
        (3, " "),
        (7, "same text"),
        (7, "same text"),
        (None, "same text"),
        (None, "alone here"),
    ]
    groups_df = simhash_groups(
        with_conflicting_columns(make_df(spark, DOCS_SCHEMA, rows))
    )
    assert collect_sorted_rows(groups_df, "doc_id", "component_id", "kept") == [
        (None, None, False),
        (None, 7, False),
        (3, 3, True),
        (5, 3, False),
        (7, 7, True),
        (7, 7, True),
    ]


def test_handles_empty_input(spark):
    assert simhash_groups(make_documents_df(spark, [])).isEmpty()
