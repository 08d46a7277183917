"""Tests for SimHash fingerprints and near-duplicate grouping against a brute-force pairwise reference."""

from __future__ import annotations

import random
from itertools import combinations

import pytest
import xxhash

from reelgrid.llm import hamming, jobs, simhash
from tests.llm.support import (
    documents,
    collect_input_rows,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_rows_equal, get_data_dir, get_executed_plan


def _reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = split_lowercase_words(text)
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def _group_near_duplicates(
    fingerprints, max_distance: int = 4
) -> dict[int, frozenset[int]]:
    groups = {fingerprint: frozenset([fingerprint]) for fingerprint in fingerprints}
    for a, b in combinations(list(groups), 2):
        if (a ^ b).bit_count() <= max_distance and a not in groups[b]:
            groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return groups


def _reference_components(rows, shingle_size: int = 4) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, _reference_fingerprint(text, shingle_size)) for doc_id, text in rows
    ]
    groups = _group_near_duplicates(fingerprint for _, fingerprint in doc_fingerprints)
    min_id_by_group = {}
    for doc_id, fingerprint in sorted(
        row for row in doc_fingerprints if row[0] is not None
    ):
        min_id_by_group.setdefault(groups[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, min_id_by_group.get(groups[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    ]


@pytest.mark.parametrize(
    ("distance", "typical_list"), [(4, 4), (4, 1e-3), (4, 0), (0, 4), (7, 4)]
)
def test_groups_match_brute_force_across_index_settings(
    spark, monkeypatch, distance, typical_list
):
    monkeypatch.setattr(hamming, "TYPICAL_LIST", typical_list)
    monkeypatch.setattr(hamming, "PART_SIZE", 40)
    rng, fingerprints = random.Random(distance), {0, 1, 2**63, 2**64 - 1}

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(
            1 << 8 * byte + rng.randrange(8) for byte in rng.sample(range(8), num_bits)
        )

    for _ in range(40):
        value = rng.getrandbits(64)
        fingerprints |= {
            value := flip_bits(value, rng.choice([1, distance, distance + 1]))
            for _ in range(8)
        }
    fingerprints |= {flip_bits(12345, rng.randint(2, 5)) for _ in range(400)}

    df = spark.createDataFrame(
        [((value + 2**63) % 2**64 - 2**63,) for value in fingerprints],
        "fingerprint long",
    )
    actual_groups = {}
    for value, group in hamming.group_near_duplicates(df, distance).collect():
        actual_groups.setdefault(group, set()).add(value % 2**64)
    assert set(map(frozenset, actual_groups.values())) == set(
        _group_near_duplicates(fingerprints, distance).values()
    )


def _make_near_duplicate_rows() -> list[tuple]:
    text = generate_text(1, 2000)
    return make_edge_case_rows(
        [text, text.upper().replace("É", "é"), text + " more", generate_text(2, 2000)]
    )


def test_edge_case_fingerprints_and_components_match_reference(spark, either_size):
    rows = _make_near_duplicate_rows()
    actual = simhash.find_near_duplicate_components(
        documents(spark, rows), shingle_words=3
    ).collect()
    assert_rows_equal(
        [
            (doc_id, fingerprint % 2**64, min_id)
            for doc_id, fingerprint, min_id in actual
        ],
        _reference_components(rows, 3),
    )


def test_deduplication_keeps_one_row_per_group_and_shuffles_text_once(
    spark, as_if_large
):
    rows = _make_near_duplicate_rows() + [(None, "no id")]
    expected = {
        row
        for row, (doc_id, _, min_id) in zip(rows, _reference_components(rows))
        if doc_id == min_id
    }
    assert {12, 15} <= dict(expected).keys() and not {1, 2, 13, 14} & dict(
        expected
    ).keys()
    deduplicated_df = simhash.keep_one_per_group(documents(spark, rows))
    assert_rows_equal(deduplicated_df, documents(spark, list(expected)))
    assert (
        get_executed_plan(deduplicated_df)
        .partition("== Initial Plan ==")[0]
        .count("Exchange hashpartitioning")
        == 2
    )


def test_empty_input_returns_no_components(spark):
    assert simhash.find_near_duplicate_components(documents(spark, [])).collect() == []


def test_job_matches_brute_force(spark):
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id)
        for doc_id, fingerprint, min_id in _reference_components(collect_input_rows())
    ]
    assert_rows_equal(jobs.simhash_components(spark, get_data_dir("sf0.01")), expected)
