import random
import re
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from chronomart.llm.queries import near_duplicate_groups, read_table
from chronomart.llm.simhash import (
    SimHash,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
)
from chronomart.sources.local import local_rows
from tests.helpers import get_final_plan
from tests.llm.corpus import (
    documents,
    get_component_min_ids,
    nulls_first,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array([xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * ((hashes >> bit) & 1).sum() > len(hashes)
    )


def find_pairs_within_radius(
    fingerprints: list[int], radius: int = 4
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (left, right)
        for left, right in pairs
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count() <= radius
    ]


def compute_expected_groups(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [fingerprint(row[1]) for row in rows]
    return sorted(
        zip(
            ids,
            fingerprints,
            get_component_min_ids(ids, find_pairs_within_radius(fingerprints)),
            strict=True,
        ),
        key=nulls_first,
    )


def make_edge_case_fingerprints() -> list[int]:
    """Return fingerprint chains with steps within and beyond the Hamming radius, a dense cluster, and extreme popcounts."""
    rng = random.Random(0)
    fingerprints = {0, 0b1111, 0b11111 << 40, 2**64 - 1, 2**60 - 1}
    for _ in range(30):
        value = rng.getrandbits(64)
        for _ in range(10):
            fingerprints.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
            )
    fingerprints |= {value ^ low_bits for low_bits in range(256)}
    return np.array(sorted(fingerprints), np.uint64).view(np.int64).tolist()


@pytest.mark.parametrize(
    "method",
    [SimHash(), SimHash(tile_size=16), SimHash(field_size=8), SimHash(radius=9)],
)
def test_tiled_search_matches_brute_force_connected_components(spark, method):
    fingerprints = make_edge_case_fingerprints()
    nodes_df = local_rows(spark, [(value,) for value in fingerprints], "node bigint")
    edges = [
        tuple(map(fingerprints.index, row))
        for row in link_fingerprints(nodes_df, len(fingerprints), method).collect()
    ]
    brute_force_edges = find_pairs_within_radius(fingerprints, method.radius)
    assert get_component_min_ids(fingerprints, edges) == get_component_min_ids(
        fingerprints, brute_force_edges
    )
    assert len(edges) < len(brute_force_edges) / 2


@pytest.mark.parametrize("fingerprints", [10, 10**7, 10**11, 10**14])
def test_fingerprints_within_radius_share_blocking_key_at_any_scale(fingerprints):
    masks = SimHash().field_masks(fingerprints)
    rng = random.Random(0)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(flipped_bits & mask == 0 for mask in masks)
    assert (
        fingerprints / 2 ** max((mask % 2**64).bit_count() for mask in masks)
        <= SimHash().field_size
    )


def test_groups_and_deduplicates_edge_case_documents(spark):
    text = generate_text(5, 600)
    rows = (
        make_edge_case_rows()
        + [(200 - n, text.upper() if n % 2 else f"{text} w{n}") for n in range(40)]
        + [(161, text)] * 3
    )
    docs = with_conflicting_columns(documents(spark, rows))
    actual = [
        (doc_id, bits % 2**64, component_id)
        for doc_id, bits, component_id in group_near_duplicates(docs).collect()
    ]
    assert sorted(actual, key=nulls_first) == compute_expected_groups(rows)

    deduplicated_df = drop_near_duplicates(docs)
    assert [doc_id for (doc_id,) in collect_sorted_rows(deduplicated_df, "doc_id")] == [
        None,
        -(2**63),
        0,
        3,
        *range(3, 11),
        161,
    ]
    assert deduplicated_df.columns == docs.columns


def test_dedup_shuffles_distinct_rows_once_without_sorting(spark, folder, either_size):
    plan = get_final_plan(drop_near_duplicates(read_table(spark, folder, "documents")))
    join_to_scan_plan = plan[plan.index("LeftAnti") : plan.index("FileScan")]
    assert join_to_scan_plan.count("Exchange") == 1
    assert "Sort" not in plan and "Broadcast" not in plan


def test_duplicate_rows_are_reduced_map_side_before_single_shuffle(spark, as_if_large):
    deduplicated_df = drop_near_duplicates(
        documents(
            spark, [(1, generate_text(1, 50)), *[(2, generate_text(1, 50))] * 100]
        )
    )
    plan = get_final_plan(deduplicated_df)
    join_to_partial_dedup_plan = plan[plan.index("LeftAnti") : plan.index("Partial")]
    assert join_to_partial_dedup_plan.count("Exchange") == 1
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [(1,)]


def test_tie_breaking_is_deterministic_for_equal_id_and_text(spark, either_size):
    rows = [
        (doc_id, generate_text(doc_id % 2, 50), {"copy": copy})
        for doc_id in range(4)
        for copy in range(6)
    ]
    schema = "doc_id bigint, text string, tags map<string, int>"
    input_dfs = (
        local_rows(spark, ordered_rows, schema) for ordered_rows in (rows, rows[::-1])
    )
    forward_result, reversed_result = (
        drop_near_duplicates(docs).orderBy("doc_id").collect() for docs in input_dfs
    )
    assert [row["doc_id"] for row in forward_result] == [0, 1]
    assert forward_result == reversed_result


def test_empty_input(spark):
    assert group_near_duplicates(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_groups_match_brute_force_on_sample_corpus(spark, folder):
    expected = compute_expected_groups(
        collect_sorted_rows(read_table(spark, folder, "documents"), "doc_id", "text")
    )
    actual = collect_sorted_rows(near_duplicate_groups(spark, folder), "*")
    assert actual == [
        (doc_id, f"{bits:016x}", component_id)
        for doc_id, bits, component_id in expected
    ]
