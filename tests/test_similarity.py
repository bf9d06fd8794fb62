"""Tests that compare text similarity search with a brute-force, all-pairs reference."""

import math
import random
from collections import Counter
from itertools import combinations

from chronomart.operators.similarity import find_similar_pairs
from chronomart.plans.matching.queries import similar_supplier_names
from chronomart.sources.local import local_rows
from tests.helpers import bag, connect_duckdb


def brute_force_similar_pairs(texts, threshold):
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in texts
        if text
    }
    scored_pairs = (
        (
            left,
            right,
            len(trigrams[left] & trigrams[right])
            / len(trigrams[left] | trigrams[right]),
        )
        for left, right in combinations(sorted(filter(trigrams.get, trigrams)), 2)
    )
    return {pair for pair in scored_pairs if pair[2] >= threshold}


def assert_high_recall(result_df, expected):
    actual = bag(result_df)
    assert expected and set(actual) <= expected and set(actual.values()) == {1}
    assert len(expected) - len(actual) <= math.ceil(0.05 * len(expected))


def test_similar_supplier_names_has_high_recall(spark, data_root):
    data_dir = data_root / "sf0.01"
    names = (
        connect_duckdb(data_dir)
        .execute("SELECT DISTINCT supplier_name FROM supplier_extracts")
        .fetchall()
    )
    expected = brute_force_similar_pairs(
        {name.upper() for (name,) in names if name}, 0.8
    )
    assert_high_recall(similar_supplier_names(spark, str(data_dir)), expected)


def test_candidate_filters_keep_all_matches_for_shared_prefixes_and_edge_cases(
    spark, either_size
):
    """With enough LSH bands to make false negatives negligible, the result must be exact."""
    rng = random.Random(5)
    suffixes = (
        "".join(rng.choices("abcdefgh😀é", k=rng.randrange(1, 14))) for _ in range(150)
    )
    texts = [
        f"the united and amalgamated trading company {suffix}" for suffix in suffixes
    ]
    long_text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz\n", k=5000))
    texts += [
        None,
        "",
        "ab",
        "aaa",
        "aaaa",
        texts[0],
        long_text,
        f"{long_text}x",
        long_text[:2500] + long_text[::-2],
    ]
    result_df = find_similar_pairs(
        local_rows(spark, zip(texts), "text string"), "text", 0.8, miss_rate=1e-9
    )
    assert bag(result_df) == Counter(brute_force_similar_pairs(texts, 0.8))
