import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from chronomart.llm.mixing import MixConfig, mix_documents, plan_mix
from chronomart.llm.prefix_sums import with_prefix_sum
from chronomart.llm.queries import MIX, read_table, source_mix
from tests.helpers import configured
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def size(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def compute_expected_targets(source_sizes: dict, weights: dict, budget: float) -> dict:
    """Allocate the budget by weight, repeatedly capping sources at three epochs and redistributing the excess."""
    capped_targets, uncapped_weights = {}, dict(weights)
    while uncapped_weights:
        rate = (budget - sum(capped_targets.values())) / sum(uncapped_weights.values())
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in uncapped_weights
            if rate * uncapped_weights[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | {
                source: rate * weight for source, weight in uncapped_weights.items()
            }
        capped_targets |= newly_capped
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in newly_capped
        }
    return capped_targets


def assert_exact_mix(plan: list, texts: list[tuple]) -> None:
    source_sizes, sampled_words = Counter(), Counter()
    for text, source in texts:
        source_sizes[source] += size(text)
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = compute_expected_targets(
        source_sizes,
        {source: (5, 2, 1)[n % 3] for n, source in enumerate(sorted_sources)},
        sum(source_sizes.values()),
    )
    assert sorted(row.size for row in plan) == sorted(size(text) for text, _ in texts)
    for row in plan:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


@pytest.fixture(scope="module")
def rows():
    sources = ["hot"] * 12 + ["Z", "a", "é", "\U0001f642", "￿", None]
    regular_rows = [
        (100 + n, generate_text(n, 1 + n % 40), None, sources[n % len(sources)])
        for n in range(360)
    ]
    edge_case_rows = [
        (doc_id, text, None, "odd")
        for doc_id, text in make_edge_case_rows(long_words=3000)
    ]
    return [
        *regular_rows,
        *edge_case_rows,
        (90, None, None, "blank"),
        (91, "a tiny source", None, "A"),
    ]


def test_prefix_sums_accumulate_across_range_partitions(spark):
    numbers_df = spark.range(300).select(
        when(col("id") % 10 > 0, "hot").alias("group"), "id"
    )
    with configured(spark, NO_COALESCE_CONF):
        actual = with_prefix_sum(
            numbers_df, "group", ["id"], col("id"), "before"
        ).collect()
    assert len(actual) == 300
    assert all(
        row.before == sum(n for n in range(row.id) if (n % 10 > 0) == (row.id % 10 > 0))
        for row in actual
    )


def test_each_source_matches_its_budget_regardless_of_order_and_partitioning(
    spark, rows
):
    plan_df = plan_mix(with_conflicting_columns(documents(spark, rows)), MIX)
    assert_exact_mix(plan_df.collect(), [(row[1], row[3]) for row in rows])
    with configured(spark, NO_COALESCE_CONF):
        assert collect_sorted_rows(
            plan_mix(documents(spark, reversed(rows)), MIX), "*"
        ) == collect_sorted_rows(plan_df, "*")


def test_mix_matches_planned_word_counts_without_python_udfs(spark, rows):
    docs = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_documents(docs, MIX)
    planned_words = Counter()
    actual_words = Counter()
    for row in plan_mix(docs, MIX).collect():
        planned_words[row.doc_id] += row.taken
    for doc_id, text in collect_sorted_rows(mixed_df, "doc_id", "text"):
        actual_words[doc_id] += size(text)
        assert any(row[0] == doc_id and (row[1] or "").startswith(text) for row in rows)
    assert actual_words == planned_words and mixed_df.columns == docs.columns
    assert not re.search(
        "Python|Pandas|InArrow",
        mixed_df._jdf.queryExecution().executedPlan().toString(),
    )


def test_named_weights_with_unreachable_budget_are_capped_at_max_epochs(spark):
    docs = documents(
        spark,
        [
            (n, generate_text(n, 10), None, source)
            for n, source in enumerate(["a", None, "unnamed"])
        ],
    )
    plan_df = plan_mix(docs, MixConfig({"a": 3, None: 1}, share=5, max_epochs=2))
    assert collect_sorted_rows(plan_df, "source", "target", "taken") == [
        (None, 20, 20),
        ("a", 20, 20),
        ("unnamed", 0, 0),
    ]


def test_duplicates_of_long_document_are_truncated_equally(spark):
    mixed_df = mix_documents(
        documents(spark, [(1, generate_text(1, 100_000))] * 3),
        MixConfig([1], share=0.5),
    )
    assert [text for (text,) in collect_sorted_rows(mixed_df, "text")] == [
        generate_text(1, 50_000)
    ] * 3


def test_empty_input_gives_empty_plan(spark):
    assert plan_mix(documents(spark, []), MIX).collect() == []


def test_source_mix_matches_targets_on_sample_corpus(spark, folder):
    texts = collect_sorted_rows(
        read_table(spark, folder, "documents"), "text", "source"
    )
    assert_exact_mix(source_mix(spark, folder).collect(), texts)
