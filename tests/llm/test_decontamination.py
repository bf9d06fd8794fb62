import pickle
import re
from collections import defaultdict
from hashlib import sha256
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chronomart.llm.decontamination import (
    BenchmarkIndex,
    find_contamination,
    remove_contamination,
)
from chronomart.llm.queries import benchmark_overlap, read_table
from chronomart.llm.suffix_automaton import ItemAutomaton
from chronomart.sources.local import local_rows
from chronomart.sources.scratch import CHECKPOINT_DIR_KEY
from tests.llm.corpus import (
    documents,
    nulls_first,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id bigint, text string"
SHORT_TEXTS = st.text("abc", max_size=9)


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def build_ngram_index(
    items: list[tuple], ngram_size: int
) -> dict[int, dict[tuple, set[str]]]:
    ngram_index = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        words = split_words(text)
        length = min(ngram_size, len(words))
        for start in range(len(words) - length + 1 if words else 0):
            ngram_index[length][words[start : start + length]].add(
                "" if item_id is None else str(item_id)
            )
    return ngram_index


def overlap(text: str | None, ngram_index: dict) -> tuple[int, int, list[str]]:
    words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for length, ids_by_ngram in ngram_index.items():
        for start in range(len(words) - length + 1):
            if matched_ids := ids_by_ngram.get(words[start : start + length]):
                hit_positions.update(range(start, start + length))
                item_ids |= matched_ids
    return len(words), len(hit_positions), sorted(item_ids)


@settings(max_examples=600)
@given(
    st.lists(SHORT_TEXTS, max_size=5), st.text("abcd", max_size=25), st.integers(1, 5)
)
def test_automaton_finds_all_ngrams_and_longest_matches(items, text, ngram_size):
    automaton = ItemAutomaton(
        [(str(i), item) for i, item in enumerate(items)], ngram_size
    )
    actual = set()
    for start, stop, state, match_length in automaton.occurrences(
        automaton.numbered(text)
    ):
        actual |= {(start, stop, item_id) for item_id in automaton.items_of(state)}
        assert match_length == max(
            stop - offset
            for offset in range(stop)
            if any(text[offset:stop] in item for item in items)
        )
    assert actual == {
        (start, start + length, str(i))
        for i, item in enumerate(items)
        if (length := min(ngram_size, len(item)))
        for start in range(len(text) - length + 1)
        if text[start : start + length] in item
    }


def test_find_contamination_handles_edge_cases_with_single_and_multipart_index(spark):
    passage = generate_text(7, 30)
    items = [(10, passage), (9, f"{passage} more"), (9, "Two words"), (5, "ẞtraße")]
    items += [(None, "ONE"), (3, None), (4, "?!")]
    overlapping_rows = [
        (50, f"{generate_text(8, 40_000)} {passage.upper().replace(' ', '_ ')}"),
        (51, generate_text(7, 9)),
        (52, generate_text(7, 10)),
    ]
    rows = make_edge_case_rows() + overlapping_rows
    expected = sorted(
        (
            (doc_id, *overlap(text, build_ngram_index(items, 10)))
            for doc_id, text in rows
        ),
        key=nulls_first,
    )
    for part_bytes in (1 << 20, 150):
        index = BenchmarkIndex(
            with_conflicting_columns(local_rows(spark, items * 2, ITEM_SCHEMA)),
            part_bytes=part_bytes,
        )
        result_df = find_contamination(
            with_conflicting_columns(documents(spark, rows)), index
        )
        assert (
            collect_sorted_rows(result_df, "doc_id", "n_words", "n_hit", "item_ids")
            == expected
        )
        assert collect_sorted_rows(
            result_df.filter("doc_id = 50"), "longest_match", "spans"
        ) == [(30, [(40_000, 40_030)])]


@pytest.mark.parametrize("part_bytes", [1 << 20, 1])
def test_removes_spans_and_drops_documents_left_too_short_or_recontaminated(
    spark, part_bytes
):
    item_text = generate_text(1, 12)
    other_item_words = generate_text(2, 10).split()
    clean_text = generate_text(3, 30)
    index = BenchmarkIndex(
        local_rows(
            spark, [(1, " ".join(other_item_words)), (2, item_text)], ITEM_SCHEMA
        ),
        part_bytes=part_bytes,
    )
    nested_match_text = " ".join(
        [clean_text, *other_item_words[:5], item_text, *other_item_words[5:]]
    )
    rows = [
        (1, f"É {clean_text}: {item_text}. Ü"),
        (2, f"{item_text} and little else"),
        (3, nested_match_text),
        (4, clean_text),
        (5, None),
        (6, ""),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    cleaned_df = remove_contamination(docs, index)
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (1, f"É {clean_text}: . Ü"),
        *rows[3:],
    ]
    assert cleaned_df.columns == docs.columns


def test_serialized_automaton_size_is_bounded_per_input_byte():
    items = [generate_text(seed, 50).encode() for seed in range(1000)]
    automaton = ItemAutomaton(
        ((str(i), item.split()) for i, item in enumerate(items)), 10
    )
    assert len(pickle.dumps(automaton)) < 15 * sum(map(len, items))


def test_multipart_index_checkpoints_matches_instead_of_corpus(spark):
    def get_checkpoint_bytes() -> int:
        return sum(
            file.stat().st_size
            for file in Path(spark.conf.get(CHECKPOINT_DIR_KEY)).rglob("*.parquet")
        )

    items = [(seed, generate_text(seed, 12)) for seed in range(3)]
    index = BenchmarkIndex(local_rows(spark, items, ITEM_SCHEMA), part_bytes=1)
    contaminated_text = " and ".join(
        [generate_text(3, 50_000), *(text for _, text in items)]
    )
    docs = documents(
        spark,
        [(1, contaminated_text), (2, contaminated_text), (3, generate_text(4, 50_000))],
    )
    bytes_before = get_checkpoint_bytes()
    actual = collect_sorted_rows(
        find_contamination(docs, index), "doc_id", "n_hit", "item_ids"
    )
    assert actual == [(1, 36, ["0", "1", "2"]), (2, 36, ["0", "1", "2"]), (3, 0, [])]
    assert get_checkpoint_bytes() - bytes_before < len(contaminated_text) / 10


def test_empty_benchmark_and_empty_corpus(spark):
    index = BenchmarkIndex(local_rows(spark, [], ITEM_SCHEMA))
    assert collect_sorted_rows(
        find_contamination(documents(spark, [(1, "a text")]), index), "n_words", "n_hit"
    ) == [(2, 0)]
    assert remove_contamination(documents(spark, []), index).collect() == []


def test_benchmark_overlap_matches_reference_on_sample_corpus(spark, folder):
    ngram_index = build_ngram_index(
        collect_sorted_rows(read_table(spark, folder, "benchmark"), "item_id", "text"),
        10,
    )
    expected = []
    for doc_id, text in collect_sorted_rows(
        read_table(spark, folder, "documents"), "doc_id", "text"
    ):
        n_words, n_hit, item_ids = overlap(text, ngram_index)
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                sha256(",".join(item_ids).encode()).hexdigest(),
                n_hit > 0,
            )
        )
    assert (
        collect_sorted_rows(benchmark_overlap(spark, folder).drop("longest_match"), "*")
        == expected
    )
    assert any(row[-1] for row in expected)
