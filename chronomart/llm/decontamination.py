"""Detect and remove benchmark contamination in training documents.

Benchmark items are indexed in a suffix automaton, and each document's words are streamed through it. Documents are
never grouped, so duplicate documents and frequent passages cannot cause skew.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from string import ascii_letters, digits
from typing import Any

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    floor,
    length,
    lit,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from chronomart.llm.prefix_sums import with_prefix_sum
from chronomart.llm.suffix_automaton import ItemAutomaton
from chronomart.llm.texts import (
    per_text,
    share,
    temp_column_name,
    utf8,
    with_struct_fields,
    words,
)
from chronomart.operators.joins import lookup_join
from chronomart.operators.rows import union_all
from chronomart.sources.scratch import (
    IterationState,
    materialize,
    materialize_with_metrics,
    short_lived_scratch,
)

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte) in ascii_letters + digits else 32
    for byte in range(256)
).lower()

CONTAMINATION_SCHEMA = """struct<
    n_words bigint, n_hit bigint, longest_match bigint, item_ids array<string>,
    spans array<struct<start bigint, stop bigint>>, cut_text string, rejoined boolean
>"""

# Takes a text and its previous match result, and merges in the matches from one more benchmark chunk.
MatcherUdf = Callable[[Column | str, Column], Column]


class BenchmarkIndex:
    """Suffix automata built from a table of benchmark items.

    Each automaton indexes one chunk: the items that start within a `part_bytes` range of text. This bounds how much
    is collected and broadcast: a worker holds about 13 bytes per byte of prose, and building needs about 35. Larger
    benchmarks are split into several chunks without changing the results. Each chunk adds a scan of the documents,
    but materializes only its matches.

    Items with no words never match. Items with the same id count as one, and a null id becomes the empty string.
    """

    def __init__(
        self,
        items: DataFrame,
        window: int = 10,
        id_column: str = "item_id",
        text_column: str = "text",
        part_bytes: int = 16 << 20,
    ):
        if window < 1:
            raise ValueError("a window has at least one word")
        item_id = coalesce(col(id_column).cast("string"), lit(""))
        with short_lived_scratch(items.sparkSession):
            chunks = _collect_item_chunks(
                items.select(item_id.alias("name"), utf8(text_column).alias("text")),
                part_bytes,
            )
            self._automata = [
                share(items.sparkSession, ItemAutomaton(chunk, window))
                for chunk in chunks
            ]

    def scan(
        self, docs: DataFrame, text_column: str, name: str, drop_rejoined: bool = False
    ) -> DataFrame:
        """Add each text's match result, a `CONTAMINATION_SCHEMA` struct, as column `name`.

        `drop_rejoined` drops rows whose `cut_text` still contains a match. The last chunk checks this in the same
        pass, so a single-chunk benchmark needs only one Python UDF call.
        """
        match_result = col(name)
        digest_column = temp_column_name()
        *earlier_matchers, last_matcher = (
            partial(per_text, partial(_match_text, automaton), CONTAMINATION_SCHEMA)
            for automaton in self._automata
        )
        if earlier_matchers:
            matches = _find_matching_texts(docs, text_column, earlier_matchers).toDF(
                digest_column, name
            )
            docs = lookup_join(
                docs.withColumn(digest_column, _digest(text_column)),
                matches,
                [digest_column],
            ).drop(digest_column)
        docs = docs.withColumn(
            name,
            last_matcher(
                text_column, match_result if earlier_matchers else _null_match_result()
            ),
        )
        return (
            _drop_still_contaminated(
                docs.filter(~match_result["rejoined"]), name, earlier_matchers
            )
            if drop_rejoined
            else docs
        )


def find_contamination(
    docs: DataFrame, index: BenchmarkIndex, text_column: str = "text"
) -> DataFrame:
    """Add columns describing the overlap between each full text and the benchmark.

    A word is matched if it falls within any occurrence of a benchmark n-gram (`window` consecutive words).
    `n_words` and `n_hit` count total and matched words, and `spans` lists the word offsets of each matched run.
    `longest_match` is the length of the longest run that is also contiguous in one item, or 0 if nothing matches.
    `item_ids` lists the items with an n-gram in the text, sorted as strings. `cut_text` is the text with the spans
    removed, or null if there are none.

    A null text has no words. All rows are kept, and existing columns with these names are overwritten.
    """
    result_column = temp_column_name()
    return with_struct_fields(
        index.scan(docs, text_column, result_column),
        col(result_column).dropFields("rejoined"),
    ).drop(result_column)


def remove_contamination(
    docs: DataFrame,
    index: BenchmarkIndex,
    text_column: str = "text",
    max_coverage: float = 0.5,
) -> DataFrame:
    """Remove all matched spans from each document's text.

    A document is dropped if its fraction of matched words exceeds `max_coverage`, or if removing the spans creates
    a new match. Clean documents, including null and empty ones, are unchanged, as are all other columns.
    """
    result_column = temp_column_name()
    scanned = index.scan(docs, text_column, result_column, drop_rejoined=True)
    match_result = col(result_column)
    filtered = scanned.filter(
        match_result["n_hit"] <= max_coverage * match_result["n_words"]
    )
    return filtered.withColumn(
        text_column, coalesce(match_result["cut_text"], text_column)
    ).drop(result_column)


def _collect_item_chunks(
    items: DataFrame, part_bytes: int
) -> Iterator[list[tuple[str, Iterator[bytes]]]]:
    """Collect the ids and normalised words of the distinct items, one size-bounded chunk at a time."""
    distinct_items = items.distinct().withColumns(
        {"all": lit(0), "tie": xxhash64("text")}
    )
    with_offsets = with_prefix_sum(
        distinct_items,
        "all",
        ["name", "tie"],
        length("text") + length("name"),
        "before",
    )
    chunked = with_offsets.select(
        "name", "text", floor(col("before") / part_bytes).alias("part")
    )
    chunks, metrics = materialize_with_metrics(chunked, numbers=collect_set("part"))
    for chunk_id in sorted(metrics["numbers"]) or [0]:
        rows = chunks.filter(col("part") == chunk_id).collect()
        yield [(row["name"], _normalise_words(bytes(row["text"]))) for row in rows]


def _find_matching_texts(
    docs: DataFrame, text_column: str, matchers: Sequence[MatcherUdf]
) -> DataFrame:
    """Return the digest and merged result of each distinct text with a match. Workers hold one chunk at a time."""

    def find_matches(matcher: MatcherUdf) -> DataFrame:
        results = docs.select(
            text_column, matcher(text_column, _null_match_result())
        ).toDF("text", "found")
        columns = (
            _digest("text").alias("digest"),
            "found.longest_match",
            "found.item_ids",
            "found.spans",
        )
        return materialize(
            results.filter(col("found.n_hit") > 0).select(*columns).distinct()
        )

    array_aggs = (
        flatten(collect_list(name)).alias(name) for name in ("item_ids", "spans")
    )
    merged = struct(F.max("longest_match").alias("longest_match"), *array_aggs)
    return materialize(
        union_all(map(find_matches, matchers))
        .groupBy("digest")
        .agg(merged.alias("found"))
    )


def _drop_still_contaminated(
    docs: DataFrame, name: str, matchers: Sequence[MatcherUdf]
) -> DataFrame:
    """Drop rows whose `cut_text` matches any chunk. Clean rows, which are the majority, skip these passes."""
    if not matchers:
        return docs
    state = IterationState(docs.sparkSession)
    cut_text = col("row")[name]["cut_text"]
    pending, _ = state.write(
        docs.select(struct("*").alias("row")), settled=cut_text.isNull()
    )
    for matcher in matchers:
        pending, _ = state.write(
            pending.filter(matcher(cut_text, _null_match_result())["n_hit"] == 0)
        )
    return union_all([*state.settled, pending]).select("row.*")


def _digest(text_column: str) -> Column:
    return unhex(sha2(utf8(text_column), 256))


def _null_match_result() -> Column:
    return lit(None).cast(CONTAMINATION_SCHEMA)


def _normalise_words(text: bytes) -> Iterator[bytes]:
    return words(text.translate(NORMALISATION_TABLE))


def _match_text(
    shared: Broadcast, text: bytes, earlier: dict[str, Any] | None
) -> tuple:
    """Match a text against one benchmark chunk and merge in `earlier`, the result from the previous chunks."""
    if not text:
        return 0, 0, 0, [], [], None, False
    automaton: ItemAutomaton = shared.value
    earlier = earlier or {"longest_match": 0, "item_ids": [], "spans": []}
    word_ids = automaton.numbered(_normalise_words(text))
    is_matched = np.zeros(len(word_ids), bool)
    windows = set()
    longest_match = earlier["longest_match"]
    for span in earlier["spans"]:
        is_matched[span["start"] : span["stop"]] = True
    for start, stop, window, match_length in automaton.occurrences(word_ids):
        is_matched[start:stop] = True
        windows.add(window)
        longest_match = max(longest_match, match_length)
    if not longest_match:
        return len(word_ids), 0, 0, [], [], None, False
    item_ids = set(earlier["item_ids"]).union(*map(automaton.items_of, windows))
    spans = list(map(tuple, _find_true_spans(is_matched).tolist()))
    cleaned = _remove_spans(text, spans)
    still_contaminated = any(
        automaton.occurrences(automaton.numbered(_normalise_words(cleaned)))
    )
    return (
        len(word_ids),
        int(is_matched.sum()),
        longest_match,
        sorted(item_ids),
        spans,
        cleaned.decode(errors="replace"),
        still_contaminated,
    )


def _find_true_spans(mask: np.ndarray) -> np.ndarray:
    """Return the start and stop index of each run of true values."""
    return np.flatnonzero(np.diff(mask, prepend=False, append=False)).reshape(-1, 2)


def _remove_spans(text: bytes, spans: Iterable[tuple[int, int]]) -> bytes:
    """Remove each span, from the first byte of its first word to the last byte of its last word."""
    word_offsets = _find_true_spans(
        np.frombuffer(text.translate(NORMALISATION_TABLE), np.uint8) != ord(" ")
    )
    segments, position = [], 0
    for start, stop in spans:
        segments.append(text[position : word_offsets[start, 0]])
        position = word_offsets[stop - 1, 1]
    return b"".join([*segments, text[position:]])
