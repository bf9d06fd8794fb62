"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from chronomart.sources.local import local_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS ",
    "a\x00b \x1c c d e \u0085 f",
    "İstanbul ẞtraße Ǆ é ΣΊΣΥΦΟΣ 日本語のテキスト 🙂🙂 �",
    "it's  we'll\n\n 12,345.6 <|endoftext|>  <|endoftext|>x <s> ▁ end  ",
    "12345 !!! ...",
]

# Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMN_NAMES = """
    id key size node root row tie cut label draw before part all name host path linked fit vector digest
    _range _offset SCORE predicted lang_pred n_tokens n_hit spans shard slot component_id fingerprint taken
""".split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame with at most three partitions from (doc_id, text[, lang[, source]]) rows."""
    padded_rows = ((*row, None, None)[:4] for row in rows)
    return local_rows(
        spark,
        [(*row, row[1] and len(row[1]) or 0) for row in padded_rows],
        DOCUMENT_SCHEMA,
    ).coalesce(3)


def make_edge_case_rows(
    long_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case and very long texts, null and extreme IDs, a duplicate row, and an ID with two texts."""
    texts = [*EDGE_CASE_TEXTS, generate_text(1, long_words), "x" * 150_000]
    return [
        *enumerate(texts),
        (3, "one"),
        (3, "another text"),
        (None, "no id"),
        (None, None),
        (-(2**63), "low"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in df.columns
    }
    return df.withColumns(
        {**extra_columns, "tags": create_map(lit("a"), lit(1)), "odd.name": lit(1)}
    )


def nulls_first(row: Sequence) -> tuple:
    return tuple((value is not None, value) for value in row)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()), key=nulls_first)


def get_component_min_ids(
    ids: Sequence[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum non-null ID in each node's connected component. `edges` holds pairs of indices into `ids`."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min(
            (ids[member] for member in component if ids[member] is not None),
            default=None,
        )
        for component in components
    ]
