"""Mix data sources to target weights, using only built-in DataFrame functions.

Each source gets a word budget, which is filled with as many full epochs as fit. For the remainder, its documents are
ordered by hash, and prefix sums of their sizes give the cutoff where the budget is reached. The cutoff is one row per
source, so the texts themselves are never sorted.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    split,
    struct,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from chronomart.llm.prefix_sums import with_prefix_sum
from chronomart.llm.texts import temp_column_name
from chronomart.operators.joins import lookup_join
from chronomart.sources.scratch import materialize

# In JVM regexes, whitespace is the space character and 0x09 to 0x0D.
WORD, WORD_END = r"\S+", r"(?<=\S)(?=\s)"


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    Attributes:
        weights: A mapping from source to weight, where None is the null source and unlisted sources get zero. Or a
            sequence of weights, assigned cyclically to the sources in code point order, nulls last.
        share: Size of the mix, as a multiple of the total word count of all documents.
        max_epochs: Cap on each source's contribution, as a multiple of its size. Any shortfall is redistributed to
            the other sources by weight. If all sources reach the cap, the mix is smaller than requested.
        seed: Seed for sampling the documents in the final, partial epoch.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_column: str = "doc_id"
    text_column: str = "text"
    source_column: str = "source"

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.share, self.max_epochs) < 0:
            raise ValueError(
                "a mix needs weights, and none of its numbers may be negative"
            )


def plan_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Return one row per document with its id, source, `size` in words, `source_size`, `target` and words `taken`.

    `taken` includes repeats, and sums to each source's rounded target. Null or blank texts have size 0. Null sources
    and ids are treated as ordinary values. Rows with the same id and text are all kept and treated identically: at
    the cutoff they split the remaining words evenly, rounded down. Other columns are ignored.
    """
    doc_sizes = _compute_document_sizes(docs, mix)
    partial_words = when(col("key") < col("cut.key"), col("size"))
    partial_words = partial_words.when(
        col("key") == col("cut.key"), least("size", "cut.words")
    ).otherwise(0)
    return lookup_join(doc_sizes, _cuts(doc_sizes, mix), ["source"], "inner").select(
        col("id").alias(mix.id_column),
        "size",
        "cut.source_size",
        "cut.target",
        (col("cut.epochs") * col("size") + partial_words).alias("taken"),
        col("source").alias(mix.source_column),
    )


def mix_documents(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Build the mix described by `plan_mix`, emitting each document once per epoch it contributes words to.

    The document at each source's cutoff is truncated after the last word that fits the budget. Documents with no
    words are dropped. All other columns are unchanged.
    """
    source_column, cutoff_column, key_column, epoch_column = (
        temp_column_name() for _ in range(4)
    )
    keyed = docs.withColumns(
        {source_column: col(mix.source_column), key_column: _random_key(mix)}
    )
    cutoffs = _cuts(_compute_document_sizes(docs, mix), mix).toDF(
        source_column, cutoff_column
    )
    with_cutoffs = lookup_join(
        keyed.filter(col(mix.text_column).rlike(WORD)),
        cutoffs,
        [source_column],
        "inner",
    )

    full_epochs = col(cutoff_column)["epochs"]
    word_limit = col(cutoff_column)["words"].cast("int")
    at_cutoff = col(key_column) == col(cutoff_column)["key"]
    in_partial_epoch = when(
        (col(key_column) < col(cutoff_column)["key"]) | (at_cutoff & (word_limit > 0)),
        1,
    ).otherwise(0)
    exploded = with_cutoffs.filter(full_epochs + in_partial_epoch > 0).withColumn(
        epoch_column,
        explode(sequence(lit(0), (full_epochs + in_partial_epoch - 1).cast("int"))),
    )
    truncated_text = array_join(
        F.slice(split(mix.text_column, WORD_END, word_limit + 1), 1, word_limit), ""
    )
    text = when(
        at_cutoff & (col(epoch_column) == full_epochs), truncated_text
    ).otherwise(col(mix.text_column))
    return exploded.withColumn(mix.text_column, text).drop(
        source_column, cutoff_column, key_column, epoch_column
    )


def _random_key(mix: MixConfig) -> Column:
    return xxhash64(lit(mix.seed), mix.id_column, mix.text_column)


def _compute_document_sizes(docs: DataFrame, mix: MixConfig) -> DataFrame:
    word_count = coalesce(regexp_count(mix.text_column, lit(WORD)), lit(0)).cast(
        "bigint"
    )
    doc_sizes = docs.select(
        mix.id_column, mix.source_column, _random_key(mix), word_count
    )
    return materialize(doc_sizes.toDF("id", "source", "key", "size"))


def _cuts(doc_sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Return each `source` with its cutoff as the struct `cut`.

    It includes the number of full `epochs`, the `key` where the partial epoch ends, and the `words` taken at that key.
    """
    budget = F.round("target").cast("bigint")
    remainder = coalesce(try_mod(budget, col("source_size")), lit(0))
    full_epochs = F.round((budget - remainder) / greatest("source_size", lit(1))).cast(
        "bigint"
    )
    budgets = materialize(
        _targets(doc_sizes, mix).withColumns({"epochs": full_epochs, "rest": remainder})
    )

    key_sizes = doc_sizes.groupBy("source", "key").agg(
        F.sum("size").alias("size"), count("*").alias("copies")
    )
    with_offsets = lookup_join(
        with_prefix_sum(key_sizes, "source", ["key"], col("size"), "before"),
        budgets,
        ["source"],
        "inner",
    )
    remaining_words = col("rest") - col("before")
    cutoff_rows = with_offsets.filter(
        (remaining_words > 0) & (remaining_words <= col("size"))
    )
    cutoff_keys = cutoff_rows.select(
        "source", "key", floor(remaining_words / col("copies")).alias("words")
    )
    cutoff = struct("source_size", "target", "epochs", "key", "words")
    return materialize(
        lookup_join(budgets, cutoff_keys, ["source"]).select(
            "source", cutoff.alias("cut")
        )
    )


def _targets(doc_sizes: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute each source's `source_size` and `target`. The unpartitioned windows process only one row per source.

    Sources reach their cap in order of cap per unit of weight. Each position in that order gives a candidate rate:
    earlier sources contribute their cap, and the others split the remaining budget by weight. The highest candidate
    rate is the one that fills the mix.
    """
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    global_window = Window.partitionBy()
    total_budget = F.sum("source_size").over(global_window) * mix.share
    weighted = sources.withColumns(
        {"weight": _source_weight(mix), "wanted": total_budget}
    )
    cap = when(col("weight") > 0, col("source_size") * mix.max_epochs).otherwise(0)
    ascending_window = Window.orderBy(try_divide(cap, col("weight")), "source")
    descending_window = Window.orderBy(
        try_divide(cap, col("weight")).desc(), col("source").desc()
    )
    allocated = F.sum(cap).over(ascending_window) - cap
    with_rates = weighted.withColumn(
        "rate",
        try_divide(col("wanted") - allocated, F.sum("weight").over(descending_window)),
    )
    target = least(
        cap.cast("double"), col("weight") * F.max("rate").over(global_window)
    )
    return with_rates.select("source", "source_size", target.alias("target"))


def _source_weight(mix: MixConfig) -> Column:
    if isinstance(mix.weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in mix.weights.items()
        )
        return coalesce(*cases, lit(0.0))
    source_idx = row_number().over(Window.orderBy(col("source").asc_nulls_last())) - 1
    return lit([float(weight) for weight in mix.weights])[source_idx % len(mix.weights)]
