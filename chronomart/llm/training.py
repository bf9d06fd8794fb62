"""Shared utilities for text classifiers: size-limited training samples and softmax."""

from collections import Counter
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, greatest, length, lit, xxhash64

from chronomart.llm.prefix_sums import with_prefix_sum
from chronomart.llm.texts import utf8
from chronomart.sources.scratch import materialize, short_lived_scratch


@dataclass(frozen=True)
class SampleLimits:
    """Maximum rows and text bytes in a training sample. Both limits are split evenly across labels.

    Texts are never truncated, so each label may exceed its quota by up to one text.
    """

    rows: int = 10_000
    text_bytes: int = 8 << 20


class Example(NamedTuple):
    """A training example. `stands_for` is its sample weight: how many distinct texts of its label it represents."""

    text: bytes
    label: Any
    stands_for: float = 1.0


def sampling_columns(text_column: str) -> list[Column]:
    """Return the text's hash (`draw`) and byte length (`size`), which sampling shuffles instead of the text."""
    return [
        xxhash64(utf8(text_column)).alias("draw"),
        length(utf8(text_column)).alias("size"),
    ]


def collect_training_sample(
    docs: DataFrame, text_column: str, labeled: DataFrame, limits: SampleLimits
) -> list[Example]:
    """Collect a stratified sample, taking each label's distinct texts in hash order up to `limits`.

    `labeled` holds the `sampling_columns` and non-null `label` of each candidate. Duplicates count once, and the
    sample does not depend on ids or table partitioning.
    """
    with short_lived_scratch(docs.sparkSession):
        candidates = materialize(labeled.select("label", "draw", "size").distinct())
        label_counts = dict(candidates.groupBy("label").count().take(limits.rows + 1))
        if len(label_counts) > limits.rows:
            raise ValueError(
                f"there are more labels than the {limits.rows} rows of the sample"
            )
        # A minimum cost per row makes the byte limit enforce the row limit too.
        row_cost = greatest("size", lit(-(-limits.text_bytes // limits.rows)))
        cumulative = with_prefix_sum(
            candidates, "label", ["draw", "size"], row_cost, "before"
        )
        selected = cumulative.filter(
            col("before") * len(label_counts) < limits.text_bytes
        ).select("draw", "size", "label")
        texts = docs.select(
            utf8(text_column).alias("text"), *sampling_columns(text_column)
        )
        sample = texts.join(broadcast(selected), ["draw", "size"]).distinct().toArrow()
    rows = sample.sort_by([("draw", "ascending"), ("label", "ascending")]).to_pylist()
    sample_counts = Counter(row["label"] for row in rows)
    return [
        Example(
            row["text"],
            row["label"],
            label_counts[row["label"]] / sample_counts[row["label"]],
        )
        for row in rows
    ]


def softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
