"""Entity resolution: learn from reviewed pairs whether two ids refer to the same entity."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    col,
    count,
    greatest,
    isnotnull,
    max_by,
    min_by,
    when,
)

from chronomart.functions.arrays import jaccard
from chronomart.functions.text import trigrams
from chronomart.models.classifier import LABEL, Classifier
from chronomart.operators.joins import lookup_join
from chronomart.sources.scratch import materialize
from chronomart.sources.tables import Table
from chronomart.spec import ROW_ID

REG_PARAM = 0.01


@dataclass(frozen=True)
class MatchAttributes:
    """Attributes of extract rows used to compare ids: values for exact matching and texts for fuzzy matching."""

    exact: Mapping[str, Column]
    fuzzy: Mapping[str, Column]


def predict_match_scores(
    pairs: DataFrame,
    extracts: DataFrame,
    id_column: str,
    attributes: MatchAttributes,
    held_out: Column,
    model_folder: str,
    quality: Table,
) -> DataFrame:
    """Return the `held_out` pairs with a `score`: the probability that both ids refer to the same entity.

    `pairs` has the columns `<id_column>_a` and `<id_column>_b`, and a `label` that is null if undecided. The
    model is trained on labeled pairs that are not held out. Held-out labels are used only for the `quality` metrics.
    """
    examples = with_pair_features(pairs, extracts, id_column, attributes)
    features = examples.drop(*pairs.columns).columns
    examples = materialize(examples)
    model = Classifier.train(
        examples.filter(~held_out & isnotnull(LABEL)), features, model_folder, REG_PARAM
    )
    scored = model.score(examples.filter(held_out), "score")
    model.record_quality(scored, "score", quality)
    return scored.drop(*features)


def with_pair_features(
    pairs: DataFrame, extracts: DataFrame, id_column: str, attributes: MatchAttributes
) -> DataFrame:
    """Add symmetric comparison features for each pair of ids.

    Each id is represented by the first and last non-null value of each attribute, so its profile size does not
    depend on its row count. A feature is null if either id has no value for the attribute.
    """

    def collect_first_and_last(value: Column) -> Column:
        row_id = when(value.isNotNull(), col(ROW_ID))
        return when(
            count(row_id) > 0, array(min_by(value, row_id), max_by(value, row_id))
        )

    all_attributes = {**attributes.exact, **attributes.fuzzy}
    profiles = (
        extracts.filter(isnotnull(id_column))
        .select(
            id_column,
            ROW_ID,
            *(value.alias(name) for name, value in all_attributes.items()),
        )
        .groupBy(id_column)
        .agg(
            *(collect_first_and_last(col(name)).alias(name) for name in all_attributes)
        )
    )
    joined = pairs
    for side in ("a", "b"):
        side_profiles = profiles.toDF(*(f"{name}_{side}" for name in profiles.columns))
        joined = lookup_join(joined, side_profiles, [f"{id_column}_{side}"])

    features = {
        f"same_{name}": arrays_overlap(f"{name}_a", f"{name}_b")
        for name in all_attributes
    }
    for name in attributes.fuzzy:
        trigrams_a, trigrams_b = (
            [trigrams(col(f"{name}_{side}")[index]) for index in (0, 1)]
            for side in ("a", "b")
        )
        features[f"alike_{name}"] = greatest(
            *(jaccard(a, b) for a in trigrams_a for b in trigrams_b)
        )
    return joined.select(
        *pairs.columns, *(value.alias(name) for name, value in features.items())
    )
