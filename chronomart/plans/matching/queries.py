"""Duplicate supplier detection using exact matches, name similarity or a model trained on data steward labels."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from chronomart.functions.text import normalize_identifier
from chronomart.functions.time import timestamp_lit
from chronomart.models.classifier import LABEL
from chronomart.models.matches import MatchAttributes, predict_match_scores
from chronomart.operators.components import group_linked_ids
from chronomart.operators.similarity import find_similar_pairs
from chronomart.plans.sales import SUPPLIER_EXTRACTS, SUPPLIER_MATCH_LABELS, open_mart


def supplier_durable_ids(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Assign one durable id to each group of supplier ids connected by a shared tax code or name."""
    match_keys = {
        name: normalize_identifier(name) for name in ("tax_code", "supplier_name")
    }
    groups = group_linked_ids(
        SUPPLIER_EXTRACTS.read(spark, data_dir), "supplier_id", match_keys
    )
    table = open_mart(spark, target).published_table("supplier_durable_ids")
    return table.write(groups.withColumnRenamed("group_id", "durable_id"))


def similar_supplier_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of near-identical supplier names that may be duplicates or spelling variants."""
    names = SUPPLIER_EXTRACTS.read(spark, data_dir).select(
        upper("supplier_name").alias("name")
    )
    return find_similar_pairs(names, "name", threshold).toDF(
        "name_a", "name_b", "similarity"
    )


def supplier_match_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    training_cutoff: datetime = datetime(2024, 6, 22),
) -> DataFrame:
    """Train a supplier match classifier on data steward reviews before `training_cutoff` and score the later ones."""
    mart = open_mart(spark, target)
    address = {
        name: normalize_identifier(f"address.{name}")
        for name in ("street", "town", "postcode")
    }
    match_attributes = MatchAttributes(
        exact={
            "tax_code": normalize_identifier("tax_code"),
            "buyer": col("buyer_id"),
            **address,
        },
        fuzzy={"name": normalize_identifier("supplier_name")},
    )
    scored = predict_match_scores(
        SUPPLIER_MATCH_LABELS.read(spark, data_dir).withColumnRenamed("is_same", LABEL),
        SUPPLIER_EXTRACTS.read(spark, data_dir),
        "supplier_id",
        match_attributes,
        held_out=col("reviewed_at") >= timestamp_lit(training_cutoff),
        model_folder=mart.model_folder("supplier_match"),
        quality=mart.audit_table("model_quality"),
    )
    prediction = (col("score") >= 0.5).alias("predicted_same")
    return scored.select(
        "review_id", "supplier_id_a", "supplier_id_b", "score", prediction
    )
