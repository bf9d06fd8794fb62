"""Pipeline from raw documents to token files: filter, deduplicate, decontaminate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory. All but the last
preserve their input columns. Nulls, empty texts and duplicate rows are handled as documented by each stage's
operator, and empty input produces empty output.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length, octet_length, when

from chronomart.llm import queries
from chronomart.llm.decontamination import remove_contamination
from chronomart.llm.mixing import mix_documents
from chronomart.llm.quality import filter_by_quality
from chronomart.llm.simhash import drop_near_duplicates
from chronomart.llm.texts import temp_column_name
from chronomart.sources.scratch import IterationState, observe, new_scratch_path
from chronomart.sources.tables import Table

# Spark config key for the token output directory, which must be new. Defaults to a path in the checkpoint directory.
TOKEN_FOLDER_SETTING = "spark.chronomart.tokenFolder"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return filter_by_quality(docs, queries.build_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, queries.SIMHASH)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages matching benchmark items and drop mostly contaminated documents. Clean ones are unchanged."""
    return _apply_text_transform(
        docs,
        partial(
            remove_contamination, index=queries.build_benchmark_index(spark, sf_dir)
        ),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its budget. Copies keep their id; texts without words are dropped."""
    return _apply_text_transform(docs, partial(mix_documents, mix=queries.MIX))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row to the token files, and return its location and checksum as read back from them."""
    return queries.write_and_checksum_tokens(
        docs,
        spark.conf.get(TOKEN_FOLDER_SETTING, None) or new_scratch_path(spark, "tokens"),
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result as Parquet for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    state = IterationState(spark)
    for _, stage in STAGES:
        docs, _ = state.write(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, work_dir: str
) -> dict[str, int]:
    """Like `run`, but checkpoint each stage's result as a table in `work_dir` and return row counts by stage.

    A rerun after a failure resumes at the first unpublished stage. It assumes that the input tables are unchanged,
    and rejects a `work_dir` created for a different `sf_dir`. If the last stage had started, an explicitly
    configured token directory must be replaced with a new one.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    row_counts = {}
    for name, stage in STAGES:
        revision = Table(spark, f"{work_dir}/{name}").latest()
        if not revision.exists:
            result_df, observation = observe(
                stage(spark, docs, sf_dir), count=count("*")
            )
            revision = revision.replace(result_df).publish(
                source=sf_dir, rows=observation.get["count"]
            )
        if revision.progress["source"] != sf_dir:
            raise ValueError(
                f"{work_dir} holds the work on {revision.progress['source']}, not on {sf_dir}"
            )
        docs, row_counts[name] = revision.read(), revision.progress["rows"]
    return row_counts


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that may shorten texts, and recompute `n_chars` for the shortened ones."""
    if "n_chars" not in docs.columns:
        return transform(docs)
    original_size_col = temp_column_name()
    transformed_df = transform(docs.withColumn(original_size_col, octet_length("text")))
    n_chars = when(
        octet_length("text") != col(original_size_col), length("text")
    ).otherwise(col("n_chars"))
    return transformed_df.withColumn("n_chars", n_chars).drop(original_size_col)
