import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from chronomart.llm.queries import read_table
from chronomart.llm.token_files import read_token_files
from chronomart.sources.scratch import materialize
from tests.helpers import configured
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)

JUNK, COPY, LEAK = 9001, 9002, 9003


def test_each_stage_processes_previous_stage_output(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    sample_df = read_table(spark, input_dir, "documents")
    high_quality_df = sample_df.join(
        read_table(spark, input_dir, "labels").filter("quality = 1"), "doc_id"
    ).filter("n_chars > 2000")
    (_, first_text), (_, second_text), (_, third_text), *_ = collect_sorted_rows(
        high_quality_df, "doc_id", "text"
    )
    benchmark_text = pq.read_table(f"{input_dir}/benchmark.parquet")["text"][0].as_py()
    # Synthetic rows: a deliberately corrupted text, a duplicate, and a document containing a benchmark item.
    injected_rows = [
        (JUNK, first_text.upper().replace(" ", "!! ")),
        (COPY, first_text),
        (LEAK, f"{second_text[:900]} {benchmark_text} {third_text[:900]}"),
    ]
    docs = with_conflicting_columns(
        sample_df.union(
            documents(spark, injected_rows + make_edge_case_rows(long_words=5000))
        )
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs, input_dtypes = materialize(stage(spark, docs, input_dir)), docs.dtypes
        assert docs.dtypes == input_dtypes
        stage_outputs.append(collect_sorted_rows(docs, "doc_id", "text", "n_chars"))
    filtered, deduplicated, decontaminated, mixed = (
        {row[0]: row for row in rows} for rows in stage_outputs
    )
    assert JUNK not in filtered and COPY in filtered and len(filtered) > 150
    assert COPY not in deduplicated and benchmark_text in deduplicated[LEAK][1]
    assert (
        benchmark_text[:60] not in decontaminated[LEAK][1]
        and decontaminated[LEAK][2] == len(decontaminated[LEAK][1]) >= 1800
    )
    words_before, words_after = (
        sum(len((row[1] or "").encode().split()) for row in rows)
        for rows in stage_outputs[2:]
    )
    assert words_after == pytest.approx(words_before, abs=15) and len(mixed) < min(
        len(decontaminated), len(stage_outputs[3])
    )

    tokens_df = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir)
    assert collect_sorted_rows(tokens_df, "doc_id") == [
        row[:1] for row in stage_outputs[3]
    ]


def test_failed_run_resumes_after_last_completed_stage(
    spark, data_root, tmp_path, monkeypatch
):
    input_dir = str(data_root / "sf0.001")
    checkpoint_dir = str(tmp_path)
    started_stages = []

    def make_filter_stage(name: str, predicate: str) -> tuple:
        return name, lambda _, docs, __: started_stages.append(name) or docs.filter(
            predicate
        )

    length_stage = make_filter_stage("long", "n_chars > 500")
    failing_stage = make_filter_stage("even", "assert_true(doc_id % 2 = 0) IS NULL")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [length_stage, failing_stage])
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        corpus_pipeline.run_with_checkpoints(spark, input_dir, checkpoint_dir)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            length_stage,
            make_filter_stage("even", "doc_id % 2 = 0"),
            make_filter_stage("none", "false"),
        ],
    )
    long_docs = read_table(spark, input_dir, "documents").filter("n_chars > 500")
    expected = {
        "long": long_docs.count(),
        "even": long_docs.filter("doc_id % 2 = 0").count(),
        "none": 0,
    }
    assert (
        corpus_pipeline.run_with_checkpoints(spark, input_dir, checkpoint_dir)
        == expected
    )
    assert (
        corpus_pipeline.run_with_checkpoints(spark, input_dir, checkpoint_dir)
        == expected
    )
    assert started_stages == ["long", "even", "even", "none"]
    with pytest.raises(ValueError, match="holds the work on"):
        corpus_pipeline.run_with_checkpoints(
            spark, str(data_root / "sf0.01"), checkpoint_dir
        )


def test_empty_input_writes_empty_corpus_to_configured_directory(
    spark, data_root, tmp_path
):
    for name in ("documents", "labels", "benchmark"):
        schema = pq.read_schema(data_root / "sf0.001" / f"{name}.parquet")
        pq.write_table(pa.Table.from_pylist([], schema), tmp_path / f"{name}.parquet")
    with configured(
        spark, {corpus_pipeline.TOKEN_FOLDER_SETTING: str(tmp_path / "tokens")}
    ):
        assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
