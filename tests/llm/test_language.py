import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from chronomart.llm import ngrams
from chronomart.llm.language import (
    LanguageSettings,
    fit_language_model,
    identify_language,
)
from chronomart.llm.queries import document_languages, read_table
from chronomart.llm.training import (
    SampleLimits,
    sampling_columns,
    collect_training_sample,
)
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)


def test_ngrams_are_counted_across_chunk_boundaries(monkeypatch):
    text = "abracadabra, äbracadabra 🙂" * 3
    expected = Counter(
        text[start : start + size]
        for size in (1, 2, 3)
        for start in range(len(text) - size + 1)
    )
    unchunked_counts = ngrams.bucket_counts(ngrams.char_ngrams(text, 1, 3), 32)
    monkeypatch.setattr(ngrams, "STRETCH_CHARS", 7)
    np.testing.assert_equal(
        ngrams.bucket_counts(ngrams.char_ngrams(text, 1, 3), 32), unchunked_counts
    )
    assert sorted(unchunked_counts[1]) == sorted(expected.values())


def test_sample_is_bounded_includes_rare_labels_and_ignores_row_order(spark):
    rows = [(n, generate_text(n, 20), "common") for n in range(200)] + [
        (7, "rare text", "rare")
    ] * 50
    samples = []
    for docs in (documents(spark, rows), documents(spark, reversed(rows))):
        labelled_df = docs.select(col("lang").alias("label"), *sampling_columns("text"))
        samples.append(
            collect_training_sample(
                docs, "text", labelled_df, SampleLimits(rows=20, text_bytes=10_000)
            )
        )
    assert Counter(example.label for example in samples[0]) == {"common": 10, "rare": 1}
    assert samples[0] == samples[1]


def test_held_out_predictions_are_accurate_and_calibrated(spark, folder):
    predictions_df = document_languages(spark, folder).join(
        read_table(spark, folder, "documents"), "doc_id"
    )
    held_out = (
        predictions_df.filter("held_out").select("lang", "lang_pred", "score").collect()
    )
    accuracy = np.mean([row.lang == row.lang_pred for row in held_out])
    assert len(held_out) > 200 and accuracy > 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.03)


def test_idf_uses_full_corpus_and_l1_penalty_gives_sparse_weights(spark):
    rows = [
        (n, f"{'aaa' if n % 2 else 'bbb'} {generate_text(n, 3)}", "ab"[n % 2 == 0])
        for n in range(400)
    ]
    docs = documents(spark, rows)
    sample_limits = SampleLimits(rows=40)
    dense_model, sparse_model = (
        fit_language_model(docs, settings=LanguageSettings(l1=l1, sample=sample_limits))
        for l1 in (0.0, 0.3)
    )
    assert len(sparse_model.weights) < len(dense_model.weights) / 4
    assert (
        sparse_model.predict(b"aaa w1")[0] == "a"
        and sparse_model.predict(b"bbb w1")[0] == "b"
    )
    bucket = ngrams.bucket_counts(ngrams.char_ngrams("aaa", 3, 3), 18)[0][0]
    assert sparse_model.features.idf[bucket] == pytest.approx(1 + math.log(401 / 201))


def test_unlearnable_labels_give_scores_near_chance(spark):
    model = fit_language_model(
        documents(spark, [(n, generate_text(n, 30), "ab"[n % 2]) for n in range(600)])
    )
    assert model.temperature > 2
    assert (
        np.mean(
            [model.predict(generate_text(n, 30).encode())[1] for n in range(600, 700)]
        )
        < 0.6
    )


def test_edge_case_documents_and_empty_input(spark):
    rows = [
        (doc_id, text, "xx" if text == "one" else None if doc_id == 4 else "yy")
        for doc_id, text in make_edge_case_rows()
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    actual = collect_sorted_rows(
        identify_language(docs, fit_language_model(docs)), "text", "lang_pred", "score"
    )
    assert len(actual) == len(rows)
    for text, language, score in actual:
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            language in ("xx", "yy") and 0.5 <= score <= 1
            if has_letter
            else (language, score) == ("und", 0)
        )

    untrained_model = fit_language_model(documents(spark, []))
    assert set(
        collect_sorted_rows(
            identify_language(docs, untrained_model), "lang_pred", "score"
        )
    ) == {("und", 0)}
    assert identify_language(documents(spark, []), untrained_model).collect() == []
