import numpy as np
import pytest

from chronomart.llm.ngrams import hash_to_bucket
from chronomart.llm.quality import (
    QualitySettings,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from chronomart.llm.queries import quality_scores, read_table
from chronomart.llm.training import SampleLimits, softmax
from chronomart.sources.local import local_rows
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    collect_sorted_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def stutter(seed: int) -> str:
    """Generate low-quality text by repeating each of five random words eight times."""
    return " ".join(word for word in generate_text(seed, 5).split() for _ in range(8))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [(n, generate_text(n, 40) if n % 4 else stutter(n)) for n in range(200)]
    )
    return fit_quality_model(
        docs, local_rows(spark, [(n, int(n % 4 > 0)) for n in range(200)], LABEL_SCHEMA)
    )


def test_predicts_held_out_labels(spark, folder):
    scores_df = (
        quality_scores(spark, folder)
        .join(read_table(spark, folder, "labels"), "doc_id")
        .filter("held_out")
    )
    y_true, y_pred = np.array(collect_sorted_rows(scores_df, "quality", "predicted")).T
    assert y_pred[y_true == 1].mean() > 0.98 and y_pred[y_true == 0].mean() < 0.1


def test_classifies_unseen_documents_using_full_text(model):
    assert all(
        model.score(generate_text(n, 40).encode())
        > 0.5
        > model.score(stutter(n).encode())
        for n in range(500, 530)
    )
    low_quality_text = " ".join(map(stutter, range(5000)))
    assert model.score(f"{generate_text(0, 30_000)} {low_quality_text}".encode()) < 0.5


def test_model_is_robust_to_short_texts_with_conflicting_labels(spark):
    conflicting_texts = [text for text in ("", "x" * 5000, " " * 99) for _ in range(2)]
    docs = documents(
        spark,
        [
            *((n, generate_text(n, 40) if n % 2 else stutter(n)) for n in range(100)),
            *enumerate(conflicting_texts, 100),
        ],
    )
    model = fit_quality_model(
        docs, local_rows(spark, [(n, n % 2) for n in range(106)], LABEL_SCHEMA)
    )
    assert all(
        model.score(generate_text(n, 40).encode())
        > 0.5
        > model.score(stutter(n).encode())
        for n in range(500, 530)
    )
    assert model.score(b"") == pytest.approx(0.5, abs=0.2)


def test_scores_preserve_class_prior_with_balanced_sample(spark):
    docs = documents(spark, [(n, generate_text(n, 5)) for n in range(500)])
    labels_df = local_rows(
        spark, [(n, int(n % 10 > 0)) for n in range(500)], LABEL_SCHEMA
    )
    model = fit_quality_model(
        docs,
        labels_df,
        settings=QualitySettings(least_steps=0, sample=SampleLimits(rows=100)),
    )
    assert model.score(generate_text(999, 5).encode()) == pytest.approx(0.9, abs=0.03)


def test_score_is_softmax_of_projected_mean_embedding(model):
    text = f"{generate_text(1, 30)} {stutter(2)}".encode()
    buckets = hash_to_bucket(
        np.concatenate(list(model.settings.ngrams(text))), model.settings.hash_bits
    )
    expected = softmax(model.vectors[buckets].mean(axis=0) @ model.output + model.bias)[
        1
    ]
    assert model.score(text) == pytest.approx(expected, abs=1e-4)


def test_edge_case_documents_and_labels(spark):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(documents(spark, rows))
    label_rows = [
        (0, 0),
        (1, 0),
        (3, 1),
        (3, 1),
        (4, 0),
        (4, 1),
        (5, None),
        (6, 7),
        (9, 1),
        (None, 1),
        (999, 0),
    ]
    labels_df = with_conflicting_columns(local_rows(spark, label_rows, LABEL_SCHEMA))
    model = fit_quality_model(docs, labels_df, settings=QualitySettings(least_steps=50))

    actual = collect_sorted_rows(
        score_quality(docs, model), "text", "score", "predicted"
    )
    assert len(actual) == len(rows)
    for text, score, predicted in actual:
        assert 0 <= score == pytest.approx(
            model.score((text or "").encode())
        ) and predicted == (score >= 0.5)
    filtered_df = filter_by_quality(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == sum(
        row[2] for row in actual
    )


def test_model_trained_without_labels_accepts_all_documents(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, local_rows(spark, [], LABEL_SCHEMA))
    assert collect_sorted_rows(
        score_quality(documents(spark, [(1, "a text")]), model), "score", "predicted"
    ) == [(0.5, 1)]
    assert score_quality(empty_df, model).collect() == []
