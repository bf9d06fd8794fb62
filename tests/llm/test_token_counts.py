from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from chronomart.llm.__main__ import main
from chronomart.llm.queries import SENTENCEPIECE_MODEL
from chronomart.llm.token_counts import (
    SentencePieceCounter,
    UnigramCounter,
    count_tokens,
)
from chronomart.llm.tokenizing import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    nulls_first,
    make_edge_case_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)

# Appending this protobuf field to a model file sets its model type to unigram.
UNIGRAM_MODEL_TYPE_PROTO = b"\x12\x02\x18\x01"

# Use a small alphabet and few distinct scores so that most texts have several optimal segmentations.
TIED_SCORES = st.dictionaries(
    st.text("ab é", min_size=1, max_size=3),
    st.sampled_from([-1.0, -2.0, -3.0]),
    min_size=1,
)


def make_unigram_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    byte_pieces = [(f"<0x{byte:02X}>", 0.0) for byte in range(256) if byte_fallback]
    return Unigram([("<unk>", 0.0), *byte_pieces, *scores.items()], 0, byte_fallback)


@pytest.fixture(scope="module")
def full_tokenizer():
    processor = SentencePieceProcessor(model_file=tokenizer_file(SENTENCEPIECE_MODEL))
    first_normal_id = max(filter(processor.is_byte, range(len(processor)))) + 1
    scores = {
        processor.id_to_piece(piece_id): processor.get_score(piece_id)
        for piece_id in range(first_normal_id, len(processor))
    }
    model = make_unigram_model(scores, byte_fallback=True)
    return lambda text: len(model.tokenize(processor.normalize(text or "")))


@settings(max_examples=400)
@given(
    TIED_SCORES, st.lists(st.text("ab éc日", max_size=14), max_size=3), st.booleans()
)
def test_counts_match_tokenizer_on_ties_and_unknown_characters(
    scores, texts, byte_fallback
):
    model = make_unigram_model(scores, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback).count(pa.array(texts, pa.binary()))
    assert counts.tolist() == [len(model.tokenize(text)) for text in texts]


def test_counts_match_sentencepiece_in_unigram_mode():
    # Avoid whitespace runs: SentencePiece sums in float32, where this model's score for them would dominate all others.
    path = tokenizer_file(SENTENCEPIECE_MODEL)
    texts = [
        " ".join((text or "").split())
        for text in EDGE_CASE_TEXTS
        if "▁" not in str(text)
    ]
    expected = SentencePieceProcessor(
        model_proto=Path(path).read_bytes() + UNIGRAM_MODEL_TYPE_PROTO
    ).encode(texts)
    assert SentencePieceCounter(path).count(
        pa.array(texts, pa.binary())
    ).tolist() == list(map(len, expected))


def test_edge_case_documents_and_empty_input(spark, full_tokenizer):
    rows = make_edge_case_rows()
    path = tokenizer_file(SENTENCEPIECE_MODEL)
    counts_df = count_tokens(with_conflicting_columns(documents(spark, rows)), path)
    expected = sorted(
        ((doc_id, full_tokenizer(text)) for doc_id, text in rows), key=nulls_first
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == expected
    assert count_tokens(documents(spark, []), path).collect() == []


def test_cli_counts_match_tokenizer_on_sample_corpus(
    spark, full_tokenizer, folder, tmp_path
):
    main(
        [
            "document_token_counts",
            "--source",
            folder,
            "--output",
            str(tmp_path / "counts"),
        ]
    )
    rows = pq.read_table(f"{folder}/documents.parquet").to_pylist()
    expected = sorted((row["doc_id"], full_tokenizer(row["text"])) for row in rows)
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "counts")), "*")
        == expected
    )
