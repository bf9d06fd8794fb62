from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from chronomart.llm import segments, simple8b
from chronomart.llm.queries import TOKENIZER, token_file_digests
from chronomart.llm.token_files import TokenFile, read_token_files, write_token_files
from chronomart.llm.tokenizing import TextEncoder, tokenizer_file
from tests.helpers import LARGE_SCALE_CONF, configured
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    nulls_first,
    make_edge_case_rows,
    collect_sorted_rows,
    with_conflicting_columns,
)

UINT_SEQUENCES = st.integers(0, 64).flatmap(
    lambda bits: st.lists(st.integers(0, 2**bits - 1), max_size=130)
)
FRAGMENTS = [*" \n\t  \x1c'.<|1aZé日🙂", "  ", "'s", "'ll", "the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(TOKENIZER))


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder(tokenizer_file(TOKENIZER))


def encode_texts(encoder: TextEncoder, texts: list[str]) -> list[list[int]]:
    return [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(texts, pa.binary()))
    ]


@settings(max_examples=200)
@given(st.lists(UINT_SEQUENCES, max_size=6), st.sampled_from([1, 2, 7, 128, 512]))
def test_blocks_decode_independently(sequences, ids_per_block):
    ids = np.array([value for sequence in sequences for value in sequence], np.uint64)
    words, offsets = simple8b.encode(ids, ids_per_block)
    assert simple8b.decode(words).tolist() == ids.tolist()
    for index, block in enumerate(np.split(words, offsets[1:])):
        assert (
            simple8b.decode(block).tolist()
            == ids[index * ids_per_block :][:ids_per_block].tolist()
        )


@pytest.mark.parametrize("selector", range(1, 16))
def test_each_selector_fills_one_word(selector):
    ids = np.full(
        simple8b.SELECTOR_COUNTS[selector],
        2 ** int(simple8b.SELECTOR_BIT_WIDTHS[selector]) - 1,
        np.uint64,
    )
    words, _ = simple8b.encode(ids, 512)
    assert (words >> 60).tolist() == [selector]
    assert simple8b.decode(words).tolist() == ids.tolist()


def test_ids_wider_than_60_bits_are_escaped():
    words, offsets = simple8b.encode(np.array([2**64 - 1, 2**60, 5], np.uint64), 1)
    assert (words >> 60).tolist() == [0, 15, 0, 15, 15]
    assert offsets.tolist() == [0, 2, 4]


@settings(max_examples=500)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join)
        | st.text(max_size=20),
        max_size=4,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, library, texts):
    assert encode_texts(encoder, texts) == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_pre_tokenizer_treats_all_isalpha_characters_as_letters(library):
    letters = "".join(filter(str.isalpha, map(chr, range(0x110000))))
    assert len(library.pre_tokenizer.pre_tokenize_str(letters)) == 1


def test_encoding_with_small_slices_matches_reference_tokenizers(monkeypatch):
    monkeypatch.setattr(segments, "SLICE_BYTES", 10)
    monkeypatch.setattr(segments, "BYTES_AT_ONCE", 3)
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["", ""]
    for path in map(tokenizer_file, (TOKENIZER, "word_bpe_49k.json")):
        expected = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
        assert encode_texts(TextEncoder(path), texts) == [
            encoding.ids for encoding in expected
        ]


def test_edge_case_documents_round_trip_in_order(spark, library, tmp_path):
    rows = make_edge_case_rows(long_words=250_000) + [
        (100 - n, f"text {n}") for n in range(30)
    ]
    path = str(tmp_path / "a b")
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        path,
        tokenizer_file(TOKENIZER),
        2,
        file_ids=40,
    )
    # Simulate an orphaned file from a failed task attempt, which is not listed in the manifest.
    (Path(path) / "data" / "000000-0000-lost.s8b").write_bytes(b"cut short")

    stored = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    expected = [
        (doc_id, [*library.encode(text or "", add_special_tokens=False).ids, 2])
        for doc_id, text in rows
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.token_ids, "<u4").tolist()) for row in stored
    ]
    assert sorted(actual, key=nulls_first) == sorted(expected, key=nulls_first)
    assert [row.doc_id for row in stored] == [
        doc_id for doc_id, _ in sorted(expected, key=nulls_first)
    ]
    assert [row.start for row in stored] == list(
        accumulate((len(ids) for _, ids in actual), initial=0)
    )[:-1]
    assert spark.read.parquet(f"{path}/manifest").count() > 3


def test_token_file_supports_range_reads_and_detects_truncation(
    spark, library, tmp_path
):
    text = "Made-up words, a few hundred of them. " * 40
    path = tmp_path / "tokens"
    write_token_files(
        documents(spark, [(1, text)]),
        str(path),
        tokenizer_file(TOKENIZER),
        2,
        block_ids=16,
    )
    content = next(path.glob("data/*.s8b")).read_bytes()
    assert (
        TokenFile(pa.BufferReader(content)).ids(37, 150).tolist()
        == library.encode(text).ids[37:150]
    )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(pa.BufferReader(content[:-8]))


def test_empty_input_writes_empty_corpus_that_cannot_be_overwritten(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), tokenizer_file(TOKENIZER), 2
    write_token_files(*args)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(*args)


def test_sample_corpus_digests(spark, library, folder):
    expected, start = [], 0
    for row in (
        pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array(
            [*library.encode(row["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        expected.append((row["doc_id"], start, len(ids), crc32(ids)))
        start += len(ids)
    assert collect_sorted_rows(token_file_digests(spark, folder), "*") == expected


def test_skewed_duplicate_rows_are_split_across_write_tasks(spark, tmp_path):
    skewed_df = spark.range(1200, numPartitions=12).selectExpr(
        "IF(id % 100 = 0, id, 550) AS doc_id", "'one' AS text"
    )
    with configured(spark, LARGE_SCALE_CONF):
        write_token_files(skewed_df, str(tmp_path), tokenizer_file(TOKENIZER), end_id=2)
    stored = collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "start", "doc_id"
    )
    assert stored == [
        (2 * index, *row)
        for index, row in enumerate(collect_sorted_rows(skewed_df, "doc_id"))
    ]
    assert max(
        collect_sorted_rows(spark.read.parquet(f"{tmp_path}/manifest"), "documents")
    ) < (400,)
