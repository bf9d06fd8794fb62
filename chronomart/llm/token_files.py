"""Read and write a tokenized corpus as Simple-8b files, sorted by ascending document id.

A corpus is a directory with `data/*.s8b` and a Parquet `manifest` listing those files in order. Each task attempt
uses unique file names and Spark commits the manifest, so files from failed attempts are never read.

Each file is a sequence of little-endian 64-bit integers:

    words             the concatenated token ids of all documents, encoded in blocks with a fixed token count
    block offsets     the word offset of each block, followed by the total word count
    document ids      signed; null ids come first and are stored as 0
    document offsets  the token offset of each document, followed by the total token count
    footer            the fields of `Footer`
"""

import os
import uuid
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, xxhash64

from chronomart.llm.simple8b import decode, encode
from chronomart.llm.texts import each, share, utf8
from chronomart.llm.tokenizing import ID_TYPE, TextEncoder
from chronomart.sources.files import Folder

MAGIC = int.from_bytes(b"SIMPLE8B", "little")
MANIFEST_COLUMNS = "task int, sequence int, file string, documents bigint, ids bigint"

# Approximate number of token ids encoded or decoded at a time.
MAX_BUFFERED_IDS = 1 << 19


class Footer(NamedTuple):
    words: int
    blocks: int
    block_ids: int
    documents: int
    without_id: int
    magic: int = MAGIC


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_ids: int = 512,
    file_ids: int = 1 << 27,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the corpus to the new directory `path`.

    Null and empty texts produce only `end_id`. Null document ids sort first. Rows with duplicate ids are all
    written, ordered by text hash. Other columns are ignored, and empty input produces an empty corpus. Files roll
    over at a document boundary once they reach `file_ids` tokens. Both Spark and PyArrow need access to `path`.
    """
    spark = docs.sparkSession
    encoder = share(spark, TextEncoder(tokenizer_path))
    location = Folder(spark, path).location("data")
    end_bytes = np.array([end_id], ID_TYPE).tobytes()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, data_dir = _file_system(location)
        partition_id = TaskContext.get().partitionId()
        encoded = (
            zip(each(batch["id"]), encoder.value.encode(batch["text"]), strict=True)
            for batch in batches
        )
        documents = (
            (doc_id, token_bytes + end_bytes)
            for doc_id, token_bytes in chain.from_iterable(encoded)
        )
        for file_index, first_doc in enumerate(documents):
            file_name = f"{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.s8b"
            fs.create_dir(data_dir)
            with fs.open_output_stream(f"{data_dir}/{file_name}") as stream:
                counts = _write_file(
                    stream, chain([first_doc], documents), block_ids, file_ids
                )
            sort_keys = {
                "task": np.int32([partition_id]),
                "sequence": np.int32([file_index]),
            }
            yield pa.record_batch(
                {
                    **sort_keys,
                    "file": [file_name],
                    "documents": [counts[0]],
                    "ids": [counts[1]],
                }
            )

    texts = docs.select(
        col(id_column).cast("bigint").alias("id"), utf8(text_column).alias("text")
    )
    # Identical rows can go in any order. Salting by source partition spreads a large group across multiple tasks.
    salted = texts.withColumns(
        {"tie": xxhash64("text"), "origin": spark_partition_id()}
    )
    partitioned = salted.repartitionByRange("id", "tie", "origin")
    partitioned.sortWithinPartitions("id", "tie").mapInArrow(
        write_partition, MANIFEST_COLUMNS
    ).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document: `doc_id`, `start` (token offset in the corpus), `n_tokens` and `token_ids`.

    `token_ids` is binary: little-endian unsigned 32-bit integers, ready for `numpy.frombuffer`.
    """
    location = Folder(spark, path).location("data")

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, data_dir = _file_system(location)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{data_dir}/{entry['file']}") as source:
                yield from TokenFile(source).documents(entry["start"])

    # The manifest has one row per file, so it is comparable in size to Spark's file listing for any table.
    manifest = spark.read.schema(MANIFEST_COLUMNS).parquet(f"{path}/manifest")
    start_offset = F.sum("ids").over(Window.orderBy("task", "sequence")) - col("ids")
    entries = manifest.select("file", start_offset.alias("start")).repartition(
        max(1, manifest.count())
    )
    return entries.mapInArrow(
        read_files, "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"
    )


class TokenFile:
    """Random-access reader for a single token file. Training jobs can use it without Spark."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        num_fields = len(Footer._fields)
        footer = self.footer = Footer(
            *self._integers(source.size() // 8 - num_fields, num_fields).tolist()
        )
        if footer.magic != MAGIC:
            raise ValueError("this is not a complete Simple-8b token file")
        index = self._integers(footer.words, footer.blocks + 2 * footer.documents + 2)
        self._block_offsets, self.doc_ids, self.doc_offsets = np.split(
            index, [footer.blocks + 1, footer.blocks + 1 + footer.documents]
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at offsets `[start, stop)`, reading only the blocks that contain them."""
        block_size = self.footer.block_ids
        start_word, stop_word = self._block_offsets[
            [start // block_size, -(-stop // block_size)]
        ]
        return decode(self._integers(start_word, stop_word - start_word).view("<u8"))[
            start % block_size :
        ][: stop - start].astype(ID_TYPE)

    def documents(self, base_offset: int = 0) -> Iterator[pa.RecordBatch]:
        start = 0
        while start < len(self.doc_ids):
            stop = min(
                np.searchsorted(
                    self.doc_offsets, self.doc_offsets[start] + MAX_BUFFERED_IDS
                ),
                len(self.doc_ids),
            )
            offsets = self.doc_offsets[start : stop + 1]
            byte_offsets = ((offsets - offsets[0]) * ID_TYPE.itemsize).astype(np.int32)
            buffers = [
                None,
                pa.py_buffer(byte_offsets),
                pa.py_buffer(self.ids(offsets[0], offsets[-1])),
            ]
            yield pa.record_batch(
                {
                    "doc_id": pa.array(
                        self.doc_ids[start:stop],
                        mask=np.arange(start, stop) < self.footer.without_id,
                    ),
                    "start": offsets[:-1] + base_offset,
                    "n_tokens": np.diff(offsets),
                    "token_ids": pa.Array.from_buffers(
                        pa.binary(), stop - start, buffers
                    ),
                }
            )
            start = stop

    def _integers(self, position: int, count: int) -> np.ndarray:
        return np.frombuffer(
            self._source.read_at(8 * int(count), 8 * int(position)), "<i8"
        )


def _write_file(
    stream: pa.NativeFile,
    documents: Iterable[tuple[int | None, bytes]],
    block_ids: int,
    file_ids: int,
) -> tuple[int, int]:
    """Write documents until the file is full or the input is exhausted. Return the document and token counts."""
    block_offsets = array("q")
    doc_ids = array("q")
    doc_offsets = array("q", [0])
    buffer, null_id_count = bytearray(), 0

    def flush(num_bytes: int) -> None:
        words, offsets = encode(np.frombuffer(buffer[:num_bytes], ID_TYPE), block_ids)
        block_offsets.extend((offsets + stream.tell() // 8).tolist())
        stream.write(words.astype("<u8", copy=False).tobytes())
        del buffer[:num_bytes]

    for doc_id, token_bytes in documents:
        null_id_count += doc_id is None
        doc_ids.append(doc_id or 0)
        doc_offsets.append(doc_offsets[-1] + len(token_bytes) // ID_TYPE.itemsize)
        buffer += token_bytes
        if len(buffer) >= MAX_BUFFERED_IDS * ID_TYPE.itemsize:
            flush(len(buffer) - len(buffer) % (block_ids * ID_TYPE.itemsize))
        if doc_offsets[-1] >= file_ids:
            break
    flush(len(buffer))

    footer = Footer(
        stream.tell() // 8, len(block_offsets), block_ids, len(doc_ids), null_id_count
    )
    for section in (block_offsets, [footer.words], doc_ids, doc_offsets, footer):
        stream.write(np.asarray(section, "<i8").tobytes())
    return len(doc_ids), doc_offsets[-1]


def _file_system(location: str) -> tuple[FileSystem, str]:
    if location.startswith("file:"):
        return LocalFileSystem(), os.path.normpath(location.removeprefix("file:"))
    return FileSystem.from_uri(location)
