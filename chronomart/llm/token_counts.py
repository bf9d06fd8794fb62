"""Count unigram tokens without materializing them.

An Aho-Corasick automaton finds the vocabulary pieces ending at each position. The Viterbi pass tracks only the
best score and the token count of that path, so it needs no lattice or backtracking.
"""

from collections.abc import Mapping
from functools import cached_property
from heapq import merge
from math import inf
from operator import itemgetter
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from chronomart.llm.segments import segment_texts
from chronomart.llm.texts import each, share, utf8

# SentencePiece's space symbol, and the penalty it subtracts from the lowest piece score for unknown characters.
SPACE_MARKER = "▁"
UNKNOWN_PENALTY = 10.0


class UnigramCounter:
    """Counts the pieces in the highest-scoring segmentation of normalized texts.

    Follows unigram tokenizer rules. Ties go to the path with the longest final piece. An out-of-vocabulary
    character may be treated as unknown. With `byte_fallback` it counts as one token per UTF-8 byte; otherwise,
    consecutive unknown characters count as one token. Scores are summed in double precision, as in `tokenizers`.
    """

    def __init__(self, scores: Mapping[str, float], byte_fallback: bool):
        self._byte_fallback = byte_fallback
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()

        # Two characters that are never adjacent within a piece form a token boundary, so each side can be counted
        # independently. The exception is two unknown characters, which may merge into one token.
        ends_unknown_run = np.array(
            [
                byte_fallback or (byte < 0x80 and chr(byte) in scores)
                for byte in range(256)
            ]
        )
        self._parts = ends_unknown_run[:, None] | ends_unknown_run
        self._parts[:, 0x80:0xC0] = False
        for piece in scores:
            piece_bytes = list(piece.encode())
            self._parts[piece_bytes[:-1], piece_bytes[1:]] = False

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each UTF-8 encoded text."""
        counts = [np.empty(0, np.int64)]
        for unique_segments, indices, offsets in segment_texts(
            texts, lambda data: self._parts[data[:-1], data[1:]]
        ):
            segment_counts = np.fromiter(
                map(self._viterbi, each(unique_segments.cast(pa.string()))), np.int64
            )
            counts.append(
                np.diff(
                    np.cumulative_sum(segment_counts[indices], include_initial=True)[
                        offsets
                    ]
                )
            )
        return np.concatenate(counts)

    def _viterbi(self, text: str) -> int:
        """Return the token count of the highest-scoring segmentation.

        Matches are ordered by end position, longest first. Index -1 of both lists represents the empty prefix.
        """
        matches = self._pieces.iter(text)
        unknown_end = None
        if not self._characters.issuperset(text):
            unknown = (
                (end, self._unknown(char))
                for end, char in enumerate(text)
                if char not in self._characters
            )
            matches = merge(matches, unknown, key=itemgetter(0))
        best_scores = [-inf] * len(text) + [0.0]
        counts = [0] * (len(text) + 1)
        for end, (length, score, num_tokens) in matches:
            path_score = best_scores[end - length] + score
            if path_score > best_scores[end]:
                if num_tokens is None:
                    num_tokens = unknown_end != end - 1
                    unknown_end = end
                best_scores[end], counts[end] = (
                    path_score,
                    counts[end - length] + num_tokens,
                )
        return counts[len(text) - 1]

    def _unknown(self, character: str) -> tuple[int, float, int | None]:
        return (
            1,
            self._unknown_score,
            len(character.encode()) if self._byte_fallback else None,
        )


class SentencePieceCounter:
    """Counts tokens using the vocabulary, scores and normalization of a SentencePiece model held in memory.

    Scores are always interpreted as unigram scores. For a model trained with another algorithm, counts therefore
    match a unigram tokenizer with the same vocabulary rather than the model's own encoder.
    """

    def __init__(self, path: str):
        self._model = Path(path).read_bytes()

    def count(self, texts: pa.Array) -> np.ndarray:
        normalized = (
            self._processor.normalize(text.decode(errors="replace"))
            for text in each(texts)
        )
        return self._counter.count(
            pa.array(
                [text.replace(SPACE_MARKER, " ").encode() for text in normalized],
                pa.binary(),
            )
        )

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _counter(self) -> UnigramCounter:
        model = self._processor
        ids = range(len(model))
        reserved_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        regular_ids = (
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in reserved_checks)
        )
        scores = {
            model.id_to_piece(piece_id).replace(SPACE_MARKER, " "): model.get_score(
                piece_id
            )
            for piece_id in regular_ids
        }
        return UnigramCounter(scores, byte_fallback=any(map(model.is_byte, ids)))


def count_tokens(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add `n_tokens`, the `SentencePieceCounter` token count of the full text, without a shuffle.

    Null and empty texts have 0 tokens. All rows are kept, and an existing `n_tokens` column is replaced.
    """
    counter = share(docs.sparkSession, SentencePieceCounter(model_path))

    def count(texts: pa.Array) -> pa.Array:
        return pa.array(counter.value.count(texts))

    return docs.withColumn("n_tokens", arrow_udf(count, "bigint")(utf8(text_column)))
