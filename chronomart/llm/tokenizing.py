"""Convert texts to token ids with a `tokenizers` file, encoding each distinct word only once per batch."""

import os
from array import array
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path
from string import ascii_letters, digits, punctuation

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import Model
from tokenizers.pre_tokenizers import ByteLevel

from chronomart.llm.segments import to_binary_array, get_binary_buffers, segment_texts
from chronomart.llm.texts import each

ID_TYPE = np.dtype("<u4")

# Possible leading bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = b"\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \xc2\xe1\xe2\xe3"

# Byte-level vocabularies map unprintable Latin-1 bytes to code points starting at U+0100.
UNPRINTABLE = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
BYTE_TO_UNICODE = {
    byte: 0x100 + UNPRINTABLE.index(byte) if byte in UNPRINTABLE else byte
    for byte in range(256)
}

LETTER, ENDS_LETTERS, NO_SPACE = 1, 2, 4
TEXTS_PER_BATCH = 64


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


class TextEncoder:
    """Produces the same ids as `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    Texts are split into words only for byte-level tokenizers, whose split rules are known. Others get the full text.
    The encoder holds the tokenizer definition in memory, so only the driver needs access to the file.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each binary text as packed `ID_TYPE` values."""
        for unique_segments, indices, text_offsets in segment_texts(
            texts, self._may_cut
        ):
            token_ids = array("I")
            token_offsets = array("q", [0])
            for segment in each(unique_segments):
                token_ids.extend(self._ids(segment))
                token_offsets.append(len(token_ids))
            encoded_segments = to_binary_array(
                np.asarray(token_ids, ID_TYPE), np.asarray(token_offsets)
            )
            for start in range(0, len(text_offsets) - 1, TEXTS_PER_BATCH):
                batch_offsets = text_offsets[start : start + TEXTS_PER_BATCH + 1]
                data, offsets = get_binary_buffers(
                    encoded_segments.take(indices[batch_offsets[0] : batch_offsets[-1]])
                )
                yield from each(
                    to_binary_array(data, offsets[batch_offsets - batch_offsets[0]])
                )

    def _ids(self, segment: bytes) -> list[int]:
        text = segment.decode(errors="replace")
        if self._is_byte_level and text.removeprefix(" ").isalpha():
            # The pre-tokenizer would not split this word, so call the model directly.
            return [
                token.id
                for token in self._model.tokenize(
                    segment.decode("latin-1").translate(BYTE_TO_UNICODE)
                )
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _may_cut(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of safe split points.

        The byte-level pre-tokenizer splits after a run of letters and before the last space preceding a word.
        """
        flags = np.frombuffer(data.tobytes().translate(self._byte_kinds), np.uint8)
        can_split = (flags[:-1] & LETTER > 0) & (flags[1:] & ENDS_LETTERS > 0)
        can_split[:-1] |= (data[1:-1] == ord(" ")) & (flags[2:] & NO_SPACE > 0)
        return can_split

    @cached_property
    def _byte_kinds(self) -> bytes:
        """Lookup table of flags per byte, set to prevent splits inside an added token or the whitespace before it."""
        flags = np.zeros(256, np.uint8)
        if self._is_byte_level:
            added_tokens = [
                token.content.encode()
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ]
            flags[list(ascii_letters.encode())] |= LETTER
            flags[
                list(
                    set(f"{punctuation}{digits}\t\n\r".encode()).difference(
                        *added_tokens
                    )
                )
            ] |= ENDS_LETTERS
            flags[
                list(
                    set(range(256)).difference(
                        WHITESPACE_LEAD_BYTES, (token[0] for token in added_tokens)
                    )
                )
            ] |= NO_SPACE
        return flags.tobytes()

    @cached_property
    def _is_byte_level(self) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        is_standard = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        needs_context = any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        has_wordlike_tokens = any(
            " " in token.content or token.content.isalpha() for token in added_tokens
        )
        return (
            is_standard
            and self._tokenizer.normalizer is None
            and not needs_context
            and not has_wordlike_tokens
        )

    @cached_property
    def _model(self) -> Model:
        return self._tokenizer.model

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
