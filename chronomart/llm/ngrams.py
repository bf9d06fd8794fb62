"""Count hashed n-grams over a full text, with working memory bounded regardless of text length."""

from collections.abc import Iterable, Iterator

import numpy as np

STRETCH_CHARS = 1 << 17

# Fibonacci hashing: multiplying by 2**32 divided by the golden ratio mixes the high bits well.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def extend(hashes: np.ndarray, next_elements: np.ndarray) -> np.ndarray:
    """Return the 32-bit hash of each sequence after appending one element."""
    return ((hashes ^ (hashes >> 15)) + next_elements) * HASH_MULTIPLIER


def char_ngrams(text: str, min_n: int, max_n: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all character n-grams, one chunk of text at a time."""
    for start in range(0, len(text), STRETCH_CHARS):
        code_points = np.frombuffer(
            text[start : start + STRETCH_CHARS + max_n - 1].encode("utf-32-le"), "<u4"
        )
        hashes_by_length = [(code_points + 1) * HASH_MULTIPLIER]
        for length in range(1, max_n):
            hashes_by_length.append(
                extend(hashes_by_length[-1][:-1], code_points[length:])
            )
        yield np.concatenate(
            [hashes[:STRETCH_CHARS] for hashes in hashes_by_length[min_n - 1 :]]
        )


def hash_to_bucket(hashes: np.ndarray, bits: int) -> np.ndarray:
    return hashes >> (32 - bits)


def bucket_counts(
    hash_chunks: Iterable[np.ndarray], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Map the hashes to 2**bits buckets and return the non-empty buckets with their counts."""
    buckets = np.empty(0, np.uint32)
    counts = np.empty(0, np.float32)
    for hashes in hash_chunks:
        new_buckets, new_counts = np.unique(
            hash_to_bucket(hashes, bits), return_counts=True
        )
        if len(buckets):
            new_buckets, inverse_idx = np.unique(
                np.concatenate([buckets, new_buckets]), return_inverse=True
            )
            new_counts = np.bincount(inverse_idx, np.concatenate([counts, new_counts]))
        buckets, counts = new_buckets, new_counts
    return buckets.astype(np.intp), counts.astype(np.float32)
