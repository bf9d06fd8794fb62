"""Simple-8b encoding of unsigned 64-bit ids (Anh and Moffat, "Index compression using 64-bit words", 2010).

The top 4 bits of a word are a selector that gives the number of ids packed into the 60-bit payload, least significant
bits first. An id wider than 60 bits takes two words: an escape word with its high bits, then a single-value word.
Words never cross block boundaries, so decoding can start at any block offset.
"""

import numpy as np

PAYLOAD_BITS = 60
PAYLOAD_MASK = np.uint64((1 << PAYLOAD_BITS) - 1)
ESCAPE_SELECTOR = 0

# Ids per word and bits per id, indexed by selector. The escape selector replaces the paper's longer run of zeros.
SELECTOR_COUNTS = np.array([0, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
SELECTOR_BIT_WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
SINGLE_VALUE_SELECTOR = len(SELECTOR_COUNTS) - 1


def encode(ids: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned `ids` in blocks of `block_size` ids, returning the words and each block's word offset."""
    best_selectors = _densest_selectors(ids, block_size)
    starts = _word_starts(best_selectors, block_size)
    selectors = best_selectors[starts]
    words = selectors.astype(np.uint64) << PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        id_offsets = starts[word_indices]
        payload = np.zeros(len(word_indices), np.uint64)
        for slot in range(SELECTOR_COUNTS[selector]):
            payload |= ids[id_offsets + slot].astype(np.uint64) << np.uint64(
                slot * SELECTOR_BIT_WIDTHS[selector]
            )
        words[word_indices] |= payload & PAYLOAD_MASK

    single_value_indices = np.flatnonzero(selectors == SINGLE_VALUE_SELECTOR)
    top_bits = ids[starts[single_value_indices]].astype(np.uint64) >> PAYLOAD_BITS
    escape_indices = single_value_indices[top_bits > 0]
    offsets = np.searchsorted(starts, np.arange(0, len(ids), block_size))
    return np.insert(
        words, escape_indices, top_bits[top_bits > 0]
    ), offsets + np.searchsorted(escape_indices, offsets)


def decode(words: np.ndarray) -> np.ndarray:
    """Decode a sequence of complete blocks into ids. Words with the same selector are unpacked together."""
    selectors = (words >> PAYLOAD_BITS).astype(np.uint8)
    counts = SELECTOR_COUNTS[selectors]
    starts = np.cumsum(counts) - counts
    ids = np.empty(counts.sum(), np.uint64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        id_offsets = starts[word_indices]
        payload = words[word_indices]
        width = int(SELECTOR_BIT_WIDTHS[selector])
        for slot in range(SELECTOR_COUNTS[selector]):
            ids[id_offsets + slot] = (payload >> (slot * width)) & ((1 << width) - 1)
    escape_indices = np.flatnonzero(selectors == ESCAPE_SELECTOR)
    ids[starts[escape_indices]] |= words[escape_indices] << PAYLOAD_BITS
    return ids


def _densest_selectors(ids: np.ndarray, block_size: int) -> np.ndarray:
    """Return the selector that packs the most ids from each position without crossing a block boundary."""
    num_blocks = -(-len(ids) // block_size)
    widths = np.full(num_blocks * block_size, 64, np.uint8)
    widths[: len(ids)] = _bit_lengths(ids)
    widths = widths.reshape(num_blocks, block_size)
    selectors = np.full(widths.shape, SINGLE_VALUE_SELECTOR, np.uint8)
    max_widths, window_size = widths, 1
    for selector in range(SINGLE_VALUE_SELECTOR - 1, ESCAPE_SELECTOR, -1):
        step = SELECTOR_COUNTS[selector] - window_size
        max_widths = np.maximum(max_widths[:, :-step], max_widths[:, step:])
        window_size = window_size + step
        fits = max_widths <= np.uint8(SELECTOR_BIT_WIDTHS[selector])
        if not fits.any():
            break
        # A position that fits this selector also fits all less dense ones, so decrementing is enough.
        selectors[:, : fits.shape[1]] -= fits
    return selectors.ravel()[: len(ids)]


def _bit_lengths(ids: np.ndarray) -> np.ndarray:
    masks, shift = ids.copy(), 1
    while shift < 8 * ids.itemsize:
        masks |= masks >> shift
        shift *= 2
    return np.bitwise_count(masks)


def _word_starts(selectors: np.ndarray, block_size: int) -> np.ndarray:
    """Return the index of the first id in each word, advancing all blocks by one word per iteration."""
    is_start = np.zeros(len(selectors) + 1, bool)
    is_start[-1] = True
    positions = np.arange(0, len(selectors), block_size)
    while len(positions):
        is_start[positions] = True
        positions = positions + SELECTOR_COUNTS[selectors[positions]]
        positions = positions[~is_start[positions]]
    return np.flatnonzero(is_start[:-1])
