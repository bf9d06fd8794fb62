"""A generalised suffix automaton over the words of benchmark items.

It recognises every contiguous word sequence in any item (Blumer et al., "The smallest automaton recognizing the
subwords of a text", 1985), with at most two states and three transitions per item word. Every worker holds a copy,
so it is stored in flat arrays of 32-bit integers.
"""

from array import array
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, repeat
from typing import NamedTuple

import numpy as np

# No transition leads to the root, so it is also the sentinel for a missing transition.
ROOT_STATE = 0

# The id for out-of-vocabulary words, which appear in no item.
OOV_WORD_ID = 0

# Bigram filter slots per known bigram. The false positive rate is about 1 / SLOTS_PER_PAIR and only affects speed.
SLOTS_PER_PAIR = 16


class Occurrence(NamedTuple):
    """A window match at word offsets [`start`, `stop`). `matched` is the length of the longest match ending there."""

    start: int
    stop: int
    window: int
    matched: int


class ItemAutomaton:
    """Finds benchmark item windows in texts. A window is `window_size` consecutive words, or an entire shorter item.

    Each window is identified by the automaton state it leads to.
    """

    def __init__(self, items: Iterable[tuple[str, Iterable[bytes]]], window_size: int):
        self._numbers: dict[bytes, int] = {}
        self._names = []
        encoded_items = []
        builder = _AutomatonBuilder()
        for name, words in items:
            self._names.append(name)
            encoded_items.append(array("i", map(self._number, words)))
            builder.add(encoded_items[-1])
        self._link = builder.link
        self._length = builder.length
        self._first, self._words, self._targets = builder.finish()
        self._index_windows(encoded_items, window_size)
        self._index_pairs(encoded_items)

    def numbered(self, words: Iterable[bytes]) -> np.ndarray:
        return np.fromiter(map(self._numbers.get, words, repeat(OOV_WORD_ID)), np.int64)

    def occurrences(self, word_ids: np.ndarray) -> Iterator[Occurrence]:
        """Yield every window match in `word_ids` (as returned by `numbered`), ordered by end position."""
        for start, stop in self._promising_runs(word_ids):
            for end, (state, match_length) in enumerate(
                self._walk(word_ids[start:stop].tolist()), start + 1
            ):
                window = self._nearest_window[state]
                while window != ROOT_STATE:
                    if match_length >= self._window_length[window]:
                        yield Occurrence(
                            end - self._window_length[window], end, window, match_length
                        )
                    window = self._nearest_window[self._link[window]]

    def items_of(self, window: int) -> list[str]:
        """Return the names of the items that contain `window`."""
        item_indices = self._owners[
            bisect_left(self._windows, window) : bisect_right(self._windows, window)
        ]
        return [self._names[index] for index in item_indices]

    def _step(self, state: int, word: int) -> int:
        stop = self._first[state + 1]
        index = bisect_left(self._words, word, self._first[state], stop)
        return (
            self._targets[index]
            if index < stop and self._words[index] == word
            else ROOT_STATE
        )

    def _walk(self, word_ids: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest item match ending at each word."""
        state, match_length = ROOT_STATE, 0
        for word in word_ids:
            while (
                target := self._step(state, word)
            ) == ROOT_STATE and state != ROOT_STATE:
                state = self._link[state]
                match_length = self._length[state]
            if target != ROOT_STATE:
                state, match_length = target, match_length + 1
            yield state, match_length

    def _promising_runs(self, word_ids: np.ndarray) -> Iterable[tuple[int, int]]:
        """Split at unknown bigrams, which no match can cross, and return the spans that could contain a window."""
        passes_filter = self._maybe_pair[self._pairs(word_ids) % len(self._maybe_pair)]
        bounds = np.concatenate(
            [[0], np.flatnonzero(~passes_filter) + 1, [len(word_ids)]]
        )
        span_ids = np.repeat(np.arange(len(bounds) - 1), bounds[1:] - bounds[:-1])
        fits_window = (
            np.arange(1, len(word_ids) + 1) - bounds[span_ids]
            >= self._shortest_ending_in[word_ids]
        )
        return (
            (int(bounds[index]), int(bounds[index + 1]))
            for index in dict.fromkeys(span_ids[fits_window].tolist())
        )

    def _pairs(self, word_ids: np.ndarray) -> np.ndarray:
        return word_ids[:-1] * (len(self._numbers) + 1) + word_ids[1:]

    def _number(self, word: bytes) -> int:
        return self._numbers.setdefault(word, len(self._numbers) + 1)

    def _index_windows(self, items: Sequence[array], window_size: int) -> None:
        """Index each window's length and items, and the nearest window on each state's suffix link chain."""
        self._window_length = array("i", [0]) * len(self._link)
        min_lengths = [np.iinfo(np.int64).max] * (len(self._numbers) + 1)
        postings = array("q")
        for item_index, word_ids in enumerate(items):
            state = ROOT_STATE
            length = min(window_size, len(word_ids))
            for count, word in enumerate(word_ids, start=1):
                state = self._step(state, word)
                while self._length[self._link[state]] >= length:
                    state = self._link[state]
                if count >= length:
                    postings.append(state << 32 | item_index)
                    self._window_length[state], min_lengths[word] = length, min(
                        min_lengths[word], length
                    )
        self._shortest_ending_in = np.array(min_lengths)
        self._windows, self._owners = (
            array("i", values) for values in np.divmod(np.unique(postings), 1 << 32)
        )

        self._nearest_window = array("i", [ROOT_STATE]) * len(self._link)
        for state in np.argsort(self._length)[1:]:
            is_window = self._window_length[state] > 0
            self._nearest_window[state] = (
                state if is_window else self._nearest_window[self._link[state]]
            )

    def _index_pairs(self, items: Sequence[array]) -> None:
        bigrams = np.unique(
            self._pairs(np.fromiter(chain.from_iterable(items), np.int64))
        )
        self._maybe_pair = np.zeros(SLOTS_PER_PAIR * len(bigrams) + 1, bool)
        self._maybe_pair[bigrams % len(self._maybe_pair)] = True


class _AutomatonBuilder:
    """Builds the automaton online. Most states have one transition, so only those with more allocate a dict."""

    def __init__(self) -> None:
        self.link = array("i", [-1])
        self.length = array("i", [0])
        self._word = array("i", [OOV_WORD_ID])
        self._target = array("i", [ROOT_STATE])
        self._further: dict[int, dict[int, int]] = {}

    def add(self, word_ids: Iterable[int]) -> None:
        state = ROOT_STATE
        for word in word_ids:
            state = self._extend(state, word)

    def finish(self) -> tuple[array, array, array]:
        """Return the transitions in CSR format (per-state offsets, word ids, targets), sorted by state and word."""
        offsets = array("i", [0])
        word_ids = array("i")
        targets = array("i")
        for state, transition in enumerate(zip(self._word, self._target, strict=True)):
            for word, target in sorted(
                [transition, *self._further.pop(state, {}).items()]
            ):
                if target != ROOT_STATE:
                    word_ids.append(word)
                    targets.append(target)
            offsets.append(len(word_ids))
        return offsets, word_ids, targets

    def _extend(self, last: int, word: int) -> int:
        """Return the state for the longest sequence in state `last` followed by `word`, creating it if needed."""
        if self._step(last, word) != ROOT_STATE:
            return self._split(last, word)
        state = self._add_state(self.length[last] + 1, ROOT_STATE)
        while last >= 0 and self._step(last, word) == ROOT_STATE:
            self._connect(last, word, state)
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word)
        return state

    def _split(self, source: int, word: int) -> int:
        """Return a transition's target state, cloning it first if it also represents longer sequences."""
        target = self._step(source, word)
        if self.length[target] == self.length[source] + 1:
            return target
        clone = self._add_state(
            self.length[source] + 1,
            self.link[target],
            self._word[target],
            self._target[target],
        )
        if target in self._further:
            self._further[clone] = dict(self._further[target])
        self.link[target] = clone
        while source >= 0 and self._step(source, word) == target:
            self._connect(source, word, clone)
            source = self.link[source]
        return clone

    def _add_state(
        self, length: int, link: int, word: int = OOV_WORD_ID, target: int = ROOT_STATE
    ) -> int:
        self.length.append(length)
        self.link.append(link)
        self._word.append(word)
        self._target.append(target)
        return len(self.link) - 1

    def _step(self, state: int, word: int) -> int:
        return (
            self._target[state]
            if self._word[state] == word
            else self._further.get(state, {}).get(word, ROOT_STATE)
        )

    def _connect(self, state: int, word: int, target: int) -> None:
        if self._word[state] in (OOV_WORD_ID, word):
            self._word[state], self._target[state] = word, target
        else:
            self._further.setdefault(state, {})[word] = target
