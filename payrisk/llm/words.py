"""Words of UTF-8 texts as numpy arrays of byte offsets."""

from __future__ import annotations

import numpy as np

#: True for bytes that belong to a word when words end at ASCII white space.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: True for bytes that belong to a word of lower-case letters, digits and characters beyond ASCII.
LETTERS = np.zeros(256, bool)
LETTERS[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def word_spans(text: bytes, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of ``text`` as an array, and the start and end offset of each word."""
    data = np.frombuffer(text, np.uint8)
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = in_word[data]
    edges = np.flatnonzero(np.diff(inside))
    return data, edges[::2], edges[1::2]


def joined_words(text: bytes, in_word: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    """The words with one space after each, and where each starts and ends in that."""
    data, starts, ends = word_spans(text, in_word)
    if not len(starts):
        return b"", starts, ends
    keep = in_word[data]
    spaced = np.append(np.where(keep, data, 0x20).astype(np.uint8), np.uint8(0x20))
    chosen = np.append(keep, False)
    chosen[ends] = True
    stops = np.cumsum(ends - starts + 1) - 1
    return spaced[chosen].tobytes(), stops - (ends - starts), stops
