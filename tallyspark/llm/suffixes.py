"""Long repeated strings in a batch of texts, found on the Burrows-Wheeler transform."""

from __future__ import annotations

import numpy as np

SYMBOL_BITS = 9  # 256 bytes and a separator


def join_texts(texts: list[bytes]) -> np.ndarray:
    """One symbol per byte (its value plus 1) and the separator 0 after each text."""
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64) + 1
    symbols[np.cumsum([len(text) + 1 for text in texts]) - 1] = 0
    return symbols


def _order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by their first ``depth`` symbols, doubling the sorted length in each pass."""
    size, done = len(symbols), min(7, depth)
    key = np.zeros(size, np.int64)
    for ahead in range(done):
        key[:size - ahead] |= symbols[ahead:] << SYMBOL_BITS * (done - 1 - ahead)
    while True:
        order = np.argsort(key)
        if done == depth:
            return order
        ordered = key[order]
        rank = np.empty(size, np.int64)
        rank[order] = np.concatenate([[1], 1 + np.cumsum(ordered[1:] != ordered[:-1])])
        ahead = min(done, depth - done)
        key = rank << 32
        key[:size - ahead] |= rank[ahead:]
        done += ahead


def repeats(symbols: np.ndarray, least: int) -> np.ndarray:
    """Whether each position starts a string of ``least`` symbols that also starts elsewhere.

    Only positions followed by ``least`` symbols without a separator have a meaningful answer.

    In the sorted suffixes, those that begin with one string form an interval.
    Prepending a symbol to it gives the interval of a longer string by two looks at
    the transform. Going breadth first, each border between two neighbours is
    met first at the length of their common prefix, so borders settle by increasing
    length, and an interval whose upper border is settled need not be extended.
    At ``least`` symbols the search stops: whatever border is still open
    lies between suffixes that share that much.
    """
    size = len(symbols)
    order = _order(symbols, least)
    before = symbols[order - 1]
    by_symbol = np.argsort(before.astype(np.int16), kind="stable")
    longer = np.empty(size, np.int64)  # the row of the suffix that is one symbol longer
    longer[by_symbol] = np.arange(size)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    last_row, next_row = np.full(size, -1), np.full(size, size)  # with the same symbol before it
    last_row[by_symbol[1:][same]] = by_symbol[:-1][same]
    next_row[by_symbol[:-1][same]] = by_symbol[1:][same]
    settled = np.zeros(size + 1, bool)
    settled[[0, size]] = True
    separators = int((symbols == 0).sum())
    low, high = np.array([0]), np.array([size - 1])
    for length in range(1, least + 1):
        sizes = high - low + 1
        rows = np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)
        first = last_row[rows] < np.repeat(low, sizes)
        last = next_row[rows] > np.repeat(high, sizes)
        low, high = np.sort(longer[rows[first]]), np.sort(longer[rows[last]])
        new = ~settled[high + 1]
        settled[high + 1] = True
        if length > 1:
            new &= low >= separators  # nothing is asked about strings that begin with a separator and go on
        low, high = low[new], high[new]
        if not len(low):
            break
    open_ = np.flatnonzero(~settled)
    found = np.zeros(size, bool)
    found[order[open_]] = found[order[open_ - 1]] = True
    return found
