"""Vectorised words, lines and word windows of Arrow text columns.

A word is a run of bytes outside ``\\x20 \\x09-\\x0D``. Sequences (a word's
bytes, a window's words, a line's bytes) are compared by 64-bit hashes that
come from prefix sums, so a hash costs the same for any length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
SLICE_DOCUMENTS = 4095
#: Sequences that are hashed at once. Their codes take eight bytes for each byte of text, and their sums as much again.
HASHED = 1 << 15
#: Top bits that tell a slice's documents apart where their hashes are sorted together.
DOCUMENT_BITS = np.uint64(12)
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True

_rng = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODES = _rng.integers(1, 2**64, 256, np.uint64)
LOWER_CODES = BYTE_CODES.copy()
LOWER_CODES[0x41:0x5B] = BYTE_CODES[0x61:0x7B]
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


class Texts(NamedTuple):
    """Some consecutive documents: rows ``first`` to ``last`` of a column, their bytes and their offsets."""

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray


def slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """Cut a text column into slices of about ``max_bytes``, so temporaries stay small; a document is never cut.

    A slice has ``SLICE_DOCUMENTS`` documents at most. A null text counts as an empty one.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if len(column) == 0:
        return
    _, starts, data = column.buffers()
    offsets = np.frombuffer(starts, np.int64)[column.offset : column.offset + len(column) + 1]
    content = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1)
        last = min(last, first + SLICE_DOCUMENTS, len(column))
        yield Texts(first, last, content[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last


_known_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """The first ``n`` powers of the base and of its inverse; the longest so far are kept."""
    if len(_known_powers[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            powers = np.full(max(n, 1 << 18), base, np.uint64)
            powers[0] = 1
            _known_powers[i] = np.multiply.accumulate(powers, out=powers)
    return _known_powers


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = values ^ (values >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None = None) -> np.ndarray:
    """A hash of each sequence ``codes[start:end]``; equal sequences have equal hashes wherever they stand.

    With ``table``, ``codes`` are bytes and the table has their codes. Sequences are hashed part by part, so temporaries
    stay small if neighbours in the list also stand close together.
    """
    hashes = np.empty(len(starts), np.uint64)
    for first in range(0, len(starts), HASHED):
        some = slice(first, first + HASHED)
        low, high = starts[some].min(), ends[some].max()
        part = codes[low:high] if table is None else table[codes[low:high]]
        powers, inverses = _powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * powers[: len(part)], out=sums[1:])
        hashes[some] = mix((sums[ends[some] - low] - sums[starts[some] - low]) * inverses[starts[some] - low])
    return hashes


class Words(NamedTuple):
    """Words of some documents: byte ranges, and for each document the position of its first word (and the end)."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def find_words(texts: Texts, between: np.ndarray = SPACE) -> Words:
    """The words of every document of a slice, in order; ``between`` marks the bytes that part them."""
    blank = between[texts.data]
    n = len(blank)
    cut = np.zeros(n + 1, bool)
    cut[texts.offsets] = True
    before, after = cut[:-1].copy(), cut[1:].copy()
    before[1:] |= blank[:-1]
    after[:-1] |= blank[1:]
    starts = np.flatnonzero(~blank & before)
    ends = np.flatnonzero(~blank & after) + 1
    return Words(starts, ends, np.searchsorted(starts, texts.offsets))


def word_hashes(texts: Texts, words: Words, lower: bool) -> np.ndarray:
    """One hash per word; with ``lower``, A-Z count as a-z."""
    return range_hashes(texts.data, words.starts, words.ends, LOWER_CODES if lower else BYTE_CODES)


class Windows(NamedTuple):
    """Hashes of word windows: their first words' positions, and each document's range of windows."""

    hashes: np.ndarray
    starts: np.ndarray
    bounds: np.ndarray


def windows(hashes: np.ndarray, bounds: np.ndarray, size: int, short: bool = False) -> Windows:
    """All windows of ``size`` consecutive words of one document.

    With ``short``, a document of fewer words (but at least one) has one window: all its words.
    """
    counts = np.diff(bounds)
    per_doc = np.maximum(counts - size + 1, 0)
    if short:
        per_doc = np.maximum(per_doc, counts > 0)
    edges = np.concatenate([[0], np.cumsum(per_doc)])
    doc = np.repeat(np.arange(len(counts)), per_doc)
    starts = np.arange(edges[-1]) - edges[doc] + bounds[doc]
    ends = np.minimum(starts + size, bounds[doc + 1])
    return Windows(range_hashes(hashes, starts, ends), starts, edges)


def sums_between(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each range of ``bounds``; an empty range gives 0."""
    total = np.concatenate([np.zeros(1, values.dtype if values.dtype.kind != "b" else np.int64), np.cumsum(values)])
    return total[bounds[1:]] - total[bounds[:-1]]


def _keyed(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    doc = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    return (doc << (np.uint64(64) - DOCUMENT_BITS)) | (hashes >> DOCUMENT_BITS)


def distinct_per_document(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's distinct hashes, ascending and without their lowest 12 bits, and the new bounds."""
    keys = np.sort(_keyed(hashes, bounds))
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    edges = np.searchsorted(keys >> (np.uint64(64) - DOCUMENT_BITS), np.arange(len(bounds), dtype=np.uint64))
    return keys << DOCUMENT_BITS, edges


def repeated_in_document(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Marks the hashes that occur twice or more within their document."""
    keys = _keyed(hashes, bounds)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    marks = np.zeros(len(keys), bool)
    marks[order[1:][same]] = True
    marks[order[:-1][same]] = True
    return marks


def covered_words(n_words: int, starts: np.ndarray, size: int) -> np.ndarray:
    """Marks the words that windows of ``size`` words, starting at ``starts``, cover."""
    steps = np.zeros(n_words + 1, np.int64)
    steps[starts] += 1
    steps[starts + size] -= 1
    return np.cumsum(steps[:-1]) > 0
