"""Texts as UTF-8 bytes, folded byte by byte and handed out in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

PIECE_BYTES = 1 << 20


def fold_table(kept: bytes) -> bytes:
    """A table for ``bytes.translate``: A-Z become a-z, and ASCII bytes that are not ``kept`` then become spaces."""
    lower = bytes(range(256)).lower()
    return bytes(b if b in kept or b >= 0x80 else 0x20 for b in lower)


def pieces(text: bytes, table: bytes) -> Iterator[bytes]:
    """The folded text in pieces of about a megabyte, cut before spaces only, so that no word is cut."""
    start = 0
    while start < len(text):
        # Folding keeps lengths, so a piece is folded by itself; only its end must be searched for.
        end, ahead = start + PIECE_BYTES, b""
        while end < len(text):
            ahead = text[end : end + PIECE_BYTES].translate(table)
            at = ahead.find(b" ")
            if at >= 0:
                end += at
                break
            end += PIECE_BYTES
        yield text[start:end].translate(table)
        start = end


def texts(column: pa.Array) -> Iterator[bytes]:
    """Each value's bytes, one at a time; a null counts as an empty text."""
    for value in column.cast(pa.large_string()).cast(pa.large_binary()):
        yield value.as_py() or b""
