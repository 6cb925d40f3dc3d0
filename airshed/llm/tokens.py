"""Token ids and token counts of whole texts, with each distinct piece of text merged only once.

Byte-level BPE never merges across certain places: before white space that
follows a word, and between a letter and punctuation. Texts are cut there, and
equal pieces share one encoding. Strings of the vocabulary that are proven to
encode alone as one token need no merging at all.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.words import BYTE_CODES, SPACE, Texts, range_hashes, slices, sums_between

SLICE_BYTES = 4 << 20
MOST_CACHED_IDS = 6_000_000
LETTER = np.zeros(256, bool)
LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True
#: ASCII punctuation but the apostrophe, which can begin a contraction.
MARK = np.zeros(256, bool)
MARK[[*range(0x21, 0x27), *range(0x28, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
#: White space beyond \x20 and \x09-\x0D, and control characters that some libraries count as such.
RARE_SPACE = "[\\x{1C}-\\x{1F}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200F}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"


def _load(tokenizer_file: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
    from tokenizers import Tokenizer

    return Tokenizer.from_file(tokenizer_file)


def _byte_characters() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves and the others as characters from 256 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def whole_tokens(tokenizer_file: str) -> tuple[np.ndarray, np.ndarray]:
    """The vocabulary strings that encode alone as exactly their own token: hashes of their bytes, and token ids.

    Each string is tried with the library itself, so this holds whatever the merge rules are.
    """
    tokenizer, to_byte = _load(tokenizer_file), _byte_characters()
    texts, ids = [], []
    for word, number in tokenizer.get_vocab(with_added_tokens=False).items():
        if all(c in to_byte for c in word):
            try:
                texts.append(bytes(to_byte[c] for c in word).decode())
                ids.append(number)
            except UnicodeDecodeError:
                pass
    alone = [e.ids == [i] for e, i in zip(tokenizer.encode_batch(texts, add_special_tokens=False), ids)]
    kept = [t.encode() for t, ok in zip(texts, alone) if ok]
    ends = np.cumsum([len(t) for t in kept])
    codes = BYTE_CODES[np.frombuffer(b"".join(kept), np.uint8)]
    return range_hashes(codes, np.concatenate([[0], ends[:-1]]), ends), np.array(ids, np.uint32)[np.array(alone)]


class PieceEncoder:
    """Encodes slices of documents with one tokenizer file; remembers the ids of pieces within a bounded store."""

    def __init__(self, tokenizer_file: str, proven: tuple[np.ndarray, np.ndarray]):
        self.tokenizer = _load(tokenizer_file)
        settings, to_byte = json.loads(self.tokenizer.to_str()), _byte_characters()
        split = settings["pre_tokenizer"] or {}
        #: Other kinds of tokenizer get every text whole.
        self.cuts = settings["normalizer"] is None and split.get("type") == "ByteLevel" and not split["add_prefix_space"] and split.get("use_regex", True)
        vocabulary = self.tokenizer.get_vocab()
        self.lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for word, number in vocabulary.items():
            self.lengths[number] = sum(c in to_byte for c in word)
        special = "".join(f"|\\Q{t['content']}\\E" for t in settings["added_tokens"] if t["content"])
        self.rare = RARE_SPACE + special
        self.proven = proven if self.cuts else (proven[0][:0], proven[1][:0])
        self._forget()

    def _forget(self) -> None:
        self.hashes, self.ids = self.proven
        self.starts, self.counts = np.arange(len(self.ids)), np.ones(len(self.ids), np.int64)

    def _pieces(self, texts: Texts, rare: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Byte ranges of the pieces, and which of them must be encoded on their own."""
        data, blank = texts.data, SPACE[texts.data]
        cut = np.zeros(len(data) + 1, bool)
        if self.cuts and len(data):
            letter = LETTER[data]
            letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7) & (data[1:] >= 0x80)
            cut[1:-1] = (blank[1:] & ~blank[:-1]) | (letter[:-1] & MARK[data[1:]])
            for d in np.flatnonzero(rare):
                cut[texts.offsets[d] : texts.offsets[d + 1]] = False
        cut[texts.offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        alone = sums_between(~blank, edges) == 0
        whole = rare if self.cuts else np.ones(len(rare), bool)
        alone |= whole[np.searchsorted(texts.offsets, starts, "right") - 1]
        return starts, ends, alone

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, alone: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Encode new pieces: most of them joined into longer strings, where their edges stay edges of tokens.

        Returns where each piece now stands in the store.
        """
        encode = self.tokenizer.encode_batch_fast
        own = np.flatnonzero(alone)
        single = [np.array(e.ids, np.uint32) for e in encode([data[starts[i] : ends[i]].tobytes().decode() for i in own], add_special_tokens=False)]
        order = np.flatnonzero(~alone)
        s, e = starts[order], ends[order]
        parted = ~SPACE[data[s]] if len(s) else np.zeros(0, bool)  # a line break keeps these from the piece before them
        size = e - s + parted
        upto = np.cumsum(size)
        joined = np.full(upto[-1] if len(upto) else 0, 0x0A, np.uint8)
        at = np.arange(int((e - s).sum())) + np.repeat(upto - np.cumsum(e - s), e - s)
        joined[at] = data[np.arange(len(at)) + np.repeat(s - (np.cumsum(e - s) - (e - s)), e - s)]
        last = np.flatnonzero(np.diff(upto // 2000, append=-1)) if len(upto) else []
        edges = [0, *upto[last].tolist()] if len(upto) else [0]
        strings = [joined[a:b].tobytes().decode() for a, b in zip(edges[:-1], edges[1:])]
        ids = np.concatenate([np.zeros(0, np.uint32), *(np.array(x.ids, np.uint32) for x in encode(strings, add_special_tokens=False))])
        reached = np.concatenate([[0], np.cumsum(self.lengths[ids])])
        first, after = np.searchsorted(reached, upto - (e - s)), np.searchsorted(reached, upto)
        if len(upto) and (reached[-1] != upto[-1] or (reached[first] != upto - (e - s)).any() or (reached[after] != upto).any()):
            raise ValueError("the tokenizer merges across the edge of a piece")
        base, place = len(self.ids), np.empty(len(starts), np.int64)
        place[np.concatenate([order, own])] = np.arange(len(starts)) + len(self.hashes)
        lengths = np.array([len(x) for x in single], np.int64)
        self.starts = np.concatenate([self.starts, base + first, base + len(ids) + np.cumsum(lengths) - lengths])
        self.counts = np.concatenate([self.counts, after - first, lengths])
        self.hashes = np.concatenate([self.hashes, hashes[order], hashes[own]])
        self.ids = np.concatenate([self.ids, ids, *single])
        return place

    def encode(self, texts: Texts, rare: np.ndarray, only_counts: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the slice's documents one after another (or none of them), and how many each document has."""
        starts, ends, alone = self._pieces(texts, rare)
        hashes = range_hashes(BYTE_CODES[texts.data], starts, ends)
        distinct = pa.array(hashes).dictionary_encode()
        keys, which = distinct.dictionary, distinct.indices.to_numpy()
        if len(self.ids) > MOST_CACHED_IDS:
            self._forget()
        at = pc.index_in(keys, pa.array(self.hashes)).fill_null(-1).to_numpy().astype(np.int64)
        if (unknown := at < 0).any():
            example = np.empty(len(keys), np.int64)
            example[which[::-1]] = np.arange(len(which))[::-1]
            new = example[unknown]
            at[unknown] = self._learn(texts.data, starts[new], ends[new], alone[new], hashes[new])
        at = at[which]
        counts = self.counts[at]
        bounds = np.searchsorted(starts, texts.offsets)
        totals = sums_between(counts, bounds)
        if only_counts:
            return self.ids[:0], totals
        upto = np.cumsum(counts)
        return self.ids[np.arange(upto[-1] if len(upto) else 0) + np.repeat(self.starts[at] - (upto - counts), counts)], totals


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str, proven: bytes, ids: bytes) -> PieceEncoder:
    return PieceEncoder(tokenizer_file, (np.frombuffer(proven, np.uint64), np.frombuffer(ids, np.uint32)))


def encode_column(column: pa.Array, tokenizer_file: str, proven: tuple[bytes, bytes], only_counts: bool = False) -> Iterator[tuple[Texts, np.ndarray, np.ndarray]]:
    """Slices of a text column with their ids and each document's number of ids; the worker keeps its encoder."""
    encoder = _encoder(tokenizer_file, *proven)
    column = column.fill_null("")
    rare = pc.match_substring_regex(column, encoder.rare).to_numpy(zero_copy_only=False).astype(bool)
    for texts in slices(column, SLICE_BYTES):
        yield texts, *encoder.encode(texts, rare[texts.first : texts.last], only_counts)


def proven_tokens(tokenizer_file: str) -> tuple[bytes, bytes]:
    """``whole_tokens`` as bytes, to send along with a task; bounded by the size of the vocabulary."""
    hashes, ids = whole_tokens(tokenizer_file)
    return hashes.tobytes(), ids.tobytes()


def token_counts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of tokens of every text, as the ``tokenizers`` library gives it without added special tokens.

    Pieces that are proven whole tokens are counted as they stand; only the rest is merged. Returns ``doc_id,
    n_bytes, n_tokens``, one row per input row. Null and empty texts have 0 bytes and 0 tokens; special tokens'
    strings inside a text count as the library's default has it. Other columns are not read.
    """
    proven = proven_tokens(tokenizer_file)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.diff(t.offsets), n) for t, _, n in encode_column(batch.column(1), tokenizer_file, proven, True)]
            if parts:
                sizes, numbers = (np.concatenate(x).astype(np.int64) for x in zip(*parts))
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes), pa.array(numbers)], ["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(counted, "doc_id long, n_bytes long, n_tokens long")
