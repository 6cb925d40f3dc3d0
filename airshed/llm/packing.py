"""Pack token ids of documents into training sequences of equal length and near-equal attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airshed.llm.tokens import encode_column, proven_tokens

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def assign(lengths: np.ndarray, capacity: int, attention: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    """Place documents into as few sequences as their tokens fill.

    A document's full sequences are cut off first. The rests go in descending order each to the sequence that
    costs least so far (``n + attention * n**2`` for a piece of ``n`` tokens) among those with room. What fits
    nowhere whole is cut over the sequences with most room. Returns for each piece its document, length, sequence
    and offset there, in order of document and position, and the number of sequences.
    """
    full = lengths // capacity
    doc = np.repeat(np.arange(len(lengths)), full)
    pieces = [(d, capacity, s, 0) for s, d in enumerate(doc.tolist())]
    rest = lengths - full * capacity
    count = -(-int(rest.sum()) // capacity)
    room, cost = np.full(count, capacity), np.zeros(count)

    def put(d: int, n: int, s: int) -> None:
        pieces.append((d, n, len(doc) + s, capacity - int(room[s])))
        room[s] -= n
        cost[s] += n + attention * n * n

    homeless = []
    for d in np.argsort(-rest, kind="stable"):
        n = int(rest[d])
        if n:
            s = int(np.argmin(np.where(room >= n, cost, np.inf)))
            if room[s] >= n:
                put(int(d), n, s)
            else:
                homeless.append((int(d), n))
    for d, n in homeless:
        while n:
            s = int(np.argmax(room))
            part = min(n, int(room[s]))
            put(d, part, s)
            n -= part
    table = np.array(pieces, np.int64).reshape(-1, 4)
    table = table[np.argsort(table[:, 0], kind="stable")]
    return table[:, 0], table[:, 1], table[:, 2], table[:, 3], len(doc) + count


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, end_id: int = 0, attention: float = 1 / 1024,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and pack the ids into sequences of at most ``capacity`` tokens.

    Each task packs the documents it reads, some thousand sequences at a time, so no text moves between machines
    and at most one sequence in a thousand or so ends short. Returns one row per piece: ``doc_id``, ``start`` (the
    document's ids before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (with the end id),
    ``sequence_id`` and ``offset`` (its place in the sequence, without gaps from 0). Sequence ids are unique, not
    consecutive. Null and empty texts are packed as their end id alone; repeated rows are packed each.
    """
    proven = proven_tokens(tokenizer_file)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 33
        for batch in batches:
            for texts, ids, counts in encode_column(batch.column(1), tokenizer_file, proven):
                ids = np.insert(ids, np.cumsum(counts), end_id).astype("<u4")
                doc, length, within, offset, used = assign(counts + 1, capacity, attention)
                upto = np.cumsum(length)
                start = upto - length - (np.cumsum(counts + 1) - counts - 1)[doc]
                binary = pa.Array.from_buffers(pa.large_binary(), len(doc), [None, pa.py_buffer(np.concatenate([[0], upto * 4])), pa.py_buffer(ids)])
                columns = [batch.column(0).take(pa.array(doc + texts.first)), start, length, binary.cast(pa.binary()), (counts + 1)[doc], within + sequence, offset]
                sequence += used
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c.astype(np.int64)) for c in columns], [f.split()[0] for f in PIECES.split(", ")])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(packed, PIECES)
