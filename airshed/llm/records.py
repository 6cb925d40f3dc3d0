"""Token ids on disk: length-delimited binary records with checksums, and a separate index of offsets.

A record is ``length (8 bytes) | checksum of length (4) | payload | checksum of payload (4)``, all little-endian.
The payload is ``bytes per id (1) | 1 if there is a document id (1) | document id (8) | ids``. Checksums are CRC-32,
rotated right by 15 bits plus 0xA282EAD8, so that a checksum stored inside checked data doesn't cancel it.
A file can be read from front to back without the index; the index gives every record's place for shuffled reads.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from airshed.llm.tokens import encode_column, proven_tokens

INDEX = "doc_id long, part long, file string, offset long, size long, first long, n_tokens long"
READ_BYTES = 8 << 20
HEAD, PAYLOAD = struct.Struct("<QI"), struct.Struct("<BBq")


def masked(data: bytes) -> int:
    """The masked checksum of some bytes."""
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record. ``ids`` has the type in which they are stored: unsigned, 2 or 4 bytes."""
    payload = PAYLOAD.pack(ids.itemsize, doc_id is not None, doc_id or 0) + ids.tobytes()
    length = struct.pack("<Q", len(payload))
    return length + struct.pack("<I", masked(length)) + payload + struct.pack("<I", masked(payload))


def unframe(data: memoryview) -> tuple[int | None, np.ndarray, int]:
    """The document id and ids of the record at the start of ``data``, and the record's size; checks both checksums."""
    length, check = HEAD.unpack_from(data)
    payload = data[HEAD.size : HEAD.size + length]
    if masked(data[:8]) != check or len(payload) != length or masked(payload) != struct.unpack_from("<I", data, HEAD.size + length)[0]:
        raise ValueError("damaged record")
    width, has_id, doc_id = PAYLOAD.unpack_from(payload)
    return doc_id if has_id else None, np.frombuffer(payload, f"<u{width}", offset=PAYLOAD.size), HEAD.size + length + 4


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file://") else path)


def write_records(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write records in ascending order of document id; return the index.

    ``folder`` is a new folder on storage that all machines share. Every task writes one file under a name of its own
    and only files of finished tasks enter the index, so a task that runs twice does no harm. Null and empty texts have the end id
    alone; rows without an id come first; repeated ids are written each.
    """
    proven = proven_tokens(tokenizer_file)

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, name, out = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.records", None
        offset = first = 0
        for batch in batches:
            for texts, ids, counts in encode_column(batch.column(0), tokenizer_file, proven):
                if out is None:
                    store, path = _open(name)
                    store.create_dir(path.rsplit("/", 1)[0], recursive=True)
                    out = store.open_output_stream(path)
                ends = np.cumsum(counts + 1)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                ids = ids.astype("<u2" if wide <= 1 << 16 else "<u4")
                doc_ids = batch.column(1)[texts.first : texts.last].to_pylist()
                framed = [frame(d, ids[a:b]) for d, a, b in zip(doc_ids, (ends - counts - 1).tolist(), ends.tolist())]
                out.write(b"".join(framed))
                sizes = np.array([len(x) for x in framed])
                upto = np.cumsum(sizes)
                rows = [pa.array(doc_ids, pa.int64()), np.full(len(sizes), part), pa.array([name] * len(sizes)), offset + upto - sizes, sizes, first + ends - counts - 1, counts + 1]
                offset, first = offset + int(upto[-1]), first + int(ends[-1])
                yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c.astype(np.int64)) for c in rows], [f.split()[0] for f in INDEX.split(", ")])
        if out is not None:
            out.close()

    from tokenizers import Tokenizer

    wide = max(Tokenizer.from_file(tokenizer_file).get_vocab_size(), end_id + 1)
    text = docs.select(F.col(text_col).alias("text"), F.col(id_col).cast("long").alias("doc_id"), F.monotonically_increasing_id().alias("row"))
    # The row number only spreads rows that share one id over several files.
    ordered = text.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    ordered.select("text", "doc_id").mapInArrow(written, INDEX).write.parquet(f"{folder}/index")
    return read_index(docs.sparkSession, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """The index: each record's document id, file, offset and size, and its tokens and those before it in its file."""
    return spark.read.schema(INDEX).parquet(f"{folder}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Read the records that ``index`` names, checking them; records that follow one another are read together.

    Returns ``doc_id, start, n_tokens, ids``: ``start`` counts the ids of all documents before it, ``ids`` holds
    little-endian unsigned 32-bit numbers.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files, offsets, sizes = batch.column("file").to_pylist(), *(batch.column(c).to_numpy().tolist() for c in ("offset", "size"))
            at = 0
            while at < len(files):
                end, total = at, 0
                while end < len(files) and files[end] == files[at] and offsets[end] == offsets[at] + total and (end == at or total < READ_BYTES):
                    total += sizes[end]
                    end += 1
                store, path = _open(files[at])
                with store.open_input_file(path) as source:
                    data = memoryview(source.read_at(total, offsets[at]))
                rows, place = [], 0
                for _ in range(at, end):
                    doc_id, ids, size = unframe(data[place:])
                    rows.append((doc_id, ids))
                    place += size
                upto = np.cumsum([0, *(4 * len(x) for _, x in rows)])
                ids = np.concatenate([x for _, x in rows]).astype("<u4")
                binary = pa.Array.from_buffers(pa.large_binary(), len(rows), [None, pa.py_buffer(upto), pa.py_buffer(ids)]).cast(pa.binary())
                run = batch.slice(at, end - at)
                yield pa.RecordBatch.from_arrays([pa.array([d for d, _ in rows], pa.int64()), run.column("part"), run.column("first"), binary], ["doc_id", "part", "first", "ids"])
                at = end

    # One row per file, so no more than the shuffle has partitions: a running sum over them is small, and so is sending it.
    parts = index.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = parts.select("part", (F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")).alias("before"))
    records = index.select("file", "offset", "size", "part", "first").mapInArrow(read, "doc_id long, part long, first long, ids binary")
    return records.join(F.broadcast(before), "part").select("doc_id", (F.col("before") + F.col("first")).alias("start"), (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")
