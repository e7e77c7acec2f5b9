"""Token ids on disk as directly addressable codes.

An id is cut into chunks of ``CHUNK_BITS`` bits, lowest first. Level 0 holds the first
chunk of every id, level 1 the second chunk of those ids that need one, and so on. A
bitmap per level marks the ids that go on, and a directory counts its marks before each
block, so the id at any position is found with one lookup per level and nothing is
decoded around it.

Files are Parquet; each row is a segment of whole documents with its own code. Segments
are in ascending doc_id order over the files, and within a document ids keep their order.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from deskspark.llm import text
from deskspark.llm.tokens import END_ID, encoder
from deskspark.session import new_output_dir

CHUNK_BITS = 8
# Bits of bitmap per entry of the rank directory.
BLOCK = 512
# A segment is closed once it holds so many ids.
SEGMENT_IDS = 1 << 20

SEGMENTS = "part int, start bigint, n_ids bigint, doc_ids array<bigint>, ends array<bigint>, code binary"


def pack(ids: np.ndarray) -> bytes:
    """Levels one after the other: count, chunks, bitmap, directory."""
    out, rest = [], ids.astype(np.uint32)
    while True:
        more = rest >> CHUNK_BITS > 0
        bits = np.packbits(more, bitorder="little")
        bits = np.concatenate([bits, np.zeros(-len(bits) % (BLOCK // 8), dtype=np.uint8)])
        marks = np.bitwise_count(bits.reshape(-1, BLOCK // 8)).sum(axis=1, dtype=np.uint32)
        rank = np.concatenate([[0], np.cumsum(marks)[:-1]]).astype("<u4") if len(marks) else np.zeros(0, "<u4")
        out += [struct.pack("<Q", len(rest)), (rest & ((1 << CHUNK_BITS) - 1)).astype(np.uint8).tobytes(), bits.tobytes(), rank.tobytes()]
        if not more.any():
            return b"".join(out)
        rest = rest[more] >> CHUNK_BITS


class TokenCode:
    """Random access to packed ids; reads only the bytes it needs from ``data``."""

    def __init__(self, data: bytes | memoryview):
        self.levels, at = [], 0
        while at < len(data):
            (n,) = struct.unpack_from("<Q", data, at)
            blocks = -(-n // BLOCK)
            chunks = np.frombuffer(data, np.uint8, n, at + 8)
            bits = np.frombuffer(data, np.uint8, blocks * BLOCK // 8, at + 8 + n)
            rank = np.frombuffer(data, "<u4", blocks, at + 8 + n + len(bits))
            self.levels.append((chunks, bits, rank))
            at += 8 + n + len(bits) + 4 * blocks

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def __getitem__(self, i: int) -> int:
        """The id at position i."""
        if not 0 <= i < len(self):
            raise IndexError(i)
        value = 0
        for level, (chunks, bits, rank) in enumerate(self.levels):
            value |= int(chunks[i]) << (CHUNK_BITS * level)
            if not bits[i >> 3] >> (i & 7) & 1:
                break
            block = i // BLOCK
            before = int.from_bytes(bits[block * BLOCK // 8 : (i >> 3) + 1].tobytes(), "little") & ((1 << (i - block * BLOCK)) - 1)
            i = int(rank[block]) + before.bit_count()
        return value

    def all(self) -> np.ndarray:
        """Every id, level by level."""
        out = np.zeros(len(self), dtype=np.uint32)
        at = slice(None)
        for level, (chunks, bits, _) in enumerate(self.levels):
            out[at] |= chunks.astype(np.uint32) << np.uint32(CHUNK_BITS * level)
            more = np.flatnonzero(np.unpackbits(bits, count=len(chunks), bitorder="little"))
            at = more if level == 0 else at[more]
        return out


def _write(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start = TaskContext.get().partitionId(), 0
        held: list[np.ndarray] = []
        names: list[int | None] = []

        def segment() -> pa.RecordBatch:
            nonlocal start
            ends = np.cumsum([len(x) for x in held])[1::2]
            row = {"part": part, "start": start, "n_ids": int(ends[-1]), "doc_ids": names, "ends": ends.tolist(), "code": pack(np.concatenate(held))}
            start += int(ends[-1])
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row.values(), types)], names=list(row))

        end, size = np.array([END_ID], dtype="<u4"), 0
        for whole in batches:
            for batch in text.slices(whole):
                ids, first = encoder(path).encode(batch.column("text"))
                for doc_id, a, b in zip(batch.column("doc_id").to_pylist(), first[:-1].tolist(), first[1:].tolist()):
                    held += [ids[a:b], end]
                    names.append(doc_id)
                    size += b - a + 1
                    if size >= SEGMENT_IDS:
                        yield segment()
                        held, names, size = [], [], 0
        if held:
            yield segment()

    return run


def write_token_files(docs: DataFrame, tokenizer: str, dest: str) -> str:
    """Columns doc_id, text -> token files under ``dest``, which must not exist.

    Null texts are empty; every document ends with one end id, so none is lost. Rows
    repeated under one doc_id stand side by side. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_write(tokenizer), SEGMENTS).write.mode("errorifexists").parquet(dest)
    return dest


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = TokenCode(row["code"]).all().astype("<u4")
            cuts = [0, *row["ends"]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array([row["offset"] + row["start"] + c for c in cuts[:-1]], pa.int64()),
                    pa.array(np.diff(cuts), pa.int64()),
                    pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(cuts, cuts[1:])], pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it),
    n_tokens (with the end id) and the CRC-32 of its ids as little-endian 32-bit words."""
    segments = spark.read.schema(SEGMENTS).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = segments.groupBy("part").agg(F.sum("n_ids").alias("n"))
    offsets = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rows = segments.join(F.broadcast(offsets), "part").select("offset", "start", "doc_ids", "ends", "code")
    return rows.mapInArrow(_read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_file_index(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the token files into the shared work folder and read them back."""
    spark = docs.sparkSession
    return read_token_files(spark, write_token_files(docs, tokenizer, new_output_dir(spark, "token-files")))
