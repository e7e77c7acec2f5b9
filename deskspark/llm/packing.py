"""Best-fit packing of documents into sequences of several permitted lengths.

Documents are placed longest first. Each goes to the open sequence in which it leaves the
least room. If none has room, a new one is opened at the length that costs least per token
it can be expected to hold, given the documents still to be placed; at the end every
sequence is cut down to the shortest permitted length that holds its contents.

Where each length is a multiple of the next shorter one, the longest can hold whatever
several shorter ones do, so it is nearly always the cheapest while documents are left.
Other sets of lengths are mixed according to the documents.

Packing needs no order between documents, so every task packs what it reads, in groups of
at most ``GROUP_DOCS`` documents: memory is bounded, nothing is shuffled, and only the
last sequences of each group stay partly empty.
"""

from __future__ import annotations

import base64
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.functions.ranking import materialize
from deskspark.llm import text
from deskspark.llm.tokens import REMEMBERED, pieces

LENGTHS = (1024, 2048, 4096, 8192)
GROUP_DOCS = 250_000
# Fixed cost of a sequence, in tokens: what a short sequence wastes on its own start.
SEQUENCE_COST = 32

PLACED = "sequence_id bigint, capacity int, position int, doc_id bigint, piece_start bigint, n_tokens int"


def expected_fill(size: int, length: int, counts: list[int], present: int) -> int:
    """Tokens in a new sequence of ``length`` that starts with a document of ``size`` and then
    takes the longest of the rest that fits, again and again. ``counts`` has the rest by
    size; bit s of ``present`` is set if it has any of size s."""
    room = below = length - size
    while fits := present & ((2 << min(room, below)) - 1):
        longest = fits.bit_length() - 1
        room -= longest * min(counts[longest], room // longest)
        below = longest - 1
    return length - room


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each size (1 to the largest length): its sequence and position there; and the
    final length of each sequence."""
    lengths = tuple(sorted(lengths))
    top = lengths[-1]
    where, position = np.zeros(len(sizes), dtype=np.int64), np.zeros(len(sizes), dtype=np.int64)
    filled: list[int] = []
    by_room: dict[int, list[int]] = defaultdict(list)  # open sequences by free tokens
    rooms = 0  # bit r is set if a sequence with r free tokens is open
    counts = np.bincount(sizes, minlength=1).tolist()  # documents still to be placed, by size
    present = sum(1 << s for s, n in enumerate(counts) if n)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        counts[size] -= 1
        if not counts[size]:
            present ^= 1 << size
        fits = rooms >> size
        if fits:
            room = size + (fits & -fits).bit_length() - 1
            b = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            options = [n for n in lengths if n >= size]
            b, room = len(filled), min(options, key=lambda n: (SEQUENCE_COST + n) / expected_fill(size, n, counts, present))
            filled.append(0)
        where[i], position[i] = b, filled[b]
        filled[b] += size
        room -= size
        if room:
            by_room[room].append(b)
            rooms |= 1 << room
    assert not filled or max(filled) <= top
    return where, position, np.array([lengths[bisect_left(lengths, n)] for n in filled], dtype=np.int64)


def _place(lengths: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top, opened = max(lengths), TaskContext.get().partitionId() << 40

        def placed(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            nonlocal opened
            table = pa.Table.from_batches(held)
            total = table.column("n_tokens").to_numpy()
            # A document longer than the longest sequence becomes full pieces and a rest.
            count = -(-total // top)
            doc = np.repeat(np.arange(len(total)), count)
            start = (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * top
            size = np.minimum(total[doc] - start, top)
            where, position, capacity = pack(size, lengths)
            out = [pa.array(opened + where), pa.array(capacity[where], pa.int32()), pa.array(position, pa.int32())]
            out += [table.column("doc_id").combine_chunks().take(pa.array(doc)), pa.array(start), pa.array(size, pa.int32())]
            opened += len(capacity)
            return pa.RecordBatch.from_arrays(out, names=["sequence_id", "capacity", "position", "doc_id", "piece_start", "n_tokens"])

        held, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                rows += batch.num_rows
            if rows >= GROUP_DOCS:
                yield placed(held)
                held, rows = [], 0
        if held:
            yield placed(held)

    return run


class TokenSizer:
    """Token counts under a rank file of byte pairs; special strings are ordinary text."""

    # A word with the space before it, or other runs, as byte-level vocabularies split them.
    PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.encode = tiktoken.Encoding("ranks", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, int] = {}

    def size(self, text: str) -> int:
        known, encode = self.known, self.encode
        if len(known) > REMEMBERED:
            known.clear()
        first, *rest = pieces(text)
        total = len(encode(first))
        for p in rest:
            n = known.get(p)
            if n is None:
                n = known[p] = len(encode(" " + p))
            total += n
        return total


@lru_cache(maxsize=4)
def sizer(path: str) -> TokenSizer:
    return TokenSizer(path)


def _sizes(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text.slices(whole):
                sizes = [sizer(path).size(t) + 1 if t else 1 for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64())], names=["doc_id", "n_tokens"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, lengths: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Columns doc_id, text -> one row per placed piece: sequence_id, capacity (length of
    the sequence), position (first token in it), doc_id, piece_start (first token of the
    document) and n_tokens.

    Each document is its tokens and one end token, so empty and null texts are placed too.
    Repeated rows are placed each on their own. Other columns are not read. Token counts
    are written to the shared work folder once, then packed.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sizes = materialize(docs.mapInArrow(_sizes(tokenizer), "doc_id bigint, n_tokens bigint"), "sizes")
    return sizes.mapInArrow(_place(tuple(lengths)), PLACED)
