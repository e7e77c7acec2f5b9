"""Benchmark items in documents, found by edit distance.

A window of a document is compared with an item word by word. A random walk reads both
with the same coin flips: at each step it writes the word under the pointer and moves on
or stays, as the coin of that step and word says. After a difference the two walks soon
fall back into step, so texts at a small edit distance get outputs at a small Hamming
distance. Sampling a few output positions gives a key that such texts share often; enough
walks with keys of their own reach the recall aimed at. Every pair that shares a key is
then checked by its exact edit distance.

Two walks drift apart the further they go, so in a long item each walk reads a stretch of
its own. How many walks an item needs is measured on made-up copies with as many edits as
are allowed for its size.

A window can only match if it has some run of words in common with the item, because few
edits leave a long run untouched; windows without one are not walked. Items shorter than
such a run are found as exact copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.llm import text

# Edits allowed per word of an item.
EDIT_SHARE = 0.15
# Length of the run that a match must share with its item.
RUN = 4
RECALL = 0.98
SAMPLED = 2
# Words that a walk covers, at most.
STRETCH = 48
# Copies on which the walks needed are measured, and the most walks.
TRIALS = 600
MOST_WALKS = 64
# Items are searched in blocks of about so many characters.
BLOCK_CHARS = 8_000_000

# Characters of scripts written without spaces are words; their punctuation is none.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
_UNSPACED_MARKS = r"[\x{3000}-\x{3004}\x{3008}-\x{3020}\x{FF01}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}]"
# First bytes of these characters in UTF-8.
_UNSPACED_BYTES = np.isin(np.arange(256), [0xE0, 0xE1, *range(0xE3, 0xEA), 0xEF, 0xF0])

MATCHES = "doc_id bigint, item_id bigint, first_word bigint, edits int"


def item_words(column: pa.Array) -> text.Runs:
    if _UNSPACED_BYTES[text.text_bytes(column)[0]].any():
        column = pc.replace_substring_regex(column.cast(pa.large_string()), _UNSPACED_MARKS, " ")
        column = pc.replace_substring_regex(column, _UNSPACED, r" \1 ")
    return text.words(column, text.ALNUM)


def allowed_edits(n_words: int) -> int:
    """Edits up to which a run of RUN words surely stays whole; 0 means exact copies."""
    e = int(EDIT_SHARE * n_words)
    while e and ceil((n_words - e) / (e + 1)) < RUN:
        e -= 1
    return e


@lru_cache(maxsize=256)
def walks(size: int, recall: float = RECALL) -> int:
    """Walks after which this share of copies with the most allowed edits has met its item,
    with a margin: a quarter of the misses allowed."""
    edits = allowed_edits(size)
    if not edits:
        return 1
    rng = np.random.default_rng(size)
    item = rng.integers(1, 1 << 63, TRIALS * size, dtype=np.uint64)
    copy = item.copy().reshape(TRIALS, size)
    places = rng.random((TRIALS, size)).argpartition(edits, axis=1)[:, :edits]
    np.put_along_axis(copy, places, rng.integers(1, 1 << 63, places.shape, dtype=np.uint64), axis=1)
    first, sizes = np.arange(TRIALS) * size, np.full(TRIALS, size)
    ends = first, first + size
    apart = np.ones(TRIALS, dtype=bool)
    for seed in range(MOST_WALKS):
        apart &= walk_keys(item, first, ends, sizes, seed) != walk_keys(copy.ravel(), first, ends, sizes, seed)
        if apart.mean() <= (1 - recall) / 4:
            return seed + 1
    return MOST_WALKS


def _size_class(size: int) -> int:
    """Sizes that need about as many walks share a measurement, made at the largest."""
    return -(-size // 8) * 8 if size <= 2 * STRETCH else 4 * STRETCH


def walk_keys(words: np.ndarray, first: np.ndarray, ends: tuple[np.ndarray, np.ndarray], sizes: np.ndarray, seed: int) -> np.ndarray:
    """One key for each window of ``sizes`` words from ``first`` in ``words`` (hashes). What
    lies outside ``ends``, the window's text, reads as no word."""
    rng = np.random.default_rng(seed)
    coins = rng.integers(0, 1 << 63, 3 * STRETCH, dtype=np.uint64)
    # The same draws for every window of equal size, as for the item of that size.
    span = np.minimum(sizes, STRETCH)
    picks = (rng.random(SAMPLED)[:, None] * 2.5 * span[None, :]).astype(np.int64)
    at = first + (rng.random() * (sizes - span + 1)).astype(np.int64)
    low, high = ends[0], np.minimum(ends[1], first + sizes)
    key = np.zeros(len(first), dtype=np.uint64)
    for step in range(int(picks.max(initial=-1)) + 1):
        word = np.where((at >= low) & (at < high), words.take(at, mode="clip"), np.uint64(0))
        for pick in picks:
            here = pick == step
            key[here] = key[here] * np.uint64(0xD6E8FEB86659FD93) + word[here] + np.uint64(1)
        at += (text.mixed(word ^ coins[step]) & np.uint64(1)).astype(np.int64)
    return text.mixed(key)


def edit_distance(item: np.ndarray, window: np.ndarray) -> tuple[int, int]:
    """Fewest word edits from the item to any part of the window, and that part's end."""
    steps = np.arange(len(window) + 1)
    row = np.zeros(len(window) + 1, dtype=np.int64)
    for i, word in enumerate(item):
        new = np.empty_like(row)
        new[0] = i + 1
        new[1:] = np.minimum(row[1:] + 1, row[:-1] + (window != word))
        row = np.minimum.accumulate(new - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


class Items:
    """Benchmark items with their word runs and walk keys."""

    def __init__(self, ids: list[int | None], texts: list[str | None], recall: float = RECALL):
        w = item_words(pa.array(texts, pa.string()))
        words = [w.hashes[a:b] for a, b in zip(w.first[:-1], w.first[1:])]
        held = [i for i, x in enumerate(words) if len(x) >= RUN]
        short = [i for i, x in enumerate(words) if 0 < len(x) < RUN]
        self.ids = [ids[i] for i in held + short]
        # Short items by size and the hash of all their words.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for k in sorted({len(words[i]) for i in short}):
            at = [(n, words[i]) for n, i in enumerate(short, len(held)) if len(words[i]) == k]
            gram = np.concatenate([text.grams(x, k) for _, x in at])
            order = np.argsort(gram, kind="stable")
            self.short[k] = gram[order], np.array([n for n, _ in at], dtype=np.int64)[order]
        self.words = [words[i] for i in held]
        self.sizes = np.array([len(x) for x in self.words], dtype=np.int64)
        self.edits = np.array([allowed_edits(n) for n in self.sizes.tolist()], dtype=np.int64)
        grams = [text.grams(x, RUN) for x in self.words]
        gram = np.concatenate(grams) if grams else np.zeros(0, dtype=np.uint64)
        order = np.argsort(gram, kind="stable")
        self.gram = gram[order]
        self.gram_item = np.repeat(np.arange(len(grams)), [len(g) for g in grams]).astype(np.int64)[order]
        self.gram_at = np.concatenate([np.arange(len(g)) for g in grams]).astype(np.int64)[order] if grams else order
        self.bits = np.zeros(1 << 20, dtype=bool)
        self.bits[(gram >> np.uint64(44)).astype(np.int64)] = True
        self.walks = np.array([walks(_size_class(n), recall) for n in self.sizes.tolist()], dtype=np.int64)
        flat = np.concatenate(self.words) if held else np.zeros(0, dtype=np.uint64)
        last = np.cumsum(self.sizes)
        first = last - self.sizes
        self.keys = [walk_keys(flat, first, (first, last), self.sizes, seed) for seed in range(int(self.walks.max(initial=0)))]

    def search(self, column: pa.Array) -> list[tuple[int, int, int, int]]:
        """(row, item, first word, edits) of every match, the best one per overlap."""
        w = item_words(column)
        grams = text.grams(w.hashes, RUN)
        hits = np.flatnonzero(self.bits[(grams >> np.uint64(44)).astype(np.int64)])
        low, high = np.searchsorted(self.gram, grams[hits], "left"), np.searchsorted(self.gram, grams[hits], "right")
        count = high - low
        at = np.repeat(hits, count)
        entry = np.repeat(low - np.cumsum(count) + count, count) + np.arange(len(at))
        item = self.gram_item[entry]
        row = np.searchsorted(w.first, at, "right") - 1
        inside = at + RUN <= w.first[row + 1]
        first = at - self.gram_at[entry]
        found = np.unique(np.stack([row[inside], item[inside], first[inside]], axis=1), axis=0)
        out = self._short_copies(w)
        for part in np.array_split(found, len(found) // 20_000 + 1):
            if len(part):
                out += self._checked(w, *part.T)
        return out

    def _short_copies(self, w: text.Runs) -> list[tuple[int, int, int, int]]:
        out: list[tuple[int, int, int, int]] = []
        for k, (known, item) in self.short.items():
            grams = text.grams(w.hashes, k)
            low, high = np.searchsorted(known, grams, "left"), np.searchsorted(known, grams, "right")
            at = np.flatnonzero(high > low)
            row = np.searchsorted(w.first, at, "right") - 1
            for a, r in zip(at.tolist(), row.tolist()):
                if a + k <= w.first[r + 1]:
                    out += [(r, i, a - int(w.first[r]), 0) for i in item[low[a] : high[a]].tolist()]
        return out

    def _checked(self, w: text.Runs, row: np.ndarray, item: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int, int]]:
        size = self.sizes[item]
        ends = w.first[row], w.first[row + 1]
        near = np.zeros(len(row), dtype=bool)
        for seed, keys in enumerate(self.keys):
            rest = np.flatnonzero(~near & (self.walks[item] > seed))
            near[rest] = walk_keys(w.hashes, first[rest], (ends[0][rest], ends[1][rest]), size[rest], seed) == keys[item[rest]]
        out, done = [], {}
        for r, i, s in zip(row[near].tolist(), item[near].tolist(), first[near].tolist()):
            if s < done.get((r, i), -1):
                continue  # the same copy, met through another run
            slack = int(self.edits[i])
            a, b = max(s - slack, int(w.first[r])), min(s + int(self.sizes[i]) + slack, int(w.first[r + 1]))
            edits, end = edit_distance(self.words[i], w.hashes[a:b])
            if edits <= slack:
                out.append((r, i, max(a, a + end - int(self.sizes[i])) - int(w.first[r]), edits))
                done[r, i] = s + int(self.sizes[i]) // 2
        return out


def find_items(docs: DataFrame, benchmark: DataFrame, recall: float = RECALL) -> DataFrame:
    """Columns doc_id, text and item_id, text -> a row per place where an item stands in a
    document: doc_id, item_id, first_word (from 0) and edits (words changed, added or left
    out, at most ``EDIT_SHARE`` of the item's).

    Words are runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased; in
    scripts without spaces, such as Chinese, Japanese and Thai, each character is one.
    Null and empty texts match nothing. Repeated rows are searched each on their own. Other
    columns are not read.

    The benchmark is split into blocks of a bounded size; a block goes to every task.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text")).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // BLOCK_CHARS + 1
    found = None
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        rows.sort(key=lambda r: (r["item_id"] is None, r["item_id"], r["text"] or ""))
        held = docs.sparkSession.sparkContext.broadcast(Items([r["item_id"] for r in rows], [r["text"] for r in rows], recall))

        def run(batches: Iterator[pa.RecordBatch], held=held) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in text.slices(whole):
                    matches = held.value.search(batch.column("text"))
                    if matches:
                        rows, found, first, edits = zip(*matches)
                        yield pa.RecordBatch.from_arrays(
                            [
                                batch.column("doc_id").take(pa.array(rows)),
                                pa.array([held.value.ids[i] for i in found], pa.int64()),
                                pa.array(first, pa.int64()),
                                pa.array(edits, pa.int32()),
                            ],
                            names=["doc_id", "item_id", "first_word", "edits"],
                        )

        part = docs.mapInArrow(run, MATCHES)
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, recall: float = RECALL) -> DataFrame:
    """``docs`` without the documents in which a benchmark item stands. Rows of one doc_id
    go together; rows without a doc_id stay."""
    leaked = find_items(docs, benchmark, recall).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaked, docs["doc_id"].cast("bigint") == leaked["_leak"], "left_anti")
