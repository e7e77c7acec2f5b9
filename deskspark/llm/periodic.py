"""Runs of words that repeat with a short period, such as a phrase said over and over.

All suffixes of a text are sorted, and neighbours are linked by the length of their common
prefix. Links are taken from the longest down, as Kruskal's algorithm does: each unites two
classes of positions, kept in order. Two positions that become neighbours in a class stand a
smallest period apart, and if their common prefix is at least that long, they lie in a run.

Only positions whose next few words stand again in the same text are linked, since no run
holds others. Sorting and prefix lengths are numpy work over many texts at once; only the
uniting of classes goes link by link.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.llm import text

# A run has at least this many words, and at least this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _again(hashes: np.ndarray, row: np.ndarray, k: int) -> np.ndarray:
    """Whether the ``k`` words from each position stand more than once in its row."""
    out = np.zeros(len(hashes), dtype=bool)
    whole = np.flatnonzero(row[k - 1 :] == row[: len(row) - k + 1]) if len(row) >= k else np.zeros(0, dtype=np.int64)
    if len(whole):
        keys = text.mixed(text.grams(hashes, k)[whole] + row[whole].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        out[whole[order[1:][same]]] = out[whole[order[:-1][same]]] = True
    return out


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sorted order of the keys, and the rank of each; equal keys share one."""
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(keys), dtype=np.int64)
    new[0] = 0
    new[1:] = keys[order][1:] != keys[order][:-1]
    ranks = np.empty(len(keys), dtype=np.int64)
    ranks[order] = np.cumsum(new)
    return order, ranks


def _links(hashes: np.ndarray, row: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours in the sorted suffixes that share ``least`` words or more: the words shared
    and both positions, most words first. Words of different rows count as different."""
    n = len(hashes)
    order, ranks = _ranked(text.mixed(hashes + text.mixed(row.astype(np.uint64))))
    levels, step = [ranks], 1
    while ranks.max() < n - 1:
        after = np.zeros(n, dtype=np.int64)
        after[: n - step] = ranks[step:] + 1
        order, ranks = _ranked(ranks * (n + 1) + after)
        levels.append(ranks)
        step *= 2
    a, b = order[:-1].copy(), order[1:].copy()
    shared = np.zeros(n - 1, dtype=np.int64)
    for level in range(len(levels) - 1, -1, -1):
        at, to = a + shared, b + shared
        inside = np.flatnonzero((at < n) & (to < n))
        shared[inside[levels[level][at[inside]] == levels[level][to[inside]]]] += 1 << level
    keep = np.flatnonzero(shared >= least)
    keep = keep[np.argsort(-shared[keep], kind="stable")]
    return shared[keep], a[keep], b[keep]


def _seeds(shared: list[int], a: list[int], b: list[int], least_words: int, least_periods: int) -> list[tuple[int, int, int]]:
    """(end, period, position) of each pair of new neighbours within a long enough run."""
    root: dict[int, int] = {}
    classes: dict[int, list[int]] = {}
    found = []

    def find(x: int) -> int:
        top = x
        while (up := root.get(top, top)) != top:
            top = up
        while x != top:
            root[x], x = top, root.get(x, x)
        return top

    for common, x, y in zip(shared, a, b):
        x, y = find(x), find(y)
        large, small = classes.get(x) or [x], classes.get(y) or [y]
        if len(large) < len(small):
            x, y, large, small = y, x, small, large
        last = -1
        for i, p in enumerate(small):
            k = bisect_left(large, p)
            near = []
            if k and large[k - 1] > last:
                near.append((large[k - 1], p))
            if k < len(large) and (i + 1 == len(small) or large[k] < small[i + 1]):
                near.append((p, large[k]))
            for left, right in near:
                period = right - left
                if common + period >= max(least_words, least_periods * period):
                    found.append((right + common, period, left))
            last = p
        for p in small:
            large.insert(bisect_left(large, p), p)
        root[y] = x
        classes[x] = large
        classes.pop(y, None)
    return found


def runs_of(hashes: np.ndarray, row: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> np.ndarray:
    """Every run as (start, length, period), in order of start and period.

    ``hashes`` stand for the words of many rows in a row, ``row`` names the row of each (in
    ascending order); starts are positions in ``hashes``.
    """
    least = min(max(least_words, least_periods * q) - q for q in range(1, least_words + 1))
    none = np.zeros((0, 3), dtype=np.int64)
    again = _again(hashes, row, least)
    rows = np.unique(row[again])
    at = np.flatnonzero(np.isin(row, rows))
    if not len(at):
        return none
    shared, a, b = _links(hashes[at], row[at], least)
    seeds = _seeds(shared.tolist(), a.tolist(), b.tolist(), least_words, least_periods)
    if not seeds:
        return none
    end, period, left = np.array(sorted(seeds), dtype=np.int64).T
    head = np.ones(len(end), dtype=bool)
    head[1:] = (end[1:] != end[:-1]) | (period[1:] != period[:-1])
    found = np.stack([at[left[head]], end[head] - left[head], period[head]], axis=1)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _joined(data: np.ndarray, words: text.Runs, keep: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by one space."""
    chosen = np.flatnonzero(keep)
    size = words.ends[chosen] - words.starts[chosen] + 1
    ends = np.cumsum(size)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.starts[chosen] - (ends - size), size)
    source[ends - 1] = 0
    out = data[source] if len(data) else np.zeros(0, dtype=np.uint8)
    out[ends - 1] = 32
    count = np.concatenate([[0], np.cumsum(keep)])[words.first]
    bounds = np.concatenate([[0], ends])[count]
    # The space after a row's last word goes.
    full = np.flatnonzero(np.diff(bounds) > 0)
    out = np.delete(out, bounds[full + 1] - 1)
    bounds = bounds - np.concatenate([[0], np.cumsum(np.diff(bounds) > 0)])
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out))


def _run_batch(batch: pa.RecordBatch, least_words: int, least_periods: int) -> pa.RecordBatch:
    data, offsets = text.text_bytes(batch.column("text"))
    words = text.Runs(data, offsets, text.SPACED[data])
    counts = np.diff(words.first)
    row = np.repeat(np.arange(batch.num_rows), counts)
    found = runs_of(words.hashes, row, least_words, least_periods)
    change = np.zeros(len(row) + 1, dtype=np.int64)
    np.add.at(change, found[:, 0] + found[:, 2], 1)
    np.add.at(change, found[:, 0] + found[:, 1], -1)
    collapsed = _joined(data, words, np.cumsum(change)[:-1] == 0)

    first = np.searchsorted(found[:, 0], words.first)
    found[:, 0] -= words.first[:-1][row[found[:, 0]]]
    strongest: list[dict | None] = [None] * batch.num_rows
    for i in np.flatnonzero(np.diff(first)).tolist():
        start, length, period = min(found[first[i] : first[i + 1]].tolist(), key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]))
        strongest[i] = {"start": start, "length": length, "period": period}
    runs = pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in found.T], fields=list(_RUN))
    return pa.RecordBatch.from_arrays(
        [
            batch.column("doc_id"), pa.array(counts.astype(np.int64)), pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs),
            pa.array(strongest, _RUN), collapsed.cast(pa.string()),
        ],
        names=["doc_id", "n_words", "runs", "strongest", "collapsed"],
    )


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> DataFrame:
    """Columns doc_id, text -> a row per input row: doc_id, n_words, runs (start, length,
    period; in words, by start and period), strongest and collapsed.

    A run is a longest stretch of words in which words ``period`` apart are equal, for the
    smallest such period, with ``least_words`` words and ``least_periods`` periods or more.
    ``strongest`` is the run with most periods (then the earliest, then the shortest period).
    ``collapsed`` is the text with one period left of each run and one space between words.
    Words are runs of anything but ASCII white space. Null and empty texts have no words, no
    runs and an empty collapsed text. Repeated rows each get a row; other columns are not read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text.slices(whole):
                yield _run_batch(batch, least_words, least_periods)

    kind = "struct<start: bigint, length: bigint, period: bigint>"
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(run, f"doc_id bigint, n_words bigint, runs array<{kind}>, strongest {kind}, collapsed string")
