"""Quality rules as a short-circuit cascade.

A document is kept if no rule rejects it, so the rules can run in any order. Their cost
and the share they reject are measured on a small sample, and the rule with the most
rejections per second goes first; later rules only see what is still alive, and measure
only what they need there.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.llm import text

# Documents on which the order of the rules is measured; it never changes a verdict.
SAMPLE_DOCS = 500
WINDOW = 3

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[np.frombuffer(b"[#*$%&|<>]", dtype=np.uint8)[1:-1]] = True
_SHOUT = np.zeros(256, dtype=bool)
_SHOUT[ord("!")] = True


def _per_row(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])


def _count_words(column: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = text.text_bytes(column)
    inside = text.SPACED[data]
    begin = inside.copy()
    begin[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[1:] > offsets[:-1]]
    begin[heads] = inside[heads]
    return {"n_words": _per_row(begin, offsets), "word_chars": _per_row(inside & (data & 0xC0 != 0x80), offsets)}


def _count_symbols(column: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = text.text_bytes(column)
    return {"n_symbols": _per_row(_SYMBOL[data], offsets), "n_shouts": _per_row(_SHOUT[data], offsets)}


def _count_lines(column: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = text.text_bytes(column)
    lines = text.Runs(data, offsets, data != 10)
    seen = np.concatenate([[0], np.cumsum(text.SPACED[data])])
    full = seen[lines.ends] > seen[lines.starts]
    row = np.repeat(np.arange(len(column)), np.diff(lines.first))[full]
    order = np.lexsort((lines.hashes[full], row))
    row, h = row[order], lines.hashes[full][order]
    again = (row[1:] == row[:-1]) & (h[1:] == h[:-1])
    return {"n_lines": np.bincount(row, minlength=len(column)), "n_dup_lines": np.bincount(row[1:][again], minlength=len(column))}


def _count_repeats(column: pa.Array) -> dict[str, np.ndarray]:
    w = text.words(column, text.SPACED, lower=False)
    out = np.zeros(len(column), dtype=np.int64)
    for i, (a, b) in enumerate(zip(w.first[:-1].tolist(), w.first[1:].tolist())):
        if b - a > WINDOW:
            grams = text.grams(w.hashes[a:b], WINDOW)
            order = np.argsort(grams)
            same = grams[order][1:] == grams[order][:-1]
            if same.any():
                again = np.concatenate([order[1:][same], order[:-1][same]])
                marked = np.zeros(b - a, dtype=bool)
                for j in range(WINDOW):
                    marked[again + j] = True
                out[i] = marked.sum()
    return {"n_repeat_words": out}


_MEASURES: dict[str, Callable[[pa.Array], dict[str, np.ndarray]]] = {
    "n_words": _count_words,
    "word_chars": _count_words,
    "n_symbols": _count_symbols,
    "n_shouts": _count_symbols,
    "n_lines": _count_lines,
    "n_dup_lines": _count_lines,
    "n_repeat_words": _count_repeats,
}


class Texts:
    """Texts whose counts are taken when, and only for the rows where, they are asked for."""

    def __init__(self, column: pa.Array):
        self.column = column
        self.done: dict[str, np.ndarray] = {}
        self.known: dict[str, np.ndarray] = {}

    def get(self, name: str, rows: np.ndarray) -> np.ndarray:
        known = self.known.get(name)
        missing = rows if known is None else rows[~known[rows]]
        if len(missing):
            for key, values in _MEASURES[name](self.column.take(pa.array(missing))).items():
                self.done.setdefault(key, np.zeros(len(self.column), dtype=np.int64))[missing] = values
                self.known.setdefault(key, np.zeros(len(self.column), dtype=bool))[missing] = True
        return self.done[name][rows]


@dataclass(frozen=True)
class Rule:
    """``rejects(texts, rows)`` flags those of ``rows`` that the rule turns down."""

    name: str
    rejects: Callable[[Texts, np.ndarray], np.ndarray]


# The first two are the base rules.
RULES = (
    Rule("few_words", lambda t, r: t.get("n_words", r) < 50),
    Rule("repeated_windows", lambda t, r: 100 * t.get("n_repeat_words", r) > 50 * t.get("n_words", r)),
    Rule("symbols", lambda t, r: 10 * t.get("n_symbols", r) > 3 * t.get("n_words", r)),
    Rule("shouting", lambda t, r: 10 * t.get("n_shouts", r) > 3 * t.get("n_words", r)),
    Rule("repeated_lines", lambda t, r: 2 * t.get("n_dup_lines", r) > t.get("n_lines", r)),
)
BASE_RULES = RULES[:2]


def order_rules(column: pa.Array, rules: tuple[Rule, ...] = RULES) -> tuple[Rule, ...]:
    """The rules by rejections per second on a sample of texts."""
    rows = np.arange(len(column))
    if not len(rows):
        return rules
    gain = {}
    for rule in rules:
        started = time.perf_counter()
        rejected = int(rule.rejects(Texts(column), rows).sum())
        gain[rule.name] = (rejected + 0.5) / (time.perf_counter() - started + 1e-6)
    return tuple(sorted(rules, key=lambda r: -gain[r.name]))


def cascade(texts: Texts, rules: tuple[Rule, ...]) -> np.ndarray:
    """The position in ``rules`` of the rule that rejected each text, or -1."""
    by = np.full(len(texts.column), -1)
    alive = np.arange(len(by))
    for i, rule in enumerate(rules):
        rejected = rule.rejects(texts, alive)
        by[alive[rejected]] = i
        alive = alive[~rejected]
    return by


def _ordered(docs: DataFrame, rules: tuple[Rule, ...]) -> tuple[Rule, ...]:
    sample = docs.select(F.col("text").cast("string").alias("text")).limit(SAMPLE_DOCS).toArrow()
    return order_rules(sample.column("text").combine_chunks(), rules)


def quality_report(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Columns doc_id, text -> a row per input row with n_words, word_chars, n_symbols,
    n_dup_lines, n_repeat_words, base_failed, kept and failed_rule (null if kept).

    Words are runs of anything but ASCII white space. Null and empty texts have no words
    and fail. All counts are exact and over the whole text; the cascade reads the counts
    already taken. Other columns are not read.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ordered = _ordered(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text.slices(whole):
                texts, rows = Texts(batch.column("text")), np.arange(batch.num_rows)
                columns = [pa.array(texts.get(c, rows), pa.int64()) for c in counts]
                base = np.logical_or.reduce([r.rejects(texts, rows) for r in BASE_RULES])
                by = cascade(texts, ordered)
                names = pa.array([ordered[i].name if i >= 0 else None for i in by.tolist()], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *columns, pa.array(base), pa.array(~base & (by < 0)), names],
                    names=["doc_id", *counts, "base_failed", "kept", "failed_rule"],
                )

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return docs.mapInArrow(
        run, f"doc_id bigint, {', '.join(c + ' bigint' for c in counts)}, base_failed boolean, kept boolean, failed_rule string"
    )


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs``, all columns, without the rows that a rule rejects."""
    ordered = _ordered(docs, rules)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text.slices(whole):
                yield batch.filter(pc.equal(pa.array(cascade(Texts(batch.column("text")), ordered)), -1))

    return docs.mapInArrow(run, docs.schema)
