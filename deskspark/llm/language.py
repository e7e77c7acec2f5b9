"""Language of a text by a recurrent network over its bytes.

A gated recurrent layer reads the UTF-8 bytes forwards and another one backwards; at every
byte both states give a probability per language, and a document's probabilities are the
mean over all its bytes. Long texts are cut into stretches of ``STRETCH`` bytes that are
read side by side, so every byte is labelled and memory stays bounded. The network is
trained here, with numpy, by backpropagation through time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.llm import text
from deskspark.llm.samples import bounded_by_value, held_out

STRETCH = 64
HIDDEN = 8
# Labelled documents to learn from, at most (about); of each, one stretch of characters.
SAMPLE_DOCS = 6000
SAMPLE_CHARS = 400
STEPS = 350
UNDETERMINED = "und"

_LETTER = re.compile(r"[^\W\d_]")


def has_letter(said: str) -> bool:
    """Whether a text holds a letter; fractions and numbers in circles are none."""
    return any(m.group().isalpha() for m in _LETTER.finditer(said))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class ByteReader:
    """One direction: gates and candidate from a table row per byte and the last state."""

    def __init__(self, rng: np.random.Generator):
        self.table = rng.normal(0, 0.3, (256, 3 * HIDDEN)).astype(np.float32)
        self.gates = rng.normal(0, 0.3, (HIDDEN, 2 * HIDDEN)).astype(np.float32)
        self.cand = rng.normal(0, 0.3, (HIDDEN, HIDDEN)).astype(np.float32)

    def params(self) -> list[np.ndarray]:
        return [self.table, self.gates, self.cand]

    def forward(self, steps: np.ndarray, keep: list | None = None) -> np.ndarray:
        """``steps``: time x stretches of bytes -> states, time x stretches x HIDDEN."""
        h = np.zeros((steps.shape[1], HIDDEN), dtype=np.float32)
        out = np.empty((*steps.shape, HIDDEN), dtype=np.float32)
        for t, byte in enumerate(steps):
            x = self.table.take(byte, axis=0)
            g = _sigmoid(x[:, : 2 * HIDDEN] + h @ self.gates)
            reset, new = g[:, :HIDDEN], g[:, HIDDEN:]
            c = np.tanh(x[:, 2 * HIDDEN :] + (reset * h) @ self.cand)
            if keep is not None:
                keep.append((byte, h, reset, new, c))
            h = h + new * (c - h)
            out[t] = h
        return out

    def backward(self, kept: list, grad: np.ndarray) -> list[np.ndarray]:
        """Gradients of ``params`` from those of the states."""
        d_table, d_gates, d_cand = (np.zeros_like(p) for p in self.params())
        dh = np.zeros_like(grad[0])
        for t in range(len(kept) - 1, -1, -1):
            byte, h, reset, new, c = kept[t]
            dh = dh + grad[t]
            dc = dh * new * (1 - c * c)
            d_in = dc @ self.cand.T
            dg = np.concatenate([d_in * h * reset * (1 - reset), dh * (c - h) * new * (1 - new)], axis=1)
            d_cand += (reset * h).T @ dc
            d_gates += h.T @ dg
            np.add.at(d_table, byte, np.concatenate([dg, dc], axis=1))
            dh = dh * (1 - new) + d_in * reset + dg @ self.gates.T
        return [d_table, d_gates, d_cand]


class LanguageModel:
    def __init__(self, labels: list[str], seed: int = 11):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.ahead, self.back = ByteReader(rng), ByteReader(rng)
        self.out = rng.normal(0, 0.3, (2 * HIDDEN, len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), dtype=np.float32)

    def params(self) -> list[np.ndarray]:
        return [*self.ahead.params(), *self.back.params(), self.out, self.bias]

    def probabilities(self, steps: np.ndarray, keep: tuple[list, list] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Per byte: probability of each language, and both states."""
        a, b = keep or (None, None)
        states = np.concatenate([self.ahead.forward(steps, a), self.back.forward(steps[::-1], b)[::-1]], axis=2)
        p = np.exp(states @ self.out + self.bias)
        return p / p.sum(axis=2, keepdims=True), states

    def fit(self, texts: list[bytes], truth: np.ndarray, steps: int = STEPS, batch: int = 192, seed: int = 5) -> LanguageModel:
        """Cross-entropy at every byte of random stretches, languages drawn equally often."""
        rng = np.random.default_rng(seed)
        by = [np.flatnonzero(truth == k) for k in range(len(self.labels))]
        m, v = ([np.zeros_like(p) for p in self.params()] for _ in range(2))
        for step in range(1, steps + 1):
            y = rng.integers(0, len(by), batch)
            data = np.zeros((STRETCH // 2, batch), dtype=np.uint8)
            for j, k in enumerate(y.tolist()):
                source = texts[by[k][rng.integers(len(by[k]))]]
                at = rng.integers(max(1, len(source) - len(data)))
                piece = np.frombuffer(source, dtype=np.uint8)[at : at + len(data)]
                data[: len(piece), j] = piece
            real = (data > 0).astype(np.float32)[:, :, None]
            keep: tuple[list, list] = ([], [])
            p, states = self.probabilities(data, keep)
            p[:, np.arange(batch), y] -= 1
            d = p * real / real.sum()
            ds = d @ self.out.T
            grads = [
                *self.ahead.backward(keep[0], ds[:, :, :HIDDEN]),
                *self.back.backward(keep[1], ds[::-1, :, HIDDEN:]),
                np.einsum("tbh,tbk->hk", states, d),
                d.sum(axis=(0, 1)),
            ]
            rate = 0.02 * (1 - step / (steps + 1))
            for param, g, a, b in zip(self.params(), grads, m, v):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                param -= rate * (a / (1 - 0.9**step)) / (np.sqrt(b / (1 - 0.99**step)) + 1e-8)
        return self

    def predict(self, column: pa.Array) -> np.ndarray:
        """Mean probabilities per text; zeros for an empty one."""
        data, offsets = text.text_bytes(column)
        size = np.diff(offsets)
        count = -(-size // STRETCH)
        row = np.repeat(np.arange(len(size)), count)
        start = offsets[row] + (np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)) * STRETCH
        length = np.minimum(offsets[row + 1] - start, STRETCH)
        total = np.zeros((len(size), len(self.labels)))
        # Stretches of like length are read together, so padding is rare; a padded byte is
        # left out of the mean.
        order = np.argsort(length, kind="stable")
        for part in np.array_split(order, len(order) // 4096 + 1):
            if len(part):
                cells = np.arange(int(length[part].max()))[:, None]
                real = cells < length[part]
                steps = np.where(real, data[np.minimum(start[part] + cells, len(data) - 1)], 0)
                p, _ = self.probabilities(steps)
                np.add.at(total, row[part], np.einsum("tbk,tb->bk", p, real.astype(np.float32)))
        return total / np.maximum(size, 1)[:, None]


def train_language_model(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel | None:
    """Learns the values of ``lang`` from documents that are not held out, rare ones too;
    None if there are none with text."""
    rows = docs.filter(~held_out()).filter("lang is not null and length(text) > 0")
    place = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - SAMPLE_CHARS, F.lit(1))).cast("int") + 1
    picked = bounded_by_value(rows, sample_docs, "lang").select(F.expr("cast(lang as string)").alias("lang"), F.substring("text", place, F.lit(SAMPLE_CHARS)).alias("text"))
    found = sorted((r["lang"], r["text"]) for r in picked.collect() if has_letter(r["text"]))
    labels = sorted({lang for lang, _ in found})
    if not labels:
        return None
    truth = np.array([labels.index(lang) for lang, _ in found])
    return LanguageModel(labels).fit([t.encode() for _, t in found], truth)


def detect_languages(docs: DataFrame, model: LanguageModel | None = None) -> DataFrame:
    """Columns doc_id, text, lang -> a row per input row: doc_id, held_out, lang_pred and
    score (the probability of lang_pred).

    Without a ``model``, one is trained on these documents. Null texts and texts without a
    letter are ``und`` with score 0, as is everything if there is nothing to learn from.
    A prediction reads nothing but the text.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"), "lang")
    model = model or train_language_model(docs)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text.slices(whole):
                column, net = batch.column("text"), shared.value
                p = net.predict(column) if net else np.zeros((len(column), 1))
                names = net.labels if net else [UNDETERMINED]
                known = [bool(net and t and has_letter(t)) for t in column.to_pylist()]
                best = p.argmax(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        batch.column("held_out"),
                        pa.array([names[b] if k else UNDETERMINED for b, k in zip(best.tolist(), known)]),
                        pa.array(np.where(known, np.clip(p.max(axis=1), 0, 1), 0.0)),
                    ],
                    names=["doc_id", "held_out", "lang_pred", "score"],
                )

    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return rows.mapInArrow(run, "doc_id bigint, held_out boolean, lang_pred string, score double")
