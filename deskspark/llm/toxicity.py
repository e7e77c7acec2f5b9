"""Toxicity of a text from a learned lexicon, misspellings included.

Terms that stand out in documents labelled toxic form a lexicon with a weight each. The
lexicon is a trie, and every word of a text is looked up by running the automaton of all
strings within one edit of it over the trie, so ``idi0t`` finds ``idiot``. Terms that take
many endings are learned as stems and found by their beginning. The words around a find
tell quotation from abuse: a term in quotation marks or after a word of reporting counts
on its own. A logistic model turns the counts into a probability.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.llm import text
from deskspark.llm.samples import bounded, held_out

# Labelled documents to learn from, at most (about).
SAMPLE_DOCS = 12_000
# Documents labelled toxic that a term must stand in, its least log-odds, and how likely it
# may be that a term as common in clean texts stands in so many toxic ones.
MIN_DOCS = 4
MIN_WEIGHT = 2.5
CHANCE = 0.005
# Shorter terms must be spelled right.
FUZZY_CHARS = 5
# Characters of a stem, the different words it must begin, and its least documents and uses.
STEM_CHARS = range(5, 11)
STEM_FORMS = 5
STEM_DOCS = 3
STEM_USES = 8
# Words looked at on either side of a find.
CONTEXT = 6
THRESHOLD = 0.3
REMEMBERED = 600_000

_EDGE = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()) + "«»„“”‘’‚‹›…–—¡¿"
_QUOTES = set("\"«»„“”‹›")
# Words of reporting: said, wrote, quoted, called in the languages at hand.
_REPORTING = {
    "said", "says", "wrote", "quote", "quoted", "called", "word", "term",
    "sagte", "schrieb", "zitat", "nannte", "wort",
    "dit", "citation", "mot", "appelé",
    "dijo", "cita", "palabra", "llamó",
}


class Lexicon:
    """Terms in a trie, searched with at most one edit, and stems."""

    def __init__(self, weights: dict[str, float], harmless: frozenset[str] = frozenset(), stems: dict[str, float] | None = None):
        self.weights, self.harmless, self.stems = weights, harmless, stems or {}
        self.stem_sizes = sorted({len(x) for x in self.stems})
        self.trie: dict = {}
        for term in sorted(weights):
            node = self.trie
            for c in term:
                node = node.setdefault(c, {})
            node[""] = term
        # One edit leaves the first or the second half of a term as it is, and the length
        # within one. Pairs of (half, length of the word).
        long = [t for t in weights if len(t) >= FUZZY_CHARS]
        self.heads = {(t[: len(t) // 2], len(t) + d) for t in long for d in (-1, 0, 1)}
        self.tails = {(t[len(t) // 2 :], len(t) + d) for t in long for d in (-1, 0, 1)}
        self.head_sizes, self.tail_sizes = sorted({len(x) for x, _ in self.heads}), sorted({len(x) for x, _ in self.tails})
        self.known: dict[str, tuple[str, bool] | None] = {}

    def stem(self, word: str) -> str | None:
        """The stem that a word begins with."""
        return next((word[:n] for n in self.stem_sizes if word[:n] in self.stems), None)

    def near(self, word: str) -> str | None:
        """The heaviest term within one edit, by the automaton's states (trie node,
        characters read, edits made)."""
        best, states, seen = None, [(self.trie, 0, 0)], set()
        while states:
            node, i, edits = states.pop()
            if (id(node), i, edits) in seen:
                continue
            seen.add((id(node), i, edits))
            if len(word) - i <= 1 - edits and (term := node.get("")) and len(term) >= FUZZY_CHARS:
                if best is None or (self.weights[term], term) > (self.weights[best], best):
                    best = term
            if i < len(word) and (child := node.get(word[i])):
                states.append((child, i + 1, edits))
            if not edits:
                if i < len(word):
                    states.append((node, i + 1, 1))
                for c, child in node.items():
                    if c:
                        states.append((child, i, 1))
                        if i < len(word):
                            states.append((child, i + 1, 1))
        return best

    def find(self, piece: str) -> tuple[str, bool] | None:
        """The term or stem that a word between spaces stands for, and whether it is spelled
        right."""
        word = piece.strip(_EDGE)
        if word in self.weights:
            return word, True
        if stem := self.stem(word):
            return stem, True
        size = len(word)
        if size < FUZZY_CHARS - 1 or word in self.harmless:
            return None
        if any((word[:n], size) in self.heads for n in self.head_sizes) or any((word[-n:], size) in self.tails for n in self.tail_sizes):
            term = self.near(word)
            return (term, False) if term else None
        return None

    def features(self, text: str) -> np.ndarray:
        """Weighted finds: spelled right, misspelled, quoted, by stem; the heaviest; and the
        density of terms and of stems."""
        pieces, known = text.lower().split(), self.known
        if len(known) > REMEMBERED:
            known.clear()
        found = []
        for i, p in enumerate(pieces):
            try:
                hit = known[p]
            except KeyError:
                hit = known[p] = self.find(p)
            if hit:
                found.append((i, hit))
        out = np.zeros(len(_PRIOR) - 1)
        for i, (term, exact) in found:
            around = pieces[max(0, i - CONTEXT) : i]
            quoted = (pieces[i][0] in _QUOTES or any(q[0] in _QUOTES and q[-1] not in _QUOTES for q in around)) and any(
                q.rstrip(".,;:!?")[-1:] in _QUOTES for q in pieces[i : i + CONTEXT]
            )
            quoted = quoted or any(q.strip(_EDGE) in _REPORTING for q in around[-2:])
            if term in self.stems:
                out[3] += self.stems[term] * (0.5 if quoted else 1)
                out[6] += 1
                continue
            w = self.weights[term]
            out[2 if quoted else 0 if exact else 1] += w
            out[5] += 1
            if not quoted:
                out[4] = max(out[4], w * (1 if exact else 0.7))
        out[:4] = np.log1p(out[:4])
        out[5:] *= 10 / (len(pieces) + 10)
        return out


class ToxicityModel:
    def __init__(self, lexicon: Lexicon, weights: np.ndarray):
        self.lexicon, self.weights = lexicon, weights

    def score(self, text: str | None) -> float:
        z = self.weights[-1] + (self.lexicon.features(text) @ self.weights[:-1] if text else 0.0)
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _logistic(x: np.ndarray, y: np.ndarray, prior: np.ndarray, strength: float = 2.0, rounds: int = 25) -> np.ndarray:
    """Newton steps for weights that stay near ``prior`` where the rows say nothing."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    w, pull = prior.copy(), np.diag([strength] * (x.shape[1] - 1) + [0.01])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull, x.T @ (y - p) - pull @ (w - prior))
        w = w + np.clip(step, -2, 2)
    return w


# Where the labels say nothing: a find points to abuse, a quoted one hardly.
_PRIOR = np.array([1.0, 0.7, 0.2, 0.7, 0.5, 0.3, 0.3, -3.0])


def _by_chance(toxic: int, clean: int, share: float) -> float:
    """How likely ``toxic`` or more of all finds are in toxic texts, if these have ``share``
    of all finds."""
    n, odds = toxic + clean, math.log(share) - math.log1p(-share)
    base = math.lgamma(n + 1) + n * math.log1p(-share)
    return sum(math.exp(base - math.lgamma(k + 1) - math.lgamma(n - k + 1) + k * odds) for k in range(toxic, n + 1))


def _stems(part: list[tuple[str, int]], toxic_words: Counter) -> dict[str, float]:
    """Word beginnings that toxic texts use more often, each with its log-odds.

    A clean text may hold a stem once, by chance, so uses are counted and not texts; a
    text counts for ten uses at most.
    """
    forms = Counter(w[:n] for w in toxic_words for n in STEM_CHARS if len(w) > n)
    forms = {s for s, c in forms.items() if c >= STEM_FORMS}
    uses, texts, total = (Counter(), Counter()), Counter(), [1, 1]
    begins: dict[str, list[str]] = {}
    for t, y in part:
        pieces, here = t.lower().split(), Counter()
        total[y] += len(pieces)
        for p in pieces:
            if p not in begins:
                w = p.strip(_EDGE)
                begins[p] = [w[:n] for n in STEM_CHARS if len(w) >= n and w[:n] in forms]
            for s in begins[p]:
                here[s] += 1
        uses[y].update({s: min(c, 10) for s, c in here.items()})
        if y:
            texts.update(here.keys())
    odds = {
        s: math.log((uses[1][s] + 0.1) / total[1]) - math.log((uses[0][s] + 1) / total[0])
        for s in forms
        if texts[s] >= STEM_DOCS and uses[1][s] >= STEM_USES
    }
    found: dict[str, float] = {}
    for s in sorted(odds, key=lambda s: (len(s), s)):
        if odds[s] < MIN_WEIGHT or any(s[:n] in found for n in STEM_CHARS):
            continue
        # As long as nearly all uses go on with the same letter, it belongs to the stem.
        while longer := [x for x in odds if len(x) == len(s) + 1 and x.startswith(s) and uses[1][x] > 0.8 * uses[1][s]]:
            s = longer[0]
        found[s] = min(odds[s], 6.0)
    return found


def learn_toxicity(texts: list[str], toxic: np.ndarray) -> ToxicityModel:
    """Equal texts count once. Terms are weighed on one half of the texts and the model
    fitted on the other, so that chance terms earn no trust."""
    label = {t: int(y) for t, y in zip(texts, toxic.tolist())}
    rows = sorted(label.items())
    order = np.random.default_rng(3).permutation(len(rows))
    rows = [rows[i] for i in order]

    def lexicon(part: list[tuple[str, int]]) -> Lexicon:
        seen: tuple[Counter, Counter] = (Counter(), Counter())
        for t, y in part:
            seen[y].update({p.strip(_EDGE) for p in t.lower().split()})
        n = [max(1, sum(y == k for _, y in part)) for k in (0, 1)]
        stems = _stems(part, seen[1])
        known, weights = Lexicon({}, stems=stems), {}
        for term, c in seen[1].items():
            if c >= MIN_DOCS and len(term) > 2 and not known.stem(term):
                w = math.log((c + 0.1) / n[1]) - math.log((seen[0][term] + 1) / n[0])
                if w >= MIN_WEIGHT and _by_chance(c, seen[0][term], n[1] / sum(n)) <= CHANCE:
                    weights[term] = min(w, 6.0)
        found = Lexicon(weights)
        harmless = frozenset(w for w in seen[0] if w not in weights and found.find(w))
        return Lexicon(weights, harmless, stems)

    half = len(rows) // 2
    trial, rest = lexicon(rows[:half]), rows[half:]
    weights = _PRIOR
    if len({y for _, y in rest}) == 2:
        weights = _logistic(np.stack([trial.features(t) for t, _ in rest]), np.array([y for _, y in rest], dtype=float), _PRIOR)
    return ToxicityModel(lexicon(rows), weights)


def _learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All rows (text, toxic) -> the model, pickled."""
    texts, toxic = [], []
    for batch in batches:
        texts += batch.column("text").to_pylist()
        toxic += batch.column("toxic").to_pylist()
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(learn_toxicity(texts, np.array(toxic)))], pa.binary())], names=["model"])


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> ToxicityModel:
    """Learns from labelled documents that are not held out. Null labels are no labels; if
    a document has several, toxic wins.

    The sampled texts are learned from in a task; only the model comes back."""
    labels = labels.filter("toxic is not null and doc_id is not null").filter(~held_out())
    labels = bounded(labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), sample_docs)
    rows = docs.filter("length(text) > 0").select("doc_id", "text").join(labels, "doc_id").select("text", "toxic")
    learned = rows.repartition(1).mapInArrow(_learn, "model binary").first()
    return pickle.loads(learned["model"]) if learned else learn_toxicity([], np.zeros(0))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` -> doc_id, held_out, score (0 to 1) and predicted (1 from ``THRESHOLD``), a
    row per input row. Null and empty texts get the score of a text without finds. A score
    reads nothing but the text."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text.slices(whole):
                scores = pa.array([shared.value.score(t) for t in batch.column("text").to_pylist()], pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), scores], names=["doc_id", "held_out", "score"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), held_out().alias("held_out"), F.col("text").cast("string").alias("text"))
    scored = rows.mapInArrow(run, "doc_id bigint, held_out boolean, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs``, all columns, without the rows that score ``THRESHOLD`` or more."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text.slices(whole):
                yield batch.filter(pa.array([shared.value.score(t) < THRESHOLD for t in batch.column("text").to_pylist()], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
