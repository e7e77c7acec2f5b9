"""Number of tokens of a text under byte-pair merges, without producing tokens.

The symbols of a word form a linked list, and a heap holds its neighbouring pairs by merge
rank. The lowest-ranked pair is popped and merged until none is left; each merge makes one
symbol out of two, so the count is the number of symbols at the start less the merges.
Words are counted once per Python worker while they are remembered.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskspark.llm import text

# Words remembered per Python worker, about 170 bytes each.
REMEMBERED = 800_000


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 bytes stand for themselves, the others for characters from 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    other = iter(range(256, 512))
    return [chr(b if b in own else next(other)) for b in range(256)]


class MergeCounter:
    """Counts tokens as the tokenizer file's own library would give them.

    Works for files whose words end at white space and whose model only merges pairs.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        if model["type"] != "BPE" or not model.get("end_of_word_suffix"):
            raise ValueError(f"{path} is not a byte-pair vocabulary with word ends")
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.suffix = model["end_of_word_suffix"]
        self.letters = byte_letters()
        self.library = Tokenizer.from_file(path)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.at_special = regex.compile("|".join(regex.escape(s) for s in self.special)) if self.special else None
        pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(pattern).findall
        self.word_counts: dict[str, int] = {}
        self.counts: dict[str, int] = {}

    def merged(self, symbols: list[str]) -> int:
        """Symbols left after all merges."""
        n = left = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ranks = self.ranks
        heap = [(r, i, a, b) for i, (a, b) in enumerate(zip(symbols, symbols[1:])) if (r := ranks.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != a or j >= n or symbols[j] != b:
                continue  # one of the two was merged meanwhile
            symbols[i], symbols[j] = a + b, ""
            left -= 1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if (r := ranks.get((a + b, symbols[k]))) is not None:
                    heapq.heappush(heap, (r, i, a + b, symbols[k]))
            h = before[i]
            if h >= 0 and (r := ranks.get((symbols[h], a + b))) is not None:
                heapq.heappush(heap, (r, h, symbols[h], a + b))
        return left

    def _word(self, letters: str) -> int:
        """``letters``: a word with a character for each byte."""
        found = self.word_counts.get(letters)
        if found is None:
            found = self.word_counts[letters] = self.merged([*letters[:-1], letters[-1] + self.suffix])
        return found

    def _plain(self, piece: str) -> int:
        if piece.isprintable() and (piece.isascii() or max(piece) < "Ā"):
            letters = self.letters
            return sum(
                self._word(w if w.isascii() else "".join([letters[b] for b in w.encode()])) for w in self.words(piece.lower())
            )
        piece = self.library.normalizer.normalize_str(piece)
        return sum(self._word(w) for w, _ in self.library.pre_tokenizer.pre_tokenize_str(piece))

    def piece(self, piece: str) -> int:
        """Tokens of a text without spaces; special strings in it are one token each."""
        if self.at_special and any(s in piece for s in self.special):
            parts = self.at_special.split(piece)
            return len(parts) - 1 + sum(self._plain(p) for p in parts if p)
        return self._plain(piece)

    def count(self, text: str) -> int:
        counts = self.counts
        if len(counts) + len(self.word_counts) > REMEMBERED:
            counts.clear()
            self.word_counts.clear()
        total = 0
        for piece in text.replace("\n", " ").split(" "):
            n = counts.get(piece)
            if n is None:
                n = counts[piece] = self.piece(piece)
            total += n
        return total


@lru_cache(maxsize=4)
def counter(path: str) -> MergeCounter:
    return MergeCounter(path)


def token_counts(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Columns doc_id, text -> doc_id, n_bytes (UTF-8), n_tokens, over_limit, a row per
    input row. Null texts are empty and have no tokens. Other columns are not read."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text.slices(whole):
                counts = [counter(tokenizer).count(t) if t else 0 for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"]
                )

    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    docs = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint"))
    counted = docs.mapInArrow(run, "doc_id bigint, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > F.lit(limit))
