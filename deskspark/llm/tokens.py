"""Token ids of whole texts from a tokenizer file, with a memory of pieces.

A byte-level tokenizer first cuts a text into words, runs of digits, runs of signs and white
space, and never joins ids across these cuts. The cuts that bytes alone show are made here
with numpy, over many texts at once. Only pieces not seen before go through the tokenizer;
the ids are those of the whole text.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa

from deskspark.llm import text

# Pieces and ids remembered per Python worker.
REMEMBERED = 1_000_000
REMEMBERED_IDS = 16_000_000
# End-of-document id after every text.
END_ID = 0

_GAP = re.compile(r"(?<=\S) (?=\S)")
_WIDE = re.compile(r" \s* ")

_ALNUM = np.zeros(256, dtype=bool)
_ALNUM[48:58] = _ALNUM[65:91] = _ALNUM[97:123] = True
_ENDING = np.zeros(256, dtype=bool)
_ENDING[np.frombuffer(b".,:;!?)]}#*$%&|-\"", dtype=np.uint8)] = True
_VISIBLE = np.zeros(256, dtype=bool)
_VISIBLE[33:127] = True
# First bytes of characters that are never white space.
_OPENING = _VISIBLE.copy()
_OPENING[0xC3:0xE1] = _OPENING[0xE4:0xF5] = True


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pieces(text: str) -> list[str]:
    """Parts of a text that are tokenized on their own: the first as it is, every other
    with one space before it."""
    if text.endswith(" ") or _WIDE.search(text):
        return _GAP.split(text)
    return text.split(" ")


def _cuts(data: np.ndarray) -> np.ndarray:
    """Where the tokenizer always cuts, as a flag per byte: before a space that leads a word or sign, before
    signs after a letter or digit, and on both sides of a single line break."""
    before, here = data[:-1], data[1:]
    # Letters from U+00C0 to U+00FF; two signs among them are left out.
    latin = np.zeros(len(before), dtype=bool)
    latin[1:] = (before[:-1] == 0xC3) & (before[1:] != 0x97) & (before[1:] != 0xB7)
    opens = np.append(_OPENING[here[1:]], False)
    out = np.zeros(len(data), dtype=bool)
    cut = out[1:]
    cut |= (here == 32) & opens
    cut |= _ENDING[here] & (_ALNUM[before] | latin)
    broken = (here == 10) & (_VISIBLE[before] | latin)
    cut |= broken
    cut[1:] |= broken[:-1] & opens[:-1]
    return out


class PieceEncoder:
    """Ids of texts; remembers those of every piece."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        # Sorted hashes of pieces; where the ids of each start in the pool, and their number.
        self.keys = np.zeros(0, dtype=np.uint64)
        self.at = self.size = np.zeros(0, dtype=np.int64)
        self.pool = np.zeros(1 << 20, dtype="<u4")
        self.used = 0

    def _ids(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and the number of each. One call for all without special
        strings: a special string between two pieces keeps them apart, and its id marks the
        borders in the result."""
        if self.special and not any(s in p for p in pieces for s in self.special if len(p) >= len(s)):
            mark = self.special[0].decode()
            encoded = self.tokenizer.encode_batch_fast([mark.join(p.decode() for p in pieces)], add_special_tokens=False)[0].ids
            ids = np.array(encoded, dtype="<u4")
            borders = ids == self.tokenizer.token_to_id(mark)
            cuts = np.flatnonzero(borders)
            return ids[~borders], np.diff(np.concatenate([[-1], cuts, [len(ids)]])) - 1
        every = [self.tokenizer.encode(p.decode(), add_special_tokens=False).ids for p in pieces]
        return np.array([i for ids in every for i in ids], dtype="<u4"), np.array([len(ids) for ids in every], dtype=np.int64)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        ids, size = self._ids(pieces)
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used : self.used + len(ids)] = ids
        at = self.used + np.cumsum(size) - size
        self.used += len(ids)
        places = np.searchsorted(self.keys, hashes)
        self.keys = np.insert(self.keys, places, hashes)
        self.at, self.size = np.insert(self.at, places, at), np.insert(self.size, places, size)

    def _with_special(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows in which a special string stands."""
        joined, found = data.tobytes(), []
        for s in self.special:
            at = joined.find(s)
            while at >= 0:
                found.append(at)
                at = joined.find(s, at + 1)
        return np.unique(np.searchsorted(offsets, np.array(found, dtype=np.int64), side="right") - 1)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text starts in them (with the end of
        the last). Null texts are empty; special strings in a text become their own ids."""
        data, offsets = text.text_bytes(column)
        if not len(data):
            return np.zeros(0, dtype="<u4"), offsets
        if len(self.keys) > REMEMBERED or self.used > REMEMBERED_IDS:
            self._forget()
        cuts = _cuts(data)
        for row in self._with_special(data, offsets).tolist():
            cuts[offsets[row] : offsets[row + 1]] = False
        cuts[offsets[:-1][offsets[1:] > offsets[:-1]]] = True
        starts = np.flatnonzero(cuts)
        ends = np.append(starts[1:], len(data))
        distinct, first, which = np.unique(text.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.keys, distinct), max(len(self.keys) - 1, 0))
        new = np.flatnonzero(self.keys[place] != distinct) if len(self.keys) else np.arange(len(distinct))
        if len(new):
            joined = data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._learn(distinct[new], [joined[a:b] for a, b in spans])
            place = np.searchsorted(self.keys, distinct)
        at, size = self.at[place][which], self.size[place][which]
        total = np.concatenate([[0], np.cumsum(size)])
        ids = self.pool[np.arange(total[-1]) + np.repeat(at - total[:-1], size)]
        return ids, total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=4)
def encoder(path: str) -> PieceEncoder:
    """One encoder per file and Python worker; its memory serves all later tasks."""
    return PieceEncoder(path)
