"""Counts, hashes and files against plain versions of the same definitions."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from deskspark.llm import licenses, merge_counts, packing, quality, token_files
from deskspark.llm.tokens import PieceEncoder, tokenizer_path
from tests.llm.rows import document_rows, documents, odd_texts

SPACED = r"[^\x20\x09-\x0D]+"
STRANGE = [" a", "a  b", "a \n b\n  c ", "<|endoftext|> a<|startoftext|>B", "ΑΣ ΌΣ", "don't I'LL 12½²", "a    \nb", "İ ﬁ é"]


def sort_key(row):
    return str(tuple(row))


def test_quality_counts(spark):
    def plain(doc_id, text):
        words = re.findall(SPACED, text or "")
        lines = [x for x in (text or "").split("\n") if re.search(SPACED, x)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count, marked = Counter(windows), set()
        for i, w in enumerate(windows):
            if count[w] > 1:
                marked |= {i, i + 1, i + 2}
        failed = len(words) < 50 or 100 * len(marked) > 50 * len(words)
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        return doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(marked), failed

    rows = document_rows() + [(900, "# a | b & c <x>\n" * 3, 0, None)]
    got = quality.quality_report(documents(spark, rows)).collect()
    assert sorted((tuple(r)[:7] for r in got), key=str) == sorted((plain(r[0], r[1]) for r in rows), key=str)
    assert not any(r["kept"] and r["base_failed"] for r in got)
    assert all((r["failed_rule"] is None) == r["kept"] for r in got)
    kept = quality.keep_good(documents(spark, rows))
    assert kept.columns == ["doc_id", "text", "score", "lang"]
    assert sorted(r["doc_id"] or -1 for r in kept.collect()) == sorted(r["doc_id"] or -1 for r in got if r["kept"])


def test_rule_order_does_not_change_verdicts():
    import pyarrow as pa

    column = pa.array([r[1] for r in document_rows()])
    one = quality.cascade(quality.Texts(column), quality.RULES) < 0
    other = quality.cascade(quality.Texts(column), quality.RULES[::-1]) < 0
    assert (one == other).all() and one.any() and not one.all()


def test_license_places(spark):
    phrases = {k.split(): v for k, v in ()} or [(k.split(), v) for k, v in licenses.PHRASES.items()]
    # Licence lines placed in made-up texts.
    lines = [
        "Released under the MIT License. Also CC-BY-NC, cc by nc 4.0; under the mit license",
        "Licensed under the Apache License, Version 2.0",
        "under the mit licenses",
        "cc by nc " * 50,
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this fine software and associated documentation files",
    ]
    rows = document_rows() + [(1000 + i, t, 0, None) for i, t in enumerate(lines)]

    def plain(doc_id, text):
        low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
        found = [(i, v) for i in range(len(words)) for p, v in phrases if words[i : i + len(p)] == p]
        at = [i for i, _ in found]
        return doc_id, len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({v for _, v in found}))

    got = licenses.scan_licenses(documents(spark, rows)).collect()
    assert sorted((tuple(r)[:6] for r in got), key=str) == sorted((plain(r[0], r[1]) for r in rows), key=str)
    by = {r["doc_id"]: r for r in got}
    assert by[1004]["labels"] == "mit" and by[1004]["base_labels"] == "" and 0.6 <= by[1004]["score"] < 1
    assert by[1004]["spans"][0]["first_word"] == 0
    assert all(0 <= r["score"] <= 1 for r in got)


def test_license_bodies_without_their_first_sentence(spark):
    mit = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT."""
    liable = """ IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
    bsd = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
        LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""
    lgpl = "You should have received a copy of the GNU Lesser General Public License along with this library; if not, write to us."
    texts = [mit, mit + liable.replace("AUTHORS", "AUTHORS OR COPYRIGHT HOLDERS"), mit + liable, bsd, lgpl]
    got = licenses.scan_licenses(documents(spark, [(i, f"Some words. {t}", 0, None) for i, t in enumerate(texts)])).collect()
    assert [r["labels"] for r in sorted(got, key=lambda r: r["doc_id"])] == ["mit", "mit", "unlicense", "bsd", "lgpl"]


def test_token_counts_match_the_library(spark):
    from tokenizers import Tokenizer

    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rows = document_rows() + [(500 + i, t, 0, None) for i, t in enumerate(STRANGE)]
    got = merge_counts.token_counts(documents(spark, rows), path, limit=100).collect()
    want = []
    for doc_id, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((doc_id, len((text or "").encode()), n, n > 100))
    assert sorted(got, key=sort_key) == sorted(want, key=sort_key)


def test_piece_encoder_matches_the_library():
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(5)
    signs = [" ", " ", " ", "\n", "\t", ".", ",", "'", "s", "a", "é", "×", "7", "½", "-", '"', "\u00a0", "\u3000", "\u2003", "\x1c", "\x85", "中", "“", "<|endoftext|>"]
    texts = [t or "" for t in odd_texts()] + STRANGE + ["".join(rng.choice(signs[: 24 - i % 2]) for _ in range(rng.randint(1, 25))) for i in range(5000)]
    encoder = PieceEncoder(path)
    for part in (texts, texts[::-1], ["", ""], []):
        ids, first = encoder.encode(pa.array(part, pa.string()))
        for i, text in enumerate(part):
            assert ids[first[i] : first[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids


def test_token_files_round_trip(spark, monkeypatch):
    from tokenizers import Tokenizer

    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [r for r in document_rows() if r[0] is not None]
    got = token_files.token_file_index(documents(spark, rows), path).orderBy("start").collect()
    ids = {}
    for doc_id, text, *_ in rows:
        x = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        ids.setdefault(doc_id, []).append((len(x), zlib.crc32(x.tobytes())))
    assert [r["doc_id"] for r in got] == sorted(r[0] for r in rows)
    at = 0
    for r in got:
        assert r["start"] == at and (r["n_tokens"], r["ids_crc32"]) in ids[r["doc_id"]]
        at += r["n_tokens"]


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_token_code_random_access(n):
    ids = np.random.default_rng(n).choice([0, 255, 256, 50_256, 65_536, 2**32 - 1], n).astype(np.uint32)
    code = token_files.TokenCode(token_files.pack(ids))
    assert code.all().tolist() == ids.tolist() == [code[i] for i in range(len(code))]
    with pytest.raises(IndexError):
        code[n]


def test_packing_places_every_token_once(spark):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    rows = document_rows()
    got = packing.pack_documents(documents(spark, rows), path, lengths=(64, 256, 1024)).collect()
    want = Counter()
    for doc_id, text, *_ in rows:
        want[doc_id] += packing.sizer(path).encode(text or "").__len__() + 1
    placed, sequences = Counter(), {}
    for r in got:
        placed[r["doc_id"]] += r["n_tokens"]
        sequences.setdefault((r["sequence_id"], r["capacity"]), []).append((r["position"], r["n_tokens"]))
    assert placed == want
    assert len({s for s, _ in sequences}) == len(sequences)
    for (_, capacity), parts in sequences.items():
        at = 0
        for position, n in sorted(parts):
            assert position == at
            at += n
        assert at <= capacity and (capacity == 64 or at > {256: 64, 1024: 256}[capacity])


def test_packing_wastes_little():
    sizes = np.random.default_rng(0).integers(1, 3000, 20_000)
    where, _, capacity = packing.pack(sizes)
    assert (np.bincount(where, weights=sizes) <= capacity).all()
    assert sizes.sum() > 0.99 * capacity.sum()


def test_packing_mixes_lengths_where_one_wastes_more():
    # Two documents of 2,900 leave much of 8,192 empty; one nearly fills 3,000.
    sizes = np.random.default_rng(1).permutation([2900] * 300 + [5100] * 200 + [3050] * 200)
    mixed, alone = packing.pack(sizes, (3000, 5200, 8192)), packing.pack(sizes, (8192,))
    used = Counter(mixed[2].tolist())
    assert used[3000] and used[8192]
    assert (np.bincount(mixed[0], weights=sizes) <= mixed[2]).all()
    assert mixed[2].sum() < 0.9 * alone[2].sum()


def test_expected_fill_is_that_of_taking_the_longest_that_fits():
    rng = np.random.default_rng(2)
    for _ in range(200):
        rest = rng.integers(1, 60, rng.integers(0, 12)).tolist()
        counts = np.bincount(rest, minlength=61).tolist()
        held = size = int(rng.integers(1, 100))
        for s in sorted(rest, reverse=True):
            held += s if held + s <= 100 else 0
        assert packing.expected_fill(size, 100, counts, sum(1 << s for s, n in enumerate(counts) if n)) == held


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert quality.quality_report(empty).count() == 0
    assert licenses.scan_licenses(empty).count() == 0
    assert merge_counts.token_counts(empty, tokenizer_path("word_bpe_49k.json")).count() == 0
    assert token_files.token_file_index(empty, tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert packing.pack_documents(empty, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")).count() == 0
