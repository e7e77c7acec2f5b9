"""Small tables made up for the tests, odd rows included."""

import random

WORDS = "river stone bright morning under the old bridge walked slowly toward market where traders sold bread salt and copper".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "", ",", "s"]) for _ in range(n))


def edited(text: str, seed: int, n: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n):
        words[rng.randrange(len(words))] = f"new{rng.randrange(1000)}"
    return " ".join(words)


def odd_texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, non-ASCII and very long texts."""
    return [None, "", " \n\t ", "a", "a b", "A  b", "a b c", "É à 中文 ß", "x" * 5000, "same same " * 300, "a\x1cb   c　d", "\n\n one line\n\none line\n", prose(1, 20_000)]


def document_rows() -> list[tuple]:
    """doc_id, text, and two more columns whose names clash with the operators' own."""
    texts = odd_texts()
    base = [prose(s, 120) for s in range(12)]
    texts += base + base[:4] + [t.upper() for t in base[:2]]
    texts += [edited(base[i % 3], i, i % 7) for i in range(40)]
    rows = [(i, t, i % 3, "en") for i, t in enumerate(texts)]
    return rows + [rows[15], rows[0], (None, base[5], 1, None), (20, base[7], 1, None)]


def documents(spark, rows=None):
    return spark.createDataFrame(document_rows() if rows is None else rows, "doc_id bigint, text string, score int, lang string")
