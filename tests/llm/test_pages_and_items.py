"""Article text of made-up pages, and benchmark items against a search of every place."""

import random
import re

import pyarrow as pa

from deskspark.llm import decontaminate, page_text
from tests.llm.rows import WORDS, document_rows, documents

# A page made up for the tests.
FIRST = "The old bridge, built of pale stone, carried carts, cattle and traders over the river for three hundred years."
SECOND = "When the flood came, the middle arch fell, and the town had to row, wade or wait until the summer was over."
PAGE = f"""<!doctype html><html><head><title>Bridge</title><style>p {{ color: red }}</style></head><body>
<div class="site-header"><a href="/">Home</a> <a href="/news">News</a></div>
<nav><ul><li><a href="/a">First, second, third</a></li></ul></nav>
<div id="story"><h1>Bridges &amp; floods</h1>
<p>{FIRST.replace("old bridge", "old   <b>bridge</b>")}</p><script>var p = "<p>no</p>";</script>
<div class="ad-slot advert">Buy salt, copper and bread today, while it lasts, at the market.</div>
<p>{SECOND}</p><ul><li>Built: 1650</li><li>Lost: 1950</li></ul></div>
<div class="comments"><p>A reader says that this is wrong, all of it, and that the bridge was of wood.</p></div>
<form><p>Subscribe, please, to our letter, which comes weekly, on Sundays, by post.</p></form>
<footer><p>All rights reserved, everywhere, by everyone, for ever and ever, and a day.</p></footer></body></html>"""


def test_article_without_its_surroundings():
    assert page_text.main_text(PAGE).split("\n") == ["Bridges & floods", FIRST, SECOND, "Built: 1650", "Lost: 1950"]


def test_short_parts_of_long_articles():
    for around, part in (("article", "section"), ("main", "div"), ("div", "section"), ("div", 'div class="part"')):
        end = part.split()[0]
        first, last = "".join(f"<p>{FIRST}</p>" for _ in range(60)), f"<h3>After</h3><p>{SECOND}</p>"
        page = f"<body><{around}><{part}>{first}</{end}><{part}>{last}</{end}></{around}></body>"
        assert page_text.main_text(page).split("\n") == [FIRST] * 60 + ["After", SECOND]


def test_wrappers_that_look_like_asides():
    body = PAGE[PAGE.index("<div class=\"site-header") : PAGE.index("</body>")]
    for around in ('form id="aspnetForm"', 'div class="layout has-sidebar"', 'div class="with-comments"', "fieldset", 'div style="visibility:hidden"'):
        for kind in ("div", "article", "main"):
            page = body.replace('<div id="story">', f'<{kind} id="story">').replace("</ul></div>", f"</ul></{kind}>")
            page = f"<body><p>Closed on Sundays.</p><{around}><label>Find</label><button>Go</button>{page}</{around.split()[0]}></body>"
            assert page_text.main_text(page).split("\n") == ["Bridges & floods", FIRST, SECOND, "Built: 1650", "Lost: 1950"], (around, kind)


def test_ids_made_from_headlines_and_formulas_stay():
    prose = "A sentence of the article, long enough to count as prose, with commas. " * 3
    page = f"<body><article><h1>Title</h1><p>{prose}</p><h2 id='related-work'>Related work</h2><p id='share'>{prose}</p><p>So <math><mi>x</mi></math> grows.</p></article></body>"
    got = page_text.main_text(page)
    assert "Related work" in got and got.count("A sentence") == 6 and "So x grows." in got


def test_long_asides_stay_out():
    for aside in ('div class="comments"', 'div class="related"', "footer", "aside"):
        for kind in ("div", "article"):
            others = f"<{kind}><p>{SECOND}</p></{kind}>" * 20
            assert page_text.main_text(f"<body><div><h1>Bridge</h1><p>{FIRST}</p></div><{aside}>{others}</{aside.split()[0]}></body>") == f"Bridge\n{FIRST}"


def test_odd_pages(spark):
    html = [None, "", " ", "<", "<p>", "a &lt; b", f"<p>{FIRST}<p>{SECOND}", "<div>" * 3000 + FIRST, f"<p>{FIRST}</p>" * 5000, "<!-- open", "<a href='x>y'>z</a>"]
    rows = [(i, None, h, "x") for i, h in enumerate(html)] + [(None, "u", PAGE, None), (1, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")
    got = page_text.extract_pages(pages).collect()
    assert len(got) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in got)
    by = {r["page_id"]: r["text"] for r in got}
    assert by[0] == by[1] == by[2] == by[4] == by[9] == ""
    assert by[5] == "a < b" and by[6] == f"{FIRST}\n{SECOND}" and by[7] == FIRST
    assert by[8] == "\n".join([FIRST] * 5000)
    assert page_text.extract_pages(pages.filter("false")).count() == 0


def distance(item: list[str], words: list[str]) -> int:
    """Fewest word edits from the item to any run of the words."""
    row = [0] * (len(words) + 1)
    for i, x in enumerate(item):
        new = [i + 1]
        for j, y in enumerate(words):
            new.append(min(row[j + 1] + 1, new[j] + 1, row[j] + (x != y)))
        row = new
    return min(row)


def test_items_in_documents(spark):
    rng = random.Random(8)
    words = WORDS + [w + x for w in WORDS for x in ("a", "o", "i")]
    items = [[rng.choice(words) for _ in range(rng.randrange(12, 50))] for _ in range(12)]
    rows = []
    for i in range(240):
        held = list(items[i % 12])
        for _ in range(rng.randrange(9)):
            at = rng.randrange(len(held))
            held[at : at + rng.randrange(2)] = [rng.choice(words)] * rng.randrange(2)
        around = [[rng.choice(words) for _ in range(rng.randrange(60))] for _ in range(2)]
        rows.append((i, " ".join(around[0] + held + around[1]).title(), 0, None))
    benchmark = [(i, ", ".join(x), 5) for i, x in enumerate(items)] + [(90, None, 1), (91, "", 1), (92, "the old", 1), (0, ", ".join(items[0]), 5)]
    benchmark = spark.createDataFrame(benchmark, "item_id bigint, text string, doc_id int")
    want = set()
    for doc_id, text, *_ in rows:
        plain = re.findall(r"[a-z]+", text.lower())
        want |= {(doc_id, i) for i, x in [*enumerate(items), (92, ["the", "old"])] if distance(x, plain) <= decontaminate.allowed_edits(len(x))}
    got = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_items(documents(spark, rows), benchmark).collect()}
    assert got <= want and len(got) >= 0.95 * len(want) and 60 < len(want) < 240

    docs = documents(spark, rows + [(None, rows[0][1], 0, None), (500, None, 0, None), (501, "", 0, None)])
    kept = decontaminate.drop_leaks(docs, benchmark)
    leaked = {d for d, _ in got}
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows if r[0] not in leaked} | {None, 500, 501}


def test_long_items_with_many_edits():
    rng = random.Random(5)
    for size in (50, 200, 500):
        items = [[f"w{rng.randrange(3000)}" for _ in range(size)] for _ in range(150)]
        copies = [list(x) for x in items]
        for x in copies:
            for at in rng.sample(range(size), decontaminate.allowed_edits(size)):
                x[at] = f"new{rng.randrange(10**9)}"
        found = decontaminate.Items(list(range(150)), [" ".join(x) for x in items]).search(pa.array([" ".join(x) for x in copies]))
        assert len({(row, item) for row, item, *_ in found if row == item}) >= 0.96 * 150


def test_short_items_and_texts_without_spaces():
    items = decontaminate.Items([7, 8, 9, 10], ["Copper salt!", "photosynthesis", "古い橋は石で造られ、川を渡る人々を三百年のあいだ支えた。", "石橋"])
    docs = ["Bread, copper: salt and salt", "salt copper", "Why photosynthesis?", "昔々古い橋は石で造られ川を渡る人々を二百年のあいだ支えたという", "copper", "salt", "石橋と橋石", None, ""]
    found = sorted((row, items.ids[i], first, edits) for row, i, first, edits in items.search(pa.array(docs)))
    assert found == [(0, 7, 1, 0), (2, 8, 1, 0), (3, 9, 2, 1), (6, 10, 0, 0)]


def test_no_items_and_no_documents(spark):
    benchmark = spark.createDataFrame([(1, " ".join(WORDS))], "item_id bigint, text string")
    assert decontaminate.find_items(documents(spark, []), benchmark).count() == 0
    assert decontaminate.drop_leaks(documents(spark), benchmark.filter("false")).count() == len(document_rows())
