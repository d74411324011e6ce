"""Operators that read each row once: benchmark windows, licences, page texts and URL rules."""

import re

import pytest
from pyspark.sql import functions as F

from courtstats.llm import decontamination, licenses, url_rules, webtext

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_hits(text, items, width=10):
    words, hit, named = lowered(text), set(), set()
    for item, body in items:
        own = lowered(body)
        n = min(width, len(own))
        runs = {tuple(own[i : i + n]) for i in range(len(own) - n + 1)} if n else set()
        for i in range(len(words) - n + 1 if n else 0):
            if tuple(words[i : i + n]) in runs:
                hit |= set(range(i, i + n))
                named |= {str(item)} if item is not None else set()
    return len(words), sorted(hit), sorted(named)


LONG = "The quick brown Fox jumps over 13 lazy dogs near the old mill on Sunday."
ITEMS = [(3, LONG), (20, "Zürich ist schön"), (100, "one"), (7, None), (8, " .. "), (None, "secret ingredient"), (3, LONG)]
TEXTS = [
    None,
    "",
    "nothing here",
    f"before {LONG} after",
    LONG.upper().replace(" ", " -- "),
    "quick brown fox jumps over 13 lazy dogs near the",
    "quick brown fox jumps over 13 lazy dogs near",
    "in zürich ist schön; ZÜRICH IST SCHÖN",
    "one one two secret-ingredient",
    f"{LONG} {LONG} " * 3000,
]


@pytest.mark.parametrize("most", [500_000, 3])
def test_benchmark_hits_match_a_plain_search(spark, most):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    texts = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id bigint, text string, n_words int")
    hits = decontamination.benchmark_hits(items, most=most)
    got = [tuple(r["h"]) for r in texts.select("doc_id", hits.alias("h")).orderBy("doc_id").collect()]
    assert got == [plain_hits(t, ITEMS) for t in TEXTS]


def test_clean_documents_stay_as_they_are(spark):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id bigint, text string")
    kept = {r["doc_id"]: r["text"] for r in decontamination.clean_documents(texts, items).collect()}
    assert kept == {i: TEXTS[i] for i in (0, 1, 2, 6)}
    assert decontamination.clean_documents(texts, items.limit(0)).count() == len(TEXTS)


def test_license_notices_are_placed_and_measured(spark):
    template = licenses.NOTICES["GPL-3.0"]
    edited = template.replace("This ", "").replace("version 3", "edition 3")
    texts = [None, "", f"É intro. {template} Outro.", f"{edited}", "Released under\n the  MIT  License", "Released under the sun", f"{template} x " * 500]
    frame = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, license string")
    rows = frame.select("doc_id", "text", F.inline(licenses.license_matches())).collect()
    found = {}
    for r in rows:
        found.setdefault(r["doc_id"], []).append((r["license"], r["coverage"], r["text"][r["start"] : r["end"]]))
    assert found[2] == [("GPL-3.0", 1.0, template.rstrip("."))]
    assert [x[:2] for x in found[3]] == [("GPL-3.0", pytest.approx(10 / 12))]
    assert found[4] == [("MIT", 1.0, texts[4])]
    assert len(found[6]) == 500 and set(found) == {2, 3, 4, 6}


def test_license_texts_and_headers_are_found(spark):
    named = licenses.known_licenses()
    texts = [f"Some words before. {body}\nAnd some after." for _, body in named]
    header = "This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License"
    header += " as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version."
    texts += [header, "This work is licensed under a Creative Commons Attribution 4.0 International License."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = frame.select("doc_id", F.explode(licenses.license_matches()).alias("m")).select("doc_id", "m.*").collect()
    best = {}
    for r in rows:
        best.setdefault(r["doc_id"], []).append((r["license"], r["coverage"]))
    assert best == {i: [(name, 1.0)] for i, name in enumerate([*(name for name, _ in named), "GPL-3.0", "CC-BY-4.0"])}
    text = dict(named[len(licenses.NOTICES) + len(licenses.HEADERS) :])["MIT"].rstrip(".\n")
    assert any(texts[r["doc_id"]][r["start"] : r["end"]] == text for r in rows)


@pytest.mark.parametrize(
    ("text", "names"),
    [
        ("This work is licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
        ("This work is licensed under the GNU Library General Public License, version 2.", []),
        ("This work is licensed under the GNU General Public License, version 4.", []),
        ("This work is licensed under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
        ("This work is released under the BSD License", []),
        ("Released under the Apache License.", []),
        ("Licensed under the Apache License 2.0", ["Apache-2.0"]),
        ("Licensed under the Apache License, Version 1.1.", []),
        ("Licensed under CC BY-SA 3.0.", ["CC-BY-SA-3.0"]),
        ("This work is licensed under a Creative Commons Attribution 2.0 Generic License.", ["CC-BY-2.0"]),
        ("This work is licensed under a Creative Commons Attribution 3.5 Generic License.", []),
        ("subject to the terms of the Mozilla Public License, v. 1.1.", []),
    ],
)
def test_no_licence_is_taken_for_another(spark, text, names):
    frame = spark.createDataFrame([(text,)], "text string")
    assert [r["license"] for r in frame.select(F.inline(licenses.license_matches())).collect()] == names


def test_whole_texts_with_every_sixth_word_changed(spark):
    whole = licenses.known_licenses()[len(licenses.NOTICES) + len(licenses.HEADERS) :]
    texts = []
    for name, body in whole:
        words = body.split()
        naming = 14  # the title stays, as it names the licence
        texts += [(name, " ".join(f"x{i}" if i > naming and i % 6 == k else w for i, w in enumerate(words))) for k in (0, 3)]
    frame = spark.createDataFrame(texts, "name string, text string")
    found = frame.select("name", "text", F.filter(licenses.license_matches(), lambda m: m["license"] == F.col("name")).alias("m"))
    assert [r["name"] for r in found.where(F.size("m") != 1).collect()] == []
    affero = dict(whole)["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    frame = spark.createDataFrame([(affero,)], "text string")
    assert {r["license"] for r in frame.select(F.inline(licenses.license_matches())).collect()} == {"AGPL-3.0"}


def test_templates_need_enough_words():
    with pytest.raises(ValueError):
        licenses.license_matches(templates={"short": "Free to use"})


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="home">
<header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
<div class="cookie-notice">We use cookies <div>really</div></div>
<article><h1>Head &amp; line</h1><p>One <b>bold</b><i>er</i> &lt;word&gt;<br>two
 three<script>var t="</p>";</script><p><p>Last &eacute;&#33;<aside>side</aside><div class="comments"><p>Nice!</p></div>
<form><button>Go</button></form><!-- <p>hidden</p> --></article><footer>&copy; us</footer></body></html>"""


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<nav>menu</nav>", ""),
        (PAGE, "Head & line\n\nOne bolder <word> two three\n\nLast é!"),
        ("<article></article><p>outside</p>", ""),
        ("<body><div>no article</div><p>but text</p><div class='ad'>buy</div>", "no article\n\nbut text"),
        ("<nav>never closed<article><p>still read", "still read"),
        ("<article><p>cut off in a refer&am", "cut off in a refer&am"),
        ("<article><p>cut off in a tag<p cla", "cut off in a tag"),
        ("<article><p>1 < 2 and 3 > 2</article>", "1 < 2 and 3 > 2"),
        ("<body class='has-sidebar'><p>text</p><div class='sidebar'><p>side</p></div>", "text"),
        ("<div class='content search-page'><p>long text</p><div class='search'>find</div></div><p>end</p>", "long text\n\nend"),
        ("<article><div class='entry has-sidebar'><p>one</p></div></article>" * 3, "one\n\none\n\none"),
        ("<form><div class='menu'><a>Home</a></div><p>in a form</p></form>", "in a form"),
        ("<form>no paragraphs<br>here<div class='social'>like</div></form>", "no paragraphs here"),
        ("<html><head><title>T</title><meta charset=utf-8><body><p>no end of head", "no end of head"),
        ("<p>short</p><div id='comments'><p>a much longer comment</p></div>", "short"),
        ("<article><h2 id='social-impact'>One</h2><section id='related-work'><p>two</p></section><p>and more of it</p>", "One\n\ntwo\n\nand more of it"),
        ("<header>Site</header><article><header class='top'><h1 class=header>Line</h1></header><p>a text</p></article>", "Line\n\na text"),
        ("<p>an ordinary text</p><div id='related'><p>More</p></div><div data-id='menu'>end</div>", "an ordinary text\n\nend"),
        ("<article>" + "<p>w</p>" * 20_000, "\n\n".join(["w"] * 20_000)),
    ],
)
def test_main_text(spark, page, text):
    frame = spark.createDataFrame([(page, "x"), (page, "x")], "html string, text string")
    assert [r[0] for r in frame.select(webtext.extracted()).collect()] == [text] * 2


RULES = [
    ("org", "/", True),
    ("example.org", "/es/", False),
    ("example.org", "/en/1", False),
    ("example.org", "/en/1", True),
    ("com", "", False),
    (None, "/", False),
    ("", "/", False),
]
URLS = {
    "http://a.EXAMPLE.org/es/x?q=/en/1": ("a.example.org", "/es/x", "example.org/es/", False),
    "http://example.org/ES/x": ("example.org", "/ES/x", "org/", True),
    "https://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1", False),
    "https://notexample.org/en/12": ("notexample.org", "/en/12", "org/", True),
    "x://org": ("org", "", None, None),
    "x://b.com#a://c/d": ("b.com", "", "com", False),
    "example.org/es/": ("", "", None, None),
    "https://net/" + "a/" * 5000: ("net", "/" + "a/" * 5000, None, None),
    "": ("", "", None, None),
    None: ("", "", None, None),
}


@pytest.mark.parametrize("most", [1000, 1])
def test_longest_fitting_rule(spark, most):
    rules = spark.createDataFrame(RULES, "host string, path string, allowed boolean")
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS)], "page_id bigint, url string, rule string")
    pages = pages.withColumns({"host": url_rules.host(F.col("url")), "path": url_rules.path(F.col("url"))})
    found = pages.select("page_id", "host", "path", url_rules.judged(pages, rules, most=most).alias("f")).orderBy("page_id")
    got = [(r["host"], r["path"], r["f"] and r["f"]["rule"], r["f"] and r["f"]["allowed"]) for r in found.collect()]
    assert got == list(URLS.values())


def test_without_rules_nothing_is_found(spark):
    pages = spark.createDataFrame([("example.org", "/")], "host string, path string")
    rules = spark.createDataFrame([], "host string, path string, allowed boolean")
    assert pages.select(url_rules.judged(pages, rules)).first()[0] is None
