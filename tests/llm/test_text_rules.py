import math
import os
import random
import re

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strideframe.llm import html_text, packing, pii, quality, separators, url_filter
from strideframe.llm.shared import written


def test_binomial_tail_is_exact(spark):
    rows = spark.createDataFrame([(0, 10), (3, 100), (4, 100), (40, 2000), (9, 10)], "k long, n long")
    for r in rows.withColumn("tail", quality.binomial_tail(F.col("k"), F.col("n"), 0.05)).collect():
        exact = sum(math.comb(r.n, i) * 0.05**i * 0.95 ** (r.n - i) for i in range(r.k + 1))
        assert abs(r.tail - (1 if r.k >= 0.05 * r.n else exact)) < 1e-9


def test_cutoffs_need_enough_good_documents(spark, docs, no_docs):
    """Made-up prose against texts full of symbols: a cutoff is certified only where good documents are many."""
    good, poor = "alpha beta gamma delta " * 1 + " ".join(f"w{k}" for k in range(60)), " ".join(f"#{k}" for k in range(60))
    rows = [(k, poor if k % 10 == 0 else good + f" n{k}", "en" if k < 4000 else "xx") for k in range(4100)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = table.select("doc_id", (F.col("doc_id") % 10 > 0).cast("int").alias("quality"))
    kept = quality.judge_quality(written(quality.quality_scores(table), "scores"), labels).where("kept")
    counts = {r["lang"]: r["count"] for r in kept.select("doc.lang").groupBy("lang").count().collect()}
    assert counts == {"en": 3600, "xx": 100}
    none = labels.limit(0)
    assert quality.judge_quality(quality.quality_scores(docs), none).count() == docs.count()
    assert quality.judge_quality(quality.quality_scores(no_docs), none).count() == 0


def test_five_hundred_good_documents_certify_a_cutoff_in_four_languages(spark):
    """Made-up prose against texts full of symbols."""
    good, poor = "alpha beta gamma delta " + " ".join(f"w{k}" for k in range(60)), " ".join(f"#{k}" for k in range(60))
    rows = [(k, poor if k % 11 == 0 else good + f" n{k}", ("de", "en", "es", "fr")[k // 550]) for k in range(2200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    labels = table.select("doc_id", (F.col("doc_id") % 11 > 0).cast("int").alias("quality"))
    kept = quality.judge_quality(written(quality.quality_scores(table), "scores"), labels).where("kept")
    assert {r["lang"]: r["count"] for r in kept.select("doc.lang").groupBy("lang").count().collect()} == dict.fromkeys(("de", "en", "es", "fr"), 500)


def test_packing_gives_every_token_once(docs, no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    pieces, sequences = {}, {}
    for r in packing.pack_documents(docs.dropDuplicates(["doc_id"]), path, end_id=1, capacity=256).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, np.frombuffer(r.token_ids, "<u4").tolist()))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for r in docs.collect():
        ids = [x for _, part in sorted(pieces[r.doc_id]) for x in part]
        assert ids == [*plain.encode(r.text or "", add_special_tokens=False).ids, 1]
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [a for a, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert packing.pack_documents(no_docs, path, end_id=1).count() == 0


def test_differencing_balances_windows():
    lengths = [8, 7, 6, 5, 4, 3, 3]
    windows = packing.difference(lengths, 3)
    assert sorted(k for w in windows for k in w) == list(range(7))
    assert max(sum(lengths[k] for k in w) for w in windows) <= 13
    assert len(packing.windows_for([60, 60, 60], 100)) == 3


def test_urls(spark):
    urls = {
        "HTTP://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "http://casino.org/": ("casino.org", "/", None, "block"),
        "http://sussex.org/freedom": ("sussex.org", "/freedom", None, "allow"),
        "http://free.org/free": ("free.org", "/free", None, "allow"),
        "http://free-pills.org": ("free-pills.org", "", None, "block"),
        "http://a.org/go?to=casino": ("a.org", "/go", None, "block"),
        "http://a.org/#free-pills": ("a.org", "/", None, "block"),
        "http://a.org/%2Fcasino": ("a.org", "/%2Fcasino", None, "block"),
        "casino.example.org/xxx": ("", "", None, "block"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = url_filter.judge_urls(spark.createDataFrame([(u, "x") for u in urls], "url string, rule string")).collect()
    assert {r.url: tuple(r.judged) for r in rows} == urls


def test_urls_against_brute_force(spark):
    """Made-up URLs, some repeated, judged by one search for each term and one test for each rule."""
    rng = random.Random(8)
    parts = ["casino", "Free", "pills", "sussex", "x", "example.com", "com", "-", ".", "/", "/", "_", "7", "é", "?", "#", "%2F"]
    starts = ["", "", "a.net/", "WWW.example.com/", "example.com/", "notexample.com/", "net/"]
    urls = ["http://" + rng.choice(starts) + "".join(rng.choice(["en/", "es/", "fr/", *parts]) for _ in range(rng.randint(1, 9))) for _ in range(600)]

    def judge(url):
        host, slash, path = re.match(r"([^/?#]*)(/?)([^?#]*)", url[7:]).groups()
        host = host.lower() if host.isascii() else "".join(c.lower() if c.isascii() else c for c in host)
        fits = []
        for rule, verdict in url_filter.RULES:
            name, prefix = rule.split("/", 1)
            if ("." + host).endswith("." + name) and (slash + path).startswith("/" + prefix):
                fits.append((len(rule), rule, verdict))
        if fits:
            return (host, slash + path, *max(fits)[1:])
        text = url.replace("%2F", "/").lower()
        found = [t for t in (*url_filter.STRICT, *url_filter.SOFT) if re.search(rf"(?<![^\W_]){t}(?![^\W_])", text)]
        blocked = len(found) > 1 or any(t in url_filter.STRICT for t in found)
        return host, slash + path, None, "block" if blocked else "allow"

    table = spark.createDataFrame([(u, "kept") for u in urls], "url string, judged string")
    rows = [(r.url, tuple(r.judged)) for r in url_filter.judge_urls(table).collect()]
    assert rows == [(u, judge(u)) for u in urls]
    assert len({v[2:] for _, v in rows}) > 4
    assert url_filter.judge_urls(table.limit(0)).count() == 0


def test_main_text():
    body = "This is the story of a town that was built on the side of a hill."
    page = f"""<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body><nav><a href="/">Home</a></nav>
    <div class="cookie-notice">We use cookies on this site and you can read about it in the terms.</div>
    <article><h1>A &amp; B</h1><p>{body[:40]}<b>{body[40:]}</b></p><p>Short.</p></article>
    <div id="comments"><p>I think that this is the best story of all that I have read.</p></div><footer>&copy; X</footer></body>"""
    assert html_text.main_text(page) == f"A & B {body} Short."
    assert html_text.main_text(f"<div>{body}</div><div>Yes.</div><div><a href=x>More about it</a></div>") == f"{body} Yes."
    assert [html_text.main_text(x) for x in (None, "", "<p>", "<script>x")] == [""] * 4


def test_names_of_layouts_do_not_hide_the_article():
    body = "This is the story of a town that was built on the side of a hill."
    article = f"<article><p>{body}</p></article>"
    for page in (
        f'<html class="no-banner"><body class="no-sidebar custom-header">{article}</body></html>',
        f'<body class="left-sidebar header"><div><p>{body}</p></div></body>',
        f'<div id="content-with-sidebar"><p>{body}</p></div>',
        f'<div class="sidebar-left"><div>{article}</div><div class="sidebar"><p>{body}</p></div></div>',
        f'<main><div class="widget-page">{article}</div></main>',
        f'{article}<div id="comments"><article class="comment"><p>{body}</p></article></div>',
        f'<article><p>{body}</p><div class="related"><article><p>{body}</p></article></div></article>',
        f"{article}<aside>{article}</aside>",
    ):
        assert html_text.main_text(page) == body, page


def test_sources_and_other_languages_are_main_text():
    body = "This is the story of a town that was built on the side of a hill."
    page = f'<article><p>{body}</p><ul><li><a href="/s">The first source</a></li></ul><p>See <a href="/t">the town</a>.</p></article>'
    assert html_text.main_text(page) == f"{body} The first source See the town."
    polish = "Miasto zbudowano dawno temu na zboczu wysokiego wzgórza, obok szerokiej rzeki i lasu."
    menu = '<div><a href="/">Strona domowa</a></div>'
    assert html_text.main_text(f"{menu}<div><p>{polish}</p></div>") == polish
    # On a page in a listed language a list of keywords is still no main text.
    assert html_text.main_text(f"<div>{body}</div><div>{'keyword ' * 12}</div>") == body


def test_token_files_are_split_at_end_ids(spark, scratch):
    ids = [7, 9, 5, 9, 9, 4, 4, 4, 4, 4, 9, 6]
    for name, part in (("a", ids), ("b", []), ("c", [9]), ("d", [1, 2])):
        with open(os.path.join(scratch, name + ".bin"), "wb") as f:
            f.write(np.array(part, "<u2").tobytes())
    for block in (2, 4, 6, 1 << 20):
        rows = separators.count_tokens(spark, scratch, 9, block_bytes=block).collect()
        got = sorted((r.file[-5], r.document, r.first_token, r.n_tokens, r.ended) for r in rows)
        assert got == [
            *(("a", 0, 0, 1, True), ("a", 1, 2, 1, True), ("a", 2, 4, 0, True), ("a", 3, 5, 5, True), ("a", 4, 11, 1, False)),
            *(("c", 0, 0, 0, True), ("d", 0, 0, 2, False)),
        ]


def test_token_files_against_brute_force(spark, scratch):
    """Random ids of four bytes in files of random length, in blocks that cut documents anywhere."""
    rng = random.Random(2)
    expected = []
    for name in "abcdef":
        ids = [rng.choice([9, 1, 70000]) if rng.random() < 0.3 else 5 for _ in range(rng.randint(0, 300))]
        np.array(ids, "<u4").tofile(os.path.join(scratch, name + ".bin"))
        first, number = 0, 0
        for k, x in enumerate([*ids, None]):
            if x == 9 or (x is None and k > first):
                expected.append((name, number, first, k - first, x == 9))
                first, number = k + 1, number + 1
    for block in (4, 52, 1 << 20):
        rows = separators.count_tokens(spark, scratch, 9, width=4, block_bytes=block).collect()
        assert sorted((r.file[-5], r.document, r.first_token, r.n_tokens, r.ended) for r in rows) == expected


def test_personal_data(spark):
    """All numbers and addresses here are made up."""
    texts = {
        1: "ü mail a.b@example.org or +1 (555) 010-0199 now",
        2: "from 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111",
        3: "in 1999-2004 about 120 pages",
        4: 'token = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b" there',
        5: None,
        6: "",
        7: "reach me: +1 (826) 555-4081 190.137.223.204 today",
        8: "cards 4111 1111 1111 1111 5500 0000 0000 0004 were used",
        9: "cards 4111-1111-1111-1111 5500-0000-0000-0004 were used",
    }
    rows = pii.find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    found = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.base] for r in rows}
    assert found[1] == [("email", "a.b@example.org"), ("phone", "+1 (555) 010-0199")]
    assert found[2] == [("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111")]
    assert found[3] == found[4] == found[5] == found[6] == []
    added = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.added] for r in rows}
    assert added[4] == ["9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"] and added[3] == added[5] == []
    # Numbers side by side are found singly, also beside an address.
    assert found[7] == [("ip", "190.137.223.204")] and added[7] == ["+1 (826) 555-4081"]
    assert added[8] == ["4111 1111 1111 1111", "5500 0000 0000 0004"]
    assert added[9] == ["4111-1111-1111-1111", "5500-0000-0000-0004"]


def test_names_inside_and_around_an_article():
    """Pages made up for the test: titles and paragraphs stay whatever their names, menus go."""
    body = "This is the text of the article and it has some of the words that we look for in it."
    for header in ("entry-header", "article-header", "header"):
        page = f'<article><header class="{header}"><h1>The Title</h1></header><p>{body}</p></article>'
        assert html_text.main_text(page) == f"The Title {body}"
    assert html_text.main_text(f'<article><p>{body}</p><p class="market-share">{body}</p></article>') == f"{body} {body}"
    assert html_text.main_text(f'<article><p>{body}</p><p class="share">{body}</p><div class="share-buttons">{body}</div></article>') == body
    for menu in ('<div class="main-navigation">Home of all the news that we have for you and more</div>', '<ul id="main-menu"><li>Home</li></ul>'):
        assert html_text.main_text(f"{menu}<div><p>{body}</p></div>") == body


def test_personal_data_in_very_long_texts(spark):
    """Thousands of addresses and numbers, and one word and one number without end."""
    texts = [" ".join(f"a{k}@b.com" for k in range(3000)), " ".join(map(str, range(3000))), "x" * 200_000, "1" * 200_000, "a@b" + ".c" * 50_000]
    found = pii.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: len(r["base"]) for r in found} == {0: 3000, 1: 0, 2: 0, 3: 0, 4: 1}
    places = sorted((s["start"], s["end"]) for r in found if r["doc_id"] == 0 for s in r["base"])
    assert all(texts[0][a:b].startswith("a") and texts[0][a:b].endswith(".com") for a, b in places)
