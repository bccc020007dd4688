import random
import re

import numpy as np

from strideframe.llm import decontaminate, line_dedup, near_dup, repeated_text

SMALL_FILTER = 1 << 20


def texts_of(docs):
    return {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}


def shingles(text):
    words = [w for w in re.split(r"[ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_lines_stay_only_in_the_first_document(docs):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    texts, holders = texts_of(docs), {}
    for k, text in texts.items():
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(k)
    got = {r.doc.doc_id: r for r in line_dedup.drop_repeated_lines(docs, filter_bits=SMALL_FILTER).collect()}
    for k, text in texts.items():
        kept = [x for x in (text or "").split("\n") if len(key(x)) < 10 or min(holders[key(x)]) == k]
        assert ((got[k].text or ""), got[k].n_dropped) == ("\n".join(kept), len((text or "").split("\n")) - len(kept))
        assert got[k].doc.lost == "kept as it is"
    assert got[None].n_dropped == 0


def test_a_full_filter_changes_nothing(docs, monkeypatch):
    want = sorted(map(str, line_dedup.repeated_line_drops(docs, filter_bits=SMALL_FILTER).select("doc_id").collect()))
    monkeypatch.setattr(line_dedup, "maybe_repeated", lambda bitmap, hashes, n=2: hashes == hashes)
    assert sorted(map(str, line_dedup.repeated_line_drops(docs, filter_bits=SMALL_FILTER).select("doc_id").collect())) == want


def test_near_duplicates_match_all_pairs(docs):
    sets = {k: shingles(t) for k, t in texts_of(docs).items()}
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    rows = near_dup.near_duplicates(docs).collect()
    assert len(rows) == docs.count()
    for r in rows:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), group[r.doc_id], group[r.doc_id] == r.doc_id)


def test_rare_shingles_propose_every_similar_pair(spark):
    rng = random.Random(3)
    common = set(range(40))
    sets = {k: common | {100 * k + i for i in range(rng.randint(8, 30))} for k in range(1, 40)}
    for k in range(40, 60):  # near copies of various sizes, similar or just not
        base = sorted(sets[k - 30])
        sets[k] = set(base[rng.randint(0, 14) :]) | {-k, -100 * k}
    sets[60], sets[61] = {7}, {7}
    full = spark.createDataFrame([(k, k % 7, sorted(s)) for k, s in sets.items()], "doc_id long, component long, shingles array<long>")
    pairs = {(r.a, r.b) for r in near_dup.rare_partners(full, 75).collect()}
    apart = {(a, b) for a in sets for b in sets if a < b and a % 7 != b % 7}
    similar = {(a, b) for a, b in apart if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])}
    assert len(similar) > 5 and similar <= pairs <= apart
    assert len(pairs) < len(apart) / 4  # a passage that all share proposes few


def test_items_are_found_inside_documents(spark, docs):
    texts = texts_of(docs)
    parts = [" ".join(texts[k].split()[a : a + n]) for k, a, n in ((4, 3, 12), (5, 20, 30), (6, 0, 55), (7, 30, 18))]
    parts[1] = parts[1].replace(parts[1].split()[0], "other", 1)
    items = [*enumerate([*parts, "not in any of them at all", "two words", None, ""]), (None, parts[0])]
    found = decontaminate.find_items(docs, spark.createDataFrame(items, "item_id long, text string"))
    want = {
        (d, i)
        for d, text in texts.items()
        for i, item in items
        if i is not None and (s := shingles(item)) and 100 * len(s & shingles(text)) >= 75 * len(s)
    }
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) >= 5


def test_short_items_are_found_inside_long_documents(spark):
    texts = ["many words stand before The  Answer\tis seven and many more follow it", "the answer was seven or so, they said", "seven"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, "the answer is seven"), (2, "seven"), (3, " "), (4, "is eight")], "item_id long, text string")
    found = decontaminate.find_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (0, 2), (1, 2), (2, 2)]


def test_repeated_strings_go_from_later_documents(docs):
    first, want = {}, {}
    for k, text in sorted(texts_of(docs).items()):
        raw = (text or "").encode()
        gone = set()
        for at in range(len(raw) - 49):
            if first.setdefault(raw[at : at + 50], k) < k:
                gone.update(range(at, at + 50))
        want[k] = bytes(b for at, b in enumerate(raw) if at not in gone)
    rows = repeated_text.drop_repeated_text(docs, filter_bits=SMALL_FILTER).collect()
    assert {r.doc_id: bytes(r.bytes) for r in rows if r.doc_id is not None} == want


def test_repeats_within_one_document_stay():
    assert repeated_text._later([(1, 5, 0, 0, b"ab" * 40), (1, 5, 200, 1, b"ab" * 40)]) == []


def test_a_passage_in_very_many_documents_is_spread_over_tasks(spark):
    """Made-up texts: one passage with other bytes around it in each document."""
    rng = random.Random(9)
    noise = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(90))
    passage = noise() + noise()
    texts = {k: noise() + passage + noise() for k in range(1, 601)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    bitmap = spark.sparkContext.broadcast(np.full(SMALL_FILTER // 8, 255, np.uint8))  # every string is suspected
    crowded = repeated_text.crowded_anchors(docs, bitmap, 100, 2)
    groups = [repeated_text.suspected_strings(docs, bitmap, x).groupBy("anchor").count() for x in (crowded[:0], crowded)]
    largest = [g.agg({"count": "max"}).first()[0] for g in groups]
    assert largest[0] >= 600 and largest[1] < 100
    cuts = {}
    for r in repeated_text.repeated_stretches(docs, SMALL_FILTER, 100, 2).collect():
        cuts.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    first, want = {}, {}
    for k, text in texts.items():
        for at in range(len(text) - 49):
            if first.setdefault(text[at : at + 50], k) < k:
                want.setdefault(k, set()).update(range(at, at + 50))
    assert cuts == want and len(want) == 599


def test_empty_tables(spark, no_docs):
    assert line_dedup.drop_repeated_lines(no_docs, filter_bits=SMALL_FILTER).count() == 0
    assert near_dup.near_duplicates(no_docs).count() == 0
    assert repeated_text.drop_repeated_text(no_docs, filter_bits=SMALL_FILTER).count() == 0
    assert decontaminate.find_items(no_docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_line_filters_grow_with_the_documents():
    sizes = [line_dedup.filter_size(n) for n in (0, 10**6, 10**7, 10**12)]
    assert sizes == [1 << 26, 1 << 26, 1 << 30, 1 << 31]
