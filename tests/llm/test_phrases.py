"""Collocations against a plain count over the same texts, made up for the tests."""

import random
import re
from collections import Counter

import pytest

from strideframe.llm import phrases


def brute_force(rows, min_count, covered_percent, top):
    counts = {}
    for lang, text in rows:
        f = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^ \t]+", piece)
            for n in (1, 2, 3):
                f.update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(c for p, c in f.items() if len(p) == 1)
        good = {p: c for p, c in f.items() if len(p) > 1 and c >= min_count}
        best = []
        for p, a in good.items():
            if any(len(q) > len(p) and p in (q[:-1], q[1:]) and 100 * c >= covered_percent * a for q, c in good.items()):
                continue
            score, k = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total, -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    words = ["New", "york", "city", "of", "the", "la", "é", "x-1", "Ünder", "a" * 300]
    ends = [" "] * 8 + ["  ", "\t", ", ", ".", "\n", "\x0b", "!? "]
    texts = ["".join(rng.choice(words[: rng.randint(2, 10)]) + rng.choice(ends) for _ in range(rng.randint(1, 400))) for _ in range(40)]
    rows = [(rng.choice(["en", "de", None]), t) for t in texts]
    return [*rows, rows[0], ("en", None), ("en", ""), ("en", " \t. \n"), ("fr", "alone"), ("en", "same same same " * 20)]


@pytest.mark.parametrize("shard_bytes", [64, 1 << 24])
def test_equals_plain_counts_for_any_shard_size(spark, shard_bytes):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 5, "kept out") for r in rows], "lang string, text string, n long, phrase string").repartition(3)
    counts = phrases.frequent_phrases(docs, 10, shard_bytes=shard_bytes).cache()
    for covered, top in ((50, 2000), (101, 7)):
        found = phrases.score_collocations(counts, covered, top).collect()
        assert sorted(map(tuple, found)) == brute_force(rows, 10, covered, top)


def test_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_filters_that_are_too_small_change_nothing(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "lang string, text string")
    wide = phrases.frequent_phrases(docs, 2).collect()
    narrow = phrases.frequent_phrases(docs, 2, max_bitmap_bits=1).collect()
    assert sorted(map(tuple, wide)) == sorted(map(tuple, narrow))


@pytest.mark.parametrize("common", [1, 10_000])
def test_counts_of_parts_are_looked_up_without_copying_them(spark, monkeypatch, capsys, common):
    monkeypatch.setattr(phrases, "COMMON_PARTS", common)
    words = {"": 100, "new": 20, "york": 12, "city": 30, "new york": 11, "york city": 10, "city new": 15, "new york city": 10}
    counts = spark.createDataFrame([("en", p, len(p.split()), n) for p, n in words.items()], "lang string, phrase string, n_words int, count long")
    found = phrases.score_collocations(counts)
    capsys.readouterr()
    found.explain()
    # Rows multiply only where phrases are taken apart: into shorter phrases, and at each cut.
    assert capsys.readouterr().out.count("Generate explode") == 2
    assert sorted(map(tuple, found.collect())) == [
        ("en", 1, "city new", 15, 30, 20, 100, 375000),
        ("en", 2, "new york city", 10, 11, 30, 100, 303030),
    ]
