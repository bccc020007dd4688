"""Collocations: phrases of two or three words that occur together far more often than apart.

The texts are dealt in shards of some megabytes. Each shard gets a two-way index
over its word numbers: positions in the order of the word there, with the column
of words before them, and positions in the order of the word and the one before
it, with the column of words after them (Burrows-Wheeler transforms of the shard
in both directions, sorted as deep as the phrases need). A phrase is an interval
in either order; counting the words in its stretch of a column yields all its
extensions to that side, with their counts and intervals.

A first round over the texts sums the counts of hashed words over all shards, the
second those of pairs of words that are frequent enough, the third those of triples
made of such pairs. Hashes that reach the least count are remembered in bitmaps. The last
round writes out the phrases behind them, whose exact counts decide: bitmaps
and hashes only ever let too much through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from strideframe.llm.shared import byte_sums, mix, text_bytes, written

#: Bytes that end a piece of text; phrases don't reach across them. Words end at spaces and tabs as well.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"

#: Bytes of text in a shard: a larger one needs more memory and shuffles less.
SHARD_BYTES = 1 << 22
_HASH_BYTES = 1 << 20
_ROWS = 1 << 18
#: Bits of a bitmap of frequent hashes: 16 for each of them, but never more than this.
MAX_BITMAP_BITS = 1 << 28
_BUCKET_BITS = 8 * 4096  # what bitmap_construct_agg puts into one row
#: Words and pairs whose counts every task gets, as they are part of very many phrases.
COMMON_PARTS = 10_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = 1
_KIND[list(PIECE_ENDS)] = 2
_PLACE = mix(np.arange(1, 4, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


class _Shard(NamedTuple):
    """Words of a stretch of texts: ``ids`` in order with 0 between pieces, and what each number stands for."""

    ids: np.ndarray
    hashes: np.ndarray  # of the word and its language, by number
    first: np.ndarray  # place of one occurrence in ``data``, by number
    length: np.ndarray
    langs: np.ndarray  # language's index, by number
    data: np.ndarray


def _stretches(data: np.ndarray, at: np.ndarray, shard_bytes: int) -> Iterator[tuple[int, int]]:
    """Cut texts into stretches of about ``shard_bytes`` that end with a text or, in long ones, with a piece."""
    low, end = int(at[0]), int(at[-1])
    while low < end:
        high = min(low + shard_bytes, end)
        text_end = int(at[np.searchsorted(at, high)])
        while high < text_end:
            breaks = np.flatnonzero(_KIND[data[high : min(high + _HASH_BYTES, text_end)]] == 2)
            if len(breaks):
                high += int(breaks[0]) + 1
                break
            high = min(high + _HASH_BYTES, text_end)
        yield low, high
        low = high


def _shard(data: np.ndarray, at: np.ndarray, lang_of_text: np.ndarray, lang_hashes: np.ndarray) -> _Shard:
    """Number the words of ``data``, whose texts start at ``at``; equal words of two languages differ."""
    raw = data.tobytes().translate(_LOWER)
    data, kind = np.frombuffer(raw, np.uint8), np.frombuffer(raw.translate(_KIND), np.uint8)
    edges = at[(at > 0) & (at < len(data))]
    word = np.concatenate([[False], kind == 0, [False]])
    starts = word[1:-1] & ~word[:-2]
    starts[edges] = word[1:-1][edges]
    ends = word[1:-1] & ~word[2:]
    ends[edges - 1] = word[1:-1][edges - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    text = np.searchsorted(at, starts, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(kind == 2), starts) + text
    hashes = np.empty(len(starts), np.uint64)
    low = 0
    while low < len(starts):  # in slices that stay in the processor's cache
        high = max(low + 1, int(np.searchsorted(ends, starts[low] + _HASH_BYTES)))
        base = starts[low]
        sums, inverse = byte_sums(data[base : ends[high - 1]])
        hashes[low:high] = (sums[ends[low:high] - base] - sums[starts[low:high] - base]) * inverse[starts[low:high] - base]
        low = high
    hashes = mix(hashes ^ lang_hashes[lang_of_text[text]])
    coded = pa.array(hashes).dictionary_encode()  # numbers words by their first occurrences
    distinct, number = coded.dictionary.to_numpy(), coded.indices.to_numpy().astype(np.int64)
    first = np.flatnonzero(np.diff(np.maximum.accumulate(number), prepend=-1))
    new_piece = np.flatnonzero(np.diff(piece, prepend=-1))
    ids = np.insert(number + 1, new_piece, 0)
    zero = np.zeros(1, np.uint64)
    return _Shard(
        np.append(ids, 0),
        np.concatenate([zero, distinct]),
        np.concatenate([[0], starts[first]]),
        np.concatenate([[0], ends[first] - starts[first]]),
        np.concatenate([[0], lang_of_text[text[first]]]),
        data,
    )


def _order(keys: np.ndarray) -> np.ndarray:
    """What ``argsort`` returns for keys under 2**31, equal ones in order; sorting plain numbers is several times faster."""
    packed = (keys << 32) | np.arange(len(keys))
    packed.sort()
    return packed & 0xFFFFFFFF


def _extend(start: np.ndarray, size: np.ndarray, column: np.ndarray, n_ids: int) -> tuple[np.ndarray, ...]:
    """All one-word extensions of intervals in an order, read from its column of neighbours.

    Returns for each the extended interval's number, the neighbour, how often it
    occurs, and how many smaller neighbours that interval has: in the other order the
    extension's interval begins that much further on. The break between pieces is
    a neighbour like any other.
    """
    before = np.cumsum(size) - size
    owner = np.repeat(np.arange(len(size)), size)
    keys = owner * n_ids + column[np.arange(len(owner)) + (start - before)[owner]]
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    count = np.diff(first, append=len(keys))
    parent, neighbour = np.divmod(keys[first], n_ids)
    return parent, neighbour, count, first - before[parent]


def phrase_hashes(words: list[np.ndarray]) -> np.ndarray:
    """A hash of each phrase given by the hashes of its first, second and third words."""
    return mix(sum(w * p for w, p in zip(words, _PLACE)) + np.uint64(len(words)))


def _phrases(shard: _Shard, longest: int, kept: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Phrases of one to ``longest`` words as columns of word numbers, with their counts in the shard.

    ``kept`` tells for a length and hashes which phrases may be part of longer ones.
    """
    ids, n_ids = shard.ids, len(shard.hashes)
    size = np.bincount(ids, minlength=n_ids)
    start = np.cumsum(size) - size
    words = np.arange(1, n_ids)
    yield [words], size[1:]
    if longest < 2:
        return
    frequent = np.concatenate([[False], kept(1, phrase_hashes([shard.hashes[1:]]))])
    last = np.flatnonzero(frequent)
    by_word = _order(ids)
    parent, left, count, smaller = _extend(start[last], size[last], ids[by_word - 1], n_ids)
    good = frequent[left]
    left, right, count, start = left[good], last[parent[good]], count[good], (start[last][parent] + smaller)[good]
    yield [left, right], count
    if longest < 3:
        return
    pair_ids = left * n_ids + right
    good = kept(2, phrase_hashes([shard.hashes[left], shard.hashes[right]]))
    left, right, count, start = left[good], right[good], count[good], start[good]
    pair_ids = np.sort(pair_ids[good])
    after_word = (by_word + 1) % len(ids)  # places in the order of the word before them
    by_two = after_word[_order(ids[after_word])]
    parent, after, count, _ = _extend(start, count, np.roll(ids, -1)[by_two], n_ids)
    ending = right[parent] * n_ids + after
    good = np.zeros(len(ending), bool)
    if len(pair_ids):
        good = pair_ids[np.minimum(np.searchsorted(pair_ids, ending), len(pair_ids) - 1)] == ending
    yield [left[parent[good]], right[parent[good]], after[good]], count[good]


def _shards(batches: Iterator[pa.RecordBatch], shard_bytes: int) -> Iterator[tuple[_Shard, list[str]]]:
    """The shards of batches of ``lang`` and ``text``, with the languages that they number."""
    for batch in batches:
        coded = pc.fill_null(batch.column(0), "und").dictionary_encode()
        langs = coded.dictionary.to_pylist()
        lang_hashes = np.array([xxhash.xxh3_64_intdigest(x.encode("utf-8", "surrogatepass")) for x in langs], np.uint64)
        codes = coded.indices.to_numpy(zero_copy_only=False)
        data, at = text_bytes(batch.column(1))
        for low, high in _stretches(data, at, shard_bytes):
            # Texts from the one that holds the stretch's first byte on; empty ones before it are skipped.
            a, b = np.searchsorted(at, low, side="right") - 1, np.searchsorted(at, high)
            yield _shard(data[low:high], np.maximum(at[a:b] - low, 0), codes[a:b], lang_hashes), langs


def _in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for shift in (0, 32):
        place = (hashes >> np.uint64(shift)) & np.uint64(8 * len(bitmap) - 1)
        found &= (bitmap[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return found


def _bitmap(hashes: DataFrame, max_bits: int) -> np.ndarray:
    """A bitmap with two bits set for each ``phrase_hash``; at most ``max_bits`` / 8 bytes come to the driver."""
    bits = _BUCKET_BITS
    wanted = min(16 * hashes.count(), max_bits)
    while bits < wanted:
        bits *= 2
    h = F.col("phrase_hash")
    places = hashes.select(F.explode(F.array(h, F.shiftrightunsigned(h, 32))).alias("h")).select(F.col("h").bitwiseAND(F.lit(bits - 1)).alias("place"))
    # bitmap_bucket_number starts at 1 and counts place 0 to the bucket before; the shift by one keeps buckets whole.
    place = F.col("place") + 1
    rows = places.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bitmap = np.zeros(bits // 8, np.uint8)
    for row in rows.collect():
        low = (row["bucket"] - 1) * 4096
        bitmap[low : low + 4096] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def frequent_phrases(
    docs: DataFrame, min_count: int = 10, max_bitmap_bits: int = MAX_BITMAP_BITS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """All phrases of one to three words with at least ``min_count`` occurrences in their language.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty). Returns ``lang``,
    ``phrase`` (words joined by a space, A-Z in lower case), ``n_words`` and ``count``. One row
    of each language has no words, an empty phrase, and counts all its words.
    """
    docs = docs.select("lang", "text").where("text is not null")
    bitmaps = []

    def keeper() -> Callable[[int, np.ndarray], np.ndarray]:
        sent = [docs.sparkSession.sparkContext.broadcast(b) for b in bitmaps]  # max_bitmap_bits / 8 bytes each at most
        return lambda n, hashes: _in_bitmap(sent[n - 1].value, hashes)

    for length in (1, 2, 3):
        kept = keeper()

        def counts(batches, length=length, kept=kept):
            for shard, _ in _shards(batches, shard_bytes):
                for words, count in _phrases(shard, length, kept):
                    if len(words) == length:
                        hashes = phrase_hashes([shard.hashes[w] for w in words]).view(np.int64)
                        for k in range(0, len(hashes), _ROWS):
                            yield pa.record_batch({"phrase_hash": hashes[k : k + _ROWS], "n": count[k : k + _ROWS]})

        summed = docs.mapInArrow(counts, "phrase_hash long, n long").groupBy("phrase_hash").agg(F.sum("n").alias("n"))
        bitmaps.append(_bitmap(written(summed.where(F.col("n") >= min_count).select("phrase_hash"), "phrases"), max_bitmap_bits))

    kept = keeper()

    def spelled(batches):
        for shard, langs in _shards(batches, shard_bytes):
            names = pa.array(langs, pa.string())
            texts = np.full(len(shard.hashes), None, object)
            for words, count in _phrases(shard, 3, kept):
                if len(words) == 1:
                    total = np.bincount(shard.langs[1:], count, minlength=len(langs)).astype(np.int64)
                    yield _rows(names, [""] * len(langs), 0, total)
                good = np.flatnonzero(kept(len(words), phrase_hashes([shard.hashes[w] for w in words])))
                words = [w[good] for w in words]
                if len(words) == 1:
                    raw = shard.data.tobytes()
                    for w in words[0].tolist():
                        texts[w] = raw[shard.first[w] : shard.first[w] + shard.length[w]].decode("utf-8", "replace")
                    texts = pa.array(texts, pa.string())
                phrase = pc.binary_join_element_wise(*(texts.take(pa.array(w)) for w in words), " ")
                yield _rows(names.take(pa.array(shard.langs[words[0]])), phrase, len(words), count[good])

    phrases = docs.mapInArrow(spelled, "lang string, phrase string, n_words int, n long")
    exact = phrases.groupBy("lang", "phrase", "n_words").agg(F.sum("n").alias("count"))
    return exact.where((F.col("n_words") == 0) | (F.col("count") >= min_count))


def _rows(langs: pa.Array, phrases: pa.Array | list[str], n_words: int, counts: np.ndarray) -> pa.RecordBatch:
    n = pa.array(np.full(len(counts), n_words, np.int32))
    return pa.record_batch({"lang": langs, "phrase": pa.array(phrases), "n_words": n, "n": pa.array(counts)})


def _with_count(cuts: DataFrame, parts: DataFrame, part: str, name: str) -> DataFrame:
    """Add the count of a part of each phrase.

    The most common parts are sent to every task. Phrases with such a part are dealt by
    their own text in the join that looks up the others, so no task gets all phrases of one word.
    """
    common = parts.orderBy(F.desc("count")).limit(COMMON_PARTS).select("lang", F.col("phrase").alias(part), F.col("count").alias("common"))
    cuts = cuts.join(F.broadcast(common), ["lang", part], "left")
    cuts = cuts.withColumn("key", F.when(F.col("common").isNull(), F.col(part)).otherwise(F.col("phrase")))
    cuts = cuts.join(parts.select("lang", F.col("phrase").alias("key"), "count"), ["lang", "key"], "left")
    return cuts.withColumn(name, F.coalesce("common", "count")).drop("key", "common", "count", part)


def score_collocations(counts: DataFrame, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The best collocations of each language, from the result of ``frequent_phrases``.

    A phrase with count a that is cut into parts with counts l and r scores
    a million times a * a / (l * r), rounded down; its weakest cut counts, of equal ones the first.
    Phrases inside a longer one that makes up ``covered_percent`` of their
    occurrences are left out.
    """
    phrases = counts.where("n_words > 1").select("lang", "phrase", "n_words", F.split("phrase", " ").alias("words"), F.col("count").alias("a"))

    def part(start: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice("words", start, length), " ")

    inside = F.array(part(1, F.col("n_words") - 1), part(2, F.col("n_words") - 1))
    longer = phrases.where("n_words > 2").select("lang", F.explode(inside).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    own = phrases.join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {covered_percent} * a")
    cuts = own.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.col("n_words")).alias("rest"))
    parts = counts.where("n_words between 1 and 2")
    cuts = _with_count(_with_count(cuts, parts, "first", "l"), parts, "rest", "r")
    big = {c: f"cast({c} as decimal(19, 0))" for c in "alr"}
    score = F.expr(f"(cast(1000000 as decimal(7, 0)) * {big['a']} * {big['a']}) div ({big['l']} * {big['r']})")
    scored = cuts.select("lang", "phrase", "a", F.struct(score.alias("score"), "k", "l", "r").alias("cut"))
    scored = scored.groupBy("lang", "phrase", "a").agg(F.min("cut").alias("cut")).select("lang", "phrase", "a", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counts.where("n_words = 0").select("lang", F.col("count").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def collocations(docs: DataFrame, min_count: int = 10, covered_percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language in all documents; an empty table has none.

    See ``frequent_phrases`` for the columns and ``score_collocations`` for the score.
    Repeated rows count each time; other columns are ignored.
    """
    return score_collocations(written(frequent_phrases(docs, min_count), "phrases"), covered_percent, top)
