"""Removal of byte strings that an earlier document holds, by a hash-compared suffix sort of suspected places.

Every string of ``LENGTH`` bytes has an anchor: the ``GRAM`` bytes in it with the
smallest hash. Equal strings have equal anchors at equal places, so only anchors that
two documents may share, as a Bloom filter of repeated anchors tells, are worth a
closer look. They are shuffled with the bytes of their strings. The suffixes that
share an anchor are then merge-sorted; two suffixes are compared by a binary search
over prefix hashes for the length that they share. Neighbours that agree over
``LENGTH`` bytes are checked byte by byte.

At the edges of a passage that very many documents share, an anchor meets other bytes
in each of them. The strings of such crowded anchors are shuffled one by one, by their
own hash, so that no task gets all of them. They need no order, only equality, for
which a digest of 128 bits stands in place of their bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideframe.llm.line_dedup import maybe_repeated, seen_twice
from strideframe.llm.shared import byte_sums, mix, text_bytes, written

LENGTH, GRAM = 50, 20
#: Bits of the filter of anchors, of which a text has one for about 16 bytes.
FILTER_BITS = 1 << 29
#: Places from which an anchor is crowded, as estimated from one document in ``_SAMPLE``; no more anchors than ``_MOST`` are.
CROWDED = 8192
_SAMPLE, _MOST = 16, 1 << 20
_SPAN = LENGTH - GRAM + 1
_SLICE = 1 << 20
_CHUNK = 20_000
_SLOTS = 1 << 22
#: Documents that are searched for suspected strings at a time, and rows that a task remembers to fold equal ones.
_DOCS, _KNOWN = 1000, 1 << 18

_FOUND = "anchor long, doc_id long, at long, place int, bytes binary"
_CUTS = "doc_id long, start long, end long"


def _slide(values: np.ndarray, width: int, pick) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        values = pick(values[:-done], values[done:])
        done *= 2
    return pick(values[: len(values) - (width - done)], values[width - done :]) if done < width else values


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of each string of ``LENGTH`` bytes, as runs of strings that share one: first string, place, hash."""
    if len(data) < LENGTH:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64),)
    sums, inverse = byte_sums(data)
    grams = mix((sums[GRAM:] - sums[:-GRAM]) * inverse[: len(sums) - GRAM])
    lowest = _slide(grams, _SPAN, np.minimum)
    # A gram is chosen if it is the lowest of some string; a string's anchor is the first such gram with its lowest hash.
    edge = np.zeros(_SPAN - 1, np.uint64)
    chosen = np.flatnonzero(grams == _slide(np.concatenate([edge, lowest, edge]), _SPAN, np.maximum))
    at = np.searchsorted(chosen, np.arange(len(lowest)))
    while len(wrong := np.flatnonzero(grams[chosen[at]] != lowest)):
        at[wrong] += 1
    place = chosen[at]
    first = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
    return first, place[first], grams[place[first]]


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    data, at = text_bytes(batch.column(1))
    for k, doc_id in enumerate(batch.column(0).to_pylist()):
        yield doc_id, data[at[k] : at[k + 1]]


def _parts(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """A text in slices that overlap so that each string lies whole in one."""
    for k in range(0, max(1, len(data) - LENGTH + 1), _SLICE):
        yield k, data[k : k + _SLICE + LENGTH - 1]


def suffix_order(data: np.ndarray, starts: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes, cut at ``LENGTH`` bytes, within groups; tells which equal their predecessor.

    ``starts`` are places in ``data``, the suffixes of a group standing together;
    ``first`` and ``size`` give each suffix its group's first number and size.
    All groups are merged level by level in the same vector operations.
    """
    sums, inverse = byte_sums(data)

    def shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        n = np.zeros(len(a), np.int64)
        for step in (32, 16, 8, 4, 2, 1):
            x, y = a + n, b + n
            ends = np.minimum(x + step, len(data)), np.minimum(y + step, len(data))
            same = (sums[ends[0]] - sums[x]) * inverse[x] == (sums[ends[1]] - sums[y]) * inverse[y]
            n += np.where(same & (n + step <= LENGTH), step, 0)
        return n

    order = starts.copy()
    number = np.arange(len(starts)) - first
    source = np.arange(len(starts))
    run = 1
    while run < size.max(initial=0):
        mine = number // run
        other = (mine ^ 1) * run
        there = np.clip(size - other, 0, run)
        low, high = np.zeros(len(order), np.int64), there.copy()
        while len(at := np.flatnonzero(low < high)):
            middle = (low[at] + high[at]) // 2
            a, b = order[first[at] + other[at] + middle], order[at]
            n = shared(a, b)
            full = n >= LENGTH
            last = len(data) - 1
            before = data[np.minimum(a + n, last)] < data[np.minimum(b + n, last)]
            before = np.where(full, mine[at] % 2 == 1, before)  # equal ones keep their order
            low[at] = np.where(before, middle + 1, low[at])
            high[at] = np.where(before, high[at], middle)
        new = first + (mine // 2) * 2 * run + number - mine * run + low
        moved, origin = np.empty_like(order), np.empty_like(source)
        moved[new], origin[new] = order, source
        order, source = moved, origin
        run *= 2
    equal = np.zeros(len(order), bool)
    near = np.flatnonzero(np.arange(len(order)) > first)
    near = near[shared(order[near - 1], order[near]) >= LENGTH]
    strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH) if len(data) >= LENGTH else np.zeros((0, LENGTH))
    for k in range(0, len(near), 1 << 16):
        part = near[k : k + (1 << 16)]
        equal[part] = (strings[order[part - 1]] == strings[order[part]]).all(axis=1)
    return source, equal


def _extent(text: bytes) -> int:
    """How many bytes of a document a row stands for: those it holds, or a string's in place of its digest."""
    return max(len(text), LENGTH)


def _later(rows: list[tuple]) -> list[tuple[int, int, int]]:
    """The stretches of each row's bytes that a row with the same anchor and a smaller ``doc_id`` holds too."""
    # Rows that agree in everything but the document need no sort: all but the first are covered.
    least: dict[tuple, int] = {}
    for anchor, doc_id, _, place, text in rows:
        key = (anchor, place, text)
        least[key] = min(doc_id, least.get(key, doc_id))
    cuts = [(d, at, at + _extent(text)) for anchor, d, at, place, text in rows if d > least[anchor, place, text]]
    places: dict[tuple, list[tuple]] = {}
    for row in rows:
        if len(row[4]) >= LENGTH and row[1] == least[row[0], row[3], row[4]]:
            places.setdefault((row[0], row[3], row[4]), []).append(row)
    groups: dict[int, list[tuple]] = {}
    for same in places.values():
        groups.setdefault(same[0][0], []).append(same)
    work = [g for g in groups.values() if len(g) > 1]
    if not work:
        return cuts
    flat = [same for g in work for same in g]
    sizes = np.array([len(same[0][4]) for same in flat])
    data = np.frombuffer(b"".join(same[0][4] for same in flat), np.uint8)
    begins = np.cumsum(sizes) - sizes
    counts = sizes - LENGTH + 1
    owner = np.repeat(np.arange(len(flat)), counts)
    offset = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    group = np.repeat(np.arange(len(work)), [len(g) for g in work])[owner]
    # A string whose hash no other has needs no place in the order.
    sums, factors = byte_sums(data)
    starts = begins[owner] + offset
    slots = (mix((sums[starts + LENGTH] - sums[starts]) * factors[starts]) % np.uint64(_SLOTS)).astype(np.int64)
    again = np.bincount(slots, minlength=_SLOTS)[slots] > 1
    if not again.any():
        return cuts
    owner, offset, group, starts = owner[again], offset[again], group[again], starts[again]
    size = np.bincount(group)[group]
    source, equal = suffix_order(data, starts, np.searchsorted(group, group), size)
    ids = np.array([same[0][1] for same in flat])[owner][source]
    classes = np.flatnonzero(~equal)
    smallest = np.repeat(np.minimum.reduceat(ids, classes), np.diff(np.r_[classes, len(ids)]))
    gone = np.sort(source[ids > smallest])
    if not len(gone):
        return cuts
    breaks = np.flatnonzero(np.r_[True, (np.diff(offset[gone]) != 1) | (np.diff(owner[gone]) > 0)])
    for a, b in zip(breaks.tolist(), [*breaks[1:].tolist(), len(gone)], strict=True):
        for _, doc_id, at, _, _ in flat[owner[gone[a]]]:
            cuts.append((doc_id, at + int(offset[gone[a]]), at + int(offset[gone[b - 1]]) + LENGTH))
    return cuts


def crowded_anchors(docs: DataFrame, bitmap, crowded: int = CROWDED, sample: int = _SAMPLE) -> np.ndarray:
    """The suspected anchors that stand in about ``crowded`` places or more, estimated from one document in ``sample``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.concatenate([np.zeros(0, np.uint64), *(anchors(part)[2] for _, data in _texts(batch) for _, part in _parts(data))])
            hashes, counts = np.unique(found[maybe_repeated(bitmap.value, found, 1)], return_counts=True)
            yield pa.record_batch({"anchor": pa.array(hashes.view(np.int64)), "n": pa.array(counts, pa.int64())})

    sampled = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(sample)) == 0).mapInArrow(count, "anchor long, n long")
    counts = written(sampled.groupBy("anchor").agg(F.sum("n").alias("n")), "anchor-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    # At most _MOST anchors can have that share of all places.
    return np.array([r[0] for r in counts.where(F.col("n") >= max(crowded / sample, total / _MOST)).select("anchor").collect()], np.int64)


def _strings(rows: list[tuple]) -> Iterator[tuple]:
    """Each string of the rows as a row of its own: half of its digest is the key, the other half stands for its bytes."""
    for _, doc_id, at, place, text in rows:
        for k in range(len(text) - LENGTH + 1):
            digest = xxhash.xxh3_128_digest(text[k : k + LENGTH])
            yield int.from_bytes(digest[:8], "little", signed=True), doc_id, at + k, place - k, digest[8:]


def _fold(rows: list[tuple], least: dict[tuple, int]) -> tuple[list[tuple], list[tuple]]:
    """Rows that must travel with their bytes, and whole stretches that a smaller ``doc_id`` is known to hold.

    ``least`` has the smallest ``doc_id`` that sent the same bytes so far, and is kept up to date.
    """
    for anchor, doc_id, _, place, text in rows:
        key = (anchor, place, text)
        least[key] = min(doc_id, least.get(key, doc_id))
    kept, known = [], []
    for row in rows:
        anchor, doc_id, at, place, text = row
        if doc_id == least[anchor, place, text]:
            kept.append(row)
        elif known and known[-1][0] == doc_id and known[-1][1] <= at <= known[-1][2]:
            known[-1][2] = max(known[-1][2], at + _extent(text))
        else:
            known.append([doc_id, at, at + _extent(text)])
    return kept, [(hash((doc_id, start)), doc_id, start, end - start, None) for doc_id, start, end in known]


def suspected_strings(docs: DataFrame, bitmap, crowded: np.ndarray) -> DataFrame:
    """The places of strings that documents may share, with the key ``anchor`` under which equal strings meet.

    Strings stand in runs that share an anchor, those of ``crowded`` anchors singly. Rows
    without ``bytes`` are stretches of ``place`` bytes that are known to repeat.
    """
    many = docs.sparkSession.sparkContext.broadcast(crowded)

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        least: dict[tuple, int] = {}
        for batch in (b.slice(k, _DOCS) for b in batches for k in range(0, b.num_rows, _DOCS)):
            if len(least) > _KNOWN:
                least.clear()
            rows: list[tuple] = []
            for doc_id, data in _texts(batch):
                for base, part in _parts(data):
                    first, place, found = anchors(part)
                    ends = np.r_[first[1:], max(0, len(part) - LENGTH + 1)] + LENGTH - 1
                    raw = part.tobytes()
                    for k in np.flatnonzero(maybe_repeated(bitmap.value, found, 1)).tolist():
                        rows.append((int(found[k].view(np.int64)), doc_id, base + int(first[k]), int(place[k] - first[k]), raw[first[k] : ends[k]]))
            rows, known = _fold(rows, least)
            if len(many.value):
                single = np.isin(np.array([row[0] for row in rows], np.int64), many.value).tolist()
                strings, more = _fold(list(_strings([row for row, x in zip(rows, single, strict=True) if x])), least)
                rows = [row for row, x in zip(rows, single, strict=True) if not x] + strings
                known += more
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
            columns = list(zip(*rows, *known, strict=True)) or [[]] * 5
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in _FOUND.split(", ")])

    return docs.mapInArrow(suspects, _FOUND)


def repeated_stretches(docs: DataFrame, filter_bits: int = FILTER_BITS, crowded: int = CROWDED, sample: int = _SAMPLE) -> DataFrame:
    """``doc_id``, ``start`` and ``end`` of stretches of bytes that documents with smaller ids hold too; they may overlap."""
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")

    def hashes(batch: pa.RecordBatch) -> np.ndarray:
        found = [np.unique(np.concatenate([anchors(part)[2] for _, part in _parts(data)])) for _, data in _texts(batch)]
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    bitmap = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, hashes, filter_bits, 1))  # filter_bits / 8 bytes

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def cut(rows: list[tuple]) -> pa.RecordBatch:
            cuts = [(doc_id, at, at + size) for _, doc_id, at, size, text in rows if text is None]
            cuts += _later([row for row in rows if row[4] is not None])
            columns = list(zip(*cuts, strict=True)) or [[]] * 3
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], [x.split()[0] for x in _CUTS.split(", ")])

        for batch in batches:
            # A string whose anchor no neighbour shares repeats nowhere; at a batch's edges the neighbour is unknown.
            same = np.diff(batch.column(0).to_numpy()) == 0
            shared = np.r_[True, same] | np.r_[same, True] if batch.num_rows else np.zeros(0, bool)
            batch = batch.filter(pc.or_(pa.array(shared), pc.is_null(batch.column(4))))
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if len(held) >= _CHUNK and row[0] != held[-1][0]:
                    yield cut(held)
                    held = []
                held.append(row)
        yield cut(held)

    found = suspected_strings(docs, bitmap, crowded_anchors(docs, bitmap, crowded, sample))
    return found.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, _CUTS)


_LEFT = T.StructType(
    [
        T.StructField("bytes", T.BinaryType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("n_spans", T.LongType()),
    ]
)


@F.udf(_LEFT, useArrow=True)
def _without(text, starts, ends):
    raw = (text or "").encode("utf-8", "surrogatepass")
    kept, at, spans = [], 0, 0
    for start, end in sorted(zip(starts, ends, strict=True)) if starts is not None else ():
        if start > at or not spans:
            spans += 1
            kept.append(raw[at:start])
        at = max(at, end)
    kept.append(raw[at:])
    left = b"".join(kept)
    return left, len(raw), len(raw) - len(left), spans


def drop_repeated_text(docs: DataFrame, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Remove each byte that lies in a string of ``LENGTH`` bytes which a document with a smaller ``doc_id`` holds.

    Returns for each row ``doc_id``, ``bytes`` (what is left of the UTF-8 text; a
    character may be cut), ``n_bytes`` of the whole text, ``n_removed`` and ``n_spans``, the
    number of separate stretches removed. Strings are judged on the whole input. A null
    text is empty; shorter texts, repeats within one document and rows without
    ``doc_id`` stay whole. Rows that share a ``doc_id`` should hold one text.
    """
    cuts = (
        repeated_stretches(docs, filter_bits)
        .groupBy(F.col("doc_id").alias("cut_id"))
        .agg(F.collect_list(F.struct("start", "end")).alias("cuts"))
    )
    # Written first, so that the strings' shuffle is gone before the texts' begins.
    cuts = written(cuts, "repeats")
    joined = docs.select("doc_id", "text").join(cuts.hint("shuffle_hash"), F.col("doc_id") == F.col("cut_id"), "left")
    return joined.select("doc_id", _without("text", "cuts.start", "cuts.end").alias("left")).select("doc_id", "left.*")
