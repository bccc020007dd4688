"""Search for benchmark items inside documents: size-partitioned MinHash, then exact containment.

A short item has next to no similarity with a long document, so items are put in
classes by their number of shingles, and for each class documents are looked at
through overlapping windows of about the items' size. A window that holds most of
an item shares one of its hash minima with near certainty. Windows of all classes
come from the same hashes, by minima of minima. Each find is confirmed by counting
the item's shingles in the whole document.

The items are sent to all tasks, in blocks of bounded size, each searched for in
one pass over the documents. Documents are not shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strideframe.llm.near_dup import shingle_sets
from strideframe.llm.shared import mix, shingle_lists, written

#: A window that holds three quarters of an item misses all its minima with a chance below 1 in 10,000.
MINIMA = 24
#: Each class holds items up to this many times the size of its smallest.
CLASS_RATIO = 1.5
#: Shingles of the items of one pass: 8 bytes each, besides 16 for each item and minimum.
SHINGLES_A_PASS = 2_000_000
_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95)) | np.uint64(1)
_OFFSETS = np.arange(MINIMA, dtype=np.uint64) * np.uint64((1 << 32) + 0x9E3779B1)
#: Shingles searched at a time, few enough for a processor's cache.
_BLOCK = 1 << 13

_FOUND = "doc_id long, item_id long, item_shingles long, shared_shingles long"


class ItemIndex:
    """The minima of a block of items, by size class."""

    def __init__(self, items: list[tuple[int, np.ndarray]]):
        self.items = items
        classes: dict[int, list[int]] = {}
        for k, (_, found) in enumerate(items):
            classes.setdefault(int(np.ceil(np.log(len(found)) / np.log(CLASS_RATIO) - 1e-9)), []).append(k)
        self.classes = []
        for level, members in sorted(classes.items()):
            keys = np.concatenate([_keyed((_FACTORS * items[k][1][:, None]).min(axis=0) >> np.uint64(32)) for k in members])
            owners = np.repeat(np.array(members), MINIMA)
            order = np.argsort(keys, kind="stable")
            # A table of the keys' low bits turns away almost all windows before the search.
            table = np.zeros(1 << max(20, (64 * len(keys)).bit_length()), bool)
            table[keys & np.uint64(len(table) - 1)] = True
            self.classes.append((max(1, int(CLASS_RATIO**level + 1e-6)), keys[order], owners[order], table))

    def candidates(self, runs: np.ndarray) -> set[tuple[int, int, int]]:
        """Windows ``(start, end)`` of the run of shingles that may hold an item, with the item's number."""
        hashes = (runs[:, None] * _FACTORS) >> np.uint64(32)
        found = set()
        for size, keys, owners, table in self.classes:
            step = max(1, size // 4)
            blocks = hashes[::step].copy()
            for k in range(1, step):
                part = hashes[k::step]
                np.minimum(blocks[: len(part)], part, out=blocks[: len(part)])
            across = -(-size // step) + 1
            windows = blocks
            for k in range(1, min(across, len(blocks))):
                windows = np.minimum(windows[: len(blocks) - k], blocks[k:]) if len(windows) > 1 else windows
            windows = _keyed(windows)
            at, which = np.nonzero(table[windows & np.uint64(len(table) - 1)])
            wanted = windows[at, which]
            low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
            for w, a, b in zip(at[low < high].tolist(), low[low < high].tolist(), high[low < high].tolist(), strict=True):
                found.update((w * step, (w + across) * step, k) for k in owners[a:b].tolist())
        return found


def _keyed(minima: np.ndarray) -> np.ndarray:
    """Minima, which have 32 bits, made unlike those of the other hash functions, in their low bits too."""
    return minima + _OFFSETS


def _find_short_items(docs: DataFrame, items: DataFrame, words: int) -> list[DataFrame]:
    """The documents that hold an item of fewer than ``words`` words, by their runs of as many words; a frame for each pass."""
    n_words = F.size(F.filter(F.split("text", r"[\x20\t-\r]+"), lambda w: w != ""))
    short = written(
        items.where("item_id is not null and text is not null")
        .groupBy(F.col("item_id").cast("long").alias("item_id"))
        .agg(F.max(n_words).cast("int").alias("n"), F.min("text").alias("text"), F.max("text").alias("other"))
        .where((F.col("n") > 0) & (F.col("n") < words) & (F.col("text") == F.col("other"))),
        "short-items",
    )
    passes = -(-short.count() // SHINGLES_A_PASS)

    def search(k: int) -> DataFrame:
        block = short.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).toArrow().combine_chunks()
        sizes, ids = np.array(block.column("n")), np.array(block.column("item_id"))
        classes = {}
        for n in np.unique(sizes).tolist():
            members = np.flatnonzero(sizes == n)
            texts = pa.array(block.column("text").take(pa.array(members)).to_pylist(), pa.large_string())
            hashes = np.concatenate(list(shingle_lists(texts, n)))
            order = np.argsort(hashes, kind="stable")
            classes[n] = hashes[order], ids[members][order]
        index = docs.sparkSession.sparkContext.broadcast(classes)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows: list[tuple] = []
                for n, (hashes, owners) in index.value.items():
                    for doc_id, found in zip(batch.column(0).to_pylist(), shingle_lists(batch.column(1), n), strict=True):
                        found = np.unique(found)
                        low, high = np.searchsorted(hashes, found, "left"), np.searchsorted(hashes, found, "right")
                        for at in np.flatnonzero(low < high).tolist():
                            rows += [(doc_id, item_id, 1, 1) for item_id in owners[low[at] : high[at]].tolist()]
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], [x.split()[0] for x in _FOUND.split(", ")])

        return docs.mapInArrow(run, _FOUND)

    return [search(k) for k in range(passes)]


def find_items(docs: DataFrame, items: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """Every document and item where the document holds ``percent`` or more of the item's distinct shingles.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``. Returns
    ``doc_id``, ``item_id``, ``item_shingles`` and ``shared_shingles``, each pair once.
    Finds are passages: the shared shingles stand within about the item's length.
    Texts that are null or without words hold nothing and are not searched for; a text
    of fewer than ``words`` words is one shingle, and such an item is found wherever
    its words stand in a row. Rows without an id are left out.
    """
    item_sets = written(
        shingle_sets(items.where("item_id is not null").select(F.col("item_id").alias("doc_id"), "text"), words).where(
            F.size("shingles") > 0
        ),
        "items",
    )
    total = item_sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    passes = max(1, -(-total // SHINGLES_A_PASS))
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")

    def search(k: int) -> DataFrame:
        block = item_sets.where(F.pmod(F.xxhash64("doc_id"), F.lit(passes)) == k).toArrow()
        sets = [np.array(x, np.int64).view(np.uint64) for x in block.column("shingles").to_pylist()]
        index = docs.sparkSession.sparkContext.broadcast(ItemIndex(list(zip(block.column("doc_id").to_pylist(), sets, strict=True))))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows: list[tuple] = []
                ids: list[int] = []
                runs: list[np.ndarray] = []

                def flush() -> None:
                    if not runs:
                        return
                    ends = np.cumsum([len(x) for x in runs])
                    pairs = set()
                    # Documents stand one after another; a window's finds are looked for in each that it touches.
                    for start, end, item in index.value.candidates(np.concatenate(runs)):
                        first, last = np.searchsorted(ends, [start, end - 1], side="right").tolist()
                        pairs.update((d, item) for d in range(first, min(last + 1, len(runs))))
                    for d, item in sorted(pairs):
                        item_id, wanted = index.value.items[item]
                        shared = int(np.isin(wanted, runs[d]).sum())
                        if 100 * shared >= percent * len(wanted):
                            rows.append((ids[d], item_id, len(wanted), shared))
                    ids.clear()
                    runs.clear()

                held = 0
                for doc_id, found in zip(batch.column(0).to_pylist(), shingle_lists(batch.column(1), words), strict=True):
                    if len(found):
                        ids.append(doc_id)
                        runs.append(found)
                        held += len(found)
                    if held >= _BLOCK:
                        flush()
                        held = 0
                flush()
                columns = list(zip(*rows, strict=True)) or [[]] * 4
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], [x.split()[0] for x in _FOUND.split(", ")])

        return docs.mapInArrow(run, _FOUND)

    return reduce(DataFrame.unionByName, [*map(search, range(passes)), *_find_short_items(docs, items, words)]).distinct()
