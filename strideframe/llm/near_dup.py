"""Near-duplicate documents by b-bit MinHash, with every link confirmed on the full shingle sets.

Each document is sketched by the minima of 128 hash functions over its word
shingles. Groups of minima (bands) propose candidates; the lowest bits of all
minima, packed into a few words, estimate a candidate's similarity by counting
equal positions, corrected for chance matches; what may reach the threshold is
compared exactly. Documents with equal shingle sets are first folded into one.

Pairs within a bucket are not listed. Each bucket links its documents to one of
them; buckets that then lie in one component are done. Others get another hub.
What is still apart after that is compared where two documents share one of their
rarest shingles, which every pair of similar sets does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strideframe.llm.shared import TEXTS_AT_A_TIME, mix, shingle_lists, written

#: With 32 bands of 4 minima, two sets of similarity 0.75 share none with a chance of 5 in a million.
BANDS, ROWS = 32, 4
MINIMA = BANDS * ROWS
#: Bits kept of each minimum, and how far an estimate may lie below the threshold: five standard deviations.
LOW_BITS, SLACK = 4, 0.2
_FACTORS = mix(np.arange(1, MINIMA + 1, dtype=np.uint64) * np.uint64(0x8CB92BA72F3D8DD7)) | np.uint64(1)
_BLOCK = 2048

_SKETCH = "doc_id long, n_shingles long, set_id string, bands array<long>, bits array<long>"


def _sketches(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray | None]]:
    """The distinct shingle hashes and the minima of each text; no minima without words."""
    for runs in shingle_lists(texts, words):
        found = np.unique(runs)
        if not len(found):
            yield found, None
            continue
        minima = np.full(MINIMA, 0xFFFFFFFF, np.uint64)
        for k in range(0, len(found), _BLOCK):
            hashes = _FACTORS[:, None] * found[None, k : k + _BLOCK]
            minima = np.minimum(minima, hashes.min(axis=1) >> np.uint64(32))
        yield found, minima


def sketch(docs: DataFrame, words: int = 5) -> DataFrame:
    """For each row its number of shingles, an id of its shingle set, its band keys and its packed low bits."""
    band = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for found, minima in _sketches(batch.column(1), words):
                if minima is None:
                    rows.append((0, None, None, None))
                    continue
                keys = band.copy()
                for k in range(ROWS):
                    keys = mix(keys ^ minima[k::ROWS])
                low = minima.astype(np.uint8)
                planes = np.concatenate([np.packbits((low >> k) & 1) for k in range(LOW_BITS)])
                rows.append((len(found), xxhash.xxh3_128_hexdigest(found.tobytes()), keys.view(np.int64), planes.view(np.int64)))
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            kinds = (pa.int64(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.record_batch(
                [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))],
                ["doc_id", "n_shingles", "set_id", "bands", "bits"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _SKETCH)


def shingle_sets(docs: DataFrame, words: int = 5) -> DataFrame:
    """``doc_id`` and the distinct shingle hashes of each row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [np.unique(x).view(np.int64) for x in shingle_lists(batch.column(1), words)]
            yield pa.record_batch([batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, shingles array<long>")


def may_reach(a: Column, b: Column, percent: int) -> Column:
    """Whether the packed bits of two sketches allow a similarity of ``percent``."""
    half = MINIMA // 64
    differing = [
        reduce(Column.bitwiseOR, (a[p * half + k].bitwiseXOR(b[p * half + k]) for p in range(LOW_BITS))) for k in range(half)
    ]
    equal = MINIMA - sum((F.bit_count(x) for x in differing[1:]), F.bit_count(differing[0]))
    chance = 2.0**-LOW_BITS
    return equal >= MINIMA * (chance + (1 - chance) * (percent / 100 - SLACK))


def rare_partners(full: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` of documents in different components that share one of their rarest shingles.

    ``full`` holds ``doc_id``, ``component`` and ``shingles``. Of two sets of ``n`` shingles that
    reach the similarity, the ``n - ceil(percent * n / 100) + 1`` rarest of each have one in common,
    so no link is missed. A passage that many documents share is common and proposes nothing.
    """
    rows = full.select("doc_id", "component", F.size("shingles").alias("n"), F.explode("shingles").alias("shingle"))
    held = rows.groupBy("shingle").agg(F.count("*").alias("held")).where("held > 1")
    # Shingles of a single document come first in the order and match nothing, so only their number counts.
    rare = F.expr(f"size(found) + 1 - ({percent} * n + 99) div 100").cast("int")
    firsts = written(
        rows.join(held.hint("merge"), "shingle")
        .groupBy("doc_id", "component", "n")
        .agg(F.sort_array(F.collect_list(F.struct("held", "shingle"))).alias("found"))
        .where(rare > 0)
        .select("doc_id", "component", "n", F.size("found").alias("size"), F.posexplode(F.slice("found", F.lit(1), rare)).alias("k", "s"))
        .select("doc_id", "component", "n", (F.col("size") - F.col("k")).alias("left"), "s.shingle"),
        "rare-shingles",
    )
    a, b = firsts.alias("a"), firsts.alias("b")
    # From the first shingle that two sets share on, both must hold as many as they have to share.
    enough = F.least("a.left", "b.left") * (100 + percent) >= percent * (F.col("a.n") + F.col("b.n"))
    apart = (F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.component") != F.col("b.component"))
    pairs = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & apart & enough)
    return pairs.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))


def _links(pairs: DataFrame, sets: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate pairs ``(a, b)`` whose full shingle sets are similar enough."""
    bits = sets.select("doc_id", "bits")
    likely = written(
        pairs.distinct()
        .join(bits.toDF("a", "a_bits"), "a")
        .join(bits.toDF("b", "b_bits"), "b")
        .where(may_reach(F.col("a_bits"), F.col("b_bits"), percent))
        .select("a", "b"),
        "near-pairs",
    )
    shared = F.size(F.array_intersect("a_set", "b_set"))
    both = F.size("a_set") + F.size("b_set") - shared
    found = likely.join(full.toDF("a", "a_set"), "a").join(full.toDF("b", "b_set"), "b").where(100 * shared >= percent * both)
    return written(found.select("a", "b").distinct(), "links")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in the links ``(a, b)``.

    Every id's larger neighbours, then its smaller ones, are tied to its smallest
    neighbour until nothing changes; the number of rounds grows with the logarithm of
    the longest chain. Only two sums for each round reach the driver.
    """
    edges = written(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(low, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u <> v").distinct()
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(small.unionByName(low.toDF("u", "v")).distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            roots = edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct()
            return edges.toDF("id", "component").unionByName(roots)
        before = now


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """For each row ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` (true for the component's smallest id).

    Two documents are linked when their sets of distinct ``words``-word shingles, A-Z
    in lower case, have a similarity of ``percent`` or more; fewer words form one
    shingle. Texts that are null or without words are linked with nothing and kept.
    Rows without ``doc_id`` take no part and are kept, with a null component. Rows
    that share a ``doc_id`` should hold one text; they are kept or not together.
    """
    docs = docs.select("doc_id", "text")
    sketches = written(sketch(docs, words), "sketches", TEXTS_AT_A_TIME)
    # One document stands for all with its shingle set.
    folded = (
        sketches.where("set_id is not null and doc_id is not null")
        .groupBy("set_id")
        .agg(F.min_by(F.struct("doc_id", "bands", "bits"), "doc_id").alias("s"))
    )
    sets = written(folded.select("set_id", "s.*"), "shingle-sets")
    # Only buckets with several documents matter. The merge hints keep the plan the same at every size.
    buckets = sets.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    several = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    buckets = written(buckets.join(several.hint("merge"), "bucket"), "buckets")
    ids = buckets.select(F.col("doc_id").alias("id")).distinct().hint("merge")
    full = written(shingle_sets(docs.join(ids, docs["doc_id"] == ids["id"], "left_semi"), words), "full-sets", TEXTS_AT_A_TIME)

    def hubs(rows: DataFrame, order: Column) -> DataFrame:
        """Each document with the first one of its bucket, where they are still apart."""
        hub = rows.groupBy("bucket").agg(F.min_by(F.struct("doc_id", "component"), order).alias("hub"))
        pairs = rows.join(hub, "bucket").where("component <> hub.component")
        return pairs.select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"))

    def apart(found: DataFrame) -> DataFrame:
        """The rows of buckets of three or more documents that lie in several components."""
        rows = (
            buckets.where("n > 2")
            .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .withColumn("component", F.coalesce("component", "doc_id"))
        )
        split = (
            rows.groupBy("bucket")
            .agg(F.min("component").alias("low"), F.max("component").alias("high"))
            .where("low < high")
            .select("bucket")
        )
        return written(rows.join(split, "bucket"), "open-buckets")

    links = _links(hubs(buckets.withColumn("component", F.col("doc_id")), F.col("doc_id")), sets, full, percent)
    found = components(links)
    left = apart(found)
    if not left.isEmpty():
        links = links.unionByName(_links(hubs(left, F.xxhash64("component", "doc_id")), sets, full, percent))
        found = components(links)
        left = apart(found)
    if not left.isEmpty():
        open_sets = full.join(left.select("doc_id", "component").distinct(), "doc_id")
        pairs = rare_partners(open_sets, percent)
        found = components(links.unionByName(_links(pairs, sets, full, percent)))
    of_set = (
        sets.select("set_id", "doc_id")
        .join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left")
        .select("set_id", F.coalesce("component", "doc_id").alias("component"))
    )
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (
        sketches.select("doc_id", "n_shingles", "set_id")
        .join(of_set, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )
