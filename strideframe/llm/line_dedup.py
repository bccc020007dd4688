"""Removal of lines that repeat across documents, with two Bloom filters as a first sieve.

One pass hashes every line's key into a filter of keys seen once and, when a
key is met again, into a filter of keys seen twice. Only lines that the second
filter suspects are shuffled, to confirm them by their whole key and to find
the document that keeps them. The filters grow with the number of documents up
to a bound; more lines than they are made for only raise the share of lines
that is shuffled, never change the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strideframe.llm.shared import SPACE_BYTES, TEXTS_AT_A_TIME, written

#: Least and most bits of each filter; about 16 for every distinct line keep false suspects below one in a thousand.
FILTER_BITS, MOST_FILTER_BITS = 1 << 26, 1 << 31
_BITS_A_DOCUMENT = 64
_SEGMENT_BITS = 1 << 19
#: Documents whose lines a task holds as Python objects at a time, and keys that a line found in very many documents is spread over.
_DOCS, _SALTS = TEXTS_AT_A_TIME, 16


def line_key(line: bytes, min_chars: int) -> bytes:
    """What makes two lines equal: the trimmed line, A-Z in lower case; empty when under ``min_chars``."""
    key = line.strip(SPACE_BYTES).lower()
    return key if len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars else b""


def _text_keys(text: str | None, min_chars: int) -> list[bytes]:
    return [line_key(x, min_chars) for x in (text or "").encode("utf-8", "surrogatepass").split(b"\n")]


def _places(hashes: np.ndarray, bits: int, n: int) -> list[np.ndarray]:
    """The ``n`` filter bits of each hash, one or two."""
    return [hashes % np.uint64(bits), (hashes >> np.uint64(32)) * np.uint64(0x9E3779B1) % np.uint64(bits)][:n]


def _put(bitmap: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, places >> np.uint64(3), np.uint8(1) << (places & np.uint64(7)).astype(np.uint8))


def maybe_repeated(bitmap: np.ndarray, hashes: np.ndarray, n: int = 2) -> np.ndarray:
    """Which hashes have all their ``n`` bits in the filter."""
    found = np.ones(len(hashes), bool)
    for places in _places(hashes, 8 * len(bitmap), n):
        found &= (bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1 > 0
    return found


def seen_twice(
    docs: DataFrame, hashes_of: Callable[[pa.RecordBatch], np.ndarray], bits: int, n: int = 2, batch_rows: int | None = None
) -> np.ndarray:
    """The bitmap of the filter of hashes found in two documents at least, merged over all tasks.

    ``hashes_of`` gives a batch's hashes, each once for each document that holds it.
    """
    if bits % _SEGMENT_BITS:
        raise ValueError(f"the filter's bits must be a multiple of {_SEGMENT_BITS}")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            hashes, counts = np.unique(hashes_of(batch), return_counts=True)
            again = (counts > 1) | maybe_repeated(once, hashes, n)
            for places in _places(hashes, bits, n):
                _put(twice, places[again])
                _put(once, places)
        size = _SEGMENT_BITS // 8
        for k in range(0, bits // 8, size):
            used = np.flatnonzero(once[k : k + size]).astype(np.uint32)
            if len(used):
                yield pa.record_batch(
                    {
                        "segment": pa.array([k // size], pa.int32()),
                        "places": pa.array([used.tobytes()]),
                        "once": pa.array([once[k : k + size][used].tobytes()]),
                        "twice": pa.array([twice[k : k + size][used].tobytes()]),
                    }
                )

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["segment"] not in held:
                    held[row["segment"]] = (np.zeros(_SEGMENT_BITS // 8, np.uint8), np.zeros(_SEGMENT_BITS // 8, np.uint8))
                once, twice = held[row["segment"]]
                at = np.frombuffer(row["places"], np.uint32)
                new = np.frombuffer(row["once"], np.uint8)
                twice[at] |= np.frombuffer(row["twice"], np.uint8) | (once[at] & new)
                once[at] |= new
        for k, (_, twice) in held.items():
            yield pa.record_batch({"segment": pa.array([k], pa.int32()), "twice": pa.array([twice.tobytes()])})

    segments = (
        docs.mapInArrow(fill, "segment int, places binary, once binary, twice binary")
        .repartition("segment")
        .mapInArrow(merge, "segment int, twice binary")
    )
    bitmap = np.zeros(bits // 8, np.uint8)
    size = _SEGMENT_BITS // 8
    for row in written(segments, "filter", batch_rows).collect():  # bits / 8 bytes in all
        bitmap[row["segment"] * size : (row["segment"] + 1) * size] = np.frombuffer(row["twice"], np.uint8)
    return bitmap


def filter_size(n_docs: int) -> int:
    """Bits of a filter for the lines of so many documents, a power of two between the two bounds."""
    return min(max(FILTER_BITS, 1 << (_BITS_A_DOCUMENT * n_docs).bit_length()), MOST_FILTER_BITS)


def repeated_line_drops(docs: DataFrame, min_chars: int = 10, filter_bits: int | None = None) -> DataFrame:
    """For each document that loses lines: ``doc_id`` and the hashes of the line keys that it loses.

    The filters are sized by the number of documents unless ``filter_bits`` is given.
    """
    filter_bits = filter_bits or filter_size(docs.count())
    docs = docs.select("doc_id", "text").where("doc_id is not null and text is not null")

    def key_hashes(batch: pa.RecordBatch) -> np.ndarray:
        parts = (batch.column(1).slice(k, _DOCS).to_pylist() for k in range(0, batch.num_rows, _DOCS))
        found = [np.array([xxhash.xxh3_64_intdigest(k) for t in p for k in set(_text_keys(t, min_chars)) if k], np.uint64) for p in parts]
        return np.concatenate(found) if found else np.zeros(0, np.uint64)

    bitmap = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, key_hashes, filter_bits, batch_rows=_DOCS))  # filter_bits / 8 bytes

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, _DOCS) for b in batches for k in range(0, b.num_rows, _DOCS)):
            ids, keys, hashes = [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for key in set(_text_keys(text, min_chars)):
                    if key:
                        ids.append(doc_id)
                        keys.append(key)
                        hashes.append(xxhash.xxh3_64_intdigest(key))
            found = np.array(hashes, np.uint64)
            hit = pa.array(maybe_repeated(bitmap.value, found))
            yield pa.record_batch(
                {"doc_id": pa.array(ids, pa.int64()), "line_key": pa.array(keys, pa.binary()), "line_hash": pa.array(found.view(np.int64))}
            ).filter(hit)

    lines = docs.mapInArrow(suspects, "doc_id long, line_key binary, line_hash long")
    repeated = (
        lines.groupBy("line_key")
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id")
        .select("line_key", "first_id", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    )
    lost = (
        lines.withColumn("salt", F.pmod("doc_id", F.lit(_SALTS)).cast("int"))
        .join(repeated, ["line_key", "salt"])
        .where("doc_id > first_id")
        .groupBy("doc_id")
        .agg(F.collect_set("line_hash").alias("lost"))
    )
    # Written, so that the lines' shuffle files are gone before the whole texts are shuffled.
    return written(lost, "lost-lines", _DOCS)


_CUT = T.StructType(
    [T.StructField("text", T.StringType()), T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())]
)


@F.udf(_CUT, useArrow=True)
def _without(text, lost, min_chars):
    if lost is None:
        return None
    lines = (text or "").split("\n")
    gone = {x % (1 << 64) for x in lost}
    keys = _text_keys(text, min_chars)
    kept = [x for x, key in zip(lines, keys, strict=True) if not (key and xxhash.xxh3_64_intdigest(key) in gone)]
    return "\n".join(kept), len(lines), len(lines) - len(kept)


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, filter_bits: int | None = None) -> DataFrame:
    """Remove lines whose key stands in several documents from all but the smallest ``doc_id``.

    Returns ``doc`` (the input row, ``doc.text`` untouched), ``text`` (what is
    left), ``n_lines`` and ``n_dropped``; nesting the row keeps any extra column,
    whatever its name. A line's key is the trimmed line with A-Z in lower case;
    keys under ``min_chars`` characters never count. Within the keeping document
    repeated lines stay. A null text counts as one empty line and stays null;
    rows without ``doc_id`` stay whole and count for nothing; rows that share a
    ``doc_id`` are one document. An empty table gives an empty result.
    """
    lost = repeated_line_drops(docs, min_chars, filter_bits)
    rows = docs.select(F.struct(*docs.columns).alias("doc"))
    joined = rows.join(lost.hint("shuffle_hash"), F.col("doc.doc_id") == F.col("doc_id"), "left")
    # Only texts that lose lines go to Python. Spark would run a deterministic function again for each filter on its result.
    cut = _without.asNondeterministic()(F.when(F.col("lost").isNotNull(), F.col("doc.text")), "lost", F.lit(min_chars))
    breaks = F.length("doc.text") - F.length(F.replace("doc.text", F.lit("\n"), F.lit("")))
    return joined.select("doc", cut.alias("cut")).select(
        "doc",
        F.when(F.col("cut").isNull(), F.col("doc.text")).otherwise(F.col("cut.text")).alias("text"),
        F.coalesce("cut.n_lines", 1 + breaks, F.lit(1)).cast("long").alias("n_lines"),
        F.coalesce("cut.n_dropped", F.lit(0)).cast("long").alias("n_dropped"),
    )
