"""Helpers that several text operators use: written intermediate tables and word arrays."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strideframe.workspace import new_dir

#: Word separators: space and the ASCII control characters tab to carriage return.
SPACE_BYTES = b"\t\n\x0b\x0c\r "

_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[list(SPACE_BYTES)] = True
_SLICE_BYTES = 1 << 20


#: Lets Spark delete a query's shuffle files when it ends, not when the garbage collector gets to it.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Whole texts that a Python function gets at a time; Spark's own 10,000 take tens of megabytes on both sides of each task.
TEXTS_AT_A_TIME = 500


def written(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """Write a frame as Parquet in the shared folder and read it back, which cuts its lineage.

    The shuffle files behind it are deleted then, as nothing reads them again. ``batch_rows``
    limits the rows that Python functions in the frame get at a time, to save memory.
    """
    conf = df.sparkSession.conf
    path, before = new_dir(df.sparkSession, name), {k: conf.get(k) for k in (_CLEAN_UP, _BATCH_ROWS)}
    conf.set(_CLEAN_UP, "true")
    if batch_rows:
        conf.set(_BATCH_ROWS, str(batch_rows))
    try:
        df.write.parquet(path)
    finally:
        for key, value in before.items():
            conf.set(key, value)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit of 64-bit values over the whole value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_ANY_BYTE = _BYTE.copy()
_BYTE[list(SPACE_BYTES)] = 0
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[65:91] = _BYTE[97:123]
_BASE = 0xD6E8FEB86659FD93
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        size = max(n, _SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[k] = np.multiply.accumulate(row)
    return _powers[0], _powers[1]


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Prefix hashes of bytes, with the factors that make them independent of place.

    The hash of ``data[a:b]`` is ``(sums[b] - sums[a]) * factors[a]``.
    """
    power, inverse = _power_tables(len(data) + 1)
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_ANY_BYTE[data] * power[: len(data)])]), inverse


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and the offsets of its texts; a null is an empty text."""
    if not pa.types.is_large_string(texts.type):
        texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if offsets else np.zeros(1, np.int64)
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), at


def _word_hashes(data: np.ndarray, at: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word of the texts in ``data``, and the first word's number for each text."""
    word = ~_IS_SPACE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    edge = at[:-1][at[:-1] < at[1:]]
    first[edge] = word[edge]
    starts = np.flatnonzero(first)
    numbers = np.searchsorted(starts, at)
    if not len(starts):
        return np.zeros(0, np.uint64), numbers
    power, inverse = _power_tables(len(data))
    sums = np.add.reduceat((_BYTE_LOWER if lower else _BYTE)[data] * power[: len(data)], starts)
    return mix(sums * inverse[starts]), numbers


def shingle_lists(texts: pa.Array, words: int, lower: bool = True) -> Iterator[np.ndarray]:
    """For each text the hashes of its runs of ``words`` words, in order, repeats included.

    A text with fewer words yields one hash of its whole word sequence, one
    without words yields none. Texts are taken in slices of about a megabyte.
    """
    data, at = text_bytes(texts)
    low = 0
    weights = mix(np.arange(1, words + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)) | np.uint64(1)
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(at, at[low] + _SLICE_BYTES, side="right")) - 1)
        high = min(high, len(texts))
        hashes, numbers = _word_hashes(data[at[low] : at[high]], at[low : high + 1] - at[low], lower)
        runs = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
        for k in range(words):
            runs += hashes[k : k + len(runs)] * weights[k]
        runs = mix(runs)
        for a, b in zip(numbers[:-1].tolist(), numbers[1:].tolist(), strict=True):
            if b - a >= words:
                yield runs[a : b - words + 1]
            elif b > a:
                yield mix(np.array([(hashes[a:b] * weights[: b - a]).sum() + np.uint64(b - a)], np.uint64))
            else:
                yield np.zeros(0, np.uint64)
        low = high
