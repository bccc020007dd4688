"""Packing of tokenised documents into windows of equal capacity by multiway differencing.

Each task tokenises its documents, cuts off full windows and gathers the rests.
A batch of rests is divided over as few windows as could hold it: every rest
starts as a partition of its own with all its weight in one window, and the two
partitions with the largest imbalances are merged again and again, the heaviest
window of one with the lightest of the other (Karmarkar-Karp). That ends in
windows of nearly equal length. If the longest exceeds the capacity, the batch
is divided over one window more. No rows are shuffled.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Rests that one division takes: more leave less padding and take more memory and time.
BATCH = 400
#: Tokens of the small pieces that even out windows, and their share of all tokens in a division.
GRAIN, GRAIN_SHARE = 32, 0.06
#: How byte-level BPE splits a text before merging.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenIds:
    """A byte-level BPE tokenizer file, run by tiktoken, which gives the same ids in a quarter of the time.

    The file's ids must follow the order of its merges. Texts that name a special
    token go through the tokenizer itself.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The vocabulary writes bytes as characters: printable ones as themselves, the rest from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        chars = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(plain)))}
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=False).items()
        ranks = {bytes(chars[c] for c in word): k for word, k in vocabulary if word not in self.special}
        self.plain = tiktoken.Encoding("words", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str, special: bool = True) -> bytes:
        """The ids as unsigned little-endian 32-bit numbers; without ``special``, names of special tokens are plain text."""
        if special and any(x in text for x in self.special):
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self.plain.encode_ordinary(text)
        return np.array(ids, "<u4").tobytes()


def difference(lengths: list[int], n: int) -> list[list[int]]:
    """Divide items over ``n`` windows of nearly equal sums; each window lists its items' numbers.

    A partition is kept as its windows that hold more than the lightest, so that a
    merge costs no more than the windows in use.
    """
    # (-imbalance, tie, sums above the lightest window in falling order, their items, items of windows at the lightest)
    heap = [(-x, k, np.array([x]), [[k]]) for k, x in enumerate(lengths)]
    heapq.heapify(heap)
    tie = len(heap)
    while len(heap) > 1:
        (_, _, a, a_items), (_, _, b, b_items) = heapq.heappop(heap), heapq.heappop(heap)
        if len(a) + len(b) <= n:
            sums, items = np.concatenate([a, b]), a_items + b_items
        else:
            # The heaviest windows of one meet the lightest of the other.
            sums = np.zeros(n, np.int64)
            sums[: len(a)] = a
            sums[n - len(b) :] += b[::-1]
            head, both = n - len(b), len(a)
            b_back = b_items[::-1]
            items = a_items[:head] + [x + y for x, y in zip(a_items[head:both], b_back, strict=False)] + b_back[both - head :]
        order = np.argsort(-sums, kind="stable")
        sums, items = sums[order], [items[k] for k in order.tolist()]
        if len(sums) == n:
            sums = sums - sums[-1]
        heapq.heappush(heap, (-int(sums[0] - (sums[-1] if len(sums) == n else 0)), tie, sums, items))
        tie += 1
    return heap[0][3] if heap else []


def windows_for(lengths: list[int], capacity: int) -> list[list[int]]:
    """Divide items over as few windows as differencing can, none above the capacity."""
    n = -(-sum(lengths) // capacity)
    while True:
        windows = difference(lengths, n)
        if all(sum(lengths[k] for k in w) <= capacity for w in windows):
            return windows
        n += 1


_PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, token_ids binary"
)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = 2048, batch: int = BATCH) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens; one row for each piece.

    A document is its token ids followed by ``end_id``; a null text is an empty
    one. Pieces tell the ids before them in the document (``start``), their
    ``length``, place (``sequence_id``, ``offset``) and ids (``token_ids``, unsigned
    little-endian 32-bit; ``ids_crc32``). Rows may repeat or lack a ``doc_id``; every
    row is packed. The tokenizer must be a byte-level BPE, and its file must be
    readable on every executor. Sequence ids grow within a task and are unique.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = TokenIds(tokenizer_path)
        end = np.array([end_id], "<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        rests: list[tuple] = []
        rows: list[tuple] = []

        def row(doc_id, start: int, ids: bytes, total: int, offset: int) -> None:
            rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total, sequence, offset, ids))

        def flush() -> pa.RecordBatch:
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 8
            rows.clear()
            kinds = [pa.int64()] * 7 + [pa.binary()]
            return pa.record_batch(
                [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in _PIECES.split(", ")]
            )

        def divide() -> None:
            nonlocal sequence
            for window in windows_for([len(r[2]) // 4 for r in rests], capacity):
                offset = 0
                for k in window:
                    row(*rests[k], offset)
                    offset += len(rests[k][2]) // 4
                sequence += 1
            rests.clear()

        held = grains = 0
        for part in batches:
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                ids = (tokens.encode(text) if text else b"") + end
                total = len(ids) // 4
                full = total - total % capacity
                for start in range(0, full, capacity):
                    row(doc_id, start, ids[4 * start : 4 * (start + capacity)], total, 0)
                    sequence += 1
                rest = total - full
                held += rest
                # Some documents go in small pieces, which even out the windows.
                step = GRAIN if grains < GRAIN_SHARE * held else capacity
                grains += rest if step == GRAIN else 0
                rests += [(doc_id, k, ids[4 * k : 4 * min(total, k + step)], total) for k in range(full, total, step)]
                if len(rests) >= batch:
                    divide()
                    held = grains = 0
                if len(rows) >= batch:
                    yield flush()
        divide()
        yield flush()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, _PIECES)
