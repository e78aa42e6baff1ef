"""Packing tokenised documents into training sequences of fixed length.

Each task packs its own documents as they come. Full sequences are cut off a
document first; the rest goes to the partly filled sequence that the
sum-of-squares rule names: an array counts the open sequences at each fill
level, and the document joins the level after which the sum of the squared
counts is smallest, or starts a new sequence. That keeps open sequences few
and levels varied, so that later documents find a place to fit.

Whenever too many sequences are open, and once a task has seen all its
documents, what the open ones hold is cut anew into full sequences. The last
rest is cut into powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from invkit.llm.bpe import chunks, token_ids
from invkit.llm.shared import text_or_empty
from invkit.session import bound_batches

#: Tokens of a full sequence; a power of two.
LENGTH = 2048
#: Token that ends every document.
END_TOKEN = 1
#: Open sequences of a task, each of less than ``LENGTH`` tokens in memory.
MOST_OPEN = 512
#: Pieces returned at a time.
ROWS = 2000

_FIELDS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]


class Packer:
    """Places documents into sequences and collects finished pieces in ``rows``."""

    def __init__(self, length: int = LENGTH, first_id: int = 0, most_open: int = MOST_OPEN):
        if length < 2 or length & (length - 1):
            raise ValueError("the length must be a power of two")
        self.length, self.next_id, self.most_open = length, first_id, most_open
        self.levels = np.zeros(length, np.int64)  # open sequences by fill level
        self.open: dict[int, list[list]] = {}  # their pieces: (document, start, ids, tokens of the document)
        self.n_open = 0
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        """Place one document, given as little-endian 32-bit ids."""
        total, width = len(ids) // 4, 4 * self.length
        whole = total // self.length * width
        for at in range(0, whole, width):
            self._close([(doc_id, at // 4, ids[at:at + width], total)])
        if whole < len(ids):
            self._place((doc_id, whole // 4, ids[whole:], total))
            if self.n_open > self.most_open:
                self._cut_anew()

    def _best_level(self, size: int) -> int:
        """The level to join (0: a new sequence) by the change in the sum of squares; full levels don't count."""
        n = self.levels
        levels = np.flatnonzero(n[:self.length - size + 1])
        after = levels + size
        gain = 1 - 2 * n[levels] + np.where(after < self.length, 2 * n[after % self.length] + 1, 0)
        if not len(levels) or 2 * n[size] + 1 < gain.min():
            return 0
        return int(levels[len(levels) - 1 - gain[::-1].argmin()])  # the fullest among equals

    def _place(self, piece: tuple) -> None:
        size = len(piece[2]) // 4
        level = self._best_level(size)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.levels[level] -= 1
            self.n_open -= 1
        pieces.append(piece)
        if level + size == self.length:
            self._close(pieces)
        else:
            self.open.setdefault(level + size, []).append(pieces)
            self.levels[level + size] += 1
            self.n_open += 1

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids) // 4, zlib.crc32(ids), total, self.next_id, offset, ids))
            offset += len(ids) // 4
        self.next_id += 1

    def _cut_anew(self, last: bool = False) -> None:
        """Fill sequences with what the open ones hold; keep the rest open, or cut it into powers of two."""
        pieces = [p for level in sorted(self.open, reverse=True) for held in self.open[level] for p in held]
        left = sum(len(p[2]) for p in pieces) // 4
        self.levels[:], self.open, self.n_open = 0, {}, 0
        pieces.reverse()
        while left >= self.length or (last and left):
            room = min(self.length, 1 << (left.bit_length() - 1))
            left -= room
            taken = []
            while room:
                doc_id, start, ids, total = pieces.pop()
                part = ids[:4 * room]
                taken.append((doc_id, start, part, total))
                room -= len(part) // 4
                if len(part) < len(ids):
                    pieces.append((doc_id, start + len(part) // 4, ids[len(part):], total))
            self._close(taken)
        if left:
            self.open, self.n_open = {left: [pieces[::-1]]}, 1
            self.levels[left] = 1

    def finish(self) -> None:
        """Close every open sequence."""
        self._cut_anew(last=True)


def pack(docs: DataFrame, definition: str, length: int = LENGTH, end_token: int = END_TOKEN, with_ids: bool = True,
         text: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts, where it lies and its ids.

    ``definition`` is the JSON text of a tokenizer whose tokens never span
    white space. Every document ends with ``end_token``; NULL and empty texts
    consist of it alone. ``start`` counts the document's ids before the piece,
    ``offset`` those before it in its sequence. Sequences hold ``length`` ids,
    or a smaller power of two at the end of a task. Repeated rows are packed
    each. ``with_ids=False`` leaves out the ids themselves.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    shared = spark.sparkContext.broadcast(definition)
    kind = docs.schema["doc_id"].dataType.simpleString()
    fields = _FIELDS if with_ids else _FIELDS[:-1]

    def table(rows: list[tuple], doc_type: pa.DataType) -> pa.RecordBatch:
        columns = [*zip(*rows)]
        arrays = [pa.array(columns[0], doc_type), *[pa.array(c, pa.int64()) for c in columns[1:7]]]
        if with_ids:
            offsets = np.cumsum([0, *columns[2]]).astype(np.int32)
            arrays.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(columns[7]), np.int32))))
        return pa.RecordBatch.from_arrays(arrays, fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, end = token_ids(shared.value), end_token.to_bytes(4, "little")
        packer = Packer(length, TaskContext.get().partitionId() << 36)
        doc_type = pa.int64()
        for batch in batches:
            doc_type = batch.column(0).type
            for doc_id, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, b"".join(map(ids_of, chunks(body.as_py()))) + end)
                if len(packer.rows) >= ROWS:
                    yield table(packer.rows, doc_type)
                    packer.rows = []
        packer.finish()
        if packer.rows:
            yield table(packer.rows, doc_type)

    numbers = ", ".join(f"`{f}` bigint" for f in _FIELDS[1:7])
    return docs.select("doc_id", text_or_empty(text).alias("text")).mapInArrow(
        run, f"doc_id {kind}, {numbers}" + ", ids array<int>" * with_ids)
