"""Overlap of documents with benchmark items, found by winnowing.

Texts become lower-cased words. Every run of ``gram`` words has a hash, and of
each ``span - gram + 1`` neighbouring hashes the smallest is kept as a
fingerprint. Two texts that share ``span`` words in a row therefore share a
fingerprint. Fingerprints carry the words beside them, so a join of documents
and benchmark on the fingerprint can extend each hit word by word without
reading the texts again. Items shorter than ``span`` words have one
fingerprint, their whole text.

Documents first test their fingerprints against a bitmap of the benchmark's,
whose size is fixed, so the join only shuffles rows that probably match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invkit.llm.shared import materialize
from invkit.session import bound_batches

#: Words that document and item must share in a row.
SPAN = 10
#: Words per fingerprint.
GRAM = 5
#: Bits of a fingerprint that address the benchmark's bitmap of half a megabyte.
BITMAP_BITS = 22
#: Bytes of text whose words are hashed at once.
PIECE = 1 << 20

_U = np.uint64
_BASE, _STEP, _MIX = _U(0x9E3779B97F4A7C15), _U(0xD6E8FEB86659FD93), _U(0xFF51AFD7ED558CCD)
#: The lower-cased byte plus one for bytes of words (letters, digits, all beyond ASCII), else 0.
_WORD_BYTES = np.zeros(256, np.uint8)
for _c in [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0xFF)]:
    _WORD_BYTES[_c] = _c + 1
_WORD_BYTES[0x41:0x5B] = _WORD_BYTES[0x61:0x7B]

_SPOT = "struct<key: bigint, at: int, size: int, before: array<bigint>, after: array<bigint>>"


def _powers(n: int, base: np.uint64) -> np.ndarray:
    return np.multiply.accumulate(np.r_[_U(1), np.full(n - 1, base, np.uint64)])


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _U(32))) * _MIX
    return h ^ (h >> _U(29))


def word_hashes(texts: pa.Array, word_bytes: np.ndarray = _WORD_BYTES) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and where each text's words start (one entry more than texts).

    ``word_bytes`` gives each of the 256 bytes a number, 0 for those that part words.
    """
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, starts, begin = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
    inverse = _U(pow(int(_BASE), -1, 1 << 64))
    up, down = _powers(2, _BASE), _powers(2, inverse)
    while begin < len(data):
        end = min(begin + PIECE, len(data))
        while end < len(data) and word_bytes[data[end]]:  # up to the end of a word
            more = np.flatnonzero(word_bytes[data[end:end + PIECE]] == 0)
            end = end + int(more[0]) if len(more) else min(end + PIECE, len(data))
        letters = word_bytes[data[begin:end]]
        if len(letters) > len(up):
            up, down = _powers(len(letters), _BASE), _powers(len(letters), inverse)
        within = letters > 0
        first = within.copy()
        first[1:] &= ~within[:-1]
        own = offsets[np.searchsorted(offsets, begin):np.searchsorted(offsets, end)] - begin
        first[own] = within[own]
        at = np.flatnonzero(first)
        if len(at):
            hashes.append(_mixed(np.add.reduceat(letters * up[:len(letters)], at) * down[at]))
            starts.append(at + begin)
        begin = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` words."""
    n = max(len(words) - size + 1, 0)
    total = np.full(n, size, np.uint64)
    for i in range(size):
        total = total * _STEP + words[i:i + n]
    return _mixed(total)


def _fingerprints(words: np.ndarray, bounds: np.ndarray, span: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints of all texts."""
    grams = gram_hashes(words, gram)
    width = span - gram + 1
    if len(grams) < width:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    windows = np.flatnonzero(text_of[:len(words) - span + 1] == text_of[span - 1:])
    least = np.lib.stride_tricks.sliding_window_view(grams, width).argmin(axis=1)
    chosen = np.zeros(len(grams), bool)
    chosen[windows + least[windows]] = True
    at = np.flatnonzero(chosen)
    return at, grams[at]


def _spots(words: np.ndarray, bounds: np.ndarray, at: np.ndarray, keys: np.ndarray, sizes: np.ndarray, beside: int,
           outside: int) -> pa.Array:
    """For each text a list of its fingerprints with the ``beside`` words on either side; ``outside`` stands beyond the text."""
    order = np.argsort(at, kind="stable")
    at, keys, sizes = at[order], keys[order], sizes[order]
    text_of = np.searchsorted(bounds, at, side="right") - 1
    low, high = bounds[text_of][:, None], bounds[text_of + 1][:, None]

    def words_at(places: np.ndarray) -> pa.Array:
        there = (places >= low) & (places < high)
        found = np.where(there, words[np.where(there, places, 0)] if len(words) else _U(0), _U(outside))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * beside, pa.int32()),
                                        pa.array(found.ravel().view(np.int64)))

    steps = np.arange(beside)
    before, after = words_at(at[:, None] - 1 - steps), words_at((at + sizes)[:, None] + steps)
    rows = pa.StructArray.from_arrays(
        [pa.array(keys.view(np.int64)), pa.array((at - low[:, 0]).astype(np.int32)), pa.array(sizes.astype(np.int32)),
         before, after], ["key", "at", "size", "before", "after"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds), pa.int32()), rows)


def _parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` with about ``PIECE`` bytes of text at a time: hashes take many times the room of their text."""
    ends = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        stop = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PIECE, side="right"))
        stop = max(stop, start + 1)
        yield batch.slice(start, stop - start)
        start = stop


def _scanned(texts: DataFrame, key: str, span: int, gram: int, bitmap: bytes | None, short: list[int]) -> DataFrame:
    """``key``, ``n_words`` and ``spots`` of each row of ``texts`` (``key``, ``text``).

    Without a bitmap, all fingerprints of benchmark items, short items
    included. With one, those of documents that the bitmap holds, and all runs
    as long as one of the ``short`` items.
    """
    bound_batches(texts.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = None if bitmap is None else np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little").view(bool)
        for batch in (part for whole in batches for part in _parts(whole)):
            words, bounds = word_hashes(batch.column(1))
            lengths = np.diff(bounds)

            def probable(at: np.ndarray, keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, int]:
                if known is None:
                    return at, keys, size
                held = known[(keys & _U(len(known) - 1)).astype(np.int64)]
                at, keys = at[held], keys[held]
                inside = at + size <= bounds[np.searchsorted(bounds, at, side="right")]
                return at[inside], keys[inside], size

            found = [probable(*_fingerprints(words, bounds, span, gram), gram)]
            for size in short if known is not None else range(1, span):
                keys = gram_hashes(words, size)
                at = bounds[:-1][lengths == size] if known is None else np.arange(len(keys))
                found.append(probable(at, keys[at], size))
            spots = _spots(words, bounds, *[np.concatenate(x) for x in (
                [at for at, _, _ in found], [keys for _, keys, _ in found],
                [np.full(len(at), size, np.int64) for at, _, size in found])], span - gram, int(known is None))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lengths, pa.int64()), spots],
                                             [key, "n_words", "spots"])

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")).mapInArrow(
        run, f"`{key}` {kind}, n_words bigint, spots array<{_SPOT}>")


def _bitmap(spots: DataFrame) -> bytes:
    """Bits of all benchmark fingerprints; its size does not depend on their number."""
    place = F.col("key").bitwiseAND((1 << BITMAP_BITS) - 1) + 1
    parts = (spots.groupBy(F.bitmap_bucket_number(place).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    size = 1 << 12
    whole = bytearray(1 << (BITMAP_BITS - 3))
    for row in parts:
        whole[(row.part - 1) * size:row.part * size] = row.bits
    return bytes(whole)


def _shared_words(mine: Column, theirs: Column, most: int) -> Column:
    """How many words in a row, from the fingerprint outwards, are equal."""
    out = F.lit(most)
    for i in reversed(range(most)):
        out = F.when(mine[i] != theirs[i], F.lit(i)).otherwise(out)
    return out


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``spans`` and ``items``.

    ``spans`` are the parts (``start``, ``end`` in words, end exclusive) that
    lie in some item: ``span`` words in a row, or a whole shorter item. They
    are sorted and may overlap. ``items`` are the ``item_id`` of those items as
    sorted strings. NULL and empty texts have no words and match nothing, on
    either side. Repeated documents get a row each; an item without an id marks
    spans but is not listed.
    """
    if not 0 < gram <= span:
        raise ValueError("gram must lie between 1 and span")
    items = _scanned(benchmark, "item_id", span, gram, None, [])
    items = materialize(items.select("item_id", F.explode("spots").alias("spot")).select("item_id", "spot.*"), "benchmark_spots")
    short = [row["size"] for row in items.filter(F.col("size") != gram).select("size").distinct().collect()]
    if items.filter((F.col("size") == gram) & (F.element_at("after", 1) == 1) & (F.element_at("before", 1) == 1)).limit(1).count():
        short.append(gram)  # an item of just as many words as a fingerprint
    scanned = _scanned(docs, "doc_id", span, gram, _bitmap(items), sorted(short))
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()), "document_spots")

    mine = scanned.select("row", F.explode("spots").alias("mine")).select("row", "mine.*").distinct()
    theirs = items.select("item_id", "key", "size", F.col("before").alias("_before"), F.col("after").alias("_after"))
    left = _shared_words(F.col("before"), F.col("_before"), span - gram)
    right = _shared_words(F.col("after"), F.col("_after"), span - gram)
    # Beyond both ends of an item stands 1, which no document word equals: it was shorter than a span.
    whole = (F.element_at("_before", 1) == 1) & (F.element_at("_after", 1) == 1) if span > gram else F.lit(False)
    hits = (mine.join(theirs, ["key", "size"])
            .select("row", "item_id", "at", "size", F.when(whole, 0).otherwise(left).alias("left"),
                    F.when(whole, 0).otherwise(right).alias("right"), whole.alias("whole"))
            .filter(F.col("whole") | (F.col("left") + F.col("size") + F.col("right") >= span)))
    found = hits.groupBy("row").agg(
        F.sort_array(F.collect_set(F.struct((F.col("at") - F.col("left")).alias("start"),
                                            (F.col("at") + F.col("size") + F.col("right")).alias("end")))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    none = F.array().cast("array<struct<start: int, end: int>>")
    return scanned.drop("spots").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("spans", none).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def covered_words(spans: Column) -> Column:
    """Words that lie in at least one of the sorted spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(spans, start, lambda acc, s: F.struct(
        (acc["n"] + F.greatest(s["end"] - F.greatest(s["start"], acc["reach"]), F.lit(0))).alias("n"),
        F.greatest(acc["reach"], s["end"]).alias("reach")), lambda acc: acc["n"])
