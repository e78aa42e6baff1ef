"""Near-duplicate groups by SimHash fingerprints.

Fingerprints that differ in few bits link their documents; linked documents
form a group. Links are found through an embedding: the 64 bits are cut into
segments of two, and each segment is replaced by its number of set bits.
The Manhattan distance of two such vectors never exceeds the number of
differing bits, so a range join of the vectors finds every link. The grid of
that join takes groups of segments as its cells: with ``GROUPS`` groups and at
most ``max_bits`` differing bits, at least ``GROUPS - max_bits`` groups agree
in full, so vectors meet in the cell of each such choice of groups. Cells are
compared in tasks that first apply the vector distance and then count the
differing bits exactly, and that return links joining the members of a cell,
never all its pairs. Cells with many members are dealt in blocks over many
tasks.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invkit.llm.components import smallest_reachable
from invkit.llm.shared import materialize
from invkit.session import bound_batches

#: Groups of segments that form the grid.
GROUPS = 6
#: Members of a cell that one task compares; larger cells are dealt in blocks of this size.
BLOCK = 20_000
#: Shingles whose bits are counted at once.
CHUNK = 1 << 16

_EVEN = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles as a signed 64-bit integer; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*[words[i:] for i in range(shingle_words)])) if len(words) > shingle_words else iter(
        [b" ".join(words)])
    digest = partial(xxhash.xxh64_digest, seed=42)
    total, counts = 0, np.zeros(64, np.int64)
    while some := b"".join(map(digest, itertools.islice(shingles, CHUNK))):
        bits = np.unpackbits(np.frombuffer(some, np.uint8).reshape(-1, 8), axis=1)
        counts += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
    return int.from_bytes(np.packbits(2 * counts > total).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (signed 64-bit) of every document."""
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col(text).cast("string").alias("text")).mapInArrow(
        run, f"doc_id {kind}, fingerprint bigint")


def segment_counts(bits: Column) -> Column:
    """The embedding: each two-bit segment of a 64-bit integer holds its number of set bits."""
    low, high = bits.bitwiseAND(F.lit(_EVEN)), F.shiftrightunsigned(bits, 1).bitwiseAND(F.lit(_EVEN))
    # Sum in each segment: the carry is the upper bit. Spark refuses a plain sum that reaches the sign bit.
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def _masks(groups: int) -> list[int]:
    """Bit masks that deal the 32 segments to ``groups`` groups."""
    edges = [64 - 2 * (32 * g // groups) for g in range(groups + 1)]
    return [(1 << high) - (1 << low) for high, low in zip(edges, edges[1:])]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _cells(counts: Column, max_bits: int) -> Column:
    """Keys of the grid cells of a vector: one for each choice of groups that may agree."""
    groups = max(GROUPS, max_bits + 2)
    chosen = itertools.combinations(_masks(groups), groups - max_bits)
    return F.array(*[F.xxhash64(F.lit(i), counts.bitwiseAND(F.lit(_signed(sum(masks)))))
                     for i, masks in enumerate(chosen)])


def _vectors(prints: np.ndarray) -> np.ndarray:
    """The embedding in numpy, for unsigned fingerprints."""
    even = np.uint64(_EVEN)
    return (prints & even) + ((prints >> np.uint64(1)) & even)


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Manhattan distance of embedded vectors: each two-bit field holds 0, 1 or 2."""
    x = a ^ b
    # Fields differ by 1 for 0-1 (01) and 1-2 (11), by 2 for 0-2 (10).
    low, high = x & np.uint64(_EVEN), (x >> np.uint64(1)) & np.uint64(_EVEN)
    return np.bitwise_count(low) + 2 * np.bitwise_count(high & ~low)


def cell_links(nodes: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that join the members of one cell as all pairs within ``max_bits`` bits would.

    Each member, once reached, is compared with those not reached yet, so every
    member is linked once and a cell full of near copies costs little.
    """
    links, vectors = [], _vectors(prints)
    left = np.arange(len(nodes))
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = _distance(vectors[left], vectors[at]) <= max_bits
            near[near] = np.bitwise_count(prints[left[near]] ^ prints[at]) <= max_bits
            found, left = left[near], left[~near]
            links += [(int(nodes[at]), int(nodes[i])) for i in found]
            queue.extend(found)
    return links


def _links_of_sorted(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each run of equal (cell, block) among sorted rows; a run may span batches."""
    kept: list[np.ndarray] = [np.empty(0, np.int64)] * 4
    for batch in itertools.chain(batches, [None]):
        if batch is not None:
            kept = [np.concatenate([k, c.to_numpy(zero_copy_only=False)]) for k, c in zip(kept, batch.columns)]
        cell, block, node, prints = kept
        if not len(cell):
            continue
        starts = np.flatnonzero(np.r_[True, (cell[1:] != cell[:-1]) | (block[1:] != block[:-1])])
        ends = np.r_[starts[1:], len(cell)]
        if batch is not None:  # the last run may go on
            kept, starts, ends = [k[starts[-1]:] for k in kept], starts[:-1], ends[:-1]
        several = ends - starts > 1
        links = [link for s, e in zip(starts[several], ends[several])
                 for link in cell_links(node[s:e], prints[s:e].view(np.uint64), max_bits)]
        if links:
            a, b = zip(*links)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def near_links(nodes: DataFrame, max_bits: int = 3, block: int = BLOCK) -> DataFrame:
    """Links (``a``, ``b``) that connect ``nodes`` (``node``, ``fingerprint``) as all pairs within ``max_bits`` bits would.

    Fingerprints must be distinct. A cell with more than ``block`` members is cut into
    blocks, and every two blocks are compared in a task of their own.
    """
    cells = nodes.select("node", "fingerprint", F.explode(_cells(segment_counts(F.col("fingerprint")), max_bits)).alias("cell"))
    large = (cells.groupBy("cell").count().filter(F.col("count") > block)
             .select("cell", F.ceil(F.col("count") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1))
    dealt = (cells.join(large, "cell", "left").select("*", F.coalesce(own, F.lit(0)).alias("own"), other.alias("other"))
             .select("cell", (F.greatest("own", "other") * 65_536 + F.least("own", "other")).cast("long").alias("block"),
                     "node", "fingerprint"))
    return (dealt.repartition("cell", "block").sortWithinPartitions("cell", "block")
            .mapInArrow(lambda batches: _links_of_sorted(batches, max_bits), "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3, text: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to. A text with
    fewer words than a shingle is one shingle; NULL and texts without words
    have fingerprint 0 and are linked like others. Equal texts, repeated rows
    included, fall in one group. A row without an id takes part and gets its
    group's id, which is NULL if no row of the group has an id.
    """
    prints = materialize(with_fingerprints(docs, shingle_words, text), "fingerprints")
    # A fingerprint is its own number in the graph; ids only name the groups found.
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).withColumn("node", F.col("fingerprint"))
    nodes = materialize(nodes, "distinct_fingerprints")
    groups = smallest_reachable(near_links(nodes.select("node", "fingerprint"), max_bits))
    grouped = nodes.join(groups, "node", "left").select("fingerprint", "first", F.coalesce("component", "node").alias("group"))
    names = grouped.groupBy("group").agg(F.min("first").alias("component_id"))
    named = grouped.select("fingerprint", "group").join(names, "group").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
