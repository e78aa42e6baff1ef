"""Removal of passages that an earlier document has already.

A window is ``SPAN`` words in a row. Every window has an anchor, the few words
in it with the smallest hash, so equal windows have equal anchors, and
neighbouring windows mostly share one. Anchors deal the text to reference
shards: a shard is all the text around one anchor, from every document that
has it. Anchors of a single document cannot lie in a repeated passage, and
their text stays where it is.

Each shard has a suffix automaton, built up as documents come by in the order
of their ids. A document's text first runs through the automaton: at every
word it tells the longest passage ending there that an earlier document has,
and which document had it first. Where that reaches ``SPAN`` words, the words
are removed. Then the text itself joins the automaton, unless it is there
already, so thousands of copies add nothing to it.

Shards travel to the task that needs them, each once. Sending every automaton
to every document instead would take time with the square of the corpus.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from invkit.llm.decontamination import gram_hashes, word_hashes
from invkit.llm.shared import broadcast_if_small, text_or_empty
from invkit.session import bound_batches

#: Words in a row that make a repeated passage.
SPAN = 13
#: Words of an anchor.
GRAM = 4
#: Bytes of a word's hash that travel to a shard. Only windows with equal anchors are compared there.
HASH_BYTES = 5

#: Every byte plus one, but 0 for space, tab, line feed, vertical tab, form feed and carriage return.
_WORD_BYTES = np.arange(1, 257).astype(np.uint8)
_WORD_BYTES[[0x20, *range(0x09, 0x0E)]] = 0


class Automaton:
    """A suffix automaton of word sequences, which must be added in the order of their documents' ids."""

    def __init__(self) -> None:
        self._next, self._link, self._length, self._first = [{}], [-1], [0], [None]

    def _state(self, following: dict, link: int, length: int, first) -> int:
        self._next.append(following)
        self._link.append(link)
        self._length.append(length)
        self._first.append(first)
        return len(self._link) - 1

    def _split(self, at: int, word: int, whole: int) -> int:
        """Give the shorter passages of state ``whole``, those that ``word`` ends after state ``at``, a state of their own."""
        part = self._state(dict(self._next[whole]), self._link[whole], self._length[at] + 1, self._first[whole])
        self._link[whole] = part
        while at >= 0 and self._next[at].get(word) == whole:
            self._next[at][word] = part
            at = self._link[at]
        return part

    def repeated(self, words: list[int], own, span: int) -> tuple[list[int], bool]:
        """Where passages of ``span`` words end that a document other than ``own`` had before, and whether all ``words`` are known."""
        following, link, length, first = self._next, self._link, self._length, self._first
        state, matched, ends = 0, 0, []
        for i, word in enumerate(words):
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state, matched = following[state][word], matched + 1
            if matched >= span:
                at = state
                while length[link[at]] >= span:
                    at = link[at]
                if first[at] != own:
                    ends.append(i)
        return ends, matched == len(words)

    def add(self, words: list[int], own) -> None:
        following, link, length = self._next, self._link, self._length
        last = 0
        for word in words:
            at, new = last, None
            if word not in following[at]:
                new = self._state({}, 0, length[last] + 1, own)
                while at >= 0 and word not in following[at]:
                    following[at][word] = new
                    at = link[at]
            if at >= 0:
                known = following[at][word]
                if length[known] != length[at] + 1:
                    known = self._split(at, word, known)
                if new is None:
                    new = known
                else:
                    link[new] = known
            last = new


def _anchors(words: np.ndarray, bounds: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the windows of all texts start, where their anchors start, and the hashes of all runs as long as an anchor."""
    grams = gram_hashes(words, GRAM)
    if len(words) < span:
        return np.empty(0, np.int64), np.empty(0, np.int64), grams
    text_of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    windows = np.flatnonzero(text_of[:len(words) - span + 1] == text_of[span - 1:])
    least = np.lib.stride_tricks.sliding_window_view(grams, span - GRAM + 1).argmin(axis=1)
    return windows, windows + least[windows], grams


def _anchors_of_documents(docs: DataFrame, span: int) -> DataFrame:
    """``doc_id`` and ``anchor`` for every anchor of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch.column(1), _WORD_BYTES)
            _, places, grams = _anchors(words, bounds, span)
            places = np.unique(places)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                pa.array(np.searchsorted(places, bounds), pa.int32()), pa.array(grams[places].view(np.int64)))], ["doc_id", "anchors"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, anchors array<bigint>")
    return found.select("doc_id", F.explode("anchors").alias("anchor"))


def _of_several_documents(anchors: DataFrame) -> DataFrame:
    """The rows of ``anchors`` whose anchor other documents have too, and a few more.

    Rows are dealt by ranges of (anchor, document), so an anchor that very many
    documents have is split. One that lies on the edge of a batch passes, as its
    other rows may lie beyond.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if len(b)):
            anchor = batch.column(1).to_numpy()
            starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
            other = np.r_[False, pc.not_equal(batch.column(0)[1:], batch.column(0)[:-1]).to_numpy(zero_copy_only=False)]
            other[starts] = False
            shared = np.logical_or.reduceat(other, starts)
            shared[[0, -1]] = True
            yield batch.filter(pa.array(np.repeat(shared, np.diff(np.r_[starts, len(anchor)]))))

    return anchors.repartitionByRange("anchor", "doc_id").sortWithinPartitions("anchor", "doc_id").mapInArrow(run, anchors.schema)


def _text_around_anchors(docs: DataFrame, span: int) -> DataFrame:
    """The words of all windows around each of a document's ``anchors``: ``anchor``, ``doc_id``, ``mark``, ``words`` and their ``starts``.

    Text that a document repeats is one row, whatever the number of its ``starts``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, bounds = word_hashes(batch.column(2), _WORD_BYTES)
            windows, places, grams = _anchors(words, bounds, span)
            kept = np.isin(grams[places], batch.column(3).flatten().to_numpy(zero_copy_only=False).view(np.uint64))
            windows, places = windows[kept], places[kept]
            if not len(windows):
                continue
            first = np.flatnonzero(np.r_[True, (np.diff(places) != 0) | (np.diff(windows) != 1)])
            last = np.r_[first[1:], len(windows)] - 1
            low, high = windows[first], windows[last] + span
            short = words.view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES].tobytes()
            text, places_of = np.searchsorted(bounds, low, side="right") - 1, {}
            pieces = zip(text.tolist(), (low * HASH_BYTES).tolist(), (high * HASH_BYTES).tolist())
            for run_no, (at, a, b) in enumerate(pieces):
                places_of.setdefault((at, short[a:b]), []).append(run_no)
            runs = np.array([one[0] for one in places_of.values()])
            rows, starts = pa.array(text[runs]), (low - bounds[text]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(grams[places[first[runs]]].view(np.int64)), batch.column(0).take(rows), batch.column(1).take(rows),
                 pa.array([piece for _, piece in places_of], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum([len(one) for one in places_of.values()])], pa.int32()),
                                          pa.array(starts[[run_no for one in places_of.values() for run_no in one]]))],
                ["anchor", "doc_id", "mark", "words", "starts"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "mark", "text", "anchors").mapInArrow(
        run, f"anchor bigint, doc_id {kind}, mark bigint, words binary, starts array<int>")


def _unpacked(words: bytes) -> list[int]:
    whole = np.zeros((len(words) // HASH_BYTES, 8), np.uint8)
    whole[:, :HASH_BYTES] = np.frombuffer(words, np.uint8).reshape(-1, HASH_BYTES)
    return whole.view(np.uint64).ravel().tolist()


def _repeated_passages(around: DataFrame, span: int) -> DataFrame:
    """``doc_id``, ``mark``, ``start`` and ``end`` of the passages that a document with a smaller id has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, automaton = None, Automaton()
        for batch in batches:
            rows, starts, stops = [], [], []
            columns = [batch.column(name).to_pylist() for name in ("anchor", "doc_id", "words", "starts")]
            for row, (key, doc, text, places) in enumerate(zip(*columns)):
                if key != anchor:
                    anchor, automaton = key, Automaton()
                words = _unpacked(text)
                ends, known = automaton.repeated(words, doc, span)
                if not known:
                    automaton.add(words, doc)
                for stop in (start + end + 1 for start in places for end in ends):
                    if rows and rows[-1] == row and stops[-1] == stop - 1:
                        stops[-1] = stop
                    else:
                        rows.append(row)
                        starts.append(stop - span)
                        stops.append(stop)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), batch.column("mark").take(pa.array(rows, pa.int64())),
                 pa.array(starts, pa.int32()), pa.array(stops, pa.int32())], ["doc_id", "mark", "start", "end"])

    kind = around.schema["doc_id"].dataType.simpleString()
    return (around.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
            .mapInArrow(run, f"doc_id {kind}, mark bigint, start int, end int"))


def _joined(passages: DataFrame) -> DataFrame:
    """``doc_id``, ``mark`` and ``spans``: the passages of each document, those that touch or overlap made one."""
    earlier = Window.partitionBy("doc_id", "mark").orderBy("start", "end")
    reach = F.max("end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    parts = passages.withColumn("apart", F.when(F.col("start") <= reach, 0).otherwise(1)).withColumn("part", F.sum("apart").over(earlier))
    spans = parts.groupBy("doc_id", "mark", "part").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    return spans.groupBy("doc_id", "mark").agg(F.collect_list(F.struct("start", "end")).alias("spans"))


def _without(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text`` without the words in ``spans``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, texts = [], [], []
            for text, spans in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                words = text.split()  # at the same characters as the hashes
                kept = bytearray(b"\1") * len(words)
                for span in spans or []:
                    kept[span["start"]:span["end"]] = bytes(span["end"] - span["start"])
                counts.append(len(words))
                removed.append(kept.count(0))
                texts.append(b" ".join(itertools.compress(words, kept)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                              pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", "spans").mapInArrow(run, f"doc_id {kind}, n_words bigint, n_removed bigint, text string")


def remove_repeated(docs: DataFrame, span: int = SPAN, text: str = "text") -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``text`` of every document, without the passages that an earlier one has.

    Words are what white space parts. A word goes if it lies in ``span`` words
    in a row that also occur, just so, in a document with a smaller ``doc_id``;
    all are compared as given, not as already shortened. The words that stay are
    joined by one space. NULL and empty texts have no words. A row without an
    id is neither earlier nor later than others and keeps its words, and rows
    that share an id do not shorten each other. Ids can be of any type that has
    an order.
    """
    if span < GRAM:
        raise ValueError(f"a passage has at least {GRAM} words")
    bound_batches(docs.sparkSession)
    docs = docs.select("doc_id", text_or_empty(text).alias("text"))
    known = docs.filter(F.col("doc_id").isNotNull())
    shared = _of_several_documents(_anchors_of_documents(known, span)).groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    marked = known.withColumn("mark", F.xxhash64("text"))  # tells the rows of one id apart
    passages = _repeated_passages(_text_around_anchors(marked.join(shared, "doc_id"), span), span)
    spans = broadcast_if_small(_joined(passages), "repeated_passages")
    return _without(docs.withColumn("mark", F.xxhash64("text")).join(spans, ["doc_id", "mark"], "left"))
