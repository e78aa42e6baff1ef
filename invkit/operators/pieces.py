"""Cutting landed CSV objects between records, so that one object can be loaded by many tasks.

Whether a line break ends a record depends on all quotes before it, so an
object seems to need reading from its start. Instead its bytes are dealt out in
blocks, and each block is read once for every state that the text before it
could leave a reader in (within quotes, after a comma, ...). A block so becomes
a small table: where it leads from each state, and which records start in it.
Following these tables from block to block gives each one's true state without
touching the bytes again.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from invkit.sources.landing import is_utf8

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # as for the reader of whole objects

#: Bytes of an object in which the records of one piece start.
PIECE_BYTES = 65_536

#: What a reader has just seen, as the shortest text that leaves it in that state: the end of a record, part of a plain
#: field, part of a quoted field, a quote within a quoted field, and a comma.
STATES = [b"", b"x", b'"', b'"x"', b","]
_NEW, _PLAIN, _QUOTED, _QUOTE, _COMMA = range(5)

_IN_QUOTES = rb'"(?:[^"]++|"")*+'
_PLAIN_FIELD = rb'[^",\r\n][^,\r\n]*+'
_RECORD = re.compile(rb'(?:(?:' + _IN_QUOTES + rb'(?:"[^,\r\n]*+)?+|' + _PLAIN_FIELD + rb')?+,)*+'
                     rb'(?:(?P<quoted>' + _IN_QUOTES + rb')(?P<closed>"[^,\r\n]*+)?+|(?P<plain>' + _PLAIN_FIELD + rb'))?+(?P<end>[\r\n]|\Z)')

_READINGS = "array<struct<next: int, records: int, first: int, second: int>>"


def read_block(block: bytes, state: int) -> tuple[int, int, int | None, int | None]:
    """The state after ``block``, how many records start in it, and where the first two of them start."""
    before, starts, count = STATES[state], [], 0
    for record in _RECORD.finditer(before + block):
        begin, end = record.start(), record.start("end")
        if begin == end:  # a blank line, or nothing more
            if not record["end"]:
                return _NEW, count, *(starts + [None, None])[:2]
            continue
        if begin or not before:
            count += 1
            if count <= 2:
                starts.append(begin - len(before))
        if not record["end"]:
            after = _COMMA
            if record["quoted"] is not None:
                after = _QUOTED if record["closed"] is None else _QUOTE if record["closed"] == b'"' else _PLAIN
            elif record["plain"] is not None:
                after = _PLAIN
            return after, count, *(starts + [None, None])[:2]
    raise AssertionError("a record matches at the end of every block")


def _readings(blocks: DataFrame) -> DataFrame:
    """``generation``, ``block`` and what reading the block gives from each state."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = [[dict(zip(("next", "records", "first", "second"), read_block(block, state))) for state in range(len(STATES))]
                    for block in batch.column(2).to_pylist()]
            kind = pa.list_(pa.struct([(name, pa.int32()) for name in ("next", "records", "first", "second")]))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(read, kind)], ["generation", "block", "readings"])

    return blocks.mapInArrow(run, f"generation bigint, block int, readings {_READINGS}")


def _from_true_state(readings: DataFrame) -> DataFrame:
    """The one reading of each block that starts in the state where the block before it ends.

    An object is a value of a table and so of at most 2 GB; its blocks' tables fit in one row.
    """
    rows = F.sort_array(F.collect_list(F.struct("block", "readings")))
    start = F.struct(F.lit(_NEW).alias("state"), F.array().cast("array<int>").alias("states"))

    def follow(so_far: Column, row: Column) -> Column:
        return F.struct(row["readings"][so_far["state"]]["next"].alias("state"),
                        F.concat(so_far["states"], F.array(so_far["state"])).alias("states"))

    whole = readings.groupBy("generation").agg(rows.alias("rows"))
    states = whole.select("generation", "rows", F.aggregate("rows", start, follow)["states"].alias("states"))
    each = states.select("generation", F.explode(F.arrays_zip("rows", "states")).alias("r"))
    return each.select("generation", F.col("r.rows.block").alias("block"),
                       F.col("r.rows.readings")[F.col("r.states")].alias("reading")).select("generation", "block", "reading.*")


def split_pieces(landing: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Where to cut each landed export: one row per piece that has data records.

    A record belongs to the piece in whose ``piece_bytes`` of the object it
    starts, and is never cut. ``first_record`` counts the header as 1.
    ``header_offset`` and ``header_length`` say where the object's header lies.
    Objects that are not UTF-8 or have no data record give no rows.
    """
    objects = landing.filter(F.length("content") > 0).filter(is_utf8(F.col("content"))).select("generation", "content")
    last = ((F.length("content") - 1) / piece_bytes).cast("int")
    blocks = objects.select("generation", "content", F.explode(F.sequence(F.lit(0), last)).alias("block")).select(
        "generation", "block", F.substring("content", F.col("block") * piece_bytes + 1, F.lit(piece_bytes)).alias("bytes"))
    found = _from_true_state(_readings(blocks.repartition("generation", "block"))).filter("records > 0")

    by_object = Window.partitionBy("generation").orderBy("block")
    before = F.coalesce(F.sum("records").over(by_object.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    start = F.col("block").cast("long") * piece_bytes
    found = found.withColumn("before", before).withColumn("header_offset", F.first(start + F.col("first")).over(by_object))
    # The first record of an object is its header.
    has_header = F.col("before") == 0
    data = found.select(
        "generation", "block", "header_offset", F.when(has_header, 2).otherwise(F.col("before") + 1).alias("first_record"),
        (F.col("records") - has_header.cast("int")).cast("long").alias("records"),
        (start + F.when(has_header, F.col("second")).otherwise(F.col("first"))).alias("byte_offset")).filter("records > 0")
    sizes = landing.select("generation", F.length("content").cast("long").alias("size"))
    end = F.coalesce(F.lead("byte_offset").over(by_object), F.col("size"))
    return data.join(sizes, "generation").select(
        "generation", F.row_number().over(by_object).alias("piece_no"), F.col("first_record").cast("long").alias("first_record"),
        "records", "byte_offset", (end - F.col("byte_offset")).alias("byte_length"), "header_offset",
        (F.first("byte_offset").over(by_object) - F.col("header_offset")).alias("header_length"))


def piece_objects(landing: DataFrame, pieces: DataFrame) -> DataFrame:
    """The pieces as CSV objects of their own, each starting with the header of the object it is from."""
    def part(offset: str, length: str) -> Column:
        return F.substring(F.col("content"), (F.col(offset) + 1).cast("int"), F.col(length).cast("int"))

    cuts = F.sort_array(F.collect_list(F.struct("piece_no", "header_offset", "header_length", "byte_offset", "byte_length")))
    cut = landing.join(pieces.groupBy("generation").agg(cuts.alias("cuts")), "generation").select(
        "generation", "bucket", "name", "content", F.explode("cuts").alias("cut")).select("generation", "bucket", "name", "content", "cut.*")
    name = F.concat(F.col("name"), F.lit(".part-"), F.lpad(F.col("piece_no").cast("string"), 5, "0"))
    # Rows leave the task that holds the whole object, so that its pieces are written side by side.
    return cut.select("generation", "piece_no", "bucket", name.alias("name"),
                      F.concat(part("header_offset", "header_length"), part("byte_offset", "byte_length")).alias("content")).repartition(
        "generation", "piece_no")
