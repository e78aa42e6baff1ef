"""Landed objects as CSV records.

Each landed object is one row holding the object's bytes. Tokenising a CSV
object needs a quote-aware state machine that no built-in Column function
offers, so this step runs Python's ``csv`` module inside ``mapInPandas``: one
task parses the objects of its partition and emits one row per record
(generation, record number, field texts). Everything downstream (validation,
loading, profiling) is ordinary Spark aggregation and joins over those
records. Only the generation and the bytes cross into Python, a slice at a time.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from itertools import chain, groupby, islice

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from invkit.session import bound_batches

# The tokeniser runs in Python workers. Its functions are shipped by value, so
# executors need only the standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RECORD_SCHEMA = T.StructType([
    T.StructField("generation", T.LongType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("fields", T.ArrayType(T.StringType())),
])

#: Parse output: one status row per object (record_no 0: whether its bytes are
#: UTF-8, how many there are, and its first line up to the line end) followed
#: by its records (record_no 1, 2, ...) and how they were read.
PARSED_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [
    T.StructField("by_line", T.BooleanType()),
    T.StructField("utf8", T.BooleanType()),
    T.StructField("n_bytes", T.LongType()),
    T.StructField("first_line", T.StringType()),
])

#: Bytes of an object that reach Python as one row.
SLICE = 1 << 20

#: Bytes that reach Python at a time. Spark, Arrow and pandas each hold a copy.
BATCH_BYTES = 1 << 20

#: Records and characters after which a frame of records is handed to Spark,
#: so that an object of any size never has all its records in memory.
FRAME_RECORDS = 1_000
FRAME_CHARS = 500_000

_LINE_END = re.compile(r"\r\n|\r|\n")
#: Every line break of Unicode text.
_ANY_BREAK = re.compile("\r\n|[\n\r\x0b\x0c\x1c-\x1e\x85\u2028\u2029]")

BOM = "\ufeff"


def _lines(text: str) -> Iterator[str]:
    start = 0
    for found in _ANY_BREAK.finditer(text):
        yield text[start:found.start()]
        start = found.end()
    if start < len(text):
        yield text[start:]


def _records(lines: Iterator[str], by_line: bool) -> Iterator[list[str]]:
    """Records of a CSV text (comma and double quotes) without the blank ones.

    ``lines`` end in \\n, \\r\\n or \\r and keep their ends. Records end there
    outside quotes or, ``by_line``, at any line break, before quotes are looked
    at. A blank first line is then a header without fields.
    """
    records = csv.reader(chain.from_iterable(map(_lines, lines)) if by_line else lines)
    return chain(islice(records, 1), filter(None, records)) if by_line else filter(None, records)


class _Object(io.RawIOBase):
    """An object's slices as one file, of which a slice at a time is held."""

    def __init__(self, slices: Iterator[bytes]):
        self._slices, self._rest = slices, memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, room) -> int:
        while not self._rest:
            following = next(self._slices, None)
            if following is None:
                return 0
            self._rest = memoryview(following)
        n = min(len(room), len(self._rest))
        room[:n], self._rest = self._rest[:n], self._rest[n:]
        return n


def _parser(drop_bom: bool, header_only: bool):
    def rows(slices: Iterator[tuple]) -> Iterator[tuple]:
        """Rows of one reading of an object."""
        first = next(slices)
        generation, by_line, with_status, utf8, n_bytes = first[:5]
        content = io.BufferedReader(_Object(s[-1] for s in chain([first], slices)))
        # Decodes as it is read: the text of a whole object would take several times the room of its bytes.
        lines = io.TextIOWrapper(content, "utf-8-sig" if drop_bom else "utf-8", newline="")
        first_line = lines.readline() if utf8 else None
        if with_status:
            yield int(generation), 0, None, None, utf8, n_bytes, _LINE_END.sub("", first_line) if utf8 else None
        if utf8:
            records = _records(chain([first_line], lines), by_line)
            for no, fields in enumerate(islice(records, 1) if header_only else records, start=1):
                yield int(generation), no, fields, by_line, None, None, None

    def frame(held: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(held, columns=PARSED_SCHEMA.fieldNames(), dtype="object").astype(
            {"generation": "int64", "record_no": "int64", "n_bytes": "Int64"})

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        csv.field_size_limit(sys.maxsize)
        held, chars, begun = [], 0, 0

        def reading(piece: tuple) -> int:
            nonlocal begun
            *_, number, _ = piece
            begun += number == 0
            return begun

        slices = chain.from_iterable(zip(*(batch[name] for name in batch)) for batch in batches)
        for _, of_one in groupby(slices, reading):
            for row in rows(of_one):
                held.append(row)
                chars += sum(map(len, row[2] or ()))
                if len(held) >= FRAME_RECORDS or chars >= FRAME_CHARS:
                    yield frame(held)
                    held, chars = [], 0
        if held:
            yield frame(held)

    return parse


def is_utf8(content: Column) -> Column:
    """Whether binary content is valid UTF-8 (an empty object is)."""
    return F.coalesce(F.is_valid_utf8(content.cast("string")), F.lit(False))


def _slices(landing: DataFrame, readings: list[bool]) -> DataFrame:
    """Every object's bytes in order, as rows of at most ``SLICE`` bytes, once for each reading (``by_line`` or not)."""
    content = F.coalesce("content", F.lit("").cast("binary"))
    whole = landing.select("generation", content.alias("content")).select(
        "*", is_utf8(F.col("content")).alias("utf8"), F.length("content").cast("long").alias("n_bytes"))
    last = F.floor((F.greatest("n_bytes", F.lit(1)) - 1) / F.lit(SLICE)).cast("int")
    return whole.withColumn("by_line", F.explode(F.array(*map(F.lit, readings)))).withColumn(
        "slice", F.explode(F.sequence(F.lit(0), last))).select(
        "generation", "by_line", (F.col("by_line") == readings[0]).alias("with_status"), "utf8", "n_bytes", "slice",
        F.col("content").substr(F.col("slice") * SLICE + 1, F.lit(SLICE)).alias("content"))


def parse_objects(landing: DataFrame, mode: str = "csv", drop_bom: bool = False, header_only: bool = False) -> DataFrame:
    """Every object's status row and records in one pass over its bytes (see PARSED_SCHEMA).

    ``mode='csv'``: comma, double quotes, line ends \\n, \\r\\n or \\r outside
    quotes; a quoted field keeps its line breaks; blank lines give no record;
    a leading byte-order mark stays part of the first field. ``mode='lines'``:
    the text is first split at every line break (including Unicode ones) and
    each line is CSV-parsed, as a line-based validator does; if the first one
    is blank, the header has no fields. ``mode='both'``
    gives both readings, told apart by ``by_line``. ``drop_bom``
    removes a leading byte-order mark before anything else, so that a quoted
    first field keeps its quotes' meaning. ``header_only`` stops each reading
    after its first record.

    Objects reach Python in slices and are decoded as they are read, so its
    memory depends neither on how many a task reads nor on how large they are.
    """
    bound_batches(landing.sparkSession, BATCH_BYTES)
    readings = {"csv": [False], "lines": [True], "both": [False, True]}[mode]
    return _slices(landing, readings).mapInPandas(_parser(drop_bom, header_only), PARSED_SCHEMA)


def csv_records(landing: DataFrame, drop_bom: bool = False, header_only: bool = False) -> DataFrame:
    """One row per CSV record of each valid UTF-8 object, the header included.

    Quoting is undone, nothing is trimmed, a quoted field keeps its line
    breaks, blank lines give no record, and a leading byte-order mark stays
    part of the first field unless ``drop_bom`` is set. Records keep their own
    field count.
    """
    objs = landing.filter(F.length("content") > 0).filter(is_utf8(F.col("content")))
    return parse_objects(objs, "csv", drop_bom, header_only).filter(F.col("record_no") > 0).select(*RECORD_SCHEMA.fieldNames())


def strip_bom(fields: Column) -> Column:
    """The record's fields with a leading byte-order mark removed from the first one."""
    return F.when(F.size(fields) > 0, F.concat(
        F.array(F.regexp_replace(fields[0], "^\ufeff", "")), F.slice(fields, 2, 1 << 30))).otherwise(fields)
