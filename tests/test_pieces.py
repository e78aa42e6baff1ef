"""Cutting exports into pieces against reading whole objects."""

import csv
import io
import random

import pytest

from invkit.operators import pieces
from invkit.sources.landing import csv_records
from invkit.sources.tables import read_table


def records_with_starts(text: str) -> list[tuple[int, list[str]]]:
    """Records of a CSV text with the position of their first character."""
    source, out, at = io.StringIO(text, newline=""), [], 0
    lines = iter(lambda: source.readline(), "")
    read = []
    for fields in csv.reader(read.append(line) or line for line in lines):
        if fields:
            out.append((at, fields))
        at = sum(map(len, read))
    return out


@pytest.mark.parametrize("seed", range(4))
def test_every_state_of_a_block(seed):
    pick = random.Random(seed)
    for _ in range(3000):
        text = "".join(pick.choice('ab",,"\n\r') for _ in range(pick.randrange(1, 25)))
        starts = [at for at, _ in records_with_starts(text)]
        size, state, found = pick.randrange(1, 9), 0, []
        for at in range(0, len(text), size):
            state, count, first, second = pieces.read_block(text[at:at + size].encode(), state)
            inside = [s for s in starts if at <= s < at + size]
            assert (count, first, second) == (len(inside), *([s - at for s in inside] + [None, None])[:2]), (text, at, size)


def test_pieces_hold_exactly_the_records(spark, tables):
    landing = read_table(spark, tables, "landing_files")
    whole = {}
    for r in csv_records(landing).collect():
        whole.setdefault(r.generation, {})[r.record_no] = r.fields
    for size in (700, pieces.PIECE_BYTES):
        cuts = pieces.split_pieces(landing, size).cache()
        rows = sorted(cuts.collect(), key=lambda r: (r.generation, r.piece_no))
        assert {r.generation for r in rows} == {g for g, records in whole.items() if len(records) > 1}
        objects = pieces.piece_objects(landing, cuts)
        # Each piece is parsed alone, under a number of its own.
        number = {(r.generation, r.piece_no): i for i, r in enumerate(rows)}
        numbers = spark.createDataFrame([(i, *key) for key, i in number.items()], "number long, generation long, piece_no int")
        alone = objects.join(numbers, ["generation", "piece_no"]).selectExpr("number as generation", "content")
        parts = {}
        for r in csv_records(alone).collect():
            parts.setdefault(r.generation, {})[r.record_no] = r.fields
        again = {}
        for r in rows:
            part = parts[number[r.generation, r.piece_no]]
            assert part[1] == whole[r.generation][1] and len(part) == r.records + 1
            assert r.first_record == len(again.setdefault(r.generation, [])) + 2
            again[r.generation] += [part[i] for i in range(2, len(part) + 1)]
        assert again == {g: [records[i] for i in range(2, len(records) + 1)] for g, records in whole.items() if len(records) > 1}
        content = {r.generation: bytes(r.content) for r in landing.select("generation", "content").collect()}
        for r, after in zip(rows, [*rows[1:], None]):
            end = after.byte_offset if after and after.generation == r.generation else len(content[r.generation])
            assert r.byte_length == end - r.byte_offset
            assert after is None or after.generation != r.generation or r.byte_offset // size < after.byte_offset // size
