"""Which columns determine others, and the rows that break such a rule.

A rule says that rows with equal values in one or two columns agree in another.
Repeated rows are merged first. Pairs of columns are only tried where neither
column does it alone.

Most candidates fail by far. Rows that break a rule within one block of rows
break it among all rows, so blocks are counted first, each by the task that
reads it and without a shuffle: a rule that too many rows of the blocks break
is out, for certain, and later blocks leave it aside. The others are counted
in full. There, groups are told from their least and greatest values first,
and only those whose rows disagree are counted value by value.
"""

from __future__ import annotations

import dataclasses
import json
import sys
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])  # executors need not have this package

#: A rule may be broken by this part of the rows it covers.
BROKEN = 0.05
#: Rows are read in so many parts ...
PARTS = 8
#: ... and rules are ruled out after these: most of them by the first part alone.
ROUNDS = [(0, 1), (1, 3), (3, 8)]
#: Rows in which a task looks for breaking ones at a time.
BLOCK = 50_000


@dataclasses.dataclass(frozen=True)
class Rule:
    """Columns, by position, of which the ``determinant`` should fix the ``dependent``."""

    determinant: tuple[int, ...]
    dependent: int


def merged_rows(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Each distinct row once, with its number ``n`` and a 64-bit hash per column in ``codes``."""
    codes = F.array(*[F.xxhash64(F.lit(i), c) for i, c in enumerate(columns)])
    return rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n")).withColumn("codes", codes)


# ---- ruling out -----------------------------------------------------------------

def _numbered(values: np.ndarray) -> tuple[np.ndarray, int]:
    """Equal values as equal numbers from 0, and how many there are."""
    distinct, numbers = np.unique(values, return_inverse=True)
    return numbers, len(distinct)


def _breaking(keys: np.ndarray, n_keys: int, values: np.ndarray, n_values: int, n: np.ndarray) -> int:
    """The fewest rows to remove so that rows with equal keys have equal values; ``n`` tells how often each row counts."""
    cells = keys * n_values + values
    if n_keys * n_values <= 8 * len(n):
        return int(n.sum() - np.bincount(cells, n, n_keys * n_values).reshape(n_keys, n_values).max(axis=1).sum())
    order = np.argsort(cells)
    cells = cells[order]
    first = np.flatnonzero(np.r_[True, cells[1:] != cells[:-1]])
    rows, keys = np.add.reduceat(n[order], first), cells[first] // n_values
    return int(n.sum() - np.maximum.reduceat(rows, np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])).sum())


def _broken_in_blocks(merged: DataFrame, rules: list[Rule]) -> dict[Rule, int]:
    """Rows that break each rule within blocks of rows, summed; among all rows there are at least as many."""
    by_determinant: dict[tuple[int, ...], list[tuple[int, int]]] = {}
    for place, rule in enumerate(rules):
        by_determinant.setdefault(rule.determinant, []).append((place, rule.dependent))

    def counted(n: np.ndarray, codes: np.ndarray) -> pa.RecordBatch:
        columns, broken = [_numbered(column) for column in codes.T], np.zeros(len(rules), np.int64)
        for determinant, dependents in by_determinant.items():
            keys, n_keys = columns[determinant[0]]
            for a in determinant[1:]:
                keys, n_keys = _numbered(keys * columns[a][1] + columns[a][0])
            for place, dependent in dependents:
                broken[place] = _breaking(keys, n_keys, *columns[dependent], n)
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(rules)), pa.int32()), pa.array(broken)], ["rule", "broken"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            if batch.num_rows:
                n = batch.column(0).to_numpy()
                held.append((n, batch.column(1).flatten().to_numpy().reshape(len(n), -1)))
                rows += len(n)
            if rows >= BLOCK:
                yield counted(*map(np.concatenate, zip(*held)))
                held, rows = [], 0
        if held:
            yield counted(*map(np.concatenate, zip(*held)))

    found = merged.select("n", "codes").mapInArrow(run, "rule int, broken bigint").groupBy("rule").agg(F.sum("broken")).collect()
    return {rules[r[0]]: r[1] for r in found}


def _possible(merged: DataFrame, rules: list[Rule]) -> list[Rule]:
    """``rules`` without those that too many rows break within blocks alone."""
    most = BROKEN * (merged.agg(F.sum("n")).first()[0] or 0)
    part, broken = F.pmod(F.xxhash64("codes"), F.lit(PARTS)), dict.fromkeys(rules, 0)
    for start, end in ROUNDS:
        if rules:
            for rule, rows in _broken_in_blocks(merged.filter((part >= start) & (part < end)), rules).items():
                broken[rule] += rows
            rules = [r for r in rules if broken[r] <= most]
    return rules


# ---- counting in full -----------------------------------------------------------

def _listed(entries: list[dict], kind: str) -> Column:
    """A list of structs as one constant, instead of thousands of expressions."""
    return F.from_json(F.lit(json.dumps(entries)), f"array<struct<{kind}>>")


def _keyed(merged: DataFrame, rules: list[Rule], *kept: str) -> DataFrame:
    """Every row once per determinant: ``by``, its place among those of the rules, and ``key`` of its values."""
    listed = [{"by": n, "a": d[0], "b": d[-1]} for n, d in enumerate(_determinants(rules))]
    a, b = F.get("codes", F.col("_by.a")), F.get("codes", F.col("_by.b"))
    return merged.select(*kept, "n", "codes", F.explode(_listed(listed, "by: int, a: int, b: int")).alias("_by")).select(
        *kept, "n", "codes", "_by.by", F.when(F.col("_by.a") == F.col("_by.b"), a).otherwise(a.bitwiseXOR(b)).alias("key"))


def _determinants(rules: list[Rule]) -> list[tuple[int, ...]]:
    return list(dict.fromkeys(r.determinant for r in rules))


def _disputed(merged: DataFrame, rules: list[Rule]) -> DataFrame:
    """Groups of rows with equal determining values that disagree in a dependent column.

    Per rule and group: the most frequent dependent ``value`` and the rows ``broken`` that have another.
    """
    places = {d: n for n, d in enumerate(_determinants(rules))}
    dependents = sorted({r.dependent for r in rules})
    keyed = _keyed(merged, rules)
    ends = keyed.groupBy("by", "key").agg(*[f(F.get("codes", F.lit(c))).alias(f"{name}_{c}") for c in dependents for name, f in (("min", F.min), ("max", F.max))])
    differs = F.array(*[F.col(f"min_{c}") != F.col(f"max_{c}") for c in dependents])
    listed = _listed([{"rule": n, "by": places[r.determinant], "at": dependents.index(r.dependent), "c": r.dependent} for n, r in enumerate(rules)],
                     "rule: int, by: int, at: int, c: int")
    open_rules = ends.select("by", "key", differs.alias("differs")).filter(F.exists("differs", lambda d: d)).select(
        "by", "key", F.filter(listed, lambda r: (r["by"] == F.col("by")) & F.get("differs", r["at"])).alias("rules")).filter(F.size("rules") > 0)
    values = keyed.join(open_rules, ["by", "key"]).select("key", "n", "codes", F.explode("rules").alias("r")).groupBy(
        "r.rule", "key", F.get("codes", F.col("r.c")).alias("value")).agg(F.sum("n").alias("n"))
    best = F.max(F.struct("n", "value"))
    return values.groupBy("rule", "key").agg(F.sum("n").alias("rows"), best.alias("best")).select(
        "rule", "key", F.col("best.value").alias("value"), (F.col("rows") - F.col("best.n")).alias("broken"))


def _holding(merged: DataFrame, rules: list[Rule]) -> dict[Rule, tuple[int, int]]:
    """The rules that hold, with the rows that share determining values and those that break the rule."""
    rules = _possible(merged, rules)
    if not rules:
        return {}
    determinants = _determinants(rules)
    groups = _keyed(merged, rules).groupBy("by", "key").agg(F.sum("n").alias("n"))
    shared = {determinants[r[0]]: r[1] for r in groups.filter("n > 1").groupBy("by").agg(F.sum("n")).collect()}
    rules = [r for r in rules if r.determinant in shared]
    if not rules:
        return {}
    broken = {rules[r[0]]: r[1] for r in _disputed(merged, rules).groupBy("rule").agg(F.sum("broken")).collect()}
    return {r: (shared[r.determinant], broken.get(r, 0)) for r in rules if broken.get(r, 0) <= BROKEN * shared[r.determinant]}


def column_dependencies(merged: DataFrame, columns: list[str]) -> dict[Rule, tuple[int, int]]:
    """All rules that hold among ``columns`` with their shared and breaking rows; see :func:`merged_rows`.

    There are as many candidates as columns allow, whatever the number of rows.
    """
    places = range(len(columns))
    alone = _holding(merged, [Rule((a,), c) for a in places for c in places if a != c])
    pairs = [Rule(pair, c) for pair in combinations(places, 2) for c in places
             if c not in pair and not any(Rule((a,), c) in alone for a in pair)]
    return alone | _holding(merged, pairs)


def breaking_rows(merged: DataFrame, columns: list[str], rules: list[Rule]) -> DataFrame:
    """The fewest distinct rows whose removal makes each rule hold, with their number ``n`` and the rule they break."""
    places = {d: n for n, d in enumerate(_determinants(rules))}
    listed = F.array(*[F.struct(F.lit(places[r.determinant]).alias("by"), F.lit(r.dependent).alias("c"),
                                F.array(*[F.lit(columns[a]) for a in r.determinant]).alias("determinant"),
                                F.lit(columns[r.dependent]).alias("dependent")) for r in rules])
    kept = _disputed(merged, rules).select("key", F.col("value").alias("kept"), F.get(listed, F.col("rule")).alias("r")).select(
        F.col("r.by").alias("by"), "key", "kept", "r")
    return _keyed(merged, rules, *columns).join(kept, ["by", "key"]).filter(F.get("codes", F.col("r.c")) != F.col("kept")).select(
        *columns, "n", "r.determinant", "r.dependent")
