"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invkit.session import fresh_dir

#: Rows of a few numbers each that may be sent to every executor.
BROADCAST_ROWS = 500_000


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Cuts the lineage, so work that several later steps read is done once and
    survives the loss of executors.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, label: str) -> DataFrame:
    """``df``, written and counted, and marked for broadcast if it has at most ``BROADCAST_ROWS`` rows.

    For tables of ids that are joined to whole documents: while they are few,
    the documents need no shuffle.
    """
    table = materialize(df, label)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def text_or_empty(column: str = "text") -> Column:
    """The text, '' for NULL."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def white_space_words(text: Column) -> Column:
    """Maximal runs of characters other than space, tab, line feed, vertical tab, form feed and carriage return."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]"), "")


def set_aside(df: DataFrame, *needed: str) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with all columns but the ``needed`` ones renamed, so that no name made in between can clash with them.

    Also the given names by the new ones, for :func:`brought_back`.
    """
    names = {c if c in needed else f"aside_{i}": c for i, c in enumerate(df.columns)}
    return df.toDF(*names), names


def brought_back(df: DataFrame, names: dict[str, str]) -> DataFrame:
    """``df`` with the columns that :func:`set_aside` renamed under their given names."""
    return df.toDF(*[names.get(c, c) for c in df.columns])
