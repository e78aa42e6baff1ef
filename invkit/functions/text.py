"""Whitespace stripping and header-name rules as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters stripped from both ends of a value: U+0009-000D, U+001C-0020,
#: U+0085, U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
#: U+200B (zero-width space) and U+FEFF are not whitespace here.
WHITESPACE = (
    "".join(chr(c) for c in range(0x09, 0x0E))
    + "".join(chr(c) for c in range(0x1C, 0x21))
    + "\u0085\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace (the set above) from a string."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def present(c) -> Column:
    """True when a value is neither NULL nor '' (whitespace counts as present).

    Written as two simple predicates so both reach the Parquet scan as pushed filters.
    """
    return col_of(c).isNotNull() & (col_of(c) != F.lit(""))


def missing(c) -> Column:
    """True when a value is NULL or ''; never NULL itself."""
    return ~present(c)


def default_empty(c) -> Column:
    """NULL becomes ''."""
    return F.coalesce(col_of(c), F.lit(""))


def row_digest(columns: list[str]) -> Column:
    """SHA-256 digest of text columns; rows share it when they are equal, NULL equalling NULL.

    Each value is preceded by its length, so that moving characters between
    columns changes the digest.
    """
    parts = [F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def pascal_to_snake(c) -> Column:
    """PascalCase header name to the snake_case column name the loader writes.

    First '_' goes between any character and a following capitalised word (one
    ASCII capital then lower-case letters), then between a lower-case letter or
    digit and a following capital; the result is lower-cased. Spaces and
    underscores stay, so ``Client_Name`` becomes ``client__name``.
    """
    first = F.regexp_replace(col_of(c), r"([^\n])([A-Z][a-z]+)", "$1_$2")
    second = F.regexp_replace(first, r"([a-z0-9])([A-Z])", "$1_$2")
    return F.lower(second)
