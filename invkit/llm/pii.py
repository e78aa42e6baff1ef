"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Everything is a built-in column function. Repetitions in the patterns are
possessive and matches may only begin where a run of their characters begins,
so the time to scan a text grows with its length alone.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invkit.llm.shared import brought_back, let, set_aside, text_or_empty

#: Spans with at least this score are reported.
REPORT_FROM = 0.5
#: Characters on either side of a span in which context words count.
CONTEXT = 40
#: Code points of a text that are masked at once.
PIECE = 4096
#: Matches of a pattern that are gathered at once. Arrays are copied as they grow, so a long one is made of short ones.
BLOCK = 256


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _always(value: Column) -> Column:
    return F.lit(True)


def _is_card(value: Column) -> Column:
    digits = _digits(value)
    return F.length(digits).between(13, 19) & F.call_function("luhn_check", digits)


def _is_address(value: Column) -> Column:
    """Four parts of at most 255, leading zeros allowed."""
    return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])?(?:\.|$)){4}$")


def _is_account(value: Column) -> Column:
    """International bank account number: 15 to 34 characters that leave 1 when divided by 97."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4)), "")
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

    def step(rest: Column, c: Column) -> Column:
        letter = F.instr(F.lit(letters), c)
        return F.when(c == "", rest).when(letter > 0, (rest * 100 + letter + 9) % 97).otherwise(
            (rest * 10 + F.ascii(c) - 48) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(moved, F.lit(0), step) == 1)


#: Countries by the length of their account numbers, those that use the format without being registered included.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def _account_pattern() -> str:
    """Account numbers in groups of four; the country sets where one ends, so words after it are never taken in."""
    def rest(length: int) -> str:
        fours, left = divmod(length - 4, 4)
        return rf"(?:\x20?[A-Z0-9]{{4}}){{{fours}}}" + (rf"\x20?[A-Z0-9]{{{left}}}" if left else "")

    each = "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}{rest(length)}" for length, names in ACCOUNT_LENGTHS.items())
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{each})(?![A-Za-z0-9])"


@dataclasses.dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    A span that matches ``pattern`` and passes ``confirmed`` scores ``score``,
    plus ``lift`` if one of the ``context`` words stands close to it.
    """

    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float
    context: str = ""
    lift: float = 0.4


KINDS = [
    # After an address the rest of a run may begin another, hence \G.
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", _always, 0.9),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_address, 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card, 0.8, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: F.length(_digits(v)).between(9, 15), 0.6, "phone|tel|call|fax|mobile"),
    Kind("iban", _account_pattern(), _is_account, 0.8, "iban|account|konto|cuenta|compte"),
    Kind("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", _always, 0.3, "ssn|social security|national id"),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9a-f]{32,64}(?![A-Za-z0-9])", _always, 0.3, "token|key|secret|password"),
]


def _score(kind: Kind, pairs: Column, at: Column) -> Column:
    """Score of the confirmed span that is match ``at`` (from 0) of ``pairs``, by the text on both sides of it.

    ``pairs`` are all matches with the gaps before them. As no match is empty,
    ``CONTEXT + 1`` neighbours reach far enough. The outermost character on
    each side only shows whether a word is cut there.
    """
    if not kind.context:
        return F.lit(kind.score)
    reach = CONTEXT + 1

    def joined(some: Column, end: Callable[[Column, Column], Column]) -> Column:
        return F.array_join(F.transform(some, lambda p: F.concat(
            end(p["gap"], F.lit(reach)), F.coalesce(end(p["match"], F.lit(reach)), F.lit("")))), "")

    first = F.greatest(at - reach, F.lit(0))
    before = F.concat(F.lit(" "), joined(F.slice(pairs, first + 1, at - first), F.right), F.get(pairs, at)["gap"])
    after = F.concat(joined(F.slice(pairs, at + 2, F.lit(reach)), F.left), F.lit(" "))
    around = F.lower(F.concat(F.right(before, F.lit(reach)), F.lit("\n"), F.left(after, F.lit(reach))))
    near = around.rlike(rf"(?<=[^\p{{L}}\p{{N}}])(?:{kind.context})(?=[^\p{{L}}\p{{N}}])")
    return F.when(near, min(kind.score + kind.lift, 1.0)).otherwise(kind.score)


def _spans(kind: Kind, text: Column, found: Column) -> Column:
    """Reported spans of one kind; ``found`` are the matches of its pattern."""
    entry = "struct<kind: string, start: int, end: int, score: double>"

    def step(pairs: Column, acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.coalesce(F.length(pair["match"]), F.lit(0))
        sure = pair["match"].isNotNull() & kind.confirmed(pair["match"])
        spans = let(F.when(sure, _score(kind, pairs, acc["n"])).otherwise(0.0), lambda score: F.when(
            score >= REPORT_FROM, F.array_append(acc["out"], F.struct(
                F.lit(kind.name).alias("kind"), begin.alias("start"), end.alias("end"), score.alias("score"))))
            .otherwise(acc["out"]))
        return F.struct((acc["n"] + 1).alias("n"), end.alias("at"), spans.alias("out"))

    def block(pairs: Column, acc: Column, first: Column) -> Column:
        start = F.struct(first.alias("n"), acc["at"].alias("at"), F.array().cast(f"array<{entry}>").alias("out"))
        spans = F.aggregate(F.slice(pairs, first + 1, F.lit(BLOCK)), start, lambda a, pair: step(pairs, a, pair))
        return let(spans, lambda s: F.struct(s["at"].alias("at"), F.array_append(acc["out"], s["out"]).alias("out")))

    pairs = F.arrays_zip(F.split(text, kind.pattern).alias("gap"), found.alias("match"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{entry}>>").alias("out"))
    spans = let(pairs, lambda all_pairs: F.aggregate(
        F.sequence(F.lit(0), F.size(all_pairs) - 1, F.lit(BLOCK)), none, lambda acc, first: block(all_pairs, acc, first),
        lambda acc: F.flatten(acc["out"])))
    return F.when(F.size(found) > 0, spans).otherwise(F.array().cast(f"array<{entry}>"))


def find_personal_data(docs: DataFrame, text: str = "text", kinds: list[Kind] = KINDS) -> DataFrame:
    """Add ``pii``: the spans of every whole text with ``kind``, ``start``, ``end`` and ``score``.

    Positions count code points, the end is exclusive. Spans are ordered by
    kind as listed, then by start; those of one kind never overlap. NULL and
    empty texts have none. Other columns and repeated rows pass through.
    """
    aside, names = set_aside(docs)
    body = F.col("body")
    given = next(new for new, c in names.items() if c == text)
    kept = [c for c, old in names.items() if old != "pii"]
    found = [F.regexp_extract_all(body, F.lit(k.pattern), F.lit(0)).alias(f"found_{k.name}") for k in kinds]
    step = aside.select(*kept, text_or_empty(given).alias("body")).select(*kept, body, *found)
    spans = F.concat(*[_spans(k, body, F.col(f"found_{k.name}")) for k in kinds])
    return brought_back(step.select(*kept, spans.alias("pii")), names)


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with ``spans``, sorted by their start, replaced.

    It is cut in pieces, and each takes the next spans in line, so the time
    grows with the length of both alone.
    """
    def mask(done: Column, piece: Column) -> Column:
        low = done["low"]

        def step(acc: Column, s: Column) -> Column:
            gap = F.substr(piece, acc["at"] - low + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
            mark = F.when(s["start"] >= acc["at"], F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise("")
            return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.concat(acc["out"], gap, mark).alias("out"))

        # No more spans can start in a piece than it has characters.
        within = F.filter(F.slice(spans, done["next"] + 1, F.lit(PIECE)), lambda s: s["start"] < low + PIECE)
        start = F.struct(F.greatest(done["at"], low).alias("at"), F.lit("").alias("out"))
        masked = let(within, lambda some: F.struct(F.size(some).alias("n"), F.aggregate(some, start, step).alias("acc")))
        return let(masked, lambda m: F.struct(
            (low + PIECE).alias("low"), (done["next"] + m["n"]).alias("next"), m["acc"]["at"].alias("at"),
            F.array_append(done["out"], F.concat(m["acc"]["out"], F.substr(piece, m["acc"]["at"] - low + 1))).alias("out")))

    pieces = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{PIECE}}}+"), F.lit(0))
    start = F.struct(F.lit(0).alias("low"), F.lit(0).alias("next"), F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.aggregate(pieces, start, mask, lambda done: F.array_join(done["out"], ""))


def redact(docs: DataFrame, text: str = "text", kinds: list[Kind] = KINDS) -> DataFrame:
    """Replace personal data in ``text`` by its kind in angle brackets, such as ``<EMAIL>``.

    All that :func:`find_personal_data` reports is replaced. Spans that overlap
    become one, named after the kind that begins first. Texts without personal
    data, NULL included, stay as they are, and so do all other columns.
    """
    aside, names = set_aside(docs)
    given = next(new for new, c in names.items() if c == text)
    found = find_personal_data(aside, given, kinds)
    spans = F.array_sort(F.transform("pii", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    clean = F.when(F.size("pii") > 0, let(spans, lambda ordered: _masked(F.col(given), ordered))).otherwise(F.col(given))
    return brought_back(found.select(*[clean.alias(c) if c == given else c for c in names]), names)
