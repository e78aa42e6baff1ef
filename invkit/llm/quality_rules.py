"""Document quality by weak supervision: simple rules vote or abstain, and their votes are weighed by accuracy.

No rule is trusted outright. Expectation-maximisation alternates between the
probability that each document is good, given the rules' accuracies, and the
accuracies given those probabilities. Documents with equal votes are alike to
it, so it runs on the number of documents per combination of votes, of which
there are at most three to the power of the number of rules, whatever the
size of the corpus. All work on texts is done by built-in column functions.
"""

from __future__ import annotations

import dataclasses
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invkit.llm.shared import materialize, text_or_empty, white_space_words

#: Fewest words of a document worth keeping.
MIN_WORDS = 50
#: Largest share of words in repeated windows, in percent.
MAX_REPEATED = 50
#: Documents at least this likely to be good are kept.
KEEP_FROM = 0.5

#: Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = (
    "the of and to in a is that it for on with as be by are was or this from at an "
    "de la le et les des en un du que qui dans au est une pour sur par pas avec "
    "der die und den von zu das mit sich auf für ist im dem nicht ein eine als "
    "el los se las con su para al lo como más y"
).split()

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _window_hash(words: Column, at: Column) -> Column:
    """Hash of the three words from position ``at`` on."""
    return F.xxhash64(F.get(words, at), F.get(words, at + 1), F.get(words, at + 2))


def _with_equals(ordered: Column, key: Callable[[Column], Column]) -> Column:
    """The elements of a sorted array that share their key with a neighbour."""
    return F.filter(ordered, lambda x, i: (key(x) == key(F.get(ordered, i - 1))) | (key(x) == key(F.get(ordered, i + 1))))


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts in ``STATISTICS`` and those that only the rules use, of each whole text.

    ``word_chars``: code points in words. ``n_symbols``: characters of
    ``#*$%&|<>``. ``n_dup_lines``: lines with a word that equal an earlier one.
    ``n_repeat_words``: words in three-word windows found at least twice. NULL
    and empty texts have zeros.

    To find repeated windows, numbers are sorted that hold a window's position
    in their lowest bits and as much of its hash as fits above. The few windows
    that agree there are sorted again by their whole hash.
    """
    made = [*STATISTICS, "n_odd", "n_marks", "n_capitals", "n_lines", "n_function_words", "n_foreign"]
    kept = [F.col(f"`{c}`") for c in docs.columns if c not in made]
    t, words, keys, width = F.col("_text"), F.col("_words"), F.col("_keys"), F.col("_width")

    def left(other_than: str) -> Column:
        return F.length(F.regexp_replace(t, other_than, "")).cast("long")

    step = docs.select(*kept, text_or_empty(text).alias("_text"))
    step = step.select(*kept, t, white_space_words(t).alias("_words"),
                       F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"))
    step = step.select(
        *kept, words, F.size(words).cast("long").alias("n_words"), F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        left(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        left(r"[\p{L}\p{N}\s.,;:'\"()?-]+").alias("n_odd"), left("[^!]+").alias("n_marks"),
        left("[^A-ZÀ-Þ]+").alias("n_capitals"), F.size("_lines").cast("long").alias("n_lines"),
        F.size(F.filter(words, lambda w: w.isin(FUNCTION_WORDS))).cast("long").alias("n_function_words"),
        left(r"[\x00-ÿŒœ\P{L}]+").alias("n_foreign"),
        F.ceil(F.log2(F.size(words) + 2)).cast("int").alias("_width"))
    numbers = [F.col(c) for c in made if c != "n_repeat_words"]
    windows = F.transform(words, lambda w, i: F.call_function("shiftleft", _window_hash(words, i), width).bitwiseOR(i.cast("bigint")))
    step = step.select(*kept, *numbers, words, width, F.sort_array(
        F.slice(windows, 1, F.greatest(F.size(words) - 2, F.lit(0)))).alias("_keys"))
    place = F.call_function("shiftleft", F.lit(1).cast("bigint"), width) - 1
    alike = F.transform(_with_equals(keys, lambda x: F.call_function("shiftright", x, width)), lambda x: x.bitwiseAND(place).cast("int"))
    step = step.select(*kept, *numbers, words, alike.alias("_alike"))
    step = step.select(*kept, *numbers, F.sort_array(
        F.transform("_alike", lambda p: F.struct(_window_hash(words, p).alias("hash"), p.alias("at")))).alias("_found"))
    step = step.select(*kept, *numbers, _with_equals(F.col("_found"), lambda x: x["hash"])["at"].alias("_at"))
    covered = F.array_distinct(F.flatten(F.transform("_at", lambda p: F.array(p, p + 1, p + 2))))
    return step.select(*kept, *numbers, F.size(covered).cast("long").alias("n_repeat_words"))


def _share(part: str, whole: str) -> Column:
    return F.col(part) / F.greatest(F.col(whole), F.lit(1))


def rules() -> dict[str, Column]:
    """The rules' votes by name: 1 (good), -1 (bad) or 0 (abstains).

    A symptom speaks against a text where it shows and is silent where it
    doesn't. Function words, which all running text has, speak both ways. Their
    absence says nothing about a text in another language, which shows by
    letters that the known ones don't have; nor does the length of its words,
    as some scripts put no blanks between them.
    """
    running = _share("n_function_words", "n_words")
    known = _share("n_foreign", "word_chars") <= 0.02
    symptoms = {
        "symbols": _share("n_symbols", "word_chars") > 0.02,
        "odd_characters": _share("n_odd", "word_chars") > 0.05,
        "exclamations": _share("n_marks", "n_words") > 0.1,
        "capitals": _share("n_capitals", "word_chars") > 0.25,
        "repeated_windows": _share("n_repeat_words", "n_words") > 0.35,
        "repeated_lines": _share("n_dup_lines", "n_lines") > 0.3,
        "word_length": known & ~_share("word_chars", "n_words").between(2.5, 12),
    }
    return {"function_words": F.when(running >= 0.1, 1).when((running >= 0.05) | ~known, 0).otherwise(-1),
            **{name: F.when(seen, -1).otherwise(0) for name, seen in symptoms.items()}}


@dataclasses.dataclass(frozen=True)
class Accuracies:
    """How often each rule's votes are right, and how many documents are good."""

    rules: tuple[float, ...]
    good: float

    def log_odds(self, votes: list) -> float | Column:
        """Log odds that a document with these votes is good; works on numbers and columns."""
        weights = [math.log(a / (1 - a)) for a in self.rules]
        return sum((v * w for v, w in zip(votes, weights)), math.log(self.good / (1 - self.good)))


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 100) -> Accuracies:
    """Expectation-maximisation over vote combinations and their numbers of documents.

    Starts from rules that are right four times in five. Estimates stay between
    one and 99 percent (accuracies not below one half), so no rule is ever
    certain. Without any documents the start stands.
    """
    size = len(patterns[0][0]) if patterns else 0
    now = Accuracies((0.8,) * size, 0.8)
    for _ in range(rounds if patterns else 0):
        good = [1 / (1 + math.exp(-now.log_odds(votes))) for votes, _ in patterns]
        right, cast = [1.0] * size, [1.25] * size  # as if one more vote had been cast, in line with the start
        for p, (votes, n) in zip(good, patterns):
            for j, v in enumerate(votes):
                if v:
                    cast[j] += n
                    right[j] += n * (p if v > 0 else 1 - p)
        share = sum(p * n for p, (_, n) in zip(good, patterns)) / sum(n for _, n in patterns)
        new = Accuracies(tuple(min(max(r / c, 0.5), 0.99) for r, c in zip(right, cast)), min(max(share, 0.01), 0.99))
        moved = max(abs(a - b) for a, b in zip((*new.rules, new.good), (*now.rules, now.good)))
        now = new
        if moved < 1e-6:
            break
    return now


def judge(docs: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, the statistics, ``base_failed``, ``quality`` and ``kept`` of every document.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or too large a share of
    them in repeated windows. ``quality``: probability that the text is good by
    the weighed votes. ``kept``: not ``base_failed`` and of likely quality.
    NULL and empty texts fail. Repeated rows are judged each. The accuracies
    come from the votes on all documents that pass the base rules.
    """
    counted = materialize(text_statistics(docs.select("doc_id", F.col(f"`{text}`").alias("text"))).drop("text"), "text_statistics")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    names, votes = [*rules()], [*rules().values()]
    voted = counted.select("*", failed.alias("base_failed"), *[v.alias(n) for n, v in zip(names, votes)])
    rows = voted.filter("not base_failed").groupBy(*names).count().collect()
    found = estimate([(tuple(r)[:-1], r[-1]) for r in sorted(rows)])
    odds = found.log_odds([F.col(n) for n in names]) if rows else F.lit(0.0)
    judged = voted.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return judged.select("doc_id", *STATISTICS, "base_failed", "quality",
                         (~F.col("base_failed") & (F.col("quality") >= KEEP_FROM)).alias("kept"))
