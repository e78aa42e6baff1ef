"""Document quality learned from preference pairs.

A Bradley-Terry model gives every document a strength, a weighted sum of text
features, such that ``P(a is preferred to b) = sigmoid(strength(a) -
strength(b))``. The weights come from pairs of one good and one bad labelled
document by logistic loss on their feature differences. The cut between good
and bad is the quantile of strengths below which the labelled share of bad
documents lies.

Features are built-in column functions of the whole text, and the fitted
weights are literals, so scoring is one projection: no shuffle and no Python.
"""

from __future__ import annotations

import dataclasses

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invkit.llm.shared import broadcast_if_small, brought_back, materialize, set_aside, text_or_empty, white_space_words

#: Labelled documents that the weights are fitted on, about: those with the smallest id hashes.
MAX_TRAINING_ROWS = 20_000
#: Preference pairs drawn from them.
PAIRS = 200_000
#: Score at which a document counts as good.
GOOD_FROM = 0.3

#: Two characters of a script without blanks between words, about a word: Thai to Burmese, Khmer, and Japanese and Chinese.
#: One range spans them all, so that most characters are ruled out by a single comparison.
UNSPACED = r"[\u0E00-\u9FFF&&[^\u10A0-\u177F\u1800-\u303F]]{2}"

FEATURES = ["symbols", "bars", "shouting", "capitals", "digits", "variety", "word_length", "length", "line_length"]
_MADE = [f"_quality_{name}" for name in FEATURES]


def _count(text: Column, other_than: str) -> Column:
    """Characters left after removing runs of ``other_than``."""
    return F.length(F.regexp_replace(text, other_than, ""))


def with_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the feature columns of each whole text; a NULL or empty text has zeros."""
    kept = [F.col(f"`{c}`") for c in docs.columns]
    t = F.col("_quality_text")
    step = docs.select(*kept, text_or_empty(text).alias("_quality_text"))
    step = step.select(*kept, t, white_space_words(F.regexp_replace(t, UNSPACED, "$0 ")).alias("_quality_words"))
    words = F.col("_quality_words")
    step = step.select(
        *kept, F.greatest(F.length(t), F.lit(1)).alias("_n"), F.size(words).alias("_w"),
        F.size(F.array_distinct(words)).alias("_distinct"),
        _count(t, r"[^#*$%&<>]+").alias("_symbols"), _count(t, r"[^|]+").alias("_bars"),
        _count(t, r"[^!]+").alias("_marks"), _count(t, r"[^A-ZÀ-Þ]+").alias("_capitals"),
        _count(t, r"[^0-9]+").alias("_digits"), _count(t, r"[^\n]+").alias("_lines"))
    n, w = F.col("_n"), F.greatest(F.col("_w"), F.lit(1))
    # Square roots spread the small shares, where documents differ most.
    values = [F.sqrt(F.col("_symbols") / n), F.sqrt(F.col("_bars") / n), F.sqrt(F.col("_marks") / n),
              F.sqrt(F.col("_capitals") / n), F.sqrt(F.col("_digits") / n),
              F.log1p(F.col("_distinct")) / F.log1p(w), F.least(n / w, F.lit(40.0)) / 10,
              F.log1p(n) / 10, F.log1p(n / (F.col("_lines") + 1)) / 10]
    return step.select(*kept, *[v.cast("double").alias(name) for v, name in zip(values, _MADE)])


@dataclasses.dataclass(frozen=True)
class QualityModel:
    """Weights of the features and the strength at which documents start to count as good."""

    weights: tuple[float, ...]
    cut: float

    def strength(self) -> Column:
        """The weighed sum of a row's features."""
        return sum((F.col(name) * F.lit(w) for name, w in zip(_MADE, self.weights)), F.lit(0.0))

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score``: 0 to 1, ``GOOD_FROM`` at the cut, higher for better texts."""
        offset = float(np.log(GOOD_FROM / (1 - GOOD_FROM)))
        scored = 1 / (1 + F.exp(-(self.strength() - F.lit(self.cut) + F.lit(offset))))
        return with_features(docs, text).withColumn("score", scored).drop(*_MADE)


#: What stands in when there is nothing to learn from: every document scores the same, just good enough.
UNINFORMED = QualityModel((0.0,) * len(FEATURES), 0.0)


def fit_preferences(features: np.ndarray, good: np.ndarray, pairs: int = PAIRS, ridge: float = 1e-3) -> tuple[float, ...]:
    """Fit the weights by Newton steps on the logistic loss over pairs of one good and one bad row, of which there must be some."""
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    spread = features.std(axis=0)
    scale = np.where(spread > 1e-9, spread, 1.0)
    scaled = features / scale
    draw = np.random.default_rng(7)
    gap = scaled[draw.choice(better, pairs)] - scaled[draw.choice(worse, pairs)]
    w = np.zeros(gap.shape[1])
    for _ in range(25):
        lost = 1 / (1 + np.exp(np.clip(gap @ w, -30, 30)))
        slope = gap.T @ lost / pairs - ridge * w
        bend = (gap * (lost * (1 - lost))[:, None]).T @ gap / pairs + ridge * np.eye(len(w))
        step = np.linalg.solve(bend, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(x) for x in w / scale)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, text: str = "text") -> QualityModel:
    """Learn from documents labelled ``quality`` 1 or 0 in ``labels`` (``doc_id``, ``quality``).

    The weights are fitted on about ``max_rows`` labelled documents, chosen by
    a hash of their id, so what the driver gathers has a fixed bound. The cut is
    the quantile over all labelled documents. Rows without an id or a label
    teach nothing; of several labels the highest counts. With labels of one
    kind only, all documents score alike.
    """
    known = labels.select("doc_id", "quality").dropna().groupBy("doc_id").agg((F.max("quality") == 1).alias("good"))
    features = with_features(docs.select("doc_id", F.col(f"`{text}`").alias("text"))).drop("text")
    rows = materialize(features.join(broadcast_if_small(known, "labels"), "doc_id"), "labelled_features")
    n, bad = rows.agg(F.count(F.lit(1)), F.count_if(~F.col("good"))).first()
    if bad in (0, n):
        return UNINFORMED
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(min(max_rows / n, 1) * (1 << 30))
    sample = rows.filter(part).select(*_MADE, "good").limit(2 * max_rows).toArrow()
    table = np.column_stack([sample.column(name).to_numpy() for name in [*_MADE, "good"]]).astype(float)
    table = table[np.lexsort(table.T)]  # the same pairs are drawn in whatever order the rows come
    if len({*table[:, -1]}) < 2:
        return UNINFORMED
    model = QualityModel(fit_preferences(table[:, :-1], table[:, -1] == 1), 0.0)
    strengths = rows.select(model.strength().alias("s"))
    below = strengths.agg(F.percentile_approx("s", bad / n, 100_000)).first()[0]
    above = strengths.filter(F.col("s") > below).agg(F.min("s")).first()[0]
    return dataclasses.replace(model, cut=below if above is None else (below + above) / 2)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: one in five, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def classify(docs: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """Add ``held_out``, ``score`` and ``predicted`` (1: good) to every document.

    The model learns from the labels of documents that are not held out. NULL
    and empty texts are scored as texts without any words; repeated rows get
    the same score each; other columns pass through.
    """
    model = fit(docs, labels.filter(~held_out(F.col("doc_id"))), text=text)
    aside, names = set_aside(docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("held_out", "score", "predicted")]), "doc_id", text)
    scored = (model.score(aside, text).withColumn("held_out", held_out(F.col("doc_id")))
              .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))
    return brought_back(scored, names)
