"""Severity of toxic language by cumulative-link ordinal regression.

Documents are graded 0 (clean), 1 (toxic) or 2 (severely toxic). One weight per
word is shared by both thresholds: the chance of reaching grade k is the
logistic function of the document's summed weights less threshold k. The sum of
these chances is the expected severity, between 0 and 2.

The model is fitted on a bounded sample of labelled documents. Labels only say
toxic or not; a toxic document is severe when it holds at least ``SEVERE``
different marker words, words that toxic documents of the sample use far more
often than clean ones. Only marker words carry weight, so a document's length,
language or topic does not make it toxic.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents of either label that the model is fitted on, about.
SAMPLE_PER_LABEL = 3_000
#: Marker words: how far the toxic share must lie above the clean share, in standard errors, and how many are kept.
MARKER_Z = 5.0
MARKERS = 2_000
SEVERE = 4
_words = re.compile(r"[^\W\d_]+").findall


def words_of(text: str | None) -> set[str]:
    """The different words of a whole text in lower case, and word families it uses.

    ``stem*2`` and ``stem*3`` stand for two and for three or more different
    words that begin with the same five letters: one form of an insult may turn
    up by chance where several do not, and new forms count towards their family.
    """
    if not text:
        return set()
    words = set(_words(text.lower()))
    families = Counter([w[:5] for w in words if len(w) > 5])
    words.update([f"{stem}*{min(n, 3)}" for stem, n in families.items() if n > 1])
    return words


@dataclass(frozen=True)
class SeverityModel:
    weights: dict[str, float]
    thresholds: tuple[float, ...]

    def reach(self, text: str | None) -> list[float]:
        """Chance of reaching each grade from 1 up."""
        if not self.weights:
            return [0.0 for _ in self.thresholds]
        total = sum(self.weights[w] for w in sorted(self.weights.keys() & words_of(text)))
        return [float(1 / (1 + np.exp(-np.clip(total - t, -50, 50)))) for t in self.thresholds]


def fit(present: np.ndarray, grades: np.ndarray, steps: int = 600, ridge: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ascending thresholds that maximise the cumulative-link likelihood, by gradient steps (Adam)."""
    x = present.astype(np.float64)
    # the second threshold is the first plus a positive gap, kept as its logarithm
    params = np.concatenate([np.ones(x.shape[1]), [1.0, 0.0]])
    first, second = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, low, gap = params[:-2], params[-2], np.exp(params[-1])
        total = x @ w
        above = 1 / (1 + np.exp(-np.clip(np.stack([total - low, total - low - gap], 1), -50, 50)))
        p = np.stack([1 - above[:, 0], above[:, 0] - above[:, 1], above[:, 1]], 1).clip(1e-9)
        slope = above * (1 - above)
        # derivative of log p[grade] by each threshold's own margin
        mine = p[np.arange(len(grades)), grades]
        by_low = np.where(grades == 0, -slope[:, 0], np.where(grades == 1, slope[:, 0], 0)) / mine
        by_high = np.where(grades == 1, -slope[:, 1], np.where(grades == 2, slope[:, 1], 0)) / mine
        n = max(1, len(grades))
        gradient = np.concatenate([x.T @ (by_low + by_high) / n - ridge * w, [-(by_low + by_high).mean(), -(by_high * gap).mean()]])
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        params = params + 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return params[:-2], np.array([params[-2], params[-2] + np.exp(params[-1])])


def labelled_sample(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """About ``per_label`` documents of either label, chosen by a hash of the id: toxic (boolean), words (array)."""

    @F.arrow_udf("array<string>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(words_of(text)) for text in texts.to_pylist()], pa.list_(pa.string()))

    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).select(
        "doc_id", (F.col("toxic") != 0).alias("toxic")
    )
    counts = known.groupBy("toxic").agg(F.count(F.lit(1)).alias("_rows"))
    steps = 1_000_000
    chosen = (
        known.join(F.broadcast(counts), "toxic")
        .where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) * F.col("_rows") < steps * per_label)
        .select("doc_id", "toxic")
    )
    # the chosen ids number about twice per_label, whatever the size of the tables
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("toxic", words("text").alias("words"))


def train(documents: DataFrame, labels: DataFrame) -> SeverityModel:
    """Finds the marker words of the labelled sample and fits the regression to them."""
    sample = labelled_sample(documents, labels).checkpoint()
    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(True, 0), sizes.get(False, 0)
    if not toxic or not clean:
        return SeverityModel({}, (0.0, 0.0))
    counts = (
        sample.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.count_if("toxic").alias("t"), F.count_if(~F.col("toxic")).alias("c"))
    )
    share = (F.col("t") + F.col("c")) / F.lit(toxic + clean)
    z = (F.col("t") / toxic - F.col("c") / clean) / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean) + 1e-12)
    markers = [r["word"] for r in counts.where((F.col("t") >= 3) & (z >= MARKER_Z)).orderBy(z.desc(), "word").limit(MARKERS).collect()]
    if not markers:
        return SeverityModel({}, (0.0, 0.0))
    held = F.array_intersect("words", F.array(*map(F.lit, markers)))
    rows = sample.select("toxic", F.array_sort(held).alias("held")).groupBy("toxic", "held").count().collect()
    place = {word: i for i, word in enumerate(markers)}
    rows.sort(key=lambda r: (r["toxic"], r["held"]))
    present = np.zeros((len(rows), len(markers)), bool)
    for i, row in enumerate(rows):
        present[i, [place[w] for w in row["held"]]] = True
    grades = np.array([0 if not r["toxic"] else 2 if len(r["held"]) >= SEVERE else 1 for r in rows])
    repeats = np.repeat(np.arange(len(rows)), [r["count"] for r in rows])
    weights, thresholds = fit(present[repeats], grades[repeats])
    return SeverityModel(dict(zip(markers, weights.tolist())), tuple(thresholds.tolist()))


def severity(text: Column, model: SeverityModel) -> Column:
    """``struct<severity: double, toxic: boolean>``: expected grade, and whether grade 1 is more likely reached than not."""

    @F.arrow_udf("severity double, toxic boolean")
    def scored(texts: pa.Array) -> pa.Array:
        reach = [model.reach(text) for text in texts.to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array(map(sum, reach), pa.float64()), pa.array([r[0] > 0.5 for r in reach], pa.bool_())], ["severity", "toxic"]
        )

    return scored(text)


def grade(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents with ``severity`` (0 to 2) and ``toxic`` from a model fitted on ``labels`` (doc_id, toxic).

    Null and empty texts are clean. Without labels of both kinds nothing can be
    learned and every document is clean. Columns of those two names are replaced.
    """
    graded = documents.withColumn("severity", severity(F.col("text"), train(documents, labels)))
    return graded.withColumns({"toxic": F.col("severity.toxic"), "severity": F.col("severity.severity")})


def keep_clean(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not toxic, with their own columns unchanged."""
    verdict = severity(F.col("text"), train(documents, labels)).getField("toxic")
    return documents.where(~verdict)
