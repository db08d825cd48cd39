"""Language identification with string kernels.

Two texts are as alike as the character n-grams they both contain: the kernel
counts the shared ones of lengths 2 to 4 (as UTF-8 bytes, present or not) and
divides by the geometric mean of the two texts' own counts. A few landmark
texts span the kernel's feature space (Nystroem), and one ridge regression per
language separates it from the rest there.

The model is fitted on a bounded sample of labelled texts. As the kernel is
linear in the presence vectors, landmarks and regressions fold into one matrix,
and a batch of texts is scored by one matrix product.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagelake.llm.textbytes import byte_chunks, lowered, owners

#: Presence bits per text; n-grams are hashed onto them.
BINS = 1 << 14
#: Labelled texts per language that the model is fitted on, and how many of them are landmarks.
SAMPLE_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 40
RIDGE = 1e-2
UNKNOWN = "und"
_LETTER_OR_NUMBER_SIGN = re.compile(r"[^\W\d_]")


def presence(texts: pa.Array) -> np.ndarray:
    """One row of presence bits per text, from whole texts.

    Digits, punctuation and white space count as one space, so layout and noise
    between words do not matter.
    """
    out = np.zeros((len(texts), BINS), np.uint8)
    for first, data, offsets in byte_chunks(texts):
        text, data = owners(offsets), lowered(data)
        after_c3 = np.concatenate(([False], data[:-1] == 0xC3))
        data = np.where(after_c3 & (data >= 0x80) & (data <= 0x9E), data + np.uint8(32), data)
        other = (data < 0x80) & ((data < 97) | (data > 122))
        keep = ~other
        keep[1:] |= other[1:] & ~other[:-1]
        data, text = np.where(other, np.uint8(32), data)[keep].astype(np.uint32), text[keep]
        code = data.copy()
        for size in (2, 3, 4):
            code = code[:-1] * np.uint32(0x01000193) + data[size - 1 :] + np.uint32(size)
            same = text[: len(code)] == text[size - 1 :]
            bins = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - 14)
            out[first + text[: len(code)][same], bins[same]] = 1
    return out


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Per text and language, the regression's estimate that the text is in it."""
        scores = np.zeros((len(texts), len(self.languages)), np.float32)
        for start in range(0, len(texts), 256):
            bits = presence(texts.slice(start, 256)).astype(np.float32)
            scores[start : start + 256] = bits @ self.weights / np.sqrt(np.maximum(bits.sum(1, keepdims=True), 1))
        return scores


def train(bits: np.ndarray, labels: list[str], landmarks: int = LANDMARKS_PER_LANGUAGE) -> LanguageModel:
    """Fits landmarks and one-versus-rest ridge regressions to presence rows and their languages."""
    languages = tuple(sorted(set(labels)))
    if not languages:
        return LanguageModel((), np.zeros((BINS, 0), np.float32))
    unit = bits.astype(np.float32) / np.sqrt(np.maximum(bits.sum(1, keepdims=True, dtype=np.float32), 1))
    codes = np.array([languages.index(x) for x in labels])
    chosen = np.concatenate([np.flatnonzero(codes == k)[:landmarks] for k in range(len(languages))])
    marks = unit[chosen]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values[-1]
    whiten = vectors[:, good] / np.sqrt(values[good])
    features = (unit @ marks.T) @ whiten
    features = np.hstack([features, np.ones((len(features), 1))])
    targets = np.eye(len(languages))[codes]
    share = 1 / np.bincount(codes)[codes]  # each language counts the same
    gram = features.T @ (features * share[:, None]) + RIDGE * np.eye(features.shape[1])
    solved = np.linalg.solve(gram, features.T @ (targets * share[:, None]))
    return LanguageModel(languages, _folded(marks, whiten, solved))


def _folded(marks: np.ndarray, whiten: np.ndarray, solved: np.ndarray) -> np.ndarray:
    """Landmarks, whitening and regressions as one matrix over presence bits (the constant term ranks no language)."""
    return (marks.T @ (whiten @ solved[:-1])).astype(np.float32)


def labelled_sample(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> tuple[np.ndarray, list[str]]:
    """Presence rows and languages of about ``per_language`` different texts of each language, chosen by a hash of the text.

    Copies of a text count once. Only fixed-size presence rows reach the driver, however long the texts are.
    """

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in np.packbits(presence(texts), axis=1)], pa.binary())

    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text", F.xxhash64("text").alias("digest"))
    counts = known.groupBy("lang", "digest").agg(F.lit(1)).groupBy("lang").agg(F.count(F.lit(1)).alias("texts"))
    steps = 1_000_000
    rows = (
        known.join(F.broadcast(counts), "lang")
        .where(F.pmod("digest", F.lit(steps)) * F.col("texts") < steps * per_language)
        .groupBy("lang", "digest")
        .agg(F.first("text").alias("text"))
        .select("lang", "digest", packed("text").alias("bits"))
        .collect()
    )
    rows.sort(key=lambda row: (row[0], row[1], row[2]))
    bits = np.array([np.unpackbits(np.frombuffer(row[2], np.uint8)) for row in rows], np.uint8).reshape(-1, BINS)
    return bits, [row[0] for row in rows]


def has_letter(text: str) -> bool:
    """Whether any character is a letter; signs such as a half or a raised two are none."""
    return any(found[0].isalpha() for found in _LETTER_OR_NUMBER_SIGN.finditer(text))


def predict(text: Column, model: LanguageModel) -> Column:
    """``struct<lang: string, score: double>`` of a text column; ``und`` with score 0 for null and for texts without a letter."""

    @F.arrow_udf("lang string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        if model.languages:
            scores = model.score(texts)
            best = scores.argmax(1)
            sure = np.clip(scores[np.arange(len(best)), best], 0, 1).astype(float)
        names, values = [], []
        for i, text in enumerate(texts.to_pylist()):
            known = bool(model.languages) and text is not None and has_letter(text)
            names.append(model.languages[best[i]] if known else UNKNOWN)
            values.append(sure[i] if known else 0.0)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(values, pa.float64())], ["lang", "score"])

    return predicted(text)


def identify(documents: DataFrame, labelled: DataFrame) -> DataFrame:
    """The documents with ``lang_pred`` and ``score`` from a model fitted on ``labelled`` (text, lang).

    Every row stays, with its other columns; columns of those two names are replaced.
    """
    model = train(*labelled_sample(labelled))
    found = documents.withColumn("score", predict(F.col("text"), model))
    return found.withColumns({"lang_pred": F.col("score.lang"), "score": F.col("score.score")})
