"""Document quality from graded ratings: ordinal regression on hashed text features.

One weight vector over hashed features gives every text a latent score, and ordered thresholds cut
that score into grades: ``P(grade >= k) = sigmoid(score - threshold_k)``. Sharing the weights keeps
the grades consistent (a better text can only move up), and the tail probabilities select documents.

Features of a text are its words (lower case, outer punctuation stripped), the shape of each word
(letter case, digits, symbols) and immediate repetitions of a word, each hashed into ``2**bits``
slots, counted and divided by the square root of the number of words, so that long and short texts
have scores of one scale. Every word of a text counts, however long the text is.
"""

from __future__ import annotations

import math
import operator
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.memo import Memo

_LETTERS = re.compile(r"[^\W\d_]+")
_DIGITS = re.compile(r"\d+")
_OUTER = re.compile(r"^[\W_]+|[\W_]+$")


def word_slots(word: str, bits: int) -> tuple[int, int]:
    """The slots of a word's own feature and of its shape."""
    inner = _OUTER.sub("", word).lower()
    shape = _LETTERS.sub(lambda m: "X" if len(m[0]) > 1 and m[0].isupper() else "x", word)
    shape = _DIGITS.sub("9", shape)[:16]
    mask = (1 << bits) - 1
    return zlib.crc32(f"w {inner}".encode()) & mask, zlib.crc32(f"s {shape}".encode()) & mask


def repeat_slot(bits: int) -> int:
    return zlib.crc32(b"repeated word") & ((1 << bits) - 1)


def features(text: str | None, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted slots of a text and their values; both empty for a null or blank text."""
    words = (text or "").split()
    if not words:
        return np.empty(0, np.int32), np.empty(0, np.float32)
    slots = [s for w in words for s in word_slots(w, bits)]
    slots += [repeat_slot(bits)] * sum(a == b for a, b in zip(words, words[1:]))
    found, counts = np.unique(np.array(slots, np.int32), return_counts=True)
    return found, (counts / math.sqrt(len(words))).astype(np.float32)


@dataclass(frozen=True)
class GradeModel:
    """Hashed weights and ordered thresholds; grades run from 0 to ``len(thresholds)``."""

    weights: np.ndarray
    thresholds: np.ndarray
    bits: int

    @cached_property
    def score(self) -> Callable[[str | None], float | None]:
        """A function from a text to its latent score; None for a null or blank text."""
        w, bits = self.weights, self.bits
        memo = Memo(lambda word: float(sum(w[s] for s in word_slots(word, bits))))
        again = float(w[repeat_slot(bits)])

        def score(text: str | None) -> float | None:
            words = (text or "").split()
            if not words:
                return None
            repeats = sum(map(operator.eq, words, words[1:]))
            return (sum(map(memo.__getitem__, words)) + again * repeats) / math.sqrt(len(words))

        return score

    def tails(self, scores: np.ndarray) -> np.ndarray:
        """``P(grade >= k)`` for k from 1, one column each."""
        return _sigmoid(np.asarray(scores, float)[:, None] - self.thresholds[None, :])


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -700, 700)))


def fit_grades(
    slots: list[np.ndarray], values: list[np.ndarray], grades: np.ndarray, bits: int, *,
    min_texts: int = 5, l2: float = 1e-5, steps: int = 250, rate: float = 0.1,
) -> GradeModel:
    """Maximum likelihood by full-batch Adam.

    Slots found in fewer than ``min_texts`` texts keep weight 0. The thresholds are learned as a
    first value and positive gaps, so they stay ordered. Grades without any text are allowed.
    """
    n, levels = len(grades), int(grades.max(initial=1))
    if not n:
        return GradeModel(np.zeros(1 << bits), np.array([-np.inf]), bits)
    row = np.repeat(np.arange(n), [len(s) for s in slots])
    slot = np.concatenate(slots)
    value = np.concatenate(values).astype(float)
    often = np.bincount(slot, minlength=1 << bits) >= min_texts
    used = np.flatnonzero(often)
    keep = often[slot]
    row, value, slot = row[keep], value[keep], np.searchsorted(used, slot[keep])
    d = len(used)
    above = grades[:, None] >= np.arange(1, levels + 1)[None, :]
    start = np.clip(above.mean(0), 0.01, 0.99)
    at = np.r_[np.zeros(d), np.log((1 - start[0]) / start[0]), np.zeros(levels - 1)]
    m, v = np.zeros_like(at), np.zeros_like(at)
    rows = np.arange(n)
    for step in range(1, steps + 1):
        cuts = at[d] + np.r_[0.0, np.cumsum(np.exp(at[d + 1:]))]
        score = np.bincount(row, value * at[slot], minlength=n)
        tail = np.c_[np.ones(n), _sigmoid(score[:, None] - cuts[None, :]), np.zeros(n)]
        slope = tail * (1 - tail)
        p = np.maximum(tail[rows, grades] - tail[rows, grades + 1], 1e-9)
        by_score = -(slope[rows, grades] - slope[rows, grades + 1]) / p / n
        by_cut = np.zeros(levels + 2)
        np.add.at(by_cut, grades, slope[rows, grades] / p / n)
        np.add.at(by_cut, grades + 1, -slope[rows, grades + 1] / p / n)
        by_cut = by_cut[1:-1]
        gaps = np.cumsum(by_cut[::-1])[::-1][1:] * np.exp(at[d + 1:])
        g = np.r_[np.bincount(slot, value * by_score[row], minlength=d) + l2 * at[:d], by_cut.sum(), gaps]
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        at = at - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-9)
    weights = np.zeros(1 << bits)
    weights[used] = at[:d]
    return GradeModel(weights, at[d] + np.r_[0.0, np.cumsum(np.exp(at[d + 1:]))], bits)


def fit_quality(
    docs: DataFrame, ratings: DataFrame, *, doc_id: str = "doc_id", text: str = "text", grade: str = "grade",
    sample: int = 6000, bits: int = 18,
) -> GradeModel:
    """Fit the model on at most ``sample`` rated documents, the same ones in every run.

    ``ratings`` holds document ids and integer grades from 0; rows without an id or a grade are ignored.
    Features are computed by Spark's tasks; only the sampled texts' hashed counts reach the fitting process.
    """

    @F.pandas_udf("slots binary, counts binary")
    def extract(texts: pd.Series) -> pd.DataFrame:
        found = [features(t, bits) for t in texts]
        return pd.DataFrame({"slots": [a.tobytes() for a, _ in found], "counts": [b.tobytes() for _, b in found]})

    rated = (ratings.select(F.col(doc_id).alias("_id"), F.col(grade).cast("int").alias("grade"))
             .where("_id is not null and grade is not null").orderBy(F.xxhash64("_id"), "_id", "grade").limit(sample))
    chosen = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(F.broadcast(rated), "_id")
    rows = chosen.select("grade", extract("text").alias("found")).select("grade", "found.*").collect()
    rows.sort(key=lambda r: (r.slots, r.grade))
    return fit_grades([np.frombuffer(r.slots, np.int32) for r in rows],
                      [np.frombuffer(r.counts, np.float32) for r in rows],
                      np.array([r.grade for r in rows], int), bits)


def quality(spark: SparkSession, model: GradeModel, least_grade: int, least_probability: float = 0.5
            ) -> Callable[[str | Column], Column]:
    """A column function: a text's ``expected_grade``, ``tail`` and ``keep``.

    ``tail`` is the probability that the grade is ``least_grade`` or better, and ``keep`` tells
    whether it reaches ``least_probability``. Null and blank texts get 0, 0 and false.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("expected_grade double, tail double, keep boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        grades = shared.value
        for texts in batches:
            scores = pd.Series([grades.score(t) for t in texts], dtype=float)
            tails = np.where(scores.isna().to_numpy()[:, None], 0.0, grades.tails(scores.fillna(0).to_numpy()))
            tail = tails[:, min(least_grade, tails.shape[1]) - 1]
            yield pd.DataFrame({"expected_grade": tails.sum(1), "tail": tail, "keep": tail >= least_probability})

    return judge
