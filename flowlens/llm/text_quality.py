"""Judge the quality of texts by their characters, with a classifier fitted on labelled texts.

Decoration, shouting and markup residue show in how much of a text is capitals,
digits, symbols and so on, in any language.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_TRAINING_ROWS = 20_000  # labelled rows used to fit, drawn by a hash of their id
CAPITAL, LETTER, DIGIT, SPACE, PAUSE, SYMBOL = range(6)
PAUSES = ".,;:?!'\"-()¿¡«»…"
RIDGE, STEPS = 1e-4, 30
LONGEST_WORD = 20  # mean characters per word that count as the highest
_PIECE = 1 << 20  # characters looked at together; bounds memory for very long texts


@dataclass
class QualityModel:
    weights: np.ndarray
    bias: float


@cache
def _kinds() -> np.ndarray:
    """The kind of each character; those beyond the first 65,536, such as pictograms, are symbols."""
    def kind(c: str) -> int:
        if c.isalpha():
            return CAPITAL if c.isupper() else LETTER
        return DIGIT if c.isdigit() else SPACE if c.isspace() else PAUSE if c in PAUSES else SYMBOL

    return np.array([*map(kind, map(chr, range((1 << 16) - 1))), SYMBOL], np.uint8)


def look(text: str | None) -> np.ndarray:
    """Shares of capitals, other letters, digits, white space, punctuation and symbols, and the words' mean length; zeros for no text."""
    if not text:
        return np.zeros(SYMBOL + 2)
    counts = np.zeros(SYMBOL + 1)
    starts, after_space = 0, True
    for begin in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[begin:begin + _PIECE].encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = _kinds()[np.minimum(codes, (1 << 16) - 1)]
        counts += [np.count_nonzero(kinds == k) for k in range(SYMBOL + 1)]
        spaces = kinds == SPACE
        starts += int(after_space and not spaces[0]) + np.count_nonzero(spaces[:-1] & ~spaces[1:])
        after_space = bool(spaces[-1])
    length = (len(text) - counts[SPACE]) / max(starts, 1)
    return np.append(counts / len(text), min(length / LONGEST_WORD, 1.0))


def _fit(looks: np.ndarray, good: np.ndarray) -> QualityModel:
    """Logistic regression by Newton's method."""
    rows = np.column_stack([looks, np.ones(len(looks)), good])
    rows = rows[np.lexsort(rows.T)]  # the same rows in any order give the same model
    x, good = rows[:, :-1], rows[:, -1]
    w = np.zeros(x.shape[1])
    for _ in range(STEPS):
        p = _sigmoid(x @ w)
        slope = x.T @ (p - good) / len(x) + RIDGE * w
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x / len(x) + RIDGE * np.eye(len(w)), slope)
    return QualityModel(w[:-1], float(w[-1]))


def _sigmoid(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def train_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> QualityModel:
    """Fit on the texts of at most ``max_rows`` of the labels (``doc_id, quality``), drawn by a hash of the id.

    Labels that are null or have no document are not used.  Without labels of both
    kinds nothing can be told, and every text scores 0.5.
    """
    drawn = labels.select("doc_id", "quality").where("quality is not null and doc_id is not null")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(max_rows)

    @F.pandas_udf("array<double>")
    def looks(texts: pd.Series) -> pd.Series:
        return texts.map(look)

    seen = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select(  # max_rows bounds what is broadcast
        F.col("quality").cast("double").alias("label"), looks("text").alias("look"))
    rows = seen.toPandas()
    good = rows["label"].to_numpy(float)
    if len(np.unique(good)) < 2:
        return QualityModel(np.zeros(SYMBOL + 2), 0.0)
    return _fit(np.stack(rows["look"].to_numpy()), good)


def quality_of(text: Column, model: QualityModel) -> Column:
    """How likely the text is a good one, 0 to 1; a null text counts as empty."""
    weights, bias = model.weights, model.bias

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        odds = np.array([look(t) @ weights for t in texts], float) + bias
        return pd.Series(_sigmoid(odds))

    return score(text)
