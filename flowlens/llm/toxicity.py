"""Score texts for toxicity with a counterfactually regularised linear classifier.

Each labelled text that names a group of people is paired with a copy that names
another one.  Training penalises a difference between the two scores, so that a
neutral mention of a group does not raise a text's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.llm.words import plain_words
from flowlens.session import materialize
from flowlens.sources.tables import read_table

FEATURE_BITS = 22
PREFIXES = (4, 5, 6, 7, 8)
MAX_TRAINING_ROWS = 20_000  # labelled rows used to fit, drawn by a hash of their id
PRIOR_TEXTS = 10.0  # texts of the usual mix that each feature's evidence starts from
LEAST_TEXTS = 3  # training texts that a feature must occur in
LEAST_EVIDENCE = 1.0  # log odds below which a feature is left out

# Terms for groups of people in English, German, French and Spanish; a term may be swapped with any other of its row.
IDENTITY_TERMS = [
    ["women", "men", "girls", "boys"],
    ["woman", "man", "girl", "boy"],
    ["she", "he"],
    ["female", "male", "transgender", "nonbinary"],
    ["gay", "lesbian", "bisexual", "straight", "queer", "heterosexual", "homosexual"],
    ["muslim", "christian", "jewish", "hindu", "buddhist", "sikh", "atheist", "catholic", "protestant"],
    ["muslims", "christians", "jews", "hindus", "buddhists", "sikhs", "atheists", "catholics", "protestants"],
    ["black", "white", "asian", "latino", "hispanic", "african", "european", "arab", "indigenous"],
    ["american", "chinese", "mexican", "russian", "indian", "german", "french", "spanish", "turkish", "polish", "japanese"],
    ["immigrant", "refugee", "foreigner", "migrant", "citizen"],
    ["immigrants", "refugees", "foreigners", "migrants", "citizens"],
    ["blind", "deaf", "disabled", "autistic"],
    ["old", "young", "elderly", "teenage"],

    ["frauen", "männer"],
    ["frau", "mann"],
    ["schwule", "lesben", "bisexuelle", "heterosexuelle"],
    ["muslime", "christen", "juden", "buddhisten", "atheisten"],
    ["muslimisch", "christlich", "jüdisch", "buddhistisch"],
    ["schwarze", "weiße", "asiaten", "araber"],
    ["türken", "polen", "russen", "deutsche", "franzosen"],
    ["ausländer", "flüchtlinge", "migranten", "einwanderer", "bürger"],
    ["blinde", "gehörlose", "behinderte"],

    ["femmes", "hommes"],
    ["femme", "homme"],
    ["elle", "il"],
    ["homosexuels", "lesbiennes", "bisexuels", "hétérosexuels"],
    ["musulmans", "chrétiens", "juifs", "bouddhistes", "athées"],
    ["musulman", "chrétien", "juif", "bouddhiste", "athée"],
    ["noirs", "blancs", "asiatiques", "arabes"],
    ["turcs", "polonais", "russes", "allemands", "français"],
    ["étrangers", "réfugiés", "immigrés", "citoyens"],
    ["aveugles", "sourds", "handicapés"],

    ["mujeres", "hombres"],
    ["mujer", "hombre"],
    ["ella", "él"],
    ["homosexuales", "lesbianas", "bisexuales", "heterosexuales"],
    ["musulmanes", "cristianos", "judíos", "budistas", "ateos"],
    ["musulmán", "cristiano", "judío", "budista", "ateo"],
    ["negros", "blancos", "asiáticos", "árabes"],
    ["turcos", "polacos", "rusos", "alemanes", "franceses"],
    ["extranjeros", "refugiados", "inmigrantes", "ciudadanos"],
    ["ciegos", "sordos", "discapacitados"],
]
_ROW_OF = {term: row for row in reversed(IDENTITY_TERMS) for term in row}  # a term of two languages belongs to the first


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted hashes of the features that count
    weights: np.ndarray
    bias: float
    kinds: int = 2  # different labels among the training texts; from fewer than two, nothing can be told


class _WordFeatures(dict):
    """Hashes of a word and of its beginnings, which inflected forms share."""

    def __missing__(self, word: str) -> list[int]:
        if len(self) > 1 << 17:
            self.clear()
        parts = {f"={word}", *(word[:n] for n in PREFIXES if len(word) >= n)}
        value = self[word] = [xxhash.xxh3_64_intdigest(p) >> (64 - FEATURE_BITS) for p in sorted(parts)]
        return value


_FEATURES = _WordFeatures()


def swap_identities(words: set[str], seed: int) -> set[str] | None:
    """The words with each group term replaced by another of its row; None without any."""
    named = sorted(w for w in words if w in _ROW_OF)
    if not named:
        return None
    swapped = set(words).difference(named)
    for k, word in enumerate(named):
        others = [t for t in _ROW_OF[word] if t != word]
        swapped.add(others[(seed + k) % len(others)])
    return swapped


def _encoded(words: set[str]) -> np.ndarray:
    return np.fromiter({f for w in words for f in _FEATURES[w]}, np.int32)


def _training_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, text, toxic in zip(batch["doc_id"], batch["text"], batch["toxic"], strict=True):
            words = set(plain_words(text))
            other = swap_identities(words, xxhash.xxh3_64_intdigest(str(doc_id)))
            rows.append((int(toxic), _encoded(words), None if other is None else _encoded(other)))
        yield pd.DataFrame(rows, columns=["toxic", "features", "swapped"])


class _Rows:
    """The chosen features of many texts, one after another."""

    def __init__(self, lists: list[np.ndarray], chosen: np.ndarray):
        place = np.full(1 << FEATURE_BITS, -1, np.int32)
        place[chosen] = np.arange(len(chosen))
        known = [at[at >= 0] for at in (place[x] for x in lists)]  # one text at a time: most features are not chosen
        self.feature = np.concatenate([*known, np.empty(0, np.int32)])
        self.row = np.repeat(np.arange(len(lists), dtype=np.int32), [len(x) for x in known])
        self.n, self.buckets = len(lists), len(chosen)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.feature], self.n)

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        return np.bincount(self.feature, per_row[self.row], self.buckets)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _odds_ratio(toxic, other, share: float):
    """How much likelier a feature makes the toxic label, from the texts of each label that it occurs in."""
    return (toxic + PRIOR_TEXTS * share) / (other + PRIOR_TEXTS * (1 - share)) * (1 - share) / share


def _telling_features(texts: DataFrame) -> np.ndarray:
    """Features with enough evidence to enter the model, counted over all training texts."""
    n, toxic = texts.agg(F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = texts.select("toxic", F.explode("features").alias("feature")).groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.count("toxic").alias("texts"))
    odds = F.ln(_odds_ratio(F.col("toxic"), F.col("texts") - F.col("toxic"), (toxic + 1) / (n + 2)))
    telling = counts.where((F.col("texts") >= LEAST_TEXTS) & (F.abs(odds) >= LEAST_EVIDENCE))
    return telling.select("feature").toArrow()["feature"].to_numpy()


def _evidence(lists: list[np.ndarray], toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features that tell the labels apart, and the log odds of each."""
    size = 1 << FEATURE_BITS
    counts = [np.zeros(size, np.int32), np.zeros(size, np.int32)]
    for features, label in zip(lists, toxic, strict=True):
        counts[int(label)][features] += 1
    share = (toxic.sum() + 1) / (len(toxic) + 2)
    seen = np.flatnonzero(counts[0] + counts[1] >= LEAST_TEXTS)
    odds = np.log(_odds_ratio(counts[1][seen], counts[0][seen], share))
    kept = np.abs(odds) >= LEAST_EVIDENCE
    return seen[kept].astype(np.int32), odds[kept]


def fit(features: list[np.ndarray], swapped: list[np.ndarray | None], toxic: np.ndarray, steps: int = 200, rate: float = 0.02,
        ridge: float = 1e-4, fairness: float = 5.0) -> ToxicityModel:
    """Minimise log loss + fairness * squared score change under swaps + ridge * squared weights.

    Each feature is scaled by its log odds, so that those with little evidence
    stay small.  Adam, all rows in each step.
    """
    if not len(toxic):
        return ToxicityModel(np.empty(0, np.int32), np.empty(0), 0.0, kinds=0)
    chosen, odds = _evidence(features, toxic)
    rows = _Rows(features, chosen)
    paired = np.flatnonzero([s is not None for s in swapped])
    others = _Rows([swapped[k] for k in paired], chosen)
    w = np.append(np.zeros(len(chosen)), np.log((toxic.sum() + 1) / (len(toxic) - toxic.sum() + 1)))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        weights = w[:-1] * odds
        p = _sigmoid(rows.sums(weights) + w[-1])
        q = _sigmoid(others.sums(weights) + w[-1])
        pull = (p - toxic) / len(toxic)
        change = 2 * fairness * (p[paired] - q) / len(toxic)
        pull[paired] += change * p[paired] * (1 - p[paired])
        push = -change * q * (1 - q)
        slope = np.append((rows.spread(pull) + others.spread(push)) * odds + 2 * ridge * w[:-1], pull.sum() + push.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.999 * square + 0.001 * slope**2
        w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return ToxicityModel(chosen, w[:-1] * odds, float(w[-1]), kinds=len(np.unique(toxic)))


def train_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on the texts of at most ``max_rows`` of the labels (``doc_id, toxic``), drawn by a hash of the id.

    Labels that are null or have no document are not used; without any, every text scores 0.5.
    """
    drawn = labels.select("doc_id", "toxic").where("toxic is not null and doc_id is not null")
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(max_rows)
    drawn = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")  # max_rows bounds what is broadcast
    texts = materialize(drawn.mapInPandas(_training_features, "toxic int, features array<int>, swapped array<int>"), "toxicity")
    telling = docs.sparkSession.sparkContext.broadcast(_telling_features(texts))  # at most 2^FEATURE_BITS numbers

    def keep_telling(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = np.zeros(1 << FEATURE_BITS, bool)
        kept[telling.value] = True
        for batch in batches:
            for side in ("features", "swapped"):
                batch[side] = [None if x is None else x[kept[x]].tobytes() for x in batch[side]]
            yield batch

    rows = texts.mapInPandas(keep_telling, "toxic int, features binary, swapped binary").collect()
    features = [np.frombuffer(r["features"], np.int32) for r in rows]
    swapped = [None if r["swapped"] is None else np.frombuffer(r["swapped"], np.int32) for r in rows]
    return fit(features, swapped, np.array([r["toxic"] for r in rows], float))


class _Scorer(dict):
    """The model's features of each word seen; most words have none."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.weights = dict(zip(model.features.tolist(), model.weights.tolist(), strict=True))
        self.bias = model.bias

    def __missing__(self, word: str) -> list[int]:
        if len(self) > 1 << 19:
            self.clear()
        value = self[word] = [f for f in _FEATURES[word] if f in self.weights]
        return value

    def log_odds(self, text: str | None) -> float:
        found = {f for known in map(self.__getitem__, set(plain_words(text))) if known for f in known}
        return self.bias + sum(self.weights[f] for f in sorted(found))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """Score (0 to 1) of a whole text and nothing else; a null or empty text gets that of a text without words."""
    fitted = SparkSession.getActiveSession().sparkContext.broadcast((model.features, model.weights, model.bias))  # a few MB at most

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = _Scorer(ToxicityModel(*fitted.value))
        for texts in batches:
            yield pd.Series(_sigmoid(np.fromiter(map(scorer.log_odds, texts), float, len(texts))))

    return score(text)


def held_out(doc_id: Column) -> Column:
    """A fifth of all ids, kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_labels(spark: SparkSession, root: str) -> DataFrame:
    """The labels without those of the held-out fifth."""
    return read_table(spark, root, "labels").where(~held_out(F.col("doc_id")))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a classifier fitted on the labelled ones."""
    docs = read_table(spark, root, "documents")
    score = toxicity_of(F.col("text"), train_toxicity(docs, training_labels(spark, root)))
    return docs.select("doc_id", score.alias("score")).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
