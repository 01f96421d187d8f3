"""Toxicity scores by weak supervision.

A lexicon of words, word beginnings and word endings is learned from labelled texts
and dealt to many voters; each calls a text toxic or abstains.  A generative model of the votes
estimates how often each voter is right and how far voters repeat each other.
A linear classifier is then trained on the model's posterior labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.tables import held_out, stored

#: Labelled texts per class, about, that everything is learned from.
SAMPLE = 4_000
LEXICON = 1_500
VOTERS = 8
#: A lexicon entry occurs in so many toxic texts at least, and so much oftener there (log ratio).
LEAST_TEXTS = 3
LEAST_LIFT = 2.5
STEPS = 50
MEMO_WORDS = 500_000

WORDS = re.compile(r"[^\W\d_]+")


def forms(word: str) -> list[str]:
    """A word, and its beginnings (``abc*``) and endings (``*xyz``)."""
    return [word, *(f"{word[:k]}*" for k in range(3, min(7, len(word)))),
            *(f"*{word[-k:]}" for k in range(4, min(7, len(word))))]


def text_forms(text: str | None) -> set[str]:
    return {f for w in set(WORDS.findall((text or "").lower())) for f in forms(w)}


def vote_posterior(votes: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The probability that each text (row) is toxic, given its voters' calls (columns).

    Expectation-maximisation from the probabilities ``start``.  Voters that still agree once
    the class is known share their evidence: each counts 1 / (1 + its correlations).
    """
    p = np.clip(start.astype(float), 0.05, 0.95)
    for _ in range(STEPS):
        rate = [(w @ votes + 0.5) / (w.sum() + 1) for w in (1 - p, p)]
        rate[1] = np.maximum(rate[1], rate[0])  # a voter is no worse than chance
        rest = votes - np.outer(1 - p, rate[0]) - np.outer(p, rate[1])
        shared = rest.T @ rest
        size = np.sqrt(np.diag(shared)) + 1e-9
        weight = 1 / np.maximum(1, np.clip(shared / np.outer(size, size), 0, 1).sum(axis=1))
        odds = (np.log((p.sum() + 1) / ((1 - p).sum() + 1))
                + votes @ (weight * np.log(rate[1] / rate[0])) + (1 - votes) @ (weight * np.log((1 - rate[1]) / (1 - rate[0]))))
        p = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
    return p


def linear_weights(features: np.ndarray, target: np.ndarray, decay: float = 1e-3) -> tuple[float, np.ndarray]:
    """Logistic regression on probabilities as labels, both classes weighing the same."""
    balance = target / max(target.sum(), 1e-9) + (1 - target) / max((1 - target).sum(), 1e-9)
    bias, weights, speed = 0.0, np.zeros(features.shape[1], features.dtype), 0.0
    pace = np.zeros_like(weights)
    balance, target = balance.astype(features.dtype), target.astype(features.dtype)
    for _ in range(400):
        p = 1 / (1 + np.exp(-np.clip(bias + features @ weights, -50, 50)))
        slope = balance * (p - target) / 2
        pace = 0.9 * pace - features.T @ slope - decay * weights
        speed = 0.9 * speed - slope.sum()
        bias, weights = bias + 0.5 * speed, weights + 0.5 * pace
    return bias, weights


class ToxicityModel:
    """Weights of lexicon entries; a text's score is the logistic sum over those it has."""

    def __init__(self, bias: float, weights: dict[str, float]):
        self.bias, self.weights = bias, weights

    def scores(self, batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        memo: dict[str, tuple[str, ...]] = {}
        for texts in batches:
            found = []
            for text in texts:
                entries: set[str] = set()
                for word in set(WORDS.findall((text or "").lower())):
                    own = memo.get(word)
                    if own is None:
                        if len(memo) > MEMO_WORDS:
                            memo.clear()
                        own = memo[word] = tuple(f for f in forms(word) if f in self.weights)
                    if own:
                        entries.update(own)
                found.append(self.bias + sum(map(self.weights.__getitem__, sorted(entries))))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(found, dtype=float), -50, 50))))


def learned(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            label_col: str = "toxic") -> ToxicityModel:
    """A model from the labelled texts that are not held out, about SAMPLE of each class.

    Null labels, and labels of unknown texts, are left out.  Without texts of both classes every score is near zero.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & ~held_out(F.col(id_col))).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic"))
    sizes = {r[0]: r[1] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, SAMPLE / max(1, sizes.get(1, 0))).otherwise(SAMPLE / max(1, sizes.get(0, 0)))
    chosen = known.where(F.pmod(F.xxhash64("id", F.lit(5)), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # about SAMPLE ids of each class, so they can go to where the texts are
    sample = stored(texts.join(F.broadcast(chosen), "id").select("toxic", "text"), "labelled-texts")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic, texts in batch.groupby("toxic")["text"]:
                found = Counter(f for t in texts for f in text_forms(t))
                yield pd.DataFrame({"form": list(found), "toxic": toxic, "n": list(found.values())})

    by_class = {r[0]: r[1] for r in sample.groupBy("toxic").count().collect()}
    if len(by_class) < 2:
        return ToxicityModel(-5.0, {})
    on = [F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)) / by_class[c] for c in (0, 1)]
    lift = F.log((F.col("b") + 0.5 / by_class[1]) / (F.col("a") + 0.5 / by_class[0]))
    entries = [r.form for r in sample.mapInPandas(count, "form string, toxic int, n long")
               .groupBy("form").agg(on[0].alias("a"), on[1].alias("b"))
               .where((F.col("b") * by_class[1] >= LEAST_TEXTS) & (lift > LEAST_LIFT))
               .orderBy((F.col("b") * lift).desc(), "form").limit(LEXICON).collect()]
    place = {f: i for i, f in enumerate(entries)}

    @F.pandas_udf("array<int>")
    def present(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [place[f] for f in text_forms(t) if f in place])

    rows = sample.select("toxic", present("text").alias("has")).collect()  # about 2 * SAMPLE rows of a few numbers
    features = np.zeros((len(rows), len(entries)), dtype=np.float32)
    for i, r in enumerate(rows):
        features[i, r.has] = 1
    # words, beginnings and endings vote apart, each kind through several voters
    voter = np.array([(f[0] == "*") * VOTERS + (f[-1] == "*") * 2 * VOTERS + i % VOTERS for i, f in enumerate(entries)], dtype=int)
    votes = np.stack([features[:, voter == v].any(axis=1) for v in range(3 * VOTERS)], axis=1).astype(float)
    target = vote_posterior(votes, np.array([r.toxic for r in rows]))
    bias, weights = linear_weights(features, target)
    return ToxicityModel(bias, dict(zip(entries, weights.tolist(), strict=True)))


def scored(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``score`` (0 to 1, higher: likelier toxic) of every row, from its whole text alone.

    Null and empty texts have no lexicon entry and get the score of such texts.
    """
    score = F.pandas_udf(model.scores, "double")
    return docs.select(id_col, score(text_col).alias("score"))
