"""Toxicity scores from a factorization machine over hashed terms.

A linear model gives each term a weight of its own, so it cannot tell an insult in a
quarrel about football from the same insult aimed at a group of people.  A
factorization machine also gives each term a short vector; the dot product of two
terms' vectors is the weight of meeting both in one text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HASH_BITS = 20
# Beginnings of a word that are terms too, in characters: insults come with many endings.
BEGINNINGS = (4, 5, 6)
_PUNCTUATION = b".,;:!?\"'()[]{}<>|*#$%&"
# Words whose terms a worker remembers; the frequent ones come first.
_REMEMBERED = 500_000


def word_terms(word: bytes) -> tuple[int, ...]:
    """The hashed terms of a lower-case word: the word without outer punctuation, and its beginnings."""
    word = word.strip(_PUNCTUATION)
    letters = word.decode()
    parts = [zlib.crc32(word), *(zlib.crc32(letters[:n].encode(), n) for n in BEGINNINGS if len(letters) > n)]
    return tuple(p >> (32 - HASH_BITS) for p in parts)


def _words(text: str | None) -> set[bytes]:
    return set((text or "").lower().encode().split())


def text_terms(text: str | None) -> np.ndarray:
    """The sorted distinct hashed terms of a text."""
    return np.array(sorted({h for word in _words(text) for h in word_terms(word)}), dtype=np.int32)


@dataclass
class FactorizationMachine:
    """``bias + sum of weights + sum over pairs of vector products``, as a probability.

    ``slot`` maps a hashed term to its row in ``weight`` and ``vector``; row 0 stands
    for the terms that say nothing about toxicity.
    """

    bias: float
    slot: np.ndarray
    weight: np.ndarray
    vector: np.ndarray

    def text_slots(self, text: str | None, seen: dict[bytes, tuple[int, ...]]) -> list[int]:
        """The rows of a text's telling terms.  ``seen`` remembers them by word between calls."""
        found: set[int] = set()
        words = _words(text)
        for word, slots in zip(words, map(seen.get, words), strict=True):
            if slots is None:
                slots = tuple(s for s in self.slot[list(word_terms(word))].tolist() if s)
                if len(seen) < _REMEMBERED:
                    seen[word] = slots
            if slots:
                found.update(slots)
        return sorted(found)

    def score(self, slots: list[int]) -> float:
        v = self.vector[slots]
        pairs = 0.5 * float((v.sum(axis=0) ** 2 - (v**2).sum(axis=0)).sum())
        margin = self.bias + float(self.weight[slots].sum()) + pairs
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def _telling_terms(texts: list[np.ndarray], toxic: np.ndarray, min_texts: int, min_z: float) -> np.ndarray:
    """Terms whose share of toxic texts differs from the average by ``min_z`` standard errors."""
    size = 1 << HASH_BITS
    every, bad = np.zeros(size), np.zeros(size)
    for terms, label in zip(texts, toxic, strict=True):
        every[terms] += 1
        if label:
            bad[terms] += 1
    share = toxic.mean()
    z = np.abs(bad - every * share) / np.sqrt(np.maximum(every * share * (1 - share), 1e-9))
    return np.flatnonzero((every >= min_texts) & (z >= min_z))


def train(
    texts: list[np.ndarray],
    toxic: np.ndarray,
    factors: int = 4,
    min_texts: int = 3,
    min_z: float = 3.0,
    epochs: int = 20,
    rate: float = 0.1,
    shrink: float = 0.0005,
    batch: int = 256,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit by logistic loss with adaptive steps.

    Only terms take part that ``min_texts`` texts have and that toxic texts have
    more often, or less often, than chance explains.  Each step moves weights
    towards 0 by up to ``shrink``.
    """
    mixed = 0 < toxic.sum() < len(toxic)
    used = _telling_terms(texts, toxic, min_texts, min_z) if mixed else np.zeros(0, dtype=np.int64)
    slot = np.zeros(1 << HASH_BITS, dtype=np.int32)
    slot[used] = np.arange(1, len(used) + 1)
    rng = np.random.default_rng(seed)
    w = np.zeros(len(used) + 1)
    v = rng.normal(0, 0.01, (len(used) + 1, factors))
    v[0] = 0
    rows = [r[r > 0] for r in (slot[t] for t in texts)]
    share = float(np.clip(toxic.mean() if len(toxic) else 0.0, 1e-4, 1 - 1e-4))
    bias = float(np.log(share / (1 - share)))
    grad_w, grad_v = np.full(len(w), 1e-2), np.full(v.shape, 1e-2)
    for _ in range(epochs if mixed else 0):
        order = rng.permutation(len(rows))
        for start in range(0, len(order), batch):
            own = order[start : start + batch]
            size = np.array([len(rows[i]) for i in own])
            at = np.concatenate([rows[i] for i in own]) if size.sum() else np.zeros(0, dtype=np.int64)
            text = np.repeat(np.arange(len(own)), size)
            va = v[at]
            total = np.stack([np.bincount(text, va[:, f], len(own)) for f in range(factors)], axis=1)
            square = np.bincount(text, (va**2).sum(axis=1), len(own))
            margin = bias + np.bincount(text, w[at], len(own)) + 0.5 * ((total**2).sum(axis=1) - square)
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic[own]
            terms, inverse = np.unique(at, return_inverse=True)
            gw = np.bincount(inverse, error[text], len(terms)) / len(own)
            each = error[text][:, None] * (total[text] - va)
            gv = np.stack([np.bincount(inverse, each[:, f], len(terms)) for f in range(factors)], axis=1) / len(own)
            grad_w[terms] += gw**2
            grad_v[terms] += gv**2
            step = rate / np.sqrt(grad_w[terms])
            moved = w[terms] - step * gw
            w[terms] = np.sign(moved) * np.maximum(np.abs(moved) - step * shrink, 0)
            step = rate / np.sqrt(grad_v[terms])
            moved = v[terms] - step * gv
            v[terms] = np.sign(moved) * np.maximum(np.abs(moved) - step * shrink, 0)
            bias -= rate * float(error.mean())
    return FactorizationMachine(bias, slot, w.astype(np.float32), v.astype(np.float32))


def train_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    learn_from: Column | None = None,
    max_labels: int = 20_000,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> FactorizationMachine:
    """Fit on at most ``max_labels`` labelled documents, picked by a hash of their id.

    ``learn_from`` is a condition on the labels table that leaves out held-out
    rows.  Null labels and ids are left out.  Without labels the score is constant.
    """
    known = labels if learn_from is None else labels.where(learn_from)
    known = (
        known.select(F.col(doc_id).alias("_id"), (F.col(label) != 0).alias("_toxic"))
        .where("_id is not null and _toxic is not null")
        .orderBy(F.xxhash64("_id"), "_id", "_toxic")
        .limit(max_labels)
    )

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            terms = [text_terms(t.as_py()).tobytes() for t in b.column("text")]
            columns = [b.column("_id"), b.column("_toxic"), pa.array(terms, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["_id", "_toxic", "terms"])

    rows = docs.select(F.col(doc_id).alias("_own"), F.col(text).alias("text"))
    rows = rows.join(F.broadcast(known), F.col("_own") == F.col("_id")).select("_id", "_toxic", "text")
    schema = T.StructType([rows.schema["_id"], rows.schema["_toxic"], T.StructField("terms", T.BinaryType())])
    table = rows.mapInArrow(hashed, schema).toPandas().sort_values(["_id", "_toxic", "terms"])
    texts = [np.frombuffer(t, dtype=np.int32) for t in table["terms"]]
    return train(texts, table["_toxic"].to_numpy(float))


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Only the text is an input.  Null and empty texts have no terms and get the
    score of the bias alone.  Repeated rows get the same score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, tuple[int, ...]] = {}
        model = shared.value
        for b in batches:
            scores = np.array([model.score(model.text_slots(t.as_py(), seen)) for t in b.column(1)], dtype=float)
            columns = [b.column(0), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "predicted"])

    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    fields = [T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())]
    return narrow.mapInArrow(score, T.StructType([narrow.schema["doc_id"], *fields]))
