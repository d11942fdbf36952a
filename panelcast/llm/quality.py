"""Text quality from trusted good examples and unlabelled text (PU learning)."""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.batches import map_batches, texts_of, utf8

# Byte classes: lower case, upper case, digits, beyond ASCII, blank, line break, each
# common sign by itself, and all the rest.
SIGNS = b".,;:!?|*#$%&<>(){}[]\"'-_/=+@"
CLASSES = 7 + len(SIGNS)
CLASS_OF = np.full(256, 6 + len(SIGNS), np.uint16)
CLASS_OF[97:123], CLASS_OF[65:91], CLASS_OF[48:58], CLASS_OF[128:] = 0, 1, 2, 3
CLASS_OF[32], CLASS_OF[10] = 4, 5
CLASS_OF[list(SIGNS)] = np.arange(6, 6 + len(SIGNS))
FEATURES = CLASSES * CLASSES + 3
BYTES_AT_ONCE = 1 << 22
ROWS_AT_ONCE = 1000


def features(text: bytes) -> np.ndarray:
    """Shares of neighbouring byte classes, of words that repeat the one before them, of
    distinct words per root of the word count, and the length's logarithm."""
    pairs = np.zeros(CLASSES * CLASSES)
    for i in range(0, len(text), BYTES_AT_ONCE):
        kinds = CLASS_OF[np.frombuffer(text[i:i + BYTES_AT_ONCE + 1], np.uint8)]
        pairs += np.bincount(kinds[:-1] * CLASSES + kinds[1:], minlength=len(pairs))
    words = text.split()
    n = max(1, len(words))
    return np.concatenate([np.sqrt(pairs / max(1, len(text) - 1)), [
        sum(map(eq, words, words[1:])) / n, len(set(words)) / n ** 0.8,
        np.log1p(len(text)) / 10]]).astype(np.float32)


@dataclass
class QualityModel:
    """A logistic model over `features`; plain arrays, a few kilobytes."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        z = ((rows - self.mean) / self.scale) @ self.weights + self.bias
        return 1 / (1 + np.exp(-np.clip(z, -60, 60)))


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 500, rate: float = 0.02,
                            decay: float = 1e-4) -> QualityModel:
    """Minimise the non-negative unbiased risk with logistic loss, on standardised rows.

    The risk of taking unlabelled rows as negative, less the share that the prior says are
    positive, estimates the negatives' risk. Where that estimate falls below zero the model
    has begun to fit noise, and the step goes back up instead.
    """
    p, u = positive, unlabelled
    w, b = np.zeros(p.shape[1], p.dtype), 0.0
    first, second = np.zeros(len(w) + 1, p.dtype), np.zeros(len(w) + 1, p.dtype)
    sigmoid = lambda z: 1 / (1 + np.exp(-np.clip(z, -60, 60)))
    mean_gradient = lambda rows, by: np.append(by @ rows, by.sum()) / len(rows)
    for t in range(1, steps + 1):
        zp, zu = p @ w + b, u @ w + b
        negative = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        pull = mean_gradient(u, sigmoid(zu)) - prior * mean_gradient(p, sigmoid(zp))
        g = -pull if negative < 0 else pull - prior * mean_gradient(p, 1 - sigmoid(zp))
        g[:-1] += decay * w
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        move = rate * (first / (1 - 0.9 ** t)) / (np.sqrt(second / (1 - 0.999 ** t)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    return QualityModel(np.zeros_like(w), np.ones_like(w), w, float(b))


def estimate_prior(model: QualityModel, positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among the unlabelled rows.

    Whatever set of rows is taken, the unlabelled ones hold at least the prior times its
    share of the positives. The smallest such ratio, over the sets that score above a value
    and hold half the positives or more, is the tightest bound.
    """
    p, u = np.sort(model.score(positive)), np.sort(model.score(unlabelled))
    cuts = p[:len(p) // 2 + 1]
    above = lambda scores: 1 - np.searchsorted(scores, cuts) / len(scores)
    return float(np.clip((above(u) / above(p)).min(), 0.01, 0.99))


def train(docs: DataFrame, labels: DataFrame, may_learn: Column, key: str = "doc_id",
          text: str = "text", label: str = "quality", rows_per_class: int = 8000) -> QualityModel:
    """Learn from at most `rows_per_class` positives and as many unlabelled texts.

    `may_learn` is a condition on the key. The positives are rows labelled 1, taken in the
    order of a hash of their key; the unlabelled texts are drawn alike from documents
    without a label, or from all of them if those are fewer than the positives. The class prior is first taken as the share of 1 among the labels that may be
    learnt, then estimated from the scores of a model fitted with that, and used again. Without positives the prior decides alone.
    """
    known = labels.filter(may_learn & F.col(label).isNotNull()).select(key, label)
    prior = known.agg(F.avg(F.col(label).cast("double"))).first()[0]
    order = F.xxhash64(key)
    draw = lambda rows, kind: (rows.select(key).distinct().orderBy(order, key).limit(rows_per_class)
                               .withColumn("trusted", F.lit(kind)))
    positives = draw(known.filter(F.col(label) == 1), True)
    learnable = docs.filter(may_learn).select(key)
    free = draw(learnable.join(labels.select(key), key, "left_anti"), False)
    chosen = positives.union(free if free.count() >= positives.count() else draw(learnable, False))
    rows = map_batches(
        docs.select(key, utf8(text).alias("body")).join(F.broadcast(chosen), key)
        .select("trusted", "body"),
        lambda b: [b.column(0), [features(t).tobytes() for t in texts_of(b.column(1))]],
        "trusted boolean, row binary").toArrow()
    trusted = rows.column("trusted").to_numpy()
    if not trusted.any() or trusted.all():
        odds = min(max(0.5 if prior is None else prior, 1e-6), 1 - 1e-6)
        return QualityModel(np.zeros(FEATURES), np.ones(FEATURES), np.zeros(FEATURES),
                            float(np.log(odds / (1 - odds))))
    # One table holds the positives first; it is standardised in place, so that the driver
    # holds the rows once.
    table, place = np.empty((len(trusted), FEATURES), np.float32), np.argsort(np.argsort(~trusted, kind="stable"))
    for at, row in zip(place, rows.column("row")):
        table[at] = np.frombuffer(row.as_buffer(), np.float32)
    del rows
    positive, unlabelled = np.split(table, [trusted.sum()])
    mean, scale = unlabelled.mean(axis=0), np.empty(FEATURES, np.float32)
    for at in range(FEATURES):
        scale[at] = max(unlabelled[:, at].std(), 1e-3)
    table -= mean
    table /= scale
    model = fit_positive_unlabelled(positive, unlabelled, prior)
    model = fit_positive_unlabelled(positive, unlabelled, min(prior, estimate_prior(model, positive, unlabelled)))
    return QualityModel(mean, scale, model.weights, model.bias)


def score_texts(docs: DataFrame, model: QualityModel, key: str = "doc_id",
                text: str = "text") -> DataFrame:
    """(key, score) per row: the chance that a text is of good quality. Null is empty."""
    kind = docs.schema[key].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(
        docs.select(key, utf8(text).alias("body")),
        lambda b: [b.column(0), shared.value.score(
            np.array([features(t) for t in texts_of(b.column(1))]).reshape(-1, FEATURES))],
        f"`{key}` {kind}, score double")


def keep_good_texts(docs: DataFrame, model: QualityModel, least: float, text: str = "text") -> DataFrame:
    """The rows of `docs` whose text scores `least` or more, dropped as they are read."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index(text)

    def keep(batches):
        for batch in (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE)):
            rows = np.array([features(t) for t in texts_of(batch.column(at).cast(pa.binary()))])
            yield batch.filter(pa.array(shared.value.score(rows) >= least))

    return docs.mapInArrow(keep, docs.schema)
