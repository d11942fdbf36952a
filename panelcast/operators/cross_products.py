"""Penalised linear regression from cross-products that are summed once over the rows.

Every pair of model inputs has one sum of products per year. Sums of years add up, so any
number of models, with any penalty and any last training year, comes from a single pass over
the rows; what reaches the driver depends on the inputs that occur together, not on the rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.models import LinearSpec, least_variance
from panelcast.spec import DEFAULT_SPEC, FeatureSpec

ROWS_AT_ONCE = 5000
VALUES_AT_ONCE = 2048
SWEEPS = 500
NUMERIC_SWEEPS = 5
STEPS = 400
HALVINGS = 40
TOLERANCE = 1e-7


@dataclass(frozen=True)
class Slots:
    """Where each input stands: for every numeric its value (0 if missing) and whether it is
    missing, then a constant, the target, and one slot for every category value."""

    spec: FeatureSpec
    categories: dict[tuple[str, str], int]

    @classmethod
    def of(cls, rows: DataFrame, spec: FeatureSpec = DEFAULT_SPEC, least_rows: float = 0) -> Slots:
        """The category values of more than `least_rows` rows; their number bounds the width of the model."""
        found = rows.select(F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value"))
                                                for c in spec.categorical])).alias("x")).select("x.*")
        found = (found.filter("value is not null").groupBy("name", "value").count()
                 .filter(F.col("count") > least_rows).select("name", "value"))
        found = sorted(map(tuple, found.collect()))
        first = 2 * len(spec.numeric) + 2
        return cls(spec, {x: first + i for i, x in enumerate(found)})

    @property
    def constant(self) -> int:
        return 2 * len(self.spec.numeric)

    @property
    def width(self) -> int:
        return self.constant + 2 + len(self.categories)

    def columns(self) -> list:
        numbers = [*self.spec.numeric, self.spec.target]
        return [*[F.col(c).cast("double").alias(f"n_{c}") for c in numbers],
                *[F.col(c).alias(f"c_{c}") for c in self.spec.categorical]]

    def arrays(self, batch: pa.RecordBatch) -> tuple[np.ndarray, list[np.ndarray]]:
        """(rows x dense slots, each category's slot or -1) of a batch with `columns`."""
        numbers = np.array([batch.column(f"n_{c}").to_numpy(zero_copy_only=False)
                            for c in (*self.spec.numeric, self.spec.target)], float).reshape(-1, batch.num_rows)
        inputs, target = numbers[:-1], numbers[-1:]
        missing = np.isnan(inputs)
        dense = np.concatenate([np.where(missing, 0, inputs), missing, np.ones_like(target), target]).T
        return dense, [np.array([self.categories.get((c, v), -1) for v in batch.column(f"c_{c}").to_pylist()], int)
                       for c in self.spec.categorical]


def _slices(batches):
    return (b.slice(i, ROWS_AT_ONCE) for b in batches for i in range(0, b.num_rows, ROWS_AT_ONCE))


def sum_products(rows: DataFrame, slots: Slots, year: str | Column = "year") -> pd.DataFrame:
    """(year, i, j, s): the sum of slot i times slot j over the rows of each year, i <= j.

    Only products that occur are held, so a task needs no table of all pairs of slots.
    """
    def products(batches):
        for batch in _slices(batches):
            dense, chosen = slots.arrays(batch)
            years = batch.column("year").to_numpy()
            for year in np.unique(years):
                here = years == year
                values, picked = dense[here], [c[here] for c in chosen]
                sums = np.triu(values.T @ values)
                i, j = np.nonzero(sums)
                found = [(i, j, sums[i, j])]
                for at, slot in enumerate(picked):
                    known = slot >= 0
                    used, place = np.unique(slot[known], return_inverse=True)
                    sums = np.zeros((len(used), values.shape[1]))
                    np.add.at(sums, place, values[known])
                    j, i = np.nonzero(sums)
                    found.append((i, used[j], sums[j, i]))
                    for other in picked[at:]:
                        both = known & (other >= 0)
                        low, high = np.minimum(slot, other)[both], np.maximum(slot, other)[both]
                        pair, count = np.unique(low * slots.width + high, return_counts=True)
                        found.append((pair // slots.width, pair % slots.width, count))
                i, j, s = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(i), year, np.int32)), pa.array(i.astype(np.int32)),
                     pa.array(j.astype(np.int32)), pa.array(s.astype(float))], ["year", "i", "j", "s"])

    when = F.col(year) if isinstance(year, str) else year
    return (rows.select(when.cast("int").alias("year"), *slots.columns())
            .mapInArrow(products, "year int, i int, j int, s double")
            .groupBy("year", "i", "j").agg(F.sum("s").alias("s")).toPandas())


def medians(rows: DataFrame, last_years: list[int], spec: FeatureSpec = DEFAULT_SPEC) -> dict[int, np.ndarray]:
    """Per last training year, every numeric's median over the rows up to it (0 without any)."""
    up_to = F.explode(F.filter(F.array(*[F.lit(y) for y in last_years]), lambda y: y >= F.col("year")))
    found = (rows.select(up_to.alias("until"), *[F.col(c).cast("double").alias(c) for c in spec.numeric])
             .groupBy("until").agg(*[F.median(c).alias(c) for c in spec.numeric]).collect())
    return {r["until"]: np.array([r[c] or 0.0 for c in spec.numeric]) for r in found}


def _standardised(raw: np.ndarray, numerics: int, medians: np.ndarray, n: int) -> np.ndarray:
    """Weights (numerics x slots) that fill a numeric's gaps with its median and standardise it."""
    one, at = 2 * numerics, np.arange(numerics)
    filled = np.zeros((numerics, len(raw)))
    filled[at, at], filled[at, numerics + at] = 1, medians
    mean = filled @ raw[:, one] / n
    filled[at, one] = -mean
    spread = np.sqrt(np.maximum(np.einsum("ks,st,kt->k", filled[:, :one + 1], raw[:one + 1, :one + 1],
                                          filled[:, :one + 1]), 0) / n)
    return filled / np.where(spread > 1e-9 * (1 + np.abs(mean)), spread, 1)[:, None]


class TrainingSums:
    """Standardised cross-products of some training rows, and models fitted from them.

    Category values that cannot have a weight under any penalty from `least_l1` on are left out.
    Of two category values only the pairs that occur are held, so memory follows those pairs and
    not the square of the inputs.
    """

    def __init__(self, slots: Slots, sums: pd.DataFrame, medians: np.ndarray, least_l1: float = 0.0):
        one, numerics = slots.constant, len(slots.spec.numeric)
        i, j, s = (sums[c].to_numpy() for c in "ijs")
        size = np.bincount(i[i == j], s[i == j], slots.width)
        self.slots, self.n = slots, int(round(size[one]))
        self.target = s[(i == one) & (j == one + 1)].sum() / self.n
        self.target_variance = size[one + 1] / self.n - self.target ** 2
        share = size / self.n
        kept = share * (1 - share) > least_variance(least_l1, self.target_variance) if least_l1 else share >= 0
        kept[:one + 2] = True
        self.kept = np.flatnonzero(kept)
        both, place = kept[i] & kept[j], np.cumsum(kept) - 1
        i, j, s = place[i[both]], place[j[both]], s[both] / self.n
        dense = i < one + 2
        raw = np.zeros((one + 2, len(self.kept)))
        np.add.at(raw, (i[dense], j[dense]), s[dense])
        raw[:, :one + 2] += np.triu(raw[:, :one + 2], 1).T
        self.filled = _standardised(raw[:, :one + 2], numerics, medians, 1)
        self.share = share[self.kept[one + 2:]]
        self.means = np.r_[self.filled @ raw[:, one], self.share]
        mixed, center = self.filled @ raw, self.means[:numerics, None]
        self.numeric = mixed[:, :one + 2] @ self.filled.T - center * center.T
        self.across = mixed[:, one + 2:] - center * self.share
        self.moments = np.r_[mixed[:, one + 1], raw[one + 1, one + 2:]] - self.means * self.target
        self.variance = np.r_[self.numeric.diagonal(), self.share * (1 - self.share)]
        pairs, shift = ~dense & (i != j), numerics - one - 2
        self.pairs = i[pairs] + shift, j[pairs] + shift, s[pairs]
        names = np.array([name for name, _ in slots.categories])[self.kept[one + 2:] - one - 2]
        self.columns = [numerics + np.flatnonzero(names == c) for c in slots.spec.categorical]

    def covariance(self, used: np.ndarray):
        """The function that multiplies the covariances of the inputs `used` (ascending) by a vector."""
        numerics = len(self.numeric)
        m, place = np.searchsorted(used, numerics), np.full(len(self.means), -1)
        place[used] = np.arange(len(used))
        i, j, s = place[self.pairs[0]], place[self.pairs[1]], self.pairs[2]
        both = (i >= 0) & (j >= 0)
        i, j, s = np.r_[i[both], j[both]], np.r_[j[both], i[both]], np.tile(s[both], 2)
        numeric, values = self.numeric[np.ix_(used[:m], used[:m])], used[m:] - numerics
        across, share = self.across[np.ix_(used[:m], values)], self.share[values]

        def times(w):
            out = np.bincount(i, s * w[j], len(w)).astype(float)
            out[:m] = numeric @ w[:m] + across @ w[m:]
            out[m:] += w[:m] @ across + share * (w[m:] - share @ w[m:])
            return out

        return times

    def fit(self, spec: LinearSpec, start: np.ndarray | None = None) -> tuple[np.ndarray, bool]:
        """(weights of the standardised inputs, whether they are the optimum).

        Minimises RSS/(2n) + l1 |w| + l2/2 w^2. Without l1 the joint system is solved at once, which
        needs all pairs of inputs (`ridge_weights` does not). Otherwise the numerics are set in turn, then
        all values of a category column at once, since a row has only one of them; after each
        round the weights in use move together, until no gradient breaks the optimum's conditions.
        """
        l1, l2 = spec.penalties(self.n)
        numerics = len(self.numeric)
        if not l1:
            used, w = np.flatnonzero(self.variance > 1e-12), np.zeros(len(self.means))
            gram = np.array(list(map(self.covariance(used), np.eye(len(used))))) + l2 * np.eye(len(used))
            w[used] = np.linalg.lstsq(gram, self.moments[used], rcond=1e-12)[0]
            return w, True
        usable = self.variance > max(1e-12, least_variance(l1, self.target_variance))
        w = np.zeros(len(self.means)) if start is None else np.where(usable, start, 0)
        times = self.covariance(np.arange(len(w)))
        for _ in range(SWEEPS):
            pull = self.moments - times(w)
            if self._optimal(w, pull - l2 * w, l1):
                return w, True
            pull = pull[:numerics]
            for j in np.tile(np.flatnonzero(usable[:numerics]), NUMERIC_SWEEPS):
                new = _shrunk(pull[j] + self.variance[j] * w[j], l1) / (self.variance[j] + l2)
                pull -= self.numeric[j] * (new - w[j])
                w[j] = new
            for column in self.columns:
                column = column[usable[column]]
                share = self.share[column - numerics]
                w[column] = _shrunk((self.moments - times(w))[column] + share * w[column], l1) / (share + l2)
            self._move_together(w, l1, l2)
        return w, False

    def _move_together(self, w: np.ndarray, l1: float, l2: float) -> None:
        """Move all weights in use towards their joint optimum; those that would change sign become zero.

        The optimum is found by conjugate gradients. Where inputs add up to one another, moving
        along what they share changes the penalty alone, so that direction is followed until
        weights reach zero.
        """
        used = np.flatnonzero(w)
        if not len(used):
            return
        old, m, covariance = w[used], np.searchsorted(used, len(self.numeric)), self.covariance(used)
        sign, size = np.sign(old), self.share[used[m:] - len(self.numeric)] + l2
        inverse = np.linalg.pinv(self.numeric[np.ix_(used[:m], used[:m])] + l2 * np.eye(m), 1e-12)

        def times(x):
            return covariance(x) + l2 * x

        def scaled(x):
            return np.r_[inverse @ x[:m], x[m:] / size]

        slope = self.moments[used] - times(old)
        rest, step = slope - l1 * sign, np.zeros(len(used))
        way = scaled(rest)
        length = rest @ way
        for _ in range(STEPS):
            if np.abs(rest).max() <= TOLERANCE / 10:
                break
            bent = times(way)
            if way @ bent <= 1e-10 * (way[:m] @ way[:m] + way[m:] ** 2 @ size):
                step = way * (100 * np.abs(old).max() / np.abs(way).max())
                break
            far = length / (way @ bent)
            step, rest = step + far * way, rest - far * bent
            after = scaled(rest)
            length, before = rest @ after, length
            way = after + length / before * way
        for _ in range(HALVINGS):
            new = np.where((old + step) * sign > 0, old + step, 0)
            move = new - old
            if move @ times(move) / 2 - slope @ move + l1 * (np.abs(new) - np.abs(old)).sum() < 0:
                w[used] = new
                return
            step = step / 2

    def _optimal(self, w: np.ndarray, slope: np.ndarray, l1: float) -> bool:
        return bool((np.where(w != 0, np.abs(slope - l1 * np.sign(w)), np.abs(slope) - l1) <= TOLERANCE).all())

    def raw_weights(self, w: np.ndarray) -> np.ndarray:
        """The same model as weights of all slots, with the intercept in the constant's."""
        raw, numerics = np.zeros(self.slots.width), len(self.numeric)
        raw[self.kept] = np.r_[self.filled.T @ w[:numerics], w[numerics:]]
        raw[self.slots.constant] += self.target - self.means @ w
        return raw


def _shrunk(pull, l1: float):
    return np.sign(pull) * np.maximum(np.abs(pull) - l1, 0)


def ridge_weights(slots: Slots, sums: pd.DataFrame, medians: np.ndarray, alphas: list[float]) -> np.ndarray:
    """Raw weights (slots x alphas) of ridge models, for any number of values in one category.

    A row has one value of a category, so the values of the largest one meet only other inputs.
    Their weights follow from those of the others and are solved for last, which leaves a system
    as wide as the other inputs. Every alpha must be above 0.
    """
    one, numerics = slots.constant, len(slots.spec.numeric)
    names = np.array([name for name, _ in slots.categories])
    largest = max(slots.spec.categorical, key=lambda c: (names == c).sum())
    inner = np.r_[np.ones(one + 2, bool), names != largest]
    place = np.where(inner, np.cumsum(inner), np.cumsum(~inner)) - 1
    i, j, s = (sums[c].to_numpy() for c in "ijs")
    among = inner[i] & inner[j]
    raw = np.zeros((inner.sum(),) * 2)
    np.add.at(raw, (place[i[among]], place[j[among]]), s[among])
    raw += np.triu(raw, 1).T
    n, many = raw[one, one], int((~inner).sum())
    alone = ~inner[i] & ~inner[j]
    size = np.bincount(place[i[alone]], s[alone], many)
    across = inner[i] != inner[j]
    a, b = np.where(inner[i], i, j)[across], np.where(inner[i], j, i)[across]
    order = np.argsort(place[b], kind="stable")
    a, b, s = place[a][order], place[b][order], s[across][order]

    def blocks():
        for first in range(0, many, VALUES_AT_ONCE):
            last = min(many, first + VALUES_AT_ONCE)
            part = slice(*np.searchsorted(b, [first, last]))
            block = np.zeros((len(raw), last - first))
            np.add.at(block, (a[part], b[part] - first), s[part])
            yield slice(first, last), block

    inputs = np.zeros((len(raw) - one - 2 + numerics, len(raw)))
    inputs[:numerics] = _standardised(raw, numerics, medians, n)
    inputs[numerics + np.arange(len(raw) - one - 2), np.arange(one + 2, len(raw))] = 1
    out = np.zeros((slots.width, len(alphas)))
    for model, alpha in enumerate(alphas):
        left = raw.copy()
        for at, block in blocks():
            left -= (block / (size[at] + alpha)) @ block.T
        free, level = inputs @ left[:, one], left[one, one]
        gram = inputs @ left @ inputs.T - np.outer(free, free) / level
        pull = inputs @ left[:, one + 1] - free * left[one, one + 1] / level
        w = np.linalg.solve(gram + alpha * np.eye(len(gram)), pull)
        weights = inputs.T @ w
        weights[one] += (left[one, one + 1] - free @ w) / level
        out[inner, model] = weights
        weights[one + 1] = -1
        out[~inner, model] = np.concatenate([-(weights @ block) / (size[at] + alpha) for at, block in blocks()]
                                            or [np.zeros(0)])
    return out


def score_models(rows: DataFrame, slots: Slots, models: dict, group: str) -> DataFrame:
    """(group, model, n, mae, rmse, r2) of each group's models on its rows.

    `models` holds one (slots x models) array of raw weights for each value of `group`; rows of
    other groups are left out. All models are applied in the same pass.
    """
    kind = dict(rows.dtypes)[group]
    shared = rows.sparkSession.sparkContext.broadcast(models)

    def errors(batches):
        for batch in _slices(batches):
            dense, chosen = slots.arrays(batch)
            groups = np.array(batch.column("group").to_pylist())
            for name, weights in shared.value.items():
                here = groups == name
                if not here.any():
                    continue
                y = dense[here, slots.constant + 1]
                guess = dense[here, :slots.constant + 1] @ weights[:slots.constant + 1]
                for slot in chosen:
                    guess += np.where(slot[here, None] >= 0, weights[slot[here]], 0)
                off, many = np.abs(y[:, None] - guess), weights.shape[1]
                sums = [off.sum(axis=0), (off ** 2).sum(axis=0)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * many, batch.column("group").type), pa.array(np.arange(many, dtype=np.int32)),
                     pa.array(np.full(many, len(y))), *map(pa.array, sums),
                     *[pa.array(np.full(many, x)) for x in (y.sum(), (y * y).sum())]],
                    ["group", "model", "n", "ae", "se", "y", "yy"])

    sums = (rows.select(F.col(group).alias("group"), *slots.columns())
            .mapInArrow(errors, f"group {kind}, model int, n long, ae double, se double, y double, yy double")
            .groupBy("group", "model").agg(*[F.sum(c).alias(c) for c in ("n", "ae", "se", "y", "yy")]))
    n, around = F.col("n"), F.col("yy") - F.col("y") * F.col("y") / F.col("n")
    flat = around <= 1e-12 * F.col("yy")
    return sums.select(F.col("group").alias(group), "model", "n", (F.col("ae") / n).alias("mae"),
                       F.sqrt(F.col("se") / n).alias("rmse"),
                       F.when(flat, F.when(F.col("se") <= 1e-12 * F.col("yy"), 1.0).otherwise(0.0))
                       .otherwise(1 - F.col("se") / around).alias("r2"))
