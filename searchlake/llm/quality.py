"""Quality classifier learned from trusted positives and unlabelled text (non-negative PU learning)."""

from __future__ import annotations

import string
import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlake.llm.words import find_words, ngram_hashes, text_slices
from searchlake.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Bytes that are counted together; each ASCII punctuation mark is a group of its own.
BYTE_GROUPS = [string.digits.encode(), string.ascii_uppercase.encode(), bytes(range(128, 256)), b"\n", *(c.encode() for c in string.punctuation)]
HIDDEN = 24
STEPS = 3000
BATCH = 256
DECAY = 1e-4
SCORE_BINS = 1000


class QualityModel(NamedTuple):
    """A network with one hidden layer over standardised text features; ``prior`` is the estimated share of good texts."""

    mean: np.ndarray
    spread: np.ndarray
    layers: tuple[np.ndarray, ...]
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-forward(self.layers, scaled(features, self.mean, self.spread))[1]))


def distinct_share(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """Share of different hashes among those of each of ``n`` owners (1 where there are none)."""
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    total = np.bincount(owners, minlength=n)
    return np.where(total > 0, np.bincount(owners[new], minlength=n) / np.maximum(total, 1), 1.0)


def describe(column: pa.Array) -> np.ndarray:
    """Features of each text: length, word length, shares of byte groups, and how much repeats itself."""
    parts = []
    for _, _, data, offsets in text_slices(column):
        n, lengths = len(offsets) - 1, np.diff(offsets)
        rows = np.repeat(np.arange(n), lengths)
        counts = np.bincount(rows * 256 + data, minlength=n * 256).reshape(n, 256)
        shares = [counts[:, list(group)].sum(1) / np.maximum(lengths, 1) for group in BYTE_GROUPS]
        words = find_words(data, offsets, lower=True)
        total = np.diff(words.texts)
        owner = np.repeat(np.arange(n), total)
        stutter = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1]))
        runs = ngram_hashes(words.hashes, 4)
        inside = owner[3:] == owner[:len(runs)]
        parts.append(np.stack([
            np.log1p(total),
            np.log1p(np.bincount(owner, words.ends - words.starts, n) / np.maximum(total, 1)),
            np.bincount(owner[stutter], minlength=n) / np.maximum(total, 1) * 4,
            distinct_share(words.hashes, owner, n),
            distinct_share(runs[inside], owner[:len(runs)][inside], n) * 2,
            *(np.log1p(100 * share) for share in shares)], axis=1))
    return np.concatenate(parts).astype(np.float32) if parts else np.zeros((0, 5 + len(BYTE_GROUPS)), np.float32)


def text_features(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``features`` (an array of floats) of every whole text, written once to the shared folder."""
    def rows(batches):
        for batch in batches:
            found = describe(batch.column(1))
            starts = np.arange(len(found) + 1, dtype=np.int32) * found.shape[1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(starts, found.ravel())], names=["id", "features"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col))
    return materialize(texts.mapInArrow(rows, "id long, features array<float>"))


def as_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), 5 + len(BYTE_GROUPS)).astype(np.float64)


def scaled(features: np.ndarray, mean: np.ndarray, spread: np.ndarray) -> np.ndarray:
    return np.clip((features - mean) / spread, -6, 6)


def forward(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hidden values and the output before the logistic function."""
    inner, bias, outer, shift = layers
    hidden = np.tanh(x @ inner + bias)
    return hidden, np.clip(hidden @ outer + shift[0], -30, 30)


def train(good: np.ndarray, mixed: np.ndarray, prior: float | None = None) -> tuple[np.ndarray, ...]:
    """Fit a network to texts known to be good and unlabelled ones.

    With ``prior`` it minimises the non-negative unbiased risk: the loss of unlabelled texts as bad ones, less the
    part due to the good texts among them, may not fall below zero; a batch where it does is stepped back from.
    Without, it tells good texts from unlabelled ones.
    """
    rng = np.random.default_rng(7)
    layers = [rng.normal(0, good.shape[1] ** -0.5, (good.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in layers]
    for step in range(1, STEPS + 1):
        x = np.concatenate([good[rng.integers(len(good), size=BATCH)], mixed[rng.integers(len(mixed), size=BATCH)]])
        hidden, z = forward(layers, x)
        likely = 1 / (1 + np.exp(-z))
        if prior is None:
            slope = np.concatenate([likely[:BATCH] - 1, likely[BATCH:]]) / BATCH
        else:
            as_bad = np.logaddexp(0, z)
            if as_bad[BATCH:].mean() >= prior * as_bad[:BATCH].mean():
                slope = np.concatenate([np.full(BATCH, -prior), likely[BATCH:]]) / BATCH
            else:
                slope = np.concatenate([prior * likely[:BATCH], -likely[BATCH:]]) / BATCH
        back = np.outer(slope, layers[2]) * (1 - hidden ** 2)
        slopes = [x.T @ back, back.sum(0), hidden.T @ slope, np.array([slope.sum()])]
        rate = 0.01 * (1 - step / (STEPS + 1))
        for i, (w, g) in enumerate(zip(layers, slopes)):
            g = g + DECAY * w
            first, second = moments[i] = 0.9 * moments[i][0] + 0.1 * g, 0.999 * moments[i][1] + 0.001 * g * g
            layers[i] = w - rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def best_bin_prior(good: np.ndarray, mixed: np.ndarray) -> float:
    """Share of good texts among unlabelled ones, from counts of both per score bin (lowest scores first).

    Above any score, good texts alone make up ``prior`` times their own share of the unlabelled ones, so the ratio of both
    shares bounds the prior from above. The bin with the least ratio, allowing for chance in small bins, gives it.
    """
    if not good.sum() or not mixed.sum():
        return 0.5
    p, u = (np.cumsum(counts[::-1]) / counts.sum() for counts in (good, mixed))
    chance = sum(np.sqrt(np.log(40) / (2 * counts.sum())) for counts in (good, mixed))
    p, u = p[p > 0], u[p > 0]
    return float(np.clip((u / p)[np.argmin((u + 1.01 * chance) / p)], 0.02, 0.98))


def fit_quality(features: DataFrame, good_ids: DataFrame, good_texts: int = 20_000, unlabelled_texts: int = 40_000) -> QualityModel | None:
    """Learn from the texts whose id is in ``good_ids`` (its first column) and from unlabelled ones; None without good texts.

    The fit reads bounded samples, picked by a hash of the id: about ``good_texts`` and ``unlabelled_texts`` rows.
    The class prior is estimated from the scores of all texts, against good texts that its classifier has not seen.
    """
    good = features.join(good_ids.select(F.col(good_ids.columns[0]).cast("long").alias("id")).distinct(), "id", "left_semi")
    place = F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(1 << 20)) / float(1 << 20)
    seen = F.pmod(F.xxhash64("id", F.lit("prior")), F.lit(2)) == 0
    count, good_count = features.count(), good.count()
    if not good_count:
        return None
    sample = good.where(place < good_texts / good_count).select("features", seen.alias("seen")).toArrow()
    known, half = as_matrix(sample["features"]), sample["seen"].to_numpy()
    mixed = as_matrix(features.where(place < unlabelled_texts / count).select("features").toArrow()["features"])
    mixed = mixed if len(mixed) else known
    mean, spread = mixed.mean(0), mixed.std(0) + 0.02
    known, mixed = scaled(known, mean, spread), scaled(mixed, mean, spread)
    first = QualityModel(mean, spread, train(known[half] if half.any() else known, mixed), 0.5)
    bins = []
    for rows in (good.where(~seen), features):
        table = score_quality(rows, first).groupBy(F.floor(F.col("score") * (SCORE_BINS - 1)).alias("bin")).count().toArrow()
        bins.append(np.bincount(table["bin"].to_numpy(), table["count"].to_numpy(), SCORE_BINS))
    prior = best_bin_prior(*bins)
    return QualityModel(mean, spread, train(known, mixed, prior), prior)


def score_quality(features: DataFrame, model: QualityModel | None) -> DataFrame:
    """``id`` and ``score`` (0 to 1, higher for better texts) of each row of :func:`text_features`.

    Null and empty texts are described by zero words and scored like the others; rows that repeat an id are scored
    each. Without a model every score is 0.5.
    """
    if model is None:
        return features.select("id", F.lit(0.5).alias("score"))
    mean, spread, layers, prior = model

    def rate(batches):
        own = QualityModel(mean, spread, layers, prior)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(own.score(as_matrix(batch.column(1))))], names=["id", "score"])

    return features.mapInArrow(rate, "id long, score double")
