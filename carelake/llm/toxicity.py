"""Toxicity scores from subword embeddings.

A word is a bag of hashed character n-grams.  Their embeddings are averaged over
a short stretch of words and go into a linear softmax; embeddings and softmax
are trained jointly, so a misspelling never seen before scores like the words
whose n-grams it shares.  A text is as toxic as its worst stretch, which keeps
one insult in a very long document visible.

Defined cases: NULL and empty texts get the score of the most harmless stretch.
Repeated rows are scored alike and all kept.  An empty table gives an empty
result.  Without toxic or without harmless labels nothing can be learned, and
every score is 0.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField

from carelake.llm.batches import Spelling, add_columns, blocks, split_words, stable_share, table

BETWEEN_WORDS = r"(?:[\s\pZ.,;:!?()\[\]\"|]|[^\pL\pN]{2,}|\b\pN+\b)+"
BUCKETS = 1 << 17
LONGEST = 5
STRETCH = 3
FIELDS = [StructField("score", DoubleType()), StructField("predicted", IntegerType())]


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(buckets, word of each): the 3- to 5-grams of every word with the spaces around it, and the whole word."""
    spelled = Spelling(words)
    owner = np.concatenate([[0], np.repeat(np.arange(len(words)), spelled.lengths)])
    buckets, owners = [], []
    for n, hashes in spelled.hashes(LONGEST):
        if n >= 3:
            valid = spelled.depth >= n - 1
            buckets.append(hashes[valid]), owners.append(owner[valid])
    characters = (spelled.points.astype(np.uint64) + np.uint64(7)) * (spelled.depth.astype(np.uint64) * np.uint64(2) + np.uint64(1)) ** np.uint64(5)
    buckets.append(np.add.reduceat(characters, spelled.starts)), owners.append(np.arange(len(words)))
    mixed = np.concatenate(buckets) * np.uint64(0xD6E8FEB86659FD93)
    return (mixed >> np.uint64(64 - 17)).astype(np.int64), np.concatenate(owners)


def stretches(bounds: np.ndarray, length: int = STRETCH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(start, end, row) of each run of ``length`` words, beginning at every word; shorter rows are one run."""
    sizes = np.diff(bounds)
    counts = np.where(sizes > 0, np.maximum(sizes - length + 1, 1), 0)
    row = np.repeat(np.arange(len(sizes)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + bounds[:-1][row]
    return start, np.minimum(start + length, bounds[1:][row]), row


@dataclass
class ToxicityModel:
    """``weights``: each bucket's embedding times the difference of the two softmax columns."""

    weights: np.ndarray
    bias: float
    scale: float
    shift: float

    def word_odds(self, words: list[str]) -> np.ndarray:
        buckets, owner = subwords(words)
        return np.bincount(owner, self.weights[buckets], len(words)) / np.bincount(owner, minlength=len(words))

    def worst_stretch(self, texts: pa.Array) -> np.ndarray:
        """The highest log-odds of any stretch of each text."""
        bounds, codes, words = split_words(pc.utf8_lower(texts), BETWEEN_WORDS)
        worst = np.full(len(texts), -np.inf)
        if words:
            word = np.concatenate([self.word_odds(block) for block in blocks(words)])
            sums = np.concatenate([[0], np.cumsum(word[codes])])
            start, end, row = stretches(bounds)
            np.maximum.at(worst, row, (sums[end] - sums[start]) / (end - start) + self.bias)
        return worst

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        score = 1 / (1 + np.exp(-np.clip(self.scale * np.maximum(self.worst_stretch(texts), -30) + self.shift, -30, 30)))
        return [pa.array(score), pa.array((score >= 0.5).astype(np.int32))]


def _adam(values: np.ndarray, slope: np.ndarray, state: list, step: int, rate: float) -> None:
    state[0] = 0.9 * state[0] + 0.1 * slope
    state[1] = 0.99 * state[1] + 0.01 * slope**2
    values -= rate * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-8)


def _summing(rows: np.ndarray, count: int):
    """A function that sums the rows of a matrix into ``count`` groups, made once and used in every step."""
    order = np.argsort(rows, kind="stable")
    filled, starts = np.unique(rows[order], return_index=True)

    def total(values: np.ndarray, take: np.ndarray) -> np.ndarray:
        out = np.zeros((count, values.shape[1]), dtype=values.dtype)
        out[filled] = np.add.reduceat(values[take], starts, axis=0)
        return out

    return total, order


def fit_toxicity(sample: pd.DataFrame, dimensions: int = 4, steps: tuple[int, int] = (1, 25), seed: int = 5) -> ToxicityModel | None:
    """A model from a frame with ``text`` and ``toxic``; each fifth text only calibrates the scores.

    At first every stretch of a toxic text counts as toxic.  Most are not, so the
    second part of the training keeps only those that stand out from all harmless
    texts, and the worst one of each toxic text.
    """
    label = sample["toxic"].to_numpy() == 1
    if label.all() or not label.any():
        return None
    apart = np.arange(len(sample)) % 5 == 4
    if len(set(label[apart])) < 2 or len(set(label[~apart])) < 2:
        apart[:] = False
    target = label[~apart]
    bounds, codes, words = split_words(pc.utf8_lower(pa.array(sample["text"][~apart], pa.string())), BETWEEN_WORDS)
    if not words:
        return None
    buckets, owner = subwords(words)
    share = (1 / np.bincount(owner)).astype(np.float32)[:, None]
    # n-grams of very few texts say nothing about others, and the model would learn those texts by heart
    pairs = np.unique(np.repeat(np.arange(len(target)), np.diff(bounds)) * len(words) + codes)
    from_toxic, from_all = (np.bincount(pairs % len(words), w, len(words)) for w in (target[pairs // len(words)], None))
    toxic_texts, texts = np.bincount(buckets, from_toxic[owner]), np.bincount(buckets, from_all[owner])
    common = texts[buckets] >= 5
    if not common.any():
        common[:] = True
    owner = owner[common]
    used, buckets = np.unique(buckets[common], return_inverse=True)
    start, end, row = stretches(bounds)
    touching = (start - bounds[:-1][row]) % STRETCH == 0  # without overlap, so that every word counts once
    start, end, row = start[touching], end[touching], row[touching]
    sizes = end - start
    unit = np.repeat(np.arange(len(start)), sizes)
    member = codes[start[unit] + np.arange(len(unit)) - (np.cumsum(sizes) - sizes)[unit]]
    by_word, word_order = _summing(owner, len(words))
    by_unit, unit_order = _summing(unit, len(start))
    to_word, member_order = _summing(member, len(words))
    to_bucket, bucket_order = _summing(buckets, len(used))
    in_word, in_unit, from_unit, from_word = buckets[word_order], member[unit_order], unit[member_order], owner[bucket_order]
    size = (1 / sizes).astype(np.float32)[:, None]
    truth = target[row].astype(np.float32)
    rng = np.random.default_rng(seed)
    parts = [rng.normal(0, 0.3, (len(used), dimensions)), rng.normal(0, 0.3, (dimensions, 2)), np.zeros(2)]
    embedding, softmax, bias = parts = [x.astype(np.float32) for x in parts]
    # the first dimension starts from how much oftener toxic texts hold an n-gram
    toxic_texts, texts = toxic_texts[used], texts[used]
    expected = target.mean()
    embedding[:, 0] = np.log((toxic_texts + 2 * expected) / (texts - toxic_texts + 2 * (1 - expected)) * (1 - expected) / expected)
    softmax[0] = [-2, 2]
    kept = np.ones(len(start), dtype=bool)
    for count in steps:
        weight = np.where(truth == 1, 1 / max((kept & (truth == 1)).sum(), 1), 1 / max((truth == 0).sum(), 1)).astype(np.float32) * kept
        states = [[np.zeros_like(x), np.zeros_like(x)] for x in parts]
        for step in range(1, count + 1):
            mean = by_unit(by_word(embedding, in_word) * share, in_unit) * size
            odds = mean @ (softmax[:, 1] - softmax[:, 0]) + bias[1] - bias[0]
            error = ((1 / (1 + np.exp(-np.clip(odds, -30, 30))) - truth) * weight)[:, None] * np.array([[-1, 1]], dtype=np.float32)
            back = to_word((error @ softmax.T) * size, from_unit) * share
            slopes = (to_bucket(back, from_word), mean.T @ error, error.sum(axis=0))
            for values, slope, state in zip(parts, slopes, states):
                _adam(values, slope, state, step, 0.1)
        worst = np.full(len(target), -np.inf, dtype=np.float32)
        np.maximum.at(worst, row, odds)
        kept = (truth == 0) | (odds >= worst[row]) | (odds > odds[truth == 0].max(initial=-np.inf))
    weights = np.zeros(BUCKETS)
    weights[used] = embedding @ (softmax[:, 1] - softmax[:, 0])
    model = ToxicityModel(weights, float(bias[1] - bias[0]), 1.0, 0.0)
    rest = apart if apart.any() else ~apart
    _calibrate(model, model.worst_stretch(pa.array(sample["text"][rest], pa.string())), label[rest])
    return model


def _calibrate(model: ToxicityModel, worst: np.ndarray, label: np.ndarray) -> None:
    """Put score 0.5 where the fewest held-out texts fall on the wrong side, in the middle of the gap."""
    worst = np.maximum(worst, -30)
    order = np.argsort(worst)
    ordered, toxic = worst[order], label[order]
    wrong = np.concatenate([[0], np.cumsum(toxic)]) + np.concatenate([np.cumsum((~toxic)[::-1])[::-1], [0]])
    best = np.flatnonzero(wrong == wrong.min())
    edges = np.concatenate([[ordered[0] - 1], ordered, [ordered[-1] + 1]])
    widest = best[np.argmax(edges[best + 1] - edges[best])]
    model.scale = 4 / max(float(np.std(worst)), 0.1)
    model.shift = -model.scale * float(edges[widest] + edges[widest + 1]) / 2


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, per_label: int) -> pd.DataFrame:
    """About ``per_label`` whole texts of either label 0 or 1, chosen by a hash of ``key``."""
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    chosen = F.lit(False)
    for value, total in counts.items():
        chosen = chosen | ((F.col(label) == value) & stable_share(F.col(key), per_label, total))
    picked = known.where(chosen).groupBy(key).agg(F.max(label).alias(label))
    rows = docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text")).join(F.broadcast(picked), key)
    return rows.toPandas().sort_values([key, "text"], ignore_index=True)


def score_toxicity(
    docs: DataFrame,
    labelled: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    per_label: int = 1200,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with score (0 to 1) and predicted (1 from 0.5 on).

    The model learns from about ``per_label`` texts of ``labelled`` for each value
    of ``labels``; that bound also makes the broadcast of the chosen keys safe.
    """
    sample = labelled_texts(labelled, labels, key, text, label, per_label)
    model = fit_toxicity(sample.rename(columns={label: "toxic"})) if len(sample) else None
    if model is None:
        kept = [c for c in (keep or docs.columns) if c not in {f.name for f in FIELDS}]
        return docs.select(*kept, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_columns(docs, text, FIELDS, lambda: shared.value.predict, keep)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document.

    Learns from labelled documents whose ``crc32(doc_id) mod 5`` is not 0, so the
    others (``held_out``) measure its accuracy.
    """
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_toxicity(docs, docs.where(~held_out), labels.where(~held_out), keep=["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
