"""Document quality from two views that teach each other.

One classifier sees only the text: which words, neighbouring words and character
n-grams it uses, hashed into buckets, and how it is written.  The other sees only the
metadata (where it comes from, its stated language and length).  Both start from
the labelled documents.  In every round each labels the unlabelled documents it
is surest of, in the labels' own proportion, for the other to learn from.  Their
outputs are calibrated together on labelled documents that neither learned from.
A view that says nothing gets no weight there.

Defined cases: NULL and empty texts are scored by their features, which are all 0,
and NULL metadata is a value of its own.  Repeated rows are scored alike and all
kept.  An empty table gives an empty result.  When the labels hold only one value,
every document gets it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType, StructField

from carelake.llm.batches import add_columns, blocks, row_sums, split_words, stable_share, table
from carelake.llm.toxicity import subwords

WHITE_SPACE = r"[\s\pZ]+"
META_BUCKETS = 64
ROUNDS = 4
#: Buckets for the words with their character n-grams, and as many for pairs of neighbouring words.
GRAM_BUCKETS = 1024
#: Length of the style measures after ``expand``.
STYLE = 36
#: Weight of an n-gram beside a style measure: there are many, and most say nothing.
GRAM_SCALE = 0.05
#: The sampled texts become dense rows, in runs of so many bytes of text and so many words.
SAMPLE_BYTES = 1_000_000
SAMPLE_WORDS = 100_000


Words = tuple[np.ndarray, np.ndarray, list[str]]


def text_features(texts: pa.Array, parts: Words) -> np.ndarray:
    """How each text is written: shares of capitals, digits, symbols and repeats, and the lengths of its words."""
    characters = np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1)
    bounds, codes, words = parts
    counts = np.maximum(np.diff(bounds), 1)
    if not words:
        return np.zeros((len(texts), 9))
    own = pa.array(words, pa.string())
    per_word = [pc.count_substring_regex(own, pattern).to_numpy() for pattern in (r"\p{Lu}", r"\pN", r"[^\pL\pN.,;:'’-]", r"[.,;:]")]
    per_word += [pc.utf8_length(own).to_numpy(), pc.utf8_is_upper(own).to_numpy(zero_copy_only=False)]
    sums = row_sums(np.stack(per_word, axis=1).astype(float)[codes], bounds)
    row = np.repeat(np.arange(len(texts)), np.diff(bounds))
    distinct = np.bincount(np.unique(row * len(words) + codes) // len(words), minlength=len(texts))
    again = np.bincount(row[1:][(codes[1:] == codes[:-1]) & (row[1:] == row[:-1])], minlength=len(texts))
    # longer texts repeat more words anyway, so the expected number grows more slowly than the text
    columns = [sums[:, 0] / characters, sums[:, 1] / characters, sums[:, 2] / characters, sums[:, 3] / counts, sums[:, 4] / counts / 10, sums[:, 5] / counts]
    columns += [distinct / counts, again / counts, np.log1p(np.diff(bounds)) / 10]
    return np.stack(columns, axis=1)


def expand(features: np.ndarray) -> np.ndarray:
    """Steps at several heights of each feature, so that a linear model can bend."""
    return np.concatenate([features, np.minimum(features, 0.02) * 50, np.minimum(features, 0.1) * 10, np.minimum(features, 0.4) * 2.5], axis=1)


def _grams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket of each n-gram, index of its word, hash of each whole word), whatever the case of the letters."""
    buckets, owner = subwords(pc.utf8_lower(pa.array(words, pa.string())).to_pylist())
    return buckets % GRAM_BUCKETS, owner, buckets[len(buckets) - len(words) :]


def _pairs(whole: np.ndarray, codes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, row) of each two neighbouring words."""
    mixed = (whole[codes[:-1]].astype(np.uint64) * np.uint64(131_071) + whole[codes[1:]].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    same = row[:-1] == row[1:]
    return (mixed >> np.uint64(32)).astype(np.int64)[same] % GRAM_BUCKETS, row[:-1][same]


def gram_shares(parts: Words) -> np.ndarray:
    """For each text, the share of its words (then of its word pairs) in each bucket; a word spreads over its n-grams."""
    bounds, codes, words = parts
    texts = len(bounds) - 1
    out = np.zeros((2, texts * GRAM_BUCKETS))
    if words:
        buckets, owner, whole = _grams(words)
        buckets, sizes = buckets[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=len(words))
        starts, row = np.cumsum(sizes) - sizes, np.repeat(np.arange(texts), np.diff(bounds))
        for start in range(0, len(codes), SAMPLE_WORDS):
            word, size = codes[start : start + SAMPLE_WORDS], sizes[codes[start : start + SAMPLE_WORDS]]
            place = np.repeat(np.arange(len(word)), size)
            gram = buckets[np.arange(len(place)) + (starts[word] - np.cumsum(size) + size)[place]]
            np.add.at(out[0], row[start + place] * GRAM_BUCKETS + gram, 1 / size[place])
        pair, pair_row = _pairs(whole, codes, row)
        np.add.at(out[1], pair_row * GRAM_BUCKETS + pair, 1.0)
    shares = np.concatenate(out.reshape(2, texts, GRAM_BUCKETS), axis=1)
    return shares / np.maximum(np.diff(bounds), 1)[:, None]


def gram_odds(parts: Words, weights: np.ndarray) -> np.ndarray:
    """``gram_shares(parts) @ weights`` without the dense rows: each distinct word is weighed once."""
    bounds, codes, words = parts
    if not words:
        return np.zeros(len(bounds) - 1)
    found = [(_grams(block), len(block)) for block in blocks(words)]
    word = np.concatenate([np.bincount(owner, weights[buckets], n) / np.bincount(owner, minlength=n) for (buckets, owner, _), n in found])
    pair, row = _pairs(np.concatenate([whole for (_, _, whole), _ in found]), codes, np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)))
    sums = row_sums(word[codes], bounds) + np.bincount(row, weights[GRAM_BUCKETS + pair], len(bounds) - 1)
    return sums / np.maximum(np.diff(bounds), 1)


def text_view(texts: pa.Array) -> list[pa.Array]:
    """Style measures and n-gram shares of each text, as bytes of 32-bit floats."""
    parts = split_words(texts, WHITE_SPACE)
    rows = np.concatenate([expand(text_features(texts, parts)), gram_shares(parts)], axis=1).astype(np.float32)
    return [pa.array([row.tobytes() for row in rows], pa.binary())]


def fit_wide(x: np.ndarray, y: np.ndarray, weight: np.ndarray, beta: np.ndarray, ridge: float = 1e-3, steps: int = 8, inner: int = 15) -> np.ndarray:
    """Ridge logistic regression for many columns: Newton steps from ``beta``, each solved by a few conjugate gradients."""
    x, weight = np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1), weight.astype(x.dtype)
    penalty = np.full(x.shape[1], ridge * weight.sum(), x.dtype)
    beta = beta.astype(x.dtype)
    squares = x**2
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        bend = weight * np.maximum(chance * (1 - chance), 1e-4)
        rest = (weight * (y - chance).astype(x.dtype)) @ x - penalty * beta
        scale = bend @ squares + penalty
        move, way = np.zeros_like(beta), rest / scale
        size = rest @ way
        for _ in range(inner):
            if size < 1e-9:
                break
            bent = (bend * (x @ way)) @ x + penalty * way
            length = size / (way @ bent)
            move += length * way
            rest = rest - length * bent
            before, size = size, rest @ (rest / scale)
            way = rest / scale + size / before * way
        beta = beta + move
    return beta


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, ridge: float = 1e-3, steps: int = 12) -> np.ndarray:
    """Ridge logistic regression by Newton steps; the last coefficient is the intercept."""
    x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
    beta = np.zeros(x.shape[1])
    penalty = np.full(len(beta), ridge * weight.sum())
    penalty[-1] = 1e-6
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - chance)) - penalty * beta
        bend = (x * (weight * np.maximum(chance * (1 - chance), 1e-6))[:, None]).T @ x + np.diag(penalty)
        beta += np.linalg.solve(bend, slope)
    return beta


@dataclass
class QualityModel:
    text: np.ndarray
    meta: np.ndarray
    both: np.ndarray

    def text_odds(self, texts: pa.Array) -> list[pa.Array]:
        parts = split_words(texts, WHITE_SPACE)
        return [pa.array(expand(text_features(texts, parts)) @ self.text[:STYLE] + gram_odds(parts, self.text[STYLE:-1]) + self.text[-1])]


def _meta_matrix(sample: pd.DataFrame) -> np.ndarray:
    hot = np.zeros((len(sample), 2 * META_BUCKETS + 1))
    rows = np.arange(len(sample))
    hot[rows, sample["source_bucket"]] = 1
    hot[rows, META_BUCKETS + sample["lang_bucket"]] = 1
    hot[:, -1] = sample["length"]
    return hot


def co_train(sample: pd.DataFrame, rounds: int = ROUNDS) -> QualityModel | None:
    """Fit both views; rows of ``sample`` without a ``label`` are the pool they label for each other."""
    label = sample["label"].to_numpy(dtype=float)
    known = ~np.isnan(label)
    if len(set(label[known])) < 2:
        return None
    apart = known & (np.cumsum(known) % 4 == 0)
    if len(set(label[apart])) < 2 or len(set(label[known & ~apart])) < 2:
        apart[:] = False
    text = np.frombuffer(b"".join(sample["view"]), dtype=np.float32).reshape(len(sample), -1)
    middle, spread = text.mean(axis=0), np.maximum(text.std(axis=0), 1e-4)
    spread[STYLE:] /= GRAM_SCALE
    views = [(text - middle) / spread, _meta_matrix(sample)]
    by_text = np.zeros(text.shape[1] + 1)
    taught = [np.where(known & ~apart, label, np.nan) for _ in views]
    share = label[known].mean()
    usual = np.log(share / (1 - share))
    step = max(1, int((~known).sum() / (4 * rounds)))
    for turn in range(rounds + 1):
        (text_rows, meta_rows), weight = (~np.isnan(y) for y in taught), np.where(known, 1.0, 0.3)
        by_text = fit_wide(views[0][text_rows], taught[0][text_rows], weight[text_rows], by_text)
        fitted = [by_text, fit_logistic(views[1][meta_rows], taught[1][meta_rows], weight[meta_rows])]
        if turn == rounds:
            break
        for i, other in ((0, 1), (1, 0)):
            odds = views[i] @ fitted[i][:-1] + fitted[i][-1]
            free = np.flatnonzero(~known & np.isnan(taught[other]))
            order = free[np.argsort(odds[free], kind="stable")]
            low, high = order[: round(step * (1 - share))], order[len(order) - round(step * share) :]
            # only what the view is sure of, and not merely because one label is the more frequent
            taught[other][low[odds[low] < min(usual, 0) - 1]] = 0
            taught[other][high[odds[high] > max(usual, 0) + 1]] = 1
    rest = apart if apart.any() else known
    odds = np.stack([x[rest] @ beta[:-1] + beta[-1] for x, beta in zip(views, fitted)], axis=1)
    plain = by_text[:-1] / spread  # for measures as they are, not centred and scaled
    return QualityModel(np.append(plain, by_text[-1] - middle @ plain).astype(float), fitted[1], fit_logistic(odds, label[rest], np.ones(rest.sum())))


def _bucket(column: str) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(F.col(column).cast("string"), F.lit("\0"))), F.lit(META_BUCKETS)).cast("int")


def _length(column: str) -> Column:
    return F.log1p(F.greatest(F.coalesce(F.col(column).cast("double"), F.lit(0.0)), F.lit(0.0))) / 10


def score_quality(
    docs: DataFrame,
    labelled: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    label: str = "quality",
    per_label: int = 2500,
    unlabelled: int = 4000,
) -> DataFrame:
    """``key``, score (0 to 1, higher is better), predicted (1 from 0.5 on), text_odds and meta_odds of each row of ``docs``.

    ``docs`` and ``labelled`` have the columns text, source, lang and n_chars.  The
    views learn from about ``per_label`` documents of either label and a pool of
    about ``unlabelled`` others, which also bounds the broadcast of their keys.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
    counts = {r[0]: r[1] for r in known.groupBy(label).count().collect()}
    chosen = F.lit(False)
    for value, total in counts.items():
        chosen = chosen | ((F.col(label) == value) & stable_share(F.col(key), per_label, total))
    picked = known.where(chosen).groupBy(key).agg(F.max(label).alias("label"))
    described = labelled.select(
        F.col(key), "text", _bucket("source").alias("source_bucket"), _bucket("lang").alias("lang_bucket"), _length("n_chars").alias("length")
    )
    in_pool = stable_share(F.concat(F.lit("pool"), F.col(key).cast("string")), unlabelled, labelled.count())
    chosen_rows = described.join(F.broadcast(picked), key, "left").where(F.col("label").isNotNull() | in_pool)
    # the texts stay on the executors; the driver gets their measures, of a fixed length
    measured = add_columns(chosen_rows, "text", [StructField("view", BinaryType())], lambda: text_view, [c for c in chosen_rows.columns if c != "text"], SAMPLE_BYTES)
    sample = measured.toPandas().sort_values(key, ignore_index=True)
    model = co_train(sample) if len(sample) else None
    if model is None:
        only = float(next(iter(counts), 1))
        return docs.select(key, F.lit(only).alias("score"), F.lit(int(only)).alias("predicted"), F.lit(0.0).alias("text_odds"), F.lit(0.0).alias("meta_odds"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    weights = F.array(*[F.lit(float(w)) for w in model.meta])
    meta = F.get(weights, _bucket("source")) + F.get(weights, _bucket("lang") + META_BUCKETS) + _length("n_chars") * float(model.meta[-2]) + float(model.meta[-1])
    by_meta = docs.select(key, "text", meta.alias("meta_odds"))
    by_text = add_columns(by_meta, "text", [StructField("text_odds", DoubleType())], lambda: shared.value.text_odds, keep=[key, "meta_odds"])
    a, b, c = map(float, model.both)
    score = 1 / (1 + F.exp(-(F.col("text_odds") * a + F.col("meta_odds") * b + c)))
    return by_text.withColumn("score", score).select(key, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "text_odds", "meta_odds")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document; learns from those whose ``crc32(doc_id) mod 5`` is not 0, the others are ``held_out``."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    return score_quality(docs, docs.where(~held_out), labels.where(~held_out)).withColumn("held_out", F.coalesce(held_out, F.lit(False)))
