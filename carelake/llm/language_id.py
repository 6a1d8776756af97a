"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model of the characters inside
words.  The n-grams of all languages share one sorted array of 64-bit hashes per
order, so one binary search serves every language.  A text takes the language
with the lowest cross-entropy per character.  It is rejected when that figure is
far worse than nearly all held-out texts of the language have at its length, so a
few texts with a wrong label do not move the limit.

Defined cases: NULL, empty or letterless text gives ``und``, score 0 and is
rejected.  Equal cross-entropies go to the smaller language name.  Repeated rows
are scored alike and all kept.  An empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField

from carelake.llm.batches import Spelling, add_columns, blocks, row_sums, split_words, stable_share, table

UNDETERMINED = "und"
NOT_LETTERS = r"[^\pL]+"
DISCOUNT = 0.75
#: Characters that a model gives a share to although it never saw them.
ALPHABET = 4096
#: Share of the held-out texts that set the limit for rejection.
CALIBRATED = 0.98
#: One nat more at 400 characters is never too much: names, numbers and code in a text cost that.
LEAST_SLACK = 20.0
FIELDS = [
    StructField("lang_pred", StringType()),
    StructField("score", DoubleType()),
    StructField("cross_entropy", DoubleType()),
    StructField("rejected", BooleanType()),
]


@dataclass
class LanguageModels:
    """``keys[n]``: sorted n-gram hashes; ``seen[n]``: their discounted probability; ``rest[n]``: what they leave, as contexts, to shorter ones."""

    languages: list[str]
    keys: list[np.ndarray]
    seen: list[np.ndarray]
    rest: list[np.ndarray]
    usual: np.ndarray
    slack: np.ndarray

    def word_scores(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(natural log probability by language, predicted characters) of each word with the space after it."""
        spelled = Spelling(words)
        size = len(spelled.points)
        chance = np.full((size, len(self.languages)), 1 / ALPHABET, dtype=np.float64)
        left = np.tile(self.rest[0], (size, 1))
        for n, hashes in spelled.hashes(len(self.keys) - 1):
            keys = self.keys[n]
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            found = (keys[at] == hashes) & (spelled.depth >= n - 1)
            step = left * chance
            step[found] += self.seen[n][at[found]]
            reached = spelled.depth >= n - 1
            chance[reached] = step[reached]
            own = np.ones_like(chance)
            own[found] = self.rest[n][at[found]]
            left = np.concatenate([np.ones((1, own.shape[1])), own[:-1]])
        return np.add.reduceat(np.log(chance), spelled.starts, axis=0), spelled.lengths

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(cross-entropy per character by language, characters) of each text."""
        bounds, codes, words = split_words(pc.utf8_lower(texts), NOT_LETTERS)
        if not words:
            return np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        logs, lengths = map(np.concatenate, zip(*map(self.word_scores, blocks(words))))
        characters = row_sums(lengths[codes], bounds)
        return -row_sums(logs[codes], bounds) / np.maximum(characters, 1)[:, None], characters

    def predict(self, texts: pa.Array) -> list[pa.Array]:
        entropy, characters = self.score(texts)
        best = entropy.argmin(axis=1)
        rows = np.arange(len(texts))
        lowest = entropy[rows, best]
        odds = np.exp(-(entropy - lowest[:, None]) * characters[:, None])
        empty = characters == 0
        names = np.where(empty, UNDETERMINED, np.array(self.languages, dtype=object)[best])
        limit = self.usual[best] + self.slack[best] / np.sqrt(np.maximum(characters, 1))
        return [
            pa.array(names, pa.string()),
            pa.array(np.where(empty, 0.0, 1 / odds.sum(axis=1))),
            pa.array(np.where(empty, 0.0, lowest)),
            pa.array(empty | (lowest > limit)),
        ]


def _word_counts(texts: pd.Series) -> tuple[list[str], np.ndarray]:
    _, codes, words = split_words(pc.utf8_lower(pa.array(texts, pa.string())), NOT_LETTERS)
    return words, np.bincount(codes, minlength=len(words))


def _ngram_counts(words: list[str], counts: np.ndarray, order: int) -> list[dict[str, np.ndarray]]:
    """For each length: the hashes, how often they stand, and the hashes of their context and of their shorter form."""
    spelled = Spelling(words)
    weight = np.concatenate([[0], np.repeat(counts, spelled.lengths)])
    out, before, shorter = [], None, None
    for n, hashes in spelled.hashes(order):
        valid = (spelled.depth >= n - 1) & (weight > 0)
        keys, first, inverse = np.unique(hashes[valid], return_index=True, return_inverse=True)
        places = np.flatnonzero(valid)[first]
        row = {"keys": keys, "count": np.bincount(inverse, weights=weight[valid])}
        if n > 1:
            row |= {"context": before[places - 1], "shorter": shorter[places]}
        out.append(row)
        before = shorter = hashes
    return out


def _kneser_ney(words: list[str], counts: np.ndarray, order: int) -> tuple[float, list[dict[str, np.ndarray]]]:
    """What the single characters leave to unseen ones, and for each length ``seen`` and ``rest`` of its n-grams."""
    levels = _ngram_counts(words, counts, order)
    for n in range(order - 1, 0, -1):  # below the top, an n-gram counts once for each character found before it
        low, high = levels[n - 1], levels[n]
        kinds = np.bincount(np.searchsorted(low["keys"], high["shorter"]), minlength=len(low["keys"]))
        # n-grams at the start of a word have nothing before them and keep their own count
        low["count"] = np.where(kinds > 0, kinds, low["count"])
    total = levels[0]["count"].sum()
    levels[0]["seen"] = (levels[0]["count"] - DISCOUNT) / total
    for n in range(1, order):
        low, high = levels[n - 1], levels[n]
        at = np.searchsorted(low["keys"], high["context"])
        sums = np.bincount(at, weights=high["count"], minlength=len(low["keys"]))
        kinds = np.bincount(at, minlength=len(low["keys"]))
        high["seen"] = (high["count"] - DISCOUNT) / sums[at]
        low["rest"] = np.where(sums > 0, DISCOUNT * kinds / np.maximum(sums, 1), 1.0)
    levels[-1]["rest"] = np.ones(len(levels[-1]["keys"]))
    return DISCOUNT * len(levels[0]["keys"]) / total, levels


def fit_models(sample: pd.DataFrame, order: int = 4) -> LanguageModels:
    """Models from a frame with ``text`` and ``lang``; each fifth text only calibrates the rejection."""
    languages = sorted(sample["lang"].unique())
    held, fitted = {}, []
    for language in languages:
        texts = sample.loc[sample["lang"] == language, "text"].reset_index(drop=True)
        apart = (texts.index % 5 == 4) if len(texts) >= 5 else np.zeros(len(texts), dtype=bool)
        held[language] = texts[apart] if apart.any() else texts
        words, counts = _word_counts(texts[~apart])
        fitted.append(_kneser_ney(words or ["a"], counts if len(words) else np.ones(1, dtype=np.int64), order))
    keys, seen, rest = [np.zeros(0, np.uint64)], [np.zeros(0)], [np.array([f[0] for f in fitted])]
    for n in range(order):
        union = np.unique(np.concatenate([levels[n]["keys"] for _, levels in fitted]))
        own_seen, own_rest = np.zeros((len(union), len(languages))), np.ones((len(union), len(languages)))
        for i, (_, levels) in enumerate(fitted):
            at = np.searchsorted(union, levels[n]["keys"])
            own_seen[at, i], own_rest[at, i] = levels[n]["seen"], levels[n]["rest"]
        keys.append(union), seen.append(own_seen), rest.append(own_rest)
    models = LanguageModels(languages, keys, seen, rest, np.zeros(len(languages)), np.zeros(len(languages)))
    for i, language in enumerate(languages):
        entropy, characters = models.score(pa.array(held[language], pa.string()))
        lettered = characters > 0
        # a text that another language fits better may carry the wrong label
        right = lettered & (entropy.argmin(axis=1) == i)
        right = right if right.any() else lettered
        own, characters = entropy[right, i], characters[right]
        if len(own):
            models.usual[i] = np.median(own)
            # twice what nearly all held-out texts stray; the furthest few may be in a language that has no model
            strays = np.quantile((own - models.usual[i]) * np.sqrt(characters), CALIBRATED, method="lower")
            models.slack[i] = max(LEAST_SLACK, 2 * strays)
        else:
            models.usual[i] = np.inf
    return models


def language_sample(labelled: DataFrame, key: str, text: str, lang: str, per_language: int) -> pd.DataFrame:
    """About ``per_language`` whole texts of each language, chosen by a hash of ``key``."""
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(F.col(lang)).count().collect()}
    chosen = F.lit(False)
    for language, total in counts.items():
        chosen = chosen | ((F.col(lang) == language) & stable_share(F.col(key), per_language, total))
    return rows.where(chosen).select(F.col(text).alias("text"), F.col(lang).alias("lang"), F.col(key).alias("key")).toPandas().sort_values("key", ignore_index=True)


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    per_language: int = 600,
    order: int = 4,
    keep: list[str] | None = None,
) -> DataFrame:
    """``docs`` with lang_pred, score (posterior of the language), cross_entropy (nats per character) and rejected.

    The models learn from about ``per_language`` rows of ``labelled`` for each
    language.  Every text of ``docs`` is scored whole.  Without any labelled row,
    every text is ``und``.
    """
    sample = language_sample(labelled, key, text, lang, per_language)
    if sample.empty:
        kept = [c for c in (keep or docs.columns) if c not in {f.name for f in FIELDS}]
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0.0).alias("cross_entropy"), F.lit(True).alias("rejected"))
    models = docs.sparkSession.sparkContext.broadcast(fit_models(sample, order))
    return add_columns(docs, text, FIELDS, lambda: models.value.predict, keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document.

    Learns from documents with a known language whose ``crc32(doc_id) mod 4`` is
    not 2, so the others (``held_out``) measure its accuracy.
    """
    docs = table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = identify_languages(docs, docs.where(~held_out), keep=["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "cross_entropy", "rejected")
