"""From a raw document table to clean, distinct and tokenised training text.

Each stage takes (spark, documents, data_dir) and returns a DataFrame; ``run``
writes every stage's result as Parquet and reads it back as the next one's input.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.batches import table
from carelake.llm.byte_bpe import Ranks, round_trip
from carelake.llm.contamination import find_contained_items
from carelake.llm.jaccard_join import similar_groups
from carelake.llm.language_id import identify_languages
from carelake.llm.toxicity import score_toxicity
from carelake.session import new_work_dir


def _where(docs: DataFrame, decide: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The rows of ``docs`` that ``decide`` keeps; its own columns can't clash, as it sees each input column as ``in_<name>``."""
    kept = decide(docs.select(*[F.col(f"`{c}`").alias(f"in_{c}") for c in docs.columns]))
    return kept.select(*[F.col(f"`in_{c}`").alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the table names; ``lang`` keeps what the source stated.

    NULL, empty and letterless texts are in no language and go.  Repeated rows all
    stay or all go.  Without any stated language no text is in a known one.
    """
    return _where(docs, lambda rows: identify_languages(rows, rows, key="in_doc_id", text="in_text", lang="in_lang").where(~F.col("rejected")))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the classifier, taught by ``labels``, does not call toxic.

    NULL and empty texts stay.  Repeated rows all stay or all go.  Without labels
    of both kinds every document stays.
    """
    labels = table(spark, data_dir, "labels").withColumnRenamed("doc_id", "in_doc_id")
    return _where(docs, lambda rows: score_toxicity(rows, rows, labels, key="in_doc_id", text="in_text").where("predicted = 0"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group linked by a Jaccard similarity of 0.8 or more of 5-word shingles: the one with the smallest doc_id.

    Each row counts for itself.  Of rows that repeat with their doc_id one stays,
    different texts under one doc_id do not touch each other, and a row without
    doc_id stays only when its group has no other.  Rows without words all stay.
    """
    folder = new_work_dir(spark, "numbered_rows")
    docs.withColumn("__row", F.monotonically_increasing_id()).write.parquet(folder)  # stored, as numbers may differ when made again
    rows = spark.read.parquet(folder)
    groups = similar_groups(rows, key="__row", length=5, percent=80).join(rows.select("__row", "doc_id"), "__row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row"))
    kept = groups.groupBy("component_id").agg(first.alias("first")).select("first.__row")
    others = groups.select("__row").join(kept, "__row", "left_anti")
    return rows.join(others, "__row", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rows whose own text holds no item of ``benchmark``, whatever their doc_id."""
    rows = docs.withColumn("__text", F.xxhash64("text"))
    leaked = find_contained_items(rows, table(spark, data_dir, "benchmark"), key="__text").select("__text").distinct()
    return rows.join(leaked, "__text", "left_anti").select(docs.columns)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text; a NULL text counts as empty."""
    ranks = Ranks.read(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")
    coded = round_trip(docs, ranks)
    whole = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return coded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids", whole.alias("decodes"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_similar),
    ("benchmark", drop_contaminated),
    ("tokens", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the tokenised rest."""
    folder = new_work_dir(spark, "corpus_pipeline")
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
