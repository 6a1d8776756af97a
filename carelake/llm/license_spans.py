"""License notices in texts, found by diagonal voting.

Every rolling word n-gram of a text is joined to the places where it stands in
the license templates.  A copied notice puts its matches on one diagonal (text
position minus template position), so the diagonals are counted, and neighbouring
ones are merged to allow for inserted or missing words.  A span is verified by the
template places that it covers: enough different ones, and no more than a
template's length apart, so a phrase that is only repeated makes no notice.

Short phrases must be complete and on a single diagonal.

Defined cases: NULL and empty texts have no words and no spans.  Repeated rows
give repeated results.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.batches import table
from carelake.llm.grams import ascii_lower, split_off, whole_grams

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: (phrase, label): names of licenses; a text names the license where the whole phrase stands.
PHRASES = [
    ("mit license", "mit"),
    ("apache license", "apache"),
    ("general public license", "gpl"),
]

#: (notice, label): the opening words of widely used license notices, at most 64 each.
NOTICES = [
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "mit"),
    ("licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gpl"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "bsd"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "isc"),
    ("this source code form is subject to the terms of the mozilla public license", "mpl"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
    ("this work is licensed under a creative commons attribution", "cc"),
]

PHRASE_GRAM = 2
NOTICE_GRAM = 4
#: Diagonals this close belong to one copy of a notice with words put in or left out.
NEIGHBOURS = 5
#: The part of a notice that must stand in a span, in order.
COVERED = 0.7


def _templates(spark: SparkSession) -> DataFrame:
    """gram, template, label, exact, at (position in the template), grams (of the template): one row for each n-gram."""
    rows = [(text, label, True) for text, label in PHRASES] + [(text, label, False) for text, label in NOTICES]
    texts = F.array(*[F.struct(F.lit(i).alias("template"), F.lit(t).alias("text"), F.lit(label).alias("label"), F.lit(exact).alias("exact")) for i, (t, label, exact) in enumerate(rows)])
    words = F.split("text", " ")
    hashes = F.when(F.col("exact"), whole_grams(words, PHRASE_GRAM)).otherwise(whole_grams(words, NOTICE_GRAM))
    return (
        spark.range(1)
        .select(F.inline(texts))
        .withColumn("hashes", hashes)
        .select("template", "label", "exact", F.size("hashes").alias("grams"), F.posexplode("hashes").alias("at", "gram"))
    )


def license_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row's key, n_words, and ``spans``: an array of (label, exact, first_word, last_word, covered).

    ``first_word`` and ``last_word`` are the positions of the first words of the
    first and last matching n-grams.
    """
    words = docs.select(
        F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("digest"), split_off(ascii_lower(F.col(text)), BETWEEN_WORDS).alias("words")
    )
    # entry 0 stands for the text itself; the others are its n-grams, the short ones first
    grams = words.select(
        "key", "digest", F.size("words").alias("n_words"),
        F.posexplode(F.concat(F.array(F.lit(None).cast("long")), whole_grams(F.col("words"), PHRASE_GRAM), whole_grams(F.col("words"), NOTICE_GRAM))).alias("entry", "gram"),
    )
    short = F.greatest(F.col("n_words") - (PHRASE_GRAM - 1), F.lit(0))
    position = F.col("entry") - 1 - F.when(F.col("exact"), 0).otherwise(short)
    # the templates are the few dozen words listed above, so their broadcast has a fixed size
    matches = (
        grams.join(F.broadcast(_templates(docs.sparkSession)), "gram", "left")
        .where(F.col("template").isNotNull() | (F.col("entry") == 0))
        .withColumn("position", position)
    )
    row = ["key", "digest", "n_words"]
    template = ["template", "label", "exact", "grams"]
    diagonals = matches.groupBy(*row, *template, (F.col("position") - F.col("at")).alias("diagonal")).agg(
        F.count(F.lit(1)).alias("votes"), F.expr("bit_or(shiftleft(1L, at))").alias("places"), F.min("position").alias("first_word"), F.max("position").alias("last_word")
    )
    copies = F.max(F.when(F.col("template").isNull(), F.col("votes"))).over(Window.partitionBy(*row))
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(Window.partitionBy(*row, "template").orderBy("diagonal")) > NEIGHBOURS)
    spans = (
        diagonals.withColumn("copies", copies)
        .withColumn("apart", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("apart").over(Window.partitionBy(*row, "template").orderBy("diagonal")))
        .groupBy(*row, "copies", *template, "span")
        .agg(F.bit_count(F.bit_or("places")).alias("places"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
        .withColumn("covered", F.col("places") / F.col("grams"))
    )
    in_place = F.when(F.col("exact"), F.col("covered") == 1).otherwise(
        (F.col("covered") >= COVERED) & (F.col("last_word") - F.col("first_word") < 2 * F.col("grams"))
    )
    found = F.when(in_place, F.struct("label", "exact", F.col("first_word").cast("long").alias("first_word"), F.col("last_word").cast("long").alias("last_word"), "covered"))
    return (
        spans.groupBy(*row, "copies")
        .agg(F.array_sort(F.collect_list(found)).alias("spans"))
        .select(F.col("key").alias(key), F.col("n_words").cast("long").alias("n_words"), "spans", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
        .drop("copy")
    )


def _labels(spans: Column) -> Column:
    return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document: how many phrases, where, and which licenses."""
    base = F.filter("spans", lambda s: s["exact"])
    return license_spans(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(F.transform(base, lambda s: s["first_word"])).alias("first_word"),
        F.array_max(F.transform(base, lambda s: s["first_word"])).alias("last_word"),
        _labels(base).alias("base_labels"),
        _labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"),
    )
