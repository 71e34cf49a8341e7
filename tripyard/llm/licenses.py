"""License notices in texts: exact phrases, and a set-similarity join with known notices.

The join finds every stretch of text that contains at least 80 percent of the
distinct words of a notice. Words are ordered by how many documents hold them,
rarest first. A stretch that contains enough of a notice shares one of the
notice's first few words in that order; only such pairs are formed, and sizes and
positions rule most of them out before the sets are compared.

Everything runs on built-in functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripyard.llm.frames import checkpointed, read_table

# Words that must stand one after the other, and the license they name.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# Opening or customary sentences of licenses, by label.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
            "associated documentation files to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2 0 you may not use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
            "that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
            "general public license as published by the free software foundation"),
    ("gpl", "this work is licensed under the gnu general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
]
CONTAINED = 0.8
STEP = 64  # every stretch of this many words lies within a block of twice as many

_WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
_BETWEEN = r"[^0-9A-Za-z\x{80}-\x{10FFFF}]+"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"{_WORD}+"), F.lit(0))


def _literal(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def _needed(words: int) -> int:
    return -int(-CONTAINED * words // 1)


def find_licenses(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Licenses named in each row's whole text.

    ``n_words`` counts the text's words (runs of digits, letters a-z and characters
    beyond ASCII). ``n_base`` counts the places where a phrase stands, and
    ``first_word`` and ``last_word`` are the first and last of their start words,
    from 0. ``base_labels`` are the licenses that phrases name, ``labels`` also those
    found by similarity; both sorted and joined by commas. ``score`` is 1 where a
    phrase stands, else the largest share of a notice found, else 0.

    A null text counts as empty. Rows with equal or null ids are kept apart. Columns
    other than the id and the text are not read.
    """
    notices = [(i, label, sorted(set(words.split()))) for i, (label, words) in enumerate(NOTICES)]
    vocabulary = _literal(sorted({w for _, _, words in notices for w in words} | set(" ".join(PHRASES).split())))
    docs = docs.select(F.col(id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    docs = docs.withColumn("words", _words(F.lower("text")))
    docs = docs.withColumn("n_words", F.size("words").cast("long")).withColumn(
        "held", F.array_intersect("words", vocabulary)).drop("words")

    found, starts, ends = [], [], []
    for phrase, label in PHRASES.items():
        words = phrase.split()
        pattern = rf"(?i)(?<!{_WORD}){_BETWEEN.join(words)}(?!{_WORD})"
        pieces = F.split("text", pattern, -1)
        hits = F.when(F.size(F.array_except(_literal(words), "held")) == 0, pieces)
        hits = F.when(F.size(hits) > 1, hits)
        found.append(F.struct(F.lit(label).alias("label"), F.coalesce(F.size(hits) - 1, F.lit(0)).alias("n")))
        starts.append(F.size(_words(hits[0])))
        ends.append(F.col("n_words") - len(words) - F.size(_words(F.element_at(hits, -1))))
    may_hold = reduce(lambda a, b: a | b, [F.size(F.array_intersect("held", _literal(w))) >= _needed(len(w)) for _, _, w in notices])
    rows = checkpointed(docs.select(
        "doc_id", "n_words", "held", F.monotonically_increasing_id().alias("row"),
        F.filter(F.array(*found), lambda x: x.n > 0).alias("found"),
        F.least(*starts).cast("long").alias("first_word"), F.greatest(*ends).cast("long").alias("last_word"),
        F.when(may_hold, F.col("text")).alias("text")))

    similar = _similar(rows, notices, vocabulary).groupBy("row").agg(F.collect_set("label").alias("more"), F.max("share").alias("share"))
    base = F.array_distinct(F.col("found.label"))
    return rows.join(similar, "row", "left").select(
        "doc_id", "n_words", F.aggregate("found", F.lit(0), lambda n, x: n + x.n).cast("long").alias("n_base"),
        "first_word", "last_word", F.array_join(F.sort_array(base), ",").alias("base_labels"),
        F.array_join(F.sort_array(F.array_union(base, F.coalesce("more", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.size("found") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def _similar(rows: DataFrame, notices: list[tuple[int, str, list[str]]], vocabulary: Column) -> DataFrame:
    """``row``, ``label`` and ``share`` for every block of text that contains enough of a notice."""
    order = F.array_sort(F.collect_list(F.struct("held_by", "word")))["word"]
    counts = rows.select(F.explode("held").alias("word")).groupBy("word").agg(F.count("*").alias("held_by"))

    table = rows.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(i).alias("notice"), F.lit(label).alias("label"), F.lit(_needed(len(w))).alias("needed"), _literal(w).alias("w"))
        for i, label, w in notices))))
    table = table.select("notice", "label", "needed", F.explode("w").alias("word")).join(counts, "word", "left")
    table = table.fillna(0, ["held_by"]).groupBy("notice", "label", "needed").agg(order.alias("notice_words"))
    size = F.size("notice_words")
    prefixes = table.select("*", F.posexplode(F.slice("notice_words", F.lit(1), size - F.col("needed") + 1)).alias("at", "word"))

    blocks = rows.filter("text is not null").withColumn("words", _words(F.lower("text"))).select(
        "row", F.posexplode(F.transform(
            F.sequence(F.lit(0), F.floor(F.greatest(F.size("words") - 1, F.lit(0)) / STEP).cast("int")),
            lambda i: F.array_intersect(F.slice("words", i * STEP + 1, 2 * STEP), vocabulary))).alias("block", "held"))
    words = blocks.select("row", "block", F.explode("held").alias("word")).join(counts, "word")
    place = Window.partitionBy("row", "block")
    words = words.select(
        "row", "block", "word", (F.row_number().over(place.orderBy("held_by", "word")) - 1).alias("block_at"),
        F.count("*").over(place).alias("block_size"))
    pairs = words.join(prefixes, "word").filter(F.col("block_size") >= F.col("needed"))
    pairs = pairs.groupBy("row", "block", "notice").agg(
        F.min("at").alias("at"), F.min("block_at").alias("block_at"), F.first("block_size").alias("block_size"))
    pairs = pairs.join(table, "notice").filter(
        F.least(size - F.col("at"), F.col("block_size") - F.col("block_at")) >= F.col("needed"))
    shared = F.size(F.array_intersect("held", "notice_words"))
    return pairs.join(blocks, ["row", "block"]).filter(shared >= F.col("needed")).select("row", "label", (shared / size).alias("share"))


def licenses_of_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """License notices in every document."""
    return find_licenses(read_table(spark, sf_dir, "documents"))
