"""Licence statements in documents, found by an exact set-similarity join.

A text is read in blocks of 64 words, one beginning every 32, so any
statement of up to 33 words lies in a block.  A known statement is found
where a block has at least 90% of its distinct words:

1. Words of the statements are ordered by the number of documents with them,
   rarest first.
2. A statement that is found must share one of its first words with its
   block; how many are first follows from the share that may be missing.
   Only such blocks are kept, and they meet the statements in a join on
   these words.
3. A block with too few known words is too short to match, and two shared
   words' places in the order bound what the rest can add.
4. What is left is compared on full sets.

Besides, certain phrases are found word for word.  Words are lower-cased
(A to Z) runs of letters, digits and non-ASCII characters.  NULL and empty
texts have no words and no licence.  Equal rows are treated alike, also if
they share an id; an empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.text import documents, fold_case, let, words
from tidewater.session import run_dir

NOT_WORD = r"[\x00-/:-`{-\x7F]+"
BLOCK, STEP = 64, 32
PERCENT = 90

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Labels and public licence notices, or the sentence of one that names its terms.
STATEMENTS = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "You may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("cc-by-4.0", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc-4.0", "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa-4.0", "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "Redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free "
            "Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted"),
    ("lgpl", "Redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the "
             "Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def normal_words(text: Column) -> Column:
    return words(fold_case(text), NOT_WORD)


def statement_words(text: str) -> list[str]:
    """The distinct words of a statement, as :func:`normal_words` gives them."""
    folded = text.encode().lower().decode()
    return list(dict.fromkeys(w for w in re.split(NOT_WORD, folded) if w))


def needed(size: int, percent: int) -> int:
    """How many of ``size`` words a block must have."""
    return -(-size * percent // 100)


def _strings(values: Sequence[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def phrase_places(w: Column) -> Column:
    """Places where a phrase's words follow one another, with its label."""

    def places(text: Column) -> Column:
        def at(phrase: str, label: str) -> Column:
            first, *others = phrase.split()
            same = F.transform(w, lambda x, i: F.when(
                reduce(and_, [F.get(w, i + k + 1) == other for k, other in enumerate(others)], x == first), i))
            starts = F.transform(F.filter(same, lambda i: i.isNotNull()), lambda i: F.struct(i.alias("start"), F.lit(label).alias("label")))
            return F.when(text.contains(f" {phrase} "), starts).otherwise(F.array().cast(starts_type))

        starts_type = "array<struct<start:int,label:string>>"
        return F.concat(*[at(phrase, label) for phrase, label in PHRASES.items()])

    return let(F.concat(F.lit(" "), F.array_join(w, " "), F.lit(" ")), places)


def _blocks(w: Column, order: Sequence[str], firsts: Sequence[str], least: int) -> Column:
    """The known words, in order, of each block that can match."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(w) - (BLOCK - STEP) - 1, F.lit(0)), F.lit(STEP))
    known = F.transform(starts, lambda s: F.array_intersect(_strings(order), F.slice(w, s + 1, BLOCK)))
    found = F.filter(known, lambda b: (F.size(b) >= least) & F.arrays_overlap(b, _strings(firsts)))
    return F.when(F.arrays_overlap(w, _strings(firsts)), found).otherwise(F.array().cast("array<array<string>>"))


def scan(docs: DataFrame, statements: Sequence[tuple[str, str]] = tuple(STATEMENTS), percent: int = PERCENT) -> DataFrame:
    """Per document of ``docs`` (doc_id, text): ``n_words``, the phrases'
    ``places``, and the statements ``found``, with the greatest share of
    their words in a block."""
    spark, folder = docs.sparkSession, run_dir(docs.sparkSession, "licenses")
    sets = [(label, statement_words(text)) for label, text in statements]
    known = sorted({word for _, ws in sets for word in ws})
    counts = dict(docs.select(F.explode(F.array_intersect(normal_words(F.col("text")), _strings(known))).alias("word"))
                  .groupBy("word").count().collect())  # one row per known word
    order = sorted(known, key=lambda word: (counts.get(word, 0), word))
    rank = {word: i for i, word in enumerate(order)}
    plans = [(label, sorted(ws, key=rank.get), needed(len(ws), percent)) for label, ws in sets]
    least = min(need for _, _, need in plans)
    rows = [(word, i, label, ws, need) for label, ws, need in plans for i, word in enumerate(ws[:len(ws) - need + 1])]
    firsts = spark.createDataFrame(rows, "word string, i int, label string, words array<string>, need int")

    read = let(normal_words(F.col("text")), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"), phrase_places(w).alias("places"),
        _blocks(w, order, sorted({r[0] for r in rows}), least).alias("blocks")))
    (docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.inline(F.array(read))).write.parquet(folder))
    texts = spark.read.parquet(folder)

    # A shared word at place i of a statement and j of a block: what can they share at most?
    blocks = texts.select("row", F.explode("blocks").alias("block")).select(
        "row", "block", F.posexplode(F.slice("block", F.lit(1), F.size("block") - (least - 1))).alias("j", "word"))
    most = F.least("i", "j") + F.least(F.size("words") - F.col("i"), F.size("block") - F.col("j"))
    shared = F.size(F.array_intersect("words", "block"))
    found = (blocks.join(F.broadcast(firsts), "word").where((F.size("block") >= F.col("need")) & (most >= F.col("need")))
             .select("row", "label", "need", shared.alias("shared"), (shared / F.size("words")).alias("share"))
             .where("shared >= need").groupBy("row")
             .agg(F.collect_set("label").alias("found"), F.max("share").alias("score")))
    return texts.drop("blocks").join(found, "row", "left").select(
        "doc_id", "n_words", "places", F.coalesce("found", F.array().cast("array<string>")).alias("found"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licences, by phrases alone (``base_labels``) and by
    statements too."""
    starts, base = F.transform("places", lambda p: p["start"]), F.transform("places", lambda p: p["label"])

    def joined(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return scan(documents(spark, data_dir)).select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min(starts).cast("long").alias("first_word"),
        F.array_max(starts).cast("long").alias("last_word"), joined(base).alias("base_labels"),
        joined(F.concat(base, "found")).alias("labels"), "score")
