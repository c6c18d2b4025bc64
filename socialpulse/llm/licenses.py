"""License notices in texts: known phrases, and blocks that contain most of a template.

The templates are joined exactly with all text blocks by set containment.  Template words are ordered
by their count in all documents, rarest first.  A block that holds enough of a template
must hold one of its first few words (the prefix), so only texts with those words become
candidates; texts too short for the template are left out, and all blocks of the rest are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from socialpulse.llm.storage import read_table, written
from socialpulse.llm.words import frequencies, words

#: Phrases that name a license outright, with its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Openings of common license texts and notices, with their labels.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)

#: The share of a template's words that a block must contain, and the block's length relative to it.
CONTAINMENT, BLOCK_LENGTH = 0.8, 1.25


def phrase_starts(all_words: Column, phrase: str) -> Column:
    """Positions (from 0) at which the words of ``phrase`` stand one after the other."""
    parts = phrase.split()

    def start(word: Column, i: Column) -> Column:
        here = word == parts[0]
        for ahead, part in enumerate(parts[1:], 1):
            here &= F.coalesce(F.get(all_words, i + ahead) == part, F.lit(False))
        return F.when(here, i)

    return F.array_compact(F.transform(all_words, start))


def find_phrases(docs: DataFrame, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``doc_id, text, n_words, n_base, first_word, last_word, base``: places of the phrases and their labels."""
    all_words = F.col("words")
    starts = F.array(*(phrase_starts(all_words, phrase) for phrase in phrases))
    # Most texts hold no phrase; only one with its last word can.
    last_words = "(?i)" + "|".join(sorted({phrase.split()[-1] for phrase in phrases}))
    none = F.array(*(F.array().cast("array<int>") for _ in phrases))
    found = docs.select("doc_id", "text", words(F.col("text")).alias("words")).select(
        "doc_id",
        "text",
        F.size("words").cast("long").alias("n_words"),
        F.when(F.coalesce(F.col("text").rlike(last_words), F.lit(False)), starts).otherwise(none).alias("starts"),
    )
    labels = [F.when(F.size(F.col("starts")[i]) > 0, F.lit(label)) for i, label in enumerate(phrases.values())]
    every = F.flatten("starts")
    return found.select(
        "doc_id",
        "n_words",
        F.size(every).cast("long").alias("n_base"),
        F.array_min(every).cast("long").alias("first_word"),
        F.array_max(every).cast("long").alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base"),
    )


def ranked_templates(docs: DataFrame, templates: DataFrame, threshold: float) -> DataFrame:
    """``template, label, length, size, need, word, rank``: each template's different words, rarest in ``docs`` first.

    A block of ``length`` words matches with ``need`` of the ``size`` words.
    """
    texts = templates.select("label", words(F.col("text")).alias("all words")).where(F.size("all words") > 0).distinct()
    each = written(
        texts.select(
            F.xxhash64("label", "all words").alias("template"),
            "label",
            F.ceil(F.size("all words") * F.lit(BLOCK_LENGTH)).cast("int").alias("length"),
            F.size(F.array_distinct("all words")).alias("size"),
            F.explode(F.array_distinct("all words")).alias("word"),
        ),
        "template-words",
    )
    counts = frequencies(docs, each.select("word").distinct())
    rarest = Window.partitionBy("template").orderBy(F.coalesce("n", F.lit(0)), "word")
    ranked = each.join(counts, "word", "left").withColumn("rank", F.row_number().over(rarest)).drop("n")
    return written(ranked.withColumn("need", F.ceil(F.col("size") * F.lit(threshold)).cast("int")), "template-ranks")


def find_templates(docs: DataFrame, templates: DataFrame, threshold: float = CONTAINMENT) -> DataFrame:
    """``doc_id, label, start, end, containment``: every stretch of text made of blocks that match a template.

    ``templates`` has ``label, text``, of any length, but must be few enough to send to every task.  A block is a
    run of words a quarter longer than the template, or the whole text if that is shorter; its containment is
    the share of the template's different words in it.  Overlapping blocks are one stretch, from word
    ``start`` (from 0) up to, not including, ``end``, with the containment of its best block.
    """
    ranked = ranked_templates(docs, templates, threshold)
    # Prefix: a block that lacks all of these words lacks too many.
    prefix = ranked.where("rank <= size - need + 1").groupBy("word").agg(F.collect_set("template").alias("templates")).collect()
    if not prefix:
        return docs.limit(0).selectExpr("doc_id", "'' AS label", "0 AS start", "0 AS end", "0D AS containment")
    wanted = [row["word"] for row in prefix]
    of_word = F.create_map(*(F.lit(x) for row in prefix for x in (row["word"], row["templates"])))
    touched = F.flatten(F.transform(F.filter("words", lambda word: word.isin(wanted)), lambda word: of_word[word]))
    likely = docs.select("doc_id", "text", words(F.col("text")).alias("words")).select(
        "doc_id", "text", "words", F.explode(F.array_distinct(touched)).alias("template")
    )
    shapes = ranked.groupBy("template", "length", "size", "need").agg(F.collect_list("word").alias("members"))
    # Length, then the words in common with the whole text: both bound what a block of it can hold.
    holds = (F.size("words") >= F.col("need")) & (F.size(F.array_intersect("members", "words")) >= F.col("need"))
    # Texts that share an id are told apart by their digest.
    likely = likely.join(F.broadcast(shapes), "template").where(holds).select(
        "doc_id", F.md5("text").alias("digest"), "template", "length", "need", F.size("words").alias("n_words"), "words"
    )
    text = ["doc_id", "digest", "template"]
    at = likely.select(*text, "length", "need", "n_words", F.posexplode("words").alias("at", "word"))
    at = at.join(F.broadcast(ranked.select("template", "word")), ["template", "word"]).repartition(*text)

    # A word counts for the blocks in which it is the first of its kind: those that start behind the
    # one before it and reach it.  Adding up where such blocks begin and end gives the overlap of every block.
    before = F.lag("at").over(Window.partitionBy(*text, "word").orderBy("at"))
    opens = F.greatest(F.coalesce(before + 1, F.lit(0)), F.col("at") - F.col("length") + 1)
    changes = F.array(
        F.struct(F.col("opens").alias("start"), F.lit(1).alias("change")),
        F.struct((F.col("at") + 1).alias("start"), F.lit(-1).alias("change")),
    )
    last = F.greatest(F.col("n_words") - F.col("length"), F.lit(0))
    by_start = Window.partitionBy(*text).orderBy("start")
    blocks = (
        at.withColumn("opens", opens)
        .select(*text, "length", "need", "n_words", last.alias("last"), F.inline(changes))
        .where("start <= last")
        .withColumn("overlap", F.sum("change").over(by_start))
        .withColumn("until", F.coalesce(F.lead("start").over(by_start) - 1, F.col("last")))
        .where("overlap >= need AND until >= start")
    )
    apart = F.col("start") >= F.lag(F.col("until") + F.col("length")).over(by_start)
    stretches = (
        blocks.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
        .withColumn("stretch", F.sum("apart").over(by_start))
        .groupBy(*text, "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max(F.least(F.col("until") + F.col("length"), F.col("n_words"))).alias("end"),
            F.max("overlap").alias("overlap"),
        )
    )
    names = ranked.select("template", "label", "size").distinct()
    found = stretches.join(F.broadcast(names), "template")
    return found.select("doc_id", "label", "start", "end", (F.col("overlap") / F.col("size")).alias("containment"))


def license_notices(docs: DataFrame, templates: DataFrame | None = None) -> DataFrame:
    """License labels of every document (``doc_id, text``).

    Returns ``doc_id, n_words, n_base, first_word, last_word, base, labels, score``: places
    and labels of the phrases, all labels, and the best containment (1 where a phrase
    stands, 0 without a label).  Null and empty texts have no words and no labels.
    Repeated rows are returned each; rows that share an id (or have none) share the labels of
    their blocks.
    """
    if templates is None:
        templates = docs.sparkSession.createDataFrame(list(TEMPLATES), "label string, text string")
    blocks = (
        find_templates(docs, templates)
        .groupBy(F.col("doc_id").alias("block_id"))
        .agg(F.collect_set("label").alias("more"), F.max("containment").alias("containment"))
    )
    base = find_phrases(docs)
    joined = base.join(blocks, F.col("doc_id").eqNullSafe(F.col("block_id")), "left")
    none = F.array().cast("array<string>")
    return joined.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_sort(F.array_distinct("base")).alias("base"),
        F.array_sort(F.array_union("base", F.coalesce("more", none))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and labels of every document, labels joined by commas."""
    found = license_notices(read_table(spark, root, "documents", "doc_id long, text string"))
    return found.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.concat_ws(",", "base").alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )
