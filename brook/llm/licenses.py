"""Find licence notices in documents, in DataFrame functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brook.llm.frames import computed_once, read_table

#: Words are runs of ASCII letters, digits and any character outside ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Phrases whose every place counts, with the licence they name.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices to find whole or with small changes, with the licence each stands for.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("lgpl", "GNU Lesser General Public License"),
    ("agpl", "GNU Affero General Public License"),
    ("cc0", "CC0 1.0 Universal"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("boost", "Boost Software License, Version 1.0"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable "
             "for any damages arising from the use of this software"),
    ("all-rights-reserved", "All rights reserved"),
]
#: Words in a hashed window, and how far diagonals of one span may lie apart (words added or left out).
GRAM = 3
DRIFT = 3
#: Share of a notice's windows that a span must hold.
LEAST_SHARE = 0.6


def _words(text: Column) -> Column:
    """Lower-cased words. The two letters whose small form is ASCII, but which are not, must not turn into it."""
    kept_apart = F.replace(F.replace(text, F.lit("K"), F.lit("Ⱪ")), F.lit("İ"), F.lit("Ⱪ"))
    return F.array_remove(F.split(F.lower(kept_apart), BETWEEN_WORDS), "")


def _windows(words: Column) -> Column:
    """Hash and first word of every window of ``GRAM`` words, in order."""
    starts = F.slice(words, 1, F.greatest(F.size(words) - (GRAM - 1), F.lit(0)))
    return F.transform(
        starts, lambda x, i: F.struct(F.xxhash64(x, *[F.get(words, i + j) for j in range(1, GRAM)]).alias("gram"), x.alias("word"))
    )


def _phrase_starts(words: Column, phrase: str) -> Column:
    """Word positions from 0 where ``phrase`` stands; texts without its last word are not searched."""
    first, *rest = phrase.split()

    def at(word: Column, i: Column) -> Column:
        here = word == first
        for j, other in enumerate(rest, 1):
            here = here & (F.get(words, i + j) == other)
        return F.when(here, i)

    found = F.filter(F.transform(words, at), lambda i: i.isNotNull())
    return F.when(F.array_contains(words, rest[-1] if rest else first), found).otherwise(F.array().cast("array<int>"))


def notice_windows(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Every word window of every notice with its place: ``gram, word, notice, label, n_windows, place``."""
    rows = spark.createDataFrame([(i, label, text) for i, (label, text) in enumerate(notices)], "notice int, label string, text string")
    hashed = rows.select("notice", "label", _words(F.col("text")).alias("words")).select("notice", "label", _windows(F.col("words")).alias("w"))
    return hashed.select("notice", "label", F.size("w").alias("n_windows"), F.posexplode("w").alias("place", "w")).select(
        "w.gram", "w.word", "notice", "label", "n_windows", "place"
    )


def scan_licenses(documents: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licence phrases and notices of every whole text.

    All windows of three words are hashed and joined with those of the known
    notices. Each match votes for a diagonal, its place in the text less its
    place in the notice. Neighbouring diagonals are merged, since a word added
    or left out moves the rest of a notice by one. Where that gives more than one
    notice can fill, copies follow each other, and each begins where the place in
    the notice falls back. A span counts if it holds at least 60 % of the
    notice's windows; one that repeats counts once. Only matches are shuffled.

    Columns: ``doc_id, n_words, n_base`` (places of the phrases ``mit license``,
    ``apache license`` and ``general public license``), ``first_word`` and
    ``last_word`` (smallest and largest start of those, null without any),
    ``base_labels``, ``labels`` (distinct, sorted, comma-joined; with those of
    the notices), ``score`` (1 for a phrase, else the best span's share) and
    ``spans`` (``label, start, end, share`` of every notice found, in words).

    A null or empty text has no words and no labels. Repeated rows and a null
    ``doc_id`` are kept, other columns are ignored, and an empty table gives no
    rows.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    # Repeated rows share a key, so both get what was found in one of them.
    key = F.xxhash64("doc_id", text)
    split = documents.select(F.col("doc_id").cast("long").alias("doc_id"), key.alias("key"), _words(text).alias("words"))
    words = F.col("words")
    places = F.array_sort(F.concat(*[_phrase_starts(words, p) for p in PHRASES]))
    named = F.array_compact(F.array(*[F.when(F.size(_phrase_starts(words, p)) > 0, F.lit(label)) for p, label in PHRASES.items()]))
    base = computed_once(split.select("doc_id", "key", F.size(words).cast("long").alias("n_words"), places.alias("places"), named.alias("named")))

    known = F.broadcast(notice_windows(documents.sparkSession, notices or NOTICES))
    hits = split.select("key", F.posexplode(_windows(words)).alias("at", "w")).select("key", "at", "w.gram", "w.word").join(known, ["gram", "word"])
    matches = hits.select("key", "notice", "label", "n_windows", "at", "place", (F.col("at") - F.col("place")).alias("diagonal")).distinct()
    along = Window.partitionBy("key", "notice").orderBy("diagonal", "at")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT
    chains = matches.withColumn("opens", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("chain", F.sum("opens").over(along))
    chain = Window.partitionBy("key", "notice", "chain")
    longest = 2 * F.col("n_windows") + DRIFT
    onward = chain.orderBy("at", "place")
    restarts = (F.max("at").over(chain) - F.min("at").over(chain) >= longest) & (F.lag("place").over(onward) >= F.col("place"))
    spans = (
        chains.withColumn("restarts", F.coalesce(restarts, F.lit(False)).cast("int"))
        .withColumn("copy", F.sum("restarts").over(onward))
        .groupBy("key", "notice", "label", "n_windows", "chain", "copy")
        .agg(F.size(F.collect_set("place")).alias("votes"), F.min("at").alias("start"), F.max("at").alias("last"))
        .withColumn("share", F.least(F.col("votes") / F.col("n_windows"), F.lit(1.0)))
        .where((F.col("share") >= LEAST_SHARE) & (F.col("last") - F.col("start") < longest))
    )
    found = spans.groupBy("key").agg(
        F.sort_array(F.collect_list(F.struct("label", "start", (F.col("last") + GRAM).alias("end"), "share"))).alias("spans")
    )
    joined = base.join(found, "key", "left")
    labels = F.array_sort(F.array_distinct(F.concat("named", F.coalesce(F.col("spans.label"), F.array().cast("array<string>")))))
    n_base = F.size("places").cast("long")
    return joined.select(
        "doc_id",
        "n_words",
        n_base.alias("n_base"),
        F.array_min("places").cast("long").alias("first_word"),
        F.array_max("places").cast("long").alias("last_word"),
        F.array_join(F.array_sort("named"), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(n_base > 0, 1.0).otherwise(F.coalesce(F.array_max("spans.share"), F.lit(0.0))).alias("score"),
        "spans",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and labels of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("spans")
