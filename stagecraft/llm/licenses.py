"""Find license notices by voting on diagonals, with DataFrame functions only.

Every pair of neighbouring words of every text is joined by hash to the places
where the pair stands in a notice.  A match at word p of the text and word q of
the notice votes for the diagonal p - q; a notice quoted word for word puts all
its votes on one diagonal, a quote with words added or left out spreads them
over neighbouring ones, which are merged.  A merged span counts once enough of
the notice's pairs are there within the notice's own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Short names of licenses; they count only word for word.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Opening words of common notices.
NOTICES = {
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
    "license as published by the free software foundation": "gpl",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the "
    "license": "apache",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the "
    "following conditions are met": "bsd",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl",
}
MIN_SHARE = 0.8
SLACK = 3  # diagonals this far apart belong together

_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _templates(spark) -> DataFrame:
    """One row for each pair of neighbouring words of each phrase and notice."""
    rows = []
    for template, (text, label) in enumerate([*PHRASES.items(), *NOTICES.items()]):
        words = text.split()
        rows += [(template, label, text in PHRASES, len(words) - 1, q, *words[q:q + 2]) for q in range(len(words) - 1)]
    table = spark.createDataFrame(rows, "template int, label string, exact boolean, pairs int, q int, t1 string, t2 string")
    return table.withColumn("hash", F.xxhash64("t1", "t2"))


def find_licenses(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, and of the licenses found ``places``
    (struct of ``label``, ``exact``, ``first_word``, ``share``), an empty array if there are none.

    A null text has no words.  Copies of a row get the same result.
    """
    text = F.coalesce(lower_ascii(F.col("text")), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    key = F.xxhash64("text").alias("content")
    words = F.filter(F.split("text", _SEPARATOR), lambda w: w != "")
    pairs = (rows.select("doc_id", key, words.alias("words"))
             .select("doc_id", "content", F.posexplode(F.arrays_zip(F.col("words").alias("w1"), F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))).alias("w2"))))
             .select("doc_id", "content", F.col("pos").alias("p"), F.col("col.w1").alias("w1"), F.col("col.w2").alias("w2")))
    votes = (pairs.withColumn("hash", F.xxhash64("w1", "w2")).join(F.broadcast(_templates(docs.sparkSession)), "hash")
             .where("w1 = t1 AND w2 = t2"))
    diagonals = (votes.groupBy("doc_id", "content", "template", "label", "exact", "pairs", (F.col("p") - F.col("q")).alias("diagonal"))
                 .agg(F.bit_or(F.expr("shiftleft(1L, q)")).alias("seen"), F.min("p").alias("first"), F.max("p").alias("last")))
    per_template = Window.partitionBy("doc_id", "content", "template").orderBy("diagonal")
    starts = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(per_template) > SLACK, F.lit(True)) | F.col("exact")
    merged = (diagonals.withColumn("span", F.sum(starts.cast("int")).over(per_template))
              .groupBy("doc_id", "content", "template", "label", "exact", "pairs", "span")
              .agg(F.bit_count(F.bit_or("seen")).alias("seen"), F.min("first").alias("first_word"), F.max("last").alias("last")))
    share = F.col("seen") / F.col("pairs")
    verified = merged.where(F.when(F.col("exact"), share == 1)
                            .otherwise((share >= MIN_SHARE) & (F.col("last") - F.col("first_word") <= 1.5 * F.col("pairs"))))
    places = verified.groupBy("doc_id", "content").agg(
        F.collect_list(F.struct("label", "exact", F.col("first_word").cast("long").alias("first_word"), share.alias("share"))).alias("places"))
    counted = rows.select("doc_id", key, F.regexp_count("text", F.lit(_WORD)).cast("long").alias("n_words"))
    found = places.select(F.col("doc_id").alias("_id"), F.col("content").alias("_content"), "places")
    return (counted.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("content") == F.col("_content")), "left")
            .select("doc_id", "n_words", F.coalesce("places", F.array().cast(places.schema["places"].dataType)).alias("places")))
