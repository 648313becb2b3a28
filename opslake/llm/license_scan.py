"""Find licence notices inside documents, whatever text surrounds them.

Texts and templates are compared by hashes of 5-word n-grams. A template has one
MinHash band per seed: the n-gram that comes first in that seed's order. A window
of the text, as long as the template, retrieves it when the window has the same
first n-gram. At a similarity of 0.75, each band agrees with probability 0.75, so
one of 12 bands agrees in all but one of 10 million cases. Every window around such an
n-gram is tried, and a match stands if it holds enough of the template's n-grams.
A template of fewer words is one n-gram of its own length, found only where all its words are.

Licences share much of their wording: GPL versions differ by a number. Where matches
overlap, the one with the most n-grams in common stands.

Words are runs of letters and digits in lower case, so punctuation and line breaks
don't matter.

Odd input: documents without a notice give no row, as do null and empty texts.
Rows that repeat a doc_id count as one document. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

WORDS, BANDS, CONTAINED = 5, 12, 0.75

_GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by "
        "the Free Software Foundation, either version {} of the License")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list "
        "of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright "
        "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided "
        "with the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS")

#: Standard notices by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                     "provided that the following conditions are met"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("AGPL-3.0", _GNU.format("program", "Affero General Public License", "3")),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format("3. Neither the name of the copyright holder nor the names of its contributors may be used "
                                 "to endorse or promote products derived from this software without specific prior written "
                                 "permission. ")),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to this work"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", _GNU.format("program", "General Public License", "2")),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-2.1", _GNU.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("LGPL-3.0", _GNU.format("library", "Lesser General Public License", "3")),
]


def with_ngrams(df: DataFrame, text: str, lengths: Iterable[int]) -> DataFrame:
    """``df`` once per n-gram length, with ``length`` and ``grams``, the hashes of a text column's n-grams in order.

    They come out of an explode, so that filters on them stay above it. Pushed below,
    a filter would split the text again for every n-gram.
    """
    def grams(length: int) -> Column:
        window = ", ".join(f"get(words, i + {k})" for k in range(length))
        return F.expr(f"""CASE WHEN size(words) >= {length}
            THEN transform(sequence(0, size(words) - {length}), i -> xxhash64({window})) END""")

    return (df.withColumn("words", F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), ""))
            .select("*", F.explode(F.array(*(F.struct(F.lit(n).alias("length"), grams(n).alias("grams")) for n in lengths)))
                    .alias("of_length"))
            .select(*df.columns, "of_length.*"))


def template_bands(templates: DataFrame) -> DataFrame:
    """One row per template (license, notice) and different band: its first n-gram there and where it stands."""
    return (with_ngrams(templates, "notice", range(1, WORDS + 1)).where(f"length = {WORDS} AND size(grams) > 0 OR size(grams) = 1")
            .select("license", "length", F.col("grams").alias("wanted"),
                    F.explode(F.sequence(F.lit(1), F.lit(BANDS))).alias("seed"))
            .withColumn("first", F.expr("array_min(transform(wanted, g -> struct(xxhash64(g, seed) AS rank, g))).g"))
            .groupBy("license", "length", "wanted", "first").agg(F.collect_list("seed").alias("seeds")))


def license_notices(documents: DataFrame, templates: DataFrame, contained: float = CONTAINED) -> DataFrame:
    """(doc_id, license, containment, n_notices) for each licence found in a document.

    ``templates`` is a list of notices that fits in a literal, as given by the caller.
    """
    bands = template_bands(templates)
    known = bands.agg(F.array_distinct(F.collect_list("first")).alias("firsts"),
                      F.max(F.size("wanted")).alias("reach"), F.collect_set("length").alias("lengths")).head()
    if not known.firsts:
        return documents.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("containment"),
                                F.lit(0).cast("long").alias("n_notices")).where("false")
    firsts, reach = F.array(*map(F.lit, known.firsts)), known.reach
    near: Column = F.expr(f"slice(grams, greatest(at - {reach} + 2, 1), {reach} + least(at + 1, {reach}) - 1)")
    anchors = (with_ngrams(documents.select("doc_id", "text"), "text", sorted(known.lengths)).drop("text")
               .where(F.arrays_overlap("grams", firsts))
               .withColumn("hits", F.filter(F.transform("grams", lambda g, i: F.struct(g.alias("g"), i.alias("at"))),
                                            lambda e: F.array_contains(firsts, e.g)))
               .select("doc_id", "grams", F.explode("hits").alias("hit"))
               .select("doc_id", F.col("hit.g").alias("first"), F.col("hit.at").alias("at"), "grams")
               .select("doc_id", "first", "at", near.alias("near"), F.expr(f"least(at, {reach} - 1)").alias("before")))
    windows = (anchors.join(F.broadcast(bands), "first")
               .withColumn("starts", F.expr("sequence(greatest(before - size(wanted) + 1, 0), before)"))
               .withColumn("agreeing", F.expr("""filter(starts, s -> exists(seeds, seed ->
                    array_min(transform(slice(near, s + 1, size(wanted)), g -> xxhash64(g, seed))) = xxhash64(first, seed)))"""))
               .withColumn("best", F.expr("""array_max(transform(agreeing, s -> struct(
                    size(array_intersect(wanted, slice(near, s + 1, size(wanted)))) AS shared, s)))"""))
               .withColumn("containment", F.expr("best.shared / size(array_distinct(wanted))"))
               .where(F.col("containment") >= contained)
               .withColumn("held", F.expr("""filter(sequence(best.s, least(best.s + size(wanted), size(near)) - 1),
                    i -> array_contains(wanted, near[i]))"""))
               .groupBy("doc_id", "license", (F.col("at") - F.col("before") + F.array_min("held")).alias("begin"),
                        (F.col("at") - F.col("before") + F.array_max("held")).alias("end"))
               .agg(F.max("best.shared").alias("shared"), F.max("containment").alias("containment")))
    return (_best_of_each_place(windows).groupBy("doc_id", "license")
            .agg(F.max("containment").alias("containment"), F.countDistinct("place").alias("n_notices")))


def _best_of_each_place(matches: DataFrame) -> DataFrame:
    """The matches that share the most n-grams among those that overlap, with a number for their ``place``."""
    in_order = Window.partitionBy("doc_id").orderBy("begin", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (matches.withColumn("opens", F.when(F.col("begin") <= reached, 0).otherwise(1))
            .withColumn("place", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("most", F.max("shared").over(Window.partitionBy("doc_id", "place")))
            .where("shared = most"))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Templates (license, notice) from a list."""
    rows = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(text).alias("notice")) for name, text in notices))
    return spark.range(1).select(F.explode(rows).alias("n")).select("n.*")


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the licence notices in the corpus, so that restricted text can be set apart."""
    return license_notices(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                           notice_table(spark, NOTICES))
