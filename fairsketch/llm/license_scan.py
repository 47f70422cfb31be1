"""Find license notices in documents by MinHash over overlapping windows of text.

Templates and documents are cut into shingles of five words. Windows of eight
shingles, four apart in documents and at every offset in templates, are reduced
to ``BANDS`` minima under different hashes, and a window that shares any minimum
with a template retrieves it. A notice of one shingle shares an eighth of its
window, so one of 64 minima agrees in all but 0.02% of the cases; longer notices
are safer still. An exact check then asks how many of the template's shingles
the whole document holds.

Notices of different licenses and versions share most of their words. One is
reported only if the document holds some shingle of it that no better contained
notice of another license accounts for.

Only windows that hold a shingle of some template are hashed: no other window
can contain a notice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fairsketch.llm.tables import saved, words

SHINGLE = 5
WINDOW = 8
STEP = 4
BANDS = 64

#: Notices by which a document states its license.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU General Public License as published by the Free Software Foundation, either version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "GNU General Public License as published by the Free Software Foundation, either version 2"),
    ("GPL-2.0", "GNU General Public License version 2 as published by the Free Software Foundation"),
    ("LGPL-2.0", "GNU Library General Public License as published by the Free Software Foundation, either version 2"),
    ("LGPL-2.1", "GNU Lesser General Public License as published by the Free Software Foundation, either version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License as published by the Free Software Foundation, either version 3"),
    ("AGPL-3.0", "GNU Affero General Public License as published by the Free Software Foundation, either version 3"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v2.0"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
)


def _shingles(text: str) -> Column:
    """Hashes of five-word shingles in order; case and punctuation at word ends don't count."""
    plain = F.regexp_replace(F.lower(text), r"[.,;:!?()\"']+(?=[\x20\x09-\x0D]|$)", "")
    return F.transform(
        F.array(words(plain)),
        lambda w: F.when(
            F.size(w) > SHINGLE,
            F.transform(
                F.sequence(F.lit(0), F.size(w) - SHINGLE),
                lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE)]),
            ),
        ).when(F.size(w) == 0, F.array().cast("array<long>"))
        .otherwise(F.array(F.xxhash64(*[F.get(w, F.lit(k)) for k in range(SHINGLE)]))),
    )[0]


def _windows(shingles: str, step: int) -> Column:
    last = F.greatest(F.size(shingles) - WINDOW, F.lit(0))
    # The last window ends with the text, wherever the steps fall.
    starts = F.array_distinct(F.concat(F.sequence(F.lit(0), last, F.lit(step)), F.array(last)))
    return F.transform(starts, lambda i: F.slice(shingles, i + 1, WINDOW))


def _band_keys(window: str) -> Column:
    """One key per band: the band's number and the window's least hash under it."""
    return F.transform(
        F.sequence(F.lit(1), F.lit(BANDS)),
        lambda band: F.xxhash64(band, F.array_min(F.transform(F.col(window), lambda h: F.xxhash64(h, band)))),
    )


def scan_licenses(
    docs: DataFrame, notices: DataFrame, id_col: str = "doc_id", text_col: str = "text", contained: float = 0.8
) -> DataFrame:
    """``id_col``, ``license`` and ``containment`` for every license that a document's text states.

    ``notices`` has ``license`` and ``text``, a reference list of a size that
    fits every executor. A notice is found when the document holds at least
    ``contained`` of its shingles. Documents with equal ids are reported
    together, those without an id under null; empty texts state no license.
    """
    templates = saved(
        notices.select("license", F.array_distinct(_shingles("text")).alias("wanted"), _shingles("text").alias("s"))
        .where(F.size("s") > 0),
        "license_templates",
    )
    other = templates.select(F.col("license").alias("other"), F.col("wanted").alias("theirs"))
    rivals = (
        templates.join(other, (F.col("license") != F.col("other")) & F.arrays_overlap("wanted", "theirs"))
        .groupBy("license", "wanted").agg(F.collect_set("theirs").alias("rivals"))
        .select(F.col("license").alias("of"), F.col("wanted").alias("own"), "rivals")
    )
    known = [r[0] for r in templates.select(F.explode("wanted")).distinct().collect()]
    known_keys = F.array(*map(F.lit, known)).cast("array<long>")
    holding = (
        docs.select(F.col(id_col).alias("id"), _shingles(F.coalesce(text_col, F.lit(""))).alias("shingles"))
        .where(F.arrays_overlap("shingles", known_keys))
        # Of a document, only its template shingles are needed for the exact check.
        .withColumn("held", F.array_intersect("shingles", known_keys))
    )
    windows = (
        holding.select("id", "held", F.explode(_windows("shingles", STEP)).alias("window"))
        .where(F.arrays_overlap("window", known_keys))
        .select("id", "held", F.explode(_band_keys("window")).alias("band"))
    )
    bands = templates.select("license", "wanted", F.explode(_windows("s", 1)).alias("window")).select(
        "license", "wanted", F.explode(_band_keys("window")).alias("band")
    ).distinct()
    containment = F.size(F.array_intersect("wanted", "held")) / F.size("wanted")

    def accounts_for(theirs: Column) -> Column:
        better = F.size(F.array_intersect(theirs, "held")) / F.size(theirs) > F.col("containment")
        return better & (F.size(F.array_except(F.array_intersect("wanted", "held"), theirs)) == 0)

    return (
        windows.join(F.broadcast(bands), "band")
        .select("id", "license", "wanted", "held", containment.alias("containment"))
        .where(F.col("containment") >= contained)
        .join(F.broadcast(rivals), (F.col("license") == F.col("of")) & (F.col("wanted") == F.col("own")), "left")
        .where(~F.exists(F.coalesce("rivals", F.array().cast("array<array<long>>")), accounts_for))
        .groupBy("id", "license")
        .agg(F.max("containment").alias("containment"))
        .withColumnRenamed("id", id_col)
    )
