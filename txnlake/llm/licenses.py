"""Licence scans: notices found by text similarity, then inherited down the folders.

Every line of every file is compared with licence notices by the cosine of sparse
TF-IDF vectors.  A file's licence is that of its most similar line.  A file without one
takes the licence of the nearest folder above it that holds a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnlake.llm.texts import stored

#: (licence, notice): short notices as they stand in file headers and first lines of licence files.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Licensed under the MIT License. See LICENSE in the project root for license information."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    # The title is that of all versions; a line with the older one's date wins the tie.
    ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE"),
    ("GPL-2.0", "Version 2, June 1991"),
    ("GPL-3.0", "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007"),
    ("LGPL-3.0", "GNU LESSER GENERAL PUBLIC LICENSE"),
    ("LGPL-3.0", "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
)
#: Licences that a line of the form ``SPDX-License-Identifier: <licence>`` may name.
SPDX_NAMES = (
    "Apache-2.0", "MIT", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later",
    "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC-BY-NC-4.0",
)
#: Names of files that hold a folder's licence.
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\..*)?$"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _folder(path: Column) -> Column:
    """Folder of a path, with a slash at its end; empty at the top."""
    return F.regexp_extract(path, r"(?s)^(.*/)?[^/]*$", 1)


def _sum_of_squared_counts(terms: Column) -> Column:
    """Sum over the distinct terms of how often each occurs, squared."""
    start = F.struct(F.lit(None).cast("string").alias("last"), F.lit(0.0).alias("n"), F.lit(0.0).alias("total"))

    def add(so_far: Column, term: Column) -> Column:
        # A term's n-th occurrence raises its square by 2n - 1.
        n = F.when(so_far.last == term, so_far.n + 1).otherwise(1.0)
        return F.struct(term.alias("last"), n.alias("n"), (so_far.total + 2 * n - 1).alias("total"))

    return F.aggregate(F.sort_array(terms), start, add, lambda end: end.total)


def detect_licenses(files: DataFrame, notices: DataFrame, least: float = 0.7) -> DataFrame:
    """(path, license, similarity) of the files with a line at least ``least`` similar to a notice.

    ``files`` has path and text, ``notices`` has license and notice.  Weights are term
    counts times log((lines + 1) / (lines with the term + 1)) + 1; terms that no notice
    has weigh as much as one never seen.  Ties go to the first licence by name.
    """
    # By the Cauchy-Schwarz inequality, a line's cosine with a notice is at most the length of the part
    # of the notice's vector that they share.  Lines without any of the heavier terms, which
    # make up all but that part, are left out before they are compared.
    lines = files.where(F.col("text").isNotNull() & F.col("path").isNotNull()).select(
        "path", F.explode(F.split("text", r"[\r\n]+")).alias("line")
    ).withColumn("terms", _terms(F.col("line")))
    known = notices.where("license is not null and notice is not null").distinct().withColumn("terms", _terms(F.col("notice")))
    vocabulary = stored(known.select(F.explode("terms").alias("term")).distinct(), "vocabulary")
    wanted = F.array(*(F.lit(r.term) for r in vocabulary.collect()))
    seen = lines.select(F.explode(F.array_intersect("terms", wanted)).alias("term")).groupBy("term").count()
    total = lines.count()
    weight = F.log((F.lit(total) + 1) / (F.coalesce("count", F.lit(0)) + 1)) + 1
    weights = stored(vocabulary.join(seen, "term", "left").select("term", weight.alias("weight")), "weights")
    unseen = F.log(F.lit(total + 1.0)) + 1

    counted = known.select("license", "notice", F.explode("terms").alias("term")).groupBy("license", "notice", "term").count()
    vectors = counted.join(weights, "term").select("license", "notice", "term", (F.col("count") * F.col("weight")).alias("x"))
    vectors = stored(vectors, "notices")
    by_notice: dict[tuple[str, str], list[tuple[float, str]]] = {}
    for r in vectors.collect():
        by_notice.setdefault((r.license, r.notice), []).append((r.x * r.x, r.term))
    telling: set[str] = set()
    for parts in by_notice.values():
        room = least * least * sum(x for x, _ in parts)
        for x, term in sorted(parts):
            room -= x
            if room <= 0:
                telling.add(term)
    near = lines.where(F.arrays_overlap("terms", F.array(*(F.lit(t) for t in sorted(telling))).cast("array<string>")))

    # Each line is compared where it is read, so that texts and terms are never shuffled: a file's best notice is.
    weight_of = F.create_map(*(F.lit(v) for r in weights.collect() for v in (r.term, r.weight))).cast("map<string,double>")
    shared = F.transform(F.array_intersect("terms", wanted), lambda t: F.struct(
        t.alias("term"), F.size(F.filter("terms", lambda u: u == t)).cast("double").alias("n"), weight_of[t].alias("weight")))
    compared = near.select("path", shared.alias("shared"), _sum_of_squared_counts(F.col("terms")).alias("squares")).select(
        "path", F.map_from_entries(F.transform("shared", lambda s: F.struct(s.term, s.n * s.weight))).alias("y"),
        F.sqrt(F.aggregate("shared", F.col("squares") * unseen * unseen, lambda total, s:
                           total + s.n * s.n * (s.weight * s.weight - unseen * unseen))).alias("line_length"),
    )
    known_vectors = vectors.groupBy("license", "notice").agg(
        F.collect_list(F.struct("term", "x")).alias("x"), F.sqrt(F.sum(F.col("x") * F.col("x"))).alias("length")
    )
    dot = F.aggregate("x", F.lit(0.0), lambda total, v: total + v.x * F.coalesce(F.col("y")[v.term], F.lit(0.0)))
    return (
        compared.crossJoin(F.broadcast(known_vectors))
        .select("path", "license", (dot / (F.col("line_length") * F.col("length"))).alias("similarity"))
        .where(F.col("similarity") >= least)
        .groupBy("path").agg(F.min_by(F.struct("license", "similarity"), F.struct(-F.round("similarity", 9), "license")).alias("best"))
        .select("path", "best.license", "best.similarity")
    )


def scan_licenses(files: DataFrame, notices: DataFrame | None = None, least: float = 0.7) -> DataFrame:
    """(path, license, similarity, inherited_from) for every distinct path of ``files`` (path, text).

    ``inherited_from`` is the folder whose licence file decides where the file has no
    notice of its own; of several in one folder, the most similar one counts.  Files
    without any licence have nulls, as has a null path.
    """
    if notices is None:
        notices = files.sparkSession.createDataFrame(
            [*NOTICES, *((name, f"SPDX-License-Identifier: {name}") for name in SPDX_NAMES)], "license string, notice string"
        )
    own = stored(detect_licenses(files, notices, least), "own")
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    holders = own.where(name.rlike(LICENSE_FILE)).groupBy(_folder(F.col("path")).alias("above")).agg(
        F.min_by("license", F.struct(-F.col("similarity"), "path")).alias("folder_license")
    )
    paths = files.select("path").distinct().withColumn("folder", _folder(F.col("path")))
    # Folders are resolved once each, however many files they hold.
    steps = F.split("folder", "/")
    above = F.transform(
        F.sequence(F.lit(0), F.size(steps) - 1),
        lambda i: F.when(i == 0, "").otherwise(F.concat(F.array_join(F.slice(steps, 1, i), "/"), F.lit("/"))),
    )
    folders = paths.where("folder is not null").select("folder").distinct()
    inherited = stored(
        folders.select("folder", F.explode(above).alias("above")).join(holders, "above").groupBy("folder").agg(
            F.max_by(F.struct("above", "folder_license"), F.length("above")).alias("from")
        ),
        "inherited",
    )
    return paths.join(own, "path", "left").join(inherited, "folder", "left").select(
        "path", F.coalesce("license", "from.folder_license").alias("license"), "similarity",
        F.when(F.col("license").isNull(), F.col("from.above")).alias("inherited_from"),
    )
