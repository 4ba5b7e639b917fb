"""Find licence notices in documents and name their family.

A logistic regression over word pairs is trained on varied copies of known
notices and on ordinary paragraphs of the corpus, which form the class
"unknown".  A prediction counts only above a cutoff that ordinary paragraphs
do not reach, and only if enough of the family's own notice stands in the
paragraph.  Training and scoring use Spark's own functions alone.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.inputs import read_table
from panelcast.session import stable

#: Names of licences as short notices give them, by family.
NAMES = {
    "apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "mit": ["MIT License"],
    "gpl": ["GNU General Public License", "GNU GPL, version 3", "GPL, version 3"],
    "lgpl": ["GNU Lesser General Public License", "GNU LGPL, version 3"],
    "agpl": ["GNU Affero General Public License", "GNU AGPL, version 3"],
    "bsd": ["BSD License", "BSD 3-Clause License", "3-Clause BSD License"],
    "mpl-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, version 2.0"],
    "creative-commons": ["Creative Commons Attribution License"],
}
CC_KINDS, CC_VERSIONS = ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"), ("1.0", "2.0", "2.5", "3.0", "4.0")
#: Opening words of public licence notices, by family.
NOTICES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "Licensed under the MIT License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "lgpl": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "agpl": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license"],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "creative-commons": ["This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "reserved": ["All rights reserved", "Copyright. All rights reserved worldwide"],
}
for _family, _names in NAMES.items():
    NOTICES[_family] += [f"{verb} under the {name}" for verb in ("Licensed", "Released") for name in _names]
NOTICES["creative-commons"] += [f"Licensed under CC {kind} {version}" for kind in CC_KINDS for version in CC_VERSIONS]
UNKNOWN = "unknown"


def _words(text):
    return F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), "")


def word_pairs(words, known: list[str]):
    """Distinct neighbouring word pairs that occur in a notice."""
    pairs = F.transform(F.when(F.size(words) > 1, F.sequence(F.lit(1), F.size(words) - 1)).otherwise(F.array().cast("array<int>")),
                        lambda i: F.concat_ws(" ", F.get(words, i - 1), F.get(words, i)))
    return F.array_distinct(F.filter(pairs, lambda p: p.isin(known)))


def _pairs_of(text: str) -> list[str]:
    words = "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower()).split()
    return [" ".join(x) for x in zip(words, words[1:], strict=False)]


def train_families(paragraphs: DataFrame, known: list[str], copies: int = 60, ordinary: float = 3000.0) -> dict:
    """Weights per family and the probability cutoff.

    ``paragraphs`` has one column ``line``, and every row of it counts.  The fit sees of a line only which
    notice pairs it holds, so lines that hold the same are one row with their number as its weight; together
    they weigh as much as ``ordinary`` lines.  Half of the lines are kept from the fit and set the cutoff.
    Each notice is varied in ``copies`` ways by leaving out every eighth word.
    """
    spark = paragraphs.sparkSession
    notices = F.array(*(F.struct(F.lit(f).alias("family"), F.lit(t).alias("line")) for f, ts in NOTICES.items() for t in ts))
    varied = spark.range(copies).select("id", F.explode(notices).alias("n")).select("id", "n.family", _words(F.col("n.line")).alias("w"))
    varied = varied.select("family", F.filter("w", lambda x, i: F.pmod(F.xxhash64(x, i, F.col("id")), F.lit(8)) > 0).alias("w"))
    found = _with(_words(F.col("line")), lambda w: word_pairs(w, known))
    lines = stable(paragraphs.groupBy(found.alias("found"), F.pmod(F.xxhash64("line"), F.lit(2)).alias("half")).agg(F.count("*").alias("lines")))
    # A paragraph that holds two or more notice pairs may be a notice itself and teaches nothing about ordinary text.
    lines = lines.where(F.size("found") < 2)
    fitted_lines, kept_lines = lines.where("half = 0"), lines.where("half = 1")
    total = fitted_lines.agg(F.sum("lines")).first()[0] or 1
    names = [UNKNOWN, *NOTICES]
    number = F.array_position(F.array(*map(F.lit, names)), F.col("family")) - 1
    vocabulary = F.array(*map(F.lit, known))
    blank = spark.range(1).select(F.lit(UNKNOWN).alias("family"), F.array().cast("array<string>").alias("found"), F.lit(200.0).alias("weight"))
    examples = (varied.select("family", word_pairs(F.col("w"), known).alias("found"), F.lit(1.0).alias("weight"))
                .unionByName(fitted_lines.select(F.lit(UNKNOWN).alias("family"), "found", (F.col("lines") * (ordinary / total)).alias("weight")))
                .unionByName(blank))
    # The fit passes over its few thousand rows many times, so they are written once.
    rows = stable(examples.select(number.cast("double").alias("label"), "weight", array_to_vector(
        F.transform(vocabulary, lambda g: F.array_contains("found", g).cast("double"))).alias("features")).coalesce(4))
    model = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60, weightCol="weight").fit(rows)
    weights = model.coefficientMatrix.toArray()
    fitted = {"names": names, "weights": {g: weights[:, k].tolist() for k, g in enumerate(known)}, "bias": model.interceptVector.toArray().tolist()}
    highest = kept_lines.agg(F.max(family_scores(F.col("found"), fitted)["chance"])).first()[0]
    return fitted | {"cutoff": max(0.5, highest or 0.0)}


def family_scores(found, model: dict):
    """The likeliest licence family of a paragraph's pairs, with its probability among all classes."""
    weights = F.map_from_arrays(F.array(*map(F.lit, model["weights"])), F.array(*(F.array(*map(F.lit, w)) for w in model["weights"].values())))
    bias = F.array(*map(F.lit, model["bias"]))
    energy = F.aggregate(found, bias, lambda total, g: F.zip_with(total, F.element_at(weights, g), lambda a, b: a + b))

    def best(e):
        top = F.array_max(e)
        odds = F.transform(e, lambda x: F.exp(x - top))
        licences = F.slice(odds, 2, len(model["names"]) - 1)
        return F.struct((F.array_max(licences) / F.aggregate(odds, F.lit(0.0), lambda a, x: a + x)).alias("chance"),
                        F.get(F.array(*map(F.lit, model["names"][1:])), (F.array_position(licences, F.array_max(licences)) - 1).cast("int")).alias("family"))
    return F.get(F.transform(F.array(energy), best), F.lit(0))


def _with(value, use):
    """``use(value)``, with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def find_licenses(documents: DataFrame, key: str = "doc_id", text: str = "text", least_share: float = 0.6, loose_lines: int = 4) -> DataFrame:
    """One row per licence notice: ``key, paragraph`` (number of its first line, from 0), ``family, probability, notice_share``.

    A notice may wrap over any number of lines; the fewest lines that hold enough of it count.  In a run of
    more than ``loose_lines`` lines each must add to it, so there are at most as many as a notice has word
    pairs.  ``notice_share`` is the part of the family's closest notice that these lines hold.  Documents
    without a notice, null and empty ones included, have no row.  Repeated rows give repeated results.
    """
    notice_pairs = [(f, sorted(set(_pairs_of(t)))) for f, ts in NOTICES.items() for t in ts]
    known = sorted({p for _, pairs in notice_pairs for p in pairs})
    fewest = least_share * min(len(pairs) for _, pairs in notice_pairs)
    longest = max(loose_lines, *(len(pairs) for _, pairs in notice_pairs))
    notices = F.array(*(F.struct(F.lit(f).alias("family"), F.array(*map(F.lit, pairs)).alias("pairs")) for f, pairs in notice_pairs))
    model = train_families(documents.select(F.explode(F.split(text, "\n")).alias("line")).where(F.length("line") > 0), known)

    def pairs_by_line(lines):
        # The pair that a line forms with the first word of the next one counts as its own.
        after = lambda i: F.regexp_extract(F.coalesce(F.get(lines, i + 1), F.lit("")), "^[^A-Za-z0-9]*([A-Za-z0-9]+)", 1)
        return F.transform(lines, lambda line, i: _with(_words(F.concat_ws(" ", line, after(i))), lambda w: word_pairs(w, known)))

    def judged(found, first, last):
        def judge(s):
            share = F.array_max(F.transform(F.filter(notices, lambda n: n["family"] == s["family"]),
                                            lambda n: F.size(F.array_intersect(n["pairs"], found)) / F.size(n["pairs"])))
            return _with(share, lambda x: F.when((s["chance"] > model["cutoff"]) & (x >= least_share), F.struct(
                last.alias("last"), (-first).alias("back"), s["family"].alias("family"), s["chance"].alias("probability"), x.alias("notice_share"))))
        return F.when(F.size(found) >= fewest, _with(family_scores(found, model), judge))

    def from_line(pairs, i):
        """The shortest run of lines from line ``i`` on that is a notice."""
        runs = F.transform(F.sequence(F.lit(1), F.lit(longest)), lambda n: F.when(
            (F.size(F.get(pairs, i + n - 1)) > 0) & ((n <= loose_lines) | F.forall(F.slice(pairs, i + 1, n), lambda p: F.size(p) > 0)), _with(F.array_distinct(F.flatten(F.slice(pairs, i + 1, n))), lambda found: judged(found, i, i + n - 1))))
        return F.get(F.filter(runs, lambda r: r.isNotNull()), F.lit(0))

    def apart(runs):
        """Runs that share no line, those that end first and are shortest before others."""
        return F.aggregate(runs, F.slice(runs, 1, 0), lambda done, r: F.when(
            F.coalesce(F.get(done, F.size(done) - 1)["last"], F.lit(-1)) < -r["back"], F.concat(done, F.array(r))).otherwise(done))

    found = documents.select(F.col(key), _with(F.split(text, "\n"), pairs_by_line).alias("pairs")).where(F.exists("pairs", lambda p: F.size(p) > 0))
    runs = F.filter(F.transform("pairs", lambda p, i: F.when(F.size(p) > 0, from_line(F.col("pairs"), i))), lambda r: r.isNotNull())
    return found.select(key, F.explode(_with(F.array_sort(runs), apart)).alias("r")).select(
        key, (-F.col("r.back")).alias("paragraph"), "r.family", "r.probability", "r.notice_share")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices of all documents."""
    return find_licenses(read_table(spark, folder, "documents"))
