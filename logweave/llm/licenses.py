"""Licence notices in texts, by a trained paragraph classifier and templates.

A sparse logistic regression on word 1- and 2-grams names the licence family of
a paragraph, or none.  A paragraph is a notice if it is less likely to be ordinary
than a level set on labelled paragraphs kept out of training.  The family stands
if the paragraph also shares most of its wording with one of the family's
templates; else the licence is unknown.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm.sampling import spread
from logweave.session import checkpoint_dir
from logweave.sources.tables import read_table

NONE = "none"
UNKNOWN = "unknown"

# Usual notices of each licence family.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software "
            "and associated documentation files, to deal in the Software without restriction."),
    ("Apache", "Licensed under the Apache License, Version 2.0."),
    ("Apache", "You may not use this file except in compliance with the License. You may obtain a copy of the "
               "License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("GPL", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the "
            "GNU General Public License as published by the Free Software Foundation."),
    ("LGPL", "This library is licensed under the GNU Lesser General Public License."),
    ("AGPL", "This program is licensed under the GNU Affero General Public License."),
    ("BSD", "Released under the BSD 3-Clause License."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("MPL", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY", "Licensed under CC BY 4.0."),
    ("CC-BY", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License."),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License."),
    ("Reserved", "All rights reserved."),
    ("Reserved", "Copyright (c) 2020 by the authors. All rights reserved."),
    ("Reserved", "No part of this publication may be reproduced without the prior written permission of the publisher."),
    ("Reserved", "Alle Rechte vorbehalten."),
    ("Reserved", "Tous droits réservés."),
    ("Reserved", "Todos los derechos reservados."),
    # Names alone, as in short notices.
    ("MIT", "MIT License"),
    ("Apache", "Apache License"),
    ("Apache", "Apache-2.0"),
    ("GPL", "GNU General Public License"),
    ("GPL", "GPL"),
    ("GPL", "GPLv2"),
    ("GPL", "GPLv3"),
    ("LGPL", "LGPL"),
    ("AGPL", "AGPL"),
    ("BSD", "BSD License"),
    ("MPL", "Mozilla Public License"),
    ("MPL", "MPL 2.0"),
    ("CC-BY", "CC BY"),
    ("CC-BY-SA", "CC BY-SA"),
    ("CC-BY-NC", "CC BY-NC"),
)

# Notices of licences outside the families.
UNLISTED = (
    "Licensed under the Eclipse Public License 2.0.",
    "Released under the ISC License.",
    "This software is provided under the zlib license.",
    "Distributed under the Boost Software License, Version 1.0.",
    "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 License.",
    "Licensed under CC BY-ND 4.0.",
    "Dedicated to the public domain under CC0 1.0.",
    "Use of this software is governed by the license agreement of the company.",
    "This program is made available under a commercial licence.",
    "This file is licensed to you under the terms of the vendor's software license.",
    "You may use, copy and distribute this software under the terms of the following license.",
    "Licensed under the Academic Free License 3.0.",
    "Licensed under the Open Data Commons Licence.",
    "The fonts are subject to the Open Font License.",
    "Released under the Public Licence of the city.",
)

# Ordinary sentences that use the words of licences.
OTHER = (
    "He lost his driving licence after the accident and had to take the bus to work.",
    "The restaurant applied for a new license to serve wine on the terrace.",
    "Ask for permission before you take a copy of the key.",
    "The general public was not admitted to the hearing.",
    "This version of the story is under review and was never released.",
    "The copyright of the photographs belongs to the family.",
    "Students work under the terms of their contract with the school.",
    "All seats in the front row are reserved for the families.",
    "The rights of the workers were discussed at all of the meetings.",
    "Wir fahren mit dem Zug nach Hause.",
    "Mit freundlichen Grüßen",
    "Sorry, I put you in cc by mistake.",
    "Under the bridge, by the water, of all places.",
    "The pub lost its licence in May.",
    "A hunting license must be renewed every year.",
    "They distributed the leaflets at the gate under the terms of the agreement.",
    "The software of the machine was updated by the company.",
    "The driver showed the officer a licence that was not valid.",
    "You need a licence to keep a dog in this city.",
    "She studied physics at MIT and moved to Boston.",
    "The Apache people lived in the mountains.",
    "An Apache helicopter flew over the town.",
    "All children have the same rights.",
)

# Labelled paragraphs kept out of training: notices, and ordinary sentences.
KEPT_NOTICES = (
    "Licensed under the Common Development and Distribution License.",
    "Released under the Artistic License 2.0.",
    "This package is distributed under the Python Software Foundation License.",
    "This software is licensed under the Example Corporation Software License Agreement.",
    "Licensed under the European Union Public Licence, version 1.2.",
    "The source code is available under the PostgreSQL License.",
    "Distributed under the MIT license, see the file LICENSE.",
    "This project is licensed under the terms of the Apache License 2.0.",
    "Text is available under the Creative Commons Attribution-ShareAlike License.",
    "Copyright 2015 by the editors. All rights reserved.",
)
KEPT_OTHER = (
    "She renewed her driving licence before the long trip to the coast.",
    "The fishing license costs ten dollars a year.",
    "Permission to enter the building was refused.",
    "The public was free to use the library.",
    "Tables can be reserved by phone.",
    "The taxi company had its license taken away by the city.",
    "The terms of the peace were written under the eyes of the general.",
    "A copy of the letter was distributed to all members.",
    "The new version of the play was released in the spring.",
    "Der Arzt verlor nach dem Prozess seine Lizenz.",
)

# Paragraphs of the corpus with one of these may be notices, and are no examples of ordinary text.
CUES = ("licen", "permission", "redistribut", "mozilla", "copyright", "gpl", "cc by", "apache",
        "rights reserved", "rechte vorbehalten", "droits réservés", "derechos reservados")

# Ordinary paragraphs of the corpus used in training, at most about.
SAMPLE_PARAGRAPHS = 2000
SAMPLE_DOCUMENTS = 400
SIMILARITY = 0.7
# Below this probability a family is not named.
CERTAIN = 0.5
# A paragraph of fewer words and pairs counts as this many: a single common word is no notice.
LEAST_TERMS = 3


def terms(text: Column) -> Column:
    """Lower-case words and pairs of neighbouring words, each once."""
    words = F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))),
                       lambda a, b: F.concat_ws(" ", a, b))
    pairs = F.filter(pairs, lambda p: p.contains(" "))
    return F.array_distinct(F.concat(words, pairs))


def _constant_rows(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    return spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("family"), F.lit(b).alias("text")) for a, b in rows]))).select("col.*")


def paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, paragraph, text)``: the lines of every text, numbered from 0."""
    return docs.select(F.col(id_col).alias("id"), F.posexplode(
        F.split(F.col(text_col).cast("string"), "\n")).alias("paragraph", "text"))


def has_cue(text: Column) -> Column:
    text = F.lower(text)
    found = F.lit(False)
    for cue in CUES:
        found = found | text.contains(cue)
    return found


class LicenseModel:
    """The fitted vocabulary and weights, the families in order, and how likely a notice must be."""

    def __init__(self, vocabulary: CountVectorizerModel, weights: LogisticRegressionModel,
                 families: list[str]):
        self.vocabulary, self.weights, self.families, self.level = vocabulary, weights, families, 0.5

    def classify(self, rows: DataFrame) -> DataFrame:
        """Add the likeliest ``family``, its ``probability`` and that of any ``notice`` to ``rows`` with ``terms``."""
        scored = self.weights.transform(self.vocabulary.transform(rows))
        names = F.array(*map(F.lit, self.families))
        shares = vector_to_array("probability")
        none = self.families.index(NONE)
        best = F.array_max(F.transform(shares, lambda p, i: F.struct(
            F.when(i != none, p).otherwise(0.0).alias("probability"), F.element_at(names, i + 1).alias("family"))))
        # Exploded, so that later filters don't compute it once more.
        return scored.select(*rows.columns, F.explode(F.array(F.struct(
            best.alias("best"), (1 - shares[none]).alias("notice")))).alias("found")).select(
            *rows.columns, "found.best.*", "found.notice")


def best_level(notices: list[float], *ordinary: list[float]) -> float:
    """The level from which on values count as notices with the fewest errors.

    The shares of errors in each list are added up.  Of equally good levels, it
    is the middle of the widest gap.
    """
    notices, *ordinary = map(sorted, (notices, *ordinary))
    values = sorted({0.0, 1.0}.union(notices, *ordinary))

    def errors(level: float) -> float:
        return bisect_left(notices, level) / max(1, len(notices)) + sum(
            1 - bisect_left(some, level) / len(some) for some in ordinary if some)

    gaps = [(errors((a + b) / 2), a - b, (a + b) / 2) for a, b in zip(values, values[1:], strict=False)]
    return min(gaps)[2]


def fit_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LicenseModel:
    """Fit on known notices, on ordinary sentences and on a bounded sample of the corpus's paragraphs.

    Each notice also counts with any one word left out and with its first
    words alone, so that altered and shortened notices are known too.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    known = _constant_rows(spark, [
        *TEMPLATES, *((UNKNOWN, t) for t in UNLISTED), *((NONE, t) for t in OTHER)])
    words = known.select("family", "text", F.split("text", " ").alias("words"))
    spots = F.sequence(F.lit(1), F.size("words"))
    without = F.concat_ws(" ", F.expr("slice(words, 1, i - 1)"), F.expr("slice(words, i + 1, size(words))"))
    altered = words.select("family", "words", F.explode(spots).alias("i")).select("family", without.alias("text"))
    shortened = words.where(F.size("words") > 7).select(
        "family", F.concat_ws(" ", F.expr("slice(words, 1, 2 * size(words) div 3)")).alias("text"))
    total = docs.count()
    share = min(1.0, 2 * SAMPLE_DOCUMENTS / max(1, total))
    place = spread(F.col(id_col))

    def ordinary(some: DataFrame) -> DataFrame:
        return paragraphs(some, id_col, text_col).where(~has_cue(F.col("text"))).select(
            F.lit(NONE).alias("family"), "text").orderBy(
            F.xxhash64("id", "paragraph"), "text").limit(SAMPLE_PARAGRAPHS)

    families = sorted({f for f, _ in TEMPLATES} | {UNKNOWN, NONE})
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    rows = known.union(altered).union(shortened).union(ordinary(docs.where(place < share / 2))).select(
        label.cast("double").alias("label"), terms(F.col("text")).alias("terms")).coalesce(2).checkpoint()
    # Words of ordinary paragraphs alone say nothing about licences.
    wording = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(
        known.select(terms(F.col("text")).alias("terms")))
    fitted = LogisticRegression(family="multinomial", elasticNetParam=0.5, regParam=0.001,
                                maxIter=40).fit(wording.transform(rows))
    model = LicenseModel(wording, fitted, families)
    kept = _constant_rows(spark, [*(("notice", t) for t in KEPT_NOTICES), *((NONE, t) for t in KEPT_OTHER)]).union(
        ordinary(docs.where((place >= share / 2) & (place < share))).withColumn("family", F.lit("corpus")))
    values: dict[str, list[float]] = {"notice": [], NONE: [], "corpus": []}
    for kind, value in model.classify(kept.select(F.col("family").alias("kind"), terms(F.col("text")).alias("terms"))
                                      ).select("kind", "notice").collect():
        values[kind].append(value)
    model.level = best_level(*values.values())
    return model


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence notice: ``(id, paragraph, family, probability, similarity, text)``.

    ``paragraph`` counts the lines of the text from 0.  ``similarity`` is the
    share of words and word pairs that the paragraph and the closest template
    of the family have in common, of the shorter of the two.  Notices that no
    family confirms have family ``unknown``, with the ``probability`` of being a
    notice at all.  Null and empty texts have no notices; repeated documents each
    have their rows.
    """
    model = fit_licenses(docs, id_col, text_col)
    every = paragraphs(docs, id_col, text_col).withColumn("terms", terms(F.col("text")))
    named = model.classify(every.where(F.size("terms") > 0)).where(
        (F.col("notice") >= model.level) | (F.col("probability") >= CERTAIN))
    templates = F.array(*[F.struct(F.lit(f).alias("family"), terms(F.lit(t)).alias("terms"))
                          for f, t in TEMPLATES])
    shared = F.array_max(F.transform(
        F.filter(templates, lambda t: t["family"] == F.col("family")),
        lambda t: F.size(F.array_intersect(t["terms"], F.col("terms")))
        / F.least(F.size(t["terms"]), F.greatest(F.size("terms"), F.lit(LEAST_TERMS)))))
    confirmed = (F.col("similarity") >= SIMILARITY) & (F.col("probability") >= CERTAIN)
    return named.withColumn("similarity", F.coalesce(shared, F.lit(0.0))).where(
        confirmed | (F.col("notice") >= model.level)).select(
        "id", "paragraph", F.when(confirmed, F.col("family")).otherwise(UNKNOWN).alias("family"),
        F.when(confirmed, F.col("probability")).otherwise(F.col("notice")).alias("probability"),
        "similarity", "text")


def license_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents."""
    return find_licenses(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
