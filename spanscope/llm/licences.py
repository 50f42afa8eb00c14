"""Licence notices in documents and the family each belongs to.

A logistic regression over words and word pairs, trained on the usual notices of
each family and on all ordinary paragraphs, names a paragraph's family. Paragraphs
below a probability calibrated on ordinary text stay unknown, and a named
family counts only if the paragraph also resembles one of its notices.
Only words and pairs of the examples below can speak for a family, so the
model sees no others. Paragraphs that have the same ones are alike to it and
are learned as one with their number as weight. Everything runs in DataFrame
operations and Spark's own machine learning.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.llm.storage import stored

#: Usual wording of the notices of each licence family.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    ("apache", "Apache-2.0"),
    ("apache", "Publicado bajo la licencia Apache 2.0."),
    ("apache", "Veröffentlicht unter der Apache-Lizenz 2.0."),
    ("apache", "Publié sous licence Apache 2.0."),
    ("mit", "Released under the MIT License."),
    ("mit", "This project is licensed under the terms of the MIT license."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "SPDX-License-Identifier: MIT"),
    ("mit", "Licensing: MIT"),
    ("mit", "Publicado bajo la licencia MIT."),
    ("mit", "Veröffentlicht unter der MIT-Lizenz."),
    ("mit", "Publié sous licence MIT."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("bsd", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("bsd", "Licensed under the BSD 3-Clause License."),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL-3.0-or-later"),
    ("gpl", "GPL-3.0-or-later"),
    ("gpl", "Released under the GPL, version 3."),
    ("gpl", "Publicado bajo la licencia GPL 3."),
    ("gpl", "Veröffentlicht unter der GPL-Lizenz 3."),
    ("gpl", "Publié sous licence GPL 3."),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("lgpl", "Licensed under the GNU Lesser General Public License, LGPL version 2.1."),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("mpl", "Licensed under the Mozilla Public License, MPL 2.0."),
    ("creative-commons", "Licensed under CC BY 4.0."),
    ("creative-commons", "Licensed under CC BY-SA 4.0."),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("creative-commons", "Text is available under the Creative Commons Attribution-ShareAlike License."),
    ("creative-commons-restricted", "Licensed under CC BY-NC 4.0."),
    ("creative-commons-restricted", "Licensed under CC BY-NC-ND 4.0."),
    ("creative-commons-restricted", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("public-domain", "To the extent possible under law, the author has waived all copyright and related rights to this work. CC0 1.0"),
    ("public-domain", "This is free and unencumbered software released into the public domain."),
    ("proprietary", "All rights reserved."),
    ("proprietary", "Copyright. All rights reserved. No part of this publication may be reproduced without prior written permission."),
]

#: Sentences that use a notice's words for other things.
ORDINARY = [
    "She passed the test and got her driving licence in May.",
    "The restaurant lost its licence to sell wine last year.",
    "Copyright law was the subject of the lecture on Monday.",
    "The warranty on the washing machine ended a week ago.",
    "Human rights groups asked for permission to hold a march.",
    "The new version of the software runs on older phones.",
]

#: Words about licences. A paragraph with one is reported even if no family fits, and never serves as an example of ordinary text.
#: The letters in front are those that these words begin with: they rule out most places at once.
SUBJECT = r"(?i)(?=[abcglmpruw][ceginoprsu])(?:licen[csz]|lizenz|\b[al]?gpl|\bapache-[12]|\bbsd-[0-9]|\bmpl-[12]|copyright|rights reserved|public domain|creative commons|\bCC[ -]?(BY|0)|permission is hereby|redistribut|person obtaining a copy|conditions are met|written permission|unencumbered)"

UNKNOWN = "unknown"
_FAMILIES = [UNKNOWN, *dict(NOTICES)]
_WORD = re.compile(r"[a-z]+|[0-9]+(?:\.[0-9]+)*")


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD.pattern), F.lit(0))


_EXAMPLES = [["^", *_WORD.findall(text.lower())] for text in [*(text for _, text in NOTICES), *ORDINARY]]
_KNOWN_WORDS = sorted({word for words in _EXAMPLES for word in words})
_KNOWN_PAIRS = sorted({" ".join(pair) for words in _EXAMPLES for pair in zip(words, words[1:])})


def _features(text: Column) -> Column:
    """The words that also occur in the examples, and those pairs of successive ones that do, each once, in order."""

    def with_pairs(words: Column) -> Column:
        others = F.size(words) - 1
        pairs = F.zip_with(F.slice(words, F.lit(1), others), F.slice(words, F.lit(2), others), lambda a, b: F.concat_ws(" ", a, b))
        return F.array_sort(F.array_distinct(F.concat(words, F.filter(pairs, lambda pair: pair.isin(_KNOWN_PAIRS)))))

    known = F.filter(_words(text), lambda word: word.isin(_KNOWN_WORDS))
    once = F.array(F.concat(F.array(F.lit("^")), known))  # a lambda's argument is computed only once
    return F.element_at(F.transform(once, with_pairs), 1)


def _paragraphs(docs: DataFrame) -> DataFrame:
    """Lines with a visible character, numbered within their document."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", r"\r?\n")).alias("paragraph", "notice"))
    return lines.where(F.col("notice").rlike(r"\S"))


def _rows(spark: SparkSession, pairs: list[tuple[str, str]]) -> DataFrame:
    rows = F.array(*(F.struct(F.lit(family).alias("family"), F.lit(text).alias("notice")) for family, text in pairs))
    return spark.range(1).select(F.inline(rows))


def train(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier, and the probability that a paragraph needs to be more than unknown.

    Learns from ``NOTICES``, whole and without their first or last third, from
    ``ORDINARY``, and from all paragraphs without a notice's subject of half of the
    documents, chosen by a hash of their ids. These weigh as much as the notices
    together, however many they are. The threshold lies above 99.9 % of such
    paragraphs of the other half, which take no part in the training.
    """
    spark = docs.sparkSession
    words = F.split("notice", " ")
    third = F.floor(F.size(words) / 3).cast("int")
    parts = F.array("notice", F.concat_ws(" ", F.slice(words, third + 1, 999)), F.concat_ws(" ", F.slice(words, F.lit(1), F.size(words) - third)))
    notices = _rows(spark, NOTICES).select("family", F.explode(parts).alias("notice"))
    examples = notices.unionByName(_rows(spark, [(UNKNOWN, text) for text in ORDINARY])).select("family", _features(F.col("notice")).alias("words"), F.lit(1.0).alias("weight"))
    learned = (F.xxhash64("doc_id", F.lit("learned")) % 2 == 0).alias("learned")
    plain = _paragraphs(docs).where(~F.col("notice").rlike(SUBJECT)).select(learned, _features(F.col("notice")).alias("words"))
    plain = stored(plain.groupBy("learned", "words").agg(F.count("*").alias("number")), "ordinary")
    total = plain.where("learned").agg(F.sum("number")).first()[0] or 1
    share = F.col("number") * (3.0 * len(NOTICES) / total)
    rows = examples.unionByName(plain.where("learned").select(F.lit(UNKNOWN).alias("family"), "words", share.alias("weight")))

    label = F.array_position(F.lit(_FAMILIES), F.col("family")).cast("double") - 1
    counted = HashingTF(inputCol="words", outputCol="features", numFeatures=1 << 14, binary=True)
    fitted = LogisticRegression(family="multinomial", regParam=0.001, maxIter=30, weightCol="weight").fit(
        counted.transform(rows.select("words", label.alias("label"), "weight"))
    )
    model = PipelineModel([counted, fitted])
    # Rounded up, so that the percentile has few values to count.
    probability = F.when(F.col("family") == UNKNOWN, 0.0).otherwise(F.ceil(F.col("probability") * 1000) / 1000)
    highest = _judged(plain.where("not learned"), model).agg(F.percentile(probability, F.lit(0.999), F.col("number"))).first()[0]
    return model, max(0.5, highest or 0.0)


def _judged(paragraphs: DataFrame, model: PipelineModel) -> DataFrame:
    """The most probable family, and its probability, of paragraphs given by their ``words``."""
    family = F.element_at(F.lit(_FAMILIES), F.col("prediction").cast("int") + 1)
    return model.transform(paragraphs).select(*paragraphs.columns, family.alias("family"), F.array_max(vector_to_array("probability")).alias("probability"))


def find_licences(docs: DataFrame, model: PipelineModel, threshold: float, least_similarity: float = 0.6) -> DataFrame:
    """All licence notices in ``docs`` (``doc_id``, ``text``), one row per paragraph that is one.

    The classifier judges every paragraph.

    Returns ``doc_id``, ``paragraph`` (line number from 0), ``notice`` (the
    line), ``family``, ``probability``, and ``similarity``: the share of the
    words of the family's nearest notice that the paragraph has. A family counts
    only from ``least_similarity`` on, or, in a line without any word about
    licences, if nearly the whole notice is there. Lines about licences that
    this leaves without a family are ``unknown``; other lines are no notices.
    Null and empty texts have none, and repeated rows repeat theirs.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    about, likely = F.col("notice").rlike(SUBJECT), (F.col("family") != UNKNOWN) & (F.col("probability") >= threshold)
    named = _judged(_paragraphs(docs).withColumn("words", _features(F.col("notice"))), model).drop("words").where(likely | about)
    known = {family: [text for name, text in NOTICES if name == family] for family in _FAMILIES[1:]}

    def similarity(family: str) -> Column:
        own = F.array_distinct(_words(F.col("notice")))
        templates = [F.array_distinct(_words(F.lit(text))) for text in known[family]]
        return F.greatest(*(F.size(F.array_intersect(own, template)) / F.size(template) for template in templates), F.lit(0.0))

    likeness = F.coalesce(*(F.when(F.col("family") == family, similarity(family)) for family in known), F.lit(0.0))
    confirmed = likely & (F.col("similarity") >= F.when(about, least_similarity).otherwise(0.9))
    return named.withColumn("similarity", likeness).withColumn("family", F.when(confirmed, F.col("family")).otherwise(UNKNOWN)).where((F.col("family") != UNKNOWN) | about)
