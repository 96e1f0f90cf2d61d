"""Licence notices in documents.

A logistic regression on sparse one- and two-word counts gives the probability that
a paragraph belongs to a licence family or to none. It learns from the notices below, whole and in
parts, and from one half of all ordinary paragraphs of the corpus. The probability
that a family must reach is calibrated on the other half. Paragraphs that have the same
words and word pairs of notices are alike to the regression, so they are counted and
learned from as one row.
A paragraph belongs to the family of the notice that it contains most of, whatever
else it says. What reads like a licence but has no such notice is of unknown family.
"""

from __future__ import annotations

import json
import math
import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dayledger.session import materialize

UNKNOWN = "unknown"
_BETWEEN_WORDS = r"[^\p{L}\p{N}]+"

#: Standard notices of each licence family, and of some licences outside them.
NOTICES = {
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS.",
        "under the Apache License",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Released under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "under the BSD License",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
        "You should have received a copy of the GNU General Public License along with this program.",
        "under the GNU General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "SPDX-License-Identifier: MIT",
    ],
    "reserved": [
        "All rights reserved.",
        "Copyright, all rights reserved.",
        "No part of this publication may be reproduced or transmitted in any form without the prior written permission of the publisher.",
    ],
    UNKNOWN: [
        "SPDX-License-Identifier",
        "under the GNU Lesser General Public License",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Lesser General Public License along with this library.",
        "under the GNU Affero General Public License",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "You should have received a copy of the GNU Affero General Public License along with this program.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose",
        "provided that the above copyright notice and this permission notice appear in all copies.",
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "This is free and unencumbered software released into the public domain.",
    ],
}
#: Words that name a licence.
NAME_WORDS = {"apache", "bsd", "mit", "gnu", "gpl", "lesser", "affero", "mozilla", "cc", "cc0", "creative", "nc", "noncommercial"}
LICENCE_WORDS = ["copyright", "licence", "licenced", "license", "licensed"]
#: Wording that puts a work under some licence.
_GRANT = (
    r"\b(licen[sc]ed|released|distribut\w+|redistribut\w+|published|available|provided|subject)( \S+){0,3} (under|terms of)"
    r"( \S+){0,8} licen[sc]e\b|\blicen[sc]ed under\b"
)

#: All ordinary paragraphs together weigh as much as so many parts of notices at
#: most, so that the notices count in a corpus of any size.
ORDINARY_WEIGHT = 4_000
#: Share of those paragraphs that may reach the calibrated probability.
FALSE_ALARMS = 0.001
#: Words in a larger share of ordinary paragraphs don't tell a notice.
COMMON_WORD = 0.01
#: Share of a notice's word pairs that confirms its family, and the share from
#: which a probable notice is reported as unknown.
LEAST_SIMILARITY = 0.6
SOME_SIMILARITY = 0.3


@dataclass
class LicenceModel:
    """Fitted regression, its class names, the calibrated probability, and the
    words of notices that ordinary paragraphs hardly have: a paragraph without
    any of them is never a notice."""

    pipeline: PipelineModel
    families: list[str]
    least_probability: float
    telling_words: list[str]


def paragraphs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The lines of all texts that have a word: ``_id``, ``paragraph_no`` (from
    0), ``paragraph`` and its ``_words``."""
    lines = docs.select(F.col(id_col).alias("_id"), F.posexplode(F.split(text_col, "\n")).alias("paragraph_no", "paragraph"))
    return lines.withColumn("_words", _words(F.col("paragraph"))).where(F.size("_words") > 0)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), _BETWEEN_WORDS), lambda w: w != "")


def fit_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> LicenceModel:
    """Fit and calibrate on all paragraphs of the corpus, repeated ones once. Works
    without any."""
    spark = docs.sparkSession
    notices = _notice_parts(spark)
    ordinary = _ordinary_paragraphs(docs, text_col)
    first, second = ordinary.where("_half = 0"), ordinary.where("_half = 1")

    families = ["none", *sorted(NOTICES)]
    # Only word sequences of the notices are features, so there are few hundreds.
    pairs, *vectors = Pipeline(
        stages=[
            NGram(n=2, inputCol="_words", outputCol="_two_words"),
            CountVectorizer(inputCol="_words", outputCol="_one", binary=True),
            CountVectorizer(inputCol="_two_words", outputCol="_two", binary=True),
            VectorAssembler(inputCols=["_one", "_two"], outputCol="features"),
        ]
    ).fit(notices).stages
    seen = first.agg(F.sum("_count")).first()[0] or 0
    weight = F.col("_count") * min(1.0, ORDINARY_WEIGHT / max(seen, 1))
    blank = spark.createDataFrame([(["none"], 0.0)], "_words array<string>, label double")
    rows = pairs.transform(notices.unionByName(blank)).withColumn("_weight", F.lit(1.0)).unionByName(
        first.select("_words", F.col("_pairs").alias("_two_words"), F.lit(0.0).alias("label"), weight.alias("_weight"))
    )
    regression = LogisticRegression(
        family="multinomial", regParam=0.001, maxIter=40, probabilityCol="_probability", weightCol="_weight"
    )
    fitted = regression.fit(PipelineModel(vectors).transform(materialize(rows)))
    known = F.round(1 - vector_to_array("_probability")[0], 4)
    scored = PipelineModel([*vectors, fitted]).transform(second.withColumnRenamed("_pairs", "_two_words"))
    chances = scored.groupBy(known.alias("_known")).agg(F.sum("_count").alias("_count"))
    cut = chances.agg(F.percentile("_known", 1 - FALSE_ALARMS, F.col("_count"))).first()[0]
    pipeline = PipelineModel([pairs, *vectors, fitted])
    return LicenceModel(pipeline, families, min(max(cut or 0.0, 0.5), 0.9), _telling_words(notices, ordinary))


def _ordinary_paragraphs(docs: DataFrame, text_col: str) -> DataFrame:
    """How many different paragraphs without a notice (``_count``) have the same
    ``_words`` and ``_pairs`` of notices, in each ``_half`` of the corpus."""
    known = [_ascii_words(n) for notices in NOTICES.values() for n in notices]
    words = sorted({w for n in known for w in n})
    pairs = sorted({p for n in known for p in _ascii_pairs(n)})
    lines = docs.select(F.explode(F.split(text_col, "\n")).alias("paragraph"))
    lines = lines.where(F.col("paragraph").rlike(r"[\p{L}\p{N}]"))
    lines = lines.select(F.xxhash64("paragraph").alias("_hash"), _words(F.col("paragraph")).alias("_words"))
    own = lambda column, texts: F.sort_array(F.array_distinct(F.filter(column, lambda x: x.isin(texts))))
    following = F.slice("_words", F.lit(2), F.size("_words"))
    near = F.zip_with("_words", following, lambda a, b: F.when(a.isin(words), F.concat_ws(" ", a, b)))
    lines = lines.select("_hash", own("_words", words).alias("_words"), own(near, pairs).alias("_pairs")).distinct()
    # Counted before they are compared with the notices, or Spark would compare every single line.
    alike = materialize(lines.groupBy(F.pmod("_hash", F.lit(2)).alias("_half"), "_words", "_pairs").agg(F.count(F.lit(1)).alias("_count")))
    # With fewer pairs than this, a paragraph can't have enough of any notice.
    least = min(math.ceil(LEAST_SIMILARITY * len(_ascii_pairs(n))) for n in known)
    notice = F.when(F.size("_pairs") >= least, _closest()["enough"])
    return materialize(alike.where(~F.coalesce(notice, F.lit(False))))


def _telling_words(notices: DataFrame, ordinary: DataFrame) -> list[str]:
    """Words of the notices that few ordinary paragraphs have."""
    most = COMMON_WORD * (ordinary.agg(F.sum("_count")).first()[0] or 0)
    common = ordinary.select(F.explode("_words").alias("w"), "_count").groupBy("w").agg(F.sum("_count").alias("n")).where(F.col("n") > most)
    own = notices.select(F.explode("_words").alias("w")).distinct().where("length(w) > 2")
    return sorted({r["w"] for r in own.join(common, "w", "left_anti").collect()}.union(LICENCE_WORDS))


def find_licences(docs: DataFrame, model: LicenceModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each licence notice: ``id_col``, ``paragraph_no``,
    ``paragraph``, ``family``, ``probability`` and ``similarity`` (the share
    of the closest notice that it has). Null and empty texts have none; repeated rows give
    repeated results."""
    telling = F.array(*[F.lit(w) for w in model.telling_words])
    worth = docs.where(F.arrays_overlap(F.split(F.lower(text_col), _BETWEEN_WORDS), telling))
    scored = model.pipeline.transform(
        paragraphs(worth, id_col, text_col).where(F.arrays_overlap("_words", telling))
    )
    scored = materialize(scored.select("_id", "paragraph_no", "paragraph", "_words", vector_to_array("_probability").alias("_chances"), _pairs().alias("_pairs")))
    scored = scored.withColumn("_closest", _closest()).withColumn("similarity", F.coalesce("_closest.share", F.lit(0.0)))
    resembles = (1 - F.col("_chances")[0] >= model.least_probability) & (F.col("similarity") >= SOME_SIMILARITY)
    licence_word = F.arrays_overlap("_words", F.array(*[F.lit(w) for w in LICENCE_WORDS]))
    other = F.array_join("_words", " ").rlike(_GRANT) | (resembles & licence_word)
    family = F.when(F.col("similarity") >= LEAST_SIMILARITY, F.col("_closest.family")).when(other, F.lit(UNKNOWN))
    found = scored.withColumn("family", family).where("family is not null")
    names = F.array(*[F.lit(f) for f in model.families])
    probability = F.col("_chances")[F.array_position(names, F.col("family")).cast("int") - 1]
    return found.select(F.col("_id").alias(id_col), "paragraph_no", "paragraph", "family", probability.alias("probability"), "similarity")


def _pairs() -> Column:
    """Distinct neighbouring pairs of ``_words``."""
    following = F.slice("_words", F.lit(2), F.size("_words"))
    return F.array_distinct(F.zip_with("_words", following, lambda a, b: F.concat_ws(" ", a, b)))


def _ascii_words(notice: str) -> list[str]:
    return re.findall("[a-z0-9]+", notice.lower())


def _ascii_pairs(words: list[str]) -> list[str]:
    """Distinct neighbouring pairs of words."""
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _closest() -> Column:
    """The notice that a paragraph has most of: ``enough`` (whether that confirms
    it), ``common`` pairs, their ``share`` of the notice's pairs, and ``family``.
    A notice that names its licence counts only if the paragraph has the name."""
    rows = []
    for family, notices in NOTICES.items():
        for notice in notices:
            words = _ascii_words(notice)
            rows.append({"family": family, "pairs": _ascii_pairs(words), "names": sorted(NAME_WORDS.intersection(words))})
    known = F.from_json(F.lit(json.dumps(rows)), "array<struct<family string, pairs array<string>, names array<string>>>")
    named = F.filter(known, lambda n: F.size(F.array_except(n["names"], F.col("_words"))) == 0)
    common = F.transform(named, lambda n: F.struct(F.size(F.array_intersect(n["pairs"], F.col("_pairs"))).alias("common"), n.alias("n")))
    share = lambda x: x["common"] / F.size(x["n"]["pairs"])
    return F.array_max(
        F.transform(
            common,
            lambda x: F.struct(
                (share(x) >= LEAST_SIMILARITY).alias("enough"), x["common"].alias("common"), share(x).alias("share"), x["n"]["family"].alias("family")
            ),
        )
    )


def _notice_parts(spark: SparkSession) -> DataFrame:
    """The notices as training rows: whole, and without their first or last words."""
    rows = [(n, float(i + 1)) for i, f in enumerate(sorted(NOTICES)) for n in NOTICES[f]]
    whole = spark.createDataFrame(rows, "text string, label double").select(_words(F.col("text")).alias("_words"), "label")
    cuts = F.array(
        F.col("_words"),
        F.slice("_words", F.lit(2), F.size("_words")),
        F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 1, F.lit(1))),
    )
    return whole.select(F.explode(cuts).alias("_words"), "label").where(F.size("_words") > 1)
