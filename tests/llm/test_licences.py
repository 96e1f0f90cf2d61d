"""Licence notices found in small made-up documents."""

from pyspark.sql import functions as F

from dayledger.llm.licences import _ordinary_paragraphs, find_licences, fit_licences

SCHEMA = "doc_id long, text string, family string, probability string"
PLAIN = "The river {} runs past {} old mills\nand {} people walk there on quiet days"


def test_notices_are_found_in_ordinary_text(spark):
    notices = {
        0: ("mit", "Released under the MIT License."),
        1: ("apache", "Licensed under the Apache License, Version 2.0."),
        2: ("cc-by", "Licensed under CC BY 4.0."),
        3: ("reserved", "All rights reserved."),
    }
    # The last two columns have names that the result uses too.
    rows = [(i, PLAIN.format(i, i * 7, i * 3), "x", None) for i in range(4, 60)]
    rows += [(i, f"{PLAIN.format(i, 1, 2)}\n{text}\nmore words", None, "x") for i, (_, text) in notices.items()]
    rows += [rows[-1], (100, None, None, None), (101, "", "x", "x"), (None, " \n", "x", "x"), (102, "river " * 50_000, "x", "x")]
    docs = spark.createDataFrame(rows, SCHEMA)

    found = find_licences(docs, fit_licences(docs)).select("doc_id", "paragraph_no", "family", "paragraph").collect()

    expected = [(i, 2, family, text) for i, (family, text) in notices.items()]
    assert sorted(map(tuple, found)) == sorted([*expected, expected[-1]])


def test_long_notices_and_other_licences_are_found(spark):
    mit = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to "
        "permit persons to whom the Software is furnished to do so, subject to the following conditions:"
    )
    notices = [
        ("mit", mit),
        ("reserved", "Copyright 2021 Example Ltd. All rights reserved."),
        ("gpl", "You may copy this program under the terms of the GNU General Public License."),
        ("unknown", "This library is distributed under the GNU Lesser General Public License, version 3."),
        ("unknown", "Licensed under the Educational Community License, Version 2.0."),
        ("unknown", "SPDX-License-Identifier: MPL-2.0"),
        ("unknown", "Permission to use, copy, modify, and/or distribute this software for any purpose is hereby granted."),
        ("unknown", "Released under CC0 1.0."),
        (None, "She showed her driving license to the man at the gate."),
    ]
    rows = [(i, text, None, None) for i, (_, text) in enumerate(notices)]
    rows += [(i, PLAIN.format(i, i * 7, i * 3), None, None) for i in range(20, 60)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r["doc_id"]: r["family"] for r in find_licences(docs, fit_licences(docs)).collect()}
    assert found == {i: family for i, (family, _) in enumerate(notices) if family}


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert find_licences(docs, fit_licences(docs)).count() == 0


def test_the_model_learns_from_every_paragraph(spark):
    # Made-up lines: by the order of their hashes, those about software come last.
    lines = lambda words, side: spark.range(24_000).select(F.concat(F.lit(words), "id").alias("text")).where(f"xxhash64(text) {side} 0")
    docs = lines("quiet mill ", "<").union(lines("software mill ", ">")).select(F.lit(1).alias("doc_id"), "text")
    ordinary = _ordinary_paragraphs(docs.union(docs), "text")
    assert ordinary.agg(F.sum("_count")).first()[0] == docs.count()
    telling = fit_licences(docs).telling_words
    assert "software" not in telling and "warranties" in telling
