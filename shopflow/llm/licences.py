"""Finding licence statements in documents and naming their licence family."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.session import materialize

# Usual wordings by licence family. They are both the positive training texts and the templates that confirm a prediction.
TEMPLATES = {
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License.",
        "Released under the AGPL, version 3 or later.",
        "SPDX-License-Identifier: AGPL-3.0",
        "SPDX-License-Identifier: AGPL-3.0-or-later",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "This project is distributed under the Apache 2.0 license.",
        "Apache License Version 2.0, January 2004",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "This software is released under the 3-clause BSD license.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "SPDX-License-Identifier: BSD-2-Clause",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc-by": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY 4.0.",
        "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.",
        "Released under the GPL, version 2 or later.",
        "SPDX-License-Identifier: GPL-2.0",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 3.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License.",
        "Released under the LGPL, version 2.1 or later.",
        "SPDX-License-Identifier: LGPL-2.1",
        "SPDX-License-Identifier: LGPL-3.0-or-later",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
        "Licensed under the MIT license.",
        "The MIT License (MIT)",
        "MIT License",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "reserved": ["All rights reserved.", "Copyright, all rights reserved."],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "SPDX-License-Identifier: Unlicense",
    ],
}
UNKNOWN = "unknown"
FEATURES = 1 << 12
# Corpus paragraphs that teach the unknown class.
MAX_NEGATIVES = 4_000
# Share of ordinary paragraphs that may pass the threshold before templates are compared, and how finely it is found.
FALSE_SHARE, PERCENTILE_STEPS = 0.001, 100_000
# Characters from which a word pair of a template tells a licence from ordinary text; "under the" has fewer.
TELLING_LENGTH = 10
# Words around a statement that training adds, since paragraphs hold more than the statement.
PADDING = 6
# Share of a template's word pairs that a paragraph must hold, and below which it counts as ordinary text.
MIN_OVERLAP, ORDINARY_OVERLAP = 0.75, 0.5
RIDGE = 0.001


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits; dots and hyphens inside them stay."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def grams_of(words: Column) -> Column:
    """The distinct words and pairs of neighbouring words."""
    pairs = F.transform(F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat(F.get(words, i), F.lit(" "), w))
    return F.array_distinct(F.concat(words, pairs))


def paragraphs(documents: DataFrame) -> DataFrame:
    """``row, doc_id, at, span, line, words`` of lines and whole paragraphs that could match a template.

    That takes one of its anchor words. A paragraph is a run of ``span``
    neighbouring lines that are not blank; ``at`` is its first.
    """
    def anchored(text: str) -> Column:
        return reduce(Column.__or__, [F.contains(F.lower(text), F.lit(a)) for a in anchors()])

    def blank(at: Column) -> Column:
        return F.coalesce(F.get("lines", at), F.lit("")).rlike(r"^\s*$")

    split = documents.where(anchored("text")).select(F.monotonically_increasing_id().alias("row"), "doc_id", F.explode(F.array(F.split("text", "\n"))).alias("lines"))
    places = F.filter(F.sequence(F.lit(0), F.size("lines") - 1), lambda at: ~blank(at))
    bounds = split.select("*", F.explode(F.array(places)).alias("places")).select(
        "row", "doc_id", "lines", F.filter("places", lambda at: blank(at - 1)).alias("first"), F.filter("places", lambda at: blank(at + 1)).alias("last"))
    whole = F.filter(F.zip_with("first", "last", lambda a, b: F.struct(a.alias("at"), (b - a + 1).alias("span"))), lambda p: p["span"] > 1)
    single = F.transform("lines", lambda line, at: F.struct(at.alias("at"), F.lit(1).alias("span"), line.alias("line")))
    joined = F.transform(whole, lambda p: F.struct(
        p["at"].alias("at"), p["span"].alias("span"), F.array_join(F.slice("lines", p["at"] + 1, p["span"]), "\n").alias("line")))
    lines = bounds.select("row", "doc_id", F.inline(F.concat(single, joined))).where(anchored("line"))
    # The generator keeps the word list from being worked out again by each use.
    return lines.select("row", "doc_id", "at", "span", "line", F.explode(F.array(words_of(F.col("line")))).alias("words")).where(F.size("words") > 0)


def anchors() -> list[str]:
    """Words of which a paragraph must hold one to share enough word pairs with any template.

    Per template, longest first, as many words as it takes to touch more pairs
    than a paragraph may miss.
    """
    found = set()
    for text in (t for texts in TEMPLATES.values() for t in texts):
        words = re.findall(r"[^\W_]+(?:[.-][^\W_]+)*", text.lower())
        pairs, missed = set(zip(words, words[1:])), set()
        for word in sorted(set(words), key=lambda w: (w not in found, -len(w), w)):
            if len(missed) > (1 - MIN_OVERLAP) * len(pairs):
                break
            found.add(word)
            missed |= {p for p in pairs if word in p}
    return sorted(found)


def _templates(spark: SparkSession) -> DataFrame:
    rows = [(family, text) for family, texts in TEMPLATES.items() for text in texts]
    return spark.createDataFrame(rows, "family string, template string").withColumn("words", words_of(F.col("template")))


def scan_licences(documents: DataFrame, max_negatives: int = MAX_NEGATIVES) -> DataFrame:
    """``doc_id, at, line, family, probability, overlap`` of every licence statement.

    A logistic regression over hashed words and word pairs, of which only
    those of the templates count, gives each paragraph a family or
    ``unknown``. It learns from the templates, alone and set between corpus
    words, and from at most ``max_negatives`` corpus paragraphs without a
    telling word pair of any template. Predictions are confirmed by
    comparison: a paragraph must hold ``MIN_OVERLAP`` of the word pairs of one
    of the family's templates. Those that hold less than ``ORDINARY_OVERLAP``
    are ordinary text, and the threshold is set so that at most
    ``FALSE_SHARE`` of them, over all documents, lie above it.
    Statements that run over several lines are found in the whole paragraph;
    ``at`` is then its first line and ``line`` all of it. Null and empty texts
    have no paragraphs; repeated rows return repeated rows.
    """
    spark = documents.sparkSession
    templates = _templates(spark)
    known = sorted(templates.select(F.explode(grams_of(F.col("words"))).alias("g")).agg(F.collect_set("g")).first()[0])
    telling = F.array(*[F.lit(g) for g in known if " " in g and len(g) >= TELLING_LENGTH])

    def seen(words: Column) -> Column:
        return F.array_intersect(grams_of(words), F.array(*[F.lit(g) for g in known]))

    # Lines of about as many documents as needed leave their tasks, however many there are.
    share = min(1.0, 2 * max_negatives / max(documents.count(), 1))
    drawn = documents.where((F.pmod(F.xxhash64("doc_id"), F.lit(1 << 31)) <= int(share * (1 << 31))) & F.col("text").isNotNull())
    lines = drawn.select("doc_id", F.split("text", "\n").alias("lines"))
    one = F.get("lines", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.size("lines")).cast("int"))
    words = lines.select("doc_id", F.explode(F.array(words_of(one))).alias("words"))
    plain = words.select("doc_id", F.slice("words", 1, PADDING).alias("before"), seen(F.col("words")).alias("grams")).where(~F.arrays_overlap("grams", telling))
    plain = materialize(plain.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_negatives), "paragraphs")

    families = [UNKNOWN, *sorted(TEMPLATES)]
    number = F.array_position(F.array(*[F.lit(f) for f in families]), F.col("family")) - 1
    around = plain.orderBy("doc_id").limit(40).select("before")
    set_in = templates.join(F.broadcast(around.withColumn("family2", F.explode(F.array(*[F.lit(f) for f in TEMPLATES])))), F.col("family") == F.col("family2"))
    positive = templates.select("family", "words").union(set_in.select("family", F.concat("before", "words"))).union(
        set_in.select("family", F.concat("before", "words", "before")))
    taught = positive.select(number.cast("double").alias("y"), seen(F.col("words")).alias("grams")).union(plain.select(F.lit(0.0), "grams"))
    hashing = HashingTF(inputCol="grams", outputCol="x", numFeatures=FEATURES, binary=True)
    # The written rows are bounded, so one task reads them; more would only slow the many short training steps.
    rows = hashing.transform(materialize(taught, "licence_training").coalesce(1))
    model = LogisticRegression(featuresCol="x", labelCol="y", family="multinomial", regParam=RIDGE, maxIter=30, standardization=False).fit(rows)

    found = paragraphs(documents).select("row", "doc_id", "at", "span", "line", F.explode(F.array(seen(F.col("words")))).alias("grams"))
    scored = model.transform(hashing.transform(found))
    chances = F.slice(vector_to_array("probability"), 2, len(families) - 1)
    scored = scored.withColumn("chances", chances).withColumn("probability", F.array_max("chances")).withColumn(
        "family", F.get(F.array(*[F.lit(f) for f in families[1:]]), F.array_position("chances", F.col("probability")).cast("int") - 1))
    pairs_of = templates.select("family", F.filter(grams_of(F.col("words")), lambda g: g.contains(" ")).alias("pairs"))
    wordings = F.broadcast(pairs_of.groupBy("family").agg(F.collect_list("pairs").alias("wordings")))
    overlap = F.array_max(F.transform("wordings", lambda p: F.size(F.array_intersect(p, F.col("grams"))) / F.size(p)))
    compared = scored.join(wordings, "family").withColumn("overlap", overlap).where(~F.col("overlap").between(ORDINARY_OVERLAP, MIN_OVERLAP - 1e-9))
    # Only the text of statements is needed again.
    line = F.when(F.col("overlap") >= MIN_OVERLAP, F.col("line")).alias("line")
    compared = materialize(compared.select("row", "doc_id", "at", "span", line, "family", "probability", "overlap"), "licence_scores")
    others = compared.where("line is null").agg(F.percentile_approx("probability", 1 - FALSE_SHARE, PERCENTILE_STEPS))
    stated = compared.where(F.col("line").isNotNull() & (F.col("probability") > (others.first()[0] or 0.0)))
    # A paragraph adds nothing where one of its lines states the same licence alone.
    alone = stated.where("span = 1").select(F.col("row").alias("_row"), F.col("family").alias("_family"), F.col("at").alias("_at"))
    inside = (F.col("row") == F.col("_row")) & (F.col("family") == F.col("_family")) & F.col("_at").between(F.col("at"), F.col("at") + F.col("span") - 1)
    return stated.join(alone, inside & (F.col("span") > 1), "left_anti").select("doc_id", "at", "line", "family", "probability", "overlap")
