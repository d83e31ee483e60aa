"""Find licence notices in texts and name their family.

A logistic regression over words and word pairs tells sentences apart: notices of
each known family, notices of other licences, and ordinary sentences, among them
some that speak of licences of another kind.  It learns from the usual notices, cut
short in many ways, from the licences' names in the usual wordings, and from
every sentence of the corpus that is unlike them.  How sure it must be is set on all
these sentences, too.  A notice that it finds also has to share its wording with a
known one of that class and, in a known family, a word that no other class uses.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.session import cut_lineage

# The usual notices of each licence family.
NOTICES = {
    "All-Rights-Reserved": [
        "All rights reserved.",
        "No part of this publication may be reproduced, distributed or transmitted in any form or by any means without the prior written permission of the publisher",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "GPL": [
        "This program is licensed under the GNU General Public License, version 3 or later.",
        "You can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
}
FAMILIES = sorted(NOTICES)
#: Class of notices that belong to none of the known families.
UNKNOWN = "unknown"
CLASSES = [*FAMILIES, UNKNOWN]
#: Stands for any name; its own spelling teaches nothing.
ANY = "anyname"
#: What the licences of each class are called.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache-2.0", "Apache 2.0 license"],
    "BSD": ["BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause", "BSD license"],
    "CC-BY": ["CC BY 4.0", "CC-BY-4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL": ["GNU General Public License, version 3", "GNU GPL", "GPL-3.0", "GPLv3"],
    "MIT": ["MIT License", "MIT"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "MPL-2.0", "MPL 2.0"],
    UNKNOWN: [
        "Eclipse Public License, Version 2.0", "ISC License", "zlib License", "Boost Software License 1.0", "Artistic License 2.0", "European Union Public Licence",
        "CC BY-ND 4.0", "CC0 1.0 Universal", "SIL Open Font License", "Unlicense", f"{ANY} License", f"{ANY} Public License, version 1.0", f"{ANY} licence", ANY,
    ],
}
#: How a notice names its licence.
WORDINGS = [
    "Licensed under {}", "Licensed under the {}", "This work is licensed under the {}", "This software is licensed under a {}", "This software is {} licensed",
    "Released under the {}", "This program is released under {}", "Distributed under {}", "Distributed under the terms of the {}", "Published under the {}",
    "This file is subject to the terms of the {}", "Available under the {}", "This is free software under the {}", "SPDX-License-Identifier: {}",
    "Sous licence {}", "Bajo la licencia {}", "Lizenziert unter {}",
]
#: Other notices of unknown licences.
OTHER_NOTICES = ["CC0 1.0 Universal", "Released into the public domain", "This work has been dedicated to the public domain", "Permission is granted to copy and distribute this document"]
#: Sentences that speak of licences, permission or release but are no notices.
ORDINARY = [
    "She renewed her driving licence last week.", "You need a driving licence to rent a car.", "Your driving licence may be taken away.", "The restaurant lost its licence to sell alcohol.",
    "A fishing licence is required here.", "The driver was stopped without a licence.", "The patient was released from hospital under a new rule.", "He was released under strict conditions.",
    "The suspects were released under investigation.", "The album was released under a new label.", "They were released on a special permit.", "The bank was granted a special licence.",
    "The pilot holds a special licence.", "Parking is subject to the terms of your permit.", "Travel is subject to the terms of your ticket.", "Your stay is subject to the terms of your visa.",
    "The sale is subject to the terms of the contract.", "Licensed taxis wait under the bridge.", "Food was distributed under the trees.",
    "Permission was granted to build the house.", "The rights of workers were discussed.", "All seats are reserved.", "The book was published under a false name.",
]
#: What all sentences of the corpus weigh together in training, at most; a sentence of this module weighs 1.
CORPUS_WEIGHT = 2000.0
#: Share of the corpus's ordinary sentences that may be taken for a notice.
MISTAKEN = 0.001
#: Steps between 0 and 1 in which that share is counted.
STEPS = 10_000
#: Share of a known notice's word pairs that a found one must have.
OVERLAP = 0.5


def _terms(sentences: DataFrame) -> DataFrame:
    """Add the sentence's ``words``, word ``pairs`` and ``terms``, which are both."""
    words = F.filter(F.split(F.lower("sentence"), r"[^\p{L}\p{N}.\-]+|\.(?=\s|$)"), lambda w: w != "")
    paired = NGram(n=2, inputCol="words", outputCol="pairs").transform(sentences.withColumn("words", words))
    return paired.withColumn("terms", F.concat("words", "pairs"))


def _rows(spark: SparkSession, sentences: list[tuple[int, str]]) -> DataFrame:
    return spark.range(0, 1, 1, 1).select(F.inline(F.array(*[F.struct(F.lit(float(k)).alias("label"), F.lit(s).alias("sentence")) for k, s in sentences])))


def _notices(spark: SparkSession) -> DataFrame:
    """The usual notices of the known families."""
    return _rows(spark, [(CLASSES.index(f), n) for f in FAMILIES for n in NOTICES[f]])


def _named(spark: SparkSession) -> DataFrame:
    """Every licence name in every wording, and the other notices of unknown licences."""
    names = _rows(spark, [(CLASSES.index(c), n) for c, names in NAMES.items() for n in names]).withColumnRenamed("sentence", "name")
    worded = names.select("label", F.explode(F.array(*map(F.lit, WORDINGS))).alias("wording"), "name")
    return worded.select("label", F.replace("wording", F.lit("{}"), "name").alias("sentence")).union(_rows(spark, [(CLASSES.index(UNKNOWN), n) for n in OTHER_NOTICES]))


def _known(notices: DataFrame) -> DataFrame:
    """For each class the word ``pairs`` of its notices, and the terms that no other class has (``own``)."""
    used = notices.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.min("label").alias("label"), F.max("label").alias("last"))
    own = used.where("label = last").groupBy("label").agg(F.collect_list("term").alias("own"))
    return notices.groupBy("label").agg(F.collect_list("pairs").alias("known")).join(own, "label")


def known_pairs(known: DataFrame) -> list[str]:
    """Every word pair of the known notices."""
    return [r[0] for r in known.select(F.explode(F.flatten("known"))).distinct().collect()]


def _overlap() -> Column:
    """The largest share of a known notice's pairs that a sentence has; a single pair is nothing."""
    shared = lambda pairs: F.size(F.array_intersect(pairs, "pairs"))
    return F.array_max(F.transform("known", lambda pairs: F.when(shared(pairs) > 1, shared(pairs) / F.size(pairs)).otherwise(0.0)))


def sentences_of(docs: DataFrame, text: str) -> DataFrame:
    """A row for each sentence or line that has a letter in it."""
    return docs.withColumn("sentence", F.explode(F.split(text, r"[\r\n]+|(?<=[.!?])\s+(?=\p{Lu})"))).where(F.col("sentence").rlike(r"\p{L}"))


def _like_notices(pairs: str, known: list[str]) -> Column:
    """Whether a sentence shares two word pairs with known notices; no other can pass for one of them."""
    return F.size(F.array_distinct(F.filter(pairs, lambda p: p.isin(known)))) > 1


def ordinary_sentences(docs: DataFrame, text_column: str, vocabulary: list[str], known: list[str]) -> DataFrame:
    """All sentences of the corpus that are unlike known notices, summed up by what the classifier sees of them: ``terms`` and their number ``n``."""
    sentences = _terms(sentences_of(docs.select(F.col(text_column).alias("text")), "text").select("sentence"))
    seen = F.sort_array(F.array_distinct(F.filter("terms", lambda t: t.isin(vocabulary))))
    # Written down first, so that the filter sees each group once and not each sentence.
    return cut_lineage(sentences.groupBy(seen.alias("terms")).agg(F.count("*").alias("n"))).where(~_like_notices("terms", known))


def _least_chance(scored: DataFrame, sentences: int) -> float:
    """The chance that only ``MISTAKEN`` of the ordinary sentences exceed, but 0.5 at least."""
    steps = scored.where("best > 0.5").groupBy(F.ceil(F.col("best") * STEPS).alias("step")).agg(F.sum("n").alias("n")).orderBy(F.desc("step"))
    above = 0
    for step, n in steps.collect():
        above += n
        if above > MISTAKEN * sentences:
            return step / STEPS
    return 0.5


def fit_notices(docs: DataFrame, text_column: str = "text") -> tuple[CountVectorizerModel, LogisticRegressionModel, float, DataFrame]:
    """The features, the classifier, the chance from which a class counts as found, and the known notices by class.

    Features are the words and word pairs of the sentences in this module, so
    scoring a sentence costs little.  Any other word says nothing about a licence,
    and sentences of the corpus that differ only in such words are one weighted row.
    """
    spark = docs.sparkSession
    taught = lambda sentences: _terms(sentences).withColumn("terms", F.filter("terms", lambda t: ~t.contains(ANY)))
    notices = taught(_notices(spark).union(_named(spark)))
    length = F.size(F.split("sentence", " "))
    least = F.greatest(F.lit(3), F.ceil(0.6 * length).cast("int"))
    cut = _notices(spark).select("label", F.split("sentence", " ").alias("w"), F.explode(F.sequence(least, length)).alias("n"))
    cut = cut.select("label", F.explode(F.array(F.slice("w", 1, F.col("n")), F.slice("w", F.size("w") - F.col("n") + 1, F.col("n")))).alias("part")).select("label", F.array_join("part", " ").alias("sentence"))

    ordinary = taught(_rows(spark, [(len(CLASSES), s) for s in ORDINARY]))
    features = CountVectorizer(binary=True, inputCol="terms", outputCol="features").fit(notices.select("terms").union(ordinary.select("terms")))
    known = _known(notices)
    own = taught(cut).select("label", "terms").union(notices.select("label", "terms")).union(ordinary.select("label", "terms"))
    others = ordinary_sentences(docs, text_column, features.vocabulary, known_pairs(known))
    sentences = others.agg(F.sum("n")).first()[0] or 0
    weight = F.col("n") * min(1.0, CORPUS_WEIGHT / max(sentences, 1))
    # The module's own sentences are few, and each training step has a task for every partition.
    rows = own.withColumn("weight", F.lit(1.0)).coalesce(1).union(others.select(F.lit(float(len(CLASSES))), "terms", weight))
    model = LogisticRegression(maxIter=50, regParam=1e-3, family="multinomial", weightCol="weight").fit(features.transform(rows))
    # Only the chances are read.
    model = model.setRawPredictionCol("").setPredictionCol("")
    best = F.array_max(F.slice(vector_to_array("probability"), 1, len(CLASSES)))
    return features, model, _least_chance(model.transform(features.transform(others)).select("n", best.alias("best")), sentences), known


def find_notices(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The licence notices of each text: the given columns without the text, and ``family``, ``notice``, ``chance`` and ``overlap``.

    A notice of no known family has the family ``unknown``.  A text without a
    notice, empty or null has no row; one with several has a row for each, in
    whole repeated rows too.
    """
    features, model, least, known = fit_notices(docs, text_column)
    rest = [c for c in docs.columns if c not in (text_column, "family", "notice", "chance", "overlap")]
    rows = docs.select(F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in rest]).alias("row"), F.col(text_column).alias("text"))
    likely = _terms(sentences_of(rows, "text").select("row", "sentence")).where(_like_notices("pairs", known_pairs(known)))
    scored = model.transform(features.transform(likely))
    # Out of a generator, so that the filter below doesn't score every sentence a second time.
    chances = F.struct(F.slice(vector_to_array("probability"), 1, len(CLASSES)).alias("chances"))
    found = scored.select("row", "sentence", F.inline(F.array(chances))).withColumn("chance", F.array_max("chances")).where(F.col("chance") >= least)
    found = _terms(found).withColumn("label", (F.array_position("chances", F.col("chance")) - 1).cast("double"))

    found = found.join(F.broadcast(known), "label").withColumn("overlap", _overlap())
    family = F.element_at(F.array(*map(F.lit, CLASSES)), F.col("label").cast("int") + 1)
    confirmed = (F.col("overlap") >= OVERLAP) & ((family == UNKNOWN) | F.arrays_overlap("own", "terms"))
    return found.where(confirmed).select(*[F.col("row").getField(c).alias(c) for c in rest], family.alias("family"), F.col("sentence").alias("notice"), "chance", "overlap")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All licence notices in the documents."""
    return find_notices(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
