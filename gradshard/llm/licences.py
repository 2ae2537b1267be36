"""Find licence notices in documents by comparing passages with licence templates.

A passage is a line or a run of consecutive lines, as notices are often wrapped.  Text is normalised
(lower case, letters and digits only) and compared by the Dice coefficient of
its distinct word bigrams.  For a coefficient of t or more the two sizes may
differ by a factor of (2 - t) / t at most; every template is therefore listed
under the passage sizes it can match, and an equi-join on the size picks the
candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradshard.sources.tables import read_table

#: Licence names as notices write them.
LICENCE_NAMES = {
    "AGPL-3.0": "the GNU Affero General Public License, version 3",
    "Apache-2.0": "the Apache License, Version 2.0",
    "Artistic-2.0": "the Artistic License 2.0",
    "BSD-2-Clause": "the BSD 2-Clause License",
    "BSD-3-Clause": "the BSD 3-Clause License",
    "BSL-1.0": "the Boost Software License, Version 1.0",
    "CC-BY-4.0": "CC BY 4.0",
    "CC-BY-NC-4.0": "CC BY-NC 4.0",
    "CC-BY-NC-ND-4.0": "CC BY-NC-ND 4.0",
    "CC-BY-NC-SA-4.0": "CC BY-NC-SA 4.0",
    "CC-BY-ND-4.0": "CC BY-ND 4.0",
    "CC-BY-SA-4.0": "CC BY-SA 4.0",
    "CC0-1.0": "CC0 1.0",
    "EPL-2.0": "the Eclipse Public License 2.0",
    "GPL-2.0": "the GNU General Public License, version 2",
    "GPL-3.0": "the GNU General Public License, version 3",
    "ISC": "the ISC License",
    "LGPL-2.1": "the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "the GNU Lesser General Public License, version 3",
    "MIT": "the MIT License",
    "MPL-2.0": "the Mozilla Public License, version 2.0",
    "Unlicense": "the Unlicense",
    "Zlib": "the zlib License",
}
#: Wordings of short notices.
NOTICES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
    "This software is released under {}.",
)
#: Paragraphs of licence texts and of the headers that they ask for.
PARAGRAPHS = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MIT", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
)


def templates(spark: SparkSession) -> DataFrame:
    """The built-in templates: (licence, template)."""
    short = [(k, form.format(name)) for k, name in LICENCE_NAMES.items() for form in NOTICES]
    return spark.createDataFrame([*short, *PARAGRAPHS], "licence string, template string")


def bigrams(text: Column) -> Column:
    """Hashes of the distinct word bigrams of a normalised text; empty below two words."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")

    def pairs(own: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(own) - 1)
        found = F.array_distinct(F.transform(starts, lambda i: F.xxhash64(F.slice(own, i, 2))))
        return F.when(F.size(own) >= 2, found).otherwise(F.array().cast("array<bigint>"))

    # as a lambda's argument the words are split once, not once for every bigram
    return F.transform(F.array(words), pairs)[0]


def passages(documents: DataFrame, vocabulary: list[int], most_words: int) -> DataFrame:
    """(doc_id, text_key, passage_no, n_lines, passage): every line, and the runs of lines that may hold a wrapped notice.

    passage_no is the number of the first line, from 1.  Runs have up to
    `most_words` bigrams, and as many lines after the first.  They start and end with a line that has about two fifths of its
    bigrams in the vocabulary: without a line of fewer, a run matches better.
    """

    def looked_up(line: Column) -> Column:
        def count(own: Column) -> Column:
            known = F.size(F.filter(own, lambda b: b.isin(vocabulary)))
            return F.struct(F.size(own).alias("n"), ((known >= 1) & (known >= F.size(own) * 0.4 - 1)).alias("edge"))

        return F.transform(F.array(bigrams(line)), count)[0]

    def passage(lines: Column, first: Column, count: Column) -> Column:
        return F.struct(first.alias("passage_no"), count.alias("n_lines"), F.array_join(F.slice(lines, first, count), "\n").alias("passage"))

    def runs(lines: Column, of: Column) -> Column:
        def from_line(i: Column) -> Column:
            short = lambda j: F.aggregate(F.slice(of, i, j - i + 1), F.lit(0), lambda total, line: total + line["n"]) <= most_words
            ends = F.filter(F.sequence(i + 1, F.least(F.size(of), i + most_words)), lambda j: F.get(of, j - 1)["edge"] & short(j))
            return F.transform(ends, lambda j: passage(lines, i, j - i + 1))

        starts = F.filter(F.sequence(F.lit(1), F.size(of)), lambda i: (i < F.size(of)) & F.get(of, i - 1)["edge"])
        return F.flatten(F.transform(starts, from_line))

    def both(lines: Column) -> Column:
        single = F.transform(F.sequence(F.lit(1), F.size(lines)), lambda i: passage(lines, i, F.lit(1)))
        # as lambda arguments, the lines and their counts are computed once
        return F.concat(single, F.transform(F.array(F.transform(lines, looked_up)), lambda of: runs(lines, of))[0])

    numbered = F.transform(F.array(F.split("text", r"\R")), both)[0]
    # the outer form keeps the optimiser from splitting every text once more to see whether it has lines
    return documents.where("text IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_key"), F.inline_outer(numbered))


def _best_runs(matches: DataFrame) -> DataFrame:
    """All matching lines, and the runs that match better than any other passage on each of their lines."""
    place = ["doc_id", "text_key", "passage_no", "n_lines"]
    rank = F.struct("dice", (-F.col("n_lines")).alias("shorter"), (-F.col("passage_no")).alias("earlier"))
    lines = matches.withColumn("rank", rank).withColumn("line", F.explode(F.expr("sequence(passage_no, passage_no + n_lines - 1)")))
    top = F.max("rank").over(Window.partitionBy("doc_id", "text_key", "line"))
    judged = lines.withColumn("top", top == F.col("rank")).groupBy(*place, "passage").agg(F.every("top").alias("top"), F.first("best").alias("best"))
    return judged.where("top OR n_lines = 1")


def scan_licences(documents: DataFrame, licence_texts: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Return the best-matching licence of every passage that resembles a template.

    documents: `doc_id`, `text`; licence_texts: `licence`, `template`; other
    columns are ignored.  Columns: doc_id, passage_no, passage, licence,
    template, dice; passage_no is the number of the passage's first line.  Of equal matches the first by licence and template is
    returned.  Null and empty texts, and passages of one word, match nothing;
    repeated rows of one doc_id give each passage number and wording once.

    `licence_texts` is a catalogue of texts that people wrote: its distinct
    bigrams become a constant of the query (the built-in one has about 800).
    """
    known = licence_texts.select("licence", "template", bigrams(F.col("template")).alias("known")).where("size(known) > 0")
    factor = (2 - threshold) / threshold
    by_size = known.withColumn(
        "n",
        F.explode(F.sequence(F.ceil(F.size("known") / F.lit(factor) - 1e-9).cast("int"), F.floor(F.size("known") * F.lit(factor) + 1e-9).cast("int"))),
    )
    vocabulary = [row[0] for row in known.select(F.explode("known")).distinct().collect()]

    longest = known.agg(F.max(F.size(F.split("template", r"\s+")))).first()[0] or 0
    most_words = int(longest * factor)

    def if_likely(own: Column) -> Column:
        # a match shares at least threshold / (2 - threshold) of a passage's bigrams with one template, so with all of them together
        shared = F.size(F.filter(own, lambda b: b.isin(vocabulary)))
        return F.when((F.size(own) > 0) & (shared >= F.size(own) / F.lit(factor) - 1e-9), own)

    # one expression, so that the filter computes the bigrams of a passage once
    likely = (
        passages(documents, vocabulary, most_words)
        .withColumn("own", F.transform(F.array(bigrams(F.col("passage"))), if_likely)[0])
        .where("own IS NOT NULL")
        .withColumn("n", F.size("own"))
    )
    dice = 2 * F.size(F.array_intersect("own", "known")) / (F.col("n") + F.size("known"))
    matched = likely.join(F.broadcast(by_size), "n").withColumn("dice", dice).where(F.col("dice") >= threshold - 1e-12)
    best = F.min_by(F.struct("licence", "template", "dice"), F.struct(-F.col("dice"), "licence", "template"))
    found = matched.groupBy("doc_id", "text_key", "passage_no", "n_lines", "passage").agg(best.alias("best")).withColumn("dice", F.col("best.dice"))
    return _best_runs(found).select("doc_id", "passage_no", "passage", "best.*").distinct()


def licence_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in the corpus, one row per matching passage."""
    return scan_licences(read_table(spark, root, "documents"), templates(spark))
