"""License scans: an exact set-similarity join between text blocks and license templates."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Runs of ASCII letters, digits and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BLOCK_WORDS = 64


@dataclass(frozen=True)
class Template:
    """Words of a license text. A phrase must stand word for word, a notice be contained to the threshold.

    ``mark`` is a pattern of what tells a notice from those of similar licenses. It must be found in the
    words, which stand between single spaces; a dot follows the last word of a text.
    """

    label: str
    text: str
    phrase: bool = False
    mark: str = ""

    @property
    def words(self) -> list[str]:
        return self.text.split()

    def needed(self, threshold: float) -> int:
        distinct = len(set(self.words))
        return distinct if self.phrase else math.ceil(threshold * distinct)


PHRASES = (
    Template("mit", "under the mit license", True),
    Template("apache-2", "apache license version 2", True),
    Template("cc-by-nc", "cc by nc", True),
)
CC, NC, SA, ND = " creative commons attribution", " non ?commercial", " share ?alike ", r" no ?deriv\S* "
NO_VERSION = r"(?: (?!version )\S+){0,12}"
#: Opening words of well-known license notices.
NOTICES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", mark=" any person obtaining a copy "),
    Template("apache-2", "licensed under the apache license you may not use this file except in compliance with the license",
             mark=" apache license (?!version 1 |1 )"),
    Template("cc-by", "creative commons attribution license", mark=rf"{CC}(?!{NC} |{SA}|{ND}) \S+ "),
    Template("cc-by-sa", "creative commons attribution sharealike license", mark=CC + SA),
    Template("cc-by-nd", "creative commons attribution noderivatives license", mark=CC + ND),
    Template("cc-by-nc", "creative commons attribution noncommercial license", mark=rf"{CC}{NC}(?!{SA}|{ND}) \S+ "),
    Template("cc-by-nc-sa", "creative commons attribution noncommercial sharealike license", mark=CC + NC + SA),
    Template("cc-by-nc-nd", "creative commons attribution noncommercial noderivatives license", mark=CC + NC + ND),
    Template("gpl-2", "licensed under the gnu general public license version 2", mark=f" gnu general public license{NO_VERSION} version 2 "),
    Template("gpl-3", "licensed under the gnu general public license version 3", mark=f" gnu general public license{NO_VERSION} version 3 "),
    Template("lgpl-2.1", "licensed under the gnu lesser general public license version 2 1", mark=f" lesser general public license{NO_VERSION} version 2 1 "),
    Template("lgpl-3", "licensed under the gnu lesser general public license version 3", mark=f" lesser general public license{NO_VERSION} version 3 "),
    Template("agpl-3", "licensed under the gnu affero general public license version 3", mark=f" affero general public license{NO_VERSION} version 3 "),
    Template("mpl-2", "subject to the terms of the mozilla public license v 2 0", mark=" mozilla public license (v|version) 2 "),
    Template("mpl-2", "licensed under the mozilla public license version 2", mark=" mozilla public license (v|version) 2 "),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided",
             mark=" with or without fee is hereby granted provided "),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
)


def words_of(text_col: str) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(WORD), F.lit(0))


def frequency_order(words: DataFrame, vocabulary: list[str]) -> list[str]:
    """Template words from rarest to most frequent, by the number of documents that hold them."""
    counts = words.select(F.explode(F.array_intersect("words", F.lit(vocabulary))).alias("word")).groupBy("word").count().collect()
    known = {r["word"]: r["count"] for r in counts}
    return sorted(vocabulary, key=lambda word: (known.get(word, 0), word))


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, threshold: float = 0.8,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find license phrases and notices in whole texts.

    Columns: the id, n_words, n_base (places of phrases), first_word and last_word (their smallest and
    largest start, null if none), base_labels and labels (of phrases; of phrases and notices), score
    (the best containment, 0 if nothing is found).

    Texts are cut into blocks of words that overlap by the longest template. Words are ordered by their
    frequency over all texts. A block and a template can only match if they share one of the
    template's rarest words (prefix filter), the block holds enough template words (length filter) and
    enough of them are left after the first shared one (positional filter). The pairs that pass are
    compared exactly; phrases must also stand word for word, and notices show their mark. Only template words, whose number is a
    parameter, reach the driver.

    Null and empty texts have no words. Rows that repeat an id share one result over all of them.
    An empty table gives no rows; other columns are ignored.
    """
    words = docs.select(F.col(id_col).alias("id"), words_of(text_col).alias("words"))
    order = frequency_order(words, sorted({word for t in templates for word in t.words}))
    rank = {word: i for i, word in enumerate(order, 1)}
    overlap = max(len(t.words) for t in templates) - 1
    prefixes, rows = set(), []
    for i, t in enumerate(templates):
        ranks, needed = sorted({rank[word] for word in t.words}), t.needed(threshold)
        for place, r in enumerate(ranks[:len(ranks) - needed + 1]):
            prefixes.add(order[r - 1])
            rows.append((i, t.label, t.phrase, t.mark, t.words, ranks, needed, r, len(ranks) - place))
    table = docs.sparkSession.createDataFrame(
        rows, "template int, label string, phrase boolean, mark string, phrase_words array<string>, template_ranks array<int>, "
              "needed int, rank int, template_left int")

    rare = F.lit(sorted(prefixes))
    cut = F.transform(
        F.sequence(F.lit(0), F.size("words") - 1, F.lit(BLOCK_WORDS)),
        lambda i: F.struct(i.alias("first"), F.slice("words", i + 1, F.lit(BLOCK_WORDS + overlap)).alias("words")))
    blocks = (
        words.where(F.arrays_overlap("words", rare)).select("id", F.explode(cut).alias("block")).select("id", "block.*")
        .where(F.arrays_overlap("words", rare))
        .withColumn("ranks", F.array_sort(F.transform(
            F.array_intersect("words", F.lit(order)), lambda word: F.array_position(F.lit(order), word).cast("int"))))
    )
    pairs = (
        blocks.select("*", F.posexplode("ranks").alias("place", "rank"))
        .join(F.broadcast(table), "rank")  # a few rows per template
        .where((F.size("ranks") >= F.col("needed")) & (F.least(F.size("ranks") - F.col("place"), "template_left") >= F.col("needed")))
        .groupBy("id", "first", "template", "words")
        .agg(*[F.first(c).alias(c) for c in ("label", "phrase", "mark", "phrase_words", "template_ranks", "needed", "ranks")])
    )
    starts = F.filter(
        F.sequence(F.lit(0), F.least(F.size("words"), F.lit(BLOCK_WORDS)) - 1),
        lambda i: F.slice("words", i + 1, F.size("phrase_words")) == F.col("phrase_words"))
    ends_text = F.when(F.size("words") < BLOCK_WORDS + overlap, ". ").otherwise("")
    marked = F.regexp_like(F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "), ends_text), F.col("mark"))
    found = (
        pairs.withColumn("shared", F.size(F.array_intersect("ranks", "template_ranks"))).where("shared >= needed")
        .withColumn("starts", F.when(F.col("phrase"), starts))
        .where(F.when(F.col("phrase"), F.size("starts") > 0).otherwise(marked))
        .groupBy("id").agg(
            F.sum(F.when(F.col("phrase"), F.size("starts")).otherwise(0)).alias("n_base"),
            F.min(F.col("first") + F.array_min("starts")).cast("long").alias("first_word"),
            F.max(F.col("first") + F.array_max("starts")).cast("long").alias("last_word"),
            F.collect_set(F.when(F.col("phrase"), F.col("label"))).alias("base_labels"),
            F.collect_set("label").alias("labels"),
            F.max(F.col("shared") / F.size("template_ranks")).alias("score"))
        .withColumnRenamed("id", "found_id")
    )

    def joined(labels: str) -> Column:
        return F.coalesce(F.array_join(F.array_sort(labels), ","), F.lit("")).alias(labels)

    sizes = docs.select(F.col(id_col).alias("id"), F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    return sizes.join(found, F.col("id").eqNullSafe(F.col("found_id")), "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("n_base", F.lit(0)).alias("n_base"), "first_word", "last_word",
        joined("base_labels"), joined("labels"), F.coalesce("score", F.lit(0.0)).alias("score"))
