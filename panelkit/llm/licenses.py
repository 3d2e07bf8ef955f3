"""Licence notices in files, found by a positional index of rare licence words."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.common import WORDS, lower_ascii

# Short names of licences: every place where all their words stand in a row counts.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
# Passages of well-known notices: label, passage, and the phrase in it that must be whole.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "hereby granted free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("apache", "licensed under the apache license version 2 0", "apache license version 2"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    ("lgpl", "gnu lesser general public license", "lesser general public license"),
    ("agpl", "gnu affero general public license", "affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", "copy modify and or distribute"),
    ("unlicense", "free and unencumbered software released into the public domain", "unencumbered software released"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
]
INDEXED = 4


def _offsets(words: list[str], phrase: list[str]) -> range:
    at = next(i for i in range(len(words)) if words[i:i + len(phrase)] == phrase)
    return range(at, at + len(phrase))


def scan_licenses(files: DataFrame, text: str = "text", row_id: str = "doc_id") -> DataFrame:
    """Find the licences that files name or quote.

    One pass counts in how many files each licence word occurs. The INDEXED rarest words of a
    passage are its postings: in a second pass the places of these words in a file, each less
    its offset in the passage, are intersected, and the words of the key phrase must stand there
    too. Short names have all their words checked. Returns the id, n_words, ``places`` (word
    numbers where a short name starts, one array for each of PHRASES), base_labels, labels
    (notices too; sorted) and score: the matching passage's summed inverse document frequency as
    a share of the highest of any passage, 0 without a match. Null and empty texts have no words
    and no labels. Nothing is shuffled but one count for each licence word and task; other columns are ignored.
    """
    passages = [(label, p.split(), p.split()) for label, p in PHRASES] + [(label, p.split(), k.split()) for label, p, k in NOTICES]
    vocabulary = sorted({w for _, p, _ in passages for w in p})
    found = F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORDS), F.lit(0))
    n_files = files.count()
    seen = (files.select(F.explode(F.array_intersect(found, F.array(*map(F.lit, vocabulary)))).alias("word"))
            .groupBy("word").count().collect())
    counts = {r["word"]: r["count"] for r in seen}
    idf = {w: math.log((n_files + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}
    specific = [sum(idf[w] for w in p) for _, p, _ in passages]

    wanted = []
    for _, words, phrase in passages:
        rare = sorted(range(len(words)), key=lambda i: (-idf[words[i]], i))
        wanted.append([(words[i], i) for i in [*rare[:INDEXED], *(i for i in _offsets(words, phrase) if i not in rare[:INDEXED])]])
    looked_up = sorted({w for places in wanted for w, _ in places})

    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(looked_up), F.struct(i.alias("at"), w.alias("word")))),
                    lambda h: h.isNotNull())
    rows = files.select(F.col(row_id).alias("doc_id"), found.alias("words")).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), hits.alias("hits"))

    def places(word):
        return F.transform(F.filter("hits", lambda h: h["word"] == word), lambda h: h["at"])

    of_word = F.map_from_arrays(F.array(*map(F.lit, looked_up)), F.array(*map(places, looked_up)))
    rows = rows.withColumn("at", F.when(F.size("hits") > 1, of_word))

    def shifted(word, offset):
        return F.transform(F.col("at")[word], lambda p: p - offset)

    def starts(postings):
        return F.coalesce(reduce(F.array_intersect, [shifted(*x) for x in postings]), F.array().cast("array<int>"))

    rows = rows.select("doc_id", "n_words", F.array(*[starts(p) for p in wanted]).alias("starts"))
    labels = lambda n: F.array_join(F.array_sort(F.array_distinct(F.filter(F.array(*[
        F.when(F.size(F.col("starts")[i]) > 0, F.lit(passages[i][0])) for i in range(n)]), lambda x: x.isNotNull()))), ",")
    best = F.greatest(F.lit(0.0), *[F.when(F.size(F.col("starts")[i]) > 0, F.lit(s / max(max(specific), 1e-9)))
                                    for i, s in enumerate(specific)])
    return rows.select("doc_id", "n_words", F.slice("starts", 1, len(PHRASES)).alias("places"),
                       labels(len(PHRASES)).alias("base_labels"), labels(len(passages)).alias("labels"), best.alias("score"))
