"""Find licence notices in text.

Every licence template is indexed by its rarest words and their positions.
A document's occurrences of those words vote for a template and the place
where it would begin; a template whose words line up there, and whose key
phrases stand in the document, is reported. Fixed licence names are found as
phrases besides. Everything is a column expression, so documents are read once
and nothing is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import ascii_lower, let
from marketlens.sources.tables import read_table


class Template(NamedTuple):
    label: str
    text: str
    phrases: tuple[str, ...]


#: Licence names that are a finding wherever their words stand in a row.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices as the licences' own texts word them, with phrases that none may lack. The phrases are
#: short: they only confirm what the index has found.
TEMPLATES = (
    Template("gpl-notice",
             "this program is free software you can redistribute it and or modify it under the "
             "terms of the gnu general public license as published by the free software foundation "
             "either version 3 of the license or at your option any later version",
             ("free software", "general public license")),
    Template("gpl-3.0", "licensed under the gnu general public license version 3", ("version 3",)),
    Template("apache-2.0", "licensed under the apache license version 2 0", ("version 2 0",)),
    Template("apache-notice",
             "you may not use this file except in compliance with the license you may obtain a copy of the "
             "license at http www apache org licenses license 2 0 unless required by applicable law or agreed to in writing "
             "software distributed under the license is distributed on an as is basis",
             ("in compliance with the license",)),
    Template("mit-grant",
             "permission is hereby granted free of charge to any person obtaining a copy of this "
             "software and associated documentation files the software to deal in the software without "
             "restriction including without limitation the rights to use copy modify merge publish "
             "distribute sublicense and or sell copies of the software",
             ("hereby granted",)),
    Template("mit-release", "released under the mit license", ("mit license",)),
    Template("isc-grant",
             "permission to use copy modify and or distribute this software for any purpose with or without "
             "fee is hereby granted provided that the above copyright notice and this permission notice "
             "appear in all copies",
             ("hereby granted",)),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0", ("by nc",)),
    Template("bsd",
             "redistribution and use in source and binary forms with or without modification are "
             "permitted provided that the following conditions are met redistributions of source code must "
             "retain the above copyright notice this list of conditions and the following disclaimer",
             ("source and binary forms",)),
    Template("mpl-2.0",
             "this source code form is subject to the terms of the mozilla public license v 2 0 if a copy of "
             "the mpl was not distributed with this file you can obtain one at http mozilla org mpl 2 0",
             ("mozilla public license",)),
    Template("all-rights-reserved", "all rights reserved", ("rights reserved",)),
)

#: Words of a template that its index entry holds, the rarest first.
INDEXED_WORDS = 8

#: Places of a template's start are kept apart by this factor in a vote's code.
_PLACES = 1 << 40


def rare_words(templates: tuple[Template, ...], size: int = INDEXED_WORDS) -> list[list[tuple[str, int]]]:
    """Per template, its ``size`` words of highest inverse document frequency with their positions.

    Frequencies are those among the templates; longer words win ties, as short
    ones are common outside licences. A word that a template repeats counts
    at its first position.
    """
    found_in = Counter(w for t in templates for w in set(t.text.split()))
    index = []
    for t in templates:
        words = t.text.split()
        ranked = sorted(set(words), key=lambda w: (
            -math.log(len(templates) / found_in[w]), -len(w), w))
        index.append(sorted((w, words.index(w)) for w in ranked[:size]))
    return index


def needed_words(template: Template, words: list[tuple[str, int]]) -> int:
    """How many indexed ``words`` must line up: half of them, and more than a key phrase has by itself."""
    held = max(sum(w in phrase.split() for w, _ in words) for phrase in template.phrases)
    return max((len(words) + 1) // 2, held + 1)


def _word_count(padded: Column) -> Column:
    """Words of a text in which every word stands between single blanks."""
    return F.length(padded) - F.length(F.replace(padded, F.lit(" "), F.lit(""))) - 1


def _best_alignment(votes: Column, number: int, size: int, needed: int) -> Column:
    """Largest share of a template's words that vote for one start; null below ``needed``."""
    own = F.filter(votes, lambda v: F.shiftright(v, _PLACES.bit_length() - 1) == number)

    def share(v: Column, n: int) -> Column:
        # Votes are sorted, so n equal ones stand n - 1 apart.
        aligned = F.transform(v, lambda x, j: F.coalesce(F.get(v, j + (n - 1)) == x, F.lit(False)))
        return F.when(F.array_contains(aligned, True), F.lit(n / size))

    return let(F.array_sort(own), lambda v: F.coalesce(*[
        share(v, n) for n in range(size, needed - 1, -1)]))


def scan_licenses(docs: DataFrame, text: str = "text", into: str = "licenses",
                  templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Add column ``into``: what licences the text in column ``text`` names or quotes.

    The struct holds ``n_words``; ``n_names`` (places of licence names) with the
    word positions ``first_word`` and ``last_word`` of the outermost ones, null
    without any; ``names`` and ``labels`` (the names' labels; those and the
    matched templates' labels), distinct and sorted; ``score``, the largest share
    of a matched template's indexed words that line up, 0 without a match.
    Words are runs of letters, digits and non-ASCII characters, compared without
    regard to the case of A-Z. A null text counts as empty. A column already
    named ``into`` is replaced; repeated rows and other columns stay.
    """
    index = rare_words(templates)
    low = ascii_lower(F.coalesce(F.col(text), F.lit("")))
    body = F.regexp_replace(low, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    padded = F.concat(F.lit(" "), F.trim(body), F.lit(" "))
    padded = F.when(padded == "  ", F.lit(" ")).otherwise(padded)

    def found(p: Column) -> Column:
        # Cutting before each name leaves pieces whose words count the positions.
        cuts = F.split(p, f" (?=(?:{'|'.join(NAMES)}) )")
        names = F.array_compact(F.array(*[
            F.when(F.contains(p, F.lit(f" {name} ")), F.lit(label)) for name, label in NAMES.items()]))
        n_names = F.size(cuts) - 1
        first = _word_count(F.concat(F.element_at(cuts, 1), F.lit(" ")))
        first = F.when(F.element_at(cuts, 1) == "", F.lit(0)).otherwise(first)
        last = _word_count(p) - _word_count(F.concat(F.lit(" "), F.element_at(cuts, -1)))
        matched = _matched(p)
        labels = F.array_sort(F.array_distinct(F.concat(names, F.transform(
            matched, lambda m: m["label"]))))
        return F.struct(
            _word_count(p).cast("long").alias("n_words"), n_names.cast("long").alias("n_names"),
            F.when(n_names > 0, first.cast("long")).alias("first_word"),
            F.when(n_names > 0, last.cast("long")).alias("last_word"),
            F.array_sort(F.array_distinct(names)).alias("names"), labels.alias("labels"),
            F.coalesce(F.array_max(F.transform(matched, lambda m: m["score"])), F.lit(0.0)).alias("score"))

    def _matched(p: Column) -> Column:
        postings: dict[str, list[int]] = {}
        for number, words in enumerate(index):
            for word, position in words:
                postings.setdefault(word, []).append(number * _PLACES - position)
        none = F.array().cast("array<struct<label:string,score:double>>")
        phrases = {phrase for t in templates for phrase in t.phrases}
        any_phrase = F.lit(False)
        for phrase in sorted(phrases):
            any_phrase = any_phrase | F.contains(p, F.lit(f" {phrase} "))

        def votes(words: Column) -> Column:
            def cast_by(word: str, places: list[int]) -> Column:
                at = F.array_compact(F.transform(words, lambda w, i: F.when(w == word, i.cast("long"))))
                return F.concat(*[F.transform(at, lambda i: i + F.lit(place + _PLACES // 2))
                                  for place in places])

            return F.concat(*[cast_by(word, places) for word, places in postings.items()])

        def verified(v: Column) -> Column:
            rows = []
            for number, (t, words) in enumerate(zip(templates, index)):
                share = _best_alignment(v, number, len(words), needed_words(t, words))
                holds = share.isNotNull()
                for phrase in t.phrases:
                    holds = holds & F.contains(p, F.lit(f" {phrase} "))
                rows.append(F.when(holds, F.struct(F.lit(t.label).alias("label"), share.alias("score"))))
            return F.array_compact(F.array(*rows))

        words = F.split(F.trim(p), " ")
        return F.when(any_phrase, let(words, lambda w: let(votes(w), verified))).otherwise(none)

    return docs.withColumn(into, let(padded, found))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the licence names and notices that its text holds."""
    docs = scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return docs.select(
        "doc_id", "licenses.n_words", F.col("licenses.n_names").alias("n_base"),
        "licenses.first_word", "licenses.last_word",
        F.array_join("licenses.names", ",").alias("base_labels"),
        F.array_join("licenses.labels", ",").alias("labels"), "licenses.score")
