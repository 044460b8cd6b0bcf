"""Judge documents by how far their make-up is from that of written language.

Two histograms describe a text: its characters by class, and its most common
function words. The Jensen-Shannon distance to the reference of each language
tells prose from symbol noise, tables and shouting. Plain counts (words,
symbols, repeated lines and passages) stand beside the verdict.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.text import SPACE, column_or_null, let, split_words
from marketlens.sources.tables import read_table


class Language(NamedTuple):
    """Shares, in percent, that are typical of a language's prose."""
    characters: dict[str, float]
    words: dict[str, float]


#: Character classes and their patterns; what is in none counts as "small" letters.
CLASSES = {
    "capital": r"\p{Lu}",
    "digit": r"\p{Nd}",
    "space": r"\s",
    "stop": r"""[.,;:!?'"()\-]""",
    "symbol": r"[#*$%&|<>=+_/\\@~^{}\[\]`]",
}

#: Telephone, card and network numbers, and keys: a single one outweighs the letters of a short text.
NUMBERS = "|".join([
    r"(?:\+\d{1,3}[ .-]?)?\(?\b\d{2,4}\)?[ .-]\d{3,4}[ .-]\d{3,4}(?:[ .-]\d{4})?\b",
    r"\b\d{1,3}(?:\.\d{1,3}){3}\b",
    r"\b\d{7,}\b",
    r"\b(?=[A-Za-z]{0,40}\d)[0-9A-Za-z]{16,}\b",
])

_LETTERS = {"small": 79.4, "capital": 2.0, "digit": 0.4, "space": 16.0, "stop": 2.2, "symbol": 0.0}

#: Shares of character classes and of the commonest words in each language.
LANGUAGES = {
    "en": Language(_LETTERS, {"the": 5.5, "of": 3.0, "and": 2.6, "to": 2.2, "a": 2.0, "in": 1.9,
                              "is": 1.1, "that": 1.0}),
    "de": Language(_LETTERS, {"der": 3.5, "die": 3.3, "und": 2.6, "in": 1.8, "den": 1.2,
                              "von": 1.0, "zu": 1.0, "das": 1.0}),
    "fr": Language(_LETTERS, {"de": 4.8, "la": 2.8, "le": 2.2, "et": 2.0, "les": 1.9,
                              "des": 1.6, "en": 1.2, "que": 1.0}),
    "es": Language(_LETTERS, {"de": 5.0, "la": 3.8, "que": 2.8, "el": 2.6, "en": 2.5,
                              "y": 2.3, "los": 1.6, "se": 1.1}),
}


class Rules(NamedTuple):
    """Limits of the verdict; a limit of a distance applies from a minimum length on."""
    min_words: int = 10
    max_repeated_percent: int = 20
    window: int = 5
    character_distance: float = 0.18
    min_characters: int = 100
    word_distance: float = 0.285
    min_words_for_distance: int = 100


def js_distance(counts: Column, shares: list[float]) -> Column:
    """Jensen-Shannon distance (base 2, from 0 to 1) of a histogram to fixed shares.

    A histogram without any count has distance null.
    """
    def plogp(x: Column) -> Column:
        return F.when(x > 0, x * F.log2(x)).otherwise(0.0)

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    whole = sum(shares)
    reference = [s / whole for s in shares]
    known = sum(q * math.log2(q) for q in reference if q > 0)
    q = F.array(*map(F.lit, reference))

    def distance(p: Column) -> Column:
        mixed = total(F.zip_with(p, q, lambda a, b: plogp((a + b) / 2)))
        return F.sqrt(F.greatest(F.lit(0.0), (total(F.transform(p, plogp)) + known) / 2 - mixed))

    size = total(counts)
    return F.when(size > 0, let(F.transform(counts, lambda c: c / size), distance))


def _repeated_words(words: Column, window: int) -> Column:
    """Words that lie in a run of ``window`` words which the text holds twice or more."""
    def covered(runs: Column) -> Column:
        order = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(order, lambda s: F.array_compact(F.transform(s, lambda e, j: F.when(
            (F.get(s, j - 1)["h"] == e["h"]) | (F.get(s, j + 1)["h"] == e["h"]), e["i"]))))
        return let(F.sort_array(twice), lambda at: F.aggregate(
            F.transform(at, lambda i, j: F.least(F.lit(window), F.coalesce(
                F.get(at, j + 1) - i, F.lit(window)))),
            F.lit(0), lambda a, n: a + n))

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    runs = let(hashes, lambda h: F.transform(
        F.slice(h, 1, F.greatest(F.size(h) - (window - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, window)])))
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), F.lit(0)).otherwise(covered(r)))


def _without_numbers(text: Column) -> Column:
    """``text`` without its long numbers and keys, unless they are most of it."""
    rest = F.regexp_replace(text, NUMBERS, "")
    return F.when(text.rlike("[0-9]"), let(rest, lambda r: F.when(
        2 * F.length(r) >= F.length(text), r).otherwise(text))).otherwise(text)


def _character_counts(text: Column) -> Column:
    counts = [F.regexp_count(text, F.lit(p)).cast("double") for p in CLASSES.values()]
    small = F.length(text).cast("double")
    for c in counts:
        small = small - c
    return F.array(small, *counts)


def _word_counts(text: Column, n_words: Column, vocabulary: list[str]) -> Column:
    """Counts of each vocabulary word standing between white space, then of all other words."""
    found = F.regexp_extract_all(
        text, F.lit(rf"(?i)(?<![^{SPACE}])(?:{'|'.join(vocabulary)})(?![^{SPACE}])"), F.lit(0))
    known = F.array(*map(F.lit, vocabulary))
    return let(F.transform(found, lambda w: F.lower(w)), lambda f: F.concat(
        F.transform(known, lambda v: F.size(F.filter(f, lambda w: w == v)).cast("double")),
        F.array((n_words - F.size(f)).cast("double"))))


def quality_signals(docs: DataFrame, text: str = "text", into: str = "quality",
                    languages: dict[str, Language] = LANGUAGES, rules: Rules = Rules(),
                    language: str = "lang") -> DataFrame:
    """Add column ``into`` with the counts, distances and verdict for column ``text``.

    Words are runs without ASCII white space. The struct holds ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (of ``#*$%&|<>``),
    ``n_dup_lines`` (lines with a word that equal an earlier line),
    ``n_repeat_words`` (words in runs that occur twice or more),
    ``failed_counts`` (too few words, or too many repeated), the distances
    ``character_distance`` and ``word_distance`` to the nearest language, and
    ``kept``. Long numbers and keys do not count for the character distance unless they
    are most of a text. The word distance rejects only texts whose column ``language`` names one of
    ``languages`` ("en", "en-GB"): good prose in any other is far from all of them. A null text counts as empty and is rejected, having no words. Repeated
    rows are judged alike; a column already named ``into`` is replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    named = F.lower(F.regexp_extract(column_or_null(docs, language, "string"), "^[A-Za-z]+", 0))
    has_reference = F.coalesce(named.isin(list(languages)), F.lit(False))
    vocabulary = list(dict.fromkeys(w for lang in languages.values() for w in lang.words))

    def judged(t: Column, words: Column) -> Column:
        n_words = F.size(words)
        lines = F.transform(F.filter(F.split(t, "\n"), lambda x: x.rlike(f"[^{SPACE}]")),
                            lambda x: F.xxhash64(x))
        counted = F.struct(
            n_words.cast("long").alias("n_words"),
            (F.length(t) - F.regexp_count(t, F.lit(f"[{SPACE}]"))).cast("long").alias("word_chars"),
            F.regexp_count(t, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words, rules.window).cast("long").alias("n_repeat_words"),
            let(let(_without_numbers(t), _character_counts), lambda c: F.least(*[
                js_distance(c, list(lang.characters.values())) for lang in languages.values()],
                F.lit(None).cast("double"))).alias("character_distance"),
            let(_word_counts(t, n_words, vocabulary), lambda c: F.least(*[
                js_distance(c, [lang.words.get(w, 0.0) for w in vocabulary]
                            + [100 - sum(lang.words.values())]) for lang in languages.values()],
                F.lit(None).cast("double"))).alias("word_distance"))
        return let(counted, verdict)

    def verdict(c: Column) -> Column:
        failed = (c["n_words"] < rules.min_words) | (
            100 * c["n_repeat_words"] > rules.max_repeated_percent * c["n_words"])
        far = ((c["word_chars"] >= rules.min_characters)
               & (F.coalesce(c["character_distance"], F.lit(0.0)) > rules.character_distance)) | (
              has_reference & (c["n_words"] >= rules.min_words_for_distance)
               & (F.coalesce(c["word_distance"], F.lit(0.0)) > rules.word_distance))
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "character_distance", "word_distance"]
        return F.struct(*[c[n].alias(n) for n in names], failed.alias("failed_counts"),
                        (~failed & ~far).alias("kept"))

    return docs.withColumn(into, let(body, lambda t: let(split_words(t), lambda w: judged(t, w))))


def keep_good_documents(docs: DataFrame, text: str = "text", rules: Rules = Rules()) -> DataFrame:
    """The rows whose text passes the verdict of :func:`quality_signals`, unchanged."""
    verdict = "quality_verdict"
    while verdict in docs.columns:
        verdict += "_"
    return quality_signals(docs, text, verdict, rules=rules).where(f"{verdict}.kept").drop(verdict)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts, distances to known languages, and verdict."""
    docs = quality_signals(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    return docs.select(
        "doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols",
        "quality.n_dup_lines", "quality.n_repeat_words",
        F.col("quality.failed_counts").alias("base_failed"), "quality.kept",
        "quality.character_distance", "quality.word_distance")
