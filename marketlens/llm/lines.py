"""Remove lines that repeat an earlier line, word for word or nearly so.

Lines are compared as sets of words by an exact similarity join. Each line's
words are ordered from rare to common; two similar lines must share one among
their first few, so only lines that do are paired. The lengths and the places
of the shared word rule out most pairs, and the full sets decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.storage import Scratch
from marketlens.llm.text import let
from marketlens.sources.tables import read_table

#: Words are counted in this many classes, by hash; their counts reach every task.
CLASSES = 1 << 18
#: The join runs in this many passes, each over its share of the words, so that its shuffle files take less disk.
PASSES = 4
#: Lines of more words have longer signatures.
LONG = 48
#: White space besides the blank that may stand within a line.
OTHER_SPACE = "\t\v\f\r"


def _blank_spaced(text: Column) -> Column:
    """``text`` with blanks for all white space but line ends; most texts have no other and skip the slow replacement."""
    other = F.lit(False)
    for c in OTHER_SPACE:
        other = other | F.contains(text, F.lit(c))
    return F.when(other, F.translate(text, OTHER_SPACE, " " * len(OTHER_SPACE))).otherwise(text)


def _words(line: Column) -> Column:
    """Hashes of the distinct words of ``line``, without regard to case."""
    words = F.transform(F.split(F.lower(line), " "), lambda w: F.xxhash64(w))
    return F.array_remove(F.array_distinct(words), F.xxhash64(F.lit("")))


def _rarity(lines: DataFrame) -> Column:
    """How common each class of words is (4 times the logarithm of its lines), as an array that is computed once."""
    words = lines.select(F.explode("words").alias("word"))
    counts = words.groupBy(F.pmod("word", F.lit(CLASSES)).alias("class")).agg(
        F.floor(4 * F.log2(F.count("*"))).alias("level"))
    every = counts.union(lines.sparkSession.range(CLASSES).select("id", F.lit(0))).groupBy("class").agg(
        F.least(F.max("level"), F.lit(127)).cast("int").alias("level"))
    ordered = F.array_sort(F.collect_list(F.struct("class", "level")))
    return every.select(ordered["level"].alias("levels")).scalar()


def _rarest(words: Column, levels: Column, size: Column) -> Column:
    """The ``size`` rarest of ``words``, as numbers that grow with how common a word is."""
    return F.slice(F.sort_array(F.transform(words, lambda h: F.shiftleft(
        F.get(levels, F.pmod(h, F.lit(CLASSES)).cast("int")).cast("long"), 56).bitwiseOR(
        F.shiftrightunsigned(h, 8)))), 1, size)


def _signature(words: Column) -> Column:
    """Bits of which each word flips one: two lines differ in no more bits than words.

    ``all`` has 64 bits for all words. So few say nothing about two long lines, which therefore
    have 64 more for each quarter of the words; ``all`` stands for the last quarter, as it is the sum of the four.
    """
    def bits(some: Column) -> Column:
        return F.aggregate(some, F.lit(0).cast("long"), lambda bits, h: bits.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(h, F.lit(64)).cast("int"))))

    def quarter(k: int) -> Column:
        own = F.filter(words, lambda h: F.shiftright(h, 62) == k)
        return F.when(F.size(words) > LONG, bits(own)).otherwise(F.lit(0).cast("long"))

    return F.struct(bits(words).alias("all"), *[quarter(k).alias(f"q{k + 2}") for k in (-2, -1, 0)])


def _bits_apart(a: Column, b: Column) -> Column:
    """In how many bits the signatures of two lines differ."""
    def apart(*names: str) -> Column:
        x = F.lit(0).cast("long")
        for name in names:
            x = x.bitwiseXOR(a["bits"][name]).bitwiseXOR(b["bits"][name])
        return F.bit_count(x)

    quarters = apart("q0") + apart("q1") + apart("q2") + apart("all", "q0", "q1", "q2")
    return F.when(F.least(a["n"], b["n"]) > LONG, quarters).otherwise(apart("all"))


def _may_reach(percent: int, a: Column, b: Column) -> Column:
    """Whether two lines can be similar, by their word counts ``n``, signatures ``bits``,
    and the places ``i`` of the rarest word they share."""
    n, m = a["n"], b["n"]
    return ((percent * F.greatest(n, m) <= 100 * F.least(n, m))
            & ((100 + percent) * F.least(n - a["i"], m - b["i"]) >= percent * (n + m))
            & ((100 + percent) * _bits_apart(a, b) <= (100 - percent) * (n + m)))


def _among_first(percent: int, own: Column) -> Column:
    """Whether a line's word at place ``i`` may be the rarest one it shares with a similar line of its length or more."""
    return (100 + percent) * (own["n"] - own["i"]) >= 2 * percent * own["n"]


def _entries(distinct: DataFrame) -> DataFrame:
    """One row per line and rare word: the ``word`` and the line as ``own``."""
    rows = distinct.select("place", "n", "bits", "settled", F.posexplode("rare").alias("i", "word"))
    return rows.select("word", "settled", F.struct("place", "n", "i", "bits").alias("own"))


def _candidates(distinct: DataFrame, percent: int, share: int) -> DataFrame:
    """Pairs of lines that can be similar and share a rare word of this ``share``; the later one is not settled.

    The shorter line of a pair (the earlier, if equally long) must have the word among fewer of
    its first ones. Settled lines meet unsettled ones only.
    """
    entries = _entries(distinct).where(F.pmod("word", F.lit(PASSES)) == share)
    own = F.col("own")
    meets = F.when(F.col("settled"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))
    short = entries.where(_among_first(percent, own)).select(
        "word", F.col("settled").alias("short_settled"), own.alias("short"), F.explode(meets).alias("settled"))
    a, b = F.col("short"), own
    short_first = a["place"] < b["place"]
    pairs = short.join(entries, ["word", "settled"]).where(
        ((a["n"] < b["n"]) | ((a["n"] == b["n"]) & short_first)) & _may_reach(percent, a, b)
        & ~F.when(short_first, F.col("settled")).otherwise(F.col("short_settled")))
    return pairs.where(a["place"] != b["place"]).select(
        F.greatest(a["place"], b["place"]).alias("later"), F.least(a["place"], b["place"]).alias("earlier"))


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Lines to remove: each is similar to an earlier line of any document.

    ``docs`` has an integer ``doc_id``, unique per text, and ``text``. Lines are similar if
    they share ``percent`` of all their distinct words or more, whatever their case. Lines
    are ordered by document id and number (from 0). Returned are ``doc_id`` and
    ``line_no``. Lines without words never repeat; nor do those of documents without an
    id. A repeated row repeats its own line numbers and so removes nothing.

    Where many lines share a word, they are first compared with the earliest of
    them only. This settles near copies of one line without pairing them all, and only
    lines still unsettled are paired with every earlier line that shares the word. Words of a
    template that many otherwise different lines follow pair none of them.
    """
    docs = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long"), _blank_spaced(F.col("text")).alias("text"))
    place, size = F.struct("doc_id", "line_no").alias("place"), F.size("words")
    with Scratch() as scratch:
        lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
        lines = scratch.keep(lines.select(
            place, F.xxhash64(F.lower("line")).alias("line"),
            F.explode(F.array(_words(F.col("line")))).alias("words")).where(size > 0), "line-words")
        firsts = scratch.keep(lines.groupBy("line").agg(F.min("place").alias("place")).select("place"), "first-lines")
        distinct = scratch.keep(lines.withColumn("levels", _rarity(lines)).select(
            "place", size.alias("n"), _signature(F.col("words")).alias("bits"),
            _rarest(F.col("words"), F.col("levels"), F.floor(size * (100 - percent) / 100).cast("int") + 1).alias("rare"),
            F.lit(False).alias("settled")).join(firsts, "place", "left_semi").dropDuplicates(["place"]), "distinct-lines")

        def similar(pairs: DataFrame) -> DataFrame:
            """Places of the ``later`` lines that are similar to their ``earlier`` one."""
            ends = pairs.select(F.explode(F.array("later", "earlier")).alias("place")).distinct()
            ends = scratch.keep(ends, "paired-lines")
            words = scratch.keep(lines.select("place", "words").join(ends, "place"), "paired-words")
            both = pairs.join(words.select(F.col("place").alias("later"), F.col("words").alias("a")), "later").join(
                words.select(F.col("place").alias("earlier"), F.col("words").alias("b")), "earlier")
            common = F.size(F.array_intersect("a", "b"))
            found = scratch.keep(both.where((100 + percent) * common >= percent * (F.size("a") + F.size("b"))).select(
                F.col("later").alias("place")).distinct(), "similar-lines")
            scratch.drop(ends, words, pairs)
            return found

        own, first = F.col("own"), F.col("first")
        entries = _entries(distinct).where(_among_first(percent, own))
        earliest = entries.groupBy("word").agg(F.min("own").alias("first"))
        settled = similar(scratch.keep(entries.join(earliest, "word").where(
            (own["place"] > first["place"]) & _may_reach(percent, own, first)).select(
            own["place"].alias("later"), first["place"].alias("earlier")).distinct(), "leader-pairs"))
        marked = scratch.keep(distinct.drop("settled").join(
            settled.withColumn("settled", F.lit(True)), "place", "left").fillna(False, ["settled"]), "marked-lines")
        scratch.drop(distinct)
        parts = [scratch.keep(_candidates(marked, percent, k), "line-pairs") for k in range(PASSES)]
        scratch.drop(marked)
        pairs = parts[0]
        for part in parts[1:]:
            pairs = pairs.union(part)
        pairs = scratch.keep(pairs.distinct(), "all-line-pairs")
        scratch.drop(*parts)
        new = firsts.join(settled.union(similar(pairs)), "place", "left_anti")
        removed = lines.select("place").join(new, "place", "left_anti").distinct()
        return scratch.result(removed.select("place.*"), "repeated-lines")


def _with_numbers(docs: DataFrame, percent: int) -> DataFrame:
    """Each row of ``docs`` as ``row``, with the sorted ``removed`` line numbers of its text, and the ``text`` left."""
    numbers = repeated_lines(docs, percent).groupBy("doc_id").agg(F.array_sort(F.collect_set("line_no")).alias("removed"))
    kept = let(F.split("row.text", "\n"), lambda lines: F.array_join(F.filter(
        lines, lambda x, i: ~F.array_contains("removed", i)), "\n"))
    joined = docs.select(F.struct(*[f"`{c}`" for c in docs.columns]).alias("row")).join(
        numbers, F.col("row.doc_id") == F.col("doc_id"), "left")
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(kept)
    return joined.select("row", "removed", text.alias("text"))


def drop_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with the lines found by :func:`repeated_lines` cut from ``text``; all rows and columns stay."""
    return _with_numbers(docs, percent).select(*[
        F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated lines, and the numbers of these lines."""
    found = _with_numbers(read_table(spark, data_dir, "documents").select("doc_id", "text"), 80)
    removed = F.coalesce("removed", F.array().cast("array<int>"))
    return found.select("row.doc_id", F.size(removed).cast("long").alias("n_removed"), removed.alias("removed_lines"), "text")
