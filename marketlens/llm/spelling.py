"""Group spelling variants: words of a corpus that differ in one character.

All words are spelled along the edges of a trie held as a table. A frontier of
(word, rest, node, edits) states joins that table level by level: a state follows the
edge that its rest spells and, until it has used its one edit, also those that a changed or a
dropped character opens. States that reach the end of another word have found a neighbour.

One edit leaves the first or the second half of a word as it is. So the trie is
built twice, for words read forwards and backwards, and entered after that half: states
begin deep in the trie, where few words share a node.

Every word becomes many nodes and states, which the size of the stored tables does not show. So
all joins are sorted ones: none sends a table to the driver and on to every task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.letters import letter_runs
from marketlens.llm.storage import stored


def count_words(docs: DataFrame, shortest: int = 5, rarest: int = 3) -> DataFrame:
    """``word`` and ``n`` of the words in ``docs.text`` that are long and frequent enough.

    Words are the longest runs of Latin letters (``[A-Za-z\\u00C0-\\u00FF]``), with A-Z lower-cased.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs in letter_runs(batch.column("text")):
                words = runs.words()
                found = pc.value_counts(words.filter(pc.greater_equal(pc.utf8_length(words), shortest)))
                yield pa.RecordBatch.from_arrays(
                    [found.field("values").cast(pa.string()), found.field("counts")], names=["word", "n"])

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= rarest)


def _paths(words: DataFrame) -> DataFrame:
    """Every word's way through the second half of the trie: nodes, and the edges between them.

    Only the ends of words and places where words part are nodes; an edge may spell many letters.
    """
    ways = words.select("word", "n", F.explode(F.array(F.lit(False), F.lit(True))).alias("back")).withColumn(
        "spelled", F.when(F.col("back"), F.reverse("word")).otherwise(F.col("word")))
    size = F.length("spelled")
    points = ways.withColumn("depth", F.explode(F.sequence(F.floor(size / 2).cast("int"), size))).withColumn(
        "node", F.xxhash64("back", F.substring("spelled", F.lit(1), F.col("depth"))))
    letter = F.substring("spelled", F.col("depth") + 1, F.lit(1))
    nodes = points.groupBy("node").agg(F.min(letter).alias("low"), F.max(letter).alias("high")).where(
        "low = '' or low <> high").select("node")
    onward = Window.partitionBy("back", "word").orderBy("depth")
    until = F.lead("depth").over(onward)
    return points.join(nodes.hint("merge"), "node").select(
        "word", "n", "node", F.substr("spelled", F.col("depth") + 1).alias("rest"),
        F.lead("node").over(onward).alias("child"),
        F.substring("spelled", F.col("depth") + 1, until - F.col("depth")).alias("label"),
        F.row_number().over(onward).alias("step"))


def _advanced(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """The states that follow those of ``frontier`` one edge further down."""
    rest, label, fresh = F.col("rest"), F.col("label"), F.col("edits") == 0
    first, own, after = F.substring("label", 1, 1), F.substring("rest", 1, 1), F.substr("rest", F.lit(2))

    def state(left, edits):
        return F.struct(left.alias("rest"), edits.cast("int").alias("edits"))

    size = F.length("label")
    follows = F.when(F.startswith(rest, label), state(F.substr(rest, size + 1), F.col("edits")))
    # A changed letter is found from the word that has the smaller one, a dropped one from the longer word.
    changed = F.when(fresh & (first > own) & F.startswith(after, F.substr(label, F.lit(2))),
                     state(F.substr(after, size), F.lit(1)))
    dropped = F.when(fresh & (first != own) & F.startswith(after, label), state(F.substr(after, size + 1), F.lit(1)))
    return frontier.join(edges.hint("merge"), "node").select(
        "word", "n", F.col("child").alias("node"), F.explode(F.array_compact(F.array(follows, changed, dropped))).alias("next")).select(
        "word", "n", "node", "next.rest", "next.edits")


def neighbours(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` that differ by one inserted, deleted or replaced character, in both orders.

    ``words`` has distinct ``word`` and ``n``; returned are ``word``, ``n``, ``near`` and ``near_n``.
    """
    paths = stored(_paths(words), "trie-paths")
    edges = stored(paths.where("child is not null").groupBy("node", F.substring("label", 1, 1).alias("letter")).agg(
        F.any_value("label").alias("label"), F.any_value("child").alias("child")).drop("letter"), "trie-edges")
    ends = paths.where("rest = ''").select("node", F.col("word").alias("near"), F.col("n").alias("near_n"))
    frontier = paths.where("step = 1 and rest <> ''").select("word", "n", "node", "rest", F.lit(0).alias("edits"))
    reached = []
    while not frontier.isEmpty():
        # A word whose last letter is dropped may end where it stands.
        reached.append(frontier.where("edits = 0 and length(rest) = 1").select("word", "n", "node"))
        states = stored(_advanced(frontier, edges), "frontier")
        reached.append(states.where("edits = 1 and rest = ''").select("word", "n", "node"))
        frontier = states.where("rest <> ''")
    if not reached:
        return words.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n")).limit(0)
    met = reached[0]
    for more in reached[1:]:
        met = met.union(more)
    # Nodes are known by a hash of their letters, so a meeting is confirmed on the words.
    pairs = stored(met.join(ends.hint("merge"), "node").where(F.levenshtein("word", "near", 1) == 1).select(
        "word", "n", "near", "near_n").distinct(), "neighbours")
    return pairs.union(pairs.select("near", "near_n", "word", "n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last ``form`` that each ``word`` leads to; a form is far more frequent, so chains are short."""
    chains = stored(forms.select("word", F.col("form").alias("root")), "forms")
    while True:
        onward = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(chains.join(onward.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), "forms")
        chains = longer.drop("next")
        if longer.where("next is not null").isEmpty():
            return chains


def spelling_variants(docs: DataFrame, shortest: int = 5, rarest: int = 3, times: int = 2) -> DataFrame:
    """Every word of the corpus with the usual spelling that it is likely to be a variant of.

    ``docs`` has ``text``; other columns are ignored, and null or empty texts have no words. Returned are
    ``word`` and its count ``n``; ``n_near``, how many words are one edit away; ``form``, the most
    frequent of them if it is at least ``times`` as frequent (the first in code-point order of equally
    frequent ones), else null; ``form_n``, its count; and ``root``, the last word that forms lead to.
    """
    words = stored(count_words(docs, shortest, rarest), "words")
    near = neighbours(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near")).alias("best"))
    usual = -F.col("best.minus_n") >= times * F.col("n")
    near = stored(near.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"),
                              F.when(usual, -F.col("best.minus_n")).alias("form_n")), "nearest")
    roots = _roots(near.where("form is not null"))
    return words.join(near.hint("merge"), "word", "left").join(roots.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
