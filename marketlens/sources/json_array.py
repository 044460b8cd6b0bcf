"""Split JSON-array dump files into their elements without reading a file in one task.

A dump is a single top-level JSON array, stored as text pieces (``dump``,
``piece_no``, ``text``) that may be cut anywhere -- inside strings, escapes
or numbers. Finding element boundaries needs the lexical state (inside a
string or not, escaped or not, nesting depth) at the start of each piece.
That state is a prefix property, so it is computed from small per-piece
summaries with window running sums instead of a sequential read:

1. per piece: backslash runs at its edges and the count of unescaped quotes
   (whether the first quote is escaped depends on the backslash run carried
   in from earlier pieces);
2. running sums give every piece its escape carry and in-string state, from
   which the brackets outside strings and so its nesting-depth change follow;
3. running sums give the depth at each piece start; each piece is cut at its
   brackets, and what lies at the top level also at its commas.

Fragments are grouped by (dump, element ordinal) and concatenated in piece
order. In valid JSON a backslash only occurs inside strings, so the escape
state at a cut is the parity of the backslash run before it. All of it is
column expressions, so no text leaves the JVM. A file that is not exactly one
valid JSON array fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.plans.materialize import materialize
from marketlens.sources.ingest import accept_repeated_keys

#: Pieces that a Python function of a scan gets at once, as it needs many times the memory of its text.
BATCH = {"spark.sql.execution.arrow.maxRecordsPerBatch": "100",
         "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}

_JSON_WS = " \t\n\r"

# The possessive quantifiers keep the matcher from recursing on long texts.
#: A string, or as much of it as the piece holds.
_STRING = r'"(?:[^"\\]++|\\.?+)*+"?+'
#: Anything but brackets outside strings.
_FLAT = rf'(?:[^"\[\]{{}}]++|{_STRING})'
#: Text up to the next bracket outside strings, and that bracket.
_RUN = rf'(?s){_FLAT}*+[\[\]{{}}]|{_FLAT}++'
#: What follows a comma outside strings, up to the next one.
_ITEM = rf'(?s),((?:[^",]++|{_STRING})*+)'


def _without(text: Column, pattern: str) -> Column:
    return F.regexp_replace(text, F.lit(pattern), F.lit(""))


def _quote_info(text: Column) -> Column:
    """Length, backslash runs at both edges, and unescaped quotes; the first counts apart if only backslashes precede it."""
    length = F.length(text)
    lead = length - F.length(F.ltrim(text, F.lit("\\")))
    rest = _without(_without(text, r'^\\*+"?+'), r"(?s)\\.")
    return F.struct(
        length.alias("length"), lead.alias("lead"), (length - F.length(F.rtrim(text, F.lit("\\")))).alias("trail"),
        ((length > 0) & (lead == length)).alias("allbs"),
        (F.length(rest) - F.length(F.translate(rest, '"', ""))).alias("qbase"),
        F.substring(F.ltrim(text, F.lit("\\")), 1, 1).eqNullSafe('"').alias("firstq"))


def _before(col: Column, w) -> Column:
    return F.coalesce(F.sum(col).over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def single_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value (surrounding white space allowed)."""
    as_elem = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.try_parse_json(F.concat(F.lit('{"k":'), text, F.lit("}")))
    single = (F.variant_get(as_elem, "$[0]", "variant").isNotNull()
              & F.variant_get(as_elem, "$[1]", "variant").isNull())
    return F.coalesce(as_elem.isNotNull() & as_member.isNotNull() & single, F.lit(False))


def _scanned(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the results of a per-piece pass, stored; Python functions in it get a few megabytes of text at a time."""
    conf = pieces.sparkSession.conf
    before = {k: conf.get(k) for k in BATCH}
    for k, v in BATCH.items():
        conf.set(k, v)
    try:
        return materialize(pieces)
    finally:
        for k, v in before.items():
            conf.set(k, v)


def _piece_states(pieces: DataFrame) -> DataFrame:
    """Each piece with ``whole``, its text made to start outside strings, and the nesting ``depth`` before it.

    What precedes a piece follows from a few numbers of every earlier piece, so only
    those numbers are ordered per dump. The text stays where it is and meets the
    results by piece.
    """
    keys = ["dump", "piece_no"]
    w = Window.partitionBy("dump").orderBy("piece_no")
    texts = pieces.select(*keys, F.coalesce("text", F.lit("")).alias("text"))

    p = texts.select(*keys, _quote_info(F.col("text")).alias("qi"))
    bs_len = F.when(F.col("qi.allbs"), F.col("qi.length")).otherwise(F.lit(0))
    p = p.withColumn("_P", _before(bs_len, w))
    anchor = F.last(F.when(~F.col("qi.allbs"), F.struct(F.col("qi.trail").alias("trail"),
                                                         F.col("_P").alias("P"))),
                    ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, -1))
    p = p.withColumn("_j", anchor)
    carry = F.when(F.col("_j").isNull(), F.col("_P") % 2).otherwise(
        (F.col("_j.trail") + F.col("_P") - F.col("_j.P")) % 2)
    p = p.withColumn("carry", carry.cast("int"))
    q = F.col("qi.qbase") + F.when(F.col("qi.firstq") & ((F.col("carry") + F.col("qi.lead")) % 2 == 0),
                                   F.lit(1)).otherwise(F.lit(0))
    p = p.withColumn("q", q).withColumn("in_str", (_before(F.col("q"), w) % 2) == 1)
    # What a piece lacks at its start: the quote of an open string, and the backslash before an escaped character.
    lacks = F.when(F.col("in_str") & (F.col("carry") == 1), '"\\').when(F.col("in_str"), '"').otherwise("")
    p = materialize(p.select(*keys, "q", lacks.alias("lacks")))

    whole = F.concat("lacks", "text")
    brackets = _without(whole, f"(?s){_FLAT}++")
    delta = 2 * F.length(F.translate(brackets, "]}", "")) - F.length(brackets)
    depths = materialize(texts.join(p, keys).select(*keys, "q", "lacks", delta.alias("delta")))
    depths = depths.withColumn("depth", _before(F.col("delta"), w)).drop("delta")
    return texts.join(depths, keys).select(*keys, "q", "lacks", "depth", whole.alias("whole"))


def _fragments(states: DataFrame) -> DataFrame:
    """The part ``text`` of each element that a piece holds, by the number ``k`` of top-level commas before it there.

    Every piece has at least one row. Its rows add up to the brackets that open and close
    the top-level array, the change of depth, its quotes, and errors outside the array.
    """
    keys = ["dump", "piece_no"]
    w = Window.partitionBy(*keys).orderBy("i")
    # The quote at the end makes the last run the only one that does not end with a bracket.
    runs = states.repartition(*keys).select(*keys, "q", "lacks", "depth", F.posexplode(F.regexp_extract_all(
        F.concat("whole", F.lit('"')), F.lit(_RUN), F.lit(0))).alias("i", "run"))
    first, depth = F.col("i") == 0, F.col("depth")
    runs = runs.select(*keys, "i", "depth", F.when(first, F.col("q")).otherwise(0).alias("q"),
                       F.when(first, F.length("lacks")).otherwise(0).alias("skip"),
                       F.expr("left(run, length(run) - 1)").alias("body"), F.right("run", F.lit(1)).alias("end"))
    opens, closes = F.col("end").isin("[", "{"), F.col("end").isin("]", "}")
    runs = runs.withColumn("step", F.when(opens, 1).when(closes, -1).otherwise(0))
    runs = runs.withColumn("depth", depth + _before(F.col("step"), w))
    end = F.when(opens | (closes & (depth > 1)), F.col("end")).otherwise("")
    items = F.when(depth == 1, F.regexp_extract_all(F.concat(F.lit(","), "body"), F.lit(_ITEM), F.lit(1))).when(
        depth > 1, F.array("body")).otherwise(F.array(F.lit("")))
    outside = (depth < 1) & ((F.trim("body", F.lit(_JSON_WS)) != "") | closes | (F.col("end") == "{"))
    runs = runs.select(
        *keys, "i", "q", "step", "skip", items.alias("items"), F.when(depth > 0, end).otherwise("").alias("end"),
        ((depth == 0) & opens).cast("int").alias("opens"), ((depth == 1) & closes).cast("int").alias("closes"),
        (outside | ((depth == 1) & (F.col("end") == "}"))).cast("int").alias("err"))
    runs = runs.withColumn("k", _before(F.size("items") - 1, w)).withColumn("last", F.size("items") - 1)
    parts = runs.select("*", F.posexplode("items").alias("j", "item")).drop("items")
    head = F.col("j") == 0
    text = F.concat(F.when(head, F.expr("substring(item, skip + 1)")).otherwise(F.col("item")),
                    F.when(F.col("j") == F.col("last"), F.col("end")).otherwise(""))
    once = {c: F.sum(F.when(head, F.col(c)).otherwise(0)).alias(c) for c in ("opens", "closes", "err", "q", "step")}
    return parts.groupBy(*keys, (F.col("k") + F.col("j")).alias("k")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("i", text.alias("t")))), lambda x: x["t"]), "")
        .alias("text"), *once.values())


def json_array_elements(pieces: DataFrame) -> DataFrame:
    """One row per array element: (dump, ordinal, element) with the element's exact source text.

    Equal elements each get a row; an empty array gives none. Any dump that
    is not exactly one valid JSON array raises an error when the result is
    computed.
    """
    accept_repeated_keys(pieces.sparkSession)
    keys = ["dump", "piece_no"]
    cut = _scanned(_fragments(_piece_states(pieces)))
    w = Window.partitionBy("dump").orderBy("piece_no")
    offsets = cut.groupBy(*keys).agg(F.max("k").alias("commas")).select(
        *keys, _before(F.col("commas"), w).alias("offset"),
        (F.sum("commas").over(Window.partitionBy("dump")) == 0).alias("alone"))
    invalid = cut.groupBy("dump").agg(*[F.sum(c).alias(c) for c in ("opens", "closes", "err", "q", "step")]).where(
        "not (opens = 1 and closes = 1 and err = 0 and q % 2 = 0 and step = 0)")

    failed = F.raise_error(F.concat(F.lit("not a single valid JSON array: "), F.col("dump")))
    elements = (cut.join(offsets, keys).groupBy("dump", (F.col("offset") + F.col("k")).cast("long").alias("ordinal"))
                .agg(F.sort_array(F.collect_list(F.struct("piece_no", F.col("text").alias("t"))))
                     .alias("parts"), F.any_value("alone").alias("alone"))
                .select("dump", "ordinal", "alone",
                        F.trim(F.array_join(F.transform("parts", lambda x: x["t"]), ""), F.lit(_JSON_WS))
                        .alias("element")))
    # The only element of an array is blank when the array is empty.
    valid = F.when(single_json_value(F.col("element")), True).otherwise(failed.cast("boolean"))
    elements = elements.where(~(F.col("alone") & (F.col("element") == "")) & valid).select("dump", "ordinal", "element")
    # A file that is wrong as a whole adds a row that fails; element texts meet no other table for this.
    broken = invalid.limit(1).where(failed.cast("boolean")).select(
        "dump", F.lit(0).cast("long").alias("ordinal"), F.col("dump").alias("element"))
    return elements.unionByName(broken)


def json_array_to_ndjson(pieces: DataFrame) -> DataFrame:
    """One compact JSON line per element: same keys, nesting, nulls and values.

    Strings are re-encoded with escapes, so a line never holds a raw line
    break.
    """
    e = json_array_elements(pieces)
    return e.select("dump", "ordinal", F.to_json(F.parse_json("element")).alias("line"))


def dump_kind(dump: Column) -> Column:
    """File kind: the file-name prefix before the first '-'."""
    return F.substring_index(dump, "-", 1)
