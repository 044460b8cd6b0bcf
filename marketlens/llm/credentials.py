"""Find and mask credentials in text.

One Aho-Corasick automaton holds every keyword that a credential begins with.
Only where it hits is a regular expression tried, anchored at the hit, and
token formats that embed a checksum must also pass it. Runs of hexadecimal
digits have no keyword and are found by their length alone.
"""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

#: Kinds of span, in the order that breaks ties between equal starts.
KINDS = ("assign", "access", "hex", "github", "npm")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
GITHUB = re.compile(r"gh[pousr]_[A-Za-z0-9]{36}(?![A-Za-z0-9])")
NPM = re.compile(r"npm_[A-Za-z0-9]{36}(?![A-Za-z0-9])")

KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign",
    "apikey": "assign", "api_key": "assign", "akia": "access",
    "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github", "ghr_": "github",
    "npm_": "npm",
}
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase

SPANS_TYPE = "array<struct<kind:string,start:bigint,end:bigint>>"


def base62_crc32(payload: str) -> str:
    """CRC-32 of ``payload`` in six base-62 digits, as such tokens end with."""
    rest, digits = zlib.crc32(payload.encode("ascii")), ""
    for _ in range(6):
        rest, digit = divmod(rest, 62)
        digits = BASE62[digit] + digits
    return digits


def _checksum_holds(m: re.Match) -> bool:
    body = m[0].partition("_")[2]
    return base62_crc32(body[:-6]) == body[-6:]


#: Per kind: the anchored pattern and what a match must fulfil to be reported.
RULES = {
    "assign": (ASSIGN, lambda m: len(m[2]) >= 8),
    "access": (ACCESS, lambda m: m.end() - m.start() >= 16),
    "github": (GITHUB, _checksum_holds),
    "npm": (NPM, _checksum_holds),
}


def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        words.add_word(word, (len(word), kind))
    words.make_automaton()
    return words


_WORDS = _automaton()


def _lower(text: str) -> str:
    low = text.lower()
    if len(low) == len(text):
        return low
    return text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each credential, by start, then kind; ends are exclusive.

    Matches of one kind never overlap: as in a left-to-right search, a match
    uses up its characters even when its checksum or length rejects it.
    """
    if not text:
        return []
    found, used = [], dict.fromkeys(RULES, 0)
    hits = [(end + 1 - size, kind) for end, (size, kind) in _WORDS.iter(_lower(text))]
    for start, kind in sorted(hits):
        pattern, holds = RULES[kind]
        if start >= used[kind] and (m := pattern.match(text, start)):
            used[kind] = m.end()
            if holds(m):
                found.append((kind, start, m.end()))
    found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def mask_text(text: str | None, label: str = "[secret]") -> str | None:
    """``text`` with each credential, or each run of overlapping ones, replaced by ``label``."""
    spans = find_secrets(text)
    if not spans:
        return text
    parts, done = [], 0
    for _, start, end in spans:
        if start >= done:
            parts += [text[done:start], label]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def _spans(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in find_secrets(t)]
                         for t in batch], dtype=object)


def _masked(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([mask_text(t) for t in batch], dtype=object)


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add column ``into``: the credentials of column ``text`` as (kind, start, end).

    A null or empty text has none. A column already named ``into`` is replaced;
    all other columns, and repeated rows, stay as they are.
    """
    return docs.withColumn(into, F.pandas_udf(_spans, SPANS_TYPE)(F.col(text)))


def mask_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace every credential in column ``text`` by a neutral label; keep all rows."""
    return docs.withColumn(text, F.pandas_udf(_masked, "string")(F.col(text)))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts of credentials, their places and a digest of them."""
    docs = scan_secrets(read_table(spark, data_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_KINDS))
    return docs.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
        count("hex").alias("n_hex"), F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"))
