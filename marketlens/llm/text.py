"""Column expressions on text that several operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, as a character class body.
SPACE = r"\x20\x09-\x0D"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is.

    ``lower`` does the same to plain ASCII text and is much faster there.
    """
    plain = F.length(text) == F.octet_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order."""
    return F.filter(F.split(text, f"[{SPACE}]+"), lambda w: w != "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    A column used inside a lambda may be computed anew for every element when
    the optimizer merges projections; binding it as a lambda variable avoids that.
    """
    return F.transform(F.array(value), body)[0]


def column_or_null(df: DataFrame, name: str, kind: str) -> Column:
    """Column ``name`` of ``df``, or nulls of type ``kind`` when it is absent."""
    return F.col(f"`{name}`") if name in df.columns else F.lit(None).cast(kind)
