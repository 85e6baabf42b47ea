"""Fields of delimited and whitespace-separated records."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import as_col

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = r"[ \t\n\x0B\f\r]"
_INTEGER = r"^[+-]?[0-9]+\z"


def whitespace_fields(line: str | Column) -> Column:
    """Trailing whitespace removed, then split at whitespace runs; a leading
    blank yields an empty first field."""
    trimmed = F.regexp_replace(as_col(line), WHITESPACE + r"+\z", "")
    return F.split(trimmed, WHITESPACE + "+", -1)


def delimited_fields(line: str | Column, sep: str = ",", drop_trailing_empty: bool = False) -> Column:
    """Split at every ``sep`` (a literal character); optionally drop trailing
    empty fields first."""
    c = as_col(line)
    esc = "\\" + sep if sep in r".[]{}()\*+?^$|" else sep
    if drop_trailing_empty:
        c = F.regexp_replace(c, f"(?:{esc})+\\z", "")
    return F.split(c, esc, -1)


def parse_integer(text: str | Column, type_name: str = "bigint", strip: str = " ") -> Column:
    """Integer of ``type_name`` when ``text``, with ``strip`` characters
    removed at both ends, is an optionally signed decimal integer within the
    type's range; null otherwise."""
    c = as_col(text)
    t = F.trim(c) if strip == " " else F.regexp_replace(c, f"^[{strip}]+|[{strip}]+\\z", "")
    return F.when(t.rlike(_INTEGER), t.try_cast(type_name))
