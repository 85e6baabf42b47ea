"""Tokens and lines of text.

Token rule: an empty line has one empty token; otherwise trailing spaces
(U+0020 only) are removed and the rest is split at every single space, so a
run of spaces yields empty tokens and a line of only spaces yields none. Tabs
and other characters stay inside tokens; case, punctuation and Unicode form
are kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import as_col


def line_tokens(line: str | Column) -> Column:
    """``ARRAY<STRING>`` of the tokens of each line (null for a null line)."""
    c = as_col(line)
    trimmed = F.rtrim(c)
    return (F.when(c == "", F.array(F.lit("")))
             .when(trimmed == "", F.array().cast("array<string>"))
             .otherwise(F.split(trimmed, " ", -1)))


def text_lines(text: str | Column) -> Column:
    """``ARRAY<STRING>`` of the lines of a text, split at every line feed; a
    carriage return before a line feed is dropped."""
    return F.split(F.replace(as_col(text), F.lit("\r\n"), F.lit("\n")), "\n", -1)
