"""Site section and item from visit URLs.

URL rule: characters up to U+0020 are trimmed at both ends; a URL is valid if
it starts with ``http://``, ``https://``, ``ftp://`` or ``file://`` in any
case. Its path runs from the first ``/`` after the host to the first ``?`` or
``#``; trailing slashes are removed; section and item are path segments 1 and
2, kept exactly (case, %-escapes and spaces included), and must both be
non-empty. Host, query, fragment and deeper segments never matter.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ._cols import as_col

# Scheme, host, then the path up to the query or fragment (group 1).
URL_PATH_PATTERN = r"(?i)^(?:https?|ftp|file)://[^/?#]*([^?#]*)"
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def url_path(url: str | Column) -> Column:
    """The path of a URL under the URL rule, without trailing slashes; the
    empty string when the URL does not match."""
    trimmed = F.regexp_replace(as_col(url), _EDGE_CONTROL, "")
    path = F.regexp_extract(trimmed, URL_PATH_PATTERN, 1)
    return F.regexp_replace(path, r"/+\z", "")


def url_segments(url: str | Column) -> Column:
    """Path segments of a URL under the URL rule (element 0 is empty)."""
    return F.split(url_path(url), "/", -1)


def section_item(segments: str | Column) -> Column:
    """``STRUCT<section, item, valid>`` from ``url_segments``; section and
    item are null for an invalid URL.

    Select the segments into a column of their own first (as
    ``with_section_item`` does): the fields refer to them several times.
    """
    seg = as_col(segments)
    section = F.get(seg, 1)
    item = F.get(seg, 2)
    valid = F.coalesce(section != "", F.lit(False)) & F.coalesce(item != "", F.lit(False))
    return F.struct(F.when(valid, section).alias("section"), F.when(valid, item).alias("item"),
                    valid.alias("valid"))


def url_section_item(url: str | Column) -> Column:
    """``section_item`` of a URL as one expression (convenient for small
    inputs; ``with_section_item`` parses each URL once)."""
    return section_item(url_segments(url))


def with_section_item(df, url: str = "url", keep: list[str] | None = None):
    """``keep`` columns (default all) plus ``section``, ``item`` and
    ``valid``, parsing each URL once."""
    keep = list(df.columns) if keep is None else keep
    seg = df.select(*keep, url_segments(url).alias("_seg"))
    return seg.select(*keep, section_item("_seg").alias("_p")).select(*keep, "_p.section", "_p.item", "_p.valid")
