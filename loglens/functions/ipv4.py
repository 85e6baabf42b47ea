"""IPv4 addresses in access logs.

A log line's client is its text before the first space (the whole line if it
has none). A client is a valid address when it is exactly four dot-separated
decimal numbers from 0 to 255; leading zeros are allowed, signs and blanks are
not. Its number is ``a*2^24 + b*2^16 + c*2^8 + d``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ._cols import as_col

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def client_field(line: str | Column) -> Column:
    """Text before the first space; nothing is trimmed or validated."""
    return F.substring_index(as_col(line), " ", 1)


def is_ipv4(addr: str | Column) -> Column:
    return F.coalesce(as_col(addr).rlike(IPV4_PATTERN), F.lit(False))


def ipv4_value(addr: str | Column) -> Column:
    """Number of an address already known to be valid (see ``is_ipv4``)."""
    octets = F.split(as_col(addr), r"\.", -1)
    return (F.get(octets, 0).try_cast("bigint") * 16777216
            + F.get(octets, 1).try_cast("bigint") * 65536
            + F.get(octets, 2).try_cast("bigint") * 256
            + F.get(octets, 3).try_cast("bigint"))


def ipv4_number(addr: str | Column) -> Column:
    """``BIGINT`` number of a dotted address, null when it is not valid."""
    c = as_col(addr)
    return F.when(is_ipv4(c), ipv4_value(c))


def valid_clients(df: DataFrame, line: str = "line", keep: list | None = None) -> DataFrame:
    """Rows whose client address is valid, as ``(*keep, client, ip_number)``.

    The address pattern is tested once per row, in the filter; the number is
    then computed from the already valid text.
    """
    keep = keep or []
    c = df.select(*keep, client_field(line).alias("client")).where(is_ipv4("client"))
    return c.select(*c.columns, ipv4_value("client").alias("ip_number"))


def ipv4_text(number: str | Column) -> Column:
    """Dotted form ``a.b.c.d`` of a number, without leading zeros."""
    n = as_col(number)
    return F.concat_ws(".", *[(F.shiftright(n, s) % 256).cast("string") for s in (24, 16, 8, 0)])
