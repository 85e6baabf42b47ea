"""Typed columns from text records, with a policy for records that do not
parse.

``on_invalid`` is ``"null"`` (keep every row, typed columns null and
``valid`` false), ``"drop"`` (keep only valid rows) or ``"error"`` (fail the
job on the first invalid row).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.records import delimited_fields, parse_integer, whitespace_fields

_INTEGER_TYPES = {"int", "integer", "bigint", "long", "smallint", "tinyint"}


def _typed(fields: Column, pos: int, type_name: str, strip: str) -> Column:
    """Field ``pos`` as ``type_name``, null when it is absent or does not parse."""
    raw = F.get(fields, pos)
    if type_name.lower() in _INTEGER_TYPES:
        return parse_integer(raw, type_name, strip)
    if type_name.lower() in ("string", "str"):
        return raw
    return F.trim(raw).try_cast(type_name)


def _with_policy(out: DataFrame, on_invalid: str, message: str) -> DataFrame:
    """Applies the invalid-record policy to rows carrying a ``valid`` flag."""
    if on_invalid == "null":
        return out
    if on_invalid == "drop":
        return out.where("valid").drop("valid")
    if on_invalid == "error":
        check = F.when(~F.col("valid"), F.raise_error(F.lit(message)))
        return out.where(F.coalesce(check.isNull(), F.lit(True))).drop("valid")
    raise ValueError(f"unknown on_invalid {on_invalid!r}")


def _apply(df: DataFrame, fields: Column, spec: list[tuple[int, str, str]], min_fields: int,
           keep: list[str], on_invalid: str, strip: str, what: str) -> DataFrame:
    # Typed values are selected before they are tested and used, so each is
    # parsed once per row.
    f = df.select(*keep, fields.alias("_f"))
    f = f.select(*keep, "_f", *[_typed(F.col("_f"), pos, t, strip).alias(f"_v_{n}") for pos, n, t in spec])
    valid = F.size("_f") >= min_fields
    for _, n, _ in spec:
        valid = valid & F.col(f"_v_{n}").isNotNull()
    f = f.select(*keep, *[f"_v_{n}" for _, n, _ in spec], F.coalesce(valid, F.lit(False)).alias("valid"))
    out = f.select(*keep, *[F.when(F.col("valid"), F.col(f"_v_{n}")).alias(n) for _, n, _ in spec], "valid")
    return _with_policy(out, on_invalid, f"record that does not parse as {what}")


def parse_delimited(df: DataFrame, col: str, spec: list[tuple[int, str, str]], sep: str = ",",
                    min_fields: int | None = None, drop_trailing_empty: bool = False,
                    keep: list[str] | None = None, on_invalid: str = "error", strip: str = " ") -> DataFrame:
    """Fields chosen by 0-based position, as ``(position, name, type)``.

    Integers must be plain decimal text within their type once ``strip``
    characters are removed at both ends; strings are kept exactly. A record
    needs ``min_fields`` fields (default: one past the last position).
    """
    need = min_fields if min_fields is not None else max(p for p, _, _ in spec) + 1
    fields = delimited_fields(col, sep, drop_trailing_empty)
    return _apply(df, fields, spec, need, keep or [], on_invalid, strip, f"{sep!r}-separated fields")


def parse_whitespace(df: DataFrame, col: str, names: list[str], min_fields: int | None = None,
                     keep: list[str] | None = None, on_invalid: str = "error") -> DataFrame:
    """Leading fields of whitespace-separated records as strings; fields
    beyond the named ones are ignored, missing optional ones are null."""
    need = min_fields if min_fields is not None else len(names)
    spec = [(i, n, "string") for i, n in enumerate(names)]
    fields = whitespace_fields(col)
    f = df.select(*(keep or []), fields.alias("_f"))
    valid = F.coalesce(F.size("_f") >= need, F.lit(False))
    out = f.select(*(keep or []), *[F.when(valid, F.get("_f", i)).alias(n) for i, n, _ in spec], valid.alias("valid"))
    return _with_policy(out, on_invalid, "record with too few fields")


def keep_groups(df: DataFrame, col: str, values: list) -> DataFrame:
    """Rows whose ``col`` equals one of ``values`` exactly."""
    return df.where(F.col(col).isin(values))
