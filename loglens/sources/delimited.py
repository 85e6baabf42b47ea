"""Headerless, unquoted delimited text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.records import parse_delimited
from .text import read_lines


def read_delimited(spark: SparkSession, path: str, spec: list[tuple[int, str, str]], sep: str = ",",
                   min_fields: int | None = None, on_invalid: str = "error") -> DataFrame:
    """Typed columns chosen by position from each line of the files at
    ``path``; see ``loglens.operators.records.parse_delimited``."""
    return parse_delimited(read_lines(spark, path), "value", spec, sep, min_fields, on_invalid=on_invalid)
