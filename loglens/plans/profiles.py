"""Profile records ``id,name,age,score`` and multi-key sorting.

Record rule: split at commas after dropping trailing empty fields; a record
needs at least four fields, a 64-bit ``id`` and 32-bit ``age`` and ``score``
(each trimmed of spaces); the name is kept exactly and later fields are
ignored. Sorting compares true values, never differences, so extreme scores
order correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.records import parse_delimited
from ..operators.ranking import sort_records, top_k
from ..session import new_work_dir
from ..sources.tables import read_table

def profile_order() -> list:
    """Score descending, then age, id and name ascending."""
    return [F.desc("score"), F.asc("age"), F.asc("id"), F.asc("name")]


PROFILE_FIELDS = [(0, "id", "bigint"), (1, "name", "string"), (2, "age", "int"), (3, "score", "int")]


def parse_profile_lines(profiles: DataFrame) -> DataFrame:
    """``(line_no, id, name, age, score, valid)`` for every record line."""
    return parse_delimited(profiles, "line", PROFILE_FIELDS, ",", min_fields=4, drop_trailing_empty=True,
                           keep=["line_no"], on_invalid="null")


def valid_profiles(profiles: DataFrame) -> DataFrame:
    return parse_profile_lines(profiles).where("valid").select("id", "name", "age", "score")


def quarantine_profiles(profiles: DataFrame, path: str) -> None:
    """Writes the invalid lines, with their ``line_no``, to ``path``."""
    parsed = parse_delimited(profiles, "line", PROFILE_FIELDS, ",", min_fields=4, drop_trailing_empty=True,
                             keep=["line_no", "line"], on_invalid="null")
    parsed.where(~F.col("valid")).select("line_no", "line").write.mode("append").parquet(path)


def rank_profiles(profiles: DataFrame) -> DataFrame:
    """All valid records with their 1-based place: score descending, then
    age, id and name ascending."""
    ranked = sort_records(valid_profiles(profiles), profile_order(), "position")
    return ranked.select("position", "id", "name", "age", "score")


def top_k_profiles(profiles: DataFrame, k: int = 10) -> DataFrame:
    best = top_k(valid_profiles(profiles), profile_order(), k, rank="position")
    return best.select("position", "id", "name", "age", "score")


def part_rank(part: DataFrame) -> DataFrame:
    """Parts by whole-unit price descending, size, then key."""
    kept = part.where(F.col("p_partkey").isNotNull() & F.col("p_size").isNotNull()
                      & F.col("p_retailprice").isNotNull())
    scored = kept.select("p_partkey", "p_name", "p_size", F.floor("p_retailprice").cast("bigint").alias("score"))
    ranked = sort_records(scored, [F.desc("score"), F.asc("p_size"), F.asc("p_partkey")], "position")
    return ranked.select("position", "p_partkey", "p_name", "p_size", "score")


def parse_profile_lines_job(spark, tables_dir, quarantine_path: str | None = None):
    """Parses every record and writes the invalid lines to
    ``quarantine_path`` (a new folder under the shared folder by default)."""
    profiles = read_table(spark, tables_dir, "profile_lines")
    quarantine_profiles(profiles, quarantine_path or new_work_dir(spark, "profile-quarantine"))
    return parse_profile_lines(profiles)


def rank_profiles_job(spark, tables_dir):
    return rank_profiles(read_table(spark, tables_dir, "profile_lines"))


def top_k_profiles_job(spark, tables_dir):
    return top_k_profiles(read_table(spark, tables_dir, "profile_lines"))


def part_rank_job(spark, tables_dir):
    return part_rank(read_table(spark, tables_dir, "part"))


# Expected-result SQL (DuckDB) for the profile jobs.
_PROFILE_SQL = r"""
f AS (SELECT line_no, string_split(regexp_replace(line, ',+$', ''), ',') AS f FROM profile_lines),
p AS (
  SELECT line_no, f,
         CASE WHEN regexp_matches(trim(f[1], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS id,
         CASE WHEN regexp_matches(trim(f[3], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[3], ' ') AS INTEGER) END AS age,
         CASE WHEN regexp_matches(trim(f[4], ' '), '^[+-]?[0-9]+$') THEN TRY_CAST(trim(f[4], ' ') AS INTEGER) END AS score
  FROM f),
v AS (SELECT *, coalesce(len(f) >= 4 AND id IS NOT NULL AND age IS NOT NULL AND score IS NOT NULL, false) AS valid FROM p)
"""

PARSE_PROFILE_LINES_SQL = "WITH" + _PROFILE_SQL + """
SELECT line_no, CASE WHEN valid THEN id END AS id, CASE WHEN valid THEN f[2] END AS name,
       CASE WHEN valid THEN age END AS age, CASE WHEN valid THEN score END AS score, valid
FROM v
"""

RANK_PROFILES_SQL = "WITH" + _PROFILE_SQL + """
SELECT row_number() OVER (ORDER BY score DESC, age, id, f[2]) AS position, id, f[2] AS name, age, score
FROM v WHERE valid
"""

TOP_K_PROFILES_SQL = "WITH" + _PROFILE_SQL + """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY score DESC, age, id, f[2]) AS INTEGER) AS position,
         id, f[2] AS name, age, score
  FROM v WHERE valid)
WHERE position <= 10
"""

PART_RANK_SQL = """
SELECT row_number() OVER (ORDER BY score DESC, p_size, p_partkey) AS position, p_partkey, p_name, p_size, score
FROM (SELECT p_partkey, p_name, p_size, CAST(floor(p_retailprice) AS BIGINT) AS score FROM part
      WHERE p_partkey IS NOT NULL AND p_size IS NOT NULL AND p_retailprice IS NOT NULL)
"""
