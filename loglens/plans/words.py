"""Word counts over text corpora.

Tokens follow ``loglens.functions.text``: split at single spaces after
removing trailing spaces, with an empty line giving one empty token. Tokens
are exploded on the executors and counted with a partial, map-side
aggregate, so a frequent word costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.text import line_tokens, text_lines
from ..operators.aggregates import count_by
from ..operators.ranking import sort_records, top_k, top_n_per_group
from ..operators.sketches import frequent_items
from ..sources.tables import read_table
from ..session import RoundTables, checkpointed, new_work_dir
from ..sources.text import read_lines, write_files_by_key, write_lines

#: Words that every task holds to score documents where they lie.
COMMON_WORDS = 200_000
#: Bytes that the words of one task's documents take, each with its document and count.
TASK_WORDS = 32 << 20


def tokens(lines: DataFrame, value: str = "value", keep: list[str] | None = None,
           keep_empty: bool = True) -> DataFrame:
    """One row per token (column ``word``)."""
    keep = keep or []
    out = lines.select(*keep, F.explode(line_tokens(value)).alias("word"))
    return out if keep_empty else out.where(F.col("word") != "")


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """``(path, line_no, pos, token)`` with 1-based token positions."""
    return lines.select("path", "line_no", F.posexplode(line_tokens("value")).alias("pos", "token")) \
        .select("path", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "token")


def word_counts(lines: DataFrame, value: str = "value", keep_empty: bool = True) -> DataFrame:
    """Every distinct token with its count, largest count first, then word."""
    counts = count_by(tokens(lines, value, keep_empty=keep_empty), "word")
    return counts.orderBy(F.desc("count"), F.asc("word"))


def report_line() -> Column:
    """A count as the report writes it: ``(word,count)``."""
    return F.format_string("(%s,%d)", F.col("word"), F.col("count"))


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Writes ``(word,count)`` lines in count order to a new folder; fails if
    it exists. Range-sorted part files keep the order across files."""
    write_lines(counts, path, report_line(), sort=[F.desc("count"), F.asc("word")])


def top_words(lines: DataFrame, k: int = 20, value: str = "value") -> DataFrame:
    counts = count_by(tokens(lines, value, keep_empty=False), "word")
    return top_k(counts, [F.desc("count"), F.asc("word")], k, rank="rank").select("rank", "word", "count")


def word_counts_per_file(lines: DataFrame) -> DataFrame:
    return count_by(tokens(lines, keep=["path"], keep_empty=False), "path", "word")


def top_words_per_file(lines: DataFrame, n: int = 3) -> DataFrame:
    ranked = top_n_per_group(word_counts_per_file(lines), "path", [F.desc("count"), F.asc("word")], n)
    return ranked.select("path", F.col("rank").cast("int"), "word", "count")


def distinct_word_count(lines: DataFrame) -> DataFrame:
    """One row: distinct non-empty tokens and all non-empty tokens."""
    per_word = count_by(tokens(lines, keep_empty=False), "word")
    return per_word.agg(F.count(F.lit(1)).alias("distinct_words"),
                        F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("total_tokens"))


def approx_top_words(lines: DataFrame, support: float = 0.001, floor: float = 0.0005,
                     error: float = 0.0001) -> DataFrame:
    """Heavy-hitter tokens in bounded memory.

    Reports every token with count at least ``support * N`` and none below
    ``floor * N``; estimates are within ``error * N`` (N = non-empty tokens).
    """
    report_at = (support - error + floor) / 2 if floor + error < support - error else support - error
    found = frequent_items(tokens(lines, keep_empty=False), "word", report_at, error)
    return found.select("word", "est_count")


def document_lines(documents: DataFrame, text: str = "text") -> DataFrame:
    """One row per line of every document (column ``value``)."""
    return documents.select(F.explode(text_lines(text)).alias("value"))


def document_word_counts(documents: DataFrame) -> DataFrame:
    return count_by(tokens(document_lines(documents)), "word")


def common_words(spread: DataFrame, most: int = COMMON_WORDS) -> DataFrame:
    """The words of ``spread`` that the most documents have, ``most`` at the
    utmost. Long words are left out, so the table fits every task's memory."""
    short = spread.where(F.length("word") <= 64)
    least, held = 64, 0
    for row in sorted(short.groupBy(F.floor(F.log2("spread")).alias("level")).count().collect(), reverse=True):
        held += row["count"]
        if held > most:
            break
        least = row.level
    # A plain bound, unlike one on the level, lets the scan skip the rarer words.
    return short.where(F.col("spread") >= 2 ** min(least, 62))


def document_keywords(documents: DataFrame, n: int = 5, common: int = COMMON_WORDS) -> DataFrame:
    """``(doc_id, rank, word, score)``: the ``n`` words of each document that set
    it apart most, by occurrences times ``ln(documents / documents with the
    word)``, rounded to six decimals; ties by word.

    Texts without a word give no row and count nowhere. How many documents have
    a word is written out first: the planner then knows the table's size, and
    adaptive execution can split the partition of a very common word. Words of a
    single document, often most of all words, are left out of that table: a word
    that isn't there has one document. The rest is written by falling number, so
    looking for the common words reads little of it.

    Texts are dealt out by document once, in parts whose words fit a task's
    memory, and their words counted where they lie. Every task knows the
    ``common`` words, which make up most of a text, and keeps the best ``n`` of
    them for each document. Only these and the rarer words are shuffled to be
    scored and ranked together.
    """
    # The empty word stands for the document itself.
    seen = _text_words(documents).select(F.explode(F.array_distinct(F.array_append("words", F.lit("")))).alias("word"))
    held = Observation()
    counted = count_by(seen, "word", name="spread").observe(held, F.sum(F.col("spread") * (F.octet_length("word") + 16)).alias("bytes"))
    spread = RoundTables(documents.sparkSession, "word-spread").save(counted.where("spread > 1").sortWithinPartitions(F.desc("spread")))
    total = F.coalesce(spread.where("word = ''").select(F.max("spread")).scalar(), F.lit(1))
    score = F.round(F.col("uses") * F.log(total / F.col("spread")), 6)
    parts = max(documents.sparkSession.sparkContext.defaultParallelism, (held.get["bytes"] or 0) // TASK_WORDS + 1)
    words = _text_words(documents.select("doc_id", "text").repartition(parts, "doc_id"))
    uses = count_by(words.select("doc_id", F.explode(F.array_remove("words", "")).alias("word")), "doc_id", "word", name="uses")
    known = uses.join(F.broadcast(common_words(spread, common)), "word", "left").withColumn("score", score)
    place = F.row_number().over(Window.partitionBy("doc_id", F.isnull("spread")).orderBy(F.desc("score"), F.asc("word")))
    able = known.withColumn("place", place).where((F.col("place") <= n) | F.isnull("spread")).select("doc_id", "word", "uses")
    scored = able.join(spread, "word", "left").withColumn("spread", F.coalesce("spread", F.lit(1))).withColumn("score", score)
    ranked = top_n_per_group(scored, "doc_id", [F.desc("score"), F.asc("word")], n)
    return ranked.select("doc_id", F.col("rank").cast("int"), "word", "score")


def _text_words(documents: DataFrame) -> DataFrame:
    """The texts that have a word, with the array ``words`` of all their words.
    Where spaces meet, it has empty words too."""
    # Replacing line ends first leaves one plain character to split at, which is twice as fast as a pattern.
    spaced = F.replace(F.replace("text", F.lit("\r\n"), F.lit(" ")), F.lit("\n"), F.lit(" "))
    # A filter on the array would split each text once more, and before it is dealt out.
    return documents.where(F.trim(spaced) != "").withColumn("words", F.split(spaced, " ", -1))


def write_corpus(lines: DataFrame, path: str) -> None:
    """Writes each file's lines, in ``line_no`` order, as text under ``path``
    (one folder per source path)."""
    write_files_by_key(lines, path, "path", "line_no", "value")


def text_lines_round_trip(lines: DataFrame, path: str) -> DataFrame:
    """Writes the corpus as plain text to a new folder and reads it back."""
    write_corpus(lines, path)
    return read_lines(lines.sparkSession, path).select("value")


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_lines")


def word_counts_job(spark, tables_dir, out_path: str | None = None):
    """Counts all tokens and writes the ``(word,count)`` report to
    ``out_path`` (a new folder under the shared folder by default)."""
    counts = checkpointed(word_counts(_lines(spark, tables_dir)))
    write_word_counts(counts, out_path or new_work_dir(spark, "word-counts") + "/report")
    return counts


def word_count_report_lines_job(spark, tables_dir, out_path: str | None = None):
    """Writes the ``(word,count)`` report and returns its lines with their places."""
    counts = checkpointed(count_by(tokens(_lines(spark, tables_dir)), "word"))
    write_word_counts(counts, out_path or new_work_dir(spark, "word-count-lines") + "/report")
    placed = sort_records(counts, [F.desc("count"), F.asc("word")], "position")
    return placed.select(F.col("position").cast("bigint").alias("position"), report_line().alias("line"))


def top_words_job(spark, tables_dir):
    return top_words(_lines(spark, tables_dir))


def tokenize_lines_job(spark, tables_dir):
    return tokenize_lines(_lines(spark, tables_dir))


def word_counts_per_file_job(spark, tables_dir):
    return word_counts_per_file(_lines(spark, tables_dir))


def top_words_per_file_job(spark, tables_dir):
    return top_words_per_file(_lines(spark, tables_dir))


def distinct_word_count_job(spark, tables_dir):
    return distinct_word_count(_lines(spark, tables_dir))


def approx_top_words_job(spark, tables_dir):
    return approx_top_words(_lines(spark, tables_dir))


def document_word_counts_job(spark, tables_dir):
    return document_word_counts(read_table(spark, tables_dir, "documents"))


def document_keywords_job(spark, tables_dir):
    return document_keywords(read_table(spark, tables_dir, "documents"))


def text_lines_round_trip_job(spark, tables_dir, out_path: str | None = None):
    out = out_path or new_work_dir(spark, "corpus-text") + "/files"
    return text_lines_round_trip(_lines(spark, tables_dir), out)


# Expected-result SQL (DuckDB) for the word jobs.
_TOKENS_SQL = """
toks AS (
  SELECT *, unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                        ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM word_lines)
"""

WORD_COUNTS_SQL = "WITH" + _TOKENS_SQL + """
SELECT word, count(*) AS count FROM toks GROUP BY word
"""

TOP_WORDS_SQL = "WITH" + _TOKENS_SQL + """
SELECT CAST(rn AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (ORDER BY count DESC, word) AS rn
  FROM (SELECT word, count(*) AS count FROM toks WHERE word <> '' GROUP BY word))
WHERE rn <= 20
"""

TOKENIZE_LINES_SQL = """
SELECT path, line_no, CAST(pos AS INTEGER) AS pos, toks[pos] AS token FROM (
  SELECT path, line_no, toks, unnest(range(1, len(toks) + 1)) AS pos FROM (
    SELECT path, line_no,
           CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(value, ' '), ' ') END AS toks
    FROM word_lines))
"""

WORD_COUNTS_PER_FILE_SQL = "WITH" + _TOKENS_SQL + """
SELECT path, word, count(*) AS count FROM toks WHERE word <> '' GROUP BY ALL
"""

WORD_COUNT_REPORT_LINES_SQL = "WITH" + _TOKENS_SQL + """
SELECT row_number() OVER (ORDER BY count DESC, word) AS position, '(' || word || ',' || count || ')' AS line
FROM (SELECT word, count(*) AS count FROM toks GROUP BY ALL)
"""

TOP_WORDS_PER_FILE_SQL = "WITH" + _TOKENS_SQL + """
SELECT path, CAST(rn AS INTEGER) AS rank, word, count FROM (
  SELECT *, row_number() OVER (PARTITION BY path ORDER BY count DESC, word) AS rn
  FROM (SELECT path, word, count(*) AS count FROM toks WHERE word <> '' GROUP BY ALL))
WHERE rn <= 3
"""

DISTINCT_WORD_COUNT_SQL = "WITH" + _TOKENS_SQL + """
SELECT count(DISTINCT word) AS distinct_words, count(*) AS total_tokens FROM toks WHERE word <> ''
"""

DOCUMENT_WORD_COUNTS_SQL = """
WITH lines AS (SELECT unnest(string_split_regex(text, '\\r?\\n')) AS value FROM documents WHERE text IS NOT NULL),
toks AS (
  SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS word
  FROM lines)
SELECT word, count(*) AS count FROM toks GROUP BY word
"""

DOCUMENT_KEYWORDS_SQL = """
WITH toks AS (SELECT doc_id, unnest(string_split_regex(text, ' |\\r?\\n')) AS word FROM documents WHERE text IS NOT NULL),
tf AS (SELECT doc_id, word, count(*) AS tf FROM toks WHERE word <> '' GROUP BY ALL),
df AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
scored AS (SELECT doc_id, word, round(tf * ln((SELECT count(DISTINCT doc_id) FROM tf) / df), 6) AS score FROM tf JOIN df USING (word))
SELECT doc_id, CAST(rank AS INTEGER) AS rank, word, score FROM (
  SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY score DESC, word) AS rank FROM scored)
WHERE rank <= 5
"""

TEXT_LINES_ROUND_TRIP_SQL = "SELECT value FROM word_lines"
