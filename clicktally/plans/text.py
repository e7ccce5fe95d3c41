"""Batch jobs over the text-line table ``corpus_lines`` of a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktally.operators import words as W
from clicktally.sources.tables import read_table

TOP_K = 100


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "corpus_lines")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each space-separated token over all lines."""
    return W.word_counts(_lines(spark, folder))


def line_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of each line, with its position."""
    return W.tokens(_lines(spark, folder), keep=("source_file", "line_no"))


def top_words(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k most frequent tokens with counts and ranks."""
    return W.top_words(W.word_counts(_lines(spark, folder)), k)


def word_lengths_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Per line, its tokens, empty tokens and characters."""
    return W.line_shapes(_lines(spark, folder))


def approx_distinct_words(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tokens per file and overall."""
    return W.approx_distinct_tokens(_lines(spark, folder), "source_file")


def file_word_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How much each word stands out in each file: often used there, and in few other files."""
    return W.word_weights(_lines(spark, folder))


def word_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """How much more often two words stand next to each other than chance would have it."""
    return W.collocations(_lines(spark, folder))


# DuckDB: tokens of each corpus line, split as the jobs define it.
_TOKENS = """
WITH _l AS (
  SELECT source_file, line_no, line,
         CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ' '), ' ') END AS _t
  FROM corpus_lines),
tok AS (
  SELECT source_file, line_no, generate_subscripts(_t, 1) - 1 AS pos, unnest(_t) AS token FROM _l)
"""

WORD_COUNT_SQL = _TOKENS + """
SELECT token AS word, count(*) AS cnt FROM tok GROUP BY token
"""

LINE_TOKENS_SQL = _TOKENS + """
SELECT source_file, line_no, pos::INTEGER AS pos, token FROM tok
"""

TOP_WORDS_SQL = _TOKENS + """
SELECT (row_number() OVER (ORDER BY cnt DESC, word ASC))::INTEGER AS rank, word, cnt
FROM (SELECT token AS word, count(*) AS cnt FROM tok GROUP BY token)
ORDER BY cnt DESC, word ASC LIMIT 100
"""

WORD_LENGTHS_BY_LINE_SQL = _TOKENS + """
SELECT source_file, line_no, len(_t)::INTEGER AS tokens,
       len(list_filter(_t, lambda x: x = ''))::INTEGER AS empty_tokens, length(line)::INTEGER AS chars
FROM _l
"""

# DuckDB: exact distinct tokens per file and overall, the figures the estimates approximate.
EXACT_DISTINCT_WORDS_SQL = _TOKENS + """
SELECT source_file, count(DISTINCT token) AS words FROM tok GROUP BY ROLLUP (source_file)
"""

FILE_WORD_WEIGHTS_SQL = """
WITH w AS (SELECT source_file, unnest(list_filter(string_split(line, ' '), lambda x: x <> '')) AS word FROM corpus_lines),
c AS (SELECT source_file, word, count(*) AS cnt FROM w GROUP BY ALL),
f AS (SELECT word, count(*) AS files FROM c GROUP BY word)
SELECT source_file, word, cnt, files, cnt * ln((SELECT count(DISTINCT source_file) FROM corpus_lines) / files) AS weight FROM c JOIN f USING (word)
"""

WORD_COLLOCATIONS_SQL = """
WITH l AS (SELECT list_filter(string_split(line, ' '), lambda x: x <> '') AS w FROM corpus_lines),
p AS (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM l WHERE len(w) > 1),
c AS (SELECT word, next_word, count(*) AS cnt FROM p GROUP BY ALL)
SELECT word, next_word, cnt, cnt * (SELECT count(*) FROM p) / (
  (sum(cnt) OVER (PARTITION BY word))::DOUBLE * (sum(cnt) OVER (PARTITION BY next_word))::DOUBLE) AS lift FROM c
"""
