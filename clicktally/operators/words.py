"""Word counting over tables of text lines.

A line's tokens come from splitting on single spaces after dropping trailing
spaces: a line of only spaces has no tokens, an empty line has one empty token,
and leading or doubled spaces give empty tokens. Case, punctuation, tabs and
Unicode forms are kept, so tokens compare as exact strings.

Counting explodes tokens and aggregates by word; Spark aggregates partially
before the shuffle, so a word as common as ``the`` costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktally.functions.text import space_tokens


def tokens(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token with its 0-based position in the line."""
    return lines.select(*keep, F.posexplode(space_tokens(line_col)).alias("pos", "token")).select(
        *keep, F.col("pos").cast("int").alias("pos"), "token"
    )


def word_counts(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """(word, cnt) for every distinct token."""
    words = lines.select(F.explode(space_tokens(line_col)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("cnt"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """The k most frequent words, ties broken by word in code point order, ranked 1..k.

    The limit runs as a per-partition top-k followed by a merge of k rows per
    task, so only k rows are ever ranked together.
    """
    top = counts.orderBy(F.col("cnt").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("cnt").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "cnt")


def line_shapes(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("source_file", "line_no")) -> DataFrame:
    """Per line: token count, empty-token count and length in code points."""
    t = space_tokens(line_col)
    return lines.select(
        *keep,
        F.size(t).cast("int").alias("tokens"),
        F.size(F.filter(t, lambda x: x == F.lit(""))).cast("int").alias("empty_tokens"),
        F.char_length(line_col).cast("int").alias("chars"),
    )


def approx_distinct_tokens(lines: DataFrame, group_col: str, line_col: str = "line", lg_k: int = 14) -> DataFrame:
    """Estimated distinct tokens per group and, in a row with a null group, over all lines.

    Each group keeps a mergeable HLL sketch (exact while a group holds few
    distinct tokens, about 1% error at lg_k 14); the overall estimate is the
    union of the group sketches, so the lines are read and aggregated once.
    Words go in as hashes, because sketches of text skip the empty token.
    """
    words = lines.select(group_col, F.explode(space_tokens(line_col)).alias("word"))
    sketches = words.groupBy(group_col).agg(F.hll_sketch_agg(F.xxhash64("word"), lg_k).alias("_s")).cache()
    per_group = sketches.select(group_col, F.hll_sketch_estimate("_s").alias("words"))
    overall = sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("_s")).alias("words")).select(
        F.lit(None).cast(lines.schema[group_col].dataType).alias(group_col), "words"
    )
    return per_group.unionByName(overall)


def spaced_words(line_col: str = "line") -> Column:
    """The non-empty pieces of a line between single spaces."""
    return F.filter(F.split(line_col, " "), lambda word: word != "")


def word_weights(lines: DataFrame, file_col: str = "source_file", line_col: str = "line") -> DataFrame:
    """Each word of each file with its occurrences ``cnt``, the number of ``files`` that hold it, and ``weight = cnt * ln(all files / files)``.

    A word as common as ``the`` is in nearly every file: its rows meet its number of files in a join, which the adaptive
    planner splits over several tasks.
    """
    every = lines.agg(F.count_distinct(file_col)).first()[0]
    counts = lines.select(file_col, F.explode(spaced_words(line_col)).alias("word")).groupBy(file_col, "word").agg(F.count("*").alias("cnt"))
    files = counts.groupBy("word").agg(F.count("*").alias("files"))
    weight = F.col("cnt") * F.log(F.lit(float(every)) / F.col("files"))
    return counts.join(files, "word").select(file_col, "word", "cnt", "files", weight.alias("weight"))


def collocations(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Pairs of neighbouring words with their occurrences ``cnt`` and ``lift``, how much more often they meet than by chance."""
    words = lines.select(spaced_words(line_col).alias("words")).where(F.size("words") > 1)
    pairs = words.select(F.explode(F.arrays_zip(F.expr("slice(words, 1, size(words) - 1)").alias("word"), F.expr("slice(words, 2, size(words) - 1)").alias("next_word"))).alias("pair"))
    pairs = pairs.select("pair.word", "pair.next_word").groupBy("word", "next_word").agg(F.count("*").alias("cnt"))
    every = pairs.agg(F.sum("cnt")).first()[0]
    begin = pairs.groupBy("word").agg(F.sum("cnt").alias("begin"))
    end = pairs.groupBy("next_word").agg(F.sum("cnt").alias("end"))
    lift = F.col("cnt") * F.lit(float(every or 0)) / (F.col("begin").cast("double") * F.col("end"))
    return pairs.join(begin, "word").join(end, "next_word").select("word", "next_word", "cnt", lift.alias("lift"))
