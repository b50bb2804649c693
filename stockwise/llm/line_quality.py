"""Judge documents line by line.

Each line stands or falls by its own: lines of signs, navigation, shouting,
boilerplate or without the end of a sentence are removed.  A document that
loses too much of its text that way is rejected, as is one that is short or
repeats itself.  All of it is column expressions.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwise.llm.words import WORD, count_words
from stockwise.sources.tables import read_table

#: Documents with fewer words are rejected.
LEAST_WORDS = 50

#: Highest percentage of words in repeated three-word windows.
MOST_REPEATED = 50

#: Share of its words that a document keeps at least after line cleaning.
LEAST_KEPT = 0.5

#: Characters of markup, menus and decoration, and how many a line may have for each word.
SYMBOLS = "#*$%&|<>"
MOST_SYMBOLS = 0.3

#: A line of running text has the end of a sentence, unless it is a heading of a few words.
SENTENCE_END = r"[.!?…。！？:;][\"'”’»)\]]*(\s|$)"
HEADING_WORDS = 10

#: Phrases of web page furniture, in lower case.
BOILERPLATE = (
    "enable javascript", "accept cookies", "accept all cookies", "cookie policy", "privacy policy", "terms of use", "terms of service",
    "all rights reserved", "lorem ipsum", "skip to content", "skip to main content", "subscribe to our newsletter",
)


def count_symbols(text: Column) -> Column:
    return (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long")


def line_stands(line: Column, words: Column) -> Column:
    """Whether a line with that many words is part of the text proper."""
    lower = F.lower(line)
    shouting = (words > 3) & (F.upper(line) == line) & (lower != line)
    boilerplate = reduce(or_, (F.contains(lower, F.lit(phrase)) for phrase in BOILERPLATE))
    return (count_symbols(line) <= MOST_SYMBOLS * words) & (line.rlike(SENTENCE_END) | (words <= HEADING_WORDS)) & ~shouting & ~boilerplate


def judge_lines(documents: DataFrame) -> DataFrame:
    """Quality figures and verdict for every row of ``documents`` (doc_id, text).

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and n_clean_words (words left after line
    cleaning).  A null text counts as empty and fails; repeated rows give a row
    each; other columns are ignored; an empty table gives an empty result.
    """
    text, lines, words, windows, order, repeated = map(F.col, ("text", "lines", "words", "windows", "in_order", "repeated"))
    parts = (
        documents.select("doc_id", F.coalesce(text, F.lit("")).alias("text"))
        .withColumns({"words": F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), "lines": F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))})
        .withColumn("n_words", F.size(words).cast("long"))
        .withColumn(
            "windows",
            F.when(
                F.col("n_words") > 3,
                F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))),
            ),
        )
        # Most texts repeat no window and need no search for where they do.
        .withColumn("in_order", F.when(F.size(F.array_distinct(windows)) < F.size(windows), F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
        .withColumn(
            "repeated",
            F.transform(
                F.filter(order, lambda x, i: F.get(order, i - 1)["h"].eqNullSafe(x["h"]) | F.get(order, i + 1)["h"].eqNullSafe(x["h"])),
                lambda x: x["i"],
            ),
        )
    )
    covered = F.array_distinct(F.concat(repeated, F.transform(repeated, lambda i: i + 1), F.transform(repeated, lambda i: i + 2)))
    counted = F.transform(lines, lambda line: F.struct(line.alias("line"), count_words(line).alias("n")))
    standing = F.filter(counted, lambda x: line_stands(x["line"], x["n"]))
    clean = F.aggregate(standing, F.lit(0).cast("long"), lambda total, x: total + x["n"])
    figures = parts.select(
        "doc_id",
        "n_words",
        F.length(F.translate(text, " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        count_symbols(text).alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.size(covered), F.lit(0)).cast("long").alias("n_repeat_words"),
        clean.alias("n_clean_words"),
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return figures.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("n_clean_words") >= LEAST_KEPT * F.col("n_words"))
    )


def judge_lines_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures and verdict for all documents."""
    return judge_lines(read_table(spark, root, "documents"))
