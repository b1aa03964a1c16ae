"""Word frequency over the text line files, and the file round trips that
carry word counts (text folders and Hadoop sequence files)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.functions.columns import split_fields
from clickscope.operators.ranking import top_k
from clickscope.session import new_work_dir
from clickscope.sources.tables import read_table

# Words of every line, split on single spaces, empty tokens dropped.
WORD_COUNT_SQL = """
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(value, ' ')) AS word FROM text_lines)
WHERE word <> ''
GROUP BY word
"""

TOP_WORDS_SQL = """
SELECT word, count, row_number() OVER (ORDER BY count DESC, word DESC)::INTEGER AS position
FROM (""" + WORD_COUNT_SQL + """) t
ORDER BY count DESC, word DESC
LIMIT 3
"""

FILE_CONTENTS_SQL = """
SELECT file_path, string_agg(value, chr(10) ORDER BY line_no) AS content, count(*)::BIGINT AS line_count
FROM text_lines GROUP BY file_path
"""


def tokens(lines: DataFrame, column: str = "value") -> DataFrame:
    """One row per space-separated token; a tab or other character stays inside its token."""
    return lines.select(F.explode(split_fields(column, " ")).alias("word")).where(F.col("word") != "")


def count_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """(word, count) with map-side partial aggregation, so a very frequent word
    costs one shuffle row per map task."""
    return tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count every space-separated word of the text line files (exact, case-sensitive)."""
    return count_words(read_table(spark, base_dir, "text_lines").select("value"))


def top_words(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent words; ties by word descending."""
    counts = word_count(spark, base_dir)
    ranked = top_k(counts, [F.col("count").desc(), F.col("word").desc()], k)
    return ranked.select("word", "count", F.col("position").cast("int"))


def file_contents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each text file whole: its lines joined by newlines in line order."""
    lines = read_table(spark, base_dir, "text_lines")
    ordered = F.array_sort(F.collect_list(F.struct("line_no", "value")))
    return lines.groupBy("file_path").agg(
        F.array_join(F.transform(ordered, lambda s: s["value"]), "\n").alias("content"),
        F.count(F.lit(1)).alias("line_count"),
    )


def format_pair(word: str = "word", count: str = "count") -> F.Column:
    """A word count as the text ``(word,count)``."""
    return F.concat(F.lit("("), F.col(word), F.lit(","), F.col(count).cast("string"), F.lit(")"))


def write_counts_text(counts: DataFrame, path: str) -> str:
    """Write counts as text lines, replacing earlier output in ``path``."""
    counts.select(format_pair().alias("value")).write.mode("overwrite").text(path)
    return path


def export_word_counts_text(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write word counts as a folder of ``(word,count)`` lines and read the folder back."""
    path = out_dir or new_work_dir(spark, "word-counts-text")
    write_counts_text(word_count(spark, base_dir), path)
    return spark.read.text(path, lineSep="\n")


def write_counts_sequence_file(counts: DataFrame, path: str) -> str:
    """Save (word, count) pairs as a Hadoop SequenceFile of Text / LongWritable."""
    counts.rdd.map(lambda r: (r["word"], int(r["count"]))).saveAsSequenceFile(path)
    return path


def read_counts_sequence_file(spark: SparkSession, path: str) -> DataFrame:
    pairs = spark.sparkContext.sequenceFile(path, "org.apache.hadoop.io.Text",
                                            "org.apache.hadoop.io.LongWritable")
    return spark.createDataFrame(pairs, "word STRING, count BIGINT")


def word_counts_sequence_file(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save word counts as a sequence-file folder and load them back."""
    path = out_dir or new_work_dir(spark, "word-counts-seq")
    write_counts_sequence_file(word_count(spark, base_dir), path)
    return read_counts_sequence_file(spark, path)


EXPORT_WORD_COUNTS_TEXT_SQL = """
SELECT '(' || word || ',' || count::VARCHAR || ')' AS value FROM (""" + WORD_COUNT_SQL + """) t
"""
