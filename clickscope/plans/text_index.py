"""An index of whole text files: where in which file each word stands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Positions count through a whole file, line by line.
TEXT_SEARCH_INDEX_SQL = """
WITH w AS (
  SELECT file_path, line_no, unnest(string_split(value, ' ')) AS word, generate_subscripts(string_split(value, ' '), 1) AS i
  FROM text_lines
), p AS (
  SELECT word, file_path, row_number() OVER (PARTITION BY file_path ORDER BY line_no, i) AS pos FROM w WHERE word <> ''
)
SELECT word, file_path, count(*)::BIGINT AS occurrences, list(pos ORDER BY pos)::BIGINT[] AS positions
FROM p GROUP BY 1, 2
"""


def word_positions(files: DataFrame) -> DataFrame:
    """One row per word and file (``file_path``, ``content``), with the numbers of the word in the file.

    Words stand between spaces and line feeds and are compared exactly; they are
    numbered from 1 through the whole file. A file without words gives no row.
    """
    words = F.filter(F.split("content", "[ \\n]", -1), lambda word: word != "")
    placed = files.select("file_path", F.posexplode(words).alias("place", "word"))
    return placed.groupBy("word", "file_path").agg(
        F.count("*").alias("occurrences"), F.sort_array(F.collect_list(F.col("place").cast("long") + 1)).alias("positions"))
