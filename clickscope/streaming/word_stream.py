"""Word counts over text files as they arrive in a watched folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.plans.words import count_words
from clickscope.streaming.runner import drain, latest_by_key, read_versions, run_foreach_batch, write_batch_partition


#: Bytes of new files that one micro-batch takes, or a single longer file.
BATCH_BYTES = 256 << 20


def run_word_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Count words of new files as they appear; each file is picked up once
    (the file source records it in the checkpoint).

    Every micro-batch visits all partitions of the counts, and each reports to Spark's
    driver. Batches are therefore bounded by bytes, unless a number of files is given."""
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if max_files_per_trigger is None else ("maxFilesPerTrigger", max_files_per_trigger)
    lines = spark.readStream.option(*limit).text(folder, lineSep="\n")
    counts = count_words(lines)

    def step(batch: DataFrame, batch_id: int) -> None:
        write_batch_partition(batch, out, batch_id)

    drain(run_foreach_batch(counts, step, checkpoint, output_mode="update"))


def read_word_totals(spark: SparkSession, out: str) -> DataFrame:
    return latest_by_key(read_versions(spark, out, "word STRING, count BIGINT"), ["word"])


def stream_word_count(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """Run the word stream over ``folder`` and return the totals after every file."""
    out = os.path.join(work_dir, "out")
    run_word_stream(spark, folder, out, os.path.join(work_dir, "checkpoint"))
    return read_word_totals(spark, out).select("word", F.col("count").cast("bigint"))
