"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from clickscope.session import new_work_dir

#: Folders written by ``stored`` since the innermost ``temporary_tables`` block began.
_written: ContextVar[list[str]] = ContextVar("written")

#: Bytes of texts that go to a Python worker at once.
BATCH_BYTES = 8 << 20


def send_small_batches(spark: SparkSession) -> None:
    """Bound what the session sends to Python workers at once by bytes, since texts can be long.

    A smaller bound that the session has already stays."""
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(key, min(BATCH_BYTES, int(spark.conf.get(key, str(BATCH_BYTES)))))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and return a reader of that table.

    This cuts the lineage: what follows reads the files again when an executor
    is lost, and sees the same rows each time even if ``df`` is not deterministic.
    """
    spark = df.sparkSession
    send_small_batches(spark)
    path = new_work_dir(spark, name)
    _written.get([]).append(path)
    df.write.option("compression", "zstd").parquet(path)
    # Spark deletes exchanged data once its driver has collected the plan as garbage. On a quiet driver
    # that can take half an hour.
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Delete what ``stored`` writes within the block when the block ends.

    Gives a function like ``stored`` for the results, whose tables outlive the block. Nothing
    else that reads a table of the block may be used after it.
    """
    outer, inner = _written.get([]), []

    def result(df: DataFrame, name: str) -> DataFrame:
        table = stored(df, name)
        outer.append(inner.pop())
        return table

    token = _written.set(inner)
    try:
        yield result
    finally:
        _written.reset(token)
        for name in inner:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
