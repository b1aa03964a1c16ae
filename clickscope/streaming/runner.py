"""Starting, draining and resuming streaming queries, and the batch-versioned
tables their micro-batches write."""

from __future__ import annotations

import os
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.errors import AnalysisException

AD_CLICK_SCHEMA = "record_id BIGINT, arrival_ts TIMESTAMP, value STRING"


def file_glob(path: str) -> str:
    """A glob matching exactly one file, so a single table file can feed a
    file stream source (which otherwise expects a folder)."""
    head, name = os.path.split(path)
    return os.path.join(head, f"[{name[0]}]{name[1:]}") if name else path


def read_click_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Click records as a stream: from Parquet files (a folder, or a glob), or a stream that has them already."""
    if isinstance(source, DataFrame):
        return source
    return read_file_stream(spark, source, AD_CLICK_SCHEMA, max_files_per_trigger)


def read_file_stream(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def write_batch_partition(df: DataFrame, path: str, batch_id: int) -> None:
    """Replace one batch's partition of a batch-versioned Parquet table."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))


def read_versions(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """All batch partitions of a versioned table (those below ``before`` if given).

    A folder that does not exist yet is an empty table; any other fault in reading it is an error."""
    full = schema + ", batch_id BIGINT"
    try:
        df = spark.read.schema(full).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)
    return df if before is None else df.where(F.col("batch_id") < before)


def latest_version(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The rows of the last batch that has any."""
    versions = read_versions(spark, path, schema, before)
    last = versions.agg(F.max("batch_id")).first()[0]
    return versions.where(F.col("batch_id") == F.lit(last)).drop("batch_id")


def latest_by_key(versions: DataFrame, keys: list[str]) -> DataFrame:
    """The row of each key from its latest batch.

    ``max_by`` is an ordinary aggregate, so versions are reduced map-side
    before the shuffle instead of sorting every version of every key."""
    values = [c for c in versions.columns if c not in keys and c != "batch_id"]
    latest = versions.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    order = [c for c in versions.columns if c != "batch_id"]
    return latest.select(*keys, "_v.*").select(*order)


def run_foreach_batch(stream: DataFrame, step: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "append", available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Start ``step`` on every micro-batch.  With ``available_now`` the query
    processes everything present and stops, which is also how a stopped
    interval job drains its received input on the same checkpoint."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint) \
        .foreachBatch(step)
    writer = writer.trigger(availableNow=True) if available_now else \
        writer.trigger(processingTime=processing_time or "3 seconds")
    return writer.start()


def drain(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until the query finished its input, then surface any failure.

    Returns only once the session no longer lists the query as active, so the
    same checkpoint can be restarted right away."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    spark = SparkSession.getActiveSession()
    deadline = time.monotonic() + 30
    while spark is not None and any(q.id == query.id for q in spark.streams.active) \
            and time.monotonic() < deadline:
        time.sleep(0.05)


def stop_gracefully(spark: SparkSession, query: StreamingQuery, build: Callable[[], StreamingQuery]) -> None:
    """Stop an interval-triggered query, then finish what was received by running
    the same job once with ``availableNow`` on its checkpoint."""
    query.stop()
    drain(build())
