"""Ad clicks as records of a message topic.

A topic numbers the records of each partition, so only partition and offset together
name a record. Both fit into the one number that the click jobs know a record by. It
is the same whenever the record is read again.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.session import new_work_dir
from clickscope.sources.lines import accepted, parse_ad_click_values, rejected
from clickscope.sources.tables import table_path
from clickscope.plans.ads import PARSED_VALUE_SQL
from clickscope.streaming.runner import (
    drain, file_glob, read_file_stream, read_versions, run_foreach_batch, write_batch_partition,
)

TOPIC_SCHEMA = "topic STRING, partition BIGINT, offset BIGINT, timestamp TIMESTAMP, key STRING, value STRING"
#: Offsets up to 2**48 and 2**15 partitions fit into a record id.
OFFSET_BITS = 48

AD_CLICKS_FROM_TOPIC_SQL = PARSED_VALUE_SQL.format(
    columns='"partition", "offset", timestamp AS arrival_ts', source="ad_topic_records WHERE topic = 'topic'") + """
SELECT "partition", "offset", arrival_ts, make_timestamp(ms * 1000) AS event_time,
       strftime(make_timestamp(ms * 1000), '%Y-%m-%d') AS day, area, city, user_id, ad_id
FROM clicks
"""


def record_id(partition: Column, offset: Column) -> Column:
    fits = partition.between(0, (1 << 63 - OFFSET_BITS) - 1) & offset.between(0, (1 << OFFSET_BITS) - 1)
    return F.when(fits, F.shiftleft(partition, OFFSET_BITS).bitwiseOR(offset)) \
        .otherwise(F.raise_error(F.lit("a partition or offset is too large for a record id")).cast("bigint"))


def partition_and_offset(record: Column) -> list[Column]:
    """What :func:`record_id` was made of."""
    return [F.shiftright(record, OFFSET_BITS).alias("partition"), record.bitwiseAND((1 << OFFSET_BITS) - 1).alias("offset")]


def as_click_records(records: DataFrame, topic: str) -> DataFrame:
    """Records of one topic in the form that every click job reads: ``record_id``, ``arrival_ts`` and ``value``."""
    return records.where(F.col("topic") == topic).select(
        record_id(F.col("partition").cast("bigint"), F.col("offset")).alias("record_id"),
        F.col("timestamp").alias("arrival_ts"), F.col("value").cast("string").alias("value"))


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """The click records of a topic as a stream (needs the Kafka connector)."""
    records = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers) \
        .option("subscribe", topic).option("startingOffsets", "earliest").load()
    return as_click_records(records, topic)


def run_topic_clicks(click_records: DataFrame, out: str, quarantine: str, checkpoint: str) -> None:
    """Write the accepted clicks of a stream, and the rejected records with partition and offset.

    Each micro-batch replaces its own partition of both, so one that runs again loses and doubles nothing."""
    def step(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_ad_click_values(batch).persist()
        write_batch_partition(accepted(parsed).drop("value"), out, batch_id)
        write_batch_partition(rejected(parsed, partition_and_offset(F.col("record_id"))), quarantine, batch_id)
        parsed.unpersist()

    drain(run_foreach_batch(click_records, step, checkpoint))


def read_topic_clicks(spark: SparkSession, out: str) -> DataFrame:
    clicks = read_versions(spark, out, "record_id BIGINT, arrival_ts TIMESTAMP, event_time TIMESTAMP, day STRING, "
                                       "area STRING, city STRING, user_id STRING, ad_id STRING").drop("batch_id")
    return clicks.select(*partition_and_offset(F.col("record_id")), *clicks.columns[1:])


def ad_clicks_from_topic(spark: SparkSession, base_dir: str, topic: str = "topic", work_dir: str | None = None) -> DataFrame:
    """The typed clicks of a topic whose records lie in a table, read as a stream."""
    root = work_dir or new_work_dir(spark, "topic-clicks")
    records = read_file_stream(spark, file_glob(table_path(base_dir, "ad_topic_records")), TOPIC_SCHEMA)
    out = os.path.join(root, "clicks")
    run_topic_clicks(as_click_records(records, topic), out, os.path.join(root, "quarantine"), os.path.join(root, "checkpoint"))
    return read_topic_clicks(spark, out)
