"""Structured Streaming jobs over the ad-click log and text folders.

Streams read files (or a Kafka topic) with ``readStream``, run the same
column expressions as the batch jobs, and write through ``foreachBatch``
into Parquet folders partitioned by ``batch_id``.  Each micro-batch
overwrites only its own partition, so a replayed batch changes nothing, and
the query checkpoint lets a stopped job resume where it left off.
"""
