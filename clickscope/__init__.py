"""clickscope: clickstream, advertising and web-log analytics on Spark.

Every job takes a SparkSession plus input locations and returns a DataFrame;
the work is expressed with DataFrame / SQL operators so Catalyst can push
filters into the Parquet scans, prune columns and pick join strategies.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
