"""Functions registered for SQL use.

``prefix_name`` is a SQL function (``CREATE TEMPORARY FUNCTION ... RETURN``),
which Catalyst inlines as a built-in expression, so it runs in generated JVM
code rather than in Python. ``int_mean`` is a named SQL aggregate, built as a
vectorised (Arrow) pandas aggregate. Such an aggregate gets the whole column of
a group at once. For groups that grow with the data, it therefore also merges
partial sums and counts, which built-in aggregates compute beforehand.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf

NAME_PREFIX = "Name："  # "Name" followed by a full-width colon (U+FF1A)


def register_prefix_name(spark: SparkSession, name: str = "prefix_name") -> str:
    prefix = NAME_PREFIX.replace("'", "''")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS STRING "
              f"RETURN concat('{prefix}', s)")
    return name


def register_int_mean(spark: SparkSession, name: str = "int_mean") -> str:
    """Register the mean truncated toward zero: nulls are skipped, and no values give null.

    ``int_mean(column)`` takes any integer column; ``int_mean(sums, counts)`` merges
    partial results. The function is defined here so that it is shipped to the Python
    workers by value and needs no installed package there.
    """
    def int_mean(values: pd.Series, counts: pd.Series = None) -> int | None:
        n = int(values.count() if counts is None else counts.sum())
        if n == 0:
            return None
        total = sum(map(int, values.dropna()))
        return total // n if total >= 0 else -(-total // n)

    spark.udf.register(name, pandas_udf(int_mean, "bigint"))
    return name
