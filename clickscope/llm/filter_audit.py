"""How document filters interact: what each one removes in every order of application.

A document is described by which filters it fails, one bit each. Counting documents
by these bits gives a small contingency table per part of the corpus, however many
documents there are. It is reshaped to a tensor with one axis of length two (pass,
fail) per filter. Applying filters in some order then means choosing pass, fail or
both along each axis, and one tensor contraction answers all steps of all orders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.kept import release
from clickscope.llm.storage import stored
from clickscope.sources.tables import read_table

PASS, FAIL, ALL = (1, 0), (0, 1), (1, 1)
MEASURES = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"


def audit_orders(counts: np.ndarray, filters: str) -> pd.DataFrame:
    """Every step of every order for one part.

    ``counts`` has three rows (documents, good ones, toxic ones) and one column for
    each combination of failed filters; filter number i is the bit 2**i.
    """
    size = len(filters)
    # The last axis of the reshaped table is the lowest bit.
    tensor = counts.reshape(3, *(2,) * size).transpose(0, *range(size, 0, -1))
    orders = list(permutations(range(size)))
    steps = [(order, step) for order in orders for step in range(size)]

    def contract(choose) -> np.ndarray:
        """The three counts at each step, where ``choose(place, step)`` selects along the axis of the filter at ``place``."""
        axes = np.zeros((size, len(steps), 2), np.int64)
        for row, (order, step) in enumerate(steps):
            for place, filter_no in enumerate(order):
                axes[filter_no, row] = choose(place, step)
        letters = ascii_lowercase[:size]
        return np.einsum(f"z{letters}," + ",".join(f"y{x}" for x in letters) + "->yz", tensor, *axes, optimize=True)

    kept = contract(lambda place, step: PASS if place <= step else ALL)
    removed = contract(lambda place, step: PASS if place < step else FAIL if place == step else ALL)
    failing = contract(lambda place, step: FAIL if place == step else ALL)
    unique = contract(lambda place, step: FAIL if place == step else PASS)
    now = np.array([order[step] for order, step in steps])
    shapley = np.bincount(now, removed[:, 0], size).astype(np.int64)
    return pd.DataFrame({
        "filter_order": ["".join(filters[i] for i in order) for order, _ in steps],
        "step": np.array([step + 1 for _, step in steps], np.int32),
        "kept": kept[:, 0], "removed": removed[:, 0], "redundant": failing[:, 0] - removed[:, 0],
        "unique_fails": unique[:, 0], "good_lost": removed[:, 1], "toxic_lost": removed[:, 2],
        "shapley": shapley[now]})


def filter_interactions(failures: DataFrame, filters: str) -> DataFrame:
    """Audit all orders of the filters named by the letters of ``filters``, for each ``part``.

    ``failures`` has one row per document: ``part`` (null counts as an empty name),
    ``failed`` (the sum of 2**i over the filters that it fails, i being the filter's
    place in ``filters``) and the booleans ``good`` and ``toxic`` (null: false). The
    result has a row for every part, order and step, zeros included: with n filters
    n * n! rows a part. An empty table gives no rows; further columns are ignored.
    """
    number = F.count(F.lit(1))
    counts = (failures.groupBy(F.coalesce("part", F.lit("")).alias("part"), "failed")
              .agg(number.alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")))

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        table = np.zeros((3, 1 << len(filters)), np.int64)
        table[:, rows["failed"]] = rows[["documents", "good", "toxic"]].to_numpy().T
        found = audit_orders(table, filters)
        found.insert(0, "part", key[0])
        return found

    return counts.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{m} long" for m in MEASURES))


def text_failures(text: Column) -> Column:
    """Which rules about its own text a document breaks, as a sum of bits.

    1: fewer than 100 words; 2: under 80 % of the words are different; 4: over 10 % of
    the characters are capitals A-Z; 8: it holds one of ``#$%&*|``. Words stand between
    ASCII white space. A null text is an empty one.
    """

    @F.arrow_udf("int")
    def judged(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release()
        for texts in batches:
            failed = []
            for value in texts.cast(pa.binary()):
                raw = value.as_py() or b""
                words = raw.split()
                characters = len(raw) if raw.isascii() else len(raw.decode("utf-8", "replace"))
                capitals = len(raw) - len(raw.translate(None, CAPITALS))
                failed.append((len(words) < 100) + 2 * (100 * len(set(words)) < 80 * len(words))
                              + 4 * (100 * capitals > 10 * characters) + 8 * (len(raw.translate(None, SYMBOLS)) < len(raw)))
            yield pa.array(failed, pa.int32())

    return judged(text)


COPY = 16


def with_copies_and_labels(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """Set the bit ``COPY`` where a smaller ``doc_id`` has the same ``digest``, and add ``good`` and ``toxic``.

    Only the smallest id of each text is joined back, on both columns, so a text that
    very many documents share is no join key. A row without an id is never a copy, and
    of several labels of one document any may say that it is good or toxic.
    """
    originals = (judged.where(F.col("doc_id").isNotNull()).groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
                 .withColumn("original", F.lit(True)))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    copied = F.col("doc_id").isNotNull() & F.col("original").isNull()
    return (judged.join(originals, ["digest", "doc_id"], "left").join(marks, "doc_id", "left")
            .withColumn("failed", F.col("failed") + F.when(copied, COPY).otherwise(0)))


def document_filter_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of four rules about a document's own text and one against exact copies, for each language.

    A document is a copy (bit 16) when a document of a smaller id has the same text.
    """
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", F.col("lang").alias("part"), text_failures(F.col("text")).alias("failed"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"))
    return filter_interactions(
        with_copies_and_labels(stored(docs, "judged-documents"), read_table(spark, sf_dir, "labels")), "ABCDE")
