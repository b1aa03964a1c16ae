"""From raw documents to packed training sequences, in five stages.

Each stage takes what the one before has kept and returns documents again; the last
one returns token pieces with their places in sequences.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickscope.llm.decontaminate import benchmark_leaks
from clickscope.llm.jaccard_join import near_duplicate_groups
from clickscope.llm.language import fit_languages, predicted_language
from clickscope.llm.packing import pack_documents
from clickscope.llm.repeats import remove_repeats
from clickscope.llm.storage import stored, temporary_tables
from clickscope.operators.joins import split_by_keys
from clickscope.sources.tables import read_table

#: Bytes of a repeated passage. 51 words of prose are longer, unless they repeat a few short words.
PASSAGE_BYTES = 200


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those too far from every language that has labels.

    If no document has a label, there is no distance to judge by, and all with a letter stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(~predicted_language(F.col("text"), model)["rejected"])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents that share four fifths of their five-word shingles, keep the one with the smallest id.

    Rows are compared by numbers of their own, because ids can be null or stand for several texts.
    """
    numbered = stored(docs.withColumn("row", F.monotonically_increasing_id()), "numbered-documents")
    groups = near_duplicate_groups(numbered, id_col="row")
    named = groups.join(numbered.select("row", "doc_id"), "row")
    first = named.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))["row"].alias("row"))
    others = stored(groups.select("row").join(first, "row", "left_anti"), "near-duplicates")
    some, alone = split_by_keys(numbered, others, "row")
    return some.join(others, "row", "left_anti").unionByName(alone).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of more than 50 words that occur more than once; drop documents of which nothing is left."""
    cut = remove_repeats(docs, PASSAGE_BYTES, as_text=True)
    left = cut.where("size(removed) = 0 or get(removed, 0).end - get(removed, 0).begin < octet_length(text)")
    text = F.when(F.size("removed") > 0, F.col("kept")).otherwise(F.col("text"))
    return left.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; a digest of the text tells them apart."""
    keyed = docs.withColumn("digest", F.md5("text"))
    leaks = benchmark_leaks(keyed, read_table(spark, sf_dir, "benchmark"), id_col="digest")
    return keyed.join(leaks.select("digest").distinct(), "digest", "left_anti").select(*docs.columns)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder; every result is written and read again."""
    def apply(docs: DataFrame, stage: tuple) -> DataFrame:
        name, function = stage
        with temporary_tables(spark) as result:
            return result(function(spark, docs, sf_dir), name.replace(" ", "-"))

    return reduce(apply, STAGES, read_table(spark, sf_dir, "documents"))
