"""Stages of the pipeline on small tables. All rows are made up."""

import random

import corpus_pipeline
from tests.conftest import write_tables
from tests.llm.test_operations import prose

DOCS = "doc_id bigint, text string, lang string, n_chars bigint"


def test_shared_passages_of_51_words_are_cut(spark):
    rng = random.Random(5)
    own, passage = [prose(rng, 70) for _ in range(3)], prose(rng, 51)
    assert len(passage) < 400
    docs = spark.createDataFrame([(i, f"{text} {passage}" if i < 2 else text, "en", 0) for i, text in enumerate(own)], DOCS)
    left = {r["doc_id"]: r["text"].strip() for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert left == dict(enumerate(own))


def test_passages_are_cut_in_one_python_worker_a_task(spark, capsys):
    passage = prose(random.Random(8), 60)
    docs = spark.createDataFrame([(1, passage + " a", "en", 0), (2, passage + " b", "en", 0)], DOCS)
    corpus_pipeline.cut_repeated_passages(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def kept(stage, spark, rows, folder=""):
    docs = spark.createDataFrame([(i, text, None, 0) for i, text in rows], DOCS)
    return sorted(((r["doc_id"], r["text"]) for r in stage(spark, docs, folder).collect()), key=str)


def test_documents_stay_when_no_language_has_labels(spark):
    assert kept(corpus_pipeline.keep_known_languages, spark, [(1, "some words"), (2, "12 !"), (3, None), (None, "é")]) == \
        [(1, "some words"), (None, "é")]


def test_near_duplicates_are_told_apart_without_ids(spark):
    rng = random.Random(6)
    a, b, c, d = (prose(rng, 60) for _ in range(4))
    rows = [(None, a), (None, b), (5, c), (5, d), (5, d), (7, a), (6, a + " end")]
    assert kept(corpus_pipeline.keep_one_of_near_duplicates, spark, rows) == \
        sorted([(None, b), (5, c), (5, d), (6, a + " end")], key=str)


def test_only_documents_with_leaks_are_dropped_whatever_their_ids(spark, scratch):
    rng = random.Random(7)
    item, clean = prose(rng, 40), prose(rng, 40)
    write_tables(spark, scratch, {"benchmark": ([(1, item)], "item_id bigint, text string")})
    rows = [(None, item), (None, clean), (5, item), (5, clean), (None, None)]
    assert kept(corpus_pipeline.drop_benchmark_leaks, spark, rows, scratch) == \
        sorted([(None, clean), (5, clean), (None, None)], key=str)
