"""The audit of filter orders against filters applied one after another. All rows are made up."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from clickscope.llm.filter_audit import MEASURES, filter_interactions, text_failures, with_copies_and_labels


def test_audit_equals_filters_applied_in_turn(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["x", "y", "", None]), rng.randrange(8), rng.choice([True, False, None]), rng.random() < 0.3, "other")
            for _ in range(200)]
    table = spark.createDataFrame(rows, "part string, failed int, good boolean, toxic boolean, documents string")
    found = {(r["part"], r["filter_order"], r["step"]): [r[m] for m in MEASURES]
             for r in filter_interactions(table, "ABC").collect()}
    expected, removed_by = {}, {}
    for part in ("x", "y", ""):
        own = [r for r in rows if (r[0] or "") == part]
        for order in permutations("ABC"):
            left = own
            for step, name in enumerate(order, 1):
                fails = lambda r: r[1] >> "ABC".index(name) & 1
                gone, left = [r for r in left if fails(r)], [r for r in left if not fails(r)]
                removed_by[part, name] = removed_by.get((part, name), 0) + len(gone)
                expected[part, "".join(order), step] = [
                    len(left), len(gone), sum(map(fails, own)) - len(gone), sum(r[1] == 1 << "ABC".index(name) for r in own),
                    sum(r[2] is True for r in gone), sum(r[3] for r in gone)]
    assert found == {key: [*values, removed_by[key[0], key[1][key[2] - 1]]] for key, values in expected.items()}
    assert filter_interactions(table.limit(0), "ABC").count() == 0


def test_rules_about_a_text(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [None, "", " ".join(words), "\x0b".join(words[:79] + ["same"] * 21), " ".join(words), " ".join(words) + "$",
             " ".join(w.upper() for w in words), "é" * 9 + "A", "é" * 8 + "A", " ".join(words * 2000)]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = dict(table.select("i", text_failures(F.col("text"))).collect())
    for i, text in enumerate(texts):
        text = text or ""
        split = re.findall(r"[^\x20\x09-\x0D]+", text)
        assert found[i] == ((len(split) < 100) + 2 * (100 * len(set(split)) < 80 * len(split))
                            + 4 * (100 * len(re.findall("[A-Z]", text)) > 10 * len(text)) + 8 * bool(re.search("[#$%&*|]", text)))


def test_copies_and_labels(spark):
    judged = spark.createDataFrame([(1, "p", 1, "a"), (2, "p", 1, "a"), (2, "p", 1, "a"), (None, "p", 1, "a"), (2, "q", 0, "b"),
                                    (0, "q", 0, "c")], "doc_id long, part string, failed int, digest string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, None), (None, 1, 1), (7, 1, 1)], "doc_id long, quality int, toxic int")
    found = with_copies_and_labels(judged, labels).collect()
    assert sorted((str(r["doc_id"]), r["digest"], r["failed"], bool(r["good"]), bool(r["toxic"])) for r in found) == sorted([
        ("1", "a", 1, True, False), ("2", "a", 17, False, False), ("2", "a", 17, False, False), ("None", "a", 1, False, False),
        ("2", "b", 0, False, False), ("0", "c", 0, False, False)])
