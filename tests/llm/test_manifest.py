"""The manifest against trees built level by level in memory. All rows are made up."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clickscope.llm import manifest

FIELDS = ["doc_id", "source", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def brute_force(leaves):
    """The root of a list of digests and the (left, right) siblings above each of them."""
    paths, nodes = [[] for _ in leaves], [(leaf, [at]) for at, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        for run in runs:
            digests = [d for d, _ in run]
            for at, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(digests[:at]), "".join(digests[at + 1:])))
        nodes = [(digest(*[d for d, _ in run]), sum((below for _, below in run), [])) for run in runs]
    return nodes[0][0], paths


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_brute_force(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "BLOCK", 3 ** levels)
    rows = [(i, "ab"[i % 5 == 0], "é\n" * (i % 4), "own") for i in range(61)]
    rows += [(99, None, None, None), (98, "", "x", None), (97, "é", "one", ""), (7, "a", "again", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, tree string").repartition(5)
    found = manifest.dataset_manifest(docs, FIELDS, carried=("tree",)).collect()

    parts = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0], digest(*map(field, r[:3])))):
        parts.setdefault(row[1], []).append(digest(*map(field, row[:3])))
    trees = {part: brute_force(leaves) for part, leaves in parts.items()}
    root, above = brute_force([tree[0] for tree in trees.values()])
    expected = [(leaf, subroot, root, path + above[at]) for at, (part, (subroot, paths)) in enumerate(trees.items())
                for leaf, path in zip(parts[part], paths)]
    assert sorted((r["leaf"], r["subroot"], r["root"], [tuple(s) for s in r["steps"]]) for r in found) == sorted(expected)
    assert sorted(str((r["doc_id"], r["tree"])) for r in found) == sorted(str((r[0], r[3])) for r in rows)


def test_only_unchanged_rows_fold_to_the_root(spark):
    row = (5, "a", "text")
    docs = spark.createDataFrame([row, row, row, (None, None, None)], "doc_id long, source string, text string")
    rows = manifest.dataset_manifest(docs, FIELDS)
    changed = manifest.leaf_digest(F.lit(5), F.lit("a"), F.lit("Text"))
    found = rows.select("root", manifest.folded_root(F.col("leaf"), F.col("steps")).alias("same"),
                        manifest.folded_root(changed, F.col("steps")).alias("other"),
                        manifest.proof_digest(F.col("steps")).alias("proof")).collect()
    assert len(found) == 4 and all(r["same"] == r["root"] != r["other"] for r in found)
    assert len({r["proof"] for r in found}) == 2   # equal siblings, whatever the side
    assert manifest.dataset_manifest(docs.limit(0), FIELDS).count() == 0
