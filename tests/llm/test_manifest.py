"""The manifest against a tree built in plain Python."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tallyworks.llm import manifest


def digest(*inputs):
    return hashlib.sha256("".join(inputs).encode()).hexdigest()


def plain_tree(nodes):
    """The root over ``nodes`` and the siblings of each, level by level."""
    siblings, owners = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(first, min(first + 8, len(nodes))) for first in range(0, len(nodes), 8)]
        for run in runs:
            for node in run:
                for owner in owners[node]:
                    siblings[owner].append(("".join(nodes[i] for i in run if i < node), "".join(nodes[i] for i in run if i > node)))
        owners = [sum((owners[i] for i in run), []) for run in runs]
        nodes = [digest(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], siblings


@pytest.mark.parametrize("spread", [1, 1 << 40])
def test_proofs_equal_those_of_a_plain_tree(spark, spread):
    rng = random.Random(3)
    ids = rng.sample(range(-500, 500), 180)
    groups = [None, "", "a", "é", *[f"g{i}" for i in range(8)]]
    rows = [(i * spread, "a" if n % 3 else rng.choice(groups), digest(str(i)), "clash") for n, i in enumerate(ids)]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, manifest string").repartition(3)

    names = sorted({group for _, group, _, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    members = {name: sorted(row for row in rows if row[1] == name) for name in names}
    trees = {name: plain_tree([row[2] for row in members[name]]) for name in names}
    root, above = plain_tree([trees[name][0] for name in names])
    want = {
        row[0]: (trees[name][0], root, steps + upper)
        for name, upper in zip(names, above)
        for row, steps in zip(members[name], trees[name][1])
    }
    proved = manifest.prove(frame).withColumn("folded", manifest.fold(F.col("leaf"), F.col("manifest.proof"))).collect()
    got = {row.doc_id: (row.manifest.subroot, row.manifest.root, [tuple(step) for step in row.manifest.proof]) for row in proved}
    assert got == want and {row.folded for row in proved} == {root}


def test_odd_rows_have_defined_results(spark):
    schema = "doc_id long, lang string, leaf string"
    alone = manifest.prove(spark.createDataFrame([(5, None, "x")], schema)).first().manifest
    assert (alone.subroot, alone.root, alone.proof) == ("x", "x", [])
    assert manifest.prove(spark.createDataFrame([], schema)).count() == 0

    # An exact repeat shares the leaf of its row; a different row with the same id isn't vouched for.
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (1, "a", "y"), (None, "a", "z"), (2, "a", "w")], schema)
    folded = manifest.fold(F.col("leaf"), F.col("manifest.proof"))
    proved = manifest.prove(rows).select("doc_id", "leaf", (folded == F.col("manifest.root")).alias("sound"), "manifest.root")
    assert sorted((row.leaf, row.sound) for row in proved.collect()) == [("w", True), ("x", True), ("x", True), ("y", False), ("z", True)]
    assert proved.first().root == digest("z", "x", "w")


def test_row_digests_tell_missing_from_empty(spark):
    row = spark.createDataFrame([(7, None, "", "é")], "n long, a string, b string, c string")
    assert row.select(manifest.row_digest(*map(F.col, row.columns))).first()[0] == digest("1:7", "-", "0:", "2:é")
