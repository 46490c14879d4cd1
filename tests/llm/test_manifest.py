"""The dataset manifest against a plain tree over small made-up rows."""

import hashlib
from collections import Counter

from pyspark.sql import functions as F

from postflow.llm.manifest import dataset_manifest, folded_root, leaf_digest, proof_digest
from postflow.llm.places import place_in_groups
from tests.llm.texts import SCHEMA, odd_texts, rows_of


def plain_digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row):
    values = (None if v is None else str(v) for v in (row[0], row[3], row[2], row[4], row[1]))
    return plain_digest(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def plain_tree(nodes):
    """The root, and each node's siblings on the way there."""
    siblings, above = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(above):
            siblings[i] += [n for k, n in enumerate(nodes) if k // 3 == at // 3 and k != at]
            above[i] = at // 3
        nodes = [plain_digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0], siblings


def plain_manifest(rows):
    trees = {}
    for source in sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode())):
        of = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        trees[source] = ([(r[0], plain_leaf(r)) for r in of], *plain_tree([plain_leaf(r) for r in of]))
    root, further = plain_tree([subroot for _, subroot, _ in trees.values()])
    return Counter((doc_id, leaf, subroot, root, plain_digest(*own, *shared))
                   for (leaves, subroot, siblings), shared in zip(trees.values(), further)
                   for (doc_id, leaf), own in zip(leaves, siblings))


def made_up_rows(sizes):
    """Documents of sources with the given sizes."""
    return [(i * 7 % 1009, f"text\n{i}", None if i % 5 else "en", source, i, *[None] * 6)
            for source, n in sizes.items() for i in range(n)]


def test_manifest_equals_a_plain_tree(spark):
    odd = rows_of(odd_texts())
    odd = [(*r[:3], (None, "", "é", "web")[i % 4], *r[4:]) for i, r in enumerate(odd)]
    # 243 leaves fill a block; one more begins another.
    for rows in (odd, odd[:1], made_up_rows({"a": 243, "b": 244, "c": 1, None: 2, "ä": 1000, "z": 487})):
        manifest = dataset_manifest(spark.createDataFrame(rows, SCHEMA).repartition(5))
        found = manifest.select("doc_id", "leaf", "subroot", "root", proof_digest("siblings"), folded_root("leaf", "siblings")).collect()
        assert Counter(tuple(r[:5]) for r in found) == plain_manifest(rows)
        assert all(r[5] == r["root"] for r in found)


def test_trees_of_more_than_two_rounds_of_blocks(spark):
    rows = spark.range(243 * 243 + 5).select(F.col("id").alias("doc_id"), F.lit("a").alias("source"), F.lit(None).cast("string").alias("lang"),
                                             F.lit(1).alias("n_chars"), F.lit("x").alias("text"))
    found = dataset_manifest(rows).select("root", folded_root("leaf", "siblings").alias("folded"), F.size("siblings").alias("n")).distinct().collect()
    nodes = [plain_leaf((i, "x", None, "a", 1)) for i in range(243 * 243 + 5)]
    while len(nodes) > 1:
        nodes = [plain_digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    assert [tuple(r) for r in found] == [(nodes[0], nodes[0], 11)]


def test_changed_documents_do_not_verify(spark):
    docs = spark.createDataFrame(made_up_rows({"a": 300, None: 4}), SCHEMA)
    received = leaf_digest(text=F.when(F.col("n_chars") % 2 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text")))
    checked = dataset_manifest(docs.withColumn("received", received), ["received", "n_chars"])
    found = checked.select("n_chars", (folded_root("received", "siblings") == F.col("root")).alias("same")).collect()
    assert len(found) == 304 and all(r["same"] == (r["n_chars"] % 2 == 1) for r in found)


def test_no_documents_have_no_manifest(spark):
    assert dataset_manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_places_count_up_within_groups(spark):
    rows = [(g, v) for g, n in ((None, 3), (1, 500), (2, 1), (3, 40)) for v in [None, *range(n)]]
    placed = place_in_groups(spark.createDataFrame(rows, "g int, v int").repartition(6), "g", ["v"], "places")
    assert Counter(tuple(r) for r in placed.collect()) == Counter((g, v, 0 if v is None else v + 1) for g, v in rows)
    same = place_in_groups(spark.createDataFrame([(1, 1)] * 400, "g int, v int"), "g", ["v"], "places")
    assert sorted(r["place"] for r in same.collect()) == list(range(400))
