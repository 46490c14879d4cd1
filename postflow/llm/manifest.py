"""Merkle manifest of a dataset: one digest for all documents, and a proof for each of them.

A document is a leaf; the leaves of a source form a tree, and the roots of all sources form the
tree of the dataset. Three consecutive nodes hash to their parent. A block of 243 leaves keeps each
of its levels as one string of concatenated hex digests, so that parents are hashes of fixed-width
substrings and the siblings of a node are the substrings beside it. The roots of blocks are the
leaves of the next round of blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.places import place_in_groups
from postflow.llm.storage import stored

#: Characters of a hex digest and children of a node.
WIDTH, CHILDREN = 64, 3
#: Levels that a block goes up.
LEVELS = 5
BLOCK = CHILDREN**LEVELS
#: What a leaf covers, in this order.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(value: Column) -> Column:
    return F.sha2(value, 256)


def leaf_digest(**changed: Column) -> Column:
    """The digest of a document row: each field as its length in bytes, a colon and its value, or ``-`` if null.

    ``changed`` gives other expressions for some fields.
    """

    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return digest(F.concat(*(field(name) for name in FIELDS)))


def folded_root(leaf: Column | str, siblings: Column | str) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, leaf, lambda node, at: digest(F.concat(at["left"], node, at["right"])))


def proof_digest(siblings: Column | str) -> Column:
    """The digest of all siblings, level by level and from left to right."""
    return digest(F.array_join(F.transform(siblings, lambda at: F.concat(at["left"], at["right"])), ""))


def _parents(level: Column) -> Column:
    run = CHILDREN * WIDTH
    starts = F.sequence(F.lit(1), F.length(level), F.lit(run))
    return F.array_join(F.transform(starts, lambda start: digest(F.substring(level, start, F.lit(run)))), "")


def _beside(level: str, above: str, node: Column) -> Column:
    """The siblings of the given node of a level, null at the top."""
    first = node - node % CHILDREN
    return F.when(F.col(above).isNotNull(), F.struct(
        F.substring(level, first * WIDTH + 1, (node - first) * WIDTH).alias("left"),
        F.substring(level, (node + 1) * WIDTH + 1, (first + CHILDREN - 1 - node) * WIDTH).alias("right")))


def _hash_trees(nodes: DataFrame) -> DataFrame:
    """Hash each tree up to its root.

    ``nodes`` has ``tree``, ``place``, ``node`` (the digest) and ``item`` (any struct). Returns ``tree``, ``item``,
    ``siblings`` and ``root``.
    """
    levels = [f"level_{k}" for k in range(LEVELS + 1)]
    blocks = (nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("place", "node", "item"))).alias("nodes"))
              .withColumn(levels[0], F.array_join("nodes.node", "")))
    for below, level in zip(levels, levels[1:]):
        # The first block of a tree stops at a single node, as it may be the only one; if others
        # follow, it is full and has a single node at the top level alone.
        blocks = blocks.withColumn(level, F.when((F.col("block") > 0) | (F.length(below) > WIDTH), _parents(F.col(below))))
    blocks = stored(blocks.withColumn("top", F.coalesce(*reversed(levels))), "manifest-blocks")

    def climb(item: Column, at: Column) -> Column:
        steps = [_beside(below, above, F.floor(at / CHILDREN**k).cast("int")) for k, (below, above) in enumerate(zip(levels, levels[1:]))]
        return F.struct(item["item"].alias("item"), F.filter(F.array(*steps), lambda step: step.isNotNull()).alias("siblings"))

    climbed = blocks.select("tree", "block", "top", F.explode(F.transform("nodes", climb)).alias("up"))
    if not blocks.agg(F.max("block")).first()[0]:
        return climbed.select("tree", "up.item", "up.siblings", F.col("top").alias("root"))
    above = _hash_trees(blocks.select("tree", F.col("block").alias("place"), F.col("top").alias("node"), F.struct("block").alias("item")))
    above = above.select(F.struct("tree", "item.block").alias("key"), F.col("siblings").alias("further"), "root")
    return (climbed.withColumn("key", F.struct("tree", "block")).join(above, "key")
            .select("tree", "up.item", F.concat("up.siblings", "further").alias("siblings"), "root"))


def dataset_manifest(docs: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    """The manifest of ``docs`` (``doc_id``, ``source``, ``lang``, ``n_chars``, ``text``).

    Returns a row per document: ``doc_id``, ``source``, the columns named in ``carried``, ``leaf``, ``subroot`` (of its
    source), ``root`` (of all documents) and ``siblings``, with which ``folded_root`` checks a copy of the document.
    Leaves are in the order of ``doc_id`` within a source and sources in the order of their UTF-8 bytes,
    nulls first; rows with the same id are in the order of their digests. Null and empty values
    have different digests. Other columns do not matter, and an empty table gives no rows.
    """
    leaves = docs.select(F.col("source").alias("tree"), "doc_id", leaf_digest().alias("node"), F.struct("doc_id", *carried).alias("carried"))
    placed = place_in_groups(leaves, "tree", ["doc_id", "node"], "manifest-leaves")
    by_source = stored(_hash_trees(placed.select("tree", "place", "node", F.struct("node", "carried").alias("item"))), "manifest-sources")
    roots = by_source.groupBy("tree").agg(F.first("root").alias("node")).select(F.lit(0).alias("all"), F.col("tree").alias("source"), "node")
    whole = _hash_trees(place_in_groups(roots, "all", ["source"], "manifest-roots")
                        .select(F.col("all").alias("tree"), "place", "node", F.struct("source").alias("item")))
    whole = whole.select(F.col("item.source").alias("of"), F.col("siblings").alias("further"), F.col("root").alias("whole"))
    return (by_source.join(whole, F.col("tree").eqNullSafe(F.col("of")))
            .select(F.col("item.carried.doc_id").alias("doc_id"), F.col("tree").alias("source"),
                    *(F.col("item.carried")[name].alias(name) for name in carried),
                    F.col("item.node").alias("leaf"), F.col("root").alias("subroot"), F.col("whole").alias("root"),
                    F.concat("siblings", "further").alias("siblings")))
