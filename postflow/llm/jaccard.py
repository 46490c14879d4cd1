"""Similarity self-join of documents on the Jaccard index of their word n-grams.

Texts with the same set of n-grams are one node. MinHash signatures are cut into bands, and nodes
that agree on a band may be similar; the number of rows and bands follows from the recall wanted.
Nodes are shuffled on their band hashes, joined to candidate groups, and every pair of a group that
shares a band is verified on the full sets. Pairs are never written out: each node gets the number
of documents it links to and the least node it is linked with.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postflow.llm.components import connected_components
from postflow.llm.storage import row_keys, stored, text_slices
from postflow.llm.words import Words, hash_words, shingles

#: N-grams of a candidate group that are compared in one task; larger groups are cut into blocks.
BLOCK_GRAMS = 2_000_000
#: Text whose n-grams are held at a time.
SLICE_BYTES = 1 << 20


def choose_bands(threshold: float, recall: float, stray: float = 0.4) -> tuple[int, int]:
    """Bands and rows that find pairs at ``threshold`` with probability ``recall``.

    Takes the fewest hashes for which pairs of half the threshold meet with at most the
    probability ``stray``.
    """
    options = []
    for rows in range(1, 33):
        bands = max(1, math.ceil(math.log(1 - recall) / math.log1p(-min(threshold**rows, 1 - 1e-12))))
        if 1 - (1 - (threshold / 2) ** rows) ** bands <= stray:
            options.append((bands * rows, bands, rows))
    return min(options)[1:]


def distinct_shingles(texts: pa.Array, n: int) -> Words:
    """The sorted distinct shingle hashes of every text."""
    hashes, bounds = shingles(hash_words(texts), n)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return Words(hashes[new], np.searchsorted(text[new], np.arange(len(bounds))))


def band_hashes(sets: Words, bands: int, rows: int) -> np.ndarray:
    """MinHash signatures of non-empty sets, hashed band by band to 64 bits."""
    factors = np.random.default_rng(5).integers(1, 1 << 63, (bands, rows), dtype=np.uint64) | np.uint64(1)
    out = np.zeros((len(sets.bounds) - 1, bands), dtype=np.uint64)
    for band in range(bands):
        for factor in factors[band]:
            least = np.minimum.reduceat(sets.hashes * factor, sets.bounds[:-1])
            out[:, band] = (out[:, band] ^ least) * np.uint64(0x9E3779B97F4A7C15)
            out[:, band] ^= out[:, band] >> np.uint64(29)
    return out


def _signed(batch: pa.RecordBatch, sets: Words, bands: int, rows: int) -> pa.RecordBatch:
    """Add the node (a digest of the set) and its band hashes to rows with non-empty sets."""
    signature = band_hashes(sets, bands, rows) if len(sets.hashes) else np.zeros(0, dtype=np.uint64)
    ids = [hashlib.blake2b(sets.hashes[a:b], digest_size=16).digest() for a, b in zip(sets.bounds[:-1], sets.bounds[1:])]
    hashes = pa.ListArray.from_arrays(pa.array(np.arange(len(ids) + 1) * bands, pa.int32()),
                                      pa.array(signature.view(np.int64).ravel()))
    return (batch.append_column("node", pa.array(ids, pa.binary()))
            .append_column("n_grams", pa.array(np.diff(sets.bounds), pa.int64())).append_column("bands", hashes))


def _unsigned(batch: pa.RecordBatch) -> pa.RecordBatch:
    n = batch.num_rows
    return (batch.append_column("node", pa.nulls(n, pa.binary())).append_column("n_grams", pa.nulls(n, pa.int64()))
            .append_column("bands", pa.nulls(n, pa.list_(pa.int64()))))


def _verify(threshold: float):
    """Compare the nodes of a block, or of two, that share a band."""

    def verify(table: pa.Table) -> pa.Table:
        # A repeated row gives its node once.
        nodes, first = np.unique(np.array(table["node"].to_pylist(), dtype=object), return_index=True)
        table = table.take(pa.array(first))
        block, copies = np.asarray(table["block"]), np.asarray(table["copies"])
        bands = np.asarray(table["bands"].combine_chunks().flatten()).reshape(len(nodes), -1)
        sets = [np.frombuffer(g, dtype=np.uint64) for g in table["grams"].to_pylist()]
        sizes = np.array([len(s) for s in sets])
        _, grams = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        left, right = table["left"][0].as_py(), table["right"][0].as_py()
        marked = np.zeros(int(grams.max()) + 1, dtype=bool)
        links = np.zeros(len(nodes), dtype=np.int64)
        root = np.arange(len(nodes))
        order = np.argsort(block, kind="stable")
        for place, i in enumerate(order[:-1]):
            if left != right and block[i] != left:
                break
            rest = order[place + 1 :] if left == right else order[block[order] == right]
            # Sets of too different a size cannot reach the threshold.
            rest = rest[(np.minimum(sizes[rest], sizes[i]) >= threshold * np.maximum(sizes[rest], sizes[i]))]
            rest = rest[(bands[rest] == bands[i]).any(axis=1)]
            if not len(rest):
                continue
            marked[grams[ends[i] - sizes[i] : ends[i]]] = True
            lengths = sizes[rest]
            stops = np.cumsum(lengths)
            at = np.arange(stops[-1]) + np.repeat(ends[rest] - stops, lengths)
            shared = np.add.reduceat(marked[grams[at]].astype(np.int64), stops - lengths)
            marked[grams[ends[i] - sizes[i] : ends[i]]] = False
            near = rest[shared >= threshold * (sizes[i] + lengths - shared) - 1e-9]
            links[i] += copies[near].sum()
            links[near] += copies[i]
            joined = np.unique(root[np.append(near, i)])
            if len(joined) > 1:
                root[np.isin(root, joined)] = joined[0]
        return pa.table({"a": pa.array(nodes, pa.binary()), "b": pa.array([nodes[r] for r in root], pa.binary()),
                         "links": pa.array(links)})

    return verify


def link_similar(docs: DataFrame, threshold: float = 0.8, words: int = 5, recall: float = 0.9999) -> DataFrame:
    """Find all documents whose sets of ``words``-word shingles have a Jaccard index of ``threshold``.

    Returns a row per document: ``doc_id``, ``class_id`` (the least id among the documents that
    links connect it with), ``n_links`` (documents it is linked to), ``stands`` (whether it is the
    one to keep of its class), and the hashes of :func:`~postflow.llm.storage.row_keys`. A text
    shorter than a shingle is one shingle; a text without words is linked to nothing. Copies count
    as documents of their own.
    """
    bands, rows = choose_bands(threshold, recall)

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            sets = distinct_shingles(batch.column("text"), words)
            full = np.diff(sets.bounds) > 0
            for rows_, some in ((np.flatnonzero(full), True), (np.flatnonzero(~full), False)):
                kept = batch.select(["doc_id", "row_key", "text_key"]).take(pa.array(rows_))
                yield (_signed(kept, Words(sets.hashes, np.append(sets.bounds[rows_], len(sets.hashes))), bands, rows)
                       if some else _unsigned(kept))

    def with_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, limit=SLICE_BYTES):
            sets = distinct_shingles(batch.column("text"), words)
            grams = [sets.hashes[a:b].tobytes() for a, b in zip(sets.bounds[:-1], sets.bounds[1:])]
            yield batch.drop_columns(["text"]).append_column("grams", pa.array(grams, pa.binary()))

    keyed = docs.select("doc_id", "text", *row_keys())
    members = stored(keyed.mapInArrow(
        signed, "doc_id bigint, row_key bigint, text_key bigint, node binary, n_grams bigint, bands array<bigint>"), "similar")
    nodes = members.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "row_key", "text_key")).alias("one"),
        F.min("doc_id").alias("least_id"), F.first("n_grams").alias("n_grams"), F.first("bands").alias("bands"))
    nodes = stored(nodes, "similar")

    met = nodes.select("node", F.posexplode("bands").alias("band", "hash"))
    hubs = met.groupBy("band", "hash").agg(F.min("node").alias("b"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(met.join(hubs, ["band", "hash"]).select(F.col("node").alias("a"), "b"))
    weighed = candidates.join(nodes, "node")
    blocks = weighed.groupBy("root").agg(F.ceil(F.sum("n_grams") / BLOCK_GRAMS).cast("int").alias("blocks"))
    # Each pair of blocks of a candidate group is compared in a task of its own.
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    asked = (weighed.join(blocks, "root").withColumn("block", block)
             .select("root", "node", "copies", "bands", "block", "blocks", "one.row_key", "one.text_key"))
    grams = (keyed.select("text", "row_key", "text_key").join(asked, ["row_key", "text_key"])
             .select("root", "node", "copies", "bands", "block", "blocks", "text")
             .mapInArrow(with_grams, "root binary, node binary, copies bigint, bands array<bigint>, block int, blocks int, grams binary"))
    pairs = (grams.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other")).drop("other"))
    verified = stored(pairs.groupBy("root", "left", "right").applyInArrow(
        _verify(threshold), "a binary, b binary, links bigint"), "similar")
    classes = connected_components(verified.select("a", "b"))

    links = verified.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    settled = (nodes.select("node", "copies", "least_id", "one").join(links, "node", "left").join(classes, "node", "left")
               .withColumn("root", F.coalesce("root", "node")))
    # One row stands for its class: the least id, then the least keys.
    named = (settled.join(settled.groupBy("root").agg(F.min("least_id").alias("class_id"), F.min("one").alias("first")), "root")
             .select("node", "class_id", "first", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = members.select("doc_id", "node", "row_key", "text_key")
    alone = found.where("node is null").withColumn("class_id", F.col("doc_id")).withColumn("n_links", F.lit(0).cast("bigint"))
    columns = ["doc_id", "class_id", "n_links", "stands", "row_key", "text_key"]
    stands = (F.col("first.row_key") == F.col("row_key")) & (F.col("first.text_key") == F.col("text_key"))
    return (found.join(named, "node").withColumn("stands", stands).select(columns)
            .unionByName(alone.withColumn("stands", F.lit(True)).select(columns)))


def one_of_each_class(docs: DataFrame, threshold: float = 0.8, words: int = 5) -> DataFrame:
    """Keep one document of each class of :func:`link_similar`, and all documents without words.

    Of an exactly repeated row one copy stays. Columns and their order are as in ``docs``.
    """
    standing = link_similar(docs, threshold, words).where("stands").select("row_key", "text_key").distinct()
    row_key, text_key = row_keys()
    keyed = docs.select(F.struct(*docs.columns).alias("row"), row_key, text_key)
    copies = Window.partitionBy("row_key", "text_key").orderBy(F.lit(0))
    return (keyed.join(standing, ["row_key", "text_key"], "left_semi")
            .withColumn("copy", F.row_number().over(copies)).where("copy = 1").select("row.*"))
