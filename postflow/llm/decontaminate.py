"""Finding benchmark items inside documents by MinHash containment search.

A short item in a long document has a tiny Jaccard index with the whole of it, and an item may lie in
a document in several places, such as a question and its answer. Items are therefore cut into
sections, partitioned by size in powers of two, and each partition searches the documents in overlapping
windows of two blocks of its size: a copied section lies wholly in one of them and makes up a good
part of it. The number of hashes follows from the containment and recall wanted. Documents that
agree with an item on a hash are verified on the exact share of the item's shingles in the whole document.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postflow.llm.storage import stored, text_slices
from postflow.llm.words import Words, hash_words, mix, shingles

#: Most shingles of a section. A break in an item costs four shingles of five words, so an item of which 80 % is left
#: has at most one break for every 20 shingles, and a section without a break in it.
SECTION = 16
#: Sizes of the filters, in bits as a power of two, that documents pass before they are shuffled.
KEY_BITS, GRAM_BITS = 23, 25
_BUCKET_BITS = 15  # Spark's bitmaps hold 2**15 bits each


def size_level(n_shingles: int) -> int:
    """The least power of two that holds so many shingles."""
    return max(n_shingles - 1, 0).bit_length()


def hashes_needed(level: int, threshold: float, recall: float) -> int:
    """Hashes that find sections of a level at ``threshold`` with probability ``recall``."""
    least = (1 << level >> 1) + 1 if level else 1
    shared = threshold * least
    jaccard = shared / (least + (2 << level) - shared)
    return math.ceil(math.log(1 - recall) / math.log1p(-jaccard))


def _factors(n: int) -> np.ndarray:
    return np.random.default_rng(11).integers(1, 1 << 63, n, dtype=np.uint64) | np.uint64(1)


def _keys(least: np.ndarray, level: int) -> np.ndarray:
    """Join keys of minima (a row per hash), distinct for every hash and level."""
    salt = mix(np.arange(len(least), dtype=np.uint64) * np.uint64(64) + np.uint64(level))
    return mix(least ^ salt[:, None])


def section_keys(grams: np.ndarray, threshold: float, recall: float) -> tuple[set[int], np.ndarray]:
    """The levels of an item's sections and the keys of all of them."""
    levels, keys = set(), []
    for section in np.array_split(grams, -(-len(grams) // SECTION)):
        section = np.unique(section)
        level = size_level(len(section))
        least = (section * _factors(hashes_needed(level, threshold, recall))[:, None]).min(axis=1)
        levels.add(level)
        keys.append(_keys(least[:, None], level)[:, 0])
    return levels, np.unique(np.concatenate(keys))


def _has_bit(bits: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    at = values >> np.uint64(64 - size)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def matching_keys(texts: Words, levels: list[int], wanted: np.ndarray, threshold: float,
                  recall: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of windows whose bit is set in ``wanted``, with the text of each, for every level."""
    if not len(texts.hashes) or not levels:
        return
    counts = {level: hashes_needed(level, threshold, recall) for level in levels}
    blocks = -(-np.diff(texts.bounds) >> levels[0])
    text = np.repeat(np.arange(len(blocks)), blocks)
    number = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    starts = texts.bounds[text] + (number << levels[0])
    least = np.stack([np.minimum.reduceat(texts.hashes * f, starts) for f in _factors(max(counts.values()))])
    for level in range(levels[0], levels[-1] + 1):
        if level > levels[0]:
            # Two blocks of the level below make one; the last may be alone.
            heads = np.flatnonzero(number % 2 == 0)
            least = np.minimum.reduceat(least, heads, axis=1)
            text, number = text[heads], number[heads] // 2
        if level not in counts:
            continue
        window = least[: counts[level]].copy()
        paired = text[1:] == text[:-1]
        window[:, :-1] = np.where(paired, np.minimum(window[:, :-1], window[:, 1:]), window[:, :-1])
        keys = _keys(window, level)
        hashed, at = np.nonzero(_has_bit(wanted, keys, KEY_BITS))
        yield text[at], keys[hashed, at]


def _filter_bits(values: DataFrame, size: int) -> np.ndarray:
    """A bitmap of the leading ``size`` bits of the only column; its own size is fixed, however many values there are."""
    bit = F.shiftrightunsigned(values.columns[0], 64 - size)
    rows = (values.select(bit.alias("bit")).groupBy(F.shiftright("bit", _BUCKET_BITS).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.col("bit") % (1 << _BUCKET_BITS)).alias("bits")).toLocalIterator())
    bits, width = np.zeros(1 << (size - 3), dtype=np.uint8), 1 << (_BUCKET_BITS - 3)
    for row in rows:
        bits[row["bucket"] * width : (row["bucket"] + 1) * width] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def _lists(text: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    """For each of ``n`` texts, the distinct values that belong to it."""
    order = np.lexsort((values, text))
    text, values = text[order], values[order]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (values[1:] != values[:-1])
    bounds = np.searchsorted(text[new], np.arange(n + 1))
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values[new].view(np.int64)))


def find_benchmark_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, words: int = 5,
                         recall: float = 0.9999) -> DataFrame:
    """Find the items (``item_id``, ``text``) that documents (``doc_id``, ``text``) hold.

    Returns ``doc_id``, ``item_id`` and ``containment``, the share of the item's distinct ``words``-word
    shingles that the whole document holds in any place, where it is at least ``threshold``. An item shorter than a
    shingle is found wherever its words follow each other; one without words is never found.
    Repeated rows give one result.
    """

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            hashed = hash_words(batch.column("text"))
            rows, lengths, levels, keys, grams = [], [], [], [], []
            for i, (start, end) in enumerate(zip(hashed.bounds[:-1].tolist(), hashed.bounds[1:].tolist())):
                if start == end:
                    continue
                length = min(end - start, words)
                own = shingles(Words(hashed.hashes[start:end], np.array([0, end - start])), length).hashes
                # A set of one shingle is its own signature.
                level, key = section_keys(own, threshold, recall) if length == words else (set(), own)
                rows.append(i)
                lengths.append(length)
                levels.append(sorted(level))
                keys.append(key.view(np.int64))
                grams.append(np.unique(own).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("item_id").take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int32()),
                 pa.array(levels, pa.list_(pa.int32())), pa.array(keys, pa.list_(pa.int64())), pa.array(grams, pa.list_(pa.int64()))],
                names=["item_id", "length", "levels", "keys", "item_grams"])

    spark = docs.sparkSession
    indexed = stored(items.select("item_id", "text").mapInArrow(
        signed, "item_id bigint, length int, levels array<int>, keys array<bigint>, item_grams array<bigint>"), "benchmark")
    lengths = {row["length"]: row["least"] for row in  # a row for each length up to that of a shingle
               indexed.groupBy("length").agg(F.min(F.size("item_grams")).alias("least")).collect()}
    if not lengths:
        return spark.createDataFrame([], "doc_id bigint, item_id bigint, containment double")
    levels = sorted(row["level"] for row in indexed.select(F.explode("levels").alias("level")).distinct().collect())  # powers of two
    item_key = indexed.select("item_id", F.explode("keys").alias("key"))
    filters = spark.sparkContext.broadcast((_filter_bits(item_key.select("key"), KEY_BITS),
                                            _filter_bits(indexed.select(F.explode("item_grams")), GRAM_BITS)))

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, known = filters.value
        for batch in text_slices(batches):
            hashed = hash_words(batch.column("text"))
            found_keys, found_grams = [], []
            for length, least in lengths.items():
                texts = shingles(hashed, length)
                sizes = np.diff(texts.bounds)
                at = np.flatnonzero(_has_bit(known, texts.hashes, GRAM_BITS))
                text = np.searchsorted(texts.bounds, at, side="right") - 1
                # Most documents hold too few shingles of any item to be searched at all.
                full = np.bincount(text, minlength=len(sizes)) >= max(threshold * least - 1e-9, 1)
                at, text = at[full[text]], text[full[text]]
                found_grams.append((text, texts.hashes[at]))
                if length < words:
                    found_keys.append(found_grams[-1])
                    continue
                kept = np.flatnonzero(full)
                some = Words(texts.hashes[np.repeat(full, sizes)], np.append(0, np.cumsum(sizes[kept])))
                found_keys += [(kept[t], k) for t, k in matching_keys(some, levels, wanted, threshold, recall)]
            keys, grams = ([np.concatenate(part) for part in zip(*found)] if found else [np.zeros(0, np.int64), np.zeros(0, np.uint64)]
                           for found in (found_keys, found_grams))
            hits = np.unique(keys[0])
            at = pa.array(hits)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(at), _lists(*grams, len(sizes)).take(at), _lists(*keys, len(sizes)).take(at)],
                names=["doc_id", "grams", "keys"])

    hits = stored(docs.select("doc_id", "text")
                  .mapInArrow(searched, "doc_id bigint, grams array<bigint>, keys array<bigint>")
                  .withColumn("hit", F.monotonically_increasing_id()), "benchmark")
    pairs = (hits.select("hit", F.explode("keys").alias("key")).join(item_key, "key")
             .select("hit", "item_id").distinct())
    share = F.size(F.array_intersect("grams", "item_grams")) / F.size("item_grams")
    return (pairs.join(hits.select("hit", "doc_id", "grams"), "hit")
            .join(indexed.select("item_id", "item_grams"), "item_id")
            .select("doc_id", "item_id", share.alias("containment")).where(F.col("containment") >= threshold)
            .groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment")))
