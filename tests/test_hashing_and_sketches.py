"""Hashes against an independent Python model; bitmap filter and sketch error bounds."""

import pytest
from postflow.plans import search, tags
from postflow.plans.sql_fragments import INDEX_TAGS
from tests.helpers import data_dir, duck

M32 = 0xFFFFFFFF


def murmur2_model(data: bytes, seed: int = -1) -> int:
    m, n = 0x5BD1E995, len(data)
    h = (seed ^ n) & M32
    for i in range(n // 4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & M32
        k ^= k >> 24
        k = (k * m) & M32
        h = ((h * m) & M32) ^ k
    signed = [b - 256 if b >= 128 else b for b in data]
    rest = n % 4
    if rest:
        if rest >= 3:
            h ^= (signed[n - 3] << 16) & M32
        if rest >= 2:
            h ^= (signed[n - 2] << 8) & M32
        h ^= signed[n - 1] & M32
        h = (h * m) & M32
    h ^= h >> 13
    h = (h * m) & M32
    h ^= h >> 15
    return h - (1 << 32) if h >= 1 << 31 else h


def java_hash_model(s: str) -> int:
    h = 0
    units = s.encode("utf-16-be")
    for i in range(0, len(units), 2):
        h = (31 * h + int.from_bytes(units[i:i + 2], "big")) & M32
    return h - (1 << 32) if h >= 1 << 31 else h


WORDS = ["", "a", "ab", "abc", "abcd", "abcde", "the", "she'll", "o'clock", "e.g.", "éa", "日本語", "caféx", "emoji😀",
         "averyveryverylongwordwithmorethanfortycharacters1234567890"]


def test_bitmaps_match_model(spark):
    base = data_dir("sf0.001")
    entries = {r[0] for r in duck(base).execute(
        "SELECT regexp_replace(regexp_replace(word, '^\\x{FEFF}', ''), '\\r$', '') FROM stop_words").fetchall()}
    want = {("murmur", abs(murmur2_model(e.encode())) % 100000) for e in entries} | \
           {("java", abs(java_hash_model(e)) % 100000) for e in entries}
    got = {(r.bitmap, r.position) for r in search.stop_bitmaps(spark, base).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_bitmap_filter_never_keeps_a_listed_word(spark, scale):
    base = data_dir(scale)
    kept = search.filter_bloom(spark, base)
    con = duck(base)
    stops = {r[0] for r in con.execute(
        "SELECT regexp_replace(regexp_replace(word, '^\\x{FEFF}', ''), '\\r$', '') FROM stop_words").fetchall()}
    tags_kept = {r.tag for r in kept.select("tag").distinct().collect()}
    assert not (tags_kept & stops)
    assert all(len(t) >= 3 for t in tags_kept)
    # everything the exact filter keeps is kept here too, except bitmap false positives
    exact = {(r.post_id, r.username, r.tag) for r in search.postings(spark, base)
             .select("post_id", "username", "tag").distinct().collect()}
    approx = {(r.post_id, r.username, r.tag) for r in kept.collect()}
    assert approx <= exact
    assert len(exact - approx) <= 0.01 * len(exact)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_count_min_bounds(spark, scale):
    base = data_dir(scale)
    exact = dict(duck(base).execute(tags.EXACT_POSTING_COUNTS_SQL).fetchall())
    n = sum(exact.values())
    est = {r.tag: r.count_estimate for r in tags.approx_hashtag_counts(spark, base).collect()}
    assert set(est) == set(exact)
    over = [est[t] - exact[t] for t in exact]
    assert min(over) >= 0
    assert max(over) <= 0.005 * n
    assert sum(o <= 0.0005 * n for o in over) >= 0.99 * len(over)
    top = tags.approx_top_hashtags(spark, base).orderBy("rank").collect()
    c10 = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert exact[r.tag] >= c10 - 0.001 * n
        assert exact[r.tag] <= r.count_estimate <= exact[r.tag] + 0.001 * n


def _rel_ok(est, exact, tol):
    return est == 0 if exact == 0 else abs(est - exact) <= tol * exact


def _bloom_search_model(base: str, window: int = 20_000, bits: int = 100_000) -> dict:
    """Search replies computed in plain Python from the table rows, with the bitmap filter."""
    con = duck(base)
    entries = {r[0] for r in con.execute(
        "SELECT regexp_replace(regexp_replace(word, '^\\x{FEFF}', ''), '\\r$', '') FROM stop_words").fetchall()}
    mur = {abs(murmur2_model(e.encode())) % bits for e in entries}
    jav = {abs(java_hash_model(e)) % bits for e in entries}
    tags_sql = "WITH " + INDEX_TAGS + \
        " SELECT DISTINCT msg_ts, log_partition, log_offset, tag, post_id, username FROM tags WHERE tag <> ''"
    postings = [r for r in con.execute(tags_sql).fetchall()
                if len(r[3]) >= 3 and not (abs(murmur2_model(r[3].encode())) % bits in mur
                                           and abs(java_hash_model(r[3])) % bits in jav)]
    postings.sort(key=lambda r: (r[0], r[1], r[2], r[3]), reverse=True)
    index = {}
    for _, _, _, tag, post_id, user in postings[:window]:
        index.setdefault(tag, set()).add((post_id, user))
    replies = {}
    for rid, args in con.execute("SELECT request_id, args FROM search_requests").fetchall():
        hits = set()
        for term in set((args or "").split(" ")) - {""}:
            hits |= index.get(term, set())
        replies[rid] = "," + "".join(f"{p}_{u}," for p, u in sorted(hits))
    return replies


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_bitmap_search_matches_model(spark, scale):
    base = data_dir(scale)
    got = {r.request_id: r.reply for r in search.hashtag_search_bloom(spark, base).collect()}
    assert got == _bloom_search_model(base)
